"""Connected components of a link table, by alternating star contractions.

Each round replaces every node's links by links to the smallest node it sees,
first towards larger neighbours, then towards smaller ones (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The number of links never
grows and after a logarithmic number of rounds each component is a star around
its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(`a`, `b`) links as (`node`, `component`), where component is the smallest node reachable.

    The smallest node of a component gets no row, nor does a node without a link
    to another one. Links may repeat, run in either direction or join a node to
    itself. Links with a null end are ignored.
    """
    edges = saved(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct()
    )
    before = None
    while (now := _mark(edges)) != before:
        before = now
        edges = saved(_small_star(_large_star(edges)))
    return edges.select("node", F.col("low").alias("component"))


def _mark(edges: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    spread = F.xxhash64("node", "low").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(spread)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    both = edges.union(edges.select("low", "node"))
    lowest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
    return both.join(lowest, "node").filter("low > node").select(F.col("low").alias("node"), F.col("m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("low").alias("m"))
    moved = edges.join(lowest, "node").filter("low <> m").select(F.col("low").alias("node"), F.col("m").alias("low"))
    return moved.union(lowest).distinct()
