"""Mixing sources to target weights by Pfair scheduling.

Every source is cut into blocks of about equal length. By its share w of the weights, block
k of a source is released at slot floor(k / w) and due by slot ceil((k + 1) / w). Each slot
takes the released block that is due first. So no block is late or early, and in every
prefix of the mix each source is less than one block away from its weight.

Blocks grow with the corpus: there are about BLOCKS of them at any size, whose schedule is
quickly made from the sources' sizes alone. Once a source is used up, its slots fall away
and the others go on at their own weights. No document is dropped or repeated.
"""

from __future__ import annotations

from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.llm.tables import broadcast_within, packed, read_table

#: Blocks of all sources together, besides one for each source.
BLOCKS = 200_000
#: Least characters in a block.
BLOCK_CHARS = 100_000
#: About so many documents are put in order at once.
BUCKET_ROWS = 4_000


def schedule_blocks(weights: list[float], blocks: list[int]) -> list[list[int]]:
    """The slots of each source's blocks, by the exact ratios of the weights."""
    exact = [Fraction(w) for w in weights]
    gaps = [(sum(exact) / w).as_integer_ratio() for w in exact]  # slots from one block to the next
    slots: list[list[int]] = [[] for _ in weights]
    coming, released, now = [(0, i) for i, n in enumerate(blocks) if n], [], 0
    heapify(coming)
    while coming or released:
        if not released:
            now = max(now, coming[0][0])
        while coming and coming[0][0] <= now:
            i = heappop(coming)[1]
            above, below = gaps[i]
            heappush(released, (-(-(len(slots[i]) + 1) * above // below), i))
        i = heappop(released)[1]
        slots[i].append(now)
        now += 1
        if len(slots[i]) < blocks[i]:
            above, below = gaps[i]
            heappush(coming, (len(slots[i]) * above // below, i))
    return slots


def _chars(docs: DataFrame, size_column: str, column: Column) -> Column:
    """The length of a text, or the length that a column of numbers holds; 0 for null."""
    is_text = isinstance(docs.schema[size_column].dataType, StringType)
    return F.coalesce(F.length(column) if is_text else column, F.lit(0)).cast("long")


def source_sizes(docs: DataFrame, size_column: str = "text", source_column: str = "source") -> list[Row]:
    """(`source`, `rows`, `chars`) of every source."""
    rows = docs.select(F.col(source_column).alias("source"), _chars(docs, size_column, F.col(size_column)).alias("chars"))
    found = rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.sum("chars").alias("chars")).collect()
    return sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))


def tempered_weights(sizes: list[Row], exponent: float) -> dict[str | None, float]:
    """Weights that follow the sources' sizes to the power `exponent`: 1 keeps their shares, 0 makes them equal."""
    return {r["source"]: max(r["chars"], 1) ** exponent for r in sizes}


def mix(
    docs: DataFrame,
    weights: dict[str | None, float],
    sizes: list[Row],
    id_column: str = "doc_id",
    size_column: str = "text",
    source_column: str = "source",
    block_chars: int | None = None,
) -> DataFrame:
    """Every row of `docs` as struct `doc`, with its `source`, `block`, `slot` in the mix and `place` in the source.

    Sort by `slot` and `place` to read the mix. `sizes` is `source_sizes(docs)`;
    each source in it needs a positive weight, the null source included. Within a
    source, documents are in the order of a hash of their ids, so that blocks are
    alike. A document belongs to the block it starts in: null and empty texts
    have no length, and a text longer than a block leaves the following blocks
    empty. Repeated rows each get a place. An empty table gives an empty mix.
    """
    if missing := [r["source"] for r in sizes if weights.get(r["source"], 0) <= 0]:
        raise ValueError(f"sources without a positive weight: {missing}")
    block_chars = block_chars or max(BLOCK_CHARS, ceil(sum(r["chars"] for r in sizes) / BLOCKS))
    slots = schedule_blocks([weights[r["source"]] for r in sizes], [r["chars"] // block_chars + 1 for r in sizes])
    spark = docs.sparkSession
    of_source = spark.createDataFrame([(r["source"], i, ceil(r["rows"] / BUCKET_ROWS)) for i, r in enumerate(sizes)], "name string, number int, buckets int")
    schedule = spark.createDataFrame(list(enumerate(slots)), "number int, slots array<long>").select("number", F.posexplode("slots").alias("block", "slot"))

    row_id = F.col(f"doc.`{id_column}`")
    rows = packed(docs).select(
        "doc", F.col(f"doc.`{source_column}`").alias("source"), _chars(docs, size_column, F.col(f"doc.`{size_column}`")).alias("chars"), F.xxhash64(row_id).alias("order")
    )
    rows = rows.join(broadcast_within(of_source), F.col("source").eqNullSafe(F.col("name")))
    # Buckets are ranges of the order, so a source of any size is put in order by many tasks.
    rows = rows.withColumn("bucket", F.floor((F.col("order") / 2.0**64 + 0.5) * F.col("buckets")))
    before = (Window.unboundedPreceding, -1)
    bases = rows.groupBy("number", "bucket").agg(F.sum("chars").alias("total"))
    bases = bases.select("number", "bucket", F.sum("total").over(Window.partitionBy("number").orderBy("bucket").rowsBetween(*before)).alias("base"))
    ahead = F.sum("chars").over(Window.partitionBy("number", "bucket").orderBy("order", row_id).rowsBetween(*before))
    placed = rows.withColumn("ahead", ahead).join(bases, ["number", "bucket"])
    placed = placed.withColumn("place", F.coalesce("base", F.lit(0)) + F.coalesce("ahead", F.lit(0))).withColumn("block", F.floor(F.col("place") / block_chars))
    return placed.join(broadcast_within(schedule), ["number", "block"]).select("doc", "source", "block", "slot", "place")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mix whose source weights follow the square root of the sources' sizes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.length("text").alias("chars"))
    sizes = source_sizes(docs, "chars")
    return mix(docs, tempered_weights(sizes, 0.5), sizes, size_column="chars").select("doc.doc_id", "source", "block", "slot", "place")
