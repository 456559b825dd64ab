"""Version history: derive each version's end from the next version's start.

`lead()` over a window partitioned by product sends a whole product's
history to one task. Here the rows are range-partitioned on (group, order),
so even a group holding a large share of all rows is spread over many
partitions: the next row is found inside each partition, and a partition's
last row takes the first row of the next non-empty partition when both
belong to the same group (a table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialise import materialise


def lead_in_group(df: DataFrame, group: Column, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add `out` = `value` of the next row in the same group under `order` (NULL for the last).

    `order` columns sort ascending with NULL first; NULL groups form one
    group. Rows equal in group and order are ordered arbitrarily.
    """
    g = df.withColumn("_g", group)
    sort = [F.col("_g").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    frozen = materialise(g.orderBy(*sort).withColumn("_part", F.spark_partition_id()), "versions")

    inside = Window.partitionBy("_part", "_g").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    with_next = frozen.withColumn(out, F.lead(value).over(inside)).withColumn(
        "_last", F.lead(F.lit(1)).over(inside).isNull()
    )
    # First row of every partition (struct fields compare in order, NULL first).
    key = F.struct(F.col("_g"), *[F.col(c) for c in order], F.col(value).alias("_v"))
    firsts = frozen.groupBy("_part").agg(F.min(key).alias("_first"))
    following = firsts.select(
        "_part", F.lead("_first").over(Window.orderBy("_part")).alias("_next_first")
    )
    patched = with_next.join(F.broadcast(following), "_part", "left").withColumn(
        out,
        F.when(
            F.col("_last") & F.col("_next_first._g").eqNullSafe(F.col("_g")) & F.col("_next_first").isNotNull(),
            F.col("_next_first._v"),
        ).otherwise(F.col(out)),
    )
    return patched.drop("_g", "_part", "_last", "_next_first")


def derive_end(
    df: DataFrame,
    group: Column,
    start: str,
    order: Sequence[str],
    end: str,
    gap: str = "INTERVAL 24 HOURS",
) -> DataFrame:
    """Set `end` to the next row's `start` minus `gap` within `group`, NULL for the last row.

    Rows are ordered by `order` (ascending, NULL first) inside each group; a
    NULL next start gives a NULL end. Any existing `end` value is replaced.
    """
    with_next = lead_in_group(df.drop(end) if end in df.columns and end not in order else df, group, order, start,
                              "_next_start")
    return with_next.withColumn(end, F.col("_next_start") - F.expr(gap)).drop("_next_start")
