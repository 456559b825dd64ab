"""Gap-free surrogate keys 1..N in a total order, without a single-task sort.

A window `row_number()` with no partition sends every row to one task. Here:

1. identical rows are collapsed with a count (map-side partial aggregation,
   so even a hot group of copies shuffles as one row per map task);
2. the distinct rows are range-partitioned and sorted on the full order,
   tagged with their partition number and frozen as Parquet in the shared
   checkpoint folder, so the partition boundaries cannot move between the
   passes below, even if an executor is lost;
3. each row gets the number of rows before it inside its partition (a
   window per partition) and each partition the number of rows in all
   earlier partitions (a table with one row per partition, broadcast: its
   size is bounded by the partition count);
4. each distinct row expands back into its copies with consecutive keys.
   A row with more than `chunk` copies is first split into chunk starts that
   are spread over tasks, so no task generates a hot group alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordering import ascending_nulls_first, complete_order
from strata.operators.materialise import materialise

_COPIES = "_copies"
_PART = "_part"
_BEFORE = "_before"
_OFFSET = "_offset"
_FIRST = "_first"


def number_rows(df: DataFrame, order: Sequence[str], key_name: str, chunk: int = 1_000_000) -> DataFrame:
    """Prepend `key_name` (bigint) numbering rows 1..N.

    Rows are ordered by `order`, then by the remaining columns in schema
    order, all ascending with NULL first; strings compare by code point.
    Identical rows are interchangeable, so ties among them are immaterial.
    """
    columns = df.columns
    sort = ascending_nulls_first(complete_order(order, columns))

    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_COPIES))
    ranged = distinct.orderBy(*sort).withColumn(_PART, F.spark_partition_id())
    frozen = materialise(ranged, "numbering")

    rows_before = F.sum(_COPIES).over(
        Window.partitionBy(_PART).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    )
    positioned = frozen.withColumn(_BEFORE, F.coalesce(rows_before, F.lit(0)))

    sizes = frozen.groupBy(_PART).agg(F.sum(_COPIES).alias("_size"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_size").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    keyed = positioned.join(F.broadcast(offsets), _PART).withColumn(
        _FIRST, (F.col(_OFFSET) + F.col(_BEFORE) + 1).cast("bigint")
    )

    last = F.col(_FIRST) + F.col(_COPIES) - 1
    few = keyed.where(F.col(_COPIES) <= chunk).withColumn(key_name, F.explode(F.sequence(F.col(_FIRST), last)))
    many = (
        keyed.where(F.col(_COPIES) > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.col(_FIRST), last, F.lit(chunk).cast("bigint"))))
        .repartition("_chunk")
        .withColumn(
            key_name,
            F.explode(F.sequence(F.col("_chunk"), F.least(F.col("_chunk") + chunk - 1, last))),
        )
    )
    out = [F.col(key_name).cast("bigint").alias(key_name)] + [F.col(c) for c in columns]
    return few.select(*out).unionByName(many.select(*out))
