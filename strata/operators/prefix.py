"""Running aggregates along a global order without a single-task window.

Same scheme as `numbering`: range-partition on the order, freeze as Parquet
in the shared checkpoint folder, aggregate inside each partition with a per-partition window,
and combine with the aggregate of all earlier partitions from a table of
one row per partition (broadcast, bounded by the partition count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordering import ascending_nulls_first
from strata.operators.materialise import materialise


def running_max_before(df: DataFrame, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add `out` = max of `value` over all rows strictly earlier in `order` (NULL for the first).

    `order` must be a total order on the rows (ties are broken arbitrarily).
    """
    sort = ascending_nulls_first(order)
    frozen = materialise(df.orderBy(*sort).withColumn("_part", F.spark_partition_id()), "running-max")
    inside = F.max(value).over(Window.partitionBy("_part").orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1))
    per_part = frozen.groupBy("_part").agg(F.max(value).alias("_part_max"))
    earlier = per_part.select(
        "_part",
        F.max("_part_max").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
    )
    return (
        frozen.withColumn("_inside", inside)
        .join(F.broadcast(earlier), "_part")
        .withColumn(out, F.greatest(F.col("_inside"), F.col("_earlier")))
        .drop("_part", "_inside", "_earlier")
    )
