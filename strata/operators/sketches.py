"""Heavy hitters: the most frequent keys, named by a sketch and then counted.

Spark's `approx_top_k` keeps a mergeable summary of at most `capacity` items per
task, however many different keys there are. Its counts may be too high, so the few
keys that it names are counted exactly in a second pass over one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, k: int, capacity: int = 4096) -> DataFrame:
    """Up to `k` most frequent non-NULL values of `column`, each with its rows as `estimate`.

    A value can be missed only if it is about as frequent as the last one listed:
    the sketch is off by a few rows in `capacity` at most.
    """
    keys = df.select(column).where(F.col(column).isNotNull())
    named = keys.agg(F.expr(f"approx_top_k(`{column}`, {2 * k}, {max(2 * k, capacity)})").alias("top"))
    named = F.broadcast(named.select(F.inline("top")).select(F.col("item").alias(column)))
    counted = keys.join(named, column, "left_semi").groupBy(column).agg(F.count(F.lit(1)).alias("estimate"))
    return counted.orderBy(F.desc("estimate"), column).limit(k)
