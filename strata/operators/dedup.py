"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One whole row per `key`: the first under `order`.

    Spark plans `row_number() = 1` as a WindowGroupLimit on both sides of the
    shuffle, so a key with very many rows is cut down to one row per map task
    before it is shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
