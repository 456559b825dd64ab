"""Idempotent micro-batch sinks: each epoch owns one partition of a Parquet table.

A micro-batch that is replayed after a failure (same epoch id, same input,
as Structured Streaming guarantees with a checkpoint) overwrites exactly its
own partition, so nothing is counted twice and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.storage import read_if_written


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    (
        df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def read_epochs(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All epochs written to `path` (an empty table before the first epoch)."""
    return read_if_written(spark, path, ddl + ", epoch bigint")


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Newest value of every key of an update-mode changelog (the highest epoch wins)."""
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return changelog.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "epoch")
