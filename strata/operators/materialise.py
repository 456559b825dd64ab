"""Cut lineage by writing a DataFrame once as Parquet under spark.checkpoint.dir."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.settings import fresh_folder


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a fresh folder in the shared checkpoint root and read it back.

    Unlike an RDD checkpoint the copy is columnar and compressed, later reads
    prune columns and push filters into it, and the planner sees its real file
    sizes when it chooses join strategies. The rows are fixed once written, so
    every later pass sees the same data even if executors are lost.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
