"""Readers for the raw tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import BRONZE_DDL, RAW_TABLES, schema

EXTRACT_LINES_DDL = "batch_id bigint, received_at timestamp_ntz, source string, line_no int, line string"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table `name` under `data_dir`, read with its declared schema."""
    ddl = EXTRACT_LINES_DDL if name == "extract_lines" else BRONZE_DDL[name]
    return spark.read.schema(schema(ddl)).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six raw tables under `data_dir`, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_lines")


def files_identity(spark: SparkSession, paths: list[str]) -> str:
    """Changes whenever a file under `paths` is added, removed or overwritten.

    Only the listing is read: names, lengths and modification times.
    """
    if not paths:
        return "no files"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(one)).first()
    return f"{count}:{total}"
