"""Small row and column operators shared by the clean and star layers."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import load_time


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns under new names, in the mapping's order ({source: target})."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is present (the filter reaches the Parquet scan)."""
    return df.where(F.col(key).isNotNull())


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions that are still open: no end date."""
    return df.where(F.col(end).isNull())


def stamp_load_time(df: DataFrame, as_of: _dt.datetime, column: str = "dwh_create_date") -> DataFrame:
    """Add the run's load time to every row."""
    return df.withColumn(column, load_time(as_of))
