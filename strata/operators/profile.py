"""Column profiles: row and NULL counts per column in one scan per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, rows, nulls."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(df.columns)
    ]
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows"),
        F.expr(f"stack({len(df.columns)}, {pairs}) as (column_name, nulls)"),
    ).select("table_name", "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"))
