"""Columns that determine others, apart from some faulty rows: undeclared keys and what breaks them."""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.pairs import value_pairs
from strata.sources.schemas import BRONZE_DDL, RAW_TABLES, column_names
from strata.sources.tables import read_table


def dependencies_of(rows: DataFrame, table: str) -> DataFrame:
    """For every ordered pair of columns, how nearly the first determines the second.

    `rows` with a determinant, its `determinant_values`, and `violations`: the fewest rows
    to leave out so that each of these values has one dependent value (NULL is one too).
    """
    present, values, kept = value_pairs(rows)
    found = [(table, a, b, present[a], values[a], present[a] - kept[a, b]) for a, b in permutations(rows.columns, 2)]
    return rows.sparkSession.createDataFrame(found, "table_name string, determinant string, dependent string, rows bigint, determinant_values bigint, violations bigint")


def breaking_rows(rows: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """The rows that break a dependency: those without the most frequent dependent value of their determinant.

    Of values that are equally frequent the smallest is kept, NULL first.
    """
    value, other = F.col(determinant), F.col(dependent)
    counted = rows.where(value.isNotNull()).groupBy(value.alias("_value"), other.alias("_other")).agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy("_value").orderBy(F.desc("_n"), F.asc_nulls_first("_other"))
    faulty = counted.withColumn("_place", F.row_number().over(best)).where("_place > 1")
    return rows.join(faulty, (value == F.col("_value")) & other.eqNullSafe(F.col("_other")), "left_semi")


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of columns of each raw table."""
    return reduce(DataFrame.unionByName, [dependencies_of(read_table(spark, data_dir, name), name) for name in RAW_TABLES])


# Specification SQL (DuckDB dialect).


def _pair_sql(table: str, a: str, b: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{a}' AS determinant, '{b}' AS dependent, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       count(*) AS determinant_values, CAST(coalesce(sum(n - kept), 0) AS BIGINT) AS violations
FROM (SELECT sum(n) AS n, max(n) AS kept
      FROM (SELECT {a} AS value, count(*) AS n FROM {table} WHERE {a} IS NOT NULL GROUP BY {a}, {b}) GROUP BY value)"""


COLUMN_DEPENDENCIES_SQL = " UNION ALL ".join(_pair_sql(t, a, b) for t in RAW_TABLES for a, b in permutations(column_names(BRONZE_DDL[t]), 2))
