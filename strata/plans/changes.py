"""What deliveries changed in the clean tables, row by row, for copies of the warehouse elsewhere."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.differences import COPIES, row_changes
from strata.plans.deliveries import DELIVERED_LAYER_CTES, apply_deliveries, current_clean_layer, start_warehouse
from strata.plans.silver import CLEAN_LAYER_CTES, clean_layer
from strata.settings import STANDARD_AS_OF, fresh_folder
from strata.sources.schemas import RAW_TABLES, SILVER_DDL, column_names
from strata.sources.storage import Warehouse
from strata.sources.tables import read_extract_lines, read_raw_tables


def layer_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """The changed rows of all clean tables: table_name, row_values as text, copies_before and copies_after.

    The load time is left out, as it changes with every run.
    """

    def changes(name: str) -> DataFrame:
        columns = [c for c in column_names(SILVER_DDL[name]) if c != "dwh_create_date"]
        found = row_changes(before[name].select(*columns), after[name].select(*columns))
        return found.select(F.lit(name).alias("table_name"), F.array(*[F.col(c).cast("string") for c in columns]).alias("row_values"), *COPIES)

    return reduce(DataFrame.unionByName, map(changes, RAW_TABLES))


def delivery_row_changes(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """Rows that all deliveries together added to or removed from the clean tables."""
    raw, wh = read_raw_tables(spark, data_dir), Warehouse(fresh_folder(spark, "row-changes"))
    start_warehouse(spark, wh, raw)
    apply_deliveries(spark, wh, read_extract_lines(spark, data_dir))
    return layer_changes(clean_layer(raw, as_of), current_clean_layer(spark, wh, as_of))


# Specification SQL (DuckDB dialect).

_CTES = dict(zip(RAW_TABLES, ("clean_customers", "clean_products", "clean_order_lines", "clean_demographics", "clean_locations", "clean_categories")))


def _values_sql(when: str, ctes: str) -> str:
    parts = []
    for table, cte in _CTES.items():
        values = ", ".join(f"CAST({c} AS VARCHAR)" for c in column_names(SILVER_DDL[table]) if c != "dwh_create_date")
        parts.append(f"SELECT '{table}' AS table_name, [{values}] AS row_values, '{when}' AS version FROM {cte}")
    return f"(WITH {ctes} {' UNION ALL '.join(parts)})"


DELIVERY_ROW_CHANGES_SQL = f"""
SELECT table_name, row_values, count(*) FILTER (WHERE version = 'before') AS copies_before, count(*) FILTER (WHERE version = 'after') AS copies_after
FROM (SELECT * FROM {_values_sql("before", CLEAN_LAYER_CTES)} UNION ALL SELECT * FROM {_values_sql("after", DELIVERED_LAYER_CTES)})
GROUP BY 1, 2 HAVING copies_before <> copies_after"""
