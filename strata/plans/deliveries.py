"""Keep the whole star schema up to date with deliveries of all six source files.

Customers, products and sales are merged by `strata.plans.incremental`. ERP
rows are replaced by id: once deliveries hold an id, only its rows of the latest
batch count. Applied batches are recorded, so the order, the grouping and
repeats of deliveries make no difference.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import dates, text
from strata.plans import incremental
from strata.plans.gold import FACT_COLUMNS, STAR_CTES
from strata.plans.silver import (
    CLEAN_CATEGORIES_SQL,
    CLEAN_DEMOGRAPHICS_SQL,
    CLEAN_LAYER_CTES,
    CLEAN_LOCATIONS_SQL,
    CLEAN_ORDER_LINES_SQL,
    CLEANERS,
    STANDARD_AS_OF_SQL,
    decoded_products,
    repaired_order_lines,
)
from strata.plans.warehouse import store_star
from strata.settings import STANDARD_AS_OF, fresh_folder
from strata.sources.extracts import BRONZE_SQL, ParsedFiles
from strata.sources.schemas import BRONZE_DDL, SILVER_DDL, column_names
from strata.sources.storage import Warehouse, read_if_written, replace_table, scan
from strata.sources.tables import read_extract_lines, read_raw_tables

#: Id column of each ERP table, and how it is cleaned.
ERP_IDS = {"erp_cust_az12": ("cid", text.strip_id_prefix), "erp_loc_a101": ("cid", text.strip_id_separators), "erp_px_cat_g1v2": ("id", F.col)}


def _delivered(wh: Warehouse, table: str) -> str:
    return wh.table_dir("bronze", f"{table}_delivered")


def start_warehouse(spark: SparkSession, wh: Warehouse, raw: dict[str, DataFrame]) -> None:
    """Store the raw tables as the state before any delivery."""
    incremental.init_customer_state(spark, wh, raw["crm_cust_info"])
    incremental.init_product_state(spark, wh, raw["crm_prd_info"])
    for name in ("crm_cust_info", "crm_sales_details", *ERP_IDS):
        replace_table(raw[name], wh, "bronze", name, uuid.uuid4().hex[:12])
    replace_table(spark.createDataFrame([], "batch_id bigint"), wh, "bronze", "withdrawn_batches", uuid.uuid4().hex[:12])


def apply_deliveries(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> None:
    """Store the rows of all files in `lines` that are not applied yet.

    The files of a batch may come one after another, in any order; `lines` holds each
    whole. They are parsed once. Lines that don't parse are quarantined in bronze
    `rejected_lines`, sales with impossible dates in silver `extract_sales_quarantine`.
    Withdrawn deliveries are passed over.
    """
    applied = read_if_written(spark, wh.table_dir("bronze", "applied_files"), "batch_id bigint, source string")
    lines = lines.join(scan(spark, wh, "bronze", "withdrawn_batches"), "batch_id", "left_anti")
    files = ParsedFiles(lines.join(applied, ["batch_id", "source"], "left_anti"))
    incremental.merge_customer_batches(spark, wh, files)
    incremental.merge_product_batches(spark, wh, files)
    incremental.append_sales_batches(spark, wh, files)
    for table in ("crm_cust_info", *ERP_IDS):
        incremental.write_batches(files.accepted(table).drop("line_no"), _delivered(wh, table))
    incremental.write_batches(files.rejected(), wh.table_dir("bronze", "rejected_lines"), "source")
    files.outcomes().select("batch_id", "source").write.mode("append").parquet(wh.table_dir("bronze", "applied_files"))


def _delivered_rows(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """Every stored row that deliveries brought for a customer or ERP table, with its batch_id."""
    return read_if_written(spark, _delivered(wh, table), BRONZE_DDL[table] + ", batch_id bigint")


def _withdraw_or_restore(spark: SparkSession, wh: Warehouse, batch_id: int, withdrawn: DataFrame) -> None:
    """Store the new list of withdrawn deliveries, then let the customers of the delivery follow from what counts now.

    The other tables leave out withdrawn rows when they are read. A stop in between is
    mended by the same call again.
    """
    replace_table(withdrawn, wh, "bronze", "withdrawn_batches", uuid.uuid4().hex[:12])
    delivered = _delivered_rows(spark, wh, "crm_cust_info")
    ids = delivered.where(F.col("batch_id") == batch_id).select("cst_id")
    counting = delivered.join(scan(spark, wh, "bronze", "withdrawn_batches"), "batch_id", "left_anti").drop("batch_id")
    incremental.rebuild_customers(spark, wh, ids, scan(spark, wh, "bronze", "crm_cust_info").unionByName(counting))


def withdraw(spark: SparkSession, wh: Warehouse, batch_id: int) -> None:
    """Take an applied delivery back out of the stored state, and note it, so that updates pass it over.

    A delivery that was never applied, or is withdrawn already, changes nothing.
    """
    applied = read_if_written(spark, wh.table_dir("bronze", "applied_files"), "batch_id bigint, source string")
    it = applied.where(F.col("batch_id") == batch_id).select("batch_id")
    _withdraw_or_restore(spark, wh, batch_id, scan(spark, wh, "bronze", "withdrawn_batches").union(it).distinct())


def apply_again(spark: SparkSession, wh: Warehouse, batch_id: int, lines: DataFrame) -> None:
    """Undo the withdrawal of a delivery, and take in those of its files in `lines` that landed since."""
    _withdraw_or_restore(spark, wh, batch_id, scan(spark, wh, "bronze", "withdrawn_batches").where(F.col("batch_id") != batch_id))
    apply_deliveries(spark, wh, lines.where(F.col("batch_id") == batch_id))


def latest_rows(raw: DataFrame, delivered: DataFrame, id_key) -> DataFrame:
    """Raw rows of ids that no delivery holds, and each other id's rows of its latest batch.

    Rows without an id are all kept. The latest batches are found by an
    aggregate, so an id with many rows is not gathered in one task.
    """
    rows = raw.withColumn("batch_id", F.lit(None).cast("bigint")).unionByName(delivered).withColumn("_id", id_key)
    latest = rows.where(F.col("batch_id").isNotNull()).groupBy("_id").agg(F.max("batch_id").alias("_latest"))
    return rows.join(latest, "_id", "left").where(F.col("_latest").isNull() | (F.col("batch_id") == F.col("_latest"))).select(*raw.columns)


def current_clean_layer(spark: SparkSession, wh: Warehouse, as_of: _dt.datetime) -> dict[str, DataFrame]:
    """The six clean tables over the raw tables and every applied delivery that is not withdrawn."""
    withdrawn = scan(spark, wh, "bronze", "withdrawn_batches")
    stamp = dates.load_time(as_of).alias("dwh_create_date")
    sales = repaired_order_lines(scan(spark, wh, "bronze", "crm_sales_details"))
    delivered_sales = incremental.stored_extract_sales(spark, wh).join(withdrawn, "batch_id", "left_anti")
    clean = {
        "crm_cust_info": incremental.current_customers(spark, wh, as_of),
        "crm_prd_info": decoded_products(incremental.product_versions(spark, wh, withdrawn)).select("*", stamp),
        "crm_sales_details": sales.unionByName(delivered_sales.select(*sales.columns)).select("*", stamp),
    }
    for table, (column, cleaned) in ERP_IDS.items():
        delivered = _delivered_rows(spark, wh, table).join(withdrawn, "batch_id", "left_anti")
        clean[table] = CLEANERS[table](latest_rows(scan(spark, wh, "bronze", table), delivered, text.key(cleaned(column))), as_of)
    return clean


def publish_star(spark: SparkSession, wh: Warehouse, as_of: _dt.datetime) -> DataFrame:
    """Store the current clean tables, publish both dimensions and the fact together, and return the fact."""
    token = uuid.uuid4().hex[:12]
    for name, clean in current_clean_layer(spark, wh, as_of).items():
        replace_table(clean.select(*column_names(SILVER_DDL[name])), wh, "silver", name, token)
    store_star(spark, wh, token, by_line=True)
    return scan(spark, wh, "gold", "fact_sales").select(*FACT_COLUMNS)


def update_star_from_deliveries(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """The fact after a new warehouse over the raw tables of `data_dir` took in every delivery."""
    wh = Warehouse(fresh_folder(spark, "star-deliveries"))
    start_warehouse(spark, wh, read_raw_tables(spark, data_dir))
    apply_deliveries(spark, wh, read_extract_lines(spark, data_dir))
    return publish_star(spark, wh, as_of)


def withdraw_delivery(spark: SparkSession, data_dir: str, batch_id: int | None = None, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """The fact after a warehouse that holds every delivery gave one of them back, by default the one that landed last."""
    wh, lines = Warehouse(fresh_folder(spark, "star-withdrawal")), read_extract_lines(spark, data_dir)
    start_warehouse(spark, wh, read_raw_tables(spark, data_dir))
    apply_deliveries(spark, wh, lines)
    if batch_id is None:
        landed = lines.groupBy("batch_id").agg(F.min("received_at").alias("landed_at"))
        batch_id = landed.agg(F.max(F.struct("landed_at", "batch_id"))["batch_id"]).first()[0]
    if batch_id is not None:
        withdraw(spark, wh, batch_id)
    return publish_star(spark, wh, as_of)


# Specification SQL (DuckDB dialect): the star over clean tables that include all deliveries.


def _latest_sql(table: str, clean_sql: str, id_column: str) -> str:
    columns = ", ".join(column_names(BRONZE_DDL[table]))
    everything = f"(SELECT {columns}, NULL AS batch_id FROM {table} UNION ALL SELECT {columns}, batch_id FROM ({BRONZE_SQL[table]}))"
    with_batch = clean_sql.replace("AS dwh_create_date", "AS dwh_create_date, batch_id").replace(f"FROM {table}", f"FROM {everything}")
    latest = f"max(batch_id) OVER (PARTITION BY upper(rtrim({id_column}, ' ')))"
    return f"""SELECT * EXCLUDE (batch_id, latest) FROM (SELECT *, {latest} AS latest FROM ({with_batch}))
WHERE {id_column} IS NULL OR batch_id IS NOT DISTINCT FROM latest"""


DELIVERED_LAYER_CTES = f"""
clean_customers AS (SELECT *, {STANDARD_AS_OF_SQL} AS dwh_create_date FROM ({incremental.UPSERT_CUSTOMERS_FROM_EXTRACTS_SQL})),
clean_products AS (SELECT *, {STANDARD_AS_OF_SQL} AS dwh_create_date FROM ({incremental.MERGE_PRODUCT_VERSIONS_SQL})),
clean_order_lines AS (
  SELECT * EXCLUDE (dwh_create_date) FROM ({CLEAN_ORDER_LINES_SQL})
  UNION ALL SELECT * EXCLUDE (batch_id, line_no) FROM ({incremental.APPEND_SALES_FROM_EXTRACTS_SQL})),
clean_demographics AS ({_latest_sql("erp_cust_az12", CLEAN_DEMOGRAPHICS_SQL, "cid")}),
clean_locations AS ({_latest_sql("erp_loc_a101", CLEAN_LOCATIONS_SQL, "cid")}),
clean_categories AS ({_latest_sql("erp_px_cat_g1v2", CLEAN_CATEGORIES_SQL, "id")})
"""

UPDATE_STAR_FROM_DELIVERIES_SQL = f"WITH {STAR_CTES.replace(CLEAN_LAYER_CTES, DELIVERED_LAYER_CTES)} SELECT * FROM fact_sales"

WITHDRAW_DELIVERY_SQL = f"""
WITH last_delivery AS (SELECT batch_id FROM extract_lines GROUP BY 1 ORDER BY min(received_at) DESC, batch_id DESC LIMIT 1),
other_lines AS (SELECT * FROM extract_lines WHERE batch_id NOT IN (SELECT batch_id FROM last_delivery))
SELECT * FROM ({UPDATE_STAR_FROM_DELIVERIES_SQL.replace("FROM extract_lines", "FROM other_lines")})"""
