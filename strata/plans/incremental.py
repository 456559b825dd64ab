"""Incremental loads: merge delivered extract batches into the clean layer.

Each job keeps the raw-level state it needs to re-derive clean rows, so the
result never depends on the order or grouping in which batches arrive:

- customers: the newest raw record per cst_id, bucketed by a hash of the
  id. The clean pick is a maximum under a total order, so
  best(best(A) + B) = best(A + B): a merge reads and rewrites only the
  buckets its batch touches;
- products: every raw version, one partition per batch; end dates are
  re-derived over the version history;
- sales: repaired lines stored in one partition per batch.

Each merge reads one file of a batch. It records the batches whose file it has
applied once the rows are in place, and skips them on the next run, so
re-applying a batch changes nothing, and files of a batch that land after
another are still taken in. State tables are replaced through versioned
storage (`strata.sources.storage`): a failed merge leaves the previous state.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import amounts, dates
from strata.operators.dedup import latest_per_key
from strata.operators.materialise import materialise
from strata.operators.ordering import ascending_nulls_first
from strata.plans.silver import CLEAN_CUSTOMERS_SQL, CLEAN_PRODUCTS_SQL, clean_customers, decoded_products
from strata.settings import STANDARD_AS_OF, fresh_folder
from strata.sources.extracts import BRONZE_SQL, ParsedFiles, bronze_from_extracts
from strata.sources.schemas import BRONZE_DDL, SILVER_DDL, SOURCE_BY_TABLE, column_names
from strata.sources.storage import Warehouse, create_layers, read_if_written, replace_table, scan
from strata.sources.tables import read_extract_lines, read_table

CUSTOMER_COLUMNS = column_names(BRONZE_DDL["crm_cust_info"])
PRODUCT_COLUMNS = column_names(BRONZE_DDL["crm_prd_info"])
SALES_COLUMNS = column_names(BRONZE_DDL["crm_sales_details"])


def _token() -> str:
    return uuid.uuid4().hex[:12]


def applied_batches(spark: SparkSession, wh: Warehouse, kind: str) -> DataFrame:
    """Batches that a merge has finished, those that added no rows included."""
    return read_if_written(spark, wh.table_dir("silver", f"{kind}_batches"), "batch_id bigint")


def unapplied(files: DataFrame | ParsedFiles, table: str, applied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(Accepted rows, batches) of the table's files in batches that are not in `applied`.

    `files` holds delivered lines, or files that are parsed already.
    """
    if not isinstance(files, ParsedFiles):
        source = SOURCE_BY_TABLE[table]
        files = ParsedFiles(files.where(F.col("source") == source.path).join(applied, "batch_id", "left_anti"), [source])
    return tuple(found.join(applied, "batch_id", "left_anti") for found in (files.accepted(table), files.batches(table)))


def record_batches(wh: Warehouse, kind: str, batches: DataFrame) -> None:
    """Note batches as applied. Called last, when their rows are in place."""
    materialise(batches, f"{kind}-batches").write.mode("append").parquet(wh.table_dir("silver", f"{kind}_batches"))


def write_batches(rows: DataFrame, path: str, *keys: str) -> None:
    """Store rows in one partition for each batch_id (and `keys`). One that is written again replaces itself only."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *keys).parquet(path)


# Customers -----------------------------------------------------------------


def newest_customer_records(rows: DataFrame) -> DataFrame:
    """The raw record per non-NULL cst_id that the clean customer rules keep."""
    order = [F.col("cst_create_date").desc_nulls_last()] + ascending_nulls_first(
        ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    )
    return latest_per_key(rows.select(*CUSTOMER_COLUMNS).where(F.col("cst_id").isNotNull()), "cst_id", order)


ROWS_PER_BUCKET = 250_000


def _default_buckets(spark: SparkSession, rows: int) -> int:
    """About ROWS_PER_BUCKET records per bucket, at most the session's shuffle partitions."""
    most = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    return max(1, min(most, -(-rows // ROWS_PER_BUCKET)))


def _customer_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("cst_id")), F.lit(buckets)).cast("int")


def _customer_state_path(wh: Warehouse) -> str:
    return wh.table_dir("silver", "customer_records")


def init_customer_state(
    spark: SparkSession, wh: Warehouse, raw_customers: DataFrame, buckets: int | None = None
) -> None:
    """Start the customer state from the raw customer table, with no batch applied.

    The state holds the newest raw record per cst_id, partitioned into
    `buckets` by a hash of the id (default: about 250,000 records per
    bucket, at most the session's shuffle partitions), so a merge rewrites
    only the buckets its batch touches. The bucket count is stored with the
    state.
    """
    create_layers(spark, wh)
    newest = materialise(newest_customer_records(raw_customers), "customer-state")
    buckets = buckets or _default_buckets(spark, newest.count())
    replace_table(
        spark.createDataFrame([(buckets,)], "buckets int"), wh, "silver", "customer_buckets", _token()
    )
    _switch_customer_buckets(spark, wh, newest.withColumn("bucket", _customer_bucket(buckets)), None)
    replace_table(spark.createDataFrame([], "batch_id bigint"), wh, "silver", "customer_batches", _token())


def _switch_customer_buckets(
    spark: SparkSession, wh: Warehouse, records: DataFrame, current: DataFrame | None, buckets: DataFrame | None = None
) -> None:
    """Write new versions of the buckets in `records`, then make them the current ones.

    Files of earlier versions stay untouched, so a stop at any point leaves the
    previous state whole. `current` is the table of (bucket, version) so far. `buckets`
    names those to switch where some of them may have no records left.
    """
    version = f"v{_token()}"
    records.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", "bucket").parquet(_customer_state_path(wh))
    buckets = records.select("bucket").distinct() if buckets is None else buckets
    switched = buckets.withColumn("version", F.lit(version))
    if current is not None:
        switched = switched.unionByName(current.join(switched, "bucket", "left_anti"))
    replace_table(switched, wh, "silver", "customer_versions", _token())


def _customer_state(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The current version of every bucket. There is one row per bucket in the version table."""
    current = scan(spark, wh, "silver", "customer_versions")
    return spark.read.parquet(_customer_state_path(wh)).join(F.broadcast(current), ["version", "bucket"], "left_semi")


def merge_customer_batches(spark: SparkSession, wh: Warehouse, files: DataFrame | ParsedFiles) -> None:
    """Merge every customer file that is not yet applied.

    Only the state buckets that receive incoming ids are read and written
    again, as new versions. A merge that stops half-way leaves the old state and
    is simply redone: the newest record of a set does not change when records
    are added twice. The batch list is replaced after the state.
    """
    buckets = scan(spark, wh, "silver", "customer_buckets").first().buckets
    applied = scan(spark, wh, "silver", "customer_batches")
    rows, new_batches = unapplied(files, "crm_cust_info", applied)
    incoming = (
        rows.select(*CUSTOMER_COLUMNS)
        .where(F.col("cst_id").isNotNull())
        .withColumn("bucket", _customer_bucket(buckets))
    ).persist()
    try:
        touched = incoming.select("bucket").distinct()
        state = _customer_state(spark, wh).drop("version").join(touched, "bucket", "left_semi")
        merged = newest_customer_records(state.unionByName(incoming)).withColumn("bucket", _customer_bucket(buckets))
        staged = materialise(merged, "customer-merge")
        _switch_customer_buckets(spark, wh, staged, scan(spark, wh, "silver", "customer_versions"))
    finally:
        incoming.unpersist()
    replace_table(applied.unionByName(new_batches), wh, "silver", "customer_batches", _token())


def rebuild_customers(spark: SparkSession, wh: Warehouse, ids: DataFrame, records: DataFrame) -> None:
    """Let the state of the customers in `ids` (`cst_id`) follow from `records`, all raw records that count for them.

    As in a merge, only their buckets are written again, as new versions.
    """
    buckets = scan(spark, wh, "silver", "customer_buckets").first().buckets
    ids = ids.where(F.col("cst_id").isNotNull()).distinct().withColumn("bucket", _customer_bucket(buckets))
    touched = ids.select("bucket").distinct()
    others = _customer_state(spark, wh).drop("version").join(touched, "bucket", "left_semi").join(ids, "cst_id", "left_anti")
    anew = newest_customer_records(records.join(ids, "cst_id", "left_semi")).withColumn("bucket", _customer_bucket(buckets))
    staged = materialise(others.unionByName(anew), "customer-rebuild")
    _switch_customer_buckets(spark, wh, staged, scan(spark, wh, "silver", "customer_versions"), touched)


def current_customers(spark: SparkSession, wh: Warehouse, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """The clean customer table derived from the merged state (one record per id already)."""
    return clean_customers(_customer_state(spark, wh).select(*CUSTOMER_COLUMNS), as_of)


# Products ------------------------------------------------------------------


def _product_paths(wh: Warehouse) -> tuple[str, str]:
    root = wh.table_dir("silver", "product_versions")
    return f"{root}/base", f"{root}/batches"


def init_product_state(spark: SparkSession, wh: Warehouse, raw_products: DataFrame) -> None:
    """Start the version history from the raw product table."""
    create_layers(spark, wh)
    base, _ = _product_paths(wh)
    raw_products.select(*PRODUCT_COLUMNS).write.mode("overwrite").parquet(base)


def merge_product_batches(spark: SparkSession, wh: Warehouse, files: DataFrame | ParsedFiles) -> None:
    """Add the versions of every product file that is not yet stored.

    Each batch's versions go to their own partition with dynamic partition
    overwrite: a merge costs the size of its batches, and writing a batch
    again replaces exactly its partition.
    """
    _, batches = _product_paths(wh)
    rows, new_batches = unapplied(files, "crm_prd_info", applied_batches(spark, wh, "product"))
    write_batches(rows.select(*PRODUCT_COLUMNS, "batch_id"), batches)
    record_batches(wh, "product", new_batches)


def product_versions(spark: SparkSession, wh: Warehouse, withdrawn: DataFrame | None = None) -> DataFrame:
    """Every stored raw product version: the initial table plus every merged batch that is not in `withdrawn`."""
    base, batches = _product_paths(wh)
    merged = read_if_written(spark, batches, BRONZE_DDL["crm_prd_info"] + ", batch_id bigint")
    if withdrawn is not None:
        merged = merged.join(withdrawn, "batch_id", "left_anti")
    return spark.read.parquet(base).select(*PRODUCT_COLUMNS).unionByName(merged.select(*PRODUCT_COLUMNS))


def current_product_history(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Clean product history over every stored version, end dates re-derived."""
    return decoded_products(product_versions(spark, wh))


# Sales ---------------------------------------------------------------------


def split_extract_sales(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of the accepted sales lines."""
    return split_accepted_sales(bronze_from_extracts(lines, "crm_sales_details"))


def has_impossible_date() -> F.Column:
    """Whether a raw order line holds an 8-digit date value that is no calendar date."""
    return dates.impossible_int_date("sls_order_dt") | dates.impossible_int_date("sls_ship_dt") | dates.impossible_int_date("sls_due_dt")


def split_accepted_sales(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of accepted raw sales rows.

    A line holding an 8-digit date value that is no calendar date is
    quarantined; every other line is repaired by the clean order-line rules
    and keeps its batch_id and line_no.
    """
    impossible = has_impossible_date()
    clean = accepted.where(~impossible).select(
        "batch_id",
        "line_no",
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        dates.parse_int_date("sls_order_dt", "null").alias("sls_order_dt"),
        dates.parse_int_date("sls_ship_dt", "null").alias("sls_ship_dt"),
        dates.parse_int_date("sls_due_dt", "null").alias("sls_due_dt"),
        amounts.repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        amounts.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )
    quarantined = accepted.where(impossible).withColumn("reason", F.lit("impossible_date"))
    return clean, quarantined


def append_sales_batches(spark: SparkSession, wh: Warehouse, files: DataFrame | ParsedFiles) -> None:
    """Append the clean lines of every sales file that is not yet stored, one partition per batch.

    Partitions are written with dynamic partition overwrite, so re-running a
    batch replaces exactly its own partition and never duplicates rows.
    """
    rows, new_batches = unapplied(files, "crm_sales_details", applied_batches(spark, wh, "sales"))
    clean, quarantined = split_accepted_sales(rows)
    write_batches(quarantined, wh.table_dir("silver", "extract_sales_quarantine"))
    write_batches(clean, wh.table_dir("silver", "extract_sales"))
    record_batches(wh, "sales", new_batches)


def stored_extract_sales(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every stored line, with its batch_id and line_no; no rows before the first delivery."""
    rows = read_if_written(spark, wh.table_dir("silver", "extract_sales"), f"line_no int, {SILVER_DDL['crm_sales_details']}, batch_id bigint")
    return rows.select("batch_id", "line_no", *SALES_COLUMNS)


# Queries over a data folder: start from the raw tables in a fresh folder
# and merge every delivered batch.


def upsert_customers_from_extracts(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF
) -> DataFrame:
    wh = Warehouse(fresh_folder(spark, "customer-upsert"))
    init_customer_state(spark, wh, read_table(spark, data_dir, "crm_cust_info"))
    merge_customer_batches(spark, wh, read_extract_lines(spark, data_dir))
    return current_customers(spark, wh, as_of).drop("dwh_create_date")


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(fresh_folder(spark, "product-merge"))
    init_product_state(spark, wh, read_table(spark, data_dir, "crm_prd_info"))
    merge_product_batches(spark, wh, read_extract_lines(spark, data_dir))
    return current_product_history(spark, wh)


def append_sales_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(fresh_folder(spark, "sales-append"))
    append_sales_batches(spark, wh, read_extract_lines(spark, data_dir))
    return stored_extract_sales(spark, wh)


# Specification SQL (DuckDB dialect): the merged results equal the clean rules
# applied to the raw rows plus every accepted extract line.


ALL_CUSTOMER_ROWS_SQL = (
    f"(SELECT {', '.join(CUSTOMER_COLUMNS)} FROM crm_cust_info UNION ALL "
    f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM ({BRONZE_SQL['crm_cust_info']}) b)"
)
UPSERT_CUSTOMERS_FROM_EXTRACTS_SQL = (
    "SELECT * EXCLUDE (dwh_create_date) FROM ("
    + CLEAN_CUSTOMERS_SQL.replace("FROM crm_cust_info", f"FROM {ALL_CUSTOMER_ROWS_SQL} all_rows")
    + ") merged"
)

ALL_PRODUCT_ROWS_SQL = (
    f"(SELECT {', '.join(PRODUCT_COLUMNS)} FROM crm_prd_info UNION ALL "
    f"SELECT {', '.join(PRODUCT_COLUMNS)} FROM ({BRONZE_SQL['crm_prd_info']}) b)"
)
MERGE_PRODUCT_VERSIONS_SQL = (
    "SELECT * EXCLUDE (dwh_create_date) FROM ("
    + CLEAN_PRODUCTS_SQL.replace("FROM crm_prd_info", f"FROM {ALL_PRODUCT_ROWS_SQL} all_rows")
    + ") merged"
)


def _sql_possible(c: str) -> str:
    return (
        f"NOT coalesce({c} > 0 AND length(CAST({c} AS VARCHAR)) = 8 "
        f"AND try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NULL, false)"
    )


def possible_dates_sql() -> str:
    """SQL for order lines without an impossible date."""
    return " AND ".join(map(_sql_possible, ("sls_order_dt", "sls_ship_dt", "sls_due_dt")))


def _sql_date(c: str) -> str:
    return (
        f"CASE WHEN {c} > 0 AND length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END AS {c}"
    )


APPEND_SALES_FROM_EXTRACTS_SQL = f"""
SELECT batch_id, line_no, sls_ord_num, sls_prd_key, sls_cust_id,
       {_sql_date('sls_order_dt')}, {_sql_date('sls_ship_dt')}, {_sql_date('sls_due_dt')},
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
FROM ({BRONZE_SQL['crm_sales_details']}) accepted
WHERE {possible_dates_sql()}"""
