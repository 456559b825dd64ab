"""Surrogate keys that no later delivery changes, and order lines stored with them.

A register holds the key of every customer and product. New ones get the next free keys,
so stored order lines keep theirs. Lines whose customer or product is unknown wait apart;
only they are written again when a delivery brings it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators.materialise import materialise
from strata.operators.numbering import number_rows
from strata.plans.incremental import SALES_COLUMNS, split_accepted_sales
from strata.plans.silver import repaired_order_lines
from strata.settings import fresh_folder
from strata.sources.extracts import BRONZE_SQL, ParsedFiles
from strata.sources.storage import Warehouse, create_tables, replace_table, scan
from strata.sources.tables import read_extract_lines, read_table

REGISTER = "entity string, natural_id string, surrogate_key bigint, first_batch_id bigint"
KEYED = "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
TABLES = {"star_keys": REGISTER, "keyed_steps": "step string, number int"}
ENTITIES = ("customer", "product")


def entity_ids(customers: DataFrame, products: DataFrame) -> DataFrame:
    """(`entity`, `natural_id`) of raw customer and product rows, with any `landed_at` and `batch_id` they have."""
    when = [c for c in ("landed_at", "batch_id") if c in customers.columns]
    number = text.key(text.extract_product_number("prd_key"))
    ids = customers.select(F.lit("customer").alias("entity"), F.col("cst_id").cast("string").alias("natural_id"), *when)
    return ids.unionByName(products.select(F.lit("product").alias("entity"), number.alias("natural_id"), *when)).where("natural_id IS NOT NULL")


def extend_register(spark: SparkSession, wh: Warehouse, ids: DataFrame) -> None:
    """Give keys to the ids that have none: from the delivery that landed first, within it by id.

    `ids` has `entity`, `natural_id`, `landed_at` and `batch_id` (both NULL for the opening
    state). Known ids keep their keys, so it makes no difference if a delivery comes again.
    """
    known = scan(spark, wh, "gold", "star_keys")
    last = {r.entity: r.last for r in known.groupBy("entity").agg(F.max("surrogate_key").alias("last")).collect()}
    first = ids.groupBy("entity", "natural_id").agg(F.min(F.struct("landed_at", "batch_id")).alias("first"))
    new = first.join(known, ["entity", "natural_id"], "left_anti").select("entity", "first.landed_at", "first.batch_id", "natural_id")
    as_number = F.when(F.col("entity") == "customer", F.col("natural_id").cast("bigint")).alias("number")
    new = materialise(new.withColumn("number", as_number), "new-keys")
    keyed = known
    for entity in ENTITIES:
        numbered = number_rows(new.where(F.col("entity") == entity), ["landed_at", "batch_id", "number", "natural_id"], "place")
        key = (F.col("place") + last.get(entity, 0)).alias("surrogate_key")
        keyed = keyed.unionByName(numbered.select("entity", "natural_id", key, F.col("batch_id").alias("first_batch_id")))
    replace_table(keyed, wh, "gold", "star_keys", uuid.uuid4().hex[:12])


def _lines_path(wh: Warehouse) -> str:
    return wh.table_dir("gold", "keyed_lines")


def keyed_lines(spark: SparkSession, wh: Warehouse, waiting_only: bool = False) -> DataFrame:
    """Every stored order line once, with its customer_key and product_key (NULL where unknown)."""
    steps = scan(spark, wh, "gold", "keyed_steps")
    last = steps.agg(F.max("number")).first()[0]
    ddl = f"{KEYED}, customer_key bigint, product_key bigint, step string, waits boolean"
    if last is None:
        return spark.createDataFrame([], ddl).drop("step", "waits")
    stored = spark.read.schema(ddl).parquet(_lines_path(wh)).join(F.broadcast(steps), "step")  # one row per delivery
    current = F.col("waits") & (F.col("number") == last)
    return stored.where(current if waiting_only else ~F.col("waits") | current).drop("step", "number", "waits")


def add_lines(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> None:
    """Store clean order lines with their keys, and complete those that waited.

    A step counts once it is listed, after its files are written, so a stop half-way
    leaves the lines as they were.
    """
    keys = scan(spark, wh, "gold", "star_keys")
    customers, products = (
        keys.where(F.col("entity") == entity).select(F.col("natural_id").alias(f"_{entity}"), F.col("surrogate_key").alias(f"{entity}_key")) for entity in ENTITIES
    )
    waiting = keyed_lines(spark, wh, waiting_only=True).select(*SALES_COLUMNS)
    unkeyed = waiting.unionByName(lines.select(*SALES_COLUMNS))
    keyed = unkeyed.join(customers, F.col("sls_cust_id").cast("string") == F.col("_customer"), "left").join(products, text.key("sls_prd_key") == F.col("_product"), "left")
    lacks = F.col("sls_cust_id").isNotNull() & F.col("customer_key").isNull() | F.col("sls_prd_key").isNotNull() & F.col("product_key").isNull()
    step, steps = uuid.uuid4().hex[:12], scan(spark, wh, "gold", "keyed_steps")
    stored = keyed.select(*SALES_COLUMNS, "customer_key", "product_key", lacks.alias("waits"))
    # A folder for each step. Writing partitions by value would sort all lines of a task first.
    stored.write.parquet(f"{_lines_path(wh)}/step={step}")
    listed = steps.unionByName(spark.createDataFrame([(step, steps.count())], "step string, number int"))
    replace_table(listed, wh, "gold", "keyed_steps", step)


def apply_to_keys(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> None:
    """Take in deliveries: first the new customers and products, then the order lines. Each delivery comes once and whole."""
    files = ParsedFiles(lines)
    landed = lines.groupBy("batch_id").agg(F.min("received_at").alias("landed_at"))
    customers, products = (files.accepted(table).join(landed, "batch_id") for table in ("crm_cust_info", "crm_prd_info"))
    extend_register(spark, wh, entity_ids(customers, products))
    add_lines(spark, wh, split_accepted_sales(files.accepted("crm_sales_details"))[0])


def start_keys(spark: SparkSession, wh: Warehouse, customers: DataFrame, products: DataFrame, sales: DataFrame) -> None:
    """The register and the stored lines over the raw tables, before any delivery."""
    create_tables(spark, wh, "gold", TABLES)
    opening = entity_ids(customers, products).select("*", F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.lit(None).cast("bigint").alias("batch_id"))
    extend_register(spark, wh, opening)
    add_lines(spark, wh, repaired_order_lines(sales))


def lasting_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register after every delivery."""
    wh = Warehouse(fresh_folder(spark, "lasting-keys"))
    start_keys(spark, wh, *[read_table(spark, data_dir, name) for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details")])
    apply_to_keys(spark, wh, read_extract_lines(spark, data_dir))
    return scan(spark, wh, "gold", "star_keys")


# Specification SQL (DuckDB dialect).

_NUMBER = "upper(rtrim(substring(prd_key, 7, length(rtrim(prd_key, ' '))), ' '))"
LASTING_STAR_KEYS_SQL = f"""
WITH landings AS (SELECT batch_id, min(received_at) AS landed FROM extract_lines GROUP BY 1),
ids AS (
  SELECT 'customer' AS entity, cst_id AS number, CAST(cst_id AS VARCHAR) AS natural_id, NULL AS batch_id FROM crm_cust_info
  UNION ALL SELECT 'customer', cst_id, CAST(cst_id AS VARCHAR), batch_id FROM ({BRONZE_SQL["crm_cust_info"]})
  UNION ALL SELECT 'product', NULL, {_NUMBER}, NULL FROM crm_prd_info
  UNION ALL SELECT 'product', NULL, {_NUMBER}, batch_id FROM ({BRONZE_SQL["crm_prd_info"]})),
firsts AS (
  SELECT entity, number, natural_id, ids.batch_id, landed FROM ids LEFT JOIN landings l ON l.batch_id = ids.batch_id WHERE natural_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity, natural_id ORDER BY landed NULLS FIRST, ids.batch_id NULLS FIRST) = 1)
SELECT entity, natural_id, row_number() OVER (PARTITION BY entity ORDER BY landed NULLS FIRST, batch_id NULLS FIRST, number, natural_id) AS surrogate_key,
       CAST(batch_id AS BIGINT) AS first_batch_id
FROM firsts"""
