"""Reports on how customers, products and closed months changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import amounts, decode, text
from strata.plans.incremental import ALL_CUSTOMER_ROWS_SQL, APPEND_SALES_FROM_EXTRACTS_SQL, CUSTOMER_COLUMNS, split_extract_sales
from strata.plans.silver import CLEAN_CUSTOMERS_SQL, CLEAN_ORDER_LINES_SQL, CLEAN_PRODUCTS_SQL, repaired_order_lines
from strata.sources.extracts import bronze_from_extracts
from strata.sources.tables import read_extract_lines, read_table

SALES_FILE = "source_crm/sales_details.csv"


def customer_versions(records: DataFrame) -> DataFrame:
    """Every version of each customer's clean record, with the dates it was valid.

    Of records with the same customer and date one counts, chosen by an
    aggregate that combines before the shuffle. A customer then has one row a day
    at most, so the window over a customer's history stays small.
    """
    details = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    daily = records.where(F.col("cst_id").isNotNull()).groupBy("cst_id", "cst_create_date").agg(F.min(F.struct(*details)).alias("r"))
    clean = daily.select(
        F.col("cst_id").alias("customer_id"),
        F.struct(
            F.col("r.cst_key").alias("customer_number"),
            text.trim_spaces("r.cst_firstname").alias("first_name"),
            text.trim_spaces("r.cst_lastname").alias("last_name"),
            decode.decode_marital_status("r.cst_marital_status").alias("marital_status"),
            decode.decode_crm_gender("r.cst_gndr").alias("gender"),
        ).alias("record"),
        F.col("cst_create_date").alias("valid_from"),
    )
    by_date = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    changes = clean.withColumn("before", F.lag("record").over(by_date)).where(~F.col("record").eqNullSafe(F.col("before")))
    return changes.select(
        "customer_id",
        F.row_number().over(by_date).alias("version"),
        "record.*",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(by_date), 1).alias("valid_to"),
    )


def lines_at_version(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Clean order lines with the product version in force on their order date, its cost and the margin.

    `products` are raw versions. Those of one product that start on the same day
    are reduced to the one that wins, which stays in force until the next such day. The periods of a
    product don't overlap, so the join never repeats a line.
    """
    winner = F.max(F.struct("prd_start_dt", "prd_id", "cat_id", "prd_cost")).alias("version")
    starts = (
        products.where(F.col("prd_start_dt").isNotNull())
        .select(
            text.key(text.extract_product_number("prd_key")).alias("product"),
            F.col("prd_start_dt").cast("date").alias("since"),
            "prd_start_dt",
            "prd_id",
            text.extract_category_id("prd_key").alias("cat_id"),
            amounts.default_cost("prd_cost").alias("prd_cost"),
        )
        .groupBy("product", "since")
        .agg(winner)
    )
    periods = starts.withColumn("until", F.lead("since").over(Window.partitionBy("product").orderBy("since")))
    order_date = F.col("sls_order_dt")
    in_force = (F.col("since") <= order_date) & (F.col("until").isNull() | (order_date < F.col("until")))
    cost = F.col("version.prd_cost")
    return order_lines.join(periods, (text.key("sls_prd_key") == F.col("product")) & in_force, "left").select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        order_date.alias("order_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales"),
        F.col("version.prd_id").alias("product_id"),
        F.col("version.cat_id").alias("category_id"),
        cost.alias("unit_cost"),
        (F.col("sls_sales") - F.col("sls_quantity") * cost).cast("decimal(38,2)").alias("margin"),
    )


def month_restatements(opening: DataFrame, added: DataFrame, landings: DataFrame) -> DataFrame:
    """Months that a delivery changed after they had ended, with their sales before and after.

    `opening` and `added` are clean order lines, the latter with their batch_id;
    `landings` has the time `landed_at` of each batch. Lines are summed by month
    first, so the running totals see one row for each delivery and month.
    """
    month = F.trunc("sls_order_dt", "month").alias("month")
    sales = F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint")
    dated = F.col("sls_order_dt").isNotNull()
    at_first = opening.where(dated).groupBy(month).agg(sales.alias("opening_sales"))
    changes = added.where(dated).groupBy("batch_id", month).agg(F.count(F.lit(1)).alias("order_lines"), sales.alias("added_sales"))
    earlier = Window.partitionBy("month").orderBy("landed_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce("opening_sales", F.lit(0)) + F.coalesce(F.sum("added_sales").over(earlier), F.lit(0))
    return (
        changes.join(landings, "batch_id")
        .join(at_first, "month", "left")
        .withColumn("sales_before", before)
        .where(F.col("month") < F.trunc(F.col("landed_at").cast("date"), "month"))
        .select("batch_id", "month", "order_lines", "added_sales", "sales_before", (F.col("sales_before") + F.col("added_sales")).alias("sales_after"))
    )


# Queries over a data folder.


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    delivered = bronze_from_extracts(read_extract_lines(spark, data_dir), "crm_cust_info")
    return customer_versions(read_table(spark, data_dir, "crm_cust_info").select(*CUSTOMER_COLUMNS).unionByName(delivered.select(*CUSTOMER_COLUMNS)))


def sales_at_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = repaired_order_lines(read_table(spark, data_dir, "crm_sales_details"))
    return lines_at_version(lines, read_table(spark, data_dir, "crm_prd_info"))


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_extract_lines(spark, data_dir)
    landings = lines.where(F.col("source") == SALES_FILE).groupBy("batch_id").agg(F.min("received_at").alias("landed_at"))
    opening = repaired_order_lines(read_table(spark, data_dir, "crm_sales_details"))
    return month_restatements(opening, split_extract_sales(lines)[0], landings)


# Specification SQL (DuckDB dialect).

_DAILY_CUSTOMERS = CLEAN_CUSTOMERS_SQL.replace("PARTITION BY cst_id", "PARTITION BY cst_id, cst_create_date").replace(
    "FROM crm_cust_info", f"FROM {ALL_CUSTOMER_ROWS_SQL} all_rows"
)
DIM_CUSTOMERS_HISTORY_SQL = f"""
WITH daily AS ({_DAILY_CUSTOMERS}),
compared AS (
  SELECT *, lag(cst_id) OVER w IS NULL OR cst_key IS DISTINCT FROM lag(cst_key) OVER w
            OR cst_firstname IS DISTINCT FROM lag(cst_firstname) OVER w OR cst_lastname IS DISTINCT FROM lag(cst_lastname) OVER w
            OR cst_marital_status <> lag(cst_marital_status) OVER w OR cst_gndr <> lag(cst_gndr) OVER w AS changed
  FROM daily WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST))
SELECT cst_id AS customer_id, CAST(row_number() OVER w AS INTEGER) AS version, cst_key AS customer_number,
       cst_firstname AS first_name, cst_lastname AS last_name, cst_marital_status AS marital_status, cst_gndr AS gender,
       cst_create_date AS valid_from, lead(cst_create_date) OVER w - 1 AS valid_to
FROM compared WHERE changed WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST)"""

SALES_AT_PRODUCT_VERSION_SQL = f"""
WITH lines AS (SELECT *, row_number() OVER () AS line FROM ({CLEAN_ORDER_LINES_SQL})),
ranked AS (
  SELECT l.*, v.prd_id, v.cat_id, v.prd_cost, row_number() OVER (
           PARTITION BY line ORDER BY v.prd_start_dt DESC NULLS LAST, v.prd_id DESC NULLS LAST,
                                      v.cat_id DESC NULLS LAST, v.prd_cost DESC NULLS LAST) AS place
  FROM lines l LEFT JOIN ({CLEAN_PRODUCTS_SQL}) v
    ON upper(rtrim(v.prd_key, ' ')) = upper(rtrim(l.sls_prd_key, ' ')) AND CAST(v.prd_start_dt AS DATE) <= l.sls_order_dt)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date, sls_quantity AS quantity,
       sls_sales AS sales, prd_id AS product_id, cat_id AS category_id, prd_cost AS unit_cost,
       CAST(sls_sales - sls_quantity * prd_cost AS DECIMAL(38,2)) AS margin
FROM ranked WHERE place = 1"""

RESTATED_MONTHS_SQL = f"""
WITH opening AS (
  SELECT date_trunc('month', sls_order_dt) AS month, sum(sls_sales) AS sales FROM ({CLEAN_ORDER_LINES_SQL}) GROUP BY 1),
landings AS (SELECT batch_id, min(received_at) AS landed FROM extract_lines WHERE source = '{SALES_FILE}' GROUP BY 1),
changes AS (
  SELECT a.batch_id, landed, date_trunc('month', sls_order_dt) AS month, count(*) AS order_lines, coalesce(sum(sls_sales), 0) AS added
  FROM ({APPEND_SALES_FROM_EXTRACTS_SQL}) a JOIN landings l ON l.batch_id = a.batch_id WHERE sls_order_dt IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT c.*, coalesce((SELECT sum(o.sales) FROM opening o WHERE o.month = c.month), 0)
              + coalesce((SELECT sum(e.added) FROM changes e WHERE e.month = c.month
                            AND (e.landed < c.landed OR e.landed = c.landed AND e.batch_id < c.batch_id)), 0) AS before
  FROM changes c)
SELECT batch_id, CAST(month AS DATE) AS month, order_lines, CAST(added AS BIGINT) AS added_sales,
       CAST(before AS BIGINT) AS sales_before, CAST(before + added AS BIGINT) AS sales_after
FROM sums WHERE month < date_trunc('month', landed)"""
