"""Data-quality audits of the raw, clean and star tables.

Each audit is a small aggregate over one or two scans. ERP match counts are
pre-aggregated by key before joining, so a repeated ERP id never multiplies
customer rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import dates, decode
from strata.functions.amounts import repair_price, repair_sales
from strata.functions.text import key
from strata.operators.numbering import number_rows
from strata.operators.profile import null_profile
from strata.plans.gold import STAR_CTES, star_for
from strata.plans.silver import (
    CLEAN_LAYER_CTES,
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_order_lines,
    clean_products,
    clean_categories,
)
from strata.settings import STANDARD_AS_OF
from strata.sources.schemas import BRONZE_DDL, RAW_TABLES, column_names
from strata.sources.tables import read_extract_lines, read_raw_tables, read_table


def null_profiles(raw: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name in RAW_TABLES:
        p = null_profile(raw[name], name)
        out = p if out is None else out.unionByName(p)
    return out


# Decoded columns: (table, column, decoder applied to the raw value).
AUDITED_CODES = (
    ("crm_cust_info", "cst_marital_status", decode.decode_marital_status),
    ("crm_cust_info", "cst_gndr", decode.decode_crm_gender),
    ("crm_prd_info", "prd_line", decode.decode_product_line),
    ("erp_cust_az12", "gen", decode.decode_erp_gender),
    ("erp_loc_a101", "cntry", decode.standardize_country),
)


def code_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw code value with its decoded form and row count; decoding runs after grouping."""
    out = None
    for table, column, decoder in AUDITED_CODES:
        counts = raw[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        part = counts.select(
            F.lit(f"{table}.{column}").alias("column_name"),
            "raw_value",
            decoder(F.col("raw_value")).alias("decoded"),
            "rows",
        )
        out = part if out is None else out.unionByName(part)
    return out


def repeated_customer_ids(customers: DataFrame) -> DataFrame:
    """Ids with two or more raw records, their distinct records and newest create date."""
    columns = customers.columns
    copies = customers.where(F.col("cst_id").isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy("cst_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("records"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_records"),
            F.max("cst_create_date").alias("newest_create_date"),
        )
        .where(F.col("records") >= 2)
    )


def repair_counts(order_lines: DataFrame) -> DataFrame:
    """Lines by which amount repairs changed them, with raw and repaired sales totals."""
    repaired = order_lines.select(
        F.col("sls_sales").alias("raw"),
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("clean"),
        (~F.col("sls_price").eqNullSafe(repair_price("sls_sales", "sls_quantity", "sls_price"))).alias("price_repaired"),
    ).withColumn("sales_repaired", ~F.col("raw").eqNullSafe(F.col("clean")))
    return repaired.groupBy("sales_repaired", "price_repaired").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("raw").cast("bigint").alias("raw_sales"),
        F.sum("clean").cast("bigint").alias("clean_sales"),
    )


def date_quality(order_lines: DataFrame) -> DataFrame:
    """Per integer date column: rows, NULLs, malformed values and dates before the order date."""
    names = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    parsed = {c: dates.parse_int_date(c, on_invalid="null") for c in names}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(names):
        before = F.lit(False) if c == "sls_order_dt" else F.coalesce(parsed[c] < parsed["sls_order_dt"], F.lit(False))
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"null{i}"),
            F.count(F.when(F.col(c).isNotNull() & parsed[c].isNull(), 1)).alias(f"bad{i}"),
            F.count(F.when(before, 1)).alias(f"before{i}"),
        ]
    counts = order_lines.agg(*aggs)
    stacked = ", ".join(f"'{c}', null{i}, bad{i}, before{i}" for i, c in enumerate(names))
    return counts.select(
        F.expr(f"stack({len(names)}, {stacked}) as (column_name, null_raw, malformed, before_order)"), "rows"
    ).select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("null_raw").cast("bigint"),
        F.col("malformed").cast("bigint"),
        F.col("before_order").cast("bigint"),
    )


def unmatched_keys(order_lines: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Raw product numbers and customer ids of clean order lines with no dimension row."""
    products = dim_products.select(key("product_number").alias("_k")).distinct()
    customers = dim_customers.select(F.col("customer_id").alias("_k")).distinct()
    no_product = order_lines.join(products, key("sls_prd_key") == F.col("_k"), "left_anti").select(
        F.lit("product").alias("missing"), F.col("sls_prd_key").alias("raw_key")
    )
    no_customer = order_lines.join(customers, F.col("sls_cust_id") == F.col("_k"), "left_anti").select(
        F.lit("customer").alias("missing"), F.col("sls_cust_id").cast("string").alias("raw_key")
    )
    return (
        no_product.unionByName(no_customer)
        .groupBy("missing", "raw_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def _erp_matches(erp: DataFrame, name: str) -> DataFrame:
    return erp.groupBy(key("cid").alias("_k")).agg(F.count(F.lit(1)).alias(name))


def erp_alignment(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    demo = _erp_matches(demographics, "_demo")
    loc = _erp_matches(locations, "_loc")
    keyed = customers.select(key("cst_key").alias("_k"))
    joined = keyed.join(demo, "_k", "left").join(loc, "_k", "left")
    return (
        joined.select(
            F.col("_demo").isNotNull().alias("has_demographics"),
            F.col("_loc").isNotNull().alias("has_location"),
            (F.coalesce("_demo", F.lit(0)) + F.coalesce("_loc", F.lit(0))).alias("_rows"),
        )
        .groupBy("has_demographics", "has_location")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"), F.sum("_rows").cast("bigint").alias("erp_rows"))
    )


def erp_orphans(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    known = customers.select(key("cst_key").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    out = None
    for name, erp in (("erp_cust_az12", demographics), ("erp_loc_a101", locations)):
        part = (
            erp.join(known, key("cid") == F.col("_k"), "left_anti")
            .groupBy("cid")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(name).alias("table_name"), "cid", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def version_anomalies(products: DataFrame) -> DataFrame:
    groups = products.groupBy(key("prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count(F.when(F.col("prd_end_dt").isNull(), 1)).cast("bigint").alias("open_versions"),
        F.count(F.when(F.col("prd_end_dt") < F.col("prd_start_dt"), 1)).cast("bigint").alias("end_before_start"),
        F.count(F.when(F.col("prd_start_dt").isNull(), 1)).cast("bigint").alias("null_starts"),
    )
    return groups.where((F.col("open_versions") != 1) | (F.col("end_before_start") > 0) | (F.col("null_starts") > 0))


def orphan_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    ids = categories.select(key("id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (
        products.join(ids, key("cat_id") == F.col("_k"), "left_anti")
        .groupBy("cat_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("product_rows"),
            F.count(F.when(F.col("prd_end_dt").isNull(), 1)).cast("bigint").alias("open_rows"),
        )
    )


def reconcile(order_lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Clean lines against fact rows, in one aggregate over both (tagged and unioned)."""
    sales = order_lines.select(
        F.lit(True).alias("_sales_row"), F.col("sls_sales").alias("_amount"),
        F.lit(False).alias("_no_product"), F.lit(False).alias("_no_customer"),
    )
    facts = fact.select(
        F.lit(False).alias("_sales_row"), F.col("sales").alias("_amount"),
        F.col("product_key").isNull().alias("_no_product"), F.col("customer_key").isNull().alias("_no_customer"),
    )
    is_sales = F.col("_sales_row")
    totals = sales.unionByName(facts).agg(
        F.count(F.when(is_sales, 1)).cast("bigint").alias("sales_rows"),
        F.count(F.when(~is_sales, 1)).cast("bigint").alias("fact_rows"),
        F.sum(F.when(is_sales, F.col("_amount"))).cast("bigint").alias("sales_total"),
        F.sum(F.when(~is_sales, F.col("_amount"))).cast("bigint").alias("fact_total"),
        F.count(F.when(F.col("_no_product"), 1)).cast("bigint").alias("no_product"),
        F.count(F.when(F.col("_no_customer"), 1)).cast("bigint").alias("no_customer"),
    )
    return totals.withColumn("multiplied_rows", (F.col("fact_rows") - F.col("sales_rows")).cast("bigint"))


def gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    known = F.col("cst_gndr").isin("Male", "Female") & F.col("gen").isin("Male", "Female")
    demo = demographics.select(F.col("cid"), F.col("gen"))
    return (
        customers.join(demo, key("cst_key") == key("cid"), "inner")
        .where(known & (F.col("cst_gndr") != F.col("gen")))
        .select(
            F.col("cst_id").alias("customer_id"),
            F.col("cst_key").alias("customer_number"),
            F.col("cst_gndr").alias("crm_gender"),
            F.col("gen").alias("erp_gender"),
        )
    )


def late_batches(lines: DataFrame) -> DataFrame:
    """Batches overtaken by a batch with a greater id that landed strictly earlier.

    Batches are ranked by id. A greater rank has the same leading binary digits
    as a smaller one, then a 1 where that has a 0. So for every digit, batches are
    grouped by the digits before it, and each batch with a 0 counts the earlier
    landings with a 1. That takes one row per batch and digit whatever the order of
    landing. The groups hold one narrow row for each delivery, never its lines.
    """
    batches = lines.groupBy("batch_id").agg(
        F.min("received_at").alias("landed_at"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    ranked = number_rows(batches, ["batch_id"], "_rank")
    digits = F.explode(F.sequence(F.lit(0), F.length(F.bin(F.lit(ranked.count()))) - 1))
    split = ranked.select("*", digits.alias("_digit")).withColumns({
        "_before": F.expr("shiftright(_rank, _digit + 1)"),
        "_one": F.expr("shiftright(_rank, _digit) & 1"),
        "_micros": F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("landed_at")),
    })
    earlier = Window.partitionBy("_digit", "_before").orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    return (
        split.withColumn("_overtaking", F.sum("_one").over(earlier))
        .where("_one = 0")
        .groupBy("batch_id", "landed_at", "lines")
        .agg(F.sum("_overtaking").cast("bigint").alias("overtaken_by"))
        .where("overtaken_by > 0")
        .select("batch_id", "landed_at", "overtaken_by", "lines")
    )


# Queries over a data folder.


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profiles(read_raw_tables(spark, data_dir))


def code_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_values(read_raw_tables(spark, data_dir))


def duplicate_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_customer_ids(read_table(spark, data_dir, "crm_cust_info"))


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_counts(read_table(spark, data_dir, "crm_sales_details"))


def sales_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_quality(read_table(spark, data_dir, "crm_sales_details"))


def unmatched_fact_keys(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    star = star_for(spark, data_dir, as_of)
    lines = clean_order_lines(read_table(spark, data_dir, "crm_sales_details"), as_of)
    return unmatched_keys(lines, star.products, star.customers)


def crm_erp_alignment(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return erp_alignment(
        clean_customers(read_table(spark, data_dir, "crm_cust_info"), as_of),
        clean_demographics(read_table(spark, data_dir, "erp_cust_az12"), as_of),
        clean_locations(read_table(spark, data_dir, "erp_loc_a101"), as_of),
    )


def erp_ids_without_customer(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return erp_orphans(
        clean_customers(read_table(spark, data_dir, "crm_cust_info"), as_of),
        clean_demographics(read_table(spark, data_dir, "erp_cust_az12"), as_of),
        clean_locations(read_table(spark, data_dir, "erp_loc_a101"), as_of),
    )


def product_version_anomalies(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return version_anomalies(clean_products(read_table(spark, data_dir, "crm_prd_info"), as_of))


def category_orphans(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return orphan_categories(
        clean_products(read_table(spark, data_dir, "crm_prd_info"), as_of),
        clean_categories(read_table(spark, data_dir, "erp_px_cat_g1v2"), as_of),
    )


def fact_reconciliation(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    star = star_for(spark, data_dir, as_of)
    return reconcile(clean_order_lines(read_table(spark, data_dir, "crm_sales_details"), as_of), star.fact)


def customer_gender_conflicts(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return gender_conflicts(
        clean_customers(read_table(spark, data_dir, "crm_cust_info"), as_of),
        clean_demographics(read_table(spark, data_dir, "erp_cust_az12"), as_of),
    )


def late_extract_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_batches(read_extract_lines(spark, data_dir))


# Specification SQL (DuckDB dialect) for the audits at the standard load time.


RAW_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls FROM {t}"
    for t in RAW_TABLES
    for c in column_names(BRONZE_DDL[t])
)

_DECODED_SQL = {
    "crm_cust_info.cst_marital_status":
        "CASE upper(trim(v, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END",
    "crm_cust_info.cst_gndr": "CASE upper(trim(v, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END",
    "crm_prd_info.prd_line": "CASE upper(trim(v, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' "
    "WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END",
    "erp_cust_az12.gen": "CASE WHEN upper(trim(v, ' ')) IN ('F', 'FEMALE') THEN 'Female' "
    "WHEN upper(trim(v, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END",
    "erp_loc_a101.cntry": "CASE WHEN v IS NULL OR trim(v, ' ') = '' THEN 'n/a' WHEN upper(trim(v, ' ')) = 'DE' "
    "THEN 'Germany' WHEN upper(trim(v, ' ')) IN ('US', 'USA') THEN 'United States' ELSE v END",
}

CODE_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, v AS raw_value, {decoded} AS decoded, count(*) AS rows "
    f"FROM (SELECT {name.split('.')[1]} AS v FROM {name.split('.')[0]}) t GROUP BY v"
    for name, decoded in _DECODED_SQL.items()
)

DUPLICATE_CUSTOMER_RECORDS_SQL = """
SELECT cst_id, sum(n)::BIGINT AS records, count(*) AS distinct_records, max(cst_create_date) AS newest_create_date
FROM (SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
             count(*) AS n
      FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY ALL) copies
GROUP BY cst_id HAVING sum(n) >= 2"""

SALES_REPAIR_AUDIT_SQL = """
WITH repaired AS (
  SELECT sls_sales AS raw,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS clean,
         sls_price AS raw_price,
         CASE WHEN sls_price IS NULL OR sls_price <= 0
              THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS clean_price
  FROM crm_sales_details)
SELECT raw IS DISTINCT FROM clean AS sales_repaired, raw_price IS DISTINCT FROM clean_price AS price_repaired,
       count(*) AS lines, CAST(sum(raw) AS BIGINT) AS raw_sales, CAST(sum(clean) AS BIGINT) AS clean_sales
FROM repaired GROUP BY 1, 2"""


def _sql_try_int_date(c: str) -> str:
    return (
        f"CASE WHEN {c} > 0 AND length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


SALES_DATE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_raw, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_sql_try_int_date(c)}) IS NULL) AS malformed, "
    + (
        "CAST(0 AS BIGINT) AS before_order"
        if c == "sls_order_dt"
        else f"count(*) FILTER (WHERE ({_sql_try_int_date(c)}) < ({_sql_try_int_date('sls_order_dt')})) AS before_order"
    )
    + " FROM crm_sales_details"
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
)

UNMATCHED_FACT_KEYS_SQL = f"""WITH {STAR_CTES}
SELECT 'product' AS missing, sls_prd_key AS raw_key, count(*) AS lines FROM clean_order_lines s
WHERE NOT EXISTS (SELECT 1 FROM dim_products p
                  WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
GROUP BY 2
UNION ALL
SELECT 'customer', CAST(sls_cust_id AS VARCHAR), count(*) FROM clean_order_lines s
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)
GROUP BY 2"""

CRM_ERP_ALIGNMENT_SQL = f"""WITH {CLEAN_LAYER_CTES},
counted AS (
  SELECT (SELECT count(*) FROM clean_demographics d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))
           AS demo,
         (SELECT count(*) FROM clean_locations l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))
           AS loc
  FROM clean_customers c)
SELECT demo > 0 AS has_demographics, loc > 0 AS has_location, count(*) AS customers,
       CAST(sum(demo + loc) AS BIGINT) AS erp_rows
FROM counted GROUP BY 1, 2"""

ERP_IDS_WITHOUT_CUSTOMER_SQL = f"""WITH {CLEAN_LAYER_CTES}
SELECT 'erp_cust_az12' AS table_name, cid, count(*) AS rows FROM clean_demographics d
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' ')))
GROUP BY cid
UNION ALL
SELECT 'erp_loc_a101', cid, count(*) FROM clean_locations l
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
GROUP BY cid"""

PRODUCT_VERSION_ANOMALIES_SQL = f"""WITH {CLEAN_LAYER_CTES},
groups AS (
  SELECT upper(rtrim(prd_key, ' ')) AS product_number, count(*) AS versions,
         count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions,
         count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS end_before_start,
         count(*) FILTER (WHERE prd_start_dt IS NULL) AS null_starts
  FROM clean_products GROUP BY 1)
SELECT * FROM groups WHERE open_versions <> 1 OR end_before_start > 0 OR null_starts > 0"""

CATEGORY_ORPHANS_SQL = f"""WITH {CLEAN_LAYER_CTES}
SELECT cat_id, count(*) AS product_rows, count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_rows
FROM clean_products p
WHERE NOT EXISTS (SELECT 1 FROM clean_categories c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
GROUP BY cat_id"""

FACT_RECONCILIATION_SQL = f"""WITH {STAR_CTES},
s AS (SELECT count(*) AS sales_rows, CAST(sum(sls_sales) AS BIGINT) AS sales_total FROM clean_order_lines),
f AS (SELECT count(*) AS fact_rows, CAST(sum(sales) AS BIGINT) AS fact_total,
             count(*) FILTER (WHERE product_key IS NULL) AS no_product,
             count(*) FILTER (WHERE customer_key IS NULL) AS no_customer FROM fact_sales)
SELECT sales_rows, fact_rows, sales_total, fact_total, no_product, no_customer,
       CAST(fact_rows - sales_rows AS BIGINT) AS multiplied_rows
FROM s, f"""

CUSTOMER_GENDER_CONFLICTS_SQL = f"""WITH {CLEAN_LAYER_CTES}
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM clean_customers c JOIN clean_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
WHERE c.cst_gndr IN ('Male', 'Female') AND d.gen IN ('Male', 'Female') AND c.cst_gndr <> d.gen"""

LATE_EXTRACT_BATCHES_SQL = """
WITH b AS (SELECT batch_id, min(received_at) AS landed_at, count(*) AS lines FROM extract_lines GROUP BY 1)
SELECT x.batch_id, x.landed_at, count(*) AS overtaken_by, x.lines
FROM b x JOIN b y ON y.batch_id > x.batch_id AND y.landed_at < x.landed_at
GROUP BY x.batch_id, x.landed_at, x.lines"""
