"""Clean (silver) tables: one function per raw table, each DataFrame to DataFrame.

Each clean table is a single projection of its raw table; only customers
(newest record per id) and products (end date from the next version) need a
keyed window, hence one shuffle each. Every row carries the run's load time
`dwh_create_date` = as_of.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import amounts, dates, decode, text
from strata.operators.columns import drop_null_keys
from strata.operators.dedup import latest_per_key
from strata.operators.ordering import ascending_nulls_first
from strata.operators.versions import derive_end
from strata.settings import STANDARD_AS_OF, fresh_folder
from strata.sources.schemas import RAW_TABLES
from strata.sources.storage import Warehouse, create_layers, replace_table, scan
from strata.sources.tables import read_raw_tables, read_table


def _stamp(as_of: _dt.datetime):
    return dates.load_time(as_of).alias("dwh_create_date")


def clean_customers(raw: DataFrame, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """One row per non-NULL cst_id: the newest record, names trimmed, codes decoded.

    Newest is the greatest cst_create_date (NULL lowest); ties go to the row
    smallest in cst_key, names, marital status, gender (NULL first).
    """
    order = [F.col("cst_create_date").desc_nulls_last()] + ascending_nulls_first(
        ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    )
    latest = latest_per_key(drop_null_keys(raw, "cst_id"), "cst_id", order)
    return latest.select(
        "cst_id",
        "cst_key",
        text.trim_spaces("cst_firstname").alias("cst_firstname"),
        text.trim_spaces("cst_lastname").alias("cst_lastname"),
        decode.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        _stamp(as_of),
    )


def decoded_products(raw: DataFrame) -> DataFrame:
    """Product history without the load stamp: key split, cost defaulted, line decoded.

    Versions are grouped by the raw key compared as upper-case without
    trailing spaces (so a product that changed category forms two groups),
    ordered by start (NULL first) and then every other raw column; each
    version ends 24 hours before the next one starts. The source end date
    is ignored.
    """
    order = ["prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    versions = derive_end(raw, text.key("prd_key"), "prd_start_dt", order, "_derived_end")
    return versions.select(
        "prd_id",
        text.extract_category_id("prd_key").alias("cat_id"),
        text.extract_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        amounts.default_cost("prd_cost").alias("prd_cost"),
        decode.decode_product_line("prd_line").alias("prd_line"),
        "prd_start_dt",
        F.col("_derived_end").alias("prd_end_dt"),
    )


def clean_products(raw: DataFrame, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """Clean product version history; every raw row is kept."""
    return decoded_products(raw).select("*", _stamp(as_of))


def repaired_order_lines(raw: DataFrame, on_invalid: str = "raise") -> DataFrame:
    """Order lines with parsed dates and repaired amounts, without the load stamp.

    Both repairs read the raw row in the same projection. An 8-digit date
    that is no calendar date raises, or gives NULL with on_invalid='null'.
    """
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        dates.parse_int_date("sls_order_dt", on_invalid).alias("sls_order_dt"),
        dates.parse_int_date("sls_ship_dt", on_invalid).alias("sls_ship_dt"),
        dates.parse_int_date("sls_due_dt", on_invalid).alias("sls_due_dt"),
        amounts.repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        amounts.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def clean_order_lines(raw: DataFrame, as_of: _dt.datetime = STANDARD_AS_OF, on_invalid: str = "raise") -> DataFrame:
    """Repaired order lines; every raw row is kept, repeats included. Map-only."""
    return repaired_order_lines(raw, on_invalid).select("*", _stamp(as_of))


def clean_demographics(raw: DataFrame, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """ERP demographics: 'NAS' prefix removed, future birth dates blanked, gender unified."""
    return raw.select(
        text.strip_id_prefix("cid").alias("cid"),
        dates.null_future_date("bdate", as_of).alias("bdate"),
        decode.decode_erp_gender("gen").alias("gen"),
        _stamp(as_of),
    )


def clean_locations(raw: DataFrame, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """ERP locations: dashes removed from ids, country codes spelled out."""
    return raw.select(
        text.strip_id_separators("cid").alias("cid"),
        decode.standardize_country("cntry").alias("cntry"),
        _stamp(as_of),
    )


def clean_categories(raw: DataFrame, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """Categories copied unchanged with the load stamp."""
    return raw.select("id", "cat", "subcat", "maintenance", _stamp(as_of))


CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_order_lines,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


def clean_layer(raw: dict[str, DataFrame], as_of: _dt.datetime = STANDARD_AS_OF) -> dict[str, DataFrame]:
    """All six clean tables from the six raw tables, stamped with one as_of."""
    return {name: CLEANERS[name](raw[name], as_of) for name in RAW_TABLES}


def load_clean_table(spark: SparkSession, data_dir: str, name: str, as_of: _dt.datetime) -> DataFrame:
    """Clean one raw table, store it as a new clean table and return the stored rows."""
    wh = Warehouse(fresh_folder(spark, name))
    create_layers(spark, wh)
    clean = CLEANERS[name](read_table(spark, data_dir, name), as_of)
    replace_table(clean, wh, "silver", name, uuid.uuid4().hex[:12])
    return scan(spark, wh, "silver", name)


# Queries over a data folder: each reads its raw table, stores the clean table and returns it.


def silver_crm_cust_info(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return load_clean_table(spark, data_dir, "crm_cust_info", as_of)


def silver_crm_prd_info(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return load_clean_table(spark, data_dir, "crm_prd_info", as_of)


def silver_crm_sales_details(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return load_clean_table(spark, data_dir, "crm_sales_details", as_of)


def silver_erp_cust_az12(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return load_clean_table(spark, data_dir, "erp_cust_az12", as_of)


def silver_erp_loc_a101(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return load_clean_table(spark, data_dir, "erp_loc_a101", as_of)


def silver_erp_px_cat_g1v2(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return load_clean_table(spark, data_dir, "erp_px_cat_g1v2", as_of)


def read_clean_layer(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> dict[str, DataFrame]:
    """The clean layer over the raw tables of `data_dir`."""
    return clean_layer(read_raw_tables(spark, data_dir), as_of)


# Specification SQL (DuckDB dialect) for the clean tables at the standard load
# time, over the raw tables registered under their own names. Tests compare
# the DataFrame jobs with these.

STANDARD_AS_OF_SQL = "TIMESTAMP '2025-01-01 00:00:00'"

CLEAN_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       {STANDARD_AS_OF_SQL} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                    cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
WHERE rn = 1
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT prd_id,
       replace(substring(trim(prd_key, ' '), 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7, length(rtrim(prd_key, ' '))) AS prd_key,
       prd_nm,
       CAST(coalesce(prd_cost, 0) AS DECIMAL(10,2)) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       prd_start_dt,
       lead(prd_start_dt) OVER (
         PARTITION BY upper(rtrim(prd_key, ' '))
         ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
                  prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST) - INTERVAL 24 HOURS AS prd_end_dt,
       {STANDARD_AS_OF_SQL} AS dwh_create_date
FROM crm_prd_info
"""


def _sql_int_date(c: str) -> str:
    return (
        f"CASE WHEN {c} > 0 AND length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END AS {c}"
    )


CLEAN_ORDER_LINES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_sql_int_date('sls_order_dt')},
       {_sql_int_date('sls_ship_dt')},
       {_sql_int_date('sls_due_dt')},
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price,
       {STANDARD_AS_OF_SQL} AS dwh_create_date
FROM crm_sales_details
"""

CLEAN_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN CAST(bdate AS TIMESTAMP) > {STANDARD_AS_OF_SQL} THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen,
       {STANDARD_AS_OF_SQL} AS dwh_create_date
FROM erp_cust_az12
"""

CLEAN_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE cntry END AS cntry,
       {STANDARD_AS_OF_SQL} AS dwh_create_date
FROM erp_loc_a101
"""

CLEAN_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {STANDARD_AS_OF_SQL} AS dwh_create_date FROM erp_px_cat_g1v2
"""

CLEAN_LAYER_CTES = f"""
clean_customers AS ({CLEAN_CUSTOMERS_SQL}),
clean_products AS ({CLEAN_PRODUCTS_SQL}),
clean_order_lines AS ({CLEAN_ORDER_LINES_SQL}),
clean_demographics AS ({CLEAN_DEMOGRAPHICS_SQL}),
clean_locations AS ({CLEAN_LOCATIONS_SQL}),
clean_categories AS ({CLEAN_CATEGORIES_SQL})
"""
