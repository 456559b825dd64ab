"""ERP rows that belong to no customer, with the customers their id may have been meant for.

An ERP id with one typing error loses a customer's birth date, gender or country. The customer
meant is one whose number is one error away and who has no row of their own in that ERP table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import key
from strata.operators.edits import one_error_apart
from strata.plans.silver import CLEAN_LAYER_CTES, clean_customers, clean_demographics, clean_locations
from strata.settings import STANDARD_AS_OF
from strata.sources.tables import read_table


def likely_customers(customers: DataFrame, erp: DataFrame) -> DataFrame:
    """(`erp_id`, `customer_number`, `candidates`) for the ids in `erp` that no customer has.

    Ids are compared in upper case without trailing spaces. `candidates` counts the customers that
    an id may have been meant for: with one, the row can be corrected; with more, someone must look.
    """
    numbers, ids = (rows.select(key(column).alias("id")).where("id IS NOT NULL").distinct() for rows, column in ((customers, "cst_key"), (erp, "cid")))
    pairs = one_error_apart(ids.join(numbers, "id", "left_anti"), numbers.join(ids, "id", "left_anti"))
    counted = pairs.groupBy("left").agg(F.count(F.lit(1)).alias("candidates"), F.collect_list("right").alias("numbers"))
    return counted.select(F.col("left").alias("erp_id"), F.explode("numbers").alias("customer_number"), "candidates")


def mistyped_erp_ids(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """Ids of both ERP tables with the customers they may have been meant for."""
    customers = clean_customers(read_table(spark, data_dir, "crm_cust_info"), as_of)
    found = [
        likely_customers(customers, clean(read_table(spark, data_dir, name), as_of)).select(F.lit(name).alias("table_name"), "*")
        for name, clean in (("erp_cust_az12", clean_demographics), ("erp_loc_a101", clean_locations))
    ]
    return found[0].unionByName(found[1])


# Specification SQL (DuckDB dialect): all pairs by edit distance, which counts a swap as one error.

MISTYPED_ERP_IDS_SQL = f"""WITH {CLEAN_LAYER_CTES},
numbers AS (SELECT DISTINCT upper(rtrim(cst_key, ' ')) AS id FROM clean_customers WHERE cst_key IS NOT NULL),
erp AS (SELECT DISTINCT 'erp_cust_az12' AS table_name, upper(rtrim(cid, ' ')) AS id FROM clean_demographics WHERE cid IS NOT NULL
        UNION ALL SELECT DISTINCT 'erp_loc_a101', upper(rtrim(cid, ' ')) FROM clean_locations WHERE cid IS NOT NULL)
SELECT e.table_name, e.id AS erp_id, n.id AS customer_number, count(*) OVER (PARTITION BY e.table_name, e.id) AS candidates
FROM erp e JOIN numbers n ON damerau_levenshtein(e.id, n.id) = 1
WHERE e.id NOT IN (SELECT id FROM numbers)
  AND NOT EXISTS (SELECT 1 FROM erp o WHERE o.table_name = e.table_name AND o.id = n.id)"""
