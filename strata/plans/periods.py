"""Distinct buying customers of any span of months, from one stored summary per month.

A summary is a sketch of the month's customer ids. Sketches merge, so a delivery
updates them without reading earlier order lines, and any period is the union of its
months. Adding the same lines again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.incremental import split_extract_sales
from strata.plans.silver import repaired_order_lines
from strata.settings import fresh_folder
from strata.sources.storage import Warehouse, create_layers, create_tables, replace_table, scan
from strata.sources.tables import read_extract_lines, read_table

SUMMARIES = {"month_customers": "month date, customers binary"}
#: Sketches have 2 ** PRECISION registers; the standard error is about 0.8%.
PRECISION = 14


def update_summaries(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> None:
    """Add clean order lines to the summaries of their months. Lines without an order date belong to none."""
    create_layers(spark, wh)
    create_tables(spark, wh, "gold", SUMMARIES, keep=True)
    month = F.trunc("sls_order_dt", "month").alias("month")
    added = lines.where("sls_order_dt IS NOT NULL").groupBy(month).agg(F.hll_sketch_agg("sls_cust_id", PRECISION).alias("customers"))
    merged = scan(spark, wh, "gold", "month_customers").unionByName(added).groupBy("month").agg(F.hll_union_agg("customers").alias("customers"))
    replace_table(merged, wh, "gold", "month_customers", uuid.uuid4().hex[:12])


def customers_by_period(summaries: DataFrame) -> DataFrame:
    """from_month, to_month and customers_estimate of every period between two months that have order lines.

    The sketches of a period grow month by month from those of the period before, so
    each is merged once for every first month.
    """
    first = summaries.select(F.col("month").alias("from_month"))
    periods = first.join(F.broadcast(summaries), F.col("from_month") <= F.col("month"))  # one row per month on either side
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    union = F.hll_union_agg("customers").over(so_far)
    return periods.select("from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(union).alias("customers_estimate"))


def customers_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates over the order lines of `data_dir` and of every delivery."""
    wh = Warehouse(fresh_folder(spark, "month-customers"))
    update_summaries(spark, wh, repaired_order_lines(read_table(spark, data_dir, "crm_sales_details")))
    update_summaries(spark, wh, split_extract_sales(read_extract_lines(spark, data_dir))[0])
    return customers_by_period(scan(spark, wh, "gold", "month_customers"))
