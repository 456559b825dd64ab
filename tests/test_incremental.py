"""Incremental merges equal a full recomputation, whatever the batch order or grouping."""

import os
import random

from pyspark.sql import functions as F

from strata.plans import incremental as inc
from strata.plans import silver
from strata.settings import fresh_folder
from strata.sources.extracts import bronze_from_extracts
from strata.sources.storage import Warehouse
from strata.sources.tables import read_extract_lines, read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_customer_upsert_is_order_free_and_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = read_extract_lines(spark, data_dir)
    raw = read_table(spark, data_dir, "crm_cust_info")
    everything = raw.unionByName(bronze_from_extracts(lines, "crm_cust_info").drop("batch_id", "line_no"))
    expected = silver.clean_customers(everything).drop("dwh_create_date")

    batches = [r.batch_id for r in lines.select("batch_id").distinct().collect()]
    random.Random(7).shuffle(batches)
    wh = Warehouse(fresh_folder(spark, "test-upsert"))
    inc.init_customer_state(spark, wh, raw)
    for b in batches + batches[:2]:  # one at a time, then two batches again
        inc.merge_customer_batches(spark, wh, lines.where(F.col("batch_id") == b))
    _same(inc.current_customers(spark, wh).drop("dwh_create_date"), expected)
    _same(inc.upsert_customers_from_extracts(spark, data_dir), expected)


def test_product_merge_skips_applied_batches(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = read_extract_lines(spark, data_dir)
    raw = read_table(spark, data_dir, "crm_prd_info")
    everything = raw.unionByName(bronze_from_extracts(lines, "crm_prd_info").drop("batch_id", "line_no"))
    expected = silver.decoded_products(everything)
    wh = Warehouse(fresh_folder(spark, "test-products"))
    inc.init_product_state(spark, wh, raw)
    batches = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())
    for b in reversed(batches):
        inc.merge_product_batches(spark, wh, lines.where(F.col("batch_id") == b))
    inc.merge_product_batches(spark, wh, lines)  # everything again: adds nothing
    _same(inc.current_product_history(spark, wh), expected)


def test_sales_append_quarantines_impossible_dates_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    lines = read_extract_lines(spark, data_dir)
    wh = Warehouse(fresh_folder(spark, "test-sales"))
    inc.append_sales_batches(spark, wh, lines.where(F.col("batch_id") <= 3))
    inc.append_sales_batches(spark, wh, lines)
    inc.append_sales_batches(spark, wh, lines)
    stored = inc.stored_extract_sales(spark, wh)
    accepted = bronze_from_extracts(lines, "crm_sales_details")
    quarantine = spark.read.parquet(wh.table_dir("silver", "extract_sales_quarantine"))
    assert stored.count() + quarantine.count() == accepted.count()
    assert stored.groupBy("batch_id", "line_no").count().where("count > 1").count() == 0
    assert quarantine.count() > 0


def test_customer_merge_with_many_buckets(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = read_extract_lines(spark, data_dir)
    raw = read_table(spark, data_dir, "crm_cust_info")
    everything = raw.unionByName(bronze_from_extracts(lines, "crm_cust_info").drop("batch_id", "line_no"))
    expected = silver.clean_customers(everything).drop("dwh_create_date")
    wh = Warehouse(fresh_folder(spark, "test-buckets"))
    inc.init_customer_state(spark, wh, raw, buckets=13)
    inc.merge_customer_batches(spark, wh, lines.where(F.col("batch_id") <= 4))
    inc.merge_customer_batches(spark, wh, lines)
    _same(inc.current_customers(spark, wh).drop("dwh_create_date"), expected)
