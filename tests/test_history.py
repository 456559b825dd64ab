"""Customer and product history, restated months, baskets and delivered ERP rows on rows made up for the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import text
from strata.plans import baskets, deliveries, history, incremental
from strata.settings import STANDARD_AS_OF, fresh_folder
from strata.sources.extracts import bronze_from_extracts, rejected_lines
from strata.sources.schemas import BRONZE_DDL
from strata.sources.storage import Warehouse, scan
from strata.sources.tables import read_extract_lines, read_raw_tables


def _day(text):
    return text and dt.date.fromisoformat(text)


def test_customer_versions_skip_unchanged_records(spark):
    rows = [
        (1, "C1", "Ann", " Lee", "S", "F", None),
        (1, "C1", "Ann", "Lee", "s ", "f", _day("2024-01-05")),  # the same once cleaned
        (1, "C1", "Ann", "Lee", "M", "F", _day("2024-02-01")),
        (1, "C0", "Ann", "Ray", "M", "F", _day("2024-03-01")),
        (1, "C1", "Ann", "Lee", "M", "F", _day("2024-03-01")),  # loses to the smaller number
        (None, "C9", "No", "Id", "M", "F", _day("2024-03-01")),
    ]
    got = history.customer_versions(spark.createDataFrame(rows * 2, BRONZE_DDL["crm_cust_info"])).orderBy("version").collect()
    assert [(r.version, r.customer_number, r.last_name, r.marital_status, r.valid_from, r.valid_to) for r in got] == [
        (1, "C1", "Lee", "Single", None, _day("2024-01-31")),
        (2, "C1", "Lee", "Married", _day("2024-02-01"), _day("2024-02-29")),
        (3, "C0", "Ray", "Married", _day("2024-03-01"), None),
    ]


def test_lines_take_the_version_of_their_day(spark):
    start = dt.datetime(2024, 1, 10, 9)
    products = spark.createDataFrame(
        [
            (1, "AA-BB-P1", "x", Decimal(5), "M", start, None),
            (2, "CC-DD-p1 ", "x", Decimal(6), "M", start, None),  # the same start: the greater id wins
            (3, "AA-BB-P1", "x", None, "M", dt.datetime(2024, 2, 1), None),
            (4, "AA-BB-P1", "x", Decimal(9), "M", None, None),
        ],
        BRONZE_DDL["crm_prd_info"],
    )
    lines = [("O", "P1", day, 2, 20) for day in map(_day, ("2024-01-09", "2024-01-10", "2024-01-10", "2024-01-31", "2024-02-01", None))]
    lines = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_order_dt date, sls_quantity int, sls_sales int")
    got = sorted((str(r.order_date), r.product_id, r.category_id, r.margin) for r in history.lines_at_version(lines, products).collect())
    second = (2, "CC_DD", Decimal(8))
    assert got == [
        ("2024-01-09", None, None, None), ("2024-01-10", *second), ("2024-01-10", *second), ("2024-01-31", *second),
        ("2024-02-01", 3, "AA_BB", Decimal(20)), ("None", None, None, None),
    ]


def test_restatements_follow_landing_order(spark):
    sale = "sls_order_dt date, sls_sales int"
    opening = spark.createDataFrame([(_day("2024-01-03"), 100), (_day("2024-01-04"), None)], sale)
    added = spark.createDataFrame(
        [(1, _day("2024-01-08"), 10), (2, _day("2024-01-09"), 5), (2, _day("2024-01-09"), 5), (2, _day("2024-02-01"), 7), (3, _day("2024-01-20"), 1)],
        "batch_id bigint, " + sale,
    )
    landings = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 1)), (2, dt.datetime(2024, 2, 2)), (3, dt.datetime(2024, 1, 31))], "batch_id bigint, landed_at timestamp_ntz"
    )
    got = [tuple(r) for r in history.month_restatements(opening, added, landings).orderBy("batch_id").collect()]
    assert got == [(1, _day("2024-01-01"), 1, 10, 111, 121), (2, _day("2024-01-01"), 2, 10, 101, 111)]


def test_pairs_count_orders_once(spark):
    lines = [("1", "a"), ("1", "A "), ("1", "b"), ("2", "a"), ("2", "b"), ("3", "c"), ("4", " a"), (None, "a"), ("4", None)]
    got = baskets.pairs_in_orders(spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")).collect()
    assert [tuple(r) for r in got] == [("A", "B", 2, 2, 2, 2.0)]


def test_latest_delivery_of_an_id_replaces_its_rows(spark):
    raw = spark.createDataFrame([("A", "raw"), ("b", "raw"), (None, "raw")], "id string, v string")
    delivered = spark.createDataFrame([("a ", "old", 1), ("A", "new", 2), ("A", "again", 2), (None, "new", 1)], "id string, v string, batch_id bigint")
    got = sorted((r.id or "", r.v) for r in deliveries.latest_rows(raw, delivered, text.key("id")).collect())
    assert got == [("", "new"), ("", "raw"), ("A", "again"), ("A", "new"), ("b", "raw")]


def test_star_is_the_same_in_any_order_of_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines, wh = read_extract_lines(spark, folder), Warehouse(fresh_folder(spark, "test-deliveries"))
    deliveries.start_warehouse(spark, wh, read_raw_tables(spark, folder))
    # The files of a batch land one after another: first all but the sales files, of which half come later.
    is_sales, late = F.col("source") == "source_crm/sales_details.csv", F.hash("batch_id", "source") % 2 == 0
    for part in (~is_sales & late, is_sales & ~late, F.lit(True)):
        deliveries.apply_deliveries(spark, wh, lines.where(part))
        assert deliveries.current_clean_layer(spark, wh, STANDARD_AS_OF)["crm_sales_details"].count() > 0  # before the first sales file too
    piecewise = deliveries.publish_star(spark, wh, STANDARD_AS_OF)
    at_once = deliveries.update_star_from_deliveries(spark, folder)
    assert piecewise.exceptAll(at_once).isEmpty() and at_once.exceptAll(piecewise).isEmpty()
    assert scan(spark, wh, "gold", "fact_sales").count() == at_once.count()
    rejected = spark.read.parquet(wh.table_dir("bronze", "rejected_lines")).select("batch_id", "source", "line_no")
    assert rejected.exceptAll(rejected_lines(lines).select("batch_id", "source", "line_no")).isEmpty() and rejected.count() == rejected_lines(lines).count()


def test_files_landing_one_by_one_are_all_merged(spark, data_root):
    lines = read_extract_lines(spark, os.path.join(data_root, "sf0.001"))
    wh = Warehouse(fresh_folder(spark, "test-files"))
    files = [tuple(r) for r in lines.select("batch_id", "source").distinct().collect() if r.batch_id <= 2 and r.source.startswith(("source_crm/prd", "source_crm/sales"))]
    random.Random(5).shuffle(files)
    incremental.init_product_state(spark, wh, spark.createDataFrame([], BRONZE_DDL["crm_prd_info"]))
    for batch, source in files + files[:1]:
        file = lines.where((F.col("batch_id") == batch) & (F.col("source") == source))
        incremental.merge_product_batches(spark, wh, file)
        incremental.append_sales_batches(spark, wh, file)
    few = lines.where("batch_id <= 2")
    sales = incremental.split_extract_sales(few)[0]
    assert incremental.stored_extract_sales(spark, wh).exceptAll(sales).isEmpty() and incremental.stored_extract_sales(spark, wh).count() == sales.count() > 0
    products = incremental.product_versions(spark, wh)
    assert products.count() == bronze_from_extracts(few, "crm_prd_info").count() > 0
