"""Tables that belong together change together, follow their sources, and survive a stop."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.plans import audits, bronze, gold, incremental, silver, warehouse
from strata.settings import STANDARD_AS_OF, fresh_folder
from strata.sources.schemas import RAW_TABLES
from strata.sources.storage import TableLoadError, Warehouse, completed_version, scan
from strata.sources.tables import read_extract_lines, read_raw_tables


def _keys(spark, wh):
    return {name: sorted(map(repr, scan(spark, wh, "gold", name).collect())) for name in warehouse.GOLD_TABLES}


@pytest.mark.parametrize("failing", ["dim_customers_from", "dim_products_from", "sales_lines"])
def test_a_failed_star_table_keeps_the_whole_old_star(spark, data_root, monkeypatch, failing):
    wh = Warehouse(fresh_folder(spark, "star"), prefix=f"star_{failing}_")
    raw = read_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    warehouse.refresh(spark, raw, wh, STANDARD_AS_OF)
    before = _keys(spark, wh)
    half = raw | {"crm_cust_info": raw["crm_cust_info"].where("cst_id % 2 = 0")}

    def fail(*args, **options):
        raise RuntimeError("made-up failure for the test")

    table = {"dim_customers_from": "dim_customers", "dim_products_from": "dim_products", "sales_lines": "fact_sales"}[failing]
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, failing, fail)
        with pytest.raises(TableLoadError, match=table):
            warehouse.refresh(spark, half, wh, STANDARD_AS_OF, resume=False)
    assert _keys(spark, wh) == before


def test_rerun_keeps_finished_tables_until_a_source_changes(spark, data_root, tmp_path):
    folder = str(tmp_path / "raw")
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder)
    wh = Warehouse(fresh_folder(spark, "resume"), prefix="resume_")
    token = lambda: warehouse.run_token(read_raw_tables(spark, folder), STANDARD_AS_OF)
    warehouse.refresh(spark, read_raw_tables(spark, folder), wh, STANDARD_AS_OF)
    first = {name: completed_version(spark, wh, "silver", name, token()) for name in RAW_TABLES}
    assert all(first.values())
    warehouse.refresh(spark, read_raw_tables(spark, folder), wh, STANDARD_AS_OF)
    for name, path in first.items():
        assert all(path.removeprefix("file:") in f for f in scan(spark, wh, "silver", name).inputFiles())

    lines = gold.fact_sales(spark, folder).count()
    sales = f"{folder}/crm_sales_details.parquet"
    few = pq.read_table(sales).slice(0, 100)
    os.chmod(sales, 0o644)
    pq.write_table(few, sales)
    assert completed_version(spark, wh, "silver", "crm_sales_details", token()) is None
    assert gold.fact_sales(spark, folder).count() < lines


def test_a_dimension_needs_only_its_own_tables(spark, data_root, tmp_path):
    for name in ("crm_prd_info", "erp_px_cat_g1v2"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), tmp_path)
    assert gold.dim_products(spark, str(tmp_path)).count() > 0


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_load_time_is_the_same_in_every_time_zone(spark, zone):
    as_of = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([("a", as_of.date(), None), ("b", dt.date(2025, 1, 2), None)], "cid string, bdate date, gen string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        found = {r.cid: r for r in silver.clean_demographics(rows, as_of).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found["a"].dwh_create_date == as_of and found["a"].bdate == as_of.date() and found["b"].bdate is None


def test_batches_overtaken_by_any_number_of_others(spark):
    # Made-up landings: the highest id first, then a mixture with equal times.
    hours = [5, 9, 2, 2, 7, 7, 1, 3, 8, 4, 6, 0]
    start = dt.datetime(2024, 3, 1)
    lines = spark.createDataFrame([(i, start + dt.timedelta(hours=h)) for i, h in enumerate(hours)] * 2, "batch_id long, received_at timestamp_ntz")
    expected = {i: sum(other < h for other in hours[i + 1 :]) for i, h in enumerate(hours)}
    found = {r.batch_id: (r.overtaken_by, r.lines) for r in audits.late_batches(lines).collect()}
    assert found == {i: (n, 2) for i, n in expected.items() if n}


def test_raw_load_stores_the_last_loaded_file_of_each_table(spark, data_root):
    wh = Warehouse(fresh_folder(spark, "raw"), prefix="raw_")
    report = bronze.load_batches(spark, read_extract_lines(spark, os.path.join(data_root, "sf0.001")), wh)
    loaded = report.where("status = 'loaded'").groupBy("source").agg(F.max_by("rows_loaded", "batch_id").alias("n")).collect()
    for r in loaded:
        table = next(s.table for s in bronze.SOURCE_FILES if s.path == r.source)
        assert scan(spark, wh, "bronze", table).count() == r.n


def test_batches_without_rows_are_applied_once(spark):
    wh = Warehouse(fresh_folder(spark, "empty-batch"))
    lines = spark.createDataFrame(
        [(7, dt.datetime(2024, 1, 1), "source_crm/sales_details.csv", 1, "header")], "batch_id long, received_at timestamp_ntz, source string, line_no int, line string"
    )
    incremental.append_sales_batches(spark, wh, lines)
    assert [r.batch_id for r in incremental.applied_batches(spark, wh, "sales").collect()] == [7]
