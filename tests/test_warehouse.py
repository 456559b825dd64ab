"""Clean-layer refresh: replace in order, keep previous versions from the first failure on."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans.warehouse import load_silver_layer
from strata.settings import STANDARD_AS_OF, fresh_folder
from strata.sources.schemas import RAW_TABLES
from strata.sources.storage import TableLoadError, Warehouse, scan
from strata.sources.tables import read_raw_tables


def test_failed_table_and_later_tables_keep_previous_rows(spark, data_root):
    wh = Warehouse(fresh_folder(spark, "test-silver"), prefix="t_silver_")
    first = read_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    before = {n: c for n, c in load_silver_layer(spark, first, wh, STANDARD_AS_OF)}

    second = read_raw_tables(spark, os.path.join(data_root, "sf0.01"))
    failing = second["erp_cust_az12"].withColumn(
        "cid", F.when(F.lit(True), F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("cid"))
    )
    with pytest.raises(TableLoadError, match="erp_cust_az12"):
        load_silver_layer(spark, {**second, "erp_cust_az12": failing}, wh, STANDARD_AS_OF)

    after = {n: scan(spark, wh, "silver", n).count() for n in RAW_TABLES}
    order = list(RAW_TABLES)
    cut = order.index("erp_cust_az12")
    for name in order[:cut]:
        assert after[name] != before[name] or name == "erp_px_cat_g1v2", name  # replaced by the new load
    for name in order[cut:]:
        assert after[name] == before[name], name  # untouched
