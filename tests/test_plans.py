"""Physical plan shapes that matter at scale."""

import os

from strata.operators import differences
from strata.operators.numbering import number_rows
from strata.plans import audits, gold, reports, silver
from strata.sources.schemas import BRONZE_DDL, schema
from strata.settings import STANDARD_AS_OF


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark, data_dir, name):
    return spark.read.schema(schema(BRONZE_DDL[name])).parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_row_level_cleaning_is_map_only(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    for name in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        plan = _plan(silver.CLEANERS[name](_raw(spark, data_dir, name), STANDARD_AS_OF))
        assert "Exchange" not in plan, name
        assert "WholeStageCodegen" in plan or "*(" in plan, name


def test_newest_customer_is_cut_before_the_shuffle(spark, data_root):
    plan = _plan(silver.clean_customers(_raw(spark, os.path.join(data_root, "sf0.01"), "crm_cust_info")))
    assert plan.count("WindowGroupLimit") == 2
    assert "isnotnull(cst_id" in plan


def test_star_has_no_python_and_no_single_partition_over_rows(spark, data_root):
    clean = silver.read_clean_layer(spark, os.path.join(data_root, "sf0.01"))
    star = gold.build_star(clean)
    for df in (star.customers, star.products, star.lines):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only the per-partition size table (one row per partition) is gathered.
                assert "HashAggregate(keys=[_part" in lines[i + 1], lines[i + 1]


def test_numbering_plan_gathers_only_partition_sizes(spark):
    df = spark.range(1000).selectExpr("id % 37 AS a", "cast(id AS string) AS b")
    plan = _plan(number_rows(df, ["a"], "k"))
    assert plan.count("Exchange SinglePartition") == 2  # one per branch of the expansion
    assert "RangePartitioning" not in plan  # the range sort ran once, before the freeze


def test_late_batches_read_two_columns(spark, data_root):
    lines = audits.read_extract_lines(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(lines.groupBy("batch_id").agg({"received_at": "min"}))
    assert "ReadSchema: struct<batch_id:bigint,received_at:timestamp_ntz>" in plan


def test_an_order_is_summed_up_in_one_shuffle(spark):
    rows = [("a", 1, 7, 5, 1), ("a", 1, 7, 5, 1), ("a", 2, None, None, 2), ("a", None, 8, 1, 1), ("b", None, None, None, None), (None, 1, 7, 2, 1), (None, 2, 7, 2, 1)]
    lines = spark.createDataFrame(rows, "order_number string, product_key bigint, customer_key bigint, sales int, quantity int").selectExpr("*", "DATE'2024-01-02' AS order_date")
    totals = reports.order_totals(gold.Star(customers=None, products=None, lines=lines)).drop("order_date")
    numbered = _plan(totals).split("\n   +- ")[0]  # the first branch of the union
    assert numbered.count("Exchange") == 1 and "Expand" not in numbered
    assert {tuple(r) for r in totals.collect()} == {("a", 4, 2, 11, 5, 2), ("b", 1, 0, None, None, 0), (None, 2, 2, 4, 2, 1)}


def test_compared_rows_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(differences, "TASK_ROWS", 10)
    before = spark.range(1000).selectExpr("id", "cast(id AS string) AS v")
    plan = _plan(differences.row_changes(before, before.where("id > 0")))
    assert "hashpartitioning(id" in plan and ", 100), REPARTITION_BY_NUM" in plan
    assert "HashAggregate" not in plan.split("Exchange")[-1]
