"""Row changes, lasting keys, column dependencies and period estimates on rows made up for the tests."""

import datetime as dt
import os
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from strata.operators import pairs
from strata.operators.differences import apply_changes, row_changes
from strata.plans import deliveries, dependencies, lasting_keys, periods
from strata.settings import STANDARD_AS_OF, fresh_folder
from strata.sources.storage import Warehouse, scan
from strata.sources.tables import read_extract_lines, read_raw_tables, read_table


def test_changes_rebuild_the_later_version(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "A"), (None, "x")], "id int, v string")
    after = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "a"), (3, "a"), (None, "x"), (None, None)], "id int, v string")
    changes = row_changes(before, after)
    assert {tuple(r) for r in changes.collect()} == {(1, "a", 2, 1), (3, "A", 1, 0), (3, "a", 0, 2), (None, None, 0, 1)}
    assert Counter(map(tuple, apply_changes(before, changes).collect())) == Counter(map(tuple, after.collect()))


def test_rows_that_break_a_dependency(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", None), ("b", None), ("b", None), ("b", 1), (None, 5)], "x string, y int")
    found = {(r.determinant, r.dependent): tuple(r)[3:] for r in dependencies.dependencies_of(rows, "t").collect()}
    assert found == {("x", "y"): (7, 2, 3), ("y", "x"): (5, 3, 1)}
    assert sorted(map(str, dependencies.breaking_rows(rows, "x", "y").collect())) == ["Row(x='a', y=2)", "Row(x='a', y=None)", "Row(x='b', y=1)"]
    assert {tuple(r)[3:] for r in dependencies.dependencies_of(rows.limit(0), "t").collect()} == {(0, 0, 0)}


def test_periods_count_a_customer_once(spark):
    wh = Warehouse(fresh_folder(spark, "test-periods"), prefix="periods_")
    days = [dt.date(2024, 1, 5), dt.date(2024, 2, 6), dt.date(2024, 4, 7), None]
    lines = [(days[i % 4], i % 1500 if i % 4 != 2 else None) for i in range(6000)] + [(days[0], 7)] * 50
    lines = spark.createDataFrame(lines, "sls_order_dt date, sls_cust_id int")
    for part in (lines.where("sls_cust_id < 700"), lines, lines.where("sls_cust_id > 300")):  # some lines come again
        periods.update_summaries(spark, wh, part)
    found = {(r.from_month.month, r.to_month.month): r.customers_estimate for r in periods.customers_by_period(scan(spark, wh, "gold", "month_customers")).collect()}
    dated = lines.where("sls_order_dt IS NOT NULL").collect()
    exact = {(a, b): len({r.sls_cust_id for r in dated if a <= r.sls_order_dt.month <= b} - {None}) for a in (1, 2, 4) for b in (1, 2, 4) if a <= b}
    assert found.keys() == exact.keys() and found[4, 4] == exact[4, 4] == 0
    assert all(abs(found[p] - n) <= 0.05 * n for p, n in exact.items())


def test_later_deliveries_change_no_key(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = [read_table(spark, folder, name) for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details")]
    raw = [raw[0].where("cst_id % 5 > 0"), raw[1], raw[2].limit(2000)]  # so that deliveries bring known lines' customers
    lines, wh = read_extract_lines(spark, folder), Warehouse(fresh_folder(spark, "test-keys"), prefix="keys_")
    lasting_keys.start_keys(spark, wh, *raw)
    before = {tuple(r) for r in scan(spark, wh, "gold", "star_keys").collect()}
    waiting = lasting_keys.keyed_lines(spark, wh, waiting_only=True).count()
    lasting_keys.apply_to_keys(spark, wh, lines)
    keys = {tuple(r) for r in scan(spark, wh, "gold", "star_keys").collect()}
    assert before < keys
    for entity in lasting_keys.ENTITIES:
        assert sorted(k[2] for k in keys if k[0] == entity) == list(range(1, sum(k[0] == entity for k in keys) + 1))
    stored = lasting_keys.keyed_lines(spark, wh)
    delivered = lasting_keys.split_accepted_sales(lasting_keys.ParsedFiles(lines).accepted("crm_sales_details"))[0].count()
    assert stored.count() == 2000 + delivered and waiting > 0
    known = {(k[0], k[1]): k[2] for k in keys}
    assert all(r.customer_key == known.get(("customer", str(r.sls_cust_id))) for r in stored.where(F.col("sls_cust_id").isNotNull()).collect())


def test_withdrawn_deliveries_can_be_applied_again(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    wh, lines = Warehouse(fresh_folder(spark, "test-withdrawal"), prefix="withdrawal_"), read_extract_lines(spark, folder)
    batches = sorted(r.batch_id for r in lines.select("batch_id").distinct().collect())
    lines = lines.where(F.col("batch_id").isin(batches[:2]))

    def state():
        clean = deliveries.current_clean_layer(spark, wh, STANDARD_AS_OF)
        return {name: tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()) for name, table in clean.items()}

    deliveries.start_warehouse(spark, wh, read_raw_tables(spark, folder))
    deliveries.apply_deliveries(spark, wh, lines.where(F.col("batch_id") == batches[0]))
    before = state()
    deliveries.apply_deliveries(spark, wh, lines)
    both = state()
    assert both != before
    deliveries.withdraw(spark, wh, batches[1])
    deliveries.withdraw(spark, wh, batches[1])
    deliveries.withdraw(spark, wh, -1)  # never applied
    deliveries.apply_deliveries(spark, wh, lines)  # passes it over
    assert state() == before
    deliveries.apply_again(spark, wh, batches[1], lines)
    assert state() == both


def test_subtotals_count_orders_and_customers_without_multiplying_lines(spark):
    from pyspark.sql import functions as F

    from strata.plans import gold, reports

    made_up = [
        ("1", 1, "A", "x", "2024-01-05", 5), ("1", 1, "A", "y", "2024-01-05", None), ("1", 2, "B", "x", "2024-02-01", 7), ("2", 1, "A", "x", "2024-02-01", 1),
        ("2", 1, "A", "x", "2024-02-01", 1), (None, None, None, "y", None, None), (None, 3, None, None, "2024-01-09", 2), ("3", None, None, None, None, None),
    ]
    lines = spark.createDataFrame(made_up, "order_number string, customer_key bigint, country string, category string, order_date string, sales int")
    lines = lines.withColumn("order_date", F.col("order_date").cast("date"))
    found = reports.sales_totals(gold.Star(customers=None, products=None, lines=lines))
    expected = lines.withColumn("month", F.trunc("order_date", "month")).cube("country", "category", "month").agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in ("country", "category", "month")],
        F.count(F.lit(1)).alias("order_lines"), F.countDistinct("order_number").alias("orders"), F.countDistinct("customer_key").alias("customers"), F.sum("sales").alias("total_sales"),
    )
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert reports.sales_totals(gold.Star(customers=None, products=None, lines=lines.limit(0))).count() == 0
    below = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in below


def test_pairs_of_values_are_counted_alike_in_groups_of_any_size(spark):
    rows = [(i // 3 if i % 7 else None, f"{i % 2}{i % 41}", (None, None, 1, 1, 2)[i % 5], dt.date(2024, 1, 1 + i * i % 9)) for i in range(600)]
    table = spark.createDataFrame(rows, "many int, text string, few int, day date").repartition(3)
    for group_rows in (100, 1000):
        present, values, kept = pairs.value_pairs(table, group_rows)
        for (i, a), (j, b) in permutations(enumerate(table.columns), 2):
            most = {}
            for (value, _), n in Counter((row[i], row[j]) for row in rows if row[i] is not None).items():
                most[value] = max(n, most.get(value, 0))
            assert (present[a], values[a], kept[a, b]) == (sum(row[i] is not None for row in rows), len(most), sum(most.values()))


def test_stored_lines_are_not_sorted_by_whether_they_wait(spark):
    wh = Warehouse(fresh_folder(spark, "unsorted-lines"))
    lasting_keys.create_tables(spark, wh, "gold", lasting_keys.TABLES)
    lines = spark.createDataFrame([("o1", "p", 1, None, None, None, 1, 1, 1), ("o2", None, None, None, None, None, 1, 1, 1)], lasting_keys.KEYED)
    lasting_keys.add_lines(spark, wh, lines)
    assert [r.sls_ord_num for r in lasting_keys.keyed_lines(spark, wh, waiting_only=True).collect()] == ["o1"]
    files = [r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(wh.table_dir("gold", "keyed_lines")).select("path").collect()]
    assert files and all(os.path.basename(os.path.dirname(f)).startswith("step=") for f in files)


def test_lines_of_customers_with_many_rows_are_stored_once(spark, monkeypatch):
    from strata.plans import gold

    monkeypatch.setattr(gold, "KEYS_PER_ROW", 25)  # the 60 rows of customer 7 take three runs of keys
    ids = [None, 5] + [7] * 60 + [8, 8, 9]
    customers = spark.createDataFrame([(k, i) for k, i in enumerate(ids, 1)], "customer_key bigint, customer_id int")
    customers = customers.select("*", *[F.lit(None).cast("string").alias(c) for c in ("country", "gender", "marital_status", "birth_date", "create_date")])
    products = spark.createDataFrame([(1, "A"), (2, "a "), (3, "b"), (4, None)], "product_key bigint, product_number string")
    products = products.select("*", *[F.lit(None).cast("string").alias(c) for c in ("product_name", "category", "subcategory", "cost", "product_line")])
    made_up = [(f"o{i % 30}", ("a", "B", "c", None)[i % 4], (7, 8, 9, 4, None)[i % 5], dt.date(2024, 1, 1 + i % 9), None, None, i % 3, 1, None) for i in range(80)]
    lines = spark.createDataFrame(made_up, "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    want = Counter(map(tuple, gold.fact_from(gold.sales_lines(lines, products, customers)).collect()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for limit in (threshold, "1b"):  # keys that are broadcast, and keys that are too many for it
        try:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            stored = gold.fact_lines(lines, products, customers)
            stored.createOrReplaceTempView("made_up_fact_lines")
            assert Counter(map(tuple, spark.sql(gold.fact_lines_sql("made_up_fact_lines", 3)).collect())) == want
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert stored.count() < 200 < 1000 < sum(want.values())
