"""Operators against brute-force versions on small rows the tests build (made-up data)."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows
from strata.operators.prefix import running_max_before
from strata.operators.sketches import heavy_hitters
from strata.plans.audits import late_batches
from strata.plans.bronze import load_source_folder
from strata.settings import fresh_folder
from strata.sources.storage import TableLoadError, Warehouse, scan


def _random_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a = rnd.choice([None, 1, 2, 3, 4, 5])
        b = rnd.choice([None, "", "x", "X", "é", "a b", "zz"])
        c = rnd.choice([None, dt.date(2024, 1, 1), dt.date(1999, 12, 31)])
        rows.append((a, b, c))
    rows += [(3, "x", None)] * 40  # a hot group of identical rows
    return rows


@pytest.mark.parametrize("chunk", [1_000_000, 7])
def test_number_rows_matches_global_row_number(spark, chunk):
    df = spark.createDataFrame(_random_rows(400, 11), "a int, b string, c date").repartition(5)
    got = number_rows(df, ["b"], "k", chunk=chunk)
    keys = sorted(r.k for r in got.collect())
    assert keys == list(range(1, df.count() + 1))
    order = [F.col(c).asc_nulls_first() for c in ["b", "a", "c"]]
    want = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert sorted(map(repr, got.select("k", "a", "b", "c").collect())) == sorted(
        map(repr, want.select("k", "a", "b", "c").collect())
    )


def test_number_rows_does_not_depend_on_partitioning(spark):
    rows = _random_rows(300, 5)
    one = number_rows(spark.createDataFrame(rows, "a int, b string, c date").coalesce(1), ["a"], "k")
    many = number_rows(spark.createDataFrame(rows, "a int, b string, c date").repartition(13), ["a"], "k")
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))


def test_running_max_before(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50), rnd.randint(0, 1000)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, t int, v int").repartition(7)
    got = {r.id: r.m for r in running_max_before(df, ["t", "id"], "v", "m").collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    best = None
    for r in ordered:
        assert got[r[0]] == best
        best = r[2] if best is None else max(best, r[2])


def test_heavy_hitters_bound(spark):
    rnd = random.Random(9)
    values = [11000] * 3000 + [rnd.randint(1, 5000) for _ in range(20000)] + [7] * 800 + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "customer_key bigint").repartition(6)
    got = {r.customer_key: r.estimate for r in heavy_hitters(df, "customer_key", 3, capacity=200).collect()}
    truth = Counter(v for v in values if v is not None)
    margin = len(values) / 201
    assert set(got) >= {11000, 7}
    for k, est in got.items():
        assert truth[k] - margin <= est <= truth[k]


def test_late_batches_against_all_pairs(spark):
    rnd = random.Random(4)
    base = dt.datetime(2024, 1, 1)
    rows = []
    landing = {}
    for b in range(1, 60):
        delay = rnd.choice([0, 0, 0, 3, 10]) if b % 7 else 0
        landing[b] = base + dt.timedelta(days=b + delay)
    landing[30] = landing[29]  # equal landing times never overtake
    for b, t in landing.items():
        for n in range(1, rnd.randint(2, 4)):
            rows.append((b, t + dt.timedelta(seconds=n), "source_crm/cust_info.csv", n, "x"))
    df = spark.createDataFrame(rows, "batch_id bigint, received_at timestamp_ntz, source string, line_no int, line string")
    got = {r.batch_id: (r.overtaken_by, r.lines) for r in late_batches(df).collect()}
    lands = {b: min(r[1] for r in rows if r[0] == b) for b in landing}
    counts = Counter(r[0] for r in rows)
    want = {}
    for b, t in lands.items():
        n = sum(1 for c, u in lands.items() if c > b and u < t)
        if n:
            want[b] = (n, counts[b])
    assert want and got == want


def _write_delivery(folder, files):
    for path, lines in files.items():
        full = os.path.join(folder, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w") as f:
            f.write("\n".join(lines) + "\n")


GOOD = {
    "source_crm/cust_info.csv": ["cst_id,cst_key,a,b,c,d,e", '1,"CU1",Ann,Lee,M,F,2024-01-01', "x,CU2,A,B,M,F,2024-01-01"],
    "source_crm/prd_info.csv": ["h", "10,BK-RD-R100,Racer,100.00,R,2022-01-01,"],
    "source_crm/sales_details.csv": ["h", "SO1,R100,1,20240105,20240112,20240117,200,2,100"],
    "source_erp/cust_az12.csv": ["h", "NASCU1,1980-05-05,Male"],
    "source_erp/loc_a101.csv": ["h", "CU-1,DE"],
    "source_erp/px_cat_g1v2.csv": ["h", "BK_RD,Bikes,Road,Yes"],
}


def test_source_folder_load_and_failed_refresh(spark, tmp_path):
    wh = Warehouse(fresh_folder(spark, "test-bronze"), prefix="t_bronze_")
    first = tmp_path / "first"
    _write_delivery(str(first), GOOD)
    report = {r.source: r for r in load_source_folder(spark, str(first), wh).collect()}
    assert report["source_crm/cust_info.csv"].rows_loaded == 1
    assert report["source_crm/cust_info.csv"].rows_rejected == 1
    cust = scan(spark, wh, "bronze", "crm_cust_info").collect()
    assert cust[0].cst_key == '"CU1"'  # quotes are ordinary characters

    second = tmp_path / "second"
    bad = dict(GOOD)
    bad["source_crm/prd_info.csv"] = ["h"] + ["11,BK-RD-R100,Racer,abc,R,2022-01-01,"] * 11
    bad["source_crm/cust_info.csv"] = ["h", "2,CU2,Bo,Reed,S,M,2024-02-02"]
    _write_delivery(str(second), bad)
    with pytest.raises(TableLoadError) as err:
        load_source_folder(spark, str(second), wh, batch_id=2)
    assert "crm_prd_info" in str(err.value)
    assert [r.cst_id for r in scan(spark, wh, "bronze", "crm_cust_info").collect()] == [2]
    assert [r.prd_id for r in scan(spark, wh, "bronze", "crm_prd_info").collect()] == [10]
    assert scan(spark, wh, "bronze", "crm_sales_details").count() == 1
    quarantine = spark.read.parquet(wh.table_dir("bronze", "extract_quarantine"))
    assert quarantine.where("batch_id = 2").count() == 11


def test_fact_with_hot_accounts_split_equals_plain_join(spark, data_root):
    from strata.plans import gold, silver
    from strata.operators.materialise import materialise

    data_dir = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        clean = silver.read_clean_layer(spark, data_dir)
        star = gold.build_star(clean, write_once=True)
        hot = gold.heavy_customer_ids(clean["crm_sales_details"]).collect()
        assert 11000 in {r.key for r in hot}  # the wholesale account
        split = gold.sales_lines(clean["crm_sales_details"], star.products, star.customers, measure=True,
                                 broadcast_limit=0)
        plain = gold.sales_lines(clean["crm_sales_details"], star.products, star.customers)
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
        assert split.count() == materialise(star.lines, "t").count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_layers_reset_keeps_files_and_tables_start_empty(spark):
    from strata.sources.schemas import SILVER_DDL
    from strata.sources.storage import create_layers, create_tables

    wh = Warehouse(fresh_folder(spark, "test-layers"), prefix="t_layers_")
    create_tables(spark, wh, "silver", SILVER_DDL)
    assert scan(spark, wh, "silver", "crm_sales_details").count() == 0
    assert scan(spark, wh, "silver", "crm_prd_info").columns[1] == "cat_id"
    location = spark.sql("DESCRIBE TABLE EXTENDED t_layers_silver.crm_cust_info").where("col_name = 'Location'")
    path = location.first().data_type
    create_layers(spark, wh, reset=True)
    assert not spark.catalog.tableExists("t_layers_silver.crm_cust_info")
    assert spark.read.parquet(path).count() == 0  # the files are still there


def test_lead_in_group_with_a_hot_group(spark):
    from strata.operators.versions import lead_in_group

    rnd = random.Random(12)
    rows = [(("hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None, "c"])), rnd.randint(0, 30), i)
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, t int, id int").repartition(9)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r.id: r.nxt for r in lead_in_group(df, F.col("g"), ["t", "id"], "t", "nxt").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    groups = {}
    for g, t, i in rows:
        groups.setdefault(g, []).append((t, i))
    for members in groups.values():
        members.sort()
        for (t, i), nxt in zip(members, members[1:] + [None]):
            assert got[i] == (None if nxt is None else nxt[0])


def test_csv_delivery_round_trip(spark, data_root, tmp_path):
    """Raw tables written as delivery files load back unchanged."""
    from strata.sources.schemas import SOURCE_FILES
    from strata.sources.tables import read_table

    data_dir = os.path.join(data_root, "sf0.001")
    folder = tmp_path / "delivery"
    for source in SOURCE_FILES:
        raw = read_table(spark, data_dir, source.table)
        texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in source.columns]
        body = raw.select(F.concat_ws(",", *texts).alias("value"))
        header = spark.createDataFrame([(",".join(source.columns),)], "value string")
        header.unionByName(body).coalesce(1).write.text(str(folder / source.path))
    wh = Warehouse(fresh_folder(spark, "test-roundtrip"), prefix="t_roundtrip_")
    report = {r.source: r for r in load_source_folder(spark, str(folder), wh).collect()}
    for source in SOURCE_FILES:
        # An empty field means NULL in a delivery file, so '' cannot survive the trip.
        raw = read_table(spark, data_dir, source.table).select(
            *[F.nullif(F.col(c), F.lit("")).alias(c) if k == "text" else F.col(c)
              for c, k in zip(source.columns, source.kinds)]
        )
        loaded = scan(spark, wh, "bronze", source.table)
        # Raw rows with a text field over the delivery width are rejected on the way in.
        assert report[source.path].rows_loaded + report[source.path].rows_rejected == raw.count()
        assert loaded.exceptAll(raw).count() == 0
        assert raw.exceptAll(loaded).count() == report[source.path].rows_rejected


def test_measured_tables_are_broadcast_above_the_threshold_for_estimates(spark):
    from strata.operators.lookup import broadcast_if_small

    small, large = spark.range(100), spark.range(1000)  # 24 bytes a row
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
        assert broadcast_if_small(small) is not small and broadcast_if_small(large) is large
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert broadcast_if_small(small) is small
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_order_lines_meet_large_customer_tables_without_product_texts(spark):
    import re

    from strata.plans import gold

    products = spark.range(1).selectExpr(
        "id AS product_key", "'P' AS product_number", "'name' AS product_name", "'c' AS category", "'s' AS subcategory", "1.5 AS cost", "'l' AS product_line"
    )
    customers = spark.range(1000).selectExpr(
        "id AS customer_key", "int(id) AS customer_id", "'x' AS country", "'y' AS gender", "'z' AS marital_status", "current_date() AS birth_date", "current_date() AS create_date"
    )
    order_lines = spark.range(3).selectExpr(
        "string(id) AS sls_ord_num", "'p ' AS sls_prd_key", "int(id) AS sls_cust_id", "current_date() AS sls_order_dt", "current_date() AS sls_ship_dt",
        "current_date() AS sls_due_dt", "1 AS sls_sales", "1 AS sls_quantity", "1 AS sls_price",
    )
    lines = gold.sales_lines(order_lines, products, customers, measure=True, broadcast_limit=1000)
    assert sorted(tuple(r) for r in lines.select("order_number", "customer_key", "product_key").collect()) == [("0", 0, 0), ("1", 1, 0), ("2", 2, 0)]
    last_join = re.search(r"Join LeftOuter, (.*)", lines._jdf.queryExecution().optimizedPlan().toString())[1]
    assert "product_number" in last_join or "sls_prd_key" in last_join


def test_lines_of_customers_with_many_rows_are_spread_over_tasks(spark):
    from strata.operators.lookup import left_lookup, split_repeated_keys

    left = spark.range(0, 400, 1, 1).selectExpr("id", "if(id < 200, 7, if(id < 399, id, null)) AS k")  # one task holds all rows of key 7
    right = spark.range(230).selectExpr("id AS r", "if(id < 30, 7, id) AS rk").localCheckpoint()
    parts = [left_lookup(*part, F.col("k"), F.col("rk")) for part in split_repeated_keys(left, right, "k", "rk")]
    assert len(parts) == 2
    got = parts[0].unionByName(parts[1])
    want = left_lookup(left, right, F.col("k"), F.col("rk"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    per_task = [r["count"] for r in parts[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 6000 and max(per_task) <= 1500
