"""Hand-worked raw rows through the clean layer and the star schema."""

import pytest

from strata.plans import gold, silver
from strata.sources.schemas import BRONZE_DDL, GOLD_DDL, SILVER_DDL, schema
from tests import fixtures as fx


def _types(ddl):
    return [f.dataType.simpleString() for f in schema(ddl).fields]


def _df(spark, rows, ddl):
    return spark.createDataFrame(fx.typed(rows, _types(ddl)), schema(ddl))


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "crm_cust_info": _df(spark, fx.CUSTOMERS, BRONZE_DDL["crm_cust_info"]),
        "crm_prd_info": _df(spark, fx.PRODUCTS, BRONZE_DDL["crm_prd_info"]),
        "crm_sales_details": _df(spark, fx.SALES, BRONZE_DDL["crm_sales_details"]),
        "erp_cust_az12": _df(spark, fx.DEMOGRAPHICS, BRONZE_DDL["erp_cust_az12"]),
        "erp_loc_a101": _df(spark, fx.LOCATIONS, BRONZE_DDL["erp_loc_a101"]),
        "erp_px_cat_g1v2": _df(spark, fx.CATEGORIES, BRONZE_DDL["erp_px_cat_g1v2"]),
    }


@pytest.fixture(scope="module")
def clean(raw):
    return silver.clean_layer(raw, fx.AS_OF)


def _without_stamp(df):
    assert {r.dwh_create_date for r in df.collect()} == {fx.AS_OF}
    return sorted(map(repr, (tuple(r) for r in df.drop("dwh_create_date").collect())))


def _expected(rows, ddl, drop_last=True):
    types = _types(ddl)[:-1] if drop_last else _types(ddl)
    return sorted(map(repr, fx.typed(rows, types)))


@pytest.mark.parametrize(
    "table,expected",
    [
        ("crm_cust_info", fx.CLEAN_CUSTOMERS),
        ("crm_prd_info", fx.CLEAN_PRODUCTS),
        ("crm_sales_details", fx.CLEAN_SALES),
        ("erp_cust_az12", fx.CLEAN_DEMOGRAPHICS),
        ("erp_loc_a101", fx.CLEAN_LOCATIONS),
        ("erp_px_cat_g1v2", fx.CATEGORIES),
    ],
)
def test_clean_tables(clean, table, expected):
    assert _without_stamp(clean[table]) == _expected(expected, SILVER_DDL[table])


def test_star(clean):
    star = gold.build_star(clean)
    got = {
        "dim_customers": star.customers.select(*gold.DIM_CUSTOMERS_COLUMNS),
        "dim_products": star.products.select(*gold.DIM_PRODUCTS_COLUMNS),
        "fact_sales": star.fact,
    }
    for name, rows in (("dim_customers", fx.DIM_CUSTOMERS), ("dim_products", fx.DIM_PRODUCTS),
                       ("fact_sales", fx.FACT_SALES)):
        assert sorted(map(repr, (tuple(r) for r in got[name].collect()))) == _expected(
            rows, GOLD_DDL[name], drop_last=False
        ), name


def test_repeated_erp_id_repeats_customer_and_facts(spark, raw):
    extra = _df(spark, [["CU-001", "US"]], BRONZE_DDL["erp_loc_a101"])
    changed = {**raw, "erp_loc_a101": raw["erp_loc_a101"].unionByName(extra)}
    star = gold.build_star(silver.clean_layer(changed, fx.AS_OF))
    assert star.customers.count() == 8
    assert star.fact.count() == 12
    assert star.customers.where("customer_id = 2").first().customer_key == 3


def test_category_change_keeps_two_open_versions(spark, raw):
    extra = _df(spark, [["60", "BK-MT-R100", "Moved", "1", "M", "2024-06-01", None]], BRONZE_DDL["crm_prd_info"])
    changed = {**raw, "crm_prd_info": raw["crm_prd_info"].unionByName(extra)}
    star = gold.build_star(silver.clean_layer(changed, fx.AS_OF))
    assert star.products.count() == 6
    assert star.fact.count() == 15


def test_same_start_twice_ends_before_start(spark, raw):
    extra = _df(spark, [["21", "AC-HL-H200", "Helmet b", "1", "S", "2023-06-01", None]], BRONZE_DDL["crm_prd_info"])
    products = silver.clean_products(raw["crm_prd_info"].unionByName(extra), fx.AS_OF)
    rows = {r.prd_id: r for r in products.collect()}
    assert str(rows[20].prd_end_dt) == "2023-05-31 00:00:00"
    assert rows[21].prd_end_dt is None


def test_impossible_date_raises_or_nulls(spark, raw):
    bad = _df(spark, [["SOX", "R100", "1", "20230230", None, None, "1", "1", "1"]], BRONZE_DDL["crm_sales_details"])
    with pytest.raises(Exception, match="impossible"):
        silver.clean_order_lines(bad, fx.AS_OF).collect()
    row = silver.clean_order_lines(bad, fx.AS_OF, on_invalid="null").first()
    assert row.sls_order_dt is None


def test_overflow_raises(spark):
    bad = _df(spark, [["SOX", "R100", "1", None, None, None, None, "2", "2147483647"]], BRONZE_DDL["crm_sales_details"])
    with pytest.raises(Exception):
        silver.clean_order_lines(bad, fx.AS_OF).collect()


def test_overflow_raises_without_ansi(spark):
    bad = _df(spark, [["SOX", "R100", "1", None, None, None, None, "2", "2147483647"]], BRONZE_DDL["crm_sales_details"])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="overflow"):
            silver.clean_order_lines(bad, fx.AS_OF).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
