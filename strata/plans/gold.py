"""The star schema (gold): customer and product dimensions around a sales fact.

Dimensions are numbered with gap-free surrogate keys (see
`strata.operators.numbering`), whose numbering is deterministic, so the fact
built in the same run sees exactly the keys the dimensions publish. Keys are
positions in a total order, so they move when rows change: always rebuild
the fact together with its dimensions.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import decode, text
from strata.operators.columns import current_versions, project_rename
from strata.operators.lookup import MANY_ROWS, broadcast_if_small, left_lookup, split_hot_lookup, split_repeated_keys
from strata.operators.sketches import heavy_hitters
from strata.plans.concurrent import results_or_raise, run_all
from strata.operators.materialise import materialise
from strata.operators.numbering import number_rows
from strata.plans.silver import CLEAN_LAYER_CTES, CLEANERS, read_clean_layer
from strata.settings import STANDARD_AS_OF
from strata.sources.schemas import FACT_LINES_DDL, GOLD_DDL, RAW_TABLES, column_names
from strata.sources.tables import files_identity, read_table

DIM_CUSTOMERS_COLUMNS = column_names(GOLD_DDL["dim_customers"])
DIM_PRODUCTS_COLUMNS = column_names(GOLD_DDL["dim_products"])
FACT_COLUMNS = column_names(GOLD_DDL["fact_sales"])


# Business names of the dimension columns: {clean column: dimension column}.
CUSTOMER_NAMES = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "_gender": "gender",
    "bdate": "birth_date",
    "cst_create_date": "create_date",
}
PRODUCT_NAMES = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}

#: Clean columns behind the fact's own names.
LINE_NAMES = {
    "order_number": "sls_ord_num",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}


def customer_rows(customers: DataFrame, locations: DataFrame, demographics: DataFrame) -> DataFrame:
    """Clean customers with ERP country, birth date and fallback gender (not yet numbered).

    ERP ids match cst_key upper-cased without trailing spaces; a repeated
    ERP id repeats the customer.
    """
    loc = locations.select(F.col("cid").alias("_loc_cid"), F.col("cntry"))
    demo = demographics.select(F.col("cid").alias("_demo_cid"), F.col("bdate"), F.col("gen"))
    joined = left_lookup(customers, loc, text.key("cst_key"), text.key("_loc_cid"))
    joined = left_lookup(joined, demo, text.key("cst_key"), text.key("_demo_cid"))
    with_gender = joined.withColumn("_gender", decode.prefer_source("cst_gndr", "gen"))
    return project_rename(with_gender, CUSTOMER_NAMES)


def dim_customers_from(customers: DataFrame, locations: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customer dimension numbered by customer_id, then the other columns."""
    return number_rows(customer_rows(customers, locations, demographics), ["customer_id"], "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions with category columns (not yet numbered)."""
    cat = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = left_lookup(current_versions(products, "prd_end_dt"), cat, text.key("cat_id"), text.key("_cat_id"))
    return project_rename(joined, PRODUCT_NAMES)


def dim_products_from(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered by start_date, product_number, then the rest."""
    return number_rows(product_rows(products, categories), ["start_date", "product_number"], "product_key")


def sales_lines(
    order_lines: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    measure: bool = False,
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Every clean order line with its current product's and its customer's dimension columns.

    The product matches on product number (upper-cased, trailing spaces
    removed) whatever the order date; the customer on customer id. Missing
    matches give NULL keys; several matches repeat the line. The fact is a
    projection of this; reports read the dimension columns from here instead
    of joining the fact back to the dimensions.

    With measure (for materialised dimensions), a dimension projection is
    broadcast only when its measured size is within the broadcast limit
    (default: see `broadcast_if_small`). A customer dimension too large to
    broadcast is joined with its heavy accounts split off
    (`split_hot_lookup`), since one account may hold a large share of all
    lines. Customers are joined first, so that this shuffle carries the
    lines without the names and texts of their products.
    """
    products = dim_products.select(
        "product_key", "product_number", "product_name", "category", "subcategory", "cost", "product_line"
    )
    customers = dim_customers.select(
        "customer_key", "customer_id", "country", "gender", "marital_status", "birth_date", "create_date"
    )
    lines = order_lines.select(
        "sls_prd_key", "sls_cust_id", *[F.col(clean).alias(name) for name, clean in LINE_NAMES.items()]
    )
    if not measure:
        with_customer = left_lookup(lines, customers, F.col("sls_cust_id"), F.col("customer_id"))
        return left_lookup(with_customer, products, text.key("sls_prd_key"), text.key("product_number"))

    parts = split_repeated_keys(lines, customers, "sls_cust_id", "customer_id")
    with_customer = reduce(DataFrame.unionByName, [_with_customers(*part, order_lines, broadcast_limit) for part in parts])
    return left_lookup(
        with_customer, broadcast_if_small(products, broadcast_limit), text.key("sls_prd_key"), text.key("product_number")
    )


def _with_customers(lines: DataFrame, customers: DataFrame, order_lines: DataFrame, broadcast_limit: int | None = None) -> DataFrame:
    """`lines` with the columns of their customers, whose heavy accounts are those of `order_lines`."""
    small = broadcast_if_small(customers, broadcast_limit)
    if small is not customers:
        return left_lookup(lines, small, F.col("sls_cust_id"), F.col("customer_id"))
    return split_hot_lookup(lines, customers, "sls_cust_id", "customer_id", heavy_customer_ids(order_lines))


def heavy_customer_ids(order_lines: DataFrame, top: int = 64, share_of_partition: float = 2.0) -> DataFrame:
    """Customer ids whose lines would overfill a shuffle partition (column `key`).

    A one-pass heavy-hitter sketch proposes the `top` busiest ids; an id is
    hot when its (lower-bound) count exceeds `share_of_partition` times the
    average rows per shuffle partition.
    """
    spark = order_lines.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    total = order_lines.count()
    threshold = share_of_partition * total / max(partitions, 1)
    candidates = heavy_hitters(order_lines.where(F.col("sls_cust_id").isNotNull()), "sls_cust_id", top)
    return candidates.where(F.col("estimate") > threshold).select(F.col("sls_cust_id").cast("int").alias("key"))


def fact_from(lines: DataFrame) -> DataFrame:
    return lines.select(*FACT_COLUMNS)


#: Customer keys that one row of `fact_lines` covers at most.
KEYS_PER_ROW = 10_000


def fact_lines(order_lines: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The fact with a run of customer keys in place of each, for materialised dimensions.

    Customers are numbered by their id first, so the dimension rows of one customer have
    consecutive keys. An order line of a customer with hundreds of rows stays one
    row here: `customer_keys` keys from `first_customer_key` on. `fact_lines_sql`
    gives the rows of the fact.
    """
    runs = dim_customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.floor(F.col("customer_key") / KEYS_PER_ROW).alias("_run"))
    runs = materialise(runs.agg(F.min("customer_key").alias("first_customer_key"), F.count(F.lit(1)).cast("int").alias("customer_keys")).drop("_run"), "customer-keys")
    products = dim_products.select("product_key", "product_number")
    lines = order_lines.select("sls_prd_key", "sls_cust_id", *[F.col(clean).alias(name) for name, clean in LINE_NAMES.items()])
    with_customer = _with_customers(lines, runs, order_lines)
    found = left_lookup(with_customer, broadcast_if_small(products), text.key("sls_prd_key"), text.key("product_number"))
    return found.select(*column_names(FACT_LINES_DDL))


def fact_lines_sql(table: str, tasks: int) -> str:
    """SQL of the fact over a stored table of `fact_lines`.

    Lines of customers with many rows may lie close together, so they are dealt out
    over `tasks` tasks before each becomes as many rows.
    """
    keys = "sequence(first_customer_key, first_customer_key + customer_keys - 1)"

    def rows(lines: str) -> str:
        return f"SELECT {', '.join(FACT_COLUMNS)} FROM {lines} LATERAL VIEW OUTER explode({keys}) AS customer_key"

    few = f"(SELECT * FROM {table} WHERE customer_keys IS NULL OR customer_keys < {MANY_ROWS})"
    many = f"(SELECT /*+ REPARTITION({tasks}) */ * FROM {table} WHERE customer_keys >= {MANY_ROWS})"
    return f"{rows(few)} UNION ALL {rows(many)}"


@dataclass
class Star:
    """Dimensions (numbered and frozen) and the order lines that point to them."""

    customers: DataFrame
    products: DataFrame
    lines: DataFrame

    @property
    def fact(self) -> DataFrame:
        return fact_from(self.lines)


def build_star(clean: dict[str, DataFrame], write_once: bool = False) -> Star:
    """The star schema from the six clean tables of one run.

    With write_once, the numbered dimensions and the order lines are each
    written once as Parquet under the session's spark.checkpoint.dir, as a
    stored gold layer would be: reports then scan only the columns they need
    instead of recomputing joins, and a lost executor costs a re-read, not a
    rebuild.
    """
    def customers_dim() -> DataFrame:
        built = dim_customers_from(clean["crm_cust_info"], clean["erp_loc_a101"], clean["erp_cust_az12"])
        return materialise(built, "dim-customers") if write_once else built

    def products_dim() -> DataFrame:
        built = dim_products_from(clean["crm_prd_info"], clean["erp_px_cat_g1v2"])
        return materialise(built, "dim-products") if write_once else built

    # The dimensions are independent: build (and write) them at the same time.
    dims = results_or_raise(run_all({"customers": customers_dim, "products": products_dim}))
    customers, products = dims["customers"], dims["products"]
    lines = sales_lines(clean["crm_sales_details"], products, customers, measure=write_once)
    if write_once:
        lines = materialise(lines, "sales-lines")
    return Star(customers=customers, products=products, lines=lines)


_STARS: dict[tuple, Star] = {}


def star_for(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF, reuse: bool = True) -> Star:
    """The star built from the raw tables under `data_dir`.

    With reuse, a star already built in this application from the same files
    and as_of is returned, as a materialised gold layer would be. A source file
    that was overwritten, added or removed since leads to a new star.
    """
    sources = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in RAW_TABLES]
    token = (spark.sparkContext.applicationId, data_dir.rstrip("/"), files_identity(spark, sources), as_of)
    if reuse and token in _STARS:
        return _STARS[token]
    star = build_star(read_clean_layer(spark, data_dir, as_of), write_once=True)
    if reuse:
        _STARS[token] = star
    return star


def dim_customers(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    clean = [CLEANERS[name](read_table(spark, data_dir, name), as_of) for name in ("crm_cust_info", "erp_loc_a101", "erp_cust_az12")]
    return dim_customers_from(*clean).select(*DIM_CUSTOMERS_COLUMNS)


def dim_products(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    clean = [CLEANERS[name](read_table(spark, data_dir, name), as_of) for name in ("crm_prd_info", "erp_px_cat_g1v2")]
    return dim_products_from(*clean).select(*DIM_PRODUCTS_COLUMNS)


def fact_sales(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return star_for(spark, data_dir, as_of).fact


# Specification SQL (DuckDB dialect) for the star at the standard load time. A
# plain global row_number() is the specification the distributed numbering
# must reproduce.


def _named(names: dict[str, str]) -> str:
    return ", ".join(f"{clean} AS {name}" for clean, name in names.items())


def customer_rows_sql(customers: str, locations: str, demographics: str) -> str:
    """SQL of `customer_rows` over clean tables of the given names."""
    return f"""
SELECT {_named(CUSTOMER_NAMES)}
FROM (SELECT *, CASE upper(rtrim(cst_gndr)) WHEN 'N/A' THEN coalesce(gen, 'n/a') ELSE coalesce(cst_gndr, gen, 'n/a') END AS _gender
      FROM (SELECT *, upper(rtrim(cst_key)) AS _number FROM {customers})
      LEFT JOIN (SELECT cntry, upper(rtrim(cid)) AS _number FROM {locations}) USING (_number)
      LEFT JOIN (SELECT bdate, gen, upper(rtrim(cid)) AS _number FROM {demographics}) USING (_number))"""


def product_rows_sql(products: str, categories: str) -> str:
    """SQL of `product_rows` over clean tables of the given names."""
    return f"""
SELECT {_named(PRODUCT_NAMES)}
FROM (SELECT *, upper(rtrim(cat_id)) AS _category FROM {products} WHERE prd_end_dt IS NULL)
LEFT JOIN (SELECT cat, subcat, maintenance, upper(rtrim(id)) AS _category FROM {categories}) USING (_category)"""


def fact_rows_sql(order_lines: str, products: str, customers: str) -> str:
    """SQL of the fact over clean order lines and the two dimensions."""
    return f"""
SELECT {", ".join(LINE_NAMES.get(name, name) + f" AS {name}" for name in FACT_COLUMNS)}
FROM (SELECT *, upper(rtrim(sls_prd_key)) AS _number, sls_cust_id AS customer_id FROM {order_lines})
LEFT JOIN (SELECT product_key, upper(rtrim(product_number)) AS _number FROM {products}) USING (_number)
LEFT JOIN (SELECT customer_key, customer_id FROM {customers}) USING (customer_id)"""


def _numbered(key: str, first: list[str], names: dict[str, str], rows: str) -> str:
    order = ", ".join(f"{name} NULLS FIRST" for name in dict.fromkeys([*first, *names.values()]))
    return f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key}, * FROM {rows}"


STAR_CTES = f"""
{CLEAN_LAYER_CTES},
customer_rows AS ({customer_rows_sql("clean_customers", "clean_locations", "clean_demographics")}),
product_rows AS ({product_rows_sql("clean_products", "clean_categories")}),
dim_customers AS ({_numbered("customer_key", ["customer_id"], CUSTOMER_NAMES, "customer_rows")}),
dim_products AS ({_numbered("product_key", ["start_date", "product_number"], PRODUCT_NAMES, "product_rows")}),
fact_sales AS ({fact_rows_sql("clean_order_lines", "dim_products", "dim_customers")}),
star AS (
  SELECT * FROM fact_sales
  LEFT JOIN (SELECT product_key, product_number, product_name, category, subcategory, cost, product_line FROM dim_products)
    USING (product_key)
  LEFT JOIN (SELECT customer_key, customer_id, country, gender, marital_status, birth_date, create_date FROM dim_customers)
    USING (customer_key))
"""

DIM_CUSTOMERS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_sales"
