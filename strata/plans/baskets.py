"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators.materialise import materialise
from strata.sources.tables import read_table


def pairs_in_orders(order_lines: DataFrame) -> DataFrame:
    """Each pair of products that share an order, with how much more often than chance they do.

    Product numbers are compared in upper case without trailing spaces. The
    different products of every order are found first, so repeated lines cost
    nothing in the join, and counts are combined before they are shuffled.
    """
    known = order_lines.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
    baskets = materialise(known.select(F.col("sls_ord_num").alias("order"), text.key("sls_prd_key").alias("product")).distinct(), "baskets")
    held = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("held"))
    total = baskets.select("order").distinct().count()

    first, second = (baskets.select("order", F.col("product").alias(name)) for name in ("product_a", "product_b"))
    pairs = (
        first.join(second, "order")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    for name in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product").alias(f"product_{name}"), F.col("held").alias(f"orders_{name}")), f"product_{name}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b") / F.lit(float(max(total, 1)))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", (F.col("orders") / by_chance).alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_in_orders(read_table(spark, data_dir, "crm_sales_details"))


# Specification SQL (DuckDB dialect).

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT sls_ord_num AS number, upper(rtrim(sls_prd_key, ' ')) AS product
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
held AS (SELECT product, count(*) AS orders FROM baskets GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.number = b.number AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       p.orders::DOUBLE * (SELECT count(DISTINCT number) FROM baskets) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs p JOIN held a ON a.product = product_a JOIN held b ON b.product = product_b"""
