"""Sales reports over the star schema.

Each report reads the order lines of a star (the fact with the dimension
columns of its matched product and customer, see `gold.sales_lines`), so no
report joins the fact back to a dimension. Aggregations are plain groupBy
plans: partial aggregation runs before the shuffle, so a hot customer or
product costs one row per map task. Sums ignore NULL sales and are NULL for
a group without any.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import whole_years_between
from strata.functions.text import key
from strata.operators.materialise import materialise
from strata.operators.numbering import number_rows
from strata.operators.sketches import heavy_hitters
from strata.plans.gold import STAR_CTES, Star, dim_customers, star_for
from strata.settings import STANDARD_AS_OF


def _lines(n: str = "order_lines"):
    return F.count(F.lit(1)).cast("bigint").alias(n)


def _total(c: str, n: str):
    return F.sum(c).cast("bigint").alias(n)


def _distinct(c: str, n: str):
    return F.countDistinct(c).cast("bigint").alias(n)


def _month(c: str = "order_date"):
    return F.trunc(F.col(c), "month").cast("date").alias("month")


def product_line_sales(star: Star) -> DataFrame:
    return star.lines.groupBy("product_line").agg(
        _lines(), _total("sales", "total_sales"), _total("quantity", "total_quantity")
    )


def month_sales(star: Star) -> DataFrame:
    return star.lines.groupBy(_month()).agg(
        _lines(), _distinct("order_number", "orders"), _distinct("customer_key", "customers"),
        _total("sales", "total_sales"),
    )


def _first_rows(lines: DataFrame, levels: list[str], value: str) -> DataFrame:
    """Different rows of `value` and `levels`, numbered within each value and subset of the levels.

    A value counts once for a subset's row: where its number is 1. Each of the subsets of three
    levels starts a rotation of them, so three sorts serve all. `places` holds the numbers by subset.
    """
    rows = lines.where(F.col(value).isNotNull()).select(value, *levels).distinct()
    for inside in _subsets(levels):
        turn = levels.index(inside[0]) if inside else 0
        rest = [c for c in levels[turn:] + levels[:turn] if c not in inside]
        place = F.row_number().over(Window.partitionBy(value, *inside).orderBy(*rest)) if rest else F.lit(1)
        rows = rows.withColumn("_" + "_".join(inside), place)
    return rows


def _subsets(levels: list[str]) -> list[list[str]]:
    """Every subset of three levels, as the start of a rotation of them."""
    turns = [levels[i:] + levels[:i] for i in range(len(levels))]
    return [[], *[turn[:size] for turn in turns for size in range(1, len(levels))], levels]


def sales_totals(star: Star) -> DataFrame:
    """Sales by country, category and month, with the totals over every subset of the three.

    `by_country`, `by_category` and `by_month` tell a missing value from a total over all.
    Lines are first totalled by all three; the subtotals are made from these few rows. Orders
    and customers count for a subtotal where they first occur in it, so no line is multiplied.
    """
    levels = ["country", "category", "month"]
    lines = star.lines.withColumn("month", _month())
    subsets, none = _subsets(levels), F.lit(None).cast("bigint")
    counts = {"order_number": "orders", "customer_key": "customers"}

    def totals(rows: DataFrame, **found: Column) -> DataFrame:
        every = [found.get(f"{name}{i}", none).alias(f"{name}{i}") for name in counts.values() for i in range(len(subsets))]
        return rows.groupBy(*levels).agg(found.get("lines", none).alias("lines"), found.get("sales", none).alias("sales"), *every)

    parts = totals(lines, lines=F.count(F.lit(1)), sales=F.sum("sales"))
    for value, name in counts.items():
        firsts = {f"{name}{i}": F.count_if(F.col("_" + "_".join(inside)) == 1) for i, inside in enumerate(subsets)}
        parts = parts.unionByName(totals(_first_rows(lines, levels, value), **firsts))
    rows = [
        F.struct(
            *[(F.col(c) if c in inside else F.lit(None).cast(parts.schema[c].dataType)).alias(c) for c in levels],
            *[F.lit(c in inside).alias(f"by_{c}") for c in levels],
            "lines", "sales", *[F.col(f"{name}{i}").alias(name) for name in counts.values()],
        )
        for i, inside in enumerate(subsets)
    ]
    return parts.select(F.inline(F.array(*rows))).groupBy(*levels, *[f"by_{c}" for c in levels]).agg(
        _total("lines", "order_lines"), *[F.coalesce(_total(name, name), F.lit(0)).alias(name) for name in counts.values()], _total("sales", "total_sales")
    )


def country_sales(star: Star) -> DataFrame:
    return star.lines.groupBy("country").agg(
        _lines(), _distinct("customer_key", "customers"), _total("sales", "total_sales")
    )


def category_sales(star: Star) -> DataFrame:
    return star.lines.groupBy("category", "subcategory").agg(
        _lines(), _total("sales", "total_sales"), _total("quantity", "total_quantity")
    )


def customer_summary(star: Star) -> DataFrame:
    return (
        star.lines.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            _distinct("order_number", "orders"),
            _lines(),
            _total("sales", "total_sales"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def top_products(star: Star, k: int = 5) -> DataFrame:
    """The k best-selling products per category; ties go to the smaller product_key.

    The ranking window keeps k rows per category on both sides of its
    shuffle (WindowGroupLimit), so a large category does not gather its
    products in one task.
    """
    per_product = (
        star.lines.where(F.col("product_key").isNotNull())
        .groupBy("product_key", "category", "product_number", "product_name")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("total_sales"))
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.col("total_sales").desc(), F.col("product_key").asc())
    )
    return (
        per_product.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "product_key", "product_number", "product_name", "total_sales")
    )


def shipping_by_product_line(star: Star) -> DataFrame:
    dated = F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()
    late = F.coalesce(F.col("shipping_date") > F.col("due_date"), F.lit(False))
    return star.lines.groupBy("product_line").agg(
        F.count(F.when(dated, 1)).cast("bigint").alias("dated_lines"),
        F.avg(F.when(dated, F.datediff("shipping_date", "order_date"))).cast("double").alias("avg_ship_days"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_lines"),
    )


def age_band_sales(star: Star, as_of: _dt.datetime) -> DataFrame:
    as_of_date = F.lit(as_of.date())
    age = whole_years_between(F.col("birth_date"), as_of_date)
    band = (F.floor(age / 10) * 10).cast("int")
    return star.lines.groupBy(band.alias("band")).agg(
        _lines(), _distinct("customer_key", "customers"), _total("sales", "total_sales")
    )


def gender_marital_sales(star: Star) -> DataFrame:
    return star.lines.groupBy(key("gender").alias("gender_group"), F.col("marital_status")).agg(
        _lines(), _total("sales", "total_sales")
    )


def customers_by_month(customers: DataFrame) -> DataFrame:
    return customers.groupBy(_month("create_date")).agg(_distinct("customer_id", "customers"))


def order_totals(star: Star) -> DataFrame:
    """One row per order.

    The lines of an order meet in one shuffle. Counting two columns' different values would
    copy every line for each of them and shuffle the copies twice, so an order's customers are
    counted by their first lines. Lines without an order number may be very many and take that way.
    """
    def totals(lines: DataFrame, customers: Column) -> DataFrame:
        return lines.groupBy("order_number").agg(
            _lines(),
            _distinct("product_key", "products"),
            _total("sales", "total_sales"),
            _total("quantity", "total_quantity"),
            F.min("order_date").alias("order_date"),
            customers.cast("bigint").alias("customers"),
        )

    lines = star.lines.select("order_number", "product_key", "customer_key", "sales", "quantity", "order_date")
    numbered = lines.where("order_number IS NOT NULL").repartition("order_number")
    place = F.row_number().over(Window.partitionBy("order_number", "customer_key").orderBy("product_key"))
    firsts = F.count(F.when(F.col("_place") == 1, F.col("customer_key")))
    others = totals(lines.where("order_number IS NULL"), F.countDistinct("customer_key"))
    return totals(numbered.withColumn("_place", place), firsts).unionByName(others)


def category_growth(star: Star) -> DataFrame:
    yearly = (
        star.lines.where(F.col("order_date").isNotNull())
        .groupBy("category", F.year("order_date").cast("int").alias("year"))
        .agg(_total("sales", "total_sales"))
    )
    w = Window.partitionBy("category").orderBy("year")
    prior_year = F.lag("year").over(w)
    prior_sales = F.lag("total_sales").over(w)
    previous = F.when(prior_year == F.col("year") - 1, prior_sales)
    with_prev = yearly.withColumn("previous_sales", previous.cast("bigint"))
    growth = F.when(
        F.col("previous_sales").isNotNull() & (F.col("previous_sales") != 0) & F.col("total_sales").isNotNull(),
        F.col("total_sales").cast("double") / F.col("previous_sales").cast("double") - 1.0,
    )
    return with_prev.select("category", "year", "total_sales", "previous_sales", growth.cast("double").alias("growth"))


def category_margin(star: Star) -> DataFrame:
    rows = star.lines.where(
        F.col("product_key").isNotNull() & F.col("sales").isNotNull() & F.col("quantity").isNotNull()
    )
    cost = (F.col("quantity").cast("decimal(10,0)") * F.col("cost")).cast("decimal(38,2)")
    total_cost = F.sum(cost).cast("decimal(38,2)")
    return (
        rows.groupBy("category")
        .agg(_lines("lines"), _total("sales", "total_sales"), total_cost.alias("total_cost"))
        .withColumn("margin", (F.col("total_sales").cast("decimal(38,2)") - F.col("total_cost")).cast("decimal(38,2)"))
    )


def approx_customers_by_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per month; memory per group is fixed by rsd."""
    return star.lines.groupBy(_month()).agg(
        F.approx_count_distinct("customer_key", rsd).cast("bigint").alias("customers_estimate")
    )


def approx_sales_percentiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of line sales per product line (rank error 1/accuracy)."""
    return star.lines.groupBy("product_line").agg(
        F.count("sales").cast("bigint").alias("lines"),
        F.percentile_approx("sales", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("sales", 0.9, accuracy).cast("int").alias("p90"),
    )


def heavy_customers(star: Star, k: int = 10) -> DataFrame:
    """Customers with the most order lines, from a mergeable heavy-hitter sketch."""
    return heavy_hitters(star.lines, "customer_key", k).select(
        F.col("customer_key").cast("bigint"), F.col("estimate").cast("bigint").alias("lines_estimate")
    )


def cohort_sales(star: Star) -> DataFrame:
    """Sales per customer cohort (creation year) and order year."""
    return star.lines.groupBy(
        F.year("create_date").cast("int").alias("cohort_year"), F.year("order_date").cast("int").alias("order_year")
    ).agg(_distinct("customer_key", "customers"), _lines(), _total("sales", "total_sales"))


def customer_segments(star: Star, as_of: _dt.datetime) -> DataFrame:
    """Recency, frequency and sales of each customer, with a quartile from 1 (worst) to 4 (best) for each.

    A quartile follows from the number of customers with a strictly worse value,
    so equal values share one. Positions come from the distributed numbering.
    """
    day = F.lit(as_of.date())
    customers = materialise(
        star.lines.where(F.col("customer_key").isNotNull() & (F.col("order_date") <= day)).groupBy("customer_key").agg(
            F.date_diff(day, F.max("order_date")).alias("recency_days"),
            _distinct("order_number", "frequency"),
            F.coalesce(_total("sales", "s"), F.lit(0)).cast("bigint").alias("monetary"),
        ),
        "customer-measures",
    )
    total, result = customers.count(), customers
    for name, worst_first in (("recency", -F.col("recency_days")), ("frequency", F.col("frequency")), ("monetary", F.col("monetary"))):
        value = worst_first.cast("bigint")
        worse = number_rows(customers.select(value.alias("_value")), ["_value"], "_place").groupBy("_value").agg((F.min("_place") - 1).alias("_worse"))
        quartile = (F.floor(F.col("_worse") * 4 / F.lit(max(total, 1))) + 1).cast("int")
        result = result.withColumn("_value", value).join(worse, "_value").withColumn(f"{name}_quartile", quartile).drop("_value", "_worse")
    return result


def repeat_purchases(star: Star) -> DataFrame:
    """Per month of a customer's first dated order: customers, repeat customers and their share.

    A repeat customer has dated orders in two or more calendar months. One
    aggregate per customer (combined map-side, so a heavy account costs one
    row per task), then one per first month.
    """
    per_customer = (
        star.lines.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order"),
            F.countDistinct(F.trunc("order_date", "month")).alias("months"),
        )
    )
    return (
        per_customer.groupBy(_month("first_order").alias("first_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.count(F.when(F.col("months") >= 2, 1)).cast("bigint").alias("repeat_customers"),
        )
        .withColumn("repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))
    )


# Queries over a data folder: build (or reuse) the star, then report.


def sales_by_product_line(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return product_line_sales(star_for(spark, data_dir, as_of))


def monthly_sales(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return month_sales(star_for(spark, data_dir, as_of))


def sales_by_country(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return country_sales(star_for(spark, data_dir, as_of))


def sales_by_category(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return category_sales(star_for(spark, data_dir, as_of))


def customer_sales_summary(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return customer_summary(star_for(spark, data_dir, as_of))


def top_products_by_category(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return top_products(star_for(spark, data_dir, as_of))


def shipping_performance(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return shipping_by_product_line(star_for(spark, data_dir, as_of))


def sales_by_age_band(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return age_band_sales(star_for(spark, data_dir, as_of), as_of)


def sales_by_gender_and_marital_status(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF
) -> DataFrame:
    return gender_marital_sales(star_for(spark, data_dir, as_of))


def new_customers_by_month(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return customers_by_month(dim_customers(spark, data_dir, as_of))


def order_summary(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return order_totals(star_for(spark, data_dir, as_of))


def yearly_category_growth(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return category_growth(star_for(spark, data_dir, as_of))


def gross_margin_by_category(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return category_margin(star_for(spark, data_dir, as_of))


def approx_monthly_customers(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return approx_customers_by_month(star_for(spark, data_dir, as_of))


def sales_cube(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return sales_totals(star_for(spark, data_dir, as_of))


def approx_sales_quantiles(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return approx_sales_percentiles(star_for(spark, data_dir, as_of))


def approx_top_customers(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return heavy_customers(star_for(spark, data_dir, as_of))


def customer_cohort_sales(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return cohort_sales(star_for(spark, data_dir, as_of))


def rfm_segments(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return customer_segments(star_for(spark, data_dir, as_of), as_of)


def repeat_purchase_rate(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return repeat_purchases(star_for(spark, data_dir, as_of))


# Specification SQL (DuckDB dialect) for the exact reports at the standard load time.

SALES_BY_PRODUCT_LINE_SQL = f"""WITH {STAR_CTES}
SELECT product_line, count(*) AS order_lines, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM star GROUP BY product_line"""

MONTHLY_SALES_SQL = f"""WITH {STAR_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS order_lines,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(sum(sales) AS BIGINT) AS total_sales
FROM star GROUP BY 1"""

SALES_BY_COUNTRY_SQL = f"""WITH {STAR_CTES}
SELECT country, count(*) AS order_lines, count(DISTINCT customer_key) AS customers,
       CAST(sum(sales) AS BIGINT) AS total_sales
FROM star GROUP BY country"""

SALES_BY_CATEGORY_SQL = f"""WITH {STAR_CTES}
SELECT category, subcategory, count(*) AS order_lines, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM star GROUP BY category, subcategory"""

CUSTOMER_SALES_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT customer_key, count(DISTINCT order_number) AS orders, count(*) AS order_lines,
       CAST(sum(sales) AS BIGINT) AS total_sales, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM star WHERE customer_key IS NOT NULL GROUP BY customer_key"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""WITH {STAR_CTES},
per_product AS (
  SELECT product_key, category, product_number, product_name,
         CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales
  FROM star WHERE product_key IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_key) AS INTEGER)
         AS rank FROM per_product)
SELECT category, rank, product_key, product_number, product_name, total_sales FROM ranked WHERE rank <= 5"""

SHIPPING_PERFORMANCE_SQL = f"""WITH {STAR_CTES}
SELECT product_line,
       count(*) FILTER (WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL) AS dated_lines,
       avg(CASE WHEN order_date IS NOT NULL AND shipping_date IS NOT NULL
                THEN shipping_date - order_date END)::DOUBLE AS avg_ship_days,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines
FROM star GROUP BY product_line"""

SALES_BY_AGE_BAND_SQL = f"""WITH {STAR_CTES},
aged AS (
  SELECT *, year(DATE '2025-01-01') - year(birth_date)
            - CASE WHEN month(birth_date) > 1 OR (month(birth_date) = 1 AND day(birth_date) > 1) THEN 1 ELSE 0 END
            AS age
  FROM star)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS band, count(*) AS order_lines,
       count(DISTINCT customer_key) AS customers, CAST(sum(sales) AS BIGINT) AS total_sales
FROM aged GROUP BY 1"""

SALES_BY_GENDER_AND_MARITAL_STATUS_SQL = f"""WITH {STAR_CTES}
SELECT upper(rtrim(gender, ' ')) AS gender_group, marital_status, count(*) AS order_lines,
       CAST(sum(sales) AS BIGINT) AS total_sales
FROM star GROUP BY 1, 2"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""WITH {STAR_CTES}
SELECT CAST(date_trunc('month', create_date) AS DATE) AS month, count(DISTINCT customer_id) AS customers
FROM dim_customers GROUP BY 1"""

ORDER_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT order_number, count(*) AS order_lines, count(DISTINCT product_key) AS products,
       CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS order_date, count(DISTINCT customer_key) AS customers
FROM star GROUP BY order_number"""

YEARLY_CATEGORY_GROWTH_SQL = f"""WITH {STAR_CTES},
yearly AS (
  SELECT category, CAST(year(order_date) AS INTEGER) AS year, CAST(sum(sales) AS BIGINT) AS total_sales
  FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.category, y.year, y.total_sales, p.total_sales AS previous_sales,
       CASE WHEN p.total_sales IS NULL OR p.total_sales = 0 OR y.total_sales IS NULL THEN NULL
            ELSE y.total_sales::DOUBLE / p.total_sales::DOUBLE - 1 END AS growth
FROM yearly y LEFT JOIN yearly p ON p.category IS NOT DISTINCT FROM y.category AND p.year = y.year - 1"""

GROSS_MARGIN_BY_CATEGORY_SQL = f"""WITH {STAR_CTES},
costed AS (
  SELECT category, sales, CAST(quantity * cost AS DECIMAL(38,2)) AS cost_of_sales
  FROM star WHERE product_key IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL)
SELECT category, count(*) AS lines, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(sum(cost_of_sales) AS DECIMAL(38,2)) AS total_cost,
       CAST(CAST(sum(sales) AS DECIMAL(38,2)) - sum(cost_of_sales) AS DECIMAL(38,2)) AS margin
FROM costed GROUP BY category"""

CUSTOMER_COHORT_SALES_SQL = f"""WITH {STAR_CTES}
SELECT CAST(year(create_date) AS INTEGER) AS cohort_year, CAST(year(order_date) AS INTEGER) AS order_year,
       count(DISTINCT customer_key) AS customers, count(*) AS order_lines, CAST(sum(sales) AS BIGINT) AS total_sales
FROM star GROUP BY 1, 2"""

RFM_SEGMENTS_SQL = f"""WITH {STAR_CTES},
measures AS (
  SELECT customer_key, CAST(DATE '{STANDARD_AS_OF.date()}' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_number) AS frequency, CAST(coalesce(sum(sales), 0) AS BIGINT) AS monetary
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date <= DATE '{STANDARD_AS_OF.date()}' GROUP BY customer_key)
SELECT *, CAST(1 + 4 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_quartile,
       CAST(1 + 4 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_quartile,
       CAST(1 + 4 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_quartile
FROM measures"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {STAR_CTES},
per_customer AS (
  SELECT customer_key, min(order_date) AS first_order, count(DISTINCT date_trunc('month', order_date)) AS months
  FROM star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key)
SELECT CAST(date_trunc('month', first_order) AS DATE) AS first_month, count(*) AS customers,
       count(*) FILTER (WHERE months >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE months >= 2))::DOUBLE / count(*) AS repeat_rate
FROM per_customer GROUP BY 1"""

SALES_CUBE_SQL = f"""
WITH {STAR_CTES}
SELECT country, category, month, grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month,
       count(*) AS order_lines, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers, CAST(sum(sales) AS BIGINT) AS total_sales
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM star) GROUP BY CUBE (country, category, month)"""
