"""What the warehouse knew about each product's cost at any earlier moment.

Two time axes meet here: the time a cost was valid, and the time it was known. A
delivery may change the cost of a version, or bring a new start, which ends the version
before it from that moment on. Each new start changes one other end at most, so the
result grows with the deliveries and not with their combinations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import amounts, text
from strata.plans.silver import CLEAN_PRODUCTS_SQL
from strata.sources.extracts import BRONZE_SQL, bronze_from_extracts
from strata.sources.schemas import BRONZE_DDL, SOURCE_BY_TABLE, column_names
from strata.sources.tables import read_extract_lines, read_table

PRODUCT_FILE = SOURCE_BY_TABLE["crm_prd_info"].path


def _changed_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(product, start, known, end): the end of each start when it was first known, and every later change of it.

    Rows come by product and falling start. `later` holds the later starts that can still
    end an earlier one, the nearest last; each is known before all nearer ones, so there
    are never more of them than moments at which something became known.
    """
    product, later = None, []
    for rows in batches:
        found = []
        for name, start, known in zip(rows["product"], rows["start"], rows["known"]):
            if name != product:
                product, later = name, []
            while later and later[-1][1] > known:
                end, since = later.pop()
                found.append((name, start, since, end))
            found.append((name, start, known, later[-1][0] if later else None))
            if later and later[-1][1] == known:
                later.pop()
            later.append((start, known))
        yield pd.DataFrame(found, columns=["product", "start", "known", "end"])


def costs_as_known(rows: DataFrame) -> DataFrame:
    """One row per version and longest stretch of time in which its cost and end were known unchanged.

    `rows` are raw product rows with the time `known_at`, NULL if known from the start.
    Rows without key or start date are left out, and repeated rows change nothing.
    """
    cost = F.struct("prd_id", text.extract_category_id("prd_key").alias("cat_id"), amounts.default_cost("prd_cost").alias("cost"))
    # Times as text sort like the times themselves; an empty one comes before all.
    known = rows.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull()).groupBy(
        text.key(text.extract_product_number("prd_key")).alias("product"),
        F.col("prd_start_dt").cast("string").alias("start"),
        F.coalesce(F.col("known_at").cast("string"), F.lit("")).alias("known"),
    ).agg(F.max(cost).alias("best"))
    version = ["product", "start"]
    so_far = Window.partitionBy(*version).orderBy("known")
    costs = known.select(*version, "known", F.max("best").over(so_far)["cost"].alias("cost"))
    starts = known.groupBy(*version).agg(F.min("known").alias("known")).repartition("product")
    ends = starts.sortWithinPartitions("product", F.desc("start")).mapInPandas(_changed_ends, "product string, start string, known string, end string")

    events = costs.select("*", F.lit(None).cast("struct<end:string>").alias("until")).unionByName(
        ends.select(*version, "known", F.lit(None).cast("decimal(10,2)").alias("cost"), F.struct("end").alias("until"))
    )
    states = events.groupBy(*version, "known").agg(F.max("cost").alias("cost"), F.max("until").alias("until"))
    states = states.select(*version, "known", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("cost", "until")])
    state = F.struct("cost", "until")
    stretches = states.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(so_far))).where("changed")
    time = lambda column: column.cast("timestamp_ntz")
    return stretches.select(
        F.col("product").alias("product_number"),
        time(F.col("start")).alias("valid_from"),
        time(F.col("until.end")).alias("valid_to"),
        F.col("cost").alias("unit_cost"),
        time(F.nullif("known", F.lit(""))).alias("known_from"),
        time(F.lead("known").over(so_far)).alias("known_to"),
    )


def product_costs_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costs over the raw product table, known from the start, and every delivered product file."""
    lines = read_extract_lines(spark, data_dir)
    landed = lines.where(F.col("source") == PRODUCT_FILE).select("batch_id", "line_no", F.col("received_at").alias("known_at"))
    delivered = bronze_from_extracts(lines, "crm_prd_info").join(landed, ["batch_id", "line_no"]).drop("batch_id", "line_no")
    opening = read_table(spark, data_dir, "crm_prd_info").withColumn("known_at", F.lit(None).cast("timestamp_ntz"))
    return costs_as_known(opening.unionByName(delivered))


# Specification SQL (DuckDB dialect): the versions at every moment of a landing, equal neighbours in time joined.

_COLUMNS = ", ".join(column_names(BRONZE_DDL["crm_prd_info"]))
_CLEAN_SQL = CLEAN_PRODUCTS_SQL.replace("AS dwh_create_date", "AS dwh_create_date, known_at").replace("FROM crm_prd_info", "FROM all_rows")

PRODUCT_COSTS_AS_KNOWN_SQL = f"""
WITH all_rows AS (
  SELECT {_COLUMNS}, TIMESTAMP '0001-01-01' AS known_at FROM crm_prd_info
  UNION ALL
  SELECT {", ".join("b." + c for c in _COLUMNS.split(", "))}, received_at
  FROM ({BRONZE_SQL["crm_prd_info"]}) b JOIN extract_lines l USING (batch_id, line_no) WHERE l.source = '{PRODUCT_FILE}'),
clean AS (
  SELECT upper(rtrim(prd_key, ' ')) AS product, * FROM ({_CLEAN_SQL}) WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL),
moments AS (SELECT DISTINCT known_at AS moment FROM clean),
versions AS (
  SELECT moment, product, prd_start_dt, prd_cost FROM clean JOIN moments ON known_at <= moment
  QUALIFY row_number() OVER (PARTITION BY moment, product, prd_start_dt
                             ORDER BY prd_id DESC NULLS LAST, cat_id DESC NULLS LAST, prd_cost DESC NULLS LAST) = 1),
ended AS (SELECT *, lead(prd_start_dt) OVER (PARTITION BY moment, product ORDER BY prd_start_dt) AS ends FROM versions),
changes AS (
  SELECT *, lag(moment) OVER w IS NULL OR prd_cost <> lag(prd_cost) OVER w OR ends IS DISTINCT FROM lag(ends) OVER w AS changed
  FROM ended WINDOW w AS (PARTITION BY product, prd_start_dt ORDER BY moment))
SELECT product AS product_number, prd_start_dt AS valid_from, ends AS valid_to, prd_cost AS unit_cost,
       nullif(moment, TIMESTAMP '0001-01-01') AS known_from,
       lead(moment) OVER (PARTITION BY product, prd_start_dt ORDER BY moment) AS known_to
FROM changes WHERE changed"""
