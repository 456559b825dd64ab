"""Warehouse jobs: refresh the clean layer, materialise the star, publish gold views.

Tables are replaced through `strata.sources.storage`: each new version is
staged in its own folder and the catalog switches to it only once it is
complete, so a failing table keeps its previous rows and the job raises an
error naming it; later tables are not touched.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.plans.bronze import LOAD_BRONZE_SQL, load_batches
from strata.plans.concurrent import results_or_raise, run_all
from strata.plans.gold import (
    CUSTOMER_NAMES,
    PRODUCT_NAMES,
    STAR_CTES,
    customer_rows_sql,
    dim_customers_from,
    dim_products_from,
    fact_from,
    fact_lines,
    fact_lines_sql,
    fact_rows_sql,
    product_rows_sql,
    sales_lines,
)
from strata.plans.incremental import has_impossible_date, possible_dates_sql
from strata.plans.silver import CLEANERS
from strata.settings import STANDARD_AS_OF, fresh_folder, resolve_as_of
from strata.sources.extracts import BRONZE_SQL, read_delivery_folders
from strata.sources.schemas import BRONZE_DDL, FACT_LINES_DDL, GOLD_DDL, RAW_TABLES, SILVER_DDL, SOURCE_BY_TABLE, column_names
from strata.sources.storage import (
    TableLoadError,
    Warehouse,
    completed_version,
    create_layers,
    point_table,
    publish_view,
    replace_table,
    scan,
    write_version,
)
from strata.sources.tables import files_identity, read_raw_tables

log = logging.getLogger(__name__)

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
STAR_DDL = GOLD_DDL | {"fact_lines": FACT_LINES_DDL}


def run_token(raw: dict[str, DataFrame], as_of: _dt.datetime) -> str:
    """Identity of a run: its load time and the raw files it reads, with their lengths and modification times."""
    files = sorted(f for name in RAW_TABLES for f in raw[name].inputFiles())
    digest = hashlib.sha1(files_identity(raw[RAW_TABLES[0]].sparkSession, files).encode()).hexdigest()[:10]
    return f"{as_of.strftime('%Y%m%dT%H%M%S')}-{digest}"


def _rows(spark: SparkSession, wh: Warehouse, layer: str, table: str) -> int:
    return scan(spark, wh, layer, table).count()


def load_silver_layer(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    wh: Warehouse,
    as_of: _dt.datetime | None = None,
    reuse: bool = False,
) -> list[tuple[str, int]]:
    """Refresh the six clean tables in order, all stamped with one as_of.

    The six tables are independent, so their new versions are staged
    concurrently; the catalog then switches to them one by one in the fixed
    order. At the first table whose staging failed a TableLoadError naming
    it is raised: that table and all later ones keep their previous
    versions. Returns (table_name, rows) per table.
    """
    as_of = resolve_as_of(as_of)
    create_layers(spark, wh)
    token = run_token(raw, as_of)

    def stage(name: str):
        def run() -> str:
            existing = completed_version(spark, wh, "silver", name, token) if reuse else None
            if existing:
                return existing
            clean = CLEANERS[name](raw[name], as_of).select(*column_names(SILVER_DDL[name]))
            return write_version(clean, wh, "silver", name, token)

        return run

    staged = run_all({name: stage(name) for name in RAW_TABLES})
    counts = []
    for name in RAW_TABLES:
        result = staged[name]
        if isinstance(result, BaseException):
            if isinstance(result, TableLoadError):
                raise result
            raise TableLoadError(wh.qualified("silver", name), result) from result
        point_table(spark, wh, "silver", name, result)
        counts.append((name, _rows(spark, wh, "silver", name)))
        log.info("silver.%s refreshed: %d rows", name, counts[-1][1])
    return counts


def store_star(spark: SparkSession, wh: Warehouse, token: str, reuse: bool = False, by_line: bool = False) -> None:
    """Write the three star tables from the stored clean layer and publish them together.

    The two dimensions are staged concurrently, and the fact is built from the
    staged versions. The catalog switches to the new tables only once all three
    are complete: after a failure, readers keep the old star with matching keys.
    A TableLoadError names the table that failed.

    With by_line, the fact is stored as table `fact_lines`, which has one row for a line
    whose customer has many dimension rows, and `fact_sales` is a view that gives each
    of its rows.
    """

    def silver(name: str) -> DataFrame:
        return scan(spark, wh, "silver", name)

    def version(name: str, build):
        def run() -> str:
            existing = completed_version(spark, wh, "gold", name, token) if reuse else None
            if existing:
                return existing
            try:
                built = build().select(*column_names(STAR_DDL[name]))
            except Exception as exc:  # numbering runs jobs of its own
                raise TableLoadError(wh.qualified("gold", name), exc) from exc
            return write_version(built, wh, "gold", name, token)

        return run

    staged = run_all({
        "dim_customers": version(
            "dim_customers",
            lambda: dim_customers_from(silver("crm_cust_info"), silver("erp_loc_a101"), silver("erp_cust_az12")),
        ),
        "dim_products": version(
            "dim_products", lambda: dim_products_from(silver("crm_prd_info"), silver("erp_px_cat_g1v2"))
        ),
    })
    staged = results_or_raise(staged)
    products, customers = (spark.read.parquet(staged[name]) for name in ("dim_products", "dim_customers"))
    fact, build = ("fact_lines", fact_lines) if by_line else ("fact_sales", lambda *tables: fact_from(sales_lines(*tables, measure=True)))
    staged[fact] = version(fact, lambda: build(silver("crm_sales_details"), products, customers))()
    for name in ("dim_customers", "dim_products", fact):
        point_table(spark, wh, "gold", name, staged[name])
    if by_line:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        publish_view(spark, wh.qualified("gold", "fact_sales"), fact_lines_sql(wh.qualified("gold", fact), tasks))


def materialise_star(spark: SparkSession, wh: Warehouse, token: str, reuse: bool = False) -> list[tuple[str, int]]:
    """Write and publish the three star tables; (table_name, rows) of each."""
    store_star(spark, wh, token, reuse)
    return [(name, _rows(spark, wh, "gold", name)) for name in GOLD_TABLES]


def refresh(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    wh: Warehouse,
    as_of: _dt.datetime | None = None,
    resume: bool = True,
) -> DataFrame:
    """Refresh the clean layer, then the star, in one run: (layer, table_name, rows).

    With resume, a rerun over the same raw files and as_of adopts every
    table an interrupted run had already completed and writes the rest, so
    it ends with exactly the tables of one uninterrupted run.
    """
    as_of = resolve_as_of(as_of)
    token = run_token(raw, as_of)
    silver_counts = load_silver_layer(spark, raw, wh, as_of, reuse=resume)
    gold_counts = materialise_star(spark, wh, token, reuse=resume)
    rows = [("silver", n, c) for n, c in silver_counts] + [("gold", n, c) for n, c in gold_counts]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def build_from_files(spark: SparkSession, source_dir: str, wh: Warehouse, as_of: _dt.datetime | None = None) -> DataFrame:
    """Load all delivery folders under `source_dir`, then refresh the clean tables and the star from the raw tables.

    Every table exists afterwards with its declared columns, even if no file loaded.
    Order lines with an impossible date stay in the raw table and are quarantined in
    silver `quarantined_order_lines`. Returns what is stored, by `stored_tables`.
    """
    load_batches(spark, read_delivery_folders(spark, source_dir), wh)
    raw = {name: scan(spark, wh, "bronze", name) for name in RAW_TABLES}
    sales, impossible = raw["crm_sales_details"], has_impossible_date()
    replace_table(sales.where(impossible), wh, "silver", "quarantined_order_lines", uuid.uuid4().hex[:12])
    refresh(spark, raw | {"crm_sales_details": sales.where(~impossible)}, wh, as_of, resume=False)
    return stored_tables(spark, wh)


def stored_tables(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(layer, table_name, column_types, rows) of every raw, clean and star table."""
    names = [(layer, name) for layer, tables in (("bronze", RAW_TABLES), ("silver", RAW_TABLES), ("gold", GOLD_TABLES)) for name in tables]
    found = []
    for layer, name in names:
        table = scan(spark, wh, layer, name)
        found.append((layer, name, [f"{column} {kind}" for column, kind in table.dtypes], table.count()))
    return spark.createDataFrame(found, "layer string, table_name string, column_types array<string>, rows bigint")


def _numbered_view(key: str, first: list[str], names: dict[str, str], bucket: str, rows: str) -> str:
    """SQL that numbers `rows` without a window over all of them.

    `bucket` rises with the order of the keys. A count for each bucket gives its
    first key, and row_number() runs within buckets.
    """
    columns = list(names.values())
    return f"""
WITH bucketed AS (SELECT *, {bucket} AS bucket FROM ({rows})),
starts AS (SELECT bucket, sum(size) OVER (ORDER BY bucket) - size AS start
           FROM (SELECT bucket, count(*) AS size FROM bucketed GROUP BY bucket))
SELECT CAST(start + row_number() OVER (PARTITION BY r.bucket ORDER BY {", ".join(dict.fromkeys([*first, *columns]))}) AS BIGINT) AS {key},
       {", ".join(columns)}
FROM bucketed r JOIN starts s ON r.bucket <=> s.bucket"""


def gold_view_sql(wh: Warehouse) -> dict[str, str]:
    """SQL of the three gold views over the clean tables."""
    silver, gold = (lambda name: wh.qualified("silver", name)), (lambda name: wh.qualified("gold", name))
    customers = customer_rows_sql(silver("crm_cust_info"), silver("erp_loc_a101"), silver("erp_cust_az12"))
    products = product_rows_sql(silver("crm_prd_info"), silver("erp_px_cat_g1v2"))
    return {
        "dim_customers": _numbered_view("customer_key", ["customer_id"], CUSTOMER_NAMES, "floor(customer_id / 4096)", customers),
        "dim_products": _numbered_view("product_key", ["start_date", "product_number"], PRODUCT_NAMES, "CAST(start_date AS DATE)", products),
        "fact_sales": fact_rows_sql(silver("crm_sales_details"), gold("dim_products"), gold("dim_customers")),
    }


def publish_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Create or replace the three gold views; (view_name, rows) read right after publishing."""
    create_layers(spark, wh)
    for name, sql in gold_view_sql(wh).items():
        publish_view(spark, wh.qualified("gold", name), sql)
    counts = [(wh.qualified("gold", name), spark.table(wh.qualified("gold", name)).count()) for name in GOLD_TABLES]
    return spark.createDataFrame(counts, "view_name string, rows bigint")


# Queries over a data folder; each writes into a fresh folder under the
# session's checkpoint root.


def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(fresh_folder(spark, label))


def load_silver(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    wh = _fresh_warehouse(spark, "load-silver")
    counts = load_silver_layer(spark, read_raw_tables(spark, data_dir), wh, as_of)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def refresh_warehouse(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    wh = _fresh_warehouse(spark, "refresh")
    return refresh(spark, read_raw_tables(spark, data_dir), wh, as_of)


def publish_gold_views(spark: SparkSession, data_dir: str, as_of: _dt.datetime = STANDARD_AS_OF) -> DataFrame:
    wh = _fresh_warehouse(spark, "gold-views")
    load_silver_layer(spark, read_raw_tables(spark, data_dir), wh, as_of)
    return publish_gold(spark, wh)


# Specification SQL (DuckDB dialect) for the row counts the jobs report.

_CLEAN_CTE_BY_TABLE = {
    "crm_cust_info": "clean_customers",
    "crm_prd_info": "clean_products",
    "crm_sales_details": "clean_order_lines",
    "erp_cust_az12": "clean_demographics",
    "erp_loc_a101": "clean_locations",
    "erp_px_cat_g1v2": "clean_categories",
}

LOAD_SILVER_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {cte}" for t, cte in _CLEAN_CTE_BY_TABLE.items()
)

REFRESH_WAREHOUSE_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    [f"SELECT 'silver' AS layer, '{t}' AS table_name, count(*) AS rows FROM {cte}"
     for t, cte in _CLEAN_CTE_BY_TABLE.items()]
    + [f"SELECT 'gold', '{t}', count(*) FROM {t}" for t in GOLD_TABLES]
)

PUBLISH_GOLD_VIEWS_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"SELECT 'gold.{t}' AS view_name, count(*) AS rows FROM {t}" for t in GOLD_TABLES
)


def _last_loaded_sql(table: str) -> str:
    last = f"SELECT max(batch_id) FROM load_report WHERE status = 'loaded' AND source = '{SOURCE_BY_TABLE[table].path}'"
    return f"SELECT {', '.join(column_names(BRONZE_DDL[table]))} FROM ({BRONZE_SQL[table]}) WHERE batch_id = ({last})"


def _described_sql(layer: str, table: str, ddl: str, source: str) -> str:
    types = ", ".join(f"'{c.strip()}'" for c in re.split(r",\s*(?=[a-z])", ddl))
    return f"SELECT '{layer}' AS layer, '{table}' AS table_name, [{types}] AS column_types, count(*) AS rows FROM {source}"


WAREHOUSE_FROM_FILES_SQL = f"""
WITH load_report AS ({LOAD_BRONZE_SQL}),
{", ".join(f"{t} AS ({_last_loaded_sql(t)})" for t in RAW_TABLES if t != "crm_sales_details")},
loaded_sales AS ({_last_loaded_sql("crm_sales_details")}),
crm_sales_details AS (SELECT * FROM loaded_sales WHERE {possible_dates_sql()}),
{STAR_CTES}
""" + " UNION ALL ".join(
    [_described_sql("bronze", t, BRONZE_DDL[t], "loaded_sales" if t == "crm_sales_details" else t) for t in RAW_TABLES]
    + [_described_sql("silver", t, SILVER_DDL[t], cte) for t, cte in _CLEAN_CTE_BY_TABLE.items()]
    + [_described_sql("gold", t, GOLD_DDL[t], t) for t in GOLD_TABLES]
)
