"""Raw (bronze) rows from delivered extract files, and the per-batch load report.

A delivery batch holds six files, loaded in a fixed order; a file with more
than ten rejected lines fails and the rest of its batch is skipped. Batches
are independent, so every outcome is a per-file aggregate joined back: no
step orders batches or sends a batch to one task.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.materialise import materialise
from strata.plans.concurrent import results_or_raise, run_all
from strata.settings import fresh_folder
from strata.sources.extracts import (
    FILE_COUNTS_SQL,
    MAX_REJECTS,
    ParsedFiles,
    bronze_from_extracts,
    parse_file_lines,
    read_extract_file_lines,
    rejected_lines,
)
from strata.sources.schemas import BRONZE_DDL, SOURCE_FILES, SourceFile
from strata.sources.storage import TableLoadError, Warehouse, create_layers, create_tables, replace_table, scan
from strata.sources.tables import read_extract_lines


def load_order(source: Column) -> Column:
    """Position of a source file in a batch's load order (NULL for unknown files)."""
    expr = None
    for i, s in enumerate(SOURCE_FILES):
        expr = F.when(source == s.path, F.lit(i)) if expr is None else expr.when(source == s.path, F.lit(i))
    return expr


def batch_load_report(files: ParsedFiles) -> DataFrame:
    """One row per delivered (batch_id, source): status, rows_loaded, rows_rejected.

    status is 'loaded' or 'failed' by the file's own rejects, and 'skipped'
    for files after the first failed file of the batch. The batch rule is a
    window over the per-file counts (six rows per batch).
    """
    per_file = files.outcomes().withColumn("_order", load_order(F.col("source")))
    first_failed = F.min(F.when(~F.col("loaded"), F.col("_order"))).over(Window.partitionBy("batch_id"))
    with_first = per_file.withColumn("_first_failed", first_failed)
    skipped = F.col("_first_failed").isNotNull() & (F.col("_order") > F.col("_first_failed"))
    status = F.when(skipped, "skipped").when(F.col("loaded"), "loaded").otherwise("failed")
    return with_first.select(
        "batch_id",
        "source",
        status.alias("status"),
        F.when(~skipped & F.col("loaded"), F.col("accepted")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(~skipped, F.col("rejected")).cast("bigint").alias("rows_rejected"),
    )


# Queries over a data folder.


def _bronze(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return bronze_from_extracts(read_extract_lines(spark, data_dir), table)


def bronze_crm_cust_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir, "crm_cust_info")


def bronze_crm_prd_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir, "crm_prd_info")


def bronze_crm_sales_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir, "crm_sales_details")


def bronze_erp_cust_az12(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir, "erp_cust_az12")


def bronze_erp_loc_a101(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir, "erp_loc_a101")


def bronze_erp_px_cat_g1v2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir, "erp_px_cat_g1v2")


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected lines, as stored in the quarantine table."""
    wh = Warehouse(fresh_folder(spark, "quarantine"))
    create_layers(spark, wh)
    replace_table(rejected_lines(read_extract_lines(spark, data_dir)), wh, "bronze", "rejected_lines", uuid.uuid4().hex[:12])
    return scan(spark, wh, "bronze", "rejected_lines")


def load_batches(spark: SparkSession, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Load every delivered batch into the raw tables of `wh`; returns the load report.

    The six tables exist afterwards with their declared columns, empty where no file
    has ever loaded. A raw table is replaced by each file that loads, so it ends with
    the rows of the last batch, by id, whose file did. Only those are written. A table
    without any loaded file keeps its previous rows. Rejected lines of all files go to
    the quarantine table.
    """
    create_tables(spark, wh, "bronze", BRONZE_DDL, keep=True)
    token = uuid.uuid4().hex[:12]
    files = ParsedFiles(lines)
    report = materialise(batch_load_report(files), "load-report")
    last = report.where("status = 'loaded'").groupBy("source").agg(F.max("batch_id").alias("batch_id"))
    batch_of = {r.source: r.batch_id for r in last.collect()}  # one row per raw table

    def load(source: SourceFile) -> str:
        rows = files.accepted(source.table).where(F.col("batch_id") == batch_of[source.path])
        return replace_table(rows.select(*source.columns), wh, "bronze", source.table, token)

    loads = {s.table: partial(load, s) for s in SOURCE_FILES if s.path in batch_of}
    results_or_raise(run_all(loads | {"rejected_lines": lambda: replace_table(files.rejected(), wh, "bronze", "rejected_lines", token)}))
    return report


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_batches(spark, read_extract_lines(spark, data_dir), Warehouse(fresh_folder(spark, "load-bronze")))


# Specification SQL (DuckDB dialect) for the load report.

_ORDER_SQL = "CASE source " + " ".join(f"WHEN '{s.path}' THEN {i}" for i, s in enumerate(SOURCE_FILES)) + " END"

LOAD_BRONZE_SQL = f"""
WITH files AS (SELECT batch_id, source, {_ORDER_SQL} AS ord FROM extract_lines
               WHERE {_ORDER_SQL} IS NOT NULL GROUP BY ALL),
counts AS ({FILE_COUNTS_SQL}),
per_file AS (
  SELECT f.batch_id, f.source, f.ord, coalesce(c.accepted, 0) AS accepted, coalesce(c.rejected, 0) AS rejected,
         coalesce(c.rejected, 0) <= {MAX_REJECTS} AS loaded
  FROM files f LEFT JOIN counts c USING (batch_id, source)),
marked AS (SELECT *, min(CASE WHEN NOT loaded THEN ord END) OVER (PARTITION BY batch_id) AS first_failed FROM per_file)
SELECT batch_id, source,
       CASE WHEN first_failed IS NOT NULL AND ord > first_failed THEN 'skipped'
            WHEN loaded THEN 'loaded' ELSE 'failed' END AS status,
       CAST(CASE WHEN (first_failed IS NULL OR ord <= first_failed) AND loaded THEN accepted ELSE 0 END AS BIGINT)
         AS rows_loaded,
       CAST(CASE WHEN first_failed IS NULL OR ord <= first_failed THEN rejected END AS BIGINT) AS rows_rejected
FROM marked"""


# The raw-layer load from a folder of delivered CSV files.


def read_source_file(spark: SparkSession, source_dir: str, source: SourceFile, batch_id: int = 0) -> DataFrame:
    """Lines of one delivered CSV file of `source_dir`, shaped as extract lines."""
    lines = read_extract_file_lines(spark, f"{source_dir.rstrip('/')}/{source.path}")
    return lines.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(source.path).alias("source"),
        "line_no",
        "line",
    )


def load_source_folder(
    spark: SparkSession, source_dir: str, wh: Warehouse, batch_id: int = 0, max_rejects: int = MAX_REJECTS
) -> DataFrame:
    """Refresh the six raw tables from the CSV files of one delivery folder, in load order.

    Each file is parsed with a fixed schema; rejected lines go to the
    quarantine table. A file with more than `max_rejects` rejects raises a
    TableLoadError naming its table: that table keeps its previous rows and
    the later files are not loaded. Returns the load report of the files
    loaded so far (batch_id, source, status, rows_loaded, rows_rejected).
    """
    create_layers(spark, wh)
    token = f"b{batch_id}-{uuid.uuid4().hex[:8]}"
    report = []
    for source in SOURCE_FILES:
        parsed = parse_file_lines(read_source_file(spark, source_dir, source, batch_id), source).persist()
        try:
            counts = parsed.agg(
                F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"), F.count("reason").alias("rejected")
            ).first()
            rejects = parsed.where(F.col("reason").isNotNull()).select("batch_id", "source", "line_no", "reason", "line")
            # One partition per file, so a repeated load replaces its own rejects.
            rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "source").parquet(
                wh.table_dir("bronze", "extract_quarantine")
            )
            if counts.rejected > max_rejects:
                report.append((batch_id, source.path, "failed", 0, counts.rejected))
                raise TableLoadError(
                    wh.qualified("bronze", source.table), ValueError(f"{counts.rejected} rejected lines")
                )
            rows = parsed.where(F.col("reason").isNull()).select(*source.columns)
            replace_table(rows, wh, "bronze", source.table, token)
            report.append((batch_id, source.path, "loaded", counts.accepted, counts.rejected))
        finally:
            parsed.unpersist()
    return spark.createDataFrame(report, LOAD_REPORT_DDL)


LOAD_REPORT_DDL = "batch_id bigint, source string, status string, rows_loaded bigint, rows_rejected bigint"
