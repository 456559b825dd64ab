"""Streaming ingest of delivered extract files.

Landed files are read with the file source (a Parquet folder of extract
lines). Every micro-batch is parsed with the same rules as the batch loads;
the results go to idempotent per-epoch sinks. A file may arrive split over
several micro-batches, so its outcome (more than ten rejects fails it) is
taken over the sum of its per-epoch counts, and loaded raw rows are the
accepted rows of files whose outcome is 'loaded'.

Running totals and latest records use Structured Streaming aggregations in
update mode: the state store keeps one row per (batch, order date) or per
(batch, customer), so a restart resumes from the checkpointed state, late
lines update old dates, and the answer does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import amounts, dates
from strata.plans.silver import clean_customers
from strata.sources.extracts import MAX_REJECTS, parse_file_lines, parse_lines, typed_columns
from strata.sources.schemas import BRONZE_DDL, SOURCE_BY_TABLE, SOURCE_FILES, schema
from strata.sources.storage import Warehouse, create_layers, replace_table
from strata.sources.tables import EXTRACT_LINES_DDL
from strata.streaming.sinks import latest_per_key, read_epochs, write_epoch

SALES = SOURCE_BY_TABLE["crm_sales_details"]
CUSTOMERS = SOURCE_BY_TABLE["crm_cust_info"]


def landed_lines(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Extract lines of the files landing in `landing_dir`, as a stream."""
    reader = spark.readStream.schema(schema(EXTRACT_LINES_DDL))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def start_stream(df_writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# File ingest ----------------------------------------------------------------


class ExtractIngest:
    """Folders of the streaming ingest inside a warehouse."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def history(self, table: str) -> str:
        return self.wh.table_dir("bronze", f"{table}_history")

    @property
    def quarantine(self) -> str:
        return self.wh.table_dir("bronze", "extract_quarantine")

    @property
    def file_counts(self) -> str:
        return self.wh.table_dir("bronze", "extract_file_counts")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Parse one micro-batch once and write its rows, rejects and per-file counts.

        Only the file types present in the micro-batch are parsed (their list
        has at most six values). Every write replaces this epoch's partition,
        so a replayed epoch leaves the same rows.
        """
        present = {r.source for r in batch.select("source").distinct().collect()}
        sources = [s for s in SOURCE_FILES if s.path in present]
        if not sources:
            return
        parsed = parse_lines(batch, sources, keep_headers=True).persist()
        try:
            for k, source in enumerate(sources):
                accepted = parsed.where(
                    (F.col("_layout") == k) & ~F.col("_header") & F.col("reason").isNull()
                ).select("batch_id", "source", "line_no", *typed_columns(source))
                write_epoch(accepted, self.history(source.table), epoch_id)
            rejects = parsed.where(F.col("reason").isNotNull()).select(
                "batch_id", "source", "line_no", "reason", "line"
            )
            write_epoch(rejects, self.quarantine, epoch_id)
            per_file = parsed.groupBy("batch_id", "source").agg(
                F.count(F.when(~F.col("_header") & F.col("reason").isNull(), 1)).cast("bigint").alias("accepted"),
                F.count("reason").cast("bigint").alias("rejected"),
            )
            write_epoch(per_file, self.file_counts, epoch_id)
        finally:
            parsed.unpersist()

    def start(self, lines: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        return start_stream(lines.writeStream.foreachBatch(self.process), checkpoint_dir, available_now)

    def status(self, spark: SparkSession) -> DataFrame:
        """One row per file seen so far: status, rows_loaded, rows_rejected."""
        counts = read_epochs(spark, self.file_counts, "batch_id bigint, source string, accepted bigint, rejected bigint")
        totals = counts.groupBy("batch_id", "source").agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
        )
        loaded = F.col("rejected") <= MAX_REJECTS
        return totals.select(
            "batch_id",
            "source",
            F.when(loaded, "loaded").otherwise("failed").alias("status"),
            F.when(loaded, F.col("accepted")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.col("rejected").cast("bigint").alias("rows_rejected"),
        )

    def loaded_rows(self, spark: SparkSession, table: str) -> DataFrame:
        """Raw history of `table`: accepted rows of files that were loaded."""
        source = SOURCE_BY_TABLE[table]
        rows = read_epochs(
            spark, self.history(table), "batch_id bigint, source string, line_no int, " + BRONZE_DDL[table]
        )
        loaded = self.status(spark).where(F.col("status") == "loaded").select("batch_id", "source")
        return rows.join(loaded, ["batch_id", "source"], "left_semi").select("batch_id", "line_no", *source.columns)


# Daily sales ----------------------------------------------------------------


DAILY_LOG_DDL = "batch_id bigint, order_date date, lines bigint, sales bigint, rejected bigint"


class DailySales:
    """Running sales per order date from the stream of sales lines."""

    def __init__(self, wh: Warehouse):
        self.changelog = wh.table_dir("gold", "daily_sales_changelog")

    def aggregate(self, lines: DataFrame) -> DataFrame:
        parsed = parse_file_lines(lines, SALES)
        possible = ~(
            dates.impossible_int_date("sls_order_dt")
            | dates.impossible_int_date("sls_ship_dt")
            | dates.impossible_int_date("sls_due_dt")
        )
        ok = F.col("reason").isNull() & possible
        order_date = F.when(ok, dates.parse_int_date("sls_order_dt", "null"))
        sales = F.when(ok, amounts.repair_sales("sls_sales", "sls_quantity", "sls_price"))
        return parsed.groupBy("batch_id", order_date.alias("order_date")).agg(
            F.count(F.when(ok, 1)).cast("bigint").alias("lines"),
            F.sum(sales).cast("bigint").alias("sales"),
            F.count("reason").cast("bigint").alias("rejected"),
        )

    def start(self, lines: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        updates = self.aggregate(lines).writeStream.outputMode("update").foreachBatch(
            lambda df, epoch: write_epoch(df, self.changelog, epoch)
        )
        return start_stream(updates, checkpoint_dir, available_now)

    def totals(self, spark: SparkSession) -> DataFrame:
        """Current totals: one row per order date (NULL one group) over loaded files."""
        state = latest_per_key(read_epochs(spark, self.changelog, DAILY_LOG_DDL), ["batch_id", "order_date"])
        failed = state.groupBy("batch_id").agg(F.sum("rejected").alias("r")).where(F.col("r") > MAX_REJECTS)
        return (
            state.join(failed.select("batch_id"), "batch_id", "left_anti")
            .groupBy("order_date")
            .agg(F.sum("lines").cast("bigint").alias("order_lines"), F.sum("sales").cast("bigint").alias("total_sales"))
            .where(F.col("order_lines") > 0)
        )


# Latest customers -------------------------------------------------------------


CUSTOMER_COLUMNS = CUSTOMERS.columns
LATEST_LOG_DDL = (
    "batch_id bigint, cst_id int, best struct<undated:boolean, newest:int, cst_key:string, cst_firstname:string, "
    "cst_lastname:string, cst_marital_status:string, cst_gndr:string, cst_create_date:date>, rejected bigint"
)


def _preference() -> F.Column:
    """A struct whose minimum is the record the clean customer rules keep.

    Dated before undated, then newest date first (negated day number), then
    the raw text columns ascending with NULL first, as struct fields compare.
    """
    return F.struct(
        F.col("cst_create_date").isNull().alias("undated"),
        (-F.unix_date("cst_create_date")).alias("newest"),
        "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
    )


class LatestCustomers:
    """Latest clean record per customer id from the stream of customer lines."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.changelog = wh.table_dir("silver", "latest_customers_changelog")

    def aggregate(self, lines: DataFrame) -> DataFrame:
        parsed = parse_file_lines(lines, CUSTOMERS)
        accepted = F.col("reason").isNull()
        keep = accepted & F.col("cst_id").isNotNull()
        return parsed.groupBy("batch_id", F.when(accepted, F.col("cst_id")).alias("cst_id")).agg(
            F.min(F.when(keep, _preference())).alias("best"),
            F.count("reason").cast("bigint").alias("rejected"),
        )

    def start(self, lines: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        def sink(df: DataFrame, epoch: int) -> None:
            write_epoch(df, self.changelog, epoch)
            create_layers(df.sparkSession, self.wh)
            replace_table(self.current(df.sparkSession), self.wh, "silver", "stream_customers", f"e{epoch}")

        updates = self.aggregate(lines).writeStream.outputMode("update").foreachBatch(sink)
        return start_stream(updates, checkpoint_dir, available_now)

    def current(self, spark: SparkSession) -> DataFrame:
        """Clean customers over accepted lines of loaded files, one row per cst_id."""
        state = latest_per_key(read_epochs(spark, self.changelog, LATEST_LOG_DDL), ["batch_id", "cst_id"])
        failed = state.groupBy("batch_id").agg(F.sum("rejected").alias("r")).where(F.col("r") > MAX_REJECTS)
        best = (
            state.join(failed.select("batch_id"), "batch_id", "left_anti")
            .where(F.col("cst_id").isNotNull() & F.col("best").isNotNull())
            .groupBy("cst_id")
            .agg(F.min("best").alias("best"))
        )
        raw = best.select("cst_id", *[F.col(f"best.{c}").alias(c) for c in CUSTOMER_COLUMNS[1:]])
        return clean_customers(raw).drop("dwh_create_date")
