"""Order lines of the stream with their customer's number and country, whichever lands first.

A join of streams would have to forget order lines whose customer is long in coming. Here
order lines stay in the raw history. Each micro-batch writes the lines it brings, and
those stored earlier whose customer or location it touches, as the next version of these
lines. So a line is completed however late its customer lands, and a micro-batch costs
what it changes. One that is replayed after a stop writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import decode, text
from strata.operators.materialise import materialise
from strata.plans.incremental import newest_customer_records, split_accepted_sales
from strata.sources.schemas import BRONZE_DDL, SOURCE_BY_TABLE
from strata.sources.storage import Warehouse
from strata.streaming.extracts import ExtractIngest, start_stream
from strata.streaming.sinks import latest_per_key, read_epochs, write_epoch

TABLES = ("crm_sales_details", "crm_cust_info", "erp_loc_a101")
LINE = ["batch_id", "line_no"]
ENRICHED_DDL = "batch_id bigint, line_no int, sls_ord_num string, sls_cust_id int, sls_sales int, customer_number string, country string"


class EnrichedSales:
    """The versions of enriched order lines, and the raw history they are made from."""

    def __init__(self, wh: Warehouse):
        self.ingest = ExtractIngest(wh)
        self.versions = wh.table_dir("silver", "enriched_sales")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.where(F.col("source").isin([SOURCE_BY_TABLE[t].path for t in TABLES])).persist()
        try:
            self.ingest.process(files, epoch_id)
            touched = materialise(files.select("batch_id", "source").distinct(), "touched-files")
        finally:
            files.unpersist()
        if not touched.isEmpty():
            write_epoch(self._enriched(spark, touched), self.versions, epoch_id)

    def _rows_of(self, spark: SparkSession, table: str, files: DataFrame) -> DataFrame:
        """Stored rows of these files. Those that have failed by now count too, as their customers lose them."""
        rows = read_epochs(spark, self.ingest.history(table), f"batch_id bigint, source string, line_no int, {BRONZE_DDL[table]}")
        return rows.join(files, ["batch_id", "source"], "left_semi")

    def _enriched(self, spark: SparkSession, touched: DataFrame) -> DataFrame:
        """Loaded order lines that the files in `touched` hold, or whose customer or location they hold."""
        records = self.ingest.loaded_rows(spark, "crm_cust_info")
        place = text.key(text.strip_id_separators("cid")).alias("place")
        moved = self._rows_of(spark, "erp_loc_a101", touched).select(place)
        changed = self._rows_of(spark, "crm_cust_info", touched).select("cst_id")
        changed = changed.union(records.join(moved, text.key("cst_key") == F.col("place"), "left_semi").select("cst_id"))

        own = touched.where(F.col("source") == SOURCE_BY_TABLE["crm_sales_details"].path).select("batch_id", F.lit(True).alias("own"))
        lines = split_accepted_sales(self.ingest.loaded_rows(spark, "crm_sales_details"))[0]
        lines = lines.select(*LINE, "sls_ord_num", "sls_cust_id", "sls_sales").join(own, "batch_id", "left")
        changed = changed.distinct().select(F.col("cst_id").alias("sls_cust_id"), F.lit(True).alias("changed"))
        lines = materialise(lines.join(changed, "sls_cust_id", "left").where("own OR changed").drop("own", "changed"), "lines-to-complete")

        ids = lines.select(F.col("sls_cust_id").alias("cst_id")).distinct()
        customers = newest_customer_records(records.join(ids, "cst_id", "left_semi"))
        customers = customers.select(F.col("cst_id").alias("sls_cust_id"), F.col("cst_key").alias("customer_number"))
        latest = F.max_by(decode.standardize_country("cntry"), F.struct(*LINE)).alias("country")
        places = self.ingest.loaded_rows(spark, "erp_loc_a101").groupBy(place).agg(latest)
        customers = customers.join(places, text.key("customer_number") == F.col("place"), "left").drop("place")
        return lines.join(customers, "sls_cust_id", "left").select(*LINE, "sls_ord_num", "sls_cust_id", "sls_sales", "customer_number", "country")

    def start(self, lines: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        return start_stream(lines.writeStream.foreachBatch(self.process), checkpoint_dir, available_now)

    def current(self, spark: SparkSession) -> DataFrame:
        """Every order line of loaded files once, in its newest version."""
        status = self.ingest.status(spark).where((F.col("source") == SOURCE_BY_TABLE["crm_sales_details"].path) & (F.col("status") == "loaded"))
        return latest_per_key(read_epochs(spark, self.versions, ENRICHED_DDL), LINE).join(status.select("batch_id"), "batch_id", "left_semi")
