"""Warehouse storage: layers as catalog databases, tables as immutable Parquet versions.

Every write goes to a new version folder under the table's folder; only
when Spark has committed it (its `_SUCCESS` marker exists) does the catalog
table switch to it, with `ALTER TABLE ... SET LOCATION`. A failed write
therefore leaves the table on its previous version, and readers never see
half-written data. Version folders are named `<token>-<attempt>`: a rerun
with the same token (same inputs and load time) can reuse a version that an
interrupted run already completed, because every job here is deterministic.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


class TableLoadError(RuntimeError):
    """A table could not be written; it keeps its previous content."""

    def __init__(self, table: str, cause: BaseException | None = None):
        super().__init__(f"loading {table} failed: {cause}")
        self.table = table


@dataclass(frozen=True)
class Warehouse:
    """A warehouse folder; catalog databases are named `<prefix><layer>`."""

    root: str
    prefix: str = ""

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"


def create_layers(spark: SparkSession, wh: Warehouse, reset: bool = False) -> None:
    """Create the three layer databases if absent (existing tables are kept).

    Databases are placed in a catalog folder that holds no table data; every
    table is external and points at its own version folder. With reset, the
    layers' tables and views are unregistered first; no file is removed.
    """
    if reset:
        unregister_layers(spark, wh)
    for layer in LAYERS:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {wh.database(layer)} LOCATION '{wh.root.rstrip('/')}/_catalog/{layer}'"
        )


def unregister_layers(spark: SparkSession, wh: Warehouse) -> None:
    """Remove every table and view of the layers from the catalog; their files stay in place."""
    for layer in LAYERS:
        db = wh.database(layer)
        if not spark.catalog.databaseExists(db):
            continue
        for t in spark.catalog.listTables(db):
            kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} IF EXISTS {db}.{t.name}")


def completed_version(spark: SparkSession, wh: Warehouse, layer: str, table: str, token: str) -> str | None:
    """Folder of a version completed under `token`, if any."""
    found = read_if_written(spark, _finished(wh, layer, table, token), "path string").agg(F.min("path")).first()
    return found[0]


def _finished(wh: Warehouse, layer: str, table: str, token: str) -> str:
    """Where the folders of versions completed under `token` are listed."""
    return f"{wh.root.rstrip('/')}/finished/{layer}/{table}/{token}"


def read_if_written(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at `path`, or an empty one if nothing has been written there."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def write_version(df: DataFrame, wh: Warehouse, layer: str, table: str, token: str) -> str:
    """Write `df` as a new version folder; raise TableLoadError naming the table on failure."""
    path = f"{wh.table_dir(layer, table)}/{token}-{uuid.uuid4().hex[:12]}"
    try:
        df.write.mode("errorifexists").parquet(path)
        done = df.sparkSession.createDataFrame([(path,)], "path string").coalesce(1)
        done.write.mode("append").parquet(_finished(wh, layer, table, token))
    except Exception as exc:
        raise TableLoadError(wh.qualified(layer, table), exc) from exc
    return path


def point_table(spark: SparkSession, wh: Warehouse, layer: str, table: str, path: str) -> None:
    """Make the catalog table `layer.table` read the version at `path`."""
    name = wh.qualified(layer, table)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def replace_table(
    df: DataFrame, wh: Warehouse, layer: str, table: str, token: str, reuse: bool = False
) -> str:
    """Stage `df` as a new version and switch the table to it only after it is complete.

    With reuse, a version already committed under the same token is adopted
    instead of being written again.
    """
    spark = df.sparkSession
    path = completed_version(spark, wh, layer, table, token) if reuse else None
    if path is None:
        path = write_version(df, wh, layer, table, token)
    point_table(spark, wh, layer, table, path)
    return path


def create_tables(spark: SparkSession, wh: Warehouse, layer: str, ddl: dict[str, str], keep: bool = False) -> None:
    """(Re)create every table of a layer, empty, with its declared schema. With keep, existing tables stay as they are."""
    create_layers(spark, wh)
    for table, columns in ddl.items():
        if keep and _is_stored(spark, wh, layer, table):
            continue
        empty = spark.createDataFrame([], columns)
        point_table(spark, wh, layer, table, write_version(empty, wh, layer, table, "empty"))


def _is_stored(spark: SparkSession, wh: Warehouse, layer: str, table: str) -> bool:
    """Whether the catalog has the table with files of this warehouse, not of another one with the same names."""
    name = wh.qualified(layer, table)
    if not spark.catalog.tableExists(name):
        return False
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return place is not None and f"{wh.table_dir(layer, table).removeprefix('file:')}/" in place.data_type


def scan(spark: SparkSession, wh: Warehouse, layer: str, table: str) -> DataFrame:
    """The current version of a stored table."""
    return spark.table(wh.qualified(layer, table))


def publish_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create or replace a named view; it is resolved again on every read.

    A materialised table of the same name is unregistered first (its files
    stay), so the name switches from stored rows to live rows.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
