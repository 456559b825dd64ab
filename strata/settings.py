"""Run-wide settings: the load time and where intermediate data may be written."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Load time used when a job is not given one: the first instant after the
# extracts' horizon (order dates run to 2024-12-31). A fixed value keeps
# reruns identical; pass as_of explicitly for production loads.
STANDARD_AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)


def resolve_as_of(as_of: _dt.datetime | _dt.date | str | None) -> _dt.datetime:
    """Pin one load time for a run. None means now."""
    if as_of is None:
        return _dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, str):
        return _dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        return as_of
    return _dt.datetime(as_of.year, as_of.month, as_of.day)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a local master with no folder configured a private temporary folder
    is used; on a cluster an unset folder is an error, because a folder local
    to one machine is not visible to the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="strata-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def scale_conf(largest_input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of `largest_input_bytes` (compressed Parquet).

    Shuffle partitions are sized so that the largest shuffle (the order lines,
    about three times their compressed size once decoded) lands near
    `partition_bytes` per task; adaptive execution then coalesces small
    partitions and splits skewed ones. Scan splits use the same size.
    """
    decoded = largest_input_bytes * 3
    partitions = min(max(decoded // partition_bytes, 200), 200_000)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 2),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    for k, v in conf.items():
        spark.conf.set(k, v)
