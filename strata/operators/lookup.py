"""Left lookups: attach columns of a second table by an equality of keys.

Unmatched rows keep NULLs and repeated right-side keys repeat the left row;
nothing is deduplicated. The right side is broadcast only after its size is
measured (`broadcast_if_small`); beyond the threshold the join shuffles, and
adaptive execution splits a hot left-side key across tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType


def measured_bytes(df: DataFrame) -> int:
    """Exact payload size of `df`: string bytes plus fixed widths, from one aggregate.

    Meant for a materialised (checkpointed or stored) table, where the scan
    is cheap compared with the join it decides.
    """
    sizes = []
    fixed = 0
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.sum(F.octet_length(F.col(field.name))), F.lit(0)))
        else:
            fixed += 8
    row = df.agg(F.count(F.lit(1)).alias("rows"), *[s.alias(f"s{i}") for i, s in enumerate(sizes)]).first()
    return int(row["rows"]) * (fixed + 16) + sum(int(row[f"s{i}"]) for i in range(len(sizes)))


def _bytes(setting: str) -> int:
    """A size setting such as 10485760, 10MB or 1g in bytes."""
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(number) << {"": 0, "k": 10, "m": 20, "g": 30, "t": 40}[unit]


#: How many times spark.sql.autoBroadcastJoinThreshold a table of measured size may have.
#: The threshold is low because it guards against wrong estimates.
MEASURED_SHARE = 16


def broadcast_if_small(df: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """`df` marked for broadcast when its measured size is within the limit.

    The limit defaults to MEASURED_SHARE times spark.sql.autoBroadcastJoinThreshold
    (no broadcast when that is negative).
    """
    if limit_bytes is None:
        limit_bytes = MEASURED_SHARE * _bytes(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB"))
    if limit_bytes < 0:
        return df
    return F.broadcast(df) if measured_bytes(df) <= limit_bytes else df


def left_lookup(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """`left` LEFT JOIN `right` ON left_key = right_key (NULL keys never match)."""
    return left.join(right, left_key == right_key, "left")


def split_hot_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """`left` LEFT JOIN `right` on left_key = right_key, with hot keys joined apart.

    `hot_keys` (one column `key`, a few values known to hold a large share of
    `left`) is broadcast. Left rows with a hot key meet only the right rows of
    those keys, broadcast as well (their size is measured first); all other
    rows take an ordinary shuffled join whose partitions are no longer
    dominated by the hot keys. The split is deterministic, so retried tasks
    see the same rows, and nothing is dropped: rows with NULL keys go to the
    ordinary join and find no match.
    """
    hot = F.broadcast(hot_keys.select(F.col("key").alias("_hot")).distinct())
    left_hot = left.join(hot, F.col(left_key) == F.col("_hot"), "left_semi")
    left_cold = left.join(hot, F.col(left_key) == F.col("_hot"), "left_anti")
    right_hot = right.join(hot, F.col(right_key) == F.col("_hot"), "left_semi")
    right_cold = right.join(hot, F.col(right_key) == F.col("_hot"), "left_anti")
    joined_hot = left_lookup(left_hot, broadcast_if_small(right_hot), F.col(left_key), F.col(right_key))
    joined_cold = left_lookup(left_cold, right_cold, F.col(left_key), F.col(right_key))
    return joined_hot.unionByName(joined_cold)


#: Rows of one key from which a lookup multiplies the left rows so much that they are spread first.
MANY_ROWS = 8


def split_repeated_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> list[tuple[DataFrame, DataFrame]]:
    """Pairs of (left, right) rows whose lookups together are the lookup of `left` in `right`.

    A key with many right rows turns each of its left rows into as many. Where
    such left rows lie close together, a few tasks would produce most of the
    result, so they are dealt out evenly over the session's shuffle partitions. All
    other rows stay where they are. Meant for a materialised `right`.
    """
    repeated = right.groupBy(F.col(right_key).alias("_repeated")).count().where(F.col("count") >= MANY_ROWS).select("_repeated")
    if repeated.isEmpty():
        return [(left, right)]
    repeated = broadcast_if_small(repeated)

    def rows(df: DataFrame, key: str, how: str) -> DataFrame:
        return df.join(repeated, F.col(key) == F.col("_repeated"), how)

    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = rows(left, left_key, "left_semi").repartition(tasks)
    return [(spread, rows(right, right_key, "left_semi")), (rows(left, left_key, "left_anti"), rows(right, right_key, "left_anti"))]
