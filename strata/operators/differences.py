"""Differences between two versions of a table whose rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = ("copies_before", "copies_after")

#: About how many rows of the earlier version a task compares at once.
TASK_ROWS = 500_000


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every different row whose number of copies changed, with `copies_before` and `copies_after`.

    Rows are equal if all their values are; NULLs are equal. Equal rows meet before they
    are counted, in as many tasks as the table needs: most rows differ from all others, so
    counting them where they are read would hold every row of a file in memory.
    """
    one, none = F.lit(1), F.lit(0)
    both = before.select("*", one.alias(COPIES[0]), none.alias(COPIES[1])).unionByName(after.select("*", none.alias(COPIES[0]), one.alias(COPIES[1])))
    tasks = max(int(before.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-before.count() // TASK_ROWS))
    counted = both.repartition(tasks, *before.columns).groupBy(*before.columns).agg(*[F.sum(c).cast("bigint").alias(c) for c in COPIES])
    return counted.where(F.col(COPIES[0]) != F.col(COPIES[1]))


def apply_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The later version of a table, from the earlier one and `row_changes`. Only changed rows are counted again."""
    columns = before.columns
    same = None
    for c in columns:
        equal = before[c].eqNullSafe(changes[c])
        same = equal if same is None else same & equal
    kept = before.join(changes, same, "left_anti")
    new = changes.where(F.col(COPIES[1]) > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), COPIES[1])))
    return kept.unionByName(new.select(*columns))
