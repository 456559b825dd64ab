"""Exact deduplication of whole texts, with frequent texts split off before the shuffle.

A Misra-Gries summary names the few digests that may be frequent. Their exact
counts and winners are then computed and broadcast, so the many copies of a
frequent text are settled where they are read. All other digests take an
ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import keep_marked, packed, read_table, saved

#: A digest with more than this share of all rows counts as frequent.
FREQUENT_SHARE = 1e-4
#: Digests that a summary counts. It names all above FREQUENT_SHARE, as its counts are off by less than that.
SUMMARY_SIZE = 1 << 15
#: Summaries that one task merges.
MERGED_AT_ONCE = 32


def _digest(text):
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def summarise(digests: DataFrame) -> DataFrame:
    """One Misra-Gries summary (`summary`) of all digests.

    Each task counts its own; summaries are then merged MERGED_AT_ONCE at a time, so what
    a task reads does not grow with the number of tasks before it.
    """
    groups = MERGED_AT_ONCE**2
    rows = digests.select(F.hex("digest").alias("digest"), (F.spark_partition_id() % groups).alias("part"))
    merged = rows.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(digest, {SUMMARY_SIZE})").alias("summary"))
    while groups > 1:
        groups //= MERGED_AT_ONCE
        merged = merged.groupBy((F.col("part") % groups).alias("part")).agg(F.expr(f"approx_top_k_combine(summary, {SUMMARY_SIZE})").alias("summary"))
    return merged.select("summary")


def frequent_winners(digests: DataFrame) -> DataFrame:
    """(`digest`, `winner`, `copies`) of all digests above FREQUENT_SHARE, and of a few rarer ones.

    `digests` has columns `id` and `digest`. At most 1 / FREQUENT_SHARE rows.
    """
    named = summarise(digests).select(F.explode(F.expr(f"approx_top_k_estimate(summary, {round(1 / FREQUENT_SHARE)})")).alias("top"))
    named = named.select(F.unhex("top.item").alias("digest"))
    return (
        digests.join(F.broadcast(named), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("winner"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )


def _saved_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return saved(docs.select(F.col(id_column).alias("id"), _digest(F.col(text_column)).alias("digest")))


def _label(digests: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled rows: the copies of frequent texts that a broadcast settles, and all others."""
    marked = digests.join(F.broadcast(winners), "digest", "left")
    is_settled = F.col("copies").isNotNull() & ~F.col("id").eqNullSafe(F.col("winner"))
    settled = marked.filter(is_settled).select("id", "digest", F.col("winner").alias("keep_id"), "copies", F.lit(False).alias("kept"))
    same = Window.partitionBy("digest")
    rest = marked.filter(~is_settled).select(
        "id",
        "digest",
        F.max("id").over(same).alias("keep_id"),
        F.coalesce("copies", F.count(F.lit(1)).over(same)).alias("copies"),
        (F.row_number().over(same.orderBy(F.desc_nulls_last("id"))) == 1).alias("kept"),
    )
    return settled, rest


def label_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `id`, `digest`, `keep_id`, `copies`, `kept`.

    Texts are equal when identical; null counts as empty. Of equal texts the row
    with the largest id is kept (a null id loses to any other), and of rows that
    repeat that id exactly one. An empty table gives no rows.
    """
    digests = _saved_digests(docs, id_column, text_column)
    settled, rest = _label(digests, saved(frequent_winners(digests)))
    return settled.union(rest)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` that `label_copies` keeps, with all their columns.

    Copies of frequent texts are removed while reading. For the others, ids and digests
    alone are shuffled to find the rows to drop.
    """
    digests = _saved_digests(docs, id_column, text_column)
    winners = saved(frequent_winners(digests))
    rows = packed(docs).select("doc", F.col(f"doc.`{id_column}`").alias("id"), _digest(F.col(f"doc.`{text_column}`")).alias("key"))
    left = rows.join(F.broadcast(winners), F.col("key") == F.col("digest"), "left").filter(F.col("copies").isNull() | F.col("id").eqNullSafe(F.col("winner")))
    _, rest = _label(digests, winners)
    return keep_marked(left.select("doc", "id", "key"), rest.select("id", F.col("digest").alias("key"), "kept")).select("doc.*")


def copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and the size of its group."""
    return label_copies(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
