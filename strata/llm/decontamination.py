"""Benchmark decontamination: find the windows of benchmark items that occur in documents.

A prefix-filtered set join. Each item is cut into windows of consecutive words,
and a window into short shingles. The documents' own counts order the shingles by
rarity. As a window must be contained whole, its prefix is its single rarest
shingle: only documents that have it can hold the window. The shingle's place in
the window then bounds where the window starts and ends, and the words between
are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import broadcast_within, count_words, packed, read_table, saved, split_words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def _hash(row_words: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(row_words, at + i) for i in range(width)])


def item_windows(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(`window`, `items`): each different run of WINDOW_WORDS item words, with the ids of its items.

    An item with fewer words is one window; one without words has none.
    """
    split = items.select(F.col(id_column).alias("item"), split_words(F.col(text_column)).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (WINDOW_WORDS - 1), F.lit(1)))
    return (
        split.select("item", "w", F.explode(starts).alias("start"))
        .select("item", F.expr(f"slice(w, start, {WINDOW_WORDS})").alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def _positions(docs: DataFrame, width: int) -> DataFrame:
    """A row for every shingle of `width` words in `docs` (`id`, `text`, `same`), with its hash."""
    split = docs.select("id", "same", split_words(F.col("text")).alias("w"))
    return split.select("id", "same", "w", F.posexplode("w").alias("at", "word")).filter(F.col("at") <= F.size("w") - width).withColumn("key", _hash(F.col("w"), F.col("at"), width))


def window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Places in `docs` (`id`, `text`, `same`) that hold a window: `id`, `same`, `start`, `length`, `items`."""
    windows = windows.withColumn("width", F.least(F.size("window"), F.lit(SHINGLE_WORDS)))
    found = []
    for width in sorted(r[0] for r in windows.select("width").distinct().collect()):  # at most SHINGLE_WORDS values
        shingles = windows.filter(F.col("width") == width).select("window", "items", F.explode(F.sequence(F.lit(0), F.size("window") - width)).alias("offset"))
        shingles = saved(shingles.withColumn("key", _hash(F.col("window"), F.col("offset"), width)))
        places = _positions(docs, width)
        counts = places.join(broadcast_within(shingles.select("key").distinct()), "key", "left_semi").groupBy("key").count()
        rarest = (
            shingles.join(counts, "key")  # a shingle that no document has rules its window out
            .groupBy("window", "items")
            .agg(F.count(F.lit(1)).alias("present"), F.min(F.struct("count", "offset", "key")).alias("prefix"))
            .filter(F.col("present") == F.size("window") - (width - 1))
            .select("window", "items", "prefix.offset", "prefix.key")
        )
        first = F.greatest(F.col("at") - (WINDOW_WORDS - width), F.lit(0))
        around = places.select("id", "same", "key", "at", F.size("w").alias("n"), first.alias("first"), F.slice("w", first + 1, F.lit(2 * WINDOW_WORDS - width)).alias("around"))
        start, length = F.col("at") - F.col("offset"), F.size("window")
        found.append(
            around.join(broadcast_within(saved(rarest)), "key")
            .filter((start >= 0) & (start + length <= F.col("n")))
            .filter(F.slice("around", start - F.col("first") + 1, length) == F.col("window"))
            .select("id", "same", start.alias("start"), length.alias("length"), "items")
        )
    return reduce(DataFrame.union, found) if found else docs.select("id", "same", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit(None).cast(windows.schema["items"].dataType).alias("items")).limit(0)


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows with the same id and text have the same outcome; `same` tells texts under a repeated id apart."""
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("same"))


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `id`, `words`, `hit_words` (inside any window) and the sorted `items` they come from.

    Null and empty texts have no words and no hits. Items with a null id count as
    hits but are not listed. An empty benchmark hits nothing.
    """
    keyed = _keyed(docs, id_column, text_column)
    inside = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    windows = saved(item_windows(items))
    hits = (
        window_hits(keyed, windows)
        .groupBy("id", "same")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
        .select(F.col("id").alias("hit_id"), F.col("same").alias("hit_same"), F.size(inside).cast("long").alias("hit_words"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )
    rows = keyed.select("id", "same", count_words(F.col("text")).alias("words"))
    return rows.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("same") == F.col("hit_same")), "left").select(
        "id", "words", F.coalesce("hit_words", F.lit(0)).cast("long").alias("hit_words"), F.coalesce("items", F.array().cast(windows.schema["items"].dataType)).alias("items")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` that hold no window of an item, with all their columns."""
    hits = saved(window_hits(_keyed(docs, id_column, text_column), saved(item_windows(items))).select("id", "same").distinct())
    rows = packed(docs)
    match = F.col(f"doc.`{id_column}`").eqNullSafe(F.col("id")) & (F.xxhash64(f"doc.`{text_column}`") == F.col("same"))
    return rows.join(broadcast_within(hits), match, "left_anti").select("doc.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, those inside benchmark windows, and a digest of the items hit."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("words").alias("n_words"),
        F.col("hit_words").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("hit_words") > 0).alias("contaminated"),
    )
