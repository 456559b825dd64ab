"""Near-duplicate documents: SimHash fingerprints linked within a few differing bits.

The search follows the generalised pigeonhole principle. Correlated bits are
grouped into partitions, and every partition gets its own threshold, such that
two fingerprints within the maximum distance must agree in some partition up to
its threshold. A dynamic programme picks the cheapest thresholds from the
candidate counts that all fingerprints' bit statistics predict. Candidates are
then probed by key and verified on all 64 bits.

Fingerprints in a bucket with more than CROWDED members, such as thousands of
near copies of one text, are not paired with each other. They meet at half-way
points instead: two fingerprints differ in at most 2r bits exactly if some value
lies within r bits of both. For r = 1 at most 65 different fingerprints surround
such a value, so no group grows with the data and no link is lost.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import keep_marked, packed, read_table, saved

BITS = 64
#: A bucket with more fingerprints than this resolves its links through half-way points, which costs 65 rows each.
CROWDED = 64
#: A group with more than this share of all rows counts as frequent; there are fewer such groups than the inverse.
FREQUENT_SHARE = 1e-4
#: Shingles hashed at once; bounds memory on very long texts.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text in UTF-8, as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start : min(start + CHUNK, total) + width - 1]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(part[i:] for i in range(width))))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """`fingerprint` of a text column. A-Z are lower-cased; words end at ASCII white space."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return column(text.cast("binary"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each two bits, how many have both set: 64 x 64 sums over all rows."""

    def partial(batches):
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["print"].to_numpy("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            both += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": both.ravel()})

    cells = prints.mapInPandas(partial, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros(BITS * BITS)
    both[cells["cell"]] = cells["n"]
    return prints.count(), both.reshape(BITS, BITS)


def group_bits(both: np.ndarray, total: int, groups: int) -> list[list[int]]:
    """Split the bits into equal groups, most correlated bits together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, found = set(range(BITS)), []
    for k in range(groups):
        size = len(left) // (groups - k)
        first = max(sorted(left), key=lambda i: sum(alike[i, j] for j in left if j != i))
        group = [first]
        left.remove(first)
        while len(group) < size:
            group.append(max(sorted(left), key=lambda i: sum(alike[i, j] for j in group)))
            left.remove(group[-1])
        found.append(sorted(group))
    return found


def plan_search(both: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, cheapest in probes and expected candidates for each fingerprint.

    Thresholds plus one add up to max_distance + 1 over all groups, so that no
    pair can exceed every threshold. Groups that get no share are left out.
    """
    share = np.diag(both) / max(total, 1)
    differ, plans = 2 * share * (1 - share), []
    for count in range(1, max_distance + 2):
        groups = group_bits(both, total, count)
        best = {0: (0.0, [])}  # by thresholds plus one, so far
        for group in groups:
            within = np.zeros(max_distance + 1)  # chance that two fingerprints differ in so many bits of the group
            within[0] = 1
            for j in group:
                within[1:] = within[1:] * (1 - differ[j]) + within[:-1] * differ[j]
                within[0] *= 1 - differ[j]
            cost = [0.0] + [sum(comb(len(group), d) for d in range(u)) + total * within[:u].sum() for u in range(1, max_distance + 2)]
            best = {
                units: min((best[units - u][0] + cost[u], best[units - u][1] + [(group, u - 1)] * (u > 0)) for u in range(units + 1) if units - u in best)
                for units in range(max_distance + 2)
            }
        plans.append(best[max_distance + 1])
    return min(plans)[1]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(bits: list[int], most: int) -> Column:
    """Array of all values with up to `most` of the bits set."""
    return F.array(*[F.lit(_signed(c)).cast("long") for n in range(most + 1) for c in combinations(bits, n)])


def _moved(value: Column, flips: Column) -> Column:
    return F.explode(F.transform(flips, lambda flip: value.bitwiseXOR(flip)))


def linked_prints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (`a`, `b`) that connect all fingerprints in column `print` within `max_distance` bits.

    `prints` must be distinct. Not every close pair gets a link of its own, but
    any two close fingerprints are connected through links between close ones.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: crowded buckets meet half-way")
    total, both = bit_statistics(prints)
    index = probes = None
    for k, (bits, threshold) in enumerate(plan_search(both, total, max_distance)):
        part = F.col("print").bitwiseAND(F.lit(_signed(bits)).cast("long"))
        own = prints.select(F.lit(k).alias("part"), part.alias("key"), F.col("print").alias("b"))
        ask = prints.select(F.lit(k).alias("part"), _moved(part, _flips(bits, threshold)).alias("key"), F.col("print").alias("a"))
        index, probes = (own, ask) if index is None else (index.union(own), probes.union(ask))
    crowded = saved(index.groupBy("part", "key").count().filter(F.col("count") > CROWDED).select("part", "key"))
    pairs = (
        probes.join(crowded, ["part", "key"], "left_anti")
        .join(index, ["part", "key"])
        .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b")
    )
    near = probes.join(crowded, ["part", "key"], "left_semi").select("a").distinct()
    points = near.select("a", _moved(F.col("a"), _flips(list(range(BITS)), max_distance // 2)).alias("point"))
    met = points.groupBy("point").agg(F.collect_set("a").alias("around")).filter(F.size("around") > 1)
    return pairs.union(met.select(F.explode("around").alias("a"), F.array_min("around").alias("b")))


def frequent(groups: DataFrame, size: str) -> DataFrame:
    """The groups that hold more than FREQUENT_SHARE of all rows, for a broadcast. Column `size` counts each group's rows."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    return groups.filter(F.col(size) > max(1, FREQUENT_SHARE * total))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Every row with its group's columns. Rows of frequent groups stay where they are, so that no task gets a large group."""
    large = frequent(groups, size)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).union(rest.join(groups, key))


def _saved_prints(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """(`id`, `key`, `print`) of every row. `key` tells texts under a repeated id apart."""
    text = F.col(text_column)
    return saved(docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), fingerprint_column(text, shingle_words).alias("print")))


def print_classes(prints: DataFrame, max_distance: int) -> DataFrame:
    """Every fingerprint of (`id`, `key`, `print`) with `copies`, `first_id`, `first_key`, `class_id` and `leads`.

    `copies` counts its rows, `first_id` is their smallest id and `first_key` the smallest
    key under it; `class_id` is the smallest id reachable. One fingerprint of each class leads: that of the smallest
    id. Null ids count as larger than all others; a class with null ids only has a
    null class_id.
    """
    order = F.struct(F.col("id").isNull().alias("missing"), F.col("id"), F.col("print"), F.col("key"))
    first = saved(prints.groupBy("print").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies")))
    components = connected_components(linked_prints(first.select("print"), max_distance))
    named = saved(first.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print")))
    lowest = saved(named.groupBy("component").agg(F.min("first").alias("lowest"), F.count(F.lit(1)).alias("members")))
    return saved(
        join_groups(named, lowest, "component", "members").select(
            "print",
            "copies",
            F.col("first.id").alias("first_id"),
            F.col("first.key").alias("first_key"),
            F.col("lowest.id").alias("class_id"),
            (F.col("lowest.print") == F.col("print")).alias("leads"),
        )
    )


def label_near_copies(docs: DataFrame, shingle_words: int, max_distance: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `id`, `print`, `class_id`.

    Null and empty texts, and texts of white space, have the fingerprint 0 and
    are linked like any other. Repeated rows each get a row.
    """
    prints = _saved_prints(docs, shingle_words, id_column, text_column)
    return join_groups(prints, print_classes(prints, max_distance), "print", "copies").select("id", "print", "class_id")


def drop_near_copies(docs: DataFrame, shingle_words: int, max_distance: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of `docs` from each class of near copies, that with the smallest id, with all its columns.

    Rows with a null id are kept only if their class has no other, and of rows
    that repeat the smallest id one is kept. Each text is fingerprinted once; the
    rows to drop are then found from ids and fingerprints alone.
    """
    prints = _saved_prints(docs, shingle_words, id_column, text_column)
    first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key"))
    marked = join_groups(prints, print_classes(prints, max_distance), "print", "copies").select("id", "key", (F.col("leads") & first).alias("kept"))
    text = F.col(f"doc.`{text_column}`")
    rows = packed(docs).select("doc", F.col(f"doc.`{id_column}`").alias("id"), F.xxhash64(text).alias("key"))
    return keep_marked(rows, marked).select("doc.*")


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint over 3-word shingles and its class within 2 bits."""
    return label_near_copies(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("class_id").alias("component_id")
    )
