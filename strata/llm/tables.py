"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lookup import measured_bytes
from strata.settings import checkpoint_root

#: Tables up to this measured size may be broadcast.
BROADCAST_BYTES = 64 << 20

#: Words are runs of digits, letters and non-ASCII characters. The other characters are listed one by one:
#: Java's regular expressions look those up in a table, which is many times as fast as testing ranges.
NO_WORD = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder, so later steps neither recompute it nor depend on one executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_within(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """`df` marked for broadcast if its measured size is within `limit`; otherwise joins shuffle it."""
    return F.broadcast(df) if measured_bytes(df) <= limit else df


def packed(docs: DataFrame) -> DataFrame:
    """Each row as one struct column `doc`, so that columns added beside it never clash with the caller's."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def keep_marked(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """The `doc` of each row that `marked` keeps, without a shuffle of whole documents where that can be helped.

    `rows` holds `doc`, `id` and `key`, which tells documents under a repeated id apart; `marked` holds
    `id`, `key` and `kept` for each of them. Of rows equal in both, one stays if any is kept. Only the
    documents to drop are looked up: by broadcast while they are few, by a shuffle beyond.
    """
    same = marked.groupBy(F.col("id").alias("_id"), F.col("key").alias("_key")).agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_n"))
    special = saved(same.filter(~F.col("_kept") | (F.col("_n") > 1)).drop("_n"))
    repeated = special.filter("_kept")
    match = F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    single = rows.join(broadcast_within(special), match, "left_anti").select("doc")
    if repeated.isEmpty():
        return single
    return single.union(rows.join(broadcast_within(repeated), match, "left_semi").dropDuplicates(["id", "key"]).select("doc"))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def split_words(text: Column) -> Column:
    """Array of the words of a text, A-Z in lower case. Null has none."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), f"[{NO_WORD}]+"), ""), F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{NO_WORD}]+")), F.lit(0)).cast("long")
