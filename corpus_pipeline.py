"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns. Between two stages the documents are written as Parquet and read
again, so a lost executor costs one stage at most. The last stage adds the place
of each document in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from strata.llm.tables import read_table
from strata.operators.materialise import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_on_labels(docs, read_table(spark, folder, "labels"))
    return quality.score(docs, model).filter(F.col("score") >= quality.ACCEPTED_FROM).select("doc.*")


def keep_last_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_dedup.drop_copies(docs)


def keep_first_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_dedup.drop_near_copies(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in the order of a mix that tempers large sources, with their `mix_slot`."""
    sizes = mixing.source_sizes(docs)
    mixed = mixing.mix(docs, mixing.tempered_weights(sizes, 0.5), sizes)
    order = ["slot", "place"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*", mixed["slot"].alias("mix_slot"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact deduplication", keep_last_copies),
    ("near deduplication", keep_first_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, over the documents in `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
