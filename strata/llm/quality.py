"""Quality of documents, scored by a factorisation machine.

Inputs are hashed words, statistics of the text's structure, and its recorded
length. Every input has a weight and a short vector; two inputs that occur
together add the product of their vectors. The sum over all such pairs equals half
the difference between the square of the sum and the sum of the squares, so a score
takes time in proportion to the different words of a document.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import packed, read_table, saved, split_words

HASHED_WORDS = 1 << 12
#: Labelled rows to learn from; of more, a sample of about so many is taken by a hash of the id.
TRAINING_ROWS = 8000
#: Documents below this chance of good quality are rejected.
ACCEPTED_FROM = 0.3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = "".join(f"\\x{c:02X}" for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;'")


def _structure(text: Column, words: Column, recorded_chars: Column) -> Column:
    """Statistics of about 0 to 1: length, and capitals, digits, symbols, lines, words and repeated words by length."""
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda those, scale: F.least(F.regexp_count(text, F.lit(f"[{those}]")) * scale / chars, F.lit(1.0))
    return F.array(
        F.log1p(chars) / 15,
        F.log1p(F.greatest(F.coalesce(recorded_chars, F.lit(0)), F.lit(0))) / 15,
        share(_UPPER, 1.0),
        share("0123456789", 1.0),
        share(_SYMBOLS, 2.0),
        share("\\n", 5.0),
        F.least(F.size(words) * 3 / chars, F.lit(1.0)),
        F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)),
    )


def with_features(rows: DataFrame, text: Column, recorded_chars: Column) -> DataFrame:
    """`rows` with a vector column `features`. Null texts count as empty; a null length as 0."""
    text = F.coalesce(text, F.lit(""))
    rows = rows.withColumn("words", split_words(text))
    rows = rows.withColumn("structure", array_to_vector(_structure(text, F.col("words"), recorded_chars).cast("array<double>")))
    rows = HashingTF(inputCol="words", outputCol="counts", numFeatures=HASHED_WORDS).transform(rows)
    rows = Normalizer(inputCol="counts", outputCol="shares").transform(rows)
    return VectorAssembler(inputCols=["structure", "shares"], outputCol="features").transform(rows).drop("words", "structure", "counts", "shares")


def train(labelled: DataFrame) -> FMClassificationModel | float:
    """A model from rows of `id`, `text`, `n_chars` and `label` (1: good, 0: bad).

    Rows without a label are left out. If all labels are the same, that label is
    the score of every document; without any label it is 1, so nothing is rejected.
    """
    known = labelled.filter("label IN (0, 1)")
    found = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(found) < 2:
        return float(next(iter(found), 1))
    sample = known.filter(F.xxhash64("id", F.lit("sample")) / 2.0**64 + 0.5 <= TRAINING_ROWS / sum(found.values()))
    rows = with_features(sample, F.col("text"), F.col("n_chars")).select("features", F.col("label").cast("double").alias("label"))
    return FMClassifier(factorSize=4, maxIter=60, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=7).fit(saved(rows))


def score(docs: DataFrame, model: FMClassificationModel | float, text_column: str = "text", chars_column: str = "n_chars") -> DataFrame:
    """(`doc`, `score`): every row of `docs` as a struct, with the chance that it is good."""
    rows = packed(docs)
    if isinstance(model, float):
        return rows.withColumn("score", F.lit(model))
    rows = with_features(rows, F.col(f"doc.`{text_column}`"), F.col(f"doc.`{chars_column}`"))
    return model.transform(rows).select("doc", vector_to_array("probability")[1].alias("score"))


def _held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> FMClassificationModel | float:
    """A model from the labelled documents that are not held out."""
    known = labels.filter(~_held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return train(docs.select("doc_id", "text", "n_chars").join(known, "doc_id").withColumnRenamed("doc_id", "id"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score."""
    docs = read_table(spark, folder, "documents")
    scored = score(docs, train_on_labels(docs, read_table(spark, folder, "labels")))
    doc_id = F.col("doc.doc_id")
    return scored.select(doc_id.alias("doc_id"), _held_out(doc_id).alias("held_out"), "score", (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"))
