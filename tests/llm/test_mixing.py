import random
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import mixing
from tests.llm.rows import ODD, documents


def _plain_schedule(weights, slots):
    """Earliest deadline first, slot by slot, over all blocks of all sources."""
    shares = [Fraction(w) / sum(map(Fraction, weights)) for w in weights]
    done = [0] * len(weights)
    for slot in range(slots):
        due = [(ceil((k + 1) / w), i) for i, (k, w) in enumerate(zip(done, shares)) if floor(k / w) <= slot]
        i = min(due)[1]
        yield i
        done[i] += 1


WEIGHTS = [[5, 3, 2], [1], [1 / (i + 1) for i in range(40)], [1e9, 1e-9], [0.911, 1.664, 2.348, 4.034, 5.718, 10.535]]
WEIGHTS += [[random.Random(seed).uniform(0.1, 9) for _ in range(seed % 12 + 2)] for seed in range(200)]


def test_every_prefix_stays_within_a_block_of_the_weights():
    for weights in WEIGHTS:
        slots = mixing.schedule_blocks(weights, [600] * len(weights))
        order = dict((slot, i) for i, own in enumerate(slots) for slot in own)
        done, shares = [0] * len(weights), [Fraction(w) / sum(map(Fraction, weights)) for w in weights]
        for slot, expected in enumerate(_plain_schedule(weights, 600)):
            assert order[slot] == expected
            done[expected] += 1
            assert all(abs(n - (slot + 1) * w) < 1 for n, w in zip(done, shares))


def test_slots_of_finished_sources_fall_away():
    slots = mixing.schedule_blocks([1, 1e-12, 2], [10, 1, 300_000])
    assert [len(s) for s in slots] == [10, 1, 300_000] and len({x for s in slots for x in s}) == 300_011


def test_mix_keeps_every_row_and_follows_the_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 30)
    docs = documents(spark, *["x" * 100] * 1200)
    sizes = mixing.source_sizes(docs)
    weights = {"s0": 4, "s1": 3, "s2": 2, None: 1}
    rows = mixing.mix(docs, weights, sizes, block_chars=1000).select("doc.doc_id", "source", "slot", "place").orderBy("slot", "place").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1200))
    for source in weights:
        places = [r["place"] for r in rows if r["source"] == source]
        assert places == list(range(0, 100 * len(places), 100))
    start = [r["source"] for r in rows[:500]]
    assert all(abs(start.count(s) - 50 * w) <= 20 for s, w in weights.items())


def test_any_number_of_sources(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.format_string("site%d.net", F.col("id") % 1500).alias("source"), F.lit("text").alias("text"))
    sizes = mixing.source_sizes(docs)
    mixed = mixing.mix(docs, mixing.tempered_weights(sizes, 0.5), sizes)
    assert mixed.agg(F.count("doc"), F.count_distinct("slot")).first() == (3000, 1500)


def test_odd_rows_and_missing_weights(spark):
    docs = documents(spark, *ODD)
    sizes = mixing.source_sizes(docs)
    assert mixing.mix(docs, mixing.tempered_weights(sizes, 0.5), sizes).count() == len(ODD)
    with pytest.raises(ValueError, match="positive weight"):
        mixing.mix(docs, {"s0": 1}, sizes)
    assert mixing.mix(docs.limit(0), {}, []).count() == 0


def test_pipeline_keeps_columns_and_drops_copies(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "mix_slot"]
    assert 0 < result.count() == result.select("text").distinct().count() < docs.count()
