import random

import xxhash
from pyspark.sql import functions as F

from strata.llm import components, exact_dedup, near_dedup, tables
from tests.llm.rows import ODD, SCHEMA, documents


def plain_components(nodes, linked):
    """Smallest node reachable from each node, by search."""
    found = {}
    for start in sorted(nodes):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += [other for other in nodes if other not in found and linked(node, other)]
    return found


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(201, 200), (201, 202), (200, 202), (5, 5)]
    df = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    pairs = set(links) | {(b, a) for a, b in links}
    expected = plain_components({n for link in links for n in link}, lambda a, b: (a, b) in pairs)
    assert dict(components.connected_components(df).collect()) == {node: low for node, low in expected.items() if node != low}


def test_exact_copies_keep_the_largest_id(spark):
    docs = documents(spark, *ODD, *["hot"] * 50)
    rows = {r["id"]: r for r in exact_dedup.label_copies(docs).collect()}
    groups = {}
    for i, text in enumerate([*ODD, *["hot"] * 50]):
        groups.setdefault(text or "", []).append(i)
    for ids in groups.values():
        for i in ids:
            assert (rows[i]["keep_id"], rows[i]["copies"], rows[i]["kept"]) == (max(ids), len(ids), i == max(ids))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(map(max, groups.values()))


def test_exact_copies_with_repeated_and_null_ids(spark):
    rows = [(7, "a"), (7, "a"), (None, "a"), (7, "b"), (None, "c"), (None, "c")]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA)
    labelled = exact_dedup.label_copies(docs)
    assert labelled.count() == 6 and labelled.filter("kept").count() == 3
    assert sorted(r["text"] for r in exact_dedup.drop_copies(docs).collect()) == ["a", "b", "c"]


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_texts():
    """Made-up texts: many near copies of one long text, and texts of their own."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(300)]
    copies = []
    for _ in range(150):
        copy = list(base)
        copy[draw.randrange(300)] = draw.choice(words)
        copies.append(" ".join(copy))
    return copies + [" ".join(draw.choice(words) for _ in range(40)) for _ in range(60)]


def test_near_copies_match_a_search_over_all_pairs(spark):
    texts = [*near_texts(), *(t for t in ODD if t is None or len(t) < 100)]
    docs = documents(spark, *texts)
    prints = [plain_fingerprint(t) for t in texts]
    expected = plain_components(set(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = near_dedup.label_near_copies(docs, 3, 2).collect()
    assert {r["id"]: r["print"] % 2**64 for r in rows} == dict(enumerate(prints))
    assert {r["id"]: r["class_id"] for r in rows} == expected
    left = near_dedup.drop_near_copies(docs, 3, 2)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(expected.values()))


def test_one_row_stays_of_a_group_with_repeated_and_null_ids(spark):
    rows = [(7, "a b"), (7, "A  b"), (None, "a b"), (9, "a b"), (None, "c d e"), (None, "c d e"), (3, "f g h")]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA)
    left = [(r["doc_id"], r["text"].lower().split()) for r in near_dedup.drop_near_copies(docs, 3, 2).collect()]
    assert len(left) == 3 and (7, ["a", "b"]) in left and (None, ["c", "d", "e"]) in left and (3, ["f", "g", "h"]) in left


def test_rows_of_frequent_and_rare_groups_find_their_group(spark):
    rows = spark.range(30_000).selectExpr("id", "IF(id < 20000, 0, id) AS key")
    groups = rows.groupBy("key").agg(F.count("id").alias("size"), F.min("id").alias("first"))
    assert [tuple(r) for r in near_dedup.frequent(groups, "size").collect()] == [(0, 20_000, 0)]
    joined = near_dedup.join_groups(rows, groups, "key", "size")
    assert joined.filter("first = key").select("id").distinct().count() == joined.count() == 30_000


def test_thresholds_leave_no_pair_out(spark):
    prints = spark.createDataFrame([(draw,) for draw in {random.Random(i).getrandbits(64) - 2**63 for i in range(500)}], "print long")
    total, both = near_dedup.bit_statistics(prints)
    for size in (total, 10**6, 10**11):
        plan = near_dedup.plan_search(both * (size / total), size, 2)
        assert sum(threshold + 1 for _, threshold in plan) == 3
        bits = [b for group, _ in plan for b in group]
        assert len(bits) == len(set(bits))


def test_empty_tables(spark):
    docs = documents(spark, "x").limit(0)
    assert exact_dedup.label_copies(docs).count() == 0 and exact_dedup.drop_copies(docs).count() == 0
    assert near_dedup.label_near_copies(docs, 3, 2).count() == 0 and near_dedup.drop_near_copies(docs, 3, 2).count() == 0


def test_rows_to_drop_beyond_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "broadcast_within", lambda df: df.hint("merge"))
    rows = [(7, "a b"), (7, "a b"), (None, "a b"), (7, "c"), (None, "d e"), (None, "d e"), (3, None), (4, ""), (5, "f")]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in exact_dedup.drop_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([(7, "a b"), (7, "c"), (None, "d e"), (4, ""), (5, "f")], key=str)
    kept = [(r["doc_id"], r["text"]) for r in near_dedup.drop_near_copies(docs, 3, 2).collect()]
    assert sorted(kept, key=str) == sorted([(7, "a b"), (7, "c"), (None, "d e"), (3, None), (5, "f")], key=str)
