"""Manifests against a plain tree over all rows at once."""

import hashlib
import zlib

import pytest

from strata.llm import manifest
from tests.llm.rows import ODD, documents


def _hash(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def _leaf(row):
    values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)]
    return _hash(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _plain_tree(nodes):
    """(Root, for each node the runs on its path with its place in them)."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, place in zip(paths, places):
            path.append((runs[place // 8], place % 8))
        places, nodes = [p // 8 for p in places], [_hash(*run) for run in runs]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(row.lang, []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _plain_tree([_leaf(r) for r in groups[g]]) for g in names}
    root, above = _plain_tree([trees[g][0] for g in names])
    for g, upper in zip(names, above):
        for row, path in zip(groups[g], trees[g][1]):
            path = path + upper
            is_changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and row.text
            text = row.text.translate({c: c + 32 for c in range(65, 91)}) if is_changed else row.text
            folded = _leaf(row._replace(text=text)) if is_changed else _leaf(row)
            for run, place in path:
                folded = _hash(*run[:place], folded, *run[place + 1 :])
            siblings = [node for run, place in path for i, node in enumerate(run) if i != place]
            yield row.doc_id, _leaf(row), trees[g][0], root, _hash(*siblings), folded, folded == root


class _Row:
    def __init__(self, row):
        self.__dict__.update(row.asDict())

    def _replace(self, **changes):
        new = object.__new__(_Row)
        new.__dict__.update(self.__dict__, **changes)
        return new


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)  # one level makes many rounds of blocks
    languages = ["en"] * 70 + ["é", None, "de", "de"] + ["fr"] * 9 + [None] * 8 + ["x", "y", "z", "w", "v", "u"]
    texts = [*ODD, *(f"Text {i % 7}" for i in range(len(languages) - len(ODD)))]
    rows = [(900 - 3 * i, t, lang, f"s{i % 3}" if i % 4 else None, None if t is None else len(t)) for i, (t, lang) in enumerate(zip(texts, languages))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in manifest.document_proofs(spark, str(tmp_path)).collect()}
    rows = [_Row(r) for r in spark.read.parquet(f"{tmp_path}/documents.parquet").collect()]
    assert got == set(_expected(rows)) and len(got) == len(rows)
    assert {r[6] for r in got} == {True, False}


def test_repeated_and_null_ids_are_leaves_each(spark):
    rows = [("g", None, "b"), ("g", None, "a"), ("g", 1, "c"), ("g", 1, "c"), (None, 5, "d")]
    got = manifest.build_manifest(spark.createDataFrame(rows, '`group` string, id long, leaf string')).collect()
    subroot = _hash("a", "b", "c", "c")
    assert len(got) == 5 and {r.root for r in got} == {_hash("d", subroot)} and {r.subroot for r in got} == {"d", subroot}


def test_empty_table_has_no_manifest(spark):
    leaves = documents(spark).selectExpr("lang AS `group`", "doc_id AS id", "text AS leaf")
    assert manifest.build_manifest(leaves).count() == 0
