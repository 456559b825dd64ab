"""Packing and tokenizer alignment against the tokenizers run over whole texts."""

import hashlib
import os
from collections import Counter
from itertools import count

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import alignment, packing
from tests.llm.rows import ODD, documents

#: Made-up texts with unusual white space, marks, capitals and the tokenizers' own signs.
STRANGE = [
    "a\x1cb \x1c c", " x", "  x", "x  ", "\n a", "a \n b", "é ̈x", "don't I'LL  's 's", "<s> </s> <|endoftext|>a <|startoftext|>", "foo ▁bar a▁b",
    "\x85a b\xa0c", "ﬁ Å ①", "　x y", "ΣΑΣ Σ İ i", "x\ty\r\nz", "H̱ ẖ", "中文字符 日本語", "\U0001f600 ok", "a\x00b",
]


def _tokenizer(name):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.encode_special_tokens = True
    return lambda text: found.encode(text, add_special_tokens=False).ids


def test_windows_hold_every_id_once_without_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUFFER_IDS", 20_000)  # so that pieces wait from one buffer to the next
    texts = [*ODD, *STRANGE, *(f"Words and numbers {i} " * (i * 7 % 900) for i in range(60))]
    rows = packing.pack_windows(documents(spark, *texts).coalesce(2)).collect()
    encode = _tokenizer(packing.VOCABULARY)
    for i, text in enumerate(texts):
        ids = b"".join(x.to_bytes(4, "little") for x in [*encode(text or ""), packing.END_ID])
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.id == i)
        assert b"".join(p[2] for p in pieces) == ids
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:k]) for k in range(len(pieces))]
    for sequence in {r.sequence for r in rows}:
        pieces = sorted((r.offset, r.length, r.context) for r in rows if r.sequence == sequence)
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(p[1] for p in pieces) == pieces[0][2] <= 4096 and pieces[0][2] & (pieces[0][2] - 1) == 0
    assert packing.pack_windows(documents(spark)).count() == 0


@given(st.lists(st.integers(1, 40), max_size=60))
def test_only_the_last_ids_wait(lengths):
    document = packing.Document(0, b"")
    pieces = [packing.Piece(n, i, 0, document) for i, n in enumerate(lengths)]
    windows, left = packing.fill_windows(pieces, (4, 8, 16), count(1000))
    assert all(sum(p.length for p in window) == context for context, window in windows)
    assert sum(c for c, _ in windows) + sum(p.length for p in left) == sum(lengths) and sum(p.length for p in left) < 16


def test_steps_share_the_cost():
    document = packing.Document(0, b"")
    windows = [(16, [packing.Piece(16 // n, i, 0, document)] * n) for i, n in enumerate([1, 2, 4, 8] * 8)]
    costs = Counter()
    for step, _, pieces in packing.balance_steps(windows, 64):
        costs[step] += sum(p.length**2 for p in pieces)
    assert len(costs) == 8 and max(costs.values()) <= 1.2 * min(costs.values())


def _plain_alignment(texts):
    """Tokens, groups and links of each text, compared byte by byte."""
    a_encode = _tokenizer("byte_bpe_50k.json")
    tokenizers = alignment.Tokenizers(os.environ["TOKENIZER_DIR"])
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_VOCABULARY))
    counts, found = Counter(), []
    for text in texts:
        a, b = (a_encode(" " + text), pieces.encode(text)) if text else ([], [])
        spelt = [[tokenizers.a_bytes[i] for i in a], [tokenizers.b_bytes[i] for i in b]]
        if any(b"".join(s) != (" " + (text or "")).encode() for s in spelt):
            a, b, spelt = [], [], [[], []]
        owner_a, owner_b = ([i for i, piece in enumerate(s) for _ in piece] for s in spelt)
        links = sorted(set(zip(owner_a, owner_b)))
        groups, at = [], 0
        for end in range(1, len(owner_a) + 1):
            if end == len(owner_a) or owner_a[end] != owner_a[end - 1] and owner_b[end] != owner_b[end - 1]:
                groups.append("|".join(",".join(str(ids[i]) for i in sorted(set(owner[at:end]))) for ids, owner in ((a, owner_a), (b, owner_b))))
                at = end
        pairs = [(a[i], b[j]) for i, j in links]
        counts.update(pairs)
        found.append((a, b, groups, pairs))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for a, b, groups, pairs in found:
        yield len(a), len(b), len(groups), len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), ";".join(groups)


@pytest.mark.parametrize("block_chars", [200, alignment.BLOCK_CHARS])
def test_alignment_equals_a_comparison_of_bytes(spark, monkeypatch, block_chars):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block_chars)
    texts = [t if t is None or len(t) < 6000 else t[:6000] for t in ODD] + STRANGE + ["The unbelievable Donaudampfschifffahrt, naïvely said!"] * 3
    expected = list(_plain_alignment(texts))
    got = alignment.align_tokenizers(documents(spark, *texts)).orderBy("id").collect()
    assert [tuple(r)[1:] for r in got] == expected
    assert alignment.align_tokenizers(documents(spark)).count() == 0


def test_reports_have_digests(spark, tmp_path):
    documents(spark, None, "One text").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in alignment.alignment_report(spark, str(tmp_path)).collect()}
    (*_, groups), = _plain_alignment(["One text"])
    assert rows[0].groups_sha256 == "" and rows[1].groups_sha256 == hashlib.sha256(groups.encode()).hexdigest()
    assert {r.doc_id for r in packing.packed_corpus(spark, str(tmp_path)).collect()} == {0, 1}
