"""Secrets left in documents: known key formats, and random strings found by token efficiency.

A public tokenizer packs natural text and code into few tokens, as it has learnt
their words. Random strings have nothing to pack: a run of letters and digits with
few characters for each token is taken for a secret, unless it has the form of a
known digest or identifier. Words and secrets joined by separators are told apart.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The split pattern published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run with fewer characters for each token looks random.
RANDOM_BELOW = 2.0

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Hexadecimal digests of MD5, SHA-1 and SHA-2, and UUIDs.
_KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![A-Za-z0-9])"
)
_PART = re.compile(r"[A-Za-z0-9]+")
#: Characters in a random string, with the separator before it and the padding after it.
LEAST = 20


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _random_spans(text: str, start: int, end: int, tokenizer: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """The stretches of text[start:end] that look random.

    The parts between separators count by the characters that they lack for their
    tokens, which is less than none for words. A stretch goes on to where its sum is
    highest, and ends once the sum is used up. One that is too short takes in the
    parts beside it as long as the sum lasts, as keys may hold a word by chance.
    """
    parts = [m.span() for m in _PART.finditer(text, start, end)]
    lacks = []
    for a, b in parts:
        part = text[a:b]  # a number or a single letter is one token and never random
        tokens = 1 if part.isdigit() else len(tokenizer.encode_ordinary(part))
        lacks.append(RANDOM_BELOW * tokens - (b - a) if b - a > 1 else 0)
    found, first = [], 0
    while first < len(parts):
        total = best = 0
        at = last = first
        while at < len(parts) and (total := total + lacks[at]) > 0:
            if total > best:
                best, last = total, at
            at += 1
        if best:
            begin, free = first, found[-1][2] if found else start
            while True:
                a, b = parts[begin][0], parts[last][1]
                while b < end and text[b] == "=":
                    b += 1
                if b - max(start, a - 1) >= LEAST:
                    found.append(("random", a, b))
                    break
                if last + 1 < len(parts) and best + lacks[last + 1] > 0:
                    last += 1
                    best += lacks[last]
                elif begin and parts[begin - 1][0] >= free and best + lacks[begin - 1] > 0:
                    begin -= 1
                    best += lacks[begin]
                else:
                    break
        first = last + 1
    value = text[start:end].lstrip("+/_=-")
    if not found and len(value) >= LEAST - 1 and re.search("[A-Za-z]", value) and len(value) < RANDOM_BELOW * len(tokenizer.encode_ordinary(value)):
        found.append(("random", end - len(value), end))  # separators are tokens too
    return found


def find_secrets(text: str | None, tokenizer: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, end exclusive, ordered by start and then as in KINDS."""
    text, found = text or "", []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in _RUN.finditer(text):  # keys and digests lie within such runs
        start, end = run.span()
        inside = [("access", *m.span()) for m in ACCESS.finditer(text, start, end)] + [("hex", *m.span()) for m in HEX.finditer(text, start, end)]
        known = sorted([(a, b) for _, a, b in inside] + [m.span() for m in _KNOWN.finditer(text, start, end)])
        for a, b in [*known, (end, end)]:
            if a - start >= LEAST:
                inside += _random_spans(text, start, a, tokenizer)
            start = max(start, b)
        found += inside
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Array of (`kind`, `start`, `end`) for each text. Null and empty texts have an empty array.

    `tokenizer_dir` holds VOCABULARY on every machine; default: environment variable TOKENIZER_DIR.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, tokenizer)] for t in texts], dtype=object)

    return spans(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of secrets of each known format and the places of all secrets."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        number("random").alias("n_random"),
    )
