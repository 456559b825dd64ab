"""Language identification by piece probabilities, summed over all segmentations of every word.

The pieces are those of a fixed public vocabulary. Each language has its own
probability for every piece, counted in labelled texts. A word can be cut into
pieces in many ways; its probability in a language is the sum over all of them,
which the forward algorithm finds from left to right. A text is given to the
language in which its words are likeliest.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Labelled texts to learn from, at most about so many for each language.
TEXTS_PER_LANGUAGE = 2000
#: Probabilities are scaled anew after so many bytes, as those of long words are too small for a number.
SCALED_EVERY = 8
#: Words whose scores a task remembers.
REMEMBERED = 300_000
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")
#: Texts are scored together up to so many characters.
BATCH_CHARS = 1 << 21


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    found = _LETTERS.findall((text or "").lower())
    return found if all(map(str.isalpha, found)) else [w for x in found if (w := "".join(filter(str.isalpha, x)))]


def read_vocabulary(folder: str | None) -> dict[bytes, int]:
    """Piece to number; `folder` defaults to environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@dataclass
class Model:
    """Piece probabilities by language, at the nodes of a tree of the pieces' bytes. Node 1 is the root."""

    languages: list[str]
    prior: np.ndarray  # log share of each language
    parent: np.ndarray
    byte: np.ndarray
    chance: np.ndarray  # by node and language; 0 where no piece ends

    @cached_property
    def step(self) -> np.ndarray:
        """The node after (node, byte), or 0."""
        table = np.zeros((len(self.parent), 256), np.int32)
        table[self.parent[2:], self.byte[2:]] = np.arange(2, len(self.parent))
        return table

    @cached_property
    def longest(self) -> int:
        """Bytes of the longest piece."""
        depth = np.zeros(len(self.parent), np.int64)
        for node in range(2, len(self.parent)):  # parents come first
            depth[node] = depth[self.parent[node]] + 1
        return int(depth.max(initial=1))

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        raw = [b" " + word.encode("utf-8", "replace") for word in words]
        codes = np.frombuffer(b"".join(raw), np.uint8)
        starts = self.divide(codes, np.cumsum([0, *map(len, raw)]))
        lengths, owner = np.diff(starts, append=len(codes)), np.repeat(np.arange(len(raw)), list(map(len, raw)))[starts]
        scores = np.zeros((len(words), len(self.languages)))
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            parts = codes[starts[own][:, None] + np.arange(length)]
            np.add.at(scores, owner[own], self.sum_segmentations(parts))
        return scores

    def divide(self, codes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where words start (`words` ends with the end of `codes`), and where no piece inside a word spans two bytes.

        Every segmentation has a boundary there, so the sum over all of them is the
        product of the parts' sums.
        """
        spanned = np.zeros(len(codes) + 1, np.int64)
        at, node = np.arange(len(codes)), np.ones(len(codes), np.int32)
        end = np.repeat(words[1:], np.diff(words))
        for size in range(1, self.longest + 1):
            inside = at + size <= end[at]
            at, node = at[inside], self.step[node[inside], codes[at[inside] + size - 1]]
            at, node = at[node > 0], node[node > 0]
            if size > 1:
                pieces = at[self.chance[node, 0] > 0]
                np.add.at(spanned, pieces + 1, 1)
                np.add.at(spanned, pieces + size, -1)
        is_start = np.cumsum(spanned[:-1]) == 0
        is_start[words[:-1]] = True
        return np.flatnonzero(is_start)

    def sum_segmentations(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each row of bytes in each language, by the forward algorithm."""
        count, length = codes.shape
        reached, scale = np.zeros((length + 1, count, len(self.languages))), np.zeros((count, len(self.languages)))
        reached[0] = 1
        for start in range(length):
            if start and start % SCALED_EVERY == 0:
                ahead = reached[start : start + self.longest]
                highest = ahead.max(axis=0)
                ahead /= highest
                scale += np.log(highest)
            rows, node = np.arange(count), np.ones(count, np.int32)
            for end in range(start + 1, length + 1):
                node = self.step[node, codes[rows, end - 1]]
                going = node > 0
                rows, node = rows[going], node[going]
                if not len(rows):
                    break
                reached[end, rows] += reached[start, rows] * self.chance[node]
        return np.log(reached[length]) + scale


def build_model(counts: dict[str, dict[int, float]], texts: dict[str, int], vocabulary: dict[bytes, int]) -> Model:
    """A model from each language's piece counts, with one added to every count."""
    languages, parent, byte, ends = sorted(counts), [0, 0], [0, 0], {}
    nodes: dict[tuple[int, int], int] = {}
    for piece, rank in vocabulary.items():
        if len(piece) > 1 and re.search(rb"[\x00-\x1F\x21-\x60\x7B-\x7F]|. ", piece):
            continue  # holds what no lower-case word has
        node = 1
        for value in piece:
            if (node, value) not in nodes:
                nodes[node, value] = len(parent)
                parent.append(node)
                byte.append(value)
            node = nodes[node, value]
        ends[node] = rank
    chance = np.zeros((len(parent), len(languages)))
    for k, language in enumerate(languages):
        total = sum(counts[language].values()) + len(ends)
        for node, rank in ends.items():
            chance[node, k] = (counts[language].get(rank, 0) + 1) / total
    shares = np.array([texts[language] for language in languages], float)
    return Model(languages, np.log(shares / shares.sum()), np.array(parent), np.array(byte), chance)


def train(labelled: DataFrame, tokenizer_dir: str | None = None) -> Model | None:
    """A model from rows of `id`, `text` and `language`; None if no row has both a text and a language.

    Of languages with more than TEXTS_PER_LANGUAGE texts, a sample by a hash of the id is read.
    """
    known = labelled.filter("text IS NOT NULL AND language IS NOT NULL")
    sizes = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, TEXTS_PER_LANGUAGE / n))])
    sample = known.filter(F.xxhash64("id", F.lit("sample")) / 2.0**64 + 0.5 <= share[F.col("language")])

    def count_pieces(batches):
        tokenizer = tiktoken.Encoding("public", pat_str=r" ?\S+", mergeable_ranks=read_vocabulary(tokenizer_dir), special_tokens={})
        counts = defaultdict(Counter)
        for batch in batches:
            for text, language in zip(batch["text"], batch["language"]):
                counts[language].update(tokenizer.encode_ordinary("".join(f" {w}" for w in words_of(text))))
        for language, pieces in counts.items():
            yield pd.DataFrame({"language": language, "piece": list(pieces), "n": list(pieces.values())}, columns=["language", "piece", "n"])

    pieces = sample.select("text", "language").mapInPandas(count_pieces, "language string, piece int, n long")
    counts: dict[str, dict[int, float]] = {language: {} for language in sizes}
    for language, piece, n in pieces.groupBy("language", "piece").agg(F.sum("n")).collect():  # the vocabulary, for each language
        counts[language][piece] = n
    return build_model(counts, sizes, read_vocabulary(tokenizer_dir))


def identify(text: Column, model: Model | None) -> Column:
    """Struct of the likeliest `language` of a text and its probability, `score`.

    Null texts and texts without a letter are UNKNOWN with a score of 0, and so
    is every text without a model. Ties go to the first language by name.
    """

    @F.pandas_udf("language string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages) if model else 0))
        for texts in batches:
            result, waiting, chars = [], [], 0
            for i, text in enumerate(texts):
                waiting.append(words_of(text) if model else [])
                chars += len(text or "")
                if chars < BATCH_CHARS and i < len(texts) - 1:
                    continue
                if len(places) > REMEMBERED:
                    places, scores = {}, scores[:0]
                new = list(set().union(*waiting).difference(places))
                places.update(zip(new, range(len(places), len(places) + len(new))))
                if new:
                    scores = np.concatenate([scores, model.score_words(new)])
                for words in waiting:
                    if not words:
                        result.append((UNKNOWN, 0.0))
                        continue
                    total = model.prior + scores[[places[w] for w in words]].sum(axis=0)
                    best = int(total.argmax())
                    result.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
                waiting, chars = [], 0
            yield pd.DataFrame(result, columns=["language", "score"])

    return guess(text)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language. A quarter of the documents, by a checksum of the id, is never learnt from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("language")))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )
