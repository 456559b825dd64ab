"""Which tokens of two tokenizers cover the same text, over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
text is cut into groups: the smallest stretches that both can write in whole tokens. The
ends are found by intersecting the keys of two dictionaries, from a token's end to its
place. Within a group, two tokens are linked if they share a byte.

No token of either spans the start of a word, so equal words are aligned alike. Each
block of texts is stored as numbers into a list of its different words, which are
aligned once. Only the link counts of these lists are added up over the corpus, and the
totals then return to their blocks.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.secrets import SPLIT
from strata.llm.tables import read_table, saved

#: The tokenizers A and B.
BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Texts are put in a block up to so many characters.
BLOCK_CHARS = 1 << 22
#: New words are aligned together, so many at once.
WORDS_AT_ONCE = 20_000
#: Words whose alignments a task remembers.
REMEMBERED = 600_000

#: Where a word with a blank before it starts. Longer white space stays with the word before it.
_WORD = re.compile(r"(?<=\S)(?= \S)")


class Tokenizers:
    """Token ids and their ends in bytes, in both tokenizers. Both read a blank before the text."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {rank: piece for piece, rank in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))
        ]

    def encode(self, text: str) -> tuple[list[int], list[int], list[int], list[int]] | None:
        """(ids of A, their ends, ids of B, their ends); None if the tokens of one don't spell the text."""
        a, b, raw = self.a.encode_ordinary(" " + text), self.b.encode(text), b" " + text.encode("utf-8", "replace")
        a_pieces, b_pieces = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_pieces) != raw or b"".join(b_pieces) != raw:
            return None
        return a, np.cumsum(list(map(len, a_pieces))).tolist(), b, np.cumsum(list(map(len, b_pieces))).tolist()


def align(a_ends: list[int], b_ends: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """(From, to) in the tokens of A and (from, to) in those of B, for every group of the same text."""
    after_a = dict(zip(a_ends, range(1, len(a_ends) + 1)))
    after_b = dict(zip(b_ends, range(1, len(b_ends) + 1)))
    i = j = 0
    for end in sorted(after_a.keys() & after_b.keys()):
        yield i, after_a[end], j, after_b[end]
        i, j = after_a[end], after_b[end]


def ends_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends that tokens of both have, and those that tokens of either have."""
    of_a, of_b = np.zeros((2, a_ends[-1] + 1), bool)
    of_a[a_ends] = of_b[b_ends] = True
    return np.flatnonzero(of_a & of_b), np.flatnonzero(of_a | of_b)


class Words:
    """The alignments of words, remembered by number. Word 0 stands for all that can't be aligned."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        #: Words that white space begins or ends, so that a blank beside them doesn't part them from the next.
        self.joined: set[str] = set()
        self.groups: list[str] = [""]
        #: For each word its tokens of A and of B, groups and links; and the links' pairs of ids, word after word.
        self.counts, self.pairs = np.zeros((1, 4), np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        self.joined.update(w for w in words if not w or w[0].isspace() or w[-1].isspace())
        plain = [w for w in words if w not in self.joined]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            self._learn_or_reject(plain[at : at + WORDS_AT_ONCE])
        for word in self.joined.intersection(words):
            self._learn_or_reject([word])

    def _learn_or_reject(self, words: list[str]) -> None:
        if self._learn_text(words):
            return
        if len(words) == 1:
            self.numbers[words[0]] = 0
            return
        self._learn_or_reject(words[: len(words) // 2])
        self._learn_or_reject(words[len(words) // 2 :])

    def _learn_text(self, words: list[str]) -> bool:
        """Align words as one text; false if its tokens don't spell it."""
        encoded = self.tokenizers.encode(" ".join(words))
        if encoded is None:
            return False
        a, a_ends, b, b_ends = encoded
        parts = []
        for i, a_to, j, b_to in align(a_ends, b_ends):
            parts.append(f"{a[i]}|{b[j]}" if a_to - i == b_to - j == 1 else f"{','.join(map(str, a[i:a_to]))}|{','.join(map(str, b[j:b_to]))}")
        a_ends, b_ends = np.array(a_ends), np.array(b_ends)
        of_both, of_either = ends_of(a_ends, b_ends)
        ends = np.cumsum([1 + len(word.encode()) for word in words])
        through = np.stack([np.searchsorted(found, ends, "right") for found in (a_ends, b_ends, of_both, of_either)], axis=1)
        self.numbers.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += [";".join(parts[i:j]) for i, j in zip([0, *through[:-1, 2].tolist()], through[:, 2].tolist())]
        self.counts = np.concatenate([self.counts, np.diff(through, axis=0, prepend=0)])
        # At every end of a token, the tokens that hold the byte before it are linked.
        linked = np.array(a)[np.searchsorted(a_ends, of_either)] << 16 | np.array(b)[np.searchsorted(b_ends, of_either)]
        self.pairs = np.concatenate([self.pairs, linked])
        return True

    def pairs_of(self, words: np.ndarray) -> np.ndarray:
        """The linked pairs of ids of each word in turn, A's id in the upper bits."""
        size = self.counts[:, 3]
        start, own = np.cumsum(size) - size, size[words]
        return self.pairs[np.repeat(start[words] - np.cumsum(own) + own, own) + np.arange(own.sum())]

    def number(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's words. Null and empty texts, and those that can't be aligned, have none."""
        if len(self.groups) > REMEMBERED:
            self.forget()
        split = [text.split(" ") if text else [] for text in texts]
        self._learn_new(split)
        again = [i for i, words in enumerate(split) if not self.joined.isdisjoint(words)]
        for i in again:
            split[i] = [word[1:] for word in _WORD.split(" " + texts[i])]
        self._learn_new([split[i] for i in again])
        numbers = [np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)) for words in split]
        return [found if found.all() else found[:0] for found in numbers]

    def _learn_new(self, split: list[list[str]]) -> None:
        new = set().union(*split).difference(self.numbers)
        if new:
            self.learn(sorted(new))


@lru_cache(maxsize=1)
def _words(folder: str) -> Words:
    return Words(Tokenizers(folder))


def _stored(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.int32).tobytes())


def _restored(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int32)


def _blocks(docs: DataFrame, id_column: str, text_column: str, folder: str | None) -> DataFrame:
    """One row for each block of texts, with their `ids` and `lengths` in words.

    Compressed: `words`, each word's place in a list of the different ones; that list's
    `groups` and `counts`; and its links by `places` in the list of different `pairs`. `pairs`
    and their `uses` in the block are plain lists.
    """

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _words(folder or os.environ["TOKENIZER_DIR"])
        block = TaskContext.get().partitionId() << 40
        ids, texts, chars = [], [], 0

        def row() -> pd.DataFrame:
            numbers = known.number(texts)
            words, at, times = np.unique(np.concatenate(numbers), return_inverse=True, return_counts=True)
            counts = known.counts[words]
            pairs, places = np.unique(known.pairs_of(words), return_inverse=True)
            uses = np.bincount(places, np.repeat(times, counts[:, 3]), len(pairs)).astype(np.int64)
            groups = zstandard.compress("\n".join([known.groups[w] for w in words.tolist()]).encode())
            return pd.DataFrame([[block, ids, list(map(len, numbers)), _stored(at), groups, _stored(counts), _stored(places), pairs, uses]], columns=names)

        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                ids.append(key)
                texts.append(text)
                chars += len(text or "")
                if chars >= BLOCK_CHARS:
                    yield row()
                    block += 1
                    ids, texts, chars = [], [], 0
        if ids:
            yield row()

    names = ["block", "ids", "lengths", "words", "groups", "counts", "places", "pairs", "uses"]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"block long, ids array<{kind}>, lengths array<int>, words binary, groups binary, counts binary, places binary, pairs array<long>, uses array<long>"
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(store, schema)


def count_links(blocks: DataFrame) -> DataFrame:
    """(`pair`, `total`, `best`) of every linked pair of ids, A's in the upper bits; best if no id of A has more links to its id of B."""
    used = blocks.select(F.explode(F.arrays_zip("pairs", "uses")).alias("link"))
    totals = saved(used.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.uses").alias("total")))
    b_id = F.col("pair").bitwiseAND(0xFFFF)
    highest = totals.groupBy(b_id.alias("b")).agg(F.max("total").alias("highest"))
    return totals.join(highest, b_id == F.col("b")).select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))


def align_tokenizers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each row of `docs`: how the tokens of the two tokenizers correspond.

    `id`; `n_a` and `n_b` tokens; `n_groups`; `groups` as text, such as `a1,a2|b1;a3|b2,b3`;
    `n_links`; `count_sum`, the links' counts over the whole corpus; `n_best`, the links whose
    count is the highest of their id of B. Texts that are null or empty, or that the tokens
    of one tokenizer don't spell, have no tokens. Repeated rows count each time. An empty
    table gives no rows. `tokenizer_dir` defaults to environment variable TOKENIZER_DIR.
    """
    blocks = saved(_blocks(docs, id_column, text_column, tokenizer_dir))
    linked = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    rated = linked.join(count_links(blocks), "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "total", "best"))).alias("r"))
    rated = rated.select("block", F.col("r.total").alias("totals"), F.col("r.best").alias("best"))

    def restore(block: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        groups = zstandard.decompress(row["groups"]).decode().split("\n")
        counts, places, words = _restored(row["counts"]).reshape(-1, 4).astype(np.int64), _restored(row["places"]), _restored(row["words"])
        last = np.cumsum(counts[:, 3])
        rated = [np.zeros(0, np.int64) if row[name] is None else np.asarray(row[name]).astype(np.int64) for name in ("best", "totals")]
        sums = [np.concatenate([[0], np.cumsum(values[places])]) for values in rated]
        by_word = np.column_stack([counts, *[total[last] - total[last - counts[:, 3]] for total in sums]])
        found, start = [], 0
        for key, length in zip(row["ids"], row["lengths"]):
            own = words[start : start + length]
            found.append((key, *by_word[own].sum(axis=0).tolist(), ";".join([groups[w] for w in own.tolist()])))
            start += length
        return pd.DataFrame(found, columns=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return blocks.drop("pairs", "uses").join(rated, "block", "left").groupBy("block").applyInPandas(restore, schema)


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token counts, links and a digest of its groups."""
    return align_tokenizers(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
