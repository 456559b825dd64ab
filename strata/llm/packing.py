"""Packing tokenised documents into context windows of several sizes.

The ids of a document go to the smallest context that holds them; what exceeds the
largest context fills windows of its own. Windows are packed from the largest tier
down: each takes one long piece and fills the gap behind it with the longest waiting
pieces that fit, which come from shorter tiers. Only where none fits is a piece cut to
close the gap. So every window is full, and none is padded.

Each task packs what it reads and holds a bounded number of ids at a time, so nothing is
shuffled. What is left at the end of a task fills windows of smaller and smaller powers
of two.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Ends every document.
END_ID = 2
#: Context sizes in ids, all powers of two.
CONTEXTS = (512, 1024, 2048, 4096)
#: Ids in the windows of one training step.
STEP_IDS = 1 << 17
#: Ids that a task packs at once.
BUFFER_IDS = 4_000_000
#: Words whose ids a task remembers, and the longest of them.
REMEMBERED, LONGEST = 1_000_000, 64

#: How the tokenizer splits printable ASCII text in lower case.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds(dict):
    """The ids of a text between two blanks, as little-endian unsigned 32-bit integers.

    No token spans a blank, so a text's ids are those of its words. Words repeat, and
    remembering them is many times as fast as running the tokenizer over whole texts.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            ids = b"".join(map(self._part, _PARTS.findall(word.lower())))
        else:
            ids = _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = _as_bytes([token.id for token in self.tokenizer.model.tokenize(part)])
            if len(part) <= LONGEST:
                self.parts[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
            self.parts.clear()
        for blank in "\n\t\r":
            text = text.replace(blank, " ")
        return b"".join(map(self.__getitem__, text.split(" ")))


def _as_bytes(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


class Document(NamedTuple):
    id: object
    ids: bytes


class Piece(NamedTuple):
    """Ids `start` to `start + length` of a document. The number `order` keeps pieces of a length apart."""

    length: int
    order: int
    start: int
    document: Document

    def cut(self, length: int, order: int) -> tuple[Piece, Piece]:
        """The first `length` ids and the rest."""
        return self._replace(length=length), Piece(self.length - length, order, self.start + length, self.document)


def fill_windows(pieces: Iterable[Piece], contexts: tuple[int, ...] = CONTEXTS, numbers: Iterator[int] | None = None) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """(Full windows with their context sizes, pieces left that don't fill one)."""
    numbers = numbers or count(1 << 40)
    windows, waiting = [], []
    for piece in pieces:
        while piece.length > contexts[-1]:
            whole, piece = piece.cut(contexts[-1], next(numbers))
            windows.append((contexts[-1], [whole]))
        waiting.append(piece)
    waiting.sort()
    while waiting:
        window = [waiting.pop()]
        context = contexts[bisect_left(contexts, window[0].length)]
        gap = context - window[0].length
        while gap and waiting:
            fitting = bisect_left(waiting, (gap + 1,))
            if fitting:
                piece = waiting.pop(fitting - 1)
            else:
                piece, rest = waiting.pop(0).cut(gap, next(numbers))
                insort(waiting, rest)
            window.append(piece)
            gap -= piece.length
        if gap:
            return windows, window
        windows.append((context, window))
    return windows, []


def shrink_windows(pieces: list[Piece], numbers: Iterator[int]) -> list[tuple[int, list[Piece]]]:
    """Full windows of falling powers of two over all ids of `pieces`, in order."""
    windows, pieces = [], pieces[::-1]
    while left := sum(piece.length for piece in pieces):
        gap = context = 1 << (left.bit_length() - 1)
        window = []
        while gap:
            piece = pieces.pop()
            if piece.length > gap:
                piece, rest = piece.cut(gap, next(numbers))
                pieces.append(rest)
            window.append(piece)
            gap -= piece.length
        windows.append((context, window))
    return windows


def balance_steps(windows: list[tuple[int, list[Piece]]], step_ids: int = STEP_IDS) -> Iterator[tuple[int, int, list[Piece]]]:
    """(Step, context, pieces) of every window. A step has windows of one context, about `step_ids` ids in all.

    Attention costs grow with the square of a piece's length. Windows are dealt in the
    order of their costs, back and forth, so the steps of a context cost about the same.
    """
    first = 0
    for context in sorted({context for context, _ in windows}):
        tier = sorted((pieces for size, pieces in windows if size == context), key=lambda pieces: -sum(p.length**2 for p in pieces))
        steps = -(-len(tier) * context // step_ids)
        for i, pieces in enumerate(tier):
            turn, at = divmod(i, steps)
            yield first + (steps - 1 - at if turn % 2 else at), context, pieces
        first += steps


def pack_windows(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    contexts: tuple[int, ...] = CONTEXTS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row for each piece of a document in a window.

    `id`; `start` and `length` of the piece among its document's ids, of which there are
    `doc_tokens`; its `ids` as little-endian unsigned 32-bit integers; `sequence`, the window;
    `offset`, the piece's place in it; `context`, the window's size; `step`, the group of
    windows to train on at once. Every id of every document is in exactly one piece. A null
    or empty text has the end id alone; repeated rows are packed each; an empty table gives
    no rows. Windows are numbered by task: read a stored table, whose rows keep their order
    when a task is run again. `tokenizer_dir` defaults to environment variable TOKENIZER_DIR.
    """
    end = END_ID.to_bytes(4, "little")
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence", "offset", "context", "step"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_ids(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
        task = TaskContext.get().partitionId() << 40
        numbers, sequences, steps = count(), count(task), task
        waiting: list[Piece] = []
        held = 0

        def rows(windows: list[tuple[int, list[Piece]]]) -> Iterator[pd.DataFrame]:
            nonlocal steps
            found, last = [], -1
            for step, context, pieces in balance_steps(windows):
                sequence, offset, last = next(sequences), 0, max(last, step)
                for length, _, start, document in pieces:
                    ids = document.ids[4 * start : 4 * (start + length)]
                    found.append((document.id, start, length, ids, len(document.ids) // 4, sequence, offset, context, steps + step))
                    offset += length
            steps += last + 1
            if found:
                yield pd.DataFrame(found, columns=columns)

        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                document = Document(key, words.encode(text or "") + end)
                length = len(document.ids) // 4
                waiting.append(Piece(length, next(numbers), 0, document))
                held += length
                if held >= BUFFER_IDS:
                    windows, waiting = fill_windows(waiting, contexts, numbers)
                    held = sum(piece.length for piece in waiting)
                    yield from rows(windows)
        windows, waiting = fill_windows(waiting, contexts, numbers)
        yield from rows(windows + shrink_windows(waiting, numbers))

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence long, offset long, context int, step long"
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(pack, schema)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in windows of up to 4096 ids, with a checksum of each piece's ids."""
    return pack_windows(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        F.col("sequence").alias("sequence_id"),
        "offset",
        "context",
        "step",
    )
