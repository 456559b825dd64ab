"""Which values columns have together, counted for every pair of columns at once.

Most pairs of columns have nearly as many different pairs of values as there are rows,
so counting them one by one moves the table once for each pair. Here the rows are laid out
once for each column: all rows with the same value of it meet in one group, together with
the columns that have fewer different values. Rows travel in compressed blocks. A value with
more rows than a group should hold is counted in parts, which are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.materialise import materialise

#: About how many rows a task holds at once.
GROUP_ROWS = 2_000_000
#: Rows looked at to find the order of the columns and values that are too frequent for one group. Every row is counted.
SAMPLE_ROWS = 200_000

_FOUND = "what string, a string, b string, x string, y string, n bigint"


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _blocks(batches: Iterator[pa.RecordBatch], columns: list[str], rows: int) -> Iterator[pa.RecordBatch]:
    """For every column, the rows of each place as one block of that column and those after it."""
    for table in _gathered(batches, rows):
        for i in range(len(columns)):
            place = table[f"_place{i}"].to_numpy()
            order = np.argsort(place, kind="stable")
            places, starts = np.unique(place[order], return_index=True)
            sorted_rows = table.select(columns[i:]).take(order)
            for p, start, end in zip(places, starts, [*starts[1:], len(order)]):
                block = pa.BufferOutputStream()
                pq.write_table(sorted_rows.slice(start, end - start), block, compression="zstd", write_statistics=False)
                yield pa.RecordBatch.from_pydict({"i": pa.array([i], pa.int32()), "place": pa.array([p], pa.int32()), "block": pa.array([block.getvalue().to_pybytes()], pa.binary())})


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """A number for each row's value, the values as text by number, and which of them are not NULL."""
    coded = column.combine_chunks().dictionary_encode("encode")
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.string()), coded.dictionary.is_valid().to_numpy(zero_copy_only=False)


def _count(key: tuple, blocks: pa.Table, columns: list[str]) -> pa.Table:
    """What one group knows of its column `a` and each later column `b`; see `value_pairs`. Places below zero hold parts of values."""
    a, *others = columns[key[0].as_py():]
    whole = key[1].as_py() >= 0
    table = pa.concat_tables([pq.read_table(pa.BufferReader(block.as_buffer())) for block in blocks["block"]])
    of_a, texts_a, known_a = _codes(table[a])
    sizes = np.bincount(of_a, minlength=len(texts_a))
    found = []

    def add(what: str, a: str, b: str | None, n: np.ndarray | list, x: pa.Array | None = None, y: pa.Array | None = None) -> None:
        texts = [pa.nulls(len(n), pa.string()) if t is None else t for t in (x, y)]
        names = [pa.repeat(pa.scalar(t, pa.string()), len(n)) for t in (what, a, b)]
        found.append(pa.table([*names, *texts, pa.array(n, pa.int64())], names=["what", "a", "b", "x", "y", "n"]))

    add("rows", a, None, [sizes[known_a].sum()])
    if whole:
        add("values", a, None, [known_a.sum()])
    else:
        add("part", a, None, sizes, texts_a)
    for b in others:
        of_b, texts_b, known_b = _codes(table[b])
        both = np.sort(of_a * len(texts_b) + of_b)
        first = np.flatnonzero(np.diff(both, prepend=-1))
        n = np.diff(first, append=len(both))
        x, y = np.divmod(both[first], len(texts_b))
        if whole:
            most = np.maximum.reduceat(n, np.flatnonzero(np.diff(x, prepend=-1)))
            add("kept", a, b, [most[known_a].sum()])
            most = np.zeros(len(texts_b), np.int64)
            np.maximum.at(most, y, n)
            repeated = np.flatnonzero((most > 1) & known_b)
            add("most", b, a, most[repeated], texts_b.take(repeated))
        else:
            add("part", a, b, n, texts_a.take(x), texts_b.take(y))
    return pa.concat_tables(found)


def value_pairs(rows: DataFrame, group_rows: int = GROUP_ROWS) -> tuple[dict[str, int], dict[str, int], dict[tuple[str, str], int]]:
    """How often columns have values, alone and together.

    Returns for each column its rows that are not NULL and its number of different values, and for each
    ordered pair of columns the sum, over the values of the first, of the rows with the value's most
    frequent partner in the second (NULL is a partner too).
    """
    total = rows.count()
    sample = rows.sample(min(1.0, SAMPLE_ROWS / max(total, 1)), seed=1).toArrow()
    seen = {c: sample[c].value_counts() for c in rows.columns}
    columns = sorted(rows.columns, key=lambda c: -len(seen[c]))
    groups = -(-total // group_rows) or 1
    limit = group_rows / 2 * sample.num_rows / max(total, 1)
    part = -1 - F.pmod(F.floor(F.monotonically_increasing_id() / group_rows), F.lit(groups))
    places = []
    for i, c in enumerate(columns):
        frequent = [s["values"] for s in seen[c].to_pylist() if s["counts"] > limit] if groups > 1 else []
        split = F.coalesce(F.col(c).isin([v for v in frequent if v is not None]), F.lit(None in frequent))
        places.append(F.when(split, part).otherwise(F.pmod(F.xxhash64(c), F.lit(groups))).cast("int").alias(f"_place{i}"))
    blocks = rows.select(*columns, *places).mapInArrow(partial(_blocks, columns=columns, rows=group_rows), "i int, place int, block binary")
    grouped = blocks.repartition(groups * len(columns), "i", "place").groupBy("i", "place")
    found = materialise(grouped.applyInArrow(lambda key, table: _count(key, table, columns), _FOUND), "value-pairs")

    parts = found.where("what = 'part'").groupBy("a", "b", "x", "y").agg(F.sum("n").alias("n"))
    of_parts = parts.where("x IS NOT NULL").groupBy("a", "b", "x").agg(F.max("n").alias("n"))
    most = found.where("what = 'most'").select("a", "b", "x", "n").unionByName(parts.where("b IS NOT NULL AND y IS NOT NULL").select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("y").alias("x"), "n"))
    # Every value keeps one row at least, so only what goes beyond that is summed up here.
    beyond = most.groupBy("a", "b", "x").agg((F.max("n") - 1).alias("n")).select(F.lit("beyond").alias("what"), "a", "b", "n")
    counted = (
        found.where("what IN ('rows', 'values', 'kept')").select("what", "a", "b", "n")
        .unionByName(of_parts.select(F.when(F.col("b").isNull(), "values").otherwise("kept").alias("what"), "a", "b", F.when(F.col("b").isNull(), 1).otherwise(F.col("n")).alias("n")))
        .unionByName(beyond)
    )
    sums = {(r.what, r.a, r.b): r.n for r in counted.groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect()}  # a few for each pair of columns
    present, values = ({c: sums.get((what, c, None), 0) for c in columns} for what in ("rows", "values"))
    kept = {}
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            kept[a, b] = sums.get(("kept", a, b), 0)
            kept[b, a] = values[b] + sums.get(("beyond", b, a), 0)
    return present, values, kept
