"""A Merkle manifest of a dataset: one digest for all rows, and a witness for each.

Every group of rows (a language, say) has a tree, and the trees' roots have a tree of
their own. A node is the digest of up to FANOUT nodes below it. A row's witness lists
the nodes beside its path, so anybody can check a single row against the root without
the others (`fold`).

Witnesses grow as rows are appended. A new row opens subtrees at its right edge, whose
nodes have partial witnesses; each sibling that completes later extends them
(`OpenTree`). Blocks of consecutive rows are appended by different tasks. Their roots
are then appended in the same way, block by block, until one is left.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.tables import BROADCAST_BYTES, ascii_lower, broadcast_within, read_table, saved
from strata.operators.numbering import number_rows

#: Nodes below a node.
FANOUT = 8
#: Levels of a tree that one task builds: its blocks have FANOUT ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 4

#: For each level, from the leaf up, the digests before and after the node on the path.
WITNESS = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """Hexadecimal SHA-256 of the values one after another, each with its length in bytes; `-` for null."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


class OpenTree:
    """A tree that nodes are appended to. `witnesses` has, for each, the levels completed so far."""

    def __init__(self, levels: int):
        self.witnesses: list[list[dict[str, str]]] = []
        #: By level, the nodes that still lack siblings, each with the first appended node below it.
        self.open: list[list[tuple[str, int]]] = [[] for _ in range(levels + 1)]

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._add(0, node, len(self.witnesses) - 1)

    def close(self) -> str:
        """Complete all open subtrees, from the lowest up; returns the root."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self._complete(level)
        return self.open[-1][0][0]

    def _add(self, level: int, node: str, first: int) -> None:
        self.open[level].append((node, first))
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Join the open nodes of a level, and extend the witnesses of all nodes below them. Lower levels have none open."""
        nodes, self.open[level] = self.open[level], []
        digests = [node for node, _ in nodes]
        ends = [first for _, first in nodes[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(nodes, ends)):
            beside = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1 :])}
            for witness in self.witnesses[first:end]:
                witness.append(beside)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), nodes[0][1])


def _append_all(block: pa.Table, levels: int) -> tuple[OpenTree, str]:
    tree = OpenTree(min(levels, block["levels"][0].as_py()))
    for node in block["node"].to_pylist():
        tree.append(node)
    return tree, tree.close()


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT**BLOCK_LEVELS))


def append_rounds(nodes: DataFrame) -> list[DataFrame]:
    """`nodes` (`tree`, `place` from 0, `levels` above it, `node`), the roots of its blocks, their blocks' roots and so on.

    Each round has thousands of times fewer rows. The last has one root for each tree.
    """

    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = max(block["levels"][0].as_py() - BLOCK_LEVELS, 0)
        return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "levels": pa.array([levels], pa.int32()), "node": [_append_all(block, BLOCK_LEVELS)[1]]})

    rounds = [nodes]
    while len(rounds) == 1 or rounds[-1].agg(F.max("levels")).first()[0]:
        narrow = _in_blocks(rounds[-1].select("tree", "place", "levels", "node"))
        rounds.append(saved(narrow.groupBy("tree", "block").applyInArrow(root, "tree long, place long, levels int, node string")))
    return rounds


def extend_witnesses(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """`nodes` with the witnesses inside their blocks, followed by those of the blocks' roots in `above`.

    `above` has `tree`, `place`, `witness` and any columns that its nodes pass on to all below them.
    """
    blocks = _in_blocks(nodes)

    def extend(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return block.append_column("witness", pa.array(_append_all(block, BLOCK_LEVELS)[0].witnesses, kind))

    above = saved(above.drop("levels", "node").withColumnsRenamed({"place": "block", "witness": "above"}))
    size = above.agg(F.sum(F.octet_length(F.to_json("above")))).first()[0] or 0
    own = blocks.groupBy("tree", "block").applyInArrow(extend, StructType([*blocks.schema.fields, *StructType.fromDDL(f"witness {WITNESS}").fields]))
    joined = own.join(F.broadcast(above) if size <= BROADCAST_BYTES else above, ["tree", "block"])
    return joined.withColumn("witness", F.concat("witness", "above")).drop("block", "above")


def _levels(size: Column) -> Column:
    """Levels above `size` leaves: the least number whose power of FANOUT reaches it."""
    powers = F.array(*[F.lit(FANOUT**k) for k in range(21)])
    return F.size(F.filter(powers, lambda p: p < size))


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Every row of `leaves` (`group`, `id`, `leaf`) with its `witness`, its group's `subroot` and the `root`.

    Leaves are in the order of their ids, the null id first, and groups in the order of
    their names by bytes, the null group first. Rows that repeat an id are leaves each, in
    the order of their digests and of the columns that follow. All other columns of
    `leaves` are kept. An empty table gives no rows.
    """
    numbered = saved(number_rows(leaves, ["group", "id", "leaf"], "number"))
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = saved(number_rows(groups, ["group"], "tree").withColumnRenamed("group", "name"))
    placed = numbered.join(broadcast_within(groups), F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), _levels(F.col("size")).alias("levels"), F.col("leaf").alias("node"), *leaves.columns
    )
    trees = append_rounds(saved(placed))
    subroots = trees[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), _levels(F.lit(groups.count())).alias("levels"), "node")
    tops = append_rounds(saved(subroots))

    above = tops[-1].select("tree", "place", F.array().cast(WITNESS).alias("witness"), F.col("node").alias("root"))
    for nodes in tops[-2::-1]:
        above = extend_witnesses(nodes, above).select("tree", "place", "witness", "root", "node")
    above = above.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "witness", F.col("node").alias("subroot"), "root")
    for nodes in trees[-2:0:-1]:
        above = extend_witnesses(nodes, above).select("tree", "place", "witness", "subroot", "root")
    return extend_witnesses(trees[0], above).select(*leaves.columns, "witness", "subroot", "root")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a manifest with a tree for each language, checked after some texts were changed.

    A third of the documents, by a checksum of the id, lose the capitals of their texts
    after the manifest is built. Only those whose text had any fail.
    """
    docs = read_table(spark, folder, "documents")
    leaf = lambda text: digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    is_changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), leaf(F.col("text")).alias("leaf"), F.when(is_changed, leaf(ascii_lower(F.col("text")))).alias("changed")
    )
    beside = F.transform("witness", lambda level: F.concat(level["before"], level["after"]))
    folded = fold(F.coalesce("changed", "leaf"), F.col("witness"))
    proofs = build_manifest(leaves).select("id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
