"""Hash trees over documents, with a witness for every document.

A document's leaf is the hash of its fields.  The leaves of a source, by ascending id,
form a tree whose nodes hash up to 16 children each; the roots of the sources, by
name, form one more tree above them.  A witness holds the siblings on the way from a
leaf to the root: with it anybody can check one document without the others.

Leaves are appended in order, in aligned blocks of 4,096 that tasks work on apart.  A
leaf starts with an empty witness, and every run of siblings that completes above it
extends the witness.  The root of a block is appended to the next tree in the same way,
so no task holds more than one block.  Witnesses are long and shared for the most part,
so they are not stored: a second pass over the short digests makes them where they are used.

Edge cases: a null field differs from an empty one.  Rows without source form a source
of their own, which comes first.  Rows that repeat an id are leaves of their own, in
the order of their hashes.  An empty table has no root.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kstable.operators.sampling import dense_index
from kstable.session import stored

FANOUT = 16
#: Levels that a task builds on its own.
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_WITNESS = "before array<string>, after array<string>"


class WitnessTree:
    """A hash tree that grows by appended nodes and keeps the witness of each.

    ``before[i]`` and ``after[i]`` hold, level by level, the joined digests of the
    siblings to the left and right of node ``i`` and of its ancestors.
    """

    def __init__(self) -> None:
        self.before: list[list[str]] = []
        self.after: list[list[str]] = []
        self._open: list[list[tuple[str, range]]] = [[]]

    def append(self, digest: str) -> None:
        at = len(self.before)
        self.before.append([])
        self.after.append([])
        self._place(0, digest, range(at, at + 1))

    def _place(self, level: int, digest: str, below: range) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((digest, below))
        if len(self._open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Hash the open siblings of a level and extend the witnesses below them."""
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            left, right = "".join(digests[:i]), "".join(digests[i + 1 :])
            for node in below:
                self.before[node].append(left)
                self.after[node].append(right)
        self._place(level + 1, sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def root(self, levels: int | None = None) -> str:
        """Complete what is open: up to ``levels``, or until one node is left."""
        level = 0
        while level < levels if levels is not None else level < len(self._open) - 1 or len(self._open[level]) > 1:
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[level][0][0]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], list[tuple]]]:
    """Rows of each (key, block), which arrive together and in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for of, block in groupby(rows, key=lambda row: row[:2]):
        yield of, list(block)


def _tree(block: int, digests: Iterable[str]) -> tuple[WitnessTree, str]:
    """A first block that isn't full is its key's only one, so its tree ends where one node is left."""
    tree = WitnessTree()
    for digest in digests:
        tree.append(digest)
    return tree, tree.root(BLOCK_LEVELS if block else None)


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("key", "block").sortWithinPartitions("key", "block", "place")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """Nodes (key, place, digest) one tree of blocks further up."""

    def roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, block), rows in _blocks(batches):
            yield pa.RecordBatch.from_pydict({"key": [key], "place": pa.array([block], pa.int64()), "digest": [_tree(block, (r[3] for r in rows))[1]]})

    placed = nodes.selectExpr("key", f"place div {BLOCK} AS block", "place", "digest")
    return _in_blocks(placed).mapInArrow(roots, "key string, place long, digest string")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and the roots of their blocks, and of the blocks of those, up to one row a key."""
    levels = [nodes]
    while len(levels) == 1 or levels[-1].agg(F.max("place")).first()[0]:
        levels.append(stored(_block_roots(levels[-1]), "tree"))
    return levels


def _witnesses(nodes: DataFrame, above: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Nodes with their witness: inside their block, then that of the block's root in ``above``.

    Adds ``before``, ``after`` and the ``subroot`` of ``above``.  The row of a block's
    root travels ahead of the block's nodes, so its long witness is sent once a block.
    """
    types = dict(nodes.dtypes)
    of_nodes = nodes.selectExpr(
        "key", f"place div {BLOCK} AS block", "place", "digest", "CAST(NULL AS array<string>) AS before", "CAST(NULL AS array<string>) AS after",
        "CAST(NULL AS string) AS subroot", *carried,
    )
    of_roots = above.selectExpr("key", "place AS block", "-1L AS place", "digest", "before", "after", "subroot", *(f"CAST(NULL AS {types[c]}) AS {c}" for c in carried))

    def attach(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, block), (root, *rows) in _blocks(batches):
            _, _, places, digests, _, _, _, *others = zip(*rows)
            tree, _ = _tree(block, digests)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([key] * len(rows), pa.string()),
                    pa.array(places, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array([own + root[4] for own in tree.before], pa.list_(pa.string())),
                    pa.array([own + root[5] for own in tree.after], pa.list_(pa.string())),
                    pa.array([root[6]] * len(rows), pa.string()),
                    *(pa.array(values, {"bigint": pa.int64()}.get(types[c], pa.string())) for c, values in zip(carried, others)),
                ],
                names=["key", "place", "digest", "before", "after", "subroot", *carried],
            )

    schema = f"key string, place long, digest string, {_WITNESS}, subroot string" + "".join(f", {c} {types[c]}" for c in carried)
    return _in_blocks(of_nodes.unionByName(of_roots)).mapInArrow(attach, schema)


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 of the fields, each with its length in bytes ahead, or ``-`` where it is null."""
    text = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """doc_id, key and digest of each row.  Keys sort as sources do, null first."""
    return docs.select(
        F.col(fields[0]).cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col(fields[1]).cast("string")), F.lit("")).alias("key"),
        leaf_hash(fields).alias("digest"),
    )


@dataclass
class Manifest:
    """The tree of a table: its leaves, the witnesses of their blocks' roots, and the root."""

    fields: tuple[str, ...]
    leaves: DataFrame  # key, place, doc_id, digest
    blocks: DataFrame  # key, place, digest, before, after, subroot
    root: str | None

    def witnesses(self) -> DataFrame:
        """doc_id, leaf, subroot, root, and ``before`` and ``after``: the siblings, level by level."""
        return _witnesses(self.leaves, self.blocks, ["doc_id"]).select(
            "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(self.root).alias("root"), "before", "after"
        )

    def check(self, received: DataFrame) -> DataFrame:
        """``witnesses`` of every leaf with the root that the received document leads to.

        Documents are matched by source and id.  ``folded_root`` is null for one that did
        not arrive; ``verified`` tells whether it equals the root.  Of received rows with
        the same source and id, the one with the smallest hash is checked.
        """
        arrived = _leaves(received, self.fields).groupBy("key", F.col("doc_id").alias("id")).agg(F.min("digest").alias("received"))
        leaves = self.leaves.join(arrived.withColumnRenamed("key", "of"), F.expr("key = of AND doc_id <=> id"), "left")
        folded = F.aggregate(
            F.arrays_zip("before", "after"), F.col("received"), lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256)
        )
        return _witnesses(leaves.select(*self.leaves.columns, "received"), self.blocks, ["doc_id", "received"]).select(
            "doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            F.lit(self.root).alias("root"),
            "before",
            "after",
            folded.alias("folded_root"),
            F.coalesce(folded == F.lit(self.root), F.lit(False)).alias("verified"),
        )


def dataset_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS) -> Manifest:
    """Build the tree of a table.  ``fields`` start with the id and the source."""
    numbered = dense_index(_leaves(docs, fields).withColumn("order", F.struct("doc_id", "digest")), ["key"], "order", "place")
    leaves = stored(numbered.select("key", F.col("place").cast("long").alias("place"), "doc_id", "digest"), "leaves")
    of_source = _levels(leaves)
    sources = dense_index(of_source[-1].select(F.col("key").alias("source_key"), "digest"), [], "source_key", "place")
    sources = stored(sources.select(F.lit("").alias("key"), F.col("place").cast("long").alias("place"), "source_key", "digest"), "subroots")
    *lower, top = _levels(sources)
    root = top.first()
    none = F.array().cast("array<string>")
    blocks = top.select("key", "place", "digest", none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"))
    for nodes in reversed(lower[1:]):
        blocks = _witnesses(nodes, blocks)
    blocks = _witnesses(sources, blocks, ["source_key"]).select(
        F.col("source_key").alias("key"), F.lit(0).cast("long").alias("place"), "digest", "before", "after", F.col("digest").alias("subroot")
    )
    for nodes in reversed(of_source[1:-1]):
        blocks = _witnesses(nodes, blocks)
    return Manifest(tuple(fields), leaves, stored(blocks, "witnesses"), root["digest"] if root else None)


def siblings_digest() -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda left, right: F.concat(left, right)), ""), 256)
