"""Counts over pairs of points, made block by block without a row for every pair.

The points of a group are dealt into blocks of about ``BLOCK_SIZE``, and each two
blocks meet in a task of their own: a large group is spread over many tasks, and none
holds more than two blocks.  A point brings all its labels with it, so points meet
once, however many cluster counts and runs are scored.  What leaves a task are sums.

Where only such sums are asked for, ``pair_counts`` compares all runs of a pair at once, as
bits of machine words, in larger blocks.  Points of runs that overlap little meet run by run.

``labels`` tables hold group columns, ``run``, an id and ``cluster``, and ``k`` if it is
one of the group columns.  Two points are *cosampled* in a run that labelled both, and
*together* in one that gave both the same cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kstable.session import stored

BLOCK_SIZE = 1024
#: Rows of a block compared at once with the other block, so that counts stay in the processor's cache.
_TILE = 128
#: Points of a block worth a task of their own where pairs are only counted.  Large groups have blocks of up to eight times as many.
COUNTED_BLOCK = 4096
#: Pairs whose words are compared at once.
_WORDS = 131_072
#: Stands for the frame that holds all points of a group.
EVERYONE = -1


@dataclass
class Tile:
    """Some points of one block against all points of another, at one cluster count.

    ``together`` and ``cosampled`` hold a row for each left and a column for each right
    point.  Inside a block each pair is counted once: elsewhere ``cosampled`` is 0.
    """

    k: int
    left: np.ndarray  # rows of the task's table
    right: np.ndarray
    runs: np.ndarray
    left_labels: np.ndarray  # a column for each run, -1 where the point was not drawn
    right_labels: np.ndarray
    once: np.ndarray | None

    def by_run(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each run in order: whether it labelled both points, and alike."""
        for i, run in enumerate(self.runs.tolist()):
            a, b = self.left_labels[:, i, None], self.right_labels[None, :, i]
            both = (a >= 0) & (b >= 0)
            if self.once is not None:
                both &= self.once
            yield run, both, both & (a == b)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        drawn = [(labels >= 0).astype(np.float32) for labels in (self.left_labels, self.right_labels)]
        cosampled = (drawn[0] @ drawn[1].T).astype(np.int32)
        together = np.zeros(cosampled.shape, dtype=np.int32)
        # Points that were not drawn must not look alike.
        right = np.where(self.right_labels < 0, -2, self.right_labels)
        for i in range(len(self.runs)):
            together += self.left_labels[:, i, None] == right[None, :, i]
        if self.once is not None:
            cosampled *= self.once
        return together, cosampled


def labelled_points(labels: DataFrame, group_cols: Sequence[str], id_col: str = "id", of_point: Sequence[str] = ()) -> DataFrame:
    """One row per point with ``labels``: numbers that hold k, run and cluster, 20 bits each.  Stored."""
    k = "k" if "k" in group_cols else "0"
    code = F.expr(f"shiftleft(CAST({k} AS bigint), 40) + shiftleft(CAST(run AS bigint), 20) + cluster")
    packed = labels.groupBy(*[c for c in group_cols if c != "k"], id_col, *of_point).agg(F.collect_list(code).alias("labels"))
    return stored(packed, "labelled-points")


def label_matrix(labels: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row for each point and a column for each k and run, with -1 where a point has no label; the columns' k and run."""
    codes = labels.flatten().to_numpy()
    slots, column = np.unique(codes >> 20, return_inverse=True)
    dense = np.full((len(labels), len(slots)), -1, dtype=np.int32)
    dense[np.repeat(np.arange(len(labels)), labels.value_lengths().to_numpy()), column] = codes & 0xFFFFF
    return dense, slots >> 20, slots & 0xFFFFF


def _tiles(table: pa.Table, low: int, high: int) -> Iterator[Tile]:
    """All pairs of two blocks, or within one, tile by tile for every cluster count."""
    dense, ks, runs = label_matrix(table["labels"].combine_chunks())
    block = table["block"].to_numpy()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    for k in np.unique(ks).tolist():
        mine = ks == k
        for at in range(0, len(left), _TILE):
            rows = left[at : at + _TILE]
            once = None if low < high else rows[:, None] < right
            yield Tile(k, rows, right, runs[mine], dense[np.ix_(rows, mine)], dense[np.ix_(right, mine)], once)


def _met(sized: DataFrame, group_cols: Sequence[str], carried: Sequence[str], id_col: str) -> DataFrame:
    """Deal each group's points into its ``blocks``; a point comes once for each block, ``low`` and ``high``, that its own meets."""
    dealt = sized.withColumn("block", F.pmod(F.xxhash64(id_col), "blocks").cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *group_cols, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", *carried
    )


def over_pairs(
    labels: DataFrame,
    group_cols: Sequence[str],
    count: Callable[[pa.Table, Iterator[Tile]], pa.Table],
    schema: str,
    id_col: str = "id",
    of_point: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Run ``count`` on each two blocks of a group's points; its rows follow the group columns.

    ``of_point`` names columns that are the same in all rows of a point.  ``count`` gets a
    table of points (id, those columns) and the tiles of their pairs.
    """
    g = [c for c in group_cols if c != "k"]
    points = labelled_points(labels, group_cols, id_col, of_point)
    if g:
        sized = points.join(points.groupBy(*g).agg(F.ceil(F.count("*") / F.lit(block_size)).cast("int").alias("blocks")), g)
    else:
        sized = points.withColumn("blocks", F.lit(max(1, -(-points.count() // block_size))))
    met = _met(sized, g, [id_col, *of_point, "labels"], id_col)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        *group, low, high = key
        out = count(table, _tiles(table, low.as_py(), high.as_py()))
        for i, (name, value) in enumerate(zip(g, group)):
            out = out.add_column(i, name, pa.array([value.as_py()] * out.num_rows, value.type))
        return out

    types = dict(labels.dtypes)
    return met.groupBy(*g, "low", "high").applyInArrow(run, ", ".join([f"`{c}` {types[c]}" for c in g] + [schema]))


def cosampled_pairs(labels: DataFrame, group_cols: Sequence[str], id_col: str = "id", block_size: int = BLOCK_SIZE) -> DataFrame:
    """Sparse consensus matrix: group cols, id_a < id_b, together, cosampled (>= 1)."""

    def pairs(table: pa.Table, tiles: Iterator[Tile]) -> pa.Table:
        ids = table[id_col].to_numpy()
        kept = []
        for tile in tiles:
            together, cosampled = tile.counts()
            a, b = np.nonzero(cosampled)
            left, right = ids[tile.left[a]], ids[tile.right[b]]
            swap = left > right
            kept.append((np.full(len(a), tile.k), np.where(swap, right, left), np.where(swap, left, right), together[a, b], cosampled[a, b]))
        columns = [np.concatenate(values) for values in zip(*kept)]
        types = [pa.int32(), table.schema.field(id_col).type, table.schema.field(id_col).type, pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["k", "id_a", "id_b", "together", "cosampled"])

    id_type = dict(labels.dtypes)[id_col]
    out = over_pairs(labels, group_cols, pairs, f"k int, id_a {id_type}, id_b {id_type}, together long, cosampled long", id_col, block_size=block_size)
    return out.select(*group_cols, "id_a", "id_b", "together", "cosampled")


def _frames(points: DataFrame, g: list[str], block_size: int) -> DataFrame:
    """The points with ``frame``: ``EVERYONE``, or once for each run that holds them where runs make fewer pairs."""
    held = points.withColumn("runs", F.array_distinct(F.transform("labels", lambda code: F.shiftright(code, 20).bitwiseAND(F.lit(0xFFFFF)).cast("int"))))
    of_run = held.select(*g, F.explode("runs").alias("run")).groupBy(*g, "run").agg(F.count("*").cast("double").alias("n"))
    in_runs = of_run.groupBy(*g).agg(F.sum(F.col("n") * F.col("n")).alias("in_runs"))
    everyone = points.groupBy(*g).agg(F.count("*").cast("double").alias("n"))
    both = everyone.join(in_runs, g) if g else everyone.crossJoin(in_runs)
    ways = both.select(*g, ((F.col("n") <= block_size) | (F.col("n") * F.col("n") <= F.col("in_runs"))).alias("whole"))
    known = held.join(ways, g) if g else held.crossJoin(ways)
    return known.withColumn("frame", F.explode(F.when(F.col("whole"), F.array(F.lit(EVERYONE))).otherwise(F.col("runs")))).drop("runs", "whole")


def _words(flags: np.ndarray) -> np.ndarray:
    """Each row's flags as bits of a few unsigned numbers, the first flag lowest."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    width = next((w for w in (1, 2, 4) if w >= packed.shape[1]), -(-packed.shape[1] // 8) * 8)
    padded = np.zeros((len(flags), width), dtype=np.uint8)
    padded[:, : packed.shape[1]] = packed
    return padded.view(f"<u{min(width, 8)}")


class _WordCounts:
    """Numbers of pairs by (k, together, cosampled), from the labels of the points of one or two blocks.

    ``frame`` is the run whose pairs are counted, or ``EVERYONE``.
    """

    def __init__(self, labels: pa.ListArray, frame: int):
        dense, ks, runs = label_matrix(labels)
        every_run, place = np.unique(runs, return_inverse=True)
        n = len(every_run)
        anywhere = np.zeros((len(dense), n), dtype=bool)
        self.words = []  # k, where the point was drawn, and each binary digit of its clusters
        for k in np.unique(ks).tolist():
            clusters = np.full(anywhere.shape, -1, dtype=np.int32)
            clusters[:, place[ks == k]] = dense[:, ks == k]
            held = clusters >= 0
            anywhere |= held
            drawn = _words(held)
            if self.words and np.array_equal(drawn, self.words[-1][1]):
                drawn = self.words[-1][1]
            digits = range(int(clusters.max(initial=0)).bit_length())
            self.words.append((k, drawn, [_words(held & (clusters >> digit & 1 == 1)) for digit in digits]))
        # A pair that an earlier run holds too is counted there.
        self.earlier = None if frame == EVERYONE else _words(anywhere & (every_run < frame))
        # Each (cosampled, together) gets a number of its own, small enough for one byte if runs are few.
        self.code = (np.arange(n + 1) * np.arange(1, n + 2) // 2).astype(np.uint8 if n < 22 else np.int32)
        self.cosampled = np.repeat(np.arange(n + 1), np.arange(1, n + 2))
        self.halves = {k: np.zeros(len(self.cosampled), dtype=np.int64) for k, _, _ in self.words}

    def add(self, left: slice, right: slice) -> None:
        """Count the pairs between two ranges of points, or within one."""
        last = None
        for k, drawn, digits in self.words:
            if drawn is not last:
                both = drawn[left, None] & drawn[None, right]
                if self.earlier is not None:
                    both[(self.earlier[left, None] & self.earlier[None, right]).any(axis=2)] = 0
                if left == right:
                    both[np.arange(both.shape[0]), np.arange(both.shape[0])] = 0
                cosampled, last = self.code[_ones(both)], drawn
            unlike = np.zeros_like(both)
            for digit in digits:
                unlike |= digit[left, None] ^ digit[None, right]
            found = _occurrences((cosampled + _ones(both & ~unlike)).ravel(), len(self.cosampled))
            self.halves[k] += found if left == right else 2 * found

    def rows(self) -> pa.Table:
        parts = [np.empty((4, 0), dtype=np.int64)]
        for k, halves in self.halves.items():
            at = np.flatnonzero((halves > 0) & (self.cosampled > 0))
            cosampled = self.cosampled[at]
            parts.append(np.stack([np.full(len(at), k), at - cosampled * (cosampled + 1) // 2, cosampled, halves[at] // 2]))
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(np.concatenate(parts, axis=1), types)], names=["k", "together", "cosampled", "pairs"])


def _ones(words: np.ndarray) -> np.ndarray:
    """Bits that are set, over the words of the last axis."""
    ones = np.bitwise_count(words)
    return ones[..., 0] if ones.shape[-1] == 1 else ones.sum(axis=-1, dtype=np.int32)


def _occurrences(codes: np.ndarray, size: int) -> np.ndarray:
    """How often each number below ``size`` occurs."""
    if codes.dtype != np.uint8 or len(codes) % 2 or len(codes) < _WORDS // 2:
        return np.bincount(codes, minlength=size)
    # Two neighbours are looked up as one number.
    two = np.bincount(codes.view(np.uint16), minlength=65_536).reshape(256, 256)
    return (two.sum(axis=0) + two.sum(axis=1))[:size]


def _word_counts(labels: pa.ListArray, n_left: int, within: bool, frame: int) -> pa.Table:
    """Numbers of pairs by (k, together, cosampled) between the first points and the others, or ``within`` one block."""
    n = len(labels)
    counts = _WordCounts(labels, frame)
    for at in range(0, n_left, _TILE):
        rows = slice(at, min(at + _TILE, n_left))
        if within:
            counts.add(rows, rows)
        for other in range(rows.stop if within else n_left, n, _WORDS // _TILE):
            counts.add(rows, slice(other, min(other + _WORDS // _TILE, n)))
    return counts.rows()


def over_frames(
    labels: DataFrame,
    group_cols: Sequence[str],
    count: Callable[[pa.ListArray, int, bool, int], pa.Table],
    schema: str,
    id_col: str = "id",
    block_size: int = COUNTED_BLOCK,
) -> DataFrame:
    """Run ``count`` on each two blocks of a group's points, so that it meets each cosampled pair once.

    It gets the labels of both blocks' points, how many of them the first block has, whether both
    are the same block, and the frame: a run whose pairs it counts unless an earlier run holds them, or ``EVERYONE``.
    """
    g = [c for c in group_cols if c != "k"]
    n_parts = int(labels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    framed = _frames(labelled_points(labels, group_cols, id_col), g, block_size)
    sizes = stored(framed.groupBy(*g, "frame").agg(F.count("*").alias("n")), "frame-sizes")
    # A block is sent to all others.  So few frames are cut only as finely as it takes to give all tasks work.
    enough = math.ceil(math.sqrt(8 * n_parts / max(1, sizes.count())))
    blocks = F.greatest(F.least(F.ceil(F.col("n") / block_size), F.lit(enough)), F.ceil(F.col("n") / (8 * block_size)))
    sized = framed.join(sizes.select(*g, "frame", blocks.cast("int").alias("blocks")), [*g, "frame"])
    keys = [*g, "frame", "low", "high"]

    def run(key: tuple, table: pa.Table) -> pa.Table:
        *group, frame, low, high = (value.as_py() for value in key)
        table = table.sort_by("block")
        n_left = int((table["block"].to_numpy() == low).sum())
        out = count(table["labels"].combine_chunks(), n_left, low == high, frame)
        for i, name in enumerate(g):
            out = out.add_column(i, name, pa.array([group[i]] * out.num_rows, key[i].type))
        return out

    types = dict(labels.dtypes)
    # Work is not in proportion to bytes, so small partitions are not to be merged.
    met = _met(sized, [*g, "frame"], ["labels"], id_col).repartition(n_parts, *keys)
    return met.groupBy(*keys).applyInArrow(run, ", ".join([f"`{c}` {types[c]}" for c in g] + [schema]))


def pair_counts(labels: DataFrame, group_cols: Sequence[str], id_col: str = "id", block_size: int = COUNTED_BLOCK) -> DataFrame:
    """How many pairs share each (together, cosampled): group cols, together, cosampled, pairs.

    All consensus scores follow from these few rows.
    """
    found = over_frames(labels, group_cols, _word_counts, "k int, together long, cosampled long, pairs long", id_col, block_size)
    return found.groupBy(*group_cols, "together", "cosampled").agg(F.sum("pairs").alias("pairs"))


def ambiguity_changes(labels: DataFrame, group_cols: Sequence[str], id_col: str = "id", block_size: int = BLOCK_SIZE) -> DataFrame:
    """What each further run adds to the numbers of cosampled and of ambiguous pairs.

    group cols, run, pairs, ambiguous; the second may be negative.  Summed over the runs
    up to one, these are the numbers that those runs alone give.
    """

    def changes(_: pa.Table, tiles: Iterator[Tile]) -> pa.Table:
        found: dict = {}
        for tile in tiles:
            together = np.zeros((len(tile.left), len(tile.right)), dtype=np.int32)
            cosampled = together.copy()
            before = np.zeros(2, dtype=np.int64)
            for run, both, alike in tile.by_run():
                cosampled += both
                together += alike
                ambiguous = (10 * together > cosampled) & (10 * together < 9 * cosampled)
                now = np.array([np.count_nonzero(cosampled), np.count_nonzero(ambiguous)])
                found[tile.k, run] = found.get((tile.k, run), 0) + now - before
                before = now
        rows = [(*at, *many.tolist()) for at, many in found.items()]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int32(), pa.int64(), pa.int64()])], names=["k", "run", "pairs", "ambiguous"])

    out = over_pairs(labels, group_cols, changes, "k int, run int, pairs long, ambiguous long", id_col, block_size=block_size)
    return out.groupBy(*group_cols, "run").agg(F.sum("pairs").alias("pairs"), F.sum("ambiguous").alias("ambiguous"))


def cluster_support(labels: DataFrame, group_cols: Sequence[str], member_col: str, id_col: str = "id", block_size: int = BLOCK_SIZE) -> DataFrame:
    """Consensus of each point with the members of each cluster of one partition.

    ``member_col`` holds a point's cluster in that partition.  Returns group cols, id,
    member, other (a cluster), consensus (summed over the point's cosampled pairs with that
    cluster's members) and pairs (their number).  Each pair is compared once and counts at both ends.
    """

    def support(table: pa.Table, tiles: Iterator[Tile]) -> pa.Table:
        member = table[member_col].to_numpy()
        clusters, place = np.unique(member, return_inverse=True)
        of_cluster = np.eye(len(clusters))[place]
        consensus, pairs = np.zeros(of_cluster.shape), np.zeros(of_cluster.shape)
        for tile in tiles:
            together, cosampled = tile.counts()
            met = (cosampled > 0).astype(np.float64)
            share = together * met / np.maximum(cosampled, 1)
            for sums, values in ((consensus, share), (pairs, met)):
                sums[tile.left] += values @ of_cluster[tile.right]
                sums[tile.right] += values.T @ of_cluster[tile.left]
        row, other = np.nonzero(pairs)
        return pa.table(
            [table[id_col].combine_chunks().take(pa.array(row)), pa.array(member[row], pa.int32()), pa.array(clusters[other], pa.int32()), consensus[row, other], pa.array(pairs[row, other].astype(np.int64))],
            names=[id_col, member_col, "other", "consensus", "pairs"],
        )

    schema = f"{id_col} {dict(labels.dtypes)[id_col]}, {member_col} int, other int, consensus double, pairs long"
    out = over_pairs(labels, [c for c in group_cols if c != "k"], support, schema, id_col, [member_col], block_size)
    return out.groupBy(*[c for c in group_cols if c != "k"], id_col, member_col, "other").agg(F.sum("consensus").alias("consensus"), F.sum("pairs").alias("pairs"))
