"""Hard negatives for contrastive training, exact, by the threshold algorithm.

An anchor's positives are its nearest rows of the same label.  For each positive, the hard
negatives are the nearest rows of other labels whose score lies in a window below the
positive's: close enough to teach, not so close that the label may be wrong.  Scores are
integer inner products, so ties are real and results don't depend on the machine.

Each task takes a batch of rows and sorts it once per dimension.  An anchor reads these
lists from the end that its component's sign asks for, and rows met on the way are
scored in full.  What the next row of every list could add up to bounds all rows not yet
met; an anchor is done once that lies strictly below the last score each of its windows
needs.  Anchors are sent in blocks of bounded size, and each block reads the rows twice:
for positives, then for negatives.

Edge cases: rows with a null id, label or vector, or a null or non-finite component, take
no part.  A shorter vector counts as if zeros followed.  Of rows that repeat an id, the one with the smallest
label, then vector, counts.  An anchor without positives has no negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kstable.functions.vectors import is_finite_vector
from kstable.session import scratch_dir, stored

#: Anchors, and bytes of their vectors, that are sent to the tasks together.
BLOCK_ANCHORS = 8192
BLOCK_BYTES = 16 * 1024 * 1024
#: Rows read from each sorted list before the bound is first checked; four times as many each time after.
FIRST_READ = 8

_MOST = np.iinfo(np.int64).max
_NONE = -_MOST


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits count as the largest number."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b), _NONE + 1, _MOST).astype(np.int64)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers, cut or filled with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[row[place < width], place[place < width]] = values[place < width]
    return out


class _Best:
    """The first ``k`` hits of many searches: highest score, then smallest id."""

    def __init__(self, searches: int, k: int) -> None:
        self.scores = np.full((searches, k), _NONE)
        self.ids = np.full((searches, k), _MOST)

    def needed(self) -> np.ndarray:
        """Score that a hit must reach to count, for each search."""
        return self.scores[:, -1]

    def add(self, search: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        changed, at = np.unique(search, return_inverse=True)
        k = self.scores.shape[1]
        at = np.concatenate([np.repeat(np.arange(len(changed)), k), at])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        order = np.lexsort((ids, -scores, at))
        at = at[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        first = order[place < k]
        self.scores[changed], self.ids[changed] = scores[first].reshape(-1, k), ids[first].reshape(-1, k)


def _threshold_search(rows: np.ndarray, anchors: np.ndarray, needed: Callable[[], np.ndarray], offer: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> None:
    """Offer each anchor's scores until no row that is left can reach what the anchor needs.

    ``offer`` gets numbers of anchors, numbers of rows, and their scores.
    """
    lists = np.argsort(rows, axis=0)
    signed = np.hstack([np.maximum(anchors, 0), np.minimum(anchors, 0)])
    met = np.zeros(len(rows), dtype=bool)
    active, depth, read = np.arange(len(anchors)), 0, FIRST_READ
    dims = np.arange(rows.shape[1])
    while depth < len(rows):
        best_left = np.concatenate([rows[lists[-1 - depth], dims], rows[lists[depth], dims]])
        active = active[_products(signed[active], best_left[:, None])[:, 0] >= needed()[active]]
        if not len(active):
            return
        ends = signed[active].any(axis=0)
        up, down = ends[: len(dims)], ends[len(dims) :]
        reached = np.zeros(len(rows), dtype=bool)
        reached[lists[max(0, len(rows) - depth - read) : len(rows) - depth, up]] = True
        reached[lists[depth : depth + read, down]] = True
        depth, read = depth + read, 4 * read
        if depth >= len(rows):
            reached[:] = True
        new = np.flatnonzero(reached & ~met)
        met |= reached
        if len(new):
            offer(active, new, _products(anchors[active], rows[new].T))


def _first_of(found: DataFrame, of: list[str], n: int, other: str, score: str) -> DataFrame:
    """What tasks found apart, merged: the first ``n`` of each search with their rank."""
    order = Window.partitionBy(*of).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _batches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            ids, labels, vectors = batch.columns
            yield ids.to_numpy(), labels.to_numpy(), _matrix(vectors, width)


def _positives(rows: DataFrame, anchors: pa.Table, n: int) -> DataFrame:
    """anchor_id, positive_id, positive_score, rank of a block of anchors."""
    ids, labels, width, sent = _send(rows, anchors)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, vectors = _Best(len(ids), n), sent.value
        for row_ids, row_labels, matrix in _batches(batches, width):

            def offer(active: np.ndarray, new: np.ndarray, scores: np.ndarray) -> None:
                fits = (labels[active][:, None] == row_labels[new]) & (ids[active][:, None] != row_ids[new]) & (scores >= best.needed()[active][:, None])
                a, r = np.nonzero(fits)
                best.add(active[a], scores[a, r], row_ids[new][r])

            _threshold_search(matrix, vectors, best.needed, offer)
        a, place = np.nonzero(best.scores > _NONE)
        yield pa.RecordBatch.from_pydict({"anchor_id": ids[a], "positive_id": best.ids[a, place], "positive_score": best.scores[a, place]})

    found = rows.mapInArrow(search, "anchor_id long, positive_id long, positive_score long")
    return _first_of(found, ["anchor_id"], n, "positive_id", "positive_score")


def _negatives(rows: DataFrame, anchors: pa.Table, positives: pa.Table, n: int, low: int, high: int) -> DataFrame:
    """anchor_id, positive_id, positive_score, negative_id, negative_score, rank of a block of anchors."""
    ids, labels, width, sent = _send(rows, anchors)
    scores = positives["positive_score"].to_pylist()
    least = np.array([-(-low * s // 100) for s in scores], dtype=np.int64)
    most = np.array([high * s // 100 for s in scores], dtype=np.int64)
    order = np.argsort(ids)
    anchor = order[np.searchsorted(ids[order], positives["anchor_id"].to_numpy())]
    place = positives["rank"].to_numpy() - 1
    # One row per anchor and one column per positive; what isn't there needs no score.
    slots = int(place.max(initial=0)) + 1
    floor, ceiling, window = np.full((len(ids), slots), _MOST), np.full((len(ids), slots), _NONE), np.zeros((len(ids), slots), dtype=np.int64)
    open_ = least <= most
    floor[anchor[open_], place[open_]], ceiling[anchor[open_], place[open_]] = least[open_], most[open_]
    window[anchor, place] = np.arange(len(scores))
    of_anchor, of_positive = positives["anchor_id"].to_numpy(), positives["positive_id"].to_numpy()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, vectors = _Best(len(scores), n), sent.value

        def needed() -> np.ndarray:
            return np.maximum(floor, best.needed()[window])

        for row_ids, row_labels, matrix in _batches(batches, width):

            def offer(active: np.ndarray, new: np.ndarray, found: np.ndarray) -> None:
                other = labels[active][:, None] != row_labels[new]
                needs = needed()[active]
                for slot in range(slots):
                    a, r = np.nonzero(other & (found >= needs[:, slot, None]) & (found <= ceiling[active, slot, None]))
                    best.add(window[active[a], slot], found[a, r], row_ids[new][r])

            _threshold_search(matrix, vectors, lambda: needed().min(axis=1), offer)
        w, at = np.nonzero(best.scores > _NONE)
        yield pa.RecordBatch.from_pydict(
            {"anchor_id": of_anchor[w], "positive_id": of_positive[w], "positive_score": np.array(scores, dtype=np.int64)[w], "negative_id": best.ids[w, at], "negative_score": best.scores[w, at]}
        )

    found = rows.mapInArrow(search, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first_of(found, ["anchor_id", "positive_id"], n, "negative_id", "negative_score")


def _send(rows: DataFrame, anchors: pa.Table) -> tuple:
    vectors = anchors["vector"].combine_chunks()
    width = max(1, int(vectors.value_lengths().to_numpy().max(initial=0)))
    return anchors["id"].to_numpy(), anchors["label"].to_numpy(), width, rows.sparkSession.sparkContext.broadcast(_matrix(vectors, width))


def hard_negatives(
    rows: DataFrame,
    is_anchor: str | Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    n_positives: int = 5,
    n_negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``is_anchor`` picks the anchors among the columns of ``rows``.  A component x counts as
    floor(``scale`` * x).  A negative's score lies between ``low`` and ``high`` percent of its positive's.
    """
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite_vector(vector_col)
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(F.lit(float(scale)) * x).cast("double"))
    anchor = F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor
    first = F.min(F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"), anchor.alias("anchor")))
    once = stored(rows.where(usable).groupBy(F.col(id_col).cast("long").alias("id")).agg(first.alias("first")).select("id", "first.*"), "vectors")
    rows = once.select("id", "label", "vector")
    many, longest = once.where("anchor").agg(F.count("*"), F.max(F.size("vector"))).first()
    in_block = max(1, min(BLOCK_ANCHORS, BLOCK_BYTES // (8 * max(1, longest or 0))))
    n_blocks = -(-many // in_block)
    path = scratch_dir(rows.sparkSession, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows.sparkSession.createDataFrame([], schema).write.parquet(path)
    for block in range(n_blocks):
        anchors = once.where("anchor").where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).select("id", "label", "vector").toArrow()
        positives = _positives(rows, anchors, n_positives).toArrow()
        if not positives.num_rows:
            continue
        found = _negatives(rows, anchors, positives, n_negatives, low, high)
        found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)
