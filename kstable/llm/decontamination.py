"""Benchmark items that occur in training documents, also edited ones.

Word runs of the items that chance alone would hardly produce in the corpus are
seeds.  Where a document has a seed, the words around it are aligned with the
whole item by Smith-Waterman, which tolerates changed, missing and added words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.llm.tables import id_and_text
from kstable.llm.word_arrays import PUNCTUATION, mix, words_of
from kstable.session import read_table

SEED_WORDS = 4
#: A seed is rare if chance would produce it less often than this in the whole corpus.
CHANCE_HITS = 1.0
#: Each item keeps so many of its rarest seeds even if all of them are common.
LEAST_SEEDS = 8
#: Smith-Waterman scores; a word that agrees counts 2.
MATCH, MISMATCH, GAP = 2, -1, 1
#: A copy of so many words is reported however long the item is; an error in it takes away as much as two words add.
LONG_COPY = 13
STRICT = 2 * MATCH
#: Characters of items that one pass over the documents handles.
BLOCK_CHARS = 8_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


class Lookup:
    """Finds which of many 64-bit values are among a sorted few."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self._low(self.values)] = True

    @staticmethod
    def _low(x: np.ndarray) -> np.ndarray:
        return (x & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)

    def find(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``x`` that hold one of the values, and which one."""
        at = np.flatnonzero(self.maybe[self._low(x)])
        if not len(at) or not len(self.values):
            return at[:0], at[:0]
        which = np.minimum(np.searchsorted(self.values, x[at]), len(self.values) - 1)
        hit = self.values[which] == x[at]
        return at[hit], which[hit]


def _runs(hashes: np.ndarray) -> np.ndarray:
    """A hash for each run of SEED_WORDS words, by its first word."""
    n = len(hashes) - SEED_WORDS + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(SEED_WORDS if n > 0 else 0):
        out = out * _FACTOR + hashes[k : k + n]
    return mix(out)


def align(item: np.ndarray, words: np.ndarray, mismatch: int = MISMATCH, gap: int = GAP) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and the place in ``words`` after its end."""
    steps = gap * np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row - gap, 0)
        np.maximum(new[1:], row[:-1] + np.where(words == word, MATCH, mismatch), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps
        j = int(row.argmax())
        if row[j] > best:
            best, end = int(row[j]), j
    return best, end


def _copied(item: np.ndarray, part: np.ndarray, least_score: float) -> tuple[float, int, int] | None:
    """Score, begin and end of the item's copy in a part of a document, if there is one."""
    for least, costs in ((least_score * MATCH * len(item), (MISMATCH, GAP)), (LONG_COPY * MATCH, (-STRICT, STRICT))):
        score, end = align(item, part, *costs)
        if score >= least:
            return score / (MATCH * len(item)), len(part) - align(item[::-1], part[::-1], *costs)[1], end
        if score < LONG_COPY * MATCH:
            break  # stricter costs lower the score
    return None


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[dict[int, int], int]:
    """How often each of a bounded set of words occurs in all documents, and the number of all words."""
    known = docs.sparkSession.sparkContext.broadcast(Lookup(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = known.value.values
        counts, total = np.zeros(len(values), dtype=np.int64), 0
        for batch in batches:
            for words in words_of(batch.column("text"), PUNCTUATION):
                counts += np.bincount(known.value.find(words.hashes)[1], minlength=len(values))
                total += len(words.hashes)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(values[there].view(np.int64), 0)), pa.array(np.append(counts[there], total)), pa.array([False] * len(there) + [True])],
            names=["word", "n", "every"],
        )

    rows = docs.select("text").mapInArrow(run, "word long, n long, every boolean").groupBy("word", "every").agg(F.sum("n").alias("n"))
    found = rows.collect()
    return {r.word: r.n for r in found if not r.every}, sum(r.n for r in found if r.every)


def _seeds(items: list[np.ndarray], counts: dict[int, int], total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, item and place of each seed."""
    out = []
    for i, words in enumerate(items):
        runs = _runs(words)
        if not len(runs):
            continue
        share = np.log([max(counts.get(int(w), 0), 1) / max(total, 1) for w in words.view(np.int64)])
        chance = np.log(max(total, 1)) + sum(share[k : k + len(runs)] for k in range(SEED_WORDS))
        keep = chance < np.log(CHANCE_HITS)
        keep[np.argsort(chance, kind="stable")[:LEAST_SEEDS]] = True
        out += [(runs[k], i, k) for k in np.flatnonzero(keep)]
    if not out:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none
    seed, item, place = zip(*sorted(out))
    return np.array(seed, dtype=np.uint64), np.array(item), np.array(place)


def _windows(hits: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(document, item, first, last): stretches around seeds that suggest one copy of an item.

    ``hits`` has rows (document, item, word at which the item would begin), sorted.
    """
    slack = lengths[hits[:, 1]] // 4 + SEED_WORDS
    new = np.ones(len(hits), dtype=bool)
    new[1:] = (hits[1:, :2] != hits[:-1, :2]).any(axis=1) | (hits[1:, 2] - hits[:-1, 2] > slack[1:])
    at = np.flatnonzero(new)
    for a, b in zip(at, np.append(at[1:], len(hits)) - 1):
        doc, item, begin = hits[a]
        yield int(doc), int(item), int(begin - slack[a]), int(hits[b, 2] + lengths[item] + slack[a])


def _search(docs: DataFrame, items: list[tuple[int, np.ndarray]], least_score: float) -> DataFrame:
    """Aligned passages of one bounded block of items in all documents."""
    words = [w for _, w in items]
    vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, dtype=np.uint64)
    seeds, seed_item, seed_place = _seeds(words, *_word_counts(docs, vocabulary))
    first = np.searchsorted(seeds, np.unique(seeds))
    shared = docs.sparkSession.sparkContext.broadcast((items, Lookup(seeds), np.append(first, len(seeds)), seed_item, seed_place))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, lookup, first, seed_item, seed_place = shared.value
        lengths = np.array([len(w) for _, w in items], dtype=np.int64)
        known: dict[tuple[int, bytes], tuple[float, int, int] | None] = {}  # passages that many documents share are aligned once
        for batch in batches:
            ids, out = batch.column("doc_id"), []
            for words in words_of(batch.column("text"), PUNCTUATION):
                at, which = lookup.find(_runs(words.hashes))
                doc = np.searchsorted(words.doc_start, at, side="right") - 1
                many = first[which + 1] - first[which]
                seed = np.repeat(first[which], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                hits = np.stack([np.repeat(doc, many), seed_item[seed], np.repeat(at, many) - seed_place[seed]], axis=1)
                hits = hits[np.repeat(at + SEED_WORDS <= words.doc_start[doc + 1], many)]
                hits = hits[np.lexsort(hits.T[::-1])]
                for d, i, a, b in _windows(hits, lengths):
                    a, b = max(a, int(words.doc_start[d])), min(b, int(words.doc_start[d + 1]))
                    part, item = words.hashes[a:b], items[i][1]
                    key = (i, part.tobytes())
                    if key not in known:
                        if len(known) > 20_000:
                            known.clear()
                        known[key] = _copied(item, part, least_score)
                    if known[key]:
                        score, begin, end = known[key]
                        text = words.bounds[d]
                        char = (words.data[text : words.end[a + end - 1]] & 0xC0) != 0x80
                        start = int(char[: words.start[a + begin] - text].sum())
                        out.append((ids[words.first + d].as_py(), items[i][0], score, start, int(char.sum())))
            yield pa.RecordBatch.from_pydict(
                dict(zip(["doc_id", "item_id", "score", "start", "end"], zip(*out) if out else [[]] * 5)),
                schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]),
            )

    return docs.mapInArrow(run, "doc_id long, item_id long, score double, start long, end long")


def leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least_score: float = 0.5,
) -> DataFrame:
    """(doc_id, item_id, score, start, end) of every copy of a benchmark item in a document.

    ``score`` is the alignment score as a share of that of a complete exact copy;
    copies below ``least_score`` are left out unless LONG_COPY words or more are copied
    nearly exactly.  ``start`` and ``end`` are the passage's characters.  Words are compared without punctuation and with A to Z in lower case.
    All documents are searched for all items; items are sent to the tasks in
    blocks of bounded size, one pass over the documents for each.

    Null and empty texts hold no copies.  Items of fewer than four words say too
    little to be searched for.  A repeated document or item is reported again;
    other columns are ignored.
    """
    docs = id_and_text(docs, id_col, text_col)
    items = id_and_text(benchmark, item_id_col, item_text_col).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)) == block).toArrow()
        ids = rows.column("doc_id").to_pylist()
        hashes = []
        for words in words_of(rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string()), PUNCTUATION):
            hashes += [words.hashes[a:b] for a, b in zip(words.doc_start[:-1], words.doc_start[1:])]
        found = _search(docs, [(i, h) for i, h in zip(ids, hashes) if len(h) >= SEED_WORDS], least_score)
        out = found if out is None else out.unionByName(found)
    return out


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the benchmark in all documents."""
    return leaked_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
