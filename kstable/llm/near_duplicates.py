"""Near-duplicate documents by b-bit MinHash.

Every document becomes the set of its distinct word runs.  Of 64 minima over that
set, groups of three form band keys, and the low four bits of each are packed
into a 256-bit signature.  Documents that share a band are candidates; the bit
counts of their signatures estimate the similarity, corrected for minima whose
low bits agree by chance, and pairs that may reach the threshold are confirmed
on the full sets.  Linked documents form groups, of which the smallest id stays.

A large bucket is mostly one family of copies.  A few pivots are compared with all of
it first; what they connect needs no further comparison, and only documents outside
the bucket's largest component meet the whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.llm.components import connected_components
from kstable.llm.tables import id_and_text
from kstable.llm.word_arrays import mix, shingles, words_of
from kstable.session import read_table, stored

MINIMA = 64
BAND_ROWS = 3
BITS = 4
#: An estimate this far below the threshold still leads to an exact check: over
#: five standard errors of 64 minima.
MARGIN = 0.25
#: Buckets up to this size are compared as rows of pairs, larger ones in blocks.
PAIR_BUCKET = 32
#: Word runs that one side of a block holds, on average.
BLOCK_RUNS = 500_000
#: Documents of a large bucket that are compared with all others first, on average.
PIVOTS = 32

_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_NIBBLES = 0x1111111111111111


def _minima(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Minima of each non-empty set ``runs[at[i]:at[i + 1]]``, one column per hash function."""
    out = np.empty((len(at) - 1, MINIMA), dtype=np.uint64)
    i = 0
    while i < len(at) - 1:  # a few sets at a time stay in the processor's cache
        j = max(i + 1, int(np.searchsorted(at, at[i] + 8192, side="right")) - 1)
        part, cuts = runs[at[i] : at[j]], at[i:j] - at[i]
        for k in range(MINIMA):
            h = part * _FACTORS[k]
            h ^= h >> np.uint64(29)
            out[i:j, k] = np.minimum.reduceat(h, cuts)
        i = j
    return out


def _pack(minima: np.ndarray) -> np.ndarray:
    """Low bits of the minima, sixteen to a 64-bit word."""
    low = (minima & np.uint64((1 << BITS) - 1)).reshape(len(minima), -1, 64 // BITS)
    return np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def _lists(values: np.ndarray) -> pa.Array:
    """A row of a matrix as an array<long>."""
    flat = pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_1, set_2, bands, bits) of every row; ``set_1`` and
    ``set_2`` identify the set, and an empty set has no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text")):
                runs, at = shingles(words, shingle_words)
                size = np.diff(at)
                full = np.flatnonzero(size)
                minima = np.zeros((len(size), MINIMA), dtype=np.uint64)
                sums = np.zeros((2, len(size)), dtype=np.uint64)
                if len(full):
                    cuts = np.append(at[full], at[-1])
                    minima[full] = _minima(runs, cuts)
                    sums[0, full] = np.add.reduceat(mix(runs), cuts[:-1])
                    sums[1, full] = np.add.reduceat(mix(runs ^ _FACTORS[0]), cuts[:-1])
                n = MINIMA // BAND_ROWS
                bands = np.zeros((len(size), n), dtype=np.uint64)
                for k in range(BAND_ROWS):
                    bands = mix(bands * _FACTORS[1] + minima[:, k : n * BAND_ROWS : BAND_ROWS])
                bands += np.arange(n, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(words.first, len(words)),
                        pa.array(size.astype(np.int64)),
                        *(pa.array(s.view(np.int64)) for s in sums),
                        _lists(bands),
                        _lists(_pack(minima)),
                    ],
                    names=["doc_id", "n_shingles", "set_1", "set_2", "bands", "bits"],
                )

    schema = "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>, bits array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, runs): the full set of every row as an array of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text")):
                runs, at = shingles(words, shingle_words)
                sets = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(runs.view(np.int64)))
                ids = batch.column("doc_id").slice(words.first, len(words))
                yield pa.RecordBatch.from_arrays([ids, sets], names=["id", "runs"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, runs array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two signatures from the bit counts of their differences."""
    different = F.lit(0)
    for word in range(MINIMA * BITS // 64):
        x = a[word].bitwiseXOR(b[word])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        different = different + F.bit_count(x.bitwiseAND(F.lit(_NIBBLES)))
    chance = 1 / (1 << BITS)
    return (1 - different / MINIMA - chance) / (1 - chance)


def _block_links(percent: int):
    """Links of the rows with ``asks`` to any others of their block: enough of them to connect
    what the full sets connect, so that a dense group yields no row per pair.  Rows of one
    ``component`` are connected already and not compared."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        bits = np.stack(rows["bits"].to_numpy()).view(np.uint64)
        size = rows["runs"].map(len).to_numpy()
        at = np.append(0, np.cumsum(size))
        names, local = np.unique(np.concatenate(rows["runs"].to_numpy()), return_inverse=True)
        group = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        mine = np.zeros(len(names), dtype=np.int32)
        links = []
        for i in np.flatnonzero(rows["asks"].to_numpy()):
            other = group != group[i]
            other &= 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])
            j = np.flatnonzero(other)
            if not len(j):
                continue
            x = bits[j] ^ bits[i]
            x |= x >> np.uint64(1)
            x |= x >> np.uint64(2)
            same = 1 - np.bitwise_count(x & np.uint64(_NIBBLES)).sum(axis=1) / MINIMA
            chance = 1 / (1 << BITS)
            j = j[(same - chance) / (1 - chance) >= percent / 100 - MARGIN]
            if not len(j):
                continue
            mine[local[at[i] : at[i + 1]]] = 1
            shared = np.array([mine[local[at[k] : at[k + 1]]].sum() for k in j])
            mine[local[at[i] : at[i + 1]]] = 0
            for k in j[100 * shared >= percent * (size[j] + size[i] - shared)]:
                if group[k] != group[i]:
                    links.append((ids[i], ids[k]))
                    group[group == group[k]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def _each_block(blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


def _pivot_links(many: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links of each large bucket's pivots, a few of its documents, to all others in it."""
    spread = F.greatest("members", (PIVOTS * F.col("total") / BLOCK_RUNS).cast("long"))
    pivot = F.pmod(F.xxhash64("id", "key"), spread) < PIVOTS
    blocks = F.ceil(F.col("total") / BLOCK_RUNS).cast("int")
    cells = many.select(
        "key", "id", "bits", F.col("id").alias("component"), pivot.alias("asks"),
        F.explode(F.when(pivot, _each_block(blocks)).otherwise(F.array(_block_of(blocks)))).alias("block"),
    )
    return cells.join(sets, "id").groupBy("key", "block").applyInPandas(_block_links(percent), "a long, b long")


def _remaining_links(many: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between the components of each large bucket.

    Of two documents in different components, one is outside the bucket's largest
    component, so only those outside it are compared with the whole bucket.
    """
    members = many.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("runs"))
    split = (
        parts.groupBy("key")
        .agg(F.max(F.struct("n", "component", "runs")).alias("main"), F.sum("runs").alias("all"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select(
            "key",
            F.col("main.component").alias("main"),
            F.ceil((F.col("all") - F.col("main.runs")) / BLOCK_RUNS).cast("int").alias("ask_blocks"),
            F.ceil(F.col("all") / BLOCK_RUNS).cast("int").alias("blocks"),
        )
    )
    members = members.join(split, "key")
    ask_blocks, blocks = F.col("ask_blocks"), F.col("blocks")
    row = ["key", "id", "bits", "component"]
    asking = members.where("component <> main").select(
        *row, F.lit(True).alias("asks"), _block_of(ask_blocks).alias("ask_block"), F.explode(_each_block(blocks)).alias("block")
    )
    asked = members.select(
        *row, F.lit(False).alias("asks"), F.explode(_each_block(ask_blocks)).alias("ask_block"), _block_of(blocks).alias("block")
    )
    cells = asking.unionByName(asked).join(sets, "id")
    return cells.groupBy("key", "ask_block", "block").applyInPandas(_block_links(percent), "a long, b long")


def _components(docs: DataFrame, reps: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(id, component) of documents that links between different sets lead to."""
    keys = reps.select("id", "n_shingles", F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total")).where("members > 1")
    shared = stored(keys.select("id", "key").join(sizes, "key").join(reps.select("id", "n_shingles", "bits"), "id"), "buckets")

    few = shared.where(F.col("members") <= PAIR_BUCKET)
    left, right = (few.select("key", *(F.col(c).alias(f"{s}_{c}") for c in ("id", "n_shingles", "bits"))) for s in "ab")
    pairs = (
        left.join(right, "key")
        .where("a_id < b_id")
        .where(100 * F.least("a_n_shingles", "b_n_shingles") >= percent * F.greatest("a_n_shingles", "b_n_shingles"))
        .where(estimated_similarity(F.col("a_bits"), F.col("b_bits")) >= percent / 100 - MARGIN)
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
        .distinct()
    )
    pairs = stored(pairs, "pairs")
    many = shared.where(F.col("members") > PAIR_BUCKET)
    wanted = pairs.select("a").union(pairs.select("b")).union(many.select("id")).distinct().withColumnRenamed("a", "doc_id")
    sets = shingle_sets(docs.join(wanted, "doc_id", "left_semi"), shingle_words)
    sets = stored(sets.dropDuplicates(["id"]), "sets")

    a, b = (sets.select(F.col("id").alias(s), F.col("runs").alias(f"runs_{s}")) for s in "ab")
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    union = F.size("runs_a") + F.size("runs_b") - common
    confirmed = pairs.join(a, "a").join(b, "b").where(100 * common >= percent * union).select("a", "b")

    found = connected_components(confirmed.unionByName(_pivot_links(many, sets, percent)))
    more = stored(_remaining_links(many, found, sets, percent), "remaining-links")
    if more.isEmpty():
        return found
    return connected_components(more.unionByName(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    Two documents are linked when their sets of ``shingle_words``-word runs have a
    Jaccard similarity of at least ``percent`` in a hundred.  ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the document with that id.

    A document without words (null, empty or white space) has ``n_shingles`` 0 and
    is linked with nothing.  Rows that share an id are one document for links and
    each comes back.  A row without id takes part in no links; it is kept unless a
    document has the same set.  Other columns are ignored.
    """
    docs = id_and_text(docs, id_col, text_col)
    every = stored(signatures(docs, shingle_words), "signatures")
    filled = every.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Exact copies become one node before any comparison.
    copies = filled.groupBy("n_shingles", "set_1", "set_2").agg(
        F.min("doc_id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("bits").alias("bits")
    )
    reps = stored(copies, "copies")
    found = _components(docs, reps, shingle_words, percent)
    component = F.coalesce("component", "id")
    groups = reps.join(found, "id", "left").select("n_shingles", "set_1", "set_2", component.alias("component"))
    same_set = ["n_shingles", "set_1", "set_2"]
    return every.join(groups, same_set, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.col("component").isNull()).alias("kept"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents: runs of three words, similarity 0.85."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
