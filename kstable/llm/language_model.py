"""Log-likelihood of documents under a model of their corpus.

Word counts cover all training documents.  A gated recurrent network, trained on all of
them too, predicts frequent words and the shape of rare ones; which rare word of a shape
it is follows the counts.  Tasks train copies of the network on their own documents, and
Spark averages the copies' weights after each round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kstable.llm.decontamination import Lookup
from kstable.llm.gated_network import WORDS, GatedNetwork, Moments
from kstable.llm.word_arrays import Words, words_of
from kstable.session import read_table, stored

#: Rounds of training, each on its share of every task's documents, and the first one's rate.
ROUNDS = 3
RATE = 0.02
#: Words that a task gathers before the network learns from them.
LEARNED_WORDS = 1 << 18
#: Most frequent words, whose counts go to every task; the others' are joined.
FREQUENT = 1 << 16
#: Stands for the end of a document among the words' hashes.
END = 0x0123456789ABCDEF
SHAPES = 32
#: A task hands over its counts when it holds so many different words.
HELD_WORDS = 2_000_000


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and shapes of all words with an end after each document, and the documents' offsets.

    A shape tells how a word ends and which accented letter, if any, it has last.
    """
    last = words.data[words.end - 1] if len(words.end) else np.zeros(0, dtype=np.uint8)
    ending = np.select([last == ord("."), last == ord(","), (last < 128) & ~np.isin(last | 32, np.arange(97, 123))], [1, 2, 3], 0)
    accents = np.flatnonzero(words.data >= 128)
    at = np.searchsorted(accents, words.end) - 1
    there = (at >= 0) & (accents[at] >= words.start) if len(accents) else np.zeros(len(at), dtype=bool)
    accent = np.where(there, 1 + words.data[accents[at]] % 7, 0) if len(accents) else 0
    ends = words.doc_start[1:]
    starts = words.doc_start + np.arange(len(words.doc_start))
    return np.insert(words.hashes, ends, np.uint64(END)), np.insert(ending * 8 + accent, ends, 0), starts


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, shape, n) of every different word of all documents, their ends included."""

    def merged(held: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, shapes, counts = map(np.concatenate, zip(*held))
        words, first, which = np.unique(words, return_index=True, return_inverse=True)
        return words, shapes[first], np.bincount(which, counts).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list = []

        def rows() -> pa.RecordBatch:
            words, shapes, counts = total.pop()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(shapes.astype(np.int32)), pa.array(counts)], names=["word", "shape", "n"])

        for batch in batches:
            for part in words_of(batch.column("text")):
                words, shapes, _ = _tokens(part)
                new = merged([(words, shapes, np.ones(len(words)))])
                total = [merged([*total, new])]
                if len(total[0][0]) > HELD_WORDS:
                    yield rows()
        if total:
            yield rows()

    counted = docs.select("text").mapInArrow(run, "word long, shape int, n long")
    return counted.groupBy("word").agg(F.any_value("shape").alias("shape"), F.sum("n").alias("n"))


@dataclass
class CorpusModel:
    """``rank`` and ``count`` belong to the sorted hashes in ``frequent``."""

    frequent: Lookup
    rank: np.ndarray
    count: np.ndarray
    tokens: int
    words: int
    rare: np.ndarray  # by shape: occurrences and different words outside the network's vocabulary
    network: GatedNetwork | None = None

    def numbers(self, hashes: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The network's token numbers, and counts of frequent words (-1 for others)."""
        at, which = self.frequent.find(hashes)
        count = np.full(len(hashes), -1, dtype=np.int64)
        count[at] = self.count[which]
        number = WORDS + shapes
        known = self.rank[which] < WORDS
        number[at[known]] = self.rank[which[known]]
        return number, count

    @property
    def end(self) -> int:
        return int(self.numbers(np.array([END], dtype=np.uint64), np.array([0]))[0][0])


def _frequent_words(counts: DataFrame) -> pd.DataFrame:
    """The words from some count on, as many as FREQUENT allows, the most frequent first."""
    size = F.floor(20 * F.log2(F.col("n").cast("double"))).cast("int")
    least, total = None, 0
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):  # some hundred rows
        total += r["count"]
        if total > FREQUENT:
            break
        least = r["size"]
    chosen = F.col("word") == END
    rows = counts.where(chosen if least is None else chosen | (size >= least)).toPandas()
    rows["later"] = rows["word"] != END
    return rows.sort_values(["later", "n", "word"], ascending=[True, False, True])


def _trained(training: DataFrame, model: CorpusModel, turn: int) -> GatedNetwork:
    """The mean of the networks that tasks trained on their documents of one round, by words learned."""
    shared = training.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        network, held, many = model.network.copy(), [], 0
        moments = Moments(network.parts)

        def learn() -> int:
            tokens = np.concatenate(held)
            held.clear()
            network.learn(tokens, model.end, moments, RATE * (1 - turn / ROUNDS))
            return len(tokens)

        for batch in batches:
            for part in words_of(batch.column("text")):
                held.append(model.numbers(*_tokens(part)[:2])[0])
                if sum(map(len, held)) >= LEARNED_WORDS:
                    many += learn()
        if held:
            many += learn()
        if many:
            yield pa.RecordBatch.from_arrays([pa.array([many]), pa.array([network.weights().tobytes()])], names=["n", "weights"])

    def add(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        return a[0] + b[0], a[1] + b[1]

    of_round = training.select("text", (F.monotonically_increasing_id() % ROUNDS).alias("turn")).where(F.col("turn") == turn)
    learned = of_round.select("text").mapInArrow(run, "n long, weights binary").rdd
    # So many levels that the last one, which the driver adds up, holds about four rows.
    levels = max(2, math.ceil(math.log(max(1, learned.getNumPartitions()), 4)))
    none = (0, np.zeros(1))
    weighted = learned.map(lambda r: (r.n, r.n * np.frombuffer(r.weights, dtype=np.float32).astype(np.float64)))
    many, total = weighted.treeAggregate(none, add, add, levels)
    return model.network.with_weights(total / many) if many else model.network


def fit_corpus_model(training: DataFrame, counts: DataFrame) -> CorpusModel:
    """Model of documents with column ``text``, given their :func:`word_counts`."""
    top = _frequent_words(counts)
    totals = counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()  # one row for each shape
    rare = np.zeros((SHAPES, 2))
    for r in totals:
        rare[r["shape"]] = r["n"], r["words"]
    network_words = top.head(WORDS)
    np.subtract.at(rare, network_words["shape"].to_numpy(dtype=int), np.stack([network_words["n"], np.ones(len(network_words))], axis=1))
    hashes = top["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = CorpusModel(
        Lookup(hashes), order, top["n"].to_numpy(dtype=np.int64)[order], sum(r["n"] for r in totals), sum(r["words"] for r in totals), rare
    )
    model.network = GatedNetwork(network_words["n"].to_numpy(dtype=float), rare[:, 0])
    for turn in range(ROUNDS):
        model.network = _trained(training, model, turn)
    return model


_SCORED = (
    T.StructType().add("n_tokens", "long").add("n_known", "long").add("base", "double").add("score", "double").add("others", T.ArrayType(T.LongType()))
)


def _scored(spark: SparkSession, text: Column, model: CorpusModel) -> Column:
    """Scores of whole texts without the counts of words that are not frequent, and those words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(_SCORED)
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        smoothing = np.log10(model.tokens + model.words + 1)
        within = np.log10(model.rare.sum(axis=1) + 1)
        none = np.zeros(1, dtype=np.int64)
        numbers, starts, others, other_starts = [none[:0].astype(np.int32)], [none], [none[:0]], [none]
        sums = [np.zeros((3, 0))]
        for part in words_of(texts):
            hashes, shapes, start = _tokens(part)
            number, count = model.numbers(hashes, shapes)
            unknown = np.append(0, np.cumsum(count < 0))
            log_count = np.log10(np.maximum(count, 0) + 1)
            rare = np.where(number >= WORDS, log_count - within[np.maximum(number - WORDS, 0)], 0)
            # Each text has its end at least, so no sum is over nothing.
            sums.append(np.add.reduceat([count > 0, log_count - smoothing, rare], start[:-1], axis=1))
            numbers.append(number.astype(np.int32))
            others.append(hashes[count < 0].view(np.int64))
            starts.append(start[1:] + starts[-1][-1])
            other_starts.append(unknown[start[1:]] + other_starts[-1][-1])
        number, start, other, other_start = map(np.concatenate, (numbers, starts, others, other_starts))
        known, base, rare = np.concatenate(sums, axis=1)
        score = model.network.score(number, start, model.end) / np.log(10) + rare
        columns = [np.diff(start), known.astype(np.int64), base, score]
        lists = pa.ListArray.from_arrays(pa.array(other_start.astype(np.int32)), pa.array(other))
        return pa.StructArray.from_arrays([*map(pa.array, columns), lists], names=_SCORED.names)

    return score(text)


def score_documents(docs: DataFrame, held_out: Column, text_col: str = "text") -> DataFrame:
    """``doc`` (the row of ``docs`` without its text) with counts and log10 probabilities.

    ``score`` is the model's for the whole text and its end, ``base_score`` that of
    the smoothed word frequencies alone.  Both learn from the rows where ``held_out``
    is false; ``train_tokens`` is the number of their words and ends.  A null or empty
    text is an end alone; repeated rows are scored each.
    """
    others = [F.col(c) for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("doc"), F.col(text_col).cast("string").alias("text"), held_out.alias("held_out"))
    training = rows.where("NOT held_out")
    counts = stored(word_counts(training), "word-counts")
    model = fit_corpus_model(training, counts)
    found = _scored(docs.sparkSession, F.col("text"), model)
    found = stored(rows.select("doc", "held_out", F.monotonically_increasing_id().alias("row"), found.alias("found")), "scores")
    # Words that are not frequent: no count of them is large, so none gathers many rows.
    rest = (
        found.select("row", F.explode("found.others").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("log_counts"))
    )
    more = lambda c: F.coalesce(F.col(c), F.lit(0))
    return found.join(rest, "row", "left").select(
        "doc",
        "held_out",
        "found.n_tokens",
        (F.col("found.n_known") + more("known")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("found.base") + more("log_counts")).alias("base_score"),
        (F.col("found.score") + more("log_counts")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of all documents; a fixed seventh of them is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(docs, held_out).select("doc.doc_id", "*").drop("doc")
