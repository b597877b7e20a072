"""Language of documents from averaged embeddings of hashed subwords.

Three and four bytes inside a word or at its edges are hashed into a table of small
vectors.  Their average over a whole text goes through a linear softmax.  Table and
softmax are trained by stochastic gradient descent on a bounded number of texts of each
label; a part of them that training does not see sets the temperature of the
probabilities.  The softmax always prefers some language, so documents are rejected by
another measure: how usual their subwords are in any of the languages.  Each language in
turn, judged by the others alone, shows how a foreign text looks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kstable.llm.word_arrays import CHUNK_BYTES, text_buffer
from kstable.session import read_table

#: Different texts of each label that a model is fitted on, at most.
LABEL_TEXTS = 500
BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 16
PASSES = 30
BATCH = 32
#: Share of the sample that calibrates, and share of it that may be rejected.
CALIBRATION = 0.25
REJECTED = 0.002
#: Bits of the subwords' hashes that tell how usual they are.
USUAL_BITS = 16
#: A text counts as if it had so many average subwords besides its own, so that a few prove little.
AVERAGE_SUBWORDS = 10
UNKNOWN = "und"

#: ASCII letters in lower case, bytes of other characters as they are, all else a space.
_LETTERS = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def _subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each subword, its highest bits the best, and where it begins and ends."""
    x = _LETTERS[data]
    letter = x != 32
    three = x[:-2] | x[1:-1] << 8 | x[2:] << 16
    at3 = np.flatnonzero(letter[1:-1])
    at4 = np.flatnonzero(letter[1:-2] & letter[2:-1])
    grams = np.concatenate([three[at3], three[at4] ^ (x[at4 + 3] + 1) << 24])
    return grams * np.uint32(2654435761), np.concatenate([at3, at4]), np.concatenate([at3 + 3, at4 + 4])


def _high(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> np.uint32(32 - bits)


@dataclass
class LanguageModel:
    """``weights`` has the embedding of each bucket times the softmax's matrix.

    ``usual`` has the log frequency of subwords in the language that uses them most,
    relative to that of an average subword of a labelled text.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    usual: np.ndarray = field(default_factory=lambda: np.zeros(1 << USUAL_BITS))
    least_usual: float = -np.inf

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """One row for each text, a probability for each language; and how usual its subwords are."""
        data, bounds = text_buffer(texts)
        out, usual = np.empty((len(bounds) - 1, len(self.languages))), np.empty(len(bounds) - 1)
        first = 0
        while first < len(out):  # some megabytes of whole texts at a time
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1)
            out[first:last], usual[first:last] = self._judge(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            first = last
        return _softmax(out / self.temperature), usual

    def _judge(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) < 4:
            return np.tile(self.bias, (len(bounds) - 1, 1)), np.zeros(len(bounds) - 1)
        hashes, begin, end = _subwords(data)
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[begin]
        inside = end <= bounds[1:][doc]  # texts lie end to end, but no subword spans two
        hashes, doc = hashes[inside], doc[inside]
        bucket = _high(hashes, BUCKET_BITS)
        count = np.bincount(doc, minlength=len(bounds) - 1)
        usual = np.bincount(doc, weights=self.usual[_high(hashes, USUAL_BITS)], minlength=len(bounds) - 1) / (count + AVERAGE_SUBWORDS)
        sums = [np.bincount(doc, weights=w[bucket], minlength=len(bounds) - 1) for w in self.weights.T]
        return np.stack(sums, axis=1) / np.maximum(count, 1)[:, None] + self.bias, usual


def _softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def _calibrate_rejection(model: LanguageModel, hashes: list[np.ndarray], label: np.ndarray, fit: np.ndarray, held: np.ndarray) -> None:
    """Sets what is usual from the texts in ``fit``, and the least for a text to stay from those in ``held``."""
    counts = np.zeros((len(model.languages), 1 << USUAL_BITS), dtype=np.float32)
    for i in fit:
        np.add.at(counts[label[i]], _high(hashes[i], USUAL_BITS), 1)
    logs = np.log((counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * counts.shape[1]))
    best = logs.argmax(axis=0)
    first = logs.max(axis=0)
    logs[best, np.arange(len(best))] = -np.inf
    second = logs.max(axis=0)  # what is left of a subword without the language that uses it most
    places = [_high(hashes[i], USUAL_BITS) for i in held]
    size = np.array([len(p) for p in places])
    own = np.array([first[p].sum() for p in places])
    average = own.sum() / max(size.sum(), 1)
    model.usual = (first - average).astype(np.float64)
    own = (own - average * size) / (size + AVERAGE_SUBWORDS)
    model.least_usual = float(np.quantile(own, REJECTED))
    if len(model.languages) > 1:
        foreign = np.array([np.where(best[p] == label[i], second[p], first[p]).sum() for p, i in zip(places, held)])
        foreign = (foreign - average * size) / (size + AVERAGE_SUBWORDS)
        # Halfway to the foreign texts if there is room between them and the labelled ones.
        model.least_usual = min(model.least_usual, (model.least_usual + float(np.median(foreign))) / 2)


def train(texts: list[str], labels: list[str], seed: int = 1) -> LanguageModel:
    """Fit on labelled texts held in memory."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    shares, hashes = [], []  # each text's different subwords and their shares, and the hashes of all
    for text in texts:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        hashes.append(_subwords(data)[0] if len(data) >= 4 else np.zeros(0, dtype=np.uint32))
        bucket, count = np.unique(_high(hashes[-1], BUCKET_BITS), return_counts=True)
        shares.append((bucket.astype(np.int32), (count / max(count.sum(), 1)).astype(np.float32)))

    def rows(part: np.ndarray) -> np.ndarray:
        x = np.zeros((len(part), BUCKETS), dtype=np.float32)
        for row, i in zip(x, part):
            row[shares[i][0]] = shares[i][1]
        return x

    number = {language: i for i, language in enumerate(languages)}
    y = np.eye(len(languages), dtype=np.float32)[[number[label] for label in labels]]
    order = rng.permutation(len(texts))
    held, fit = np.split(order, [int(CALIBRATION * len(texts))])
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    matrix = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for step in range(PASSES):
        rate = 1 - step / PASSES
        rng.shuffle(fit)
        for part in np.array_split(fit, max(1, len(fit) // BATCH)):
            x = rows(part)
            hidden = x @ table
            error = (_softmax(hidden @ matrix + bias) - y[part]) / max(len(part), 1)
            back = x.T @ (error @ matrix.T)
            matrix -= rate * (hidden.T @ error)
            bias -= 0.1 * rate * error.sum(axis=0)
            table -= 300 * rate * back  # a text's average spreads over hundreds of subwords
    model = LanguageModel(languages, (table @ matrix).astype(np.float64), bias.astype(np.float64))
    if len(held):
        z, truth = np.concatenate([rows(part) @ model.weights for part in np.array_split(held, -(-len(held) // 1000))]) + bias, y[held].argmax(axis=1)
        loss = {t: -np.log(_softmax(z / t)[np.arange(len(z)), truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(loss, key=loss.get))
        _calibrate_rejection(model, hashes, y.argmax(axis=1), fit, held)
    return model


def fit_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", documents: int = LABEL_TEXTS) -> LanguageModel:
    """A model from at most ``documents`` different texts of each label, those with the smallest hashes."""
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("string").alias("label")).where(
        "text IS NOT NULL AND label IS NOT NULL"
    )
    place = F.xxhash64("text")
    # Hashes are spread evenly, so a label's number of texts tells below which one about twice as many lie as needed.
    many = rows.groupBy("label").agg(F.approx_count_distinct(place).alias("many"))
    bound = F.lit(-(2.0**63)) + 2.0**64 * F.least(F.lit(1.0), (2.0 * documents + 50) / F.col("many"))
    near = rows.withColumn("place", place).join(F.broadcast(many.select("label", bound.alias("bound"))), "label").where("place <= bound")
    texts = near.groupBy("label", "place").agg(F.min("text").alias("text"))
    first = F.row_number().over(Window.partitionBy("label").orderBy("place"))
    sample = sorted((r.text, r.label) for r in texts.withColumn("first", first).where(F.col("first") <= documents).select("text", "label").collect())
    return train([text for text, _ in sample], [label for _, label in sample])


def identified(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score, usual) of a text; ``und`` with score 0 if it is null or has no letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType().add("lang", "string").add("score", "double").add("usual", "double"))
    def predict(texts: pa.Array) -> pa.Array:
        p, usual = shared.value.probabilities(texts)
        names = pa.array(shared.value.languages).take(pa.array(p.argmax(axis=1)))
        return pa.StructArray.from_arrays([names, pa.array(p.max(axis=1)), pa.array(usual)], names=["lang", "score", "usual"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("usual"))
    return F.when(F.coalesce(text.rlike("\\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def with_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are in one or more of the model's languages."""
    found = identified(docs.sparkSession, F.col(text_col).cast("string"), model)
    judged = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    sure = (F.col("found.lang") != UNKNOWN) & (F.col("found.usual") >= model.least_usual)
    return judged.where(sure).select("doc.*")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of the documents, kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identified(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
