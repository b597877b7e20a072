"""Scores against plain counting, gradients against differences, and held-out likelihood."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kstable.llm.gated_network import WORDS, GatedNetwork
from kstable.llm.language_model import document_likelihoods, score_documents


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def _check(rows, texts, held_out):
    counts = Counter(t for i, text in texts for t in _tokens(text) if not held_out(i))
    total, words = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    expected = dict(texts)
    for r in rows:
        tokens = _tokens(expected[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + words + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base, rel=1e-9, abs=1e-9) and r.held_out == held_out(r.doc_id)


def test_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = document_likelihoods(spark, f"{data_dir}/sf0.01").collect()
    _check(rows, [(r.doc_id, r.text) for r in docs.collect()], lambda i: zlib.crc32(str(i).encode()) % 7 == 2)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "A a É"), (4, "the " * 3000), (5, " a\n")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, score int")
    rows = score_documents(docs, F.col("doc_id") == 5).select("doc.doc_id", "*").drop("doc").collect()
    _check(rows, texts, lambda i: i == 5)
    assert all(r.score < 0 for r in rows)
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0
    assert [r.n_known for r in score_documents(docs, F.lit(True)).collect()] == [0] * 5


def test_network_gradients_and_state():
    rng = np.random.default_rng(0)
    network = GatedNetwork(np.arange(300, 0, -1.0), np.ones(3))
    tokens = rng.choice([0, 1, 70, 200, WORDS + 1, WORDS + 2], 40)
    state = rng.normal(0, 1, (40, network.parts["hidden"].shape[0])).astype(np.float64)
    gradient = {k: np.zeros(v.shape) for k, v in network.parts.items()}
    back = network.log_probability(state, tokens, gradient)
    for i, j in ((0, 0), (7, 3), (39, 15)):
        moved = state.copy()
        moved[i, j] += 1e-4
        slope = (network.log_probability(state, tokens).sum() - network.log_probability(moved, tokens).sum()) / 1e-4
        assert slope == pytest.approx(back[i, j], abs=1e-2)
    # Scoring documents together equals scoring each alone.
    starts = np.array([0, 5, 6, 40])
    alone = [network.score(tokens[a:b], np.array([0, b - a]), 0)[0] for a, b in zip(starts[:-1], starts[1:])]
    assert network.score(tokens, starts, 0) == pytest.approx(alone, rel=1e-5)


def test_network_learns_an_order():
    network = GatedNetwork(np.full(8, 1.0), np.ones(1))
    tokens = np.tile(np.arange(8), 3000)
    starts = np.arange(0, 801, 8)
    before = network.score(tokens[:800], starts, 7).sum()
    network.train(tokens, end=7, passes=10)
    assert network.score(tokens[:800], starts, 7).sum() > 0.2 * before


def test_network_learns_from_the_last_documents(spark):
    """Made-up words: shuffled in most documents, other ones in a fixed order in the last tenth."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefghijkl", k=50)) for _ in range(3600)]
    texts += [" ".join(("mnopqrstuvwx" * 6)[i % 12 : i % 12 + 50]) for i in range(401)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    (last,) = score_documents(docs, F.col("doc_id") == 4000).where("held_out").collect()
    assert last.score > 0.5 * last.base_score
