"""Hard negatives against brute force over made-up vectors."""

from __future__ import annotations

import math
import random

from kstable.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, vector string"


def _expected(rows, is_anchor, n_positives=5, n_negatives=10):
    use = {}
    for i, vec, label, *_ in rows:
        if i is not None and vec is not None and label is not None and all(x is not None and math.isfinite(x) for x in vec):
            whole = [math.floor(256 * x) for x in vec]
            use[i] = min(use.get(i, (label, whole)), (label, whole))
    out = set()
    for a, (label, vec) in use.items():
        if not is_anchor(a):
            continue
        score = {i: sum(x * y for x, y in zip(vec, v)) for i, (_, v) in use.items() if i != a}
        near = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in near if use[i][0] == label][:n_positives]:
            fits = [i for i in near if use[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:n_negatives], 1)}
    return out


def _rows(n, seed, dims=6):
    rng = random.Random(seed)
    # Coarse values make many equal scores.
    return [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(dims)], rng.randrange(4), 1, "x") for i in range(n)]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 7)
    rows = _rows(600, 1)
    odd = [(1000, None, 1), (1001, [None, 1.0], 1), (1002, [math.nan] * 6, 1), (1003, [1.0] * 6, None), (None, [1.0] * 6, 1), (1004, [], 2), (1005, [1.0, 1.0], 2), (1006, [3e4] * 8, 3)]
    rows += [(*r, None, None) for r in odd] + rows[:40] + [(5, [1.0] * 6, 0, None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mining.hard_negatives(df, "vec_id % 20 = 0 OR vec_id > 1003").collect()
    want = _expected(rows, lambda i: i % 20 == 0 or i > 1003)
    assert len(want) > 1000
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_stops_early(monkeypatch):
    """On rows with one strong direction the bound ends the search before all rows are scored."""
    import numpy as np

    rng = np.random.default_rng(2)
    rows = np.floor(rng.exponential(100, (5000, 2)))
    anchors, scored = np.array([[50.0, 0.0], [3.0, 40.0]]), []
    best = mining._Best(2, 5)

    def offer(active, new, scores):
        scored.append(len(new))
        a, r = np.nonzero(scores >= best.needed()[active][:, None])
        best.add(active[a], scores[a, r], new[r])

    mining._threshold_search(rows, anchors, best.needed, offer)
    assert sum(scored) < 1000
    for anchor, scores in zip(anchors, best.scores):
        assert scores.tolist() == sorted((rows @ anchor).astype(int).tolist(), reverse=True)[:5]


def test_huge_components_and_empty_table(spark):
    rows = [(i, [1e30 * (i + 1), 1.0], i % 2, None, None) for i in range(4)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert mining.hard_negatives(df, "vec_id = 0").count() == 0
    assert mining.hard_negatives(df.limit(0), "vec_id = 0").count() == 0
