"""Benchmark items planted in documents, whole, edited and at the edges."""

from __future__ import annotations

import random

import numpy as np

from kstable.llm.decontamination import GAP, MATCH, MISMATCH, align, leaked_passages


def _plain_alignment(a, b):
    rows = [[0] * (len(b) + 1)]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, rows[-1][j] + (MATCH if x == y else MISMATCH), rows[-1][j + 1] - GAP, row[-1] - GAP))
        rows.append(row)
    return max(map(max, rows))


def test_alignment_matches_the_plain_recurrence():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (rng.integers(0, 5, rng.integers(1, 20)).astype(np.uint64) for _ in range(2))
        assert align(a, b)[0] == _plain_alignment(a, b)


def test_planted_items_are_found(spark):
    """The documents are word salad made up for the test."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghijé") for _ in range(rng.randint(2, 7)))
    items = [[word() for _ in range(rng.randint(12, 60))] for _ in range(20)]
    docs, expected = [], {}
    for i in range(200):
        text = [word() for _ in range(rng.randint(0, 300))]
        if i % 4 == 0:
            item = rng.randrange(len(items))
            copy = list(items[item])
            for k in range(i % 3, len(copy), 7):  # every seventh word changed
                copy[k] = word() if i % 8 else copy[k]
            at = rng.choice([0, len(text) // 2, len(text)])
            text[at:at] = copy
            expected[i] = (item, " ".join(copy))
        docs.append((i, " ".join(text), "x", 0.5))
    docs += [(900, None, "x", 0.5), (901, "", "x", 0.5)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string, score double").repartition(4)
    upper = lambda w: "".join(c.upper() if c < "\x80" else c for c in w)
    bench = [(i, ", ".join(map(upper, w)) + ".") for i, w in enumerate(items)] + [(98, None), (99, "a b")]
    rows = leaked_passages(table, spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(d, i) for d, (i, _) in expected.items()}
    texts = dict((d[0], d[1]) for d in docs)
    for r in rows:
        copy = expected[r.doc_id][1]
        if r.doc_id % 8 == 0:
            assert texts[r.doc_id][r.start : r.end] == copy and r.score == 1
        else:
            assert texts[r.doc_id][r.start : r.end] in copy and r.score > 0.7


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaked_passages(docs, none).count() == 0
    assert leaked_passages(docs.limit(0), none).count() == 0


def test_long_parts_of_items_are_found(spark):
    """Less than half of each item, in word salad made up for the test."""
    rng = random.Random(8)
    salad = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    items = [salad(59), salad(500), salad(40)]
    parts = [items[0][10:39], items[1][200:440], items[2][:8]]  # the last is too short to tell
    docs = [(i, " ".join([*salad(50), *part, *salad(50)])) for i, part in enumerate(parts)]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    rows = leaked_passages(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, docs[r.doc_id][1][r.start : r.end]) for r in rows} == {(i, i, " ".join(parts[i])) for i in (0, 1)}
