"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

from kstable.llm import near_duplicates
from kstable.llm.near_duplicates import near_duplicate_groups


def _sets(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def _expected(rows, size, percent):
    sets = {i: _sets(t, size) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in ids}


def _made_up_documents():
    """Word salad with edited copies, a large family of copies and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 6)))
    rows = []
    for _ in range(60):
        text = [word() for _ in range(rng.randint(1, 150))]
        rows.append(" ".join(text))
        for _ in range(rng.randint(0, 3)):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append("\n".join(copy).upper())
    family = [word() for _ in range(120)]
    for _ in range(90):
        copy = list(family)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(len(copy))] = word()
        rows.append(" ".join(copy))
    rows += [None, "", " \n\t", "one", "ONE", "one two", "É é", "é É", "nb space a b", "x" * 50_000]
    rng.shuffle(rows)
    return [(3 * i + 7, t) for i, t in enumerate(rows)]


def test_groups_match_all_pairs(spark):
    rows = _made_up_documents()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, bits int")
    got = near_duplicate_groups(docs.repartition(5), shingle_words=3, percent=85)
    assert {tuple(r) for r in got.collect()} == _expected(rows, 3, 85)


def test_large_buckets_in_many_blocks_with_few_pivots(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_RUNS", 3_000)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1)
    rows = _made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_groups(docs, shingle_words=3, percent=85)
    assert {tuple(r) for r in got.collect()} == _expected(rows, 3, 85)


def test_five_words_and_own_column_names(spark):
    rows = _made_up_documents()
    docs = spark.createDataFrame(rows, "key long, body string")
    got = near_duplicate_groups(docs, id_col="key", text_col="body")
    assert {tuple(r) for r in got.collect()} == _expected(rows, 5, 80)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 1, False),
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
    ]
