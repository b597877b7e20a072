"""Mixing of sources against targets worked out in plain Python, over made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from kstable.llm.mixture import document_copies, mix_sources

SCHEMA = "doc_id long, source string, text string, rate string, size string"


def _targets(sizes: dict) -> dict:
    """Deal 150% of all words by weights 3, 1, 2, with what exceeds twice a source's size dealt again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, out = Fraction(3 * sum(sizes.values()), 2), set(names), {}
    while open_:
        part = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 2 * sizes[s] <= part * weight[s]}
        for s in full or open_:
            out[s] = 2 * sizes[s] if full else part * weight[s]
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def _rows() -> list[tuple]:
    rng = random.Random(8)
    rows = []
    for source, n in {"b": 900, "a": 40, None: 120, "": 3, "é": 60, "tiny": 1, "silent": 2}.items():
        for _ in range(n):
            words = 0 if source == "silent" else int(rng.paretovariate(1.2) * 20)
            rows.append((len(rows), source, " \n".join(["wórd"] * words) if words else rng.choice([None, "", " \t"]), "r", "s"))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("mixture"))
    spark.createDataFrame(_rows(), SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def test_targets_and_copies(spark, tables):
    rows = _rows()
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[2] or "")) for r in rows}
    source = {r[0]: r[1] for r in rows}
    totals, taken, longest = Counter(), Counter(), defaultdict(int)
    got = document_copies(spark, tables).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["size"] == words[r.doc_id] and r.taken in (0, r["size"], 2 * r["size"])
        totals[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r["size"])
    want = _targets(totals)
    for r in got:
        assert r.source_size == totals[source[r.doc_id]]
        assert r.target == pytest.approx(float(want[source[r.doc_id]]))
    for name, target in want.items():
        assert abs(taken[name] - target) <= max(longest[name] / 2, 0.02 * target)
    assert {tuple(r) for r in document_copies(spark, tables).collect()} == {tuple(r) for r in got}


def test_mix_repeats_whole_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    copies = {r.doc_id: r.taken // r["size"] for r in document_copies(spark, tables).collect() if r["size"]}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    got = Counter(mixed.where("text LIKE '%w%'").select("doc_id").rdd.map(lambda r: r.doc_id).collect())
    assert got == Counter({i: n for i, n in copies.items() if n})
    assert mix_sources(docs.limit(0)).count() == 0
