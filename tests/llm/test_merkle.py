"""Manifests against a tree built recursively in plain Python, over made-up documents."""

from __future__ import annotations

import random
from hashlib import sha256

from kstable.llm.merkle import FANOUT, dataset_manifest, siblings_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, key string, digest string"


def _hash(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each node's siblings from the bottom up."""
    witnesses, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + FANOUT, len(nodes))) for i in range(0, len(nodes), FANOUT)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    witnesses[leaf] += [nodes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], witnesses


def _expected(rows) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, ordered = [], []
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        trees.append(_tree([_leaf(r) for r in mine]))
        ordered.append(mine)
    root, above = _tree([subroot for subroot, _ in trees])
    return {
        row[0]: (_leaf(row), subroot, root, _hash(*witness, *upper))
        for (subroot, witnesses), upper, mine in zip(trees, above, ordered)
        for row, witness in zip(mine, witnesses)
    }


def _documents(sizes: dict) -> list[tuple]:
    rng = random.Random(3)
    ids = iter(rng.sample(range(10**6), sum(sizes.values())))
    return [
        (next(ids), source, rng.choice(["en", "", None]), rng.choice([5, None]), rng.choice([None, "", "Abc ü", "x" * 5000, "Mine"]), "k", "d")
        for source, n in sizes.items()
        for _ in range(n)
    ]


def test_manifest_equals_recursive_tree(spark):
    # One source fills more than two blocks; others end in runs of one node, or have one leaf.
    sizes = {"big": 2 * 4096 + 17, "full": 4096, None: 40, "": 1, "é": 17, "z": 16, "Z": 257} | {f"s{i}": 2 for i in range(20)}
    rows = _documents(sizes)
    manifest = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = manifest.witnesses().select("doc_id", "leaf", "subroot", "root", siblings_digest()).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == _expected(rows)


def test_check_names_what_changed(spark):
    rows = _documents({"a": 300, None: 5})
    docs = spark.createDataFrame(rows, SCHEMA)
    changed, lost = rows[7], rows[301]
    received = [r for r in rows if r not in (changed, lost)] + [(*changed[:4], "other text", None, None)]
    got = dataset_manifest(docs).check(spark.createDataFrame(received, SCHEMA)).collect()
    assert {r.doc_id for r in got if not r.verified} == {changed[0], lost[0]}
    assert {r.doc_id for r in got if r.folded_root is None} == {lost[0]}
    assert all((r.folded_root == r.root) == r.verified for r in got if r.folded_root)


def test_repeated_rows_and_empty_table(spark):
    rows = _documents({"a": 30})
    docs = spark.createDataFrame(rows + rows[:3] + [(None, None, None, None, None, None, None)] * 2, SCHEMA)
    got = dataset_manifest(docs).check(docs).collect()
    assert len(got) == 35 and all(r.verified for r in got)
    assert dataset_manifest(docs.limit(0)).check(docs).count() == 0
