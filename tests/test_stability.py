"""Agreement of runs and support of clusters against brute force over made-up labels."""

from __future__ import annotations

import itertools
import random

import pytest

from kstable.operators import pair_blocks
from kstable.plans import partitions, stability


def _labels() -> list[tuple]:
    """(dataset_id, k, run, id, cluster); run numbers have gaps, and two runs share no point."""
    rng = random.Random(11)
    rows = []
    for dataset, k, n in ((1, 2, 30), (1, 3, 30), (2, 2, 12), (3, 1, 5)):
        for run in (0, 2, 3, 7):
            for i in range(n):
                if rng.random() < 0.7 and not (dataset == 2 and (i < 6) == (run < 3)):
                    rows.append((dataset, k, run, 100 * dataset + i, (i % k + (rng.random() < 0.3)) % k))
    return rows


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(_labels(), "dataset_id long, k int, run int, id long, cluster int").repartition(3)


def _by_run() -> dict:
    out: dict = {}
    for dataset, k, run, i, cluster in _labels():
        out.setdefault((dataset, k), {}).setdefault(run, {})[i] = cluster
    return out


def _pairs(runs) -> dict:
    """(together, cosampled) of every cosampled pair."""
    found: dict = {}
    for run in runs:
        for a, b in itertools.combinations(sorted(run), 2):
            t, c = found.get((a, b), (0, 0))
            found[a, b] = (t + (run[a] == run[b]), c + 1)
    return found


def test_adjusted_rand(labels):
    want = {}
    for group, runs in _by_run().items():
        for a, b in itertools.combinations(sorted(runs), 2):
            shared = sorted(runs[a].keys() & runs[b].keys())
            if len(shared) < 2:
                continue
            pairs = list(itertools.combinations(shared, 2))
            same_a = sum(runs[a][x] == runs[a][y] for x, y in pairs)
            same_b = sum(runs[b][x] == runs[b][y] for x, y in pairs)
            both = sum(runs[a][x] == runs[a][y] and runs[b][x] == runs[b][y] for x, y in pairs)
            divisor = (same_a + same_b) * len(pairs) - 2 * same_a * same_b
            want[(*group, a, b)] = (len(shared), 2 * (both * len(pairs) - same_a * same_b) / divisor if divisor else 1.0)
    got = {tuple(r)[:4]: (r.n_shared, r.adjusted_rand) for r in stability.adjusted_rand(labels, ["dataset_id", "k"]).collect()}
    assert got.keys() == want.keys()
    assert all(got[key][0] == n and got[key][1] == pytest.approx(index) for key, (n, index) in want.items())


def test_adjusted_rand_of_large_runs_is_exact(spark):
    """Products of pair counts pass 64 bits here."""
    rows = spark.range(300_000).selectExpr("1 AS g", "explode(array(0, 1)) AS run", "id", "CAST(id % 2 AS int) AS cluster")
    assert stability.adjusted_rand(rows, ["g"]).first()["adjusted_rand"] == 1.0


def test_cumulative_ambiguity(labels):
    want = {}
    for group, runs in _by_run().items():
        for n in range(1, len(runs) + 1):
            pairs = _pairs(runs[r] for r in sorted(runs)[:n]).values()
            if pairs:
                want[(*group, n)] = (len(pairs), sum(c < 10 * t < 9 * c for t, c in pairs))
    got = {tuple(r)[:3]: (r.n_pairs, r.n_ambiguous) for r in stability.cumulative_ambiguity(labels, ["dataset_id", "k"]).collect()}
    assert got == want


@pytest.mark.parametrize("block_size", [7, 1000])
def test_cluster_support(spark, labels, block_size):
    final = {(1, i): i % 3 for i in range(100, 130)} | {(2, i): 0 for i in range(200, 212)}
    rows = [(d, 3, i, c) for (d, i), c in final.items()]
    members = spark.createDataFrame(rows, "dataset_id long, k int, id long, member int")
    support = pair_blocks.cluster_support(labels.join(members.where("dataset_id = 1"), ["dataset_id", "k", "id"]), ["dataset_id"], "member", block_size=block_size)
    shares = {pair: t / c for pair, (t, c) in _pairs(_by_run()[1, 3].values()).items()}

    def mean(values):
        values = list(values)
        return pytest.approx(sum(values) / len(values)) if values else None

    final_1 = members.where("dataset_id = 1").withColumnRenamed("id", "point_id")
    support = support.withColumnRenamed("id", "point_id")
    for r in stability.point_support(final_1, support).collect():
        of = {c: [s for pair, s in shares.items() if r.point_id in pair and final[1, sum(pair) - r.point_id] == c] for c in range(3)}
        assert r.own == mean(of.pop(r.cluster))
        rivals = {c: sum(v) / len(v) for c, v in of.items() if v}
        assert r.rival == (pytest.approx(max(rivals.values())) if rivals else None)
        assert r.rival_cluster is None or rivals[r.rival_cluster] == pytest.approx(r.rival)
    for r in stability.clusters_from_support(final_1, support).collect():
        ends = {pair: [final[1, i] == r.cluster for i in pair] for pair in shares}
        assert r["size"] == 10 and r.n_pairs == sum(all(e) for e in ends.values())
        assert r.inside == mean(shares[p] for p, e in ends.items() if all(e))
        assert r.outside == mean(shares[p] for p, e in ends.items() if sum(e) == 1)


def test_last_run_gives_the_ambiguity_score(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    last = {}
    for r in stability.ambiguity_by_runs(spark, tables).orderBy("n_runs").collect():
        last[r.dataset_id, r.k] = (r.n_pairs, r.n_ambiguous)
        assert r.n_runs > 1 or r.ambiguity == 0
    assert last == {(r.dataset_id, r.k): (r.n_pairs, r.n_ambiguous) for r in partitions.ambiguity_score(spark, tables).collect()}
