"""The partition that combines runs, against a plain search that moves one point at a time."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kstable.operators import combination
from kstable.plans import partitions, stability


def _weights(runs: dict) -> tuple[list, np.ndarray, np.ndarray]:
    """Points, and for every two of them the runs that put them together and that drew both."""
    ids = sorted({i for run in runs.values() for i in run})
    together, cosampled = np.zeros((2, len(ids), len(ids)), dtype=int)
    for run in runs.values():
        label = np.array([run.get(i, -1) for i in ids])
        both = (label[:, None] >= 0) & (label >= 0)
        cosampled += both
        together += both & (label[:, None] == label)
    np.fill_diagonal(together, 0)
    np.fill_diagonal(cosampled, 0)
    return ids, together, cosampled


def _move_costs(cluster: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Cost of each point in each cluster, the last one being a new cluster."""
    return weight @ (cluster[:, None] == np.arange(cluster.max() + 2))


def _lowest_cost(runs: dict) -> int:
    """Lowest cost from any run's clusters, repeating the move that lowers it most."""
    ids, together, cosampled = _weights(runs)
    weight, found = cosampled - 2 * together, []
    for run in runs.values():
        cluster = np.unique([run.get(i, 1000 + n) for n, i in enumerate(ids)], return_inverse=True)[1]
        while True:
            costs = _move_costs(cluster, weight)
            gains = costs[np.arange(len(ids)), cluster][:, None] - costs
            if gains.max() <= 0:
                break
            point, target = np.unravel_index(gains.argmax(), gains.shape)
            cluster[point] = target
            cluster = np.unique(cluster, return_inverse=True)[1]
        same = cluster[:, None] == cluster
        found.append(int(np.where(same, cosampled - together, together).sum() // 2))
    return min(found)


def _check(rows: list, labels: list) -> dict:
    """Holds every group's result against its definition; returns its cost and the plain search's."""
    groups: dict = {}
    for *group, run, i, cluster in labels:
        groups.setdefault(tuple(group), {}).setdefault(run, {})[i] = cluster
    got: dict = {}
    for dataset, k, i, *rest in rows:
        assert i not in got.setdefault((dataset, k), {})
        got[dataset, k][i] = rest
    assert got.keys() == groups.keys()
    out = {}
    for group, runs in groups.items():
        ids, together, cosampled = _weights(runs)
        assert sorted(got[group]) == ids
        cluster = np.array([got[group][i][0] for i in ids])
        assert sorted(set(cluster)) == list(range(cluster.max() + 1))
        contradicted = np.where(cluster[:, None] == cluster, cosampled - together, together).sum(axis=1)
        assert [got[group][i][1:] for i in ids] == [[a, b] for a, b in zip(contradicted, cosampled.sum(axis=1))]
        costs = _move_costs(cluster, cosampled - 2 * together)
        assert (costs.min(axis=1) >= costs[np.arange(len(ids)), cluster]).all()
        out[group] = (contradicted.sum() // 2, _lowest_cost(runs))
    return out


@pytest.mark.parametrize("task_size", [None, 7])
def test_made_up_labels(spark, monkeypatch, task_size):
    """Clear clusters, vague ones, and labels without any structure; also spread over many tasks."""
    if task_size:
        monkeypatch.setattr(combination, "TASK_POINTS", task_size)
        monkeypatch.setattr(combination, "TASK_COUNTS", task_size)
    rng = random.Random(5)
    labels = []
    for dataset, k, n, noise in ((1, 3, 40, 0.1), (1, 4, 40, 0.5), (2, 6, 25, 1.0), (3, 1, 1, 0.0)):
        for run in (0, 2, 3, 9):
            names = rng.sample(range(k), k)
            for i in range(n):
                if n == 1 or rng.random() < 0.7:
                    labels.append((dataset, k, run, i, names[rng.randrange(k) if rng.random() < noise else i % k]))
    table = spark.createDataFrame(labels, "dataset_id long, k int, run int, id long, cluster int").repartition(3)
    costs = _check(combination.combine_runs(table, ["dataset_id", "k"]).collect(), labels)
    assert all(cost <= 1.01 * lowest for cost, lowest in costs.values())
    assert combination.combine_runs(table.limit(0), ["dataset_id", "k"]).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_outside_runs(spark, data_dir, size):
    tables = f"{data_dir}/{size}"
    labels = [tuple(r) for r in partitions.current_partitions(spark, tables).select("dataset_id", "k", "run", "point_id", "cluster").collect()]
    costs = _check(stability.combine_runs_partitions(spark, tables).collect(), labels)
    assert all(cost <= 1.01 * lowest for cost, lowest in costs.values())
