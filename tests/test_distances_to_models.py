"""Queries that compare points with fitted models, and cluster means, against NumPy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from kstable.plans import datasets, partitions


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_cluster_means(spark, tables):
    vectors = {p.id: p.vec for p in datasets.clean(spark, tables).collect()}
    members = defaultdict(list)
    for r in partitions.current_partitions(spark, tables).collect():
        if r.point_id in vectors:
            members[r.dataset_id, r.k, r.run, r.cluster].append(vectors[r.point_id])
    got = {tuple(r)[:4]: r for r in partitions.cluster_means(spark, tables).collect()}
    assert got.keys() == members.keys()
    for key, own in members.items():
        assert got[key]["size"] == len(own) and got[key].centroid == pytest.approx(np.mean(own, axis=0).tolist())


def test_subtraction_keeps_duplicates(spark, tables):
    text = {(r.dataset_id, tuple(x + 0.0 for x in r.vec)) for r in datasets.ingest_vector_lines(spark, tables).collect()}
    want = {(p.id, p.dataset_id) for p in datasets.clean(spark, tables).collect() if (p.dataset_id, tuple(x + 0.0 for x in p.vec)) not in text}
    got = [tuple(r) for r in datasets.subtract_vectors(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want
