"""Nearest centres by matrix products against distances added up one dimension at a time."""

from __future__ import annotations

import numpy as np
import pytest

from kstable.operators import kmeans


@pytest.mark.parametrize("offset", [0.0, 1e6])
def test_ties_and_values_that_are_not_finite(offset):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(500, 24)) + offset
    cents = vectors[[1, 2, 1, 3, 4]].copy()
    vectors[10:20] = (cents[0] + cents[3]) / 2
    vectors[30, 2], vectors[31, 5] = np.nan, np.inf
    with np.errstate(invalid="ignore"):
        found = kmeans._nearest(vectors, kmeans._lengths(vectors), cents)
        dist = kmeans._squared_distances(vectors, cents)
        assert found.tolist() == dist.argmin(axis=1).tolist()
        assert np.array_equal(kmeans._distances_to(vectors, cents[found]), dist[np.arange(500), found], equal_nan=True)


def test_most_vectors_need_no_second_look(monkeypatch):
    looked_at = []

    def seen(vectors, cents, exact=kmeans._squared_distances):
        looked_at.append(len(vectors))
        return exact(vectors, cents)

    monkeypatch.setattr(kmeans, "_squared_distances", seen)
    vectors = np.random.default_rng(7).normal(size=(5000, 24))
    kmeans._nearest(vectors, kmeans._lengths(vectors), vectors[:6])
    assert sum(looked_at) < 50
