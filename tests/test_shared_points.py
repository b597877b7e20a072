"""Vectors that many models share are stored and sent once, not for each model."""

from __future__ import annotations

import numpy as np

from kstable.operators import kmeans

VECTORS = [(i, [float(i % 2) * 10 + i / 100, float(i)]) for i in range(12)]


def test_runs_of_a_small_group_share_a_task(spark):
    runs = list(range(6))
    points = spark.createDataFrame([(g, i, vec, runs) for g in range(20) for i, vec in VECTORS], "g int, id long, vec array<double>, runs array<int>")
    init = spark.createDataFrame([(g, r, 2, [VECTORS[0][1], VECTORS[1][1]]) for g in range(20) for r in runs], "g int, run int, k int, cents array<array<double>>")
    fit = kmeans.fit(points, init, ["g"], ["run", "k"], runs_col="runs")
    assert {r.shares for r in fit.shares.collect()} == {1}
    assert fit.models.where("in_task").count() == 120
    assert fit.labels().count() == 120 * len(VECTORS)


def test_models_without_keys_of_their_own(spark):
    points = spark.createDataFrame([(1, *point) for point in VECTORS], "g int, id long, vec array<double>")
    init = spark.createDataFrame([(1, [[0.0, 0.0]])], "g int, cents array<array<double>>")
    (model,) = kmeans.fit(points, init, ["g"], []).models.collect()
    assert np.allclose(model.cents, [np.mean([vec for _, vec in VECTORS], axis=0)])


def test_nearest_centres_of_several_models_at_once():
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 5))
    models = [vectors[:2], np.stack([vectors[7]] * 3), draw.normal(size=(4, 5))]  # the second has equal centres
    members = kmeans._members(vectors, kmeans._lengths(vectors), models)
    for own, found in zip(models, np.split(members, [2, 5])):
        assert (found.sum(axis=0) == 1).all()
        assert np.array_equal(found.argmax(axis=0), kmeans._squared_distances(vectors, own).argmin(axis=1))
