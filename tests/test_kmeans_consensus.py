"""Lloyd steps, consensus scores and selection rules on small hand-checked inputs."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from kstable.operators import consensus, kmeans, pair_blocks, selection
from kstable.plans import sweep as sweeps

# Three 2-D points clustered in three runs with K = 2.
THREE = {0: [1.5, 2.0], 1: [4.5, 5.0], 2: [5.0, 7.0]}
THREE_LABELS = {0: (0, 0, 0), 1: (0, 1, 1), 2: (1, 1, 1)}


def _three_points(spark):
    return spark.createDataFrame([(i, v) for i, v in THREE.items()], "id long, vec array<double>")


def _init(spark, cents, keys=("k",), key_vals=(2,)):
    schema = ", ".join(f"{k} int" for k in keys) + ", cents array<array<double>>"
    return spark.createDataFrame([(*key_vals, cents)], schema)


def test_fit_from_given_centres(spark):
    fit = kmeans.fit(_three_points(spark), _init(spark, [THREE[1], THREE[2]]), [], ["k"], 1e-12, 100)
    m = fit.models.collect()[0]
    assert m.cents == [[1.5, 2.0], [4.75, 6.0]]
    assert m.iterations == 3 and m.converged and m.shift == 0.0


def test_step_cap_leaves_model_unconverged(spark):
    fit = kmeans.fit(_three_points(spark), _init(spark, [THREE[1], THREE[2]]), [], ["k"], 1e-12, 1)
    m = fit.models.collect()[0]
    assert m.cents == [[3.0, 3.5], [5.0, 7.0]] and m.iterations == 1 and not m.converged


def test_empty_cluster_keeps_its_centre(spark):
    pts = spark.createDataFrame([(0, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [4.0, 0.0])], "id long, vec array<double>")
    fit = kmeans.fit(pts, _init(spark, [[0.0, 0.0], [0.0, 0.0]]), [], ["k"], 1e-12, 1)
    assert fit.models.collect()[0].cents == [[4.0 / 3.0, 0.0], [0.0, 0.0]]


def test_blocks_of_models_match_one_block(spark):
    pts = spark.createDataFrame([(i, [float(i % 7), float(i % 5)]) for i in range(60)], "id long, vec array<double>")
    starts = [(k, [[float(j), float(j % 3)] for j in range(k)]) for k in (1, 3, 6, 50)]
    init = spark.createDataFrame(starts, "k int, cents array<array<double>>")
    together, apart = (kmeans.fit(pts, init, [], ["k"], 1e-12, 50, block_bytes=size) for size in (1 << 20, 1))
    models = [{r.k: r for r in fit.models.collect()} for fit in (together, apart)]
    assert models[0].keys() == models[1].keys() == {1, 3, 6, 50}
    for k, one in models[0].items():
        assert one.iterations == models[1][k].iterations
        assert sum(one.cents, []) == pytest.approx(sum(models[1][k].cents, []), abs=1e-12)
    assert sorted(together.labels().collect()) == sorted(apart.labels().collect())
    assert "NestedLoop" not in apart.labels()._jdf.queryExecution().toString()


def test_model_sees_the_points_of_its_run(spark):
    pts = spark.createDataFrame([(0, [0.0], [0, 1]), (1, [2.0], [0]), (2, [8.0], [1])], "id long, vec array<double>, runs array<int>")
    init = spark.createDataFrame([(r, 1, [[0.0]]) for r in (0, 1, 2)], "run int, k int, cents array<array<double>>")
    fit = kmeans.fit(pts, init, [], ["run", "k"], runs_col="runs")
    assert {r.run: r.cents for r in fit.models.collect()} == {0: [[1.0]], 1: [[4.0]], 2: [[0.0]]}
    assert sorted((r.run, r.id) for r in fit.labels().collect()) == [(0, 0), (0, 1), (1, 0), (1, 2)]


def test_no_models(spark):
    fit = kmeans.fit(_three_points(spark), _init(spark, [[0.0]]).limit(0), [], ["k"])
    assert fit.summary().collect() == [] and fit.labels().columns == ["k", "id", "cluster", "sq_dist"]


def test_weighted_means(spark):
    pts = spark.createDataFrame([(0, [0.0], 3), (1, [4.0], 1)], "id long, vec array<double>, w long")
    fit = kmeans.fit(pts, _init(spark, [[0.0]], ("k",), (1,)), [], ["k"], 1e-12, 5, weight_col="w")
    assert fit.models.collect()[0].cents == [[1.0]]


def _three_labels(spark):
    rows = [(2, run, i, lab[run]) for i, lab in THREE_LABELS.items() for run in range(3)]
    return spark.createDataFrame(rows, "k int, run int, id long, cluster int")


def test_consensus_of_three_points(spark):
    lab = _three_labels(spark)
    pairs = {(r.id_a, r.id_b): (r.together, r.cosampled) for r in pair_blocks.cosampled_pairs(lab, ["k"]).collect()}
    assert pairs == {(0, 1): (1, 3), (0, 2): (0, 3), (1, 2): (2, 3)}
    s = consensus.consensus_scores(pair_blocks.pair_counts(lab, ["k"]), ["k"]).collect()[0]
    assert s.pooled_consensus == pytest.approx(1 / 3) and s.mean_consensus == pytest.approx(1 / 3)
    assert s.ambiguity == pytest.approx(2 / 3)
    cdf = {round(r.threshold, 1): r.cdf for r in consensus.consensus_cdf(pair_blocks.pair_counts(lab, ["k"]), ["k"]).collect()}
    assert cdf[0.0] == pytest.approx(1 / 3) and cdf[0.5] == pytest.approx(2 / 3) and cdf[1.0] == 1.0
    dens = consensus.connectivity_density(lab, ["k"]).collect()
    assert all(r.density == pytest.approx(5 / 3) and r.s == 3 for r in dens)


def test_pairs_ignore_cluster_names_and_blocking(spark):
    rows = [(1, run, i, (i * (run + 1)) % 3) for run in range(4) for i in range(40) if (i + run) % 5]
    lab = spark.createDataFrame(rows, "k int, run int, id long, cluster int")
    renamed = lab.withColumn("cluster", (F.col("cluster") + F.col("run")) % 3)
    base = sorted(tuple(r) for r in pair_blocks.cosampled_pairs(lab, ["k"], block_size=512).collect())
    assert base == sorted(tuple(r) for r in pair_blocks.cosampled_pairs(renamed, ["k"], block_size=512).collect())
    assert base == sorted(tuple(r) for r in pair_blocks.cosampled_pairs(lab, ["k"], block_size=7).collect())
    want = []
    by_run = {}
    for _, run, i, c in rows:
        by_run.setdefault(i, {})[run] = c
    for a, b in itertools.combinations(sorted(by_run), 2):
        both = set(by_run[a]) & set(by_run[b])
        if both:
            want.append((1, a, b, sum(by_run[a][r] == by_run[b][r] for r in both), len(both)))
    assert base == sorted(want)


def _blobs(spark):
    centres = [(0, 0), (100, 0), (50, 87)]
    rows = [(i, [float(centres[i % 3][0] + (i // 3) % 5 - 2), float(centres[i % 3][1] + i // 15 - 2)]) for i in range(75)]
    return spark.createDataFrame(rows, "id long, vec array<double>")


def test_three_blobs_are_recovered(spark):
    pts = _blobs(spark)
    params = spark.createDataFrame([(60, 20, 42, 1e-12, 100)], "sample_size long, n_resamples int, seed long, tol double, max_iter int")
    cands = spark.createDataFrame([(k,) for k in range(1, 7)], "k int")
    sw = sweeps.sweep(pts, params, cands, [])
    scores = {r.k: r for r in sw.scores.collect()}
    assert scores[1].ambiguity == 0.0
    assert all(r.n_pairs == 2775 for r in scores.values())
    assert all(r.literal_score == pytest.approx(60 / 2775) for r in scores.values())
    pick = selection.select_k(sw.scores, [], "ambiguity").collect()[0]
    assert pick.k == 3


def _scores(spark, rows):
    return spark.createDataFrame(rows, "g int, k int, literal_score double, mean_consensus double, ambiguity double")


def test_selection_rules(spark):
    s = _scores(spark, [(1, 1, 0.5, 1.0, 0.0), (1, 2, 0.5, 0.6, 0.3), (1, 3, 0.5, 0.3, 0.1), (1, 4, 0.5, 0.05, 0.1), (2, 1, 0.2, 1.0, 0.0)])
    amb = {r.g: r.k for r in selection.select_k(s, ["g"], "ambiguity").collect()}
    assert amb == {1: 3, 2: 1}
    assert {r.g: r.k for r in selection.select_k(s, ["g"], "max_mean").collect()} == {1: 1, 2: 1}
    assert {r.g: r.k for r in selection.select_k(s, ["g"], "extreme_mean").collect()} == {1: 1, 2: 1}


def test_literal_rule_fold(spark):
    # N = S = 3: every K scores 1.0 and the last one is accepted.
    s = _scores(spark, [(1, 1, 1.0, None, None), (1, 2, 1.0, None, None), (1, 3, 1.0, None, None)])
    assert [(r.k, r.score) for r in selection.select_k(s, ["g"], "literal").collect()] == [(3, 1.0)]
    # N = S = 2: the score is 2 and nothing is accepted.
    s2 = _scores(spark, [(1, 1, 2.0, None, None), (1, 2, 2.0, None, None)])
    assert selection.select_k(s2, ["g"], "literal").collect() == []
    # For N >= 4 the first K wins.
    s3 = _scores(spark, [(1, 2, 0.3, None, None), (1, 3, 0.3, None, None)])
    assert [r.k for r in selection.select_k(s3, ["g"], "literal").collect()] == [2]


def test_models_with_few_points_are_fitted_alike_in_one_task(spark):
    rows = [(g, i, [float((i * 37 + g) % 101), float(i % 7)], float(1 + i % 3), [r for r in range(3) if (i + r) % 4]) for g in (1, 2) for i in range(60)]
    pts = spark.createDataFrame(rows, "g long, id long, vec array<double>, w double, runs array<int>")
    starts = [(g, r, k, [[float(10 * c + r), float(c)] for c in range(k)]) for g in (1, 2) for r in range(3) for k in (2, 3)]
    init = spark.createDataFrame(starts, "g long, run int, k int, cents array<array<double>>")
    found = []
    for values in (1000, 0):  # all groups in tasks of their own, and none
        fitted = kmeans.fit(pts, init, ["g"], ["run", "k"], 1e-12, 50, weight_col="w", runs_col="runs", task_values=values)
        assert {r.in_task for r in fitted.models.collect()} == {values > 0}
        centres = {(r.g, r.run, r.k, r.cluster): (r.iterations, r.converged, [round(x, 9) for x in r.centroid]) for r in fitted.centres().collect()}
        found.append((centres, {(r.g, r.run, r.k, r.id): (r.cluster, r.w) for r in fitted.labels().collect()}))
    assert found[0] == found[1] and len(found[0][0]) == 30


def test_groups_may_share_vectors(spark):
    shared = spark.createDataFrame([(i, [float(i % 5), float(i % 3)]) for i in range(30)], "id long, vec array<double>")
    groups = spark.createDataFrame([(g, 20, 3, g, 1e-12, 9) for g in (1, 2)], "g int, sample_size long, n_resamples int, seed long, tol double, max_iter int")
    ks = spark.createDataFrame([(1, 2), (2, 3)], "g int, k int")
    own = shared.crossJoin(groups.select("g"))
    want = sweeps.label_resamples(own, groups, ks, ["g"])[2]
    got = sweeps.label_resamples(own.drop("vec"), groups, ks, ["g"], with_vectors=lambda rows: rows.join(shared, "id"))[2]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
