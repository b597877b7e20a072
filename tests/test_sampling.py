"""Seeded draws against brute-force Python orderings, including the band path for large n."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from kstable.operators import sampling


def _key(purpose, seed, run, i):
    return hashlib.md5(f"{purpose}:{seed}:{run}:{i}".encode()).hexdigest()


def _points(spark, groups):
    rows = [(g, i, [float(i)]) for g, n in groups.items() for i in range(g * 10000, g * 10000 + n)]
    return spark.createDataFrame(rows, "g long, id long, vec array<double>")


def test_subsample_exact_size_and_order(spark):
    pts = _points(spark, {1: 50, 2: 7})
    got = sampling.subsample(pts, ["g"], 10, 42, 0, "id", "rank").collect()
    for g, n in ((1, 50), (2, 7)):
        ids = range(g * 10000, g * 10000 + n)
        want = sorted(ids, key=lambda i: (_key("sample", 42, 0, i), i))[:10]
        mine = [r.id for r in sorted((r for r in got if r.g == g), key=lambda r: r.rank)]
        assert mine == want


def test_band_path_matches_brute_force(spark):
    # Large n per group forces the thresholded path; one group is much larger than the rest.
    pts = _points(spark, {1: 3000, 2: 40, 3: 1})
    sized = pts.withColumn("want", F.when(F.col("g") == 1, 2400).when(F.col("g") == 2, 39).otherwise(5))
    got = sampling.resample(sized, ["g"], "want", 3, 42, "id", "run").collect()
    for g, n, s in ((1, 3000, 2400), (2, 40, 39), (3, 1, 1)):
        ids = range(g * 10000, g * 10000 + n)
        for run in range(3):
            want = set(sorted(ids, key=lambda i: (_key("sample", 42, run, i), i))[: min(s, n)])
            mine = {r.id for r in got if r.g == g and r.run == run}
            assert mine == want


def test_dense_index_is_a_permutation_in_order(spark):
    pts = _points(spark, {1: 500, 2: 3})
    got = sampling.dense_index(pts, ["g"], "id", "idx").collect()
    for g in (1, 2):
        rows = sorted((r for r in got if r.g == g), key=lambda r: r.id)
        assert [r.idx for r in rows] == list(range(len(rows)))


def test_dense_index_numbers_many_rows_with_other_columns_once(spark):
    rows = spark.range(300_000).selectExpr("id % 2 AS g", "xxhash64(id) AS id", "id AS carried").repartition(7)
    got = sampling.dense_index(rows, ["g"], "id", "idx").groupBy("g").agg(
        F.count("*").alias("n"), F.countDistinct("idx").alias("different"), F.min("idx").alias("low"), F.max("idx").alias("high")
    )
    assert {tuple(r)[1:] for r in got.collect()} == {(150_000, 150_000, 0, 149_999)}


def test_bootstrap_weights_sum_to_n_and_match_brute_force(spark):
    pts = _points(spark, {1: 30, 2: 4})
    got = sampling.bootstrap_resample(pts, ["g"], 2, 42, "id", "run").collect()
    for g, n in ((1, 30), (2, 4)):
        ids = list(range(g * 10000, g * 10000 + n))
        for run in range(2):
            want: dict[int, int] = {}
            for j in range(n):
                idx = int(hashlib.md5(f"boot:42:{g}:{run}:{j}".encode()).hexdigest()[:15], 16) % n
                want[ids[idx]] = want.get(ids[idx], 0) + 1
            mine = {r.id: r.weight for r in got if r.g == g and r.run == run}
            assert mine == want and sum(mine.values()) == n


def test_bootstrap_draws_are_not_sent_to_the_driver(spark):
    drawn = sampling.bootstrap_resample(_points(spark, {1: 30, 2: 4}), ["g"], 2, 42, "id", "run")
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_idx" in line.split("Join")[1].split("]")[0]]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_rows_far_behind_the_cut_are_not_stored(spark, monkeypatch):
    rows = {}

    def counted(df, purpose, store=sampling.stored):
        out = store(df, purpose)
        rows[purpose] = out.count()
        return out

    monkeypatch.setattr(sampling, "stored", counted)
    got = sampling.resample(_points(spark, {1: 3000, 2: 5}), ["g"], 30, 2, 42, "id", "run").collect()
    for g, n in ((1, 3000), (2, 5)):
        for run in range(2):
            want = sorted(range(g * 10000, g * 10000 + n), key=lambda i: (_key("sample", 42, run, i), i))[:30]
            assert {r.id for r in got if r.g == g and r.run == run} == set(want)
    assert rows["near-draws"] < 400
