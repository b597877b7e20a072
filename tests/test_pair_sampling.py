"""Estimates from sampled pairs against exact counts, for thick and thin cosampling of made-up runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kstable.operators import consensus, pair_blocks, pair_sampling

GROUP = ["g", "k"]


def _runs(spark, points: int, runs: int, share: float, name: str):
    """Runs that hold a share of the points each and split them in ways that partly agree."""
    drawn = spark.range(points).select("id", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    drawn = drawn.where(F.pmod(F.xxhash64("id", "run"), F.lit(10_000)) < int(share * 10_000))
    drawn = drawn.withColumn("k", F.explode(F.array(F.lit(2), F.lit(5))))
    cluster = F.when(F.pmod(F.xxhash64("run", "id", F.lit(1)), F.lit(10)) < 3, F.pmod(F.xxhash64("id", "run", F.lit(2)), F.col("k"))).otherwise(F.col("id") % F.col("k"))
    return drawn.select(F.lit(name).alias("g"), "k", "run", "id", cluster.cast("int").alias("cluster"))


@pytest.fixture(scope="module")
def compared(spark):
    labels = (
        _runs(spark, 1500, 6, 0.8, "thick")
        # About one pair in 2,000 shares a run.
        .unionByName(_runs(spark, 20_000, 5, 0.01, "thin"))
        .unionByName(_runs(spark, 40, 3, 0.5, "tiny"))
        # All runs hold the same few points, so most pairs of points drawn inside them repeat.
        .unionByName(_runs(spark, 300, 40, 1.0, "core").unionByName(_runs(spark, 3000, 1, 1.0, "core").withColumn("run", F.lit(99))))
        .unionByName(spark.createDataFrame([("lone", 2, 0, 1, 0)], "g string, k int, run int, id long, cluster int"))
        .repartition(8)
    )
    rows = lambda counts: {(r.g, r.k): r for r in consensus.consensus_scores(counts, GROUP).collect()}
    return rows(pair_blocks.pair_counts(labels, GROUP)), rows(pair_sampling.sampled_pair_counts(labels, GROUP))


def test_estimates_keep_their_bound(compared):
    exact, sampled = compared
    assert exact.keys() == sampled.keys() and len(exact) == 8
    for key, want in exact.items():
        assert abs(sampled[key].mean_consensus - want.mean_consensus) <= 0.01
        assert abs(sampled[key].ambiguity - want.ambiguity) <= 0.01


def test_pairs_are_counted_once(compared):
    exact, sampled = compared
    assert all(sampled[key].n_pairs <= want.n_pairs for key, want in exact.items())
    assert sampled["thick", 2].n_pairs < 40_000 < exact["thick", 2].n_pairs
    assert sampled["tiny", 2].n_pairs == exact["tiny", 2].n_pairs


def test_no_labels(spark):
    labels = spark.createDataFrame([], "g string, k int, run int, id long, cluster int")
    assert pair_sampling.sampled_pair_counts(labels, GROUP).count() == 0


def test_labels_are_not_sent_to_the_driver(spark, monkeypatch):
    plans = {}

    def planned(df, purpose, store=pair_sampling.stored):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, purpose)

    monkeypatch.setattr(pair_sampling, "stored", planned)
    pair_sampling.sampled_pair_counts(_runs(spark, 40, 3, 0.5, "tiny"), GROUP, tolerance=0.1)
    assert plans["sampled-pairs"].count("SortMergeJoin") == 4 and "BroadcastExchange" not in plans["sampled-pairs"]
