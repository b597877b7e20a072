"""Numbers of pairs by what their runs say, against a row for every pair, and how often points are sent for them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kstable.operators import pair_blocks

GROUP = ["g", "k"]


def _runs(spark, name: str, points: int, runs: list[int], share: float, ks=(2, 5)):
    """Made-up labels; each run holds a share of the points."""
    drawn = spark.range(points).select("id", F.explode(F.array(*map(F.lit, runs))).alias("run"))
    drawn = drawn.where(F.pmod(F.xxhash64("id", "run"), F.lit(10_000)) < int(share * 10_000))
    labels = drawn.withColumn("k", F.explode(F.array(*map(F.lit, ks))))
    return labels.select(F.lit(name).alias("g"), "k", "run", "id", F.pmod(F.xxhash64("id", F.col("run") % 3), "k").cast("int").alias("cluster"))


@pytest.mark.parametrize("block_size", [50, 4096])
def test_counts_are_those_of_all_pairs(spark, block_size):
    labels = (
        _runs(spark, "thick", 300, list(range(20)), 0.8)
        .unionByName(_runs(spark, "thin", 2000, [3, 70, 900], 0.1))
        .unionByName(_runs(spark, "many", 120, list(range(0, 300, 2)), 0.5, (1, 40)))
        # Not every run was made at every cluster count.
        .where("NOT (run = 3 AND k = 5)")
    )
    found = pair_blocks.pair_counts(labels, GROUP, block_size=block_size)
    pairs = pair_blocks.cosampled_pairs(labels, GROUP).groupBy(*GROUP, "together", "cosampled").agg(F.count("*").alias("pairs"))
    assert found.columns == pairs.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, pairs.collect())) != []


@pytest.mark.parametrize("share", [0.01, 0.8])
def test_points_are_sent_a_few_times(spark, share, monkeypatch):
    sent = []

    def counted(*args, meet=pair_blocks._met):
        sent.append(meet(*args).count())
        return meet(*args)

    monkeypatch.setattr(pair_blocks, "_met", counted)
    labels = _runs(spark, "large", 100_000, [0, 1, 2, 3], share, (2,))
    pair_blocks.pair_counts(labels, GROUP)
    assert sent[0] <= 10 * labels.select("run", "id").distinct().count()
