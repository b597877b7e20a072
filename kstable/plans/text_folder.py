"""Consensus k-means on a folder of text files, in one call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from kstable.plans.sweep import ConsensusKMeans, consensus_kmeans
from kstable.session import stored
from kstable.sources.text_folder import read_text_folder


def consensus_kmeans_folder(
    spark: SparkSession,
    path: str,
    ks: Sequence[int],
    sample_size: int | float,
    n_resamples: int,
    tol: float = 1e-12,
    max_iter: int = 100,
    seed: int = 42,
    out_dir: str | None = None,
    strict: bool = False,
    tolerance: float | None = None,
) -> ConsensusKMeans:
    """Read the files, sweep ``ks``, choose one and refit on all points.

    ``sample_size`` is a number of points, or below 1 a share of them.  Lines that can't be
    used are left out, or end the run if ``strict``.  With ``out_dir``, the tables ``scores``,
    ``chosen_k``, ``centres``, ``partition`` and ``rejected`` are written there.  With a ``tolerance``,
    many points are scored on sampled pairs, and ambiguity stays within it.
    """
    text = read_text_folder(spark, path, strict)
    result = consensus_kmeans(stored(text.points, "text-points"), ks, sample_size, n_resamples, tol, max_iter, seed, tolerance)
    if out_dir:
        result.write(out_dir, "point_id")
        text.rejected.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/rejected")
    return result
