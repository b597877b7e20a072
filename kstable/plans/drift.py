"""How far new points lie from fitted centres, week by week, to tell when to refit."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.operators import kmeans
from kstable.session import read_table
from kstable.sources import points as point_source
from kstable.streaming.jobs import version_windows

_WEEK = 7 * 86400 * 1_000_000
#: The first Monday before 1970, from which weeks are counted.
_MONDAY = -3 * 86400 * 1_000_000


def distances_by_week(points: DataFrame, versions: DataFrame, block_bytes: int = kmeans.BLOCK_BYTES) -> DataFrame:
    """Points and summed squared distances per model version and week: model_id, version, week, n, total.

    ``points`` hold dataset_id, vec and event_time; ``versions`` come from ``version_windows``.
    A point counts for each version that was current when it was measured.  The row
    without a week sums up all points measured before the version was fitted.  Tasks hold a
    block of versions and add up their own points, so no row is made for a point and version.
    """
    schema = "model_id bigint, version int, week bigint, n bigint, total double"
    versions = versions.select(
        "dataset_id", "model_id", F.col("version").cast("int").alias("version"), "cents", F.unix_micros("fitted_at").alias("fitted"), F.unix_micros("valid_to").alias("until")
    )
    measured = points.select("dataset_id", "vec", F.unix_micros("event_time").alias("time"))
    parts = []
    for block in kmeans.centre_blocks(versions, block_bytes):
        of_set: dict = {}
        for row in block:
            until = np.iinfo(np.int64).max if row["until"] is None else row["until"]
            of_set.setdefault(row["dataset_id"], []).append((row["model_id"], row["version"], np.array(row["cents"]), row["fitted"], until))
        sent = points.sparkSession.sparkContext.broadcast(of_set)

        def add_up(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            sums: dict = {}
            for batch in batches:
                for dataset, part in batch.groupby("dataset_id"):
                    time = part["time"].to_numpy()
                    vectors = part["vec"].to_numpy()
                    length = np.array([len(v) for v in vectors])
                    for model, version, cents, fitted, until in sent.value.get(dataset, ()):
                        used = np.flatnonzero((length == cents.shape[1]) & (time < max(fitted, until)))
                        if not len(used):
                            continue
                        mine = np.stack(vectors[used])
                        nearest = np.min([((mine - c) ** 2).sum(axis=1) for c in cents], axis=0)
                        before = time[used] < fitted
                        weeks = np.where(before, -1 << 62, (time[used] - _MONDAY) // _WEEK)
                        for week in np.unique(weeks).tolist():
                            n, total = sums.get((model, version, week), (0, 0.0))
                            inside = weeks == week
                            sums[model, version, week] = n + int(inside.sum()), total + float(nearest[inside].sum())
            rows = [(model, version, None if week < -1 << 61 else week, *value) for (model, version, week), value in sums.items()]
            yield pd.DataFrame(rows, columns=["model_id", "version", "week", "n", "total"]).astype({"week": "Int64"})

        parts.append(measured.mapInPandas(add_up, schema))
    sums = reduce(DataFrame.unionAll, parts).groupBy("model_id", "version", "week").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return sums.withColumn("week", F.timestamp_micros(F.col("week") * _WEEK + _MONDAY))


def weekly_drift(sums: DataFrame) -> DataFrame:
    """Mean squared distance per version and week, against that of the points before the fit."""
    fits = sums.where("week IS NULL").select("model_id", "version", (F.col("total") / F.col("n")).alias("fit_sq_dist"))
    mean = F.col("total") / F.col("n")
    return sums.where("week IS NOT NULL").join(fits, ["model_id", "version"], "left").select(
        "model_id",
        "version",
        "week",
        F.col("n").alias("n_points"),
        mean.alias("mean_sq_dist"),
        "fit_sq_dist",
        F.when(F.col("fit_sq_dist") > 0, mean / F.col("fit_sq_dist")).alias("drift"),
    )


def model_drift_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of every usable model version; a point counts once, in the week it was measured."""
    sets = read_table(spark, base_dir, "vector_sets")
    clean = point_source.clean_vector_points(read_table(spark, base_dir, "vector_points"), sets)
    return weekly_drift(distances_by_week(clean, version_windows(read_table(spark, base_dir, "centre_sets"), sets)))
