"""Weekly drift against distances worked out point by point."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kstable.functions.vectors import nearest_centre
from kstable.plans import drift
from kstable.session import read_table
from kstable.sources import points as point_source
from kstable.streaming.jobs import version_windows


def test_matches_a_join_of_points_and_versions(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    sets = read_table(spark, tables, "vector_sets")
    clean = point_source.clean_points(read_table(spark, tables, "vector_points"), sets)
    times = point_source.first_deliveries(read_table(spark, tables, "vector_points")).select(F.col("point_id").alias("id"), "event_time")
    both = clean.join(times, "id").join(version_windows(read_table(spark, tables, "centre_sets"), sets), ["dataset_id", "dims"])
    rows = both.select("model_id", "version", "event_time", "fitted_at", "valid_to", nearest_centre("vec", "cents")["sq_dist"].alias("d")).collect()
    new, old = {}, {}
    for r in rows:
        if r.event_time < r.fitted_at:
            old.setdefault((r.model_id, r.version), []).append(r.d)
        elif r.valid_to is None or r.event_time < r.valid_to:
            monday = (r.event_time - dt.timedelta(days=r.event_time.weekday())).replace(hour=0, minute=0, second=0, microsecond=0)
            new.setdefault((r.model_id, r.version, monday), []).append(r.d)
    got = {(r.model_id, r.version, r.week): r for r in drift.model_drift_weekly(spark, tables).collect()}
    assert got.keys() == new.keys() and len(got) > 50
    for key, distances in new.items():
        mean, fit = sum(distances) / len(distances), old.get(key[:2])
        assert got[key].n_points == len(distances) and got[key].mean_sq_dist == pytest.approx(mean)
        assert got[key].fit_sq_dist == (pytest.approx(sum(fit) / len(fit)) if fit else None)
        assert got[key].drift == (pytest.approx(mean / (sum(fit) / len(fit))) if fit else None)


def test_blocks_of_versions_add_up(spark):
    day = lambda n: dt.datetime(2026, 3, 2) + dt.timedelta(days=n)
    points = spark.createDataFrame(
        [(1, [0.0], day(0)), (1, [4.0], day(7)), (1, [9.0], day(13)), (1, [1.0, 2.0], day(13)), (2, [1.0], day(0))],
        "dataset_id long, vec array<double>, event_time timestamp",
    )
    versions = spark.createDataFrame(
        [(1, 5, 1, [[1.0]], day(1), day(10)), (1, 5, 2, [[5.0], [8.0]], day(10), None), (3, 6, 1, [[0.0]], day(0), None)],
        "dataset_id long, model_id long, version int, cents array<array<double>>, fitted_at timestamp, valid_to timestamp",
    )
    want = {(5, 1, day(7)): (1, 9.0, 1.0, 9.0), (5, 2, day(7)): (1, 1.0, 13.0, 1 / 13)}
    for block_bytes in (1, 1 << 20):
        got = drift.weekly_drift(drift.distances_by_week(points, versions, block_bytes)).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}
