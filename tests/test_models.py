"""Fitted models and points worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from kstable.streaming import jobs

DAY = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]


@pytest.fixture()
def tables(spark):
    """Model 1 has a three-dimensional version between two plain ones; model 2 fits no point."""
    centre = lambda m, v, c, xs, day: (m, 9, v, 2, c, xs, DAY[day])
    rows = [centre(1, 1, 0, [0.0, 0.0], 0), centre(1, 1, 1, [10.0, 0.0], 0)]
    rows += [centre(1, 2, 0, [0.0, 0.0, 0.0], 2), centre(1, 2, 1, [5.0, 5.0, 5.0], 2)]
    rows += [centre(1, 3, 0, [1.0, 0.0], 4), centre(1, 3, 1, [11.0, 0.0], 4)]
    rows += [centre(2, 1, 0, [0.0, 0.0, 0.0], 0), centre(2, 1, 1, [5.0, 5.0, 5.0], 0)]
    schema = "model_id long, dataset_id long, version int, k int, cluster int, centroid array<double>, fitted_at timestamp"
    sets = spark.createDataFrame([(9, None)], "dataset_id long, dims int")
    points = spark.createDataFrame([(9, 1, [0.0, 2.0], 2), (9, 2, [2.0, 0.0], 2), (9, 3, [12.0, 0.0], 2)], "dataset_id long, id long, vec array<double>, dims int")
    return spark.createDataFrame(rows, schema), sets, points


def test_a_version_of_another_dimension_ends_no_span(spark, tables):
    centres, sets, _ = tables
    windows = jobs.version_windows(centres, sets)
    events = spark.createDataFrame([(9, 7, [9.0, 0.0], 2, DAY[3], DAY[3])], "dataset_id long, point_id long, vec array<double>, dims int, event_time timestamp, arrival_time timestamp")
    (row,) = jobs._assign_current(events, windows).collect()
    assert (row.model_id, row.version, row.cluster, row.sq_dist) == (1, 1, 1, 1.0)
