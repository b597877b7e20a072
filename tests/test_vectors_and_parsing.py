"""Text parsing rules, distance expressions and the text round trip of centres."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kstable.functions.vectors import nearest_centre, squared_distance, vector_to_text
from kstable.sources import lines as line_source

VALID = [
    ("1.5 2.0", [1.5, 2.0]),
    ("1.5 2.0 ", [1.5, 2.0]),
    ("1e3 -2", [1000.0, -2.0]),
    ("1d 2f", [1.0, 2.0]),
    ("+5 0.25D", [5.0, 0.25]),
]
FORMAT_ERRORS = ["", " 1 2", "1  2", "1\t2", "1,2", "a b", "inf 1", "−1 2", "1 2", "# note"]
NON_FINITE = ["NaN 1", "Infinity 1", "+Infinity 2", "-Infinity 3"]


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    return {r.line_id: r for r in line_source.parse_vector_lines(df).collect()}


def test_valid_lines_parse(spark):
    got = _parse(spark, [v for v, _ in VALID])
    for i, (_, want) in enumerate(VALID):
        assert got[i].vec == want
        assert got[i].n_values == len(want)
        assert got[i].error is None


def test_format_errors(spark):
    got = _parse(spark, FORMAT_ERRORS)
    for i in range(len(FORMAT_ERRORS)):
        assert got[i].error == "format", FORMAT_ERRORS[i]
        assert got[i].vec is None and got[i].n_values is None


def test_non_finite_tokens_are_kept_by_the_parser(spark):
    got = _parse(spark, NON_FINITE)
    assert math.isnan(got[0].vec[0])
    assert got[1].vec[0] == math.inf and got[2].vec[0] == math.inf and got[3].vec[0] == -math.inf
    assert all(got[i].error is None for i in range(4))


def test_ingest_reasons_and_dimension_mode(spark):
    lines = spark.createDataFrame(
        [
            (1, 7, "f", 1, "1 2", "2026-03-01 00:00:00"),
            (2, 7, "f", 2, "3 4", "2026-03-01 00:00:00"),
            (3, 7, "f", 3, "1 2 3", "2026-03-01 00:00:00"),
            (4, 7, "f", 4, "NaN 1", "2026-03-01 00:00:00"),
            (5, 7, "f", 5, "x y", "2026-03-01 00:00:00"),
            # A re-delivery of line 1: same identity, later load, new id.
            (6, 7, "f", 1, "1 2", "2026-03-02 00:00:00"),
        ],
        "line_id long, dataset_id long, file_name string, line_no long, value string, loaded_at string",
    ).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    sets = spark.createDataFrame([(7, None)], "dataset_id long, dims int")
    pts = {r.point_id: r for r in line_source.ingest_vector_lines(lines, sets).collect()}
    assert sorted(pts) == [1, 2]
    assert pts[1].dims == 2 and pts[2].vec == [3.0, 4.0]
    q = {r.line_id: r.reason for r in line_source.quarantine_vector_lines(lines, sets).collect()}
    assert q == {3: "ragged", 4: "non_finite", 5: "format"}


def test_squared_distance_and_ties(spark):
    df = spark.createDataFrame([([1.5, 2.0], [4.5, 5.0]), ([1.5, 2.0], [5.0, 7.0]), ([4.5, 5.0], [5.0, 7.0])], "a array<double>, b array<double>")
    assert [r.d for r in df.select(squared_distance("a", "b").alias("d")).collect()] == [18.0, 37.25, 4.25]
    tie = spark.createDataFrame([([1.0, 0.0], [[0.0, 0.0], [2.0, 0.0]])], "v array<double>, c array<array<double>>")
    r = tie.select(nearest_centre("v", "c").alias("n")).collect()[0].n
    assert r.cluster == 0 and r.sq_dist == 1.0


@pytest.mark.parametrize("vec", [[0.1, -0.0, 1e-300, 123456789.123456, -2.5e21], [1.0, 2.0], [5e-324, 1.7976931348623157e308]])
def test_centres_text_round_trip(spark, vec):
    df = spark.createDataFrame([(1, vec)], "line_id long, v array<double>").select("line_id", vector_to_text("v").alias("value"))
    line = df.collect()[0].value
    assert "  " not in line and not line.startswith(" ") and not line.endswith(" ")
    back = line_source.parse_vector_lines(df).collect()[0].vec
    assert back == vec
    assert [math.copysign(1, x) for x in back] == [math.copysign(1, x) for x in vec]
