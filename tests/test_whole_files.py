"""All-or-nothing loading of files, over made-up lines."""

from __future__ import annotations

import datetime as dt

from kstable.sources import lines as line_source

T = dt.datetime(2026, 4, 1)


def test_only_whole_files_load(spark, tmp_out):
    rows = [
        (1, 1, "a.txt", 1, "1 2", T),
        (2, 1, "a.txt", 2, "3 4", T),
        (3, 1, "A.txt", 1, "5 6", T),
        (4, 1, "A.txt", 2, "7", T),
        (5, 1, "A.txt", 3, "NaN 1", T),
        (6, 2, "a.txt", 1, "Infinity", T),
        # Delivered again: the earliest copy counts, good or bad.
        (7, 1, "a.txt", 2, "x", T + dt.timedelta(days=1)),
        (8, 1, "b.txt", 9, "no", T),
        (9, 1, "b.txt", 9, "1 1", T + dt.timedelta(days=1)),
    ]
    lines = spark.createDataFrame(rows, "line_id long, dataset_id long, file_name string, line_no long, value string, loaded_at timestamp")
    sets = spark.createDataFrame([(1, None), (2, 1)], "dataset_id long, dims int")
    files = {tuple(r) for r in line_source.load_whole_files(lines, sets, tmp_out).collect()}
    assert files == {
        (1, "a.txt", 2, True, None, None),
        (1, "A.txt", 3, False, 2, "ragged"),
        (2, "a.txt", 1, False, 1, "non_finite"),
        (1, "b.txt", 1, False, 9, "format"),
    }
    points = line_source.loaded_points(spark, tmp_out)
    assert {(r.point_id, tuple(r.vec)) for r in points.collect()} == {(1, (1.0, 2.0)), (2, (3.0, 4.0))}

    # A load that stopped before its verdict leaves nothing to read.
    points.write.parquet(f"{tmp_out}/points/load=stopped")
    assert line_source.loaded_points(spark, tmp_out).count() == 2
    line_source.load_whole_files(lines.where("dataset_id = 2"), sets, tmp_out)
    assert line_source.loaded_points(spark, tmp_out).count() == 2


def test_nothing_loaded_yet(spark, tmp_out):
    assert line_source.loaded_points(spark, tmp_out).count() == 0
