"""Text files written and read back: the lines of a large file are not gathered in one task."""

from __future__ import annotations

from kstable.sources import lines


def test_lines_of_one_file_are_not_shuffled_together(spark, tmp_path):
    rows = [(i, 1, "a b.txt", i, f"{i} 0.5", "2026-01-01") for i in range(40)] + [(99, 2, "a b.txt", 7, "3", "2026-01-01")]
    table = spark.createDataFrame(rows, "line_id long, dataset_id long, file_name string, line_no long, value string, loaded_at string")
    root = lines.write_vector_files(table, str(tmp_path / "files"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = lines.read_vector_files(spark, root)
        plan = read._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan
        assert sorted(map(tuple, read.collect())) == [(1, "a b.txt", i + 1, f"{i} 0.5") for i in range(40)] + [(2, "a b.txt", 1, "3")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
