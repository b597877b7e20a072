"""Writing jobs and streams: text-file round trip, idempotent reruns, restarts and batch boundaries."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from kstable.session import read_table
from kstable.sources import lines as line_source
from kstable.sources import points as point_source
from kstable.streaming import jobs


def _sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_text_files_read_back_as_ingested_points(spark, data_dir, tmp_out):
    base = _sf(data_dir)
    lines, sets = read_table(spark, base, "vector_lines"), read_table(spark, base, "vector_sets")
    root = line_source.write_vector_files(lines, os.path.join(tmp_out, "files"))
    back = line_source.read_vector_files_points(spark, root, sets)
    ingest = line_source.ingest_vector_lines(lines, sets).join(
        line_source.kept_lines(lines).select(F.col("line_id").alias("point_id"), "file_name", "line_no"), "point_id"
    )
    want = sorted((r.dataset_id, r.file_name, r.line_no, tuple(r.vec)) for r in ingest.collect())
    got = sorted((r.dataset_id, r.file_name, r.line_no, tuple(r.vec)) for r in back.collect())
    assert got == want


def test_ingest_rerun_leaves_each_point_once(spark, data_dir, tmp_out):
    base = _sf(data_dir)
    lines, sets = read_table(spark, base, "vector_lines"), read_table(spark, base, "vector_sets")
    out = os.path.join(tmp_out, "ingest")
    line_source.write_ingest(lines, sets, out)
    paths = line_source.write_ingest(lines, sets, out)
    pts = spark.read.parquet(paths["points"])
    assert pts.count() == pts.select("point_id").distinct().count() == line_source.ingest_vector_lines(lines, sets).count()


def _split_copy(spark, base, name, out, n_files):
    """Copy a table as several files ordered by its load time, one file per micro-batch."""
    df = read_table(spark, base, name)
    order = {"vector_lines": "loaded_at", "vector_points": "arrival_time", "partitions": "labelled_at"}[name]
    path = os.path.join(out, f"{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(n_files).over(Window.orderBy(order, df.columns[0])))
    for i in range(1, n_files + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{path}/part={i:03d}")
    return path


def _flat_stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(path)


def test_label_upserts_match_batch_view_across_batches_and_restart(spark, data_dir, tmp_out):
    base = _sf(data_dir)
    src = _split_copy(spark, base, "partitions", tmp_out, 4)
    schema = read_table(spark, base, "partitions").schema
    out = os.path.join(tmp_out, "labels")
    # First run stops after two batches; the second resumes from the checkpoint.
    q = _flat_stream(spark, src, schema).writeStream.foreachBatch(
        lambda df, bid: jobs.BatchTable(spark, f"{out}/labels", jobs.LABEL_SCHEMA).write(
            jobs.merge_latest_labels(jobs.BatchTable(spark, f"{out}/labels", jobs.LABEL_SCHEMA).latest_before(bid), df), bid
        )
    ).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True)
    q.start().awaitTermination()
    table = jobs.upsert_partitions_job(spark, _flat_stream(spark, src, schema), out)
    got = sorted(tuple(r) for r in table.latest().collect())
    from kstable.plans.partitions import latest_labels

    want = sorted(tuple(r) for r in latest_labels(read_table(spark, base, "partitions")).collect())
    assert got == want


def test_streamed_ingest_equals_batch_ingest_when_dims_are_declared(spark, data_dir, tmp_out):
    base = _sf(data_dir)
    src = _split_copy(spark, base, "vector_lines", tmp_out, 3)
    schema = read_table(spark, base, "vector_lines").schema
    out = os.path.join(tmp_out, "lines")
    points, _ = jobs.ingest_lines_job(spark, base, _flat_stream(spark, src, schema), out)
    # Re-running after completion processes nothing new and repeats nothing.
    points, _ = jobs.ingest_lines_job(spark, base, _flat_stream(spark, src, schema), out)
    got = points.all()
    assert got.count() == got.select("point_id").distinct().count()
    sets = read_table(spark, base, "vector_sets")
    declared = sets.filter(F.col("dims").isNotNull()).select("dataset_id")
    batch = line_source.ingest_vector_lines(read_table(spark, base, "vector_lines"), sets).join(declared, "dataset_id")
    mine = got.join(declared, "dataset_id")
    assert sorted(r.point_id for r in mine.collect()) == sorted(r.point_id for r in batch.collect())


def test_streamed_arrivals_count_every_row_once(spark, data_dir, tmp_out):
    base = _sf(data_dir)
    src = _split_copy(spark, base, "vector_points", tmp_out, 3)
    schema = read_table(spark, base, "vector_points").schema
    out = jobs.dataset_arrivals_job(spark, base, _flat_stream(spark, src, schema), os.path.join(tmp_out, "arrivals"))
    totals = out.all().agg(F.sum("n_rows"), F.sum("n_repeated"), F.sum("n_clean"), F.sum("n_invalid")).collect()[0]
    raw = read_table(spark, base, "vector_points")
    firsts = raw.select("point_id").distinct().count()
    clean = point_source.clean_vector_points(raw, read_table(spark, base, "vector_sets")).count()
    assert totals[0] == raw.count()
    assert totals[1] == raw.count() - firsts
    assert totals[2] == clean and totals[2] + totals[3] == firsts
