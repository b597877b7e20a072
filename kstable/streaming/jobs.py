"""Structured Streaming jobs over the point feed, the labels and the raw lines.

Every job reads its table as a file stream with the table's fixed schema and
processes micro-batches with ``foreachBatch``.  Output and state tables are
written under ``batch=<id>`` folders, and each batch reads only folders of
earlier batches, so a replayed batch (after a crash between the write and the
checkpoint commit) rewrites exactly what it wrote before: the streaming
checkpoint plus these folders give results that are neither lost nor
repeated across restarts.

The ``stream_*`` query functions run their job to completion
(``availableNow``) in a fresh folder below the shared checkpoint folder and
return the final table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.functions.vectors import is_finite_vector, nearest_centre
from kstable.operators import models as model_ops
from kstable.session import read_table, scratch_dir
from kstable.sources import lines as line_source
from kstable.sources import points as point_source

LATE_HOURS_FOR_COUNTS = 6.0
LATE_HOURS_FOR_REPORT = 48.0


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``<base_dir>/<name>.parquet`` (a file or a folder of files)."""
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    target = path if os.path.isdir(path) else path + "*"
    return reader.parquet(target)


class BatchTable:
    """A table written as one folder per micro-batch: ``<root>/batch=<id>``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _batches(self) -> list[int]:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith("batch=") and fs.exists(done):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def before(self, batch_id: int) -> DataFrame:
        """Rows of all batches earlier than ``batch_id``."""
        ids = [b for b in self._batches() if b < batch_id]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/batch={b}" for b in ids]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest_before(self, batch_id: int) -> DataFrame:
        """The newest complete version written before ``batch_id`` (for full-table versions)."""
        ids = [b for b in self._batches() if b < batch_id]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch={ids[-1]}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def all(self) -> DataFrame:
        return self.before(1 << 62)

    def latest(self) -> DataFrame:
        return self.latest_before(1 << 62)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# Labels: latest label per key.

LABEL_SCHEMA = "dataset_id bigint, k int, run int, point_id bigint, cluster int, labelled_at timestamp"


def merge_latest_labels(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep per (dataset_id, k, run, point_id) the label with the greatest (labelled_at, cluster)."""
    both = current.unionByName(batch.select(*[c.split()[0] for c in LABEL_SCHEMA.split(", ")]))
    best = both.groupBy("dataset_id", "k", "run", "point_id").agg(F.max(F.struct("labelled_at", "cluster")).alias("_w"))
    return best.select("dataset_id", "k", "run", "point_id", F.col("_w.cluster").alias("cluster"), F.col("_w.labelled_at").alias("labelled_at"))


def upsert_partitions_job(spark: SparkSession, stream: DataFrame, out_dir: str) -> BatchTable:
    table = BatchTable(spark, f"{out_dir}/labels", LABEL_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = merge_latest_labels(table.latest_before(batch_id), batch)
        table.write(merged, batch_id)

    _run(stream, handle, f"{out_dir}/_checkpoint")
    return table


def stream_upsert_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scratch_dir(spark, "labels-stream")
    table = upsert_partitions_job(spark, table_stream(spark, base_dir, "partitions"), out)
    return table.latest()


# Typed points against models.

ASSIGN_SCHEMA = "point_id bigint, model_id bigint, version int, cluster int, sq_dist double"
SEEN_SCHEMA = "point_id bigint"


def version_windows(centres: DataFrame, sets: DataFrame) -> DataFrame:
    """Usable versions packed, each with the event-time span in which it is current.

    A version is current for times t with fitted_at <= t < the earliest
    fitted_at among the model's higher usable versions of the same dimension.
    """
    versions = model_ops.usable_versions(centres, sets)
    packed = model_ops.packed_models(centres, versions)
    later = versions.select("model_id", "dataset_id", "dims", F.col("version").alias("_v2"), F.col("fitted_at").alias("_f2"))
    ends = (
        versions.select("model_id", "dataset_id", "dims", "version")
        .join(later, ["model_id", "dataset_id", "dims"])
        .filter(F.col("_v2") > F.col("version"))
        .groupBy("model_id", "version")
        .agg(F.min("_f2").alias("valid_to"))
    )
    return packed.join(ends, ["model_id", "version"], "left")


def _static_dims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each data set's dimension as clean_vector_points defines it, from the whole table."""
    c = point_source.classify_points(read_table(spark, base_dir, "vector_points"), read_table(spark, base_dir, "vector_sets"))
    return c.select("dataset_id", "dims").distinct()


def _first_arrivals(batch: DataFrame, seen: DataFrame) -> DataFrame:
    fresh = batch.join(seen, "point_id", "left_anti")
    return point_source.first_deliveries(fresh)


def _valid(df: DataFrame, dims: DataFrame) -> DataFrame:
    d = df.join(dims, "dataset_id", "left")
    ok = F.col("vec").isNotNull() & (F.size("vec") > 0) & is_finite_vector("vec") & (F.size("vec") == F.col("dims"))
    return d.withColumn("valid", F.coalesce(ok, F.lit(False)))


def _assign_current(points: DataFrame, windows: DataFrame) -> DataFrame:
    j = points.join(windows.select("dataset_id", "dims", "model_id", "version", "fitted_at", "valid_to", "cents"), ["dataset_id", "dims"])
    j = j.filter((F.col("fitted_at") <= F.col("event_time")) & (F.col("valid_to").isNull() | (F.col("event_time") < F.col("valid_to"))))
    near = nearest_centre("vec", "cents")
    return j.select(
        "point_id", "model_id", F.col("version").cast("int"), near["cluster"].cast("int").alias("cluster"), near["sq_dist"].alias("sq_dist"),
        "event_time", "arrival_time",
    )


def assign_points_job(spark: SparkSession, base_dir: str, stream: DataFrame, out_dir: str, hourly: bool = False):
    dims = _static_dims(spark, base_dir).persist()
    windows = version_windows(read_table(spark, base_dir, "centre_sets"), read_table(spark, base_dir, "vector_sets")).persist()
    seen = BatchTable(spark, f"{out_dir}/seen", SEEN_SCHEMA)
    out = BatchTable(spark, f"{out_dir}/assignments", ASSIGN_SCHEMA)
    counts = BatchTable(spark, f"{out_dir}/hourly", "model_id bigint, cluster int, hour timestamp, n_points bigint, sum_sq_dist double")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = _first_arrivals(batch, seen.before(batch_id)).persist()
        valid = _valid(first, dims).filter("valid")
        assigned = _assign_current(valid, windows).persist()
        out.write(assigned.select("point_id", "model_id", "version", "cluster", "sq_dist"), batch_id)
        if hourly:
            on_time = assigned.filter(point_source.delay_hours() <= LATE_HOURS_FOR_COUNTS)
            delta = on_time.groupBy("model_id", "cluster", F.window("event_time", "1 hour").start.alias("hour")).agg(
                F.count(F.lit(1)).alias("n_points"), F.sum("sq_dist").alias("sum_sq_dist")
            )
            counts.write(delta, batch_id)
        seen.write(first.select("point_id"), batch_id)
        assigned.unpersist()
        first.unpersist()

    _run(stream, handle, f"{out_dir}/_checkpoint")
    return out, counts


def stream_assign_points(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = scratch_dir(spark, "assign-stream")
    out, _ = assign_points_job(spark, base_dir, table_stream(spark, base_dir, "vector_points"), out_dir)
    return out.all()


def hourly_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("model_id", "cluster", "hour").agg(
        F.sum("n_points").alias("n_points"), F.sum("sum_sq_dist").alias("sum_sq_dist")
    )


def stream_cluster_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = scratch_dir(spark, "hourly-stream")
    _, counts = assign_points_job(spark, base_dir, table_stream(spark, base_dir, "vector_points"), out_dir, hourly=True)
    return hourly_totals(counts.all())


# Arrivals per data set and day.

ARRIVAL_SCHEMA = "dataset_id bigint, day timestamp, n_rows bigint, n_repeated bigint, n_clean bigint, n_invalid bigint, n_late bigint"


def _day(ts: str):
    micros_per_day = 86400 * 1000000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / micros_per_day) * micros_per_day)


def dataset_arrivals_job(spark: SparkSession, base_dir: str, stream: DataFrame, out_dir: str) -> BatchTable:
    dims = _static_dims(spark, base_dir).persist()
    seen = BatchTable(spark, f"{out_dir}/seen", SEEN_SCHEMA)
    out = BatchTable(spark, f"{out_dir}/arrivals", ARRIVAL_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        first = _first_arrivals(b, seen.before(batch_id))
        flagged = _valid(first, dims).withColumn("_late", point_source.delay_hours() > LATE_HOURS_FOR_REPORT)
        firsts = flagged.groupBy("dataset_id", _day("arrival_time").alias("day")).agg(
            F.count(F.lit(1)).alias("_first"),
            F.sum(F.when(F.col("valid"), 1).otherwise(0)).cast("long").alias("n_clean"),
            F.sum(F.when(F.col("valid"), 0).otherwise(1)).cast("long").alias("n_invalid"),
            F.sum(F.when(F.col("_late"), 1).otherwise(0)).cast("long").alias("n_late"),
        )
        rows = b.groupBy("dataset_id", _day("arrival_time").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
        zero = F.lit(0).cast("long")
        delta = rows.join(firsts, ["dataset_id", "day"], "left").select(
            "dataset_id",
            "day",
            "n_rows",
            (F.col("n_rows") - F.coalesce(F.col("_first"), zero)).alias("n_repeated"),
            F.coalesce("n_clean", zero).alias("n_clean"),
            F.coalesce("n_invalid", zero).alias("n_invalid"),
            F.coalesce("n_late", zero).alias("n_late"),
        )
        out.write(delta, batch_id)
        seen.write(first.select("point_id"), batch_id)
        b.unpersist()

    _run(stream, handle, f"{out_dir}/_checkpoint")
    return out


def stream_dataset_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = scratch_dir(spark, "arrivals-stream")
    out = dataset_arrivals_job(spark, base_dir, table_stream(spark, base_dir, "vector_points"), out_dir)
    return out.all().groupBy("dataset_id", "day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_rows", "n_repeated", "n_clean", "n_invalid", "n_late")]
    )


# Raw lines.

POINTS_SCHEMA = "dataset_id bigint, point_id bigint, dims int, vec array<double>"
QUARANTINE_SCHEMA = "line_id bigint, dataset_id bigint, file_name string, line_no bigint, reason string, value string"
IDENTITY_SCHEMA = "dataset_id bigint, file_name string, line_no bigint"
DIMS_SCHEMA = "dataset_id bigint, dims int"


def ingest_lines_job(spark: SparkSession, base_dir: str, stream: DataFrame, out_dir: str) -> tuple[BatchTable, BatchTable]:
    sets = read_table(spark, base_dir, "vector_sets").select("dataset_id", F.col("dims").cast("int").alias("_declared")).persist()
    seen = BatchTable(spark, f"{out_dir}/seen", IDENTITY_SCHEMA)
    learned = BatchTable(spark, f"{out_dir}/dims", DIMS_SCHEMA)
    points = BatchTable(spark, f"{out_dir}/points", POINTS_SCHEMA)
    quarantine = BatchTable(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.join(seen.before(batch_id), ["dataset_id", "file_name", "line_no"], "left_anti")
        kept = line_source.kept_lines(fresh).withColumn("_p", line_source.parse_column("value")).persist()
        known = learned.latest_before(batch_id)
        firsts = (
            kept.filter(F.col("_p.finite"))
            .groupBy("dataset_id")
            .agg(F.min(F.struct("loaded_at", "line_id", F.col("_p.n_values").alias("n"))).alias("_f"))
            .select("dataset_id", F.col("_f.n").cast("int").alias("dims"))
            .join(known, "dataset_id", "left_anti")
        )
        dims_now = known.unionByName(firsts)
        c = kept.join(sets, "dataset_id", "left").join(dims_now.withColumnRenamed("dims", "_first"), "dataset_id", "left")
        c = c.withColumn("dims", F.coalesce("_declared", "_first"))
        reason = (
            F.when(~F.col("_p.ok"), F.lit("format"))
            .when(~F.col("_p.finite"), F.lit("non_finite"))
            .when(F.col("dims").isNull() | (F.col("_p.n_values") != F.col("dims")), F.lit("ragged"))
        )
        c = c.withColumn("reason", reason)
        points.write(
            c.filter(F.col("reason").isNull()).select("dataset_id", F.col("line_id").alias("point_id"), F.col("dims").cast("int"), F.col("_p.vec").alias("vec")),
            batch_id,
        )
        quarantine.write(c.filter(F.col("reason").isNotNull()).select("line_id", "dataset_id", "file_name", "line_no", "reason", "value"), batch_id)
        learned.write(dims_now, batch_id)
        seen.write(kept.select("dataset_id", "file_name", "line_no"), batch_id)
        kept.unpersist()

    _run(stream, handle, f"{out_dir}/_checkpoint")
    return points, quarantine


def stream_ingest_vector_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = scratch_dir(spark, "lines-stream")
    points, _ = ingest_lines_job(spark, base_dir, table_stream(spark, base_dir, "vector_lines"), out_dir)
    return points.all()
