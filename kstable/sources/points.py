"""The typed vector feed ``vector_points``: de-duplication and validation.

Rows with the same point_id are deliveries of one point; the first arrival
counts.  A vector is valid when it is not null, not empty, holds no null, NaN
or infinite element, and its length equals the data set's dimension: the
declared ``vector_sets.dims``, or when null the most common length among the
data set's otherwise valid vectors (the smaller on ties).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kstable.functions.vectors import is_finite_vector, normalized_vector
from kstable.sources.lines import mode_length

POINT_COLS = ["point_id", "dataset_id", "vec", "event_time", "arrival_time", "source"]


def first_deliveries(points: DataFrame) -> DataFrame:
    """One row per point_id: its earliest arrival (an aggregate, so repeats never pile up in one task)."""
    best = points.groupBy("point_id").agg(
        F.min(F.struct("arrival_time", "event_time", "dataset_id", "source", "vec")).alias("_w")
    )
    return best.select(
        "point_id",
        F.col("_w.dataset_id").alias("dataset_id"),
        F.col("_w.vec").alias("vec"),
        F.col("_w.event_time").alias("event_time"),
        F.col("_w.arrival_time").alias("arrival_time"),
        F.col("_w.source").alias("source"),
    )


def classify_points(points: DataFrame, sets: DataFrame) -> DataFrame:
    """First deliveries with ``dims`` and ``reason`` (null, or null_vector, empty, non_finite, ragged)."""
    first = first_deliveries(points)
    base_ok = F.col("vec").isNotNull() & (F.size("vec") > 0) & is_finite_vector("vec")
    lengths = first.filter(base_ok).select("dataset_id", F.size("vec").alias("_len"))
    modes = mode_length(lengths, "dataset_id", "_len", "_mode")
    declared = sets.select("dataset_id", F.col("dims").cast("int").alias("_declared"))
    out = (
        first.join(declared, "dataset_id", "left")
        .join(modes, "dataset_id", "left")
        .withColumn("dims", F.coalesce("_declared", "_mode"))
    )
    reason = (
        F.when(F.col("vec").isNull(), F.lit("null_vector"))
        .when(F.size("vec") == 0, F.lit("empty"))
        .when(~is_finite_vector("vec"), F.lit("non_finite"))
        .when(F.col("dims").isNull() | (F.size("vec") != F.col("dims")), F.lit("ragged"))
    )
    return out.withColumn("reason", reason).drop("_declared", "_mode")


def clean_vector_points(points: DataFrame, sets: DataFrame) -> DataFrame:
    """One row per valid point: point_id, dataset_id, vec, event_time, arrival_time."""
    c = classify_points(points, sets)
    return c.filter(F.col("reason").isNull()).select("point_id", "dataset_id", "vec", "event_time", "arrival_time")


def clean_points(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Clean points in the operator layout: dataset_id, id, vec, dims."""
    return clean_vector_points(points, sets).select(
        "dataset_id", F.col("point_id").alias("id"), "vec", F.size("vec").alias("dims")
    )


def write_clean_points(points: DataFrame, sets: DataFrame, out_dir: str) -> dict[str, str]:
    """Write clean points partitioned by data set and invalid points with their reason."""
    c = classify_points(points, sets).persist()
    clean_path = f"{out_dir.rstrip('/')}/clean"
    quarantine_path = f"{out_dir.rstrip('/')}/quarantine"
    (
        c.filter(F.col("reason").isNull())
        .select("point_id", "dataset_id", "vec", "event_time", "arrival_time")
        .write.mode("overwrite")
        .partitionBy("dataset_id")
        .parquet(clean_path)
    )
    c.filter(F.col("reason").isNotNull()).select(*POINT_COLS, "reason").write.mode("overwrite").parquet(quarantine_path)
    c.unpersist()
    return {"clean": clean_path, "quarantine": quarantine_path}


def delay_hours(arrival: str = "arrival_time", event: str = "event_time"):
    return (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event))) / F.lit(3.6e9)


def late_points_report(points: DataFrame, min_hours: float = 48.0) -> DataFrame:
    """Points that arrived more than ``min_hours`` after they were measured."""
    first = first_deliveries(points)
    return first.withColumn("delay_hours", delay_hours()).filter(F.col("delay_hours") > min_hours).select(
        "point_id", "dataset_id", "event_time", "arrival_time", "delay_hours"
    )


def point_count(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Per data set with clean points: n, n_pairs = n(n-1)/2 and the common dimension."""
    clean = clean_vector_points(points, sets)
    return clean.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).cast("int").alias("dims")
    ).select("dataset_id", "n", (F.col("n") * (F.col("n") - 1) / 2).cast("long").alias("n_pairs"), "dims")


def duplicate_vectors(points: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups of two or more distinct clean points of a data set with the same vector."""
    clean = clean_vector_points(points, sets).select("dataset_id", "point_id", normalized_vector("vec").alias("_v"))
    groups = clean.groupBy("dataset_id", "_v").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("point_id").alias("first_point_id"),
        F.sort_array(F.collect_list("point_id")).alias("point_ids"),
    )
    return groups.filter(F.col("n_points") >= 2).select("dataset_id", "first_point_id", "n_points", "point_ids")


def subtract_vectors(clean: DataFrame, text_points: DataFrame) -> DataFrame:
    """Clean points whose vector has no equal among the text points of the same data set.

    An anti-join on (dataset_id, vector): duplicates on the left are kept.
    """
    left = clean.select("point_id", "dataset_id", normalized_vector("vec").alias("_v"))
    right = text_points.select("dataset_id", normalized_vector("vec").alias("_v")).distinct()
    return left.join(right, ["dataset_id", "_v"], "left_anti").select("point_id", "dataset_id")
