"""Raw text vectors: strict parsing, re-delivery removal, validation and text files.

A line holds decimal numbers separated by single U+0020 spaces; trailing
spaces are allowed.  A token is an optional sign, digits with an optional
fraction (or a leading-dot fraction), an optional exponent and an optional
d/D/f/F type suffix.  The exact tokens NaN, Infinity, +Infinity and -Infinity
parse but are not finite.  Nothing is case-folded or Unicode-normalised.

A data set's dimension is its declared ``vector_sets.dims``, or, when that is
null, the most common length among its lines that pass format and
finiteness (the smaller length on ties).  Checks run in the order format,
non_finite, ragged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kstable.functions.vectors import normalized_vector
from kstable.session import completed_folders, stored

# One decimal token: sign, digits with optional fraction, exponent, type suffix.
DECIMAL_TOKEN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\z"

# Tokens that parse to NaN or an infinity, exactly as written.
NON_FINITE_TOKENS = ("NaN", "Infinity", "+Infinity", "-Infinity")

LINE_SCHEMA = "value string"


def tokens(value: str | Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.split(F.regexp_replace(v, r" +\z", ""), " ", -1)


def _token_value(t: Column) -> Column:
    return (
        F.when(t == "NaN", F.lit(float("nan")))
        .when((t == "Infinity") | (t == "+Infinity"), F.lit(float("inf")))
        .when(t == "-Infinity", F.lit(float("-inf")))
        .otherwise(t.try_cast("double"))
    )


def parse_column(value: str | Column) -> Column:
    """``struct(ok, finite, n_values, vec)`` for one text line.

    ``ok`` is false when a token is not a number; ``vec`` and ``n_values`` are
    then null.  NaN and infinities are kept in ``vec`` and make ``finite`` false.
    """
    toks = tokens(value)
    special = F.array(*[F.lit(s) for s in NON_FINITE_TOKENS])
    ok = F.forall(toks, lambda t: t.rlike(DECIMAL_TOKEN) | F.array_contains(special, t))
    finite = ~F.exists(toks, lambda t: F.array_contains(special, t))
    vec = F.when(ok, F.transform(toks, _token_value))
    return F.struct(
        ok.alias("ok"),
        (ok & finite).alias("finite"),
        F.when(ok, F.size(toks)).alias("n_values"),
        vec.alias("vec"),
    )


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Every line parsed: line_id, vec (null on a format error), n_values, error."""
    p = lines.select("line_id", parse_column("value").alias("_p"))
    return p.select(
        "line_id",
        F.col("_p.vec").alias("vec"),
        F.col("_p.n_values").cast("int").alias("n_values"),
        F.when(~F.col("_p.ok"), F.lit("format")).alias("error"),
    )


def kept_lines(lines: DataFrame) -> DataFrame:
    """One copy per (dataset_id, file_name, line_no): the earliest loaded_at, then smallest line_id.

    An aggregate (not a window), so partial aggregation bounds the rows any
    task sees even when one line is delivered very many times.
    """
    best = lines.groupBy("dataset_id", "file_name", "line_no").agg(
        F.min(F.struct("loaded_at", "line_id", "value")).alias("_w")
    )
    return best.select(
        "dataset_id",
        "file_name",
        "line_no",
        F.col("_w.line_id").alias("line_id"),
        F.col("_w.value").alias("value"),
        F.col("_w.loaded_at").alias("loaded_at"),
    )


def mode_length(df: DataFrame, group_col: str, length_col: str, out_col: str = "dims") -> DataFrame:
    """Most common length per group, the smaller on ties."""
    counts = df.groupBy(group_col, length_col).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(group_col).agg(F.min(F.struct((-F.col("_c")).alias("nc"), F.col(length_col).alias("len"))).alias("_b"))
    return best.select(group_col, F.col("_b.len").cast("int").alias(out_col))


def classify_lines(kept: DataFrame, sets: DataFrame) -> DataFrame:
    """Kept lines with parsed ``vec``, ``n_values``, the data set's ``dims`` and
    ``reason`` (null for a passing line, else 'format', 'non_finite' or 'ragged')."""
    parsed = kept.withColumn("_p", parse_column("value"))
    passing = parsed.filter(F.col("_p.finite")).select("dataset_id", F.col("_p.n_values").alias("_len"))
    modes = mode_length(passing, "dataset_id", "_len", "_mode")
    declared = sets.select("dataset_id", F.col("dims").cast("int").alias("declared_dims"))
    out = (
        # Shuffled, all lines of a data set would meet its one row in the same task.
        parsed.join(F.broadcast(declared), "dataset_id", "left")
        .join(F.broadcast(modes), "dataset_id", "left")
        .withColumn("dims", F.coalesce(F.col("declared_dims"), F.col("_mode")))
    )
    reason = (
        F.when(~F.col("_p.ok"), F.lit("format"))
        .when(~F.col("_p.finite"), F.lit("non_finite"))
        .when(F.col("dims").isNull() | (F.col("_p.n_values") != F.col("dims")), F.lit("ragged"))
    )
    return out.select(
        *[c for c in kept.columns],
        F.col("_p.vec").alias("vec"),
        F.col("_p.n_values").alias("n_values"),
        "dims",
        "declared_dims",
        reason.alias("reason"),
    )


def ingest_vector_lines(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """Passing kept lines as points: dataset_id, point_id (= line_id), dims, vec."""
    c = classify_lines(kept_lines(lines), sets)
    return c.filter(F.col("reason").isNull()).select(
        "dataset_id", F.col("line_id").alias("point_id"), F.col("dims").cast("int").alias("dims"), "vec"
    )


def quarantine_vector_lines(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """Failing kept lines with their reason and the raw value."""
    c = classify_lines(kept_lines(lines), sets)
    return c.filter(F.col("reason").isNotNull()).select(
        "line_id", "dataset_id", "file_name", "line_no", "reason", "value"
    )


def dataset_ingest_report(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """Per data set: raw lines, re-deliveries, points, rejections by reason, distinct vectors."""
    raw = lines.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    c = classify_lines(kept_lines(lines), sets)
    per = c.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("_kept"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("n_points"),
        F.sum(F.when(F.col("reason") == "format", 1).otherwise(0)).alias("n_format"),
        F.sum(F.when(F.col("reason") == "non_finite", 1).otherwise(0)).alias("n_non_finite"),
        F.sum(F.when(F.col("reason") == "ragged", 1).otherwise(0)).alias("n_ragged"),
        F.max("dims").alias("dims"),
    )
    distinct_vecs = (
        c.filter(F.col("reason").isNull())
        .select("dataset_id", normalized_vector("vec").alias("_v"))
        .distinct()
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("n_distinct_vectors"))
    )
    ids = sets.select("dataset_id").unionByName(lines.select("dataset_id")).distinct()
    declared = sets.select("dataset_id", F.col("dims").cast("int").alias("declared_dims"))
    modes_only = c.select("dataset_id", "dims").filter(F.col("dims").isNotNull()).groupBy("dataset_id").agg(F.max("dims").alias("_d"))
    out = (
        ids.join(raw, "dataset_id", "left")
        .join(per, "dataset_id", "left")
        .join(distinct_vecs, "dataset_id", "left")
        .join(declared, "dataset_id", "left")
        .join(modes_only, "dataset_id", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "dataset_id",
        F.coalesce("n_lines", zero).alias("n_lines"),
        (F.coalesce("n_lines", zero) - F.coalesce("_kept", zero)).alias("n_redelivered"),
        F.coalesce(F.col("n_points").cast("long"), zero).alias("n_points"),
        F.coalesce(F.col("n_format").cast("long"), zero).alias("n_format"),
        F.coalesce(F.col("n_non_finite").cast("long"), zero).alias("n_non_finite"),
        F.coalesce(F.col("n_ragged").cast("long"), zero).alias("n_ragged"),
        F.coalesce(F.col("declared_dims"), F.col("_d")).cast("int").alias("dims"),
        "declared_dims",
        F.coalesce("n_distinct_vectors", zero).alias("n_distinct_vectors"),
        "first_loaded",
        "last_loaded",
    )


def write_ingest(lines: DataFrame, sets: DataFrame, out_dir: str) -> dict[str, str]:
    """Write ``points`` (partitioned by data set) and ``quarantine`` under ``out_dir``.

    Both tables are replaced as a whole, so a rerun or a restart after a stop
    leaves each point exactly once.
    """
    c = classify_lines(kept_lines(lines), sets).persist()
    points_path = f"{out_dir.rstrip('/')}/points"
    quarantine_path = f"{out_dir.rstrip('/')}/quarantine"
    (
        c.filter(F.col("reason").isNull())
        .select("dataset_id", F.col("line_id").alias("point_id"), F.col("dims").cast("int").alias("dims"), "vec")
        .write.mode("overwrite")
        .partitionBy("dataset_id")
        .parquet(points_path)
    )
    (
        c.filter(F.col("reason").isNotNull())
        .select("line_id", "dataset_id", "file_name", "line_no", "reason", "value")
        .write.mode("overwrite")
        .parquet(quarantine_path)
    )
    c.unpersist()
    return {"points": points_path, "quarantine": quarantine_path}


def judge_files(classified: DataFrame) -> DataFrame:
    """One row per file: dataset_id, file_name, n_lines, loaded, bad_line_no, reason.

    ``classified`` comes from ``classify_lines``.  A file loads if all its lines pass; else
    the first line that doesn't is named, with its reason.
    """
    bad = F.min(F.when(F.col("reason").isNotNull(), F.struct(F.col("line_no").alias("bad_line_no"), "reason")))
    files = classified.groupBy("dataset_id", "file_name").agg(F.count("*").alias("n_lines"), bad.alias("bad"))
    return files.select("dataset_id", "file_name", "n_lines", F.isnull("bad").alias("loaded"), "bad.*")


def load_whole_files(lines: DataFrame, sets: DataFrame, out_dir: str) -> DataFrame:
    """Load the points of those files whose lines can all be used; returns ``judge_files``.

    Each call adds its points below ``out_dir`` and publishes them in one step by writing the
    verdict on its files last.  ``loaded_points`` reads what was published, so it never
    sees part of a file, nor anything of a call that stopped.
    """
    classified = stored(classify_lines(kept_lines(lines), sets), "classified-lines")
    files = stored(judge_files(classified), "files")
    load = f"load={uuid.uuid4().hex}"
    passed = files.where("loaded").select(*(F.col(c).alias(f"_{c}") for c in ("dataset_id", "file_name")))
    of_passed = F.expr("dataset_id = _dataset_id AND file_name = _file_name")
    points = classified.join(passed, of_passed, "left_semi")
    points.select("dataset_id", "file_name", "line_no", F.col("line_id").alias("point_id"), "vec").write.parquet(f"{out_dir.rstrip('/')}/points/{load}")
    files.write.parquet(f"{out_dir.rstrip('/')}/files/{load}")
    return files


def loaded_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """Points that ``load_whole_files`` published: dataset_id, file_name, line_no, point_id, vec."""
    root = out_dir.rstrip("/")
    loads = completed_folders(spark, f"{root}/files", "load=")
    schema = "dataset_id bigint, file_name string, line_no bigint, point_id bigint, vec array<double>"
    return spark.read.schema(schema).parquet(*(f"{root}/points/{load}" for load in loads)) if loads else spark.createDataFrame([], schema)


def _file_folder(dataset_id: Column, file_name: Column) -> Column:
    return F.sha2(F.concat_ws("\u0000", dataset_id.cast("string"), file_name), 256)


def write_vector_files(lines: DataFrame, out_dir: str) -> str:
    """Write each (dataset_id, file_name)'s kept lines as a text file in line_no order.

    A file is the folder ``file=<sha256 of its identity>``: Spark writes it as
    ordered part files (range partitioning keeps every part in line order and
    lets a very large file be written by many tasks).  A ``manifest`` table
    maps folders back to (dataset_id, file_name).  Returns the text root.
    """
    root = out_dir.rstrip("/")
    kept = kept_lines(lines).withColumn("file", _file_folder(F.col("dataset_id"), F.col("file_name")))
    kept.select("file", "dataset_id", "file_name").distinct().write.mode("overwrite").parquet(f"{root}/manifest")
    n_parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        kept.select("file", "line_no", "value")
        .repartitionByRange(n_parts, "file", "line_no")
        .sortWithinPartitions("file", "line_no")
        .select("file", "value")
        .write.mode("overwrite")
        .partitionBy("file")
        .option("lineSep", "\n")
        .text(f"{root}/text")
    )
    return root


def read_vector_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder written by ``write_vector_files``: dataset_id, file_name, line_no, value.

    The text is read with a fixed one-column schema; a line's number is its
    position in its file, rebuilt from the part file, the split offset and the
    row's place within its split.
    """
    text = (
        spark.read.schema(LINE_SCHEMA)
        .option("lineSep", "\n")
        .text(f"{root}/text")
        .select(
            "value",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .withColumn("file", F.regexp_extract("_path", r"/file=([0-9a-f]+)/", 1))
        .withColumn("_part", F.regexp_extract("_path", r"/part-([0-9]+)-[^/]*$", 1).cast("long"))
    )
    splits = text.groupBy("file", "_part", "_path", "_start").agg(
        F.min("_mid").alias("_m0"), F.count(F.lit(1)).alias("_c")
    )
    before = Window.partitionBy("file").orderBy("_part", "_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    manifest = spark.read.parquet(f"{root}/manifest")
    # A few small rows for each file: shuffled, all lines of a large one would meet them in the same task.
    known = F.broadcast(splits.drop("_c").join(manifest, "file"))
    located = text.join(known, ["file", "_part", "_path", "_start"]).withColumn("line_no", F.col("_off") + F.col("_mid") - F.col("_m0") + 1)
    return located.select("dataset_id", "file_name", "line_no", "value")


def read_vector_files_points(spark: SparkSession, root: str, sets: DataFrame) -> DataFrame:
    """Points from text files: dataset_id, file_name, line_no, vec, with ingest's checks."""
    read = read_vector_files(spark, root).withColumn("line_id", F.lit(None).cast("long")).withColumn(
        "loaded_at", F.lit(None).cast("timestamp")
    )
    c = classify_lines(read, sets)
    return c.filter(F.col("reason").isNull()).select("dataset_id", "file_name", "line_no", "vec")


def read_vector_files_quarantine(spark: SparkSession, root: str, sets: DataFrame) -> DataFrame:
    read = read_vector_files(spark, root).withColumn("line_id", F.lit(None).cast("long")).withColumn(
        "loaded_at", F.lit(None).cast("timestamp")
    )
    c = classify_lines(read, sets)
    return c.filter(F.col("reason").isNotNull()).select("dataset_id", "file_name", "line_no", "reason", "value")
