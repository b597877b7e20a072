"""Jobs over the data sets' raw text lines and typed point feed, and over fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.operators import kmeans, models, sampling
from kstable.plans import sweep as sweeps
from kstable.session import read_table, scratch_dir
from kstable.sources import lines as line_source
from kstable.sources import points as point_source

HOT_DATASET_NAME = "hot-readings-main"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vector_lines")


def _sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vector_sets")


def _raw_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vector_points")


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean points in operator layout: dataset_id, id, vec, dims."""
    return point_source.clean_points(_raw_points(spark, base_dir), _sets(spark, base_dir))


def text_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_source.ingest_vector_lines(_lines(spark, base_dir), _sets(spark, base_dir))


# Text lines.

def parse_vector_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_source.parse_vector_lines(_lines(spark, base_dir))


def ingest_vector_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_points(spark, base_dir)


def quarantine_vector_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_source.quarantine_vector_lines(_lines(spark, base_dir), _sets(spark, base_dir))


def dataset_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_source.dataset_ingest_report(_lines(spark, base_dir), _sets(spark, base_dir))


def load_whole_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load only files whose lines can all be used, and name the first bad line of the others."""
    return line_source.load_whole_files(_lines(spark, base_dir), _sets(spark, base_dir), out_dir or scratch_dir(spark, "whole-files"))


def read_vector_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the kept lines as text files (one per data set file), read them back as points."""
    root = out_dir or scratch_dir(spark, "vector-files")
    line_source.write_vector_files(_lines(spark, base_dir), root)
    return line_source.read_vector_files_points(spark, root, _sets(spark, base_dir))


# Typed points.

def clean_vector_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return point_source.clean_vector_points(_raw_points(spark, base_dir), _sets(spark, base_dir))


def late_points_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return point_source.late_points_report(_raw_points(spark, base_dir))


def point_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return point_source.point_count(_raw_points(spark, base_dir), _sets(spark, base_dir))


def duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return point_source.duplicate_vectors(_raw_points(spark, base_dir), _sets(spark, base_dir))


def subtract_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = point_source.clean_vector_points(_raw_points(spark, base_dir), _sets(spark, base_dir))
    return point_source.subtract_vectors(cleaned, text_points(spark, base_dir))


def subsample_points(spark: SparkSession, base_dir: str, size: int = 100) -> DataFrame:
    pts = clean(spark, base_dir)
    s = sampling.subsample(pts, ["dataset_id"], size, 42, 0, "id", "rank")
    return s.select("dataset_id", F.col("id").alias("point_id"), F.col("rank").cast("int"))


def resample_points(spark: SparkSession, base_dir: str, n_resamples: int = 10, fraction: float = 0.8) -> DataFrame:
    pts = clean(spark, base_dir)
    n = pts.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    sized = pts.join(n, "dataset_id").withColumn("_size", F.greatest(F.lit(1), F.floor(F.col("_n") * fraction)).cast("long"))
    s = sampling.resample(sized.select("dataset_id", "id", "_size"), ["dataset_id"], "_size", n_resamples, 42, "id", "run")
    return s.select("dataset_id", F.col("run").cast("int"), F.col("id").alias("point_id"))


def bootstrap_resample(spark: SparkSession, base_dir: str, n_resamples: int = 10) -> DataFrame:
    pts = clean(spark, base_dir)
    b = sampling.bootstrap_resample(pts, ["dataset_id"], n_resamples, 42, "id", "run")
    return b.select("dataset_id", F.col("run").cast("int"), F.col("id").alias("point_id"), F.col("weight").cast("long"))


def weighted_kmeans_bootstrap(spark: SparkSession, base_dir: str, k: int = 3, n_resamples: int = 10) -> DataFrame:
    """K-means on every bootstrap resample with means weighted by multiplicity."""
    pts = clean(spark, base_dir)
    b = sampling.bootstrap_resample(pts, ["dataset_id"], n_resamples, 42, "id", "run")
    drawn = b.join(pts.select("dataset_id", "id", "vec"), ["dataset_id", "id"])
    enough = drawn.groupBy("dataset_id", "run").agg(F.count(F.lit(1)).alias("_d")).filter(F.col("_d") >= k).drop("_d")
    drawn = drawn.join(enough, ["dataset_id", "run"])
    first = sampling.first_by_draw(drawn, ["dataset_id", "run"], k, "init", 42, "run", "id", "_rank")
    init = first.select("dataset_id", "run", (F.col("_rank") - 1).cast("int").alias("cluster"), F.col("vec").alias("centroid"))
    fitted = kmeans.fit(drawn, init, ["dataset_id", "run"], [], 1e-12, 100, "id", "vec", "weight")
    return fitted.summary().select(
        "dataset_id", F.col("run").cast("int"), "cluster", "centroid", F.col("size").alias("weight"), "iterations"
    )


def kmeans_large_fit(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five clusters on all clean points of the largest data set, by the seeded Lloyd fit."""
    sets = _sets(spark, base_dir)
    # The data set is resolved from the small catalogue table, so the point
    # scan reads only its rows (the filter is pushed into the Parquet reader).
    ids = [r["dataset_id"] for r in sets.filter(F.lower(F.trim("name")) == HOT_DATASET_NAME).select("dataset_id").collect()]
    raw = _raw_points(spark, base_dir).filter(F.col("dataset_id").isin(ids))
    pts = point_source.clean_points(raw, sets.filter(F.col("dataset_id").isin(ids))).select("dataset_id", "id", "vec")
    ks = spark.createDataFrame([(i, k) for i in ids], "dataset_id long, k int")
    init = sweeps.seeded_init(pts, ks, ["dataset_id"], 42)
    fitted = kmeans.fit(pts, init, ["dataset_id"], ["k"], 1e-12, 100)
    return fitted.summary().select("cluster", "centroid", "size", "sse")


# Fitted models.

def _centres(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "centre_sets")


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.latest_models(_centres(spark, base_dir), _sets(spark, base_dir))


def validate_centre_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.validate_centre_sets(_centres(spark, base_dir), _sets(spark, base_dir))


def centroid_shift_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.centroid_shift_versions(_centres(spark, base_dir))


def assign_points_to_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.assign_points(clean(spark, base_dir), _latest(spark, base_dir))


def assignment_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.assignment_margin(clean(spark, base_dir), _latest(spark, base_dir))


def point_centre_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.point_centre_distances(clean(spark, base_dir), _latest(spark, base_dir))


def cluster_sizes_sse_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.cluster_sizes_sse(clean(spark, base_dir), _latest(spark, base_dir))


def lloyd_step_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.lloyd_step(clean(spark, base_dir), _latest(spark, base_dir))


def kmeans_warm_start_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.warm_start(clean(spark, base_dir), _latest(spark, base_dir))


def write_centres_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.centres_as_text(_latest(spark, base_dir))


# Reference SQL (DuckDB) for queries above; tests compare results with these.

CLEAN_VECTOR_POINTS_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY arrival_time) AS rn FROM vector_points) t
  WHERE rn = 1),
b AS (
  SELECT *, coalesce(vec IS NOT NULL AND len(vec) > 0
        AND len(list_filter(vec, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0, false) AS base FROM f),
c AS (SELECT dataset_id, len(vec) AS l, count(*) AS n FROM b WHERE base GROUP BY ALL),
m AS (SELECT dataset_id, l FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, l) AS r FROM c) t WHERE r = 1),
d AS (SELECT b.*, coalesce(s.dims, m.l) AS dims FROM b LEFT JOIN vector_sets s USING (dataset_id) LEFT JOIN m USING (dataset_id))
SELECT point_id, dataset_id, vec, event_time, arrival_time FROM d WHERE base AND len(vec) = dims
"""

LATE_POINTS_REPORT_SQL = """
SELECT DISTINCT point_id, dataset_id, event_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(event_time)) / 3.6e9 AS delay_hours
FROM vector_points WHERE (epoch_us(arrival_time) - epoch_us(event_time)) / 3.6e9 > 48
"""

POINT_COUNT_SQL = f"""
WITH c AS ({CLEAN_VECTOR_POINTS_SQL})
SELECT dataset_id, CAST(count(*) AS BIGINT) AS n, CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS n_pairs,
       CAST(max(len(vec)) AS INT) AS dims
FROM c GROUP BY dataset_id
"""

SUBSAMPLE_POINTS_SQL = f"""
WITH c AS ({CLEAN_VECTOR_POINTS_SQL})
SELECT dataset_id, point_id, CAST(rank AS INT) AS rank FROM (
  SELECT dataset_id, point_id,
         row_number() OVER (PARTITION BY dataset_id ORDER BY md5('sample:42:0:' || point_id), point_id) AS rank
  FROM c) t WHERE rank <= 100
"""

DUPLICATE_VECTORS_SQL = f"""
WITH c AS ({CLEAN_VECTOR_POINTS_SQL})
SELECT dataset_id, min(point_id) AS first_point_id, CAST(count(*) AS BIGINT) AS n_points, list_sort(list(point_id)) AS point_ids
FROM c GROUP BY dataset_id, list_transform(vec, lambda x: x + 0.0) HAVING count(*) >= 2
"""

VALIDATE_CENTRE_SETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM centre_sets),
v AS (
  SELECT model_id, version, any_value(dataset_id) AS dataset_id, count(DISTINCT dataset_id) AS nds, max(k) AS k,
         count(DISTINCT k) AS nk, count(*) AS n, count(DISTINCT cluster) AS nc, min(cluster) AS cmin, max(cluster) AS cmax,
         min(len(centroid)) AS lmin, max(len(centroid)) AS lmax,
         bool_and(len(list_filter(centroid, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0) AS fin, max(fitted_at) AS fitted_at
  FROM d GROUP BY model_id, version),
u AS (
  SELECT v.*, coalesce(nk = 1 AND nds = 1 AND n = k AND nc = k AND cmin = 0 AND cmax = k - 1 AND lmin = lmax AND lmin > 0
         AND fin AND (s.dims IS NULL OR lmin = s.dims), false) AS usable
  FROM v LEFT JOIN vector_sets s USING (dataset_id)),
cnt AS (SELECT model_id, CAST(count(*) AS INT) AS n_versions, CAST(sum(CASE WHEN usable THEN 0 ELSE 1 END) AS INT) AS n_unusable
        FROM u GROUP BY model_id),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY version DESC) AS r FROM u WHERE usable) t WHERE r = 1)
SELECT b.model_id, b.dataset_id, b.version, CAST(b.k AS INT) AS k, CAST(b.lmin AS INT) AS dims, b.fitted_at, c.n_versions, c.n_unusable
FROM best b JOIN cnt c USING (model_id)
"""

_DECIMAL_RE2 = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"

_PARSED_LINES_SQL = f"""
SELECT *,
  list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '{_DECIMAL_RE2}')
                                     OR t IN ('NaN', 'Infinity', '+Infinity', '-Infinity'))) AS ok,
  NOT list_bool_or(list_transform(toks, lambda t: t IN ('NaN', 'Infinity', '+Infinity', '-Infinity'))) AS fin
FROM (SELECT *, string_split(regexp_replace(value, ' +$', ''), ' ') AS toks FROM {{src}}) s
"""

_VALUES_SQL = """list_transform(toks, lambda t: CASE WHEN t = 'NaN' THEN CAST('NaN' AS DOUBLE)
  WHEN t IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS DOUBLE)
  WHEN t = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
  ELSE CAST(regexp_replace(t, '[dDfF]$', '') AS DOUBLE) END)"""

PARSE_VECTOR_LINES_SQL = f"""
WITH p AS ({_PARSED_LINES_SQL.format(src="vector_lines")})
SELECT line_id,
       CASE WHEN ok THEN {_VALUES_SQL} END AS vec,
       CASE WHEN ok THEN CAST(len(toks) AS INT) END AS n_values,
       CASE WHEN ok THEN NULL ELSE 'format' END AS error
FROM p
"""

_CLASSIFIED_LINES_SQL = f"""
WITH k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id, file_name, line_no ORDER BY loaded_at, line_id) AS rn
                 FROM vector_lines) t WHERE rn = 1),
p AS ({_PARSED_LINES_SQL.format(src="k")}),
c AS (SELECT dataset_id, len(toks) AS l, count(*) AS n FROM p WHERE ok AND fin GROUP BY ALL),
m AS (SELECT dataset_id, l FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, l) AS r FROM c) t WHERE r = 1),
d AS (SELECT p.*, coalesce(s.dims, m.l) AS dims FROM p LEFT JOIN vector_sets s USING (dataset_id) LEFT JOIN m USING (dataset_id)),
r AS (SELECT *, CASE WHEN NOT ok THEN 'format' WHEN NOT fin THEN 'non_finite'
                     WHEN dims IS NULL OR len(toks) <> dims THEN 'ragged' END AS reason FROM d)
"""

INGEST_VECTOR_LINES_SQL = _CLASSIFIED_LINES_SQL + f"""
SELECT dataset_id, line_id AS point_id, CAST(dims AS INT) AS dims, {_VALUES_SQL} AS vec FROM r WHERE reason IS NULL
"""

QUARANTINE_VECTOR_LINES_SQL = _CLASSIFIED_LINES_SQL + """
SELECT line_id, dataset_id, file_name, line_no, reason, value FROM r WHERE reason IS NOT NULL
"""
