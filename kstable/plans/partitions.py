"""Consensus from outside clustering runs stored in ``partitions``.

Labels are the current, de-duplicated labels (``current_labels``): per
(dataset_id, k, run, point_id) the label with the latest labelled_at wins (the
larger cluster on equal times, null lowest); unassigned winners and points
unknown to ``vector_points`` are dropped.  A run's sample is the set of points
labelled in it; H is the number of distinct runs of a (dataset_id, k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.operators import consensus, kmeans, pair_blocks, selection
from kstable.plans import sweep as sweeps
from kstable.session import read_table
from kstable.sources import points as point_source

GROUP = ["dataset_id", "k"]


def latest_labels(partitions: DataFrame) -> DataFrame:
    """Winner per (dataset_id, k, run, point_id): cluster and labelled_at, null cluster kept."""
    best = partitions.groupBy("dataset_id", "k", "run", "point_id").agg(
        F.max(F.struct("labelled_at", "cluster")).alias("_w")
    )
    return best.select(
        "dataset_id", "k", "run", "point_id", F.col("_w.cluster").alias("cluster"), F.col("_w.labelled_at").alias("labelled_at")
    )


def current_labels(partitions: DataFrame, points: DataFrame) -> DataFrame:
    known = points.select("point_id").distinct()
    return (
        latest_labels(partitions)
        .filter(F.col("cluster").isNotNull())
        .join(known, "point_id", "left_semi")
        .select("dataset_id", "k", "run", "point_id", "cluster")
    )


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_labels(read_table(spark, base_dir, "partitions"), read_table(spark, base_dir, "vector_points"))


def current_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _labels(spark, base_dir)


def cluster_members(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = _labels(spark, base_dir)
    return lab.groupBy("dataset_id", "k", "run", "cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list("point_id")).alias("point_ids")
    )


def label_history(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = _labels(spark, base_dir)
    return lab.groupBy("dataset_id", "k", "point_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("run").cast("int").alias("run"), F.col("cluster").cast("int").alias("cluster")))).alias("history"),
        F.count(F.lit(1)).cast("int").alias("n_runs"),
    )


def _runs(lab: DataFrame) -> DataFrame:
    return lab.groupBy(*GROUP).agg(F.countDistinct("run").alias("h"))


def inclusion_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = _labels(spark, base_dir)
    per = lab.groupBy("dataset_id", "k", "point_id").agg(F.count(F.lit(1)).alias("n_runs"))
    return per.join(_runs(lab), GROUP).select(
        "dataset_id", "k", "point_id", "n_runs", (F.col("n_runs") / F.col("h")).alias("frequency")
    )


def _clean_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = point_source.clean_vector_points(read_table(spark, base_dir, "vector_points"), read_table(spark, base_dir, "vector_sets"))
    return clean.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))


def _literal(lab: DataFrame, counts: DataFrame) -> DataFrame:
    per = lab.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_rows"), F.countDistinct("run").alias("_h"))
    out = per.join(counts, "dataset_id", "left")
    n = F.col("_n").cast("double")
    return out.select(
        *GROUP,
        F.when(n >= 2, (F.col("_rows") / F.col("_h")) / (n * (n - 1) / 2)).alias("literal_score"),
    )


def literal_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return _literal(_labels(spark, base_dir), _clean_counts(spark, base_dir))


def connectivity_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return consensus.connectivity_density(_labels(spark, base_dir), GROUP)


def connectivity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = _labels(spark, base_dir)
    return consensus.run_pairs(lab, GROUP, "run", "point_id", "cluster")


def _pair_counts(lab: DataFrame) -> DataFrame:
    return pair_blocks.pair_counts(lab, GROUP, "point_id")


def consensus_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = pair_blocks.cosampled_pairs(_labels(spark, base_dir), GROUP, "point_id")
    return pairs.select(*GROUP, "id_a", "id_b", "together", "cosampled", (F.col("together") / F.col("cosampled")).alias("consensus"))


def sample_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each run's points also labelled in the previous run (run 0: all)."""
    lab = _labels(spark, base_dir).select(*GROUP, "run", "point_id")
    sizes = lab.groupBy(*GROUP, "run").agg(F.count(F.lit(1)).alias("_s"))
    prev = lab.select(*GROUP, (F.col("run") + 1).alias("run"), "point_id")
    shared = lab.join(prev, [*GROUP, "run", "point_id"]).groupBy(*GROUP, "run").agg(F.count(F.lit(1)).alias("_shared"))
    out = sizes.join(shared, [*GROUP, "run"], "left")
    sh = F.when(F.col("run") == 0, F.col("_s")).otherwise(F.coalesce(F.col("_shared"), F.lit(0).cast("long")))
    return out.select(*GROUP, F.col("run").cast("int"), sh.alias("shared"), (sh / F.col("_s")).alias("overlap"))


def mean_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    s = consensus.consensus_scores(_pair_counts(_labels(spark, base_dir)), GROUP)
    return s.select(*GROUP, "pooled_consensus", "mean_consensus")


def cosampling_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = _labels(spark, base_dir)
    agg = consensus.pair_score_aggregates(_pair_counts(lab), GROUP)
    out = _runs(lab).join(agg, GROUP, "left")
    return out.select(
        *GROUP,
        "h",
        F.coalesce(F.col("n_pairs"), F.lit(0).cast("long")).alias("n_pairs"),
        (F.col("sum_cosampled") / F.col("n_pairs")).alias("mean_cosampled"),
        "min_cosampled",
        "max_cosampled",
        (F.col("n_once") / F.col("n_pairs")).alias("share_once"),
    )


def consensus_cdf(spark: SparkSession, base_dir: str) -> DataFrame:
    return consensus.consensus_cdf(_pair_counts(_labels(spark, base_dir)), GROUP)


def ambiguity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    s = consensus.consensus_scores(_pair_counts(_labels(spark, base_dir)), GROUP)
    return s.select(*GROUP, "n_pairs", "n_ambiguous", "ambiguity")


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = _labels(spark, base_dir)
    lit = _literal(lab, _clean_counts(spark, base_dir))
    s = consensus.consensus_scores(_pair_counts(lab), GROUP)
    return lit.join(s, GROUP, "left").select(*GROUP, "literal_score", "pooled_consensus", "mean_consensus", "ambiguity")


def consensus_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores(spark, base_dir)


def select_k(spark: SparkSession, base_dir: str) -> DataFrame:
    picks = selection.select_k(_scores(spark, base_dir), ["dataset_id"], "ambiguity")
    return picks.select("dataset_id", "k", F.col("score").alias("ambiguity"))


def select_k_all_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.select_k_all_rules(_scores(spark, base_dir), ["dataset_id"])


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return point_source.clean_points(read_table(spark, base_dir, "vector_points"), read_table(spark, base_dir, "vector_sets"))


def refit(spark: SparkSession, base_dir: str) -> kmeans.KMeansFit:
    """Refit each data set's clean points at the K chosen from its outside runs."""
    chosen = select_k(spark, base_dir).select("dataset_id", "k")
    pts = _clean(spark, base_dir).select("dataset_id", "id", "vec")
    n = pts.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    chosen = chosen.join(n, "dataset_id").filter(F.col("_n") >= F.col("k")).drop("_n")
    init = sweeps.seeded_init(pts, chosen, ["dataset_id"], 42)
    return kmeans.fit(pts, init, ["dataset_id"], ["k"], 1e-12, 100)


def consensus_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """The centres of ``refit``."""
    return refit(spark, base_dir).summary().select("dataset_id", "cluster", "k", "centroid", "size", "sse", "iterations", "converged")


def cluster_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean clean vector and size of every cluster of every outside run."""
    lab = _labels(spark, base_dir)
    pts = _clean(spark, base_dir).select(F.col("id").alias("point_id"), "vec")
    joined = lab.join(pts, "point_id")
    sizes = joined.groupBy(*GROUP, "run", "cluster").agg(F.count(F.lit(1)).alias("size"))
    dims = (
        joined.select(*GROUP, "run", "cluster", F.posexplode("vec").alias("_d", "_x"))
        .groupBy(*GROUP, "run", "cluster", "_d")
        .agg(F.avg("_x").alias("_m"))
        .groupBy(*GROUP, "run", "cluster")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("_d", "_m"))), lambda s: s["_m"]).alias("centroid"))
    )
    return sizes.join(dims, [*GROUP, "run", "cluster"]).select(
        *GROUP, F.col("run").cast("int"), F.col("cluster").cast("int"), "size", "centroid"
    )


# Reference SQL (DuckDB) for the queries above, written by brute force over
# per-run pairs; tests compare the DataFrame results with these.

CURRENT_LABELS_SQL = """
SELECT dataset_id, k, run, point_id, cluster FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, k, run, point_id
                               ORDER BY labelled_at DESC, cluster DESC NULLS LAST) AS rn
  FROM partitions) t
WHERE rn = 1 AND cluster IS NOT NULL AND point_id IN (SELECT point_id FROM vector_points)
"""

_PAIRS_SQL = f"""
WITH lab AS ({CURRENT_LABELS_SQL}),
pr AS (
  SELECT a.dataset_id, a.k, a.point_id AS id_a, b.point_id AS id_b, CAST(a.cluster = b.cluster AS INT) AS same
  FROM lab a JOIN lab b
    ON a.dataset_id = b.dataset_id AND a.k = b.k AND a.run = b.run AND a.point_id < b.point_id),
m AS (
  SELECT dataset_id, k, id_a, id_b, CAST(sum(same) AS BIGINT) AS together, CAST(count(*) AS BIGINT) AS cosampled
  FROM pr GROUP BY dataset_id, k, id_a, id_b)
"""

CONSENSUS_MATRIX_SQL = _PAIRS_SQL + """
SELECT dataset_id, k, id_a, id_b, together, cosampled, together / cosampled AS consensus FROM m
"""

AMBIGUITY_SCORE_SQL = _PAIRS_SQL + """
SELECT dataset_id, k, CAST(count(*) AS BIGINT) AS n_pairs,
       CAST(sum(CASE WHEN 10 * together > cosampled AND 10 * together < 9 * cosampled THEN 1 ELSE 0 END) AS BIGINT) AS n_ambiguous,
       sum(CASE WHEN 10 * together > cosampled AND 10 * together < 9 * cosampled THEN 1 ELSE 0 END) / count(*) AS ambiguity
FROM m GROUP BY dataset_id, k
"""

MEAN_CONSENSUS_SQL = _PAIRS_SQL + """
SELECT dataset_id, k, sum(together) / sum(cosampled) AS pooled_consensus, avg(together / cosampled) AS mean_consensus
FROM m GROUP BY dataset_id, k
"""

CONSENSUS_CDF_SQL = _PAIRS_SQL + """
SELECT dataset_id, k, t.m / 10.0 AS threshold,
       sum(CASE WHEN 10 * together <= t.m * cosampled THEN 1 ELSE 0 END) / count(*) AS cdf
FROM m, (SELECT range AS m FROM range(0, 11)) t GROUP BY dataset_id, k, t.m
"""

COSAMPLING_REPORT_SQL = f"""
WITH lab AS ({CURRENT_LABELS_SQL}),
h AS (SELECT dataset_id, k, CAST(count(DISTINCT run) AS BIGINT) AS h FROM lab GROUP BY dataset_id, k),
pr AS (
  SELECT a.dataset_id, a.k, a.point_id AS id_a, b.point_id AS id_b
  FROM lab a JOIN lab b ON a.dataset_id = b.dataset_id AND a.k = b.k AND a.run = b.run AND a.point_id < b.point_id),
m AS (SELECT dataset_id, k, id_a, id_b, count(*) AS c FROM pr GROUP BY ALL),
s AS (SELECT dataset_id, k, CAST(count(*) AS BIGINT) AS n_pairs, avg(c) AS mean_cosampled,
             CAST(min(c) AS BIGINT) AS min_cosampled, CAST(max(c) AS BIGINT) AS max_cosampled,
             avg(CASE WHEN c = 1 THEN 1.0 ELSE 0.0 END) AS share_once FROM m GROUP BY ALL)
SELECT h.dataset_id, h.k, h.h, coalesce(s.n_pairs, 0) AS n_pairs, s.mean_cosampled, s.min_cosampled, s.max_cosampled, s.share_once
FROM h LEFT JOIN s ON h.dataset_id = s.dataset_id AND h.k = s.k
"""

INCLUSION_FREQUENCY_SQL = f"""
WITH lab AS ({CURRENT_LABELS_SQL}),
h AS (SELECT dataset_id, k, count(DISTINCT run) AS h FROM lab GROUP BY ALL)
SELECT l.dataset_id, l.k, l.point_id, CAST(count(*) AS BIGINT) AS n_runs, count(*) / any_value(h.h) AS frequency
FROM lab l JOIN h USING (dataset_id, k) GROUP BY l.dataset_id, l.k, l.point_id
"""

CONNECTIVITY_DENSITY_SQL = f"""
WITH lab AS ({CURRENT_LABELS_SQL}),
c AS (SELECT dataset_id, k, run, cluster, count(*) AS size FROM lab GROUP BY ALL)
SELECT dataset_id, k, run, CAST(sum(size) AS BIGINT) AS s, sum(size * size) / sum(size) AS density FROM c GROUP BY ALL
"""

CLUSTER_MEMBERS_SQL = f"""
WITH lab AS ({CURRENT_LABELS_SQL})
SELECT dataset_id, k, run, cluster, CAST(count(*) AS BIGINT) AS size, list_sort(list(point_id)) AS point_ids
FROM lab GROUP BY ALL
"""

SAMPLE_OVERLAP_SQL = f"""
WITH lab AS ({CURRENT_LABELS_SQL}),
s AS (SELECT dataset_id, k, run, count(*) AS n FROM lab GROUP BY ALL),
sh AS (SELECT a.dataset_id, a.k, a.run, count(*) AS shared FROM lab a JOIN lab b
       ON a.dataset_id = b.dataset_id AND a.k = b.k AND b.run = a.run - 1 AND a.point_id = b.point_id GROUP BY ALL)
SELECT s.dataset_id, s.k, s.run,
       CAST(CASE WHEN s.run = 0 THEN s.n ELSE coalesce(sh.shared, 0) END AS BIGINT) AS shared,
       CASE WHEN s.run = 0 THEN 1.0 ELSE coalesce(sh.shared, 0) / s.n END AS overlap
FROM s LEFT JOIN sh ON s.dataset_id = sh.dataset_id AND s.k = sh.k AND s.run = sh.run
"""

LABEL_HISTORY_SQL = f"""
WITH lab AS ({CURRENT_LABELS_SQL})
SELECT dataset_id, k, point_id,
       list_sort(list({{'run': run, 'cluster': cluster}})) AS history, CAST(count(*) AS INT) AS n_runs
FROM lab GROUP BY ALL
"""

CONNECTIVITY_PAIRS_SQL = f"""
WITH lab AS ({CURRENT_LABELS_SQL})
SELECT a.dataset_id, a.k, a.run, a.point_id AS id_a, b.point_id AS id_b, a.cluster = b.cluster AS connected
FROM lab a JOIN lab b ON a.dataset_id = b.dataset_id AND a.k = b.k AND a.run = b.run AND a.point_id < b.point_id
"""


def _literal_sql(clean_sql: str) -> str:
    return f"""
    lit AS (
      SELECT l.dataset_id, l.k,
             CASE WHEN any_value(c.n) >= 2
                  THEN (count(*) / count(DISTINCT l.run)) / (any_value(c.n) * (any_value(c.n) - 1) / 2.0) END AS literal_score
      FROM lab l LEFT JOIN (SELECT dataset_id, count(*) AS n FROM ({clean_sql}) q GROUP BY dataset_id) c USING (dataset_id)
      GROUP BY l.dataset_id, l.k)"""


def literal_score_sql(clean_sql: str) -> str:
    return f"WITH lab AS ({CURRENT_LABELS_SQL}),{_literal_sql(clean_sql)} SELECT dataset_id, k, literal_score FROM lit"


def consensus_scores_sql(clean_sql: str) -> str:
    return (
        _PAIRS_SQL
        + f""",{_literal_sql(clean_sql)},
s AS (SELECT dataset_id, k, sum(together) / sum(cosampled) AS pooled_consensus, avg(together / cosampled) AS mean_consensus,
             avg(CASE WHEN 10 * together > cosampled AND 10 * together < 9 * cosampled THEN 1.0 ELSE 0.0 END) AS ambiguity
      FROM m GROUP BY ALL)
SELECT lit.dataset_id, lit.k, lit.literal_score, s.pooled_consensus, s.mean_consensus, s.ambiguity
FROM lit LEFT JOIN s ON lit.dataset_id = s.dataset_id AND lit.k = s.k
"""
    )


def select_k_sql(clean_sql: str) -> str:
    return f"""
WITH sc AS ({consensus_scores_sql(clean_sql)}),
c AS (SELECT *, max(CASE WHEN k <> 1 THEN 1 ELSE 0 END) OVER (PARTITION BY dataset_id) AS other
      FROM sc WHERE ambiguity IS NOT NULL AND NOT isnan(ambiguity))
SELECT dataset_id, k, ambiguity FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY ambiguity, k) AS r FROM c WHERE k <> 1 OR other = 0) t
WHERE r = 1
"""
