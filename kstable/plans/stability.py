"""How far outside clustering runs can be trusted.

The queries compare runs with each other, tell whether there were enough of them, and
find the clusters and points of the final partition that the runs don't agree on.
Labels are those of ``plans.partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kstable.operators import pair_blocks
from kstable.operators.combination import combine_runs
from kstable.plans import partitions
from kstable.plans.partitions import GROUP
from kstable.session import stored


def adjusted_rand(labels: DataFrame, group_cols: list[str], id_col: str = "id") -> DataFrame:
    """Adjusted Rand index of every two runs that share points: group cols, run_a, run_b, n_shared, adjusted_rand.

    The points that two runs share are counted by their two clusters.  These counts hold
    all that the index needs, so no pairs of points are formed.  Runs need two shared points.
    """
    runs = F.array_sort(F.collect_list(F.struct("run", "cluster")))
    histories = labels.groupBy(*group_cols, id_col).agg(runs.alias("runs"))
    first = histories.select(*group_cols, "runs", F.posexplode("runs").alias("at", "a"))
    both = first.select(*group_cols, "a", F.explode(F.slice("runs", F.col("at") + 2, F.size("runs"))).alias("b"))
    cells = both.groupBy(*group_cols, F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b"), F.col("a.cluster").alias("ca"), F.col("b.cluster").alias("cb")).agg(
        F.count("*").alias("n")
    )
    runs_ab = [F.col(c) for c in (*group_cols, "run_a", "run_b")]
    sums = cells.groupingSets([[*runs_ab, F.col("ca"), F.col("cb")], [*runs_ab, F.col("ca")], [*runs_ab, F.col("cb")]], *runs_ab, F.col("ca"), F.col("cb")).agg(
        F.sum("n").alias("n"), F.grouping("ca").alias("no_a"), F.grouping("cb").alias("no_b")
    )
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    pairs = lambda condition: F.sum(F.when(F.expr(condition), F.expr("n * (n - 1) div 2")).otherwise(0)).cast("decimal(19,0)")
    found = (
        sums.groupBy(*runs_ab)
        .agg(
            F.sum(F.when(F.expr("no_a = 0 AND no_b = 0"), F.col("n")).otherwise(0)).alias("n_shared"),
            pairs("no_a = 0 AND no_b = 0").alias("t"),
            pairs("no_b = 1").alias("a"),
            pairs("no_a = 1").alias("b"),
        )
        .where("n_shared >= 2")
        .withColumn("p", F.expr("n_shared * (n_shared - 1) div 2"))
    )
    a, b, t, p = map(exact, ("a", "b", "t", "p"))
    divisor = (a + b) * p - 2 * a * b
    index = F.when(divisor == 0, 1.0).otherwise((2 * (t * p - a * b)).cast("double") / divisor.cast("double"))
    return found.select(*runs_ab, "n_shared", index.alias("adjusted_rand"))


def run_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How alike every two outside runs of a data set and K split the points they share."""
    found = adjusted_rand(partitions.current_partitions(spark, base_dir), GROUP, "point_id")
    return found.withColumns({c: F.col(c).cast("int") for c in ("run_a", "run_b")})


def combine_runs_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One partition for each data set and K that contradicts the outside runs least, found without the vectors."""
    return combine_runs(partitions.current_partitions(spark, base_dir), GROUP, "point_id")


def cumulative_ambiguity(labels: DataFrame, group_cols: list[str], id_col: str = "id") -> DataFrame:
    """Ambiguity from the first 1, 2, ... runs: group cols, n_runs, n_pairs, n_ambiguous, ambiguity."""
    labels = stored(labels, "labels")
    changes = pair_blocks.ambiguity_changes(labels, group_cols, id_col)
    runs = labels.select(*group_cols, "run").distinct().join(changes, [*group_cols, "run"], "left")
    so_far = Window.partitionBy(*group_cols).orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    counted = runs.select(
        *group_cols,
        F.count("*").over(so_far).cast("int").alias("n_runs"),
        F.coalesce(F.sum("pairs").over(so_far), F.lit(0)).alias("n_pairs"),
        F.coalesce(F.sum("ambiguous").over(so_far), F.lit(0)).alias("n_ambiguous"),
    )
    return counted.where("n_pairs > 0").withColumn("ambiguity", F.col("n_ambiguous") / F.col("n_pairs"))


def ambiguity_by_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a data set has had enough runs: its ambiguity per K after each further one."""
    return cumulative_ambiguity(partitions.current_partitions(spark, base_dir), GROUP, "point_id")


def _support(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Final clusters of all clean points, and the points' consensus with each cluster at the final K."""
    final = partitions.refit(spark, base_dir).labels().select("dataset_id", "k", F.col("id").alias("point_id"), F.col("cluster").alias("member"))
    final = stored(final, "final-partition")
    labels = partitions.current_partitions(spark, base_dir).join(final, ["dataset_id", "k", "point_id"])
    return final, stored(pair_blocks.cluster_support(labels, ["dataset_id"], "member", "point_id"), "support")


def point_support(final: DataFrame, support: DataFrame) -> DataFrame:
    """Each point's mean consensus with its own cluster, and the highest with another one."""
    mean = F.col("consensus") / F.col("pairs")
    is_own = F.col("other") == F.col("member")
    sides = support.groupBy("dataset_id", "point_id").agg(
        F.max(F.when(is_own, mean)).alias("own"),
        F.max(F.when(~is_own, F.struct(mean.alias("rival"), F.col("other").alias("rival_cluster")))).alias("rival"),
    )
    return final.join(sides, ["dataset_id", "point_id"], "left").select("dataset_id", "point_id", F.col("member").alias("cluster"), "own", "rival.*")


def point_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points that the outside runs place between clusters of the final partition."""
    return point_support(*_support(spark, base_dir))


def cluster_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the outside runs support each cluster of the final partition."""
    final, support = _support(spark, base_dir)
    return clusters_from_support(final, support)


def clusters_from_support(final: DataFrame, support: DataFrame) -> DataFrame:
    """Mean consensus inside each cluster 0..k-1, empty ones included, and towards the rest."""
    inside = F.col("other") == F.col("member")
    sums = support.groupBy("dataset_id", F.col("member").alias("cluster")).agg(
        *(F.sum(F.when(side, F.col(c))).alias(f"{name}_{c}") for name, side in (("in", inside), ("out", ~inside)) for c in ("consensus", "pairs"))
    )
    clusters = final.select("dataset_id", "k").distinct().withColumn("cluster", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
    sizes = final.groupBy("dataset_id", F.col("member").alias("cluster")).agg(F.count("*").alias("size"))
    at = ["dataset_id", "cluster"]
    return clusters.join(sizes, at, "left").join(sums, at, "left").select(
        "dataset_id",
        F.col("cluster").cast("int"),
        "k",
        F.coalesce("size", F.lit(0).cast("long")).alias("size"),
        # A pair inside the cluster counted at both of its ends.
        F.coalesce((F.col("in_pairs") / 2).cast("long"), F.lit(0).cast("long")).alias("n_pairs"),
        (F.col("in_consensus") / F.col("in_pairs")).alias("inside"),
        (F.col("out_consensus") / F.col("out_pairs")).alias("outside"),
    )
