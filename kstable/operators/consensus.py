"""Consensus over resampled clusterings.

For a group of runs (one data set and cluster count, say) a pair of points is
*cosampled* in a run when both were drawn, and *together* when the run also
put them in one cluster.  consensus = together / cosampled.

Pairs are counted by ``pair_blocks``: one row for each pair, or, for scores, one for
each combination of together and cosampled.  Scores that need no pairs (density,
inclusion frequency) are computed from cluster sizes.

Where a row per pair and run is asked for, a blocked self-join makes it: points of
a group are hashed into blocks of about ``block_size`` points and each pair of
blocks meets under its own join key, so a large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 512

# Thresholds m/10, m = 0..10, of the consensus distribution.
CDF_STEPS = 10


def blocked_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    carry: Sequence[str],
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Every unordered pair of rows of a group: group cols, id_a < id_b, ``a_<c>``, ``b_<c>``.

    ``id_col`` must be unique within a group.
    """
    g = list(group_cols)
    sizes = df.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    blocked = (
        df.join(sizes, g)
        .withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int"))
        .withColumn("_b", F.pmod(F.xxhash64(F.col(id_col)), F.col("_nb")).cast("int"))
    )
    left = blocked.select(
        *g,
        F.col(id_col).alias("_ia"),
        *[F.col(c).alias(f"_l_{c}") for c in carry],
        F.col("_b").alias("_bl"),
        F.explode(F.sequence(F.col("_b"), F.col("_nb") - 1)).alias("_br"),
    )
    right = blocked.select(
        *g,
        F.col(id_col).alias("_ib"),
        *[F.col(c).alias(f"_r_{c}") for c in carry],
        F.col("_b").alias("_br"),
        F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_bl"),
    )
    joined = left.join(right, [*g, "_bl", "_br"]).filter((F.col("_bl") != F.col("_br")) | (F.col("_ia") < F.col("_ib")))
    swap = F.col("_ia") > F.col("_ib")
    out = [
        *g,
        F.least("_ia", "_ib").alias("id_a"),
        F.greatest("_ia", "_ib").alias("id_b"),
    ]
    for c in carry:
        out.append(F.when(swap, F.col(f"_r_{c}")).otherwise(F.col(f"_l_{c}")).alias(f"a_{c}"))
        out.append(F.when(swap, F.col(f"_l_{c}")).otherwise(F.col(f"_r_{c}")).alias(f"b_{c}"))
    return joined.select(*out)


def ambiguous(together: str = "together", cosampled: str = "cosampled"):
    """0.1 < together/cosampled < 0.9, decided in integers."""
    t, c = F.col(together), F.col(cosampled)
    return (F.lit(10) * t > c) & (F.lit(10) * t < F.lit(9) * c)


def pair_score_aggregates(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group, from ``pair_counts``: n_pairs, sums of together and cosampled, mean consensus,
    ambiguity counts, cosampling spread and the cumulative counts ``cdf0..cdf10`` (10*t <= m*c)."""
    t, c, n = F.col("together"), F.col("cosampled"), F.col("pairs")
    where = lambda condition: F.sum(F.when(condition, n).otherwise(0))
    return counts.groupBy(*group_cols).agg(
        F.sum(n).alias("n_pairs"),
        F.sum(t * n).alias("sum_together"),
        F.sum(c * n).alias("sum_cosampled"),
        (F.sum(t / c * n) / F.sum(n)).alias("mean_consensus"),
        where(ambiguous()).alias("n_ambiguous"),
        F.min(c).alias("min_cosampled"),
        F.max(c).alias("max_cosampled"),
        where(c == 1).alias("n_once"),
        *[where(F.lit(10) * t <= F.lit(m) * c).alias(f"cdf{m}") for m in range(CDF_STEPS + 1)],
    )


def consensus_scores(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """pooled_consensus, mean_consensus, ambiguity, n_ambiguous, n_pairs per group, from ``pair_counts``."""
    agg = pair_score_aggregates(counts, group_cols)
    return agg.select(
        *group_cols,
        (F.col("sum_together") / F.col("sum_cosampled")).alias("pooled_consensus"),
        "mean_consensus",
        (F.col("n_ambiguous") / F.col("n_pairs")).alias("ambiguity"),
        "n_ambiguous",
        "n_pairs",
        (F.col("sum_cosampled") / F.col("n_pairs")).alias("mean_cosampled"),
    )


def consensus_cdf(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Share of cosampled pairs with consensus <= m/10, m = 0..10, from ``pair_counts``."""
    agg = pair_score_aggregates(counts, group_cols)
    steps = F.array(
        *[F.struct(F.lit(m).alias("m"), F.col(f"cdf{m}").alias("n")) for m in range(CDF_STEPS + 1)]
    )
    return agg.select(*group_cols, "n_pairs", F.explode(steps).alias("_s")).select(
        *group_cols,
        (F.col("_s.m") / F.lit(float(CDF_STEPS))).alias("threshold"),
        (F.col("_s.n") / F.col("n_pairs")).alias("cdf"),
    )


def run_pairs(
    labels: DataFrame,
    group_cols: Sequence[str],
    run_col: str = "run",
    id_col: str = "id",
    cluster_col: str = "cluster",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Connectivity per run: group cols, run, id_a < id_b, connected."""
    pairs = blocked_pairs(labels.select(*group_cols, run_col, id_col, cluster_col), [*group_cols, run_col], id_col, [cluster_col], block_size)
    return pairs.select(
        *group_cols, run_col, "id_a", "id_b", (F.col(f"a_{cluster_col}") == F.col(f"b_{cluster_col}")).alias("connected")
    )


def run_cluster_sizes(labels: DataFrame, group_cols: Sequence[str], run_col: str = "run", cluster_col: str = "cluster") -> DataFrame:
    return labels.groupBy(*group_cols, run_col, cluster_col).agg(F.count(F.lit(1)).alias("size"))


def connectivity_density(labels: DataFrame, group_cols: Sequence[str], run_col: str = "run", cluster_col: str = "cluster") -> DataFrame:
    """Per run: s (sample size) and density = sum of squared cluster sizes / s."""
    sizes = run_cluster_sizes(labels, group_cols, run_col, cluster_col)
    return sizes.groupBy(*group_cols, run_col).agg(
        F.sum("size").alias("s"), (F.sum(F.col("size") * F.col("size")) / F.sum("size")).alias("density")
    )
