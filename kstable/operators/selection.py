"""Choosing a cluster count from per-K scores.

Rules (ties go to the smaller K except under ``literal``):

* ``ambiguity``: lowest proportion of ambiguous pairs; K = 1 only when it is
  the sole candidate.  The default, and the intent of consensus clustering.
* ``max_mean``: highest mean consensus.
* ``extreme_mean``: mean consensus nearest 0 or 1, i.e. lowest min(m, 1 - m).
* ``literal``: a fold over the literal score, kept for comparison.  Ks are visited in ascending
  order with ``best`` starting at the largest double; a K is accepted when
  ``best > |sqrt(1 - c^2)|`` or ``best > |sqrt(-c^2)|`` for its literal score
  c (comparisons with NaN or null are false), and then ``best = c``.  The last
  accepted K wins; with none there is no pick.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULES = ("ambiguity", "literal", "max_mean", "extreme_mean")

MAX_DOUBLE = 1.7976931348623157e308


def _lowest(scores: DataFrame, group_cols: Sequence[str], criterion: Column, score: Column) -> DataFrame:
    cand = scores.select(*group_cols, "k", criterion.alias("_c"), score.alias("score")).filter(
        F.col("_c").isNotNull() & ~F.isnan("_c")
    )
    best = cand.groupBy(*group_cols).agg(F.min(F.struct("_c", "k", "score")).alias("_b"))
    return best.select(*group_cols, F.col("_b.k").alias("k"), F.col("_b.score").alias("score"))


def pick_ambiguity(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    g = list(group_cols)
    amb = scores.filter(F.col("ambiguity").isNotNull() & ~F.isnan("ambiguity"))
    # K = 1 competes only in groups where it is the sole candidate.  A group
    # holds one row per candidate K, so the window is small.
    other = F.max((F.col("k") != 1).cast("int")).over(Window.partitionBy(*g))
    cand = amb.withColumn("_has_other", other).filter((F.col("k") != 1) | (F.col("_has_other") == 0))
    return _lowest(cand, g, F.col("ambiguity"), F.col("ambiguity"))


def pick_max_mean(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return _lowest(scores, group_cols, -F.col("mean_consensus"), F.col("mean_consensus"))


def pick_extreme_mean(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    m = F.col("mean_consensus")
    ext = F.least(m, F.lit(1.0) - m)
    return _lowest(scores, group_cols, ext, ext)


def _accepts(best: Column, c: Column) -> Column:
    def gt(a: Column, b: Column) -> Column:
        return F.coalesce(~F.isnan(a) & ~F.isnan(b) & (a > b), F.lit(False))

    r1 = F.abs(F.sqrt(F.lit(1.0) - c * c))
    r2 = F.abs(F.sqrt(-(c * c)))
    return c.isNotNull() & (gt(best, r1) | gt(best, r2))


def pick_literal(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    g = list(group_cols)
    folded = scores.groupBy(*g).agg(
        F.aggregate(
            F.array_sort(F.collect_list(F.struct(F.col("k").alias("k"), F.col("literal_score").cast("double").alias("c")))),
            F.struct(F.lit(MAX_DOUBLE).alias("best"), F.lit(None).cast("int").alias("k")),
            lambda acc, x: F.when(_accepts(acc["best"], x["c"]), F.struct(x["c"].alias("best"), x["k"].alias("k"))).otherwise(acc),
        ).alias("_f")
    )
    out = folded.filter(F.col("_f.k").isNotNull()).select(*g, F.col("_f.k").alias("k"), F.col("_f.best").alias("score"))
    return out


def select_k(scores: DataFrame, group_cols: Sequence[str], rule: str = "ambiguity") -> DataFrame:
    """One row per group with a pick: group cols, k, score (the rule's criterion at the pick)."""
    if rule == "ambiguity":
        return pick_ambiguity(scores, group_cols)
    if rule == "max_mean":
        return pick_max_mean(scores, group_cols)
    if rule == "extreme_mean":
        return pick_extreme_mean(scores, group_cols)
    if rule == "literal":
        return pick_literal(scores, group_cols)
    raise ValueError(f"unknown selection rule {rule!r}; expected one of {RULES}")


def select_k_by_rule_column(scores: DataFrame, group_cols: Sequence[str], rule_col: str = "rule") -> DataFrame:
    """Each group picks with the rule named in its own ``rule_col``; adds ``rule``."""
    parts = []
    for rule in RULES:
        sub = scores.filter(F.col(rule_col) == rule)
        parts.append(select_k(sub, group_cols, rule).withColumn("rule", F.lit(rule)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def select_k_all_rules(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Every rule's pick per group, side by side as rows: group cols, rule, k, score."""
    parts = [select_k(scores, group_cols, r).withColumn("rule", F.lit(r)) for r in RULES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*group_cols, "rule", "k", "score")
