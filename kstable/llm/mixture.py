"""Mixing the sources of a corpus to target weights.

Sources share a token budget by weight.  A source that is too small for its part is
repeated up to a limit, and what it leaves goes to the others.  A source's repetition
rate is its target over its size: every document is emitted floor(rate) times, and once
more with a probability of the rate's fraction, drawn by a hash of its id.

A few long documents can move a small source far from its target.  Each source
therefore uses, of some seeds for these draws, the one that brings it nearest: the sums
for all seeds come from one aggregate, and texts are never shuffled.

Edge cases: a null text has no words.  Rows without source are a source of their own, the last.
Rows with the same id, or without, share a draw.  Sources without words get nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.operators.sampling import dense_index
from kstable.session import read_table, stored

#: Parts of the budget for sources in order of their names; they repeat.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus.
BUDGET = 1.5
#: How often a source may be repeated.
MOST = 2
#: Seeds tried for the draws of a source.
SEEDS = 32


def word_count(text: str = "text") -> Column:
    """Words of a text: what lies between ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(doc_id: str, seed: Column) -> Column:
    """A number from 0 to 1 that depends on the id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(seed, F.col(doc_id)), 11) / F.lit(float(2**53))


def _with_targets(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """Deal a budget by ``weight``, no source above ``most`` times its ``source_size``.

    The level is the target of a source of weight 1.  Each round, sources at their limit
    leave their excess to the others, which raises the level, until no more reach it.
    """
    words = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    limit, level, full = F.lit(most) * F.col("source_size"), 0.0, -1
    while True:
        is_full = limit <= F.col("weight") * F.lit(level)
        n, taken, weight = sources.agg(
            F.count_if(is_full), F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0.0)), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if n <= full or not weight:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)).cast("double"))
        full, level = n, max(level, (words - taken) / weight)


def mixing_rates(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST, seeds: int = SEEDS
) -> DataFrame:
    """One row per source: source, source_size, target, rate, seed.

    ``sizes`` holds doc_id, source and size.  ``weights`` go to the sources in the order
    of their names, from the start again after the last, null last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = dense_index(totals.withColumn("order", F.struct(F.isnull("source"), "source")), [], "order", "place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = _with_targets(stored(placed.select("source", "source_size", weight.alias("weight")), "sources"), budget, most)
    sources = sources.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    extra = F.col("rate") - F.floor("rate")
    drawn = (
        sizes.join(sources.select(F.col("source").alias("of"), "rate"), F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source")
        .agg(*(F.sum(F.when(_draw("doc_id", F.lit(seed)) < extra, F.col("size")).otherwise(0)).alias(f"with_{seed}") for seed in range(seeds)))
    )
    off = [F.struct(F.abs(F.col(f"with_{seed}") - extra * F.col("source_size")).alias("off"), F.lit(seed).alias("seed")) for seed in range(seeds)]
    return sources.join(drawn.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target", "rate", F.array_min(F.array(*off))["seed"].alias("seed")
    )


def _copies(doc_id: str, rate: Column, seed: Column) -> Column:
    whole = F.floor(rate)
    return (whole + F.when(_draw(doc_id, seed) < rate - whole, 1).otherwise(0)).cast("int")


def _sizes(docs: DataFrame) -> DataFrame:
    """Ids, sources and sizes; stored, since the rates read them several times."""
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size")), "sizes")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST) -> DataFrame:
    """The mix: rows of ``docs``, each as often as its source's rate and its draw say."""
    rates = stored(mixing_rates(_sizes(docs), weights, budget, most), "rates").select(F.struct("*").alias("_mixing"))
    joined = docs.join(rates, F.col("source").cast("string").eqNullSafe(F.col("_mixing.source")))
    copies = _copies("doc_id", F.col("_mixing.rate"), F.col("_mixing.seed"))
    return joined.withColumn("_mixing", F.explode(F.array_repeat(F.lit(0), copies))).select(docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's size and target."""
    sizes = _sizes(read_table(spark, tables_dir, "documents"))
    rates = stored(mixing_rates(sizes), "rates").withColumnRenamed("source", "of")
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies("doc_id", F.col("rate"), F.col("seed"))).alias("taken")
    )
