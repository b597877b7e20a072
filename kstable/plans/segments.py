"""Customer segments by how often, how much and how recently customers order.

The number of segments is chosen by consensus.  Every candidate number is also fitted on
all customers, so that the segments of one can be compared with those of the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.operators import consensus, kmeans, pair_sampling, selection
from kstable.plans import sweep as sweeps
from kstable.session import read_table, stored

HABITS = ["n_orders", "spent", "days_idle"]


@dataclass
class Segments:
    profiles: DataFrame  # k, segment, size, mean habits, ambiguity, chosen
    members: DataFrame  # customer, segment: under the chosen number of segments

    def write(self, out_dir: str) -> dict[str, str]:
        """Write both tables below ``out_dir``."""
        paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("profiles", "members")}
        self.profiles.write.mode("overwrite").parquet(paths["profiles"])
        self.members.write.mode("overwrite").parquet(paths["members"])
        return paths


def order_habits(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(id, n_orders, spent, days_idle) of every customer with orders.

    ``days_idle`` runs from the customer's last order to anyone's latest.  Orders of unknown
    customers, without a date or without a finite price don't count.
    """
    finite = F.col("o_totalprice").isNotNull() & ~F.isnan("o_totalprice") & (F.abs("o_totalprice") != float("inf"))
    counted = orders.where(finite & F.col("o_orderdate").isNotNull()).join(
        customers.select(F.col("c_custkey").alias("o_custkey")), "o_custkey", "left_semi"
    )
    last = F.unix_micros(F.max(F.col("o_orderdate").cast("timestamp")))
    habits = stored(
        counted.groupBy(F.col("o_custkey").alias("id")).agg(
            F.count("*").cast("double").alias("n_orders"), F.sum("o_totalprice").alias("spent"), last.alias("last")
        ),
        "order-habits",
    )
    latest = habits.agg(F.max("last")).first()[0]
    return habits.select("id", "n_orders", "spent", ((F.lit(latest) - F.col("last")) / 86_400_000_000).alias("days_idle"))


def standardized(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(id, vec): the columns scaled to mean 0 and standard deviation 1; a constant column is 0."""
    stats = table.agg(*(f(c).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.mean), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max)))).first()
    scaled = [
        F.lit(0.0) if stats[f"low_{c}"] == stats[f"high_{c}"] else (F.col(c) - stats[f"mean_{c}"]) / stats[f"sd_{c}"] for c in columns
    ]
    return table.select("id", F.array(*scaled).alias("vec"))


def segment_customers(
    customers: DataFrame,
    orders: DataFrame,
    ks: Sequence[int] = (2, 3, 4, 5, 6),
    sample_size: int | float = 0.8,
    n_resamples: int = 20,
    tol: float = 1e-12,
    max_iter: int = 100,
    seed: int = 42,
    tolerance: float = 0.001,
) -> Segments:
    """Fit and describe each number of segments in ``ks``, and choose the one of lowest ambiguity.

    Ambiguity comes from sampled pairs of customers, so the work doesn't grow with the square of
    their number; ``tolerance`` bounds its error.  Raises a ``ValueError`` if ``sample_size``, a number of
    customers or below 1 a share of them, is less than the largest K.
    """
    habits = order_habits(customers, orders)
    points = stored(standardized(habits, HABITS), "customer-points")
    params, candidates = sweeps.sweep_tables(points, ks, sample_size, n_resamples, tol, max_iter, seed)
    _, _, labels = sweeps.label_resamples(points, params, candidates)
    counts = pair_sampling.sampled_pair_counts(labels.withColumn("table", F.lit(0)), ["table", "k"], tolerance)
    scores = stored(consensus.consensus_scores(counts, ["table", "k"]).select("k", "ambiguity"), "segment-scores")
    chosen = selection.select_k(scores, []).first()["k"]

    fitted = kmeans.fit(points, sweeps.seeded_init(points, candidates, [], seed), [], ["k"], tol, max_iter)
    assigned = stored(fitted.labels().select("k", F.col("cluster").alias("segment"), "id"), "segments")
    means = assigned.join(habits, "id").groupBy("k", "segment").agg(F.count("*").alias("size"), *(F.mean(c).alias(c) for c in HABITS))
    profiles = (
        fitted.centres()
        .select("k", F.col("cluster").alias("segment"))
        .join(means, ["k", "segment"], "left")
        .join(scores, "k", "left")
        .select("k", "segment", F.coalesce("size", F.lit(0).cast("long")).alias("size"), *HABITS, "ambiguity", (F.col("k") == chosen).alias("chosen"))
    )
    return Segments(profiles, assigned.where(F.col("k") == chosen).select(F.col("id").alias("customer"), "segment"))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two to six segments of all customers with orders, described by their mean habits."""
    return segment_customers(read_table(spark, base_dir, "customer"), read_table(spark, base_dir, "orders")).profiles
