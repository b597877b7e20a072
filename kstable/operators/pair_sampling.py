"""Consensus estimated from a uniform sample of cosampled pairs.

Pairs are drawn either among all points of a group, keeping those that some run holds, or
inside runs, keeping a pair only if it was drawn in the first run that holds it.  Both
give every cosampled pair the same chance.  The way with fewer pairs to draw from is
taken: if runs overlap a lot it is the first, if they hold few points each the second, so
neither thick nor thin cosampling wastes many draws.  Groups that still fall short draw again, more.
All cluster counts are scored on the same pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kstable.operators.pair_blocks import label_matrix, labelled_points
from kstable.operators.sampling import dense_index
from kstable.session import stored

#: Stands for the frame that holds all points of a group.
_EVERYONE = -1


def pairs_needed(tolerance: float = 0.01, confidence: float = 0.99, n_estimates: int = 2) -> int:
    """Hoeffding sample size for means of values in [0, 1], union-bounded over the estimates."""
    return math.ceil(math.log(2 * n_estimates / (1 - confidence)) / (2 * tolerance * tolerance))


def _frames(points: DataFrame, g: list[str]) -> DataFrame:
    """What each group draws from: ``frames`` (frame, size, and how many pairs it and those before hold), ``total`` and ``rate``.

    ``rate`` is the share of draws expected to count, if runs were drawn independently.
    """
    everyone = points.groupBy(*g).agg(F.count("*").alias("size")).withColumn("frame", F.lit(_EVERYONE))
    runs = points.select(*g, F.explode("runs").alias("frame")).groupBy(*g, "frame").agg(F.count("*").alias("size"))
    sized = runs.unionByName(everyone).withColumn("pairs", F.expr("size * (size - 1) div 2")).withColumn("whole", F.col("frame") == _EVERYONE)
    so_far = Window.partitionBy(*g, "whole").orderBy("frame")
    ways = (
        sized.withColumn("upto", F.sum("pairs").over(so_far))
        .groupBy(*g, "whole")
        .agg(F.array_sort(F.collect_list(F.struct("upto", "frame", "size"))).alias("frames"), F.sum("pairs").alias("total"))
    )
    overlap = F.try_divide(F.max(F.when(~F.col("whole"), F.col("total"))), F.max(F.when(F.col("whole"), F.col("total"))))
    chosen = ways.groupBy(*g).agg(F.min(F.struct("total", "whole", "frames")).alias("way"), overlap.alias("overlap"))
    rate = (1 - F.exp(-F.col("overlap"))) / F.least(F.lit(1.0), "overlap")
    return chosen.where("overlap > 0").select(*g, "way.*", rate.alias("rate"))


def _tally(g: list[str], group_cols: Sequence[str]):
    """Count sampled pairs by what their labels say: group cols, together, cosampled, pairs, draws."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            table = pa.Table.from_batches([batch])
            ends = pa.concat_arrays([table[c].combine_chunks() for c in ("labels_a", "labels_b")])
            dense, ks, runs = label_matrix(ends)
            a, b = dense[:n], dense[n:]
            both = (a >= 0) & (b >= 0)
            first = np.where(both, runs, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            frame = table["frame"].to_numpy()
            counts = (frame == _EVERYONE) | (frame == first)
            parts = []
            for k in np.unique(ks).tolist():
                mine = ks == k
                cosampled = both[:, mine].sum(axis=1)
                used = np.flatnonzero(counts & (cosampled > 0))
                together = (both[:, mine] & (a[:, mine] == b[:, mine])).sum(axis=1)
                part = table.select([*g, "times"]).take(pa.array(used))
                for name, values in (("k", np.full(len(used), k, np.int32)), ("together", together[used]), ("cosampled", cosampled[used])):
                    part = part.append_column(name, pa.array(values))
                parts.append(part)
            keys = [*group_cols, "together", "cosampled"]
            found = pa.concat_tables(parts).group_by(keys).aggregate([("times", "count"), ("times", "sum")])
            yield from found.select([*keys, "times_count", "times_sum"]).rename_columns([*keys, "pairs", "draws"]).combine_chunks().to_batches()

    return tally


def sampled_pair_counts(
    labels: DataFrame, group_cols: Sequence[str], tolerance: float = 0.01, confidence: float = 0.99, seed: int = 42, id_col: str = "id"
) -> DataFrame:
    """``pair_blocks.pair_counts`` of a uniform sample of cosampled pairs, each counted once.

    The sample is large enough that mean consensus and ambiguity are both within ``tolerance``
    of their exact values with probability ``confidence``.  ``group_cols`` contain ``k``.
    """
    g = [c for c in group_cols if c != "k"]
    types = dict(labels.dtypes)
    need = pairs_needed(tolerance, confidence)
    runs = F.array_distinct(F.transform("labels", lambda code: F.shiftright(code, 20).bitwiseAND(F.lit(0xFFFFF)).cast("int")))
    points = labelled_points(labels, group_cols, id_col).withColumn("runs", runs)
    frames = stored(_frames(points, g), "frames")
    held = points.join(frames.select(*g, "whole"), g).select(*g, id_col, F.explode(F.when(F.col("whole"), F.array(F.lit(_EVERYONE))).otherwise(F.col("runs"))).alias("frame"))
    placed = stored(dense_index(held, [*g, "frame"], id_col, "place"), "placed-points")
    todo, parts, turn = stored(frames.withColumn("n", F.ceil(need * 1.1 / F.col("rate"))), "draws"), [], 0
    while not todo.isEmpty():
        hashed = lambda what, below: F.pmod(F.xxhash64(F.lit(f"{what}:{seed}:{turn}"), *g, "draw"), below)
        draws = todo.withColumn("draw", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))).repartition(*g, "draw")
        draws = draws.withColumn("pair", hashed("pair", F.col("total")))
        draws = draws.withColumn("in", F.filter("frames", lambda f: f["upto"] > F.col("pair"))[0]).select(*g, "draw", "in.frame", "in.size")
        draws = draws.withColumn("a", hashed("a", F.col("size"))).withColumn("b", hashed("b", F.col("size") - 1))
        draws = draws.withColumn("b", F.col("b") + (F.col("b") >= F.col("a")).cast("int"))
        pairs = draws.groupBy(*g, "frame", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("times"))
        # Labels take far more room in memory than on disk, by which the planner would send them all to the driver.
        for end in ("a", "b"):
            place = placed.select(*g, "frame", F.col("place").alias(end), F.col(id_col).alias(f"id_{end}"))
            pairs = pairs.join(place.hint("merge"), [*g, "frame", end])
        for end in ("a", "b"):
            labelled = points.select(*g, F.col(id_col).alias(f"id_{end}"), F.col("labels").alias(f"labels_{end}"))
            pairs = pairs.join(labelled.hint("merge"), [*g, f"id_{end}"])
        schema = ", ".join([f"`{c}` {types[c] if c != 'k' else 'int'}" for c in group_cols] + ["together long, cosampled long, pairs long, draws long"])
        found = pairs.select(*g, "frame", "times", "labels_a", "labels_b").mapInArrow(_tally(g, group_cols), schema)
        found = stored(found.groupBy(*group_cols, "together", "cosampled").agg(F.sum("pairs").alias("pairs"), F.sum("draws").alias("draws")), "sampled-pairs")
        counted = found.groupBy(*group_cols).agg(F.sum("draws").alias("counted")).groupBy(*g).agg(F.min("counted").alias("counted"))
        judged = todo.join(counted, g, "left").fillna(0, ["counted"])
        parts.append(found.join(judged.where(F.col("counted") >= need), g, "left_semi").drop("draws"))
        # Too few pairs counted: draw afresh, as many as that share asks for.
        more = F.ceil(F.col("n") * F.least(F.lit(100.0), need * 1.2 / F.greatest("counted", F.lit(1))))
        todo, turn = stored(judged.where(F.col("counted") < need).withColumn("n", more).drop("counted"), "draws"), turn + 1
    if not parts:
        return labels.limit(0).selectExpr(*group_cols, "0L AS together", "0L AS cosampled", "0L AS pairs")
    return reduce(DataFrame.unionByName, parts)
