"""Combining clustering runs into the one partition that contradicts them least.

A partition's cost counts, for every run and every two points that it drew, whether the
run and the partition disagree on putting them together.  What a point costs in a cluster
follows from how many of the cluster's points each run drew, and how many of these it
labelled like the point.  These counts are small, so no pairs of points are formed.

The search starts from every run's clusters.  In each pass all points of all starts find
their best cluster at once.  Moves made together can get in each other's way, so a pass
counts only if it lowers the cost; otherwise fewer points move, and in the end the best one
alone, which always helps.  A start is finished when no point has a better place.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kstable.operators.sampling import dense_index
from kstable.session import stored

#: Points, and counts of clusters, that meet in one task.
TASK_POINTS = 50_000
TASK_COUNTS = 500_000
#: Costs held in memory at once.
_TILE_COSTS = 4_000_000
_RUN_SHIFT = 20


def _of_starts(points: DataFrame, keys: list[str], rows: list[tuple], *columns: str) -> DataFrame:
    """A small table with a row for each start: its keys, then numbers.  Joins broadcast it by its size."""
    types = [points.schema[k].dataType for k in keys] + [T.LongType()] * len(columns)
    table = pa.table({c: pa.array([r[i] for r in rows], pa.int64()) for i, c in enumerate([*keys, *columns])})
    return points.sparkSession.createDataFrame(table).select(*(F.col(c).cast(t) for c, t in zip(table.column_names, types)))


def _label_counts(points: DataFrame, keys: list[str]) -> DataFrame:
    """How many points of a cluster have a label of a run."""
    labels = points.where("cluster IS NOT NULL").select(*keys, "cluster", F.explode("labels").alias("label"))
    return labels.groupBy(*keys, "cluster", "label").agg(F.count("*").alias("n"))


def _costs(points: DataFrame, keys: list[str]) -> dict[tuple, tuple[int, int]]:
    """Each start's cost, less what all partitions have in common, and its number of label counts."""
    run = F.shiftright("label", _RUN_SHIFT).alias("run")
    drawn = _label_counts(points, keys).groupBy(*keys, "cluster", run).agg(
        F.sum("n").alias("n"), F.sum(F.expr("n * (n - 1)")).alias("alike"), F.count("*").alias("counts")
    )
    rows = drawn.groupBy(*keys).agg(F.sum(F.expr("n * (n - 1) div 2 - alike")).alias("cost"), F.sum("counts").alias("counts")).collect()
    return {tuple(r[: len(keys)]): (r.cost, r.counts) for r in rows}


def _best_places(n_keys: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For some points of a start and some of its clusters: the cheapest other cluster, and the cost of the own one."""

    def run(key: tuple, points: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        if not len(points):
            return pd.DataFrame()
        sizes = points["labels"].map(len).to_numpy()
        flat = np.concatenate(points["labels"].to_numpy()).astype(np.int64)
        clusters, column = np.unique(counts["cluster"].to_numpy(np.int64), return_inverse=True)
        labels, place = np.unique(np.concatenate([flat, counts["label"].to_numpy(np.int64)]), return_inverse=True)
        alike = np.zeros((len(labels), len(clusters)), dtype=np.int64)
        alike[place[len(flat) :], column] = counts["n"].to_numpy()
        runs, run_of = np.unique(labels >> _RUN_SHIFT, return_inverse=True)
        drawn = np.zeros((len(runs), len(clusters)), dtype=np.int64)
        np.add.at(drawn, run_of, alike)
        cost = drawn[run_of] - 2 * alike

        own = points["cluster"].astype("Int64")
        at = np.searchsorted(clusters, own.fillna(0).to_numpy(np.int64))
        here = own.notna().to_numpy() & (at < len(clusters))
        here[here] = clusters[at[here]] == own[here].to_numpy(np.int64)
        ends = np.cumsum(sizes)
        own_cost, weight, target = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        step = max(1, _TILE_COSTS // (len(clusters) * int(sizes.max())) if len(clusters) else len(points))
        for a in range(0, len(points) if len(clusters) else 0, step):
            b = min(a + step, len(points))
            first = ends[a] - sizes[a]
            costs = np.add.reduceat(cost[place[first : ends[b - 1]]], ends[a:b] - sizes[a:b] - first, axis=0)
            mine = np.flatnonzero(here[a:b])
            # The point itself is among those counted in its cluster.
            own_cost[a + mine] = costs[mine, at[a + mine]] + sizes[a + mine]
            costs[mine, at[a + mine]] = np.iinfo(np.int64).max
            best = costs.argmin(axis=1)
            weight[a:b], target[a:b] = costs[np.arange(b - a), best], clusters[best]
        return pd.DataFrame({"id": points["id"], "own": pd.Series(own_cost, points.index).where(here).astype("Int64"), "weight": weight, "target": target}).assign(
            **{f"_{i}": key[i] for i in range(n_keys)}
        )

    return run


def _with_best_places(points: DataFrame, keys: list[str], sizes: DataFrame) -> DataFrame:
    """``points`` with the cost of their own cluster, the cheapest other place (null: alone) and what a move gains."""
    rows = points.drop("own", "target", "gain").join(sizes, keys)
    counts = _label_counts(points, keys).join(sizes, keys)
    part = lambda column, parts: F.pmod(F.xxhash64(column), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    left = rows.select(*keys, "id", "labels", "cluster", part("id", "point_parts").alias("p"), every("count_parts").alias("c"))
    right = counts.select(*keys, "cluster", "label", "n", part("cluster", "count_parts").alias("c"), every("point_parts").alias("p"))
    right = right.toDF(*right.columns)  # both sides come from the same columns
    meet = [*keys, "p", "c"]
    types = dict(points.dtypes)
    schema = ", ".join(["id long", "own long", "weight long", "target long", *(f"_{i} {types[k]}" for i, k in enumerate(keys))])
    found = left.groupBy(*meet).cogroup(right.groupBy(*meet)).applyInPandas(_best_places(len(keys)), schema)
    best = found.groupBy(*(F.col(f"_{i}").alias(k) for i, k in enumerate(keys)), "id").agg(
        F.max("own").alias("own"), F.min(F.struct("weight", "target")).alias("best")
    )
    return points.select(*keys, "id", "labels", "cluster").join(best, [*keys, "id"]).select(
        *keys, "id", "labels", "cluster", "own",
        F.when(F.col("best.weight") < 0, F.col("best.target")).alias("target"),
        (F.col("own") - F.least("best.weight", F.lit(0))).alias("gain"),
    )


def _descend(points: DataFrame, keys: list[str]) -> tuple[DataFrame, dict[tuple, int]]:
    """Move points until no move lowers a start's cost; the points of all starts, and the costs."""
    of_starts = functools.partial(_of_starts, points, keys)
    many = {tuple(r[:-1]): r[-1] for r in points.groupBy(*keys).count().collect()}

    def placed(points: DataFrame, costs: dict) -> DataFrame:
        parts = [(*key, -(-many[key] // TASK_POINTS), -(-counts // TASK_COUNTS)) for key, (_, counts) in costs.items()]
        return stored(_with_best_places(points, keys, of_starts(parts, "point_parts", "count_parts")), "places")

    # Points that a start's run did not draw first go where they cost least.
    alone = lambda turn: F.xxhash64("id", F.lit(turn))
    points = placed(points, _costs(points, keys))
    points = points.withColumn("cluster", F.coalesce("cluster", "target", alone(0)))
    costs = _costs(points, keys)
    points = placed(points, costs)
    finished, final, halvings, turn = [], {}, dict.fromkeys(costs, 0), 0
    movers = None
    while True:
        if movers is None:
            wanted = points.where("gain > 0").groupBy(*keys).agg(F.count("*").alias("n"), F.max(F.struct("gain", "id")).alias("best"))
            movers = {tuple(r[: len(keys)]): (r.n, r.best.id) for r in wanted.collect()}
            ready = [key for key in costs if key not in movers]
            if ready:
                finished.append(points.join(of_starts(ready), keys, "left_semi"))
                final |= {key: costs.pop(key)[0] for key in ready}
            if not costs:
                return functools.reduce(DataFrame.unionByName, finished, points.limit(0)), final
        turn += 1
        # One in ``share`` of the points that gain by it move, or the best one alone.
        shares = [(*key, 1 << halvings[key] if 1 << halvings[key] <= n else 0, best) for key, (n, best) in movers.items()]
        plan = of_starts(shares, "share", "best")
        chosen = (F.col("share") > 0) & (F.pmod(F.xxhash64("id", F.lit(turn)), F.greatest("share", F.lit(1))) == 0)
        moves = (F.col("gain") > 0) & ((F.col("id") == F.col("best")) | chosen)
        moved = points.join(plan, keys).withColumn("next", F.when(moves, F.coalesce("target", alone(turn))).otherwise(F.col("cluster")))
        after = _costs(moved.select(*keys, "id", "labels", F.col("next").alias("cluster")), keys)
        better = [key for key in costs if after[key][0] < costs[key][0]]
        halvings = {key: max(0, halvings[key] - 1) if key in better else halvings[key] + 1 for key in costs}
        if better:
            costs |= {key: after[key] for key in better}
            accepted = of_starts([(*key, 1) for key in better], "accepted")
            cluster = F.when(F.col("accepted") == 1, F.col("next")).otherwise(F.col("cluster"))
            points = placed(moved.join(accepted, keys, "left").select(*keys, "id", "labels", cluster.alias("cluster")), costs)
            movers = None


def combine_runs(labels: DataFrame, group_cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """Group cols, id, cluster, contradicted, cosampled: the partition that contradicts a group's runs least.

    ``labels``: group cols (whole numbers), run, id, cluster, one row for each point that a run drew.
    ``contradicted`` counts the runs that disagree with the partition on a point and another
    one, over all others, and ``cosampled`` the runs that drew both.  Clusters are numbered
    from 0 in each group.
    """
    group_cols = list(group_cols)
    keys = [*group_cols, "start"]
    coded = labels.select(*group_cols, F.col(id_col).alias("id"), F.expr(f"shiftleft(CAST(run AS bigint), {_RUN_SHIFT}) + cluster").alias("label"))
    points = stored(coded.groupBy(*group_cols, "id").agg(F.collect_list("label").alias("labels")), "labelled-points")
    runs = labels.select(*group_cols, F.col("run").cast("long").alias("start")).distinct()
    own = F.filter("labels", lambda x: F.shiftright(x, _RUN_SHIFT) == F.col("start"))
    starts = points.join(runs, group_cols).withColumn("cluster", F.get(own, F.lit(0)))
    found, costs = _descend(starts, keys)

    best: dict[tuple, tuple] = {}
    for key, cost in costs.items():
        best[key[:-1]] = min(best.get(key[:-1], (cost, key)), (cost, key))
    chosen = _of_starts(starts, keys, [key for _, key in best.values()])
    found = stored(found.join(chosen, keys, "left_semi"), "combined")

    each = found.select(*group_cols, "id", F.explode("labels").alias("label")).withColumn("run", F.shiftright("label", _RUN_SHIFT))
    alike = each.groupBy(*group_cols, "run", "label").agg(F.count("*").alias("alike"))
    drawn = alike.groupBy(*group_cols, "run").agg(F.sum("alike").alias("drawn"))
    sums = each.join(alike.join(drawn, [*group_cols, "run"]), [*group_cols, "run", "label"]).groupBy(*group_cols, "id").agg(
        F.sum(F.col("alike") - 1).alias("together"), F.sum(F.col("drawn") - 1).alias("cosampled")
    )
    numbers = dense_index(found.select(*group_cols, "cluster").distinct(), group_cols, "cluster", "number")
    return found.join(sums, [*group_cols, "id"]).join(numbers, [*group_cols, "cluster"]).select(
        *group_cols, F.col("id").alias(id_col), F.col("number").cast("int").alias("cluster"), (F.col("together") + F.col("own")).alias("contradicted"), "cosampled"
    )
