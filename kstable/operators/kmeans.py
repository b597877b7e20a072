"""Batched Lloyd k-means: many independent models advance in the same Spark job.

A *model* is identified by ``group_cols + model_cols``.  Its points are the rows of
``points`` with the same ``group_cols``, so one points table serves every cluster
count fitted on it.  With ``runs_col`` a point also lists the resampling runs that drew
it, and a model sees the points of its own ``run``: each vector is stored once,
however many runs hold it.

Models are fitted in blocks of bounded size.  A step sends the centres of a block to
all tasks; a NumPy kernel finds each point's nearest centre (the lowest cluster
number wins ties) and adds up coordinates per model and cluster within its partition,
and Spark adds these partial sums.  Every centre then becomes its mean (an empty
cluster keeps its centre).  A model stops after the first step whose summed squared
move is <= its ``tol`` or after ``max_iter`` steps.  Final labels come from the same
kernel.  The driver holds one block of centres at a time.

Many models have few points.  Where the points of a group, or of each of its runs, are
few enough for a task, all steps of their models are made there, so that neither the
number of jobs nor the driver's memory grows with the number of such models.  The models
of such a group are dealt to a few tasks, and its vectors are sent once to each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kstable.functions.vectors import nearest_centre
from kstable.session import scratch_dir, stored

#: Centre coordinates, 8 bytes each, that are sent to the tasks together.  One model
#: is never split, so a larger one makes a block of its own.
BLOCK_BYTES = 64 * 1024 * 1024

#: Coordinates, 8 bytes each, up to which the points of a group or run are brought into one task.
#: These 64 MB take a few times as much there.  Larger ones are read again for every step, which costs several times the work.
TASK_VALUES = 8_000_000

#: Models without runs that share one copy of their points in a task.
_MODELS_A_TASK = 8

#: Distances held at once.
_DISTANCES = 1_000_000


@dataclass
class KMeansFit:
    """Result of a batched fit.

    ``models``: keys, ``cents`` (array of centres by cluster), ``iterations``,
    ``shift`` (summed squared move of the last step), ``converged``, and ``in_task``,
    whether the model's points are few enough for one task.
    """

    points: DataFrame
    models: DataFrame
    group_cols: list[str]
    model_cols: list[str]
    id_col: str
    vec_col: str
    weight_col: str | None
    runs_col: str | None
    block_bytes: int
    shares: DataFrame | None = None  # group cols, shares: groups fitted in tasks, and how many tasks for each

    @property
    def keys(self) -> list[str]:
        return [*self.group_cols, *self.model_cols]

    def centres(self) -> DataFrame:
        """One row per model and cluster: keys, cluster, centroid, iterations, converged."""
        return self.models.select(
            *self.keys,
            F.posexplode("cents").alias("cluster", "centroid"),
            "iterations",
            "converged",
            "shift",
        ).withColumn("cluster", F.col("cluster").cast("int"))

    def labels(self) -> DataFrame:
        """Every point of every model labelled against the final centres."""
        carried = [self.id_col, *([self.weight_col] if self.weight_col else [])]
        types = dict(self.models.dtypes) | dict(self.points.dtypes)
        schema = ", ".join([f"`{c}` {types[c]}" for c in [*self.keys, *carried]] + ["cluster int", "sq_dist double"])
        few = self.models.where("in_task")
        parts = [_in_tasks(self, few, _label_unit(self, carried), schema)] if self.shares is not None else []
        for block in centre_blocks(self.models.where("NOT in_task"), self.block_bytes):
            if not block and parts:
                break
            centres = _by_group([(row, np.array(row["cents"])) for row in block], self.group_cols, self.model_cols)
            label, _ = _kernels(self.points.sparkSession.sparkContext.broadcast(centres), self, carried)
            parts.append(_points_of_groups(self, centres).mapInPandas(label, schema))
        return reduce(DataFrame.unionAll, parts)

    def summary(self) -> DataFrame:
        """Per model and cluster: centroid, size (or summed weight) and sse against the final centres."""
        lab = self.labels()
        w = F.col(self.weight_col) if self.weight_col else F.lit(1)
        stats = lab.groupBy(*self.keys, "cluster").agg(
            F.sum(w).cast("long").alias("size"), F.sum(w * F.col("sq_dist")).alias("sse")
        )
        return (
            self.centres()
            .join(stats, [*self.keys, "cluster"], "left")
            .withColumn("size", F.coalesce(F.col("size"), F.lit(0).cast("long")))
            .withColumn("sse", F.coalesce(F.col("sse"), F.lit(0.0)))
        )


def pack_centres(centres: DataFrame, keys: Sequence[str], cluster_col: str = "cluster", centroid_col: str = "centroid") -> DataFrame:
    """(keys, cluster, centroid) rows to one row per model with ``cents`` ordered by cluster."""
    return centres.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(cluster_col).alias("c"), F.col(centroid_col).alias("v")))),
            lambda s: s["v"],
        ).alias("cents")
    )


def assign(points: DataFrame, models: DataFrame, keys: Sequence[str], id_col: str = "id", vec_col: str = "vec") -> DataFrame:
    """Label each point with its nearest centre in the model of its keys: keys, id, cluster, sq_dist."""
    near = nearest_centre(F.col(vec_col), F.col("cents"))
    return points.join(models.select(*keys, "cents"), list(keys)).select(
        *keys, id_col, near["cluster"].cast("int").alias("cluster"), near["sq_dist"].alias("sq_dist")
    )


def centre_blocks(models: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Rows of a models table, together holding about ``block_bytes`` of centres."""
    block: list[Row] = []
    size = 0
    for row in models.toLocalIterator():
        if block and size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(row)
        size += 8 * sum(map(len, row["cents"]))
    yield block


def _by_group(models: list[tuple[Row, np.ndarray]], group_cols: Sequence[str], model_cols: Sequence[str]) -> dict:
    """Centres as the kernel looks them up: {group key: [(model key, centres)]}."""
    out: dict = {}
    for row, centres in models:
        out.setdefault(tuple(row[c] for c in group_cols), []).append((tuple(row[c] for c in model_cols), centres))
    return out


def _points_of_groups(fit: KMeansFit, groups: dict) -> DataFrame:
    """The points of groups that have models.  They lie in neighbouring files, so others are hardly read."""
    if not fit.group_cols or not groups or None in next(zip(*groups)):
        return fit.points
    return fit.points.where(F.col(fit.group_cols[0]).isin(sorted({group[0] for group in groups})))


def _dealt_groups(fit: KMeansFit, models: DataFrame, task_values: int) -> DataFrame:
    """Groups whose points, or those of each run, fit a task: group cols, ``shares``.

    A share is a task with some of the group's models, by run if there are runs.
    """
    g = fit.group_cols
    n_parts = int(models.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = fit.points.select(*g, F.size(fit.vec_col).alias("values"), *([F.explode(fit.runs_col).alias("run")] if fit.runs_col else []))
    if not fit.runs_col:
        n_models = models.groupBy(*g).agg(F.ceil(F.count("*") / F.lit(_MODELS_A_TASK)).cast("int").alias("shares"))
        sizes = values.groupBy(*g).agg(F.sum("values").alias("largest")).join(n_models, g)
        return stored(sizes.where(F.col("largest") <= task_values).select(*g, "shares"), "few-points")
    of_run = values.groupBy(*g, "run").agg(F.sum("values").alias("values"))
    sizes = of_run.groupBy(*g).agg(F.max("values").alias("largest"), F.sum("values").alias("all"), F.count("*").alias("runs"))
    few = stored(sizes.where(F.col("largest") <= task_values), "few-points")
    # Few groups are dealt to more tasks than their size asks for, so that all have work.
    enough = -(-2 * n_parts // max(1, few.count()))
    shares = F.least(F.col("runs"), F.greatest(F.lit(enough), F.ceil(4 * F.col("all") / F.lit(task_values))))
    return few.select(*g, shares.cast("int").alias("shares"))


def _in_tasks(fit: KMeansFit, models: DataFrame, work, schema: str) -> DataFrame:
    """``work(points, models)`` for each share of a group's models, as pandas tables."""
    g = fit.group_cols
    n_parts = int(models.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_shares = lambda rows: rows.join(F.broadcast(fit.shares), g) if g else rows.crossJoin(F.broadcast(fit.shares))
    if fit.runs_col:
        of_model, of_point = F.expr("pmod(run, shares)"), F.expr(f"array_distinct(transform(`{fit.runs_col}`, r -> pmod(r, shares)))")
    else:
        of_model, of_point = F.pmod(F.xxhash64(F.lit(0), *fit.model_cols), "shares"), F.expr("transform(sequence(0, shares - 1), share -> CAST(share AS bigint))")
    sides = with_shares(fit.points).withColumn("_share", F.explode(of_point)), with_shares(models).withColumn("_share", of_model)
    # Work is not in proportion to bytes, so small partitions are not to be merged.
    points, models = (side.drop("shares").withColumn("_share", F.col("_share").cast("long")).repartition(n_parts, *g, "_share").groupBy(*g, "_share") for side in sides)
    return points.cogroup(models).applyInPandas(work, schema)


def _squared_distances(vectors: np.ndarray, cents: np.ndarray) -> np.ndarray:
    dist = np.zeros((len(vectors), len(cents)))
    for i in range(vectors.shape[1]):
        diff = vectors[:, i : i + 1] - cents[None, :, i]
        dist += diff * diff
    return dist


def _distances_to(vectors: np.ndarray, cents: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to the centre in the same row."""
    dist = np.zeros(len(vectors))
    for i in range(vectors.shape[1]):
        diff = vectors[:, i] - cents[:, i]
        dist += diff * diff
    return dist


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _members(vectors: np.ndarray, lengths: np.ndarray, models: Sequence[np.ndarray]) -> np.ndarray:
    """Whether a centre (row; those of all models, one after the other) is its model's nearest to a vector (column).

    Nearest by ``_squared_distances``, the lowest on ties.  One product of matrices settles all
    vectors but those for which two centres of a model are as near to within rounding; only
    these have their distances added up dimension by dimension.
    """
    cents = np.concatenate(models)
    size = _lengths(cents)
    near = cents @ vectors.T
    near *= -2
    near += (size * size)[:, None]
    inside = np.empty(near.shape, dtype=bool)
    rounding = 4 * (vectors.shape[1] + 4) * np.finfo("float64").eps
    at = 0
    for own in models:
        rows = slice(at, at + len(own))
        at = rows.stop
        limit = near[rows].min(axis=0)
        limit += rounding * (lengths + size[rows].max()) ** 2
        np.less_equal(near[rows], limit, out=inside[rows])
        found = inside[rows].view(np.uint8).sum(axis=0, dtype=np.uint8 if len(own) < 256 else np.int64)
        unsure = np.flatnonzero(found != 1)
        if len(unsure):
            nearest = _squared_distances(vectors[unsure], own).argmin(axis=1)
            inside[rows, unsure] = nearest == np.arange(len(own))[:, None]
    return inside


def _nearest(vectors: np.ndarray, lengths: np.ndarray, cents: np.ndarray) -> np.ndarray:
    """Each vector's nearest centre by ``_squared_distances``, the lowest on ties."""
    return _members(vectors, lengths, [cents]).argmax(axis=0)


def _bunches(models: list[tuple], n_vectors: int) -> Iterator[list[tuple]]:
    """Some (key, centres) at a time, so that their distances to the vectors are not too many."""
    bunch: list[tuple] = []
    for model in models:
        if bunch and n_vectors * (len(model[1]) + sum(len(cents) for _, cents in bunch)) > _DISTANCES:
            yield bunch
            bunch = []
        bunch.append(model)
    if bunch:
        yield bunch


def _rows_of_runs(runs: Sequence[np.ndarray]) -> dict[int, np.ndarray]:
    """For each run, the places of the points that it drew."""
    every = np.concatenate(runs)
    order = every.argsort(kind="stable")
    found, first = np.unique(every[order], return_index=True)
    rows = np.repeat(np.arange(len(runs)), [len(own) for own in runs])[order]
    return dict(zip(found.tolist(), np.split(rows, first[1:])))


def _by_run(runs_col: str | None, points, models) -> Iterator[tuple]:
    """(points, models) of each run in a task, or all of them where there are no runs."""
    if not runs_col:
        yield points, models
        return
    drawn = _rows_of_runs(points[runs_col].to_numpy()) if len(points) else {}
    for run, own in models.groupby("run"):
        yield points.iloc[drawn.get(run, [])], own


def _fit_unit(fit: KMeansFit):
    """All steps of the models of one task: rows of the ``models`` table."""
    keys, id_col, vec_col, weight_col, runs_col = fit.keys, fit.id_col, fit.vec_col, fit.weight_col, fit.runs_col

    def steps(vectors, lengths, weights, active):
        """Rows of a few models that advance together."""
        step = 0
        while active:
            step += 1
            inside = _members(vectors, lengths, [cents for _, cents in active]) * weights
            counts, sums = inside.sum(axis=1)[:, None], inside @ vectors
            at, going = 0, []
            for model, cents in active:
                count, total = counts[at : at + len(cents)], sums[at : at + len(cents)]
                at += len(cents)
                moved = np.where(count > 0, total / np.where(count > 0, count, 1), cents)
                shift = float(((moved - cents) ** 2).sum())
                if shift <= model["tol"] or step >= model["max_iter"]:
                    yield (*(model[key] for key in keys), moved.tolist(), step, shift, shift <= model["tol"], True)
                else:
                    going.append((model, moved))
            active = going

    def work(points, models):
        import pandas as pd

        rows = []
        for mine, own in _by_run(runs_col, points.sort_values(id_col), models):
            started = [(model, np.stack(model["cents"])) for model in own.to_dict("records")]
            # A run may have drawn no points; its centres stay.
            vectors = np.stack(mine[vec_col].to_numpy()) if len(mine) else np.empty((0, started[0][1].shape[1] if started else 0))
            weights = mine[weight_col].to_numpy(dtype="float64") if weight_col else np.ones(len(mine))
            for bunch in _bunches(started, len(mine)):
                rows.extend(steps(vectors, _lengths(vectors), weights, bunch))
        return pd.DataFrame(rows, columns=[*keys, "cents", "iterations", "shift", "converged", "in_task"])

    return work


def _label_unit(fit: KMeansFit, carried: Sequence[str]):
    """Labels of one task's points in each of its models."""
    keys, vec_col, runs_col = fit.keys, fit.vec_col, fit.runs_col

    def work(points, models):
        import pandas as pd

        columns = [*keys, *carried, "cluster", "sq_dist"]
        parts = []
        for mine, own in _by_run(runs_col, points, models):
            if mine.empty:
                continue
            vectors = np.stack(mine[vec_col].to_numpy())
            lengths = _lengths(vectors)
            for model in own.to_dict("records"):
                cents = np.stack(model["cents"])
                nearest = _nearest(vectors, lengths, cents)
                out = mine[carried].assign(cluster=nearest, sq_dist=_distances_to(vectors, cents[nearest]), **{key: model[key] for key in keys})
                parts.append(out[columns])
        return pd.concat(parts) if parts else pd.DataFrame(columns=columns)

    return work


def _kernels(centres, fit: KMeansFit, carried: Sequence[str]) -> tuple:
    """Two ``mapInPandas`` functions over points: their labels, and sums per model and cluster.

    Labels are those of squared distances added dimension by dimension, left to right, as the
    SQL expression ``squared_distance`` does.
    """
    groups, models, keys = fit.group_cols, fit.model_cols, fit.keys
    vec_col, weight_col, runs_col = fit.vec_col, fit.weight_col, fit.runs_col
    run_at = models.index("run") if runs_col else None

    def met(batches):
        """Points that some models share, with these models: group, points, their places, vectors, lengths, models."""
        for batch in batches:
            if batch.empty:
                continue
            for group, part in batch.groupby(groups, sort=False) if groups else [((), batch)]:
                of_group = centres.value.get(tuple(group), ())
                if not of_group:
                    continue
                vectors = np.stack(part[vec_col].to_numpy())
                lengths = _lengths(vectors)
                if not runs_col:
                    yield group, part, np.arange(len(part)), vectors, lengths, of_group
                    continue
                of_run: dict = {}
                for found in of_group:
                    of_run.setdefault(found[0][run_at], []).append(found)
                for run, rows in _rows_of_runs(part[runs_col].to_numpy()).items():
                    if run in of_run:
                        yield group, part, rows, vectors[rows], lengths[rows], of_run[run]

    def label(batches):
        for group, part, rows, mine, lengths, found in met(batches):
            for model, cents in found:
                nearest = _nearest(mine, lengths, cents)
                out = part[carried].iloc[rows].assign(cluster=nearest, sq_dist=_distances_to(mine, cents[nearest]))
                for name, value in zip(keys, (*group, *model)):
                    out[name] = value
                yield out[[*keys, *carried, "cluster", "sq_dist"]]

    def add_up(batches):
        import pandas as pd

        sums: dict = {}
        for group, part, rows, mine, lengths, found in met(batches):
            weights = part[weight_col].to_numpy(dtype="float64")[rows] if weight_col else np.ones(len(rows))
            for bunch in _bunches(found, len(rows)):
                members = _members(mine, lengths, [cents for _, cents in bunch])
                inside = members * weights
                counts, totals = inside.sum(axis=1), inside @ mine
                if not np.isfinite(totals).all():
                    # A value that is not finite belongs to its own cluster's sum alone.
                    totals = np.stack([(weights[:, None] * mine)[own].sum(axis=0) for own in members])
                clusters = [(*group, *model, cluster) for model, cents in bunch for cluster in range(len(cents))]
                for at in np.flatnonzero(members.any(axis=1)).tolist():
                    count, added = sums.get(clusters[at], (0.0, 0.0))
                    sums[clusters[at]] = count + counts[at], added + totals[at]
        yield pd.DataFrame([(*key, *value) for key, value in sums.items()], columns=[*keys, "cluster", "_n", "_s"])

    return label, add_up


def _merge_sums(batches):
    """Add the partial sums of each cluster, which arrive one row a task, so that no row grows with their number."""
    import pandas as pd

    sums: dict = {}
    columns = None
    for batch in batches:
        columns = batch.columns
        for *key, count, total in batch.itertuples(index=False, name=None):
            counted, added = sums.get(tuple(key), (0.0, 0.0))
            sums[tuple(key)] = counted + count, added + total
    if sums:
        yield pd.DataFrame([(*key, *value) for key, value in sums.items()], columns=columns)


def _fit_block(fit: KMeansFit, block: list[Row]) -> list[tuple]:
    """Steps until every model of the block has stopped; rows of the ``models`` table."""
    spark = fit.points.sparkSession
    types = dict(fit.models.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in fit.keys] + ["cluster int", "_n double", "_s array<double>"])
    start = {tuple(row[c] for c in fit.keys): row for row in block}
    cents = {key: np.array(row["cents"], dtype="float64") for key, row in start.items()}
    done: dict[tuple, tuple] = {}
    step = 0
    while len(done) < len(start):
        step += 1
        active = [key for key in start if key not in done]
        of_group = _by_group([(start[key], cents[key]) for key in active], fit.group_cols, fit.model_cols)
        sent = spark.sparkContext.broadcast(of_group)
        _, add_up = _kernels(sent, fit, [])
        partial = _points_of_groups(fit, of_group).mapInPandas(add_up, schema).repartition(*fit.keys, "cluster")
        rows = partial.mapInPandas(_merge_sums, schema).collect()
        sent.destroy()
        moved = {key: cents[key].copy() for key in active}
        for row in rows:
            moved[tuple(row[c] for c in fit.keys)][row["cluster"]] = np.array(row["_s"]) / row["_n"]
        for key in active:
            shift = float(((moved[key] - cents[key]) ** 2).sum())
            cents[key] = moved[key]
            if shift <= start[key]["tol"] or step >= start[key]["max_iter"]:
                done[key] = (*key, cents[key].tolist(), step, shift, shift <= start[key]["tol"], False)
    return list(done.values())


def fit(
    points: DataFrame,
    init: DataFrame,
    group_cols: Sequence[str],
    model_cols: Sequence[str],
    tol: float | str = 1e-12,
    max_iter: int | str = 100,
    id_col: str = "id",
    vec_col: str = "vec",
    weight_col: str | None = None,
    runs_col: str | None = None,
    block_bytes: int = BLOCK_BYTES,
    task_values: int = TASK_VALUES,
) -> KMeansFit:
    """Run Lloyd's algorithm for every model in ``init`` until each stops.

    ``init`` holds keys plus ``cents`` (centres ordered by cluster), or keys
    plus ``cluster`` and ``centroid`` rows.  ``tol`` and ``max_iter`` are
    numbers or names of per-model columns of ``init``.  Every model runs at
    least one step.  ``runs_col`` names an array column with the runs that drew a
    point; ``run`` is then one of ``model_cols``.
    """
    keys = [*group_cols, *model_cols]
    if "cents" not in init.columns:
        extra = [c for c in (tol, max_iter) if isinstance(c, str)]
        packed = pack_centres(init, keys)
        if extra:
            packed = packed.join(init.select(*keys, *extra).dropDuplicates(keys), keys)
        init = packed
    start = init.select(
        *keys,
        "cents",
        (F.col(tol) if isinstance(tol, str) else F.lit(tol)).cast("double").alias("tol"),
        (F.col(max_iter) if isinstance(max_iter, str) else F.lit(max_iter)).cast("int").alias("max_iter"),
    )
    # Both tables are stored once: steps then scan files instead of drawing again.
    start = stored(start, "starting-centres")
    points = points.select(*group_cols, id_col, vec_col, *[c for c in (weight_col, runs_col) if c])
    if group_cols:  # Neighbouring rows share a group, so a task meets the models of few groups.
        n_parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        points = points.repartitionByRange(n_parts, *group_cols, id_col)
    points = stored(points, "fit-points")
    result = KMeansFit(points, start, list(group_cols), list(model_cols), id_col, vec_col, weight_col, runs_col, block_bytes)
    types = dict(start.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in keys] + ["cents array<array<double>>", "iterations int", "shift double", "converged boolean", "in_task boolean"])
    spark = points.sparkSession
    path = scratch_dir(spark, "fitted-centres")
    in_tasks = bool(group_cols or runs_col)
    if in_tasks:
        result.shares = _dealt_groups(result, start, task_values)
        _in_tasks(result, start, _fit_unit(result), schema).write.parquet(path)
        start = start.join(result.shares, group_cols, "left_anti") if group_cols else start.where(F.lit(result.shares.isEmpty()))
    for block in centre_blocks(start, block_bytes):
        if not block and in_tasks:
            break
        spark.createDataFrame(_fit_block(result, block), schema).coalesce(1).write.mode("append").parquet(path)
    result.models = spark.read.schema(schema).parquet(path)
    return result
