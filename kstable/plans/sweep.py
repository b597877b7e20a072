"""The consensus sweep and the final refit, composed from the operators.

``consensus_kmeans`` runs the whole method on one table of points with the caller's parameters.

``sweep`` takes points and per-group parameters and returns labels and scores
for every candidate K of every group.  A *group* is one independent sweep:
the whole table (no group columns), one data set, or one request.  All runs
and all Ks of all groups are fitted as one batch of k-means models, so a
step costs one Spark job however many models are in flight.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kstable.operators import consensus, kmeans, pair_blocks, pair_sampling, sampling, selection
from kstable.session import stored

#: Points up to which a single sweep counts all pairs even if estimates would do.
EXACT_POINTS = 50_000


@dataclass
class Sweep:
    drawn: DataFrame  # group cols, run, id, seed
    fit: kmeans.KMeansFit  # models keyed by group cols, run, k
    labels: DataFrame  # group cols, k, run, id, cluster
    scores: DataFrame  # group cols, k, literal_score, pooled/mean consensus, ambiguity, ...


def _known_limit(candidates: DataFrame, column: str) -> int | str:
    """The largest candidate K as a number when it is small enough for a windowed
    limit (one tiny aggregate over the candidate table), else the column name."""
    top = candidates.agg(F.max("k")).collect()[0][0]
    if top is not None and int(top) <= sampling.WINDOW_LIMIT:
        return int(top)
    return column


def _packed_starts(first: DataFrame, ks: DataFrame, group_cols: Sequence[str], run_cols: Sequence[str], vec_col: str) -> DataFrame:
    """Ranked starting points with their vectors to centres: one row per group, run and k, with the first k vectors."""
    g = list(group_cols)
    packed = first.groupBy(*g, *run_cols).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_rank").alias("r"), F.col(vec_col).alias("v")))),
            lambda x: x["v"],
        ).alias("_all")
    )
    k = F.col("k").cast("int").alias("k")
    if g:
        with_k = packed.join(ks.select(*g, k), g)
    else:
        with_k = packed.withColumn("k", F.explode(F.array(*[F.lit(r["k"]) for r in ks.select(k).distinct().collect()])))
    return with_k.select(*g, *run_cols, "k", F.slice("_all", 1, F.col("k")).alias("cents"))


def _first_ids(drawn: DataFrame, ks: DataFrame, group_cols: Sequence[str], run_cols: Sequence[str], seed, run: int | str, id_col: str, name_col: str | None = None) -> DataFrame:
    """Ids of the first k points of each group and run by the ``init`` draw key, ranked from 1."""
    g = list(group_cols)
    limit = _known_limit(ks, "_kmax")
    top = ks.groupBy(*g).agg(F.max("k").alias("_kmax"))
    with_top = drawn.join(top, g) if g else drawn.withColumn("_kmax", F.lit(int(top.collect()[0][0])))
    first = sampling.first_by_draw(with_top, [*g, *run_cols], limit, "init", seed, run, id_col, "_rank", name_col)
    return first.where("_rank <= _kmax").select(*g, *run_cols, id_col, "_rank")


def _join_vectors(points: DataFrame, group_cols: Sequence[str], id_col: str, vec_col: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.join(points.select(*group_cols, id_col, vec_col), [*group_cols, id_col])


def label_resamples(
    points: DataFrame,
    params: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str] = (),
    id_col: str = "id",
    vec_col: str = "vec",
    name_col: str | None = None,
    with_vectors: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, kmeans.KMeansFit, DataFrame]:
    """Resample and cluster every (run, K): the draws, the fit and the labels of a ``Sweep``.

    ``params``: group cols + sample_size, n_resamples, seed, tol, max_iter.
    ``candidates``: group cols + k.  ``points``: group cols + id, vec.
    Each run keeps min(sample_size, N) points.  Without group columns the
    whole table is one sweep and ``params`` has one row, read as constants.
    Draws go by ``name_col`` of the points if given, else by their ids.  Where groups share
    points, ``with_vectors`` adds vectors to rows of (group cols, id) without a copy for each group.
    """
    with_vectors = with_vectors or _join_vectors(points, group_cols, id_col, vec_col)
    g = list(group_cols)
    name = [name_col] if name_col else []
    if g:
        p = points.select(*g, id_col, *name).join(params.select(*g, "sample_size", "n_resamples", "seed"), g)
        size: int | str = "sample_size"
        runs: int | str = "n_resamples"
    else:
        prm = params.collect()[0]
        p = points.select(id_col, *name).withColumn("seed", F.lit(int(prm["seed"])).cast("long"))
        size, runs = int(prm["sample_size"]), int(prm["n_resamples"])
    # Draws are made on ids; each vector is stored once, with the runs that drew it.
    drawn = stored(sampling.resample(p, g, size, runs, "seed", id_col, "run", name_col=name_col).select(*g, "run", id_col, "seed"), "draws")
    named = drawn.join(points.select(*g, id_col, *name), [*g, id_col]) if name else drawn
    first = _first_ids(named, candidates, g, ["run"], "seed", "run", id_col, name_col)
    init = _packed_starts(with_vectors(first), candidates, g, ["run"], vec_col)
    if g:
        init = init.join(params.select(*g, "tol", "max_iter"), g)
    else:
        init = init.withColumn("tol", F.lit(float(prm["tol"]))).withColumn("max_iter", F.lit(int(prm["max_iter"])))
    runs_of_point = drawn.groupBy(*g, id_col).agg(F.collect_list("run").alias("runs"))
    fitted = kmeans.fit(with_vectors(runs_of_point), init, g, ["run", "k"], "tol", "max_iter", id_col, vec_col, runs_col="runs")
    return drawn, fitted, stored(fitted.labels().select(*g, "k", "run", id_col, "cluster"), "labels")


def label_copies(
    ids: DataFrame, copies: DataFrame, copy_col: str, params: DataFrame, candidates: DataFrame, id_col: str = "id", vec_col: str = "vec"
) -> DataFrame:
    """``label_resamples`` of several tables with the same ids, which share their draws: copy, k, run, id, cluster.

    ``ids``: id, a row for each point.  ``copies``: copy, id, vec.  ``params`` has one row.
    """
    prm = params.first()
    seed = int(prm["seed"])
    drawn = stored(sampling.resample(ids.select(id_col), [], int(prm["sample_size"]), int(prm["n_resamples"]), seed, id_col).select("run", id_col), "draws")
    first = _first_ids(drawn, candidates, [], ["run"], seed, "run", id_col)
    init = _packed_starts(copies.join(first, id_col), candidates, [], [copy_col, "run"], vec_col)
    runs_of_point = drawn.groupBy(id_col).agg(F.collect_list("run").alias("runs"))
    tol, max_iter = float(prm["tol"]), int(prm["max_iter"])
    fitted = kmeans.fit(copies.join(runs_of_point, id_col), init, [copy_col], ["run", "k"], tol, max_iter, id_col, vec_col, runs_col="runs")
    return stored(fitted.labels().select(copy_col, "k", "run", id_col, "cluster"), "labels")


def sweep(
    points: DataFrame,
    params: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str] = (),
    id_col: str = "id",
    vec_col: str = "vec",
    name_col: str | None = None,
    tolerance: float | None = None,
    with_vectors: Callable[[DataFrame], DataFrame] | None = None,
) -> Sweep:
    """Score each K by consensus over the runs of ``label_resamples``, which describes the tables.

    All cosampled pairs are counted.  With a ``tolerance``, sampled ones are, so that mean
    consensus and ambiguity stay within it of their exact values.
    """
    g = list(group_cols)
    drawn, fitted, labels = label_resamples(points, params, candidates, g, id_col, vec_col, name_col, with_vectors)
    if tolerance:
        # Sampling wants groups, so a lone sweep gets one.
        counts = pair_sampling.sampled_pair_counts(labels.withColumn("_sweep", F.lit(0)), ["_sweep", *g, "k"], tolerance, 0.999, id_col=id_col)
    else:
        counts = pair_blocks.pair_counts(labels, [*g, "k"], id_col)
    scored = consensus.consensus_scores(counts, [*g, "k"])
    cands = candidates.select(*g, F.col("k").cast("int").alias("k"))
    if g:
        n = points.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
        lit_score = (
            n.join(params.select(*g, "sample_size"), g)
            .withColumn("_s", F.least(F.col("sample_size").cast("long"), F.col("_n")))
            .select(*g, (F.lit(2.0) * F.col("_s") / (F.col("_n") * (F.col("_n") - 1))).alias("literal_score"))
        )
        scores = cands.join(lit_score, g).join(scored, [*g, "k"], "left")
    else:
        n_all = points.count()
        s_all = min(int(params.first()["sample_size"]), n_all)
        value = 2.0 * s_all / (n_all * (n_all - 1)) if n_all >= 2 else None
        scores = cands.withColumn("literal_score", F.lit(value).cast("double")).join(scored, ["k"], "left")
    return Sweep(drawn, fitted, labels, stored(scores, "scores"))


def seeded_init(
    points: DataFrame,
    ks: DataFrame,
    group_cols: Sequence[str],
    seed,
    id_col: str = "id",
    vec_col: str = "vec",
    with_vectors: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Starting centres of a full-data fit: the first k points by ``init:<seed>:-1:<id>``.

    ``ks``: group cols + k.  Returns group cols, k, cents.
    """
    ids = points.drop(vec_col)
    first = _first_ids(ids, ks, group_cols, [], seed, -1, id_col)
    with_vectors = with_vectors or _join_vectors(points, group_cols, id_col, vec_col)
    return _packed_starts(with_vectors(first), ks, group_cols, [], vec_col)


def sweep_tables(
    points: DataFrame, ks: Sequence[int], sample_size: int | float, n_resamples: int, tol: float, max_iter: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """``params`` and ``candidates`` of one sweep over the points.

    ``sample_size`` is a number of points, or below 1 a share of them.  It must reach the largest K.
    """
    spark = points.sparkSession
    size = int(sample_size * points.count()) if sample_size < 1 else int(sample_size)
    if size < max(ks):
        raise ValueError(f"a sample of {size} points is smaller than the largest K, {max(ks)}")
    params = spark.createDataFrame(
        [(size, n_resamples, seed, float(tol), max_iter)], "sample_size long, n_resamples int, seed long, tol double, max_iter int"
    )
    return params, spark.createDataFrame([(int(k),) for k in ks], "k int")


@dataclass
class ConsensusKMeans:
    sweep: Sweep
    chosen: DataFrame  # k, score
    fit: kmeans.KMeansFit  # the refit on all points, keyed by k

    def write(self, out_dir: str, id_name: str = "id") -> dict[str, str]:
        """Write every K's scores, the chosen K, the centres and the partition of all points."""
        tables = {
            "scores": self.sweep.scores,
            "chosen_k": self.chosen,
            "centres": self.fit.summary(),
            "partition": self.fit.labels().select(F.col(self.fit.id_col).alias(id_name), "cluster", "sq_dist"),
        }
        paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in tables}
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(paths[name])
        return paths


def consensus_kmeans(
    points: DataFrame,
    ks: Sequence[int],
    sample_size: int | float,
    n_resamples: int,
    tol: float = 1e-12,
    max_iter: int = 100,
    seed: int = 42,
    tolerance: float | None = None,
) -> ConsensusKMeans:
    """Sweep ``ks`` over the points (id, vec), choose the K of lowest ambiguity and refit on all points.

    ``sample_size`` is a number of points, or below 1 a share of them.  It must reach the largest K.
    Counting all pairs grows with the square of the points.  With a ``tolerance``, more than
    ``EXACT_POINTS`` points are scored on sampled pairs, and ambiguity stays within it.
    """
    params, candidates = sweep_tables(points, ks, sample_size, n_resamples, tol, max_iter, seed)
    if tolerance and points.count() <= EXACT_POINTS:
        tolerance = None
    if dict(points.dtypes)["id"] == "string":
        # Every run and K labels its points, so in the sweep long ids give way to numbers.
        numbered = stored(points.select(F.monotonically_increasing_id().alias("id"), F.col("id").alias("name"), "vec"), "numbered-points")
        swept = sweep(numbered, params, candidates, [], name_col="name", tolerance=tolerance)
    else:
        swept = sweep(points, params, candidates, [], tolerance=tolerance)
    chosen = selection.select_k(swept.scores, [], "ambiguity")
    init = seeded_init(points, chosen.select("k"), [], seed)
    return ConsensusKMeans(swept, chosen, kmeans.fit(points, init, [], ["k"], tol, max_iter))
