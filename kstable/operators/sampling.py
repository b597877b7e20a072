"""Reproducible sampling: exact-size subsamples, resamples, starting centres, bootstrap.

Every draw orders rows by a seeded md5 key (see ``functions.vectors.draw_key``)
and keeps the first n per group.  That choice is deterministic, can be
written in plain SQL, and gives the same rows however the data is
partitioned.

Keeping "the first n of a group" must not funnel a whole group into one task,
since one data set can hold a large share of all rows.  ``take_first`` does it
in three distributed passes: it counts each group, keeps without ranking every
row whose key lies safely below the expected n-th key, drops every row safely
above it, and ranks exactly only the thin band in between (a few times
sqrt(n) rows).  When a band turns out too narrow the whole group is ranked
exactly, so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kstable.session import stored

from kstable.functions.vectors import draw_key, key_fraction

# Spark replaces "row_number() <= n" by a per-partition limit before the
# shuffle only up to this n (spark.sql.optimizer.windowGroupLimitThreshold).
WINDOW_LIMIT = 1000

# Half-width of the band of ranked rows, in standard deviations of the
# binomial count below the expected cut.
_BAND_SIGMAS = 6.0


def _groups(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    if group_cols:
        return df, list(group_cols), False
    return df.withColumn("_one", F.lit(0)), ["_one"], True


def take_first(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    tie: str,
    n: int | str | Column,
    rank_col: str | None = None,
) -> DataFrame:
    """Rows among the first ``n`` of their group in ``(key, tie)`` order.

    ``key`` is a hex hash column, ``tie`` a unique id within the group.  ``n``
    is a number, or a column that is constant within each group.  With
    ``rank_col`` the 1-based position is added; that is meant for small n,
    since the kept rows of one group are ranked together.
    """
    if not group_cols:
        return _take_first_global(df, key, tie, n, rank_col)
    df, groups, added = _groups(df, group_cols)
    order = Window.partitionBy(*groups).orderBy(F.col(key), F.col(tie))
    if isinstance(n, int) and n <= WINDOW_LIMIT:
        out = df.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= n)
        out = out.withColumnRenamed("_rn", rank_col) if rank_col else out.drop("_rn")
        return out.drop("_one") if added else out

    n_col = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    d = df.withColumn("_u", key_fraction(key)).withColumn("_want", n_col.cast("long"))
    stats = (
        d.groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("_cnt"), F.max("_want").alias("_w"))
        .withColumn("_s", F.least(F.col("_w"), F.col("_cnt")))
        .withColumn("_p", F.col("_s") / F.col("_cnt"))
        .withColumn(
            "_delta",
            (F.lit(_BAND_SIGMAS) * F.sqrt(F.col("_cnt") * F.col("_p") * (F.lit(1.0) - F.col("_p"))) + F.lit(16.0))
            / F.col("_cnt"),
        )
        .select(*groups, "_s", (F.col("_p") - F.col("_delta")).alias("_lo"), (F.col("_p") + F.col("_delta")).alias("_hi"))
    )
    zoned = d.join(stats, groups).withColumn(
        "_zone", F.when(F.col("_u") < F.col("_lo"), 0).when(F.col("_u") <= F.col("_hi"), 1).otherwise(2)
    )
    counts = zoned.groupBy(*groups).agg(
        F.sum(F.when(F.col("_zone") == 0, 1).otherwise(0)).alias("_nlo"),
        F.sum(F.when(F.col("_zone") == 1, 1).otherwise(0)).alias("_nband"),
    )
    z = zoned.join(counts, groups)
    ok = (F.col("_nlo") <= F.col("_s")) & (F.col("_nlo") + F.col("_nband") >= F.col("_s"))
    # A band that missed the cut (vanishingly rare) ranks its whole group exactly.
    z = z.withColumn("_need", F.when(ok, F.col("_s") - F.col("_nlo")).otherwise(F.col("_s"))).withColumn(
        "_zone", F.when(ok, F.col("_zone")).otherwise(F.lit(1))
    )
    below = z.filter(F.col("_zone") == 0)
    band = (
        z.filter(F.col("_zone") == 1)
        .withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") <= F.col("_need"))
        .drop("_rn")
    )
    out = below.unionByName(band).drop("_u", "_want", "_s", "_lo", "_hi", "_zone", "_nlo", "_nband", "_need")
    if rank_col:
        out = out.withColumn(rank_col, F.row_number().over(order))
    return out.drop("_one") if added else out


def _take_first_global(df: DataFrame, key: str, tie: str, n: int | str | Column, rank_col: str | None) -> DataFrame:
    """``take_first`` for a table that is one group.

    A small n is a global top-n (``orderBy().limit()``, planned as a
    per-partition top-n plus a merge).  A large n keeps rows below a key
    threshold: the one group's count is collected, a band around the expected
    cut is ranked exactly, and rows below it are kept outright.
    """
    if isinstance(n, str) or isinstance(n, Column):
        got = df.agg(F.max(F.col(n) if isinstance(n, str) else n)).collect()[0][0]
        n = int(got) if got is not None else 0
    order = [F.col(key), F.col(tie)]
    if n <= WINDOW_LIMIT:
        out = df.orderBy(*order).limit(n)
        if rank_col:
            out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        return out
    u = key_fraction(key)
    cnt = df.count()
    s = min(n, cnt)
    if s == cnt:
        out = df
    else:
        p = s / cnt
        delta = (_BAND_SIGMAS * (cnt * p * (1 - p)) ** 0.5 + 16.0) / cnt
        lo, hi = p - delta, p + delta
        n_lo = df.filter(u < lo).count()
        band = df.filter((u >= lo) & (u <= hi))
        n_band = band.count()
        if not (n_lo <= s <= n_lo + n_band):
            lo, n_lo, band = -1.0, 0, df
        out = df.filter(u < lo).unionByName(band.orderBy(*order).limit(s - n_lo))
    if rank_col:
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return out


def subsample(
    points: DataFrame,
    group_cols: Sequence[str],
    size: int | str | Column,
    seed: int | str | Column = 42,
    run: int | str | Column = 0,
    id_col: str = "id",
    rank_col: str | None = None,
) -> DataFrame:
    """Exactly min(size, N) rows of each group, without replacement."""
    keyed = points.withColumn("_key", draw_key("sample", seed, run, id_col))
    return take_first(keyed, group_cols, "_key", id_col, size, rank_col).drop("_key")


def resample(
    points: DataFrame,
    group_cols: Sequence[str],
    size: int | str | Column,
    n_resamples: int | str | Column,
    seed: int | str | Column = 42,
    id_col: str = "id",
    run_col: str = "run",
    rank_col: str | None = None,
    name_col: str | None = None,
) -> DataFrame:
    """H independent subsamples per group, stacked and tagged by ``run`` 0..H-1.

    ``size`` and ``n_resamples`` are numbers, or columns that are constant within each group.
    ``name_col``, if given, holds what is drawn by instead of the id, and is left out of the result.
    """
    column = lambda x: F.lit(x) if isinstance(x, int) else F.col(x) if isinstance(x, str) else x
    h = column(n_resamples)
    in_run = [*group_cols, run_col]

    def keyed(rows: DataFrame) -> DataFrame:
        keys = rows.withColumn(run_col, F.explode(F.sequence(F.lit(0), h - F.lit(1)))).withColumn("_key", draw_key("sample", seed, run_col, name_col or id_col))
        return keys.drop(name_col) if name_col else keys

    if not rank_col:
        # All runs of a group have the same size, so rows far behind the cut go as soon as they are made.
        sizes = points.groupBy(*group_cols).agg(F.count("*").alias("_cnt"), F.max(column(size)).cast("long").alias("_want"), F.max(h).alias("_h"))
        share = F.least("_want", "_cnt") / F.col("_cnt")
        delta = (F.lit(_BAND_SIGMAS) * F.sqrt(F.col("_cnt") * share * (1 - share)) + 16) / F.col("_cnt")
        cuts = stored(sizes.where("_cnt > 0").select(*group_cols, F.least("_want", "_cnt").alias("_s"), "_h", (share - delta).alias("_lo"), (share + delta).alias("_hi")), "cuts")
        bounds = F.broadcast(cuts.select(*group_cols, "_lo", "_hi"))
        sized = points.join(bounds, list(group_cols)) if group_cols else points.crossJoin(bounds)
        near = keyed(sized).withColumn("_u", key_fraction("_key")).where("_u <= _hi").withColumn("_sure", F.expr("_u < _lo"))
        near = stored(near.withColumn("_key", F.when(~F.col("_sure"), F.col("_key"))).drop("_u", "_lo", "_hi"), "near-draws")
        found = near.groupBy(*in_run).agg(F.count_if("_sure").alias("_nlo"), F.count("*").alias("_n"))
        runs = cuts.select(*group_cols, "_s", F.explode(F.sequence(F.lit(0), F.col("_h") - 1)).alias(run_col))
        counts = stored(runs.join(found, in_run, "left").fillna(0, ["_nlo", "_n"]), "draw-counts")
        if counts.where("_nlo > _s OR _n < _s").isEmpty():
            order = Window.partitionBy(*in_run).orderBy("_key", id_col)
            band = near.where("NOT _sure").withColumn("_rn", F.row_number().over(order)).join(counts.select(*in_run, (F.col("_s") - F.col("_nlo")).alias("_need")), in_run)
            return near.where("_sure").unionByName(band.where("_rn <= _need").drop("_rn", "_need")).drop("_key", "_sure")
    return take_first(keyed(points), in_run, "_key", id_col, size, rank_col).drop("_key")


def first_by_draw(
    points: DataFrame,
    group_cols: Sequence[str],
    n: int | str | Column,
    purpose: str,
    seed: int | str | Column,
    run: int | str | Column,
    id_col: str = "id",
    rank_col: str = "rank",
    name_col: str | None = None,
) -> DataFrame:
    """The first n rows of each group by the ``purpose`` draw key, made of ``name_col`` or else the id, ranked from 1."""
    keyed = points.withColumn("_key", draw_key(purpose, seed, run, name_col or id_col))
    return take_first(keyed, group_cols, "_key", id_col, n, rank_col).drop("_key")


def dense_index(df: DataFrame, group_cols: Sequence[str], order_col: str, index_col: str = "idx") -> DataFrame:
    """Number the rows of each group 0..n-1 in ``order_col`` order (unique within the group).

    A range-partitioned sort spreads even the largest group over many tasks.
    Each partition's rows then get their position from a monotonically
    increasing id plus the count of the group's rows in earlier partitions.
    The sorted rows are stored first: a range partitioning that runs twice may
    cut the rows elsewhere, and numbers would repeat.
    """
    df, groups, added = _groups(df, group_cols)
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, *groups, order_col)
        .sortWithinPartitions(*groups, order_col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = stored(ordered, "numbered")
    pieces = ordered.groupBy("_pid", *groups).agg(F.min("_mid").alias("_m0"), F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    out = (
        ordered.join(pieces.drop("_c"), ["_pid", *groups])
        .withColumn(index_col, F.col("_off") + F.col("_mid") - F.col("_m0"))
        .drop("_pid", "_mid", "_m0", "_off")
    )
    return out.drop("_one") if added else out


# Draws per generated row when expanding bootstrap draw numbers, so that no
# single row holds an array as long as a whole data set.
_DRAW_CHUNK = 4096


def bootstrap_resample(
    points: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int,
    seed: int = 42,
    id_col: str = "id",
    run_col: str = "run",
    purpose: str = "boot",
) -> DataFrame:
    """Resamples with replacement: N draws per group and run, with multiplicity ``weight``.

    Points are numbered 0..N-1 by ascending id; draw j of run r picks number
    (first 15 hex digits of md5('<purpose>:<seed>:<group>:<r>:<j>')) mod N.
    Returns group columns, ``run``, ``id`` and ``weight`` (times drawn).
    """
    if len(group_cols) != 1:
        raise ValueError("bootstrap_resample expects exactly one group column")
    g = group_cols[0]
    numbered = dense_index(points.select(g, id_col), [g], id_col, "_idx")
    sizes = numbered.groupBy(g).agg(F.count(F.lit(1)).alias("_n"))
    chunks = (
        sizes.withColumn(run_col, F.explode(F.sequence(F.lit(0), F.lit(n_resamples - 1))))
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / _DRAW_CHUNK).cast("int"))))
        # With a number of partitions of its own: by their size these few rows would all go to one task.
        .repartition(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), g, run_col, "_chunk")
    )
    draws = chunks.withColumn(
        "_j",
        F.explode(
            F.sequence(
                (F.col("_chunk") * _DRAW_CHUNK).cast("long"),
                F.least(F.col("_n"), (F.col("_chunk") + 1) * _DRAW_CHUNK).cast("long") - F.lit(1),
            )
        ),
    )
    key = F.md5(F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), F.col(g).cast("string"), F.col(run_col).cast("string"), F.col("_j").cast("string")))
    draws = draws.withColumn("_idx", F.pmod(F.conv(F.substring(key, 1, 15), 16, 10).cast("bigint"), F.col("_n")))
    # Times are counted before the join.  The planner takes the numbers generated above for few
    # rows and would send all of them to the driver, so the join is told to shuffle.
    times = draws.groupBy(g, run_col, "_idx").agg(F.count(F.lit(1)).alias("weight"))
    return times.join(numbered.hint("merge"), [g, "_idx"]).select(g, run_col, id_col, "weight")
