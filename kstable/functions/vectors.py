"""Column expressions over dense vectors stored as ``array<double>``.

All of these are built-in Spark SQL expressions, so they run inside the JVM
and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: the first 13 hex digits of a hash, read as an integer, divided by this
# give a uniform double in [0, 1) with no rounding.
_TWO_52 = 4503599627370496.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a: str | Column, b: str | Column) -> Column:
    """Sum of squared element differences, added left to right."""
    return F.aggregate(
        F.zip_with(col(a), col(b), lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def euclidean_distance(a: str | Column, b: str | Column) -> Column:
    return F.sqrt(squared_distance(a, b))


def nearest_centre(vec: str | Column, centres: str | Column) -> Column:
    """``struct(sq_dist, cluster)`` of the nearest centre in an array of centres.

    The position in the array is the cluster number; ties go to the lowest
    number because structs compare field by field.
    """
    return F.array_min(
        F.transform(
            col(centres),
            lambda c, i: F.struct(squared_distance(vec, c).alias("sq_dist"), i.alias("cluster")),
        )
    )


def sorted_centre_distances(vec: str | Column, centres: str | Column) -> Column:
    """All ``struct(sq_dist, cluster)`` pairs, nearest first."""
    return F.array_sort(
        F.transform(
            col(centres),
            lambda c, i: F.struct(squared_distance(vec, c).alias("sq_dist"), i.alias("cluster")),
        )
    )


def is_finite_vector(vec: str | Column) -> Column:
    """True when no element is null, NaN or infinite (false for a null vector)."""
    v = col(vec)
    return F.coalesce(
        F.forall(
            v,
            lambda x: x.isNotNull() & ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))),
        ),
        F.lit(False),
    )


def normalized_vector(vec: str | Column) -> Column:
    """The vector with -0.0 turned into 0.0, so equal vectors compare equal."""
    return F.transform(col(vec), lambda x: F.when(x == 0.0, F.lit(0.0)).otherwise(x))


def draw_key(purpose: str, seed: str | Column | int, run: str | Column | int, ident: str | Column) -> Column:
    """md5 hex of ``'<purpose>:<seed>:<run>:<id>'``: the reproducible random order."""

    def as_col(x):
        return F.lit(x) if isinstance(x, int) else col(x)

    return F.md5(
        F.concat_ws(
            ":",
            F.lit(purpose),
            as_col(seed).cast("string"),
            as_col(run).cast("string"),
            col(ident).cast("string"),
        )
    )


def key_fraction(key: str | Column) -> Column:
    """The first 13 hex digits of a hash key as a uniform double in [0, 1)."""
    return F.conv(F.substring(col(key), 1, 13), 16, 10).cast("bigint").cast("double") / F.lit(_TWO_52)


def vector_to_text(vec: str | Column) -> Column:
    """Numbers joined by single spaces, each in its shortest exact decimal form."""
    return F.array_join(F.transform(col(vec), lambda x: x.cast("string")), " ")
