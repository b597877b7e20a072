"""Vectors from an ordinary folder of text files, whatever program wrote them.

Each line is one vector, read as ``sources.lines`` describes.  All files of the folder
belong together: their dimension is the most common one.  A point's id is ``<n>:<line>``,
the line without trailing spaces, where n = 0, 1, ... numbers equal lines.  So ids, and
with them every seeded draw, depend on neither file names nor the order of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.session import stored
from kstable.sources.lines import parse_column

#: Ids made from one row of the table of different lines, so that a frequent line's ids come from many tasks.
_CHUNK = 4096


@dataclass
class TextVectors:
    points: DataFrame  # id, vec
    rejected: DataFrame  # line, n_lines, file (one that holds it), reason


def read_text_folder(spark: SparkSession, path: str, strict: bool = False) -> TextVectors:
    """Points and rejected lines of all files below ``path``.

    With ``strict``, a line that can't be used raises a ``ValueError`` that names it.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = text.groupBy(F.regexp_replace("value", r" +\z", "").alias("line")).agg(
        F.count("*").alias("n_lines"), F.min("_metadata.file_path").alias("file")
    )
    parsed = stored(lines.withColumn("parsed", parse_column("line")), "text-lines")
    sizes = parsed.where("parsed.finite").groupBy("parsed.n_values").agg(F.sum("n_lines").alias("n"))
    usual = sizes.orderBy(F.desc("n"), "n_values").first()
    reason = (
        F.when(~F.col("parsed.ok"), "format").when(~F.col("parsed.finite"), "non_finite").when(F.col("parsed.n_values") != F.lit(usual and usual["n_values"]), "ragged")
    )
    judged = parsed.withColumn("reason", reason)
    rejected = judged.where("reason IS NOT NULL").select("line", "n_lines", "file", "reason")
    if strict and (bad := rejected.orderBy("file", "line").first()):
        raise ValueError(f"{bad['file']} holds a line that can't be used ({bad['reason']}): {bad['line'][:200]!r}")
    chunks = judged.where("reason IS NULL").select(
        "line", "n_lines", "parsed.vec", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_lines") - 1, F.lit(_CHUNK).cast("long"))).alias("first")
    )
    numbered = chunks.repartition("line", "first").select(
        "line", "vec", F.explode(F.sequence("first", F.least(F.col("first") + _CHUNK, "n_lines") - 1)).alias("n")
    )
    return TextVectors(numbered.select(F.concat_ws(":", "n", "line").alias("id"), "vec"), rejected)
