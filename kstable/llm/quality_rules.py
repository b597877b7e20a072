"""Quality rules for documents as Spark projections without user functions.

Measures of a whole text (lengths, symbols, stop words, lines, repetition) are SQL
expressions, and a table of bounds on their ratios becomes one condition.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.session import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as by this are from at or an "
    "der die das und den von zu mit sich des auf ist im dem nicht ein eine als "
    "le la les de et en un une du que est pour qui dans par sur au pas "
    "el los las y del se por con no su para es al lo como"
).split()

#: Ratio, and its least and greatest value in an acceptable text; None leaves a side open.
RULES = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.25),
    ("stop_word_share", 0.03, None),
    ("capital_share", None, 0.5),
    ("repeated_line_share", None, 0.5),
)
LEAST_WORDS = 50
#: Greatest share, in percent, of words in three-word windows that occur again.
MOST_REPEATED_WORDS = 50


def _places(text: DataFrame) -> DataFrame:
    """Adds ``repeated``: where three-word windows begin that occur more than once.

    A window is a number with its hash in the high bits and its place in the low
    ones, as many as the text's length needs.  Sorted, equal windows are neighbours; their words are compared, since
    two hashes may agree in the bits that are left.
    """
    place = F.expr("shiftleft(1L, length(bin(size(words)))) - 1")
    high = lambda x: x.bitwiseAND(F.bitwise_not("place"))
    window = lambda i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2))
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: high(window(i)).bitwiseOR(i.cast("long")))
    word = lambda x, k: F.get("words", (x.bitwiseAND(F.col("place")) + k).cast("int"))
    same = lambda x, y: reduce(and_, (word(x, k) == word(y, k) for k in range(3)), high(x) == high(y))
    occurs_again = lambda x, i: same(F.get("windows", i + 1), x) | (i > 0) & same(F.get("windows", F.greatest(i - 1, F.lit(0))), x)
    return (
        text.withColumns({"hashes": F.transform("words", lambda word: F.xxhash64(word)), "place": place})
        .withColumn("windows", F.when(F.size("words") >= 3, F.sort_array(windows)).otherwise(F.expr("array(0L)")))
        .withColumn("repeated", F.sort_array(F.transform(F.filter("windows", occurs_again), lambda x: x.bitwiseAND(F.col("place")))))
    )


def _removed(text: Column, characters: str) -> Column:
    """How many of some characters a text has."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def quality_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc`` (the row of ``docs``) with counts of its whole text and the ratios that rules bound.

    A null text counts as empty; ratios of a text without words are null.
    """
    blank = "[\\x20\\x09-\\x0D]"
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda n, x: n + x)
    text = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).select(
        "doc",
        "text",
        F.array_remove(F.split("text", f"{blank}+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
    )
    reach = F.transform("repeated", lambda at, i: F.least(F.lit(3).cast("long"), F.get("repeated", i + 1) - at))
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - _removed(F.col("text"), SPACE)).cast("long").alias("word_chars"),
        _removed(F.col("text"), SYMBOLS).alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        total(reach).alias("n_repeat_words"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))).alias("n_stop_words"),
        _removed(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
    )
    # A caller's filter on a count stays above a generator; below it would repeat all these expressions.
    counted = _places(text).select("doc", F.explode(F.array(counts)).alias("counts")).select("doc", "counts.*")
    words = F.nullif("n_words", F.lit(0))
    return counted.withColumns(
        {
            "mean_word_length": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "stop_word_share": F.col("n_stop_words") / words,
            "capital_share": F.col("n_capitals") / F.nullif("word_chars", F.lit(0)),
            "repeated_line_share": F.col("n_dup_lines") / F.nullif("n_lines", F.lit(0)),
        }
    )


def compiled(rules: tuple[tuple[str, float | None, float | None], ...]) -> Column:
    """The condition that every ratio lies within its bounds; false where one is missing."""
    sides = [F.col(name) >= low for name, low, _ in rules if low is not None]
    sides += [F.col(name) <= high for name, _, high in rules if high is not None]
    return F.coalesce(reduce(and_, sides, F.lit(True)), F.lit(False))


def judged(docs: DataFrame, rules=RULES, text_col: str = "text") -> DataFrame:
    """:func:`quality_measures` with ``base_failed`` (too short or repetitive) and ``kept``.

    Every row comes back once, repeated ones too; other columns stay inside ``doc``.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_WORDS * F.col("n_words"))
    return quality_measures(docs, text_col).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compiled(rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(docs).select("doc.doc_id", *counts, "base_failed", "kept")
