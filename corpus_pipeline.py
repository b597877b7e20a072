"""Prepares a corpus for training: each stage reads what the one before it wrote.

Documents in no known language go, then near copies, then those that hold benchmark
items; personal data is masked, and what is left becomes token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.llm.byte_bpe import encode_documents
from kstable.llm.decontamination import leaked_passages
from kstable.llm.language_id import fit_language_model, with_known_language
from kstable.llm.near_duplicates import near_duplicate_groups
from kstable.llm.personal_data import mask_personal_data
from kstable.session import read_table, stored


def _with_ids(docs: DataFrame) -> DataFrame:
    """(id, doc): every row with its doc_id, or a large number of its own where it has none."""
    row = F.struct("*").alias("doc")
    nameless = docs.where("doc_id IS NULL").select((F.lit(1 << 62) + F.monotonically_increasing_id()).alias("id"), row)
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), row).unionByName(stored(nameless, "rows-without-id"))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, by a model of the labelled ones among them.

    Null texts and texts without letters go.  Rows are judged by their text alone, so
    repeated ones stay or go together.
    """
    return with_known_language(docs, fit_language_model(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word runs, similarity 0.8.

    That of the smallest doc_id stays; rows without one come last.  Texts without words
    are no copies of each other and stay, as do all rows of an id that stays.
    """
    rows = _with_ids(docs)
    groups = near_duplicate_groups(rows.select("id", "doc.text"), "id")
    copies = groups.where("NOT kept").select(F.col("doc_id").alias("id"))
    return rows.join(copies, "id", "left_anti").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, whole or edited.

    Null and empty texts hold none.  All rows of an id go if one of them holds an item.
    """
    rows = _with_ids(docs)
    leaks = leaked_passages(rows.select(F.col("id").alias("doc_id"), "doc.text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("id")), "id", "left_anti").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked and their length counted anew.

    Every row comes back, repeated ones too; null and empty texts stay as they are.
    """
    return mask_personal_data(docs).selectExpr(*(c if c != "n_chars" else "CAST(length(text) AS bigint) AS n_chars" for c in docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids, none for a null or empty text."""
    return encode_documents(docs).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("languages", known_languages),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written to the shared scratch folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
