"""The stages in a row, on the smallest tables."""

from __future__ import annotations

import functools
import os
import re
import sys

from pyspark.sql import functions as F

from kstable.llm.byte_bpe import BytePairEncoder, vocabulary_file

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = corpus_pipeline.run(spark, tables).collect()
    before = {r.doc_id: r.text for r in docs.collect()}
    assert len({r.doc_id for r in rows}) == len(rows) > 0.7 * len(before)
    encoder = BytePairEncoder.from_file(vocabulary_file())
    for r in rows:
        text = encoder.decode(r.token_ids).decode()
        assert not re.search(r"@mail\d", text)
        assert text == before[r.doc_id] or re.search("<(email|ip|card|phone)>", text)


def test_odd_rows(spark, data_dir, tmp_out):
    """Null and empty texts, rows without id, repeated rows and columns named like the stages' own.

    The rows are made up from those of the table.
    """
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumns({"id": F.lit(1), "doc": F.lit("x"), "spans": F.lit(2)})
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    item = max((r.text for r in benchmark.collect() if r.text), key=len)
    first = docs.where("length(text) > 300").orderBy("doc_id").limit(1)
    text = first.first().text
    words = F.lit(" ".join(text.split()[::-1]))
    odd = [
        first.withColumns({"doc_id": F.lit(None).cast("long"), "source": F.lit("copy")}),
        first.withColumns({"doc_id": F.lit(None).cast("long"), "source": F.lit("leak"), "text": F.lit(item)}),
        *[first.withColumns({"doc_id": F.lit(None).cast("long"), "source": F.lit("twice"), "text": words})] * 2,
        *[first.withColumns({"doc_id": F.lit(-5).cast("long"), "source": F.lit("null"), "text": F.lit(None).cast("string")})] * 2,
        first.withColumns({"doc_id": F.lit(-6).cast("long"), "source": F.lit("empty"), "text": F.lit("")}),
    ]
    rows = functools.reduce(lambda a, b: a.unionByName(b), odd)
    kept = lambda df: sorted(r.source for r in df.collect())
    stages = dict(corpus_pipeline.STAGES)
    tables = f"{data_dir}/sf0.001"

    both = first.withColumn("source", F.lit("first")).unionByName(rows)
    assert kept(stages["near copies"](spark, both, tables)) == ["empty", "first", "leak", "null", "null", "twice"]
    clean = stages["benchmark"](spark, both, tables)
    assert kept(clean) == ["copy", "empty", "first", "null", "null", "twice", "twice"] and clean.columns == docs.columns
    masked = stages["personal data"](spark, both, tables)
    assert masked.count() == both.count() and masked.columns == docs.columns
    assert {r.source: r.token_ids for r in stages["tokens"](spark, both, tables).collect()}["null"] in (None, [])

    docs.unionByName(rows).write.parquet(f"{tmp_out}/documents.parquet")
    benchmark.write.parquet(f"{tmp_out}/benchmark.parquet")
    whole = kept(corpus_pipeline.run(spark, tmp_out))
    assert not {"copy", "leak", "null", "empty"} & set(whole)

    docs.limit(0).write.parquet(f"{tmp_out}/none/documents.parquet")
    benchmark.write.parquet(f"{tmp_out}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_out}/none").count() == 0
