"""Held-out accuracy of language identification, and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kstable.llm.language_id import UNKNOWN, document_languages, fit_language_model, with_known_language


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = document_languages(spark, f"{data_dir}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held = [r.lang_pred == r.lang for r in rows if r.held_out]
    assert len(held) > 100 and sum(held) >= 0.98 * len(held)


def test_rejection_and_odd_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = fit_language_model(docs, documents=400)
    assert with_known_language(docs, model).count() >= 0.99 * docs.count()
    odd = [(1, None), (2, ""), (3, "123 !?"), (4, "a"), (5, "the " * 50_000), (5, "the " * 50_000)]
    kept = with_known_language(spark.createDataFrame(odd, "lang long, text string"), model).collect()
    assert {r.lang for r in kept} <= {4, 5} and [r.lang for r in kept].count(5) == 2
    nothing = fit_language_model(docs.limit(0))
    assert nothing.languages == [UNKNOWN] and with_known_language(docs, nothing).count() == 0


def test_rare_and_last_labels_are_learned(spark):
    """Made-up texts: many of one label, then a few of two others, one of them in many copies."""
    rows = [(f"the house and the garden number {i}", "en") for i in range(9000)]
    rows += [(f"ein kleines Haus mit Garten Nummer {i}", "de") for i in range(9)] * 100
    rows += [(f"talo ja puutarha numero {i}", "fi") for i in range(3)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string").coalesce(1))
    assert model.languages == ["de", "en", "fi"]


def test_foreign_text_and_noise_are_rejected(spark, data_dir):
    """Leaves out each language of the table in turn; the noise is random letters made up for the test."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text", "lang")
    rng = random.Random(3)
    noise = [("".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=400)), "noise") for _ in range(50)]
    finnish = "Vanha mies istui järven rannalla ja katseli, kuinka aurinko laski hitaasti metsän taakse. Hän ei sanonut mitään pitkään aikaan."
    model = fit_language_model(docs)
    kept = with_known_language(spark.createDataFrame([*noise, (finnish, "fi")], "text string, lang string"), model)
    assert kept.count() == 0
    for lang in ("de", "es"):
        others = fit_language_model(docs.where(F.col("lang") != lang))
        left = {r.lang: r["count"] for r in with_known_language(docs, others).groupBy("lang").count().collect()}
        every = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
        assert left.get(lang, 0) < 0.1 * every[lang]
        assert all(left[k] >= 0.98 * every[k] for k in every if k != lang)


def test_neighbours_do_not_matter(spark, data_dir):
    """Short texts lie close together in a batch; each is judged by itself."""
    import numpy as np
    import pyarrow as pa

    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text IS NOT NULL")
    model = fit_language_model(docs, documents=200)
    texts = [r.text[:10] for r in docs.select("text").collect()]
    together, usual = model.probabilities(pa.array(texts))
    backwards, usual_backwards = model.probabilities(pa.array(texts[::-1]))
    assert np.allclose(together, backwards[::-1]) and np.allclose(usual, usual_backwards[::-1])
    assert np.allclose(together[5], model.probabilities(pa.array(texts[5:6]))[0][0])
