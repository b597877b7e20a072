"""Quality measures against plain Python over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from kstable.llm.quality_rules import judged


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_measures(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a", "a b", "a a a a", "a a a", "x\x0by\x0cz", "\n\na\n a\na\n", "é ü# \U0001f600 | b", "nb\xa0space a"]
    for _ in range(150):
        pool = ["the", "of", "Aa", "b#", "c", "déjà", "|", "\n", "\t"][: rng.randint(2, 9)]
        texts.append(rng.choice(["", " ", "\n"]) + " ".join(rng.choice(pool) for _ in range(rng.randint(1, 400))))
    rows = [(i, t, "k") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3)
    got = judged(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert Counter(map(tuple, got)) == Counter((i, *_expected(t)) for i, t, _ in rows)
    assert judged(docs.limit(0)).count() == 0


def test_clean_prose_stays_and_junk_goes(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = judged(spark.read.parquet(f"{tables}/documents.parquet")).where("NOT base_failed").select("doc.doc_id", "kept").join(labels, "doc_id").collect()
    clean, junk = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(clean) >= 0.99 * len(clean) and sum(junk) <= 0.1 * len(junk)
