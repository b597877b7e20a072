"""Secrets against plain patterns; all credentials are random and made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from kstable.llm.secrets import with_secrets

PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def _plain(text):
    found = [
        (m.start(), i, kind, m.end())
        for i, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    ]
    return [(a, kind, b) for a, _, kind, b in sorted(found)]


def test_formats_and_random_tokens(spark):
    rng = random.Random(6)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    b64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    bits = ["Password = ", "token:", "secret=", "api_key\": \"", "TOKEN='", "\U0001f600é ", "AKIA", " ", "\n", "abc", "ff00", "x.y"]
    texts = [None, "", "token=token:\"abcdef\"", "token = ", "AKIA" + "A" * 15, "AKIA" + "A" * 16, "0" * 23 + " " + "0" * 24]
    for _ in range(120):
        texts.append("".join(rng.choice([*bits, pick("0123456789abcdef", rng.choice([5, 23, 40])), pick("A7BC", 17)]) for _ in range(rng.randint(1, 12))))
    n = len(texts)
    texts += ["some é words " + pick(b64, 40) + " and more" for _ in range(60)]
    texts += [f"page_of_the_old_old_book_number_{i} and more" for i in range(60)]
    rows = [(i, t, "k") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    got = {r.doc.doc_id: r for r in with_secrets(docs).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert [tuple(s) for s in got[i].known] == _plain(text), text
        assert set(got[i].known) <= set(got[i].spans)
    found = [[texts[i][s.start : s.end] for s in got[i].spans] == [texts[i].split()[3]] for i in range(n, n + 60)]
    assert sum(found) > 45
    assert not any(got[i].spans for i in range(n + 60, n + 120))
    assert with_secrets(docs.limit(0)).count() == 0


def test_lone_random_tokens_are_found(spark):
    """One random token, made up for the test, of each encoding and length."""
    rng = random.Random(9)
    alphabets = ["0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789"]
    tokens = ["".join(rng.choices(letters, k=n)) for letters in alphabets for n in (21, 27, 38, 54, 76, 108, 152, 215)]
    docs = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(tokens)], "doc_id long, text string")
    assert sum(len(r.spans) == 1 for r in with_secrets(docs).collect()) >= 0.85 * len(tokens)
    alone = [with_secrets(docs.where(F.col("doc_id") == i)).first().spans for i in range(0, 24, 4)]
    assert sum(map(len, alone)) >= 5


def test_very_many_matches_in_one_text(spark):
    """Made-up tokens, all of them at even distances, so their places are known."""
    rng = random.Random(9)
    many = 3_000
    text = " ".join("".join(rng.choices("0123456789abcdef", k=32)) for _ in range(many))
    row = with_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.kind, s.start, s.end) for s in row.known] == [("hex", 33 * i, 33 * i + 32) for i in range(many)]
    assert row.spans == row.known
