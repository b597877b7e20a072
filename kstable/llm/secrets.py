"""Secrets in documents, found with SQL expressions only.

Fixed formats give the first spans.  Besides them, long tokens with digits go
through a battery of randomness tests: whether their characters are uniform over
the inferred encoding's alphabet, and whether high and low characters alternate and
follow each other as chance would have it.  How many tokens pass although they are
not random depends on their length, so the threshold is set for each encoding and
length such that few of those reported are expected to be false.  Lengths with few
tokens borrow from their neighbours.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kstable.session import read_table, stored

#: Kind, pattern, group whose length counts, and its least length.
FORMATS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Encodings by name, the pattern of their tokens and their alphabet, the narrowest first.
ENCODINGS = (
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("upper_hex", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)
#: Expected share of false reports, and the steps in which thresholds are tried.
FALSE_REPORTS = 0.1
STEPS = 20
#: Tokens that a threshold rests on, if the encoding has so many, and random ones assumed besides them.
POOLED = 200
ASSUMED = 20


def _fields(x: Column, *names: str) -> Column:
    return F.struct(*(x[name].alias(name) for name in names))


def _parts(items: Column) -> Column:
    """An array cut into about as many parts as each part has items: structs with ``items``."""
    size = F.ceil(F.sqrt(F.size(items))).cast("int")
    return F.transform(F.sequence(F.lit(1), F.size(items), size), lambda first: F.struct(F.slice(items, first, size).alias("items")))


def _outside(tokens: Column, known: Column) -> Column:
    """The tokens that overlap no known span.  Each part of them is compared with the spans near it."""
    overlap = lambda a, start, end: (a["start"] < end) & (start < a["end"])
    near = F.transform(
        _parts(tokens),
        lambda part: part.withField("near", F.filter(known, lambda k: overlap(k, part["items"][0]["start"], F.element_at(part["items"], -1)["end"]))),
    )
    clear = F.transform(near, lambda part: F.filter(part["items"], lambda x: ~F.exists(part["near"], lambda k: overlap(k, x["start"], x["end"]))))
    return F.when(F.size(tokens) > 0, F.flatten(clear)).otherwise(tokens)


def _spans(kind: str, text: Column, pattern: str, group: int, least: int) -> Column:
    """Array of (start, kind, end, token) of a pattern's matches, in characters.

    The pieces between the matches and the matches themselves add up to the text,
    so their lengths give every place.
    """
    between, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pairs = F.arrays_zip(between.alias("gap"), found.alias("token"), measured.alias("measured"))
    span = lambda start, x: F.struct(
        start.cast("long").alias("start"), F.lit(kind).alias("kind"), (start + F.length(x["token"])).cast("long").alias("end"), x["token"].alias("token"), x["measured"].alias("measured")
    )
    nothing = F.expr("struct(0L AS at, CAST(array() AS array<struct<start: bigint, kind: string, end: bigint, token: string, measured: string>>) AS spans)")
    step = lambda state, x: F.struct(
        (state["at"] + F.length(x["gap"]) + F.length(x["token"])).alias("at"),
        F.concat(state["spans"], F.array(span(state["at"] + F.length(x["gap"]), x))).alias("spans"),
    )
    pairs = F.filter(pairs, lambda x: x["token"].isNotNull())  # the last piece follows the last match
    # Each step copies the spans so far, so they are gathered in parts, each of which goes on where the last one ended.
    go_on = lambda parts, part: F.concat(
        parts, F.array(F.aggregate(part["items"], F.element_at(parts, -1).withField("spans", nothing["spans"]), step))
    )
    every = F.aggregate(_parts(pairs), F.array(nothing), go_on, lambda parts: F.flatten(parts["spans"]))
    long_enough = F.filter(every, lambda x: F.length(x["measured"]) >= least)
    spans = F.transform(long_enough, lambda x: _fields(x, "start", "kind", "end", "token"))
    return F.when(text.rlike(pattern), spans).otherwise(F.expr("CAST(array() AS array<struct<start: bigint, kind: string, end: bigint, token: string>>)"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for every item of an array."""
    return F.transform(F.array(value), use)[0]


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def _battery(codes: Column, size: Column) -> Column:
    """Chance that a random token looks at least as unlike one: uniform if tokens are random."""
    n = F.size(codes).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    # Chi-squared of the character counts, made normal by Wilson and Hilferty's cube root.
    squares = total(F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2.0))))
    free = size - 1.0
    chi = squares * size / n - n
    uniform = _upper_tail((F.cbrt(chi / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
    # Runs of characters in one half of the alphabet.
    high = lambda c: c >= size / 2
    changes = F.size(F.filter(F.transform(codes, lambda c, i: high(c) != high(F.get(codes, i + 1))), lambda x: x)).cast("double")
    runs = 2 * _upper_tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    # Correlation of each character with the next one.
    middle = (size - 1) / 2
    products = total(F.transform(codes, lambda c, i: F.coalesce((c - middle) * (F.get(codes, i + 1) - middle), F.lit(0.0))))
    serial = 2 * _upper_tail(F.abs(products / ((size * size - 1) / 12)) / F.sqrt(n - 1))
    return 1 - F.pow(1 - F.least(uniform, runs, serial, F.lit(1.0)), F.lit(3.0))


def _tested(token: Column) -> Column:
    """Struct (encoding, length class, p) of a token."""

    def case(values: list) -> Column:
        out = F.lit(values[-1])
        for (_, pattern, _), value in reversed(list(zip(ENCODINGS[:-1], values))):
            out = F.when(token.rlike(pattern), F.lit(value)).otherwise(out)
        return out

    letters = F.filter(F.split(token, ""), lambda c: c != "")
    places = lambda alphabet: F.transform(letters, lambda c: (F.instr(alphabet, c) - 1).cast("double"))
    battery = lambda alphabet: _let(places(alphabet), lambda codes: _battery(codes, F.length(alphabet).cast("double")))
    return F.struct(
        case([name for name, _, _ in ENCODINGS]).alias("encoding"),
        F.floor(2 * F.log2(F.length(token).cast("double"))).cast("int").alias("length"),
        _let(case([a for _, _, a in ENCODINGS]), battery).alias("p"),
    )


def _thresholds(tokens: DataFrame) -> dict[tuple[str, int], float]:
    """Least p of a report for each encoding and length; without one nothing is reported.

    Random tokens have uniform p and others small ones, so twice the tokens with p
    above one half are random, and the rest of those above a threshold is false.
    A length with few tokens is judged together with the nearest ones, and some random
    tokens are assumed, so that a lone token is reported unless it looks unlike one.
    """
    step = F.least(F.floor(F.col("p") * STEPS), F.lit(STEPS - 1)).cast("int")
    counts: dict[tuple[str, int], list[int]] = {}
    for r in tokens.groupBy("encoding", "length", step.alias("step")).count().collect():  # a few rows for each encoding
        counts.setdefault((r.encoding, r.length), [0] * STEPS)[r.step] += r["count"]
    out = {}
    for key in counts:
        n = [ASSUMED / STEPS] * STEPS
        near: dict[int, list[list[int]]] = {}
        for (encoding, length), own in counts.items():
            if encoding == key[0]:
                near.setdefault(abs(length - key[1]), []).append(own)
        for distance in sorted(near):
            n = [sum(x) for x in zip(n, *near[distance])]
            if sum(n) >= POOLED + ASSUMED:
                break
        random = 2 * sum(n[STEPS // 2 :])
        for i in range(1, STEPS // 2):
            above = sum(n[i:])
            if above and 1 - random * (1 - i / STEPS) / above <= FALSE_REPORTS:
                out[key] = i / STEPS
                break
    return out


def with_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but for the text, in struct ``doc``, with ``known`` and ``spans``.

    ``known`` lists the secrets in fixed formats and ``spans`` also random tokens
    elsewhere, as (start, kind, end) in characters, the end exclusive.  Every row
    comes back once, repeated ones too; a null or empty text has no spans.
    """
    others = [F.col(c) for c in docs.columns if c != text_col]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(*others).alias("doc"), F.col(text_col).cast("string").alias("text"))
    known = F.concat(*(_spans(kind, text, pattern, group, least) for kind, pattern, group, least in FORMATS))
    long = F.filter(_spans(RANDOM, text, TOKEN, 0, 20), lambda x: x["token"].rlike("[0-9]") & x["token"].rlike("[A-Za-z]"))
    found = stored(rows.select("doc", F.transform(known, lambda x: _fields(x, "start", "kind", "end")).alias("known"), long.alias("tokens")), "secrets")
    tokens = F.transform(_outside(F.col("tokens"), F.col("known")), lambda x: F.struct(_fields(x, "start", "kind", "end").alias("span"), _tested(x["token"]).alias("test")))
    distinct = found.select(F.explode("tokens.token").alias("token")).distinct().select(_tested(F.col("token")).alias("test")).select("test.*")
    passes = lambda x: reduce(
        lambda a, b: a | b,
        [(x["test"]["encoding"] == e) & (x["test"]["length"] == n) & (x["test"]["p"] >= p) for (e, n), p in sorted(_thresholds(distinct).items())],
        F.lit(False),
    )
    new = F.transform(F.filter(tokens, passes), lambda x: x["span"])
    spans = F.when(F.size("tokens") > 0, F.concat("known", new)).otherwise(F.col("known"))
    rank = F.create_map(*(x for i, kind in enumerate([*(f[0] for f in FORMATS), RANDOM]) for x in (F.lit(kind), F.lit(i))))
    in_order = lambda a: F.transform(
        F.array_sort(F.transform(a, lambda x: F.struct(x["start"].alias("start"), rank[x["kind"]].alias("rank"), x["kind"].alias("kind"), x["end"].alias("end")))),
        lambda x: _fields(x, "start", "kind", "end"),
    )
    return found.select("doc", in_order(F.col("known")).alias("known"), in_order(spans).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts by format, a digest of the fixed formats and all spans."""
    found = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc.doc_id",
        *(count(kind).alias(f"n_{kind}") for kind, *_ in FORMATS),
        F.sha2(written("known"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )
