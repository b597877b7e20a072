"""Personal data in documents: fixed formats, and identifiers learned from their surroundings.

Formats (e-mail and IP addresses, card and phone numbers) give the seed entities.
The words around them induce patterns, such as "reach me at <12-34>".  Patterns
and the identifiers they surround form a graph on which Spark scores both in turn:
a pattern is as good as the identifiers around which it stands, an identifier as
good as its best patterns.  What stands in patterns of high confidence is personal
data of the same kind, whatever it looks like: groups of digits with spaces between
them, or a name without any.  Ordinary words in its place count against a pattern.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kstable.session import read_table, stored

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]+)\.([0-9]+)\.([0-9]+)")
#: Card digits with single separators; runs below 14 digits can't pass.
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: What may be an identifier in an unknown format: five digits with little between them.
_DIGITS = re.compile(r"[0-9](?:[^\s0-9]?[0-9]){4,}+")
#: What may fill a pattern's place: groups with digits, an address with its sign spelled out, or one token.
_SLOT = re.compile(
    r"(?:[(+]*(?=[^\s]*[0-9])[^\s,;:!?\"'<>\[\]{}=|]+(?:\x20(?=[^\s]*[0-9])[^\s,;:!?\"'<>\[\]{}=|]+)*)"
    r"|[^\s()\[\]]+\x20?[(\[]at[)\]]\x20?[^\s()\[\]]+|[^\s,;:!?\"'()<>\[\]{}=|]+",
)
_WORD = re.compile(r"\S+")
#: Bits of the filter that tells which words may stand before an entity.
FILTER_BITS = 20
_BREAKS = frozenset(" \t\n\r\v\f\"'`<>()[]{}:;=,|")
_WORD_BEFORE = re.compile(r"(\S+)\s+(\S+)[\s\"'(<\[]*$")

#: Passes over the graph of patterns and identifiers.
PASSES = 3
#: Least confidence of a pattern that discovers identifiers, and least number of
#: different seed entities around which it must stand.
CONFIDENCE = 0.9
SUPPORT = 10
#: Added to the entities that a pattern surrounds, so that few of them prove little.
DOUBT = 0.5
#: With so many digits what stands in a pattern's place is no ordinary word.
LEAST_DIGITS = 5


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every entity in a fixed format, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        first = text[m.start() : m.start(1) - 1]
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in (first, *m.groups())):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _unknown_identifiers(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Words with several digits that overlap no entity in a fixed format."""
    starts = [a for a, _, _ in known]
    reach = list(accumulate((b for _, _, b in known), max))
    free = 0
    for m in _DIGITS.finditer(text):
        a, b = m.span()
        if a < free:
            continue
        while a > free and text[a - 1] not in _BREAKS:
            a -= 1
        while b < len(text) and text[b] not in _BREAKS:
            b += 1
        free = b
        before = bisect_left(starts, b)
        if not before or reach[before - 1] <= a:
            yield a, b


def _patterns(text: str, start: int, end: int) -> list[str]:
    """Surroundings of an entity: the two words before it, and the word before with the word after."""
    before = _WORD_BEFORE.search(text[max(0, start - 80) : start])
    if not before:
        return []
    after = re.match(r"\W*(\w*)", text[end : end + 40])
    two, one = (w.strip(".,;:!?").lower() for w in before.groups())
    return [f"{two} {one} _", f"{one} _ {after[1].lower()}"]


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
_ENTITY = pa.struct([("at", _SPAN), ("entity", pa.string()), ("patterns", pa.list_(pa.string()))])
_SPAN_TYPE = T.StructType().add("start", "long").add("kind", "integer").add("end", "long")
_ENTITY_TYPE = T.StructType().add("at", _SPAN_TYPE).add("entity", "string").add("patterns", T.ArrayType(T.StringType()))


_SLOT_ARROW = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("entity", pa.string()), ("digits", pa.int32()), ("patterns", pa.list_(pa.string()))])
)
_SLOT_TYPE = T.StructType().add("start", "long").add("end", "long").add("entity", "string").add("digits", "integer").add("patterns", T.ArrayType(T.StringType()))


@F.arrow_udf(T.StructType().add("known", T.ArrayType(_SPAN_TYPE)).add("near", T.ArrayType(_ENTITY_TYPE)))
def _scan(texts: pa.Array) -> pa.Array:
    """Entities in fixed formats of whole texts, and every possible entity with its surroundings.

    One in an unknown format has no kind yet.
    """
    known, near = [], []
    for text in texts.to_pylist():
        text = text or ""
        spans = known_formats(text)
        known.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
        every = spans + [(a, None, b) for a, b in _unknown_identifiers(text, spans)]
        near.append(
            [
                {"at": {"start": a, "kind": k, "end": b}, "entity": text[a:b].lower(), "patterns": around}
                for a, k, b in every
                if (around := _patterns(text, a, b))
            ]
        )
    return pa.StructArray.from_arrays([pa.array(known, pa.list_(_SPAN)), pa.array(near, pa.list_(_ENTITY))], names=["known", "near"])


def _good_patterns(seen: DataFrame) -> DataFrame:
    """(pattern, kind, confidence, support) of the patterns that tell a kind of entity.

    ``seen``: (row, at, entity, pattern), one row for each entity and surrounding.
    """
    edges = stored(seen.select("pattern", F.xxhash64("entity").alias("entity"), F.col("at.kind").alias("kind")).distinct(), "entities")
    seeds = edges.where("kind IS NOT NULL").select("pattern", "entity", "kind", F.lit(1.0).alias("score"))
    unknown = edges.where("kind IS NULL").select("pattern", "entity")
    believed, good = seeds, None
    for _ in range(PASSES):
        by_kind = believed.groupBy("pattern", "kind").agg(F.sum("score").alias("score"), F.count("*").alias("support"))
        best = F.max_by(F.struct("kind", "score", "support"), F.struct("score", -F.col("kind")))
        patterns = by_kind.groupBy("pattern").agg(best.alias("best"), F.sum("score").alias("every"))
        confidence = F.col("best.score") / (F.col("every") + DOUBT)
        good = stored(
            patterns.where((confidence >= CONFIDENCE) & (F.col("best.support") >= SUPPORT)).select(
                "pattern", "best.kind", confidence.alias("confidence"), "best.support"
            ),
            "patterns",
        )
        found = unknown.join(good, "pattern").groupBy("entity").agg(F.max_by("kind", "confidence").alias("kind"), F.max("confidence").alias("score"))
        believed = seeds.unionByName(unknown.join(found, "entity"))
    return good


def _slots(docs: DataFrame, good: DataFrame, text_col: str) -> DataFrame:
    """(row, start, end, entity, digits, pattern) of what stands in the place of a pattern in ``good`` in no fixed format."""
    # The word right before the place, by a hash that Python shares with Spark.
    before = F.regexp_extract("pattern", r"(\S*) _", 1)
    places = good.select(F.pmod(F.crc32(before.cast("binary")), F.lit(1 << FILTER_BITS)).cast("int").alias("at")).distinct().toPandas()["at"]
    maybe = bytearray(1 << FILTER_BITS)
    for at in places:
        maybe[at] = 1
    shared = docs.sparkSession.sparkContext.broadcast(bytes(maybe))

    @F.arrow_udf(T.ArrayType(_SLOT_TYPE))
    def find(texts: pa.Array) -> pa.Array:
        maybe, mask, out = shared.value, (1 << FILTER_BITS) - 1, []
        for text in texts.to_pylist():
            found = []
            for word in _WORD.finditer(text or ""):
                if not maybe[crc32(word[0].strip(".,;:!?").lower().encode()) & mask]:
                    continue
                start = word.end()
                while start < len(text) and text[start] in " \t\n\r\v\f\"'<[":
                    start += 1
                slot = _SLOT.match(text, start)
                entity = slot[0].rstrip(".-/") if slot else ""
                if entity and not known_formats(entity) and (around := _patterns(text, start, start + len(entity))):
                    digits = sum(c.isdigit() for c in entity)
                    found.append({"start": start, "end": start + len(entity), "entity": entity.lower(), "digits": digits, "patterns": around})
            out.append(found)
        return pa.array(out, _SLOT_ARROW)

    found = docs.select("row", F.explode(find(F.col("doc")[text_col].cast("string"))).alias("slot")).select("row", "slot.*")
    return found.withColumn("pattern", F.explode("patterns")).drop("patterns").join(good.select("pattern"), "pattern", "left_semi")


def widest_spans(known: list[tuple], new: list[tuple]) -> list[tuple]:
    """Spans (start, kind, end) of ``new`` that overlap none of ``known`` and no longer one of their own."""
    known, reach = sorted(known), [0, *accumulate((end for _, _, end in sorted(known)), max)]
    starts = [start for start, _, _ in known]
    clear = sorted(s for s in new if reach[bisect_left(starts, s[2])] <= s[0])
    # A longer span that overlaps another one covers its first or its last character.
    longest, open_spans, at = {}, [], 0
    for place in sorted({p for start, _, end in clear for p in (start, end - 1)}):
        while at < len(clear) and clear[at][0] <= place:
            start, _, end = clear[at]
            heappush(open_spans, (start - end, end))
            at += 1
        while open_spans[0][1] <= place:
            heappop(open_spans)
        longest[place] = -open_spans[0][0]
    return [s for s in clear if max(longest[s[0]], longest[s[2] - 1]) == s[2] - s[0]]


@F.arrow_udf(T.ArrayType(_SPAN_TYPE))
def _all_spans(known: pa.Array, new: pa.Array) -> pa.Array:
    """Entities in fixed formats and, where these leave room, the longest of those proposed."""
    out = []
    for fixed, proposed in zip(known.to_pylist(), new.to_pylist()):
        fixed, proposed = ([(s["start"], s["kind"], s["end"]) for s in spans or []] for spans in (fixed, proposed))
        out.append([dict(zip(("start", "kind", "end"), s)) for s in sorted(fixed + widest_spans(fixed, proposed))])
    return pa.array(out, pa.list_(_SPAN))


def with_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Columns ``doc`` (the row of ``docs``), ``known`` and ``spans``.

    ``known`` lists the entities in fixed formats and ``spans`` also those that
    patterns discovered, as (start, kind, end) in characters, the end exclusive;
    ``kind`` is a place in KINDS.  Every row comes back once, repeated ones too; a
    null or empty text has no spans.
    """
    scanned = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).withColumn(
        "found", _scan(F.col("doc")[text_col].cast("string"))
    )
    scanned = stored(scanned, "personal-data")
    seen = scanned.select("row", F.explode("found.near").alias("near")).select("row", "near.at", "near.entity", F.explode("near.patterns").alias("pattern"))
    good = _good_patterns(seen)
    slots = stored(_slots(scanned, good, text_col), "slots")
    # Words in a pattern's place make it doubtful for all that has few digits.
    words = slots.where(F.col("digits") < LEAST_DIGITS).groupBy("pattern").agg(F.approx_count_distinct("entity").alias("words"))
    trusted = good.join(words, "pattern", "left").withColumn("share", F.col("support") / (F.col("support") + F.coalesce("words", F.lit(0)) + DOUBT))
    proposed = slots.join(trusted, "pattern").where((F.col("digits") >= LEAST_DIGITS) | (F.col("share") >= CONFIDENCE))
    found = seen.where("at.kind IS NULL").join(good, "pattern").select("row", "at.start", "at.end", "kind", "confidence")
    new = (
        found.unionByName(proposed.select("row", "start", "end", "kind", "confidence"))
        .groupBy("row", "start", "end")
        .agg(F.max_by("kind", "confidence").alias("kind"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("new"))
    )
    spans = F.when(F.col("new").isNull(), F.col("found.known")).otherwise(_all_spans("found.known", "new"))
    return scanned.join(new, "row", "left").select("doc", F.col("found.known").alias("known"), spans.alias("spans"))


@F.arrow_udf(T.StringType())
def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, done = [], 0
        for span in found or []:
            if span["end"] > done:  # of overlapping entities the first names the gap
                if span["start"] >= done:
                    parts += [text[done : span["start"]], f"<{KINDS[span['kind']]}>"]
                done = span["end"]
        out.append(text if not parts else "".join([*parts, text[done:]]))
    return pa.array(out, pa.string())


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every personal entity replaced by its kind in angle brackets."""
    found = with_personal_data(docs, text_col)
    text = F.col("doc")[text_col]
    masked = F.when(F.size("spans") > 0, _masked(text, "spans")).otherwise(text)
    return found.select(*((masked if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts by format, a digest of the fixed formats and all spans."""
    found = with_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc.doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
