"""Personal data: formats against plain patterns, and identifiers found by context.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from kstable.llm.personal_data import KINDS, known_formats, mask_personal_data, widest_spans, with_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    out = []
    for i, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))) % 10 == 0
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                out.append((m.start(), i, m.end()))
    return sorted(out)


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a9@.+- (\n00:4é", max_size=60))
def test_formats_match_plain_patterns(text):
    assert known_formats(text) == _plain(text)


def test_known_numbers():
    text = "card 4539 1488 0343 6467, +1 (202) 555-0199 or x@y.example.org at 10.0.0.256 10.0.0.25"
    assert known_formats(text) == _plain(text)
    assert [KINDS[k] for _, k, _ in known_formats(text)] == ["card", "phone", "email", "ip"]
    assert len(known_formats("1" * 300_000 + " " + "a" * 300_000 + "@")) == 0


def test_context_finds_identifiers_in_unknown_formats(spark):
    rng = random.Random(2)
    number = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    rows = [f"some words then please ring +1 202 555 {number(4)} today {number(7)} things" for _ in range(30)]
    rows += [f"or please ring 0{number(3)}/{number(6)} today", f"they counted all {number(9)} of them", None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, row int").repartition(3)
    got = {r.doc.doc_id: r for r in with_personal_data(docs).collect()}
    assert len(got) == len(rows)
    (span,) = got[30].spans
    assert not got[30].known and KINDS[span.kind] == "phone" and re.fullmatch(r"0\d+/\d+", rows[30][span.start : span.end])
    assert not got[31].spans and not got[32].spans and not got[33].spans
    masked = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert masked[30].text == "or please ring <phone> today" and masked[31].text == rows[31]
    assert masked[32].text is None and masked[33].text == ""
    assert masked[0].asDict().keys() == {"doc_id", "text", "row"}
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_patterns_propose_what_stands_in_their_place(spark):
    """Numbers in groups, and addresses and names without digits."""
    rows = [f"then please ring +1 202 555 {1000 + i} today" for i in range(40)]
    rows += [f"you can mail user{chr(97 + i % 26)}{i}@example.org today" for i in range(40)]
    wanted = ["017 555 7713", "(017) 555-7713", "DE89 3704 0044 0532 0130 00"]
    names = ["jane (at) example.com", "janedoe"]
    rows += [f"then please ring {x} today" for x in wanted] + [f"you can mail {x} today" for x in names]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    got = {r.doc.doc_id: [r.doc.text[s.start : s.end] for s in r.spans] for r in with_personal_data(docs).collect()}
    assert [got[i] for i in range(80, 85)] == [[x] for x in wanted + names]
    assert all(len(got[i]) == 1 for i in range(80))


_SPANS = st.sets(st.tuples(st.integers(0, 30), st.integers(1, 9))).map(lambda s: [(a, 0, a + n) for a, n in sorted(s)])


@given(_SPANS, _SPANS)
def test_widest_spans(known, new):
    overlap = lambda x, y: x[0] < y[2] and y[0] < x[2]
    clear = [x for x in new if not any(overlap(x, y) for y in known)]
    assert widest_spans(known, new) == [x for x in clear if not any(overlap(x, y) and y[2] - y[0] > x[2] - x[0] for y in clear)]
