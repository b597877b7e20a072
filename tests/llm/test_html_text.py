"""Main text of pages: made-up markup, and the article elements of the page table."""

from __future__ import annotations

import re
import time
from html import unescape

from kstable.llm.html_text import extract_pages, main_text

PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body class="home">
<header><h1>Site name</h1></header><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for everyone who reads it.</div>
<div id=content><h2>Fish &amp; chips</h2><p>A long  paragraph about food&nbsp;that goes on for a while, with
<b>bold</b> words.<br>And a second sentence.<p>Short.</p><form><input name=q>Search here</form>
<p>Another long paragraph that tells the reader more about the matter at hand.</div>
<div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div>
<div class="comments"><p>I disagree with every word of this very long article, said a reader.</p></div>
<aside><p>Read also this other article that is not part of the text.</p></aside><footer>(c) us</footer></body></html>"""


def test_made_up_page():
    assert main_text(PAGE).split("\n") == [
        "Fish & chips",
        "A long paragraph about food that goes on for a while, with bold words. And a second sentence.",
        "Short.",
        "Another long paragraph that tells the reader more about the matter at hand.",
    ]


def test_odd_input():
    assert main_text(None) == main_text("") == main_text("<p> </p>") == main_text("<nav>a</nav>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<p>a &lt b</div></p><p>" + "x" * 200_000).startswith("a < b\nxxx")
    main_text("<div>" * 20_000 + "deep")


def test_page_table(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    for row in extract_pages(pages.withColumn("kept", pages.html)).collect():
        article = re.search(r"<article>(.*)</article>", row.kept, re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", " " if "<br>" in b else "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert row.text == "\n".join(b for b in blocks if b)
    assert extract_pages(pages.limit(0)).columns == ["page_id", "url", "text"]


def test_ids_from_headings_keep_their_text():
    text = "A long paragraph that tells the reader a good deal about the matter at hand."
    body = f"""<h2 id="Social_impact">Impact</h2><p id="share-of-votes">{text}</p><section id="related-work"><h2 id="comments">Work</h2><p>{text}</p></section>
<section id="search-for-truth" class="social-history"><p>{text}</p></section>"""
    expected = ["Impact", text, "Work", text, text]
    aside = f'<div class="comments"><p>{text}</p></div><p class="ad">{text}</p><div class="box related-posts"><p>{text}</p></div>'
    assert main_text(f"<body><article>{body}{aside}</article></body>").split("\n") == expected
    assert main_text(f"<body>{body}{aside}<section id=comments><p>{text}</p></section></body>").split("\n") == expected


LONG = "A long paragraph that tells the reader a good deal about the matter at hand, and then some more about it."


def test_a_head_needs_no_end_tag():
    article = f"<h1>Title</h1><p>{LONG}</p>"
    assert main_text(f"<html><head><title>T</title><body>{article}</body>").split("\n") == ["Title", LONG]
    assert main_text(f"<head><title>T</title><meta charset=utf-8><div>{article}</div>").split("\n") == ["Title", LONG]


def test_a_form_around_the_page_keeps_its_text():
    controls = "<label>Search the site</label><input name=q><button>Go</button><select><option>All of it</select>"
    for body in (f"<article><p>{LONG}</p></article>", f"<div><p>{LONG}</p></div>", f"<p>{LONG}</p>"):
        assert main_text(f"<body><form action=x>{controls}{body}</form></body>") == LONG
    assert main_text(f"<body><article><p>{LONG}</p><form><p>Your address:</p>{controls}</form></article></body>") == LONG


def test_short_sections_beside_a_long_one_stay():
    links = "<section><h2>More</h2>" + "<a href=x>Another page</a> " * 5 + "</section>"
    page = f"<body><section><h1>Tea</h1><p>In brief.</p></section><section>{f'<p>{LONG}</p>' * 12}</section><section><p>The end.</p></section>{links}</body>"
    assert main_text(page).split("\n") == ["Tea", "In brief.", *[LONG] * 12, "The end."]


def test_many_stray_end_tags_take_no_time():
    start = time.perf_counter()
    assert main_text("<div>" * 20_000 + LONG + "</span></ul>" * 20_000) == LONG
    assert time.perf_counter() - start < 5
