"""Main text of web pages by the ratio of text to tags.

The standard parser's events are turned into blocks as they come.  A block's ratio
is its characters per tag; ratios are smoothed over neighbouring blocks with a
Gaussian and those above a threshold are dense.  A page's main text is every block
of the containers that consist mostly of dense blocks, so that a short paragraph
between long ones stays and a list of links beside them goes.  A short section beside
a kept one stays too, if it holds paragraphs or headings and few links.

Markup may be incomplete, as HTML allows: what can't stand in a head ends it.  A form
around a page loses its controls and labels, not the paragraphs and articles inside it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kstable.session import read_table

#: Elements that begin a new block.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figcaption figure table tr td th caption hr address".split())
#: Elements whose blocks are judged together.
CONTAINERS = frozenset("body main article section div td".split())
#: Elements that never hold main text.
ASIDE = frozenset("head nav footer aside script style noscript template iframe svg button select textarea dialog menu object".split())
#: Elements that may stand in a head.
_IN_HEAD = frozenset("title meta link base script style noscript template".split())
#: Elements that hold running text, also inside a form.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Words in a class, id or role that mark what is not main text.
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|side-?bar|footer|cookies?\w*|consent|"
    r"notices?|comments?|respond|disqus\w*|share|sharing|social|related|newsletter|subscribe|signup|popup|modal|widget|pagination|complementary|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: A class, id or role that consists of such words and of names for parts of a page.
_WHOLE_NAME = re.compile(
    r"(?:(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|nav[a-z]*|menu[a-z]*|breadcrumbs?|side-?bar|footer|cookies?|consent|"
    r"notices?|comments?|respond|disqus|share|sharing|social|related|newsletter|subscribe|signup|popup|modal|widget|pagination|complementary|search|"
    r"area|articles|bar|block|box|buttons?|container|content|form|icons|inner|items|links?|list|media|panel|posts|section|slot|stories|thread|unit|wrap|wrapper)(?:[_-]+|$))+",
    re.IGNORECASE,
)
#: Elements whose ids often come from a heading's words.
_TITLED = frozenset("h1 h2 h3 h4 h5 h6 p section".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Share of a short section's characters that may be in links.
LINKED = 0.3
SMOOTHING = 1.5
#: A block is dense if its smoothed ratio exceeds this share of the page's spread.
THRESHOLD = 0.3


def _marked(tag: str, attrs: list[tuple[str, str | None]], around: str) -> bool:
    """Whether an element's names say that it is not main text.

    Inside an article, and for elements that hold text themselves, one word of a name
    is not enough: ``related-posts`` counts, ``related-work`` does not.
    """
    for key, value in attrs:
        if key in ("class", "id", "role") and value and _ASIDE_NAME.search(value):
            if not around and tag not in _TITLED:
                return True
            if key == "id" and tag in _TITLED and (around or tag != "section"):
                continue
            if any(_ASIDE_NAME.search(name) and _WHOLE_NAME.fullmatch(name) for name in value.split()):
                return True
    return False


class _Open(NamedTuple):
    """An element that is open, and what it means for the text inside."""

    tag: str
    container: int
    aside: bool
    around: str  # article or main, if there is one
    form: bool = False


class _Block(NamedTuple):
    text: str
    tags: int
    container: int
    linked: int  # characters in links
    prose: bool


class _Blocks(HTMLParser):
    """Collects blocks outside of menus, controls and the like."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", 0, False, "")]
        self.many: Counter[str] = Counter()  # open elements by tag
        self.containers = [("", -1)]  # tag and the container around
        self.blocks: list[_Block] = []
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.prose = self.link = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(_Block(text, self.tags, self.open[-1].container, self.linked, self.prose))
        self.parts, self.tags, self.linked = [], 0, 0

    def close_from(self, place: int) -> None:
        self.many.subtract(element.tag for element in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self.close_from(len(self.open) - 1)
        _, container, aside, around, form = self.open[-1]
        if tag in BLOCKS or tag in CONTAINERS or tag in ASIDE or tag in ("header", "form"):
            self.end_block()
            self.prose = tag in PROSE
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        self.link = self.link or tag == "a"
        named = _marked(tag, attrs, around) if attrs else False
        if tag in _VOID:
            return
        inside = bool(around)
        hidden = tag in ASIDE or (tag == "header" and not around) or (named and tag not in ("html", "body", "article", "main")) or (tag == "form" and inside)
        if tag in CONTAINERS or tag in ("header", "form") or hidden:
            if (tag in CONTAINERS or tag == "form") and around != "article":  # an article is judged as a whole
                self.containers.append((tag, container))
                container = len(self.containers) - 1
            around = tag if tag in ("article", "main") and around != "article" else around
            form = (form or tag == "form") and tag not in ("article", "main")
            self.open.append(_Open(tag, container, aside or hidden, around, form))
            self.many[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in CONTAINERS or tag in ASIDE or tag in ("header", "form"):
            self.end_block()
            self.prose = False
        self.tags += 1
        self.link = self.link and tag != "a"
        if not self.many[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.close_from(i)
                break
            if tag not in CONTAINERS and self.open[i].tag in CONTAINERS:
                break  # a stray end tag doesn't close what is around its container

    def handle_data(self, data: str) -> None:
        if not self.open[-1].aside and (self.prose or not self.open[-1].form):
            self.parts.append(data)
            self.linked += len(data) if self.link else 0


def _dense(blocks: list[_Block]) -> np.ndarray:
    ratio = np.array([len(block.text) / max(block.tags, 1) for block in blocks])
    reach = int(3 * SMOOTHING)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), weights / weights.sum(), mode="valid")
    return smooth >= THRESHOLD * max(smooth.std(), smooth.mean())


def main_text(html: str | None) -> str:
    """The page's main text, one block a line; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    if not blocks:
        return ""
    length, tags, container, linked, prose = np.array([(len(b.text), b.tags, b.container, b.linked, b.prose) for b in blocks]).T
    chars = np.bincount(container, weights=length, minlength=len(parser.containers))
    per_container = lambda values: np.bincount(container, weights=values, minlength=len(chars))
    dense = per_container(length * _dense(blocks))
    ratio = chars / np.maximum(per_container(tags), 1)
    keep = (chars > 0) & (2 * dense >= chars) & (ratio >= THRESHOLD * length.sum() / max(tags.sum(), 1))
    beside = {parser.containers[c] for c in np.flatnonzero(keep)}
    readable = (per_container(prose * length) > 0) & (per_container(linked) <= LINKED * chars)
    for c in np.flatnonzero(readable & ~keep):
        keep[c] = parser.containers[c] in beside
    return "\n".join(block.text for block in blocks if keep[block.container])


def extracted(html: Column) -> Column:
    """Main text of a column of pages; empty where the page is null or has none."""

    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html.cast("string"))


def extract_pages(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with a column of main text in place of the html; every row comes back."""
    others = [F.col(c) for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*others, extracted(F.col(html_col)).alias(text_col))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages and its length."""
    texts = extract_pages(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
