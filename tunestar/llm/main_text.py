"""Main text of web pages: the article without menus, notices, adverts and comments.

A page is cut into blocks at block-level tags.  A first pass decides what it can
about each block on its own: text in page furniture (menus, footers, forms and the
like, by element or by the words of ``class`` and ``id``) and text that is mostly
links goes; long text with the density of stop words that sentences have stays.
Headings, short paragraphs and lists stay undecided.  A second pass gives
them the label of the nearest decided block, first within their own section.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LONG = 80              # characters from which a block can be decided by its words
STOP_DENSITY = 0.15    # share of stop words in ordinary sentences
LINK_DENSITY = 0.5     # share of characters in links from which a block is a list of links

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from had has have he in is it not of on or that the they this to was were which with you
aber als auch auf aus bei das dass dem den der des die ein eine einen für hat ich im ist mit nicht sich sie sind und von wie zu
au avec ce dans de du elle en est et il je la le les mais ne nous ou par pas pour que qui sont sur un une
al como con del el era es esta fue la las lo los más no para pero por se si sin su una y
""".split())

#: Elements that hold no article text.
HIDDEN = frozenset("script style template noscript svg iframe object title".split())
FURNITURE = frozenset("nav footer aside form button select dialog menu".split())
#: Elements within which text runs on; any other tag ends a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in ``class``, ``id`` and ``role`` that name page furniture.
FURNITURE_NAMES = frozenset("""
ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination
popup promo promoted recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe
subscription teaser toolbar topbar widget widgets""".split())
#: Names that belong to other content even where an article element stands inside.
FOREIGN_NAMES = frozenset("comment comments disqus related recommended replies respond sidebar teaser".split())
ARTICLE_NAMES = frozenset("article container content entry page post story wrapper".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_UNSEEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    name: str = ""
    furniture: bool = False   # its text isn't part of the article
    foreign: bool = False     # nor is that of an article element inside
    article: bool = False     # it is or lies in an article or main element
    section: int = 0          # number of the section that its blocks belong to


@dataclass
class Block:
    text: str
    links: float              # share of characters in links
    heading: bool
    furniture: bool
    article: bool
    section: int
    keep: bool | None = None


def _named(rest: str) -> set[str]:
    """The words of an element's class, id and role that name page furniture."""
    furniture = set()
    for found in _NAMES.finditer(rest):
        for value in (found.group(1) or found.group(2) or found.group(3) or "").split():
            parts = {p.lower() for p in _NAME_PARTS.findall(value)}
            if parts and parts <= ARTICLE_NAMES:
                return set()
            if not parts & {"has", "with", "no", "without"} and not ("header" in parts and parts & ARTICLE_NAMES):
                furniture |= parts & (FURNITURE_NAMES | {"header"})
    return furniture


def _opened(name: str, rest: str, outer: Element, section: int) -> Element:
    """The element that a start tag opens inside ``outer``; ``section`` is the next free number."""
    words = _named(rest)
    foreign = outer.foreign or name in ("aside", "footer") or bool(words & FOREIGN_NAMES)
    if name in ("article", "main"):   # a wrapper named after a menu or a notice can still hold the article
        return Element(name, foreign, foreign, True, section)
    page_header = (name == "header" or "header" in words) and not outer.article
    furniture = (outer.furniture or foreign or page_header or name in FURNITURE or bool(words & FURNITURE_NAMES)
                 or bool(_UNSEEN.search(rest)))
    own = name in ("section", "div", "td") or furniture != outer.furniture
    return Element(name, furniture, foreign, outer.article, section if own else outer.section)


class _Page:
    """What is known while the tags of a page are read."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack = [Element()]
        self.open: Counter[str] = Counter()
        self.current = self.stack[0]     # element of the block that is being read
        self.heading = False
        self.pieces: list[str] = []
        self.linked = 0
        self.link_depth = 0              # elements open where the link began, 0 outside links

    def add(self, text: str) -> None:
        self.pieces.append(text)
        if self.link_depth:
            self.linked += len(text.strip())

    def finish(self) -> None:
        """End the block and start another."""
        text = " ".join(unescape("".join(self.pieces)).split())
        if text:
            e = self.current
            self.blocks.append(Block(text, self.linked / len(text), self.heading, e.furniture, e.article, e.section))
        self.pieces, self.linked, self.heading, self.current = [], 0, False, self.stack[-1]

    def start(self, name: str, rest: str) -> None:
        self.finish()
        element = _opened(name, rest, self.stack[-1], len(self.blocks) + len(self.stack) + 1)
        if name in HEADINGS or name in ("p", "li"):   # their end tags may be missing, so they last for one block
            self.current, self.heading = element, name in HEADINGS
        elif name not in VOID and name not in ("html", "head", "body"):
            self.stack.append(element)
            self.open[name] += 1
            self.current = element

    def end(self, name: str) -> None:
        self.finish()
        while self.open[name]:
            closed = self.stack.pop()
            self.open[closed.name] -= 1
            if self.link_depth > len(self.stack):
                self.link_depth = 0
            if closed.name == name:
                break
        self.current = self.stack[-1]


def blocks_of(html: str) -> list[Block]:
    """The blocks of text of a page, in order."""
    page, at = _Page(), 0
    while tag := _TOKEN.search(html, at):
        page.add(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            page.link_depth = 0 if tag["end"] else len(page.stack)
        elif not name or name in INLINE:
            pass
        elif tag["end"]:
            page.end(name)
        elif name in HIDDEN:
            close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = at if tag["rest"].endswith("/") else close.end() if close else len(html)
        else:
            page.start(name, tag["rest"])
    page.add(html[at:])
    page.finish()
    return page.blocks


def decide(blocks: list[Block]) -> None:
    """First pass: label the blocks that can be judged on their own.

    Where article elements hold text at least as long as any block outside, all that is outside goes.  A single linked
    paragraph in an article stays undecided; several in a row are a list of links.
    """
    inside = sum(len(b.text) for b in blocks if b.article and not b.furniture)
    marked = inside and inside >= max((len(b.text) for b in blocks if not b.article and not b.furniture), default=0)
    linked = [b.links > LINK_DENSITY for b in blocks]
    for i, block in enumerate(blocks):
        if block.furniture or marked and not block.article:
            block.keep = False
        elif linked[i]:
            if not block.article or any(linked[j] and blocks[j].section == block.section
                                        for j in (i - 1, i + 1) if 0 <= j < len(blocks)):
                block.keep = False
        elif len(block.text) >= LONG:
            words = block.text.lower().split()
            if sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
                block.keep = True


def inherit(blocks: list[Block]) -> None:
    """Second pass: undecided blocks take the label of the nearest decided one.

    Blocks of the same section come first, then all others but page furniture.  Of two equally near ones a heading
    follows the next and other text the one before.  Where nothing was decided to stay, what is undecided stays.
    """
    if not any(b.keep for b in blocks):
        for block in blocks:
            block.keep = block.keep is None
    for group in (lambda b: b.section, lambda b: b.article):
        nearest: list[tuple | None] = [None] * len(blocks)
        for forward in (True, False):
            last: dict = {}
            for i in range(len(blocks)) if forward else reversed(range(len(blocks))):
                block = blocks[i]
                if block.keep is None and group(block) in last:
                    j, keep = last[group(block)]
                    found = (abs(i - j), forward == block.heading, keep)
                    nearest[i] = min(nearest[i] or found, found)
                elif block.keep is not None and not block.furniture:
                    last[group(block)] = (i, block.keep)
        for block, found in zip(blocks, nearest):
            if found is not None:
                block.keep = found[2]


def main_text(html: str | None) -> str:
    """The article's text: white space inside a block becomes one space, and blocks are joined by one."""
    blocks = blocks_of(html or "")
    decide(blocks)
    inherit(blocks)
    return " ".join(b.text for b in blocks if b.keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its characters) of every page in ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  A null or empty page and one
    without an article have an empty text.  Repeated rows stay repeated.
    """
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(html) for html in frame.pop("html")]
            yield frame.assign(text=texts, n_chars=[len(t) for t in texts])

    named = pages.select(pages["page_id"].cast("string").alias("page_id"), pages["url"].cast("string").alias("url"),
                         pages["html"].cast("string").alias("html"))
    texts = named.mapInPandas(extract, "page_id string, url string, text string, n_chars bigint")
    return texts.withColumn("page_id", texts["page_id"].cast(pages.schema["page_id"].dataType))


def extract_main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
