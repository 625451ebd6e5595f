"""Main text of web pages, labelled block by block with a minimum cut.

A page is read into text blocks.  A linear classifier over each block's markup
and text gives the cost of calling it content and the cost of calling it
boilerplate; these costs are the capacities from the two terminals.  Blocks that
follow each other or share a parent element are joined by edges whose capacity
is the price of labelling them differently.  The minimum cut then labels the
whole page at once, so a short heading goes with the article around it.

Null and empty pages, and pages without content, give an empty text.  Pages of
any length are read whole, and an empty table gives no rows.  Broken markup is
read as far as it goes: unclosed elements end with their parent, and a tag cut
off by the next one or by the end of the page is dropped.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.session import ship_code

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|iframe|svg|select|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|<[a-z][^<>]*(?=<|\Z)", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCK = {"address", "article", "aside", "blockquote", "body", "button", "caption", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
          "header", "hgroup", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
          "table", "tbody", "tfoot", "thead", "tr", "ul"}
# Elements that these start tags close when they are still open.
_ENDED_BY = {"p": {"p"}, "li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
             "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
_BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "button", "dialog", "fieldset", "head"}
_BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
_BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related", "reply", "replies", "respond",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Of these, names that sections of an article also have as part of a longer name.
_DOUBTFUL_NAMES = {"alert", "banner", "menu", "notice", "promotion", "recommended", "related", "social", "widget"}
# Boilerplate elements that some sites put around the whole page.
_WRAPPING_TAGS = {"form", "fieldset"}
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story", "text"}

# Weights of the block classifier; positive sums speak for content.
WEIGHTS = {"boilerplate_element": -8.0, "doubtful_name": -1.5, "page_header": -6.0, "article": 3.0, "content_name": 1.0, "heading": 0.5,
           "links": -4.0, "length": 0.9, "sentence": 0.8, "bias": -0.9}
NEXT_BLOCK = 0.6
SAME_PARENT = 0.8


class _Element:
    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.size, self.holds_article, self.holds_main = 0, False, False  # with all elements inside

    def judge(self, page_size: int) -> None:
        """Decide what the element says about the text inside, once its parent has been judged."""
        parent, tag = self.parent, self.tag
        self.article = tag in ("article", "main") or (parent is not None and parent.article)
        self.boilerplate = parent is not None and parent.boilerplate
        self.doubtful = parent is not None and parent.doubtful
        self.header = (tag == "header" and not self.article) or (parent is not None and parent.header)
        self.named = parent is not None and parent.named
        # An element around the article or most of the text says something about the layout, not about that text.
        wraps = self.holds_article or self.holds_main or 2 * self.size > page_size
        if tag in _BOILERPLATE_TAGS and not (wraps if tag in _WRAPPING_TAGS else self.holds_main):
            self.boilerplate = True
        if not self.attributes or tag in ("html", "body"):
            return
        values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(self.attributes)}
        names = set(f"{values.get('class', '')} {values.get('id', '')}".split())
        words = {word for name in names for word in _WORD.findall(name)}
        hidden = "display:none" in values.get("style", "").replace(" ", "") or values.get("aria-hidden") == "true"
        if hidden or (values.get("role") in _BOILERPLATE_ROLES and not self.holds_main):
            self.boilerplate = True
        if tag not in ("article", "main"):
            if names & _BOILERPLATE_NAMES:
                self.boilerplate = self.boilerplate or not self.holds_main
            elif words & _BOILERPLATE_NAMES and not wraps:
                # Part of a longer name, which may also name a section of the article.
                if self.article and not words & _BOILERPLATE_NAMES - _DOUBTFUL_NAMES:
                    self.doubtful = True
                else:
                    self.boilerplate = True
        self.named = self.named or bool(words & _CONTENT_NAMES)


def _judge(elements: list[_Element]) -> None:
    for element in reversed(elements):
        if (parent := element.parent) is not None:
            parent.size += element.size
            parent.holds_article |= element.holds_article or element.tag == "article"
            parent.holds_main |= element.holds_main or element.tag == "main"
    for element in elements:
        element.judge(elements[0].size)


class Block:
    """A run of text without a block-level tag inside."""

    def __init__(self, text: str, linked: int, element: _Element):
        self.text, self.linked, self.element = text, linked, element

    def evidence(self) -> float:
        """Log-odds that the block is content."""
        e, n = self.element, len(self.text)
        return (WEIGHTS["bias"] + WEIGHTS["boilerplate_element"] * e.boilerplate + WEIGHTS["doubtful_name"] * e.doubtful
                + WEIGHTS["page_header"] * e.header
                + WEIGHTS["article"] * e.article + WEIGHTS["content_name"] * e.named
                + WEIGHTS["heading"] * (e.tag in ("h1", "h2", "h3", "h4")) + WEIGHTS["links"] * self.linked / n
                + WEIGHTS["length"] * math.log1p(n / 20) + WEIGHTS["sentence"] * (self.text[-1] in ".!?:\"'»”"))


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order."""
    blocks: list[Block] = []
    element, parts, linked, in_link = _Element("html", "", None), [], 0, 0
    elements = [element]

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, min(linked, len(text)), element))
            element.size += len(text)
        parts.clear()
        linked = 0

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            if in_link:
                linked += m.start() - at
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = 0 if m[2] else 1
        if tag in ("br", "td", "th"):
            parts.append(" ")
        if tag in _BLOCK:
            end_block()
        if m[2]:
            found = element
            while found is not None and found.tag != tag:
                found = found.parent
            if found is not None and found.parent is not None:
                element = found.parent
        elif tag not in _VOID and (tag in _BLOCK or tag in _ENDED_BY or m[4].strip()):
            ends = _ENDED_BY.get(tag, ())
            while element.tag in ends and element.parent is not None:
                element = element.parent
            if not m[4].rstrip().endswith("/"):
                element = _Element(tag, m[4], element)
                elements.append(element)
    if at < len(page):
        parts.append(page[at:])
    end_block()
    _judge(elements)
    return blocks


def minimum_cut(evidence: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the source side of the minimum cut.

    ``evidence`` above zero is capacity from the source, below zero capacity to
    the sink.  Nodes whose own evidence outweighs all their edges are labelled at
    once, which keeps the cut minimal; augmenting paths settle the others.
    """
    near: list[dict[int, float]] = [{} for _ in evidence]
    for (a, b), capacity in edges.items():
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    pull, label = list(evidence), [None] * len(evidence)
    waiting = deque(range(len(evidence)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(pull[i]) >= sum(near[i].values()):
            label[i] = pull[i] > 0
            for j, capacity in near[i].items():
                pull[j] += capacity if label[i] else -capacity
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    while True:  # a shortest path from a node with supply to one with demand
        came: dict[int, int | None] = {i: None for i in range(len(pull)) if label[i] is None and pull[i] > 1e-12}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, capacity in near[i].items():
                if capacity > 1e-12 and j not in came:
                    came[j] = i
                    if pull[j] < -1e-12:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            return [i in came if side is None else side for i, side in enumerate(label)]
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        flow = min(-pull[end], pull[path[-1]], *(near[b][a] for a, b in zip(path, path[1:])))
        pull[end] += flow
        pull[path[-1]] -= flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] += flow


def main_text(page: str | None) -> str:
    """The page's content blocks, joined by an empty line."""
    blocks = read_blocks(page or "")
    edges: dict[tuple[int, int], float] = {}
    last_child: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_BLOCK
        parent = id(block.element.parent)
        if parent in last_child:
            pair = (last_child[parent], i)
            edges[pair] = edges.get(pair, 0) + SAME_PARENT
        last_child[parent] = i
    kept = minimum_cut([b.evidence() for b in blocks], edges)
    return "\n\n".join(b.text for b, content in zip(blocks, kept) if content)


def extract_main_text(page: Column) -> Column:
    """The main text of each page."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)
    return texts(page)


def main_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page, with its length."""
    ship_code(spark)
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
