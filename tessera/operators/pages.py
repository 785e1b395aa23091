"""Field and comment extraction from stored HTML pages.

Parsing HTML is per-row work that Spark's built-in functions cannot do
reliably, so pages go through ``mapInPandas`` in Arrow batches; each page is
parsed once with the standard library's ``html.parser`` into a small element
tree, and every requested field is read from that tree.  Spark partitions
the pages, so the work spreads over all executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from tessera.session import ship_package

# Elements that never have content or an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_WS = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "attrs", "children", "closed", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children: list = []
        self.closed = tag in VOID_TAGS

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """This element and its descendants, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def text(self) -> str:
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return _WS.sub(" ", "".join(parts)).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.root.closed = True
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: (v or "") for k, v in attrs}, self.cur)
        node.closed = True
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is None or node is self.root:
            return
        # An end tag also closes any elements left open inside it.
        n = self.cur
        while n is not node:
            n.closed = True
            n = n.parent
        node.closed = True
        self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(html: str) -> Element:
    """Element tree of a page; elements still open at the end stay unclosed."""
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def _first(root: Element, pred):
    for node in root.iter():
        if node is not root and pred(node):
            return node
    return None


def _closed_text(node):
    return node.text() if node is not None and node.closed else None


def by_id(name):
    return lambda n: n.attrs.get("id") == name


def by_class(name):
    return lambda n: name in n.classes()


def by_tag(name):
    return lambda n: n.tag == name


def page_fields(html: str) -> dict:
    """Title, movie title, info block and rating number of one page."""
    root = parse_html(html)
    return {
        "title": _closed_text(_first(root, by_tag("title"))),
        "movie_title": _closed_text(_first(root, by_id("movieTitle"))),
        "info": _closed_text(_first(root, by_id("info"))),
        "rating_num": _closed_text(_first(root, by_id("rating_num"))),
    }


def page_comments(html: str) -> list[dict]:
    """Closed ``.comment-item`` blocks under ``.article #comments-section``."""
    root = parse_html(html)
    seen, items = set(), []
    for article in (n for n in root.iter() if by_class("article")(n)):
        for section in (n for n in article.iter() if n is not article and by_id("comments-section")(n)):
            for item in section.iter():
                if item is not section and by_class("comment-item")(item) and id(item) not in seen:
                    seen.add(id(item))
                    items.append(item)
    out = []
    for item in items:
        if not item.closed:
            continue
        out.append({
            "info": _closed_text(_first(item, by_class("comment-info"))),
            "time": _closed_text(_first(item, by_class("comment-time"))),
            "text": _closed_text(_first(item, by_tag("p"))),
        })
    return out


FIELDS_SCHEMA = "page_id bigint, title string, movie_title string, info string, rating_num string"
COMMENTS_SCHEMA = "page_id bigint, pos int, info string, time string, text string"


def extract_page_fields(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page with title, movie title, info and rating number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [dict(page_id=pid, **page_fields(h)) for pid, h in zip(b[id_col], b[html_col])]
            yield pd.DataFrame(rows, columns=["page_id", "title", "movie_title", "info", "rating_num"])

    ship_package(pages.sparkSession)
    return pages.select(id_col, html_col).mapInPandas(run, FIELDS_SCHEMA)


def extract_page_comments(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per comment block of each page, with author line, time and text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for pid, h in zip(b[id_col], b[html_col]):
                for pos, c in enumerate(page_comments(h)):
                    rows.append(dict(page_id=pid, pos=pos, **c))
            yield pd.DataFrame(rows, columns=["page_id", "pos", "info", "time", "text"])

    ship_package(pages.sparkSession)
    return pages.select(id_col, html_col).mapInPandas(run, COMMENTS_SCHEMA)
