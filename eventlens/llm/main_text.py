"""Main text of web pages by line-block distribution.

A page is cut into lines at its block-level tags. Markup, scripts and elements
that announce themselves as page furniture (menus, adverts, forms, comments)
leave empty lines behind. The sum of text lengths over a window sliding along
the lines then surges where running text begins and dives to zero where it
ends; the text between such points is the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import ship_package

WINDOW = 3
# A run of lines counts as text when some window holds this many characters
# outside links, or half of what the page's fullest window holds.
SURGE_CHARS = 80

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
                  re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

# Their content is never page text, and tags inside it are not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_TAGS = set("head nav aside footer form menu dialog select button svg template object canvas "
                     "audio video map datalist fieldset".split())
FURNITURE_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog menu "
                      "menubar toolbar".split())
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion nav navbar "
    "navigation menu breadcrumb breadcrumbs footer comment comments disqus replies respond cookie cookies "
    "consent gdpr newsletter subscribe subscription signup login share sharing social related recommended "
    "recommendations popular trending pagination pager popup modal overlay toolbar copyright masthead".split())
# These name a layout as often as a part of the page, so they count only where
# no name of the article stands beside them.
LAYOUT_NAMES = {"sidebar", "header", "banner", "notice", "notices", "widget", "widgets", "alert"}
ARTICLE_NAMES = {"article", "content", "main", "post", "entry", "story", "body", "text"}
KEPT_TAGS = {"html", "body", "main"}
CONTAINERS = {"div", "section", "td", "article", "main"}

# Furniture of these kinds may turn out to wrap the page's text: layouts, and forms
# around whole pages. Comments can be longer than the article, so they wrap it only
# where hardly any text stands outside them.
WRAPPER_TAGS = {"form", "fieldset"}
NOTICE_NAMES = {"cookie", "cookies", "consent", "gdpr"}
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
PLAIN, FURNITURE, LAYOUT, COMMENTS = range(4)

# Start tags that end an open element: the elements they end, and those beyond which they do not reach.
_CELLS, _ROWS = {"td", "th"}, {"tbody", "thead", "tfoot"}
_SCOPE = {"table", "td", "th", "caption", "html", "template", "object"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"} | _SCOPE),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"} | _SCOPE)),
    **dict.fromkeys(_CELLS, (_CELLS | {"caption"}, {"table", "tr"})),
    "tr": (_CELLS | {"tr", "caption"}, {"table"}),
    **dict.fromkeys(_ROWS, (_CELLS | _ROWS | {"tr", "caption", "colgroup"}, {"table"})),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}
ENDS_PARAGRAPH = set("address article aside blockquote center details dialog dd dir div dl dt fieldset figcaption "
                     "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split())
IN_HEAD = {"base", "link", "meta", "template"}


class OpenElements:
    """The elements open at a place of the page, outermost first, as (tag, start, text
    before it, kind). End tags left out are implied as browsers do it."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int, int, int]] = []
        self.count: defaultdict[str, int] = defaultdict(int)

    def _outermost(self, tags: set[str], limits: set[str]) -> int | None:
        found = None
        if any(self.count[tag] for tag in tags):
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] in tags:
                    found = i
                elif self.stack[i][0] in limits:
                    break
        return found

    def _end(self, at: int | None, to: int | None = None) -> list[tuple[str, int, int, int]]:
        if at is None:
            return []
        ended = self.stack[at:to]
        del self.stack[at:to]
        for element in ended:
            self.count[element[0]] -= 1
        return ended

    def before(self, tag: str) -> list[tuple[str, int, int, int]]:
        """Ends and returns the elements that the start of ``tag`` ends."""
        ended = self.end("a") if tag == "a" else []
        if self.count["head"] and tag not in IN_HEAD:
            ended += self.end("head")
        if self.count["p"] and tag in ENDS_PARAGRAPH:
            ended += self._end(self._outermost({"p"}, _SCOPE | {"button"}))
        if tag in IMPLIED_ENDS:
            ended += self._end(self._outermost(*IMPLIED_ENDS[tag]))
        return ended

    def start(self, element: tuple[str, int, int, int]) -> None:
        self.stack.append(element)
        self.count[element[0]] += 1

    def end(self, tag: str) -> list[tuple[str, int, int, int]]:
        """Ends and returns the innermost ``tag`` with all that is open in it. Inline
        elements and forms end alone, and a stray end tag in a table cell ends nothing outside it."""
        if not self.count[tag]:
            return []
        alone = tag in INLINE or tag == "form"
        limits = {"table"} if tag in IMPLIED_ENDS else set() if alone or tag in ("table", "body", "html") else _SCOPE
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                return self._end(i, i + 1 if alone else None)
            if self.stack[i][0] in limits:
                break
        return []


def _kind(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element is page furniture, and whether it may wrap the page's text."""
    if tag in FURNITURE_TAGS - WRAPPER_TAGS or tag == "header" and not in_article:
        return FURNITURE
    kind = LAYOUT if tag in WRAPPER_TAGS else PLAIN
    if tag in KEPT_TAGS or not attributes.strip():
        return kind
    names: set[str] = set()
    for key, a, b, c in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), a or b or c
        if key == "hidden" or key == "style" and re.search(r"display\s*:\s*none", value):
            return FURNITURE
        if key == "role" and value.lower() in FURNITURE_ROLES:
            if value.lower() not in WRAPPER_TAGS:
                return FURNITURE
            kind = LAYOUT
        if key in ("class", "id"):
            names.update(w.lower() for w in _WORD.findall(value))
    if names & NOTICE_NAMES:
        return FURNITURE
    if names & COMMENT_NAMES:
        return COMMENTS
    return LAYOUT if names & FURNITURE_NAMES or names & LAYOUT_NAMES and not names & ARTICLE_NAMES else kind


def page_lines(page: str, wrappers: frozenset[int] | None = None) -> tuple[list[str], list[int], list[bool], list[int]]:
    """The lines of a page, each with its characters outside links, whether it
    lies in an ``article`` or ``main`` element, and its innermost container.

    An element that looks like furniture but holds most of the page's text outside
    links is a wrapper. Their places are known only at the end of the page, which is
    then read once more with them as ``wrappers``."""
    lines: list[str] = []
    weights: list[int] = []
    placed: list[bool] = []
    owners: list[int] = []
    containers = [0]
    parts: list[str] = []
    linked = inside = at = 0

    def close_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        lines.append(text)
        weights.append(max(0, len(text) - linked))
        placed.append(inside > 0)
        owners.append(containers[-1])
        parts.clear()
        linked = 0

    def gap() -> None:
        close_line()
        for _ in range(WINDOW):
            close_line()

    elements, total, held = OpenElements(), 0, []
    skipped = silent = None

    def leave(ended: list[tuple[str, int, int, int]]) -> None:
        nonlocal skipped, silent
        for element in ended:
            if element[3]:
                if element[3] != FURNITURE:
                    held.append((total - element[2], element[1], element[3]))
                skipped = None if element == skipped else skipped
                silent = None if element == silent else silent

    while (found := _TAG.search(page, at)) is not None:
        if found.start() > at:
            in_link = elements.count["a"] > 0
            if silent is None and not in_link:
                total += len(page[at:found.start()].strip())
            if skipped is None:
                parts.append(page[at:found.start()])
                linked += (found.start() - at) * in_link
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing, attributes = bool(found[1] or found[4]), found[3] or found[6] or ""
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if closing:
            was, ended = skipped, elements.end(tag)
            leave(ended)
            # The end of an element around the skipped one counts, its own does not.
            if was is not None and (skipped is not None or ended[0] == was):
                continue
        else:
            leave(elements.before(tag))
            kind = PLAIN if tag in VOID else _kind(tag, attributes, inside > 0)
            element = tag, at, total, kind
            empty = tag in VOID or attributes.endswith("/") and tag != "a"
            if not empty:
                elements.start(element)
            # An element left open ends where the page's content starts.
            if skipped is not None and tag in ("body", "main", "article") and skipped[0] not in ("article", "main"):
                skipped = silent = None
            if kind == FURNITURE and silent is None and not empty:
                silent = element
            if skipped is not None or kind and empty:
                continue
            if kind and at not in (wrappers or ()):
                skipped = element
                gap()
                continue
        if tag == "br":
            parts.append(" ")
        if tag in ("article", "main"):
            close_line()
            inside = max(0, inside + (-1 if closing else 1))
        elif tag not in INLINE and tag != "br":
            close_line()
        if tag in CONTAINERS:
            if not closing:
                containers.append(at)
            elif len(containers) > 1:
                containers.pop()
    if silent is None and not elements.count["a"]:
        total += len(page[at:].strip())
    if skipped is None:
        parts.append(page[at:])
    close_line()
    leave(elements.stack)
    if wrappers is None:
        found_wrappers = frozenset(place for size, place, kind in held if size >= SURGE_CHARS and (
            total - size < SURGE_CHARS if kind == COMMENTS else 2 * size > total))
        if found_wrappers:
            return page_lines(page, found_wrappers)
    return lines, weights, placed, owners


def main_text(page: str | None) -> str:
    """The article of one page; blocks are joined by one space, and white space
    inside a block is one space. Empty for a null page or one without text.

    Where a page marks its article, every line of it counts. Elsewhere short
    lines cut off from the text, say by an advert, are kept if they stand in the
    same container as text that surges.
    """
    if not page:
        return ""
    lines, weights, placed, owners = page_lines(page)
    marked = any(w and p for w, p in zip(weights, placed))
    if marked:
        lines = [line if p else "" for line, p in zip(lines, placed)]
        weights = [w * p for w, p in zip(weights, placed)]
    pad = [0] * WINDOW
    blocks = np.convolve([len(line) for line in lines] + pad, np.ones(WINDOW, dtype=np.int64))
    text = np.convolve(weights + pad, np.ones(WINDOW, dtype=np.int64))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], blocks > 0, [0]])))
    runs = list(zip(edges[::2], edges[1::2]))
    enough = 0 if marked else min(SURGE_CHARS, text.max() / 2)
    surging = [text[surge:dive].max() >= enough for surge, dive in runs]
    homes = {owners[i] for (surge, dive), full in zip(runs, surging) if full
             for i in range(surge, min(dive, len(lines))) if weights[i]}
    return " ".join(lines[i] for (surge, dive), full in zip(runs, surging)
                    for i in range(surge, min(dive, len(lines)))
                    if lines[i] and (full or owners[i] in homes))


def with_main_text(pages: DataFrame, source: str = "html", name: str = "text") -> DataFrame:
    """Adds the main text of column ``source`` as column ``name``."""
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in column), pa.string())

    return pages.withColumn(name, extract(source))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
