"""Visible text of HTML pages, laid out as a browser would show it.

A small tree builder adds the end tags that HTML lets authors leave out. The
renderer skips what is hidden, keeps blocks apart, marks list items and aligns
the cells of a table in columns.

Defined results: a NULL or empty page gives an empty text, as does one where
everything is hidden. Broken markup never fails: what can't be a tag is text,
and unclosed elements end with their parent. Time grows with the length of the
page, whatever it holds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, functions as F

MAX_DEPTH = 200  # deeper elements become siblings, as browsers do

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object canvas audio video datalist "
                   "defs desc metadata".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCK = SPACED | frozenset("html body article section header footer nav aside main div li dt dd tr caption form fieldset "
                           "address details summary figcaption hr option legend thead tbody tfoot".split())
TABLE_PARTS = frozenset("thead tbody tfoot tr td th".split())
# An opening tag ends these elements, up to the nearest element of the second set.
CLOSES = {
    "li": ({"li", "p"}, {"ul", "ol"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "caption"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
START = re.compile(r"<(?=[a-zA-Z!?]|/[a-zA-Z])")
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)[^>]*>|<[!?][^>]*>""")
BARE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>")
WIDEST_CELL = 200  # a table with a wider one isn't aligned, since every row would be as wide
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
UNSEEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\s*(?:!|;|$)", re.I)


@dataclass
class Element:
    tag: str
    hidden: bool = False
    children: list[Element | str] = field(default_factory=list)


def unseen(attributes: str) -> bool:
    """Whether a tag's attributes hide its element: by the name ``hidden`` or by their style."""
    if not re.search("hidden|style", attributes, re.I):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" or name.lower() == "style" and UNSEEN_STYLE.search(unescape("".join(values))):
            return True
    return False


def build_tree(html: str) -> Element:
    """The page as elements and texts, with implied end tags."""
    root = Element("html")
    stack, at = [root], 0

    def close(tags: set[str], stop: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in stop:
                return
            if stack[depth].tag in tags:
                del stack[depth:]
                return

    pattern, last, text_from = TAG, html.rfind(">"), 0
    while (begin := START.search(html, at)) and begin.start() < last:
        at = begin.start()
        if html.startswith("<!--", at):
            stack[-1].children.append(unescape(html[text_from:at]))
            end = html.find("-->", at + 4)
            at = text_from = end + 3 if end >= 0 else len(html)
            continue
        m = pattern.match(html, at)
        if not m:
            # Quotes that leave no end for this tag can't be trusted on the rest of the page.
            pattern = BARE_TAG
            m = pattern.match(html, at)
        stack[-1].children.append(unescape(html[text_from:at]))
        at = text_from = m.end()
        tag = (m[2] or "").lower()
        if not tag or tag == "html":
            continue
        if m[1]:
            close({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else set())
            continue
        if tag in CLOSES:
            close(*CLOSES[tag])
        elif tag in BLOCK:
            close({"p"}, BLOCK - {"p"})
            close({"head"}, {"body"})
        node = Element(tag, tag in HIDDEN or unseen(m[3]))
        stack[-1].children.append(node)
        if tag in ("script", "style"):
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
            at = text_from = html.find(">", end.end()) + 1 or len(html) if end else len(html)
        elif tag not in VOID and not m[3].endswith("/") and len(stack) < MAX_DEPTH:
            stack.append(node)
    rest = html[text_from:]
    stack[-1].children.append(unescape(rest[:rest.find("<!--")] if "<!--" in rest else rest))
    return root


class Layout:
    """Text under construction: line feeds and spaces are written only once more text follows."""

    def __init__(self):
        self.out: list[str] = []
        self.lines = 0
        self.space = False
        self.indent = ""

    def feed(self, lines: int) -> None:
        self.lines, self.space = max(self.lines, lines), False

    def put(self, text: str) -> None:
        if self.lines and self.out:
            self.out.append("\n" * self.lines + self.indent)
        elif self.space and self.out:
            self.out.append(" ")
        elif not self.out:
            self.out.append(self.indent)
        self.out.append(text)
        self.lines, self.space = 0, False

    def flow(self, text: str) -> None:
        words = text.split()
        self.space |= text[:1].isspace()
        if words:
            self.put(" ".join(words))
            self.space = text[-1].isspace()


def take_rows(node: Element, rows: list[list[Element]], row: list[Element] | None = None) -> list[Element | str]:
    """Add the cells below a table or a part of it to ``rows``, and return what lies outside them.

    As in a browser, a cell belongs to its row even if another element, such as
    a form, stands between them.
    """
    outside: list[Element | str] = []
    for child in node.children:
        if isinstance(child, str) or child.tag == "table":
            outside.append(child)
        elif child.tag in HIDDEN or child.hidden and child.tag in TABLE_PARTS:
            continue
        elif child.tag in ("td", "th"):
            if row is None:
                rows.append(row := [])
            row.append(child)
            outside.append(" ")
        elif child.tag in TABLE_PARTS:
            row = None
            if child.tag == "tr":
                rows.append([])
            outside += [" ", *take_rows(child, rows, rows[-1] if child.tag == "tr" else None)]
        else:
            outside.append(Element(child.tag, child.hidden, take_rows(child, rows, row)))
    return outside


def render(node: Element, page: Layout, as_is: bool = False) -> None:
    """Write an element's visible text."""
    number = 0
    for child in node.children:
        if isinstance(child, str):
            if not as_is:
                page.flow(child)
            elif child:
                page.put(child)
            continue
        if child.hidden:
            continue
        tag, margin = child.tag, 2 if child.tag in SPACED else 1 if child.tag in BLOCK else 0
        if tag == "br":
            page.feed(page.lines + 1)
            continue
        nested = tag in ("ul", "ol") and node.tag == "li"
        page.feed(1 if nested else margin) if margin else None
        if tag == "li":
            number += 1
            page.put(f"{number}." if node.tag == "ol" else "-")
            page.space, page.indent = True, page.indent + "  "
            render(child, page)
            page.indent = page.indent[2:]
        elif tag == "table":
            render_table(child, page)
        else:
            render(child, page, as_is or tag == "pre")
        page.feed(1 if nested else margin) if margin else None


def render_table(table: Element, page: Layout) -> None:
    """Short cells of one line each are aligned in columns; others follow one another as blocks.

    What the table holds outside its cells comes first.
    """
    rows: list[list[Element]] = []
    render(Element("div", children=take_rows(table, rows)), page)
    cells = []
    for row in rows:
        cells.append([])
        for cell in row:
            inner = Layout()
            render(cell, inner)
            cells[-1].append("".join(inner.out))
    plain = not any("\n" in text or len(text) > WIDEST_CELL for row in cells for text in row)
    widths = [max(len(row[i]) for row in cells if len(row) > i) for i in range(max(map(len, cells), default=0))]
    for row in cells:
        page.feed(1)
        if plain and any(row):
            page.put("  ".join(text.ljust(width) for text, width in zip(row, widths)).rstrip())
        elif not plain:
            for text in filter(None, row):
                page.feed(1)
                page.put(text)


def visible_text(html: str | None) -> str:
    page = Layout()
    render(build_tree(html or ""), page)
    return "".join(page.out).strip("\n")


def extract_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """All rows of ``pages`` with the visible text of ``html`` in one more column."""

    @F.pandas_udf("string")
    def shown(html: pd.Series) -> pd.Series:
        return html.map(visible_text)

    return pages.withColumn(column, shown("html"))
