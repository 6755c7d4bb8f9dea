"""Render web pages as the text that a reader sees, laid out in lines."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag: a quote opens a value only right after an equals sign. Nothing in it is read twice.
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|=?[^\s/>=]++(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)?+|=)*+)>")
COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
SPACES = re.compile(r"[ \t\r\n\f]{2,}|[\t\r\n\f]")
ATTRIBUTE = re.compile(r"=?([^\s/>=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+")
USED_ATTRIBUTES = re.compile(r"hidden|style|span|open|selected|multiple|size|data", re.IGNORECASE)
STYLE = re.compile(r"(?:^|;|\*/)\s*(display|visibility)\s*:\s*([a-z-]+)", re.IGNORECASE)
MOST_COLUMNS = 1000  # browsers let no cell span more, and cells further right push none aside
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "iframe", "noscript")}
UNSEEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "datalist", "canvas", "audio", "video",
          "defs", "desc", "metadata", "symbol"}
# Any other element, and any text, ends an open head.
HEAD_CONTENT = {"base", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr"}
BLOCK = SPACED | {"div", "section", "article", "header", "footer", "nav", "main", "aside", "li", "dt", "dd", "form", "fieldset",
                  "address", "figcaption", "caption", "details", "summary", "dialog", "body", "html", "center", "svg", "text"}
# Elements whose start ends an open one of the second set, unless one of the third lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()), "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
}
NO_ENDS: tuple[set, set] = (set(), set())
BLOCK_ENDS = ({"p"}, {"table", "td", "th", "button"})
CELL_WALLS, OUTER = ("td", "th", "table"), {"table", "tr", "tbody", "thead", "tfoot", "body", "html"}


def used_attributes(tag: str) -> dict[str, str]:
    """The attributes of a tag, if any of them bears on what is shown; of equal names the first counts."""
    if not USED_ATTRIBUTES.search(tag):
        return {}
    return {found[1].lower(): found[2] or found[3] or found[4] or "" for found in reversed(list(ATTRIBUTE.finditer(tag)))}


def _count(value: str) -> int:
    number = re.match(r"\s*(\d{1,5})", value, re.ASCII)
    return max(1, int(number[1])) if number else 1


class Flow:
    """Lines of text under construction: of the page, or of one table cell or choice."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap, self.indent, self.marker = 0, "", ""

    def write(self, text: str, keep_space: bool = False) -> None:
        if keep_space:
            first, *more = text.split("\n")
            self.line.append(first)
            for line in more:
                self.end_line(0, True)
                self.line = [line]
            return
        text = SPACES.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, blank: int = 0, even_empty: bool = False) -> None:
        """End the line; at least ``blank`` empty lines go before the next one."""
        line = "".join(self.line).rstrip()
        if line or even_empty:
            self.lines += [""] * (self.gap if self.lines else 0)
            self.lines.append((self.indent[:-len(self.marker)] + self.marker if self.marker else self.indent) + line)
            self.gap, self.marker = 0, ""
        self.line, self.gap = [], max(self.gap, blank)


class Table:
    """The cells of a table by row and column; columns without any text take no room."""

    def __init__(self) -> None:
        self.rows: list[dict[int, list[str]]] = []
        self.hanging: dict[int, int] = {}
        self.column = 0

    def start_row(self) -> None:
        if self.rows:
            self.hanging = {column: rows - 1 for column, rows in self.hanging.items() if rows > 1}
        self.rows.append({})
        self.column = 0

    def add(self, lines: list[str], columns: int, rows: int) -> None:
        """Put a cell into the next column that no cell from above reaches into."""
        while self.column in self.hanging:
            self.column += 1
        if lines:
            self.rows[-1][self.column] = lines
        if rows > 1:
            self.hanging |= dict.fromkeys(range(self.column, min(self.column + columns, MOST_COLUMNS)), rows)
        self.column += columns

    def lines(self) -> list[str]:
        """The rows with every column at its own width."""
        widths: dict[int, int] = defaultdict(int)
        for row in self.rows:
            for column, lines in row.items():
                widths[column] = max(widths[column], *map(len, lines))
        start, at = {}, 0
        for column in sorted(widths):
            start[column] = at
            at += widths[column] + 2
        out = []
        for row in self.rows:
            for k in range(max(map(len, row.values()), default=0)):
                line, length = [], 0
                for column, lines in row.items():
                    if k < len(lines) and lines[k]:
                        line += [" " * (start[column] - length), lines[k]]
                        length = start[column] + len(lines[k])
                out.append("".join(line))
        return out


@dataclass
class Element:
    """An open element: whether it hides its content, for good or until an element within shows itself."""

    name: str
    gone: int = 0
    visible: bool = True
    indented: int = 0
    columns: int = 1
    rows: int = 1
    chosen: bool = False
    summed_up: bool = False


class Page:
    """The open elements of a page and the text that they have shown so far."""

    def __init__(self) -> None:
        self.open: list[Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.flows, self.tables, self.lists, self.choices = [Flow()], [], [], []
        self.gone = 0

    def last(self, names) -> int:
        """Where the innermost open element of these names stands; -1 if there is none."""
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def write(self, text: str, keep_space: bool = False) -> None:
        if not self.gone and (not self.open or self.open[-1].visible):
            self.flows[-1].write(text, keep_space or bool(self.places["pre"]))

    def end_head(self) -> None:
        while self.open and self.open[-1].name == "head":
            self.close_to(len(self.open) - 1)

    def opened(self, name: str, attributes: str) -> Element:
        """An element with what its attributes and its parent say about its looks."""
        values = used_attributes(attributes)
        style = {found[1].lower(): found[2].lower() for found in STYLE.finditer(values.get("style", ""))}
        parent = self.open[-1] if self.open else Element("")
        gone = (name in UNSEEN or "hidden" in values or style.get("display") == "none"
                or name == "object" and "data" in values or name in ("details", "dialog") and "open" not in values)
        element = Element(name, int(gone), style.get("visibility", "visible" if parent.visible else "hidden") not in ("hidden", "collapse"))
        if name == "summary" and parent.name == "details" and parent.gone and not gone and not parent.summed_up:
            # The first summary of closed details is all that they show.
            element.gone, parent.summed_up = -1, True
        element.columns, element.rows = min(_count(values.get("colspan", "")), MOST_COLUMNS), _count(values.get("rowspan", ""))
        element.chosen = "selected" in values or name == "select" and ("multiple" in values or _count(values.get("size", "")) > 1)
        return element

    def start(self, name: str, attributes: str) -> None:
        if name not in HEAD_CONTENT:
            self.end_head()
        ends, within = IMPLIED_ENDS.get(name, BLOCK_ENDS if name in BLOCK else NO_ENDS)
        ended = self.last(ends)
        if ended > self.last(within):
            self.close_to(ended)
        if name in VOID:
            if not self.gone and name in ("br", "hr"):
                self.flows[-1].end_line(int(name == "hr"), name == "br" and not self.flows[-1].line)
            return
        element = self.opened(name, attributes)
        self.places[name].append(len(self.open))
        self.open.append(element)
        self.gone += element.gone
        if self.gone:
            return
        flow = self.flows[-1]
        if name in BLOCK:
            flow.end_line(int(name in SPACED and not (name in ("ul", "ol") and self.lists)))
        if name in ("ul", "ol"):
            self.lists.append([name, 0])
        elif name == "li":
            kind = self.lists[-1] if self.lists else ["ul", 0]
            kind[1] += 1
            flow.marker = f"{kind[1]}. " if kind[0] == "ol" else "- "
            flow.indent += " " * len(flow.marker)
            element.indented = len(flow.marker)
        elif name == "table":
            self.tables.append(Table())
        elif name == "tr" and self.tables:
            self.tables[-1].start_row()
        elif name in ("td", "th") and self.tables:
            if not self.tables[-1].rows:
                self.tables[-1].start_row()
            self.flows.append(Flow())
        elif name == "select":
            self.choices.append([])
        elif name == "option" and self.choices:
            self.flows.append(Flow())

    def end(self, name: str) -> None:
        found = self.last((name,))
        if found >= 0 and (name in OUTER or found >= self.last(CELL_WALLS)):
            self.close_to(found)

    def close_to(self, k: int) -> None:
        """Close all elements from the ``k``-th on, innermost first."""
        while len(self.open) > k:
            element = self.open.pop()
            self.places[element.name].pop()
            if not self.gone:
                self.finish(element)
            self.gone -= element.gone

    def finish(self, element: Element) -> None:
        name, flow = element.name, self.flows[-1]
        if name in ("td", "th") and self.tables and len(self.flows) > 1:
            flow.end_line()
            self.flows.pop()
            self.tables[-1].add(flow.lines, element.columns, element.rows)
        elif name == "table" and self.tables:
            flow.end_line()  # text outside the cells stands before the table
            for line in self.tables.pop().lines():
                flow.line = [line]
                flow.end_line()
        elif name == "option" and self.choices and len(self.flows) > 1:
            flow.end_line()
            self.flows.pop()
            self.choices[-1].append((element.chosen, " ".join(flow.lines)))
        elif name == "select" and self.choices:
            options = self.choices.pop()
            shown = options if element.chosen else [o for o in options if o[0]][-1:] or options[:1]
            flow.write(" ".join(text for _, text in shown))
        if name in BLOCK:
            flow.end_line(int(name in SPACED and not (name in ("ul", "ol") and len(self.lists) > 1)))
        if name in ("ul", "ol") and self.lists:
            self.lists.pop()
        elif name == "li":
            flow.indent, flow.marker = flow.indent[:len(flow.indent) - element.indented], ""


def next_tag(page: str, at: int, last_end: int):
    """The next tag from ``at`` on: where it begins and ends, and its match if it is that of an element."""
    while 0 <= (begin := page.find("<", at)) < last_end:
        mark = page[begin + 1]
        if page.startswith("<!--", begin):
            return begin, COMMENT.match(page, begin).end(), None
        if found := TAG.match(page, begin):
            return begin, found.end(), found
        if mark.isalpha() and mark.isascii() or mark in "!?/":  # a quote that nobody closes, or no element at all
            return begin, page.find(">", begin) + 1, None
        at = begin + 1
    if begin >= 0 and (begin := page.find("<!--", begin)) >= 0:
        return begin, len(page), None
    return len(page), len(page), None


def visible_text(page: str | None) -> str:
    """All text that a page shows: empty for null, and the text itself where there are no tags."""
    page, shown, at = page or "", Page(), 0
    last_end = page.rfind(">")
    while at < len(page):
        begin, end, tag = next_tag(page, at, last_end)
        text = page[at:begin]
        if shown.gone and text.strip(" \t\r\n\f"):
            shown.end_head()
        if text:
            shown.write(html.unescape(text))
        at = end
        if not tag:
            continue
        name = tag[2].lower()
        if tag[1]:
            shown.end(name)
            continue
        shown.start(name, tag[3])
        if name in RAW:
            close = RAW[name].search(page, at)
            content_end = close.start() if close else len(page)
            if name == "textarea":
                shown.write(html.unescape(page[at:content_end]), True)
            at = page.find(">", content_end) + 1 or len(page)
            shown.end(name)
    shown.close_to(0)
    shown.flows[0].end_line()
    return "\n".join(shown.flows[0].lines)


def render_pages(pages: DataFrame) -> DataFrame:
    """Add ``text``, what a reader sees of ``html``, to every row; a null page gives an empty text.

    Missing end tags are implied as browsers do. Scripts, styles, comments and
    hidden elements are left out, as is what closed details and dialogs hold; of a
    choice, the chosen option is shown. Blocks stand on lines of their own, paragraphs,
    lists and tables between blank lines, list items behind a dash or number, and
    the cells of a table below each other; a cell that spans columns or rows stands
    in the first of them. A page's time grows with its length only. A column named
    text is replaced.
    """
    @F.pandas_udf("string")
    def rendered(page: pd.Series) -> pd.Series:
        return page.map(visible_text)

    return pages.withColumn("text", rendered("html"))
