"""The visible text of web pages, laid out as a reader sees it.

A small tree builder closes the tags that HTML lets authors leave out, then the tree is
rendered: hidden parts vanish, blocks stand on lines of their own with blank lines around
paragraphs, list items get bullets or the numbers that a browser counts, and the cells of a
table line up in columns, also those that span several rows or columns. All visible text is
kept, and so are visible parts of invisible elements.

Null pages give empty text. Broken markup never fails: stray end tags are ignored and open
ones close at the end. Extra columns are ignored, repeated rows each get their own result,
and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Generator, Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style noscript template title datalist iframe object audio video canvas "
                   "annotation annotation-xml defs symbol metadata desc".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr fieldset".split())
BLOCKS = PARAGRAPHS | frozenset("html body div section article aside header footer nav main address form li dt dd "
                                "figcaption details summary tr caption legend option".split())
#: An opening tag closes these open ones, up to the nearest boundary.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "optgroup": {"option", "optgroup"},
          "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"},
          **dict.fromkeys(("tbody", "thead", "tfoot"), {"tr", "td", "th", "tbody", "thead", "tfoot"}),
          **dict.fromkeys(BLOCKS - {"li", "dt", "dd", "tr", "option", "html", "body"}, {"p"})}
#: What can stand in a head; other tags and text close it.
IN_HEAD = frozenset("title meta link base style script noscript template".split())
BOUNDARIES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "p": {"td", "th", "li", "div", "button", "table"}}
_GONE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|content-visibility\s*:\s*hidden)", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
_NUMBER = re.compile(r"\s*([+-]?\d{1,9})(?!\d)")
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: A comment, a declaration, or a tag; ">" may stand in quoted attribute values if the quotes are closed.
_TOKEN = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*>|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
                        (?:(?P<quoted>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|(?P<loose>[^>]*)>))""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Elements whose content is not markup.
RAW = frozenset("script style title textarea noscript iframe".split())
_RAW_END = {tag: re.compile(f"</{tag}", re.I) for tag in RAW}


class Node:
    """An element with its attributes and its children, which are nodes or strings."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag, self.attributes, self.children = tag, attributes or {}, []

    @property
    def displayed(self) -> bool:
        """Whether the element has a place on the page at all."""
        return not (self.tag in HIDDEN or "hidden" in self.attributes or _GONE.search(self.attributes.get("style", ""))
                    or self.tag == "dialog" and "open" not in self.attributes)

    def shown(self, parent: bool) -> bool:
        """Whether its own text can be seen; unless it says so itself, it follows its parent."""
        said = _VISIBILITY.findall(self.attributes.get("style", ""))
        return said[-1].lower() == "visible" if said else parent

    def number(self, attribute: str, default: int) -> int:
        """A whole number given as an attribute."""
        found = _NUMBER.match(self.attributes.get(attribute, ""))
        return int(found[1]) if found else default


class TreeBuilder:
    """Builds the tree of a page and supplies end tags that were left out.

    ``depths`` has the places of each tag's open elements, so deep pages need no search.
    """

    def __init__(self) -> None:
        self.root = Node("#page")
        self.open = [self.root]
        self.depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def read(self, html: str) -> Node:
        """The tree of a whole page, in one pass over it."""
        at, last = 0, html.rfind(">") + 1
        while token := _TOKEN.search(html, at, last):
            self.text(html[at: token.start()])
            at = token.end()
            if html.startswith("<![CDATA[", token.start()) and self.in_drawing():
                close = html.find("]]>", token.start())
                self.text(html[token.start() + 9: close if close >= 0 else len(html)], literal=True)
                at = close + 3 if close >= 0 else len(html)
                continue
            if tag := (token["tag"] or "").lower():
                if token["end"]:
                    self.end(tag)
                    continue
                if self.start(tag, token["quoted"] or token["loose"] or "") and tag in RAW:
                    close = _RAW_END[tag].search(html, at)
                    content_end = close.start() if close else len(html)
                    self.text(html[at: content_end])
                    at = content_end
        rest = html[at:]
        unclosed = re.search(r"<[a-zA-Z/!?]", rest)  # a tag or comment that the page's end cuts off
        self.text(rest[: unclosed.start()] if unclosed else rest)
        return self.root

    def start(self, tag: str, attributes: str) -> bool:
        """Add an element; whether it stays open. Only drawings and formulas have tags that end themselves."""
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close(len(self.open) - 1)
        closes = CLOSES.get(tag, set())
        limits = BOUNDARIES.get(tag if tag in BOUNDARIES else "p", set()) | {"table"}
        while closes:
            depth = max(self.depths[name][-1] for name in closes)
            if depth <= max(self.depths[name][-1] for name in limits - closes):
                break
            self.close(depth)
            if tag not in ("tr", "tbody", "thead", "tfoot"):
                break
        values = {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
        node = Node(tag, values)
        self.open[-1].children.append(node)
        if tag in VOID or attributes.endswith("/") and self.in_drawing():
            return False
        self.depths[tag].append(len(self.open))
        self.open.append(node)
        return True

    def in_drawing(self) -> bool:
        """Whether the open element belongs to a drawing or formula, and not to a page inside one."""
        return max(self.depths["svg"][-1], self.depths["math"][-1]) > self.depths["foreignobject"][-1]

    def end(self, tag: str) -> None:
        depth = self.depths[tag][-1]
        if depth and depth >= self.depths["table"][-1]:
            self.close(depth)

    def close(self, depth: int) -> None:
        """Close the open elements from this depth on."""
        for node in self.open[depth:]:
            self.depths[node.tag].pop()
        del self.open[depth:]

    def text(self, data: str, literal: bool = False) -> None:
        if data:
            if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
                self.close(len(self.open) - 1)
            self.open[-1].children.append(data if literal else unescape(data))


class _Lines:
    """Lines of text under construction; ``gap`` is the number of line breaks owed."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.space, self.fresh = 0, False, True

    def add(self, text: str, keep: bool = False) -> None:
        if not keep:
            plain = _SPACE.sub(" ", text)
            self.space |= plain[:1] == " "
            text, after = plain.strip(" "), plain[-1:] == " "
        if not text:
            return
        if self.parts and self.gap:
            self.parts.append("\n" * self.gap)
        elif self.space and not self.fresh and not keep:
            self.parts.append(" ")
        self.parts.append(text)
        self.gap, self.fresh, self.space = 0, False, not keep and after

    def need(self, breaks: int) -> None:
        self.gap, self.fresh, self.space = max(self.gap, breaks), True, False

    def text(self) -> str:
        return "".join(self.parts)


#: A part of the rendering: it yields the parts it needs, is sent their results, and returns its own.
Part = Generator["Part", str | None, str | None]


def _finish(part: Part) -> str | None:
    """The result of a part. Those that wait are kept in a list, so pages can be nested to any depth."""
    waiting, result = [part], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


class _Cell(NamedTuple):
    """A table cell's lines, and the columns it covers (``end`` is the first one after it)."""

    lines: list[str]
    start: int
    end: int


class _Grid:
    """Places the cells of a table, row by row, beside those that reach down from earlier rows."""

    def __init__(self) -> None:
        self.rows: list[list[_Cell]] = []
        self.above: list[tuple[int, int, int]] = []  # start, end and last row of cells that reach further down

    def add(self, cells: list[tuple[list[str], int, int]]) -> None:
        """A row of (lines, columns, rows); 0 rows: down to the end of the row group."""
        row, column, here = [], 0, len(self.rows)
        taken = sorted(x for x in self.above if x[2] >= here)
        self.above, waiting = taken[:], iter([*taken, (1 << 60, 0, 0)])
        start, end, _ = next(waiting)
        for lines, columns, rows in cells:
            while column >= start:
                column = max(column, end)
                start, end, _ = next(waiting)
            after = column + columns
            row.append(_Cell(lines, column, after))
            if rows != 1:
                self.above.append((column, after, here + rows - 1 if rows else 1 << 60))
            column = after
        self.rows.append(row)

    def end_group(self) -> None:
        self.above = []

    def lines(self) -> Iterator[str]:
        """The rows as text. Columns in which no cell begins take no room."""
        starts = sorted({cell.start for row in self.rows for cell in row})
        index = {start: k for k, start in enumerate(starts)}
        widths, wide = [0] * len(starts), {}
        for cell in (cell for row in self.rows for cell in row):
            first, after, width = index[cell.start], bisect_left(starts, cell.end), max(map(len, cell.lines))
            if after - first == 1:
                widths[first] = max(widths[first], width)
            else:
                wide[first, after] = max(wide.get((first, after), 0), width)
        for (first, after), width in sorted(wide.items(), key=lambda x: (x[0][1] - x[0][0], x[0])):
            widths[after - 1] += max(0, width - sum(widths[first:after]) - 2 * (after - first - 1))
        places = [0, *accumulate(width + 2 for width in widths)]
        for row in self.rows:
            for k in range(max((len(cell.lines) for cell in row), default=0)):
                line = ""
                for cell in row:
                    if k < len(cell.lines) and cell.lines[k]:
                        line = line.ljust(places[index[cell.start]]) + cell.lines[k]
                yield line.rstrip()


def _table(node: Node, shown: bool) -> Part:
    """Rows of cells, padded so that columns line up; captions come first."""
    above, grid = [], _Grid()

    def gather(parent: Node, shown: bool) -> Part:
        for child in parent.children:
            if isinstance(child, str):
                if shown and child.strip():
                    above.append(" ".join(child.split()))
            elif not child.displayed:
                continue
            elif child.tag == "tr":
                row, seen = [], child.shown(shown)
                for c in child.children:
                    if isinstance(c, Node) and c.displayed:
                        text = yield _render(c, False, c.shown(seen))
                        row.append((text.split("\n"), min(max(c.number("colspan", 1), 1), 1000), max(c.number("rowspan", 1), 0)))
                    elif isinstance(c, str) and c.strip() and seen:
                        row.append(([" ".join(c.split())], 1, 1))
                if seen or any(any(lines) for lines, _, _ in row):
                    grid.add(row)
            elif child.tag in ("tbody", "thead", "tfoot"):
                grid.end_group()
                yield gather(child, child.shown(shown))
                grid.end_group()
            else:
                above.append((yield _render(child, False, child.shown(shown))))

    yield gather(node, shown)
    return "\n".join([*filter(None, above), *grid.lines()])


def _walk(node: Node, lines: _Lines, plain: bool, shown: bool) -> Part:
    step = -1 if "reversed" in node.attributes else 1
    items = sum(isinstance(x, Node) and x.tag == "li" for x in node.children) if step < 0 else 1
    number = node.number("start", items)
    for child in node.children:
        if isinstance(child, str):
            if shown:
                lines.add(child, plain)
            continue
        if not child.displayed:
            continue
        tag, seen = child.tag, child.shown(shown)
        breaks = 2 if tag in PARAGRAPHS else 1 if tag in BLOCKS or tag in ("br", "text") else 0
        if tag in ("ul", "ol") and node.tag == "li":
            breaks = 1
        if breaks:
            lines.need(breaks)
        if tag == "table":
            lines.add((yield _table(child, seen)), True)
        elif tag == "li":
            number = child.number("value", number)
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += step
            if text := (yield _render(child, plain, seen)):
                lines.add(mark + text.replace("\n", "\n" + " " * len(mark)), True)
        elif tag == "img":
            if seen:
                lines.add(child.attributes.get("alt", ""))
        else:
            yield _walk(child, lines, plain or tag in ("pre", "textarea"), seen)
        if breaks and tag != "br":
            lines.need(breaks)


def _render(node: Node, plain: bool = False, shown: bool = True) -> Part:
    lines = _Lines()
    yield _walk(node, lines, plain, shown)
    return lines.text()


def render(node: Node) -> str:
    """The visible text below a node."""
    return _finish(_render(node))


def page_text(html: str | None) -> str:
    """The visible text of one page."""
    return render(TreeBuilder().read(html or "")).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and its visible text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):  # few pages at a time, which bounds memory
                part = batch.slice(start, 200)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([page_text(x.as_py()) for x in part.column(2)], pa.string())],
                    ["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html").mapInArrow(
        extract, "page_id long, url string, text string")
