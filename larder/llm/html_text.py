"""Visible text of web pages, laid out as a reader sees it.

Tags build the page's tree; elements that HTML lets authors leave open are
closed for them, and left-out table rows are put in. A walk over the tree then
writes lines: blocks below each other, list items behind their marks, table
cells in columns. What a browser does not show is left out. Both steps take
time in proportion to the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.documents import attach

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?""")
_USED_ATTRIBUTE = re.compile("hidden|style|span|start|value|open", re.I)

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is plain text up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that a browser does not show, or shows only where it cannot play or draw what they stand for.
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes datalist object "
                   "video audio canvas rp".split())
#: Elements that may stand in a page's head; anything else ends it.
IN_HEAD = frozenset("head base link meta title script style template noscript".split())
#: Blocks, with True for those that keep an empty line around them.
BLOCKS = {tag: True for tag in "p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre xmp figure hr".split()} | {
    tag: False for tag in ("html body div section article aside header footer main nav address form fieldset dialog "
                           "li dt dd figcaption details summary caption center legend option tr td th").split()}
CELLS = frozenset({"td", "th"})
GROUPS = frozenset("tbody thead tfoot".split())
#: Elements that tags inside them do not close from within.
SCOPES = frozenset("table td th caption button".split())
#: Opening one of the first elements closes an open key, unless one of the last was opened inside it.
IMPLIED_ENDS = {
    "p": (frozenset(BLOCKS) - {"caption", "option"}, SCOPES),
    "li": (frozenset({"li"}), SCOPES | {"ul", "ol"}),
    "dt": (frozenset({"dt", "dd"}), SCOPES | {"dl"}),
    "dd": (frozenset({"dt", "dd"}), SCOPES | {"dl"}),
    "td": (CELLS | GROUPS | {"tr"}, frozenset({"table"})),
    "th": (CELLS | GROUPS | {"tr"}, frozenset({"table"})),
    "caption": (CELLS | GROUPS | {"tr"}, frozenset({"table"})),
    "tr": (GROUPS | {"tr"}, frozenset({"table"})),
    "option": (frozenset({"option", "optgroup"}), frozenset({"select"})),
    "rt": (frozenset({"rt", "rp"}), frozenset({"ruby"})),
    "rp": (frozenset({"rt", "rp"}), frozenset({"ruby"})),
}
_CLOSED_BY: dict[str, list[str]] = defaultdict(list)
for _name, (_openers, _) in IMPLIED_ENDS.items():
    for _opener in _openers:
        _CLOSED_BY[_opener].append(_name)

#: Columns are as wide as their widest cell up to this width. A wider cell keeps its line
#: to itself, and the row goes on below it.
WIDEST_COLUMN = 100
#: Lists and tables nested deeper than this are no longer indented or set in columns.
DEEPEST_LAYOUT = 24


@dataclass
class Element:
    """An element of the page's tree; ``items`` are texts and elements."""

    tag: str
    attrs: dict[str, str] = field(default_factory=dict)
    items: list = field(default_factory=list)


def _attributes(source: str) -> dict[str, str]:
    """Attributes of a tag by name, if any of them matters here."""
    values: dict[str, str] = {}
    if _USED_ATTRIBUTE.search(source):
        for name, *value in _ATTRIBUTE.findall(source):
            values.setdefault(name.lower(), unescape("".join(value)))  # of repeated attributes the first counts
    return values


def _number(value: str | None, default: int) -> int:
    """The whole number that an attribute starts with."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", value or "")
    return int(found[1]) if found else default


class _Tree:
    """Open elements of a page, from the outermost to the innermost."""

    def __init__(self):
        self.root = Element("")
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements by tag, innermost last

    def innermost(self, tags) -> int:
        """Place of the innermost open element with one of the tags, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def start(self, tag: str, attrs: dict[str, str]) -> Element:
        element = Element(tag, attrs)
        self.open[-1].items.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)
        return element

    def close(self, place: int) -> None:
        """Close the element at a place and all in it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def start_tag(self, tag: str, attrs: dict[str, str]) -> Element:
        """Open an element after closing and opening what its tag implies."""
        if tag not in IN_HEAD and self.places["head"]:
            self.close(self.places["head"][-1])
        for name in _CLOSED_BY.get(tag, ()):
            place = self.innermost([name])
            if place > self.innermost(IMPLIED_ENDS[name][1] - {name}):
                self.close(place)
        if tag in CELLS and self.innermost(["table"]) > self.innermost(["tr"]):
            self.start("tr", {})
        return self.start(tag, attrs)

    def end_tag(self, tag: str) -> None:
        """Close the innermost element of this tag, if it was opened in the same cell or table."""
        if tag == "br":
            self.start("br", {})
        elif tag not in ("html", "body"):  # what follows these still belongs to the page
            inner = CELLS | GROUPS | {"tr", "caption"}
            around = () if tag == "table" else ["table"] if tag in inner else SCOPES - {tag}
            place = self.innermost([tag])
            if place > self.innermost(around):
                self.close(place)

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and not text.isspace():
            self.close(self.places["head"][-1])
        self.open[-1].items.append(text if self.places["pre"] else _SPACE.sub(" ", text))


def page_tree(html: str) -> Element:
    """The tree of a page's elements and texts."""
    tree, at = _Tree(), 0
    html = html.replace("\r\n", "\n")
    while token := _TOKEN.match(html, at):
        at = token.end()
        tag, text = (token["tag"] or "").lower(), token["text"]
        if text:
            tree.text(unescape(text))
        elif token["end"]:
            tree.end_tag(tag)
        elif tag:
            element = tree.start_tag(tag, _attributes(token["attrs"]))
            if tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
                content = html[at:end.start() if end else len(html)]
                element.items.append(unescape(content) if tag == "textarea" else content)
                at = end.end() if end else len(html)
                tree.close(len(tree.open) - 1)
    return tree.root


class _Flow:
    """Lines of a page or of a table cell, written from top to bottom."""

    def __init__(self):
        self.lines: list[str] = []
        self.run: list[str] = []  # inline text of the line being written
        self.gap = False  # whether an empty line comes before the next one
        self.indent = ""
        self.marks: list[str] = []  # of list items without text so far
        self.marks_indent = ""

    def write(self, lines: list[str]) -> None:
        if lines and self.gap and self.lines:
            self.lines.append("")
        for line in lines:
            if line and self.marks:
                self.lines.append(self.marks_indent + "".join(self.marks) + line)
                self.marks.clear()
            else:
                self.lines.append(self.indent + line if line else "")
            self.gap = False

    def end_run(self, keep_spaces: bool) -> None:
        """Write the inline text so far; what follows starts a new line."""
        if not self.run:
            return
        text = "".join(self.run)
        self.run.clear()
        if not text.strip(" \t\n\r\f"):
            return
        if keep_spaces:
            self.write(text.strip("\n").split("\n"))
        else:
            self.write([_SPACE.sub(" ", line).strip(" ") for line in text.strip(" \t\n\r\f").split("\n")])

    def start_item(self, mark: str) -> str:
        """Begin a list item; returns the indentation to go back to."""
        before = self.indent
        if not self.marks:
            self.marks_indent = before
        self.marks.append(mark)
        if len(before) < 2 * DEEPEST_LAYOUT:
            self.indent += " " * len(mark)
        return before

    def end_item(self, before: str) -> None:
        if self.marks:
            self.marks.pop()  # an item without text is not shown
        self.indent = before


class _Table:
    """Cells of a table in their columns."""

    def __init__(self):
        self.above = _Flow()  # the caption, and text outside the cells, which browsers move there
        self.rows: list[list[tuple[int, int, _Flow]]] = []
        self.reaching: list[tuple[int, int, int]] = []  # (column, end, rows left) of cells from earlier rows
        self.tall: list[tuple[int, int, int]] = []  # the same for this row's cells
        self.column = self.passed = 0

    def start_row(self) -> None:
        self.reaching = sorted((a, b, left - 1) for a, b, left in self.reaching + self.tall if left > 1)
        self.tall, self.column, self.passed = [], 0, 0
        self.rows.append([])

    def start_cell(self, attrs: dict[str, str]) -> _Flow:
        while self.passed < len(self.reaching) and self.reaching[self.passed][0] <= self.column:
            self.column = max(self.column, self.reaching[self.passed][1])
            self.passed += 1
        across = min(max(_number(attrs.get("colspan"), 1), 1), 1000)
        down = _number(attrs.get("rowspan"), 1) or 65534  # 0: down to the end
        cell = _Flow()
        self.rows[-1].append((self.column, across, cell))
        if down > 1:
            before = self.tall[-1] if self.tall else (0, 0, 0)
            if before[1:] == (self.column, down):  # cells that reach equally far count as one
                self.tall[-1] = (before[0], self.column + across, down)
            else:
                self.tall.append((self.column, self.column + across, down))
        self.column += across
        return cell

    def lines(self) -> list[str]:
        """The rows below each other; every cell begins at its column's place."""
        widths: dict[tuple[int, int], int] = defaultdict(int)  # by the column after a cell and its first one
        for column, across, cell in (cell for row in self.rows for cell in row):
            fitting = (len(line) + 2 for line in cell.lines if len(line) <= WIDEST_COLUMN)
            widths[column + across, column] = max(widths[column + across, column], max(fitting, default=0))
        left, place, passed = {}, 0, 0
        ended = sorted(widths.items())
        for column in sorted({column for _, column in widths}):
            while passed < len(ended) and ended[passed][0][0] <= column:
                (_, first), width = ended[passed]
                place = max(place, left[first] + width)
                passed += 1
            left[column] = place
        out = self.above.lines
        for row in self.rows:
            top = len(out)
            for column, _, cell in row:
                begin = left[column]
                beside = out[top:top + len(cell.lines)]
                if any(len(line) > max(begin - 2, 0) for line in beside):
                    top = len(out)
                for i, line in enumerate(cell.lines, top):
                    if i == len(out):
                        out.append("")
                    if line:
                        out[i] = out[i].ljust(begin) + line
        return out


@dataclass
class _Place:
    """An element being laid out, and what holds for its content."""

    element: Element
    rest: Iterator
    flow: _Flow
    shown: bool = True
    table: _Table | None = None
    numbers: list[int] | None = None  # the next number of the ordered list around, if one is
    listed: bool = False
    depth: int = 0  # of tables
    spaces: bool = False  # whether white space stays as written
    indent: str = ""


def _style(attrs: dict[str, str]) -> dict[str, str]:
    """Declarations of a style attribute; the last of a name counts."""
    parts = (part.partition(":") for part in attrs.get("style", "").lower().split(";"))
    return {name.strip(): value.replace("!important", "").strip() for name, _, value in parts}


def _enter(element: Element, around: _Place) -> _Place | None:
    """Begin an element in the lines around it, or None if it is not shown."""
    tag, attrs, flow = element.tag, element.attrs, around.flow
    style = _style(attrs) if "style" in attrs else {}
    if tag in UNSEEN or tag == "dialog" and "open" not in attrs:
        return None
    if style.get("display") == "none" or "hidden" in attrs and "display" not in style:
        return None
    if tag == "br":
        flow.run.append("\n" if around.shown else "")
        return None
    visibility = style.get("visibility")
    place = _Place(element, iter(element.items), flow, around.shown, around.table, around.numbers, around.listed,
                   around.depth, around.spaces or tag in ("pre", "xmp"))
    if visibility in ("visible", "hidden", "collapse"):
        place.shown = visibility == "visible"
    if tag not in BLOCKS:
        return place
    flow.end_run(around.spaces)
    flow.gap |= _apart(place, around)
    if tag == "table":
        place.depth += 1
        place.table = _Table() if place.depth <= DEEPEST_LAYOUT else None
        place.flow = place.table.above if place.table else flow
    elif tag == "tr" and place.table:
        place.table.start_row()
    elif tag in CELLS and place.table:
        place.flow = place.table.start_cell(attrs)
        place.table, place.numbers, place.listed = None, None, False
    elif tag in ("ul", "ol"):
        place.numbers = [_number(attrs.get("start"), 1)] if tag == "ol" else None
        place.listed = True
    elif tag == "li":
        mark = "- "
        if around.numbers:
            number = _number(attrs.get("value"), around.numbers[0])
            around.numbers[0] = number + 1
            mark = f"{number}. "
        place.indent = flow.start_item(mark)
    return place


def _apart(place: _Place, around: _Place) -> bool:
    """Whether an empty line stands before and after a block; a list inside a list has none."""
    return BLOCKS[place.element.tag] and not (around.listed and place.element.tag in ("ul", "ol"))


def _leave(place: _Place, around: _Place) -> None:
    """End an element in the lines around it."""
    tag = place.element.tag
    if tag not in BLOCKS:
        return
    place.flow.end_run(place.spaces)
    if tag == "table" and place.table:
        around.flow.write(place.table.lines())
    elif tag == "li":
        place.flow.end_item(place.indent)
    around.flow.gap |= _apart(place, around)


def visible_text(html: str) -> str:
    """The text of a page as a browser shows it."""
    root = page_tree(html)
    page = _Flow()
    open_ = [_Place(root, iter(root.items), page)]
    while open_:
        place = open_[-1]
        item = next(place.rest, None)
        if item is None:
            open_.pop()
            if open_:
                _leave(place, open_[-1])
        elif isinstance(item, Element):
            inner = _enter(item, place)
            if inner:
                open_.append(inner)
        elif place.shown:
            place.flow.run.append(item)
    page.end_run(keep_spaces=False)
    return "\n".join(page.lines)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the visible text of every page.

    Paragraphs, headings, lists and tables stand apart by an empty line, list
    items start with a dash or their number, and table cells stand in columns,
    cells over several columns or rows included. Closed ``details`` count as
    shown, since a reader can open them. A null page gives null, a page without
    visible text an empty text. Pages of any length and nesting are laid out
    whole. An input column named like ``into`` is replaced; other columns stay
    as they are.
    """

    @F.pandas_udf("text string")
    def render(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text": [None if p is None else visible_text(p) for p in pages]}, dtype=object)

    return attach(pages, render(F.col(html)), {"text": into})
