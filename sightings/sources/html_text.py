"""Per-page helper: rendered text of option elements and of address-table cells.

Rendered text is an element's descendant text with entities decoded (&nbsp; is U+00A0),
runs of ASCII whitespace collapsed to one space, <br> as a newline, and script and style
content skipped. Rows placed directly in a table count as body rows, as in a browser, and so do
the rows of tables nested in the body.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_ASCII_WS = re.compile(r"[ \t\n\r\f]+")
_VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"})
_SKIP = frozenset({"script", "style", "template"})
_TABLE_PARTS = frozenset({"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"})
_BLOCKS = frozenset(
    {"address", "article", "aside", "blockquote", "dd", "div", "dl", "dt", "footer", "form", "h1", "h2", "h3", "h4"}
    | {"h5", "h6", "header", "li", "main", "nav", "ol", "p", "pre", "section", "ul"}
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class _Text:
    """Text runs of one element, split at line breaks."""

    __slots__ = ("lines",)

    def __init__(self) -> None:
        self.lines: list[list[str]] = [[]]

    def add(self, s: str) -> None:
        self.lines[-1].append(s)

    def br(self) -> None:
        self.lines.append([])

    def render(self, *, trim_lines: bool = False) -> str:
        out = [_ASCII_WS.sub(" ", "".join(line)) for line in self.lines]
        if trim_lines:
            out = [line.strip(" ") for line in out]
            return "\n".join(out).strip("\n")
        return "\n".join(out)


class _Row:
    __slots__ = ("first",)

    def __init__(self) -> None:
        self.first: _Text | None = None


class _Table:
    __slots__ = ("text", "rows")

    def __init__(self) -> None:
        self.text = _Text()
        self.rows: list[_Row] = []


class _Open:
    __slots__ = ("tag", "texts", "table", "row", "hidden")

    def __init__(self, tag: str) -> None:
        self.tag = tag
        self.texts: list[_Text] = []
        self.table: _Table | None = None
        self.row: _Row | None = None
        self.hidden = False


class PageParser(HTMLParser):
    """Collects mat-option elements and tables with their body rows in one pass.

    With `browser=True`, elements hidden by the `hidden` attribute or an inline
    display:none / visibility:hidden style give no text, as on screen.
    """

    def __init__(self, *, browser: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.browser = browser
        self.stack: list[_Open] = []
        self.active: list[_Text] = []
        self.skip = 0
        self.options: list[tuple[_Text, str | None]] = []
        self.tables: list[_Table] = []

    # Structure helpers.
    def _nearest(self, *tags: str) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag in tags:
                return i
        return -1

    def _close_to(self, index: int) -> None:
        while len(self.stack) > index:
            e = self.stack.pop()
            for t in e.texts:
                self.active.remove(t)
            if e.tag in _SKIP or e.hidden:
                self.skip -= 1

    def _open_text(self, e: _Open) -> _Text:
        t = _Text()
        e.texts.append(t)
        self.active.append(t)
        return t

    def _tables_with_body_here(self) -> list[_Table]:
        """The open tables that have the current place in their body, a nested table's rows included.
        What stands in a table's head, foot or caption is not in its body, at any depth."""
        found: list[_Table] = []
        in_body = False
        for e in self.stack:
            if e.tag == "table":
                in_body = e.table is not None
                if in_body:
                    found.append(e.table)
            elif in_body and e.tag in ("thead", "tfoot", "caption"):
                found.pop()
                in_body = False
        return found

    def _first_cell(self, text: _Text) -> None:
        """Give `text` to every open row that has no cell yet."""
        for e in self.stack:
            if e.row is not None and e.row.first is None:
                e.row.first = text

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            if not self.skip:
                for t in self.active:
                    t.br()
            return
        if tag in _VOID:
            return
        table_at = self._nearest("table")
        if tag == "tr":
            row_at = self._nearest("tr")
            if row_at > table_at >= 0 or (row_at >= 0 and table_at < 0):
                self._close_to(row_at)
        elif tag in ("td", "th"):
            cell_at = self._nearest("td", "th")
            row_at = self._nearest("tr")
            if cell_at > row_at >= 0:
                self._close_to(cell_at)
        if self.browser and tag in _BLOCKS:
            self._break_line()
        e = _Open(tag)
        self.stack.append(e)
        a = dict(attrs)
        if tag in _SKIP:
            self.skip += 1
            return
        if self.browser and ("hidden" in a or _HIDDEN_STYLE.search(a.get("style") or "")):
            e.hidden = True
            self.skip += 1
            if tag == "td":
                self._first_cell(_Text())  # it stays the first cell, with no text
            return
        if tag == "mat-option":
            value = a["value"] if "value" in a else None
            self.options.append((self._open_text(e), "" if "value" in a and value is None else value))
        elif tag == "table":
            e.table = _Table()
            self.tables.append(e.table)
            e.table.text = self._open_text(e)
        elif tag == "tr":
            e.row = _Row()
            for table in self._tables_with_body_here():
                table.rows.append(e.row)
        elif tag == "td":
            self._first_cell(self._open_text(e))

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        if self.browser and tag in _BLOCKS:
            self._break_line()
        # A stray end tag in a cell can't close what lies around the cell or its table.
        at = self._nearest(tag)
        if at >= 0 and (tag in _TABLE_PARTS or at > self._nearest("td", "th", "table")):
            self._close_to(at)

    def _break_line(self) -> None:
        """Begin a new line at the edge of a block element, unless one has just begun."""
        for t in self.active if not self.skip else ():
            if "".join(t.lines[-1]).strip(" \t\n\r\f"):
                t.br()

    def handle_data(self, data):
        if self.skip:
            return
        for t in self.active:
            t.add(data)


def _parse(html: str, *, browser: bool = False) -> PageParser:
    p = PageParser(browser=browser)
    p.feed(html)
    p.close()
    return p


def option_texts(html: str) -> list[tuple[str, str | None]]:
    """(rendered text, value attribute) of each mat-option in document order.

    The value is None when the attribute is absent and '' when present but empty.
    """
    return [(t.render(), v) for t, v in _parse(html).options]


def address_cells(html: str, *, marker: str = "address", browser: bool = False) -> list[str]:
    """Rendered text of the first cell of each body row of the first table whose rendered
    text contains `marker` (any case). Rows without a td are skipped."""
    p = _parse(html, browser=browser)
    for table in p.tables:
        if marker in table.text.render().lower():
            return [r.first.render(trim_lines=browser) for r in table.rows if r.first is not None]
    return []
