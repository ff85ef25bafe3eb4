"""Parse the tables, rows and cells of a single HTML page. Used by `html_tables`.

Parsing is lenient. Tag and attribute names are case-insensitive. Comments, scripts and styles are skipped.
An end tag closes the nearest matching open element and its descendants; unmatched end tags are ignored.
Unclosed elements extend to the end of the page, and a truncated final tag is dropped.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

# HTML void elements have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""<(?:
        td\ class="([^"&]++)">([^<]*+)</td>         # a plain cell, by far the most common, in one step
      | (?i:(script|style)(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>.*?(?:</\3\s*>|\Z))
      | (/?)([A-Za-z][^\s/>]*+)({_TAG_BODY_PATTERN})>
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?                               # a declaration, or an end tag without a name
      | [A-Za-z].*                                  # a tag that never ends
    )((?:[^<]++|<(?![A-Za-z!?/]))*+)""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/)\Z""", re.ASCII
)
_OVERSIZED_ENTITY_PATTERN = re.compile(r"&#[0-9]{1000,}")


@dataclass(slots=True)
class Element:
    """A table, row or cell. `start:end` is its slice of the page's rows, cells or text fragments, respectively."""

    number: int
    css_class: str | None
    start: int
    end: int | None = None


TableContext = tuple[Element | None, Element | None]


class Page:
    """The tables, rows and cells of a page in document order. Simple text-only cells are stored as strings."""

    def __init__(self, html: str | None):
        self.tables: list[Element] = []
        self.rows: list[Element] = []
        self.cells: list[Element | str] = []
        self.texts: list[str] = []
        # Parallel to `cells`: each cell's class attribute, and its innermost enclosing table and row.
        self.cell_classes: list[str | None] = []
        self.cell_places: list[TableContext] = []

        self._elements = {"table": self.tables, "tr": self.rows, "td": self.cells}
        self._contents = {"table": self.rows, "tr": self.cells, "td": self.texts}
        self._open: list[tuple[str, Element | None, TableContext]] = []
        self._open_count: dict[str, int] = defaultdict(int)
        self._place: TableContext = (None, None)
        self._scan(html or "")

    def text(self, cell: Element | str) -> str:
        """Return a cell's text content, with entities decoded once and surrounding whitespace stripped."""
        if isinstance(cell, str):
            return _decode_entities(cell).strip()
        return "".join(map(_decode_entities, self.texts[cell.start : cell.end])).strip()

    def records(
        self, table_class: str, cell_classes: Sequence[str], first_table_only: bool
    ) -> Iterator[tuple]:
        """Yield a tuple per row of the matching tables: the text of the first cell of each class, or None."""
        tables = [
            table
            for table in self.tables
            if table_class in (table.css_class or "").split()
        ]
        selected_tables = tables[:1] if first_table_only else tables
        rows = {
            row.number: row
            for table in selected_tables
            for row in self.rows[table.start : table.end]
        }
        expected_classes = list(cell_classes)
        for row in rows.values():
            classes, cells = (
                self.cell_classes[row.start : row.end],
                self.cells[row.start : row.end],
            )
            if classes != expected_classes:
                # Iterate in reverse so the first cell of each class overwrites any later ones.
                reversed_pairs = zip(reversed(classes), reversed(cells))
                by_class = {
                    name: cell
                    for css_class, cell in reversed_pairs
                    if css_class
                    for name in css_class.split()
                }
                cells = map(by_class.get, expected_classes)
            yield tuple([cell and self.text(cell) for cell in cells])

    def table_cells(self) -> list[tuple]:
        """Return (table number, row number, table class, cell class, text) for each cell inside a table."""
        return [
            (
                table.number,
                row and row.number,
                table.css_class,
                css_class,
                self.text(cell),
            )
            for (table, row), css_class, cell in zip(
                self.cell_places, self.cell_classes, self.cells
            )
            if table
        ]

    def _scan(self, html: str) -> None:
        for (
            cell_class,
            cell_text,
            _,
            closing_slash,
            tag,
            tag_body,
            text,
        ) in _TOKEN_PATTERN.findall(html):
            if cell_class:
                self.cells.append(cell_text)
                self.cell_classes.append(cell_class)
                self.cell_places.append(self._place)
                self.texts.append(cell_text)
            elif closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), tag_body)
            if text:
                self.texts.append(text)

    def _start_tag(self, tag: str, tag_body: str) -> None:
        if tag in _VOID_TAGS:
            return
        element, (table, row) = None, self._place
        if tag in self._elements:
            tag_elements = self._elements[tag]
            css_class = _parse_attributes(tag_body)[0] if tag_body else None
            element = Element(
                len(tag_elements) + 1, css_class, len(self._contents[tag])
            )
            tag_elements.append(element)
            if tag == "td":
                self.cell_classes.append(css_class)
                self.cell_places.append(self._place)
        self._open.append((tag, element, self._place))
        self._open_count[tag] += 1
        self._place = (
            element if tag == "table" else table,
            element if tag == "tr" else row,
        )
        if tag_body.endswith("/") and _parse_attributes(tag_body)[1]:
            self._end_tag(tag)

    def _end_tag(self, tag: str) -> None:
        while self._open_count[tag]:
            closed_tag, element, self._place = self._open.pop()
            self._open_count[closed_tag] -= 1
            if element:
                element.end = len(self._contents[closed_tag])
            if closed_tag == tag:
                return


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Oversized numeric references become U+FFFD to avoid Python's integer digit limit."""
    return (
        unescape(_OVERSIZED_ENTITY_PATTERN.sub("&#xFFFD", text))
        if "&" in text
        else text
    )


def _parse_attributes(tag_body: str) -> tuple[str | None, bool]:
    """Return a start tag's class attribute and whether the tag is self-closing."""
    css_class, is_self_closing = None, False
    for (
        name,
        double_quoted,
        single_quoted,
        unquoted,
        slash,
    ) in _ATTRIBUTE_PATTERN.findall(tag_body):
        is_self_closing = bool(slash)
        if name.lower() == "class":
            css_class = _decode_entities(double_quoted or single_quoted or unquoted)
    return css_class, is_self_closing
