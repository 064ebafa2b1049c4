"""Render the visible content of HTML pages as plain text. No shuffle is needed."""

import re
from itertools import zip_longest
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.llm.batches import make_text_udf
from staygauge.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, Element, build_tree

# Block elements surrounded by blank lines; all other blocks only start a new line.
_SPACED_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table", "table-row"}
_INDENTED_TAGS = {"blockquote", "dd"}
_SPACES = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_COLUMN_GAP = 2

# These limits keep padding proportional to the page size. They never truncate text.
_MAX_INDENT = 40
_MAX_ALIGNED_CELL_WIDTH = 120
_MAX_ALIGNED_COLUMNS = 64


class _TextBuffer:
    """An output buffer that defers line breaks, spaces and list markers until the next text."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks, self._space = 0, False
        self._margins, self._markers = [0], []

    def separate(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def indent(self, marker: str) -> None:
        self._margins.append(self._margins[-1] + len(marker))
        self._markers.append(marker)

    def outdent(self) -> None:
        self._margins.pop()
        del self._markers[-1:]

    def put(self, text: str) -> None:
        if self._breaks or not self._parts:
            margin = "".join(self._markers).rjust(min(self._margins[-1], _MAX_INDENT))
            self._parts.append("\n" * self._breaks + margin if self._parts else margin)
            self._markers.clear()
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text.replace("\xa0", " "))
        self._breaks, self._space = 0, False

    def flow(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self._space |= text[0] == " "
        if stripped := text.strip(" "):
            self.put(stripped)
            self._space = text[-1] == " "

    def put_lines(self, lines: list[str]) -> None:
        for i, line in enumerate(lines):
            if i:
                self.break_line()
            if line:
                self.put(line)

    def text(self) -> str:
        return "".join(self._parts)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    if line.isascii():
        return len(line)
    return sum(
        2 if east_asian_width(char) in "WF" else not combining(char) for char in line
    )


def _build_cell_grid(
    rows: list[list[tuple[Element, _TextBuffer]]],
) -> list[list[tuple[int, int, list[str]]]]:
    """Return each row's cells as (start column, end column, lines), applying rowspan/colspan."""
    grid = []
    rowspan_ends = [0] * _MAX_ALIGNED_COLUMNS
    for row_idx, row in enumerate(rows):
        cells, column = [], 0
        for element, buffer in row:
            while column < _MAX_ALIGNED_COLUMNS and rowspan_ends[column] > row_idx:
                column += 1
            end = min(
                column + max(_get_int_attribute(element, "colspan", 1), 1),
                _MAX_ALIGNED_COLUMNS,
            )
            rowspan_ends[column:end] = [
                row_idx + _get_int_attribute(element, "rowspan", 1)
            ] * (end - column)
            cells.append((column, end, buffer.text().split("\n")))
            column = end
        grid.append(cells)
    return grid


def _format_table(rows: list[list[tuple[Element, _TextBuffer]]]) -> list[str]:
    """Format a table as lines of text with left-aligned columns."""
    grid = _build_cell_grid(rows)
    offsets = [0] * (_MAX_ALIGNED_COLUMNS + 1)
    for start, end, lines in sorted(
        (cell for row in grid for cell in row), key=lambda c: c[1]
    ):
        end_offset = (
            offsets[start]
            + min(max(map(_display_width, lines)), _MAX_ALIGNED_CELL_WIDTH)
            + _COLUMN_GAP
        )
        if start < end and offsets[end] < end_offset:
            offsets[end:] = [end_offset] * len(offsets[end:])
    table_lines = []
    for row in grid:
        for cell_lines in zip_longest(*(lines for _, _, lines in row)):
            parts, width = [], 0
            for (start, _, _), cell_line in zip(row, cell_lines):
                if cell_line:
                    padding = max(offsets[start] - width, _COLUMN_GAP if parts else 0)
                    parts.append(" " * padding + cell_line)
                    width += padding + _display_width(cell_line)
            table_lines.append("".join(parts))
    return [line for line in table_lines if line]


class _Renderer:
    """A tree visitor that tracks the open table cells, tables and lists during rendering."""

    def __init__(self) -> None:
        self.canvases = [_TextBuffer()]
        self._tables: list[list[list]] = []
        self._next_numbers: list[int | None] = []

    def _breaks_around(self, element: Element) -> int:
        tag = element.tag
        if element.display.startswith("inline"):
            return 0
        if tag in _SPACED_TAGS and not (tag in LISTS and self._next_numbers):
            return 2
        return int(tag in _LINE_BREAK_TAGS or element.display in _BLOCK_DISPLAYS)

    def _marker(self, item: Element) -> str:
        if not self._next_numbers or self._next_numbers[-1] is None:
            return "* "
        number = _get_int_attribute(item, "value", self._next_numbers[-1])
        self._next_numbers[-1] = number + 1
        return f"{number}. "

    def enter(self, element: Element) -> None:
        tag, buffer = element.tag, self.canvases[-1]
        buffer.separate(self._breaks_around(element))
        if tag == "br":
            buffer.break_line()
        elif tag in LISTS:
            self._next_numbers.append(
                _get_int_attribute(element, "start", 1) if tag == "ol" else None
            )
        elif tag == "li" or tag in _INDENTED_TAGS:
            buffer.indent(self._marker(element) if tag == "li" else "  ")
        elif tag == "table":
            self._tables.append([[]])
        elif tag == "tr" and self._tables:
            self._tables[-1].append([])
        elif tag in CELLS and self._tables:
            self.canvases.append(_TextBuffer())
            self._tables[-1][-1].append((element, self.canvases[-1]))

    def leave(self, element: Element) -> None:
        tag = element.tag
        if tag in LISTS:
            self._next_numbers.pop()
        elif tag == "li" or tag in _INDENTED_TAGS:
            self.canvases[-1].outdent()
        elif tag == "table":
            self.canvases[-1].put_lines(_format_table(self._tables.pop()))
        elif tag in CELLS and self._tables:
            self.canvases.pop()
        self.canvases[-1].separate(self._breaks_around(element))


def render(html: str) -> str:
    """Return a page's visible text, using an explicit stack to support any nesting depth."""
    renderer, root = _Renderer(), build_tree(html)
    stack = [(root, iter(root.children))]
    while stack:
        element, children = stack[-1]
        child = next(children, None)
        if child is None:
            renderer.leave(stack.pop()[0])
        elif not isinstance(child, str):
            renderer.enter(child)
            stack.append((child, iter(child.children)))
        elif element.preformatted:
            renderer.canvases[-1].put_lines(child.split("\n"))
        else:
            renderer.canvases[-1].flow(child)
    return renderer.canvases[0].text()


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the visible text of the entire page in the ``html`` column.

    Blocks start new lines, paragraphs are separated by blank lines, list items get indented
    markers, table cells are aligned, and preformatted text keeps its whitespace. Scripts, styles,
    comments, the title and anything unconditionally hidden by an attribute or an earlier ``style``
    element are excluded. Omitted and unmatched tags are repaired. A null or empty page yields an
    empty string, and duplicate rows get the same text.
    """
    return pages.withColumn(
        "text", make_text_udf(render, "string")(F.coalesce("html", F.lit("")))
    )
