"""Render all visible text of web pages as plain text.

Paragraphs and headings are separated by a blank line and other blocks by a line break. List items get a bullet or
number with a hanging indent, table cells are aligned in columns, and preformatted text keeps its whitespace.

Layout only positions nested boxes, and the text is rendered once at the end, so nesting requires no copying.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hopscope.llm.batches import map_texts
from hopscope.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    PREFORMATTED_TAGS,
    Element,
    parse,
)

LINE_BREAK, BLANK_LINE = 1, 2
LINE_BREAKING_TAGS = BLOCK_TAGS | {"caption", "option", "textarea"}
INDENT = COLUMN_GAP = "  "
MULTI_SPACE_PATTERN = re.compile(r"  +")

Nodes = list[Element | str]
# A generator that lays out nodes, yielding each nested layout that must complete before it resumes.
Layout = Iterator["Layout"]


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a fixed-width font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


class Box:
    """A container of lines and nested boxes, positioned by row and column. Adjacent gaps collapse to the largest.

    ``height`` excludes trailing blank lines. ``width`` is only tracked when ``is_measured`` is set, as for cells.
    """

    def __init__(self, is_measured: bool = False, in_list: bool = False) -> None:
        self.is_measured = is_measured
        self.in_list = in_list
        self.next_number = None
        self.parts: list[tuple[int, int, Box | str]] = []
        self.width = self.height = self._next_row = self._gap = 0
        self._inline, self._verbatim = [], False

    def write(self, text: str, verbatim: bool) -> None:
        """Add inline text. Only ``verbatim`` text keeps its spaces and line feeds."""
        if not verbatim:
            self._inline.append(text)
            return
        for index, line in enumerate(text.split("\n")):
            if index:
                self.end_line(even_if_empty=True)
            self._inline.append(line)
            self._verbatim = True

    def end_line(self, even_if_empty: bool = False) -> None:
        """Flush the buffered inline text as a line."""
        line = "".join(self._inline)
        if not self._verbatim:
            line = MULTI_SPACE_PATTERN.sub(
                " ", line.replace("\n", " ").replace("\t", " ").replace("\f", " ")
            ).strip(" ")
        self._inline, self._verbatim = [], False
        if line:
            self.add([(0, line)], 1)
        elif even_if_empty and self.height and not self._gap:
            self._next_row += 1

    def gap(self, size: int) -> None:
        """End the current line and leave a gap of at least ``size`` before the next."""
        if self._inline:
            self.end_line()
        self._gap = max(self._gap, size)

    def add(self, row_parts: list[tuple[int, "Box | str"]], height: int) -> None:
        """Add lines or finished boxes at their columns, below the existing content. No-op if ``height`` is 0."""
        if not height:
            return
        row = max(
            self._next_row, self.height + (self._gap == BLANK_LINE and self.height > 0)
        )
        for column, part in row_parts:
            self.parts.append((row, column, part))
            if self.is_measured:
                self.width = max(
                    self.width,
                    column
                    + (_display_width(part) if isinstance(part, str) else part.width),
                )
        self.height, self._next_row, self._gap = row + height, row + height, 0


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = (
        re.match(r"\s*(-?[0-9]{1,9})", element.attributes[name])
        if name in element.attributes
        else None
    )
    return int(match[1]) if match else default


def _lay_out_contents(box: Box, nodes: Nodes, verbatim: bool) -> Layout:
    yield _lay_out(nodes, box, verbatim)
    box.gap(LINE_BREAK)


def _lay_out(nodes: Nodes, box: Box, verbatim: bool) -> Layout:
    for node in nodes:
        if isinstance(node, str):
            box.write(node, verbatim)
        elif node.tag == "br":
            box.end_line(even_if_empty=True)
        elif node.tag in LINE_BREAKING_TAGS:
            gap = (
                BLANK_LINE
                if node.tag in PARAGRAPH_TAGS
                and not (box.in_list and node.tag in LIST_TAGS)
                else LINE_BREAK
            )
            box.gap(gap)
            yield _lay_out_block(node, box, verbatim or node.tag in PREFORMATTED_TAGS)
            box.gap(gap)
        else:
            yield _lay_out(node.children, box, verbatim)


def _lay_out_block(block: Element, box: Box, verbatim: bool) -> Layout:
    if block.tag == "li":
        marker = "-"
        item_box = Box(box.is_measured, in_list=True)
        if box.next_number is not None:
            number = _get_int_attribute(block, "value", box.next_number)
            marker, box.next_number = f"{number}.", number + 1
        yield _lay_out_contents(item_box, block.children, verbatim)
        box.add([(0, marker), (len(marker) + 1, item_box)], item_box.height)
    elif block.tag in LIST_TAGS:
        outer_number, box.next_number = box.next_number, (
            _get_int_attribute(block, "start", 1) if block.tag == "ol" else None
        )
        yield _lay_out(block.children, box, verbatim)
        box.next_number = outer_number
    elif block.tag in ("blockquote", "dd"):
        indented_box = Box(box.is_measured)
        yield _lay_out_contents(indented_box, block.children, verbatim)
        box.add([(len(INDENT), indented_box)], indented_box.height)
    elif block.tag == "table":
        yield _lay_out_table(block, box, verbatim)
    else:
        yield _lay_out(block.children, box, verbatim)


class Cell(NamedTuple):
    """A table cell spanning columns ``first`` to ``end`` (exclusive) and rows up to ``end_row`` (exclusive)."""

    first: int
    end: int
    end_row: int
    content: Nodes
    box: Box


def _extract_elements(root: Element, tags: frozenset[str]) -> Iterator[Element]:
    """Detach and yield the elements with these tags, descending into wrappers but not nested tables."""
    stack: list[tuple[Nodes, Element | str]] = [([], root)]
    while stack:
        siblings, node = stack.pop()
        if isinstance(node, Element) and node.tag in tags:
            yield node
            continue
        siblings.append(node)
        if node is root or isinstance(node, Element) and node.tag != "table":
            children, node.children = node.children, []
            stack += ((node.children, child) for child in reversed(children))


def _build_table_grid(rows: list[Element]) -> Iterator[list[Cell]]:
    """Yield each row's cells, skipping columns occupied by rowspans from earlier rows."""
    active_cells: list[Cell] = []
    for row_index, row in enumerate(rows):
        spanning_cells = sorted(
            (cell for cell in active_cells if cell.end_row > row_index),
            key=lambda cell: cell.first,
        )
        cells, column, span_index = [], 0, 0
        for element in _extract_elements(row, CELLS):
            while (
                span_index < len(spanning_cells)
                and spanning_cells[span_index].first <= column
            ):
                column = max(column, spanning_cells[span_index].end)
                span_index = span_index + 1
            end = column + max(_get_int_attribute(element, "colspan", 1), 1)
            end_row = row_index + _get_int_attribute(element, "rowspan", 1)
            cells.append(
                Cell(column, end, end_row, element.children, Box(is_measured=True))
            )
            column = end
        active_cells = spanning_cells + cells
        yield cells


def _compute_column_starts(cells: list[Cell]) -> dict[int, int]:
    """Return the smallest possible start offset of each column at which a cell begins or ends."""
    cells_by_end = defaultdict(list)
    starts = {}
    offset = 0
    for cell in cells:
        cells_by_end[cell.end].append(cell)
    for column in sorted(
        {boundary for cell in cells for boundary in (cell.first, cell.end)}
    ):
        ends = (
            starts[cell.first] + cell.box.width + len(COLUMN_GAP)
            for cell in cells_by_end[column]
        )
        starts[column] = offset = max([offset, *ends])
    return starts


def _lay_out_table(table: Element, box: Box, verbatim: bool) -> Layout:
    """Lay out the caption and any other content outside the cells, then the rows."""
    rows = list(_extract_elements(table, frozenset(["tr"])))
    grid, non_cell_box = list(_build_table_grid(rows)), Box(box.is_measured)
    yield _lay_out_contents(
        non_cell_box,
        [*table.children, *(node for row in rows for node in (" ", row))],
        verbatim,
    )
    box.add([(0, non_cell_box)], non_cell_box.height)
    for cell in (cell for cells in grid for cell in cells):
        yield _lay_out_contents(cell.box, cell.content, verbatim)
    grid = [[cell for cell in cells if cell.box.height] for cells in grid]
    starts = _compute_column_starts([cell for cells in grid for cell in cells])
    for cells in filter(None, grid):
        box.add(
            [(starts[cell.first], cell.box) for cell in cells],
            max(cell.box.height for cell in cells),
        )


def _render_layout(page: Box, most_padding: int | None) -> str:
    lines = [[] for _ in range(page.height)]
    last_columns = [0] * page.height
    stack = [(0, 0, page)]
    while stack:
        row, column, part = stack.pop()
        if isinstance(part, Box):
            stack += (
                (row + dy, column + dx, child) for dy, dx, child in reversed(part.parts)
            )
        else:
            padding = column - (
                last_columns[row] + _display_width(lines[row][-1]) if lines[row] else 0
            )
            lines[row] += " " * min(padding, most_padding or padding), part
            last_columns[row] = column
    return "\n".join(map("".join, lines))


def render(html: str, most_padding: int | None = None) -> str:
    """Render one page's visible text. An explicit stack of pending layouts avoids the recursion limit."""
    page = Box()
    stack = [_lay_out_contents(page, parse(html).children, verbatim=False)]
    while stack:
        if child_layout := next(stack[-1], None):
            stack.append(child_layout)
        else:
            stack.pop()
    return _render_layout(page, most_padding)


def extract_text(pages_df: DataFrame, most_padding: int | None = None) -> DataFrame:
    """Return each row's ``page_id`` and the visible ``text`` of its ``html``, including menus and footers.

    All table columns are aligned and all nesting levels indented. This padding can grow quadratically with the size
    of a malicious page, so ``most_padding``, if given, caps the length of each run of padding spaces.

    A null or empty page produces an empty string. Malformed markup is repaired without raising, invalid UTF-8 is
    decoded as U+FFFD, and pages of any length or depth are read in full. Rows are rendered independently, so null
    and duplicate ids pass through. No shuffle is required.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """

    def render_batch(pages: list[bytes]) -> list[list[str]]:
        return [[render(page.decode(errors="replace"), most_padding) for page in pages]]

    return map_texts(
        pages_df.select("page_id", col("html").alias("text")),
        render_batch,
        "text string",
    )
