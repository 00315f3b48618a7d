"""Extract the visible text from HTML pages, using a text-browser-style layout."""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.llm.html_styles import apply_styles
from duecall.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)
from duecall.llm.tasks import map_slices

# Elements whose content is not rendered by a browser with script and media support.
_HIDDEN_TAGS = frozenset(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp "
    "script style template title video".split()
)
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
_PREFORMATTED_TAGS = frozenset(("pre", "textarea", "xmp"))
_INDENTS = {"blockquote": "  ", "dd": "  "}
_UNLABELLED_INPUTS = frozenset(
    "checkbox color file hidden image password radio range".split()
)

_COLUMN_GAP = 2
# Longer cell lines overflow their column instead of widening it for every row.
_MAX_COLUMN_WIDTH = 80
_MAX_CELL_SPAN = 100

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


def extract_text(pages: DataFrame) -> DataFrame:
    """Render each page's ``html`` and return ``page_id`` and ``text``, without a shuffle.

    All visible text is kept, including menus and footers. Paragraphs, headings, lists and tables
    are separated by blank lines, and other blocks by line breaks. List items get markers and
    indentation, and table cells are padded into columns. Scripts, metadata, closed dialogs and
    details, and content hidden by the ``hidden`` attribute, an inline style or an embedded style
    sheet are excluded. External style sheets are not fetched, and a page that hides its whole body
    until a script runs is still rendered.

    Returns one row per input row, including duplicates and rows with a null id. Null HTML yields
    null text and empty HTML yields empty text. Malformed or deeply nested markup does not raise.
    """

    def render_batch(batch: pa.RecordBatch) -> list:
        texts = [html and render(html) for html in batch["html"].to_pylist()]
        return [batch["page_id"], texts]

    html = F.make_valid_utf8(F.col("html").cast("string")).alias("html")
    normalized_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), html
    )
    return map_slices(
        normalized_pages, render_batch, "page_id long, text string", by="html"
    )


def render(html: str) -> str:
    """Return the visible text of a single page."""
    body = parse(html)
    apply_styles(body)
    return "\n".join(_render_lines(body, _InheritedStyle()))


class _InheritedStyle(NamedTuple):
    """Style properties inherited by an element's children."""

    visible: bool = True
    verbatim: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    align: str
    lines: list[str]


class _TextFlow:
    """Accumulates rendered lines from top to bottom, collapsing adjacent margins and spaces."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._owes_space = self._owes_blank_line = False
        self._indent = self._marked_indent = ""
        self._item_numbers: list[int | None] = []

    def add_children(self, parent: Element, style: _InheritedStyle) -> None:
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, Element):
                if not is_collapsed or child.tag == "summary":
                    self._add_element(child, style)
            elif style.visible and not is_collapsed:
                self._add_text(child, style.verbatim)

    def end_line(self, blank_line: bool = False) -> None:
        if self._pieces:
            self._break_line()
        self._owes_blank_line |= blank_line

    def _add_element(self, element: Element, parent_style: _InheritedStyle) -> None:
        tag, declarations = element.tag, element.declared
        if (style := _compute_style(element, parent_style)) is None:
            return
        if tag == "br":
            self._break_line()
        elif tag == "input":
            input_type = element.attributes.get("type", "").lower()
            if style.visible and input_type not in _UNLABELLED_INPUTS:
                self._add_text(
                    f" {element.attributes.get('value', '')} ", verbatim=False
                )
        elif declarations.get(
            "display", "" if tag in _LINE_BREAK_TAGS else "inline"
        ).startswith("inline"):
            # Blocks styled as inline, such as menu items, are separated by margins, so add spaces.
            self._owes_space |= tag in _LINE_BREAK_TAGS
            self.add_children(element, style)
            self._owes_space |= tag in _LINE_BREAK_TAGS
        else:
            has_margin = tag in _MARGIN_TAGS and not (
                tag in LIST_TAGS and self._item_numbers
            )
            self.end_line(has_margin)
            self._add_block(element, style)
            self.end_line(has_margin)

    def _add_block(self, element: Element, style: _InheritedStyle) -> None:
        if element.tag == "table":
            self._add_table(element, style)
        elif element.tag in LIST_TAGS:
            self._item_numbers.append(
                _get_int_attribute(element, "start", 1) if element.tag == "ol" else None
            )
            self.add_children(element, style)
            self._item_numbers.pop()
        elif element.tag == "li":
            self._add_indented(element, style, self._next_marker(element))
        elif element.tag in _INDENTS:
            self._add_indented(element, style, _INDENTS[element.tag])
        else:
            self.add_children(element, style)

    def _next_marker(self, item: Element) -> str:
        if not self._item_numbers or self._item_numbers[-1] is None:
            return "* "
        number = _get_int_attribute(item, "value", self._item_numbers[-1])
        self._item_numbers[-1] = number + 1
        return f"{number}. "

    def _add_indented(
        self, element: Element, style: _InheritedStyle, marker: str
    ) -> None:
        """Prefix the element's first line with ``marker`` and indent the remaining lines to match."""
        parent_width = len(self._indent)
        self._indent += " " * len(marker)
        self._marked_indent += marker
        self.add_children(element, style)
        self.end_line()
        self._indent, self._marked_indent = (
            self._indent[:parent_width],
            self._marked_indent[:parent_width],
        )

    def _add_table(self, table: Element, style: _InheritedStyle) -> None:
        """Render a table, preceded by its caption and any other content outside its cells."""
        non_cell_content = Element("div")
        rows = list(_iter_table_rows(table, style, non_cell_content))
        self.add_children(non_cell_content, style)
        self.end_line()
        for line in _render_aligned_rows(_layout_cells(rows)):
            self._pieces.append(line)
            self._break_line()

    def _add_text(self, text: str, verbatim: bool) -> None:
        if verbatim:
            for line_index, line in enumerate(text.split("\n")):
                if line_index:
                    self._break_line()
                self._add_piece(line)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            self._owes_space |= text.startswith(" ")
            self._add_piece(text.strip(" "))
            self._owes_space |= text.endswith(" ")

    def _add_piece(self, piece: str) -> None:
        if piece:
            self._pieces.append(
                f" {piece}" if self._owes_space and self._pieces else piece
            )
            self._owes_space = False

    def _break_line(self) -> None:
        line = "".join(self._pieces).replace("\xa0", " ").replace("\xad", "").rstrip()
        self._pieces.clear()
        if not line:
            self._owes_blank_line = True
            return
        if self._owes_blank_line and self.lines:
            self.lines.append("")
        self.lines.append(self._marked_indent + line)
        self._marked_indent, self._owes_blank_line = self._indent, False


def _render_lines(element: Element, style: _InheritedStyle) -> list[str]:
    flow = _TextFlow()
    flow.add_children(element, style)
    flow.end_line()
    return flow.lines


def _compute_style(
    element: Element, parent_style: _InheritedStyle
) -> _InheritedStyle | None:
    """Return the element's computed style, or ``None`` if its entire subtree is hidden."""
    tag = element.tag
    attributes = element.attributes
    declarations = element.declared
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = declarations.get("display", "none" if is_hidden else "")
    if tag in _HIDDEN_TAGS or display == "none" or declarations.get("opacity") == "0":
        return None
    if not declarations and tag not in _PREFORMATTED_TAGS:
        return parent_style
    visibilities = {"visible": True, "hidden": False, "collapse": False}
    white_space = declarations.get(
        "white-space",
        "pre" if parent_style.verbatim or tag in _PREFORMATTED_TAGS else "",
    )
    visible = visibilities.get(declarations.get("visibility"), parent_style.visible)
    return _InheritedStyle(visible, white_space.startswith("pre"))


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _iter_table_rows(
    parent: Element, parent_style: _InheritedStyle, non_cell_content: Element
) -> Iterator[list[tuple[Element, _InheritedStyle]]]:
    """Yield each row's displayed cells, footers last. Append other nodes to ``non_cell_content``."""
    cells = []
    for child in sorted(
        parent.children, key=lambda child: getattr(child, "tag", "") == "tfoot"
    ):
        tag = getattr(child, "tag", "")
        if tag != "tr" and tag not in CELL_TAGS and tag not in ROW_GROUP_TAGS:
            non_cell_content.children.append(child)
        elif style := _compute_style(child, parent_style):
            if tag in CELL_TAGS:
                cells.append((child, style))
            else:
                yield from _iter_table_rows(child, style, non_cell_content)
    if cells:
        yield cells


def _layout_cells(
    rows: list[list[tuple[Element, _InheritedStyle]]],
) -> list[list[_Cell]]:
    """Render each cell and assign its column, skipping columns occupied by an earlier rowspan."""
    occupied_until: dict[int, int] = {}
    cells_by_row = [[] for _ in rows]
    for row_index, row in enumerate(rows):
        column = 0
        for element, style in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            span = min(
                max(_get_int_attribute(element, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            end_row = row_index + _get_int_attribute(element, "rowspan", 1)
            occupied_until.update(dict.fromkeys(range(column, column + span), end_row))
            align = element.declared.get(
                "text-align", element.attributes.get("align", "")
            )
            cells_by_row[row_index].append(
                _Cell(column, span, align.lower(), _render_lines(element, style))
            )
            column += span
    return cells_by_row


def _render_aligned_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, with cells padded to their column boundaries."""
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    for row in rows:
        height = max(len(cell.lines) for cell in row)
        lines = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            left = offsets[cell.column]
            right = offsets[cell.column + cell.span] - _COLUMN_GAP
            for line_index, text in enumerate(cell.lines):
                free_width = max(right - left - _display_width(text), 0)
                start = left + {"right": free_width, "center": free_width // 2}.get(
                    cell.align, 0
                )
                padding = max(
                    start - line_widths[line_index],
                    _COLUMN_GAP if lines[line_index] else 0,
                )
                lines[line_index].append(" " * padding + text)
                line_widths[line_index] += padding + _display_width(text)
        yield from map("".join, lines)


def _compute_column_offsets(cells: list[_Cell]) -> list[int]:
    """Return the smallest start offset for each column that fits all preceding cells."""
    offsets = [0]
    for cell in sorted(cells, key=lambda cell: cell.column + cell.span):
        end = cell.column + cell.span
        offsets.extend([offsets[-1]] * (end + 1 - len(offsets)))
        if cell.lines:
            width = min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            offsets[end] = max(offsets[end], offsets[cell.column] + width + _COLUMN_GAP)
    return offsets


def _display_width(text: str) -> int:
    """Return the width in terminal columns: wide characters count as two, combining ones as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in text
        if not unicodedata.combining(character)
    )
