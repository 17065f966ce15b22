"""Extract all visible text from web pages, formatted as a text browser would render it."""

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.batches import configure_arrow_batch_size, iter_slices
from retailcast.llm.frames import stash_input_columns, restore_input_columns
from retailcast.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
    parse,
)

_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_COLUMN_GAP = 2
# Wider cells overflow without truncation, which avoids padding all other rows to match.
_MAX_COLUMN_WIDTH = 80
_MAX_SPAN = 100


class _TextFlow:
    """Text buffer that defers line breaks and spaces until the next text, to collapse them."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def gap(self, n_breaks: int) -> None:
        self.breaks = max(self.breaks, n_breaks)

    def verbatim(self, text: str) -> None:
        if text:
            if self.parts and (self.breaks or self.space):
                self.parts.append("\n" * self.breaks or " ")
            self.parts.append(text)
            self.breaks, self.space = 0, False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            self.verbatim(body := text.rstrip("\n"))
            self.breaks += len(text) - len(body)
            return
        text = _SPACES.sub(" ", text)
        self.space |= text.startswith(" ")
        self.verbatim(text.strip(" "))
        self.space |= text.endswith(" ")


def _int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _hanging_indent(text: str, marker: str) -> str:
    """Prefix the first line with ``marker`` and indent the remaining lines to match."""
    return text and marker + re.sub(r"\n(?!\n)", "\n" + " " * len(marker), text)


def _render_block(element: Element, preformatted: bool) -> str:
    """Render an element's content as a standalone block of text."""
    flow = _TextFlow()
    _render_children(element, flow, preformatted)
    return "".join(flow.parts)


def _table_rows(parent: Element) -> Iterator[list[Element]]:
    for child in parent.children:
        if child.tag in ROW_GROUPS:
            yield from _table_rows(child)
        elif child.tag != "caption" or parent.tag != "table":
            yield child.children if child.tag == "tr" else [child]


def _render_table(table: Element, preformatted: bool) -> str:
    """Render a table's captions, followed by its rows with left-aligned columns."""
    grid, rowspan_ends = [], {}
    for row_no, cells in enumerate(_table_rows(table)):
        row, column = [], 0
        for cell in cells:
            while rowspan_ends.get(column, 0) > row_no:
                column += 1
            colspan, rowspan = (
                min(max(_int_attribute(cell, name, 1), 1), _MAX_SPAN)
                for name in ("colspan", "rowspan")
            )
            rowspan_ends |= dict.fromkeys(
                range(column, column + colspan), row_no + rowspan
            )
            row.append((column, colspan, _render_block(cell, preformatted).split("\n")))
            column += colspan
        grid.append(row)

    widths = [0] * (max(rowspan_ends, default=0) + 1)
    for column, colspan, lines in sorted(
        (c for row in grid for c in row), key=lambda c: c[1]
    ):
        cell_width = (
            min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[column + colspan - 1] += max(
            cell_width - sum(widths[column : column + colspan]), 0
        )
    offsets = [0]
    for width in widths:
        offsets.append(offsets[-1] + width)

    rendered = [
        _render_block(child, preformatted)
        for child in table.children
        if child.tag == "caption"
    ]
    for row in grid:
        height = max((len(lines) for _, _, lines in row), default=0)
        parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for column, _, lines in row:
            for line_no, line in enumerate(lines):
                if line:
                    padding = max(
                        offsets[column] - line_widths[line_no],
                        _COLUMN_GAP * bool(line_widths[line_no]),
                    )
                    parts[line_no].append(" " * padding + line)
                    line_widths[line_no] += padding + _display_width(line)
        rendered.append("\n".join(map("".join, parts)))
    return "\n".join(filter(None, rendered))


def _render_children(parent: Element, flow: _TextFlow, preformatted: bool) -> None:
    item_no = _int_attribute(parent, "start", 1) if parent.tag == "ol" else None
    for child in parent.children:
        if isinstance(child, str):
            flow.write(child, preformatted)
            continue
        tag = child.tag
        is_sublist = tag in LISTS and (parent.tag == "li" or parent.tag in LISTS)
        is_block = tag in BLOCKS or tag in ("option", "tr")
        margin = 2 if tag in SPACED_BLOCKS and not is_sublist else int(is_block)
        flow.gap(margin)
        if tag == "br":
            flow.breaks += 1
        elif tag == "table":
            flow.verbatim(_render_table(child, preformatted))
        elif tag == "li" and item_no is not None:
            item_no = _int_attribute(child, "value", item_no) + 1
            flow.verbatim(
                _hanging_indent(_render_block(child, preformatted), f"{item_no - 1}. ")
            )
        elif tag == "li" or tag in _INDENTED_TAGS:
            flow.verbatim(
                _hanging_indent(
                    _render_block(child, preformatted), "* " if tag == "li" else "  "
                )
            )
        else:
            flow.space |= tag in CELLS
            _render_children(child, flow, preformatted or tag in PREFORMATTED)
        flow.gap(margin)


def render(page: str) -> dict[str, str | None]:
    """Return the ``title`` and visible ``text`` of an HTML page."""
    title, body = parse(page)
    return {
        "title": title,
        "text": _render_block(body, preformatted=False).replace("\xa0", " "),
    }


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's ``title`` and all its visible ``text``, without a shuffle.

    Paragraphs and headings are separated by blank lines, list items get bullets or numbers, table
    cells are aligned in columns and preformatted text is preserved. The output excludes scripts,
    styles, templates, media fallbacks, closed dialogs and details, and anything hidden by the
    ``hidden`` attribute or an inline ``display`` or ``visibility`` style. It also excludes classes
    and ids that an earlier embedded style sheet unambiguously hides. Linked sheets are not fetched.

    A null or empty page yields empty text and a null title. Pages are never truncated, even if
    long, deeply nested or malformed. Each row is rendered independently of other rows and columns.
    """
    configure_arrow_batch_size(pages.sparkSession)
    result_type = pa.struct([("title", pa.string()), ("text", pa.string())])

    def render_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(map(render, chunk.to_pylist()), result_type)
                for chunk in iter_slices(batch)
            ]
        )

    page = F.arrow_udf(render_batch, "struct<title: string, text: string>")(html)
    return restore_input_columns(
        stash_input_columns(pages, page=page),
        pages,
        title=F.col("page.title"),
        text=F.col("page.text"),
    )
