"""Extract tables from saved HTML pages.

The pages are serialized by a browser, so tags are lowercase and closed, tables are not nested and only four HTML
entities occur. That makes them safe to parse with regular expressions, which keeps the work inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from marketlens.functions.text import blank_to_null

# HTML entities other than the non-breaking space. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&amp;": "&"}

_NON_CELL_TAG_PATTERN = r"<(?!/?t[dr][\s>])[^>]*>"


def extract_nth_table(html: Column, index: int) -> Column:
    """Return the markup of the table at the 0-based `index`, or null if the page has no such table."""
    segments = split(html, "</table>", index + 2)
    return when(
        size(segments) > index + 1, substring_index(get(segments, index), "<table", -1)
    )


def extract_table_cells(table: Column) -> Column:
    """Return an array of rows, each an array of cell text with tags stripped and whitespace collapsed (null if empty).

    Tags and whitespace are cleaned for the whole table at once, which is twice as fast as cleaning each cell.
    """
    stripped_html = replace(
        regexp_replace(table, _NON_CELL_TAG_PATTERN, ""), lit("&nbsp;"), lit(" ")
    )
    row_segments = split(regexp_replace(stripped_html, r"[\s\xA0]+", " "), "<tr")
    rows = F.filter(row_segments, lambda _, index: index > 0)
    return transform(
        rows,
        lambda row: transform(
            regexp_extract_all(row, lit("<td[^>]*>([^<]*)")), _clean_cell_text
        ),
    )


def _clean_cell_text(cell: Column) -> Column:
    text = blank_to_null(trim(cell))
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text
