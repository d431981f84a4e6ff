"""Cut captured pages into tables, body rows and cells with JVM regular expressions.

Spark's ``xpath`` rejects ordinary HTML (an unclosed ``<br>`` is enough), so the
extraction is anchored on the element id of the target table instead.  This
works on serialised DOM - closed cells and rows, as a browser saves them -
including inside an outer layout table.  It does not support a table nested
inside the target table.  A truncated page yields the complete rows it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.functions.text import clean_markup, fragment_text, strip_text


def _table_pattern(table_id: str) -> str:
    """Start tag of the table with that id and its content up to ``</table>``.

    The content is matched as an unrolled loop (runs of non-``<`` text, then
    any tag that is not the closing one), which is linear and needs no lazy
    quantifier.  A truncated page matches up to its end.
    """
    return (
        rf"(?i)<table\b[^>]*?\bid\s*=\s*[\"']?{table_id}\b[\"']?[^>]*>"
        r"[^<]*+(?:<(?!/table\s*>)[^<]*+)*+"
    )


def has_table(html: Column, table_id: str) -> Column:
    """True when the page holds a table element with that id."""
    return F.coalesce(html.rlike(_table_pattern(table_id)), F.lit(False))


def table_match(html: Column, table_id: str) -> Column:
    """Start tag plus content of the table with that id; empty when there is none."""
    return F.regexp_extract(html, _table_pattern(table_id), 0)


def table_content(match: Column) -> Column:
    """Body markup of a ``table_match``: start tag and header section removed, cleaned."""
    inner = F.regexp_replace(match, r"^<[^>]*>", "")
    inner = F.regexp_replace(inner, r"(?is)<thead\b.*?(?:</thead\s*>|\z)", "")
    return clean_markup(inner)


def with_table_sections(df: DataFrame, html: str, sections: dict[str, str]) -> DataFrame:
    """Add one column per table: its cleaned body markup, or null when the page has none.

    Built in two projections - locate, then clean - so that each step is
    computed once per page in compiled code.  The parsing that follows runs
    inside higher-order functions, where nested expressions are interpreted
    and never shared, so it must start from these plain columns.  ``html``
    is dropped.
    """
    keep = [c for c in df.columns if c != html]
    located = df.select(
        *keep, *[table_match(F.col(html), tid).alias(f"_{name}_match") for name, tid in sections.items()]
    )
    return located.select(
        *keep,
        *[
            F.when(F.col(f"_{name}_match") != "", table_content(F.col(f"_{name}_match"))).alias(name)
            for name in sections
        ],
    )


def table_body(html: Column, table_id: str) -> Column:
    """Cleaned body markup of the table with that id; empty when the page has none."""
    return table_content(table_match(html, table_id))


def body_rows(section: Column) -> Column:
    """Array of the inner markup of every complete ``<tr>`` of a table body."""
    return F.regexp_extract_all(section, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"), 1)


def row_cells(row: Column) -> Column:
    """Array of the inner markup of every ``<td>`` or ``<th>`` child of a row."""
    return F.regexp_extract_all(row, F.lit(r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"), 1)


def has_form(cell: Column) -> Column:
    """True when a cell holds a ``<form`` element, tag name in any letter case."""
    return F.coalesce(cell.rlike(r"(?i)<form\b"), F.lit(False))


def cell_texts(row: Column, line_sep: str = "\n") -> Column:
    """Visible text of each cell of a row."""
    return F.transform(row_cells(row), lambda c: fragment_text(c, line_sep))


def row_text(row: Column) -> Column:
    """Visible text of a row: cell texts separated by a space, whole text stripped."""
    return strip_text(F.array_join(cell_texts(row), " "))
