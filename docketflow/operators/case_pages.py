"""Case pages: summary table, party table, and one record or failure per page.

``page_facts`` is the only step that reads ``html``.  It runs in the scan
stage and reduces each page to two short arrays:

* ``summary``: ``struct(pos, text, label, value, ok)`` per body row of
  ``table#case_summary_table``; a row is ``ok`` when its upper-cased text
  splits at ``:`` into exactly two parts.
* ``parties``: ``struct(pos, name, address, role, attorney, n_cells)`` per
  body row of ``table#party_info_table``; cell text with line breaks deleted,
  so address lines run together.

Everything after that (pivoting labels, choosing the primary parties, the
failure reason) is built from higher-order array functions over those arrays,
so it stays per page and never needs a shuffle or a sort.  Copies of a page
(same ``page_id``) are removed after parsing, on the compact rows.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.functions.dates import parse_filed_date
from docketflow.functions.html import body_rows, cell_texts, row_cells, with_table_sections
from docketflow.functions.text import blank_to_null, fragment_text, strip_text

META = ["page_id", "request_case_number", "fetched_at", "fetch_status"]
PARTY_FIELDS = ["name", "address", "attorney"]


def rows_of(section: Column) -> Column:
    """Body rows of a table section; empty when the page has no such table.

    The section is referenced twice on purpose: the optimizer then keeps the
    compiled projection that built it instead of inlining it here.
    """
    return F.when(section.isNull(), F.array().cast("array<string>")).otherwise(body_rows(section))


def summary_array(section: Column) -> Column:
    """Rows of a summary-table section as ``struct(pos, text, label, value, ok)``."""
    texts = F.transform(
        rows_of(section),
        lambda r: strip_text(F.array_join(F.transform(row_cells(r), lambda c: fragment_text(c)), " ")),
    )
    split = F.transform(
        texts, lambda t, i: F.struct(i.alias("pos"), t.alias("text"), F.split(F.upper(t), ":").alias("parts"))
    )

    def field(row: Column) -> Column:
        ok = F.size(row["parts"]) == 2
        return F.struct(
            row["pos"].alias("pos"),
            row["text"].alias("text"),
            F.when(ok, strip_text(F.get(row["parts"], 0))).alias("label"),
            F.when(ok, strip_text(F.get(row["parts"], 1))).alias("value"),
            ok.alias("ok"),
        )

    return F.transform(split, field)


def party_array(section: Column) -> Column:
    """Rows of a party-table section as ``struct(pos, name, address, role, attorney, n_cells)``."""
    cells = F.transform(rows_of(section), lambda r: cell_texts(r, ""))
    return F.transform(
        cells,
        lambda c, i: F.struct(
            i.alias("pos"),
            F.get(c, 0).alias("name"),
            F.get(c, 1).alias("address"),
            F.get(c, 2).alias("role"),
            F.get(c, 3).alias("attorney"),
            F.size(c).alias("n_cells"),
        ),
    )


@lru_cache(maxsize=None)
def summary_array_of(column: str) -> Column:
    """``summary_array`` of a named section column, built once per process.

    The expression is large (nested ``transform`` over regular expressions)
    and takes the driver a noticeable fraction of a second to build; it holds
    no data, so every job that parses summaries shares one copy.
    """
    return summary_array(F.col(column))


@lru_cache(maxsize=None)
def party_array_of(column: str) -> Column:
    """``party_array`` of a named section column, built once per process."""
    return party_array(F.col(column))


def with_sections(pages: DataFrame, *names: str) -> DataFrame:
    """Replace ``html`` by the named table sections (``summary``, ``parties``)."""
    ids = {"summary": schema.SUMMARY_TABLE_ID, "parties": schema.PARTY_TABLE_ID}
    return with_table_sections(pages, "html", {f"{n}_section": ids[n] for n in names})


def page_facts(case_pages: DataFrame) -> DataFrame:
    """Parse every captured page (copies included) into compact arrays; drops ``html``."""
    sections = with_sections(case_pages, "summary", "parties")
    return sections.select(
        "page_id",
        F.col("case_number").alias("request_case_number"),
        "fetched_at",
        "fetch_status",
        F.col("summary_section").isNotNull().alias("has_summary"),
        F.col("parties_section").isNotNull().alias("has_parties"),
        summary_array_of("summary_section").alias("summary"),
        party_array_of("parties_section").alias("parties"),
    )


def distinct_pages(facts: DataFrame) -> DataFrame:
    """One row per page_id.  Copies are identical, so any one of them is kept."""
    return facts.dropDuplicates(["page_id"])


# ---------------------------------------------------------------- summary


def summary_value(label: str, summary: Column | None = None) -> Column:
    """Value of the last ok row with that label, upper-cased and stripped; blank is null."""
    summary = F.col("summary") if summary is None else summary
    rows = F.filter(summary, lambda s: s["ok"] & (s["label"] == F.lit(label)))
    return blank_to_null(F.try_element_at(rows, F.lit(-1))["value"])


def pivot_columns() -> list[Column]:
    return [summary_value(label).alias(name) for label, name in schema.SUMMARY_LABELS.items()]


def filed_date_state(text: Column, parsed: Column) -> Column:
    return (
        F.when(text.isNull() | (text == ""), F.lit("blank"))
        .when(parsed.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


# ---------------------------------------------------------------- parties


def _last(rows: Column) -> Column:
    return F.try_element_at(rows, F.lit(-1))


def _with_attorney(rows: Column) -> Column:
    return F.filter(rows, lambda p: p["n_cells"] >= 4)


def plaintiff_rows(parties: Column | None = None) -> Column:
    """Accepted plaintiff rows: role exactly ``P 1`` (case-sensitive)."""
    parties = F.col("parties") if parties is None else parties
    return F.filter(parties, lambda p: p["role"] == F.lit(schema.PLAINTIFF_ROLE))


def first_defendant_pos(parties: Column | None = None) -> Column:
    parties = F.col("parties") if parties is None else parties
    candidates = F.filter(parties, lambda p: p["role"].contains(schema.DEFENDANT_MARK))
    return F.try_element_at(candidates, F.lit(1))["pos"]


def defendant_rows(parties: Column | None = None) -> Column:
    """Accepted defendant rows: the first role containing ``D`` plus every ``D 1`` row."""
    parties = F.col("parties") if parties is None else parties
    first = first_defendant_pos(parties)
    return F.filter(
        parties,
        lambda p: (p["pos"] == first) | (p["role"] == F.lit(schema.DEFENDANT_ROLE)),
    )


def primary_party(accepted: Column, prefix: str) -> list[Column]:
    """Name and address from the last accepted row, attorney from the last with a fourth cell."""
    last = _last(accepted)
    return [
        blank_to_null(last["name"]).alias(f"{prefix}_name"),
        blank_to_null(last["address"]).alias(f"{prefix}_address"),
        blank_to_null(_last(_with_attorney(accepted))["attorney"]).alias(f"{prefix}_attorney"),
    ]


def party_side(role: Column) -> Column:
    return F.when(role == F.lit(schema.PLAINTIFF_ROLE), F.lit("plaintiff")).when(
        role.contains(schema.DEFENDANT_MARK), F.lit("defendant")
    )


# ---------------------------------------------------------------- records


def failure_reason(filed_text: Column, filed_date: Column, case_number: Column) -> Column:
    """First failure of a captured page, or null when it gives a record."""
    return (
        F.when(
            F.col("fetch_status").isNull() | (F.col("fetch_status") != F.lit("ok")),
            F.lit("timeout"),
        )
        .when(F.exists("summary", lambda s: ~s["ok"]), F.lit("bad_summary_row"))
        .when(F.exists("parties", lambda p: p["n_cells"] < 3), F.lit("short_party_row"))
        .when(~F.col("has_summary") | case_number.isNull(), F.lit("no_case_number"))
        .when(filed_text.isNotNull() & filed_date.isNull(), F.lit("bad_filed_date"))
    )


def page_records(facts: DataFrame, as_of: dt.date | None) -> DataFrame:
    """One case record, or a failure reason, per captured page row.

    Columns: page metadata, ``reason``, ``page_filed_date`` (the parsed filing
    date whatever the reason; used by range filters), then the case columns in
    store order, all null when ``reason`` is not null.
    """
    pivoted = facts.select(
        *META,
        "has_summary",
        "summary",
        "parties",
        *pivot_columns(),
        *primary_party(plaintiff_rows(), "plaintiff"),
        *primary_party(defendant_rows(), "defendant"),
    )
    filed = parse_filed_date(F.col("filed_date_text"))
    with_reason = pivoted.withColumn("page_filed_date", filed).withColumn(
        "reason",
        failure_reason(F.col("filed_date_text"), F.col("page_filed_date"), F.col("case_number")),
    )
    fields = []
    for name in schema.CASE_COLUMNS:
        if name == "filed_date":
            value = F.col("page_filed_date")
        elif name == "last_updated":
            value = F.lit(as_of).cast("date")
        else:
            value = F.col(name)
        fields.append(F.when(F.col("reason").isNull(), value).alias(name))
    return with_reason.select(*META, "reason", "page_filed_date", *fields)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over ``case_pages`` that state what the page-parsing jobs
# return.  They cut the two tables out with RE2 expressions and build the
# visible text of each cell the way a browser renders it: source whitespace
# collapsed, ``<br>`` and block boundaries as line breaks, tags removed,
# the entities the site writes decoded, every line stripped.  Tests compare
# the Spark jobs with them.

# Whitespace as Python's str.isspace defines it, for RE2, without and with
# the line feed.
_SQL_WS_NO_LF = (
    r"[\t\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_SQL_WS = _SQL_WS_NO_LF[:-1] + r"\n]"
_SQL_BLOCK = (
    "address|article|aside|blockquote|caption|center|dd|div|dl|dt|fieldset|figcaption|figure|"
    "footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tbody|tfoot|thead|tr|ul"
)


def _sql_strip(t: str) -> str:
    return f"regexp_replace({t}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def _sql_cell_text(cell: str, join_lines: bool) -> str:
    t = rf"regexp_replace({cell}, '(?i)<br\b[^>]*>', chr(10), 'g')"
    t = rf"regexp_replace({t}, '(?i)</?(?:{_SQL_BLOCK})\b[^>]*>', chr(10), 'g')"
    t = rf"regexp_replace({t}, '(?i)</t[dh]\s*>', ' ', 'g')"
    t = f"regexp_replace({t}, '<[^>]*>', '', 'g')"
    for ref, char in [("&nbsp;", "chr(160)"), ("&#39;", "''''"), ("&quot;", "'\"'"), ("&lt;", "'<'"), ("&gt;", "'>'")]:
        t = f"replace({t}, '{ref}', {char})"
    t = f"replace({t}, '&amp;', '&')"
    t = f"regexp_replace({t}, '{_SQL_WS_NO_LF}*\\n{_SQL_WS_NO_LF}*', chr(10), 'g')"
    t = _sql_strip(t)
    if join_lines:
        t = f"replace({t}, chr(10), '')"
    return t


def _sql_section(table_id: str) -> str:
    located = (
        "regexp_extract(html, '(?is)<table\\b[^>]*\\bid\\s*=\\s*[\"'']?"
        + table_id
        + "\\b[\"'']?[^>]*>(.*?)(?:</table\\s*>|$)', 1)"
    )
    body = rf"regexp_replace({located}, '(?is)<thead\b.*?(?:</thead\s*>|$)', '', 'g')"
    body = rf"regexp_replace({body}, '(?s)<!--.*?-->', '', 'g')"
    body = rf"regexp_replace({body}, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>', '', 'g')"
    body = rf"regexp_replace({body}, '[ \t\n\r\f]+', ' ', 'g')"
    present = "regexp_matches(html, '(?i)<table\\b[^>]*\\bid\\s*=\\s*[\"'']?" + table_id + "\\b')"
    return f"CASE WHEN {present} THEN {body} END"


SQL_PAGE_ROWS = f"""
pages AS (SELECT DISTINCT page_id, case_number, fetched_at, fetch_status, html FROM case_pages),
sections AS (
    SELECT page_id, case_number, fetched_at, fetch_status,
           {_sql_section(schema.SUMMARY_TABLE_ID)} AS summary_body,
           {_sql_section(schema.PARTY_TABLE_ID)} AS party_body
    FROM pages),
summary_lists AS (
    SELECT page_id, case_number,
           list_transform(
               regexp_extract_all(summary_body, '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1),
               lambda r: {_sql_strip("array_to_string(list_transform(regexp_extract_all(r, '(?is)<t[dh]\\b[^>]*>(.*?)</t[dh]\\s*>', 1), lambda c: " + _sql_cell_text("c", False) + "), ' ')")}
           ) AS texts
    FROM sections WHERE summary_body IS NOT NULL),
summary_rows AS (
    SELECT page_id, case_number, CAST(unnest(range(len(texts))) AS INTEGER) AS pos, unnest(texts) AS text
    FROM summary_lists),
summary_fields AS (
    SELECT page_id, case_number, pos, text, string_split(upper(text), ':') AS parts FROM summary_rows),
fields AS (
    SELECT page_id, case_number, pos,
           CASE WHEN len(parts) = 2 THEN {_sql_strip("parts[1]")} END AS label,
           CASE WHEN len(parts) = 2 THEN {_sql_strip("parts[2]")} END AS value,
           len(parts) = 2 AS ok
    FROM summary_fields),
party_lists AS (
    SELECT page_id, case_number,
           list_transform(
               regexp_extract_all(party_body, '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1),
               lambda r: list_transform(regexp_extract_all(r, '(?is)<t[dh]\\b[^>]*>(.*?)</t[dh]\\s*>', 1), lambda c: {_sql_cell_text("c", True)})
           ) AS party_cells
    FROM sections WHERE party_body IS NOT NULL),
party_rows AS (
    SELECT page_id, case_number, CAST(unnest(range(len(party_cells))) AS INTEGER) AS pos,
           unnest(party_cells) AS cells
    FROM party_lists),
parties AS (
    SELECT page_id, case_number, pos, cells[1] AS name, cells[2] AS address, cells[3] AS role,
           cells[4] AS attorney, CAST(len(cells) AS INTEGER) AS n_cells
    FROM party_rows)
"""


def _sql_last_value(label: str) -> str:
    return (
        f"nullif(max_by(value, pos) FILTER (WHERE ok AND label = '{label}'), '')"
    )


SUMMARY_ROWS_SQL = f"WITH {SQL_PAGE_ROWS} SELECT page_id, case_number, pos, text FROM summary_rows"

PARTY_ROWS_SQL = (
    f"WITH {SQL_PAGE_ROWS} SELECT page_id, case_number, pos, name, address, role, attorney, n_cells "
    "FROM parties"
)

PARSE_SUMMARY_FIELDS_SQL = (
    f"WITH {SQL_PAGE_ROWS} SELECT page_id, case_number, pos, label, value, ok FROM fields"
)

SQL_PIVOT = (
    "pivoted AS (SELECT page_id, any_value(case_number) AS request_case_number, "
    + ", ".join(f"{_sql_last_value(label)} AS {name}" for label, name in schema.SUMMARY_LABELS.items())
    + " FROM fields GROUP BY page_id)"
)

PIVOT_SUMMARY_SQL = f"WITH {SQL_PAGE_ROWS}, {SQL_PIVOT} SELECT * FROM pivoted"

SQL_FILED = (
    r"coalesce("
    r"CASE WHEN regexp_full_match(filed_date_text, '\d{1,2}/\d{1,2}/\d{4}') "
    r"THEN CAST(try_strptime(filed_date_text, '%m/%d/%Y') AS DATE) END, "
    r"CASE WHEN regexp_full_match(filed_date_text, '\d{4}-\d{2}-\d{2}([ T].*)?') "
    r"THEN CAST(try_strptime(left(filed_date_text, 10), '%Y-%m-%d') AS DATE) END)"
)

PARSE_FILED_DATE_SQL = f"""
WITH {SQL_PAGE_ROWS}, {SQL_PIVOT}
SELECT page_id, filed_date_text, {SQL_FILED} AS filed_date,
       CASE WHEN filed_date_text IS NULL OR filed_date_text = '' THEN 'blank'
            WHEN {SQL_FILED} IS NOT NULL THEN 'ok' ELSE 'bad' END AS state
FROM pivoted
"""

SQL_ACCEPTED = f"""
party_pages AS (SELECT DISTINCT page_id FROM sections WHERE party_body IS NOT NULL),
first_d AS (SELECT page_id, min(pos) AS first_pos FROM parties WHERE contains(role, 'D') GROUP BY page_id),
accepted AS (
    SELECT p.*, CASE WHEN role = '{schema.PLAINTIFF_ROLE}' THEN 'plaintiff' END AS plaintiff_side,
           CASE WHEN role = '{schema.DEFENDANT_ROLE}' OR pos = first_pos THEN 'defendant' END AS defendant_side
    FROM parties p LEFT JOIN first_d USING (page_id)),
chosen AS (
    SELECT page_id,
           max(pos) FILTER (WHERE plaintiff_side IS NOT NULL) AS p_pos,
           max(pos) FILTER (WHERE defendant_side IS NOT NULL) AS d_pos,
           max(pos) FILTER (WHERE plaintiff_side IS NOT NULL AND n_cells >= 4) AS p_att_pos,
           max(pos) FILTER (WHERE defendant_side IS NOT NULL AND n_cells >= 4) AS d_att_pos
    FROM accepted GROUP BY page_id)
"""


def _sql_primary(prefix: str, pos: str, att_pos: str) -> str:
    def pick(col: str, at: str) -> str:
        return f"nullif((SELECT {col} FROM parties x WHERE x.page_id = pp.page_id AND x.pos = c.{at}), '')"

    return (
        f"{pick('name', pos)} AS {prefix}_name, {pick('address', pos)} AS {prefix}_address, "
        f"{pick('attorney', att_pos)} AS {prefix}_attorney"
    )


PRIMARY_PLAINTIFF_SQL = f"""
WITH {SQL_PAGE_ROWS}, {SQL_ACCEPTED}
SELECT pp.page_id, {_sql_primary("plaintiff", "p_pos", "p_att_pos")}
FROM party_pages pp LEFT JOIN chosen c USING (page_id)
"""

PRIMARY_DEFENDANT_SQL = f"""
WITH {SQL_PAGE_ROWS}, {SQL_ACCEPTED}
SELECT pp.page_id, {_sql_primary("defendant", "d_pos", "d_att_pos")}
FROM party_pages pp LEFT JOIN chosen c USING (page_id)
"""

CLASSIFY_PARTIES_SQL = f"""
WITH {SQL_PAGE_ROWS}, {SQL_ACCEPTED}
SELECT a.page_id, a.pos, a.role,
       CASE WHEN a.role = '{schema.PLAINTIFF_ROLE}' THEN 'plaintiff'
            WHEN contains(a.role, '{schema.DEFENDANT_MARK}') THEN 'defendant' END AS side,
       coalesce((a.role = '{schema.PLAINTIFF_ROLE}' AND a.pos = c.p_pos)
                OR (a.role <> '{schema.PLAINTIFF_ROLE}' AND contains(a.role, '{schema.DEFENDANT_MARK}')
                    AND a.pos = c.d_pos), false) AS is_primary
FROM accepted a LEFT JOIN chosen c USING (page_id)
WHERE a.n_cells >= 3
"""
