"""Search-result pages: the case rows of ``table#munciv_classlist_table``.

Each page is reduced, in the scan stage, to an array of compact rows
``(row_pos, case_number, linked, n_cells)``; the raw HTML never leaves the
task that read it.  Cell 1 holds the case number and cell 5 a ``<form>`` that
opens the case summary; a case can only be visited when that form exists.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.functions.dates import month_start, parse_filed_date, utc_date
from docketflow.functions.html import body_rows, has_form, row_cells, with_table_sections
from docketflow.functions.text import blank_to_null, fragment_text
from docketflow.operators.captures import latest_capture

PAGE_COLUMNS = ["page_id", "court_code", "class_code", "window_start", "window_end", "fetched_at"]
WINDOW_KEY = ["court_code", "class_code", "window_start", "window_end"]


def listing_row_array(section: Column) -> Column:
    """Array of ``struct(row_pos, case_number, linked, n_cells)``, one per body row of a section."""
    rows = F.when(section.isNull(), F.array().cast("array<string>")).otherwise(body_rows(section))
    cells = F.transform(rows, row_cells)
    return F.transform(
        cells,
        lambda c, i: F.struct(
            i.alias("row_pos"),
            blank_to_null(fragment_text(F.get(c, 0))).alias("case_number"),
            has_form(F.get(c, 4)).alias("linked"),
            F.size(c).alias("n_cells"),
        ),
    )


@lru_cache(maxsize=None)
def listing_rows_of(column: str) -> Column:
    """``listing_row_array`` of a named section column, built once per process (it holds no data)."""
    return listing_row_array(F.col(column))


def parse_listing_pages(listing_pages: DataFrame) -> DataFrame:
    """Page metadata plus the ``rows`` array; ``html`` is dropped here."""
    sections = with_table_sections(
        listing_pages.select(*PAGE_COLUMNS, "html"), "html", {"section": schema.LISTING_TABLE_ID}
    )
    return sections.select(*PAGE_COLUMNS, listing_rows_of("section").alias("rows"))


def explode_rows(parsed: DataFrame) -> DataFrame:
    """One row per listing row: page columns, row_pos, case_number, linked."""
    return parsed.select(*PAGE_COLUMNS, F.inline("rows")).drop("n_cells")


def listing_case_numbers(listing_pages: DataFrame) -> DataFrame:
    """Every body row of every captured listing page, with its case number."""
    return explode_rows(parse_listing_pages(listing_pages)).drop("linked")


def listed_filing_dates(listing_pages: DataFrame) -> DataFrame:
    """Per listing row: court, capture time, case number and the filing date shown in the second cell."""
    sections = with_table_sections(
        listing_pages.select("court_code", "fetched_at", "html"), "html", {"section": schema.LISTING_TABLE_ID}
    )
    rows = F.transform(
        body_rows(F.coalesce("section", F.lit(""))),
        lambda r: F.transform(F.slice(row_cells(r), 1, 2), lambda c: fragment_text(c)),
    )
    shown = sections.select("court_code", "fetched_at", F.explode(rows).alias("cells"))
    return shown.select(
        "court_code",
        "fetched_at",
        blank_to_null(F.get("cells", 0)).alias("case_number"),
        parse_filed_date(F.get("cells", 1)).alias("filed_date"),
    )


def capture_latency(listing_pages: DataFrame, class_code: str = schema.EVICTION_CLASS) -> DataFrame:
    """Days from filing to the first capture that lists a case, per court and filing month.

    Cases are counted per number of days first; the percentiles are exact and read off these counts.
    """
    rows = listed_filing_dates(filter_classification(listing_pages, class_code)).where("case_number is not null")
    cases = rows.groupBy("court_code", "case_number").agg(F.min("filed_date").alias("filed"), F.min("fetched_at").alias("seen"))
    group = ["court_code", "filed_month"]
    per_day = cases.groupBy(
        "court_code",
        month_start(F.col("filed")).alias("filed_month"),
        F.datediff(utc_date(F.col("seen")), "filed").alias("days"),
    ).agg(F.count("*").alias("cases"))
    so_far = F.sum("cases").over(Window.partitionBy(*group).orderBy("days")).alias("so_far")
    counted = per_day.select("*", so_far, F.sum("cases").over(Window.partitionBy(*group)).alias("total"))

    def least_days(share: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * share, F.col("days")))

    return counted.groupBy(*group).agg(
        F.sum("cases").alias("cases"),
        least_days(50).alias("median_days"),
        least_days(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def listing_summary_links(listing_pages: DataFrame) -> DataFrame:
    """Listing rows whose fifth cell holds a case-summary form."""
    rows = explode_rows(parse_listing_pages(listing_pages))
    return rows.where("linked").drop("linked")


def filter_classification(listing_pages: DataFrame, code: str = schema.EVICTION_CLASS) -> DataFrame:
    """Listing pages of one case class (exact, case-sensitive match)."""
    return listing_pages.where(F.col("class_code") == F.lit(code))


def filter_window_overlap(listing_pages: DataFrame, start, end) -> DataFrame:
    """Listing pages whose searched window overlaps [start, end], both ends included."""
    return listing_pages.where(
        (F.col("window_start") <= F.lit(end)) & (F.col("window_end") >= F.lit(start))
    )


def latest_listings(parsed: DataFrame) -> DataFrame:
    """Newest capture per court, class and window, with its ``rows`` array."""
    return latest_capture(parsed, WINDOW_KEY)


def latest_listing_capture(listing_pages: DataFrame) -> DataFrame:
    """Newest capture per searched court, class and window, with its row count."""
    latest = latest_listings(parse_listing_pages(listing_pages))
    return latest.select(
        *WINDOW_KEY, "page_id", "fetched_at", F.size("rows").cast("int").alias("listed")
    )


def linked_cases(listing_pages: DataFrame, class_code: str | None, start=None, end=None) -> DataFrame:
    """Linked rows of the newest capture of each window of one class (all when None).

    With ``start`` and ``end`` only windows overlapping the range are read;
    both filters reach the Parquet scan.  Columns: court_code, class_code,
    window_start, window_end, page_id, row_pos, case_number.
    """
    pages = listing_pages
    if class_code is not None:
        pages = filter_classification(pages, class_code)
    if start is not None:
        pages = filter_window_overlap(pages, start, end)
    latest = latest_listings(parse_listing_pages(pages))
    rows = latest.select(*WINDOW_KEY, "page_id", F.inline("rows"))
    return rows.where(F.col("linked") & F.col("case_number").isNotNull()).select(
        *WINDOW_KEY, "page_id", "row_pos", "case_number"
    )


def filings_per_window(listing_pages: DataFrame, class_code: str = schema.EVICTION_CLASS) -> DataFrame:
    """Listed and linked distinct case numbers per court and window (newest capture)."""
    latest = latest_listings(parse_listing_pages(filter_classification(listing_pages, class_code)))
    rows = latest.select(
        "court_code", "window_start", "window_end", F.explode_outer("rows").alias("r")
    )
    return rows.groupBy("court_code", "window_start", "window_end").agg(
        F.count_distinct(F.col("r.case_number")).alias("listed"),
        F.count_distinct(F.when(F.col("r.linked"), F.col("r.case_number"))).alias("linked"),
    )


def late_listed_cases(listing_pages: DataFrame) -> DataFrame:
    """Cases listed only in a later capture of a window than its first capture.

    A case is late when the earliest capture listing it is not the earliest
    capture of its window.  Both sides are compact aggregates keyed on the
    window, so only those are shuffled.
    """
    parsed = parse_listing_pages(listing_pages)
    windows = parsed.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("captures"),
        F.min(F.struct("fetched_at", "page_id")).alias("first_capture"),
    )
    rows = explode_rows(parsed).where(F.col("case_number").isNotNull())
    first_listed = rows.groupBy(*WINDOW_KEY, "case_number").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("first_listed")
    )
    late = first_listed.join(windows.where("captures > 1"), WINDOW_KEY).where(
        F.col("first_listed") != F.col("first_capture")
    )
    return late.select(
        "court_code",
        "class_code",
        "window_start",
        "case_number",
        F.col("first_listed.fetched_at").alias("first_seen"),
    )


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over ``listing_pages`` that state what the listing
# operators return: the table is cut out with RE2 expressions, the case
# number is the first cell's text with tags removed, entities decoded and
# whitespace stripped.  Tests compare the Spark jobs with them.

SQL_LISTING_ROWS = r"""
listing_sections AS (
    SELECT page_id, court_code, class_code, window_start, window_end, fetched_at,
           regexp_replace(
               regexp_extract(html, '(?is)<table\b[^>]*\bid\s*=\s*["'']?munciv_classlist_table\b["'']?[^>]*>(.*?)(?:</table\s*>|$)', 1),
               '(?is)<thead\b.*?(?:</thead\s*>|$)', '', 'g') AS body,
           regexp_matches(html, '(?i)<table\b[^>]*\bid\s*=\s*["'']?munciv_classlist_table\b') AS has_table
    FROM listing_pages),
listing_row_lists AS (
    SELECT *, regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS trs
    FROM listing_sections WHERE has_table),
listing_rows AS (
    SELECT page_id, court_code, class_code, window_start, window_end, fetched_at,
           unnest(range(len(trs))) AS row_pos, unnest(trs) AS tr
    FROM listing_row_lists),
listing_cells AS (
    SELECT * EXCLUDE (tr), regexp_extract_all(tr, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1) AS tds FROM listing_rows),
listed AS (
    SELECT page_id, court_code, class_code, window_start, window_end, fetched_at,
           CAST(row_pos AS INTEGER) AS row_pos,
           nullif(regexp_replace(
               replace(replace(replace(replace(replace(replace(
                   regexp_replace(tds[1], '<[^>]*>', '', 'g'),
                   '&nbsp;', ' '), '&#39;', ''''), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'),
               '^[\s\x{A0}\x{1C}-\x{1F}\x{85}\x{2000}-\x{200A}\x{3000}]+|[\s\x{A0}\x{1C}-\x{1F}\x{85}\x{2000}-\x{200A}\x{3000}]+$',
               '', 'g'), '') AS case_number,
           coalesce(regexp_matches(tds[5], '(?i)<form\b'), false) AS linked
    FROM listing_cells)
"""

LISTING_CASE_NUMBERS_SQL = (
    f"WITH {SQL_LISTING_ROWS} SELECT page_id, court_code, class_code, window_start, window_end, "
    "fetched_at, row_pos, case_number FROM listed"
)

LISTING_SUMMARY_LINKS_SQL = (
    f"WITH {SQL_LISTING_ROWS} SELECT page_id, court_code, class_code, window_start, window_end, "
    "fetched_at, row_pos, case_number FROM listed WHERE linked"
)

SQL_LATEST_PAGES = """
latest_pages AS (
    SELECT page_id, court_code, class_code, window_start, window_end, fetched_at FROM listing_pages
    QUALIFY row_number() OVER (
        PARTITION BY court_code, class_code, window_start, window_end
        ORDER BY fetched_at DESC, page_id DESC) = 1)
"""

LATEST_LISTING_CAPTURE_SQL = f"""
WITH {SQL_LISTING_ROWS}, {SQL_LATEST_PAGES}
SELECT court_code, class_code, window_start, window_end, page_id, fetched_at,
       CAST((SELECT count(*) FROM listed l WHERE l.page_id = p.page_id) AS INTEGER) AS listed
FROM latest_pages p
"""

FILINGS_PER_WINDOW_SQL = f"""
WITH {SQL_LISTING_ROWS}, {SQL_LATEST_PAGES}
SELECT court_code, window_start, window_end,
       count(DISTINCT l.case_number) AS listed,
       count(DISTINCT l.case_number) FILTER (WHERE l.linked) AS linked
FROM latest_pages p LEFT JOIN listed l USING (page_id, court_code, class_code, window_start, window_end, fetched_at)
WHERE class_code = 'G'
GROUP BY court_code, window_start, window_end
"""

FILTER_CLASSIFICATION_SQL = """
SELECT page_id, court_code, class_code, window_start, window_end, fetched_at
FROM listing_pages WHERE class_code = 'G'
"""

LATE_LISTED_CASES_SQL = f"""
WITH {SQL_LISTING_ROWS},
captures AS (
    SELECT court_code, class_code, window_start, window_end, page_id, fetched_at,
           row_number() OVER (PARTITION BY court_code, class_code, window_start, window_end
                              ORDER BY fetched_at, page_id) AS capture_no,
           count(*) OVER (PARTITION BY court_code, class_code, window_start, window_end) AS captures
    FROM listing_pages),
seen AS (
    SELECT c.court_code, c.class_code, c.window_start, l.case_number, c.capture_no, c.fetched_at, c.page_id
    FROM captures c JOIN listed l USING (page_id)
    WHERE c.captures > 1 AND l.case_number IS NOT NULL)
SELECT court_code, class_code, window_start, case_number, arg_min(fetched_at, (fetched_at, page_id)) AS first_seen
FROM seen
GROUP BY court_code, class_code, window_start, case_number
HAVING min(capture_no) > 1
"""

CAPTURE_LATENCY_SQL = r"""
WITH sections AS (
    SELECT court_code, fetched_at, regexp_extract(html, '(?is)<table\b[^>]*\bid\s*=\s*["'']?munciv_classlist_table\b["'']?[^>]*>(.*?)(?:</table\s*>|$)', 1) AS body
    FROM listing_pages WHERE class_code = 'G'),
trs AS (
    SELECT court_code, fetched_at, regexp_extract_all(unnest(regexp_extract_all(
        regexp_replace(body, '(?is)<thead\b.*?</thead\s*>', '', 'g'), '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)),
        '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1) AS tds
    FROM sections),
shown AS (
    SELECT court_code, fetched_at, nullif(trim(replace(regexp_replace(tds[1], '<[^>]*>', '', 'g'), '&nbsp;', ' ')), '') AS case_number,
           trim(replace(regexp_replace(tds[2], '<[^>]*>', '', 'g'), '&nbsp;', ' ')) AS day
    FROM trs),
cases AS (
    SELECT court_code, case_number, CAST(timezone('UTC', min(fetched_at)) AS DATE) AS seen,
           min(CASE WHEN regexp_full_match(day, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(day, '%m/%d/%Y') AS DATE)
                    WHEN regexp_full_match(day, '\d{4}-\d{2}-\d{2}([ T].*)?') THEN CAST(try_strptime(left(day, 10), '%Y-%m-%d') AS DATE) END) AS filed
    FROM shown WHERE case_number IS NOT NULL GROUP BY ALL)
SELECT court_code, CAST(date_trunc('month', filed) AS DATE) AS filed_month, count(*) AS cases,
       CAST(quantile_disc(seen - filed, 0.5) AS INTEGER) AS median_days,
       CAST(quantile_disc(seen - filed, 0.9) AS INTEGER) AS p90_days,
       CAST(max(seen - filed) AS INTEGER) AS max_days
FROM cases GROUP BY ALL
"""
