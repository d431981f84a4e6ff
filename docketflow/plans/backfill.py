"""Backfill: build one typed record per listed case filed in a date range.

Plan shape (one lazy plan, two shuffles of compact rows, no ``html`` shuffled):

1. Listing side - class and window filters reach the Parquet scan; each page
   is parsed in its scan task; the newest capture per court, class and window
   is a partial aggregate; linked rows are exploded and made distinct.
2. Case side - the newest capture of each listed case is found from metadata
   (a partial aggregate, so a case captured thousands of times is reduced before
   the shuffle); only these pages are parsed, in their scan task, into a record
   or a failure reason.
3. The listed cases are left-joined to their newest page on the case number;
   an unmatched case is ``page_missing``.  AQE picks the join strategy from
   runtime sizes, so a small listing side is broadcast and a large one
   sort-merged; nothing is broadcast on a guess.
4. The filed-date test keeps records filed in the range or with no date; the
   same outcome rows then split into cases and issues.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.operators import case_pages as cp
from docketflow.operators.captures import latest_capture, newest_page_ids, pages_among
from docketflow.operators.case_pages import SQL_ACCEPTED, SQL_FILED, SQL_PAGE_ROWS, SQL_PIVOT
from docketflow.operators.listing import SQL_LISTING_ROWS, linked_cases
from docketflow.operators.ranges import check_range
from docketflow.operators.store import HIGH_WATER_MARK_SQL, SQL_TYPED_STORE
from docketflow.sources.store_csv import path_exists


def newest_page_records(
    case_pages: DataFrame, as_of: dt.date | None, wanted: DataFrame | None = None
) -> DataFrame:
    """Newest captured page per requested case number, as a record or a failure.

    The newest page of each case (of those ``wanted``, if given) is found from
    metadata first, and only these pages are parsed, in the scan stage; only
    the compact record travels through the shuffle.
    """
    chosen = pages_among(case_pages, newest_page_ids(case_pages, wanted))
    records = cp.page_records(cp.page_facts(chosen), as_of)
    return latest_capture(records, ["request_case_number"])


def kept_page_records(case_pages: DataFrame, as_of: dt.date, folder: str) -> DataFrame:
    """``newest_page_records`` with a table of parsed pages kept in ``folder`` from run to run.

    Only the newest pages that the table lacks are parsed and added to it, none when nothing new was
    captured.  Rows of older pages stay in the table and are passed over, as are rows that a stopped run
    added twice.  Records are stamped with ``as_of`` whenever they were parsed.
    """
    spark = case_pages.sparkSession
    struct = newest_page_records(case_pages, as_of).schema
    known = spark.read.schema(struct).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], struct)
    missing = newest_page_ids(case_pages).join(known.select("page_id"), "page_id", "left_anti")
    parsed = cp.page_records(cp.page_facts(pages_among(case_pages, missing)), as_of)
    latest_capture(parsed, ["request_case_number"]).write.mode("append").parquet(folder)
    newest = latest_capture(spark.read.schema(struct).parquet(folder), ["request_case_number"])
    return newest.withColumn("last_updated", F.when(F.col("reason").isNull(), F.lit(as_of)))


ORIGIN = ["window_start", "court_code", "row_pos"]


def listed_cases(
    listing_pages: DataFrame, start, end, class_code: str | None = schema.EVICTION_CLASS
) -> DataFrame:
    """Distinct linked cases of the newest captures of windows overlapping the range.

    One row per case number (per class and case number when ``class_code`` is
    None), with the first listing row it came from: ``window_start``,
    ``court_code``, ``row_pos``.  The pick is a partial aggregate.
    """
    rows = linked_cases(listing_pages, class_code, start, end)
    keys = ["case_number"] if class_code is not None else ["class_code", "case_number"]
    first = F.min(F.struct(*ORIGIN)).alias("_origin")
    return rows.groupBy(*keys).agg(first).select(*keys, "_origin.*")


def backfill_outcomes(
    listing_pages: DataFrame,
    case_pages: DataFrame,
    start: dt.date,
    end: dt.date,
    as_of: dt.date,
    class_code: str = schema.EVICTION_CLASS,
    listed: DataFrame | None = None,
) -> DataFrame:
    """One row per listed case passing the filed-date test.

    Columns: any extra key of ``listed`` (``class_code``), ``listed_case``, the
    listing origin, ``reason`` (null for a record) and the case columns.

    ``reason`` is null for a record.  Raises ``RangeError`` before any page is
    read when the range is invalid.
    """
    check_range(start, end, as_of)
    if listed is None:
        listed = listed_cases(listing_pages, start, end, class_code)
    keys = [c for c in listed.columns if c not in ("case_number", *ORIGIN)]
    pages = newest_page_records(case_pages, as_of, listed).withColumnRenamed(
        "request_case_number", "listed_case"
    )
    joined = listed.withColumnRenamed("case_number", "listed_case").join(
        pages, "listed_case", "left"
    )
    reason = F.when(F.col("page_id").isNull(), F.lit("page_missing")).otherwise(F.col("reason"))
    in_range = F.col("page_filed_date").isNull() | F.col("page_filed_date").between(
        F.lit(start), F.lit(end)
    )
    return joined.where(in_range).select(
        *keys, "listed_case", *ORIGIN, reason.alias("reason"), *schema.CASE_COLUMNS
    )


def cases_of(outcomes: DataFrame) -> DataFrame:
    """Records of a backfill, in store column order."""
    return outcomes.where(F.col("reason").isNull()).select(*schema.CASE_COLUMNS)


def issues_of(outcomes: DataFrame) -> DataFrame:
    """Listed cases that gave no record, with the first failure reason."""
    return outcomes.where(F.col("reason").isNotNull()).select(
        F.col("listed_case").alias("case_id"), "reason"
    )


def backfill(
    listing_pages: DataFrame,
    case_pages: DataFrame,
    start: dt.date,
    end: dt.date,
    as_of: dt.date,
    class_code: str = schema.EVICTION_CLASS,
) -> tuple[DataFrame, DataFrame]:
    """``(cases, issues)`` for a date range.  Both come from one outcome plan."""
    outcomes = backfill_outcomes(listing_pages, case_pages, start, end, as_of, class_code)
    return cases_of(outcomes), issues_of(outcomes)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements that state what the page records and the backfill return
# over the whole captured history of the eviction class: the range runs from
# the first to the last searched date, and the run date is the day of the
# newest capture.  They reuse the listing and page statements of the
# operators.  Tests compare the Spark jobs with them.

#: The run date: the latest of the searched dates and of the days on which listings and cases were captured.
SQL_RUN_DAY = """greatest(max(window_end), CAST(max(timezone('UTC', fetched_at)) AS DATE),
    (SELECT CAST(max(timezone('UTC', fetched_at)) AS DATE) FROM case_pages))"""


def _sql_run_dates(class_filter: str) -> str:
    """``dates``: the whole searched range of the listing pages kept by the filter, and the run date."""
    return f"""
dates AS (
    SELECT min(window_start) AS range_start, max(window_end) AS range_end,
           {SQL_RUN_DAY} AS as_of
    FROM listing_pages WHERE {class_filter})
"""


SQL_EVICTION_DATES = _sql_run_dates(f"class_code = '{schema.EVICTION_CLASS}'")


def sql_records(dates: str) -> str:
    """Page records (one per distinct page_id) stamped with the run date of ``dates``."""
    return f"""
{SQL_PAGE_ROWS}, {SQL_PIVOT}, {SQL_ACCEPTED}, {dates},
primaries AS (
    SELECT c.page_id,
           nullif(pn.name, '') AS plaintiff_name, nullif(pn.address, '') AS plaintiff_address,
           nullif(pa.attorney, '') AS plaintiff_attorney,
           nullif(dn.name, '') AS defendant_name, nullif(dn.address, '') AS defendant_address,
           nullif(da.attorney, '') AS defendant_attorney
    FROM chosen c
    LEFT JOIN parties pn ON pn.page_id = c.page_id AND pn.pos = c.p_pos
    LEFT JOIN parties pa ON pa.page_id = c.page_id AND pa.pos = c.p_att_pos
    LEFT JOIN parties dn ON dn.page_id = c.page_id AND dn.pos = c.d_pos
    LEFT JOIN parties da ON da.page_id = c.page_id AND da.pos = c.d_att_pos),
filed AS (SELECT page_id, {SQL_FILED} AS page_filed_date FROM pivoted),
judged AS (
    SELECT s.page_id, s.case_number AS request_case_number, s.fetched_at,
           CASE WHEN s.fetch_status IS NULL OR s.fetch_status <> 'ok' THEN 'timeout'
                WHEN EXISTS (SELECT 1 FROM fields f WHERE f.page_id = s.page_id AND NOT f.ok)
                    THEN 'bad_summary_row'
                WHEN EXISTS (SELECT 1 FROM parties x WHERE x.page_id = s.page_id AND x.n_cells < 3)
                    THEN 'short_party_row'
                WHEN s.summary_body IS NULL OR pv.case_number IS NULL THEN 'no_case_number'
                WHEN pv.filed_date_text IS NOT NULL AND fd.page_filed_date IS NULL THEN 'bad_filed_date'
           END AS reason,
           fd.page_filed_date, pv.case_number, pv.court, pv.case_caption, pv.judge, pv.case_type,
           pv.amount, pv.disposition, pr.plaintiff_name, pr.plaintiff_address, pr.defendant_attorney,
           pr.defendant_name, pr.defendant_address, pr.plaintiff_attorney
    FROM sections s
    LEFT JOIN pivoted pv USING (page_id)
    LEFT JOIN filed fd USING (page_id)
    LEFT JOIN primaries pr USING (page_id)),
records AS (
    SELECT page_id, request_case_number, fetched_at, reason, page_filed_date,
           {", ".join(
               f"CASE WHEN reason IS NULL THEN "
               + ("(SELECT as_of FROM dates)" if c == "last_updated" else "page_filed_date" if c == "filed_date" else c)
               + f" END AS {c}"
               for c in schema.CASE_COLUMNS)}
    FROM judged)
"""


PARSE_CASE_PAGES_SQL = (
    f"WITH {sql_records(SQL_EVICTION_DATES)} SELECT page_id, request_case_number, fetched_at, reason, "
    + ", ".join(schema.CASE_COLUMNS)
    + " FROM records"
)


def _sql_outcomes(dates: str) -> str:
    """Outcome of every listed eviction case of the range of ``dates`` passing the filed-date test."""
    return f"""
{SQL_LISTING_ROWS}, {sql_records(dates)},
latest_windows AS (
    SELECT page_id FROM listing_pages
    WHERE class_code = '{schema.EVICTION_CLASS}'
      AND window_start <= (SELECT range_end FROM dates) AND window_end >= (SELECT range_start FROM dates)
    QUALIFY row_number() OVER (
        PARTITION BY court_code, class_code, window_start, window_end
        ORDER BY fetched_at DESC, page_id DESC) = 1),
listed_cases AS (
    SELECT DISTINCT case_number AS listed_case
    FROM listed JOIN latest_windows USING (page_id)
    WHERE linked AND case_number IS NOT NULL),
newest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY request_case_number ORDER BY fetched_at DESC, page_id DESC) = 1),
outcomes AS (
    SELECT l.listed_case, CASE WHEN n.page_id IS NULL THEN 'page_missing' ELSE n.reason END AS outcome,
           n.*
    FROM listed_cases l LEFT JOIN newest n ON n.request_case_number = l.listed_case
    WHERE n.page_filed_date IS NULL
       OR n.page_filed_date BETWEEN (SELECT range_start FROM dates) AND (SELECT range_end FROM dates))
"""


_SQL_OUTCOMES = _sql_outcomes(SQL_EVICTION_DATES)

BACKFILL_CASES_SQL = (
    f"WITH {_SQL_OUTCOMES} SELECT " + ", ".join(schema.CASE_COLUMNS) + " FROM outcomes WHERE outcome IS NULL"
)

BACKFILL_ISSUES_SQL = (
    f"WITH {_SQL_OUTCOMES} SELECT listed_case AS case_id, outcome AS reason FROM outcomes WHERE outcome IS NOT NULL"
)

OPEN_CASES_WITH_PARTIES_SQL = f"""
WITH {_SQL_OUTCOMES}
SELECT case_number, filed_date, plaintiff_name, plaintiff_attorney, defendant_name, defendant_address,
       defendant_attorney
FROM outcomes WHERE outcome IS NULL AND disposition IS NULL
"""

# The first listing row (window, court, position) each listed case came from.
_SQL_ORIGIN = """
origin AS (
    SELECT l.case_number AS listed_case,
           min({'ws': l.window_start, 'court': l.court_code, 'pos': l.row_pos}) AS first_row
    FROM listed l JOIN latest_windows USING (page_id)
    WHERE l.linked AND l.case_number IS NOT NULL
    GROUP BY l.case_number)
"""

LISTING_ORDER_SQL = f"""
WITH {_SQL_OUTCOMES}, {_SQL_ORIGIN}
SELECT row_number() OVER (ORDER BY first_row.ws, first_row.court, first_row.pos, case_number) AS seq,
       case_number, first_row.ws AS window_start, first_row.court AS court_code, first_row.pos AS row_pos
FROM outcomes JOIN origin USING (listed_case)
WHERE outcome IS NULL
"""

CAPTURE_COVERAGE_SQL = f"""
WITH {_SQL_OUTCOMES}, {_SQL_ORIGIN}
SELECT first_row.court AS court_code, first_row.ws AS window_start, outcome AS reason,
       count(DISTINCT listed_case) AS cases
FROM outcomes JOIN origin USING (listed_case)
GROUP BY ALL
"""

MISSED_BY_HIGH_WATER_MARK_SQL = f"""
WITH hw AS ({HIGH_WATER_MARK_SQL}),
{_sql_outcomes(f"""
dates AS (
    SELECT (SELECT min(window_start) FROM listing_pages WHERE class_code = '{schema.EVICTION_CLASS}')
               AS range_start,
           (SELECT max_filed_date FROM hw) AS range_end,
           (SELECT max_filed_date FROM hw) AS as_of)
""")}
SELECT case_number, filed_date FROM outcomes o
WHERE outcome IS NULL
  AND NOT EXISTS (SELECT 1 FROM case_store s WHERE s.case_number = o.case_number)
"""

FILTER_FILED_RANGE_SQL = f"""
WITH {SQL_LISTING_ROWS}, {sql_records(_sql_run_dates("true"))},
keys AS (
    SELECT DISTINCT case_number FROM listed
    WHERE linked AND case_number IS NOT NULL
      AND window_start <= (SELECT range_end FROM dates) AND window_end >= (SELECT range_start FROM dates))
SELECT page_id, case_number, filed_date FROM records
WHERE reason IS NULL
  AND request_case_number IN (SELECT case_number FROM keys)
  AND (filed_date IS NULL OR filed_date BETWEEN (SELECT range_start FROM dates) AND (SELECT range_end FROM dates))
"""

UNION_PERIODS_SQL = f"""
WITH {_SQL_OUTCOMES},
run_windows AS (
    SELECT window_id, range_start + CAST(8 * window_id AS INTEGER) AS ws,
           least(range_start + CAST(8 * window_id + 7 AS INTEGER), range_end) AS we
    FROM (SELECT range_start, range_end,
                 unnest(range(0, date_diff('day', range_start, range_end) // 8 + 1)) AS window_id
          FROM dates)),
window_cases AS (
    SELECT DISTINCT w.window_id, w.ws, w.we, l.case_number AS listed_case
    FROM listed l JOIN latest_windows USING (page_id)
    JOIN run_windows w ON l.window_start <= w.we AND l.window_end >= w.ws
    WHERE l.linked AND l.case_number IS NOT NULL)
SELECT CAST(w.window_id AS INTEGER) AS window_id, n.case_number, n.filed_date, n.disposition, n.last_updated
FROM window_cases w JOIN newest n ON n.request_case_number = w.listed_case
WHERE n.reason IS NULL AND (n.page_filed_date IS NULL OR n.page_filed_date BETWEEN w.ws AND w.we)
"""

ASSEMBLE_CASES_SQL = f"""
WITH {sql_records(SQL_EVICTION_DATES)}
SELECT s.page_id, pv.case_number, pv.court, pv.case_caption, pv.judge, fd.page_filed_date AS filed_date,
       pv.case_type, pv.amount, pv.disposition, pr.plaintiff_name, pr.plaintiff_address, pr.defendant_attorney,
       pr.defendant_name, pr.defendant_address, pr.plaintiff_attorney
FROM sections s
LEFT JOIN pivoted pv USING (page_id)
LEFT JOIN filed fd USING (page_id)
LEFT JOIN primaries pr USING (page_id)
WHERE s.summary_body IS NOT NULL
"""

_SQL_STORE_COLUMNS = ", ".join(schema.CASE_COLUMNS)

APPEND_CASES_SQL = f"""
WITH {SQL_TYPED_STORE}, {_SQL_OUTCOMES}
SELECT {_SQL_STORE_COLUMNS} FROM typed
UNION ALL
SELECT {_SQL_STORE_COLUMNS} FROM outcomes WHERE outcome IS NULL
"""

APPEND_NEW_CASES_ONLY_SQL = f"""
WITH {SQL_TYPED_STORE}, {_SQL_OUTCOMES}
SELECT {_SQL_STORE_COLUMNS} FROM typed
UNION ALL
SELECT {_SQL_STORE_COLUMNS} FROM outcomes o
WHERE outcome IS NULL AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.case_number = o.case_number)
"""

# An incremental run with the default range: from the day after the store's
# latest filing date to the run date.
SQL_INCREMENTAL_OUTCOMES = f"""
hw AS ({HIGH_WATER_MARK_SQL}),
{_sql_outcomes(f"""
dates AS (
    SELECT (SELECT max_filed_date + CAST(1 AS INTEGER) FROM hw) AS range_start, as_of AS range_end, as_of
    FROM (SELECT {SQL_RUN_DAY} AS as_of
          FROM listing_pages WHERE class_code = '{schema.EVICTION_CLASS}'))
""")}
"""

INCREMENTAL_UPDATE_SQL = f"""
WITH {SQL_TYPED_STORE}, {SQL_INCREMENTAL_OUTCOMES}
SELECT {_SQL_STORE_COLUMNS} FROM typed
UNION ALL
SELECT {_SQL_STORE_COLUMNS} FROM outcomes WHERE outcome IS NULL
"""

INCREMENTAL_ISSUES_SQL = (
    f"WITH {SQL_INCREMENTAL_OUTCOMES} SELECT listed_case AS case_id, outcome AS reason "
    "FROM outcomes WHERE outcome IS NOT NULL"
)

BACKFILL_ALL_CLASSES_SQL = f"""
WITH {SQL_LISTING_ROWS}, {sql_records(_sql_run_dates("true"))},
class_windows AS (
    SELECT page_id FROM listing_pages
    WHERE class_code IN (SELECT class_code FROM case_classes)
      AND window_start <= (SELECT range_end FROM dates) AND window_end >= (SELECT range_start FROM dates)
    QUALIFY row_number() OVER (
        PARTITION BY court_code, class_code, window_start, window_end
        ORDER BY fetched_at DESC, page_id DESC) = 1),
class_cases AS (
    SELECT DISTINCT l.class_code, l.case_number AS listed_case
    FROM listed l JOIN class_windows USING (page_id)
    WHERE l.linked AND l.case_number IS NOT NULL),
newest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY request_case_number ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT c.class_code, {", ".join(f"n.{col}" for col in schema.CASE_COLUMNS)}
FROM class_cases c JOIN newest n ON n.request_case_number = c.listed_case
WHERE n.reason IS NULL
  AND (n.page_filed_date IS NULL
       OR n.page_filed_date BETWEEN (SELECT range_start FROM dates) AND (SELECT range_end FROM dates))
"""

STREAM_PARSE_CASE_PAGES_SQL = (
    f"WITH {sql_records(SQL_EVICTION_DATES)} SELECT page_id, request_case_number, fetched_at, reason, "
    "case_number, filed_date, disposition FROM records"
)

STREAM_INGEST_SQL = f"""
WITH {SQL_TYPED_STORE}, {SQL_LISTING_ROWS}, {sql_records(SQL_EVICTION_DATES)},
linked AS (
    SELECT DISTINCT case_number AS listed_case FROM listed
    WHERE class_code = '{schema.EVICTION_CLASS}' AND linked AND case_number IS NOT NULL),
newest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY request_case_number ORDER BY fetched_at DESC, page_id DESC) = 1),
added AS (
    SELECT DISTINCT {", ".join(f"n.{col}" for col in schema.CASE_COLUMNS)}
    FROM linked l JOIN newest n ON n.request_case_number = l.listed_case
    WHERE n.reason IS NULL AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.case_number = n.case_number))
SELECT {_SQL_STORE_COLUMNS} FROM typed
UNION ALL
SELECT {_SQL_STORE_COLUMNS} FROM added
"""
