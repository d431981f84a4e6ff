"""Refresh: fill in dispositions decided since open cases were stored.

A case is open when one of its stored rows has no disposition.  Its newest
captured page (greatest fetched_at, then page_id) checks it; when that page
was fetched fine and shows a non-blank DISPOSITION, the value is set on every
stored row of the case, and every checked case is stamped with the run date.
Running it twice with the same run date changes nothing more.

The newest page of each open case is chosen from metadata, and only the summary
tables of these pages are parsed.  The stored rows meet the checks in
one left join on the case number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.operators import case_pages as cp
from docketflow.operators.captures import latest_capture, newest_page_ids, pages_among
from docketflow.operators.case_pages import SQL_PAGE_ROWS, SQL_PIVOT
from docketflow.operators.store import SQL_TYPED_STORE, open_cases
from docketflow.plans.backfill import (
    SQL_EVICTION_DATES,
    SQL_INCREMENTAL_OUTCOMES,
    SQL_RUN_DAY,
    newest_page_records,
    sql_records,
)


def page_dispositions(case_pages: DataFrame) -> DataFrame:
    """Per captured page: metadata and the DISPOSITION value (null when absent or blank)."""
    sections = cp.with_sections(case_pages, "summary")
    return sections.select(
        "page_id",
        "case_number",
        "fetched_at",
        "fetch_status",
        cp.summary_value("DISPOSITION", cp.summary_array_of("summary_section")).alias(
            "disposition"
        ),
    )


def lookup_open_case_pages(case_pages: DataFrame, store: DataFrame) -> DataFrame:
    """Page metadata of captured pages that belong to open stored cases, once per page."""
    meta = case_pages.select("page_id", "case_number", "fetched_at", "fetch_status")
    pages = meta.join(open_cases(store), "case_number", "left_semi").dropDuplicates(["page_id"])
    return pages.select("page_id", "case_number", "fetched_at", "fetch_status")


def newest_checks(case_pages: DataFrame, store: DataFrame) -> DataFrame:
    """The check of each open case: its newest page and the disposition it shows, if any."""
    waiting = open_cases(store)
    chosen = pages_among(case_pages, newest_page_ids(case_pages, waiting))
    newest = latest_capture(page_dispositions(chosen), ["case_number"])
    checks = newest.join(waiting, "case_number", "left_semi")
    found = F.when(F.col("fetch_status") == F.lit("ok"), F.col("disposition"))
    return checks.select("case_number", "page_id", "fetched_at", "fetch_status", found.alias("found"))


def extract_disposition(case_pages: DataFrame, store: DataFrame) -> DataFrame:
    """Open cases whose newest page is ok and shows a non-blank disposition."""
    return (
        newest_checks(case_pages, store)
        .where(F.col("found").isNotNull())
        .select("case_number", F.col("found").alias("disposition"))
    )


def apply_dispositions(store: DataFrame, checks: DataFrame, as_of: dt.date) -> DataFrame:
    """Every stored row; rows of checked cases get the found disposition and the run date."""
    marks = checks.select("case_number", F.lit(True).alias("_checked"), "found")
    joined = store.join(marks, "case_number", "left")
    checked = F.coalesce(F.col("_checked"), F.lit(False))
    return joined.select(
        *[
            F.when(checked, F.coalesce(F.col("found"), F.col("disposition")))
            .otherwise(F.col("disposition"))
            .alias("disposition")
            if c == "disposition"
            else F.when(checked, F.lit(as_of).cast("date")).otherwise(F.col("last_updated")).alias(c)
            if c == "last_updated"
            else F.col(c)
            for c in schema.CASE_COLUMNS
        ]
    )


def refresh_open_cases(store: DataFrame, case_pages: DataFrame, as_of: dt.date) -> DataFrame:
    """The store after a refresh run."""
    return apply_dispositions(store, newest_checks(case_pages, store), as_of)


def stale_dispositions(store: DataFrame, case_pages: DataFrame) -> DataFrame:
    """Stored cases whose newest usable page shows another disposition than the store holds."""
    newest = newest_page_records(case_pages, None, store).where(F.col("reason").isNull())
    page = newest.select(
        F.col("request_case_number").alias("case_number"),
        F.col("disposition").alias("page_disposition"),
        F.col("fetched_at").alias("page_fetched_at"),
    )
    rows = store.where(F.col("case_number").isNotNull()).join(page, "case_number")
    differs = ~F.col("disposition").eqNullSafe(F.col("page_disposition"))
    per_case = rows.groupBy("case_number").agg(
        F.max_by(F.struct("disposition"), F.struct("last_updated"))["disposition"].alias(
            "stored_disposition"
        ),
        F.first("page_disposition").alias("page_disposition"),
        F.first("page_fetched_at").alias("page_fetched_at"),
        F.bool_or(differs).alias("_differs"),
    )
    return per_case.where("_differs").drop("_differs")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements that state what the refresh jobs return, with the run date
# of the whole captured history of the eviction class.  Tests compare the
# Spark jobs with them.

_SQL_CHECKS = f"""
{SQL_TYPED_STORE}, {SQL_PAGE_ROWS}, {SQL_PIVOT}, {SQL_EVICTION_DATES},
open_cases AS (SELECT DISTINCT case_number FROM typed WHERE disposition IS NULL AND case_number IS NOT NULL),
newest_pages AS (
    SELECT page_id, case_number, fetch_status FROM sections
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY fetched_at DESC, page_id DESC) = 1),
checks AS (
    SELECT n.case_number, CASE WHEN n.fetch_status = 'ok' THEN p.disposition END AS found
    FROM newest_pages n JOIN open_cases USING (case_number) LEFT JOIN pivoted p USING (page_id))
"""

LOOKUP_OPEN_CASE_PAGES_SQL = f"""
WITH {SQL_TYPED_STORE},
open_cases AS (SELECT DISTINCT case_number FROM typed WHERE disposition IS NULL AND case_number IS NOT NULL)
SELECT DISTINCT page_id, case_number, fetched_at, fetch_status FROM case_pages
WHERE case_number IN (SELECT case_number FROM open_cases)
"""

EXTRACT_DISPOSITION_SQL = (
    f"WITH {_SQL_CHECKS} SELECT case_number, found AS disposition FROM checks WHERE found IS NOT NULL"
)

REFRESH_OPEN_CASES_SQL = f"""
WITH {_SQL_CHECKS}
SELECT {", ".join(
    "CASE WHEN c.case_number IS NOT NULL THEN coalesce(c.found, t.disposition) ELSE t.disposition END"
    " AS disposition" if col == "disposition"
    else "CASE WHEN c.case_number IS NOT NULL THEN (SELECT as_of FROM dates) ELSE t.last_updated END"
    " AS last_updated" if col == "last_updated"
    else f"t.{col}"
    for col in schema.CASE_COLUMNS)}
FROM typed t LEFT JOIN checks c ON c.case_number = t.case_number
"""

# The whole update is stamped with the day of the newest eviction listing capture.
_SQL_LISTING_DAY = "CAST(max(timezone('UTC', fetched_at)) AS DATE)"
UPDATE_AND_REFRESH_STORE_SQL = f"""
WITH refreshed AS ({REFRESH_OPEN_CASES_SQL}),
added AS (WITH {SQL_TYPED_STORE}, {SQL_INCREMENTAL_OUTCOMES} SELECT {", ".join(schema.CASE_COLUMNS)} FROM outcomes WHERE outcome IS NULL)
SELECT * FROM refreshed UNION ALL SELECT * FROM added
""".replace(SQL_RUN_DAY, _SQL_LISTING_DAY)

STALE_DISPOSITIONS_SQL = f"""
WITH {SQL_TYPED_STORE}, {sql_records(SQL_EVICTION_DATES)},
newest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY request_case_number ORDER BY fetched_at DESC, page_id DESC) = 1),
page AS (
    SELECT request_case_number AS case_number, disposition AS page_disposition, fetched_at AS page_fetched_at
    FROM newest WHERE reason IS NULL),
stored AS (
    SELECT t.case_number, t.disposition, p.page_disposition, p.page_fetched_at,
           row_number() OVER (PARTITION BY t.case_number ORDER BY t.last_updated DESC NULLS LAST) AS rn,
           bool_or(t.disposition IS DISTINCT FROM p.page_disposition) OVER (PARTITION BY t.case_number)
               AS differs
    FROM typed t JOIN page p ON p.case_number = t.case_number)
SELECT case_number, disposition AS stored_disposition, page_disposition, page_fetched_at
FROM stored WHERE rn = 1 AND differs
"""
