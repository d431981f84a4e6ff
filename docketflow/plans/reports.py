"""Reports over captures and backfills: coverage, retries, rosters, histories.

All of them start from the compact parsed rows of ``operators.listing`` and
``operators.case_pages``; jobs that only need capture metadata read no HTML
at all (the Parquet scan prunes the ``html`` column).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.functions.dates import month_start, utc_date
from docketflow.functions.text import blank_to_null
from docketflow.operators import case_pages as cp
from docketflow.operators import listing
from docketflow.operators.captures import latest_capture
from docketflow.operators.ordering import previous_value, with_sequence
from docketflow.plans.backfill import BACKFILL_ISSUES_SQL, ORIGIN, backfill_outcomes, listed_cases

PAGE_META = ["page_id", "case_number", "fetched_at", "fetch_status"]


def latest_case_capture(case_pages: DataFrame) -> DataFrame:
    """Newest capture per case number (metadata only, fetch status not considered)."""
    return latest_capture(case_pages.select(*PAGE_META), ["case_number"])


def capture_coverage(outcomes: DataFrame) -> DataFrame:
    """Listed cases per court, first listing window and outcome (null reason = record)."""
    return outcomes.groupBy("court_code", "window_start", "reason").agg(
        F.count_distinct("listed_case").alias("cases")
    )


def issue_reasons_by_month(issues: DataFrame, case_pages: DataFrame) -> DataFrame:
    """Issues of a backfill per reason and month of the case's newest capture (null without a page)."""
    newest = latest_case_capture(case_pages).select(F.col("case_number").alias("case_id"), "fetched_at")
    month = month_start(utc_date(F.col("fetched_at"))).alias("fetch_month")
    return issues.join(newest, "case_id", "left").groupBy("reason", month).agg(F.count("*").alias("cases"))


def retry_candidates(listing_pages: DataFrame, case_pages: DataFrame) -> DataFrame:
    """Linked eviction cases whose newest capture is missing or not ok."""
    linked = (
        listing.linked_cases(listing_pages, schema.EVICTION_CLASS)
        .select("case_number")
        .distinct()
    )
    meta = case_pages.select(*PAGE_META)
    per_case = meta.groupBy("case_number").agg(
        F.max_by(F.struct("fetched_at", "fetch_status"), F.struct("fetched_at", "page_id")).alias(
            "_newest"
        ),
        F.count_distinct("page_id").alias("captures"),
    )
    joined = linked.join(per_case, "case_number", "left")
    status = F.col("_newest.fetch_status")
    reason = F.when(F.col("_newest").isNull(), F.lit("page_missing")).when(
        status.isNull() | (status != F.lit("ok")), F.lit("timeout")
    )
    return joined.select(
        "case_number",
        reason.alias("reason"),
        F.col("_newest.fetched_at").alias("last_fetched_at"),
        F.coalesce(F.col("captures"), F.lit(0)).cast("long").alias("captures"),
    ).where(F.col("reason").isNotNull())


def party_roster(case_pages: DataFrame) -> DataFrame:
    """Every party of the newest usable page of each case, each with their own attorney.

    A page without a party table is not usable, so it never hides an older page that has one.
    """
    pages = cp.with_sections(case_pages, "parties").select(
        "page_id",
        "case_number",
        "fetched_at",
        "fetch_status",
        F.col("parties_section").isNotNull().alias("has_parties"),
        cp.party_array_of("parties_section").alias("parties"),
    )
    usable = pages.where(
        (F.col("fetch_status") == F.lit("ok"))
        & F.col("has_parties")
        & ~F.exists("parties", lambda p: p["n_cells"] < 3)
    )
    newest = latest_capture(usable, ["case_number"])
    rows = newest.select("case_number", "page_id", F.inline("parties"))
    return rows.select(
        "case_number",
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        "name",
        "address",
        "role",
        blank_to_null(F.col("attorney")).alias("attorney"),
        F.coalesce(cp.party_side(F.col("role")), F.lit("other")).alias("side"),
    )


def disposition_history(case_pages: DataFrame) -> DataFrame:
    """Captures whose disposition differs from the case's previous capture.

    The previous capture is found per (case, capture day) and carried across
    days from a one-row-per-day table, so a case captured constantly is spread
    over many tasks instead of one.
    """
    ok_pages = case_pages.where(F.col("fetch_status") == F.lit("ok"))
    captures = cp.with_sections(ok_pages, "summary").select(
        "page_id",
        "case_number",
        "fetched_at",
        F.col("summary_section").isNotNull().alias("has_summary"),
        cp.summary_value("DISPOSITION", cp.summary_array_of("summary_section")).alias(
            "disposition"
        ),
    )
    captures = captures.where("has_summary").drop("has_summary").dropDuplicates(["page_id"])
    with_prev = previous_value(
        captures,
        "case_number",
        ["fetched_at", "page_id"],
        "disposition",
        split_by=utc_date(F.col("fetched_at")),
    )
    changed = ~F.col("has_previous") | ~F.col("disposition").eqNullSafe(F.col("previous"))
    return with_prev.where(changed).select(
        "case_number", "page_id", "fetched_at", "disposition", "previous"
    )


def approx_distinct_captured_cases(case_pages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct cases captured per UTC month, with the exact capture count."""
    meta = case_pages.select("case_number", "fetched_at")
    return meta.groupBy(month_start(utc_date(F.col("fetched_at"))).alias("fetch_month")).agg(
        F.approx_count_distinct("case_number", rsd).alias("cases"),
        F.count("*").alias("captures"),
    )


def listing_order(outcomes: DataFrame) -> DataFrame:
    """Backfilled records in listing order (window, court, row), numbered from 1."""
    records = outcomes.where(F.col("reason").isNull()).select("case_number", *ORIGIN)
    numbered = with_sequence(records, [*ORIGIN, "case_number"])
    return numbered.select(
        F.col("seq").cast("long").alias("seq"), "case_number", "window_start", "court_code", "row_pos"
    )


def union_periods(
    listing_pages: DataFrame,
    case_pages: DataFrame,
    start: dt.date,
    end: dt.date,
    as_of: dt.date,
    max_period: int = schema.MAX_PERIOD,
) -> DataFrame:
    """Backfills of each run window of the range, stacked, with ``window_id``.

    One plan, not one per window: each linked listing window is paired with
    the run windows it overlaps by arithmetic on the dates (a short
    ``sequence`` per row), then the per-window filed-date test applies.
    """
    period = max_period + 1
    rows = listing.linked_cases(listing_pages, schema.EVICTION_CLASS, start, end)
    lo = F.floor(F.datediff(F.greatest("window_start", F.lit(start)), F.lit(start)) / period)
    hi = F.floor(F.datediff(F.least("window_end", F.lit(end)), F.lit(start)) / period)
    per_window = rows.select(
        F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("window_id"), "case_number"
    ).distinct()
    w_start = F.date_add(F.lit(start), F.col("window_id") * period)
    w_end = F.least(F.date_add(w_start, max_period), F.lit(end))
    listed = per_window.select("window_id", "case_number", w_start.alias("_ws"), w_end.alias("_we"))
    outcomes = backfill_outcomes(
        listing_pages,
        case_pages,
        start,
        end,
        as_of,
        listed=listed.select(
            "window_id", "_ws", "_we", "case_number", *[F.lit(None).alias(c) for c in ORIGIN]
        ),
    )
    kept = outcomes.where(
        F.col("reason").isNull()
        & (F.col("filed_date").isNull() | F.col("filed_date").between(F.col("_ws"), F.col("_we")))
    )
    return kept.select(
        F.col("window_id").cast("int").alias("window_id"),
        "case_number",
        "filed_date",
        "disposition",
        "last_updated",
    )


def filter_filed_range(
    listing_pages: DataFrame, case_pages: DataFrame, start: dt.date, end: dt.date, as_of: dt.date
) -> DataFrame:
    """Parsed records of pages linked from listing windows overlapping the range, filed in it or undated."""
    linked = listing.listing_summary_links(listing.filter_window_overlap(listing_pages, start, end))
    keys = linked.where(F.col("case_number").isNotNull()).select(
        F.col("case_number").alias("request_case_number")
    ).distinct()
    records = cp.page_records(cp.distinct_pages(cp.page_facts(case_pages)), as_of)
    records = records.where(F.col("reason").isNull()).join(keys, "request_case_number", "left_semi")
    return records.where(
        F.col("filed_date").isNull() | F.col("filed_date").between(F.lit(start), F.lit(end))
    ).select("page_id", "case_number", "filed_date")


def attach_case_pages(listing_pages: DataFrame, case_pages: DataFrame) -> DataFrame:
    """Linked rows of the newest listing captures with their case's newest page, if any."""
    latest = listing.latest_listings(listing.parse_listing_pages(listing_pages))
    rows = latest.select(*listing.WINDOW_KEY, "page_id", F.inline("rows")).where("linked")
    newest = latest_case_capture(case_pages).select(
        "case_number", F.col("page_id").alias("case_page_id"), "fetch_status"
    )
    joined = rows.join(newest, "case_number", "left")
    return joined.select(
        F.col("page_id").alias("listing_page_id"),
        "row_pos",
        "case_number",
        "class_code",
        "window_start",
        "window_end",
        "case_page_id",
        "fetch_status",
    )


__all__ = [
    "approx_distinct_captured_cases",
    "attach_case_pages",
    "capture_coverage",
    "disposition_history",
    "filter_filed_range",
    "latest_case_capture",
    "listed_cases",
    "listing_order",
    "party_roster",
    "retry_candidates",
    "union_periods",
]


# DuckDB statement over ``case_pages`` that states what latest_case_capture
# returns; tests compare the Spark job with it.
LATEST_CASE_CAPTURE_SQL = """
SELECT case_number, page_id, fetched_at, fetch_status
FROM (SELECT DISTINCT case_number, page_id, fetched_at, fetch_status FROM case_pages)
QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY fetched_at DESC, page_id DESC) = 1
"""

# DuckDB statements for the capture reports over listings and pages; tests
# compare the Spark jobs with them.
_SQL_LATEST_LINKED = f"""
{listing.SQL_LISTING_ROWS}, {listing.SQL_LATEST_PAGES},
latest_linked AS (
    SELECT l.* FROM listed l JOIN latest_pages p USING (page_id) WHERE l.linked),
newest_case_pages AS ({LATEST_CASE_CAPTURE_SQL})
"""

ATTACH_CASE_PAGES_SQL = f"""
WITH {_SQL_LATEST_LINKED}
SELECT l.page_id AS listing_page_id, l.row_pos, l.case_number, l.class_code, l.window_start, l.window_end,
       n.page_id AS case_page_id, n.fetch_status
FROM latest_linked l LEFT JOIN newest_case_pages n ON n.case_number = l.case_number
"""

RETRY_CANDIDATES_SQL = f"""
WITH {_SQL_LATEST_LINKED},
linked_cases AS (
    SELECT DISTINCT case_number FROM latest_linked
    WHERE class_code = '{schema.EVICTION_CLASS}' AND case_number IS NOT NULL),
capture_counts AS (SELECT case_number, count(DISTINCT page_id) AS captures FROM case_pages GROUP BY case_number)
SELECT c.case_number,
       CASE WHEN n.page_id IS NULL THEN 'page_missing' ELSE 'timeout' END AS reason,
       n.fetched_at AS last_fetched_at, coalesce(k.captures, 0) AS captures
FROM linked_cases c
LEFT JOIN newest_case_pages n USING (case_number)
LEFT JOIN capture_counts k USING (case_number)
WHERE n.page_id IS NULL OR n.fetch_status IS NULL OR n.fetch_status <> 'ok'
"""

PARTY_ROSTER_SQL = f"""
WITH {cp.SQL_PAGE_ROWS},
usable AS (
    SELECT s.page_id, s.case_number FROM sections s
    WHERE s.fetch_status = 'ok' AND s.party_body IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM parties x WHERE x.page_id = s.page_id AND x.n_cells < 3)
    QUALIFY row_number() OVER (PARTITION BY s.case_number ORDER BY s.fetched_at DESC, s.page_id DESC) = 1)
SELECT u.case_number, u.page_id, p.pos, p.name, p.address, p.role, nullif(p.attorney, '') AS attorney,
       CASE WHEN p.role = '{schema.PLAINTIFF_ROLE}' THEN 'plaintiff'
            WHEN contains(p.role, '{schema.DEFENDANT_MARK}') THEN 'defendant' ELSE 'other' END AS side
FROM usable u JOIN parties p USING (page_id)
"""

DISPOSITION_HISTORY_SQL = f"""
WITH {cp.SQL_PAGE_ROWS}, {cp.SQL_PIVOT},
captures AS (
    SELECT s.page_id, s.case_number, s.fetched_at, pv.disposition,
           lag(pv.disposition) OVER w AS previous, row_number() OVER w AS capture_no
    FROM sections s LEFT JOIN pivoted pv USING (page_id)
    WHERE s.fetch_status = 'ok' AND s.summary_body IS NOT NULL
    WINDOW w AS (PARTITION BY s.case_number ORDER BY s.fetched_at, s.page_id))
SELECT case_number, page_id, fetched_at, disposition, previous FROM captures
WHERE capture_no = 1 OR disposition IS DISTINCT FROM previous
"""

ISSUE_REASONS_BY_MONTH_SQL = f"""
SELECT i.reason, CAST(date_trunc('month', timezone('UTC', n.seen)) AS DATE) AS fetch_month, count(*) AS cases
FROM ({BACKFILL_ISSUES_SQL}) i
LEFT JOIN (SELECT case_number, max(fetched_at) AS seen FROM case_pages GROUP BY case_number) n ON n.case_number = i.case_id
GROUP BY ALL
"""
