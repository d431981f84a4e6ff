"""The work list of the next capture run: what was never searched, failed, or may have changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.functions.dates import utc_date
from docketflow.operators.listing import filter_classification
from docketflow.operators.store import SQL_TYPED_STORE, open_cases
from docketflow.plans.reports import RETRY_CANDIDATES_SQL, retry_candidates


def unsearched_windows(
    listing_pages: DataFrame, start: dt.date, as_of: dt.date, period_days: int = schema.MAX_PERIOD + 1
) -> DataFrame:
    """Search windows for the dates from ``start`` to ``as_of`` that no search of a court covers.

    Each unbroken run of such dates is cut from its first date on.  Searches are reduced to one row per
    court and first date before they are put in order.
    """
    first, last = F.lit(start).cast("date"), F.lit(as_of).cast("date")
    searched = (
        listing_pages.where((F.col("window_start") <= F.col("window_end")) & (F.col("window_start") <= last))
        .groupBy("court_code", "window_start")
        .agg(F.max("window_end").alias("window_end"))
    )
    # A search that begins after the last date closes the last run.
    after = F.date_add(last, 1)
    closing = listing_pages.select("court_code", after.alias("window_start"), after.alias("window_end")).distinct()
    earlier = Window.partitionBy("court_code").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max("window_end").over(earlier), F.date_sub(first, 1))
    gaps = searched.unionByName(closing).select(
        "court_code",
        F.greatest(F.date_add(covered_to, 1), first).alias("gap_start"),
        F.date_sub("window_start", 1).alias("gap_end"),
    )
    step = F.make_dt_interval(days=F.lit(period_days))
    starts = F.explode(F.sequence("gap_start", "gap_end", step)).alias("window_start")
    return gaps.where("gap_start <= gap_end").select("court_code", starts, "gap_end").select(
        "court_code", "window_start", F.least(F.date_add("window_start", period_days - 1), "gap_end").alias("window_end")
    )


def plan_fetches(
    store: DataFrame,
    listing_pages: DataFrame,
    case_pages: DataFrame,
    start: dt.date | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Everything that the next run must fetch, each with its reason.

    ``not_searched`` rows are search windows of a court.  The others are cases: listed ones whose newest
    page is missing or failed (``page_missing``, ``timeout``), and stored ones that are still ``open``.  A
    case is named once, and a failed page comes before an open case.  ``start`` and ``as_of`` default to the
    first searched date and the day of the newest listing capture.
    """
    evictions = filter_classification(listing_pages)
    if start is None or as_of is None:
        seen = evictions.agg(F.min("window_start").alias("start"), F.max(utc_date(F.col("fetched_at"))).alias("as_of")).first()
        start, as_of = start or seen["start"], as_of or seen["as_of"]
    cases = (
        retry_candidates(listing_pages, case_pages)
        .select("case_number", "reason")
        .join(open_cases(store), "case_number", "full")
        .select(F.coalesce("reason", F.lit("open")).alias("reason"), "case_number")
    )
    columns = ["reason", "court_code", "window_start", "window_end", "case_number"]
    if start is None or as_of is None:  # nothing was ever searched
        windows = evictions.select("court_code", "window_start", "window_end")
    else:
        windows = unsearched_windows(evictions, start, as_of)
    windows = windows.withColumn("reason", F.lit("not_searched"))
    return windows.unionByName(cases, allowMissingColumns=True).select(*columns)


# ---------------------------------------------------------------- reference SQL

#: DuckDB statement that lists every date of every court and keeps those without a search.
PLAN_FETCHES_SQL = f"""
WITH {SQL_TYPED_STORE},
evictions AS (SELECT * FROM listing_pages WHERE class_code = '{schema.EVICTION_CLASS}'),
span AS (SELECT min(window_start) AS first_day, CAST(max(timezone('UTC', fetched_at)) AS DATE) AS last_day FROM evictions),
days AS (
    SELECT court_code, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT court_code FROM evictions), span),
missing AS (
    SELECT court_code, day, day - CAST(row_number() OVER (PARTITION BY court_code ORDER BY day) AS INTEGER) AS run
    FROM days d
    WHERE NOT EXISTS (
        SELECT 1 FROM evictions e WHERE e.court_code = d.court_code AND d.day BETWEEN e.window_start AND e.window_end)),
cut AS (
    SELECT *, (row_number() OVER (PARTITION BY court_code, run ORDER BY day) - 1) // {schema.MAX_PERIOD + 1} AS part FROM missing),
retries AS ({RETRY_CANDIDATES_SQL})
SELECT 'not_searched' AS reason, court_code, min(day) AS window_start, max(day) AS window_end, NULL AS case_number
FROM cut GROUP BY court_code, run, part
UNION ALL SELECT reason, NULL, NULL, NULL, case_number FROM retries
UNION ALL
SELECT DISTINCT 'open', NULL, NULL, NULL, case_number FROM typed
WHERE disposition IS NULL AND case_number IS NOT NULL AND case_number NOT IN (SELECT case_number FROM retries)
"""
