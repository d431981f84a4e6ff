"""Incremental update: extend the store with cases filed after its latest filing date.

The range is resolved on the driver from one scalar aggregate (the store's
high-water mark), so its bounds reach the listing scan as literal filters.
No case rows are collected.  The new rows are a backfill over that range,
appended by column name; with ``skip_existing`` cases the store already holds
are left out, which makes a replayed run add nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.operators.ranges import RangeError, resolve_run
from docketflow.operators.store import append_cases, high_water_date, read_case_store
from docketflow.plans.backfill import backfill_outcomes, cases_of, issues_of
from docketflow.plans.refresh import refresh_open_cases
from docketflow.sources import store_csv


@dataclass
class RunResult:
    """What one run produced: the new store contents, its issues and its range."""

    store: DataFrame
    issues: DataFrame
    added: DataFrame
    range: tuple[dt.date, dt.date] | None


def empty_issues(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schema.ISSUES)


def incremental_update(
    store: DataFrame,
    listing_pages: DataFrame,
    case_pages: DataFrame,
    as_of: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    skip_existing: bool = False,
) -> RunResult:
    """Stored rows followed by the cases of the resolved range.

    An empty derived range adds nothing; an invalid explicit range raises
    ``RangeError`` before any page is read.
    """
    rng = resolve_run(high_water_date(store), as_of, start, end)
    spark = store.sparkSession
    if rng is None:
        added = spark.createDataFrame([], schema.CASES)
        return RunResult(store.select(*schema.CASE_COLUMNS), empty_issues(spark), added, None)
    outcomes = backfill_outcomes(listing_pages, case_pages, rng[0], rng[1], as_of)
    added = cases_of(outcomes)
    return RunResult(append_cases(store, added, skip_existing), issues_of(outcomes), added, rng)


def update_store(
    spark: SparkSession,
    store_path: str,
    listing_pages: DataFrame,
    case_pages: DataFrame,
    as_of: dt.date,
    issues_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    skip_existing: bool = False,
) -> RunResult:
    """Read the CSV store, extend it, write the run's issues and replace the store.

    The backfill outcome is checkpointed once (to ``spark.checkpoint.dir``) and
    feeds both the issues file and the new store, so pages are parsed once and
    a lost executor never forces the whole parse to run again.  The returned
    store is the new one, read back.
    """
    store = read_case_store(store_csv.read_store_text(spark, store_path))
    rng = resolve_run(high_water_date(store), as_of, start, end)
    if rng is None:
        return RunResult(store, empty_issues(spark), spark.createDataFrame([], schema.CASES), None)
    outcomes = backfill_outcomes(listing_pages, case_pages, rng[0], rng[1], as_of).checkpoint()
    store_csv.write_issues(issues_of(outcomes), issues_dir, rng[0], rng[1])
    added = cases_of(outcomes)
    new_store = append_cases(store, added, skip_existing)
    store_csv.replace_store(spark, new_store, store_path)
    new_store = read_case_store(store_csv.read_store_text(spark, store_path))
    return RunResult(new_store, issues_of(outcomes), added, rng)


def update_and_refresh_store(
    spark: SparkSession,
    store_path: str,
    listing_pages: DataFrame,
    case_pages: DataFrame,
    as_of: dt.date,
    issues_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> RunResult:
    """The whole update of a store in one commit: refresh its open cases and add newly filed ones.

    Which cases are open and where the range starts are both taken from the store as the run found it, so a
    case added by this run is not refreshed by it.  An invalid explicit range raises ``RangeError`` before
    anything is read or written; an empty derived range adds nothing, and open cases are still refreshed.
    The run's issues are written apart before the commit.  Readers see the old store until then, and the
    refreshed and extended one from then on.
    """
    store = read_case_store(store_csv.read_store_text(spark, store_path))
    rng = resolve_run(high_water_date(store), as_of, start, end)
    refreshed = refresh_open_cases(store, case_pages, as_of)
    added, issues = spark.createDataFrame([], schema.CASES), empty_issues(spark)
    if rng is not None:
        outcomes = backfill_outcomes(listing_pages, case_pages, rng[0], rng[1], as_of).checkpoint()
        added, issues = cases_of(outcomes), issues_of(outcomes)
        store_csv.write_issues(issues, issues_dir, rng[0], rng[1])
    store_csv.replace_store(spark, append_cases(refreshed, added), store_path)
    return RunResult(read_case_store(store_csv.read_store_text(spark, store_path)), issues, added, rng)


# ------------------------------------------------------------------ replay


def listed_outcomes(listing_pages: DataFrame, case_pages: DataFrame, class_code: str) -> DataFrame:
    """Every linked case of a class with its newest-page outcome and the windows listing it.

    One compact row per listed case: ``listed_case``, ``reason``,
    ``page_filed_date`` and ``windows`` (the distinct search windows of the
    newest listing captures that link it; a handful at most, since windows
    do not overlap).  Any backfill range's counts are then one filter and one
    aggregate over it, with no further shuffle of case rows.
    """
    from docketflow.operators.listing import linked_cases
    from docketflow.plans.backfill import newest_page_records

    listed = (
        linked_cases(listing_pages, class_code)
        .groupBy(F.col("case_number").alias("listed_case"))
        .agg(F.collect_set(F.struct("window_start", "window_end")).alias("windows"))
    )
    pages = newest_page_records(case_pages, None).select(
        F.col("request_case_number").alias("listed_case"),
        F.col("page_id"),
        F.col("reason"),
        F.col("page_filed_date"),
    )
    joined = listed.join(pages, "listed_case", "left")
    reason = F.when(F.col("page_id").isNull(), F.lit("page_missing")).otherwise(F.col("reason"))
    return joined.select("listed_case", "windows", reason.alias("reason"), "page_filed_date")


def range_counts(outcomes: DataFrame, start: dt.date, end: dt.date) -> tuple[int, int, dt.date | None]:
    """(records, issues, latest record filing date) of a backfill over [start, end]."""
    overlaps = F.exists(
        "windows", lambda w: (w["window_start"] <= F.lit(end)) & (w["window_end"] >= F.lit(start))
    )
    in_range = outcomes.where(
        overlaps
        & (
            F.col("page_filed_date").isNull()
            | F.col("page_filed_date").between(F.lit(start), F.lit(end))
        )
    )
    row = in_range.agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("records"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("issues"),
        F.max(F.when(F.col("reason").isNull(), F.col("page_filed_date"))).alias("latest"),
    ).first()
    return row["records"], row["issues"], row["latest"]


def replay_runs(
    spark: SparkSession,
    requests: list[dict],
    store: DataFrame,
    listing_pages: DataFrame,
    case_pages: DataFrame,
    class_code: str = schema.EVICTION_CLASS,
) -> DataFrame:
    """Apply requested runs in order, each on the store the previous one left.

    A run without ``skip_existing`` appends exactly the records of its range,
    so the store after each run is known from two numbers: its row count and
    its high-water mark.  Pages are parsed once into a checkpointed outcome
    table (one compact row per listed case), kept in memory while the runs
    last; each run is then one aggregate over it.  The request list is the
    small control table of runs, not data.
    """
    from docketflow.operators.ranges import parse_compact

    outcomes = listed_outcomes(listing_pages, case_pages, class_code).checkpoint().cache()
    summary = store.agg(F.count("*").alias("n"), F.max("filed_date").alias("hw")).first()
    store_rows, high_water = summary["n"], summary["hw"]
    report = []
    for req in sorted(requests, key=lambda r: r["request_id"]):
        start = parse_compact(req["start_arg"])
        end = parse_compact(req["end_arg"])
        bad = (req["start_arg"] is not None and start is None) or (
            req["end_arg"] is not None and end is None
        )
        added = issues = 0
        if bad:
            status = "invalid"
        else:
            try:
                rng = resolve_run(high_water, req["as_of"], start, end)
                status = "run" if rng else "empty"
            except RangeError:
                status, rng = "invalid", None
            if rng:
                added, issues, latest = range_counts(outcomes, *rng)
                store_rows += added
                if latest is not None and (high_water is None or latest > high_water):
                    high_water = latest
        report.append((req["request_id"], status, added, issues, store_rows))
    outcomes.unpersist()
    return spark.createDataFrame(
        report, "request_id bigint, status string, rows_added bigint, issues bigint, store_rows bigint"
    )
