"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Every job reads the Parquet tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table) and returns a DataFrame.  Jobs that write (the
store, issues, streams) write under a fresh folder of this run inside
``spark.checkpoint.dir`` and return what they wrote, read back.

Date parameters default to the whole captured history: ``start`` is the
first searched date of the class, ``end`` the last one, and ``as_of`` (the run
date) the day of the newest capture.  Pass explicit values to run a range.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.functions.dates import parse_filed_date as parse_filed_text
from docketflow.functions.dates import utc_date
from docketflow.operators import case_pages as cp
from docketflow.operators import listing, ranges, store
from docketflow.plans import backfill as bf
from docketflow.plans import incremental as inc
from docketflow.plans import refresh as rf
from docketflow.plans import fetching, history, names, published, reports, research, validation
from docketflow.session import checkpoint_dir, run_dir, stored
from docketflow.sources import store_csv, tables
from docketflow.streaming import jobs as streams

ASSIGN_ORIGIN = dt.date(2019, 1, 1)


@dataclass(frozen=True)
class RunDates:
    start: dt.date
    end: dt.date
    as_of: dt.date


def run_dates(
    spark: SparkSession, tables_dir: str, class_code: str | None = schema.EVICTION_CLASS
) -> RunDates:
    """Default range and run date from the captures (two metadata-only aggregates)."""
    pages = tables.listing_pages(spark, tables_dir)
    if class_code is not None:
        pages = pages.where(F.col("class_code") == F.lit(class_code))
    span = pages.agg(
        F.min("window_start").alias("start"),
        F.max("window_end").alias("end"),
        F.max(utc_date(F.col("fetched_at"))).alias("seen"),
    ).first()
    seen = tables.case_pages(spark, tables_dir).agg(
        F.max(utc_date(F.col("fetched_at"))).alias("seen")
    ).first()["seen"]
    as_of = max(d for d in (span["end"], span["seen"], seen) if d is not None)
    return RunDates(span["start"], span["end"], as_of)


def _dates(spark, tables_dir, start, end, as_of, class_code=schema.EVICTION_CLASS) -> RunDates:
    if start is not None and end is not None and as_of is not None:
        return RunDates(start, end, as_of)
    d = run_dates(spark, tables_dir, class_code)
    return RunDates(start or d.start, end or d.end, as_of or d.as_of)


def _as_of(spark, tables_dir, as_of) -> dt.date:
    return as_of or run_dates(spark, tables_dir).as_of


def _store(spark, tables_dir) -> DataFrame:
    return store.read_case_store(tables.raw_store(spark, tables_dir))


def _pages(spark, tables_dir):
    return tables.listing_pages(spark, tables_dir), tables.case_pages(spark, tables_dir)


def _facts(spark, tables_dir) -> DataFrame:
    return cp.distinct_pages(cp.page_facts(tables.case_pages(spark, tables_dir)))


# ------------------------------------------------------------------ listing pages


def listing_case_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case row of every captured listing page."""
    return listing.listing_case_numbers(tables.listing_pages(spark, tables_dir))


def listing_summary_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows that link to a case summary."""
    return listing.listing_summary_links(tables.listing_pages(spark, tables_dir))


def latest_listing_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest capture of each searched court, class and window."""
    return listing.latest_listing_capture(tables.listing_pages(spark, tables_dir))


def filings_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eviction filings listed and linked per court and window."""
    return listing.filings_per_window(tables.listing_pages(spark, tables_dir))


def late_listed_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases published in a window after it was first searched."""
    return listing.late_listed_cases(tables.listing_pages(spark, tables_dir))


def capture_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from filing to the first capture that lists a case, per court and filing month."""
    return listing.capture_latency(tables.listing_pages(spark, tables_dir))


def filter_classification(
    spark: SparkSession, tables_dir: str, code: str = schema.EVICTION_CLASS
) -> DataFrame:
    """Listing pages of one case class (metadata columns)."""
    pages = tables.listing_pages(spark, tables_dir)
    return listing.filter_classification(pages, code).drop("html")


# ------------------------------------------------------------------ case pages


def summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of each summary-table row of every captured case page."""
    facts = _facts(spark, tables_dir)
    return facts.select(
        "page_id", F.col("request_case_number").alias("case_number"), F.inline("summary")
    ).select("page_id", "case_number", F.col("pos").cast("int"), "text")


def party_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every party-table row, with all its cells, of every captured case page."""
    facts = _facts(spark, tables_dir)
    return facts.select(
        "page_id", F.col("request_case_number").alias("case_number"), F.inline("parties")
    ).select(
        "page_id",
        "case_number",
        F.col("pos").cast("int"),
        "name",
        "address",
        "role",
        "attorney",
        F.col("n_cells").cast("int"),
    )


def parse_summary_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows split into upper-cased label and value."""
    facts = _facts(spark, tables_dir)
    return facts.select(
        "page_id", F.col("request_case_number").alias("case_number"), F.inline("summary")
    ).select("page_id", "case_number", F.col("pos").cast("int"), "label", "value", "ok")


def pivot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight summary fields of each case page."""
    facts = _facts(spark, tables_dir).where(F.size("summary") > 0)
    return facts.select("page_id", "request_case_number", *cp.pivot_columns())


def primary_plaintiff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plaintiff of each case page with a party table."""
    facts = _facts(spark, tables_dir).where("has_parties")
    return facts.select("page_id", *cp.primary_party(cp.plaintiff_rows(), "plaintiff"))


def primary_defendant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The defendant of each case page with a party table."""
    facts = _facts(spark, tables_dir).where("has_parties")
    return facts.select("page_id", *cp.primary_party(cp.defendant_rows(), "defendant"))


def classify_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of each party row and whether it is the primary party of its page."""
    facts = _facts(spark, tables_dir).select(
        "page_id",
        "parties",
        cp.first_defendant_pos().alias("_first_d"),
        F.try_element_at(cp.plaintiff_rows(), F.lit(-1))["pos"].alias("_p_pos"),
        F.try_element_at(cp.defendant_rows(), F.lit(-1))["pos"].alias("_d_pos"),
    )
    rows = facts.select("page_id", "_p_pos", "_d_pos", F.inline("parties")).where("n_cells >= 3")
    side = cp.party_side(F.col("role"))
    primary = F.coalesce(
        ((side == "plaintiff") & (F.col("pos") == F.col("_p_pos")))
        | ((side == "defendant") & (F.col("pos") == F.col("_d_pos"))),
        F.lit(False),
    )
    return rows.select(
        "page_id", F.col("pos").cast("int"), "role", side.alias("side"), primary.alias("is_primary")
    )


def assemble_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per case page with a summary table, in store column order."""
    facts = _facts(spark, tables_dir).where("has_summary")
    cols = facts.select(
        "page_id",
        *cp.pivot_columns(),
        *cp.primary_party(cp.plaintiff_rows(), "plaintiff"),
        *cp.primary_party(cp.defendant_rows(), "defendant"),
    ).withColumn("filed_date", parse_filed_text(F.col("filed_date_text")))
    return cols.select("page_id", *[c for c in schema.CASE_COLUMNS if c != "last_updated"])


def parse_filed_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filing date of each case page, parsed, with its state (ok, blank or bad)."""
    facts = _facts(spark, tables_dir).where(F.size("summary") > 0)
    text = cp.summary_value("FILED DATE")
    parsed = parse_filed_text(text)
    return facts.select(
        "page_id",
        text.alias("filed_date_text"),
        parsed.alias("filed_date"),
        cp.filed_date_state(text, parsed).alias("state"),
    )


def parse_case_pages(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Every captured case page as a record or a failure reason."""
    as_of = _as_of(spark, tables_dir, as_of)
    return cp.page_records(_facts(spark, tables_dir), as_of).drop("fetch_status", "page_filed_date")


def latest_case_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest capture of each case number."""
    return reports.latest_case_capture(tables.case_pages(spark, tables_dir))


def case_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each captured case record, with the span in which it was current."""
    checkpoint_dir(spark)
    return history.case_versions(tables.case_pages(spark, tables_dir))


def party_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every party of each case, from its newest usable page."""
    return reports.party_roster(tables.case_pages(spark, tables_dir))


def disposition_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures at which a case's disposition changed."""
    return reports.disposition_history(tables.case_pages(spark, tables_dir))


def approx_distinct_captured_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cases captured per month."""
    return reports.approx_distinct_captured_cases(tables.case_pages(spark, tables_dir))


# ------------------------------------------------------------------ backfill


def _outcomes(spark, tables_dir, start, end, as_of, class_code=schema.EVICTION_CLASS):
    d = _dates(spark, tables_dir, start, end, as_of, class_code)
    lp, pages = _pages(spark, tables_dir)
    return bf.backfill_outcomes(lp, pages, d.start, d.end, d.as_of, class_code), d


def backfill_cases(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Case records of the listed eviction cases filed in a range."""
    return bf.cases_of(_outcomes(spark, tables_dir, start, end, as_of)[0])


def backfill_issues(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Listed cases of a backfill that gave no record, with the reason."""
    return bf.issues_of(_outcomes(spark, tables_dir, start, end, as_of)[0])


def issue_reasons_by_month(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Backfill issues per reason and month of the newest capture."""
    issues = backfill_issues(spark, tables_dir, start, end)
    return reports.issue_reasons_by_month(issues, tables.case_pages(spark, tables_dir))


def open_cases_with_parties(
    spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None
) -> DataFrame:
    """Backfilled eviction cases still open, with their parties."""
    cases = backfill_cases(spark, tables_dir, start, end, as_of)
    return cases.where(F.col("disposition").isNull()).select(
        "case_number",
        "filed_date",
        "plaintiff_name",
        "plaintiff_attorney",
        "defendant_name",
        "defendant_address",
        "defendant_attorney",
    )


def capture_coverage(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Records and failures of a backfill per court, window and reason."""
    return reports.capture_coverage(_outcomes(spark, tables_dir, start, end, as_of)[0])


def listing_order(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Backfilled records numbered in listing order."""
    return reports.listing_order(_outcomes(spark, tables_dir, start, end, as_of)[0])


def union_periods(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Backfills of each search window of a range, stacked."""
    d = _dates(spark, tables_dir, start, end, as_of)
    lp, pages = _pages(spark, tables_dir)
    return reports.union_periods(lp, pages, d.start, d.end, d.as_of)


def filter_filed_range(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Parsed pages linked from windows overlapping a range and filed in it."""
    d = _dates(spark, tables_dir, start, end, as_of, class_code=None)
    lp, pages = _pages(spark, tables_dir)
    return reports.filter_filed_range(lp, pages, d.start, d.end, d.as_of)


def backfill_all_classes(
    spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None
) -> DataFrame:
    """Case records of every case class of the search form.

    The outcomes of all classes come from one plan, checkpointed once; the
    failed cases are written apart as issues, one folder per class
    (``class_code=<code>``) under this run's folder, and the records are
    returned.
    """
    d = _dates(spark, tables_dir, start, end, as_of, class_code=None)
    lp, pages = _pages(spark, tables_dir)
    classes = tables.case_classes(spark, tables_dir).select("class_code")
    listed = bf.listed_cases(lp, d.start, d.end, class_code=None).join(
        classes, "class_code", "left_semi"
    )
    checkpoint_dir(spark)
    outcomes = bf.backfill_outcomes(lp, pages, d.start, d.end, d.as_of, None, listed=listed).checkpoint()
    issues = outcomes.where(F.col("reason").isNotNull()).select(
        "class_code", F.col("listed_case").alias("case_id"), "reason"
    )
    store_csv.write_class_issues(issues, run_dir(spark, "backfill_all_classes"), d.start, d.end)
    return outcomes.where(F.col("reason").isNull()).select("class_code", *schema.CASE_COLUMNS)


def retry_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked eviction cases to fetch again (missing or failed newest capture)."""
    lp, pages = _pages(spark, tables_dir)
    return reports.retry_candidates(lp, pages)


def plan_fetches(spark: SparkSession, tables_dir: str, start=None, as_of=None) -> DataFrame:
    """Everything the next run must fetch: unsearched dates, failed pages and open cases."""
    lp, pages = _pages(spark, tables_dir)
    return fetching.plan_fetches(_store(spark, tables_dir), lp, pages, start, as_of)


def attach_case_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked listing rows with the newest page of their case."""
    lp, pages = _pages(spark, tables_dir)
    return reports.attach_case_pages(lp, pages)


# ------------------------------------------------------------------ store


def read_case_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case store with its two date columns parsed."""
    return _store(spark, tables_dir)


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store with blank text values nulled."""
    return store.blank_to_null(_store(spark, tables_dir))


def open_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cases with no disposition yet."""
    return store.open_cases(_store(spark, tables_dir))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest filing date held in the store."""
    return store.high_water_mark(_store(spark, tables_dir))


def split_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dispositions split into date and outcome."""
    return store.split_dispositions(_store(spark, tables_dir))


def dedupe_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored case, the one updated last."""
    return store.dedupe_store(_store(spark, tables_dir))


def store_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case numbers stored more than once."""
    return store.store_duplicates(_store(spark, tables_dir))


def validate_case_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw store row with the reason to set it aside, if any.

    The usable rows and the rows set aside are written apart under this run's folder.
    """
    validated = store.validate_case_store(tables.raw_store(spark, tables_dir))
    validation.write_apart(validated, run_dir(spark, "validate_case_store"))
    return validated.select("case_number", "case_id", "reason")


def assign_windows(spark: SparkSession, tables_dir: str, origin: dt.date = ASSIGN_ORIGIN) -> DataFrame:
    """Stored cases paired with their eight-day search window."""
    return store.assign_windows(_store(spark, tables_dir), origin)


def disposition_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided stored cases by outcome and month."""
    return store.disposition_outcomes(_store(spark, tables_dir))


def landlord_filing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cases per plaintiff and filing year."""
    return store.landlord_filing_counts(_store(spark, tables_dir))


def representation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cases per court and filing year with attorney counts and shares."""
    return store.representation_rates(_store(spark, tables_dir))


def judge_caseload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cases per judge and filing year, decided and still open."""
    return store.judge_caseload(_store(spark, tables_dir))


def approx_days_to_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of days from filing to disposition per court."""
    return store.approx_days_to_disposition(_store(spark, tables_dir))


def publish_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean case table, and the unusable store rows apart with their reasons; the table read back."""
    folder, raw = run_dir(spark, "publish_cases"), tables.raw_store(spark, tables_dir)
    validation.write_set_aside(store.validate_case_store(raw), folder)
    published.publish_cases(raw).write.parquet(f"{folder}/cases")
    return spark.read.parquet(f"{folder}/cases")


def _published(spark, tables_dir) -> DataFrame:
    return published.publish_cases(tables.raw_store(spark, tables_dir))


def filings_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eviction cases per ZIP code of the tenant and filing month."""
    return published.filings_by_zip(_published(spark, tables_dir))


def open_case_age(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open stored cases per court and age in bands of 30 days."""
    return published.open_case_age(_store(spark, tables_dir), as_of)


def time_to_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cases still open after so many days, per court."""
    return published.time_to_disposition(_published(spark, tables_dir))


def serial_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated filings of one landlord against one tenant."""
    return published.serial_filings(_published(spark, tables_dir))


def landlord_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plaintiff names linked by shared addresses."""
    checkpoint_dir(spark)
    return published.landlord_networks(_published(spark, tables_dir))


def export_store_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store as CSV with its original headers and read it back."""
    path = f"{run_dir(spark, 'export_store_csv')}/store"
    store_csv.write_store_csv(_store(spark, tables_dir), path)
    return store.read_case_store(store_csv.read_store_text(spark, path))


def landlord_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plaintiff names that are probably one landlord, spelled differently."""
    checkpoint_dir(spark)
    return names.landlord_name_variants(_published(spark, tables_dir))


def release_public_cases(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Write case data that does not reveal tenants, apart from the store; the released table read back."""
    return stored(research.release_public_cases(_published(spark, tables_dir), k), "release_public_cases")


def attorney_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios of a judgment for the landlord, by lawyers, courts and filing years."""
    checkpoint_dir(spark)
    return research.attorney_effect(_published(spark, tables_dir))


# ------------------------------------------------------------------ ranges


def _requests(spark, tables_dir) -> DataFrame:
    hw = store.high_water_date(_store(spark, tables_dir))
    return ranges.validate_requests(
        ranges.resolve_requests(tables.run_requests(spark, tables_dir), hw)
    )


def parse_compact_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed MMddyyyy bounds of each run request, parsed."""
    from docketflow.functions.dates import parse_compact_date as parse

    req = tables.run_requests(spark, tables_dir)
    return req.select(
        "request_id",
        parse(F.col("start_arg")).alias("start_date"),
        parse(F.col("end_arg")).alias("end_date"),
    )


def resolve_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range each run request would use, defaults applied."""
    return _requests(spark, tables_dir).select("request_id", "range_start", "range_end", "start_derived")


def validate_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range check of each run request."""
    return _requests(spark, tables_dir).select("request_id", "range_start", "range_end", "error")


def date_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search windows of each valid run request."""
    valid = _requests(spark, tables_dir).where(F.col("error").isNull())
    return ranges.date_windows(valid.select("request_id", "range_start", "range_end"))


def batch_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loop bound and true window count of each valid run request."""
    return ranges.batch_count(_requests(spark, tables_dir).where(F.col("error").isNull()))


def format_window_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-window bounds in the site's two date formats."""
    return ranges.format_window_dates(date_windows(spark, tables_dir))


def resolve_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, status and window count of each run request."""
    req = _requests(spark, tables_dir)
    status = ranges.run_status(F.col("error"), F.col("start_derived"))
    return req.select(
        "request_id",
        "range_start",
        "range_end",
        status.alias("status"),
        F.when(status == "run", ranges.window_count(F.col("range_start"), F.col("range_end")))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("window_count"),
    )


# ------------------------------------------------------------------ store runs


def _seed_store(spark, tables_dir, name) -> tuple[str, str]:
    """Copy the given store into a CSV store of this run; returns (run folder, store path)."""
    folder = run_dir(spark, name)
    path = f"{folder}/store"
    store_csv.write_store_csv(_store(spark, tables_dir), path)
    return folder, path


def _read_back(spark, path) -> DataFrame:
    return store.read_case_store(store_csv.read_store_text(spark, path))


def incremental_update(
    spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None, skip_existing=False
) -> DataFrame:
    """Extend the store past its latest filing date, write issues, replace the store."""
    as_of = _as_of(spark, tables_dir, as_of)
    folder, path = _seed_store(spark, tables_dir, "incremental_update")
    lp, pages = _pages(spark, tables_dir)
    checkpoint_dir(spark)
    inc.update_store(spark, path, lp, pages, as_of, f"{folder}/issues", start, end, skip_existing)
    return _read_back(spark, path)


def update_and_refresh_store(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    """The whole store update in one commit: open cases refreshed, new ones added; the store read back.

    ``as_of`` defaults to the day of the newest eviction listing capture.
    """
    lp, pages = _pages(spark, tables_dir)
    if as_of is None:
        seen = lp.where(F.col("class_code") == F.lit(schema.EVICTION_CLASS)).agg(F.max(utc_date(F.col("fetched_at"))))
        as_of = seen.first()[0]
    folder, path = _seed_store(spark, tables_dir, "update_and_refresh_store")
    checkpoint_dir(spark)
    return inc.update_and_refresh_store(spark, path, lp, pages, as_of, f"{folder}/issues", start, end).store


def rebuild_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a store from all captures and its own rows, in one commit; the new store read back.

    Stored rows that cannot be used are written apart with their reasons first.
    """
    folder, path = _seed_store(spark, tables_dir, "rebuild_store")
    raw = tables.raw_store(spark, tables_dir)
    validation.write_set_aside(store.validate_case_store(raw), folder)
    store_csv.replace_store(spark, history.rebuild_store(raw, *_pages(spark, tables_dir)), path)
    return _read_back(spark, path)


def replace_store(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Replace a store with its incremental update; the result read back."""
    return incremental_update(spark, tables_dir, as_of)


def incremental_issues(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    """Issues of an incremental update (none when the store is current)."""
    as_of = _as_of(spark, tables_dir, as_of)
    lp, pages = _pages(spark, tables_dir)
    return inc.incremental_update(_store(spark, tables_dir), lp, pages, as_of, start, end).issues


def append_cases(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Stored rows followed by a backfill's records, duplicates kept."""
    new = backfill_cases(spark, tables_dir, start, end, as_of)
    return store.append_cases(_store(spark, tables_dir), new)


def append_new_cases_only(
    spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None
) -> DataFrame:
    """Stored rows followed by the backfilled cases the store does not hold."""
    new = backfill_cases(spark, tables_dir, start, end, as_of)
    return store.append_cases(_store(spark, tables_dir), new, skip_existing=True)


def missed_by_high_water_mark(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Parsed eviction cases at or before the store's latest date that it lacks.

    An ``as_of`` before that date raises ``RangeError``, as a backfill does.
    """
    cases = _store(spark, tables_dir)
    hw = store.high_water_date(cases)
    d = run_dates(spark, tables_dir)
    if hw is None or hw < d.start:
        return spark.createDataFrame([], "case_number string, filed_date date")
    lp, pages = _pages(spark, tables_dir)
    new = bf.cases_of(bf.backfill_outcomes(lp, pages, d.start, hw, as_of or max(d.as_of, hw)))
    stored = cases.where(F.col("case_number").isNotNull()).select("case_number")
    return new.join(stored, "case_number", "left_anti").select("case_number", "filed_date")


def create_store(
    spark: SparkSession, tables_dir: str, start_arg: str | None = None, end_arg: str | None = None, as_of=None
) -> DataFrame:
    """The ``store start end`` entry point: a new CSV store and an issues file for a range."""
    d = run_dates(spark, tables_dir)
    start_arg = start_arg or f"{d.start:%m%d%Y}"
    end_arg = end_arg or f"{d.end:%m%d%Y}"
    as_of = as_of or d.as_of
    start, end = ranges.parse_compact(start_arg), ranges.parse_compact(end_arg)
    ranges.check_range(start, end, as_of)
    folder = run_dir(spark, "create_store")
    lp, pages = _pages(spark, tables_dir)
    checkpoint_dir(spark)
    outcomes = bf.backfill_outcomes(lp, pages, start, end, as_of).checkpoint()
    store_csv.write_store_csv(bf.cases_of(outcomes), f"{folder}/store")
    store_csv.write_issues(bf.issues_of(outcomes), f"{folder}/issues", start, end)
    return _read_back(spark, f"{folder}/store")


def export_issues(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Write a backfill's issues under a name holding its range; read them back."""
    outcomes, d = _outcomes(spark, tables_dir, start, end, as_of)
    folder = run_dir(spark, "export_issues")
    location = store_csv.write_issues(bf.issues_of(outcomes), folder, d.start, d.end)
    return store_csv.read_issues(spark, location)


def replay_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the requested runs in order and report what each added."""
    checkpoint_dir(spark)
    requests = [r.asDict() for r in tables.run_requests(spark, tables_dir).collect()]
    lp, pages = _pages(spark, tables_dir)
    return inc.replay_runs(spark, requests, _store(spark, tables_dir), lp, pages)


# ------------------------------------------------------------------ refresh


def lookup_open_case_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured pages of stored open cases."""
    return rf.lookup_open_case_pages(tables.case_pages(spark, tables_dir), _store(spark, tables_dir))


def extract_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disposition shown on the newest page of each open case."""
    return rf.extract_disposition(tables.case_pages(spark, tables_dir), _store(spark, tables_dir))


def refresh_open_cases(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Refresh open cases from their newest pages and replace the store; the new store read back."""
    as_of = _as_of(spark, tables_dir, as_of)
    _, path = _seed_store(spark, tables_dir, "refresh_open_cases")
    pages = tables.case_pages(spark, tables_dir)
    store_csv.replace_store(spark, rf.refresh_open_cases(_read_back(spark, path), pages, as_of), path)
    return _read_back(spark, path)


def apply_dispositions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Found dispositions set on every stored row of their case, checked cases stamped."""
    as_of = _as_of(spark, tables_dir, as_of)
    return rf.refresh_open_cases(_store(spark, tables_dir), tables.case_pages(spark, tables_dir), as_of)


def stale_dispositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cases whose newest page shows another disposition."""
    return rf.stale_dispositions(_store(spark, tables_dir), tables.case_pages(spark, tables_dir))


# ------------------------------------------------------------------ streams


def stream_parse_case_pages(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Parse the case pages as a stream; the parsed table read back."""
    as_of = _as_of(spark, tables_dir, as_of)
    folder = run_dir(spark, "stream_parse_case_pages")
    q = streams.parse_case_pages_stream(
        spark, tables.table_path(tables_dir, "case_pages"), f"{folder}/parsed", f"{folder}/checkpoint", as_of
    )
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/parsed").select(
        "page_id", "request_case_number", "fetched_at", "reason", "case_number", "filed_date", "disposition"
    )


def stream_ingest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Ingest the listing pages as a stream into a copy of the store; the store read back."""
    as_of = _as_of(spark, tables_dir, as_of)
    folder, path = _seed_store(spark, tables_dir, "stream_ingest")
    q = streams.ingest_listing_stream(
        spark,
        tables.table_path(tables_dir, "listing_pages"),
        tables.case_pages(spark, tables_dir),
        path,
        f"{folder}/issues",
        f"{folder}/checkpoint",
        as_of,
    )
    q.awaitTermination()
    return _read_back(spark, path)


def stream_refresh_dispositions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Refresh open cases from case pages read as a stream; the refreshed store read back."""
    as_of = _as_of(spark, tables_dir, as_of)
    folder = run_dir(spark, "stream_refresh_dispositions")
    start = _store(spark, tables_dir)
    store_csv.replace_store(spark, start, f"{folder}/store")
    q = streams.refresh_stream(
        spark,
        tables.table_path(tables_dir, "case_pages"),
        start,
        f"{folder}/store",
        f"{folder}/checkpoint",
        as_of,
    )
    q.awaitTermination()
    return _read_back(spark, f"{folder}/store")
