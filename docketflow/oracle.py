"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each statement reads the input tables as views named after them
(``listing_pages``, ``case_pages``, ``case_store``, ``run_requests``,
``case_classes``).  The statements live beside the operators they describe;
this module only gathers them by job name.  Tests run both on small folders
and compare the rows.  Jobs run with their default range (the whole captured
history); jobs that write or stream are compared through what they read back.
The estimates (the ``approx_`` jobs) and the run replay, which is sequential,
have no entry.
"""

from docketflow.operators import case_pages, listing, ranges, store
from docketflow.plans import backfill, fetching, history, published, refresh, reports, research

ORACLE_SQL: dict[str, str] = {
    "read_case_store": store.READ_CASE_STORE_SQL,
    "blank_to_null": store.BLANK_TO_NULL_SQL,
    "open_cases": store.OPEN_CASES_SQL,
    "high_water_mark": store.HIGH_WATER_MARK_SQL,
    "split_disposition": store.SPLIT_DISPOSITION_SQL,
    "dedupe_store": store.DEDUPE_STORE_SQL,
    "store_duplicates": store.STORE_DUPLICATES_SQL,
    "validate_case_store": store.VALIDATE_CASE_STORE_SQL,
    "assign_windows": store.ASSIGN_WINDOWS_SQL,
    "disposition_outcomes": store.DISPOSITION_OUTCOMES_SQL,
    "landlord_filing_counts": store.LANDLORD_FILING_COUNTS_SQL,
    "representation_rates": store.REPRESENTATION_RATES_SQL,
    "judge_caseload": store.JUDGE_CASELOAD_SQL,
    "parse_compact_date": ranges.PARSE_COMPACT_DATE_SQL,
    "resolve_range": ranges.RESOLVE_RANGE_SQL,
    "validate_range": ranges.VALIDATE_RANGE_SQL,
    "date_windows": ranges.DATE_WINDOWS_SQL,
    "batch_count": ranges.BATCH_COUNT_SQL,
    "format_window_dates": ranges.FORMAT_WINDOW_DATES_SQL,
    "resolve_run_requests": ranges.RESOLVE_RUN_REQUESTS_SQL,
    "latest_case_capture": reports.LATEST_CASE_CAPTURE_SQL,
    "listing_case_numbers": listing.LISTING_CASE_NUMBERS_SQL,
    "listing_summary_links": listing.LISTING_SUMMARY_LINKS_SQL,
    "latest_listing_capture": listing.LATEST_LISTING_CAPTURE_SQL,
    "filings_per_window": listing.FILINGS_PER_WINDOW_SQL,
    "filter_classification": listing.FILTER_CLASSIFICATION_SQL,
    "late_listed_cases": listing.LATE_LISTED_CASES_SQL,
    "attach_case_pages": reports.ATTACH_CASE_PAGES_SQL,
    "retry_candidates": reports.RETRY_CANDIDATES_SQL,
    "summary_rows": case_pages.SUMMARY_ROWS_SQL,
    "party_rows": case_pages.PARTY_ROWS_SQL,
    "parse_summary_fields": case_pages.PARSE_SUMMARY_FIELDS_SQL,
    "pivot_summary": case_pages.PIVOT_SUMMARY_SQL,
    "parse_filed_date": case_pages.PARSE_FILED_DATE_SQL,
    "primary_plaintiff": case_pages.PRIMARY_PLAINTIFF_SQL,
    "primary_defendant": case_pages.PRIMARY_DEFENDANT_SQL,
    "classify_parties": case_pages.CLASSIFY_PARTIES_SQL,
    "parse_case_pages": backfill.PARSE_CASE_PAGES_SQL,
    "backfill_cases": backfill.BACKFILL_CASES_SQL,
    "backfill_issues": backfill.BACKFILL_ISSUES_SQL,
    "open_cases_with_parties": backfill.OPEN_CASES_WITH_PARTIES_SQL,
    "listing_order": backfill.LISTING_ORDER_SQL,
    "capture_coverage": backfill.CAPTURE_COVERAGE_SQL,
    "missed_by_high_water_mark": backfill.MISSED_BY_HIGH_WATER_MARK_SQL,
    "filter_filed_range": backfill.FILTER_FILED_RANGE_SQL,
    "union_periods": backfill.UNION_PERIODS_SQL,
    "assemble_cases": backfill.ASSEMBLE_CASES_SQL,
    "append_cases": backfill.APPEND_CASES_SQL,
    "append_new_cases_only": backfill.APPEND_NEW_CASES_ONLY_SQL,
    "incremental_update": backfill.INCREMENTAL_UPDATE_SQL,
    "replace_store": backfill.INCREMENTAL_UPDATE_SQL,
    "incremental_issues": backfill.INCREMENTAL_ISSUES_SQL,
    "create_store": backfill.BACKFILL_CASES_SQL,
    "backfill_all_classes": backfill.BACKFILL_ALL_CLASSES_SQL,
    "stream_parse_case_pages": backfill.STREAM_PARSE_CASE_PAGES_SQL,
    "stream_ingest": backfill.STREAM_INGEST_SQL,
    "stream_refresh_dispositions": refresh.REFRESH_OPEN_CASES_SQL,
    "export_issues": backfill.BACKFILL_ISSUES_SQL,
    "export_store_csv": store.READ_CASE_STORE_SQL,
    "party_roster": reports.PARTY_ROSTER_SQL,
    "disposition_history": reports.DISPOSITION_HISTORY_SQL,
    "lookup_open_case_pages": refresh.LOOKUP_OPEN_CASE_PAGES_SQL,
    "extract_disposition": refresh.EXTRACT_DISPOSITION_SQL,
    "refresh_open_cases": refresh.REFRESH_OPEN_CASES_SQL,
    "apply_dispositions": refresh.REFRESH_OPEN_CASES_SQL,
    "stale_dispositions": refresh.STALE_DISPOSITIONS_SQL,
    "update_and_refresh_store": refresh.UPDATE_AND_REFRESH_STORE_SQL,
    "publish_cases": published.PUBLISH_CASES_SQL,
    "filings_by_zip": published.FILINGS_BY_ZIP_SQL,
    "open_case_age": published.OPEN_CASE_AGE_SQL,
    "time_to_disposition": published.TIME_TO_DISPOSITION_SQL,
    "serial_filings": published.SERIAL_FILINGS_SQL,
    "capture_latency": listing.CAPTURE_LATENCY_SQL,
    "issue_reasons_by_month": reports.ISSUE_REASONS_BY_MONTH_SQL,
    "rebuild_store": history.REBUILD_STORE_SQL,
    "case_versions": history.CASE_VERSIONS_SQL,
    "plan_fetches": fetching.PLAN_FETCHES_SQL,
    "release_public_cases": research.RELEASE_PUBLIC_CASES_SQL,
}

# Jobs whose result is fixed only on some columns when rows tie; compare these.
TIE_FREE_COLUMNS: dict[str, list[str]] = {
    "dedupe_store": ["case_number", "last_updated"],
    "stale_dispositions": ["case_number", "page_disposition", "page_fetched_at"],
}
