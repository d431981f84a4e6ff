"""Declared schemas, column orders and fixed vocabularies of the case data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LISTING_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("court_code", StringType()),
        StructField("class_code", StringType()),
        StructField("window_start", DateType()),
        StructField("window_end", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("html", StringType()),
    ]
)

CASE_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("case_number", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("fetch_status", StringType()),
        StructField("html", StringType()),
    ]
)

RUN_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("start_arg", StringType()),
        StructField("end_arg", StringType()),
        StructField("as_of", DateType()),
    ]
)

CASE_CLASSES = StructType(
    [
        StructField("class_code", StringType()),
        StructField("description", StringType()),
        StructField("is_eviction", BooleanType()),
    ]
)

# Columns of a case record, in store order.  The two date columns are typed;
# every other value is kept as text (amounts are never parsed as numbers).
CASE_COLUMNS = [
    "case_number",
    "court",
    "case_caption",
    "judge",
    "filed_date",
    "case_type",
    "amount",
    "disposition",
    "plaintiff_name",
    "plaintiff_address",
    "defendant_attorney",
    "defendant_name",
    "defendant_address",
    "plaintiff_attorney",
    "last_updated",
]
DATE_COLUMNS = ("filed_date", "last_updated")
TEXT_COLUMNS = [c for c in CASE_COLUMNS if c not in DATE_COLUMNS]

CASES = StructType(
    [StructField(c, DateType() if c in DATE_COLUMNS else StringType()) for c in CASE_COLUMNS]
)

# The stored case table as read back from CSV: every field is text, plus the
# stray issue column an older version appended by mistake.
RAW_STORE = StructType(
    [StructField(c, StringType()) for c in CASE_COLUMNS] + [StructField("case_id", StringType())]
)

# CSV headers of the store, in the same order as CASE_COLUMNS.  The headers mix
# spaces and underscores, and each attorney header sits beside the other party.
CSV_HEADERS = [
    "CASE NUMBER",
    "COURT",
    "CASE CAPTION",
    "JUDGE",
    "FILED DATE",
    "CASE TYPE",
    "AMOUNT",
    "DISPOSITION",
    "PLAINTIFF NAME",
    "PLAINTIFF ADDRESS",
    "DEFENDANT_ATTORNEY",
    "DEFENDANT NAME",
    "DEFENDANT ADDRESS",
    "PLAINTIFF_ATTORNEY",
    "LAST_UPDATED",
]
HEADER_TO_COLUMN = dict(zip(CSV_HEADERS, CASE_COLUMNS))

# Summary-table labels (upper-cased) and the case field each one fills.
SUMMARY_LABELS = {
    "CASE NUMBER": "case_number",
    "COURT": "court",
    "CASE CAPTION": "case_caption",
    "JUDGE": "judge",
    "FILED DATE": "filed_date_text",
    "CASE TYPE": "case_type",
    "AMOUNT": "amount",
    "DISPOSITION": "disposition",
}

# Element ids of the three tables the site renders.
LISTING_TABLE_ID = "munciv_classlist_table"
SUMMARY_TABLE_ID = "case_summary_table"
PARTY_TABLE_ID = "party_info_table"

# Party role codes: the primary plaintiff, the primary defendant, and the
# capital letter that marks any defendant candidate.
PLAINTIFF_ROLE = "P 1"
DEFENDANT_ROLE = "D 1"
DEFENDANT_MARK = "D"

EVICTION_CLASS = "G"

# Search windows hold max_period + 1 dates, both ends included.
MAX_PERIOD = 7

# Failure reasons of a listed case, in the order they are tested.
REASONS = [
    "page_missing",
    "timeout",
    "bad_summary_row",
    "short_party_row",
    "no_case_number",
    "bad_filed_date",
]

ISSUES = StructType([StructField("case_id", StringType()), StructField("reason", StringType())])
