"""Date parsing and formatting used by the case pages, the store and run requests.

ANSI mode is on in Spark 4, so every parse goes through ``try_to_date`` behind
a shape check: a malformed or impossible value gives null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for a filing date shown on a case page.
SLASHED_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_DATE_PREFIX = r"^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$"
# A stored date: yyyy-MM-dd, optionally followed by a time of day.
STORE_DATE = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$"
COMPACT_DATE = r"^\d{8}$"
# A disposition that starts with its date: "06/27/2022 - DISMISSED".
DISPOSITION_WITH_DATE = r"(?s)^(\d{1,2}/\d{1,2}/\d{4})\s*-\s*(.*)$"


def parse_compact_date(s: Column) -> Column:
    """Parse a typed ``MMddyyyy`` bound; null when malformed or not a real date."""
    return F.when(s.rlike(COMPACT_DATE), F.try_to_date(s, "MMddyyyy"))


def parse_filed_date(s: Column) -> Column:
    """Parse a filing date shown as ``M/d/yyyy`` or ISO ``yyyy-MM-dd`` (time dropped)."""
    slashed = F.when(s.rlike(SLASHED_DATE), F.try_to_date(s, "M/d/yyyy"))
    iso = F.when(
        s.rlike(ISO_DATE_PREFIX),
        F.try_to_date(F.regexp_extract(s, ISO_DATE_PREFIX, 1), "yyyy-MM-dd"),
    )
    return F.coalesce(slashed, iso)


def parse_store_date(s: Column) -> Column:
    """Parse a stored ``yyyy-MM-dd`` date, optionally followed by a time; else null."""
    return F.when(
        s.rlike(STORE_DATE),
        F.try_to_date(F.regexp_extract(s, STORE_DATE, 1), "yyyy-MM-dd"),
    )


def split_disposition(s: Column) -> tuple[Column, Column]:
    """Split ``M/d/yyyy - outcome`` into (date, outcome).

    Without a leading date the date is null and the outcome is the whole text.
    """
    dated = s.rlike(DISPOSITION_WITH_DATE)
    day = F.when(
        dated, F.try_to_date(F.regexp_extract(s, DISPOSITION_WITH_DATE, 1), "M/d/yyyy")
    )
    outcome = F.when(dated, F.regexp_extract(s, DISPOSITION_WITH_DATE, 2)).otherwise(s)
    return day, outcome


def compact(d: Column) -> Column:
    """Format a date as ``MMddyyyy``, the form the search page takes."""
    return F.date_format(d, "MMddyyyy")


def slashed(d: Column) -> Column:
    """Format a date as ``MM/dd/yyyy``, the form the search page shows."""
    return F.date_format(d, "MM/dd/yyyy")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")
