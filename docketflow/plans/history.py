"""Whole histories: every version of each captured case, and a store rebuilt from all that is known.

Both parse every usable page instead of the newest one, reduce pages to compact records in the scan stage,
and spread a case with very many captures over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.functions.dates import utc_date
from docketflow.operators import case_pages as cp
from docketflow.operators import listing
from docketflow.operators.captures import CAPTURE_ORDER, pages_among
from docketflow.operators.listing import SQL_LISTING_ROWS
from docketflow.operators.ordering import previous_value
from docketflow.operators.store import blank_to_null, usable_store, validate_case_store
from docketflow.plans.backfill import SQL_EVICTION_DATES, sql_records
from docketflow.plans.published import SQL_PUBLISHED
from docketflow.session import stored

#: What a case record says about its case, in store order.
FIELDS = [c for c in schema.CASE_COLUMNS if c not in ("case_number", "last_updated")]


def usable_records(case_pages: DataFrame) -> DataFrame:
    """The record of every page that gives one, stamped with the day of its capture."""
    records = cp.page_records(cp.page_facts(case_pages), None).where(F.col("reason").isNull())
    return records.withColumn("last_updated", utc_date(F.col("fetched_at")))


def _first_candidates(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key the candidate that ranks first, and the first one with a disposition.

    Comparing whole rows takes a sort.  Rows are dealt out evenly before it, so that its memory does not
    grow with what one task reads from a file, nor with the rows of one case.
    """
    candidate = F.struct("last_updated", *CAPTURE_ORDER, *FIELDS)
    columns = [*keys, "last_updated", *CAPTURE_ORDER, *FIELDS]
    return rows.select(*dict.fromkeys(columns)).repartition(*dict.fromkeys(columns)).groupBy(*keys).agg(
        F.max(candidate).alias("first"),
        F.max(F.when(F.col("disposition").isNotNull(), candidate)).alias("decided"),
    )


def rebuild_store(
    raw_store: DataFrame, listing_pages: DataFrame, case_pages: DataFrame, class_code: str = schema.EVICTION_CLASS
) -> DataFrame:
    """One current row per case, from all captures of listed cases and the usable stored rows.

    What was seen last counts: the newest usable page, or a stored row updated on a later day.  On the same
    day a page comes before a stored row, and of stored rows the greatest counts, column by column.  A
    disposition that is missing there is taken from the next candidate that has one.  Cases that the store
    lacks are added, and stored cases without a usable page stay.  Rebuilding the result changes nothing.

    Pages and stored rows are reduced to two candidates a case before they meet.
    """
    linked = listing.listing_summary_links(listing.filter_classification(listing_pages, class_code))
    linked = linked.where(F.col("case_number").isNotNull()).select("case_number").distinct()
    wanted = linked.withColumnRenamed("case_number", "request_case_number")
    pages = _first_candidates(
        usable_records(pages_among(case_pages, linked, "case_number")), "request_case_number", "case_number"
    ).join(wanted, "request_case_number", "left_semi")
    # Stored rows have no capture, so they rank after the pages of their day.
    rows = blank_to_null(usable_store(validate_case_store(raw_store))).withColumns(
        {"fetched_at": F.lit(None).cast("timestamp"), "page_id": F.lit(None).cast("long")}
    )
    both = pages.drop("request_case_number").unionByName(_first_candidates(rows, "case_number"))
    best = both.groupBy("case_number").agg(F.max("first").alias("first"), F.max("decided").alias("decided"))
    current = best.select("case_number", "first.*", F.col("decided.disposition").alias("known"))
    return current.withColumn("disposition", F.col("known")).select(*schema.CASE_COLUMNS)


def case_versions(case_pages: DataFrame) -> DataFrame:
    """Every version of each case record, with the time span in which it was current.

    A version lasts while consecutive pages of a case agree in all fields; a state that comes back is a new
    version.  ``valid_to`` is the start of the next version, null for the last.  Pages that give no record
    and copies of a page change nothing.

    Pages are numbered day by day on top of the versions that began on earlier days, so a case that is
    captured all the time is spread over many tasks.  Needs a checkpoint folder: pages are parsed once,
    into a table there.
    """
    records = usable_records(case_pages).select("page_id", "case_number", "fetched_at", F.struct(*FIELDS).alias("state"))
    records = stored(records.dropDuplicates(["page_id"]), "usable_pages")
    day = utc_date(F.col("fetched_at"))
    pages = previous_value(records, "case_number", CAPTURE_ORDER, "state", split_by=day)
    begins = ~F.col("has_previous") | ~F.col("state").eqNullSafe(F.col("previous"))
    pages = pages.select("page_id", "case_number", "fetched_at", "state", day.alias("day"), begins.alias("begins"))

    earlier = Window.partitionBy("case_number").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = pages.groupBy("case_number", "day").agg(F.count_if("begins").alias("begun"))
    days = days.select("case_number", "day", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("case_number", "day").orderBy(*CAPTURE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    version = (F.col("before") + F.count_if("begins").over(so_far)).cast("int")
    numbered = pages.join(days, ["case_number", "day"]).withColumn("version", version)

    versions = numbered.groupBy("case_number", "version").agg(
        F.min("fetched_at").alias("valid_from"),
        F.count("*").alias("captures"),
        F.first(F.when(F.col("begins"), F.col("state")), ignorenulls=True).alias("state"),
    )
    ends = numbered.where("begins").select(
        "case_number", (F.col("version") - 1).alias("version"), F.col("fetched_at").alias("valid_to")
    )
    return versions.join(ends, ["case_number", "version"], "left").select(
        "case_number", "version", "valid_from", "valid_to", "captures", "state.*"
    )


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements that state what the functions above return; tests compare the rows.

_FIELDS = ", ".join(FIELDS)

REBUILD_STORE_SQL = f"""
WITH {SQL_LISTING_ROWS},
page_candidates AS (
    WITH {sql_records(SQL_EVICTION_DATES)}
    SELECT case_number, CAST(timezone('UTC', fetched_at) AS DATE) AS last_updated, fetched_at, page_id, {_FIELDS}
    FROM records
    WHERE reason IS NULL AND request_case_number IN (
        SELECT case_number FROM listed WHERE linked AND class_code = '{schema.EVICTION_CLASS}')),
stored_candidates AS (
    WITH {SQL_PUBLISHED} SELECT case_number, last_updated, NULL AS fetched_at, NULL AS page_id, {_FIELDS} FROM filled),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY case_number
        ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ("last_updated", "fetched_at", "page_id", *FIELDS))}) AS place
    FROM (SELECT * FROM page_candidates UNION ALL SELECT * FROM stored_candidates)),
decided AS (
    SELECT case_number, arg_min(disposition, place) AS known FROM ranked WHERE disposition IS NOT NULL GROUP BY case_number)
SELECT {", ".join("known AS disposition" if c == "disposition" else c for c in schema.CASE_COLUMNS)}
FROM ranked LEFT JOIN decided USING (case_number) WHERE place = 1
"""

CASE_VERSIONS_SQL = f"""
WITH {sql_records(SQL_EVICTION_DATES)},
marked AS (
    SELECT *, row({_FIELDS}) IS DISTINCT FROM lag(row({_FIELDS})) OVER pages OR row_number() OVER pages = 1 AS begins
    FROM records WHERE reason IS NULL
    WINDOW pages AS (PARTITION BY case_number ORDER BY fetched_at, page_id)),
numbered AS (
    SELECT *, CAST(count(*) FILTER (WHERE begins) OVER (PARTITION BY case_number ORDER BY fetched_at, page_id) AS INTEGER) AS version
    FROM marked)
SELECT case_number, version, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY case_number ORDER BY version) AS valid_to, count(*) AS captures, {_FIELDS}
FROM numbered GROUP BY case_number, version, {_FIELDS}
"""
