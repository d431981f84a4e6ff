"""Structured Streaming versions of the page parser, the store ingest and the refresh.

Every job reads its stream with a declared schema, keeps progress in a
checkpoint folder and uses ``trigger(availableNow=True)`` by default: each
start processes what has arrived since the last one and stops, which suits a
scheduled job; a long-running deployment passes another trigger.

Restarts never repeat or lose work:

* ``parse_case_pages_stream`` de-duplicates page ids in streaming state and
  writes to the file sink, whose commit log makes each batch land once.
* ``ingest_listing_stream`` and ``refresh_stream`` replace their outputs per
  batch with writes that are idempotent: a replayed batch recomputes the same
  result from the same inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.operators import case_pages as cp
from docketflow.operators.listing import parse_listing_pages
from docketflow.operators.store import read_case_store
from docketflow.plans import refresh as rf
from docketflow.plans.backfill import kept_page_records
from docketflow.sources import store_csv


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder; a single file is watched through a glob that
    matches only that file.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile() and path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, struct) -> DataFrame:
    return spark.readStream.schema(struct).parquet(stream_path(spark, path))


def _start(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


# ---------------------------------------------------------------- parse


def parse_case_pages_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    as_of: dt.date | None,
    trigger: dict | None = None,
):
    """Parse arriving case pages into records or failure reasons, once per page id.

    Pages are parsed in the scan stage; only the compact record enters the
    de-duplication state, keyed on ``page_id``.
    """
    pages = read_stream(spark, source, schema.CASE_PAGES)
    records = cp.page_records(cp.page_facts(pages), as_of).drop("page_filed_date")
    unique = records.dropDuplicates(["page_id"])
    writer = (
        unique.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


# ---------------------------------------------------------------- ingest


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    newest_pages: DataFrame,
    store_path: str,
    issues_dir: str,
    class_code: str = schema.EVICTION_CLASS,
) -> None:
    """Add the linked cases of a batch of listing pages to the store.

    Each linked case takes its newest case page (``newest_pages``).  Where the
    pages of several listed numbers show the same case, the page of the first
    number counts.  A case is known by the number its page shows, or by the listed
    one without a usable page; cases the store already holds are skipped, so
    replaying a batch adds nothing.  The batch's issues are written once under
    the batch id; a replay keeps them.
    """
    spark = batch.sparkSession
    parsed = parse_listing_pages(batch.where(F.col("class_code") == F.lit(class_code)))
    rows = parsed.select(F.inline("rows")).where(
        F.col("linked") & F.col("case_number").isNotNull()
    )
    listed = rows.select(F.col("case_number").alias("listed_case")).distinct()
    store = read_case_store(store_csv.read_store_text(spark, store_path))
    stored = store.where(F.col("case_number").isNotNull()).select(F.col("case_number").alias("number"))
    joined = listed.join(newest_pages, "listed_case", "left")
    reason = F.when(F.col("page_id").isNull(), F.lit("page_missing")).otherwise(F.col("reason"))
    number = F.coalesce("case_number", "listed_case").alias("number")
    outcomes = (
        joined.select("listed_case", number, reason.alias("reason"), *schema.CASE_COLUMNS)
        .join(stored, "number", "left_anti")
        .checkpoint()
    )
    issues = outcomes.where(F.col("reason").isNotNull()).select(
        F.col("listed_case").alias("case_id"), "reason"
    )
    store_csv.write_once(issues, f"{issues_dir}/batch={batch_id}")
    records = outcomes.where(F.col("reason").isNull()).groupBy("case_number").agg(
        F.min_by(F.struct(*schema.CASE_COLUMNS), "listed_case").alias("case")
    )
    store_csv.replace_store(spark, store.unionByName(records.select("case.*")), store_path)


def ingest_listing_stream(
    spark: SparkSession,
    listing_source: str,
    case_pages: DataFrame,
    store_path: str,
    issues_dir: str,
    checkpoint: str,
    as_of: dt.date,
    trigger: dict | None = None,
):
    """Add newly arrived listing pages to the case store, safe across restarts and replays.

    Parsed case pages are kept beside the checkpoint (``<checkpoint>.pages``), so a start parses only
    pages captured since the last one, and each batch only joins compact rows.
    """
    newest = (
        kept_page_records(case_pages, as_of, f"{checkpoint}.pages")
        .withColumnRenamed("request_case_number", "listed_case")
        .drop("page_filed_date")
        .checkpoint()
    )
    pages = read_stream(spark, listing_source, schema.LISTING_PAGES)
    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: ingest_batch(df, bid, newest, store_path, issues_dir)
    )
    return _start(writer, trigger)


# ---------------------------------------------------------------- refresh


def refresh_stream(
    spark: SparkSession,
    pages_source: str,
    start_store: DataFrame,
    output_path: str,
    checkpoint: str,
    as_of: dt.date,
    trigger: dict | None = None,
):
    """Apply arriving case pages to the open cases of a starting store.

    The newest page seen so far per open case is streaming state (a
    ``max_by`` aggregate, so arrival order does not matter and repeated pages
    change nothing).  Each batch rewrites the output store from the starting
    store and the complete table of checks.
    """
    start_store = start_store.select(*schema.CASE_COLUMNS).checkpoint()
    open_keys = rf.open_cases(start_store)
    pages = read_stream(spark, pages_source, schema.CASE_PAGES)
    checks = (
        rf.page_dispositions(pages)
        .join(open_keys, "case_number", "left_semi")
        .groupBy("case_number")
        .agg(
            F.max_by(
                F.struct("page_id", "fetched_at", "fetch_status", "disposition"),
                F.struct("fetched_at", "page_id"),
            ).alias("_newest")
        )
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        found = F.when(
            F.col("_newest.fetch_status") == F.lit("ok"), F.col("_newest.disposition")
        )
        current = batch.select("case_number", found.alias("found"))
        result = rf.apply_dispositions(start_store, current, as_of)
        store_csv.replace_store(batch.sparkSession, result, output_path)

    writer = (
        checks.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
    )
    return _start(writer, trigger)
