"""Streaming jobs: equal to the batch result, safe across restarts and replays."""

import datetime as dt
import os

import pytest

from docketflow import jobs
from docketflow.operators import case_pages as cp
from docketflow.operators import store
from docketflow.plans import refresh as rf
from docketflow.sources import store_csv, tables
from docketflow.streaming import jobs as streams

AS_OF = dt.date(2024, 7, 1)


def split_into_files(df, folder, parts, key="page_id"):
    """Write a table as several Parquet files, arriving one after another."""
    rows = df.orderBy(key).collect()
    size = len(rows) // parts + 1
    spark = df.sparkSession
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def arrive(folder, part, target):
    """Move one written part into the watched folder (the arrival of new files)."""
    src = os.path.join(folder, f"part{part}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, name), os.path.join(target, f"p{part}-{name}"))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_parse_stream_restarts_without_loss_or_repeat(spark, small, scratch_dir):
    pages = tables.case_pages(spark, small)
    staged, watched = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "in")
    os.makedirs(watched)
    split_into_files(pages.union(pages.limit(5)), staged, 3)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for part in range(3):
        arrive(staged, part, watched)
        streams.parse_case_pages_stream(spark, watched, out, ck, AS_OF).awaitTermination()
    got = spark.read.parquet(out)
    batch = cp.page_records(cp.distinct_pages(cp.page_facts(pages)), AS_OF).drop("page_filed_date")
    assert got.count() == batch.count()
    assert sorted(got.select(*batch.columns).collect(), key=str) == sorted(batch.collect(), key=str)


def test_ingest_stream_adds_each_case_once(spark, small, scratch_dir):
    listing = tables.listing_pages(spark, small)
    pages = tables.case_pages(spark, small)
    start = store.read_case_store(tables.raw_store(spark, small))
    staged, watched = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "in")
    os.makedirs(watched)
    split_into_files(listing, staged, 3)
    path = os.path.join(scratch_dir, "store")
    store_csv.write_store_csv(start, path)
    ck, issues = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "issues")
    for part in range(3):
        arrive(staged, part, watched)
        streams.ingest_listing_stream(spark, watched, pages, path, issues, ck, AS_OF).awaitTermination()
    final = store.read_case_store(store_csv.read_store_text(spark, path))
    stored = {r.case_number for r in start.collect() if r.case_number}
    added = [r for r in final.collect() if r.case_number not in stored]
    final_rows = final.count()
    assert final_rows == start.count() + len(added)
    assert len(added) == len({r.case_number for r in added})
    # Replaying a batch by hand changes nothing.
    newest = jobs.bf.newest_page_records(pages, AS_OF).withColumnRenamed(
        "request_case_number", "listed_case"
    ).drop("page_filed_date")
    streams.ingest_batch(listing, 0, newest, path, issues)
    again = store.read_case_store(store_csv.read_store_text(spark, path))
    assert again.count() == final_rows


def test_refresh_stream_equals_batch_refresh(spark, small, scratch_dir):
    pages = tables.case_pages(spark, small)
    start = store.read_case_store(tables.raw_store(spark, small))
    staged, watched = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "in")
    os.makedirs(watched)
    # Newest pages arrive first, so arrival order differs from capture order.
    split_into_files(pages, staged, 3, key="fetched_at")
    out, ck = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
    for part in reversed(range(3)):
        arrive(staged, part, watched)
        streams.refresh_stream(spark, watched, start, out, ck, AS_OF).awaitTermination()
    got = store.read_case_store(store_csv.read_store_text(spark, out))
    expected = rf.refresh_open_cases(start, pages, AS_OF)
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)
