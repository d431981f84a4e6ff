"""Replaying the requested runs equals applying each run's backfill in turn.

The replay job counts each run from one compact per-case table; this test
recomputes every run with the full backfill plan over the range the run
resolves against the store left by the runs before it.
"""

import datetime as dt

from pyspark.sql import functions as F

from docketflow import jobs
from docketflow.plans import backfill as bf
from docketflow.sources import tables


def _parse(text):
    if text is None or len(text) != 8 or not text.isdigit():
        return None
    try:
        return dt.date(int(text[4:]), int(text[:2]), int(text[2:4]))
    except ValueError:
        return None


def test_replay_matches_sequential_backfills(spark, small_dir):
    report = {r.request_id: r for r in jobs.replay_run_history(spark, small_dir).collect()}
    store = jobs.read_case_store(spark, small_dir)
    store_rows = store.count()
    high_water = store.agg(F.max("filed_date")).first()[0]
    listing_pages = tables.listing_pages(spark, small_dir).cache()
    case_pages = tables.case_pages(spark, small_dir).cache()
    requests = sorted(tables.run_requests(spark, small_dir).collect(), key=lambda r: r.request_id)
    assert sorted(report) == [r.request_id for r in requests]
    for req in requests:
        start, end = _parse(req.start_arg), _parse(req.end_arg)
        added = issues = 0
        if (req.start_arg is not None and start is None) or (req.end_arg is not None and end is None):
            status = "invalid"
        else:
            derived = start is None
            start = high_water + dt.timedelta(days=1) if derived else start
            end = req.as_of if end is None else end
            if derived and start > end:
                status = "empty"
            elif start > end or end > req.as_of:
                status = "invalid"
            else:
                status = "run"
                outcomes = bf.backfill_outcomes(listing_pages, case_pages, start, end, req.as_of)
                record = F.col("reason").isNull()
                added, issues, latest = outcomes.agg(
                    F.count(F.when(record, 1)),
                    F.count(F.when(~record, 1)),
                    F.max(F.when(record, F.col("filed_date"))),
                ).first()
                if latest is not None and latest > high_water:
                    high_water = latest
                store_rows += added
        got = report[req.request_id]
        assert (got.status, got.rows_added, got.issues, got.store_rows) == (
            status,
            added,
            issues,
            store_rows,
        ), req.request_id
