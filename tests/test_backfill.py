"""The backfill job against an independent Python reading of the same pages."""

import datetime as dt
import os

import pytest

from docketflow import jobs, schema
from docketflow.sources import tables
from tests import brute

START = dt.date(2019, 1, 1)
END = dt.date(2023, 12, 31)
AS_OF = dt.date(2024, 7, 1)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = os.path.join(data_root, "odd")
    listing = [tuple(r) for r in tables.listing_pages(spark, folder).collect()]
    pages = [tuple(r) for r in tables.case_pages(spark, folder).collect()]
    return folder, listing, pages


def test_backfill_matches_brute_force(spark, odd):
    folder, listing, pages = odd
    expected_cases, expected_issues = brute.backfill(listing, pages, START, END)
    got_cases = {r.case_number: r.asDict() for r in jobs.backfill_cases(spark, folder, START, END, AS_OF).collect()}
    got_issues = {r.case_id: r.reason for r in jobs.backfill_issues(spark, folder, START, END, AS_OF).collect()}
    assert got_issues == expected_issues
    assert set(got_cases) == set(expected_cases)
    for num, rec in expected_cases.items():
        got = got_cases[num]
        assert got["last_updated"] == AS_OF
        for col in schema.CASE_COLUMNS:
            if col == "last_updated":
                continue
            assert got[col] == rec.get(col), (num, col)


def test_narrow_range_keeps_only_its_filings(spark, odd):
    folder, listing, pages = odd
    start, end = dt.date(2021, 3, 1), dt.date(2021, 4, 15)
    expected_cases, expected_issues = brute.backfill(listing, pages, start, end)
    got = jobs.backfill_cases(spark, folder, start, end, AS_OF).collect()
    assert {r.case_number for r in got} == set(expected_cases)
    assert all(r.filed_date is None or start <= r.filed_date <= end for r in got)
    issues = jobs.backfill_issues(spark, folder, start, end, AS_OF).collect()
    assert {r.case_id: r.reason for r in issues} == expected_issues


def test_invalid_range_fails_before_reading_pages(spark, odd):
    from docketflow.operators.ranges import RangeError

    with pytest.raises(RangeError):
        jobs.backfill_cases(spark, odd[0], END, START, AS_OF)
    with pytest.raises(RangeError):
        jobs.backfill_cases(spark, odd[0], START, END, dt.date(2020, 1, 1))


def test_all_classes_match_brute_force_per_class(spark, odd):
    folder, listing, pages = odd
    classes = [r.class_code for r in tables.case_classes(spark, folder).collect()]
    ck = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    runs = os.path.join(ck.replace("file:", ""), "docketflow-runs")
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    got = jobs.backfill_all_classes(spark, folder, START, END, AS_OF).collect()
    new_runs = [d for d in os.listdir(runs) if d.startswith("backfill_all_classes-") and d not in before]
    assert len(new_runs) == 1
    issues_dir = next(
        os.path.join(runs, new_runs[0], d) for d in os.listdir(os.path.join(runs, new_runs[0]))
    )
    written = spark.read.option("header", "true").csv(issues_dir).collect()
    for code in classes:
        expected_cases, expected_issues = brute.backfill(listing, pages, START, END, class_code=code)
        assert {r.case_number for r in got if r.class_code == code} == set(expected_cases), code
        assert {r.case_id: r.reason for r in written if r.class_code == code} == expected_issues, code
