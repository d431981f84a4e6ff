"""Case versions, the rebuilt store and the fetch plan on small hand-made captures."""

import datetime as dt
import random
from itertools import groupby

import pytest

from docketflow import schema
from docketflow.plans import fetching, history
from tests.pages import SUMMARY_DEFAULT, case_page, case_pages_df, listing_pages_df

NOON = dt.datetime(2022, 3, 1, 12)
RAW = ", ".join(f"{c} string" for c in [*schema.CASE_COLUMNS, "case_id"])


@pytest.fixture(autouse=True)
def checkpoints(spark, scratch_dir):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_dir)


def page(number, judge, disposition=""):
    shown = {"Case Number:": number, "Judge:": judge, "Disposition:": disposition}
    return case_page([(label, shown.get(label, value)) for label, value in SUMMARY_DEFAULT])


def test_versions_of_a_case_that_flips_and_returns(spark):
    rng = random.Random(3)
    captures = []
    for i in range(240):  # most captures belong to one case, several at the same moment
        case = "A" if i % 4 else f"B{i % 3}"
        captures.append((i, case, rng.choice(["X", "X", "Y", "&nbsp;"]), NOON + dt.timedelta(hours=rng.randrange(60)), rng.random() < 0.1))
    pages = [(i, case, page(case, judge), at, "timeout" if failed else "ok") for i, case, judge, at, failed in captures]
    found = history.case_versions(case_pages_df(spark, pages + pages[:50]).repartition(5)).collect()

    expected = {}
    usable = sorted((case, at, i, None if judge == "&nbsp;" else judge) for i, case, judge, at, failed in captures if not failed)
    for case, seen in groupby(usable, key=lambda c: c[0]):
        runs = [list(run) for _, run in groupby(seen, key=lambda c: c[3])]
        for n, run in enumerate(runs):
            until = runs[n + 1][0][1] if n + 1 < len(runs) else None
            expected[case, n + 1] = (run[0][1], until, len(run), run[0][3])
    assert {(r.case_number, r.version): (r.valid_from, r.valid_to, r.captures, r.judge) for r in found} == expected
    assert len(found) == len(expected) > 100


def raw_store(spark, rows):
    return spark.createDataFrame([tuple(r.get(c.split()[0]) for c in RAW.split(", ")) for r in rows], RAW)


def test_rebuilding_keeps_dispositions_and_settles(spark):
    listed = [(n, True) for n in ("A", "B", "C", "D")] + [("E", False)]
    listings = listing_pages_df(spark, [(1, dt.date(2022, 6, 1), dt.date(2022, 6, 8), NOON, listed)])
    later = NOON + dt.timedelta(days=3)
    pages = case_pages_df(
        spark,
        [
            (1, "A", page("A", "OLD", "03/01/2022 - SETTLED"), NOON),
            (2, "A", page("A", "NEW"), later),  # newer, but shows no disposition
            (3, "B", page("B", "SEEN"), NOON),
            (4, "B", "", later, "timeout"),  # the older page still counts
            (5, "C", page("C", "PAGE"), NOON),
            (6, "E", page("E", "NOT LINKED"), NOON),
        ],
    )
    raw = raw_store(
        spark,
        [
            {"case_number": "C", "judge": "STORED", "last_updated": "2022-03-01", "disposition": "STORED"},
            {"case_number": "B", "judge": "STORED", "last_updated": "2022-02-01"},
            {"case_number": "S", "judge": "ONLY STORED", "last_updated": None},
            {"case_number": "S", "judge": "ONLY STORED", "last_updated": None},
            {"case_number": "Z", "filed_date": "soon"},
            {"case_id": "issue"},
        ],
    )
    rebuilt = history.rebuild_store(raw, listings, pages)
    rows = {r.case_number: (r.judge, r.disposition) for r in rebuilt.collect()}
    assert rows == {
        "A": ("NEW", "03/01/2022 - SETTLED"), "B": ("SEEN", None), "C": ("PAGE", "STORED"), "S": ("ONLY STORED", None),
    }
    again = history.rebuild_store(rebuilt.selectExpr(*[f"cast({c} as string) {c}" for c in rebuilt.columns]), listings, pages)
    assert sorted(again.collect(), key=str) == sorted(rebuilt.collect(), key=str)


def test_unsearched_dates_are_cut_once(spark):
    rng, start = random.Random(5), dt.date(2022, 1, 1)
    as_of = start + dt.timedelta(days=120)
    searches = []
    for i in range(40):
        first = start + dt.timedelta(days=rng.randrange(-20, 130))
        # Some searches overlap, hold one another, are reversed or lie outside the range.
        searches.append((i, first, first + dt.timedelta(days=rng.choice([-2, 0, 3, 7, 20])), NOON, [], "G", f"M{i % 4}"))
    found = fetching.unsearched_windows(listing_pages_df(spark, searches), start, as_of).collect()
    for court in {s[6] for s in searches}:
        free = [
            day for day in (start + dt.timedelta(days=n) for n in range(121))
            if not any(s[6] == court and s[1] <= day <= s[2] for s in searches)
        ]
        expected, run = [], []
        for day in free:
            if run and (day - run[-1]).days == 1 and len(run) < 8:
                run.append(day)
            else:
                run = [day]
                expected.append(run)
        assert sorted((r.window_start, r.window_end) for r in found if r.court_code == court) == [(r[0], r[-1]) for r in expected]


def test_nothing_searched_yet(spark):
    store = spark.createDataFrame([("A",)], "case_number string").selectExpr(
        *[f"case_number as {c}" if c == "case_number" else f"cast(null as string) {c}" for c in schema.CASE_COLUMNS]
    )
    plan = fetching.plan_fetches(store, spark.createDataFrame([], schema.LISTING_PAGES), spark.createDataFrame([], schema.CASE_PAGES))
    assert [tuple(r) for r in plan.collect()] == [("open", None, None, None, "A")]


def test_candidates_are_dealt_out_before_they_are_sorted(spark):
    raw = raw_store(spark, [{"case_number": "A"}])
    rebuilt = history.rebuild_store(raw, listing_pages_df(spark, []), case_pages_df(spark, []))
    plan = rebuilt._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2  # those of pages and of stored rows
