"""CSV store round trip, safe replacement, appends and the refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.operators import store
from docketflow.operators.ranges import RangeError
from docketflow.plans import incremental as inc
from docketflow.plans import refresh as rf
from docketflow.plans import validation
from docketflow.sources import store_csv
from tests import pages as P

D = dt.date(2022, 6, 6)


def case(num, disposition=None, updated=D, **kw):
    values = {c: None for c in schema.CASE_COLUMNS}
    values.update(case_number=num, disposition=disposition, filed_date=D, last_updated=updated, **kw)
    return tuple(values[c] for c in schema.CASE_COLUMNS)


def cases_df(spark, rows):
    return spark.createDataFrame(rows, schema.CASES)


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    odd = [
        case("007", court=' "quoted", and, commas ', case_caption="line one\nline two", judge="N/A"),
        case("CV2", court="", amount="  $1.00  ", plaintiff_name="Renée, Ñ"),
        case(None, updated=None),
    ]
    df = cases_df(spark, odd)
    path = os.path.join(scratch_dir, "store")
    store_csv.write_store_csv(df, path)
    text = store_csv.read_store_text(spark, path)
    assert text.columns == schema.CSV_HEADERS
    back = store.read_case_store(text)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_store_read_by_header_name_ignores_stray_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("LAST_UPDATED,case_id,CASE NUMBER,FILED DATE\n2022-06-06 00:00:00,,CV1,2022-06-01\n,X9,,\n")
    rows = store.read_case_store(store_csv.read_store_text(spark, path)).collect()
    first = [r for r in rows if r.case_number == "CV1"][0]
    assert first.last_updated == D and first.filed_date == dt.date(2022, 6, 1) and first.court is None


def test_missing_store_is_an_error(spark, scratch_dir):
    with pytest.raises(store_csv.StoreMissingError):
        store_csv.read_store_text(spark, os.path.join(scratch_dir, "nothing"))


def test_replace_store_swaps_in_new_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    store_csv.write_store_csv(cases_df(spark, [case("CV1")]), path)
    old = store.read_case_store(store_csv.read_store_text(spark, path))
    store_csv.replace_store(spark, store.append_cases(old, cases_df(spark, [case("CV2")])), path)
    got = sorted(r.case_number for r in store.read_case_store(store_csv.read_store_text(spark, path)).collect())
    assert got == ["CV1", "CV2"]
    assert store_csv.current_version(spark, path) == 1 and store_csv.superseded_versions(spark, path) == []


def test_failed_write_leaves_the_old_store(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    store_csv.write_store_csv(cases_df(spark, [case("CV1")]), path)
    bad = cases_df(spark, [case("CV2")]).withColumn(
        "court", F.raise_error(F.lit("stopped while writing"))
    )
    with pytest.raises(Exception):
        store_csv.replace_store(spark, bad, path)
    got = [r.case_number for r in store.read_case_store(store_csv.read_store_text(spark, path)).collect()]
    assert got == ["CV1"]


def test_a_reader_keeps_its_version_and_a_second_writer_fails(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "store")
    store_csv.write_store_csv(cases_df(spark, [case("CV1")]), path)
    early = store_csv.read_store_text(spark, path)
    store_csv.replace_store(spark, cases_df(spark, [case("CV2")]), path)
    store_csv.replace_store(spark, cases_df(spark, [case("CV3")]), path)
    assert early.first()[0] == "CV1" and store_csv.read_store_text(spark, path).first()[0] == "CV3"
    assert [os.path.basename(p) for p in store_csv.superseded_versions(spark, path)] == ["00000001"]
    write = store_csv.write_store_csv

    def overtaken(cases, version):
        write(cases, version)
        store_csv._commit(spark, path, 3)  # another run commits the same number first

    monkeypatch.setattr(store_csv, "write_store_csv", overtaken)
    with pytest.raises(store_csv.StoreChangedError):
        store_csv.replace_store(spark, cases_df(spark, [case("CV4")]), path)


def test_set_aside_rows_are_written_apart(spark, scratch_dir):
    raw = spark.createDataFrame(
        [("CV1", "2022-06-06", None), ("CV2", "June", None), (" ", None, None), (None, None, "X9")],
        "case_number string, filed_date string, case_id string",
    )
    usable, aside = validation.write_apart(store.validate_case_store(raw), scratch_dir)
    kept = store.read_case_store(store_csv.read_store_text(spark, usable)).collect()
    assert [(r.case_number, r.filed_date) for r in kept] == [("CV1", D)]
    rest = spark.read.options(**store_csv.CSV_READ).csv(aside).collect()
    assert sorted((r.reason, r.case_number, r.filed_date, r.case_id) for r in rest) == [
        ("bad_filed_date", "CV2", "June", None),
        ("legacy_issue_row", None, None, "X9"),
        ("no_case_number", " ", None, None),
    ]


def test_append_keeps_duplicates_unless_skipping(spark):
    old = cases_df(spark, [case("CV1"), case("CV1")])
    new = cases_df(spark, [case("CV1"), case("CV2")])
    assert store.append_cases(old, new).count() == 4
    once = store.append_cases(old, new, skip_existing=True)
    assert once.count() == 3
    assert store.append_cases(once, new, skip_existing=True).count() == 3


def test_dedupe_and_duplicates(spark):
    rows = [
        case("CV1", updated=dt.date(2022, 1, 1)),
        case("CV1", disposition="X", updated=dt.date(2022, 2, 1)),
        case("CV1", updated=None),
        case("CV2", updated=None),
    ]
    df = cases_df(spark, rows)
    latest = {r.case_number: r.last_updated for r in store.dedupe_store(df).collect()}
    assert latest == {"CV1": dt.date(2022, 2, 1), "CV2": None}
    dup = store.store_duplicates(df).first()
    assert (dup.case_number, dup.row_count, dup.distinct_rows) == ("CV1", 3, 3)


def refresh_pages(spark):
    summary = [("Case Number:", "CV1"), ("Disposition:", "07/01/2022 - Settled")]
    unchanged = [("Case Number:", "CV2"), ("Disposition:", "")]
    third = [("Case Number:", "CV3"), ("Judge:", "Z"), ("Disposition:", "07/02/2022 - Judgment"), ("Room:", "9:30")]
    return P.case_pages_df(
        spark,
        [
            (1, "CV1", P.case_page(summary, None), dt.datetime(2022, 7, 2)),
            (2, "CV1", P.case_page([("Case Number:", "CV1")], None), dt.datetime(2022, 7, 1)),
            (3, "CV2", P.case_page(unchanged, None), dt.datetime(2022, 7, 2)),
            (4, "CV3", P.case_page(third, None), dt.datetime(2022, 7, 2)),
            (5, "CV4", P.case_page(summary, None), dt.datetime(2022, 7, 2)),
        ],
    )


def test_refresh_fills_stamps_and_is_idempotent(spark):
    as_of = dt.date(2022, 8, 1)
    start = cases_df(
        spark,
        [
            case("CV1"),
            case("CV1", disposition="OLD"),
            case("CV2"),
            case("CV3"),
            case("CV4", disposition="CLOSED"),
            case("CV5"),
        ],
    )
    pages = refresh_pages(spark)
    once = rf.refresh_open_cases(start, pages, as_of)
    got = sorted((r.case_number, r.disposition, r.last_updated) for r in once.collect())
    assert got == [
        ("CV1", "07/01/2022 - SETTLED", as_of),
        ("CV1", "07/01/2022 - SETTLED", as_of),
        ("CV2", None, as_of),
        ("CV3", "07/02/2022 - JUDGMENT", as_of),
        ("CV4", "CLOSED", D),
        ("CV5", None, D),
    ]
    twice = rf.refresh_open_cases(once, pages, as_of)
    assert sorted(twice.collect(), key=str) == sorted(once.collect(), key=str)


def test_the_store_is_whole_wherever_runs_stop(spark, scratch_dir, monkeypatch):
    """Two runs in a row are stopped at each step of the whole update; readers always find one complete store."""
    as_of, path = dt.date(2022, 8, 1), f"{scratch_dir}/store"
    store_csv.write_store_csv(cases_df(spark, [case("CV1"), case("CV2")]), path)
    new = [("Case Number:", "CV9"), ("Filed Date:", "07/05/2022")]
    pages = refresh_pages(spark).unionByName(P.case_pages_df(spark, [(9, "CV9", P.case_page(new, None), dt.datetime(2022, 7, 9))]))
    listing = P.listing_pages_df(spark, [(1, dt.date(2022, 7, 1), dt.date(2022, 7, 8), dt.datetime(2022, 7, 9), [("CV9", True)])])

    def run(issues):
        return inc.update_and_refresh_store(spark, path, listing, pages, as_of, f"{scratch_dir}/{issues}")

    def stored():
        rows = store.read_case_store(store_csv.read_store_text(spark, path)).collect()
        return sorted((r.case_number, r.disposition, r.last_updated) for r in rows)

    before = [("CV1", None, D), ("CV2", None, D)]
    write = store_csv.write_store_csv

    def half_written(cases, version):
        write(cases.limit(1), version)
        raise OSError("stopped")

    def stop(*_):
        raise OSError("stopped")

    for step, broken in (("write_issues", stop), ("write_store_csv", stop), ("write_store_csv", half_written), ("_commit", stop)):
        for attempt in "ab":
            with monkeypatch.context() as stopped:
                stopped.setattr(store_csv, step, broken)
                with pytest.raises(OSError, match="stopped"):
                    run(f"{step}-{broken.__name__}-{attempt}")
            assert stored() == before
    after = [("CV1", "07/01/2022 - SETTLED", as_of), ("CV2", None, as_of), ("CV9", None, as_of)]
    assert sorted((r.case_number, r.disposition, r.last_updated) for r in run("done").store.collect()) == after
    assert stored() == after
    with pytest.raises(RangeError):
        inc.update_and_refresh_store(spark, path, listing, pages, as_of, f"{scratch_dir}/x", dt.date(2022, 7, 2), dt.date(2022, 7, 1))
    assert stored() == after
