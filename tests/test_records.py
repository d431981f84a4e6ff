"""Summary pivot, primary parties and failure reasons of one page."""

import datetime as dt

import pytest

from docketflow.operators import case_pages as cp
from tests import pages as P

AS_OF = dt.date(2022, 7, 1)


def record(spark, summary=P.SUMMARY_DEFAULT, parties=P.PARTIES_DEFAULT, status="ok"):
    df = P.case_pages_df(spark, [(1, "CV00000001", P.case_page(summary, parties), P.CAPTURED, status)])
    return cp.page_records(cp.page_facts(df), AS_OF).first()


def with_row(label, value=None, replace=None):
    rows = [r for r in P.SUMMARY_DEFAULT if not (replace and r[0].startswith(replace))]
    return rows + [(label,) if value is None else (label, value)]


def test_the_sample_page_gives_the_sample_record(spark):
    r = record(spark)
    assert r.reason is None
    assert (r.case_number, r.court, r.case_caption, r.judge) == (
        "CV00000001",
        "MUNICIPAL CIVIL",
        "ELM & OAK LLC VS. TENANT ONE",
        None,
    )
    assert (r.filed_date, r.case_type, r.amount, r.disposition) == (
        dt.date(2022, 6, 6),
        "EVICTION",
        "$1,250.00",
        "06/27/2022 - DISMISSED",
    )
    assert (r.plaintiff_name, r.plaintiff_address, r.plaintiff_attorney) == (
        "Elm & Oak LLC",
        "1 Elm StSampleton",
        "Counsel One",
    )
    assert (r.defendant_name, r.defendant_address, r.defendant_attorney) == (
        "Tenant One",
        "2 Oak StSampleton",
        None,
    )
    assert r.last_updated == AS_OF


def test_spaces_around_a_value_are_stripped(spark):
    assert record(spark, with_row("Court:", "  Municipal Civil ", replace="Court")).court == "MUNICIPAL CIVIL"


def test_last_duplicate_label_wins(spark):
    rows = with_row("Judge:", "A", replace="Judge") + [("Judge:", "B")]
    assert record(spark, rows).judge == "B"


def test_unknown_label_is_ignored(spark):
    r = record(spark, with_row("Room:", "4"))
    assert r.reason is None


@pytest.mark.parametrize(
    "rows,reason",
    [
        (with_row("Hearing:", "9:30"), "bad_summary_row"),
        (with_row("Sealed"), "bad_summary_row"),
        (with_row(""), "bad_summary_row"),
        (with_row("Filed Date:", "soon", replace="Filed"), "bad_filed_date"),
        ([r for r in P.SUMMARY_DEFAULT if not r[0].startswith("Case Number")], "no_case_number"),
        (with_row("Case Number:", " ", replace="Case Number"), "no_case_number"),
    ],
)
def test_summary_failures(spark, rows, reason):
    assert record(spark, rows).reason == reason


def test_blank_filed_date_is_only_null(spark):
    r = record(spark, with_row("Filed Date:", "", replace="Filed"))
    assert r.reason is None and r.filed_date is None


def test_missing_summary_table(spark):
    assert record(spark, summary=None).reason == "no_case_number"


def test_timeout_wins_and_nulls_every_field(spark):
    r = record(spark, status="timeout")
    assert r.reason == "timeout" and r.case_number is None
    assert record(spark, status=None).reason == "timeout"


def test_short_party_row(spark):
    parties = P.PARTIES_DEFAULT + [["Party information withheld"]]
    assert record(spark, parties=parties).reason == "short_party_row"


def test_no_party_table_gives_null_parties(spark):
    r = record(spark, parties=None)
    assert r.reason is None and r.plaintiff_name is None and r.defendant_name is None


def party(spec):
    """'name/role[/attorney]' shorthand with an address inserted after the name."""
    bits = spec.split("/")
    return [bits[0], f"{bits[0]} St"] + bits[1:]


@pytest.mark.parametrize(
    "rows,plaintiff,p_att,defendant,d_att",
    [
        ("a/P 1/x; b/D 1", "a", "x", "b", None),
        ("a/P 2/x; b/D 1/y", None, None, "b", "y"),
        ("a/P 1/x; b/P 1", "b", "x", None, None),
        ("a/D 1; b/D 2/y", None, None, "a", None),
        ("a/D 2; b/D 3/y", None, None, "a", None),
        ("a/D 2/x; b/D 1", None, None, "b", "x"),
        ("a/D 2/x; b/D 1/", None, None, "b", None),
        ("a/D 1/x; b/D 1/y", None, None, "b", "y"),
        ("a/3RD PARTY; b/D 2", None, None, "a", None),
        ("a/p 1; b/d 1", None, None, None, None),
    ],
)
def test_primary_parties(spark, rows, plaintiff, p_att, defendant, d_att):
    parties = [party(s.strip()) for s in rows.split(";")]
    r = record(spark, parties=parties)
    assert (r.plaintiff_name, r.plaintiff_attorney) == (plaintiff, p_att)
    assert (r.defendant_name, r.defendant_attorney) == (defendant, d_att)
