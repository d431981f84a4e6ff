"""Extraction of listing rows, summary rows and party rows from hand-made pages."""

import datetime as dt

from pyspark.sql import functions as F

from docketflow.operators import case_pages as cp
from docketflow.operators import listing
from tests import pages as P

W0 = dt.date(2022, 6, 6)
W1 = dt.date(2022, 6, 13)


def test_listing_rows_and_links(spark):
    df = P.listing_pages_df(
        spark, [(1, W0, W1, P.CAPTURED, [("CV00000001", True), ("CV00000002", False), ("", True)])]
    )
    rows = listing.listing_case_numbers(df).orderBy("row_pos").collect()
    assert [(r.row_pos, r.case_number) for r in rows] == [(0, "CV00000001"), (1, "CV00000002"), (2, None)]
    links = listing.listing_summary_links(df).orderBy("row_pos").collect()
    assert [r.row_pos for r in links] == [0, 2]


def test_listing_page_without_table_gives_no_rows(spark):
    from docketflow import schema

    df = spark.createDataFrame(
        [(1, "M1", "G", W0, W1, P.CAPTURED, "<html><p>No cases</p></html>")], schema.LISTING_PAGES
    )
    assert listing.listing_case_numbers(df).count() == 0
    assert listing.latest_listing_capture(df).first()["listed"] == 0


def test_form_tag_in_any_case(spark):
    from docketflow import schema

    html = (
        '<table id="munciv_classlist_table"><tbody>'
        "<tr><td>A1</td><td></td><td></td><td></td><td><FORM action=x></FORM></td></tr>"
        "<tr><td>A2</td><td></td><td></td><td><form></form></td></tr>"
        "</tbody></table>"
    )
    df = spark.createDataFrame([(1, "M1", "G", W0, W1, P.CAPTURED, html)], schema.LISTING_PAGES)
    assert [r.case_number for r in listing.listing_summary_links(df).collect()] == ["A1"]


def facts_of(spark, html, status="ok"):
    df = P.case_pages_df(spark, [(1, "CV00000001", html, P.CAPTURED, status)])
    return cp.page_facts(df).first()


def test_summary_rows_text_and_fields(spark):
    f = facts_of(spark, P.case_page())
    texts = [s.text for s in f.summary]
    assert texts[0] == "Case Number: CV00000001"
    assert texts[2] == "Case Caption: Elm & Oak LLC vs. Tenant One"
    assert texts[3] == "Judge:"
    judge = f.summary[3]
    assert (judge.label, judge.value, judge.ok) == ("JUDGE", "", True)


def test_summary_row_with_two_colons_is_not_ok(spark):
    f = facts_of(spark, P.case_page(summary=list(P.SUMMARY_DEFAULT) + [("Hearing:", "9:30")]))
    last = f.summary[-1]
    assert (last.ok, last.label, last.value) == (False, None, None)


def test_party_rows_keep_every_cell(spark):
    f = facts_of(spark, P.case_page())
    p0, p1 = f.parties
    assert (p0.name, p0.address, p0.role, p0.attorney, p0.n_cells) == (
        "Elm & Oak LLC",
        "1 Elm StSampleton",
        "P 1",
        "Counsel One",
        4,
    )
    assert (p1.attorney, p1.n_cells) == (None, 3)


def test_header_rows_are_not_party_rows(spark):
    f = facts_of(spark, P.case_page(parties=[]))
    assert f.has_parties and f.parties == []


def test_truncated_page_gives_complete_rows(spark):
    html = P.case_page()
    cut = html[: html.index("<td>Tenant One")]
    f = facts_of(spark, cut, "timeout")
    assert len(f.summary) == 8
    assert [p.name for p in f.parties] == ["Elm & Oak LLC"]


def test_empty_page(spark):
    f = facts_of(spark, "", "timeout")
    assert (f.has_summary, f.has_parties, f.summary, f.parties) == (False, False, [], [])


def test_id_attribute_variants(spark):
    html = P.case_page().replace('id="case_summary_table"', "class=x ID='case_summary_table'")
    f = facts_of(spark, html)
    assert f.has_summary and len(f.summary) == 8


def test_other_table_ids_do_not_match(spark):
    html = P.case_page().replace('id="case_summary_table"', 'id="case_summary_table_old"')
    f = facts_of(spark, html)
    assert not f.has_summary


def test_copies_of_a_page_count_once(spark):
    df = P.case_pages_df(spark, [(1, "CV1", P.case_page()), (1, "CV1", P.case_page())])
    assert cp.distinct_pages(cp.page_facts(df)).count() == 1
