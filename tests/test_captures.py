"""Pages are chosen from metadata and dropped before anything parses them."""

import datetime as dt

from docketflow.operators import captures
from docketflow.operators import case_pages as cp
from docketflow.plans import backfill as bf
from tests import pages as P


def day(n):
    return dt.datetime(2022, 7, n)


def captured(spark):
    summary = [("Case Number:", "CV1"), ("Filed Date:", "07/05/2022")]
    rows = [(i, "CV1", P.case_page(summary, None), day(1 + i % 20)) for i in range(300)]
    rows += [(400 + i, f"CV{2 + i}", P.case_page([("Case Number:", f"CV{2 + i}")], None), day(3)) for i in range(50)]
    return P.case_pages_df(spark, [*rows, rows[19]])


def test_only_chosen_pages_pass(spark):
    pages = captured(spark)
    wanted = spark.createDataFrame([("CV1",), ("CV7",), ("CV7",), (None,)], "case_number string")
    ids = captures.newest_page_ids(pages, wanted)
    assert sorted(map(tuple, ids.collect())) == [("CV1", 299), ("CV7", 405)]
    assert sorted(r.page_id for r in captures.pages_among(pages, ids).collect()) == [299, 405]
    assert captures.pages_among(pages, ids.limit(0)).count() == 0


def test_result_is_the_same_with_a_crowded_filter(spark, monkeypatch):
    pages = captured(spark)
    every = captures.latest_capture(cp.page_records(cp.page_facts(pages), None), ["request_case_number"]).collect()
    for bits in (captures.FILTER_BITS, 8):
        monkeypatch.setattr(captures, "FILTER_BITS", bits)
        found = bf.newest_page_records(pages, None).collect()
        assert sorted(found, key=str) == sorted(every, key=str)


def test_pages_are_filtered_before_the_parse_and_never_shuffled(spark, small_dir):
    from docketflow.sources.tables import case_pages

    plan = bf.newest_page_records(case_pages(spark, small_dir), None)._jdf.queryExecution().optimizedPlan().toString()
    parse, join = plan.index("regexp_extract_all"), plan.index("Join Inner", plan.index("regexp_extract_all"))
    assert parse < join  # further down in the printed tree is earlier in the work
    assert "Repartition" not in plan


def test_a_second_run_parses_only_new_pages(spark, scratch_dir, monkeypatch):
    pages, folder = captured(spark), f"{scratch_dir}/kept"
    first = bf.kept_page_records(pages, dt.date(2022, 8, 1), folder).collect()
    parsed, facts = [], cp.page_facts

    def counted(chosen):
        parsed.append(chosen.count())
        return facts(chosen)

    monkeypatch.setattr(cp, "page_facts", counted)
    again = bf.kept_page_records(pages, dt.date(2022, 8, 2), folder).collect()
    new = P.case_pages_df(spark, [(900, "CV1", P.case_page([("Case Number:", "CV1"), ("Judge:", "New")], None), day(28))])
    more = bf.kept_page_records(pages.unionByName(new), dt.date(2022, 8, 2), folder).collect()
    # The first count of each run is of the schema only, which parses nothing.
    assert parsed[1::2] == [0, 1]
    assert {r.last_updated for r in again} == {dt.date(2022, 8, 2)} and len(again) == len(first) == 51
    assert {r.case_number: r.judge for r in more}["CV1"] == "NEW"
