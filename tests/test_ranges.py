import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docketflow.operators import ranges

START = dt.date(2022, 6, 6)


def windows(spark, start, end, max_period=7):
    df = spark.createDataFrame([(1, start, end)], "request_id long, range_start date, range_end date")
    rows = ranges.date_windows(df, max_period).orderBy("window_id").collect()
    return [((r.window_start - start).days, (r.window_end - start).days) for r in rows]


@pytest.mark.parametrize(
    "end,expected",
    [
        (0, [(0, 0)]),
        (4, [(0, 4)]),
        (7, [(0, 7)]),
        (8, [(0, 7), (8, 8)]),
        (15, [(0, 7), (8, 15)]),
        (16, [(0, 7), (8, 15), (16, 16)]),
        (22, [(0, 7), (8, 15), (16, 22)]),
    ],
)
def test_date_windows(spark, end, expected):
    assert windows(spark, START, START + dt.timedelta(days=end)) == expected


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=0, max_value=400), st.integers(min_value=1, max_value=10))
def test_windows_cover_the_range_exactly_once(spark, days, max_period):
    got = windows(spark, START, START + dt.timedelta(days=days), max_period)
    covered = [d for a, b in got for d in range(a, b + 1)]
    assert covered == list(range(days + 1))
    assert all(b - a <= max_period for a, b in got)


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, start_arg string, end_arg string, as_of date")


def test_validate_and_status(spark):
    as_of = dt.date(2023, 1, 31)
    df = requests(
        spark,
        [
            (1, None, None, as_of),
            (2, "01262023", "01272023", as_of),
            (3, "01282023", "01272023", as_of),
            (4, "01012023", "02152023", as_of),
            (5, "02302022", None, as_of),
            (6, None, "12012022", as_of),
        ],
    )
    hw = dt.date(2022, 12, 31)
    v = ranges.validate_requests(ranges.resolve_requests(df, hw))
    rows = {
        r.request_id: (r.range_start, r.range_end, r.error, r.status)
        for r in v.withColumn("status", ranges.run_status(F.col("error"), F.col("start_derived"))).collect()
    }
    assert rows[1] == (dt.date(2023, 1, 1), as_of, None, "run")
    assert rows[2][2:] == (None, "run")
    assert rows[3][2:] == ("start_after_end", "invalid")
    assert rows[4][2:] == ("end_after_today", "invalid")
    assert rows[5][0] is None and rows[5][2:] == ("bad_date", "invalid")
    assert rows[6][2:] == ("start_after_end", "empty")


def test_batch_count_can_differ_from_windows(spark):
    df = spark.createDataFrame(
        [(1, START, START), (2, START, START + dt.timedelta(days=8)), (3, START, START + dt.timedelta(days=16))],
        "request_id long, range_start date, range_end date",
    )
    got = {r.request_id: (r.day_span, r.batches, r.window_total) for r in ranges.batch_count(df).collect()}
    assert got == {1: (0, 0, 1), 2: (8, 1, 2), 3: (16, 2, 3)}


def test_resolve_run_on_the_driver():
    hw = dt.date(2022, 12, 31)
    as_of = dt.date(2023, 1, 10)
    assert ranges.resolve_run(hw, as_of) == (dt.date(2023, 1, 1), as_of)
    assert ranges.resolve_run(as_of, as_of) is None
    with pytest.raises(ranges.RangeError):
        ranges.resolve_run(hw, as_of, dt.date(2023, 1, 5), dt.date(2023, 1, 4))
    with pytest.raises(ranges.RangeError):
        ranges.resolve_run(hw, as_of, None, dt.date(2023, 2, 1))
    with pytest.raises(ranges.RangeError):
        ranges.resolve_run(None, as_of)


def test_parse_compact_on_the_driver():
    assert ranges.parse_compact("06062022") == dt.date(2022, 6, 6)
    assert ranges.parse_compact("02302022") is None
    assert ranges.parse_compact(" 6062022") is None
