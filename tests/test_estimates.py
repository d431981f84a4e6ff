"""The two estimating jobs against exact values computed with DuckDB and Python."""

import datetime as dt
import math
import os
import re

import duckdb

from docketflow import jobs
from docketflow.operators.store import DEDUPE_STORE_SQL

DATED = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})[ \t\n\x0b\f\r]*-", re.S)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["case_pages", "case_store"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def test_distinct_captured_cases_per_month(spark, small_dir):
    exact = {
        month: (cases, captures)
        for month, cases, captures in _duck(small_dir)
        .execute(
            """
            SELECT CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE),
                   count(DISTINCT case_number), count(*)
            FROM case_pages GROUP BY 1
            """
        )
        .fetchall()
    }
    got = {r.fetch_month: (r.cases, r.captures) for r in jobs.approx_distinct_captured_cases(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for month, (cases, captures) in exact.items():
        assert got[month][1] == captures
        # HyperLogLog++ with a 2% relative standard deviation; allow five deviations.
        assert abs(got[month][0] - cases) <= max(2, math.ceil(0.1 * cases)), month


def _disposition_date(text):
    m = DATED.match(text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def test_days_to_disposition_quartiles(spark, small_dir):
    rows = _duck(small_dir).execute(f"SELECT court, filed_date, disposition FROM ({DEDUPE_STORE_SQL})").fetchall()
    days = {}
    for court, filed, disposition in rows:
        decided = _disposition_date(disposition)
        if filed is not None and decided is not None:
            days.setdefault(court, []).append((decided - filed).days)
    got = {r.court: r for r in jobs.approx_days_to_disposition(spark, small_dir).collect()}
    assert set(got) == set(days)
    for court, values in days.items():
        values.sort()
        n = len(values)
        assert got[court].cases == n
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            # The estimate is a value of the column whose rank is within one place of p * n.
            rank = max(1, math.ceil(p * n))
            allowed = values[max(0, rank - 2) : min(n, rank + 1)]
            assert getattr(got[court], col) in allowed, (court, col)
