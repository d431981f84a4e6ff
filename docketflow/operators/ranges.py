"""Run ranges: resolving, validating and cutting them into search windows.

A run processes filing dates from ``start`` to ``end``.  A missing start
defaults to the day after the store's latest filing date (its high-water
mark) and a missing end to the run date.  The site searches at most eight
dates at a time, so a range is cut into adjacent windows of
``max_period + 1`` dates, both ends included, the last one clamped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.functions.dates import compact, parse_compact_date, slashed
from docketflow.operators.store import HIGH_WATER_MARK_SQL


class RangeError(ValueError):
    """An explicit range that cannot be run."""


def resolve_requests(requests: DataFrame, high_water: dt.date | None) -> DataFrame:
    """Add ``range_start``, ``range_end`` and ``start_derived`` to each request.

    ``high_water`` is the store's latest filing date, a scalar computed once.
    """
    derived_start = F.date_add(F.lit(high_water).cast("date"), 1)
    start_given = F.col("start_arg").isNotNull()
    end_given = F.col("end_arg").isNotNull()
    return requests.select(
        "*",
        F.when(start_given, parse_compact_date(F.col("start_arg")))
        .otherwise(derived_start)
        .alias("range_start"),
        F.when(end_given, parse_compact_date(F.col("end_arg")))
        .otherwise(F.col("as_of"))
        .alias("range_end"),
        (~start_given).alias("start_derived"),
    )


def range_error(start: Column, end: Column, as_of: Column, start_arg: Column, end_arg: Column) -> Column:
    """``bad_date``, ``start_after_end``, ``end_after_today`` or null, first that applies."""
    bad = start.isNull() | (end_arg.isNotNull() & end.isNull()) | end.isNull()
    return (
        F.when(bad, F.lit("bad_date"))
        .when(start > end, F.lit("start_after_end"))
        .when(end > as_of, F.lit("end_after_today"))
    )


def validate_requests(resolved: DataFrame) -> DataFrame:
    """Add ``error`` to resolved requests."""
    return resolved.withColumn(
        "error",
        range_error(
            F.col("range_start"), F.col("range_end"), F.col("as_of"), F.col("start_arg"), F.col("end_arg")
        ),
    )


def run_status(error: Column, derived: Column) -> Column:
    """``run``, ``empty`` (a derived start after the end) or ``invalid``."""
    return (
        F.when(error.isNull(), F.lit("run"))
        .when((error == "start_after_end") & derived, F.lit("empty"))
        .otherwise(F.lit("invalid"))
    )


def window_count(start: Column, end: Column, period_days: int = schema.MAX_PERIOD + 1) -> Column:
    return (F.floor(F.datediff(end, start) / period_days) + 1).cast("int")


def date_windows(valid: DataFrame, max_period: int = schema.MAX_PERIOD) -> DataFrame:
    """Adjacent windows of ``max_period + 1`` dates covering each range exactly once.

    ``valid`` has ``range_start <= range_end``; other keys are carried along.
    """
    period = max_period + 1
    n = F.floor(F.datediff("range_end", "range_start") / period).cast("int")
    keys = [c for c in valid.columns if c not in ("range_start", "range_end")]
    exploded = valid.select(
        *keys, "range_start", "range_end", F.posexplode(F.sequence(F.lit(0), n)).alias("window_id", "_i")
    )
    start = F.date_add("range_start", F.col("window_id") * period)
    return exploded.select(
        *keys,
        F.col("window_id").cast("int").alias("window_id"),
        start.alias("window_start"),
        F.least(F.date_add(start, max_period), F.col("range_end")).alias("window_end"),
    )


def batch_count(valid: DataFrame, max_period: int = schema.MAX_PERIOD) -> DataFrame:
    """The loop bound ``ceil(days / (max_period + 1))`` beside the true window count."""
    period = max_period + 1
    span = F.datediff("range_end", "range_start")
    return valid.select(
        "request_id",
        span.cast("int").alias("day_span"),
        F.ceil(span / period).cast("long").alias("batches"),
        window_count(F.col("range_start"), F.col("range_end"), period).cast("long").alias("window_total"),
    )


def format_window_dates(windows: DataFrame) -> DataFrame:
    """Window bounds in the site's compact (MMddyyyy) and slashed (MM/dd/yyyy) forms."""
    return windows.select(
        "request_id",
        "window_id",
        compact(F.col("window_start")).alias("start_compact"),
        compact(F.col("window_end")).alias("end_compact"),
        slashed(F.col("window_start")).alias("start_slashed"),
        slashed(F.col("window_end")).alias("end_slashed"),
    )


def resolve_run(
    high_water: dt.date | None,
    as_of: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> tuple[dt.date, dt.date] | None:
    """Resolve one run's range on the driver.

    Returns ``(start, end)``, or ``None`` when the start was derived and the
    store is already current.  Raises ``RangeError`` for an explicit range
    that is invalid, or when there is no start at all.
    """
    derived = start is None
    if derived:
        if high_water is None:
            raise RangeError("the store holds no filing date; give an explicit start")
        start = high_water + dt.timedelta(days=1)
    end = as_of if end is None else end
    if start > end:
        if derived:
            return None
        raise RangeError(f"start {start} is after end {end}")
    if end > as_of:
        raise RangeError(f"end {end} is after the run date {as_of}")
    return start, end


def check_range(start: dt.date, end: dt.date, as_of: dt.date) -> None:
    """Raise ``RangeError`` unless ``start <= end <= as_of``."""
    if start is None or end is None:
        raise RangeError("a range bound is missing or does not parse")
    if start > end:
        raise RangeError(f"start {start} is after end {end}")
    if end > as_of:
        raise RangeError(f"end {end} is after the run date {as_of}")


def parse_compact(text: str | None) -> dt.date | None:
    """Parse a typed ``MMddyyyy`` bound on the driver; None when malformed or impossible."""
    if text is None or len(text) != 8 or not text.isdigit():
        return None
    try:
        return dt.date(int(text[4:]), int(text[:2]), int(text[2:4]))
    except ValueError:
        return None


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over ``run_requests`` and ``case_store`` that state what
# the range operators return.  Tests compare the Spark jobs with them.


def _sql_compact(col: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({col}, '\d{{8}}') "
        f"THEN CAST(try_strptime({col}, '%m%d%Y') AS DATE) END"
    )


PARSE_COMPACT_DATE_SQL = (
    f"SELECT request_id, {_sql_compact('start_arg')} AS start_date, "
    f"{_sql_compact('end_arg')} AS end_date FROM run_requests"
)

_SQL_RESOLVED = f"""
hw AS ({HIGH_WATER_MARK_SQL}),
resolved AS (
    SELECT request_id, start_arg, end_arg, as_of,
           CASE WHEN start_arg IS NOT NULL THEN {_sql_compact('start_arg')}
                ELSE (SELECT max_filed_date + CAST(1 AS INTEGER) FROM hw) END AS range_start,
           CASE WHEN end_arg IS NOT NULL THEN {_sql_compact('end_arg')} ELSE as_of END AS range_end,
           start_arg IS NULL AS start_derived
    FROM run_requests),
checked AS (
    SELECT *,
           CASE WHEN range_start IS NULL OR range_end IS NULL THEN 'bad_date'
                WHEN range_start > range_end THEN 'start_after_end'
                WHEN range_end > as_of THEN 'end_after_today' END AS error
    FROM resolved),
windows AS (
    SELECT request_id, window_id, range_start + CAST(8 * window_id AS INTEGER) AS window_start,
           least(range_start + CAST(8 * window_id + 7 AS INTEGER), range_end) AS window_end
    FROM (SELECT request_id, range_start, range_end,
                 unnest(range(0, date_diff('day', range_start, range_end) // 8 + 1)) AS window_id
          FROM checked WHERE error IS NULL))
"""

RESOLVE_RANGE_SQL = f"WITH {_SQL_RESOLVED} SELECT request_id, range_start, range_end, start_derived FROM resolved"

VALIDATE_RANGE_SQL = f"WITH {_SQL_RESOLVED} SELECT request_id, range_start, range_end, error FROM checked"

DATE_WINDOWS_SQL = (
    f"WITH {_SQL_RESOLVED} SELECT request_id, CAST(window_id AS INTEGER) AS window_id, "
    "window_start, window_end FROM windows"
)

BATCH_COUNT_SQL = f"""
WITH {_SQL_RESOLVED}
SELECT request_id, CAST(date_diff('day', range_start, range_end) AS INTEGER) AS day_span,
       CAST(ceil(date_diff('day', range_start, range_end) / 8) AS BIGINT) AS batches,
       (SELECT count(*) FROM windows w WHERE w.request_id = c.request_id) AS window_total
FROM checked c WHERE error IS NULL
"""

FORMAT_WINDOW_DATES_SQL = f"""
WITH {_SQL_RESOLVED}
SELECT request_id, CAST(window_id AS INTEGER) AS window_id,
       strftime(window_start, '%m%d%Y') AS start_compact, strftime(window_end, '%m%d%Y') AS end_compact,
       strftime(window_start, '%m/%d/%Y') AS start_slashed, strftime(window_end, '%m/%d/%Y') AS end_slashed
FROM windows
"""

RESOLVE_RUN_REQUESTS_SQL = f"""
WITH {_SQL_RESOLVED},
status AS (
    SELECT *,
           CASE WHEN error IS NULL THEN 'run'
                WHEN start_derived AND error = 'start_after_end' THEN 'empty'
                ELSE 'invalid' END AS status
    FROM checked)
SELECT request_id, range_start, range_end, status,
       CAST(CASE WHEN status = 'run'
                 THEN (SELECT count(*) FROM windows w WHERE w.request_id = s.request_id)
                 ELSE 0 END AS INTEGER) AS window_count
FROM status s
"""
