"""Operators over the case store: typed reading, blanks, open cases, duplicates.

The store is kept as text, the way a CSV file reads back.  ``read_case_store``
is the single place where text becomes typed rows: the fourteen text columns
are taken by name and unchanged, the two date columns are parsed, unknown
columns are dropped and absent ones come out null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.functions.dates import month_start, parse_store_date, split_disposition
from docketflow.functions.text import blank_to_null as blank_col
from docketflow.functions.text import is_blank


def _by_name(raw: DataFrame) -> DataFrame:
    """Rename CSV headers (``CASE NUMBER``) to column names (``case_number``)."""
    renames = {h: c for h, c in schema.HEADER_TO_COLUMN.items() if h in raw.columns}
    return raw.withColumnsRenamed(renames) if renames else raw


def read_case_store(raw: DataFrame) -> DataFrame:
    """Typed case rows from the text store, one per stored row."""
    raw = _by_name(raw)
    present = set(raw.columns)
    cols = []
    for name in schema.CASE_COLUMNS:
        value = F.col(name).cast("string") if name in present else F.lit(None).cast("string")
        if name in schema.DATE_COLUMNS:
            value = parse_store_date(value)
        cols.append(value.alias(name))
    return raw.select(*cols)


def blank_to_null(cases: DataFrame) -> DataFrame:
    """Null every empty or whitespace-only text value; dates and other text untouched."""
    return cases.select(
        *[
            blank_col(F.col(c)).alias(c) if c in schema.TEXT_COLUMNS else F.col(c)
            for c in cases.columns
        ]
    )


def open_cases(cases: DataFrame) -> DataFrame:
    """Distinct case numbers with at least one row whose disposition is null."""
    return (
        cases.where(F.col("disposition").isNull() & F.col("case_number").isNotNull())
        .select("case_number")
        .distinct()
    )


def high_water_mark(cases: DataFrame) -> DataFrame:
    """One row: the latest stored filing date, null when there is none."""
    return cases.agg(F.max("filed_date").alias("max_filed_date"))


def high_water_date(cases: DataFrame) -> dt.date | None:
    """The latest stored filing date as a Python value (a one-row aggregate)."""
    return high_water_mark(cases).first()["max_filed_date"]


def dedupe_store(cases: DataFrame) -> DataFrame:
    """One row per case number: the row updated last (null ``last_updated`` loses).

    A partial aggregate, so a case stored many times is reduced map-side.
    """
    rest = [c for c in cases.columns if c != "case_number"]
    picked = F.max_by(F.struct(*rest), F.struct("last_updated")).alias("_row")
    return (
        cases.where(F.col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(picked)
        .select("case_number", "_row.*")
    )


def store_duplicates(cases: DataFrame) -> DataFrame:
    """Case numbers stored more than once, with their count of distinct rows."""
    whole_row = F.struct(*[F.col(c) for c in cases.columns])
    return (
        cases.where(F.col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(whole_row).alias("distinct_rows"),
            F.max("last_updated").alias("latest_update"),
        )
        .where(F.col("row_count") > 1)
    )


def validate_case_store(raw: DataFrame) -> DataFrame:
    """Every raw store row with the reason it must be set aside, or null when usable."""
    raw = _by_name(raw)
    cols = set(raw.columns)

    def text(name: str):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    def bad_date(name: str):
        return text(name).isNotNull() & parse_store_date(text(name)).isNull()

    reason = (
        F.when(text("case_id").isNotNull(), F.lit("legacy_issue_row"))
        .when(text("case_number").isNull() | is_blank(text("case_number")), F.lit("no_case_number"))
        .when(bad_date("filed_date"), F.lit("bad_filed_date"))
        .when(bad_date("last_updated"), F.lit("bad_last_updated"))
    )
    return raw.select(
        text("case_number").alias("case_number"),
        text("case_id").alias("case_id"),
        reason.alias("reason"),
        *[text(c).alias(f"_raw_{c}") for c in schema.CASE_COLUMNS if c != "case_number"],
    )


def usable_store(validated: DataFrame) -> DataFrame:
    """The usable rows of ``validate_case_store``, read as typed case rows."""
    raw = validated.where(F.col("reason").isNull()).select(
        "case_number",
        *[F.col(f"_raw_{c}").alias(c) for c in schema.CASE_COLUMNS if c != "case_number"],
    )
    return read_case_store(raw)


def with_split_disposition(cases: DataFrame) -> DataFrame:
    """Add ``disposition_date`` and ``outcome`` from a ``date - outcome`` disposition."""
    day, outcome = split_disposition(F.col("disposition"))
    return cases.withColumns({"disposition_date": day, "outcome": outcome})


def split_dispositions(cases: DataFrame) -> DataFrame:
    """Rows with a disposition, split into its date and outcome text."""
    return with_split_disposition(cases.where(F.col("disposition").isNotNull())).select(
        "case_number", "disposition", "disposition_date", "outcome"
    )


def assign_windows(cases: DataFrame, origin: dt.date, period_days: int = schema.MAX_PERIOD + 1) -> DataFrame:
    """Pair each case with the search window, counted from ``origin``, holding its filing date.

    An equi-computation, not a range join: the window id is arithmetic on the
    date, so no window table is joined and nothing is broadcast.
    """
    days = F.datediff(F.col("filed_date"), F.lit(origin))
    window_id = F.floor(days / period_days).cast("int")
    start = F.date_add(F.lit(origin), window_id * period_days)
    return cases.where(F.col("filed_date") >= F.lit(origin)).select(
        "case_number",
        "filed_date",
        window_id.alias("window_id"),
        start.alias("window_start"),
        F.date_add(start, period_days - 1).alias("window_end"),
    )


def disposition_outcomes(cases: DataFrame) -> DataFrame:
    """Decided cases (one row per case) counted by outcome and disposition month."""
    decided = with_split_disposition(dedupe_store(cases).where(F.col("disposition").isNotNull()))
    return decided.groupBy(
        "outcome", month_start(F.col("disposition_date")).alias("disposition_month")
    ).agg(F.count("case_number").alias("cases"))


def landlord_filing_counts(cases: DataFrame) -> DataFrame:
    """Cases per plaintiff and filing year, with how many are still open."""
    latest = dedupe_store(cases)
    return latest.groupBy(
        "plaintiff_name", F.year("filed_date").cast("int").alias("filing_year")
    ).agg(
        F.count("case_number").alias("cases"),
        F.count(F.when(F.col("disposition").isNull(), F.col("case_number"))).alias("still_open"),
    )


def representation_rates(cases: DataFrame) -> DataFrame:
    """Cases per court and filing year, and how many have an attorney on each side.

    One row per case (``dedupe_store``); an attorney counts when the value is
    present and not blank.  The shares are of all cases of the group.
    """
    latest = dedupe_store(cases)

    def represented(col: str):
        return F.count(F.when(F.col(col).isNotNull() & ~is_blank(F.col(col)), F.col("case_number")))

    counts = latest.groupBy("court", F.year("filed_date").cast("int").alias("filing_year")).agg(
        F.count("case_number").alias("cases"),
        represented("plaintiff_attorney").alias("plaintiff_represented"),
        represented("defendant_attorney").alias("defendant_represented"),
    )
    return counts.select(
        "*",
        (F.col("plaintiff_represented") / F.col("cases")).alias("plaintiff_share"),
        (F.col("defendant_represented") / F.col("cases")).alias("defendant_share"),
    )


def judge_caseload(cases: DataFrame) -> DataFrame:
    """Cases per judge and filing year, split into decided and still open (one row per case)."""
    latest = dedupe_store(cases)
    decided = F.col("disposition").isNotNull()
    return latest.groupBy("judge", F.year("filed_date").cast("int").alias("filing_year")).agg(
        F.count("case_number").alias("cases"),
        F.count(F.when(decided, F.col("case_number"))).alias("decided"),
        F.count(F.when(~decided, F.col("case_number"))).alias("still_open"),
    )


def approx_days_to_disposition(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of days from filing to disposition per court (rank error 1/accuracy)."""
    decided = with_split_disposition(dedupe_store(cases)).where(
        F.col("filed_date").isNotNull() & F.col("disposition_date").isNotNull()
    )
    days = F.datediff("disposition_date", "filed_date")
    q = F.percentile_approx(days, [0.25, 0.5, 0.75], accuracy)
    return (
        decided.groupBy("court")
        .agg(F.count("*").alias("cases"), q.alias("q"))
        .select(
            "court",
            "cases",
            F.col("q")[0].cast("int").alias("p25"),
            F.col("q")[1].cast("int").alias("p50"),
            F.col("q")[2].cast("int").alias("p75"),
        )
    )


def append_cases(store: DataFrame, new: DataFrame, skip_existing: bool = False) -> DataFrame:
    """Stored rows followed by new rows, aligned by column name.

    With ``skip_existing`` a new case whose number is already stored is left
    out (a left anti join on the case number), so replaying a run adds nothing.
    """
    new = new.select(*[c for c in schema.CASE_COLUMNS if c in new.columns])
    if skip_existing:
        stored = store.where(F.col("case_number").isNotNull()).select("case_number")
        new = new.join(stored, "case_number", "left_anti")
    return store.select(*schema.CASE_COLUMNS).unionByName(new, allowMissingColumns=True)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the raw ``case_store`` table that state what the
# operators above return.  Tests run them beside the Spark jobs on small
# folders and compare the rows.

# One whitespace character as Python's ``str.isspace`` defines it, for RE2.
_SQL_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_store_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, "
        r"'\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?') "
        f"THEN CAST(try_strptime(left({col}, 10), '%Y-%m-%d') AS DATE) END"
    )


def _sql_blank(col: str) -> str:
    return f"regexp_full_match({col}, '{_SQL_WS}*')"


SQL_TYPED_STORE = (
    "typed AS (SELECT "
    + ", ".join(
        f"{_sql_store_date(c)} AS {c}" if c in schema.DATE_COLUMNS else c for c in schema.CASE_COLUMNS
    )
    + " FROM case_store)"
)
_SQL_LATEST_ROWS = (
    "latest AS (SELECT * FROM typed WHERE case_number IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY last_updated DESC NULLS LAST) = 1)"
)
_SQL_DISPOSITION = r"'(?s)^(\d{1,2}/\d{1,2}/\d{4})[ \t\n\x{0B}\f\r]*-[ \t\n\x{0B}\f\r]*(.*)$'"
_SQL_SPLIT = (
    f"CASE WHEN regexp_matches(disposition, {_SQL_DISPOSITION}) THEN "
    f"CAST(try_strptime(regexp_extract(disposition, {_SQL_DISPOSITION}, 1), '%m/%d/%Y') AS DATE) END "
    "AS disposition_date, "
    f"CASE WHEN regexp_matches(disposition, {_SQL_DISPOSITION}) THEN "
    f"regexp_extract(disposition, {_SQL_DISPOSITION}, 2) ELSE disposition END AS outcome"
)

READ_CASE_STORE_SQL = f"WITH {SQL_TYPED_STORE} SELECT * FROM typed"

BLANK_TO_NULL_SQL = (
    f"WITH {SQL_TYPED_STORE} SELECT "
    + ", ".join(
        c if c in schema.DATE_COLUMNS else f"CASE WHEN NOT {_sql_blank(c)} THEN {c} END AS {c}"
        for c in schema.CASE_COLUMNS
    )
    + " FROM typed"
)

OPEN_CASES_SQL = (
    f"WITH {SQL_TYPED_STORE} SELECT DISTINCT case_number FROM typed "
    "WHERE disposition IS NULL AND case_number IS NOT NULL"
)

HIGH_WATER_MARK_SQL = f"WITH {SQL_TYPED_STORE} SELECT max(filed_date) AS max_filed_date FROM typed"

SPLIT_DISPOSITION_SQL = (
    f"WITH {SQL_TYPED_STORE} SELECT case_number, disposition, {_SQL_SPLIT} "
    "FROM typed WHERE disposition IS NOT NULL"
)

DEDUPE_STORE_SQL = f"WITH {SQL_TYPED_STORE}, {_SQL_LATEST_ROWS} SELECT * FROM latest"

STORE_DUPLICATES_SQL = f"""
WITH {SQL_TYPED_STORE},
keyed AS (SELECT * FROM typed WHERE case_number IS NOT NULL),
counts AS (
    SELECT case_number, count(*) AS row_count, max(last_updated) AS latest_update
    FROM keyed GROUP BY case_number HAVING count(*) > 1),
kinds AS (SELECT case_number, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM keyed) GROUP BY case_number)
SELECT case_number, row_count, distinct_rows, latest_update
FROM counts JOIN kinds USING (case_number)
"""

VALIDATE_CASE_STORE_SQL = f"""
SELECT case_number, case_id,
    CASE WHEN case_id IS NOT NULL THEN 'legacy_issue_row'
         WHEN case_number IS NULL OR {_sql_blank("case_number")} THEN 'no_case_number'
         WHEN filed_date IS NOT NULL AND {_sql_store_date("filed_date")} IS NULL THEN 'bad_filed_date'
         WHEN last_updated IS NOT NULL AND {_sql_store_date("last_updated")} IS NULL THEN 'bad_last_updated'
    END AS reason
FROM case_store
"""

ASSIGN_WINDOWS_SQL = f"""
WITH {SQL_TYPED_STORE},
ids AS (
    SELECT case_number, filed_date,
           CAST(floor(date_diff('day', DATE '2019-01-01', filed_date) / 8) AS INTEGER) AS window_id
    FROM typed WHERE filed_date >= DATE '2019-01-01')
SELECT case_number, filed_date, window_id,
       DATE '2019-01-01' + 8 * window_id AS window_start,
       DATE '2019-01-01' + 8 * window_id + 7 AS window_end
FROM ids
"""

DISPOSITION_OUTCOMES_SQL = f"""
WITH {SQL_TYPED_STORE}, {_SQL_LATEST_ROWS},
split AS (SELECT case_number, {_SQL_SPLIT} FROM latest WHERE disposition IS NOT NULL)
SELECT outcome, CAST(date_trunc('month', disposition_date) AS DATE) AS disposition_month,
       count(case_number) AS cases
FROM split GROUP BY ALL
"""

LANDLORD_FILING_COUNTS_SQL = f"""
WITH {SQL_TYPED_STORE}, {_SQL_LATEST_ROWS}
SELECT plaintiff_name, CAST(year(filed_date) AS INTEGER) AS filing_year,
       count(DISTINCT case_number) AS cases,
       count(DISTINCT case_number) FILTER (WHERE disposition IS NULL) AS still_open
FROM latest GROUP BY ALL
"""

REPRESENTATION_RATES_SQL = f"""
WITH {SQL_TYPED_STORE}, {_SQL_LATEST_ROWS},
counts AS (
    SELECT court, CAST(year(filed_date) AS INTEGER) AS filing_year, count(*) AS cases,
           count(*) FILTER (WHERE plaintiff_attorney IS NOT NULL AND NOT {_sql_blank("plaintiff_attorney")})
               AS plaintiff_represented,
           count(*) FILTER (WHERE defendant_attorney IS NOT NULL AND NOT {_sql_blank("defendant_attorney")})
               AS defendant_represented
    FROM latest GROUP BY ALL)
SELECT *, plaintiff_represented / cases AS plaintiff_share, defendant_represented / cases AS defendant_share
FROM counts
"""

JUDGE_CASELOAD_SQL = f"""
WITH {SQL_TYPED_STORE}, {_SQL_LATEST_ROWS}
SELECT judge, CAST(year(filed_date) AS INTEGER) AS filing_year, count(*) AS cases,
       count(*) FILTER (WHERE disposition IS NOT NULL) AS decided,
       count(*) FILTER (WHERE disposition IS NULL) AS still_open
FROM latest GROUP BY ALL
"""
