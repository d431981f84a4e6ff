"""The published case table, and what can be read from it about landlords, tenants and courts.

``publish_cases`` turns the store into one clean row per case.  The other functions take that table.
Groups that can hold a large share of all cases (a common pair of names, an address that many landlords
share) are counted in pieces before they meet, so that no task gets a whole group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow import schema
from docketflow.functions.dates import month_start
from docketflow.functions.text import WS_CLASS, strip_text
from docketflow.operators.components import components
from docketflow.operators.store import (
    _SQL_SPLIT,
    _SQL_WS,
    SQL_TYPED_STORE,
    VALIDATE_CASE_STORE_SQL,
    blank_to_null,
    usable_store,
    validate_case_store,
    with_split_disposition,
)

PUBLISHED_COLUMNS = [
    "case_number",
    "court",
    "case_caption",
    "judge",
    "filed_date",
    "case_type",
    "amount",
    "is_open",
    "disposition_date",
    "outcome",
    "days_to_disposition",
    "plaintiff_name",
    "plaintiff_address",
    "plaintiff_attorney",
    "defendant_name",
    "defendant_address",
    "defendant_attorney",
    "last_updated",
]
#: Digits before the point that an amount of eighteen digits can hold.
WHOLE_DIGITS = 16


def parse_amount(text: Column) -> Column:
    """The number in an amount such as ``$1,250.00``; null for any other text.

    Commas may stand between digits, and one or two decimals after a point.
    """
    text = strip_text(text)
    digits = F.regexp_replace(text, "[$,]", "")
    fits = text.rlike(r"^\$?[0-9]+(?:,[0-9]+)*(?:\.[0-9]{1,2})?$") & (F.length(F.substring_index(digits, ".", 1)) <= WHOLE_DIGITS)
    return F.when(fits, digits.try_cast("decimal(18,2)"))


def publish_cases(raw_store: DataFrame) -> DataFrame:
    """One row per usable stored case: the row updated last, typed, with its disposition split.

    Of rows updated on the same day the greatest counts, column by column in store order, so the result
    does not depend on the order of the store.
    """
    cases = blank_to_null(usable_store(validate_case_store(raw_store)))
    rest = [c for c in schema.CASE_COLUMNS if c not in ("case_number", "last_updated")]
    latest = cases.groupBy("case_number").agg(F.max(F.struct("last_updated", *rest)).alias("row"))
    split = with_split_disposition(latest.select("case_number", "row.*"))
    return split.withColumns(
        {
            "amount": parse_amount(F.col("amount")),
            "is_open": F.col("disposition").isNull(),
            "days_to_disposition": F.datediff("disposition_date", "filed_date"),
        }
    ).select(*PUBLISHED_COLUMNS)


def zip_code(address: Column) -> Column:
    """The five-digit ZIP code that ends an address; null without one."""
    found = F.regexp_extract(strip_text(address), r"(?:^|[^0-9])([0-9]{5})(?:-[0-9]{4})?$", 1)
    return F.when(found != "", found)


def filings_by_zip(published: DataFrame) -> DataFrame:
    """Cases per ZIP code at the end of the tenant's address and filing month."""
    return published.groupBy(
        zip_code(F.col("defendant_address")).alias("zip"), month_start(F.col("filed_date")).alias("filed_month")
    ).agg(F.count("*").alias("cases"))


def open_case_age(cases: DataFrame, as_of: dt.date | None = None, band: int = 30) -> DataFrame:
    """Open cases of the typed store per court and age band, the backlog that a refresh must check.

    A case counts once per court, from its earliest filing date there.  ``as_of`` defaults to the store's
    latest update.
    """
    if as_of is None:
        as_of = cases.agg(F.max("last_updated")).first()[0]
    waiting = cases.where(F.col("case_number").isNotNull() & F.col("disposition").isNull())
    filed = waiting.groupBy("court", "case_number").agg(F.min("filed_date").alias("filed"))
    age = F.datediff(F.lit(as_of).cast("date"), "filed")
    return filed.groupBy("court", (F.floor(age / band) * band).cast("int").alias("age_from")).agg(F.count("*").alias("cases"))


def time_to_disposition(published: DataFrame) -> DataFrame:
    """The share of cases still open after so many days, per court (the Kaplan-Meier estimate).

    Open cases count as watched until their last update.  Cases are reduced to one row per court and day
    first, so the running totals go over days and not over cases.
    """
    decided = F.col("disposition_date").isNotNull()
    days = F.when(decided, F.col("days_to_disposition")).when(F.col("is_open"), F.datediff("last_updated", "filed_date"))
    per_day = (
        published.select("court", days.alias("days"), decided.cast("long").alias("decided"))
        .where("days >= 0")
        .groupBy("court", "days")
        .agg(F.sum("decided").alias("decided"), F.count("*").alias("cases"))
    )
    later = Window.partitionBy("court").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    sooner = Window.partitionBy("court").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    watched = per_day.withColumn("at_risk", F.sum("cases").over(later)).where("decided > 0")
    return watched.select(
        "court", "days", "at_risk", "decided", F.product(1 - F.col("decided") / F.col("at_risk")).over(sooner).alias("share_open")
    )


def _one_spaced(name: Column) -> Column:
    return strip_text(F.regexp_replace(F.upper(name), f"(?U){WS_CLASS}+", " "))


def serial_filings(published: DataFrame) -> DataFrame:
    """Cases of a landlord who filed against the same tenant more than once, numbered in order of filing.

    Each pair of names is numbered month by month, on top of what its earlier months hold, so a pair with
    very many cases is spread over many tasks.
    """
    named = published.where("plaintiff_name is not null and defendant_name is not null and filed_date is not null").select(
        "case_number",
        "plaintiff_name",
        "defendant_name",
        "defendant_address",
        "filed_date",
        _one_spaced(F.col("plaintiff_name")).alias("landlord"),
        _one_spaced(F.col("defendant_name")).alias("tenant"),
        month_start(F.col("filed_date")).alias("month"),
    )
    pair, part = ["landlord", "tenant"], ["landlord", "tenant", "month"]
    months = named.groupBy(*part).agg(F.count("*").alias("cases"), F.max("filed_date").alias("last"))
    earlier = Window.partitionBy(*pair).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(
        *part,
        F.sum("cases").over(Window.partitionBy(*pair)).alias("filings"),
        F.coalesce(F.sum("cases").over(earlier), F.lit(0)).alias("before"),
        F.max("last").over(earlier).alias("last_before"),
    ).where("filings > 1")
    inside = Window.partitionBy(*part).orderBy("filed_date", "case_number")
    previous = F.coalesce(F.lag("filed_date").over(inside), F.col("last_before"))
    return named.join(months, part).select(
        "case_number",
        "plaintiff_name",
        "defendant_name",
        "defendant_address",
        "filed_date",
        "filings",
        (F.col("before") + F.row_number().over(inside)).cast("int").alias("filing_no"),
        F.datediff("filed_date", previous).alias("days_since_previous"),
    )


def landlord_networks(published: DataFrame) -> DataFrame:
    """Plaintiff names that belong together because they share an address, directly or through others.

    Names and addresses are compared in upper case without white space.  Each address is a node of its own
    between the names that use it, so an address with many names brings one link per name, not one per
    pair.  Needs a checkpoint folder.
    """

    def compact(text: Column) -> Column:
        return F.regexp_replace(F.upper(text), f"(?U){WS_CLASS}+", "")

    names = published.where("plaintiff_name is not null").select(
        "plaintiff_name",
        F.concat(F.lit("n"), compact(F.col("plaintiff_name"))).alias("node"),
        F.concat(F.lit("a"), compact(F.col("plaintiff_address"))).alias("address"),
    )
    # Addresses are told from names by their first letter.
    links = names.where("address is not null").select(F.col("node").alias("a"), F.col("address").alias("b")).distinct()
    per_name = names.groupBy("plaintiff_name", "node").agg(F.count("*").alias("cases"))
    placed = per_name.join(components(links), "node", "left").select(
        "plaintiff_name", "cases", F.coalesce("component", "node").alias("component")
    ).checkpoint()
    whole = placed.groupBy("component").agg(
        F.min("plaintiff_name").alias("network"), F.count("*").alias("network_names"), F.sum("cases").alias("network_cases")
    )
    return placed.join(whole, "component").select("plaintiff_name", "network", "cases", "network_names", "network_cases")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over ``case_store`` that state what the functions above return; tests compare the rows.

_SQL_STRIP = f"'^{_SQL_WS}+|{_SQL_WS}+$'"


def _sql_filled(column: str) -> str:
    return f"CASE WHEN NOT regexp_full_match({column}, '{_SQL_WS}*') THEN {column} END"


_SQL_AMOUNT = f"regexp_replace(amount, {_SQL_STRIP}, '', 'g')"
_SQL_DIGITS = f"regexp_replace({_SQL_AMOUNT}, '[$,]', '', 'g')"
_TEXT = [c for c in schema.CASE_COLUMNS if c not in schema.DATE_COLUMNS]
SQL_PUBLISHED = f"""
judged AS ({VALIDATE_CASE_STORE_SQL.replace("SELECT case_number, case_id,", "SELECT *,", 1)}),
{SQL_TYPED_STORE.replace("FROM case_store", "FROM judged WHERE reason IS NULL")},
filled AS (SELECT * REPLACE ({", ".join(f"{_sql_filled(c)} AS {c}" for c in _TEXT)}) FROM typed),
greatest_rows AS (
    SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY last_updated DESC NULLS LAST,
        {", ".join(f"{c} DESC NULLS LAST" for c in schema.CASE_COLUMNS)}) = 1),
split AS (SELECT *, {_SQL_SPLIT} FROM greatest_rows),
published AS (
    SELECT case_number, court, case_caption, judge, filed_date, case_type,
           CASE WHEN regexp_full_match({_SQL_AMOUNT}, '[$]?[0-9]+(,[0-9]+)*([.][0-9]{{1,2}})?')
                 AND length(split_part({_SQL_DIGITS}, '.', 1)) <= {WHOLE_DIGITS}
                THEN try_cast({_SQL_DIGITS} AS DECIMAL(18, 2)) END AS amount,
           disposition IS NULL AS is_open, disposition_date, outcome,
           CAST(disposition_date - filed_date AS INTEGER) AS days_to_disposition,
           plaintiff_name, plaintiff_address, plaintiff_attorney, defendant_name, defendant_address,
           defendant_attorney, last_updated
    FROM split)
"""

PUBLISH_CASES_SQL = f"WITH {SQL_PUBLISHED} SELECT * FROM published"

SQL_ZIP = f"nullif(regexp_extract(defendant_address, '(^|[^0-9])([0-9]{{5}})(-[0-9]{{4}})?{_SQL_WS}*$', 2), '')"
FILINGS_BY_ZIP_SQL = f"""
WITH {SQL_PUBLISHED}
SELECT {SQL_ZIP} AS zip,
       CAST(date_trunc('month', filed_date) AS DATE) AS filed_month, count(*) AS cases
FROM published GROUP BY ALL
"""

OPEN_CASE_AGE_SQL = f"""
WITH {SQL_TYPED_STORE},
waiting AS (
    SELECT court, case_number, min(filed_date) AS filed FROM typed
    WHERE case_number IS NOT NULL AND disposition IS NULL GROUP BY ALL)
SELECT court, CAST(30 * floor(((SELECT max(last_updated) FROM typed) - filed) / 30) AS INTEGER) AS age_from, count(*) AS cases
FROM waiting GROUP BY ALL
"""

TIME_TO_DISPOSITION_SQL = f"""
WITH {SQL_PUBLISHED},
seen AS (
    SELECT court, disposition_date IS NOT NULL AS decided,
           CASE WHEN disposition_date IS NOT NULL THEN days_to_disposition
                WHEN is_open THEN CAST(last_updated - filed_date AS INTEGER) END AS days
    FROM published),
steps AS (
    SELECT court, days, count(*) AS decided,
           (SELECT count(*) FROM seen o WHERE o.court IS NOT DISTINCT FROM s.court AND o.days >= s.days) AS at_risk
    FROM seen s WHERE decided AND days >= 0 GROUP BY court, days)
SELECT court, days, at_risk, decided, product(1 - decided / at_risk) OVER (PARTITION BY court ORDER BY days) AS share_open
FROM steps
"""

SERIAL_FILINGS_SQL = f"""
WITH {SQL_PUBLISHED},
named AS (
    SELECT *, {", ".join(
        f"regexp_replace(regexp_replace(upper({c}), '{_SQL_WS}+', ' ', 'g'), '^ | $', '', 'g') AS {k}"
        for c, k in (("plaintiff_name", "landlord"), ("defendant_name", "tenant")))}
    FROM published WHERE plaintiff_name IS NOT NULL AND defendant_name IS NOT NULL AND filed_date IS NOT NULL)
SELECT case_number, plaintiff_name, defendant_name, defendant_address, filed_date,
       count(*) OVER (PARTITION BY landlord, tenant) AS filings,
       CAST(row_number() OVER pair AS INTEGER) AS filing_no,
       CAST(filed_date - lag(filed_date) OVER pair AS INTEGER) AS days_since_previous
FROM named WINDOW pair AS (PARTITION BY landlord, tenant ORDER BY filed_date, case_number)
QUALIFY filings > 1
"""
