"""Published cases for research: a table without tenants' identities, and the effect of lawyers on outcomes."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.plans.published import SQL_PUBLISHED, SQL_ZIP, zip_code

JUDGMENT = "JUDGMENT FOR PLAINTIFF"
RELEASED = ["court", "filed_year", "area", "is_open", "outcome", "tenant_represented", "landlord_represented"]


def release_public_cases(published: DataFrame, k: int = 5) -> DataFrame:
    """Cases without names, addresses or numbers, each among at least ``k`` of its court, year and area.

    The area is the tenant's ZIP code.  Where fewer than ``k`` cases share it, it is cut to three digits,
    then left out, and cases that still stand in a smaller group are withheld.  These steps are decided on
    one row per court, year and ZIP code, which the cases then look up.
    """
    cases = published.select(
        "court",
        F.year("filed_date").alias("filed_year"),
        zip_code(F.col("defendant_address")).alias("zip"),
        "is_open",
        "outcome",
        F.col("defendant_attorney").isNotNull().alias("tenant_represented"),
        F.col("plaintiff_attorney").isNotNull().alias("landlord_represented"),
    )
    key = ["court", "filed_year", "zip"]
    groups = cases.groupBy(*key).agg(F.count("*").alias("cases")).withColumn("area", F.col("zip"))
    size = F.sum("cases").over(Window.partitionBy("court", "filed_year", "area"))
    for coarser in (F.substring("area", 1, 3), F.lit(None)):
        groups = groups.withColumn("size", size).withColumn("area", F.when(F.col("size") < k, coarser).otherwise(F.col("area")))
    groups = groups.withColumn("size", size).where(F.col("size") >= k).select(*[F.col(c).alias(f"_{c}") for c in key], "area")
    same = [cases[c].eqNullSafe(groups[f"_{c}"]) for c in key]
    return cases.join(groups, same).select(*RELEASED)


def attorney_effect(published: DataFrame, event: str = JUDGMENT) -> DataFrame:
    """How a lawyer on either side changes the odds that a decided case ends in ``event``.

    A logistic regression with a term for each court and each filing year, so that lawyers are compared within
    these; half the squared coefficients are added to its loss, which keeps rare courts finite.  Cases are
    first counted per combination of terms.  No rows when the event occurs in all cases or in none.
    """
    # A letter before the value tells a missing court or year from any text.
    decided = published.where(~F.col("is_open")).select(
        F.col("defendant_attorney").isNotNull().cast("double").alias("tenant_attorney"),
        F.col("plaintiff_attorney").isNotNull().cast("double").alias("landlord_attorney"),
        F.coalesce(F.concat(F.lit("="), "court"), F.lit("none")).alias("court"),
        F.coalesce(F.concat(F.lit("="), F.year("filed_date").cast("string")), F.lit("none")).alias("filed_year"),
        F.coalesce(F.col("outcome") == event, F.lit(False)).cast("double").alias("label"),
    )
    sides, levels = ["tenant_attorney", "landlord_attorney"], ["court", "filed_year"]
    counted = decided.groupBy(*sides, *levels, "label").agg(F.count("*").cast("double").alias("cases")).checkpoint()
    result = "term string, level string, cases long, odds_ratio double"
    total, events = counted.agg(F.sum("cases"), F.sum(F.col("cases") * F.col("label"))).first()
    if not events or events == total:
        return published.sparkSession.createDataFrame([], result)

    indexed = [f"{c}_index" for c in levels]
    encoded = [f"{c}_terms" for c in levels]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=levels, outputCols=indexed),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False),
            VectorAssembler(inputCols=[*sides, *encoded], outputCol="features"),
            # The loss is a mean over cases here, so the penalty is divided by their number too.
            LogisticRegression(
                weightCol="cases", regParam=1 / total, standardization=False, family="binomial", tol=1e-14, maxIter=1000
            ),
        ]
    ).fit(counted)
    terms = [(side, None) for side in sides]
    for column, labels in zip(levels, model.stages[0].labelsArray):
        terms += [(column, None if label == "none" else label[1:]) for label in labels]
    odds = [(*term, math.exp(c)) for term, c in zip(terms, model.stages[-1].coefficients.toArray().tolist(), strict=True)]
    fitted = published.sparkSession.createDataFrame(odds, "term string, level string, odds_ratio double")

    present = [F.when(F.col(c) == 1, F.struct(F.lit(c).alias("t"), F.lit(None).cast("string").alias("l"))) for c in sides]
    present += [F.struct(F.lit(c).alias("t"), F.when(F.col(c) != "none", F.substr(c, F.lit(2))).alias("l")) for c in levels]
    sizes = counted.select(F.explode(F.array(*present)).alias("at"), "cases").where("at is not null")
    sizes = sizes.groupBy("at.t", "at.l").agg(F.sum("cases").cast("long").alias("n"))
    same = (F.col("term") == F.col("t")) & F.col("level").eqNullSafe(F.col("l"))
    return fitted.join(sizes, same, "left").select("term", "level", F.coalesce("n", F.lit(0)).alias("cases"), "odds_ratio")


# ---------------------------------------------------------------- reference SQL


def _sql_coarser(source: str, area: str, k: int = 5) -> str:
    return f"""(SELECT * REPLACE (CASE WHEN size < {k} THEN {area} ELSE area END AS area) FROM (
        SELECT *, count(*) OVER (PARTITION BY court, filed_year, area) AS size FROM {source}))"""


#: DuckDB statement over ``case_store`` for the released table; tests compare the rows.
RELEASE_PUBLIC_CASES_SQL = f"""
WITH {SQL_PUBLISHED},
located AS (
    SELECT court, CAST(year(filed_date) AS INTEGER) AS filed_year, {SQL_ZIP} AS area, is_open, outcome,
           defendant_attorney IS NOT NULL AS tenant_represented, plaintiff_attorney IS NOT NULL AS landlord_represented
    FROM published),
shortened AS {_sql_coarser("located", "left(area, 3)")},
blanked AS {_sql_coarser("(SELECT * EXCLUDE (size) FROM shortened)", "NULL")}
SELECT {", ".join(RELEASED)} FROM (SELECT * EXCLUDE (size) FROM blanked)
QUALIFY count(*) OVER (PARTITION BY court, filed_year, area) >= 5
"""
