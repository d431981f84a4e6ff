"""Split a case store into the rows that other jobs should use and the rows to look at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.operators.store import usable_store
from docketflow.sources import store_csv


def write_apart(validated: DataFrame, folder: str) -> tuple[str, str]:
    """Write the rows of ``validate_case_store`` as two new stores under ``folder``.

    Returns their paths: ``usable`` is a case store; ``set_aside`` holds the other rows as they were
    stored, under column names, each with its ``reason``.
    """
    usable = f"{folder}/usable"
    store_csv.write_store_csv(usable_store(validated), usable)
    return usable, write_set_aside(validated, folder)


def write_set_aside(validated: DataFrame, folder: str) -> str:
    """Write only the rows that must be set aside, each with its ``reason``; returns their path."""
    aside = f"{folder}/set_aside"
    rest = validated.where(F.col("reason").isNotNull())
    rest = rest.withColumnsRenamed({c: c.removeprefix("_raw_") for c in rest.columns})
    rest.write.mode("errorifexists").options(**store_csv.CSV_WRITE).csv(aside)
    return aside
