"""Read the input tables with declared schemas.

Every table is a Parquet dataset named ``<name>.parquet`` under one folder.
Declaring the schema skips footer inference and lets Spark prune columns: a
job that never touches ``html`` never reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from docketflow import schema

SCHEMAS = {
    "listing_pages": schema.LISTING_PAGES,
    "case_pages": schema.CASE_PAGES,
    "case_store": schema.RAW_STORE,
    "run_requests": schema.RUN_REQUESTS,
    "case_classes": schema.CASE_CLASSES,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; the project tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def case_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_pages")


def raw_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case store as read back from CSV: every field text, columns by name."""
    return read_table(spark, tables_dir, "case_store")


def run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_requests")


def case_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_classes")
