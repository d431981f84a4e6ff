"""The CSV case store: read by header, write with the original headers, replace safely.

Spark's CSV defaults lose data (values are trimmed, quotes are escaped with a
backslash, a supplied schema binds by position), so reading and writing pin
their options: every field is text, columns are taken by header name, quotes
are doubled, nothing is trimmed, null is a bare empty field and an empty
string is ``""``.  A store is a directory of part files, each with the header row,
so writes stay parallel.  Multi-line values make CSV parts unsplittable, so a
very large store reads one task per part file.

Replacing a store never moves or deletes anything.  Each replacement is a new
numbered version beside the store, and it counts from the moment an empty
marker file with its number exists:

    cases                       the store as first written (version 0)
    cases.versions/00000001     a replacement: part files
    cases.commits/00000001      its marker

Creating one empty file is a single step on a local disk, HDFS and object
stores alike, so a reader finds the old store or the finished new one, however
often writers are interrupted.  Old versions stay, also for readers that are
still on them; ``superseded_versions`` lists what its owner may delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schema

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Written: null as an empty field, an empty string as "" (quoted).
CSV_WRITE = {**_CSV_COMMON, "nullValue": ""}
# Read: only a bare empty field is null (the parser reports it as the null
# token, a character no field holds); a quoted "" stays an empty string.
CSV_READ = {**_CSV_COMMON, "multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}


class StoreMissingError(FileNotFoundError):
    """The case store does not exist."""


class StoreChangedError(RuntimeError):
    """Another run replaced the store while this one was writing its own version."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbered entries of a folder, ascending; none when it does not exist."""
    fs, jpath = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(int(n) for n in names if n.isdigit())


def _version_path(path: str, number: int) -> str:
    return f"{path}.versions/{number:08d}" if number else path


def current_version(spark: SparkSession, path: str) -> int:
    """The number of the version that readers see; 0 is the store as first written."""
    return max(_numbers(spark, f"{path}.commits"), default=0)


def _commit(spark: SparkSession, path: str, number: int) -> None:
    """Make a completely written version the current one."""
    fs, marker = _fs(spark, f"{path}.commits/{number:08d}")
    if not fs.createNewFile(marker):
        raise StoreChangedError(f"another run has replaced {path} at the same time")


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of replacements that a later one has superseded, or that an earlier run left unfinished.

    Nothing here deletes them: readers may still be on them, and only their owner knows how far back
    the store must be kept.
    """
    current = current_version(spark, path)
    return [_version_path(path, n) for n in _numbers(spark, f"{path}.versions") if n < current]


def to_csv_frame(cases: DataFrame) -> DataFrame:
    """Case rows as text under the store headers; dates as ``yyyy-MM-dd``."""
    cols = []
    for name, header in zip(schema.CASE_COLUMNS, schema.CSV_HEADERS):
        value = F.col(name)
        if name in schema.DATE_COLUMNS:
            value = F.date_format(value, "yyyy-MM-dd")
        cols.append(value.cast("string").alias(header))
    return cases.select(*cols)


def write_store_csv(cases: DataFrame, path: str) -> None:
    """Write a new store directory (fails if the path exists)."""
    to_csv_frame(cases).write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def read_store_text(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the store as text, columns by header name."""
    current = _version_path(path, current_version(spark, path))
    if not path_exists(spark, current):
        raise StoreMissingError(f"no case store at {path}")
    return spark.read.options(**CSV_READ).option("inferSchema", "false").csv(current)


def replace_store(spark: SparkSession, cases: DataFrame, path: str) -> None:
    """Make ``cases`` the contents of the store at ``path``, in one step for all readers.

    The rows may be computed from the store itself: they are written out in full as the next version
    before it is committed.  A run that stops earlier leaves the store as it was.  One writer at a time is
    assumed; of two that commit the same version, the second fails with ``StoreChangedError``.
    """
    written = _numbers(spark, f"{path}.versions") + _numbers(spark, f"{path}.commits")
    number = 1 + max(written, default=0)
    write_store_csv(cases, _version_path(path, number))
    _commit(spark, path, number)


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as CSV to ``path`` unless a complete copy is already there.

    The data is written beside the target and moved in when complete, so a
    stopped attempt leaves no partial file under ``path`` and a replay keeps
    the first complete copy.  Returns whether this call wrote it.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(staging)
    _rename(spark, staging, path)
    return True


def issues_path(folder: str, start, end) -> str:
    """Location of a run's issues, named for its range as ``MMddyyyy``."""
    return f"{folder}/issues_{start:%m%d%Y}_{end:%m%d%Y}"


def write_issues(issues: DataFrame, folder: str, start, end) -> str:
    """Write failed case ids with the header ``case_id,reason``; returns the location."""
    out = issues_path(folder, start, end)
    issues.select("case_id", "reason").write.mode("errorifexists").options(**CSV_WRITE).csv(out)
    return out


def write_class_issues(issues: DataFrame, folder: str, start, end) -> str:
    """Write failed case ids of several case classes, one folder per ``class_code``."""
    out = issues_path(folder, start, end)
    issues.select("class_code", "case_id", "reason").write.mode("errorifexists").partitionBy(
        "class_code"
    ).options(**CSV_WRITE).csv(out)
    return out


def read_issues(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.options(**CSV_READ).schema(schema.ISSUES).csv(location)

