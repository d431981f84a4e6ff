"""Allow or block URLs by long lists of hosts and paths, kept as sorted arrays of digests.

A list is stored as its entries' 64-bit xxHash values in ascending order, with the full strings beside
them.  Tasks map the files into memory, so a list of any length costs a worker only the pages it
touches.  A URL is looked up under each of its parent hosts and path starts with a binary search for
the whole batch at once, and a hit counts only if the stored string is equal.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.shared_files import filesystem
from docketflow.session import run_dir

#: The seed of Spark's own xxhash64 function.
SEED = 42
PARTS = {"keys": np.int64, "ends": np.int64, "strings": np.uint8, "blocks": np.bool_}
#: Words in host names that mark a site as unwanted.
UNWANTED = "adult ads bet bets betting casino casinos gambling pills poker porn sex spam track tracker viagra warez xxx"
_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path; both empty for null or a text without ``://``."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
    return (found[1].translate(_TO_LOWER), found[2]) if found else ("", "")


def host_of(url: Column) -> Column:
    """The host of a URL column, as ``split_url`` gives it, for ASCII hosts."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def unwanted_hosts(urls: DataFrame, words: str = UNWANTED) -> DataFrame:
    """Distinct hosts of the column ``url`` that have one of the words in their name, as a block list."""
    hosts = urls.select(host_of(F.col("url")).alias("rule")).distinct()
    named = F.arrays_overlap(F.split("rule", "[.-]"), F.array(*map(F.lit, words.split())))
    return hosts.where(named).withColumn("verdict", F.lit("block"))


def write_digest_array(rules: DataFrame) -> list[tuple[str, list[int]]]:
    """Write ``rule`` (host, or host and start of path) and ``verdict`` as sorted digest arrays.

    Each range of digests becomes one array in the shared folder.  Returns the arrays' locations, each
    with the path lengths of its rules.  Null rules are left out; of a repeated rule any one counts.
    """
    folder = run_dir(rules.sparkSession, "digest-array")
    keyed = rules.where("rule is not null").select(F.xxhash64("rule").alias("key"), "rule", (F.col("verdict") == "block").alias("block"))
    ordered = keyed.repartitionByRange("key").sortWithinPartitions("key")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        store, base = filesystem(folder)
        store.create_dir(base, recursive=True)
        name = uuid.uuid4().hex
        rules = [r.as_py() for b in table for r in b.column(1)]
        encoded = [r.encode() for r in rules]
        values = {
            "keys": np.concatenate([b.column(0).to_numpy() for b in table]),
            "ends": np.cumsum([len(e) for e in encoded]),
            "strings": np.frombuffer(b"".join(encoded), dtype=np.uint8),
            "blocks": np.array([b.as_py() for t in table for b in t.column(2)]),
        }
        for part, kind in PARTS.items():
            with store.open_output_stream(f"{base}/{name}.{part}", compression=None) as file:
                file.write(values[part].astype(kind).tobytes())
        lengths = sorted({len(r) - len(r.partition("/")[0]) for r in rules})
        yield pa.RecordBatch.from_pydict({"array": [f"{folder}/{name}"], "lengths": [lengths]})

    return [(row["array"], list(row["lengths"])) for row in ordered.mapInArrow(written, "array string, lengths array<long>").collect()]


@lru_cache(maxsize=64)
def _mapped(array: str) -> dict[str, np.ndarray]:
    """The parts of an array, mapped into memory from a copy that has no name and so leaves no file."""
    parts = {}
    for part, kind in PARTS.items():
        store, name = filesystem(f"{array}.{part}")
        with tempfile.TemporaryFile() as copy, store.open_input_stream(name, compression=None) as file:
            while chunk := file.read(1 << 20):
                copy.write(chunk)
            copy.flush()
            size = os.fstat(copy.fileno()).st_size
            parts[part] = np.memmap(copy, dtype=kind, mode="r") if size else np.empty(0, kind)
    return parts


def _candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that could fit: each parent host with each path start, longest first."""
    names = host.split(".")
    parents = [".".join(names[i:]) for i in range(len(names))] if host else []
    return sorted((p + path[:n] for p in parents for n in lengths if n <= len(path)), key=len, reverse=True)


def longest_rules(places: list[tuple[str, str]], arrays: list[tuple[str, list[int]]]) -> list[tuple[str, bool] | None]:
    """For each host and path its longest rule and whether that blocks; None where none fits."""
    lengths = sorted({n for _, own in arrays for n in own})
    candidates = [(i, c) for i, (host, path) in enumerate(places) for c in _candidates(host, path, lengths)]
    keys = np.array([xxhash.xxh64_intdigest(c, SEED) for _, c in candidates], dtype=np.uint64).view(np.int64)
    best: list[tuple[str, bool] | None] = [None] * len(places)
    for array, _ in arrays:
        parts = _mapped(array)
        at = np.searchsorted(parts["keys"], keys)
        hits = np.flatnonzero(parts["keys"][np.minimum(at, len(parts["keys"]) - 1)] == keys)
        for hit in hits:
            owner, text = candidates[hit]
            row = at[hit]
            while row < len(parts["keys"]) and parts["keys"][row] == keys[hit]:
                start = parts["ends"][row - 1] if row else 0
                if bytes(parts["strings"][start : parts["ends"][row]]) == text.encode():
                    if best[owner] is None or len(text) > len(best[owner][0]):
                        best[owner] = (text, bool(parts["blocks"][row]))
                    break
                row += 1
    return best


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """Allow or block every ``url``.

    ``rules`` and ``listed`` have the columns ``rule`` and ``verdict``.  A rule is a host, or a host
    and the start of a path; it fits the host and its subdomains, and the longest that fits wins.  Where
    no rule fits, ``listed`` decides in the same way, and a URL in neither is allowed.  Returns one row
    per page: ``page_id``, ``host``, ``path``, ``rule`` (null unless one of ``rules`` decided) and
    ``verdict``.  Null URLs and texts without ``://`` have an empty host and path and are allowed.
    """
    own, others = write_digest_array(rules), write_digest_array(listed)
    fields = [T.StructField(n, T.StringType()) for n in ("host", "path", "rule", "verdict")]
    schema = T.StructType([pages.schema["page_id"], *fields])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [split_url(u.as_py()) for u in batch.column(1)]
            ruled, found = longest_rules(places, own), longest_rules(places, others)
            verdicts = ["block" if (a or b or ("", False))[1] else "allow" for a, b in zip(ruled, found)]
            columns = [[h for h, _ in places], [p for _, p in places], [r and r[0] for r in ruled], verdicts]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)], names=schema.names)

    return pages.select("page_id", "url").mapInArrow(judged, schema)
