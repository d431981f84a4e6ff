import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from docketflow.llm.warc import read_archives, record, records, write_archives

PAGE = "page_id long, url string, html string"


@pytest.fixture()
def rows():
    made = [(i, f"http://a.example/{i}", f"<p>päge {i % 40}</p>\r\n\r\n" * (i % 7)) for i in range(200)]
    return made + [(900, None, None), (901, "x\r\ny", ""), (902, "u", "long " * 60_000)]


def test_round_trip(spark, rows):
    archives = write_archives(spark.createDataFrame(rows, PAGE), archive_bytes=2000)
    found = {r.page_id: r for r in read_archives(archives).collect()}
    assert found.keys() == {r[0] for r in rows} and archives.count() > 4
    tasks = read_archives(archives, payloads=False).select(F.spark_partition_id()).distinct().count()
    assert tasks > archives.count() / 3  # short paths are not merged into a few tasks
    first = {}
    for page_id, _, html in rows:
        first.setdefault(html or "", page_id)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        assert r.valid and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if first[html or ""] == page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", first[html or ""], None)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "u", "same"), (1, "u", "same"), (None, "u", "same"), (None, "u", "other")]
    found = read_archives(write_archives(spark.createDataFrame(rows, PAGE)), payloads=False).collect()
    assert sorted((r.record_type, r.page_id or 0, r.refers_to or 0) for r in found) == [
        ("response", 0, 0), ("response", 1, 0), ("response", 1, 0), ("revisit", 0, 1)
    ]
    assert read_archives(write_archives(spark.createDataFrame([], PAGE))).count() == 0


def test_damage_is_noticed():
    whole = record(1, "u", b"payload" * 50, None, "2024-01-01T00:00:00Z")
    assert gzip.decompress(whole).startswith(b"WARC/1.1\r\n")
    # A record deliberately corrupted for the test.
    changed = gzip.compress(gzip.decompress(whole).replace(b"payloadpay", b"paYloadpay", 1))
    assert [r["valid"] for r in records(io.BytesIO(whole + changed + whole))] == [True, False, True]
    assert [r["valid"] for r in records(io.BytesIO(whole + whole[:-60]))] == [True, False]
