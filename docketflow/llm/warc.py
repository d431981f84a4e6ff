"""Write web pages to WARC archives and read archives back, one record at a time.

Every record is a gzip member of its own, as usual for ``.warc.gz`` files.  The reader goes through a
file once: it inflates the stream piece by piece, takes each record's length from its header, and
checks its digest, so memory holds one record at most, however long the archive is.

A payload that several pages share is stored once, as the response of the smallest page id; the
others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.exact_copies import hit_bits, with_possibly_present
from docketflow.llm.shared_files import filesystem
from docketflow.session import run_dir

CHUNK = 1 << 16
ARCHIVE_BYTES = 1 << 30
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(sha1: hashlib._Hash) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, written_at: str) -> bytes:
    """One record as a gzip member: a revisit if ``first_id`` names another page with this payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first_id is not None and first_id != page_id
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": written_at,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{_digest(hashlib.sha1(payload))}",
        "WARC-Block-Digest": f"sha1:{_digest(hashlib.sha1(block))}",
        **({"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _record_id(first_id)} if revisit else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Inflated:
    """The decompressed bytes of a file of gzip members, read forward only."""

    def __init__(self, file: BinaryIO):
        self.file, self.buffer = file, bytearray()
        self.member, self.compressed = zlib.decompressobj(31), b""

    def more(self) -> bool:
        """Inflate at most one chunk into the buffer; false at the end of the file."""
        self.compressed = self.compressed or self.file.read(CHUNK)
        if not self.compressed:
            return False
        self.buffer += self.member.decompress(self.compressed, CHUNK)
        self.compressed = self.member.unconsumed_tail
        if self.member.eof:
            self.compressed = self.member.unused_data
            self.member = zlib.decompressobj(31)
        return True

    def until(self, mark: bytes) -> bytes:
        """The bytes up to and including the mark; without one, what is left."""
        start = 0
        while (at := self.buffer.find(mark, start)) < 0:
            start = max(0, len(self.buffer) - len(mark))
            if not self.more():
                return self.take(len(self.buffer))
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        """So many bytes at most, from the buffer if it has any."""
        while not self.buffer and self.more():
            pass
        taken = bytes(self.buffer[:size])
        del self.buffer[:size]
        return taken


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def records(file: BinaryIO, payloads: bool = True) -> Iterator[dict]:
    """The records of an archive in order, each with the page ids, payload length and digest it holds.

    ``valid`` tells whether the record is complete and its block has the digest that its header
    gives.  Without ``payloads`` no more than a chunk is in memory.
    """
    stream = _Inflated(file)
    while head := stream.until(b"\r\n\r\n"):
        fields = _fields(head)
        left = int(fields.get("content-length", 0))
        http = stream.until(b"\r\n\r\n") if left else b""
        left -= len(http)
        block, body, parts, size = hashlib.sha1(http), hashlib.sha1(), [], 0
        while left > 0 and (part := stream.take(min(left, CHUNK))):
            left -= len(part)
            size += len(part)
            block.update(part)
            body.update(part)
            if payloads:
                parts.append(part)
        stream.until(b"\r\n\r\n")
        revisit = fields.get("warc-type") == "revisit"
        claimed = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        ids = [re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(n, "")) for n in ("warc-record-id", "warc-refers-to")]
        yield {
            "page_id": int(ids[0][1]) if ids[0] else None,
            "url": fields.get("warc-target-uri"),
            "record_type": fields.get("warc-type"),
            "refers_to": int(ids[1][1]) if ids[1] else None,
            "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else size,
            "payload_digest": claimed if revisit else _digest(body),
            "payload": b"".join(parts) if payloads and not revisit else None,
            "valid": left == 0 and fields.get("warc-block-digest") == f"sha1:{_digest(block)}",
        }


#: What a record is made of; ``first_id`` is the page that has the same payload first.
ARCHIVED = ["page_id", "url", "html", "first_id"]


def write_archives(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every row of ``page_id``, ``url``, ``html`` to archives in the shared folder.

    Returns the archives, one row each: ``path`` and ``records``.  A null html is an empty payload; of
    equal payloads the smallest page id is the response, and rows that repeat that id are responses
    too, as are pages without an id where no other has the payload.  A task writes files of its own
    and only those of tasks that succeed are returned, so a lost executor leaves at most an unused file.
    Pages are only shuffled where another one possibly has the same payload.
    """
    folder = run_dir(pages.sparkSession, "archives")
    written_at = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    keyed = rows.withColumn("key", F.xxhash64("digest"))
    keyed = with_possibly_present(keyed, hit_bits(keyed.select("key"), least=2), "possibly_shared")
    repeated = keyed.where("possibly_shared")
    shared = repeated.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    alone = keyed.where("not possibly_shared").withColumn("first_id", F.lit(None).cast(pages.schema["page_id"].dataType))
    columns = alone.select(*ARCHIVED).unionByName(repeated.join(shared, "digest", "left").select(*ARCHIVED))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = filesystem(folder)
        store.create_dir(base, recursive=True)
        file, path, count = None, "", 0

        def closed() -> pa.RecordBatch:
            file.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

        for batch in batches:
            for page_id, url, text, first_id in zip(*batch.columns):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file, path, count = store.open_output_stream(f"{base}/{name}", compression=None), f"{folder}/{name}", 0
                payload = text.as_py().encode("utf-8", "surrogatepass")
                file.write(record(page_id.as_py(), url.as_py(), payload, first_id.as_py(), written_at))
                count += 1
                if file.tell() >= archive_bytes:
                    yield closed()
                    file = None
        if file is not None:
            yield closed()

    return columns.mapInArrow(written, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives named in column ``path``: one row per record, with its digest checked.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (bare upper-case base32 SHA-1), ``payload`` (null for revisits, or for all if
    not asked for) and ``valid``.  There are as many tasks as archives.
    """
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    kinds |= {"payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(), "valid": pa.bool_()}
    schema = pa.schema(list(kinds.items()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, name = filesystem(path)
            with store.open_input_stream(name, compression=None) as file:
                rows, held = [], 0
                for row in records(file, payloads):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if len(rows) == 5000 or held > 1 << 25:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, valid boolean"
    # An explicit number of tasks: paths are so short that Spark would otherwise merge them all into one.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, ddl)
