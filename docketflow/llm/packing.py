"""Pack tokenised documents into training sequences of fixed length by harmonic classes.

A document's tokens are cut so that pieces fall into classes of reciprocal capacity: whole sequences,
then pieces of exactly 1/2, 1/4, 1/8 ... of a sequence, and a short tail for the smallest class.  A
sequence of the class 1/k takes exactly k pieces, so filling one needs no search and no knowledge of
other workers: every task fills its own sequences.  What is left open at the end of a task is packed
together, which leaves one or two padded sequences per task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CAPACITY = 1024
SMALLEST_CLASS = 16
END_OF_DOCUMENT = 0
ROWS_PER_BATCH = 4000
#: How the byte-level tokeniser cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space longer than this is tokenised apart from the rest of the text.
LONGEST_SPACE = 100_000
LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONGEST_SPACE},}}")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the tokeniser's vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """An encoder for the JSON definition of a byte-level BPE tokeniser.

    It gives the ids that the ``tokenizers`` library gives for the same file, in a fifth of the time.
    """
    parsed = json.loads(definition)
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    to_byte = _byte_characters()
    ranks = {
        bytes(to_byte[c] for c in token): rank for token, rank in parsed["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _whole_piece_encoding(definition: str) -> tiktoken.Encoding:
    """The same encoder without any cut before merging."""
    cut = byte_level_encoding(definition)
    return tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=cut._mergeable_ranks, special_tokens={})


def token_ids(definition: str, text: str, special: bool = True) -> np.ndarray:
    """The ids of a whole text; with ``special``, the names of special tokens give those tokens.

    The pattern's look-ahead can't cross very long white space.  Such a run is one piece except for its last
    character, which belongs to what follows; it is merged apart, and the ids stay the same.
    """
    encoding, parts, done = byte_level_encoding(definition), [], 0
    allowed = {"allowed_special": "all"} if special else {"allowed_special": set(), "disallowed_special": ()}
    for run in LONG_SPACE.finditer(text) if len(text) > LONGEST_SPACE else ():
        end = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[done : run.start()], **allowed))
        parts.append(_whole_piece_encoding(definition).encode_to_numpy(text[run.start() : end], disallowed_special=()))
        done = end
    parts.append(encoding.encode_to_numpy(text[done:], **allowed))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def piece_lengths(tokens: int, capacity: int, smallest: int) -> list[int]:
    """Cut so many tokens into whole sequences, halves, quarters ... and a tail under ``smallest``."""
    lengths = [capacity] * (tokens // capacity)
    rest, size = tokens % capacity, capacity // 2
    while size >= smallest:
        if rest >= size:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths + [rest] * (rest > 0)


class _Bins:
    """The open sequences of one task, one for each class, and the rows of those that are full."""

    def __init__(self, capacity: int, smallest: int, first_id: int):
        self.capacity, self.smallest, self.next_id = capacity, smallest, first_id
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, piece: tuple, length: int) -> None:
        """``piece`` is a row without its place; ``length`` its number of tokens."""
        size = max(length, self.smallest)
        pieces = self.open.setdefault(size, [])
        pieces.append((piece, length))
        if len(pieces) == self.capacity // size:
            self._close(self.open.pop(size))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece, length in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += length
        self.next_id += 1

    def finish(self) -> None:
        """Pack what the classes have left, longest pieces first."""
        together, used = [], 0
        for piece, length in (p for size in sorted(self.open, reverse=True) for p in self.open[size]):
            if used + length > self.capacity:
                self._close(together)
                together, used = [], 0
            together.append((piece, length))
            used += length
        if together:
            self._close(together)
        self.open = {}


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, smallest: int = SMALLEST_CLASS) -> DataFrame:
    """Tokenise ``text`` and pack it into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset``
    (tokens before it in the sequence).  Every document ends with the id 0, so an empty or null text
    is one token long.  Repeated rows are packed as often as they occur, null ids are kept, an empty
    table gives no pieces, and other columns are ignored.  Numbers of sequences are unique but not
    consecutive.  ``tokenizer_file`` is read on the driver and travels with the tasks.
    """
    if capacity & (capacity - 1) or smallest & (smallest - 1) or not 0 < smallest <= capacity:
        raise ValueError("capacity and smallest class must be powers of two, the latter not larger")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _Bins(capacity, smallest, TaskContext.get().partitionId() << 33)
        arrow_schema = None

        def full(least: int) -> Iterator[pa.RecordBatch]:
            if bins.rows and len(bins.rows) >= least:
                columns = zip(*bins.rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)
                bins.rows = []

        for batch in batches:
            if arrow_schema is None:
                kinds = [batch.schema.field(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
                arrow_schema = pa.schema(list(zip(schema.names, kinds)))
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(token_ids(definition, text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                start, identity = 0, doc_id.as_py()
                for length in piece_lengths(len(ids), capacity, smallest):
                    piece = (identity, start, length, ids[start : start + length].tobytes(), len(ids))
                    bins.add(piece, length)
                    start += length
                yield from full(ROWS_PER_BATCH)
        bins.finish()
        yield from full(1)

    return docs.select("doc_id", "text").mapInArrow(packed, schema)
