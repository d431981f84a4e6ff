"""Align two tokenisers over a corpus: which tokens cover the same bytes, and how often.

Inside a task everything is columns.  The token lists of a batch of texts are flattened, running sums of
their sizes give the byte at which each token ends, and a hash join on these ends finds where both
tokenisers cut.  All documents lie behind each other on one scale of bytes, so an end tells its document too.

How many documents hold a pair of overlapping tokens is counted over the whole corpus: each batch counts
its own documents, Spark adds the counts up.  Most links belong to few frequent pairs.  The counts of these,
at most ``FREQUENT_PAIRS``, go to every task; only links of rarer pairs are shuffled to theirs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.packing import byte_level_encoding, token_ids
from docketflow.session import run_dir

#: Most pairs whose counts are sent to every task (three numbers each).
FREQUENT_PAIRS = 1 << 18
#: Bytes of text that are aligned at once; a longer text is aligned alone.
CHUNK_BYTES = 1 << 20


@dataclass
class _Vocabulary:
    """The bytes of every token by id, and each id as text before either of two separators."""

    tokens: pa.LargeBinaryArray
    sizes: pa.Int64Array
    names: list[bytes]

    @classmethod
    def of(cls, tokens: list[bytes], separators: tuple[str, str]) -> _Vocabulary:
        names = [f"{i}{mark}".encode() for mark in separators for i in range(len(tokens))]
        return cls(pa.array(tokens, pa.large_binary()), pa.array(map(len, tokens), pa.int64()), names)


@dataclass
class _Tokenizers:
    """Both tokenisers: ``a`` is byte-level BPE, ``b`` a sentencepiece model that puts a space before the text."""

    definition: str
    model: sentencepiece.SentencePieceProcessor
    a: _Vocabulary
    b: _Vocabulary
    names: pa.LargeBinaryArray

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of both for each text; none where the pieces' bytes are not those of the text after a space."""
        pieces = [np.array(ids, dtype=np.int32) for ids in self.model.encode(texts, num_threads=1)]
        ends = np.cumsum([0, *map(len, pieces)])
        joined = self.b.tokens.take(pa.array(np.concatenate(pieces)))
        offsets, data = _buffers(joined)
        none, found = np.zeros(0, np.int32), []
        for text, b, start, end in zip(texts, pieces, offsets[ends[:-1]], offsets[ends[1:]]):
            # Byte-level tokens always give the text back; pieces may not.
            same = text and bytes(data[start:end]) == f" {text}".encode()
            found.append((token_ids(self.definition, f" {text}", special=False).astype(np.int32), b) if same else (none, none))
        return found


def _buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, memoryview]:
    """Where each value starts (and the last one ends) in the joined bytes, and those bytes."""
    if not len(values):
        return np.zeros(1, np.int64), memoryview(b"")
    return np.frombuffer(values.buffers()[1], np.int64), memoryview(values.buffers()[2])


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> _Tokenizers:
    encoding = byte_level_encoding(definition)
    ids = json.loads(definition)["model"]["vocab"].values()
    a = _Vocabulary.of([encoding.decode_single_token_bytes(i) for i in range(max(ids) + 1)], (",", "|"))
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [
        bytes([int(loaded.id_to_piece(i)[3:-1], 16)]) if loaded.is_byte(i) else loaded.id_to_piece(i).replace("▁", " ").encode()
        for i in range(loaded.get_piece_size())
    ]
    b = _Vocabulary.of(pieces, (",", ";"))
    return _Tokenizers(definition, loaded, a, b, pa.array(a.names + b.names, pa.large_binary()))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays)))


def _ends(lists: pa.ListArray, vocabulary: _Vocabulary, side: str) -> pa.Table:
    """One row per token: its id, its document, its place among all tokens and the byte at which it ends."""
    ids = pc.list_flatten(lists)
    ends = pc.cumulative_sum(vocabulary.sizes.take(ids))
    return pa.table({"end": ends, side: ids, f"{side}_doc": pc.list_parent_indices(lists), f"{side}_at": np.arange(len(ids))})


def _aligned(texts: list[str], tokenizers: _Tokenizers) -> dict[str, pa.Array]:
    """Columns that describe each text's alignment, one row per text in the same order."""
    encoded = tokenizers.encode(texts)
    a_lists, b_lists = _lists([a for a, _ in encoded]), _lists([b for _, b in encoded])
    a, b = _ends(a_lists, tokenizers.a, "a"), _ends(b_lists, tokenizers.b, "b")
    # Every byte at which a token ends closes the overlap of one A token with one B token: a link.
    links = a.join(b, "end", join_type="full outer").sort_by("end").combine_chunks()
    shared = pc.and_(pc.is_valid(links["a"]), pc.is_valid(links["b"]))
    doc = pc.coalesce(links["a_doc"], links["b_doc"])
    pair = pc.add(
        pc.multiply(pc.fill_null_backward(links["a"]).cast(pa.int64()), len(tokenizers.b.tokens)), pc.fill_null_backward(links["b"])
    )
    counted = pa.table({"doc": doc, "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
    n, docs = len(texts), doc.to_numpy()
    shared = shared.to_numpy()
    own = np.concatenate([[0], np.cumsum(np.bincount(counted["doc"].to_numpy(), minlength=n))]).astype(np.int32)
    return {
        "n_a": pc.list_value_length(a_lists).cast(pa.int64()),
        "n_b": pc.list_value_length(b_lists).cast(pa.int64()),
        "n_groups": pa.array(np.bincount(docs[shared], minlength=n)),
        "n_links": pa.array(np.bincount(docs, minlength=n)),
        "groups_sha256": pa.array(_group_digests(links, shared, a_lists, b_lists, tokenizers)),
        "pairs": pa.ListArray.from_arrays(pa.array(own), counted["pair"].combine_chunks()),
        "times": pa.ListArray.from_arrays(pa.array(own), counted["count_all"].combine_chunks()),
    }


def _group_digests(links: pa.Table, shared: np.ndarray, a_lists: pa.ListArray, b_lists: pa.ListArray, tokenizers: _Tokenizers) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    group = np.cumsum(shared) - shared  # of the token that ends at each link
    is_a, is_b = (pc.is_valid(links[s]).to_numpy() for s in "ab")
    in_group = [np.bincount(group[own], minlength=group[-1] + 1 if len(group) else 0) for own in (is_a, is_b)]
    a_before, b_before = (np.cumsum(counts) - counts for counts in in_group)
    written = np.empty(is_a.sum() + is_b.sum(), dtype=np.int64)
    # A group's A tokens come first, then its B tokens; the last of either has its own separator.
    for own, side, vocabulary, start, others in (
        (is_a, "a", tokenizers.a, 0, b_before),
        (is_b, "b", tokenizers.b, len(tokenizers.a.names), a_before + in_group[0]),
    ):
        name = pc.drop_null(links[side]).to_numpy().astype(np.int64) + start + len(vocabulary.tokens) * shared[own]
        written[np.arange(len(name)) + others[group[own]]] = name
    offsets, data = _buffers(tokenizers.names.take(pa.array(written)))
    ends = offsets[a_lists.offsets.to_numpy().astype(np.int64) + b_lists.offsets.to_numpy()]
    return [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Slices of neighbouring texts with about ``CHUNK_BYTES`` characters, one text at least."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > CHUNK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def aligned_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The alignment of every text, with its distinct pairs of overlapping tokens and how often each occurs.

    A pair is written as (id of A) x (pieces of B) + (id of B).  ``row`` numbers the rows of this table.
    """
    definition, model = Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    numbers = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("row", T.LongType()),
        *numbers,
        T.StructField("groups_sha256", T.StringType()),
        T.StructField("pairs", T.ArrayType(T.LongType())),
        T.StructField("times", T.ArrayType(T.LongType())),
    ])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, row = _tokenizers(definition, model), TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in _chunks(texts):
                columns = _aligned(texts[start:end], tokenizers)
                rows = pa.array(np.arange(row, row + end - start))
                row += end - start
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), rows, *columns.values()], names=["doc_id", "row", *columns]
                )

    return docs.select("doc_id", "text").mapInArrow(aligned, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair (``n``), from counts that every batch makes of its own."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": pc.list_flatten(batch.column(0))})
            found = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"])
            yield from found.to_batches()

    return aligned.select("pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The least power of two (or 0) that at most so many pairs reach with their count."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    fitting = [r["power"] for r, total in zip(sizes, accumulate(r["count"] for r in sizes)) if total <= most]
    return 0 if len(fitting) == len(sizes) else 2 ** (fitting[-1] if fitting else sizes[0]["power"] + 1)


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Compare how two tokenisers cut every text, one row per document.

    ``byte_level_file`` (A) defines a byte-level BPE tokeniser, ``piece_file`` (B) a sentencepiece model.
    Returns ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``, the stretches between bytes at which both
    cut; ``n_links``, the pairs of overlapping tokens; ``n_best``, the links whose pair stands in as many
    documents as any pair of its A id; ``count_sum``, those numbers of documents added up over the links;
    and ``groups_sha256`` of the groups' ids.

    Null and empty texts, and texts that a tokeniser does not give back byte by byte, have no tokens.
    Repeated rows count as documents of their own, null ids are kept, an empty table gives an empty result,
    and other columns are ignored.  Both files are read where the query starts and travel with the tasks.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "token-alignment")
    aligned_documents(docs, byte_level_file, piece_file).write.option("compression", "zstd").parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    pair_counts(aligned).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    first = F.floor(F.col("pair") / pieces).alias("a")
    highest = F.broadcast(counts.groupBy(first).agg(F.max("n").alias("highest")))  # one row per id of A
    counts = counts.withColumn("a", first).join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    frequent = _frequent_from(counts, frequent_pairs)

    def added(links: DataFrame) -> DataFrame:
        return links.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    known = links.join(F.broadcast(counts.where(F.col("n") >= frequent)), "pair", "left")
    sums = added(known.where("n is not null"))
    if frequent:
        rare = known.where("n is null").select("row", "pair", "times")
        sums = sums.unionByName(added(rare.join(counts.where(F.col("n") < frequent), "pair")))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast("long")).alias(name)

    own = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return aligned.join(sums, "row", "left").select(*own, number("n_best"), number("count_sum"), "groups_sha256")
