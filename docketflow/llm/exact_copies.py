"""Exact copies of texts, found with a two-pass Bloom filter.

Copies are texts that are identical once ASCII white space is deleted.  The first pass reduces every
text to a bit position of a Bloom filter and keeps the bits that were hit more than once.  In the second
pass each row looks its bit up: if it was hit only once, the text is unique and the row goes straight
through.  Only the other rows, those possibly repeated, are shuffled and
compared in full.

The filter grows with the table, ``BITS_PER_KEY`` bits for each text, so that about one unique text in
thirty is shuffled for nothing.  It goes to every executor and therefore stops growing at ``MOST_BLOCKS``
(256 MB, enough for 67 million texts).  Beyond that more unique rows are shuffled, about a third of a
billion; the result stays the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.session import checkpoint_dir

BITS_PER_KEY = 32
BLOCK_BITS = 32768
LEAST_BLOCKS, MOST_BLOCKS = 1024, 65536


@dataclass(frozen=True)
class BitFilter:
    """A filter over 64-bit keys: ``bits`` has one row (block, bits) for each of ``blocks`` with any bit set."""

    bits: DataFrame
    blocks: int


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _place(key: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a key, and its bit inside the block from 0."""
    return F.pmod(key, F.lit(blocks)).cast("int").alias("block"), F.pmod(F.xxhash64(key), F.lit(BLOCK_BITS)).alias("bit")


def hit_bits(keys: DataFrame, least: int = 1) -> BitFilter:
    """The filter of the bits that the column ``key`` hits so many times at least, sized for the number of keys."""
    blocks = min(MOST_BLOCKS, max(LEAST_BLOCKS, keys.count() * BITS_PER_KEY // BLOCK_BITS))
    hits = keys.select(*_place(F.col("key"), blocks)).groupBy("block", "bit").count().where(F.col("count") >= least)
    return BitFilter(hits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")), blocks)


def with_possibly_present(rows: DataFrame, keys: BitFilter, name: str = "possibly_present") -> DataFrame:
    """Add a column that is false only where the row's ``key`` is not among those that set the filter's bits."""
    block, bit = _place(F.col("key"), keys.blocks)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    looked_up = rows.withColumn("block", block).join(F.broadcast(keys.bits), "block", "left")
    return looked_up.withColumn(name, F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8))) == 1, F.lit(False))).drop("block", "bits")


def copy_groups(docs: DataFrame) -> DataFrame:
    """Which documents are copies of each other, and which one of each group stays.

    Reads ``doc_id`` and ``text`` and returns one row per document: ``doc_id``, ``keep_id`` (the
    document that stays: most code points, then smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.  Null texts count as empty and are copies of
    other empty ones.  Of rows that repeat id and text, exactly one is kept; a null id comes last.
    An empty table gives an empty result, and other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    digests = docs.select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).alias("length"),
        F.sha2(without_space(F.col("text")), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    keyed = digests.withColumn("key", F.xxhash64("text_sha256"))
    rows = with_possibly_present(keyed, hit_bits(keyed, least=2), "possibly_repeated")
    order = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    repeated = rows.where("possibly_repeated")
    groups = repeated.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
    compared = repeated.join(groups, "text_sha256").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
    unique = rows.where("not possibly_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return unique.unionByName(compared)


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of copies, all columns as they came.

    The row that stays has the most code points, then the smallest id; which one of fully equal rows
    stays makes no difference.  Whole rows are shuffled only where the text is possibly repeated.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(without_space(F.col("text"))).alias("key"))
    rows = with_possibly_present(keyed, hit_bits(keyed.select("key"), least=2), "possibly_repeated")
    first = Window.partitionBy("digest").orderBy(F.char_length("doc.text").desc_nulls_last(), F.col("doc.doc_id").asc_nulls_last())
    compared = (
        rows.where("possibly_repeated")
        .withColumn("digest", F.sha2(without_space(F.col("doc.text")), 256))
        .withColumn("place", F.row_number().over(first))
        .where("place = 1")
    )
    return rows.where("not possibly_repeated").select("doc.*").unionByName(compared.select("doc.*"))
