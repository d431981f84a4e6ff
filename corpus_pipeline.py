"""Turn a folder of raw documents into packed training sequences.

Toxic texts go first, then copies and near copies, then documents that leak benchmark passages; what is
left is tokenised and packed.  Each stage takes (spark, docs, tables_dir) and reads all that the one
before it kept, from a table in the shared folder, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketflow.llm.decontamination import without_leaks
from docketflow.llm.exact_copies import without_copies
from docketflow.llm.near_copies import without_near_copies
from docketflow.llm.packing import pack
from docketflow.llm.queries import tokenizer_file
from docketflow.llm.toxicity import train, without_toxic
from docketflow.session import run_dir
from docketflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a network fitted on all labels calls toxic."""
    return without_toxic(docs, train(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those that differ in white space at most."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 1024 tokens; one row per piece, with its token ids."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
