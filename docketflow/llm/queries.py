"""The corpus jobs over a folder of tables, with production parameters.

Each function takes the session and the folder that holds ``documents.parquet``, ``pages.parquet``,
``labels.parquet`` and ``benchmark.parquet``, and runs one operator over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm.decontamination import contaminated
from docketflow.llm.exact_copies import copy_groups
from docketflow.llm.licenses import scan_licenses
from docketflow.llm.near_copies import near_copy_groups
from docketflow.llm.packing import pack
from docketflow.llm.pii import KINDS, find_personal_data, spans_text
from docketflow.llm.quality import CUT as GOOD
from docketflow.llm.quality import quality
from docketflow.llm.quality import train as train_quality
from docketflow.llm.sharding import kd_shards
from docketflow.llm.token_alignment import align_tokenizers
from docketflow.llm.toxicity import CUT, toxicity, train
from docketflow.llm.url_filter import judge_urls, unwanted_hosts
from docketflow.llm.warc import read_archives, write_archives
from docketflow.sources.tables import read_table

#: Rules that go before the block list: host and start of path, and the verdict.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokeniser, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by texts that share at least 85 % of their four-word shingles."""
    found = near_copy_groups(read_table(spark, tables_dir, "documents"), words=4, similarity=0.85)
    return found.select("doc_id", "n_shingles", "component_id")


def leaked_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row per document and item."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a network fitted on labels outside the held-out third."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    net = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(net)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model fitted on labels outside the held-out third."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and all spans with the words that give it away."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < KINDS.index("term"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    digest = F.sha2(spans_text(base), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), digest, spans_text(F.col("spans")).alias("spans"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes, with documents of like metadata together."""
    placed = kd_shards(read_table(spark, tables_dir, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return copy_groups(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of the corpus lies in training sequences of 1024 tokens."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokeniser cut every document, and how usual their matches are."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.col("phrase_labels").alias("base_labels"),
        "labels",
        "score",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their URL: by the rules, else unless the host's name marks it as unwanted."""
    pages = read_table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(pages, rules, unwanted_hosts(pages))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list what the archives hold."""
    archives = write_archives(read_table(spark, tables_dir, "pages"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
