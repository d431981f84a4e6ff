"""Find documents that hold passages of benchmark items, with some words replaced or not.

Spaced seeds: a mask covers eight words in a row and ignores some of them, so a hash over the others
still agrees when an ignored word was replaced.  Hashes at every position of the benchmark's
items are joined with those at every position of the documents.  Each hit fixes how an item lies against
a document; the words around it are then compared one by one, and only a long enough stretch with few
differences counts.  All of it is DataFrame expressions; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.session import checkpoint_dir

#: Each mask names the words of eight that are hashed.  Wherever the words lie that a leak may have
#: replaced, some mask ignores them at some position.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 7), (0, 1, 4, 6, 7), (2, 3, 4, 5, 7))
SPAN = 8
#: A leak is a stretch of so many words, or a whole shorter item, of which so many agree.
PASSAGE_WORDS = 13
SIMILARITY = 0.8
#: Benchmarks with more hashes than this are joined by a shuffle instead of being sent to all executors.
BROADCAST_HASHES = 2_000_000


def word_codes(text: Column) -> Column:
    """A 64-bit hash per word, lower-cased; words are runs of letters, digits and non-ASCII characters."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame) -> DataFrame:
    """Hashes of the words in ``codes`` under every mask at each position, as rows with ``at`` and ``seed``.

    Positions become rows before they are hashed: Spark compiles functions of columns, but interprets
    those inside array functions, which takes many times as long.
    """
    starts = F.when(F.size("codes") >= SPAN, F.sequence(F.lit(0), F.size("codes") - SPAN))
    placed = texts.select("*", F.explode(starts).alias("at"))
    hashed = [F.xxhash64(F.lit(m), *[F.get("codes", F.col("at") + i) for i in mask]) for m, mask in enumerate(MASKS)]
    return placed.select("*", F.explode(F.array(*hashed)).alias("seed")).drop("codes")


def _best_stretch(agreeing: Column, length: Column) -> Column:
    """The most agreements (0 or 1 each) in any stretch of the given length."""
    starts = F.sequence(F.lit(1), F.size(agreeing) - length + 1)
    add = lambda total, one: total + one
    return F.array_max(F.transform(starts, lambda at: F.aggregate(F.slice(agreeing, at, length), F.lit(0), add)))


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which texts hold passages of which benchmark items.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``.  Returns one row per distinct text
    and item: ``text_key`` (``xxhash64`` of the text), ``item_id``, ``matched_words`` and
    ``passage_words``, the agreeing and all words of the best stretch.  Replaced words are tolerated
    up to the similarity; at an inserted or missing word a stretch ends.  Null and empty texts and
    items under eight words match nothing.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select("item_id", word_codes(F.col("text")).alias("item_codes"))
    wanted = _seeds(items.withColumnRenamed("item_codes", "codes")).withColumnRenamed("at", "item_at").distinct().checkpoint()
    if wanted.count() <= BROADCAST_HASHES:
        wanted = F.broadcast(wanted)
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    hits = _seeds(texts.select("text_key", word_codes(F.col("text")).alias("codes"))).join(wanted, "seed")
    placed = hits.select("text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct().checkpoint()

    hit_texts = texts.join(placed.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    compared = placed.join(hit_texts, "text_key").withColumn("codes", word_codes(F.col("text"))).join(items, "item_id")
    here = lambda code, i: F.when(i + F.col("shift") >= 0, F.get("codes", i + F.col("shift")))
    agreeing = F.transform("item_codes", lambda code, i: F.coalesce((here(code, i) == code).cast("int"), F.lit(0)))
    length = F.least(F.lit(PASSAGE_WORDS), F.size("item_codes"))
    found = compared.select("text_key", "item_id", length.alias("passage_words"), agreeing.alias("agreeing"))
    found = found.withColumn("matched_words", _best_stretch(F.col("agreeing"), F.col("passage_words")))
    leaks = found.where(F.col("matched_words") >= SIMILARITY * F.col("passage_words"))
    return leaks.groupBy("text_key", "item_id").agg(F.max("matched_words").alias("matched_words"), F.max("passage_words").alias("passage_words"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item it leaks: ``doc_id``, ``item_id``, ``matched_words``, ``passage_words``."""
    leaks = leaked_passages(docs, benchmark)
    keyed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"))
    return keyed.join(leaks, "text_key").drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, all columns as they came."""
    leaked = leaked_passages(docs, benchmark).select("text_key").distinct()
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key"))
    return keyed.join(leaked, "text_key", "left_anti").select("doc.*")
