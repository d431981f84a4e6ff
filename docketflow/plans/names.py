"""Landlord names that are probably one name, spelled differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.session import stored

#: One edit for each so many characters of the longer name is still the same name.
CHARACTERS_PER_EDIT = 10
#: Length of the pieces by which similar names find each other.
PIECE = 4


def _close_keys(keys: DataFrame) -> DataFrame:
    """Pairs of different keys (``key_a`` < ``key_b``) within the allowed edits, with these ``edits``.

    An edit changes at most ``PIECE`` pieces of a key, so two close keys share one of the rarest few pieces of
    each.  Only keys that do are compared; common endings such as those of company names bring none together.
    """
    positions = F.sequence(F.lit(1), F.char_length("key") - PIECE + 1)
    pieces = F.array_distinct(F.transform(positions, lambda i: F.substr("key", i, F.lit(PIECE))))
    # The longer name of a pair may allow one edit more than the length of the shorter one does.
    long_enough = keys.where(F.char_length("key") >= CHARACTERS_PER_EDIT - 1).select("key", F.explode(pieces).alias("piece"))
    common = long_enough.groupBy("piece").agg(F.count("*").alias("keys"))
    by_rarity = F.sort_array(F.collect_list(F.struct("keys", "piece")))
    ranked = long_enough.join(common, "piece").groupBy("key").agg(by_rarity.alias("pieces"))
    edits = F.floor(F.char_length("key") / (CHARACTERS_PER_EDIT - 1)).cast("int")
    rare = ranked.select("key", F.explode(F.slice("pieces", 1, edits * PIECE + 1)).alias("rare")).select("key", "rare.piece")
    rare = stored(rare, "rare_pieces")
    pairs = rare.withColumnRenamed("key", "key_a").join(rare.withColumnRenamed("key", "key_b"), "piece").where("key_a < key_b")
    longer, shorter = (f(F.char_length("key_a"), F.char_length("key_b")) for f in (F.greatest, F.least))
    allowed = F.floor(longer / CHARACTERS_PER_EDIT)
    near = pairs.where(longer - shorter <= allowed).withColumn("edits", F.levenshtein("key_a", "key_b"))
    return near.where(F.col("edits") <= allowed).select("key_a", "key_b", "edits").distinct()


def landlord_name_variants(published: DataFrame) -> DataFrame:
    """Pairs of plaintiff names that differ in case, spaces, punctuation or a tenth of their characters.

    Names are compared by their letters and digits in upper case; those without any are left out.  Each pair
    comes once, with the cases filed under either name.  Needs a checkpoint folder.
    """
    key = F.regexp_replace(F.upper("plaintiff_name"), r"[^\p{L}\p{Nd}]+", "").alias("key")
    names = published.where("plaintiff_name is not null").groupBy("plaintiff_name").agg(F.count("*").alias("cases"))
    names = stored(names.select(key, F.struct("plaintiff_name", "cases").alias("name")).where("key <> ''"), "landlord_names")
    keys = names.groupBy("key").agg(F.count("*").alias("names"))
    same = keys.where("names > 1").select(F.col("key").alias("key_a"), F.col("key").alias("key_b"), F.lit(0).alias("edits"))
    pairs = (
        _close_keys(keys.select("key"))
        .unionByName(same)
        .join(names.select(F.col("key").alias("key_a"), F.col("name").alias("a")), "key_a")
        .join(names.select(F.col("key").alias("key_b"), F.col("name").alias("b")), "key_b")
        .where("key_a < key_b or a.plaintiff_name < b.plaintiff_name")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "edits")
    )
    return pairs.select(
        F.col("a.plaintiff_name").alias("name_a"),
        F.col("b.plaintiff_name").alias("name_b"),
        "edits",
        F.col("a.cases").alias("cases_a"),
        F.col("b.cases").alias("cases_b"),
    )
