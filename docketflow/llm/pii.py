"""Find personal data, and the words that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  That alone can leave a
person recognisable: a rare word that almost only occurs beside one address reveals it.  So the corpus
is asked how strongly each word is tied to each protected value: the pointwise mutual information of
word and value, as a share of all there is to learn about the value (its information content).  Words
at or over ``DISCLOSURE`` are marked in every text that holds the value.  All of it is DataFrame
expressions; no Python runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.llm.exact_copies import hit_bits, with_possibly_present
from docketflow.session import checkpoint_dir

#: Kinds in the order in which spans with the same start are listed, and their patterns.  The patterns
#: start only where a run of their first characters starts, or where the last match ended, and never
#: go back into what they have passed, so they stay linear on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: A text without this cannot hold the kind.
NEEDED = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]"}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"

#: A word must stand beside a value in so many different texts, or in half of all that hold the value.
SUPPORT = 5
#: From this share of a value's information content on, a word gives the value away.
DISCLOSURE = 0.95
TERM = r"\p{L}{3,}+"
#: E-mail addresses, or words up to the next address.
ADDRESS_OR_TERM = rf"{PATTERNS['email']}|(?:(?!{PATTERNS['email']})\p{{L}}){{3,}}+"
#: Matches whose places are added up in one go; longer lists would be copied once for each match.
MATCHES = 512


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (F.pmod(i, F.lit(2)) + 1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(12, 19), _passes_luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return ~match.contains("@") if kind == "term" else F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Valid matches as (start, rank, end, value) in code points; the gaps between them give the places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,rank:int,end:int,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), piece["match"].alias("value"))
        keep = piece["match"].isNotNull() & _is_valid(kind, piece["match"])
        return F.struct(F.coalesce(end, start).alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return _once(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["blocks"], F.array(d["spans"])).alias("blocks")))

    def cut(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(found), F.lit(MATCHES)), lambda first: F.slice(found, first, F.lit(MATCHES)))

    start = F.struct(F.lit(0).alias("at"), F.filter(F.array(none), lambda b: F.lit(False)).alias("blocks"))
    return F.aggregate(_once(pieces, cut), start, add_block, lambda state: F.flatten(state["blocks"]))


def pattern_spans(text: Column) -> Column:
    """All valid matches of the fixed patterns, by start and kind."""
    found = [F.when(text.rlike(NEEDED[kind]), _spans(text, pattern, kind)) for kind, pattern in PATTERNS.items()]
    none = F.from_json(F.lit("[]"), "array<struct<start:int,rank:int,end:int,value:string>>")
    return F.array_sort(F.concat(*[F.coalesce(f, none) for f in found]))


def _lowered(text: Column) -> Column:
    """The text in lower case, with as many characters as before."""
    return F.lower(F.translate(text, "\u0130", "i"))


def _terms(text: Column) -> Column:
    """The distinct words of a text, without those inside e-mail addresses."""
    text = _lowered(text)
    plain = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(TERM), F.lit(0)))


def _different(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per different text; only those that are possibly repeated are shuffled."""
    rows = with_possibly_present(texts.withColumn("key", F.col("text_key")), hit_bits(keys, least=2), "possibly_repeated")
    return rows.where("not possibly_repeated").unionByName(rows.where("possibly_repeated").dropDuplicates(["text_key"]))


def _holding(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per different text whose ``text_key`` is in ``keys``; hardly any other text is shuffled."""
    keys = keys.select("text_key").distinct()
    present = hit_bits(keys.select(F.col("text_key").alias("key")))
    near = with_possibly_present(texts.withColumn("key", F.col("text_key")), present).where("possibly_present")
    return near.select(*texts.columns).dropDuplicates(["text_key"]).join(keys, "text_key", "left_semi")


def disclosing_terms(texts: DataFrame, values: DataFrame) -> DataFrame:
    """The words that give a protected value away, for each text that holds it.

    ``texts`` has ``text_key`` and ``text``, ``values`` one row per different text and value it holds
    (``text_key``, ``value``).  Returns one row per ``text_key`` and ``term``.  Copies of a text count once,
    beside the value and elsewhere.
    """
    keys = texts.select(F.col("text_key").alias("key")).checkpoint()
    # Values that stand in the same texts have the same words, so they are judged as one.
    together_in = values.groupBy("value").agg(F.count("*").alias("value_texts"), F.bit_xor("text_key").alias("held_by"))
    holders = values.join(together_in, "value").select("text_key", "held_by", "value_texts").distinct().checkpoint()
    beside = _holding(texts, holders).select("text_key", F.explode(_terms(F.col("text"))).alias("term")).join(holders, "text_key")
    pairs = beside.groupBy("held_by", "value_texts", "term").agg(F.count("*").alias("together"))
    pairs = pairs.where((F.col("together") >= SUPPORT) | (2 * F.col("together") >= F.col("value_texts")))
    everywhere = _different(texts, keys).select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("term_texts"))
    total = F.lit(keys.distinct().count())
    information = F.log(total / F.col("value_texts"))
    mutual = F.log(total * F.col("together") / (F.col("term_texts") * F.col("value_texts")))
    telling = pairs.join(everywhere, "term").where((information > 0) & (mutual >= DISCLOSURE * information)).select("held_by", "value_texts", "term")
    return beside.join(telling, ["held_by", "value_texts", "term"]).select("text_key", "term").distinct()


def _term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of its ``terms`` in each text (``text_key``, ``marked``); words are looked up by a join."""
    words = _holding(texts, terms).select("text_key", F.explode(_spans(_lowered(F.col("text")), ADDRESS_OR_TERM, "term")).alias("span"))
    marked = words.withColumn("term", F.col("span.value")).join(terms, ["text_key", "term"])
    return marked.groupBy("text_key").agg(F.collect_list("span").alias("marked"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every span of personal data in the whole ``text`` of every document.

    Returns one row per document: ``doc_id``, ``text_key`` (``xxhash64`` of the text) and ``spans``,
    each with ``start``, ``end`` (code points, exclusive), ``value`` and ``rank``, its kind's place in
    ``KINDS``.  Spans of different kinds can overlap, but a disclosing word never overlaps another
    kind.  Null texts count as empty, repeated rows give repeated rows, other columns are ignored, and
    an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = texts.select("doc_id", "text_key", pattern_spans(F.col("text")).alias("spans")).checkpoint()
    values = found.where(F.size("spans") > 0).select("text_key", F.explode("spans").alias("s"))
    values = values.select("text_key", F.concat_ws(":", "s.rank", F.lower("s.value")).alias("value")).distinct()
    terms = disclosing_terms(texts.select("text_key", "text"), values).checkpoint()
    marked = _term_spans(texts.select("text_key", "text"), terms)
    spans = F.when(F.col("marked").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "marked")))
    return found.join(marked, "text_key", "left").select("doc_id", "text_key", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    kinds = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = F.concat(state["text"], before, F.get(kinds, span["rank"]))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], fresh).otherwise(state["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, cut, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
