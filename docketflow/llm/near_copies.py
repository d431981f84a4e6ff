"""Near copies of texts: an exact Jaccard join over word shingles with a token-group matrix.

Texts are sets of shingles (the tokens).  Similar sets are put into small groups, and the matrix says
which rare tokens occur in which group.  A set asks the groups with which it shares a rare token and that
hold sets of a fitting size, not all others.  It can only be similar to a member if the group's tokens,
taken together, cover enough of it; this is tested once the texts are at hand, before single members are
compared.

How the pieces stay small:

* Groups are sets that share their highest token, which similar sets mostly do; they hold at most
  ``GROUP_SIZE`` sets, however many copies there are.
* Of a set, only its rarest tokens enter the join that proposes groups.  Two sets with the wanted
  similarity always share one of these (the prefix filter), so no link is lost.  Any fixed order of
  tokens gives right results; putting frequent ones last keeps a passage that many texts share from
  proposing them to each other.
* A token counts only where it can be the first that two similar sets share: the later it comes in a
  set, the less of the set is left to share, and the smaller a similar set must be.
* Only texts with a comparison ahead are shuffled, compressed.
* Equal sets are compared once, and links are reported only as far as they join components.
* A set asks one group first, and others only if they hold sets that it is not yet connected with.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.components import components
from docketflow.llm.exact_copies import hit_bits, with_possibly_present
from docketflow.llm.shingles import shingle_set
from docketflow.session import checkpoint_dir

GROUP_SIZE = 128
#: Sets from elsewhere that are compared with a group in one go.
QUERY_BLOCK = 1024
#: The list of frequent tokens: least count, and most entries.  It changes speed, never results.
FREQUENT, MOST_FREQUENT = 8, 1_000_000


def frequent_tokens(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that several texts share and their counts, by token.

    Every text is read; a token is counted where it repeats within a batch of texts, which frequent
    ones do, so unique tokens are never shuffled.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(0)]
            tokens, counts = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_pydict({"token": tokens[often].view(np.int64), "n": counts[often].astype(np.int64)})

    counted = texts.select("text").mapInArrow(repeated, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).toPandas()
    tokens = found["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["n"].to_numpy(np.int64)[order]


def _rarest_first(tokens: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A set's tokens with frequent ones last, the most frequent at the end."""
    known, counts = frequent
    if not len(known) or not len(tokens):
        return tokens
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    count = np.where(known[at] == tokens, counts[at], 0)
    return tokens[np.argsort(count, kind="stable")]


def token_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document with what the join needs to know of its set.

    ``node`` names the set (a digest of its tokens; null if empty), ``top`` is its highest token, and
    ``rare`` its rarest tokens, rarest first, of which a similar set must share one.
    """
    frequent = frequent_tokens(docs, words)
    fields = "text_key long, n_shingles long, node long, top long, rare array<long>"
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(fields).fields])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, tops, rare = [], [], [], []
            for text in batch.column(2):
                tokens = shingle_set(text.as_py(), words)
                n = len(tokens)
                sizes.append(n)
                digest = pd.util.hash_array(tokens) * (2 * np.arange(n, dtype=np.uint64) + np.uint64(1))
                nodes.append(int(digest.sum().view(np.int64)) if n else None)
                tops.append(int(tokens[-1].view(np.int64)) if n else None)
                rare.append(_rarest_first(tokens, frequent)[: n + (-percent * n // 100) + 1].view(np.int64) if n else [])
            made = [*(pa.array(m, pa.int64()) for m in (sizes, nodes, tops)), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names=schema.names)

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(described, schema)


def _grouped(sets: DataFrame) -> DataFrame:
    """Add ``group``: sets with the same highest token, cut into parts of about ``GROUP_SIZE``."""
    sizes = sets.groupBy("top").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return sets.join(sizes, "top").withColumn("group", F.xxhash64("top", part)).drop("top", "parts")


def rare_tokens(described: DataFrame, percent: int) -> DataFrame:
    """Each set's rare tokens once, however many documents have the set: ``token``, ``node`` and ``reach``.

    ``reach`` is the size up to which a set can be similar if this is the first token that both share.
    """
    sets = described.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("rare").alias("rare"))
    tokens = sets.select("node", "n_shingles", F.posexplode("rare").alias("place", "token"))
    reach = F.floor((F.col("n_shingles") - F.col("place")) * (100 + percent) / percent) - F.col("n_shingles")
    return tokens.select("token", "node", reach.cast("int").alias("reach"))


def comparisons(described: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Which sets must be compared with which groups.

    Returns distinct rows (``group``, ``node``, ``text_key``, ``member``): members of the group that can
    have a partner, and sets, from the same group or another, that may be similar to one of them.  Most
    tokens occur in one set only; they leave after the one shuffle that all rare tokens go through,
    so this carries no more than token and set.
    """
    tokens = rare_tokens(described, percent)
    same_token = Window.partitionBy("token")
    shared = tokens.withColumns({"low": F.min("node").over(same_token), "high": F.max("node").over(same_token)}).where("low != high")
    entries = shared.select("token", "node", "reach").join(groups, "node").checkpoint()
    # Of two similar sets the larger one asks, so members are found by tokens that reach their own size.
    leading = entries.where("reach >= n_shingles")
    matrix = leading.groupBy("token", F.col("group").alias("other")).agg(
        F.min("n_shingles").alias("least"), F.max("reach").alias("most"), F.min("node").alias("first"), F.max("node").alias("last")
    )
    another = (F.col("first") != F.col("node")) | (F.col("last") != F.col("node"))
    fits = another & (F.col("least") <= F.least("n_shingles", "reach")) & (F.col("most") >= F.col("n_shingles"))
    proposed = entries.join(matrix, "token").where(fits)
    proposed = proposed.select("token", "node", "text_key", "n_shingles", "reach", F.col("other").alias("group")).checkpoint()
    asking = proposed.select("group", "node", "text_key", F.lit(False).alias("member")).distinct()
    asked = proposed.groupBy("token", "group").agg(F.min("n_shingles").alias("smallest"), F.max("reach").alias("farthest"))
    members = leading.join(asked, ["token", "group"]).where("reach >= smallest and n_shingles <= farthest")
    members = members.select("group", "node", "text_key", F.lit(True).alias("member")).distinct()
    return members.unionByName(asking)


def linked(members: dict[int, np.ndarray], queries: dict[int, np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between queries and the members of one group, both given as sets by node.

    Of several links to members that are connected already, one is given.
    """
    nodes, sizes = list(members), np.array([len(m) for m in members.values()])
    tokens, owners = np.concatenate(list(members.values())), np.repeat(np.arange(len(nodes)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    root = np.arange(len(nodes))
    links = []
    for node, own in queries.items():
        first, last = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
        counts = last - first
        if np.count_nonzero(counts) * 100 < percent * len(own):
            continue  # the group's tokens together don't cover enough of this set
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owners[places], minlength=len(nodes))
        similar = np.flatnonzero(common * 100 >= percent * (sizes + len(own) - common))
        similar = similar[[nodes[i] != node for i in similar]]
        if len(similar):
            parts, firsts = np.unique(root[similar], return_index=True)
            links += [(node, nodes[i]) for i in similar[firsts]]
            root[np.isin(root, parts)] = parts[0]
    return links


def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second column's bytes compressed, to shuffle less."""
    for batch in batches:
        packed = pa.array([zlib.compress(value.as_py()) for value in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), packed], names=["text_key", "packed"])


def group_links(docs: DataFrame, wanted: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that the given comparisons find, enough to join what they connect.

    ``wanted`` has the rows of ``comparisons``; members of groups that no set asks are ignored.
    """
    blocks = wanted.where("not member").groupBy("group").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    spread = wanted.join(blocks, "group").withColumn("block", F.explode(F.when(F.col("member"), every).otherwise(own)))
    rows = spread.groupBy("group", "block", "node", "text_key").agg(F.max("member").alias("member"), F.min("member").alias("only_member"))
    rows = rows.checkpoint()

    keys = rows.select(F.col("text_key").alias("key")).distinct()
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    texts = with_possibly_present(texts, hit_bits(keys)).where("possibly_present and text is not null")
    texts = texts.select("key", F.col("text").cast("binary")).mapInArrow(compressed, "text_key long, packed binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare one group after the other; its rows follow each other."""
        links, current, members, queries = [], None, {}, {}
        for batch in batches:
            for group, part, node, member, only_member, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if (group, part) != current:
                    if members and queries:
                        links += linked(members, queries, percent)
                    current, members, queries = (group, part), {}, {}
                tokens = shingle_set(zlib.decompress(packed).decode("utf-8", "surrogatepass"), words)
                if member:
                    members[node] = tokens
                if not only_member:
                    queries[node] = tokens
            yield as_batch(links)
            links = []
        if members and queries:
            yield as_batch(linked(members, queries, percent))

    def as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    with_text = rows.join(texts.dropDuplicates(["text_key"]), "text_key")
    with_text = with_text.select("group", "block", "node", "member", "only_member", "packed")
    return with_text.repartition("group", "block").sortWithinPartitions("group", "block", "node").mapInArrow(compare, "a long, b long")


def similar_components(docs: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """The component (``node``, ``component``) of every set that is similar to another one.

    Each set first asks one group only.  Of the other comparisons, those remain whose group holds a set
    that is not yet connected with the one that asks; thousands of near copies of one text, which
    all fit each other's groups, are thus connected without comparing each with every group.
    """
    sets = described.where("node is not null").groupBy("node").agg(*[F.min(c).alias(c) for c in ("top", "n_shingles", "text_key")])
    asked = F.when(~F.col("member"), F.col("group"))
    wanted = comparisons(described, _grouped(sets).checkpoint(), percent)
    wanted = wanted.withColumn("first", asked.eqNullSafe(F.min(asked).over(Window.partitionBy("node")))).checkpoint()
    labels = components(group_links(docs, wanted.where("member or first").drop("first"), words, percent))

    placed = wanted.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    held = placed.where("member").groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = placed.join(held, "group").where("member or (not first and (low != component or high != component))")
    links = group_links(docs, apart.select("group", "node", "text_key", "member").checkpoint(), words, percent)
    return components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def near_copy_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Documents that near copies connect, directly or through others.

    Two texts are near copies if their sets of distinct shingles have at least the given Jaccard
    similarity (in whole percent).  Words are runs without ASCII white space, A-Z lower-cased; a text
    with fewer words than a shingle is one shingle.  Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id connected with it, its own included),
    ``component`` (a number for the same, also where ids are null) and ``text_key`` (``xxhash64`` of the
    text).  Null and empty texts have no shingles and are connected
    with nothing.  Repeated rows give repeated rows, other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    percent = round(100 * similarity)
    described = token_sets(docs, words, percent).checkpoint()
    labels = similar_components(docs, described, words, percent)
    placed = described.select("doc_id", "n_shingles", "text_key", "node").join(labels, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "component", "text_key"
    )


def without_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents with one row of each component of near copies, all columns as they came.

    The row with the smallest id stays.  Texts without words all stay.
    """
    found = near_copy_groups(docs, words, similarity).where("n_shingles > 0").select("text_key", "component").checkpoint()
    several = found.groupBy("component").count().where("count > 1").select("component")
    copies = found.distinct().join(several, "component").withColumn("copied", F.lit(True))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key")).join(copies, "text_key", "left")
    first = Window.partitionBy("component").orderBy(F.col("doc.doc_id").asc_nulls_last())
    chosen = rows.where("copied").withColumn("place", F.row_number().over(first)).where("place = 1")
    return rows.where("copied is null").select("doc.*").unionByName(chosen.select("doc.*"))
