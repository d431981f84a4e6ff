"""Merge conversations that start alike into a trie, with totals for every subtree.

Each turn is reduced to two hashes, and the running XOR of (place, turn) hashes names a prefix, so equal
prefixes meet in one group however long the conversation is.  A node is written as (smallest conversation
in it, depth), which is unique.

Totals of subtrees come from a centroid decomposition of the parent edges.  In each round every component
of the forest picks its centroid: the deepest node that still has half of the component's weight below it.
What the component holds at and under the centroid is added to every node from there up to the
component's top; then the centroid is taken out and the component falls apart.  A node's weight is the
number of conversations through it, so the weight below a node is known from the grouping alone and at
least halves in each round: a chain of a million turns takes about twenty rounds, not a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.operators.ordering import with_sequence
from docketflow.session import checkpoint_dir, stored

#: Turns of one conversation whose hashes are combined in one task; ids that are joined into one text.
BLOCK = 4096


def numbered_turns(turns: DataFrame, tie_break: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by turn, null first, then ``tie_break``) and ``length`` of the conversation.

    Rows are put in one global order over all tasks, so a conversation with very many turns is spread out.
    """
    ordered = with_sequence(turns, ["conv_id", "turn", *tie_break])
    first = ordered.groupBy("conv_id").agg(F.min("seq").alias("first"), F.count("*").alias("length"))
    return ordered.join(first, "conv_id").withColumn("place", F.col("seq") - F.col("first")).drop("seq", "first")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per conversation and depth from 1: the hashes ``a`` and ``b`` of all its turns so far."""
    hashed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *(F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias(f"turn_{seed}") for seed in "ab"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("bytes"),
    ).where("conv_id is not null")
    placed = numbered_turns(hashed, ["turn_a", "turn_b"]).select(
        "conv_id",
        (F.col("place") + 1).alias("depth"),
        "length",
        "bytes",
        F.floor(F.col("place") / BLOCK).alias("block"),
        *(F.xxhash64("place", f"turn_{seed}").alias(seed) for seed in "ab"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.where(F.col("length") > BLOCK).groupBy("conv_id", "block").agg(*(F.bit_xor(s).alias(s) for s in "ab"))
    blocks = blocks.select("conv_id", "block", *(F.bit_xor(s).over(before).alias(f"before_{s}") for s in "ab"))
    running = placed.withColumns({s: F.bit_xor(s).over(inside) for s in "ab"}).join(blocks, ["conv_id", "block"], "left")
    whole = (F.col(s).bitwiseXOR(F.coalesce(f"before_{s}", F.lit(0).cast("long"))).alias(s) for s in "ab")
    return running.select("conv_id", "depth", "length", "bytes", *whole)


def _paths(prefixes: DataFrame) -> DataFrame:
    """The node of every conversation at every depth, with what is known of the node from its members."""
    node = ["depth", "a", "b"]
    nodes = prefixes.groupBy(*node).agg(
        F.min("conv_id").alias("node"),
        F.count("*").alias("n_convs"),
        F.max("bytes").alias("bytes"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    return prefixes.drop("bytes").join(nodes, node).drop("a", "b")


def _subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """The sums of ``values`` over the subtree of every node, itself included, by centroids.

    ``nodes`` has ``node``, ``depth``, ``weight`` (of the whole subtree, at least 1 for each node in it) and
    the values; ``paths`` has ``conv_id``, ``depth``, ``node`` and ``parent``.
    """
    top = ["top", "top_depth"]

    def with_total(rows: DataFrame) -> DataFrame:
        return stored(rows.join(rows.groupBy(*top).agg(F.max("weight").alias("total")), top), "components")

    first = nodes.agg(F.min("node").alias("top")).first()["top"]
    forest = nodes.select("node", "depth", "weight", *values, F.lit(first).cast("long").alias("top"), F.lit(0).cast("long").alias("top_depth"))
    forest, found = with_total(forest), []
    while not forest.isEmpty():
        # Nodes with half of the weight below them form one line, from the component's top to its centroid.
        upper = F.col("weight") * 2 >= F.col("total")
        lowest = F.min(F.struct("weight", F.col("depth").alias("at_depth"), F.col("node").alias("at"))).alias("centroid")
        centroids = forest.where(upper).groupBy(*top).agg(lowest).select(*top, F.col("centroid.weight").alias("cut"), "centroid.at", "centroid.at_depth")
        steps = paths.select(F.col("conv_id").alias("node"), (F.col("depth") - 1).alias("at_depth"), F.col("node").alias("child"), "parent")
        split = stored(
            forest.join(centroids, top)
            .withColumn("line", upper)
            .join(steps, ["node", "at_depth"], "left")
            .withColumn("below", (F.col("depth") > F.col("at_depth")) & F.coalesce(F.col("parent") == F.col("at"), F.lit(False)))
            .withColumn("is_centroid", (F.col("node") == F.col("at")) & (F.col("depth") == F.col("at_depth"))),
            "split",
        )
        sums = split.where("below or is_centroid").groupBy(*top).agg(*(F.sum(v).alias(v) for v in values))
        found.append(split.where("line").select("node", "depth", *top).join(sums, top).drop(*top))
        rest = split.where("not is_centroid").select(
            "node",
            "depth",
            F.when(F.col("line"), F.col("weight") - F.col("cut")).otherwise(F.col("weight")).alias("weight"),
            *values,
            F.when(F.col("below"), F.col("child")).otherwise(F.col("top")).alias("top"),
            F.when(F.col("below"), F.col("at_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        )
        forest = with_total(rest)
        paths = stored(paths.join(forest.select(F.col("node").alias("conv_id")).distinct(), "conv_id", "left_semi"), "paths")
    every = reduce(DataFrame.unionByName, found) if found else nodes.select("node", "depth", *values)
    return every.groupBy("node", "depth").agg(*(F.sum(v).alias(v) for v in values))


def _id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's ascending, comma-joined conversation ids.

    Ids are joined in blocks first; one task then streams a node's blocks through the digest, which can only
    be computed in order.  Its memory stays at one batch, however many conversations end at the node.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = members.groupBy("node", "depth", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(ids.alias("ids"))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for node, depth, text in zip(*(batch.column(n).to_pylist() for n in ("node", "depth", "ids"))):
                if key == (node, depth):
                    digest.update(b"," + text.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (node, depth), hashlib.sha256(text.encode())
            yield _rows(done)
        if key:
            yield _rows([(*key, digest.hexdigest())])

    ordered = blocks.repartition("node", "depth").sortWithinPartitions("node", "depth", "block")
    return ordered.mapInArrow(digested, "node long, depth long, ends_sha256 string")


def _rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["node", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node, from the empty prefix (depth 0) down.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``.  Turns are ordered by ``turn``,
    null first; turns with equal numbers and repeated rows all count, in an order fixed by their content.
    Null role or text counts as empty, rows without ``conv_id`` are left out, and other columns are ignored.
    ``conversations`` may list further ``conv_id`` that have no turn; they end at the root.  Without any
    conversation there are no nodes.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (bytes of text that members share with
    an earlier one, over the subtree) and ``ends_sha256`` of the ids of conversations that end here.
    """
    checkpoint_dir(turns.sparkSession)
    prefixes = _prefixes(turns).checkpoint()
    ids = prefixes.where("depth = 1").select("conv_id", "length")
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("length"))
        ids = ids.unionByName(listed.where("conv_id is not null")).groupBy("conv_id").agg(F.max("length").alias("length"))
    zero = F.lit(0).cast("long")
    roots = ids.select("conv_id", zero.alias("depth"), "length", zero.alias("bytes"), zero.alias("a"), zero.alias("b"))
    paths = _paths(prefixes.unionByName(roots)).checkpoint()
    # Only the smallest member of a node is ever followed upwards.
    followed = paths.where("depth = length and node = conv_id").select("conv_id")
    own = paths.join(followed, "conv_id", "left_semi")
    above = own.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    own = own.join(above, ["conv_id", "depth"], "left").checkpoint()
    nodes = own.where("node = conv_id")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["node", "depth"], "left").select(
        "node",
        "depth",
        "parent",
        "n_convs",
        "weight",
        F.coalesce("n_children", zero).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    ).checkpoint()
    totals = _subtree_totals(nodes, own.select("conv_id", "depth", "node", "parent"), ["n_leaves", "saved_tokens"])
    ends = _id_digests(paths.where("depth = length").select("node", "depth", "conv_id"))
    joined = nodes.drop("n_leaves", "saved_tokens").join(totals, ["node", "depth"]).join(ends, ["node", "depth"], "left")
    return joined.select(
        F.col("node").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
