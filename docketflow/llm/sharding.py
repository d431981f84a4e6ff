"""Cut a corpus into shards of near-equal bytes with a k-d tree over document metadata.

Each node of the tree is split at a weighted median of its widest metadata dimension, until every
leaf is one shard.  Neighbouring documents (same source, language, similar size) so stay together.
The medians come from histograms that Spark computes for all nodes of a level at once, over a table
that holds a few numbers per document; texts are read once.

A cut can only fall between whole documents, and what it misses adds up from level to level.  So at the
end a few documents move from the largest shards to the smallest until the bytes are even.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.session import checkpoint_dir

ROW_BYTES = 16
BINS = 1024
#: A cut may miss its target by this share of a shard.
TOLERANCE = 0.002
#: A coordinate is a metadata value followed by so many bits that order documents of equal value.
TIE_BITS = 32
#: Documents below this size are counted by their exact size when shards are evened out, others by a size
#: rounded up by at most a sixteenth, so the table of counts stays small.
EXACT = 4096
#: Documents from an eighth of a shard on are spread first, then those from a sixty-fourth on.
LONG = (8, 64)


@dataclass
class _Node:
    """A part of the tree; ``dimension`` and ``cut`` say which documents go left once it is split."""

    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    halves: tuple[_Node, _Node] | None = None

    def split(self) -> tuple[_Node, _Node]:
        left = self.shards // 2
        self.halves = _Node(self.first, left), _Node(self.first + left, self.shards - left)
        return self.halves


def _first_shard(node: _Node) -> Column:
    """The first shard of the part that holds a row, which names the part."""
    if node.halves is None:
        return F.lit(node.first)
    goes_left = F.col("coordinates")[node.dimension] < node.cut
    return F.when(goes_left, _first_shard(node.halves[0])).otherwise(_first_shard(node.halves[1]))


def _split_level(points: DataFrame, nodes: list[_Node], full_width: list[int], tolerance: float) -> None:
    """Choose the widest dimension of every node and find its weighted median by narrowing histograms.

    ``points`` has the columns ``part`` (a node's first shard), ``coordinates`` and ``size``.
    """
    spark, dimensions = points.sparkSession, range(len(full_width))
    coordinate = [F.col("coordinates")[d] for d in dimensions]
    ends = [f(coordinate[d]).alias(f"{n}{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]
    search = {}
    for row in points.groupBy("part").agg(F.sum("size").alias("bytes"), *ends).collect():
        node = next((n for n in nodes if n.first == row["part"]), None)
        if node:
            widths = [(row[f"high{d}"] - row[f"low{d}"]) >> TIE_BITS for d in dimensions]
            node.dimension = max(dimensions, key=lambda d: widths[d] / full_width[d])
            low, high = row[f"low{node.dimension}"], row[f"high{node.dimension}"] + 1
            search[node.first] = (node, low, high, row["bytes"] * (node.shards // 2) / node.shards)
    while search:
        step = {part: max(1, -(-(high - low) // BINS)) for part, (_, low, high, _) in search.items()}
        ranges = spark.createDataFrame(
            [(part, node.dimension, low, high, step[part]) for part, (node, low, high, _) in search.items()],
            "part int, dimension int, low long, high long, step long",
        )
        value = F.get("coordinates", F.col("dimension"))
        inside = points.join(F.broadcast(ranges), "part").where((value >= F.col("low")) & (value < F.col("high")))
        bins = inside.groupBy("part", F.expr("(coordinates[dimension] - low) div step").alias("bin")).agg(F.sum("size"))
        weights: dict[int, list[tuple[int, int]]] = {}
        for part, position, weight in sorted(bins.collect()):
            weights.setdefault(part, []).append((position, weight))
        for part, (node, low, high, target) in list(search.items()):
            for position, weight in weights[part]:
                if weight >= target:
                    break
                target -= weight
            start = low + position * step[part]
            node.cut = min(high, start + step[part])
            search[part] = (node, start, node.cut, target)
            if weight <= tolerance or step[part] == 1:
                del search[part]


def kd_shards(docs: DataFrame, shards: int = 40, dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Give every document a shard so that the bytes of the shards are near equal.

    ``dimensions`` names metadata, each a whole number from 0 to 2 ** 30 (the
    fewer values, the sooner medians are found); by default these are the
    text's length, the source and the language.  Returns one row per document: ``doc_id``, ``size``
    (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard`` from 0 and ``slot``, the place in the
    shard, without gaps from 0.  A null text has no bytes, a null dimension counts as 0, and equal
    rows can lie in different shards, so no group of copies overfills one.  With few or very long
    documents the shards are as even as moving whole documents can make them.  An empty table gives an
    empty result, and other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    if dimensions is None:
        named = sorted({"source", "lang"} & set(docs.columns))
        dimensions = {"length": F.log2(F.octet_length(text) + 1) * 50}
        dimensions |= {n: F.shiftright(F.crc32(F.col(n).cast("binary")), 22) for n in named}
    values = F.array(*[F.coalesce(c.cast("long"), F.lit(0)) for c in dimensions.values()])
    tie = F.pmod(F.xxhash64("doc_id", "text_crc32", "row"), F.lit(1 << TIE_BITS))
    documents = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
        values.alias("coordinates"),
    )
    ordered = F.transform("coordinates", lambda v: F.shiftleft(v, TIE_BITS) + tie)
    points = documents.withColumn("coordinates", ordered).checkpoint()

    widest = [F.max(F.col("coordinates")[d]) - F.min(F.col("coordinates")[d]) for d in range(len(dimensions))]
    total, *widths = points.agg(F.sum("size"), *widest).first()
    full_width = [max(1, (w or 0) >> TIE_BITS) for w in widths]
    root = _Node(0, shards)
    nodes = [root]
    while nodes := [n for n in nodes if n.shards > 1]:
        _split_level(points.withColumn("part", _first_shard(root)), nodes, full_width, TOLERANCE * (total or 0) / shards)
        nodes = [half for n in nodes for half in n.split()]
    placed = points.select("doc_id", "size", "text_crc32", "row", _first_shard(root).alias("shard"))
    # Long documents, a few for each shard at most, are spread first; the others fill up around them.
    size, everything = F.col("size"), F.lit(True)
    for part in LONG:
        placed = _evened(placed, shards, size, size * part * shards >= (total or 0))
    rounded_to = F.pow(F.lit(2), F.floor(F.log2(size)) - 4)
    placed = _evened(placed, shards, (F.ceil(size / rounded_to) * rounded_to).cast("long"), everything)
    return _with_slots(_evened(placed, shards, F.when(size < EXACT, size), everything))


def _planned_moves(sizes: list[int], movable: list[dict[int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Moves that even out the shards: (from, size, first, end, to) moves documents first to end of one size.

    ``sizes`` holds the bytes of each shard, ``movable`` its number of documents by size.  Each step moves
    half the difference between the largest shard that can still give and the smallest one, or as near to
    it as documents allow; if all are longer, the shortest goes where that makes the two more even.
    """
    sizes, moves = list(sizes), []
    taken = [dict.fromkeys(counts, 0) for counts in movable]
    givers = set(range(len(sizes)))
    while givers:
        giver = max(givers, key=lambda s: sizes[s])
        taker = min(range(len(sizes)), key=lambda s: sizes[s])
        difference = sizes[giver] - sizes[taker]
        left = {size: n - taken[giver][size] for size, n in movable[giver].items() if n > taken[giver][size]}
        chosen, room = {}, difference // 2
        for size in sorted(left, reverse=True):
            if number := min(left[size], room // size):
                chosen[size] = number
                room -= number * size
        if not chosen and min(left, default=difference) < difference:
            chosen = {min(left): 1}
        if not chosen:
            givers.remove(giver)
        for size, number in chosen.items():
            first = taken[giver][size]
            moves.append((giver, size, first, first + number, taker))
            taken[giver][size] += number
            sizes[giver] -= number * size
            sizes[taker] += number * size
    return moves


def _evened(placed: DataFrame, shards: int, about: Column, among: Column) -> DataFrame:
    """Move documents between shards until the bytes of the documents ``among`` which to choose are even.

    ``about`` is a document's size or slightly more, from few different values; null keeps it in its shard.
    Few rows move, the rest stay as read.
    """
    sizes, movable = [0] * shards, [{} for _ in range(shards)]
    chosen = placed.where(among).withColumn("about", about)
    for shard, like, number, total in chosen.groupBy("shard", "about").agg(F.count("*"), F.sum("size")).collect():
        sizes[shard] += total
        if like is not None:
            movable[shard][like] = number
    moves = _planned_moves(sizes, movable)
    if not moves:
        return placed
    plan = placed.sparkSession.createDataFrame(moves, "from int, like long, first long, end long, to int")
    concerned = F.broadcast(plan.selectExpr("from as shard", "like as about").distinct())
    numbered = _numbered(chosen.join(concerned, ["shard", "about"], "left_semi"), ["shard", "about"])
    to_move = F.expr("shard = from and about = like and number >= first and number < end")
    moved = numbered.join(F.broadcast(plan), to_move, "left").withColumn("shard", F.coalesce("to", "shard"))
    rest = placed.withColumn("about", F.when(among, about)).join(concerned, ["shard", "about"], "left_anti")
    return rest.select(placed.columns).unionByName(moved.select(placed.columns)).checkpoint()


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``number``, from 0 within equal ``keys``; rows are ordered only within a key and a read partition."""
    rows = rows.withColumn("part", F.shiftright("row", 33))
    counts = rows.groupBy(*keys, "part").count()
    earlier = F.sum("count").over(Window.partitionBy(*keys).orderBy("part")) - F.col("count")
    starts = counts.select(*keys, "part", earlier.alias("start"))
    place = F.row_number().over(Window.partitionBy(*keys, "part").orderBy("row")) - 1
    numbered = rows.withColumn("place", place).join(starts, [*keys, "part"])
    return numbered.withColumn("number", F.col("start") + F.col("place")).drop("part", "place", "start")


def _with_slots(placed: DataFrame) -> DataFrame:
    """Number the documents of each shard."""
    return _numbered(placed, ["shard"]).select("doc_id", "size", "text_crc32", "shard", F.col("number").alias("slot"))
