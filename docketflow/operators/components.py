"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.session import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, from links (``a``, ``b``) of any one orderable type.

    Returns ``node`` and ``component``, the smallest node that can be reached.  Every node points at a
    smaller node of its component.  In each round a link offers what one end's pointer points at to the
    other end and to the node which that end points at, and everyone keeps the smallest offer.  Whole trees
    of pointers are joined this way, so the number of rounds grows with the logarithm of the longest chain.
    """
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = stored(links.select(F.explode(F.array(there, back)).alias("link")).select("link.*").distinct(), "links")
    nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = stored(nearest.select("node", F.least("node", "near").alias("points")), "labels")
    while True:
        beyond = labels.select(F.col("node").alias("points"), F.col("points").alias("beyond"))
        labels = stored(labels.join(beyond, "points"), "labels")
        offers = both.join(labels.select(F.col("node").alias("b"), F.col("beyond").alias("offer")), "b")
        offers = offers.groupBy("a").agg(F.min("offer").alias("offer")).join(labels.select(F.col("node").alias("a"), "points"), "a")
        every = (
            offers.select(F.explode(F.array("a", "points")).alias("node"), "offer", F.lit(None).alias("before"))
            .unionByName(labels.select("node", F.col("beyond").alias("offer"), F.col("points").alias("before")))
            .groupBy("node")
            .agg(F.min("offer").alias("offer"), F.max("before").alias("before"))
        )
        smaller = F.least("offer", "before")
        labels = stored(every.select("node", smaller.alias("points"), (smaller < F.col("before")).alias("changed")), "labels")
        if labels.where("changed").isEmpty():
            return labels.select("node", F.col("points").alias("component"))
        labels = labels.drop("changed")
