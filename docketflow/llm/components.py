"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, from links (``a``, ``b``) of long numbers.

    Returns ``node`` and ``component``, the smallest node that can be reached.  In each round a node
    takes the smallest label around it, then that label's own label, so long chains shrink by half; the
    number of rounds grows with the logarithm of the longest chain.  Labels are checkpointed each round.
    """
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = links.select(F.explode(F.array(there, back)).alias("link")).select("link.*").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(around, "node").select("node", "component", F.least("component", "near").alias("nearer"))
        jump = labels.select(F.col("node").alias("nearer"), F.col("component").alias("beyond"))
        moved = nearer.join(jump, "nearer").select("node", F.col("beyond").alias("next"), (F.col("beyond") < F.col("component")).alias("changed")).checkpoint()
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("changed").isEmpty():
            return labels
