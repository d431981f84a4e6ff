"""Order-dependent helpers that avoid a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task, and
``partitionBy(key)`` moves a hot key into one task.  These helpers keep the
work spread out:

* ``with_sequence`` numbers rows 1..n in a global order using range
  partitioning, per-partition row ids and a per-partition offset table (one
  row per partition, a proven size bound, broadcast).  The partitioned rows are
  stored first: computed twice, their limits could differ from one time to the
  other, and the offsets would not fit.
* ``previous_value`` finds, for each row, the value of the row before it
  within its key, splitting each key into sub-groups (for instance one per
  capture day) so that a key holding a large share of all rows is spread over
  many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.session import stored


def with_sequence(df: DataFrame, order: Sequence[str], name: str = "seq") -> DataFrame:
    """Add a 1-based position in the global order of ``order`` (ties broken by the given columns only).

    Needs a checkpoint folder, where the ordered rows are written once.
    """
    order = list(order)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rid = F.monotonically_increasing_id()
    local = ranged.withColumns(
        {"_part": F.spark_partition_id(), "_rid": rid}
    ).withColumn("_local", F.col("_rid") - F.shiftleft(F.col("_part").cast("long"), 33))
    local = stored(local.drop("_rid"), "sequence")
    counts = local.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: the running total of earlier partitions.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop(
        "_part", "_local", "_offset"
    )


def previous_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    split_by: Column,
    name: str = "previous",
) -> DataFrame:
    """Add ``name`` (the preceding row's ``value`` within ``key``) and ``has_<name>``.

    Rows are first ordered inside ``(key, split)`` groups, where ``split`` is
    ``split_by`` (non-decreasing in ``order``).  The first row of each group
    takes the last value of the closest earlier group of the same key, found
    from a table with one row per group.  ``has_<name>`` is false only for the
    first row of a key, so a null value is told apart from no predecessor.
    """
    order = list(order)
    tagged = df.withColumn("_split", split_by)
    in_group = Window.partitionBy(key, "_split").orderBy(*order)
    local = tagged.withColumns(
        {
            "_prev": F.lag(F.struct(F.col(value).alias("v"))).over(in_group),
            "_first": F.row_number().over(in_group) == 1,
        }
    )
    last_of_group = tagged.groupBy(key, "_split").agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.struct(*order)).alias("_last")
    )
    carried = last_of_group.select(
        key,
        "_split",
        F.lag("_last").over(Window.partitionBy(key).orderBy("_split")).alias("_carry"),
    )
    joined = local.join(carried, [key, "_split"])
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return (
        joined.withColumn("_p", prev)
        .withColumns({name: F.col("_p.v"), f"has_{name}": F.col("_p").isNotNull()})
        .drop("_split", "_prev", "_first", "_carry", "_p")
    )
