"""Pick one capture per key: the newest (or the earliest) by (fetched_at, page_id).

A live site shows one page per case, but a table of captures can hold many:
revisits of open cases, retries after timeouts, re-captured search windows.
The pick is an aggregate, not a window: ``max_by`` combines partially on the
map side, so a key that holds a large share of all captures (a case that is
watched constantly) is reduced inside every task before the shuffle instead of
being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter over wanted page ids: 32 MB when all blocks are in use, less for few ids.
FILTER_BITS = 1 << 28
BLOCK_BITS = 1 << 15
CAPTURE_ORDER = ("fetched_at", "page_id")


def pick_capture(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = CAPTURE_ORDER,
    newest: bool = True,
) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    chooser = F.max_by if newest else F.min_by
    picked = chooser(F.struct(*payload), F.struct(*order)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, "_picked.*")


def latest_capture(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the newest capture per key (greatest fetched_at, then page_id)."""
    return pick_capture(df, keys, newest=True)


def earliest_capture(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the earliest capture per key (least fetched_at, then page_id)."""
    return pick_capture(df, keys, newest=False)


def newest_page_ids(pages: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``case_number`` and ``page_id`` of each case's newest page, from metadata alone.

    ``wanted`` limits the cases to those it lists in ``case_number``.
    """
    meta = pages.select("case_number", *CAPTURE_ORDER)
    if wanted is not None:
        meta = meta.join(wanted.select("case_number"), "case_number", "left_semi")
    return latest_capture(meta, ["case_number"]).select("case_number", "page_id")


def _bit(key: Column) -> tuple[Column, Column]:
    """The block of the filter that a key belongs to, and its bit there."""
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    return F.floor(bit / BLOCK_BITS).alias("_block"), (bit % BLOCK_BITS).alias("_bit")


def pages_among(pages: DataFrame, ids: DataFrame, key: str = "page_id") -> DataFrame:
    """The pages whose ``key`` is listed in ``ids``, and a few others, chosen while they are scanned.

    A bit filter over the ids goes to every task, so that whole pages are never shuffled and those not
    wanted are dropped before anything parses them.  Its size is bounded (``FILTER_BITS``): among very
    many ids more unwanted pages pass, and callers settle the choice on the compact rows after parsing.
    """
    block, bit = _bit(F.col(key))
    blocks = ids.select(block, bit).groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    looked_up = pages.withColumns({"_block": block, "_bit": bit}).join(F.broadcast(blocks), "_block")
    return looked_up.where(F.getbit(byte, F.col("_bit") % 8) == 1).drop("_block", "_bit", "_bits")
