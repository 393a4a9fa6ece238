"""Cleaning steps shared by many jobs: at-least-once copies, exact repeats,
session ordering, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many rows a dimension is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def distinct_interactions(inter: DataFrame) -> DataFrame:
    """One row per interaction id.

    The log is delivered at least once and copies of an id are identical, so
    keeping any one copy is exact. The shuffle is keyed by the id, which is
    evenly spread even when one item or user is hot.
    """
    return inter.dropDuplicates(["interaction_id"])


def clean_session_items(si: DataFrame) -> DataFrame:
    """Session rows with exact repeats removed and null items dropped."""
    return si.where(F.col("item_id").isNotNull()).dropDuplicates()


# Above this estimated size a side is joined by shuffle as well (vectors make rows wide).
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimised plan, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``limit`` rows and an estimated size of at most ``max_bytes``.

    The count is one cheap action over an already-projected dimension, and
    the byte estimate (scaled from the file sizes of the columns read) keeps
    wide rows such as vectors from being broadcast just because they are
    few; beyond either limit the caller's join falls back to a shuffle join.
    """
    if df.count() > limit or estimated_bytes(df) > max_bytes:
        return df
    return F.broadcast(df)

