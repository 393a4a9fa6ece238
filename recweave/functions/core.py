"""Scalar helpers: repeatable randomness, UUID form, time conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

# The id of the built-in default pipeline.
ZERO_UUID = "00000000-0000-0000-0000-000000000000"

_TWO_POW_52 = float(2**52)


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def uniform(seed, *keys) -> Column:
    """A repeatable uniform number in [0, 1) for ``seed`` and ``keys``.

    The seed and keys are written as text (integers in decimal) and joined by
    ':'; the first 13 hex digits of the MD5 of that text, read as an integer,
    are divided by 2^52. The value depends only on its inputs, so sampling,
    shuffling and walks give the same answer on every run and partitioning,
    and any SQL engine with MD5 can reproduce them.
    """
    text = F.concat_ws(":", _as_col(seed), *[_as_col(k) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long") / F.lit(_TWO_POW_52)


def is_uuid(col: Column | str) -> Column:
    """True when the value has UUID form; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(UUID_PATTERN)


def epoch_to_ts(col: Column | str) -> Column:
    """Epoch seconds to a UTC timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(c)


def round6(col: Column) -> Column:
    return F.round(col, 6)
