"""Column expressions shared by the jobs."""

from recweave.functions.core import (
    UUID_PATTERN,
    ZERO_UUID,
    is_uuid,
    uniform,
    epoch_to_ts,
    round6,
)

__all__ = [
    "UUID_PATTERN",
    "ZERO_UUID",
    "is_uuid",
    "uniform",
    "epoch_to_ts",
    "round6",
]
