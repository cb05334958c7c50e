"""Epoch-time conversions.

Logs store event time as epoch integers whose unit differs by log (seconds or
milliseconds). These helpers turn them into UTC timestamps and back without
depending on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_timestamp(col: Column, unit: str) -> Column:
    """Exact timestamp of an epoch value in ``unit`` (``'s'`` or ``'ms'``)."""
    if unit == "s":
        return F.timestamp_seconds(col)
    if unit == "ms":
        return F.timestamp_millis(col)
    raise ValueError(f"unknown epoch unit {unit!r}")


def epoch_millis_to_seconds_timestamp(col: Column) -> Column:
    """Milliseconds to a timestamp truncated to whole seconds (``ts div 1000``).

    This is integer division ``ts div 1000``, so a reading never rounds up into
    the next second.
    """
    return F.timestamp_seconds(((col - col % F.lit(1000)) / F.lit(1000)).cast("long"))


def timestamp_to_epoch(col: Column, unit: str) -> Column:
    """Epoch value in ``unit`` of a timestamp."""
    if unit == "s":
        return F.unix_seconds(col)
    if unit == "ms":
        return F.unix_millis(col)
    raise ValueError(f"unknown epoch unit {unit!r}")
