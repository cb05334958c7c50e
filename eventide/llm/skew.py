"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON = 1000  # a key with more than a thousandth of all rows is common


def look_up(rows: DataFrame, table: DataFrame, key: str, uses: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per ``key``; ``how`` is inner or left.

    ``uses`` names the table's column with each key's number of rows. Common
    keys, of which there can be no more than ``COMMON``, are broadcast, so
    that their rows stay where they are; only rows of the other keys are shuffled.
    The column ``uses`` is left out. Both frames are read twice.
    """
    limit = rows.count() // COMMON
    common = F.broadcast(table.where(F.col(uses) > limit).drop(uses))
    rest = rows.join(common.select(key), key, "left_anti").join(table.where(F.col(uses) <= limit).drop(uses), key, how)
    return rows.join(common, key).unionByName(rest)
