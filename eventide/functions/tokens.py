"""Word tokens of text lines.

The word count splits a line at single spaces the way ``String.split(" ")``
does on the JVM: every space cuts, empty pieces inside the line are kept,
empty pieces at its end are dropped, and a line without any space is one
token even when empty (so an all-space line yields nothing). Nothing is
trimmed, case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """Array of the line's tokens (see module docstring)."""
    pieces = F.split(line, " ", -1)
    # Drop the run of empty pieces at the end: keep pieces up to the last non-empty one.
    last = F.array_max(F.filter(
        F.transform(pieces, lambda p, i: F.when(p != F.lit(""), i + 1).otherwise(F.lit(0))),
        lambda x: x > 0))
    trimmed = F.slice(pieces, F.lit(1), F.coalesce(last, F.lit(0)))
    return F.when(~line.contains(" "), F.array(line)).otherwise(trimmed)
