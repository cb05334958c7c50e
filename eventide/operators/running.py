"""Running (per-row) aggregates along arrival order.

Each function returns one row per input row with the aggregate over the key's
rows up to and including it in ``seq`` order, the result a stream would emit
after every record. All of them are built on ``prefix_aggregate`` and so stay
balanced when one key holds most of the rows. The final (once per key) forms
are plain ``groupBy`` aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Pieces, prefix_aggregate


def group_sum(df: DataFrame, keys: Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Final sum per key as a 64-bit integer; null when every value is null."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(name))


def running_sum(df: DataFrame, keys: Sequence[str], value: str, name: str = "running_sum",
                order: str = "seq", pieces: Pieces | None = None) -> DataFrame:
    return prefix_aggregate(df, keys, [(name, "sum", F.col(value).cast("long"))], order=order, pieces=pieces)


def running_count(df: DataFrame, keys: Sequence[str], name: str = "n", order: str = "seq",
                  pieces: Pieces | None = None) -> DataFrame:
    """Rows seen so far per key (nulls and copies included); no keys counts all rows."""
    return prefix_aggregate(df, keys, [(name, "count", F.lit(1))], order=order, pieces=pieces)


def running_avg(df: DataFrame, keys: Sequence[str], value: str, name: str = "avg_vc",
                order: str = "seq", pieces: Pieces | None = None) -> DataFrame:
    out = prefix_aggregate(df, keys, [("_rs", "sum", F.col(value).cast("long")), ("_rc", "count", F.col(value))],
                           order=order, pieces=pieces)
    return out.withColumn(name, F.when(F.col("_rc") > 0, F.col("_rs") / F.col("_rc"))).drop("_rs", "_rc")


def running_max(df: DataFrame, keys: Sequence[str], value: str, keep_first: Sequence[str] = (),
                name: str = "max_vc", order: str = "seq", pieces: Pieces | None = None) -> DataFrame:
    """Largest value so far; ``keep_first`` columns come from the key's first row (``first_<col>``)."""
    specs: list[tuple[str, str, Column]] = [(name, "max", F.col(value))]
    for c in keep_first:
        specs.append((f"_first_{c}", "min", F.struct(F.col(order), F.col(c))))
    out = prefix_aggregate(df, keys, specs, order=order, pieces=pieces)
    for c in keep_first:
        out = out.withColumn(f"first_{c}", F.col(f"_first_{c}")[c]).drop(f"_first_{c}")
    return out


def running_max_by(df: DataFrame, keys: Sequence[str], value: str, fields: Sequence[str],
                   keep: str = "first", name: str = "_held", order: str = "seq",
                   pieces: Pieces | None = None) -> DataFrame:
    """The whole row holding the largest value so far, as struct ``name``.

    Ties keep the earliest row (``keep='first'``) or the latest (``keep='last'``).
    """
    tie = -F.col(order) if keep == "first" else F.col(order)
    held = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("_v"), tie.alias("_t"),
                                                      *[F.col(c).alias(c) for c in fields]))
    return prefix_aggregate(df, keys, [(name, "max", held)], order=order, pieces=pieces)


def running_reduce_first_max(df: DataFrame, keys: Sequence[str], first: str, largest: str,
                             order: str = "seq", pieces: Pieces | None = None) -> DataFrame:
    """Fold that keeps the first row's ``first`` column and the largest ``largest``.

    Replaces both columns with the folded values; the first row passes through.
    """
    out = prefix_aggregate(df, keys, [("_f", "min", F.struct(F.col(order), F.col(first))),
                                      ("_m", "max", F.col(largest))], order=order, pieces=pieces)
    return out.withColumn(first, F.col("_f")[first]).withColumn(largest, F.col("_m")).drop("_f", "_m")


def running_distinct_count(df: DataFrame, key: str, name: str = "visitors", order: str = "seq",
                           pieces: Pieces | None = None) -> DataFrame:
    """Exact distinct ``key`` values seen so far over all rows, emitted for every row.

    A row is a first occurrence when its ``order`` equals its key's smallest
    ``order``; the first occurrences come from a partially aggregated ``groupBy``
    and are matched back on ``order``, which is unique, so no key is hot in the join.
    """
    firsts = df.groupBy(key).agg(F.min(order).alias(order)).select(order, F.lit(1).alias("_first"))
    flagged = df.join(firsts, on=order, how="left")
    return prefix_aggregate(flagged, [], [(name, "count", F.col("_first"))], order=order, pieces=pieces).drop("_first")


def retract_changelog(df: DataFrame, keys: Sequence[str], value: str, name: str = "total",
                      order: str = "seq", pieces: Pieces | None = None) -> DataFrame:
    """Changelog of a running sum: the key's first row adds its value; each later
    row that changes the sum retracts the old total (step 1) and adds the new one (step 2).
    Rows with a null value are skipped.
    """
    kept = df.where(F.col(value).isNotNull())
    run = prefix_aggregate(kept, keys, [("_new", "sum", F.col(value).cast("long")), ("_n", "count", F.lit(1))],
                           order=order, pieces=pieces)
    run = run.withColumn("_old", F.col("_new") - F.col(value).cast("long"))
    first = F.col("_n") == 1
    changes = F.when(first, F.array(F.struct(F.lit(1).alias("step"), F.lit(True).alias("is_add"), F.col("_new").alias(name)))) \
        .when(F.col(value) != 0, F.array(
            F.struct(F.lit(1).alias("step"), F.lit(False).alias("is_add"), F.col("_old").alias(name)),
            F.struct(F.lit(2).alias("step"), F.lit(True).alias("is_add"), F.col("_new").alias(name)))) \
        .otherwise(F.array())
    return run.select(order, *keys, F.inline(changes))
