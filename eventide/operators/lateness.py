"""Watermarks and late data, replayed over a log in arrival order.

The watermark after a row is the largest event time among all rows that
arrived up to it (all keys together) minus the allowed disorder, minus 1 unit.
That largest time is a running maximum over the whole log; it is computed with
``prefix_aggregate`` over ``seq`` buckets, whose per-bucket maxima form a small
table that is broadcast back, so the log is never pulled into one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import Pieces, prefix_aggregate


def watermark_prefix(df: DataFrame, ts: str, name: str = "_m", inclusive: bool = False, order: str = "seq",
                     pieces: Pieces | None = None) -> DataFrame:
    """Add ``name``: largest ``ts`` among rows arriving before (or up to) each row, all keys together."""
    return prefix_aggregate(df, [], [(name, "max", F.col(ts))], order=order, inclusive=inclusive, pieces=pieces)


def watermark_audit(df: DataFrame, ts: str, delay: int, order: str = "seq") -> DataFrame:
    """Add ``watermark`` (after each row) and ``late`` (the row was at or behind the previous watermark)."""
    d = prefix_aggregate(df, [], [("_mi", "max", F.col(ts), True), ("_me", "max", F.col(ts), False)], order=order)
    out = d.withColumn("watermark", F.col("_mi") - F.lit(delay + 1)) \
           .withColumn("late", F.coalesce(F.col(ts) <= F.col("_me") - F.lit(delay + 1), F.lit(False)))
    return out.drop("_mi", "_me")


def drop_late(df: DataFrame, ts: str, delay: int, order: str = "seq") -> DataFrame:
    """Keep rows that are not behind the watermark when they arrive (``ts > M - delay - 1``)."""
    d = watermark_prefix(df, ts, "_m", order=order)
    return d.where(F.col("_m").isNull() | (F.col(ts) > F.col("_m") - F.lit(delay + 1))).drop("_m")


def classify_lateness(df: DataFrame, ts: str, size: int, delay: int, lateness: int, order: str = "seq",
                      carried_max: int | None = None) -> DataFrame:
    """Tag each row of a tumbling-window job as ``on_time``, ``late`` (accepted) or ``dropped``.

    With ``M`` the largest time among earlier arrivals and ``end`` the end of
    the row's window: on time if ``M < end + delay``; accepted late if
    ``M < end + delay + lateness``; dropped otherwise. ``carried_max`` is the
    largest time of rows that arrived before ``df`` (for micro-batches).
    """
    d = watermark_prefix(df, ts, "_m", order=order)
    if carried_max is not None:
        d = d.withColumn("_m", F.greatest(F.col("_m"), F.lit(carried_max)))
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(size))
    d = d.withColumn("window_start", start).withColumn("window_end", start + F.lit(size))
    m, end = F.col("_m"), F.col("window_end")
    cls = F.when(m.isNull() | (m < end + F.lit(delay)), "on_time") \
           .when(m < end + F.lit(delay + lateness), "late").otherwise("dropped")
    return d.withColumn("lateness_class", cls).drop("_m")


def late_window_results(df: DataFrame, keys: Sequence[str], value: str, order: str = "seq") -> DataFrame:
    """Results and side output of a window job with allowed lateness.

    Per key and window: a first result over the on-time rows (version 0), then
    an updated result over all accepted rows after each accepted late row
    (versions 1, 2, ... along arrival; if no row was on time, the first late row
    gives version 0). Dropped rows come out with ``kind = 'dropped'``.
    Late rows of one window are few and bounded by the window, so their
    running totals use a window over (key, window).
    """
    keys = list(keys)
    grp = keys + ["window_start", "window_end"]
    v = F.col(value).cast("long")
    on_time = df.where(F.col("lateness_class") == "on_time").groupBy(*grp).agg(
        F.count(F.lit(1)).alias("_n0"), F.sum(v).alias("_s0"))
    first = on_time.select(F.lit("result").alias("kind"), *grp, F.lit(0).alias("version"),
                           F.lit(None).cast("long").alias(order), F.col("_n0").alias("readings"),
                           F.col("_s0").alias("sum_vc"))
    w = Window.partitionBy(*grp).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    late = df.where(F.col("lateness_class") == "late").select(*grp, order, value) \
        .withColumn("_r", F.row_number().over(Window.partitionBy(*grp).orderBy(order))) \
        .withColumn("_n1", F.count(F.lit(1)).over(w)).withColumn("_s1", F.sum(v).over(w))
    late = late.join(on_time, on=grp, how="left")
    updates = late.select(
        F.lit("result").alias("kind"), *grp,
        F.when(F.col("_n0").isNull(), F.col("_r") - 1).otherwise(F.col("_r")).cast("int").alias("version"),
        F.col(order),
        (F.coalesce(F.col("_n0"), F.lit(0)) + F.col("_n1")).alias("readings"),
        F.when(F.col("_s0").isNull() & F.col("_s1").isNull(), F.lit(None).cast("long"))
         .otherwise(F.coalesce(F.col("_s0"), F.lit(0)) + F.coalesce(F.col("_s1"), F.lit(0))).alias("sum_vc"))
    dropped = df.where(F.col("lateness_class") == "dropped").select(
        F.lit("dropped").alias("kind"), *grp, F.lit(None).cast("int").alias("version"), F.col(order),
        F.lit(None).cast("long").alias("readings"), F.lit(None).cast("long").alias("sum_vc"))
    return first.unionByName(updates).unionByName(dropped)
