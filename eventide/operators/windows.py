"""Group windows (time and count based) and analytic windows over keyed rows.

Time windows are half-open ``[start, end)`` and aligned to the epoch. Time
columns here are integer epochs (``unit`` is ``'s'`` or ``'ms'``); the window
bounds come back in the same unit. Grouped windows aggregate with map-side
partial aggregation, so a hot key costs one partial row per task and window.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import epoch_to_timestamp, timestamp_to_epoch
from eventide.operators.ordered import (
    Cuts, Pieces, by_weight, ns_join, plan_prefix, plan_segments, prefix_aggregate, with_halo, with_prev,
)

_UNIT_MS = {"s": 1000, "ms": 1}


def _interval(length: int, unit: str) -> str:
    return f"{length * _UNIT_MS[unit]} milliseconds"


def count_and_sum(value: str) -> list[Column]:
    """``readings`` (rows) and ``sum_vc`` (sum of non-null values, null if none)."""
    return [F.count(F.lit(1)).alias("readings"), F.sum(F.col(value).cast("long")).alias("sum_vc")]


def _bounds(df: DataFrame, wcol: str, unit: str, start: str, end: str) -> DataFrame:
    return (df.withColumn(start, timestamp_to_epoch(F.col(f"{wcol}.start"), unit))
              .withColumn(end, timestamp_to_epoch(F.col(f"{wcol}.end"), unit))
              .drop(wcol))


def tumbling_window(df: DataFrame, keys: Sequence[str], ts: str, size: int, aggs: Sequence[Column],
                    unit: str = "ms", start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Aggregate per key in fixed windows of ``size`` (same unit as ``ts``)."""
    w = F.window(epoch_to_timestamp(F.col(ts), unit), _interval(size, unit))
    return _bounds(df.groupBy(*keys, w.alias("_w")).agg(*aggs), "_w", unit, start, end)


def sliding_window(df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int, aggs: Sequence[Column],
                   unit: str = "ms", start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Windows of ``size`` starting every ``slide``; a row joins every window holding it."""
    w = F.window(epoch_to_timestamp(F.col(ts), unit), _interval(size, unit), _interval(slide, unit))
    return _bounds(df.groupBy(*keys, w.alias("_w")).agg(*aggs), "_w", unit, start, end)


def session_window(df: DataFrame, keys: Sequence[str], ts: str, gap: int | Column, aggs: Sequence[Column],
                   unit: str = "ms", start: str = "window_start", end: str = "window_end",
                   pieces: Pieces | None = None) -> DataFrame:
    """Sessions per key closed by ``gap`` of silence; rows exactly ``gap`` apart share one.

    ``gap`` is a fixed length in ``unit`` or a column of per-row lengths. Each
    row spans ``[ts, ts + gap)``; spans that overlap or touch form one session,
    from its first ``ts`` to its largest span end.

    On a stream this is Spark's ``session_window``. On a batch, Spark's session
    merge would sort every row of a key in one task, so sessions are found as
    islands instead: rows are reduced to one row per (key, ts), a session starts
    where ``ts`` passes the largest span end of all earlier times (a running
    maximum), sessions are numbered by a running count, and rows are grouped
    by (key, session number). Both running values use ``prefix_aggregate``.
    """
    keys = list(keys)
    span_end = F.col(ts) + (gap if isinstance(gap, Column) else F.lit(gap))
    if df.isStreaming:
        t = epoch_to_timestamp(F.col(ts), unit)
        if isinstance(gap, Column):
            g = F.make_interval(secs=gap.cast("decimal(18,6)") * F.lit(_UNIT_MS[unit]) / F.lit(1000))
        else:
            g = _interval(gap, unit)
        w = F.session_window(t, g)
        return _bounds(df.groupBy(*keys, w.alias("_w")).agg(*aggs), "_w", unit, start, end)
    d = df.withColumn("_end", span_end)
    per_t = d.groupBy(*keys, ts).agg(F.max("_end").alias("_end"))

    def number(rows: DataFrame, cut: Pieces) -> DataFrame:
        marked = prefix_aggregate(rows, keys, [("_before", "max", F.col("_end"), False)], order=ts, pieces=cut)
        marked = marked.withColumn("_new", F.when(F.col("_before").isNull() | (F.col(ts) > F.col("_before")), 1))
        return prefix_aggregate(marked, keys, [("_session", "count", F.col("_new"))], order=ts, pieces=cut)

    numbered = number(per_t, pieces) if pieces is not None else by_weight(
        per_t, keys, lambda rows: number(rows, Pieces(0, 1, 0)), lambda rows: number(rows, plan_prefix(rows, ts)))
    sessions = numbered.select(*keys, ts, "_session")
    rows = ns_join(d, sessions, keys + [ts])
    out = rows.groupBy(*keys, "_session").agg(*aggs, F.min(ts).alias(start), F.max("_end").alias(end))
    return out.drop("_session")


def row_numbers(df: DataFrame, keys: Sequence[str], name: str = "row_no", order: str = "seq",
                pieces: Pieces | None = None) -> DataFrame:
    """1-based position of each row within its key along ``order`` (skew-safe)."""
    return prefix_aggregate(df, keys, [(name, "count", F.lit(1))], order=order, pieces=pieces)


def count_window(df: DataFrame, keys: Sequence[str], n: int, aggs: Sequence[Column], order: str = "seq",
                 window_no: str = "window_no") -> DataFrame:
    """One result per ``n`` consecutive rows of a key; an incomplete tail gives nothing."""
    numbered = row_numbers(df, keys, "_rn", order)
    grouped = numbered.withColumn(window_no, F.expr(f"(_rn - 1) div {n} + 1"))
    out = grouped.groupBy(*keys, window_no).agg(F.count(F.lit(1)).alias("_size"), *aggs)
    return out.where(F.col("_size") == n).drop("_size")


def sliding_count_window(df: DataFrame, keys: Sequence[str], value: str, size: int, slide: int,
                         order: str = "seq") -> DataFrame:
    """Every ``slide`` rows of a key, the sum over its last ``size`` rows (fewer at the start).

    Uses running sums: the window sum at row ``r`` is ``S(r) - S(r - size)``; the
    lookup of ``S(r - size)`` is an equi-join on (key, row number), which is unique.
    """
    run = prefix_aggregate(df, keys, [("row_no", "count", F.lit(1)), ("_s", "sum", F.col(value).cast("long")),
                                      ("_c", "count", F.col(value))], order=order)
    run = run.select(*keys, "row_no", F.col(order).alias("last_seq"), "_s", "_c")
    ends = run.where(F.col("row_no") % slide == 0)
    before = run.select(*keys, (F.col("row_no") + size).alias("row_no"),
                        F.col("_s").alias("_s0"), F.col("_c").alias("_c0"))
    joined = ns_join(ends, before, list(keys) + ["row_no"], how="left")
    cnt = F.col("_c") - F.coalesce(F.col("_c0"), F.lit(0))
    total = F.coalesce(F.col("_s"), F.lit(0)) - F.coalesce(F.col("_s0"), F.lit(0))
    return joined.select(*keys, "row_no", "last_seq", F.when(cnt > 0, total).alias("sum_vc"))


@dataclass
class Accumulator:
    """A mergeable aggregate: built-in partial aggregates and a finishing expression.

    ``parts`` maps names to aggregate columns (the accumulator's fields, merged
    by Spark's partial/final aggregation); ``finish`` turns them into the result.
    """

    parts: dict[str, Column]
    finish: Callable[[dict[str, Column]], Column]
    name: str = "result"
    extra: list[Column] = field(default_factory=list)

    def apply(self, grouped_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        agg = grouped_df.groupBy(*group_cols).agg(*[c.alias(n) for n, c in self.parts.items()], *self.extra)
        cols = {n: F.col(n) for n in self.parts}
        return agg.withColumn(self.name, self.finish(cols)).drop(*self.parts)


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size: int, acc: Accumulator,
                     unit: str = "ms") -> DataFrame:
    """Tumbling windows aggregated with an ``Accumulator``."""
    d = df.withColumn("_w", F.window(epoch_to_timestamp(F.col(ts), unit), _interval(size, unit)))
    return _bounds(acc.apply(d, [*keys, "_w"]), "_w", unit, "window_start", "window_end")


def _sorted_group_scan(fn, group_cols: list[str], vectorized: bool):
    """Per-partition scan over rows sorted by ``group_cols``, calling ``fn`` on whole groups.

    A group may straddle two Arrow batches, so the trailing group of each batch
    is held back until the next batch shows whether it continues.
    """
    def apply(done: pd.DataFrame):
        if vectorized:
            yield fn(done)
        else:
            for _, g in done.groupby(group_cols, sort=False, dropna=False):
                yield fn(g)

    def scan(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf.iloc[-1]
            tail = pd.Series(True, index=pdf.index)
            for c in group_cols:
                tail &= pdf[c] == last[c]
            done, carry = pdf[~tail], pdf[tail]
            if len(done):
                yield from apply(done)
        if carry is not None and len(carry):
            yield from apply(carry)
    return scan


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size: int,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType,
                 vectorized: bool = False, order: str = "seq", partitions: int | None = None) -> DataFrame:
    """Call ``fn`` with the rows of each key and tumbling window of ``size``.

    ``fn`` receives a pandas frame holding the key columns, ``window_start``,
    ``window_end`` and the rows in (ts, order) order, and returns rows of
    ``schema``. With ``vectorized=True`` it receives many complete windows at
    once (sorted by key and window) and must handle them together.

    Rows are hash-partitioned by (key, window), so a hot key's windows spread
    over all tasks, sorted within each partition and scanned with
    ``mapInPandas``; no window is split and no task holds more than its share.
    """
    keys = list(keys)
    group_cols = keys + ["window_start"]
    d = df.withColumn("window_start", F.col(ts) - F.pmod(F.col(ts), F.lit(size))) \
          .withColumn("window_end", F.col("window_start") + F.lit(size))
    n = partitions or int(d.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [ts] + ([order] if order in d.columns and order != ts else [])
    d = d.repartition(n, *group_cols).sortWithinPartitions(*group_cols, *cols)
    return d.mapInPandas(_sorted_group_scan(fn, group_cols, vectorized), schema)


# ---------------------------------------------------------------- analytic windows

def over_unbounded(df: DataFrame, key: str, ts: str, value: str, pieces: Pieces | None = None) -> DataFrame:
    """Cumulative ``sum_vc`` and ``count_vc`` per key in event-time order; equal times share a result.

    Rows are first summed per (key, time), so ties are one row; the running
    totals then run over those distinct times and are joined back.
    """
    per_t = df.groupBy(key, ts).agg(F.sum(F.col(value).cast("long")).alias("_s"), F.count(value).alias("_c"))
    run = prefix_aggregate(per_t, [key], [("sum_vc", "sum", F.col("_s")), ("count_vc", "sum", F.col("_c"))],
                           order=ts, pieces=pieces)
    run = run.select(key, ts, "sum_vc", F.coalesce("count_vc", F.lit(0)).alias("count_vc"))
    return df.join(run, on=[key, ts])


def over_rows(df: DataFrame, key: str, ts: str, value: str, preceding: int = 2, seq: str = "seq",
              pieces: Cuts | None = None) -> DataFrame:
    """Sum of each row's value and the ``preceding`` rows before it in (ts, seq) order."""
    out = with_prev(df, [key], [value], k=preceding, ts=ts, seq=seq, prefix="_p", pieces=pieces)
    vals = [F.col(value)] + [F.col(f"_p{j}")[value] for j in range(1, preceding + 1)]
    present = F.greatest(*[v.isNotNull().cast("int") for v in vals]) == 1
    total = sum((F.coalesce(v.cast("long"), F.lit(0)) for v in vals[1:]), F.coalesce(vals[0].cast("long"), F.lit(0)))
    return out.withColumn("sum_vc", F.when(present, total)).drop(*[f"_p{j}" for j in range(1, preceding + 1)])


def over_range(df: DataFrame, key: str, ts: str, value: str, span: int, pieces: Pieces | None = None) -> DataFrame:
    """Sum of values over rows of the key with time in ``[ts - span, ts]``.

    Rows are cut into time segments; rows within ``span`` of a segment's end
    are copied into the next one, so each frame lies inside one segment.
    """
    if pieces is None:
        pieces = plan_segments(df, ts, min_width=span + 1)
    # Look back = look ahead on negated time.
    neg = df.withColumn("_nt", -F.col(ts))
    npieces = Pieces(-(pieces.lo + pieces.width * pieces.count - 1), pieces.width, pieces.count)
    h = with_halo(neg, "_nt", span + 1, npieces)
    w = Window.partitionBy(key, "_seg").orderBy(F.col(ts)).rangeBetween(-span, 0)
    out = h.withColumn("sum_vc", F.sum(F.col(value).cast("long")).over(w))
    return out.where("_own").drop("_nt", "_seg", "_own")


def top_n_ranked(df: DataFrame, keys: Sequence[str], value: str, n: int = 2, rank: str = "rank") -> DataFrame:
    """The ``n`` largest non-null values per key as (value, rank) rows; equal values take distinct ranks.

    ``row_number`` filtered to ``<= n`` lets Spark keep only ``n`` rows per key
    in each task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    d = df.where(F.col(value).isNotNull()).select(*keys, value)
    return d.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
