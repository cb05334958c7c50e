"""Order-dependent building blocks that stay balanced when one key is very hot.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one task,
so a key holding a third of a 100 TB log would be sorted by a single core.
The helpers here cut each key's ordered rows into bounded pieces and carry the
little state that crosses a cut through a small per-piece summary table:

* ``prefix_aggregate`` - running sum/count/max/min along ``seq``. Rows are cut
  into buckets of ``seq``; each (key, bucket) is summarised, the summaries are
  prefix-combined per key (a table of at most ``buckets`` rows per key) and
  joined back to seed a window that only spans one bucket.
* ``with_next`` - the next ``k`` rows of the same key in (time, seq) order.
  The order is cut at approximate quantiles (``plan_cuts``), so every segment
  holds a bounded number of rows even under bursts or many copies of one
  time; the first ``k`` rows of later segments are carried back to the rows
  near each segment's end.
* ``with_next_where`` - the nearest later row of the key meeting a condition.
* ``with_halo`` - copies of the rows at the start of each segment into the
  previous segment, for frames that look a bounded time ahead.

Only keys with more rows than a task should sort are cut (``heavy_keys``);
all others take a plain window, which needs one shuffle. Pieces are planned
from the row count and from quantiles of a sample of bounded size, so that a
few stray values do not stretch them and planning costs one short pass.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bucket planning for prefixes: rows per bucket (one task sorts a bucket of a key
# comfortably) and the number of buckets.
PREFIX_TARGET_BUCKETS = 65536
PREFIX_MIN_WIDTH = 1 << 18
PREFIX_MAX_WIDTH = 1 << 20

# Segment planning for time-ordered scans: at most this many rows per segment
# even if every row belonged to one key.
SEGMENT_TARGET_ROWS = 1 << 20

# Rows that a task sorts, on average, where a large table is dealt anew.
TASK_ROWS = 1 << 18

# Largest per-piece summary (one row per piece) broadcast back to the rows.
BROADCAST_MAX_PIECES = 2_000_000

_B = "_piece"


# Rows from which quantiles are estimated, in one task.
SAMPLE_ROWS = 1 << 20


@dataclass(frozen=True)
class Pieces:
    """How an ordered column is cut: piece = (value - lo) div width, with all values outside in the first or last piece."""

    lo: int
    width: int
    count: int

    def column(self, col: str | Column) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        piece = F.floor((c - F.lit(self.lo)) / F.lit(self.width)).cast("long")
        return F.greatest(F.lit(0).cast("long"), F.least(piece, F.lit(self.count - 1).cast("long")))

    @property
    def single(self) -> bool:
        return self.count <= 1


def _range(df: DataFrame, col: str) -> tuple[int | None, int | None, int]:
    r = df.agg(F.min(col), F.max(col), F.count(F.lit(1))).first()
    return r[0], r[1], r[2]


def _sample(df: DataFrame, n: int) -> DataFrame:
    return df.sample(SAMPLE_ROWS / n, seed=1) if n > SAMPLE_ROWS else df


def _bulk(df: DataFrame, col: str, lo: int, hi: int, n: int) -> tuple[int, int]:
    """Range that holds nearly all rows, from quantiles of a sample."""
    found = _sample(df, n).agg(F.percentile_approx(col, [0.001, 0.999], 10_000)).first()[0]
    return (int(found[0]), int(found[1])) if found else (lo, hi)


_SLOTS = 1 << 16


def heavy_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Keys with more than ``SEGMENT_TARGET_ROWS`` rows, or None if there are none.

    Rows are counted by hash slots first, so that the keys themselves are
    counted only where a slot is crowded. At most one key per ``SEGMENT_TARGET_ROWS`` rows is returned.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS))
    crowded = [r[0] for r in df.groupBy(slot.alias("_slot")).count().where(F.col("count") > SEGMENT_TARGET_ROWS).collect()]
    if not crowded:
        return None
    rows = (df.where(slot.isin(crowded)).groupBy(*keys).count().where(F.col("count") > SEGMENT_TARGET_ROWS)
            .select(*keys).collect())
    return df.sparkSession.createDataFrame(rows, df.select(*keys).schema) if rows else None


def dealt(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` so that a task sorts ``TASK_ROWS`` of them or fewer.

    Adaptive execution would merge parts by their compressed size, and narrow
    rows take many times that in memory; it leaves a stated number of parts alone.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // TASK_ROWS)), *keys)


def by_weight(df: DataFrame, keys: Sequence[str], plain: Callable[[DataFrame], DataFrame],
               cut: Callable[[DataFrame], DataFrame], source: DataFrame | None = None) -> DataFrame:
    """``plain`` over the rows of ordinary keys together with ``cut`` over those of heavy ones.

    Where ``df`` was grouped from a ``source`` that has no fewer rows of any key, rows are
    counted there, so that ``df`` is not grouped, and shuffled, for each count.
    """
    if not keys:
        return cut(df)
    counted = df if source is None else source
    rows = counted.count()
    if rows <= SEGMENT_TARGET_ROWS:
        return plain(df)
    heavy = heavy_keys(counted, keys)
    if heavy is None:
        return plain(dealt(df, keys, rows))
    heavy = F.broadcast(heavy)
    return plain(dealt(ns_join(df, heavy, keys, "left_anti"), keys, rows)).unionByName(cut(ns_join(df, heavy, keys, "left_semi")))


def plan_prefix(df: DataFrame, order: str = "seq", width: int | None = None) -> Pieces:
    """Bucket width for ``prefix_aggregate`` along an integer order column.

    Buckets aim at ``PREFIX_MIN_WIDTH`` to ``PREFIX_MAX_WIDTH`` rows each (on
    average over the column's range) and at most ``PREFIX_TARGET_BUCKETS``
    buckets, so sparse columns such as millisecond times get wide buckets and
    dense arrival offsets get narrow ones.
    """
    lo, hi, n = _range(df, order)
    if lo is None:
        return Pieces(0, 1, 0)
    if width is None and n > PREFIX_MIN_WIDTH:
        lo, hi = _bulk(df, order, lo, hi, n)
    span = hi - lo + 1
    if width is None:
        rows_per_bucket = max(PREFIX_MIN_WIDTH, min(PREFIX_MAX_WIDTH, -(-n // PREFIX_TARGET_BUCKETS)))
        width = max(1, -(-span * rows_per_bucket // max(n, 1)))
    return Pieces(int(lo), int(width), int(-(-span // width)))


def plan_segments(df: DataFrame, ts: str, min_width: int = 1, width: int | None = None) -> Pieces:
    """Segment width along an integer time column.

    The width keeps a segment under ``SEGMENT_TARGET_ROWS`` rows even if all
    rows were one key, and is never below ``min_width`` (the longest time a
    pattern or frame may look ahead).
    """
    lo, hi, n = _range(df, ts)
    if lo is None:
        return Pieces(0, max(1, min_width), 0)
    if width is None and n > SEGMENT_TARGET_ROWS:
        lo, hi = _bulk(df, ts, lo, hi, n)
    span = hi - lo + 1
    if width is None:
        width = span if n <= SEGMENT_TARGET_ROWS else -(-span * SEGMENT_TARGET_ROWS // n)
    width = max(int(width), int(min_width), 1)
    return Pieces(int(lo), width, int(-(-span // width)))


@dataclass(frozen=True)
class Cuts:
    """Cut points of the (time, seq) order, planned from approximate quantiles.

    ``ts_splits`` are increasing time values: a row's first-level segment is
    the number of splits not above its time. ``heavy`` lists times that hold
    more than a segment's worth of rows on their own (a burst, or many copies
    of one event); each such time is its own first-level segment and is cut
    further at the listed ``seq`` values. Segment ids increase along the order.
    ``rows`` is the number of rows they were planned for.
    """

    ts_splits: tuple[int, ...] = ()
    heavy: tuple[tuple[int, tuple[int, ...]], ...] = ()
    rows: int = 0

    @property
    def single(self) -> bool:
        return not self.ts_splits

    @property
    def fan(self) -> int:
        return 1 + max((len(c) for _, c in self.heavy), default=0)

    def assign(self, df: DataFrame, ts: str, seq: str, name: str) -> DataFrame:
        """Add ``name``: the row's segment id (binary searches run in the JVM)."""
        from pyspark.ml.feature import Bucketizer

        if self.single:
            return df.withColumn(name, F.lit(0).cast("long"))
        inf = float("inf")
        d = df.withColumn("_cut_t", F.col(ts).cast("double"))
        splits = [-inf, *[float(x) for x in self.ts_splits], inf]
        d = Bucketizer(splits=splits, inputCol="_cut_t", outputCol="_cut_a").transform(d)
        second = F.lit(0.0)
        numeric_seq = isinstance(d.schema[seq].dataType, (T.LongType, T.IntegerType))
        if numeric_seq and self.heavy:
            d = d.withColumn("_cut_s", F.col(seq).cast("double"))
            for i, (value, seq_cuts) in enumerate(self.heavy):
                col = f"_cut_h{i}"
                d = Bucketizer(splits=[-inf, *[float(x) for x in seq_cuts], inf], inputCol="_cut_s",
                               outputCol=col).transform(d)
                second = F.when(F.col(ts) == F.lit(value), F.col(col)).otherwise(second)
        seg = (F.col("_cut_a") * F.lit(self.fan) + second).cast("long")
        drop = ["_cut_t", "_cut_a", "_cut_s", *[f"_cut_h{i}" for i in range(len(self.heavy))]]
        return d.withColumn(name, seg).drop(*[c for c in drop if c in d.columns])


def plan_cuts(df: DataFrame, ts: str, seq: str, target: int | None = None) -> Cuts:
    """Cut the (ts, seq) order into segments of about ``target`` rows (all keys together).

    Time cut points are approximate quantiles of ``ts`` in a sample; a
    time that fills several quantiles by itself is isolated and cut further by
    quantiles of ``seq``. No segment is then much larger than ``target`` rows,
    whether rows are spread evenly, arrive in a burst or repeat one time.
    """
    target = target or SEGMENT_TARGET_ROWS
    lo, hi, n = _range(df, ts)
    if lo is None or n <= target:
        return Cuts()
    k = -(-n // target)
    probs = [i / k for i in range(1, k)]
    accuracy = max(10000, 20 * k)
    sample = _sample(df, n)
    qs = [int(x) for x in sample.agg(F.percentile_approx(F.col(ts), probs, accuracy)).first()[0]]
    counts = Counter(qs)
    heavy_vals = sorted(v for v, c in counts.items() if c >= 2)
    splits = sorted(set(qs) | set(heavy_vals) | {v + 1 for v in heavy_vals})
    heavy: list[tuple[int, tuple[int, ...]]] = []
    numeric_seq = isinstance(df.schema[seq].dataType, (T.LongType, T.IntegerType))
    if heavy_vals and numeric_seq:
        r = max(counts[v] for v in heavy_vals)
        sub = [j / (r + 1) for j in range(1, r + 1)]
        rows = (sample.where(F.col(ts).isin(heavy_vals)).groupBy(ts)
                .agg(F.percentile_approx(F.col(seq), sub, accuracy).alias("_q")).collect())
        heavy = [(int(row[0]), tuple(sorted({int(x) for x in row[1]}))) for row in rows]
        heavy.sort()
    return Cuts(tuple(splits), tuple(heavy), n)


def ns_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating nulls as equal, keeping the left's columns."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    out = left.join(renamed, on=cond, how=how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{c}" for c in cols])


# ---------------------------------------------------------------- prefixes

_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carried.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if kind == "count":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carried, local)
    if kind == "min":
        return F.least(carried, local)
    raise ValueError(kind)


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    specs: Iterable[tuple[str, str, Column]],
    order: str = "seq",
    inclusive: bool = True,
    pieces: Pieces | None = None,
) -> DataFrame:
    """Add running aggregates along ``order`` per ``keys``.

    ``specs`` holds ``(name, kind, expr)`` with kind ``sum``, ``count`` (non-null
    values), ``max`` or ``min``; structs work with ``max``/``min``, which gives
    arg-max style results. ``inclusive`` includes the current row; otherwise only
    rows with a smaller ``order`` count. A spec may carry its own fourth element
    ``inclusive``. ``order`` must be unique within a key. No keys gives one
    running value over all rows.
    """
    keys = list(keys)
    specs = [(s[0], s[1], s[2], s[3] if len(s) > 3 else inclusive) for s in specs]
    if pieces is None:
        run = lambda rows, how: prefix_aggregate(rows, keys, specs, order, inclusive, how)
        return by_weight(df, keys, lambda rows: run(rows, Pieces(0, 1, 0)), lambda rows: run(rows, plan_prefix(rows, order)))
    if pieces.single:
        out = df
        for name, kind, expr, incl in specs:
            w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if incl else -1)
            agg = _LOCAL[kind](expr).over(w)
            out = out.withColumn(name, F.coalesce(agg, F.lit(0)) if kind == "count" else agg)
        return out

    d = df.withColumn(_B, pieces.column(order))
    summary = d.groupBy(*keys, _B).agg(*[_LOCAL[k](e).alias(f"_s_{n}") for n, k, e, _ in specs])
    wp = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, _B, *[_MERGE[k](F.col(f"_s_{n}")).over(wp).alias(f"_c_{n}")
                                          for n, k, _, _ in specs])
    if not keys and pieces.count <= BROADCAST_MAX_PIECES:
        # One row per bucket, and the bucket count is known here, so broadcasting is safe.
        joined = d.join(F.broadcast(carried), on=_B)
    else:
        joined = ns_join(d, carried, keys + [_B])
    out = joined
    for name, kind, expr, incl in specs:
        wl = Window.partitionBy(*keys, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if incl else -1)
        out = out.withColumn(name, _combine(kind, F.col(f"_c_{name}"), _LOCAL[kind](expr).over(wl)))
    return out.drop(_B, *[f"_c_{n}" for n, _, _, _ in specs])


# ---------------------------------------------------------------- time segments

_SEG = "_seg"


def _order(ts: str, seq: str, desc: bool = False) -> list[Column]:
    return [F.col(ts).desc(), F.col(seq).desc()] if desc else [F.col(ts), F.col(seq)]


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    k: int = 1,
    ts: str = "ts",
    seq: str = "seq",
    prefix: str = "next",
    pieces: Cuts | None = None,
    reverse: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``{prefix}1..{prefix}k``: structs of ``fields`` of the next rows of the key.

    Order is (ts, seq); ``seq`` may be any orderable column, a struct included.
    With ``reverse`` the rows before are taken instead. A missing row is null.
    ``source`` may name the table that ``df`` was grouped from (see ``by_weight``).
    """
    keys = list(keys)
    cols = list(dict.fromkeys([ts, seq, *fields]))
    if pieces is None:
        run = lambda rows, how: with_next(rows, keys, fields, k, ts, seq, prefix, how, reverse)
        return by_weight(df, keys, lambda rows: run(rows, Cuts()), lambda rows: run(rows, plan_cuts(rows, ts, seq, min(SEGMENT_TARGET_ROWS, TASK_ROWS))), source)
    row = F.struct(*[F.col(c) for c in cols])
    if pieces.single:
        w = Window.partitionBy(*keys).orderBy(*_order(ts, seq, desc=reverse))
        out = df
        for j in range(1, k + 1):
            out = out.withColumn(f"{prefix}{j}", F.lead(row, j).over(w))
        return out

    d = pieces.assign(df, ts, seq, _SEG)
    ws = Window.partitionBy(*keys, _SEG).orderBy(*_order(ts, seq, desc=reverse))
    # First k rows of every segment, then the first k rows beyond each segment.
    sorted_heads = F.array_sort(F.collect_list(row))
    heads = (dealt(d.select(*dict.fromkeys([*keys, _SEG, *cols])), [*keys, _SEG], pieces.rows).withColumn("_rn", F.row_number().over(ws)).where(F.col("_rn") <= k)
             .groupBy(*keys, _SEG).agg((F.reverse(sorted_heads) if reverse else sorted_heads).alias("_head")))
    seg_order = F.col(_SEG).desc() if reverse else F.col(_SEG)
    wf = Window.partitionBy(*keys).orderBy(seg_order).rowsBetween(1, k)
    carry = heads.select(*keys, _SEG, F.slice(F.flatten(F.collect_list("_head").over(wf)), 1, k).alias("_carry"))
    joined = dealt(ns_join(d, carry, keys + [_SEG]), [*keys, _SEG], pieces.rows)
    wall = Window.partitionBy(*keys, _SEG)
    joined = joined.withColumn("_left", F.count(F.lit(1)).over(wall) - F.row_number().over(ws))
    for j in range(1, k + 1):
        joined = joined.withColumn(
            f"{prefix}{j}",
            F.when(F.col("_left") >= j, F.lead(row, j).over(ws)).otherwise(
                F.try_element_at(F.col("_carry"), (F.lit(j) - F.col("_left")).cast("int"))),
        )
    return joined.drop(_SEG, "_carry", "_left")


def with_next_where(
    df: DataFrame,
    keys: Sequence[str],
    cond: Column,
    fields: Sequence[str],
    ts: str = "ts",
    seq: str = "seq",
    name: str = "next_match",
    pieces: Cuts | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Add ``name``: struct of ``fields`` of the nearest later row of the key meeting ``cond``
    (the nearest earlier one with ``reverse``).

    Uses a running frame in the opposite order instead of a forward frame, whose
    cost would grow with the square of the key's length.
    """
    keys = list(keys)
    cols = list(dict.fromkeys([ts, seq, *fields]))
    if pieces is None:
        run = lambda rows, how: with_next_where(rows, keys, cond, fields, ts, seq, name, how, reverse)
        return by_weight(df, keys, lambda rows: run(rows, Cuts()), lambda rows: run(rows, plan_cuts(rows, ts, seq)))
    row = F.struct(*[F.col(c) for c in cols])
    hit = F.when(cond, row)
    scan_desc = not reverse
    if pieces.single:
        w = Window.partitionBy(*keys).orderBy(*_order(ts, seq, desc=scan_desc)).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.last(hit, ignorenulls=True).over(w))

    d = pieces.assign(df, ts, seq, _SEG)
    edge = F.max(hit) if reverse else F.min(hit)
    firsts = d.groupBy(*keys, _SEG).agg(edge.alias("_first"))
    seg_order = F.col(_SEG) if reverse else F.col(_SEG).desc()
    wf = Window.partitionBy(*keys).orderBy(seg_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.select(*keys, _SEG, F.last("_first", ignorenulls=True).over(wf).alias("_carry"))
    joined = ns_join(d, carry, keys + [_SEG])
    ws = Window.partitionBy(*keys, _SEG).orderBy(*_order(ts, seq, desc=scan_desc)).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.withColumn(name, F.coalesce(F.last(hit, ignorenulls=True).over(ws), F.col("_carry")))
    return out.drop(_SEG, "_carry")


def with_halo(df: DataFrame, ts: str, bound: int, pieces: Pieces, seg: str = "_seg", own: str = "_own") -> DataFrame:
    """Assign each row its time segment and copy rows lying within ``bound`` of
    a segment's start into the previous segment (``own`` false on copies).

    A frame that looks at most ``bound`` ahead then never crosses a segment,
    provided ``pieces.width >= bound``.
    """
    if pieces.width < bound:
        raise ValueError("segment width must be at least the look-ahead bound")
    d = df.withColumn(seg, pieces.column(ts))
    if pieces.single:
        return d.withColumn(own, F.lit(True))
    start = F.col(seg) * F.lit(pieces.width) + F.lit(pieces.lo)
    copies = d.where((F.col(ts) - start < bound) & (F.col(seg) > 0)).withColumn(seg, F.col(seg) - 1)
    return d.withColumn(own, F.lit(True)).unionByName(copies.withColumn(own, F.lit(False)))


def with_prev(df: DataFrame, keys: Sequence[str], fields: Sequence[str], k: int = 1, ts: str = "ts",
              seq: str = "seq", prefix: str = "prev", pieces: Cuts | None = None, source: DataFrame | None = None) -> DataFrame:
    """Add ``{prefix}1..{prefix}k``: the previous rows of the key in (ts, seq) order."""
    return with_next(df, keys, fields, k=k, ts=ts, seq=seq, prefix=prefix, pieces=pieces, reverse=True, source=source)


def with_prev_where(df: DataFrame, keys: Sequence[str], cond: Column, fields: Sequence[str], ts: str = "ts",
                    seq: str = "seq", name: str = "prev_match", pieces: Cuts | None = None) -> DataFrame:
    """Add ``name``: the nearest earlier row of the key meeting ``cond`` (struct of ``fields``)."""
    return with_next_where(df, keys, cond, fields, ts=ts, seq=seq, name=name, pieces=pieces, reverse=True)
