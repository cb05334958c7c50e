"""Event-sequence patterns over keyed events, in (time, seq) order per key.

Every operator returns all overlapping matches as typed rows (one column per
matched stage), the batch form of a keyed pattern matcher with no skip
strategy. Stage conditions are boolean ``Column`` expressions evaluated in the
JVM; what follows a stage is found with the segment-aware helpers of
``eventide.operators.ordered``:

* strict contiguity (``next``, ``not next``) - the next row of the key;
* relaxed contiguity (``followed by``) - the nearest later row meeting a condition;
* non-deterministic relaxed contiguity (``followed by any``, combinations) - a
  time-bucketed equi-join bounded by the pattern's ``within``;
* loops over a stage's own events (``times``, ``one or more``, ``until``,
  ``greedy``, ``optional``, groups) - the next rows within the list of that
  stage's events, or a bounded look-ahead frame in time segments with halos.

None of them needs a whole key in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import plan_segments, with_halo, with_next, with_next_where


def select_stage(df: DataFrame, cond: Column) -> DataFrame:
    """One-stage pattern: every event meeting ``cond``."""
    return df.where(cond)


def next_is(df: DataFrame, keys: Sequence[str], first: Column, then: Column, ts: str = "ts",
            seq: str = "seq", within: int | None = None, negate: bool = False) -> DataFrame:
    """Rows meeting ``first`` whose very next event of the key meets ``then``.

    With ``negate`` the next event must exist and not meet ``then``. Adds
    ``next_seq`` and ``next_ts``. ``within`` bounds next ts - first ts (strictly less).
    """
    d = df.withColumn("_first", first).withColumn("_then", then)
    n = with_next(d, keys, ["_then"], k=1, ts=ts, seq=seq, prefix="_n")
    ok = F.coalesce(F.col("_n1._then"), F.lit(False))
    cond = F.col("_n1").isNotNull() & (~ok if negate else ok)
    if within is not None:
        cond = cond & (F.col(f"_n1.{ts}") - F.col(ts) < within)
    out = n.where(F.col("_first") & cond)
    return out.withColumn("next_seq", F.col(f"_n1.{seq}")).withColumn("next_ts", F.col(f"_n1.{ts}")) \
              .drop("_first", "_then", "_n1")


def followed_by(df: DataFrame, keys: Sequence[str], first: Column, then: Column, ts: str = "ts",
                seq: str = "seq", forbid: Column | None = None) -> DataFrame:
    """Rows meeting ``first`` paired with the nearest later event meeting ``then``.

    With ``forbid``, the pair is dropped when an event meeting ``forbid`` lies
    between them. Adds ``then_seq`` and ``then_ts``. Only events that meet one
    of the conditions are shuffled.
    """
    d = df.where(first | then if forbid is None else first | then | forbid).withColumn("_first", first)
    d = with_next_where(d, keys, then, [], ts=ts, seq=seq, name="_then")
    if forbid is not None:
        d = with_next_where(d, keys, forbid, [], ts=ts, seq=seq, name="_forbid")
    out = d.where(F.col("_first") & F.col("_then").isNotNull())
    if forbid is not None:
        fb, th = F.col("_forbid"), F.col("_then")
        before = (fb[ts] < th[ts]) | ((fb[ts] == th[ts]) & (fb[seq] < th[seq]))
        out = out.where(fb.isNull() | ~before).drop("_forbid")
    return out.withColumn("then_seq", F.col(f"_then.{seq}")).withColumn("then_ts", F.col(f"_then.{ts}")) \
              .drop("_first", "_then")


def _band_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], within: int, ts: str,
                seq: str) -> DataFrame:
    """Pairs (l, r) of the same key with r after l and r.ts - l.ts < within.

    Both sides are cut into time buckets of ``within``; a left row meets the
    right rows of its own and the next bucket through an equi-join on
    (key, bucket), so even a hot key is spread over its buckets.
    """
    keys = list(keys)
    lb = F.floor(F.col(ts) / F.lit(within)).cast("long")
    lft = left.select(*keys, F.col(ts).alias("_lts"), F.col(seq).alias("_lseq"),
                      F.explode(F.array(lb, lb + 1)).alias("_b"))
    rgt = right.select(*keys, F.col(ts).alias("_rts"), F.col(seq).alias("_rseq"), lb.alias("_b"))
    j = lft.join(rgt, on=[*keys, "_b"])
    after = (F.col("_rts") > F.col("_lts")) | ((F.col("_rts") == F.col("_lts")) & (F.col("_rseq") > F.col("_lseq")))
    return j.where(after & (F.col("_rts") - F.col("_lts") < within)).drop("_b")


def followed_by_any(df: DataFrame, keys: Sequence[str], first: Column, then: Column, within: int,
                    ts: str = "ts", seq: str = "seq") -> DataFrame:
    """Every (first, later then) pair of a key less than ``within`` apart.

    Returns keys, ``first_seq``, ``then_seq``.
    """
    pairs = _band_pairs(df.where(first), df.where(then), keys, within, ts, seq)
    return pairs.select(*keys, F.col("_lseq").alias("first_seq"), F.col("_rseq").alias("then_seq"))


def combinations(df: DataFrame, keys: Sequence[str], cond: Column, within: int, ts: str = "ts",
                 seq: str = "seq") -> DataFrame:
    """Every ordered pair of events meeting ``cond`` of a key, less than ``within`` apart,
    skipping any events between them. Returns keys, ``first_seq``, ``second_seq``."""
    d = df.where(cond)
    pairs = _band_pairs(d, d, keys, within, ts, seq)
    return pairs.select(*keys, F.col("_lseq").alias("first_seq"), F.col("_rseq").alias("second_seq"))


def times(df: DataFrame, keys: Sequence[str], cond: Column, lo: int, hi: int, ts: str = "ts",
          seq: str = "seq") -> DataFrame:
    """Runs of ``lo`` to ``hi`` consecutive entries of the key's list of events meeting ``cond``.

    Other events may lie between them. Returns keys, ``first_seq``, ``last_seq``,
    ``n`` and ``seqs``.
    """
    keys = list(keys)
    d = df.where(cond).select(*keys, ts, seq)
    n = with_next(d, keys, [], k=hi - 1, ts=ts, seq=seq, prefix="_n")
    runs = F.array(*[F.lit(m) for m in range(lo, hi + 1)])
    seqs = F.array(F.col(seq), *[F.col(f"_n{j}.{seq}") for j in range(1, hi)])
    out = n.select(*keys, F.col(seq).alias("first_seq"), seqs.alias("_all"), F.explode(runs).alias("n"))
    out = out.withColumn("seqs", F.slice("_all", 1, F.col("n")))
    out = out.where(~F.exists("seqs", lambda x: x.isNull()))
    return out.select(*keys, "first_seq", F.element_at("seqs", -1).alias("last_seq"), F.col("n").cast("int"), "seqs")


RUN_ENTRIES = 1 << 24  # entries of runs that a task may write, about
MOST_TASKS = 10_000


def _with_room_ahead(d: DataFrame, keys: Sequence[str], within: int, ts: str) -> tuple[DataFrame, int]:
    """``d`` in time segments (``_seg``) that hold all a row may look ahead to, copies marked by ``_own`` false.

    Also returns how many tasks the runs of these rows need, or 0 if they are
    few: runs grow with the third power of a key's events within the bound, far
    beyond the size of its rows. Where they are many, segments are short.
    """
    close = d.groupBy(*keys, F.floor(F.col(ts) / within)).agg(F.count(F.lit(1)).cast("double").alias("n"))
    entries = close.agg(F.sum(F.col("n") ** 3)).first()[0] or 0
    if entries <= RUN_ENTRIES:
        return with_halo(d, ts, within, plan_segments(d, ts, min_width=within)), 0
    usual = int(d.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = with_halo(d, ts, within, plan_segments(d, ts, width=within)).repartition(usual, *keys, "_seg")
    return near, max(usual, min(int(entries / RUN_ENTRIES) + 1, MOST_TASKS))


def _dealt_runs(starts: DataFrame, keys: Sequence[str], seq: str, parts: int) -> DataFrame:
    """Rows with their longest run, dealt one by one to ``parts`` tasks that write out all its lengths.

    A dense time segment of one key is thus shared by many tasks.
    """
    return starts.repartition(parts, *keys, seq) if parts else starts


def times_within(df: DataFrame, keys: Sequence[str], cond: Column, min_n: int, within: int, ts: str = "ts",
                 seq: str = "seq", stop: Column | None = None) -> DataFrame:
    """Runs of ``min_n`` or more consecutive entries of the key's ``cond`` list whose
    last ts minus first ts is below ``within``; every qualifying length is a match.

    With ``stop``, an event meeting it ends the loop: a run may not reach past
    the first stop event after its first entry. Output grows with the square of
    the run length inside ``within``, as the pattern defines.

    Each key's rows are cut into time segments at least ``within`` wide, and
    the rows in the first ``within`` of a segment are also copied to the one
    before, so the look-ahead frame of every row lies inside its own segment.
    """
    keys = list(keys)
    d = df.withColumn("_c", cond)
    if stop is not None:
        d = d.withColumn("_stop", stop).where(F.col("_c") | F.col("_stop"))
    else:
        d = d.withColumn("_stop", F.lit(False)).where(F.col("_c"))
    d = d.select(*keys, ts, seq, "_c", "_stop")
    h, parts = _with_room_ahead(d, keys, within, ts)
    w = Window.partitionBy(*keys, "_seg").orderBy(F.col(ts)).rangeBetween(0, within - 1)
    ahead = F.collect_list(F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"), F.col("_stop").alias("x"))).over(w)
    h = h.withColumn("_ahead", ahead).where(F.col("_own") & F.col("_c"))
    later = F.array_sort(F.filter("_ahead", lambda e: (e["t"] > F.col(ts)) | ((e["t"] == F.col(ts)) & (e["s"] > F.col(seq)))))
    h = h.withColumn("_later", later)
    first_stop = F.array_position(F.transform("_later", lambda e: e["x"]), True)
    upto = F.when(first_stop > 0, F.slice("_later", 1, first_stop - 1)).otherwise(F.col("_later"))
    h = h.withColumn("_run", F.transform(upto, lambda e: e["s"]))
    h = _dealt_runs(h.where(F.size("_run") >= min_n - 1).select(*keys, seq, "_run"), keys, seq, parts)
    out = h.select(*keys, F.col(seq).alias("first_seq"), "_run",
                   F.explode(F.sequence(F.lit(min_n - 1), F.size("_run"))).alias("_k"))
    out = out.withColumn("seqs", F.concat(F.array(F.col("first_seq")), F.slice("_run", 1, F.col("_k"))))
    return out.select(*keys, "first_seq", F.element_at("seqs", -1).alias("last_seq"),
                      F.size("seqs").cast("int").alias("n"), "seqs")


def consecutive_runs(df: DataFrame, keys: Sequence[str], cond: Column, min_n: int, within: int, ts: str = "ts",
                     seq: str = "seq") -> DataFrame:
    """Runs of ``min_n`` or more adjacent events (no other event of the key between
    them) all meeting ``cond``, with last ts minus first ts below ``within``.

    Every qualifying run is a match, overlapping and nested ones included.
    Returns keys, ``first_seq``, ``last_seq``, ``first_ts``, ``last_ts``, ``n``.
    """
    keys = list(keys)
    d = df.withColumn("_c", cond).select(*keys, ts, seq, "_c")
    h, parts = _with_room_ahead(d, keys, within, ts)
    w = Window.partitionBy(*keys, "_seg").orderBy(F.col(ts)).rangeBetween(0, within - 1)
    ahead = F.collect_list(F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"), F.col("_c").alias("c"))).over(w)
    h = h.withColumn("_ahead", ahead).where(F.col("_own") & F.col("_c"))
    later = F.array_sort(F.filter("_ahead", lambda e: (e["t"] > F.col(ts)) | ((e["t"] == F.col(ts)) & (e["s"] > F.col(seq)))))
    h = h.withColumn("_later", later)
    brk = F.array_position(F.transform("_later", lambda e: ~e["c"]), True)
    run = F.when(brk > 0, F.slice("_later", 1, brk - 1)).otherwise(F.col("_later"))
    h = h.withColumn("_run", run).where(F.size("_run") >= min_n - 1)
    h = _dealt_runs(h.select(*keys, seq, ts, "_run"), keys, seq, parts)
    out = h.select(*keys, F.col(seq).alias("first_seq"), F.col(ts).alias("first_ts"), "_run",
                   F.explode(F.sequence(F.lit(min_n - 1), F.size("_run"))).alias("_k"))
    last = F.element_at("_run", F.col("_k"))
    return out.select(*keys, "first_seq", last["s"].alias("last_seq"), "first_ts", last["t"].alias("last_ts"),
                      (F.col("_k") + 1).cast("int").alias("n"))


def greedy_loop_then(df: DataFrame, keys: Sequence[str], loop: Column, then: Column, lo: int, hi: int,
                     ts: str = "ts", seq: str = "seq") -> DataFrame:
    """``lo`` to ``hi`` consecutive entries of the ``loop`` list, then a ``then`` event
    as the very next event; greedy: when the next event could also extend the
    loop (it meets ``loop``) and the run is shorter than ``hi``, the loop takes it,
    so that candidate is dropped.

    Returns keys, ``first_seq``, ``last_seq``, ``n``, ``next_seq``.
    """
    keys = list(keys)
    d = df.withColumn("_loop", loop).withColumn("_then", then)
    nxt = with_next(d, keys, ["_loop", "_then"], k=1, ts=ts, seq=seq, prefix="_e")
    loops = nxt.where(F.col("_loop")).select(*keys, ts, seq, "_e1")
    chain = with_next(loops, keys, ["_e1"], k=hi - 1, ts=ts, seq=seq, prefix="_l")
    rows = []
    for n in range(lo, hi + 1):
        last = F.col(seq) if n == 1 else F.col(f"_l{n - 1}.{seq}")
        last_next = F.col("_e1") if n == 1 else F.col(f"_l{n - 1}._e1")
        exists = F.lit(True) if n == 1 else F.col(f"_l{n - 1}").isNotNull()
        ok = exists & last_next.isNotNull() & F.coalesce(last_next["_then"], F.lit(False))
        ok = ok & ~(F.coalesce(last_next["_loop"], F.lit(False)) & F.lit(n < hi))
        rows.append(chain.where(ok).select(*keys, F.col(seq).alias("first_seq"), last.alias("last_seq"),
                                           F.lit(n).alias("n"), last_next[seq].alias("next_seq")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def optional_pair_then(df: DataFrame, keys: Sequence[str], loop: Column, then: Column, ts: str = "ts",
                       seq: str = "seq") -> DataFrame:
    """An optional stage of two consecutive ``loop`` entries, then a ``then`` event as
    the very next event. Returns keys, ``cart1_seq``, ``cart2_seq`` (null when the
    optional stage is absent) and ``then_seq``."""
    keys = list(keys)
    d = df.withColumn("_loop", loop).withColumn("_then", then)
    alone = d.where(F.col("_then")).select(*keys, F.lit(None).cast("long").alias("cart1_seq"),
                                           F.lit(None).cast("long").alias("cart2_seq"), F.col(seq).alias("then_seq"))
    nxt = with_next(d, keys, ["_then"], k=1, ts=ts, seq=seq, prefix="_e")
    loops = nxt.where(F.col("_loop")).select(*keys, ts, seq, "_e1")
    pair = with_next(loops, keys, ["_e1"], k=1, ts=ts, seq=seq, prefix="_l")
    ok = F.col("_l1").isNotNull() & F.coalesce(F.col("_l1._e1._then"), F.lit(False))
    staged = pair.where(ok).select(*keys, F.col(seq).alias("cart1_seq"), F.col(f"_l1.{seq}").alias("cart2_seq"),
                                   F.col(f"_l1._e1.{seq}").alias("then_seq"))
    return alone.unionByName(staged)


def group_twice(df: DataFrame, keys: Sequence[str], first: Column, then: Column, ts: str = "ts",
                seq: str = "seq") -> DataFrame:
    """A group (``first`` then, as the very next event, ``then``) repeated twice:
    two consecutive entries of the key's list of such pairs. Returns keys,
    ``cart1_seq``, ``buy1_seq``, ``cart2_seq``, ``buy2_seq``."""
    keys = list(keys)
    pairs = next_is(df, keys, first, then, ts=ts, seq=seq).select(*keys, ts, seq, "next_seq")
    nxt = with_next(pairs, keys, ["next_seq"], k=1, ts=ts, seq=seq, prefix="_p")
    return nxt.where(F.col("_p1").isNotNull()).select(
        *keys, F.col(seq).alias("cart1_seq"), F.col("next_seq").alias("buy1_seq"),
        F.col(f"_p1.{seq}").alias("cart2_seq"), F.col("_p1.next_seq").alias("buy2_seq"))
