"""Keyed alerts that depend on a key's previous readings.

``jump_alert`` compares each reading with the key's previous one, which is a
``lag`` across time segments. ``sustained_rise_alert`` follows a timer that is
armed by a rise, cancelled by an equal or lower reading and fires 5 s after
arming; re-arming after a firing depends on the previous firing, so the timer
chain is followed by a small function per rising streak. Streaks are cut from
the key's rows by native window steps, so a hot key spreads over many groups.
"""

from __future__ import annotations

from typing import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ordered import with_prev, with_prev_where


def jump_alert(df: DataFrame, keys: Sequence[str], value: str, threshold: int = 10, initial: int = 0,
               order: str = "seq") -> DataFrame:
    """Rows whose value differs from the key's previous non-null value by more than
    ``threshold``; the first reading is compared with ``initial``.

    Returns seq, keys, value and ``prev_<value>``.
    """
    d = df.where(F.col(value).isNotNull()).select(order, *keys, value)
    p = with_prev(d, keys, [value], k=1, ts=order, seq=order, prefix="_p")
    prev = F.coalesce(F.col(f"_p1.{value}"), F.lit(initial)).cast(d.schema[value].dataType)
    out = p.withColumn(f"prev_{value}", prev)
    return out.where(F.abs(F.col(value) - F.col(f"prev_{value}")) > threshold).select(order, *keys, value, f"prev_{value}")


def _rise_scan(delay: int, keys: Sequence[str]):
    """Sorted scan over streak rows (sorted by keys, streak, time, seq): follow each
    streak's timer chain and emit its alerts. A streak's first row is a rise that
    arms the timer; the streak ends at its first non-rise row or at its last row."""
    def scan(batches):
        group = None          # (key tuple, streak id) being followed
        deadline = armed = None
        done = True
        for pdf in batches:
            out: list[tuple] = []
            cols = [pdf[k].tolist() for k in keys]
            rows = zip(pdf["_sid"].tolist(), pdf["_t"].tolist(), pdf["_s"].tolist(), pdf["_rise"].tolist())
            for idx, (sid, t, s, rise) in enumerate(rows):
                key = tuple(c[idx] for c in cols)
                if (key, sid) != group:
                    if deadline is not None:
                        out.append((*group[0], deadline, armed))
                    group, done = (key, sid), not rise
                    deadline, armed = (t + delay, s) if rise else (None, None)
                    continue
                if done:
                    continue
                if t >= deadline:
                    out.append((*key, deadline, armed))
                    deadline, armed = (t + delay, s) if rise else (None, None)
                    done = not rise
                elif not rise:
                    deadline, armed, done = None, None, True
            yield pd.DataFrame(out, columns=[*keys, "alert_at", "armed_seq"])
        if deadline is not None:
            yield pd.DataFrame([(*group[0], deadline, armed)], columns=[*keys, "alert_at", "armed_seq"])
    return scan


def sustained_rise_alert(df: DataFrame, keys: Sequence[str], value: str, ts: str = "ts", seq: str = "seq",
                         delay: int = 5000) -> DataFrame:
    """Alert when a key's value keeps rising for ``delay`` without an equal or lower reading.

    Per key in (ts, seq) order, ignoring null values: a due timer fires before
    the row that reaches it; a rise (or the first reading) arms a timer at
    ``ts + delay`` unless one is armed; any other reading disarms it. Silence
    does not disarm. Returns keys, ``alert_at`` and ``armed_seq``.
    """
    keys = list(keys)
    d = df.where(F.col(value).isNotNull()).select(*keys, ts, seq, value)
    p = with_prev(d, keys, [value], k=2, ts=ts, seq=seq, prefix="_p")
    v, p1, p2 = F.col(value), F.col(f"_p1.{value}"), F.col(f"_p2.{value}")
    rise = p1.isNull() | (v > p1)
    prev_rise = p1.isNotNull() & (p2.isNull() | (p1 > p2))
    p = p.withColumn("_rise", rise).withColumn("_prev_rise", prev_rise) \
         .withColumn("_start", rise & ~prev_rise).drop("_p1", "_p2")
    # A streak is a start and the rises after it; the first non-rise after it ends it.
    p = p.where(F.col("_rise") | F.col("_prev_rise"))
    s = with_prev_where(p, keys, F.col("_start"), [], ts=ts, seq=seq, name="_sp")
    s = s.withColumn("_sid", F.when(F.col("_start"), F.col(seq)).otherwise(F.col(f"_sp.{seq}")))
    s = s.where(F.col("_sid").isNotNull()).select(*keys, "_sid", F.col(ts).alias("_t"), F.col(seq).alias("_s"), "_rise")
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("alert_at", T.LongType()), T.StructField("armed_seq", T.LongType())])
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    s = s.repartition(parts, *keys, "_sid").sortWithinPartitions(*keys, "_sid", "_t", "_s")
    return s.mapInPandas(_rise_scan(delay, keys), schema)
