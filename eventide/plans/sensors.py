"""Jobs over the water-level sensor log (``sensor_readings``: seq, id, ts ms, vc).

Each job is a function of ``(spark, base)`` where ``base`` is the folder that
holds the logs. Where a job's result can be stated in plain SQL, a constant
``<NAME>_SQL`` beside it gives that statement over the logs registered as
views under their own names; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import epoch_millis_to_seconds_timestamp, epoch_to_timestamp
from eventide.functions.udfs import (
    code_point_length, max_level, register_scalar, register_sql_table_function, register_table_function,
    two_level_aggregate,
)
from eventide.operators import running as R
from eventide.operators import windows as W
from eventide.operators.alerts import jump_alert, sustained_rise_alert
from eventide.operators.lateness import (
    classify_lateness, late_window_results, watermark_audit as audit_watermark, watermark_prefix,
)
from eventide.operators.topn import running_top_n as top_n_so_far
from eventide.sources.tables import read_table


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


# ---------------------------------------------------------------- final and running aggregates

GROUP_SUM_SQL = """
SELECT id, CAST(SUM(vc) AS BIGINT) AS total FROM sensor_readings GROUP BY id
"""


def group_sum(spark: SparkSession, base: str) -> DataFrame:
    """Final sum of levels per sensor."""
    return R.group_sum(readings(spark, base), ["id"], "vc", "total")


RUNNING_SUM_SQL = """
SELECT seq, id, vc,
       CAST(SUM(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM sensor_readings
"""


def running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Sum of levels so far per sensor, after every reading (arrival order)."""
    df = readings(spark, base).select("seq", "id", "vc")
    return R.running_sum(df, ["id"], "vc", "running_sum").select("seq", "id", "vc", "running_sum")


RUNNING_MAX_SQL = """
SELECT seq, id,
       FIRST_VALUE(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts,
       MAX(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_vc
FROM sensor_readings
"""


def running_max(spark: SparkSession, base: str) -> DataFrame:
    """Highest level so far per sensor; other fields stay those of the sensor's first row."""
    df = readings(spark, base)
    out = R.running_max(df, ["id"], "vc", keep_first=["ts"], name="max_vc")
    return out.select("seq", "id", "first_ts", "max_vc")


RUNNING_MAX_BY_SQL = """
WITH h AS (
  SELECT seq, id,
         MAX(CASE WHEN vc IS NOT NULL THEN {'v': vc, 't': -seq, 'seq': seq, 'ts': ts} END)
           OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS held
  FROM sensor_readings)
SELECT seq, id, held.seq AS max_seq, held.ts AS max_ts, held.v AS max_vc FROM h
"""


def running_max_by(spark: SparkSession, base: str, keep: str = "first") -> DataFrame:
    """After every reading, the whole row holding the sensor's highest level so far."""
    df = readings(spark, base)
    out = R.running_max_by(df, ["id"], "vc", ["seq", "ts"], keep=keep, name="_held")
    return out.select("seq", "id", F.col("_held.seq").alias("max_seq"), F.col("_held.ts").alias("max_ts"),
                      F.col("_held._v").alias("max_vc"))


RUNNING_REDUCE_SQL = """
SELECT seq, id,
       FIRST_VALUE(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       MAX(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS vc
FROM sensor_readings
"""


def running_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Fold readings in arrival order keeping the first timestamp and the largest level."""
    df = readings(spark, base)
    return R.running_reduce_first_max(df, ["id"], "ts", "vc").select("seq", "id", "ts", "vc")


RUNNING_COUNT_SQL = """
SELECT seq, id, COUNT(*) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n
FROM sensor_readings
"""


def running_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of readings seen so far per sensor, after every reading."""
    df = readings(spark, base).select("seq", "id")
    return R.running_count(df, ["id"], "n").select("seq", "id", "n")


RUNNING_AVG_SQL = """
SELECT seq, id, AVG(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS avg_vc
FROM sensor_readings
"""


def running_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean level so far per sensor, after every reading, as a double."""
    df = readings(spark, base).select("seq", "id", "vc")
    return R.running_avg(df, ["id"], "vc", "avg_vc").select("seq", "id", "avg_vc")


RETRACT_CHANGELOG_SQL = """
WITH k AS (
  SELECT seq, id, vc,
         SUM(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS new_total,
         ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) AS n
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, 1 AS step, TRUE AS is_add, id, CAST(new_total AS BIGINT) AS total FROM k WHERE n = 1
UNION ALL
SELECT seq, 1, FALSE, id, CAST(new_total - vc AS BIGINT) FROM k WHERE n > 1 AND vc <> 0
UNION ALL
SELECT seq, 2, TRUE, id, CAST(new_total AS BIGINT) FROM k WHERE n > 1 AND vc <> 0
"""


def retract_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Changelog of the per-sensor level sum: retract the old total, add the new one."""
    df = readings(spark, base).select("seq", "id", "vc")
    out = R.retract_changelog(df, ["id"], "vc", "total")
    return out.select("seq", F.col("step").cast("int"), "is_add", "id", "total")


# ---------------------------------------------------------------- analytic windows

OVER_UNBOUNDED_SQL = """
SELECT seq, id, ts, vc,
       CAST(SUM(vc) OVER w AS BIGINT) AS sum_vc, COUNT(vc) OVER w AS count_vc
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def over_unbounded(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative sum and count of levels per sensor in event-time order."""
    df = readings(spark, base)
    return W.over_unbounded(df, "id", "ts", "vc").select("seq", "id", "ts", "vc", "sum_vc", "count_vc")


OVER_ROWS_SQL = """
SELECT seq, id, ts, vc,
       CAST(SUM(vc) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS sum_vc
FROM sensor_readings
"""


def over_rows(spark: SparkSession, base: str) -> DataFrame:
    """Sum of each reading's level with the two readings before it in event-time order."""
    df = readings(spark, base)
    return W.over_rows(df, "id", "ts", "vc", preceding=2).select("seq", "id", "ts", "vc", "sum_vc")


OVER_RANGE_SQL = """
SELECT seq, id, ts, vc,
       CAST(SUM(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS sum_vc
FROM sensor_readings
"""


def over_range(spark: SparkSession, base: str) -> DataFrame:
    """Sum of levels per sensor over the 2 seconds up to each reading, both ends included."""
    df = readings(spark, base)
    return W.over_range(df, "id", "ts", "vc", span=2000).select("seq", "id", "ts", "vc", "sum_vc")


RUNNING_TOP_N_SQL = """
SELECT seq, id,
       COALESCE(list_slice(list_reverse_sort(
         LIST(vc) FILTER (WHERE vc IS NOT NULL) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)),
         1, 3), []) AS top3
FROM sensor_readings
"""


def running_top_n(spark: SparkSession, base: str) -> DataFrame:
    """After every reading, the three highest levels seen so far for its sensor."""
    df = readings(spark, base).select("seq", "id", "vc")
    return top_n_so_far(df, ["id"], "vc", 3, "top3").select("seq", "id", "top3")


TOP_N_RANKED_SQL = """
SELECT id, vc, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT id, vc, ROW_NUMBER() OVER (PARTITION BY id ORDER BY vc DESC) AS rnk
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rnk <= 2
"""


def top_n_ranked(spark: SparkSession, base: str) -> DataFrame:
    """The two highest levels of each sensor as ranked rows; equal values take both ranks."""
    out = W.top_n_ranked(readings(spark, base), ["id"], "vc", 2, "rank")
    return out.select("id", "vc", F.col("rank").cast("int"))


# ---------------------------------------------------------------- group windows

TUMBLING_WINDOW_SQL = """
SELECT id, ts - (ts % 5000) AS window_start, ts - (ts % 5000) + 5000 AS window_end,
       COUNT(*) AS readings, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM sensor_readings GROUP BY 1, 2, 3
"""


def tumbling_window(spark: SparkSession, base: str) -> DataFrame:
    """Readings counted and summed per sensor in fixed 5-second event-time windows."""
    out = W.tumbling_window(readings(spark, base), ["id"], "ts", 5000, W.count_and_sum("vc"), unit="ms")
    return out.select("id", "window_start", "window_end", "readings", "sum_vc")


SLIDING_WINDOW_SQL = """
WITH c AS (
  SELECT id, ts, vc, UNNEST([ts - (ts % 2000), ts - (ts % 2000) - 2000]) AS window_start FROM sensor_readings)
SELECT id, window_start, window_start + 3000 AS window_end, COUNT(*) AS readings, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM c WHERE ts < window_start + 3000 GROUP BY 1, 2, 3
"""


def sliding_window(spark: SparkSession, base: str) -> DataFrame:
    """Readings counted and summed per sensor in 3-second windows starting every 2 seconds."""
    out = W.sliding_window(readings(spark, base), ["id"], "ts", 3000, 2000, W.count_and_sum("vc"), unit="ms")
    return out.select("id", "window_start", "window_end", "readings", "sum_vc")


SESSION_WINDOW_SQL = """
WITH g AS (
  SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 2000 THEN 0 ELSE 1 END AS brk
  FROM sensor_readings),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, MIN(ts) AS window_start, MAX(ts) + 2000 AS window_end, COUNT(*) AS readings,
       CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM s GROUP BY id, sid
"""


def session_window(spark: SparkSession, base: str) -> DataFrame:
    """Readings grouped per sensor into sessions that end after 2 seconds of silence."""
    out = W.session_window(readings(spark, base), ["id"], "ts", 2000, W.count_and_sum("vc"), unit="ms")
    return out.select("id", "window_start", "window_end", "readings", "sum_vc")


DYNAMIC_SESSION_WINDOW_SQL = """
WITH k AS (SELECT *, ts + 100 * vc AS span_end FROM sensor_readings WHERE vc IS NOT NULL AND vc > 0),
g AS (
  SELECT *, CASE WHEN ts <= MAX(span_end) OVER (PARTITION BY id ORDER BY ts, seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS brk
  FROM k),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, MIN(ts) AS window_start, MAX(span_end) AS window_end, COUNT(*) AS readings,
       CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM s GROUP BY id, sid
"""


def dynamic_session_window(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per sensor whose silence gap is read from each reading (vc / 10 seconds)."""
    df = readings(spark, base).where(F.col("vc").isNotNull() & (F.col("vc") > 0))
    out = W.session_window(df, ["id"], "ts", F.col("vc") * F.lit(100), W.count_and_sum("vc"), unit="ms")
    return out.select("id", "window_start", "window_end", "readings", "sum_vc")


COUNT_WINDOW_SQL = """
WITH n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings)
SELECT id, (rn - 1) // 5 + 1 AS window_no, MAX(seq) AS last_seq, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM n GROUP BY 1, 2 HAVING COUNT(*) = 5
"""


def count_window(spark: SparkSession, base: str) -> DataFrame:
    """One result per five readings of a sensor (arrival order); an incomplete tail gives nothing."""
    df = readings(spark, base)
    out = W.count_window(df, ["id"], 5, [F.max("seq").alias("last_seq"), F.sum(F.col("vc").cast("long")).alias("sum_vc")])
    return out.select("id", F.col("window_no").cast("long"), "last_seq", "sum_vc")


SLIDING_COUNT_WINDOW_SQL = """
WITH n AS (
  SELECT id, seq, ROW_NUMBER() OVER w AS row_no,
         CAST(SUM(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_vc
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, row_no, seq AS last_seq, sum_vc FROM n WHERE row_no % 2 = 0
"""


def sliding_count_window(spark: SparkSession, base: str) -> DataFrame:
    """Every second reading of a sensor, the sum over its last five readings."""
    return W.sliding_count_window(readings(spark, base), ["id"], "vc", 5, 2)


WINDOW_REDUCE_SQL = """
SELECT id, ts - (ts % 5000) AS window_start, ts - (ts % 5000) + 5000 AS window_end,
       arg_max(ts, seq) AS ts, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM sensor_readings GROUP BY 1, 2, 3
"""


def window_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 5-second window: level sum and the timestamp of the last reading to arrive."""
    aggs = [F.max_by("ts", "seq").alias("ts"), F.sum(F.col("vc").cast("long")).alias("sum_vc")]
    return W.tumbling_window(readings(spark, base), ["id"], "ts", 5000, aggs, unit="ms") \
        .select("id", "window_start", "window_end", "ts", "sum_vc")


WINDOW_AGGREGATE_SQL = """
SELECT id, ts - (ts % 5000) AS window_start, ts - (ts % 5000) + 5000 AS window_end,
       CAST(COALESCE(SUM(vc), 0) AS BIGINT) AS total
FROM sensor_readings GROUP BY 1, 2, 3
"""

def level_total() -> W.Accumulator:
    """Accumulator of window_aggregate: starts at 0, adds each non-null level,
    merges partial results by addition and returns the accumulated value."""
    return W.Accumulator(
        parts={"acc": F.sum(F.coalesce(F.col("vc").cast("long"), F.lit(0)))},
        finish=lambda p: F.coalesce(p["acc"], F.lit(0)).cast("long"),
        name="total",
    )


def window_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 5-second window, a mergeable accumulator over the levels."""
    out = W.window_aggregate(readings(spark, base), ["id"], "ts", 5000, level_total(), unit="ms")
    return out.select("id", "window_start", "window_end", "total")


WINDOW_APPLY_SQL = """
WITH c AS (
  SELECT id, ts - (ts % 5000) AS window_start, ts - (ts % 5000) + 5000 AS window_end, COUNT(*) AS n
  FROM sensor_readings GROUP BY 1, 2, 3)
SELECT id, window_start, window_end, n, UNNEST(range(1, n + 1)) AS k FROM c
"""

def window_apply_schema() -> T.StructType:
    return T.StructType([T.StructField("id", T.StringType()), T.StructField("window_start", T.LongType()),
                         T.StructField("window_end", T.LongType()), T.StructField("n", T.LongType()),
                         T.StructField("k", T.LongType())])


def number_window_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """Window function of ``window_apply``: emit 1..n for each window holding n rows.

    Receives complete windows (sorted by id and window) and numbers them all at once.
    """
    g = rows.groupby(["id", "window_start"], sort=False)
    return pd.DataFrame({
        "id": rows["id"].to_numpy(),
        "window_start": rows["window_start"].astype("int64").to_numpy(),
        "window_end": rows["window_end"].astype("int64").to_numpy(),
        "n": g["ts"].transform("size").astype("int64").to_numpy(),
        "k": (g.cumcount() + 1).astype("int64").to_numpy(),
    })


def window_apply(spark: SparkSession, base: str) -> DataFrame:
    """A function sees each sensor window's key, bounds and rows and emits one row per reading."""
    df = readings(spark, base).select("seq", "id", "ts")
    return W.window_apply(df, ["id"], "ts", 5000, number_window_rows, window_apply_schema(), vectorized=True)


# ---------------------------------------------------------------- keyed state and timers

FIRST_SEEN_SQL = """
SELECT id, vc, MIN(seq) AS seq, arg_min(ts, seq) AS ts FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id, vc
"""


def first_seen(spark: SparkSession, base: str) -> DataFrame:
    """The first reading (smallest seq) of each level value per sensor."""
    df = readings(spark, base).where(F.col("vc").isNotNull())
    return df.groupBy("id", "vc").agg(F.min("seq").alias("seq"), F.min_by("ts", "seq").alias("ts"))


EVENT_TIME_DEADLINE_SQL = """
SELECT DISTINCT id, ts + 5000 AS fire_at FROM sensor_readings
"""


def event_time_deadline(spark: SparkSession, base: str) -> DataFrame:
    """A per-sensor event-time timer 5 s after each reading; equal (id, time) timers fire once."""
    return readings(spark, base).select("id", (F.col("ts") + F.lit(5000)).alias("fire_at")).distinct()


JUMP_ALERT_SQL = """
WITH k AS (
  SELECT seq, id, vc, COALESCE(LAG(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, id, vc, prev_vc FROM k WHERE ABS(vc - prev_vc) > 10
"""


def jump_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Alert when a sensor's level differs from its previous reading by more than 10."""
    return jump_alert(readings(spark, base), ["id"], "vc", threshold=10, initial=0)


SUSTAINED_RISE_ALERT_SQL = """
WITH RECURSIVE r AS (
  SELECT id, ts, seq, vc, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts, seq) AS rn
  FROM sensor_readings WHERE vc IS NOT NULL),
n AS (SELECT id, MAX(rn) AS last_rn FROM r GROUP BY id),
s AS (
  SELECT id, rn, vc AS last_vc, ts + 5000 AS deadline, seq AS armed,
         CAST(NULL AS BIGINT) AS alert_at, CAST(NULL AS BIGINT) AS alert_seq
  FROM r WHERE rn = 1
  UNION ALL
  SELECT r.id, r.rn, r.vc,
         CASE WHEN r.vc > s.last_vc THEN
              CASE WHEN s.deadline IS NOT NULL AND s.deadline > r.ts THEN s.deadline ELSE r.ts + 5000 END END,
         CASE WHEN r.vc > s.last_vc THEN
              CASE WHEN s.deadline IS NOT NULL AND s.deadline > r.ts THEN s.armed ELSE r.seq END END,
         CASE WHEN s.deadline <= r.ts THEN s.deadline END,
         CASE WHEN s.deadline <= r.ts THEN s.armed END
  FROM s JOIN r ON r.id = s.id AND r.rn = s.rn + 1)
SELECT id, alert_at, alert_seq AS armed_seq FROM s WHERE alert_at IS NOT NULL
UNION ALL
SELECT s.id, s.deadline, s.armed FROM s JOIN n ON s.id = n.id AND s.rn = n.last_rn WHERE s.deadline IS NOT NULL
"""


def sustained_rise(spark: SparkSession, base: str, out_dir: str | None = None,
                   write_main: bool = False) -> DataFrame:
    """Alert when a sensor's level keeps rising for 5 s without an equal or lower reading.

    The alerts are a side output, written to ``alerts`` under ``out_dir`` (a
    new folder in the shared folder when not given) apart from the readings,
    which pass on unchanged (written to ``main`` with ``write_main``). Returns
    the alerts as written.
    """
    from eventide.session import run_dir
    target = out_dir or run_dir(spark, "rise-alerts")
    df = readings(spark, base)
    if write_main:
        df.write.mode("overwrite").parquet(f"{target}/main")
    sustained_rise_alert(df, ["id"], "vc", ts="ts", delay=5000).write.mode("overwrite").parquet(f"{target}/alerts")
    return spark.read.parquet(f"{target}/alerts")


KEYED_TICKS_SQL = """
SELECT DISTINCT id, ts + 200 * k AS tick_at FROM sensor_readings, range(1, 6) AS r(k)
"""


def keyed_ticks(spark: SparkSession, base: str, step: int = 200, horizon: int = 1000) -> DataFrame:
    """Each reading starts a timer for its sensor that repeats every ``step`` ms.

    Processing time is replayed from the reading's ``ts``, so runs repeat. Ticks
    are produced up to ``horizon`` ms after each reading; equal (sensor, tick)
    timers fire once.
    """
    df = readings(spark, base).select("id", F.col("ts").alias("pt"))
    ticks = df.select("id", F.explode(F.sequence(F.col("pt") + F.lit(step), F.col("pt") + F.lit(horizon),
                                                 F.lit(step))).alias("tick_at"))
    return ticks.distinct()


# ---------------------------------------------------------------- event time and watermarks

EVENT_TIME_CONVERT_SQL = """
SELECT seq, id, make_timestamp(ts * 1000) AS t_ms, make_timestamp((ts // 1000) * 1000000) AS t
FROM sensor_readings
"""


def event_time_convert(spark: SparkSession, base: str) -> DataFrame:
    """Epoch milliseconds to UTC timestamps, exact and truncated to whole seconds."""
    df = readings(spark, base)
    return df.select("seq", "id", epoch_to_timestamp(F.col("ts"), "ms").alias("t_ms"),
                     epoch_millis_to_seconds_timestamp(F.col("ts")).alias("t"))


def processing_time_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with the wall-clock time at which it is processed (``pt``)."""
    return readings(spark, base).withColumn("pt", F.current_timestamp())


WATERMARK_AUDIT_SQL = """
WITH w AS (
  SELECT seq, id, ts, MAX(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 2001 AS watermark
  FROM sensor_readings)
SELECT seq, id, ts, watermark,
       COALESCE(ts <= LAG(watermark) OVER (ORDER BY seq), FALSE) AS late
FROM w
"""


def watermark_audit(spark: SparkSession, base: str) -> DataFrame:
    """The watermark after every reading (2 s disorder) and whether the reading was behind it."""
    return audit_watermark(readings(spark, base), "ts", delay=2000).select("seq", "id", "ts", "watermark", "late")


WATERMARK_MONOTONIC_WINDOWS_SQL = """
WITH m AS (
  SELECT *, ts - (ts % 5000) AS window_start,
         MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings)
SELECT id, window_start, window_start + 5000 AS window_end, COUNT(*) AS readings, CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM m WHERE m IS NULL OR m < window_start + 5000 GROUP BY 1, 2, 3
"""


def watermark_monotonic_windows(spark: SparkSession, base: str) -> DataFrame:
    """5-second windows closed on the assumption that time never goes back; late rows dropped."""
    df = watermark_prefix(readings(spark, base), "ts", "_m")
    kept = df.where(F.col("_m").isNull() | (F.col("_m") < F.col("ts") - F.pmod("ts", F.lit(5000)) + F.lit(5000)))
    out = W.tumbling_window(kept, ["id"], "ts", 5000, W.count_and_sum("vc"), unit="ms")
    return out.select("id", "window_start", "window_end", "readings", "sum_vc")


LATE_WINDOW_WITH_SIDE_OUTPUT_SQL = """
WITH m AS (
  SELECT *, ts - (ts % 5000) AS ws,
         MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings),
c AS (
  SELECT *, CASE WHEN m IS NULL OR m < ws + 5000 + 2000 THEN 'on_time'
                 WHEN m < ws + 5000 + 5000 THEN 'late' ELSE 'dropped' END AS cls FROM m),
base AS (
  SELECT id, ws, COUNT(*) AS n0, SUM(vc) AS s0, COUNT(vc) AS c0 FROM c WHERE cls = 'on_time' GROUP BY id, ws),
late AS (
  SELECT c.id, c.ws, c.seq,
         ROW_NUMBER() OVER (PARTITION BY c.id, c.ws ORDER BY c.seq) AS r,
         COUNT(*) OVER (PARTITION BY c.id, c.ws ORDER BY c.seq ROWS UNBOUNDED PRECEDING) AS n1,
         SUM(c.vc) OVER (PARTITION BY c.id, c.ws ORDER BY c.seq ROWS UNBOUNDED PRECEDING) AS s1,
         COUNT(c.vc) OVER (PARTITION BY c.id, c.ws ORDER BY c.seq ROWS UNBOUNDED PRECEDING) AS c1
  FROM c WHERE cls = 'late')
SELECT 'result' AS kind, id, ws AS window_start, ws + 5000 AS window_end, 0 AS version, CAST(NULL AS BIGINT) AS seq,
       n0 AS readings, CAST(s0 AS BIGINT) AS sum_vc FROM base
UNION ALL
SELECT 'result', l.id, l.ws, l.ws + 5000,
       CAST(CASE WHEN b.n0 IS NULL THEN l.r - 1 ELSE l.r END AS INTEGER), l.seq,
       COALESCE(b.n0, 0) + l.n1,
       CAST(CASE WHEN COALESCE(b.c0, 0) + l.c1 > 0 THEN COALESCE(b.s0, 0) + COALESCE(l.s1, 0) END AS BIGINT)
FROM late l LEFT JOIN base b ON b.id = l.id AND b.ws = l.ws
UNION ALL
SELECT 'dropped', id, ws, ws + 5000, NULL, seq, NULL, NULL FROM c WHERE cls = 'dropped'
"""


def late_window_with_side_output(spark: SparkSession, base: str) -> DataFrame:
    """5-second windows with 2 s disorder and 3 s allowed lateness; later rows go to a side output."""
    df = classify_lateness(readings(spark, base), "ts", size=5000, delay=2000, lateness=3000)
    return late_window_results(df, ["id"], "vc")


SQL_TUMBLING_SUM_SQL = """
WITH d AS (SELECT *, ts // 1000 AS t FROM sensor_readings),
m AS (SELECT *, t - (t % 3) AS ws, MAX(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM d)
SELECT id, make_timestamp(ws * 1000000) AS w_start, make_timestamp((ws + 3) * 1000000) AS w_end,
       CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM m WHERE m IS NULL OR m < ws + 3 + 5 GROUP BY id, ws
"""


def sql_tumbling_sum(spark: SparkSession, base: str) -> DataFrame:
    """SQL job: declared table with computed event time and a 5 s watermark, 3 s tumbling sums."""
    from eventide.plans.sql import declare_sensor_table, window_sum_query
    view = declare_sensor_table(spark, readings(spark, base), name="sensor_decl")
    return spark.sql(window_sum_query(view, "3 seconds"))


SQL_SLIDING_SUM_SQL = """
WITH d AS (SELECT *, ts // 1000 AS t FROM sensor_readings),
m AS (SELECT *, MAX(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM d),
w AS (SELECT *, t - (t % 2) AS ws FROM m UNION ALL SELECT *, t - (t % 2) - 2 FROM m WHERE t % 2 = 0)
SELECT id, make_timestamp(ws * 1000000) AS w_start, make_timestamp((ws + 3) * 1000000) AS w_end,
       CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM w WHERE m IS NULL OR m < ws + 3 + 5 GROUP BY id, ws
"""


def sql_sliding_sum(spark: SparkSession, base: str) -> DataFrame:
    """SQL job over the declared table: sums of 3 s windows that start every 2 s."""
    from eventide.plans.sql import declare_sensor_table, window_sum_query
    view = declare_sensor_table(spark, readings(spark, base), name="sensor_decl")
    return spark.sql(window_sum_query(view, "3 seconds", "2 seconds"))


SQL_SESSION_SUM_SQL = """
WITH d AS (SELECT *, ts // 1000 AS t FROM sensor_readings),
m AS (SELECT *, MAX(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM d),
g AS (SELECT id, t, seq, vc, COALESCE(t - LAG(t) OVER (PARTITION BY id ORDER BY t, seq) > 2, TRUE) AS first
      FROM m WHERE m IS NULL OR m < t + 2 + 5),
s AS (SELECT *, COUNT(*) FILTER (first) OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT id, make_timestamp(MIN(t) * 1000000) AS w_start, make_timestamp((MAX(t) + 2) * 1000000) AS w_end,
       CAST(SUM(vc) AS BIGINT) AS sum_vc
FROM s GROUP BY id, n
"""


def sql_session_sum(spark: SparkSession, base: str) -> DataFrame:
    """SQL job over the declared table: sums of sessions that end after 2 s of silence.

    SQL drops the late rows; the sessions come from the library's own session
    window, since SQL's ``session_window`` would sort a whole sensor in one task.
    """
    from eventide.plans.sql import declare_sensor_table
    view = declare_sensor_table(spark, readings(spark, base), name="sensor_decl")
    kept = spark.sql(f"""
        SELECT id, vc, unix_seconds(t) AS t_seconds FROM {view}
        WHERE watermark IS NULL OR watermark < unix_seconds(t) + 2
    """)
    out = W.session_window(kept, ["id"], "t_seconds", 2, [F.sum("vc").alias("sum_vc")], unit="s")
    return out.select("id", F.timestamp_seconds("window_start").alias("w_start"),
                      F.timestamp_seconds("window_end").alias("w_end"), "sum_vc")


SQL_OVER_SUM_SQL = """
WITH d AS (SELECT *, ts // 1000 AS t FROM sensor_readings),
m AS (SELECT *, MAX(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM d)
SELECT seq, id, ts, vc, CAST(SUM(vc) OVER w AS BIGINT) AS sum_vc, COUNT(vc) OVER w AS count_vc
FROM m WHERE m IS NULL OR m < t + 5
WINDOW w AS (PARTITION BY id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sql_over_sum(spark: SparkSession, base: str) -> DataFrame:
    """SQL job over the declared table: running sum and count of levels in event time.

    SQL drops the late rows; the totals come from the library's own running
    window, since ``SUM(...) OVER`` would sort a whole sensor in one task.
    """
    from eventide.plans.sql import declare_sensor_table
    view = declare_sensor_table(spark, readings(spark, base), name="sensor_decl")
    kept = spark.sql(f"""
        SELECT seq, id, ts, vc, unix_seconds(t) AS t_seconds FROM {view}
        WHERE watermark IS NULL OR watermark < unix_seconds(t)
    """)
    return W.over_unbounded(kept, "id", "t_seconds", "vc").select("seq", "id", "ts", "vc", "sum_vc", "count_vc")


TABLE_AGGREGATE_UDF_SQL = """
SELECT id, vc AS value, CAST(row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS INTEGER) AS top
FROM sensor_readings WHERE vc IS NOT NULL QUALIFY top <= 2
"""


def table_aggregate_udf(spark: SparkSession, base: str, by_name: bool = False) -> DataFrame:
    """A user-defined table aggregate: the two highest levels of each sensor.

    The function is called inline, or from SQL by its registered name. Both ways it sees stretches of
    a sensor's readings first and then their results, so that no task gets all readings of a busy one.
    """
    from eventide.functions.udfs import register_table_aggregate, table_aggregate, top_two
    rows = readings(spark, base).select("seq", "id", "vc")
    if by_name:
        register_table_aggregate(spark, "top_two")
        return spark.sql("""
            WITH stretches AS (SELECT id, vc, seq DIV 262144 AS stretch FROM {rows}),
            partial AS (SELECT id, value FROM top_two(TABLE(stretches) PARTITION BY (id, stretch)))
            SELECT id, value, top FROM top_two(TABLE(partial) PARTITION BY id)""", rows=rows)
    found = table_aggregate(rows, "id", "vc", top_two)
    return found.select("id", F.col("vc").alias("value"), F.col("rank").alias("top"))


# ---------------------------------------------------------------- user functions

SCALAR_UDF_SQL = """
SELECT seq, id, CAST(length(id) AS INTEGER) AS id_length FROM sensor_readings
"""


def scalar_udf(spark: SparkSession, base: str, by_name: bool = True) -> DataFrame:
    """Length of each sensor id in code points, through a user function (by SQL name or inline)."""
    df = readings(spark, base).select("seq", "id")
    if by_name:
        register_scalar(spark, "id_length")
        return spark.sql("SELECT seq, id, id_length(id) AS id_length FROM {t}", t=df)
    return df.select("seq", "id", code_point_length(F.col("id")).alias("id_length"))


LATERAL_UDTF_SQL = """
WITH p AS (SELECT seq, id, string_split(id, '_') AS parts FROM sensor_readings)
SELECT seq, id, parts[1] AS word, CAST(parts[2] AS INTEGER) AS num FROM p
WHERE len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS INTEGER) IS NOT NULL
"""


def lateral_udtf(spark: SparkSession, base: str, python: bool = False) -> DataFrame:
    """A table function joined laterally to each reading, splitting the id at the underscore.

    By default the function is defined in SQL (JVM side); ``python=True`` uses
    the Arrow-backed Python table function instead. Both give the same rows.
    """
    if python:
        register_table_function(spark, "split_id")
        fn = "split_id"
    else:
        register_sql_table_function(spark, "split_id_sql")
        fn = "split_id_sql"
    df = readings(spark, base).select("seq", "id")
    return spark.sql(f"SELECT t.seq, t.id, f.word, f.num FROM {{t}} AS t, LATERAL {fn}(t.id) AS f", t=df)


AGGREGATE_UDF_SQL = """
SELECT id, MAX(vc) AS max_vc FROM sensor_readings GROUP BY id
"""


def aggregate_udf(spark: SparkSession, base: str) -> DataFrame:
    """A user-defined aggregate: the highest level per sensor (null when none)."""
    df = readings(spark, base).select("seq", "id", "vc")
    return two_level_aggregate(df, "id", "vc", max_level, "max_vc")


JOBS = {
    "group_sum": group_sum,
    "running_sum": running_sum,
    "running_max": running_max,
    "running_max_by": running_max_by,
    "running_reduce": running_reduce,
    "running_count": running_count,
    "running_avg": running_avg,
    "retract_changelog": retract_changelog,
    "over_unbounded": over_unbounded,
    "over_rows": over_rows,
    "over_range": over_range,
    "running_top_n": running_top_n,
    "top_n_ranked": top_n_ranked,
    "tumbling_window": tumbling_window,
    "sliding_window": sliding_window,
    "session_window": session_window,
    "dynamic_session_window": dynamic_session_window,
    "count_window": count_window,
    "sliding_count_window": sliding_count_window,
    "window_reduce": window_reduce,
    "window_aggregate": window_aggregate,
    "window_apply": window_apply,
    "first_seen": first_seen,
    "event_time_deadline": event_time_deadline,
    "jump_alert": jump_alert_job,
    "sustained_rise_alert": sustained_rise,
    "keyed_ticks": keyed_ticks,
    "event_time_convert": event_time_convert,
    "processing_time_stamp": processing_time_stamp,
    "watermark_audit": watermark_audit,
    "watermark_monotonic_windows": watermark_monotonic_windows,
    "late_window_with_side_output": late_window_with_side_output,
    "sql_tumbling_sum": sql_tumbling_sum,
    "sql_sliding_sum": sql_sliding_sum,
    "sql_session_sum": sql_session_sum,
    "sql_over_sum": sql_over_sum,
    "table_aggregate_udf": table_aggregate_udf,
    "scalar_udf": scalar_udf,
    "lateral_udtf": lateral_udtf,
    "aggregate_udf": aggregate_udf,
}
