"""Stream jobs with keyed state: first seen, jump alert and event-time timers."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.session import run_dir
from eventide.sources.tables import stream_table
from eventide.streaming.matching import stateful_session
from eventide.streaming.runner import overwrite_batch, run_until_done


# ---------------------------------------------------------------- keyed state: first seen, jump alert

def first_seen_schema() -> T.StructType:
    return T.StructType([T.StructField("id", T.StringType()), T.StructField("vc", T.IntegerType()),
                         T.StructField("seq", T.LongType()), T.StructField("ts", T.LongType())])


def first_seen_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The first reading of each level value per sensor, on the readings read as a stream.

    ``dropDuplicates`` could keep any row of a micro-batch; a running minimum
    in the state store keeps the one with the smallest arrival offset, whatever
    order the files are read in. Each micro-batch writes the pairs it touched to
    ``work_dir/first``, of which the smallest offset holds.
    """
    work = work_dir or run_dir(spark, "first-seen")
    src = stream_table(stateful_session(spark), base, "sensor_readings", max_files_per_trigger).where(F.col("vc").isNotNull())
    firsts = src.groupBy("id", "vc").agg(F.min_by("ts", "seq").alias("ts"), F.min("seq").alias("seq"))
    run_until_done(firsts.select("id", "vc", "seq", "ts").writeStream.outputMode("update").foreachBatch(overwrite_batch(f"{work}/first"))
                   .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    found = spark.read.schema(first_seen_schema()).parquet(f"{work}/first")
    return found.groupBy("id", "vc").agg(F.min("seq").alias("seq"), F.min_by("ts", "seq").alias("ts"))


def jump_alert_schema() -> T.StructType:
    return T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                         T.StructField("vc", T.IntegerType()), T.StructField("prev_vc", T.IntegerType())])


def _jump_alerts(threshold: int, initial: int):
    def alerts(key, batches: Iterator[pd.DataFrame], state):
        """Per sensor: compare each reading with the previous one (saved across micro-batches)."""
        prev = state.get[0] if state.exists else initial
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        rows = rows[rows["vc"].notna()].sort_values("seq", kind="stable")
        if rows.empty:
            return
        vc = rows["vc"].astype("int64")
        before = vc.shift(1).fillna(prev).astype("int64")
        hit = (vc - before).abs() > threshold
        state.update((int(vc.iloc[-1]),))
        yield pd.DataFrame({"seq": rows["seq"][hit].astype("int64").to_numpy(), "id": key[0],
                            "vc": vc[hit].astype("int32").to_numpy(), "prev_vc": before[hit].astype("int32").to_numpy()})
    return alerts


def jump_alert_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None, threshold: int = 10, initial: int = 0) -> DataFrame:
    """Level-jump alerts on the readings read as a stream; the previous level is keyed state."""
    work = work_dir or run_dir(spark, "jump-alert")
    src = stream_table(spark, base, "sensor_readings", max_files_per_trigger).select("seq", "id", "vc")
    out = src.groupBy("id").applyInPandasWithState(
        _jump_alerts(threshold, initial), jump_alert_schema(), T.StructType([T.StructField("prev", T.IntegerType())]),
        "append", GroupStateTimeout.NoTimeout)
    q = (out.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run_until_done(q)
    return spark.read.schema(jump_alert_schema()).parquet(f"{work}/out")


# ---------------------------------------------------------------- event-time timers

def _timed(readings: DataFrame, lateness: str) -> DataFrame:
    """Readings under a watermark that drops none of them.

    Each reading comes with a null ``t``, which is never late, and its time
    once more on a row of its own, which only moves the watermark.
    """
    times = F.array(F.lit(None).cast("timestamp"), F.timestamp_millis("ts"))
    return readings.withColumn("t", F.explode(times)).withWatermark("t", lateness)


def deadline_schema() -> T.StructType:
    return T.StructType([T.StructField("id", T.StringType()), T.StructField("fire_at", T.LongType())])


def _deadline_state_schema() -> T.StructType:
    return T.StructType([T.StructField("pending", T.ArrayType(T.LongType()))])


def _deadline_timers(delay: int):
    def timers(key, batches: Iterator[pd.DataFrame], state):
        """Per sensor: pending deadlines as state; fire those the watermark has passed,
        then arm the event-time timeout at the earliest one left."""
        pending = set(state.get[0]) if state.exists else set()
        for b in batches:
            pending.update(int(x) + delay for x in b["ts"][b["t"].isna()].tolist())
        watermark = state.getCurrentWatermarkMs()
        due = sorted(p for p in pending if p <= watermark)
        rest = sorted(p for p in pending if p > watermark)
        if rest:
            state.update((rest,))
            state.setTimeoutTimestamp(rest[0])
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"id": [key[0]] * len(due), "fire_at": pd.Series(due, dtype="int64")})
    return timers


def event_time_deadline_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                               max_files_per_trigger: int | None = None, delay: int = 5000,
                               lateness: str = "2 hours") -> DataFrame:
    """Per-sensor event-time timers, ``delay`` ms after each reading, on the readings read as a stream.

    Each sensor's pending deadlines are keyed state with an event-time timeout;
    a deadline fires once the watermark (largest time seen minus ``lateness``)
    passes it, and equal deadlines fire once. When the input ends, the
    deadlines still pending are read from the checkpointed state and fire too.
    The deadline of a reading later than ``lateness`` has passed and fires at once.
    """
    work = work_dir or run_dir(spark, "deadlines")
    src = stream_table(spark, base, "sensor_readings", max_files_per_trigger).select("id", "ts")
    fired = _timed(src, lateness).groupBy("id").applyInPandasWithState(
        _deadline_timers(delay), deadline_schema(), _deadline_state_schema(), "append",
        GroupStateTimeout.EventTimeTimeout)
    q = (fired.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run_until_done(q)
    out = spark.read.schema(deadline_schema()).parquet(f"{work}/out")
    pending = (spark.read.format("statestore").load(f"{work}/checkpoint")
               .select(F.col("key.id").alias("id"), F.explode("value.groupState.pending").alias("fire_at")))
    # A late reading may share its deadline with one that has fired before.
    return out.unionByName(pending).distinct()


# ---------------------------------------------------------------- running top-n

def running_top_schema() -> T.StructType:
    return T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                         T.StructField("top3", T.ArrayType(T.IntegerType()))])


def _running_top(n: int):
    def top(key, batches: Iterator[pd.DataFrame], state):
        """Per sensor: the n largest levels so far, kept as state and updated in arrival order."""
        acc = list(state.get[0]) if state.exists else []
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True).sort_values("seq", kind="stable")
        tops = []
        for v in rows["vc"].tolist():
            if v is not None and not pd.isna(v):
                if len(acc) < n:
                    acc = sorted([*acc, int(v)], reverse=True)
                elif v > acc[-1]:
                    acc = sorted([*acc[:-1], int(v)], reverse=True)
            tops.append(list(acc))
        state.update((acc,))
        yield pd.DataFrame({"seq": rows["seq"].astype("int64").to_numpy(), "id": key[0], "top3": tops})
    return top


def running_top_n_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None, n: int = 3) -> DataFrame:
    """After every reading, the sensor's ``n`` highest levels so far, on the readings read as a stream."""
    work = work_dir or run_dir(spark, "running-top")
    src = stream_table(spark, base, "sensor_readings", max_files_per_trigger).select("seq", "id", "vc")
    out = src.groupBy("id").applyInPandasWithState(
        _running_top(n), running_top_schema(), T.StructType([T.StructField("top", T.ArrayType(T.IntegerType()))]),
        "append", GroupStateTimeout.NoTimeout)
    q = (out.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run_until_done(q)
    return spark.read.schema(running_top_schema()).parquet(f"{work}/out")


# ---------------------------------------------------------------- routing by a control table

def control_routing_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Route each reading of a stream by the control value in force at its time.

    The control table is read again for every micro-batch and, being small and
    size-checked, broadcast to the batch's tasks; each micro-batch's routes go
    to their own folder, rewritten on replay.
    """
    from eventide.operators.joins import asof_route
    from eventide.sources.tables import read_table

    work = work_dir or run_dir(spark, "routing")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        controls = read_table(spark, base, "route_controls")
        routed = asof_route(batch.select("seq", "id", "ts"), controls, "value", {"1": "route_1", "2": "route_2"},
                            "default")
        routed.select("seq", "id", "route").write.mode("overwrite").parquet(f"{work}/out/batch={batch_id}")

    src = stream_table(spark, base, "sensor_readings", max_files_per_trigger)
    q = (src.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    run_until_done(q)
    return spark.read.parquet(f"{work}/out").select("seq", "id", "route")


# ---------------------------------------------------------------- rising-level alert with buffered event time

def rise_alert_schema() -> T.StructType:
    return T.StructType([T.StructField("id", T.StringType()), T.StructField("alert_at", T.LongType()),
                         T.StructField("armed_seq", T.LongType())])


def _rise_output_schema() -> T.StructType:
    """Alerts, and readings that came too late for the machine in columns of their own."""
    return T.StructType([*rise_alert_schema(), T.StructField("late_seq", T.LongType()), T.StructField("late_ts", T.LongType()),
                         T.StructField("late_vc", T.IntegerType())])


def _rise_state_schema() -> T.StructType:
    """Buffered readings as three parallel arrays, then the machine's state."""
    return T.StructType([T.StructField("buf_ts", T.ArrayType(T.LongType())),
                         T.StructField("buf_seq", T.ArrayType(T.LongType())),
                         T.StructField("buf_vc", T.ArrayType(T.IntegerType())),
                         T.StructField("last_vc", T.IntegerType()),
                         T.StructField("deadline", T.LongType()), T.StructField("armed", T.LongType()),
                         T.StructField("done", T.LongType())])


def _rise_step(rows, last, deadline, armed, delay, alerts):
    """Run the rise machine over ``rows`` (sorted (ts, seq, vc) tuples); returns the new state."""
    for t, s, v in rows:
        if deadline is not None and deadline <= t:
            alerts.append((deadline, armed))
            deadline = armed = None
        if last is None or v > last:
            if deadline is None:
                deadline, armed = t + delay, s
        else:
            deadline = armed = None
        last = v
    return last, deadline, armed


def _rise_alerts(delay: int):
    def alerts_fn(key, batches: Iterator[pd.DataFrame], state):
        """Per sensor: buffer readings until the watermark fixes their order, then run the machine.

        Readings from before the time up to which it has run are passed on as late.
        """
        if state.exists:
            buf_ts, buf_seq, buf_vc, last, deadline, armed, done = state.get
            buffer = [(int(t), int(q), int(v)) for t, q, v in zip(buf_ts, buf_seq, buf_vc)]
            last = None if last is None or pd.isna(last) else int(last)
            deadline = None if deadline is None or pd.isna(deadline) else int(deadline)
            armed = None if armed is None or pd.isna(armed) else int(armed)
        else:
            buffer, last, deadline, armed, done = [], None, None, None, -1
        arrived: list[tuple] = []
        for b in batches:
            b = b[b["vc"].notna() & b["t"].isna()]
            arrived.extend(zip(b["ts"].astype("int64").tolist(), b["seq"].astype("int64").tolist(),
                              b["vc"].astype("int64").tolist()))
        late = [r for r in arrived if r[0] <= done]
        buffer.extend(r for r in arrived if r[0] > done)
        watermark = state.getCurrentWatermarkMs()
        buffer.sort()
        ready = [r for r in buffer if r[0] <= watermark]
        buffer = [r for r in buffer if r[0] > watermark]
        out: list[tuple] = []
        last, deadline, armed = _rise_step(ready, last, deadline, armed, delay, out)
        if deadline is not None and deadline <= watermark:
            out.append((deadline, armed))
            deadline = armed = None
        waits = [x for x in ([buffer[0][0]] if buffer else []) + ([deadline] if deadline is not None else [])]
        if waits or last is not None:
            state.update(([r[0] for r in buffer], [r[1] for r in buffer], [r[2] for r in buffer], last, deadline,
                          armed, watermark or -1))
            if waits:
                state.setTimeoutTimestamp(min(waits))
        rows = [(a, s, None, None, None) for a, s in out] + [(None, None, s, t, v) for t, s, v in late]
        found = pd.DataFrame(rows, columns=["alert_at", "armed_seq", "late_seq", "late_ts", "late_vc"], dtype="Int64")
        found.insert(0, "id", key[0])
        yield found.astype({"late_vc": "Int32"})
    return alerts_fn


def _finish_rise(delay: int):
    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        """End of input: run the rest of one sensor's buffer, then fire its pending deadline.

        ``rows`` holds the sensor's buffered readings (ts null when none) with
        the machine's saved state repeated on every row.
        """
        first = rows.iloc[0]
        buffered = sorted((int(t), int(q), int(v)) for t, q, v in zip(rows["ts"], rows["seq"], rows["vc"])
                          if not pd.isna(t))
        last = None if pd.isna(first["last_vc"]) else int(first["last_vc"])
        deadline = None if pd.isna(first["deadline"]) else int(first["deadline"])
        armed = None if pd.isna(first["armed"]) else int(first["armed"])
        alerts: list[tuple] = []
        last, deadline, armed = _rise_step(buffered, last, deadline, armed, delay, alerts)
        if deadline is not None:
            alerts.append((deadline, armed))
        return pd.DataFrame([(str(first["id"]), int(a), int(q)) for a, q in alerts],
                            columns=["id", "alert_at", "armed_seq"])
    return finish


def late_rise_readings(spark: SparkSession, work_dir: str) -> DataFrame:
    """Second output of ``sustained_rise_alert_stream``: readings that came after their place in the order was passed."""
    return (spark.read.schema(_rise_output_schema()).parquet(f"{work_dir}/out").where("late_seq is not null")
            .selectExpr("late_seq as seq", "id", "late_ts as ts", "late_vc as vc"))


def sustained_rise_alert_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None, delay: int = 5000,
                                lateness: str = "2 hours") -> DataFrame:
    """Rising-level alerts on the readings read as a stream.

    Readings wait in keyed state until the watermark (largest time seen minus
    ``lateness``) fixes their (ts, seq) order; then they run through the rise
    machine, and an armed deadline fires once the watermark passes it. When
    the input ends, each sensor's remaining buffer and pending deadline are
    finished from the checkpointed state. Readings too late for their place in
    the order are kept under ``work_dir``; ``late_rise_readings`` returns them.
    """
    work = work_dir or run_dir(spark, "rise-stream")
    src = stream_table(spark, base, "sensor_readings", max_files_per_trigger).select("seq", "id", "ts", "vc")
    alerts = _timed(src, lateness).groupBy("id").applyInPandasWithState(
        _rise_alerts(delay), _rise_output_schema(), _rise_state_schema(), "append", GroupStateTimeout.EventTimeTimeout)
    q = (alerts.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run_until_done(q)
    fired = spark.read.schema(rise_alert_schema()).parquet(f"{work}/out").where("alert_at is not null")
    saved = spark.read.format("statestore").load(f"{work}/checkpoint").select(
        F.col("key.id").alias("id"), "value.groupState.*")
    buffered = saved.select(
        "id", "last_vc", "deadline", "armed",
        F.inline_outer(F.arrays_zip(F.col("buf_ts").alias("ts"), F.col("buf_seq").alias("seq"),
                                    F.col("buf_vc").alias("vc"))))
    finished = buffered.groupBy("id").applyInPandas(_finish_rise(delay), rise_alert_schema())
    return fired.unionByName(finished)
