"""Stream forms agree with the batch results under many micro-batches and after restarts."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import oracle
from eventide.plans.text import WORD_COUNT_SQL
from eventide.streaming import jobs as S


def land(data_root, name, dest_base, parts, upto=None):
    """Split one log into ``parts`` files by arrival order in ``dest_base/<name>.parquet/``;
    land only the first ``upto`` of them."""
    table = pq.read_table(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    order = table.column("seq").to_numpy().argsort()
    table = table.take(order)
    folder = os.path.join(dest_base, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    step = -(-n // parts)
    now = time.time() - 10_000
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (now + i, now + i))
    return dest_base


def test_running_word_count_over_many_batches(spark, data_root, workdir):
    base = land(data_root, "text_lines", os.path.join(workdir, "in"), 6)
    out = S.word_count_running(spark, base, os.path.join(workdir, "job"), max_files_per_trigger=1)
    assert oracle.diff(out, S.WORD_COUNT_RUNNING_SQL, os.path.join(data_root, "sf0.01")) is None


def test_running_word_count_resumes(spark, data_root, workdir):
    inp, job = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, "text_lines", inp, 6, upto=3)
    S.word_count_running(spark, inp, job, max_files_per_trigger=1)
    land(data_root, "text_lines", inp, 6)
    out = S.word_count_running(spark, inp, job, max_files_per_trigger=2)
    assert oracle.diff(out, S.WORD_COUNT_RUNNING_SQL, os.path.join(data_root, "sf0.01")) is None


class SavedCount:
    """State of one word in memory."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_running_count_orders_parts_and_hands_single_frames_on():
    import pandas as pd

    from eventide.streaming.counts import _running_count

    part = lambda *places: pd.DataFrame({"seq": [s for s, _ in places], "pos": pd.Series([p for _, p in places], dtype="int32"), "word": "w"})
    state, one = SavedCount(), part((3, 1))
    assert [*_running_count(("w",), iter([part()]), state)] == [] and not state.exists
    [found] = _running_count(("w",), iter([one]), state)
    assert found is one and found.values.tolist() == [[3, 1, "w", 1]]  # a rare word costs no new frame
    [found] = _running_count(("w",), iter([part((9, 2), (5, 1)), part(), part((9, 1), (5, 1))]), state)
    assert found.values.tolist() == [[5, 1, "w", 2], [5, 1, "w", 3], [9, 1, "w", 4], [9, 2, "w", 5]] and state.get == (5,)


def test_resumable_count_survives_restart(spark, data_root, workdir):
    inp, job = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, "sensor_readings", inp, 5, upto=2)
    S.resumable_running_count(spark, inp, job, max_files_per_trigger=1)
    land(data_root, "sensor_readings", inp, 5)
    out = S.resumable_running_count(spark, inp, job, max_files_per_trigger=1)
    assert oracle.diff(out, S.RESUMABLE_RUNNING_COUNT_SQL, os.path.join(data_root, "sf0.01")) is None


def test_batch_and_stream_word_count_agree(spark, data_root, workdir):
    base = land(data_root, "text_lines", os.path.join(workdir, "in"), 4)
    from eventide.plans.text import word_counts
    from eventide.sources.tables import stream_table
    out = S.word_count_any(spark, stream_table(spark, base, "text_lines", 1), os.path.join(workdir, "job"))
    assert oracle.diff(out, WORD_COUNT_SQL, os.path.join(data_root, "sf0.01")) is None
    batch = word_counts(spark.read.parquet(os.path.join(base, "text_lines.parquet")))
    assert oracle.diff(batch, WORD_COUNT_SQL, os.path.join(data_root, "sf0.01")) is None


def test_order_watch_stream_over_batches_and_restart(spark, data_root, workdir):
    inp, job = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, "order_events", inp, 6, upto=2)
    S.order_timeouts_stream(spark, inp, job, max_files_per_trigger=1)
    land(data_root, "order_events", inp, 6)
    out = S.order_timeouts_stream(spark, inp, job, max_files_per_trigger=1)
    assert oracle.diff(out, S.ORDER_TIMEOUTS_STREAM_SQL, os.path.join(data_root, "sf0.01")) is None


def land_rows(folder, name, number, schema, rows):
    """Land one file of made-up rows, later than the files before it."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    path = f"{folder}/{name}.parquet/{number:04d}.parquet"
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


ORDERS = pa.schema([("seq", pa.int64()), ("order_id", pa.int64()), ("event_type", pa.string()), ("tx_id", pa.string()), ("ts", pa.int64())])


def test_a_stop_between_create_and_pay_is_no_timeout(spark, workdir):
    inp, job = f"{workdir}/in", f"{workdir}/job"
    run = lambda ended: sorted((r["create_seq"], r["status"], r["pay_seq"]) for r in S.order_timeouts_stream(spark, inp, job, ended=ended).collect())
    land_rows(inp, "order_events", 0, ORDERS, [(0, 1, "create", None, 1000), (1, 2, "create", None, 1001), (2, 9, "create", None, 50)])
    assert run(False) == []  # the third row is behind the watermark
    assert run(True) == [(0, "timeout", None), (1, "timeout", None)]  # as if the log had ended here
    land_rows(inp, "order_events", 1, ORDERS, [(3, 1, "pay", "a", 1899), (4, 3, "create", None, 1900)])
    assert run(False) == []  # a row of 1898 could still come
    land_rows(inp, "order_events", 2, ORDERS, [(5, 3, "pay", "b", 2800), (6, 4, "create", None, 2801), (7, 4, "create", None, 2801)])
    assert run(False) == [(0, "matched", 3), (1, "timeout", None)]
    assert run(False) == [(0, "matched", 3), (1, "timeout", None)]  # nothing is repeated
    assert run(True) == [(0, "matched", 3), (1, "timeout", None), (4, "timeout", None), (7, "timeout", None)]


class Remembered:
    """State of one key in memory, which counts how often it is written."""

    def __init__(self):
        self.value, self.writes, self.timers = None, 0, []

    getListState = getValueState = lambda self, name, schema: self.__dict__.setdefault(name, Remembered())
    registerTimer = lambda self, due: self.timers.append(due)
    get = lambda self: self.value

    def update(self, value):
        self.value, self.writes = value, self.writes + 1

    put = update
    appendList = lambda self, rows: self.update([*(self.value or []), *rows])
    clear = lambda self: self.update(None)


def test_events_that_arrive_complete_are_decided_without_state():
    from eventide.streaming.matching import PatternState, order_watch_at

    handle, state = Remembered(), PatternState(900, order_watch_at(900), ["order", "create", "ts", "status", "pay", "pay_ts", "timeout"])
    state.init(handle)
    send = lambda passed, *events: [(r["create"], r["status"], r["pay"]) for r in state.handleInputRows(
        (1,), iter([{"ts": ts, "seq": seq, "event_type": kind, "passed": passed} for seq, ts, kind in events]), None)]
    assert send(5000, (2, 1100, "pay"), (1, 1000, "create"), (3, 1200, "create")) == [(1, "matched", 2), (3, "timeout", None)]
    assert (handle.waiting.writes, handle.armed.writes, handle.timers) == (0, 0, [])
    assert send(5010, (4, 5000, "create"), (5, 5000, "create")) == [] and handle.timers == [5_899_000]
    assert send(5898, (6, 5890, "pay")) == []  # a row of 5899 could still come, and close nothing
    assert send(5899, (7, 5000, "pay")) == [(5, "matched", 7)]  # with what has waited
    assert handle.waiting.value == [(5890, 6, "pay")] and handle.armed.value == (6_789_000,)


def test_login_bursts_stream_over_batches(spark, data_root, workdir):
    base = land(data_root, "login_events", os.path.join(workdir, "in"), 5)
    out = S.login_failure_bursts_stream(spark, base, os.path.join(workdir, "job"), max_files_per_trigger=1)
    assert oracle.diff(out, S.LOGIN_FAILURE_BURSTS_STREAM_SQL, os.path.join(data_root, "sf0.01")) is None


def test_aggregate_udf_stream_matches_batch(spark, data_root, workdir):
    from eventide.plans.sensors import AGGREGATE_UDF_SQL
    base = land(data_root, "sensor_readings", os.path.join(workdir, "in"), 4)
    out = S.aggregate_udf_stream(spark, base, os.path.join(workdir, "job"), max_files_per_trigger=1)
    assert oracle.diff(out, AGGREGATE_UDF_SQL, os.path.join(data_root, "sf0.01")) is None


def test_sql_over_stream_gives_batch_rows(spark, data_root, workdir):
    from eventide.plans.routing import SQL_OVER_STREAM_SQL, sql_over_stream
    base = land(data_root, "sensor_readings", os.path.join(workdir, "in"), 3)
    stream = sql_over_stream(spark, base, streaming=True)
    q = (stream.writeStream.format("parquet").option("path", os.path.join(workdir, "out"))
         .option("checkpointLocation", os.path.join(workdir, "ck")).trigger(availableNow=True).start())
    S.run_until_done(q)
    out = spark.read.parquet(os.path.join(workdir, "out")).select("seq", "id", "ts", "vc")
    assert oracle.diff(out, SQL_OVER_STREAM_SQL, os.path.join(data_root, "sf0.01")) is None


def test_session_windows_on_a_stream(spark, data_root, workdir):
    from pyspark.sql import functions as F

    from eventide.operators import windows as W
    from eventide.sources.tables import stream_table
    base = land(data_root, "sensor_readings", os.path.join(workdir, "in"), 1)
    src = stream_table(spark, base, "sensor_readings").withColumn("t", F.timestamp_millis("ts")) \
        .withWatermark("t", "0 seconds")
    out = W.session_window(src, ["id"], "ts", 2000, W.count_and_sum("vc"))
    assert out.isStreaming


def test_running_levels_stream_resumes(spark, data_root, workdir):
    inp, job = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, "sensor_readings", inp, 6, upto=2)
    S.running_levels_stream(spark, inp, job, max_files_per_trigger=1)
    land(data_root, "sensor_readings", inp, 6)
    out = S.running_levels_stream(spark, inp, job, max_files_per_trigger=1)
    assert oracle.diff(out, S.RUNNING_LEVELS_STREAM_SQL, os.path.join(data_root, "sf0.01")) is None


def test_first_seen_and_jump_alert_streams_resume(spark, data_root, workdir):
    inp = os.path.join(workdir, "in")
    land(data_root, "sensor_readings", inp, 5, upto=2)
    S.first_seen_stream(spark, inp, os.path.join(workdir, "fs"), max_files_per_trigger=1)
    S.jump_alert_stream(spark, inp, os.path.join(workdir, "ja"), max_files_per_trigger=1)
    land(data_root, "sensor_readings", inp, 5)
    first = S.first_seen_stream(spark, inp, os.path.join(workdir, "fs"), max_files_per_trigger=1)
    jumps = S.jump_alert_stream(spark, inp, os.path.join(workdir, "ja"), max_files_per_trigger=1)
    base = os.path.join(data_root, "sf0.01")
    assert oracle.diff(first, S.FIRST_SEEN_STREAM_SQL, base) is None
    assert oracle.diff(jumps, S.JUMP_ALERT_STREAM_SQL, base) is None


def test_first_seen_takes_the_earliest_arrival_of_files_in_any_order(spark, workdir):
    readings = pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts", pa.int64()), ("vc", pa.int32())])
    for number, seq in enumerate([7, 3, 5]):
        land_rows(f"{workdir}/in", "sensor_readings", number, readings, [(seq, "s", 100 + seq, 1)])
    found = S.first_seen_stream(spark, f"{workdir}/in", f"{workdir}/job", max_files_per_trigger=1)
    assert [tuple(r) for r in found.select("id", "vc", "seq", "ts").collect()] == [("s", 1, 3, 103)]


def test_event_time_timers_fire_once_and_flush_at_end(spark, data_root, workdir):
    inp, job = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, "sensor_readings", inp, 4, upto=2)
    S.event_time_deadline_stream(spark, inp, job, max_files_per_trigger=1)
    land(data_root, "sensor_readings", inp, 4)
    out = S.event_time_deadline_stream(spark, inp, job, max_files_per_trigger=1)
    assert oracle.diff(out, S.EVENT_TIME_DEADLINE_STREAM_SQL, os.path.join(data_root, "sf0.01")) is None


def test_timer_streams_keep_readings_three_hours_late(spark, workdir):
    hour = 3_600_000
    folder = f"{workdir}/in/sensor_readings.parquet"
    os.makedirs(folder)
    for n, ts in enumerate([10 * hour, 10 * hour + 1000, 10 * hour + 2000, 7 * hour, 10 * hour + 3000]):
        row = spark.createDataFrame([(n, "s", ts, n + 1)], "seq long, id string, ts long, vc int").toPandas()
        row.astype({"vc": "int32"}).to_parquet(f"{folder}/{n}.parquet")
        os.utime(f"{folder}/{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    fired = S.event_time_deadline_stream(spark, f"{workdir}/in", f"{workdir}/deadlines", max_files_per_trigger=1)
    assert sorted(r["fire_at"] for r in fired.collect()) == [7 * hour + 5000, *(10 * hour + 5000 + 1000 * i for i in range(4))]
    alerts = S.sustained_rise_alert_stream(spark, f"{workdir}/in", f"{workdir}/rise", max_files_per_trigger=1)
    assert [tuple(r) for r in alerts.collect()] == [("s", 10 * hour + 5000, 0)]
    assert [tuple(r) for r in S.late_rise_readings(spark, f"{workdir}/rise").collect()] == [(3, "s", 7 * hour, 4)]


def test_late_windows_stream_matches_batch(spark, data_root, workdir):
    inp, job = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, "sensor_readings", inp, 6, upto=3)
    S.late_window_with_side_output_stream(spark, inp, job, max_files_per_trigger=1)
    land(data_root, "sensor_readings", inp, 6)
    out = S.late_window_with_side_output_stream(spark, inp, job, max_files_per_trigger=2)
    assert oracle.diff(out, S.LATE_WINDOW_WITH_SIDE_OUTPUT_SQL, os.path.join(data_root, "sf0.01")) is None


def test_reconciliation_over_two_streams_resumes(spark, data_root, workdir):
    inp, job = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, "order_events", inp, 5, upto=2)
    land(data_root, "receipts", inp, 5, upto=3)
    S.payment_reconciliation_stream(spark, inp, job, max_files_per_trigger=1)
    land(data_root, "order_events", inp, 5)
    land(data_root, "receipts", inp, 5)
    out = S.payment_reconciliation_stream(spark, inp, job, max_files_per_trigger=1)
    assert oracle.diff(out, S.PAYMENT_RECONCILIATION_SQL, os.path.join(data_root, "sf0.01")) is None


def test_login_bursts_stream_resumes(spark, data_root, workdir):
    inp, job = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, "login_events", inp, 5, upto=2)
    S.login_failure_bursts_stream(spark, inp, job, max_files_per_trigger=1)
    land(data_root, "login_events", inp, 5)
    out = S.login_failure_bursts_stream(spark, inp, job, max_files_per_trigger=1)
    assert oracle.diff(out, S.LOGIN_FAILURE_BURSTS_STREAM_SQL, os.path.join(data_root, "sf0.01")) is None


def test_declared_table_query_runs_on_a_stream(spark, data_root, workdir):
    from eventide.plans.sql import declare_sensor_table, window_sum_query
    from eventide.sources.tables import stream_table
    base = land(data_root, "sensor_readings", os.path.join(workdir, "in"), 2)
    view = declare_sensor_table(spark, stream_table(spark, base, "sensor_readings", 1), name="sensor_stream_decl")
    out = spark.sql(window_sum_query(view, "3 seconds", streaming=True))
    q = (out.writeStream.outputMode("append").format("parquet").option("path", os.path.join(workdir, "out"))
         .option("checkpointLocation", os.path.join(workdir, "ck")).trigger(availableNow=True).start())
    S.run_until_done(q)
    assert spark.read.parquet(os.path.join(workdir, "out")).count() > 0


def test_top_n_and_routing_streams(spark, data_root, workdir):
    inp = os.path.join(workdir, "in")
    land(data_root, "sensor_readings", inp, 4, upto=2)
    land(data_root, "route_controls", inp, 1)
    S.running_top_n_stream(spark, inp, os.path.join(workdir, "top"), max_files_per_trigger=1)
    land(data_root, "sensor_readings", inp, 4)
    top = S.running_top_n_stream(spark, inp, os.path.join(workdir, "top"), max_files_per_trigger=1)
    routes = S.control_routing_stream(spark, inp, os.path.join(workdir, "route"), max_files_per_trigger=1)
    base = os.path.join(data_root, "sf0.01")
    assert oracle.diff(top, S.RUNNING_TOP_N_STREAM_SQL, base) is None
    assert oracle.diff(routes, S.CONTROL_ROUTING_STREAM_SQL, base) is None


def test_native_watermark_windows_after_a_sentinel(spark, data_root, workdir):
    from eventide.plans.sensors import TUMBLING_WINDOW_SQL
    from eventide.sources.tables import stream_table
    from eventide.streaming.lateness import windowed_counts_stream
    inp = os.path.join(workdir, "in")
    land(data_root, "sensor_readings", inp, 1)
    # a made-up far-future reading that moves the watermark past every real window
    sentinel = pa.table({"seq": [10**12], "id": ["sentinel"], "ts": [4_102_444_800_000], "vc": [0]},
                        schema=pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts", pa.int64()),
                                          ("vc", pa.int32())]))
    pq.write_table(sentinel, os.path.join(inp, "sensor_readings.parquet", "part-9999.parquet"))
    os.utime(os.path.join(inp, "sensor_readings.parquet", "part-9999.parquet"), (time.time(), time.time()))
    out = windowed_counts_stream(stream_table(spark, inp, "sensor_readings", 1), ["id"], "ts", 5000, 2000)
    q = (out.writeStream.outputMode("append").format("parquet").option("path", os.path.join(workdir, "out"))
         .option("checkpointLocation", os.path.join(workdir, "ck")).trigger(availableNow=True).start())
    S.run_until_done(q)
    got = spark.read.parquet(os.path.join(workdir, "out")).where("id != 'sentinel'")
    assert oracle.diff(got.select("id", "window_start", "window_end", "readings", "sum_vc"), TUMBLING_WINDOW_SQL,
                       os.path.join(data_root, "sf0.01")) is None


def test_rise_alert_stream_resumes(spark, data_root, workdir):
    inp, job = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, "sensor_readings", inp, 5, upto=2)
    S.sustained_rise_alert_stream(spark, inp, job, max_files_per_trigger=1)
    land(data_root, "sensor_readings", inp, 5)
    out = S.sustained_rise_alert_stream(spark, inp, job, max_files_per_trigger=1)
    assert oracle.diff(out, S.SUSTAINED_RISE_ALERT_STREAM_SQL, os.path.join(data_root, "sf0.01")) is None


def test_window_counts_hold_every_open_window(spark, data_root):
    from eventide.plans.sensors import tumbling_window
    from eventide.streaming.lateness import sensor_window_counts_stream

    base = f"{data_root}/sf0.001"
    every = {(r["id"], r["window_start"]): r["readings"] for r in tumbling_window(spark, base).collect()}
    got = {(r["id"], r["window_start"]): r["readings"] for r in sensor_window_counts_stream(spark, base).collect()}
    assert got == every  # a single micro-batch, in which no reading is late


def test_click_floods_over_batches_and_restart(spark, data_root, workdir):
    inp, job = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, "ad_clicks", inp, 5, upto=2)
    S.click_flood_blocks(spark, inp, job, max_files_per_trigger=1)
    land(data_root, "ad_clicks", inp, 5)
    base = os.path.join(data_root, "sf0.01")
    assert oracle.diff(S.click_flood_blocks(spark, inp, job, max_files_per_trigger=1), S.CLICK_FLOOD_BLOCKS_SQL, base) is None
    from eventide.plans.shop import DEDUP_REDELIVERED_CLICKS_SQL
    clicks = spark.read.parquet(f"{job}/out").select("seq", "user_id", "ad_id", "province", "city", "ts")
    assert oracle.diff(clicks, DEDUP_REDELIVERED_CLICKS_SQL, base) is None


def test_days_that_are_over_leave_the_state(spark, workdir):
    clicks = pa.schema([("seq", pa.int64()), ("user_id", pa.int64()), ("ad_id", pa.int64()), ("province", pa.string()), ("city", pa.string()), ("ts", pa.int64())])
    for day in range(6):  # made-up clicks, five a day
        land_rows(f"{workdir}/in", "ad_clicks", day, clicks, [(day * 5 + i, 1, 2, None, "x", (1000 + day) * 86_400 + i) for i in range(5)])
    found = S.click_flood_blocks(spark, f"{workdir}/in", f"{workdir}/job", max_files_per_trigger=1).collect()
    assert sorted((r["blocked_from"], r["blocked"]) for r in found) == [(5 * day + 3, 2) for day in range(6)]
    held = spark.read.format("statestore").option("stateVarName", "seen").load(f"{workdir}/job/checkpoint").count()
    assert held <= 2


def test_click_state_has_few_keys_however_many_users(spark, workdir):
    clicks = pa.schema([("seq", pa.int64()), ("user_id", pa.int64()), ("ad_id", pa.int64()), ("province", pa.string()), ("city", pa.string()), ("ts", pa.int64())])
    land_rows(f"{workdir}/in", "ad_clicks", 0, clicks, [(i, i % 1000, 2, None, "x", 86_400_000 + i) for i in range(4000)])  # made-up clicks
    found = S.click_flood_blocks(spark, f"{workdir}/in", f"{workdir}/job")
    assert found.count() == 1000 and found.where("blocked != 1 or blocked_from != 3000 + user_id").isEmpty()
    assert spark.read.format("statestore").option("stateVarName", "seen").load(f"{workdir}/job/checkpoint").count() <= 256


@pytest.mark.parametrize("job, table", [("over_sum_stream", "sensor_readings"), ("login_risk_stream", "login_events")])
def test_windows_over_event_time_span_batches_and_restarts(spark, data_root, workdir, job, table):
    inp, work = os.path.join(workdir, "in"), os.path.join(workdir, "job")
    land(data_root, table, inp, 5, upto=2)
    early = S.JOBS[job](spark, inp, work, max_files_per_trigger=1, ended=False).collect()
    land(data_root, table, inp, 5)
    out = S.JOBS[job](spark, inp, work, max_files_per_trigger=2)
    assert oracle.diff(out, getattr(S, job.upper() + "_SQL"), os.path.join(data_root, "sf0.01")) is None
    assert early and set(early) <= set(out.collect())  # nothing delivered before the stop has changed


def test_table_aggregate_by_name_and_on_a_stream(spark, data_root, workdir):
    from eventide.plans import sensors

    base, inp = os.path.join(data_root, "sf0.01"), os.path.join(workdir, "in")
    named = sensors.table_aggregate_udf(spark, base, by_name=True)
    assert oracle.diff(named, sensors.TABLE_AGGREGATE_UDF_SQL, base) is None
    land(data_root, "sensor_readings", inp, 5, upto=2)
    S.table_aggregate_stream(spark, inp, os.path.join(workdir, "job"), max_files_per_trigger=1)
    land(data_root, "sensor_readings", inp, 5)
    out = S.table_aggregate_stream(spark, inp, os.path.join(workdir, "job"), max_files_per_trigger=2)
    assert oracle.diff(out, sensors.TABLE_AGGREGATE_UDF_SQL, base) is None
