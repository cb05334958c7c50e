"""Matches over keyed events on streams: what is still open waits in the state store and is decided by event time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.lateness import watermark_prefix
from eventide.session import run_dir
from eventide.sources.tables import path_exists, stream_table
from eventide.streaming.runner import carried_max, run_until_done

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EVENT = "ts long, seq long, event_type string"
CHUNK = 1000  # rows handed to the state store at a time


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose stream state lives in RocksDB, which timers and lists need."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")  # outputs are few, so their rows need no sort
    return session


def append_output(out: DataFrame, work: str, *split_by: str) -> DataFrame:
    """Run a stream over all that has arrived and read back everything it has ever delivered to ``work``.

    Each value of the columns ``split_by`` gets an output folder of its own.
    """
    run_until_done(out.writeStream.partitionBy(*split_by).format("parquet").option("path", f"{work}/out")
                   .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    return out.sparkSession.read.schema(out.schema).parquet(f"{work}/out").select(*out.columns)


# ---------------------------------------------------------------- rows behind the watermark

def keep_timely(spark: SparkSession, stream: DataFrame, work: str, delay: int) -> None:
    """Copy a stream to ``work/kept`` without the rows that come more than ``delay`` behind the largest ``ts`` before them.

    Rows count in order of ``seq`` over all keys. Each micro-batch writes a
    folder of its own and the largest time so far; both are written anew when it is replayed.
    The copied rows also say, as ``passed``, up to which time no more rows can come after their micro-batch.
    """
    def per_batch(batch: DataFrame, number: int) -> None:
        before = carried_max(spark, work, number)
        (batch.agg(F.greatest(F.max("ts"), F.lit(before).cast("long")).alias("m"))
         .write.mode("overwrite").parquet(f"{work}/maxes/batch={number}"))
        passed = F.lit(carried_max(spark, work, number + 1)).cast("long") - delay - 1
        top = F.greatest("_m", F.lit(before).cast("long"))  # ignores nulls
        rows = watermark_prefix(batch, "ts", "_m").withColumn("_m", top)
        (rows.where(F.col("_m").isNull() | (F.col("ts") >= F.col("_m") - delay)).drop("_m").withColumn("passed", passed)
         .write.mode("overwrite").parquet(f"{work}/kept/batch={number}"))

    run_until_done(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{work}/timely")
                   .trigger(availableNow=True).start())


# ---------------------------------------------------------------- patterns that start at an event

class PatternState(StatefulProcessor):
    """Events of one key, held until all that can decide about them has come.

    ``match`` gets the key's events in order and the place of one of them, and
    returns the results that start there. They may depend on events less than
    ``lookahead`` seconds later, and on the first one after that. Events that
    arrive with all of these, as most do when a log is caught up with, are decided
    at once and never stored. Others wait; a timer set for the earliest
    decides all whose time has come, drops them and is set again.
    """

    def __init__(self, lookahead: int, match: Callable[[list[tuple], int], Iterable[tuple]], names: list[str]):
        self.lookahead, self.match, self.names = lookahead, match, names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", EVENT)
        self.armed = handle.getValueState("armed", "due long")

    def _arm(self, start: int) -> None:
        due = (start + self.lookahead - 1) * 1000
        self.handle.registerTimer(due)
        self.armed.update((due,))

    def _decide(self, key: Any, events: list[tuple], passed: int, stored: bool) -> Iterator[Row]:
        """Results of the events whose time has come when no more rows up to ``passed`` can come; the others wait."""
        events.sort()
        done = sum(e[0] + self.lookahead - 1 <= passed for e in events)
        for i in range(done):
            for found in self.match(events, i):
                yield Row(**dict(zip(self.names, (key[0], *found))))
        if done < len(events):
            self.waiting.put(events[done:])
            self._arm(events[done][0])
        elif stored:
            self.waiting.clear()
            self.armed.clear()

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        events, passed = [], None
        for r in rows:
            events.append((r["ts"], r["seq"], r["event_type"]))
            passed = r["passed"] if passed is None else max(passed, r["passed"])
        earliest, armed = min(events)[0], self.armed.get()
        if passed is not None and earliest + self.lookahead - 1 <= passed:
            if armed is not None:
                events += [tuple(e) for e in self.waiting.get()]
            return self._decide(key, events, passed, armed is not None)
        for start in range(0, len(events), CHUNK):
            self.waiting.appendList(events[start:start + CHUNK])
        if armed is None or (earliest + self.lookahead - 1) * 1000 < armed[0]:
            self._arm(earliest)
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        armed = self.armed.get()
        if armed is None or armed[0] > expiredTimerInfo.getExpiryTimeInMs():
            return iter(())  # these events are decided already
        events = [tuple(e) for e in self.waiting.get()]
        return self._decide(key, events, timerValues.getCurrentWatermarkInMs() // 1000, True)

    def close(self) -> None:
        pass


def match_stream(spark: SparkSession, stream: DataFrame, key: str, work: str, delay: int, lookahead: int,
                 match: Callable[[list[tuple], int], Iterable[tuple]], schema: str, *split_by: str) -> tuple[DataFrame, DataFrame]:
    """Run a pattern over all events of a stream that have arrived; returns (decided results, open events).

    Results are delivered once, when no event can come any more that would
    change them; a stop decides nothing. Events behind the watermark by ``keep_timely``
    take no part. Both steps resume from ``work``.
    """
    keep_timely(spark, stream, work, delay)
    session = stateful_session(spark)
    if not path_exists(spark, f"{work}/kept"):
        return spark.createDataFrame([], schema), spark.createDataFrame([], f"{key} long, {EVENT}")
    kept = (session.readStream.schema(f"{key} long, {EVENT}, passed long").parquet(f"{work}/kept/*")
            .withColumn("t", F.timestamp_seconds("ts")).withWatermark("t", f"{delay + 1} seconds"))
    names = [column.split()[0] for column in schema.split(", ")]
    decided = append_output(kept.groupBy(key).transformWithState(
        PatternState(lookahead, match, names), schema, "append", "eventTime"), f"{work}/matches", *split_by)
    held = session.read.format("statestore").option("stateVarName", "waiting").load(f"{work}/matches/checkpoint")
    return decided, held.select(f"key.{key}", "list_element.*")


WATCH = "order_id long, create_seq long, create_ts long, status string, pay_seq long, pay_ts long, timeout_at long"


def order_watch_at(timeout: int) -> Callable[[list[tuple], int], Iterable[tuple]]:
    """The order watch for one event: a create followed directly by a pay in time, or by nothing in time."""
    def match(events: list[tuple], i: int) -> Iterable[tuple]:
        ts, seq, kind = events[i]
        if kind != "create":
            return
        later = events[i + 1] if i + 1 < len(events) else None
        if later is None or later[0] >= ts + timeout:
            yield seq, ts, "timeout", None, None, ts + timeout
        elif later[2] == "pay":
            yield seq, ts, "matched", later[1], later[0], None
    return match


def order_timeouts_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None, ended: bool = True) -> DataFrame:
    """Order watch on a stream: each create matched by a directly following pay within 15 minutes, or timed out.

    Rows more than 2 s behind the largest time seen are dropped. Results are
    delivered when the watermark has passed the 15 minutes. With ``ended`` the log is complete, and
    creates that are still open are resolved in the returned rows; they stay
    open in the saved state, so that nothing has to be withdrawn if more rows
    come after all. Pass ``ended=False`` on a log that goes on. Matches and
    timeouts are delivered as two outputs, ``status=matched`` and ``status=timeout``.
    """
    from eventide.plans.orders import PAY_TIMEOUT, order_watch

    work = work_dir or run_dir(spark, "order-watch")
    source = stream_table(spark, base, "order_events", max_files_per_trigger)
    decided, waiting = match_stream(spark, source, "order_id", work, 2, PAY_TIMEOUT, order_watch_at(PAY_TIMEOUT), WATCH, "status")
    return decided.unionByName(order_watch(waiting)) if ended else decided


BURSTS = "user_id long, first_seq long, last_seq long, first_ts long, last_ts long, fails int"


def bursts_at(within: int) -> Callable[[list[tuple], int], Iterable[tuple]]:
    """Runs of two or more adjacent failures that start at one event and span less than ``within`` seconds."""
    def match(events: list[tuple], i: int) -> Iterable[tuple]:
        ts, seq, _ = events[i]
        for j in range(i, len(events)):
            if events[j][2] != "fail" or events[j][0] - ts >= within:
                return
            if j > i:
                yield seq, events[j][1], ts, events[j][0], j - i + 1
    return match


def login_failure_bursts_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None, ended: bool = True) -> DataFrame:
    """Alerts on two or more adjacent failed logins by one user within 2 seconds, on a stream.

    Rows more than 2 s behind the largest time seen are dropped. An alert is
    delivered once the watermark has passed its 2 seconds; with ``ended`` the
    runs still open are added to the returned rows.
    """
    from eventide.plans.orders import login_bursts

    work = work_dir or run_dir(spark, "login-bursts")
    source = stream_table(spark, base, "login_events", max_files_per_trigger)
    decided, waiting = match_stream(spark, source, "user_id", work, 2, 2, bursts_at(2), BURSTS)
    return decided.unionByName(login_bursts(waiting)) if ended else decided
