"""Stream jobs that count: running word counts, batch-or-stream word counts,
concurrent jobs, restartable counts, running per-sensor values and a user
aggregate kept as state."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions.tokens import split_tokens
from eventide.functions.udfs import table_aggregate, top_two
from eventide.plans.text import word_counts
from eventide.session import run_dir
from eventide.sources.tables import stream_table
from eventide.streaming.runner import overwrite_batch, run_until_done


# ---------------------------------------------------------------- running word count

def running_word_count_schema() -> T.StructType:
    return T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                         T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def _count_state_schema() -> T.StructType:
    return T.StructType([T.StructField("count", T.LongType())])


def _running_count(key, batches: Iterator[pd.DataFrame], state):
    """Per word: number the micro-batch's occurrences in (seq, pos) order after the saved count.

    Most words are rare, so what is done once for a word costs more than the
    rows: the frame that came in is ordered by its arrays, given the counts and handed on.
    """
    seen = state.get[0] if state.exists else 0
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]
    if len(rows) > 1:
        rows = rows.take(np.lexsort((rows["pos"].to_numpy(), rows["seq"].to_numpy())))
    state.update((seen + len(rows),))
    rows["count"] = np.arange(seen + 1, seen + len(rows) + 1)
    yield rows


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """Per token occurrence, the word's count so far; per-word counts are kept as state.

    Within a micro-batch each word's occurrences are numbered in (seq, pos)
    order; lines arrive in seq order across micro-batches.
    """
    toks = lines.select("seq", F.posexplode(split_tokens(F.col("value"))).alias("pos", "word")) \
                .withColumn("pos", (F.col("pos") + 1).cast("int"))
    return toks.groupBy("word").applyInPandasWithState(
        _running_count, running_word_count_schema(), _count_state_schema(), "append", GroupStateTimeout.NoTimeout)


def word_count_running(spark: SparkSession, base: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word count over text lines read as a stream (exactly-once parquet sink)."""
    work = work_dir or run_dir(spark, "word-count-running")
    src = stream_table(spark, base, "text_lines", max_files_per_trigger)
    q = (running_word_count_stream(src).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{work}/checkpoint").option("path", f"{work}/out")
         .trigger(availableNow=True).start())
    run_until_done(q)
    return spark.read.schema(running_word_count_schema()).parquet(f"{work}/out")


# ---------------------------------------------------------------- one definition, batch or stream

def word_count_any(spark: SparkSession, lines: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Run ``word_counts`` on a batch or a stream of lines, giving the same final rows.

    A stream runs in update mode; each micro-batch's changed counts go to their
    own folder (rewritten if the micro-batch is replayed), and a word's final
    count is its value from the latest micro-batch that changed it.
    """
    counts = word_counts(lines)
    if not lines.isStreaming:
        return counts
    work = work_dir or run_dir(spark, "word-count-stream")
    q = (counts.writeStream.outputMode("update").foreachBatch(overwrite_batch(f"{work}/out"))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run_until_done(q)
    out = spark.read.parquet(f"{work}/out")
    return out.groupBy("word").agg(F.max_by("count", "batch").alias("count"))


def batch_or_stream(spark: SparkSession, base: str, streaming: bool = True) -> DataFrame:
    """The word count job run on the lines as a stream (or as a batch); same final result."""
    src = stream_table(spark, base, "text_lines") if streaming else \
        spark.read.schema("seq bigint, value string").parquet(f"{base.rstrip('/')}/text_lines.parquet")
    return word_count_any(spark, src)


def concurrent_jobs(spark: SparkSession, base: str) -> DataFrame:
    """Three independent streaming jobs over the text lines, started side by side.

    Word counts, line counts by token count, and the lines' total characters
    each run as their own query with their own checkpoint and output; the
    result lists every output row tagged with its job.
    """
    work = run_dir(spark, "concurrent")
    src = stream_table(spark, base, "text_lines")
    n_tokens = F.size(split_tokens(F.col("value")))
    jobs = {
        "word_counts": word_counts(src).select(F.col("word").alias("key"), F.col("count").alias("value")),
        "lines_by_tokens": src.groupBy(n_tokens.cast("string").alias("key")).agg(F.count(F.lit(1)).alias("value")),
        "chars": src.groupBy(F.lit("chars").alias("key")).agg(F.sum(F.length("value")).cast("long").alias("value")),
    }
    queries = []
    for name, df in jobs.items():
        queries.append(df.writeStream.queryName(f"{name}_{work.rsplit('-', 1)[-1]}").outputMode("update")
                       .foreachBatch(overwrite_batch(f"{work}/{name}"))
                       .option("checkpointLocation", f"{work}/checkpoint-{name}")
                       .trigger(availableNow=True).start())
    for q in queries:
        run_until_done(q)
    out = None
    for name in jobs:
        d = spark.read.parquet(f"{work}/{name}").groupBy("key").agg(F.max_by("value", "batch").alias("value")) \
                 .select(F.lit(name).alias("job"), "key", "value")
        out = d if out is None else out.unionByName(d)
    return out


# ---------------------------------------------------------------- resumable running count

def running_count_stream(spark: SparkSession, readings: DataFrame, work: str,
                         max_batches: int | None = None) -> StreamingQuery:
    """Start the per-sensor running count; each micro-batch's updated counts are
    written to their own folder, rewritten when a micro-batch is replayed."""
    counts = readings.groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    w = (counts.writeStream.outputMode("update").foreachBatch(overwrite_batch(f"{work}/out"))
         .option("checkpointLocation", f"{work}/checkpoint"))
    return w.trigger(availableNow=True).start()


def read_running_counts(spark: SparkSession, work: str) -> DataFrame:
    """Latest count per sensor from the micro-batch outputs."""
    out = spark.read.parquet(f"{work}/out")
    return out.groupBy("id").agg(F.max_by("readings", "batch").alias("readings"))


def resumable_running_count(spark: SparkSession, base: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of readings per sensor over a stream that survives stops and restarts."""
    work = work_dir or run_dir(spark, "resumable-count")
    q = running_count_stream(spark, stream_table(spark, base, "sensor_readings", max_files_per_trigger), work)
    run_until_done(q)
    return read_running_counts(spark, work)


# ---------------------------------------------------------------- running aggregates on a stream

def running_levels_schema() -> T.StructType:
    return T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                         T.StructField("vc", T.IntegerType()), T.StructField("running_sum", T.LongType()),
                         T.StructField("n", T.LongType()), T.StructField("max_vc", T.IntegerType()),
                         T.StructField("avg_vc", T.DoubleType())])


def _levels_state_schema() -> T.StructType:
    return T.StructType([T.StructField("total", T.LongType()), T.StructField("valued", T.LongType()),
                         T.StructField("rows", T.LongType()), T.StructField("top", T.LongType())])


def _running_levels(key, batches: Iterator[pd.DataFrame], state):
    """Per sensor: running sum, row count, maximum and mean, seeded from the saved state.

    The micro-batch's rows are sorted by arrival and accumulated with
    vectorised cumulative sums and maxima.
    """
    total, valued, rows_seen, top = state.get if state.exists else (None, 0, 0, None)
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True).sort_values("seq", kind="stable")
    vc = rows["vc"].astype("float64")
    has = vc.notna()
    csum = vc.fillna(0).cumsum() + (total or 0)
    cval = has.cumsum() + valued
    run_sum = csum.where(cval > 0)
    cmax = vc.cummax() if top is None else vc.fillna(float("-inf")).clip(lower=float(top)).cummax()
    cmax = cmax.where(cval > 0)
    out = pd.DataFrame({
        "seq": rows["seq"].astype("int64").to_numpy(),
        "id": rows["id"].to_numpy(),
        "vc": rows["vc"].astype("Int32").to_numpy(),
        "running_sum": run_sum.round().astype("Int64").to_numpy(),
        "n": (pd.RangeIndex(1, len(rows) + 1) + rows_seen).astype("int64"),
        "max_vc": cmax.ffill().round().astype("Int32").to_numpy() if top is None else cmax.round().astype("Int32").to_numpy(),
        "avg_vc": (run_sum / cval.where(cval > 0)).to_numpy(),
    })
    last_total = None if int(cval.iloc[-1]) == 0 else int(round(csum.iloc[-1]))
    last_top = None if pd.isna(cmax.iloc[-1]) else int(cmax.iloc[-1])
    state.update((last_total, int(cval.iloc[-1]), rows_seen + len(rows), last_top))
    yield out


def running_levels(stream: DataFrame) -> DataFrame:
    """Per-sensor running sum, count, maximum and mean of a stream of readings, after every reading."""
    return stream.select("seq", "id", "vc").groupBy("id").applyInPandasWithState(
        _running_levels, running_levels_schema(), _levels_state_schema(), "append", GroupStateTimeout.NoTimeout)


def running_levels_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The running per-sensor aggregates over the readings read as a stream (exactly-once parquet sink)."""
    work = work_dir or run_dir(spark, "running-levels")
    src = stream_table(spark, base, "sensor_readings", max_files_per_trigger)
    q = (running_levels(src).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{work}/checkpoint").option("path", f"{work}/out")
         .trigger(availableNow=True).start())
    run_until_done(q)
    return spark.read.schema(running_levels_schema()).parquet(f"{work}/out")


# ---------------------------------------------------------------- user aggregate on a stream

def _max_state_schema() -> T.StructType:
    return T.StructType([T.StructField("max_vc", T.IntegerType())])


def _running_max(key, batches: Iterator[pd.DataFrame], state):
    """Accumulator of the highest level: kept as state, updated by each micro-batch."""
    cur = state.get[0] if state.exists else None
    for b in batches:
        vals = b["vc"].dropna()
        if len(vals):
            top = int(vals.max())
            cur = top if cur is None else max(cur, top)
    state.update((cur,))
    yield pd.DataFrame({"id": [key[0]], "max_vc": pd.Series([cur], dtype="Int32")})


def aggregate_udf_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The highest level per sensor on the readings read as a stream.

    Grouped-aggregate pandas functions do not run on streams, so the
    accumulator lives in per-sensor state; each micro-batch's updated values
    go to their own folder and the latest one per sensor is the result.
    """
    work = work_dir or run_dir(spark, "aggregate-udf")
    src = stream_table(spark, base, "sensor_readings", max_files_per_trigger).select("id", "vc")
    out_schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("max_vc", T.IntegerType())])
    agg = src.groupBy("id").applyInPandasWithState(_running_max, out_schema, _max_state_schema(), "update",
                                                   GroupStateTimeout.NoTimeout)
    q = (agg.writeStream.outputMode("update").foreachBatch(overwrite_batch(f"{work}/out"))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run_until_done(q)
    return spark.read.parquet(f"{work}/out").groupBy("id").agg(F.max_by("max_vc", "batch").alias("max_vc"))


def table_aggregate_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The two highest levels per sensor by the same table aggregate, on the readings read as a stream.

    Each micro-batch's readings are aggregated together with the rows found
    before, which lie in two folders written in turn, so that a replayed micro-batch finds its predecessor's.
    """
    work = work_dir or run_dir(spark, "table-aggregate")
    found = "id string, vc int, rank int, number long"

    def per_batch(batch: DataFrame, number: int) -> None:
        rows = batch.select("seq", "id", "vc")
        if number:
            before = spark.read.schema(found).parquet(f"{work}/top/{(number - 1) % 2}")
            rows = rows.union(before.select(F.lit(0).cast("long"), "id", "vc"))
        (table_aggregate(rows, "id", "vc", top_two).withColumn("number", F.lit(number).cast("long"))
         .write.mode("overwrite").parquet(f"{work}/top/{number % 2}"))

    run_until_done(stream_table(spark, base, "sensor_readings", max_files_per_trigger).writeStream.foreachBatch(per_batch)
                   .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    top = spark.read.schema(found).parquet(f"{work}/top/*")
    last = top.agg(F.max("number")).first()[0]
    return top.where(F.col("number") == F.lit(last)).select("id", F.col("vc").alias("value"), F.col("rank").alias("top"))
