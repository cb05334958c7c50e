"""Stream jobs that replay event time with late data: windows with allowed lateness and a side output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir
from eventide.sources.tables import path_exists, stream_table
from eventide.streaming.runner import carried_max, overwrite_batch, run_until_done


# ---------------------------------------------------------------- windows with allowed lateness

def late_window_stream(spark: SparkSession, stream: DataFrame, work: str, size: int, delay: int, lateness: int,
                       keys: tuple[str, ...] = ("id",), value: str = "vc") -> tuple[DataFrame, DataFrame]:
    """Tumbling windows with allowed lateness over a stream; returns (results, dropped rows).

    Per micro-batch the largest time among earlier rows ``M`` is carried
    (saved once per micro-batch) and extended by a running maximum inside the
    batch; each row is on time, accepted late or dropped (see
    ``classify_lateness``). Accepted rows go to a kept table and dropped rows
    to the side output, one folder per micro-batch. A window's first result is
    final once ``M`` reaches its end plus the disorder; each accepted late row
    gives an updated result in its own micro-batch. Windows still open when the
    input ends emit their first result then. Every folder is rewritten when a
    micro-batch is replayed. Kept rows are stored by window day, and each
    micro-batch reads back only the windows it can change.
    """
    from eventide.operators.lateness import classify_lateness, late_window_results

    keys = list(keys)

    def finals(kept: DataFrame, lo, hi, late_batch) -> DataFrame:
        res = late_window_results(kept, keys, value)
        close = F.col("window_end") + F.lit(delay)
        first = (F.col("version") == 0) & F.col("seq").isNull()
        if lo is not None:
            first = first & (close > F.lit(lo))
        if hi is not None:
            first = first & (close <= F.lit(hi))
        if late_batch is None:
            return res.where(first)
        late_rows = spark.read.parquet(f"{work}/kept/batch={late_batch}").where("lateness_class = 'late'") \
            .select(F.col("seq").alias("_ls"))
        with_late = res.join(late_rows, res["seq"] == late_rows["_ls"], "left")
        return with_late.where(first | F.col("_ls").isNotNull()).drop("_ls")

    day = 86_400_000
    wkeys = ["_day", *keys, "window_start"]

    def closing(kept_all: DataFrame, lo, hi) -> DataFrame:
        """Kept rows of windows whose first result becomes final with ``M`` in ``(lo, hi]``."""
        out = kept_all
        if lo is not None:
            out = out.where((F.col("_day") >= F.lit((lo - delay - size) // day))
                            & (F.col("window_start") > F.lit(lo - delay - size)))
        if hi is not None:
            out = out.where((F.col("_day") <= F.lit((hi - delay - size) // day))
                            & (F.col("window_start") <= F.lit(hi - delay - size)))
        return out

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        prev = carried_max(spark, work, batch_id)
        d = classify_lateness(batch, "ts", size, delay, lateness, carried_max=prev) \
            .withColumn("_day", F.floor(F.col("window_start") / F.lit(day)).cast("long"))
        accepted = d.where("lateness_class != 'dropped'")
        accepted.write.mode("overwrite").partitionBy("_day").parquet(f"{work}/kept/batch={batch_id}")
        d.where("lateness_class = 'dropped'").select(*keys, "window_start", "window_end", "seq") \
            .write.mode("overwrite").parquet(f"{work}/dropped/batch={batch_id}")
        top = batch.agg(F.max("ts")).first()[0]
        known = [x for x in (prev, top) if x is not None]
        new_max = max(known) if known else None
        spark.createDataFrame([(batch_id, new_max)], "batch long, m long").write.mode("overwrite") \
            .parquet(f"{work}/maxes/batch={batch_id}")
        # Only windows this micro-batch can change: its own rows' windows and the windows closing now.
        kept_all = spark.read.parquet(f"{work}/kept").drop("batch")
        affected = accepted.select(*wkeys).unionByName(closing(kept_all, prev, new_max).select(*wkeys)).distinct()
        kept = kept_all.join(affected, on=wkeys, how="left_semi").drop("_day")
        finals(kept, prev, new_max, batch_id).write.mode("overwrite").parquet(f"{work}/results/part=batch={batch_id}")

    q = (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    run_until_done(q)
    last = carried_max(spark, work, None)
    if path_exists(spark, f"{work}/kept"):
        kept = closing(spark.read.parquet(f"{work}/kept").drop("batch"), last, None).drop("_day")
        finals(kept, last, None, None).write.mode("overwrite").parquet(f"{work}/results/part=final")
    results = spark.read.parquet(f"{work}/results").drop("part")
    dropped = spark.read.parquet(f"{work}/dropped").drop("batch")
    return results, dropped


def late_window_with_side_output_stream(spark: SparkSession, base: str, work_dir: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """5 s windows per sensor with 2 s disorder and 3 s allowed lateness over the readings read
    as a stream; late rows update results and later rows go to the side output."""
    work = work_dir or run_dir(spark, "late-windows")
    src = stream_table(spark, base, "sensor_readings", max_files_per_trigger)
    results, dropped = late_window_stream(spark, src, work, 5000, 2000, 3000)
    side = dropped.select(F.lit("dropped").alias("kind"), "id", "window_start", "window_end",
                          F.lit(None).cast("int").alias("version"), "seq", F.lit(None).cast("long").alias("readings"),
                          F.lit(None).cast("long").alias("sum_vc"))
    main = results.select("kind", "id", "window_start", "window_end", F.col("version").cast("int"), "seq",
                          "readings", "sum_vc")
    return main.unionByName(side)


# ---------------------------------------------------------------- native watermark windows

def windowed_counts_stream(stream: DataFrame, keys: list[str], ts: str, size_ms: int, delay_ms: int,
                           value: str = "vc") -> DataFrame:
    """Tumbling windows on a stream with Spark's own watermark, in append mode.

    Event time is ``ts`` in epoch milliseconds. Each window is emitted once,
    when the watermark (largest time seen minus ``delay_ms``, advanced between
    micro-batches) passes its end; rows arriving behind the watermark for a
    closed window are dropped. Windows still open when the input ends are not
    emitted until later data moves the watermark past them.
    """
    t = F.timestamp_millis(F.col(ts))
    agg = (stream.withColumn("_t", t).withWatermark("_t", f"{delay_ms} milliseconds")
           .groupBy(*keys, F.window("_t", f"{size_ms} milliseconds").alias("_w"))
           .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col(value).cast("long")).alias("sum_vc")))
    return agg.select(*keys, F.unix_millis(F.col("_w.start")).alias("window_start"),
                      F.unix_millis(F.col("_w.end")).alias("window_end"), "readings", "sum_vc")


def sensor_window_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor in 5-second windows, closed by a watermark 2 s behind the largest time.

    Each micro-batch writes the windows it changed; counts only grow, so the
    largest one of a window is its last, also for windows still open at the end.
    """
    work = run_dir(spark, "window-counts")
    counts = windowed_counts_stream(stream_table(spark, base, "sensor_readings"), ["id"], "ts", 5000, 2000)
    run_until_done(counts.writeStream.outputMode("update").foreachBatch(overwrite_batch(f"{work}/out"))
                   .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    return (spark.read.parquet(f"{work}/out").groupBy("id", "window_start", "window_end")
            .agg(F.max("readings").alias("readings")))
