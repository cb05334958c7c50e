"""Analytic windows over event time on a stream: a row's figures are delivered once no row can come that changes them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import watermark_prefix
from eventide.operators.ordered import prefix_aggregate, with_next
from eventide.plans.sensors import SQL_OVER_SUM_SQL
from eventide.session import run_dir
from eventide.sources.tables import SCHEMAS, path_exists, stream_table
from eventide.streaming.runner import carried_max, run_until_done


def over_stream(spark: SparkSession, stream: DataFrame, work: str, time: str, delay: int,
                window: Callable[[DataFrame], DataFrame], carry: Callable[[DataFrame, int], DataFrame],
                ended: bool = True) -> DataFrame:
    """Apply ``window``, whose figures depend on rows at or before a row's ``time``, to a stream.

    Rows count in order of ``seq``; one that comes ``delay`` or more behind the
    largest time before it is dropped. The others wait until the largest time
    is ``delay`` ahead of them and are then delivered with their figures, once.
    ``carry(rows, until)`` says what later rows need of delivered ones: the
    last minutes of them, or a sum per key. Each micro-batch thus reads what waits and
    what was carried on, never the history. Both lie in two folders written in
    turn, so a replayed micro-batch finds its predecessor's. With ``ended`` the log is complete, and
    the returned rows include those that still wait.
    """
    def limit(number: int | None) -> int | None:
        top = carried_max(spark, work, number)
        return None if top is None else top - delay

    def per_batch(batch: DataFrame, number: int) -> None:
        done = limit(number)
        top = F.greatest("_m", F.lit(done).cast("long") + delay)  # ignores nulls
        rows = watermark_prefix(batch, time, "_m").withColumn("_m", top)
        rows = rows.where(F.col("_m").isNull() | (F.col(time) > F.col("_m") - delay)).drop("_m")
        if number:
            before = spark.read.parquet(f"{work}/rows/{(number - 1) % 2}")
            if done is not None:
                before = before.where(F.col(time) > done).unionByName(carry(before.where(F.col(time) <= done), done))
            rows = rows.unionByName(before)
        rows.write.mode("overwrite").parquet(f"{work}/rows/{number % 2}")
        (batch.agg(F.greatest(F.max(time), F.lit(done).cast("long") + delay).alias("m"))
         .write.mode("overwrite").parquet(f"{work}/maxes/batch={number}"))
        found = window(spark.read.parquet(f"{work}/rows/{number % 2}"))
        ready = F.col(time) <= F.lit(limit(number + 1)).cast("long")
        found.where(ready if done is None else ready & (F.col(time) > done)) \
            .write.mode("overwrite").parquet(f"{work}/out/batch={number}")

    run_until_done(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{work}/checkpoint")
                   .trigger(availableNow=True).start())
    if not path_exists(spark, f"{work}/out"):
        return window(spark.createDataFrame([], stream.schema))
    out, done = spark.read.parquet(f"{work}/out").drop("batch"), limit(None)
    if not ended or done is None:
        return out
    last = spark.read.parquet(f"{work}/maxes").agg(F.max("batch")).first()[0]
    waiting = window(spark.read.parquet(f"{work}/rows/{last % 2}")).where(F.col(time) > done)
    return out.unionByName(waiting)


# ---------------------------------------------------------------- sums up to each reading

def levels_so_far(rows: DataFrame) -> DataFrame:
    """Add the sum and number of levels of the sensor up to each row's second, from the columns ``total`` and ``n``."""
    seconds = rows.groupBy("id", "t").agg(F.sum("total").alias("_s"), F.sum("n").alias("_n"))
    sums = prefix_aggregate(seconds, ["id"], [("sum_vc", "sum", F.col("_s")), ("count_vc", "sum", F.col("_n"))], order="t")
    return rows.join(sums.select("id", "t", "sum_vc", "count_vc"), ["id", "t"])


def one_total(rows: DataFrame, until: int) -> DataFrame:
    """All rows of each sensor as a single one that carries their sum and number."""
    sums = rows.groupBy("id").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).withColumn("t", F.lit(until).cast("long"))
    return sums.select(*[F.col(f.name) if f.name in sums.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in rows.schema])


def over_sum_stream(spark: SparkSession, base: str, work_dir: str | None = None, max_files_per_trigger: int | None = None,
                    ended: bool = True) -> DataFrame:
    """Sum and number of each sensor's levels up to every reading, on the readings read as a stream.

    Event time is cut to seconds; readings 5 s or more behind the largest time before them are dropped.
    """
    work = work_dir or run_dir(spark, "over-sum")
    readings = stream_table(spark, base, "sensor_readings", max_files_per_trigger).select(
        "seq", "id", "ts", "vc", F.expr("ts div 1000").alias("t"), F.col("vc").cast("long").alias("total"),
        F.col("vc").isNotNull().cast("long").alias("n"))
    return over_stream(spark, readings, work, "t", 5, levels_so_far, one_total, ended).select(
        "seq", "id", "ts", "vc", "sum_vc", "count_vc")


# ---------------------------------------------------------------- risk of login attempts

RECENT = 600


def recent_attempts(attempts: DataFrame, within: int = RECENT) -> DataFrame:
    """Add each attempt's ``attempts``, ``failures`` and different ``ips`` of its user over the last ``within`` seconds.

    Every attempt raises its user's figures at its time and lowers them once it
    is too old; an address does so from each use to its next. The figures are then running sums of
    these changes, which also spread over tasks where one user makes most attempts.
    """
    user = ["user_id", "ts"]
    failed = (F.col("event_type") == "fail").cast("long")
    seconds = attempts.groupBy(*user).agg(F.count("*").alias("a"), F.sum(failed).alias("f")).withColumn("i", F.lit(0).cast("long"))
    uses = attempts.where("ip is not null").groupBy("user_id", "ip", "ts").agg(F.min("seq").alias("seq"))
    uses = with_next(uses, ["user_id", "ip"], [])
    gone = F.col("ts") + within + 1
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    changes = (seconds.unionByName(seconds.select("user_id", gone.alias("ts"), (-F.col("a")).alias("a"), (-F.col("f")).alias("f"), "i"))
               .union(uses.select(*user, none, none, one))
               .union(uses.select("user_id", F.least(gone, "next1.ts"), none, none, -one)))
    steps = changes.groupBy(*user).agg(*[F.sum(c).alias(c) for c in "afi"])
    figures = prefix_aggregate(steps, ["user_id"], [("attempts", "sum", F.col("a")), ("failures", "sum", F.col("f")),
                                                    ("ips", "sum", F.col("i"))], order="ts")
    return attempts.join(figures.select(*user, "attempts", "failures", "ips"), user)


LOGIN_RISK_STREAM_SQL = """
WITH m AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM login_events),
k AS (SELECT * FROM m WHERE m IS NULL OR ts > m - 3)
SELECT a.seq, a.user_id, a.ts, COUNT(*) AS attempts, COUNT(*) FILTER (b.event_type = 'fail') AS failures,
       COUNT(DISTINCT b.ip) AS ips
FROM k a JOIN k b ON b.user_id = a.user_id AND b.ts BETWEEN a.ts - 600 AND a.ts GROUP BY a.seq, a.user_id, a.ts
"""


def login_risk_stream(spark: SparkSession, base: str, work_dir: str | None = None, max_files_per_trigger: int | None = None,
                      ended: bool = True) -> DataFrame:
    """For each login attempt on a stream: its user's attempts, failures and addresses over the last ten minutes.

    Attempts 3 s or more behind the largest time before them are dropped.
    """
    work = work_dir or run_dir(spark, "login-risk")
    logins = stream_table(spark, base, "login_events", max_files_per_trigger).select(*SCHEMAS["login_events"].names)
    last_minutes = lambda rows, until: rows.where(F.col("ts") > until - RECENT)
    return over_stream(spark, logins, work, "ts", 3, recent_attempts, last_minutes, ended).select(
        "seq", "user_id", "ts", "attempts", "failures", "ips")


# The stream form states the same result as the SQL job over the declared table.
OVER_SUM_STREAM_SQL = SQL_OVER_SUM_SQL
