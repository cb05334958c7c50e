"""SQL jobs: declared tables with computed columns and watermarks, and queries over views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_millis_to_seconds_timestamp
from eventide.operators.lateness import watermark_prefix


def declare_sensor_table(spark: SparkSession, df: DataFrame, name: str = "sensor_decl",
                         delay_seconds: int = 5) -> str:
    """Register the readings as a view with computed event time ``t`` (``ts div 1000`` seconds)
    and its watermark ``delay_seconds`` behind the largest ``t`` seen.

    On a stream the watermark is Spark's own (``withWatermark``). On a batch
    the view also carries ``watermark``, the epoch second that the watermark had
    reached when the row arrived, replayed along ``seq`` (null for the first row).
    """
    d = df.withColumn("t", epoch_millis_to_seconds_timestamp(F.col("ts")))
    if d.isStreaming:
        d = d.withWatermark("t", f"{delay_seconds} seconds")
    else:
        secs = F.unix_seconds(F.col("t"))
        d = watermark_prefix(d.withColumn("_ts_s", secs), "_ts_s", "_m")
        d = d.withColumn("watermark", F.col("_m") - F.lit(delay_seconds))
        d = d.drop("_m", "_ts_s")
    d.createOrReplaceTempView(name)
    return name


def window_sum_query(view: str, size: str, slide: str | None = None, streaming: bool = False) -> str:
    """Per sensor and window of ``size``, the sum of levels, in Spark SQL; with ``slide`` windows overlap.

    On a stream the declared watermark drops late rows by itself; on a batch
    each window leaves out the rows that arrived once the watermark had passed its end.
    """
    late = "" if streaming else "WHERE watermark IS NULL OR watermark < unix_seconds(w.end)"
    columns = "id, vc" if streaming else "id, vc, watermark"
    return f"""
        SELECT id, w.start AS w_start, w.end AS w_end, CAST(SUM(vc) AS BIGINT) AS sum_vc
        FROM (SELECT {columns}, window(t, '{size}', '{slide or size}') AS w FROM {view})
        {late}
        GROUP BY id, w
    """
