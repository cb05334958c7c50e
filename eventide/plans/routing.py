"""Routing and relational jobs over the sensor log and its control stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import asof_route
from eventide.operators.relational import co_process, partition_by_key as by_key, routes
from eventide.sources.tables import read_table, SCHEMAS


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


CO_PROCESS_UNION_SQL = """
SELECT 'sensor' AS source, seq, CAST(vc + 1 AS VARCHAR) AS out FROM sensor_readings
UNION ALL
SELECT 'control', seq, value || '1' FROM route_controls
"""


def co_process_union(spark: SparkSession, base: str) -> DataFrame:
    """Level plus one for readings, value with '1' appended for controls, merged in one output."""
    sensors = _readings(spark, base)
    controls = read_table(spark, base, "route_controls")
    return co_process(
        sensors, controls,
        lambda d: d.select(F.lit("sensor").alias("source"), "seq", (F.col("vc") + 1).cast("string").alias("out")),
        lambda d: d.select(F.lit("control").alias("source"), "seq", F.concat(F.col("value"), F.lit("1")).alias("out")),
    )


CONTROL_ROUTING_SQL = """
WITH c AS (SELECT ts, seq, value FROM route_controls)
SELECT r.seq, r.id,
  CASE (SELECT value FROM c WHERE c.ts <= r.ts ORDER BY c.ts DESC, c.seq DESC LIMIT 1)
    WHEN '1' THEN 'route_1' WHEN '2' THEN 'route_2' ELSE 'default' END AS route
FROM sensor_readings r
"""


def control_routing(spark: SparkSession, base: str) -> DataFrame:
    """Route each reading by the latest control value in force at its time."""
    controls = read_table(spark, base, "route_controls")
    out = asof_route(_readings(spark, base).select("seq", "id", "ts"), controls, "value",
                     {"1": "route_1", "2": "route_2"}, "default")
    return out.select("seq", "id", "route")


SIDE_OUTPUT_SPLIT_SQL = """
SELECT 'main' AS output, seq, id, ts, vc FROM sensor_readings
UNION ALL
SELECT 'side', seq, id, ts, vc FROM sensor_readings WHERE vc > 5
"""


def side_output_split(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every reading to the main output, and a copy of readings above 5 to the side output.

    Both outputs are written as separate sinks (``output=main``,
    ``output=side``) from one read of the input, under ``out_dir`` (a new
    folder in the shared folder when not given); the result reads them back.
    """
    from eventide.session import run_dir
    target = out_dir or run_dir(spark, "side-output")
    write_side_outputs(routes(_readings(spark, base), [("main", None), ("side", F.col("vc") > 5)]), target)
    return spark.read.parquet(target).select("output", "seq", "id", "ts", "vc")


def write_side_outputs(df: DataFrame, out_dir: str) -> None:
    """Write the main and side outputs to separate sinks from one read of the input."""
    df.write.mode("overwrite").partitionBy("output").parquet(out_dir)


PARTITION_BY_KEY_SQL = """
SELECT seq, id, ts, vc FROM sensor_readings
"""


def partition_by_key(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Readings redistributed so that all rows of a sensor sit in one of ``partitions`` partitions,
    by default the session's shuffle partitions."""
    return by_key(_readings(spark, base), ["id"], partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))


SQL_OVER_STREAM_SQL = """
SELECT seq, id, ts, vc FROM sensor_readings WHERE id = 'sensor_1'
"""


def sql_over_stream(spark: SparkSession, base: str, streaming: bool = False) -> DataFrame:
    """SQL over the readings registered as the view ``sensor``; works on a batch or a stream."""
    from eventide.sources.tables import stream_table
    df = stream_table(spark, base, "sensor_readings") if streaming else _readings(spark, base)
    df.createOrReplaceTempView("sensor")
    return spark.sql("SELECT seq, id, ts, vc FROM sensor WHERE id = 'sensor_1'")


SENSOR_FILTER_EXPORT_SQL = """
SELECT concat_ws('|', id, CAST(ts AS VARCHAR), COALESCE(CAST(vc AS VARCHAR), '')) AS line
FROM sensor_readings WHERE id = 'sensor_1'
"""


def export_lines(df: DataFrame) -> DataFrame:
    """Readings as ``id|ts|vc`` text lines (plain decimals, null level as an empty field)."""
    return df.select(F.concat_ws("|", F.col("id"), F.col("ts").cast("string"),
                                 F.coalesce(F.col("vc").cast("string"), F.lit(""))).alias("line"))


def sensor_filter_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Readings of sensor_1 as headerless pipe-separated lines, written as text files.

    The readings are read with their declared schema (id string, ts bigint,
    vc int). The lines are written under ``out_dir`` (a new folder in the
    shared folder when not given) and read back as the result.
    """
    from eventide.session import run_dir
    df = spark.read.schema(SCHEMAS["sensor_readings"]).parquet(f"{base.rstrip('/')}/sensor_readings.parquet")
    lines = export_lines(df.where(F.col("id") == "sensor_1"))
    target = out_dir or run_dir(spark, "sensor-export")
    lines.write.mode("overwrite").text(target)
    return spark.read.text(target).withColumnRenamed("value", "line")


JOBS = {
    "co_process_union": co_process_union,
    "control_routing": control_routing,
    "side_output_split": side_output_split,
    "partition_by_key": partition_by_key,
    "sql_over_stream": sql_over_stream,
    "sensor_filter_export": sensor_filter_export,
}
