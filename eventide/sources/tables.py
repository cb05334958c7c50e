"""Declared schemas of the event logs and readers that apply them.

Schemas are fixed before a job runs and never inferred from data. Every log
carries ``seq``, its arrival offset, because results such as "the previous
reading" depend on arrival order, which a DataFrame does not keep.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.session import ship_package

# Event-time units of each log's ``ts`` column.
SECONDS = "s"
MILLIS = "ms"

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "ad_clicks": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "marketing_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "login_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "order_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "receipts": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
    ]),
    "route_controls": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "log_lines": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
}

TS_UNIT = {
    "user_behavior": SECONDS,
    "ad_clicks": SECONDS,
    "marketing_events": MILLIS,
    "login_events": SECONDS,
    "order_events": SECONDS,
    "receipts": SECONDS,
    "sensor_readings": MILLIS,
    "route_controls": MILLIS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one log from ``base`` with its declared schema (columns pruned lazily)."""
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one log as an append-only stream with its declared schema.

    ``base`` may hold the log as one parquet file or as a folder of files that
    keep landing; each new file is picked up once.
    """
    ship_package(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A single landed file: watch its folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``, or None without JVM access."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath
    except Exception:
        return None


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    found = _hadoop_fs(spark, path)
    if found is None:
        return os.path.isdir(path.replace("file:", ""))
    fs, hpath = found
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    found = _hadoop_fs(spark, path)
    if found is None:
        return os.path.exists(path.replace("file:", ""))
    fs, hpath = found
    return fs.exists(hpath)
