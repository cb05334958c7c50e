"""File sources and sinks: text lines, delimited tables, labelled previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (column ``value``)."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder``, as a replayable stream (each file read once)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   streaming: bool = False) -> DataFrame:
    """Headerless delimited files with a declared schema (never inferred), as a batch or a stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).option("sep", sep).option("header", "false").option("mode", "PERMISSIVE").csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite") -> None:
    """Write rows as headerless delimited text (a folder of part files); nulls become empty fields."""
    df.write.mode(mode).option("sep", sep).option("header", "false").option("nullValue", "") \
        .option("emptyValue", "").csv(path)


def labelled(df: DataFrame, label: str, column: str = "label") -> DataFrame:
    """Tag every row with a label, for previews of several results side by side."""
    return df.withColumn(column, F.lit(label))


def preview(df: DataFrame, label: str | None = None, rows: int = 20) -> None:
    """Print a (labelled) preview of a batch result; streams go to the console sink instead."""
    out = labelled(df, label) if label else df
    if df.isStreaming:
        out.writeStream.format("console").outputMode("append").start()
    else:
        out.show(rows, truncate=False)
