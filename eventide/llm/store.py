"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import brief_shuffles, run_dir


def bound_batches(spark: SparkSession, size: int = 16 << 20) -> None:
    """Let the session send rows to Python workers in batches of at most ``size`` bytes, since texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    The table is computed a single time, later steps start from files that
    survive the loss of any executor, and the plan stays short. The shuffle
    files behind it are removed at once. Writers hold few rows at a time, as
    texts and Python workers need the memory.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/table"
    with brief_shuffles(spark):
        df.write.option("parquet.block.size", 32 << 20).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
