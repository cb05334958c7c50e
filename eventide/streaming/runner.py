"""Driving streaming queries and the small helpers shared by the stream jobs."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.tables import path_exists


def run_until_done(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, however long it takes.

    Only a caller that gives ``timeout_s`` gets a query that is stopped, and fails, after that time.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def overwrite_batch(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that puts each micro-batch in its own folder, rewritten on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    return write


def carried_max(spark: SparkSession, work: str, before: int | None):
    """Largest time saved by micro-batches before ``before`` (all of them when None)."""
    path = f"{work}/maxes"
    if not path_exists(spark, path):
        return None
    d = spark.read.parquet(path)
    if before is not None:
        d = d.where(F.col("batch") < before)
    return d.agg(F.max("m")).first()[0]
