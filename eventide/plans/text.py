"""Word-count jobs over text lines, as a batch, a running count and a stream."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.tokens import split_tokens
from eventide.sources.tables import read_table


def lines(spark: SparkSession, base: str) -> DataFrame:
    """The text lines, one row per line."""
    return read_table(spark, base, "text_lines")


def tokens(df: DataFrame, line: str = "value") -> DataFrame:
    """One row per token occurrence: the line's columns plus ``pos`` (1-based) and ``word``."""
    return df.select("*", F.posexplode(split_tokens(F.col(line))).alias("pos", "word")) \
             .withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_counts(df: DataFrame, line: str = "value") -> DataFrame:
    """Tokens counted over all lines; one definition for batch and streaming input.

    Counting aggregates partially in every task, so a very common word costs
    one row per task in the shuffle.
    """
    words = df.select(F.explode(split_tokens(F.col(line))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = r"""
WITH t AS (
  SELECT CASE WHEN strpos(value, ' ') = 0 THEN [value]
              WHEN regexp_replace(value, ' +$', '') = '' THEN []
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
  FROM text_lines)
SELECT w AS word, COUNT(*) AS count FROM (SELECT UNNEST(toks) AS w FROM t) GROUP BY w
"""


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Count every word in the text lines (split at single spaces, exact comparison)."""
    return word_counts(lines(spark, base))


# ---------------------------------------------------------------- per-task setup

def _split_with_setup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per-task transform: setup once (task identity, a compiled splitter), split
    every line, tear down at the end of the task's input."""
    import re

    from pyspark import TaskContext

    ctx = TaskContext.get()
    partition = ctx.partitionId() if ctx else -1
    attempt = ctx.attemptNumber() if ctx else 0
    splitter = re.compile(" ")  # setup: built once per task
    try:
        for pdf in batches:
            seqs, poss, words = [], [], []
            for seq, value in zip(pdf["seq"].tolist(), pdf["value"].tolist()):
                if value is None:
                    continue
                if " " not in value:
                    parts = [value]
                else:
                    parts = splitter.split(value)
                    while parts and parts[-1] == "":
                        parts.pop()
                for i, w in enumerate(parts, start=1):
                    seqs.append(seq)
                    poss.append(i)
                    words.append(w)
            yield pd.DataFrame({"seq": pd.Series(seqs, dtype="int64"), "pos": pd.Series(poss, dtype="int32"),
                                "word": pd.Series(words, dtype="object"),
                                "task_partition": pd.Series([partition] * len(seqs), dtype="int32"),
                                "task_attempt": pd.Series([attempt] * len(seqs), dtype="int32")})
    finally:
        splitter = None  # teardown: release the per-task resource


def map_with_setup_schema() -> T.StructType:
    return T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                         T.StructField("word", T.StringType()), T.StructField("task_partition", T.IntegerType()),
                         T.StructField("task_attempt", T.IntegerType())])


def map_with_setup(spark: SparkSession, base: str) -> DataFrame:
    """Split lines into words with a transform that has per-task setup, teardown and task identity."""
    return lines(spark, base).select("seq", "value").mapInPandas(_split_with_setup, map_with_setup_schema())


JOBS = {
    "word_count": word_count,
    "map_with_setup": map_with_setup,
}
