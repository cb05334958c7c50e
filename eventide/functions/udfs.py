"""User-defined functions: scalar, table (lateral) and aggregate.

Built-in expressions are preferred in the library's own jobs; these show how a
user's function plugs in. All are vectorised through Arrow: a scalar
``pandas_udf``, an Arrow-backed Python UDTF and a grouped-aggregate
``pandas_udf`` applied in two levels so that no single group is unbounded.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

from eventide.operators.ordered import plan_prefix


@pandas_udf(T.IntegerType())
def code_point_length(s: pd.Series) -> pd.Series:
    """Number of Unicode code points of each string (not UTF-16 units or bytes)."""
    return s.str.len().astype("Int32")


def register_scalar(spark: SparkSession, name: str = "id_length") -> None:
    """Register ``code_point_length`` under ``name`` for SQL."""
    spark.udf.register(name, code_point_length)


class SplitId:
    """Cut an id at every underscore; emit (first piece, second piece as int).

    Emits nothing when the second piece is missing or not an integer.
    """

    def eval(self, ident: str) -> Iterator[tuple[str, int]]:
        if ident is None:
            return
        parts = ident.split("_")
        if len(parts) < 2:
            return
        second = parts[1]
        digits = second[1:] if second[:1] in "+-" and len(second) > 1 else second
        if not digits.isascii() or not digits.isdigit():
            return
        value = int(second)
        if -(2**31) <= value < 2**31:
            yield parts[0], value


def split_id_function():
    """``SplitId`` as an Arrow-backed table function."""
    return udtf(SplitId, returnType="word string, num int", useArrow=True)


def register_table_function(spark: SparkSession, name: str = "split_id") -> None:
    """Register ``SplitId`` (Python, Arrow-backed) for SQL under ``name``."""
    spark.udtf.register(name, split_id_function())


def register_sql_table_function(spark: SparkSession, name: str = "split_id_sql") -> None:
    """Register the same id splitter as a SQL table function under ``name``.

    Its body is a SQL query, so it runs inside the JVM with generated code;
    Catalyst evaluates it once per distinct argument and joins the rows back.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(ident STRING)
        RETURNS TABLE (word STRING, num INT)
        RETURN SELECT get(split(ident, '_'), 0) AS word, try_cast(get(split(ident, '_'), 1) AS INT) AS num
        WHERE get(split(ident, '_'), 1) RLIKE '^[+-]?[0-9]+\\\\z'
          AND try_cast(get(split(ident, '_'), 1) AS INT) IS NOT NULL
    """)


@pandas_udf(T.IntegerType())
def max_level(v: pd.Series) -> int | None:
    """Largest non-null value of a group, or null when there is none."""
    m = v.dropna()
    return None if m.empty else int(m.max())


def two_level_aggregate(df: DataFrame, key: str, value: str, fn, name: str, order: str = "seq") -> DataFrame:
    """Apply a grouped-aggregate pandas function that can merge its own results.

    A grouped-aggregate pandas function receives a whole group at once and has
    no partial step, so it is first applied per (key, arrival bucket), whose
    size is bounded, and then once more over the partial results of each key.
    ``fn`` must give the same result on partial results as on the rows (true for
    max, min and other idempotent merges).
    """
    pieces = plan_prefix(df, order)
    part = df.withColumn("_b", pieces.column(order)).groupBy(key, "_b").agg(fn(F.col(value)).alias("_p"))
    return part.groupBy(key).agg(fn(F.col("_p")).alias(name))


def top_two(rows: pd.DataFrame) -> pd.DataFrame:
    """Table-aggregate function: the two largest values of a group as (value, rank) rows.

    Equal values take both ranks; a group with one value gives one row. Its
    input and output have the same shape (key, ``vc``), so it can be applied to
    its own partial results.
    """
    vals = rows["vc"].dropna().astype("int64").nlargest(2)
    out = pd.DataFrame({"vc": vals.to_numpy()})
    for k in [c for c in rows.columns if c not in ("vc",)]:
        out.insert(0, k, rows[k].iloc[0] if len(rows) else None)
    return out


def table_aggregate(df: DataFrame, key: str, value: str, fn, order: str = "seq") -> DataFrame:
    """Apply a table-aggregate pandas function per key in two levels.

    The function runs per (key, arrival bucket), whose size is bounded, and
    then once per key over the partial rows; ``fn`` must give the same rows on
    its own partial results as on the input (true for top-n). Ranks are
    attached natively afterwards.
    """
    from pyspark.sql import Window

    pieces = plan_prefix(df, order)
    d = df.select(key, value, pieces.column(order).alias("_b"))
    part_schema = T.StructType([df.schema[key], df.schema[value]])
    partial = d.groupBy(key, "_b").applyInPandas(lambda g: fn(g.drop(columns=["_b"])), part_schema)
    final = partial.groupBy(key).applyInPandas(fn, part_schema)
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return final.withColumn("rank", F.row_number().over(w).cast("int"))


class TopTwo:
    """The two largest values of a partition, for SQL: ``top_two(TABLE(rows) PARTITION BY ...)``.

    Takes rows whose first two columns are a key and a value and keeps two
    values at a time, however many rows come. Partial results can be
    aggregated once more.
    """

    def __init__(self):
        self.key, self.best = None, []

    def eval(self, row: T.Row) -> None:
        if row[1] is not None:
            self.key, self.best = row[0], sorted([*self.best, row[1]], reverse=True)[:2]

    def terminate(self) -> Iterator[tuple[str, int, int]]:
        for place, value in enumerate(self.best, 1):
            yield self.key, value, place


def register_table_aggregate(spark: SparkSession, name: str = "top_two") -> None:
    """Register ``TopTwo`` for SQL under ``name``."""
    spark.udtf.register(name, udtf(TopTwo, returnType="id string, value int, top int"))
