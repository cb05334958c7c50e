"""Row-wise and partitioning operators: projections, unions, routes and redistribution."""

from __future__ import annotations

from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = None
    for d in frames:
        out = d if out is None else out.unionByName(d)
    if out is None:
        raise ValueError("nothing to union")
    return out


def co_process(left: DataFrame, right: DataFrame, on_left: Callable[[DataFrame], DataFrame],
               on_right: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a different function to each of two differently shaped inputs and merge
    the results, which must share one shape."""
    return on_left(left).unionByName(on_right(right))


def routes(df: DataFrame, rules: Sequence[tuple[str, Column | None]], tag: str = "output") -> DataFrame:
    """Copy each row to every route whose condition holds (``None`` means every row).

    The result carries the route name in ``tag``; one ``where`` per route gives
    the separate outputs, and all routes come from one read of the input.
    """
    names = [F.lit(name) if cond is None else F.when(cond, F.lit(name)) for name, cond in rules]
    return df.select(F.explode(F.array_compact(F.array(*names))).alias(tag), *df.columns)


def partition_by_key(df: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """Hash-partition so that all rows of a key sit in one of ``partitions`` partitions."""
    return df.repartition(partitions, *keys)


def rebalance(df: DataFrame, partitions: int, scatter_on: str | None = None) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions without changing them.

    By default rows are numbered across all input partitions and dealt out by
    number, so that sizes differ by at most one row; this counts the input
    first, which has to give the same rows again. With ``scatter_on``, rows go to the
    partition given by a hash of that column.
    """
    if scatter_on is not None:
        return df.repartition(partitions, F.xxhash64(F.col(scatter_on)))
    counts = df.select(F.spark_partition_id().alias("_part")).groupBy("_part").count().collect()
    before, starts = 0, []
    for r in sorted(counts, key=lambda r: r["_part"]):
        starts += [F.lit(r["_part"]), F.lit(before % partitions)]
        before += r["count"]
    if not starts:
        return df.repartition(partitions)
    # The lower 33 bits of the id count the rows of one input partition.
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    place = F.pmod(row + F.element_at(F.create_map(*starts), F.spark_partition_id()), F.lit(partitions)).cast("int")
    return df.withColumn("_place", place).repartitionById(partitions, F.col("_place")).drop("_place")
