"""Connected components of a large graph by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import brief_shuffles, run_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``edges`` holds pairs of long ids in any direction, with repeats allowed.
    Pairs with a null and links of a node to itself are ignored. Returns
    ``node, root`` for each node whose root is another node; a node that is
    absent is its own root.

    Each round hangs the neighbours of a node under the smallest one, first
    those above the node, then those below it, so that paths shrink to stars
    in a logarithmic number of rounds. Minima are combined before the shuffle
    and joined back, so a hub's neighbours never meet in one place. Every round
    is written to the shared folder, from which a lost executor's part is read again.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "links")

    def written(pairs: DataFrame, number: int) -> DataFrame:
        with brief_shuffles(spark):
            pairs.distinct().write.parquet(f"{folder}/{number}")
        return spark.read.schema(pairs.schema).parquet(f"{folder}/{number}")

    number = 0
    stars = written(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")), number)
    mark = _mark(stars)
    while mark[0]:
        both = stars.union(stars.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        above = (both.where("root > node").join(low, "node")
                 .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        low = above.groupBy("node").agg(F.min("root").alias("low"))
        below = above.join(low, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        number += 1
        stars = written(below.union(low), number)
        before, mark = mark, _mark(stars)
        if mark == before:
            break
    return stars


def _mark(pairs: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
