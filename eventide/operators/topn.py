"""Running top-n: after every row, the key's ``n`` largest values so far.

The per-row list depends on every earlier row of the key, and merging two
top-n lists is associative, so the key's rows are cut into arrival buckets:
each bucket's own top-n is computed natively (``row_number`` limited to n,
which Spark trims before the shuffle), the lists of earlier buckets are folded
per key over a table of at most one row per bucket, and each bucket is then
scanned on its own starting from that carried-in list.

Both scans are sorted scans: rows are hash-partitioned by their group,
sorted within each partition and passed through ``mapInPandas``, so one
Python call handles many groups and no group is split.
"""

from __future__ import annotations

import heapq
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ordered import Pieces, ns_join, plan_prefix

_B = "_bucket"


def _carry_scan(keys: Sequence[str], n: int):
    """Over the bucket table sorted by (keys, bucket): the fold of earlier buckets' lists."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: list = []
        last_key = None
        for pdf in batches:
            if pdf.empty:
                continue
            carried = []
            for row in zip(*[pdf[k].tolist() for k in keys], pdf["_top"].tolist()):
                key, top = tuple(row[:-1]), row[-1]
                if key != last_key:
                    acc, last_key = [], key
                carried.append(list(acc))
                acc = heapq.nlargest(n, [*acc, *[int(x) for x in top]])
            out = pdf[[*keys, _B]].copy()
            out["_carry"] = carried
            yield out
    return scan


def _row_scan(keys: Sequence[str], value: str, name: str, n: int, out_cols: Sequence[str]):
    """Over rows sorted by (keys, bucket, order): the running top-n seeded by the carried list."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: list = []
        last = None
        for pdf in batches:
            if pdf.empty:
                continue
            tops = []
            group_cols = [*keys, _B]
            for row in zip(*[pdf[c].tolist() for c in group_cols], pdf[value].tolist(), pdf["_carry"].tolist()):
                group, v, carry = tuple(row[:-2]), row[-2], row[-1]
                if group != last:
                    acc = [int(x) for x in carry] if carry is not None else []
                    last = group
                if v is not None and not pd.isna(v):
                    if len(acc) < n:
                        acc = sorted([*acc, int(v)], reverse=True)
                    elif v > acc[-1]:
                        acc = sorted([*acc[:-1], int(v)], reverse=True)
                tops.append(list(acc))
            out = pdf[list(out_cols)].copy()
            out[name] = tops
            yield out
    return scan


def running_top_n(df: DataFrame, keys: Sequence[str], value: str, n: int = 3, name: str = "top_n",
                  order: str = "seq", pieces: Pieces | None = None) -> DataFrame:
    """Add ``name``: the ``n`` largest non-null values of the key so far, descending, duplicates kept."""
    keys = list(keys)
    if pieces is None:
        pieces = plan_prefix(df, order)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    d = df.withColumn(_B, pieces.column(order))
    vtype = d.schema[value].dataType
    wtop = Window.partitionBy(*keys, _B).orderBy(F.col(value).desc())
    tops = (d.where(F.col(value).isNotNull()).withColumn("_r", F.row_number().over(wtop)).where(F.col("_r") <= n)
            .groupBy(*keys, _B).agg(F.collect_list(value).alias("_top")))
    buckets = ns_join(d.select(*keys, _B).distinct(), tops, keys + [_B], how="left") \
        .withColumn("_top", F.coalesce(F.col("_top"), F.array().cast(T.ArrayType(vtype))))
    arr = T.ArrayType(T.IntegerType())
    key_fields = [d.schema[k] for k in keys]
    carry_schema = T.StructType([*key_fields, T.StructField(_B, T.LongType()), T.StructField("_carry", arr)])
    carried = (buckets.repartition(parts, *keys).sortWithinPartitions(*keys, _B)
               .mapInPandas(_carry_scan(keys, n), carry_schema))
    joined = ns_join(d, carried, keys + [_B]).repartition(parts, *keys, _B).sortWithinPartitions(*keys, _B, order)
    out_cols = [c for c in df.columns]
    out_schema = T.StructType([df.schema[c] for c in out_cols] + [T.StructField(name, arr)])
    return joined.mapInPandas(_row_scan(keys, value, name, n, out_cols), out_schema)
