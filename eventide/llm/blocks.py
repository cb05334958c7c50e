"""Blocks of vectors that stay in memory while other vectors stream past them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 256  # visitors compared with a block at a time


def usable(vector: str) -> Column:
    """Whether an array column is there and holds neither nulls nor values that are not finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Arrays of a column as rows in double precision; shorter ones are padded with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def pack(matrix: np.ndarray) -> list[bytes]:
    """Each row as bytes, which cross to and from Python at little cost."""
    data, step = np.ascontiguousarray(matrix).tobytes(), matrix.shape[1] * matrix.itemsize
    return [data[i:i + step] for i in range(0, len(data), step)]


def unpack(column: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(-1, width)


def meet(rows: DataFrame, prepare: Callable[[pd.DataFrame], Any], compare: Callable[[Any, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Let the visitors of each ``block`` pass its members, marked by ``member``.

    The members of a block must fit into memory and are prepared once; its
    visitors, of any number, are compared a few at a time.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, members, held = None, [], None
        for batch in batches:
            for name, part in batch.groupby("block", sort=False):
                if name != block:
                    block, members, held = name, [], None
                own = part["member"].to_numpy()
                if own.any():
                    members.append(part[own])
                part = part[~own]
                if len(part) and members:
                    held = prepare(pd.concat(members)) if held is None else held
                    for at in range(0, len(part), CHUNK):
                        yield compare(held, part.iloc[at:at + CHUNK])

    return rows.repartition("block").sortWithinPartitions("block", F.desc("member")).mapInPandas(run, schema)
