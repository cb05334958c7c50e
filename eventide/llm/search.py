"""Exact top-k search by inner product over a pivot-distance index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.store import saved

RINGS = 64
SALTS = 1 << 24


class PivotIndex:
    """Pivots, and the cells (pivot, ring of distance) that hold the vectors.

    Inner products turn into distances by one more coordinate that lifts each
    vector to the greatest length ``top``; queries have 0 there. Then the
    nearest vectors are those with the greatest inner product.
    """

    def __init__(self, pivots: np.ndarray, top: float):
        self.top = top
        self.pivots = self.lift(pivots)
        self.cells = np.empty(0, np.int64)
        self.low = self.high = self.blocks = self.cells

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.top ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        square = (lifted ** 2).sum(axis=1)[:, None] + (self.pivots ** 2).sum(axis=1) - 2 * lifted @ self.pivots.T
        return np.sqrt(np.maximum(square, 0))

    def place(self, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell and pivot distance of each vector."""
        far = self.distances(lifted)
        near = far.argmin(axis=1)
        r = far[np.arange(len(far)), near]
        return near * (RINGS + 1) + np.minimum(r * RINGS / (2 * self.top + 1e-9), RINGS).astype(np.int64), r

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Least possible distance from each query to each cell, by the triangle inequality."""
        far = self.distances(np.hstack([queries, np.zeros((len(queries), 1))]))[:, self.cells // (RINGS + 1)]
        return np.maximum(0, np.maximum(far - self.high, self.low - far))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 32) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query.

    Both frames have ``vec_id`` (long) and ``vector`` (array of whole
    numbers). Rows with a null id or vector take no part, shorter vectors are
    padded with zeros, and a query's own id is no candidate. Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query
    with fewer candidates gets all of them. Rows that repeat an id count once
    for each different vector.

    Vectors are keyed by their nearest of ``pivots`` vectors and the distance
    to it. A query first meets its nearest cells, whose k-th best score limits
    how far its rings need to grow; cells beyond that bound are never read for
    it. Cells are cut into blocks of bounded size, and queries stream past each
    block, so neither side is ever held whole. Scores are exact while they stay below 2^53.
    """
    spark = vectors.sparkSession
    valid = "vec_id is not null and vector is not null"
    base, asked = (d.select("vec_id", "vector").where(valid).distinct() for d in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    facts = base.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    total, width, top = facts[0], facts[1] or 1, float(np.sqrt(facts[2] or 0.0))
    width = max(width, asked.agg(F.max(F.size("vector"))).first()[0] or 1)
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    schema = "query_id long, rank int, vec_id long, score long"
    if not total:
        return spark.createDataFrame([], schema)
    index = PivotIndex(_matrix(sample["vector"], width), top)

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell, r = index.place(index.lift(_matrix(batch["vector"], width))) if len(batch) else ([], [])
            yield batch.assign(cell=cell, r=r)

    keyed = saved(base.mapInPandas(key, "vec_id long, vector array<long>, cell long, r double"), "keyed-vectors")
    cells = keyed.groupBy("cell").agg(F.count("*").alias("n"), F.min("r").alias("low"), F.max("r").alias("high")).toPandas()
    block_rows = int(np.clip(total // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))), 256, 8192))
    index.cells, index.low, index.high = (cells[c].to_numpy() for c in ("cell", "low", "high"))
    index.blocks = -(-cells["n"].to_numpy() // block_rows)
    blocks = F.create_map(*[F.lit(int(x)) for pair in zip(index.cells, index.blocks) for x in pair])
    stored = keyed.select((F.col("cell") * SALTS + F.pmod(F.xxhash64("vec_id", "vector"), F.element_at(blocks, F.col("cell"))))
                          .alias("block"), F.lit(None).cast("double").alias("least"), "vec_id", "vector")

    def visit(first: bool):
        """Send each query to the blocks it has to see: at first the nearest cells with ``k`` vectors, then all within its bound."""
        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in (b.iloc[i:i + 500] for b in batches for i in range(0, len(b), 500)):
                q = _matrix(batch["vector"], width)
                bound = index.bounds(q)
                if first:
                    order = bound.argsort(axis=1, kind="stable")
                    held = np.cumsum(index.blocks[order] * 0 + cells["n"].to_numpy()[order], axis=1)
                    wanted = np.zeros(bound.shape, bool)
                    np.put_along_axis(wanted, order, np.c_[np.zeros(len(q)), held[:, :-1]] <= k, axis=1)
                else:
                    reach = (q ** 2).sum(axis=1) + top ** 2 - 2 * batch["least"].fillna(-np.inf).to_numpy()
                    wanted = bound <= np.sqrt(np.maximum(reach, 0))[:, None] * (1 + 1e-9) + 1e-3
                row, cell = np.nonzero(wanted)
                n = index.blocks[cell]
                row, cell = np.repeat(row, n), np.repeat(cell, n)
                salt = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                out = batch.iloc[row][["vec_id", "vector"]].reset_index(drop=True)
                out.insert(0, "block", index.cells[cell] * SALTS + salt)
                out.insert(1, "least", batch["least"].fillna(-np.inf).to_numpy()[row])
                yield out
        return send

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Score queries against the block before them; in each block its vectors come first."""
        block, ids, held = None, np.empty(0, np.int64), np.empty((0, width))
        for batch in batches:
            for name, rows in batch.groupby("block", sort=False):
                if name != block:
                    block, ids, held = name, ids[:0], held[:0]
                new = rows["least"].isna()
                if new.any():
                    ids = np.concatenate([ids, rows.loc[new, "vec_id"].to_numpy()])
                    held = np.concatenate([held, _matrix(rows.loc[new, "vector"], width)])
                rows = rows[~new]
                for at in range(0, len(rows) if len(ids) else 0, 256):
                    yield _best(rows.iloc[at:at + 256], ids, held, k, width)

    def search(asked: DataFrame, first: bool) -> DataFrame:
        sent = asked.mapInPandas(visit(first), "block long, least double, vec_id long, vector array<long>")
        found = (stored.union(sent).repartition("block").sortWithinPartitions("block", F.col("least").asc_nulls_first())
                 .mapInPandas(meet, "query_id long, vec_id long, score long"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = search(asked.withColumn("least", F.lit(None).cast("double")), True)
    limits = near.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    asked = saved(asked.join(limits, asked["vec_id"] == limits["query_id"], "left").select("vec_id", "vector", "least"), "bounded-queries")
    return search(asked, False).select("query_id", "rank", "vec_id", "score")


def _best(queries: pd.DataFrame, ids: np.ndarray, held: np.ndarray, k: int, width: int) -> pd.DataFrame:
    """At most ``k`` results of each query from one block, and none under the score it has already."""
    names = queries["vec_id"].to_numpy()
    scores = _matrix(queries["vector"], width) @ held.T
    scores[names[:, None] == ids] = -np.inf
    take = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :k]
    best = np.take_along_axis(scores, take, axis=1)
    row, col = np.nonzero((best >= queries["least"].to_numpy()[:, None]) & np.isfinite(best))
    return pd.DataFrame({"query_id": names[row], "vec_id": ids[take[row, col]], "score": best[row, col].astype(np.int64)})
