"""Near-duplicate vectors by an exact range join in a metric space cut up by pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.blocks import CHUNK, as_matrix, pack, unpack, usable
from eventide.llm.skew import look_up
from eventide.llm.store import saved
from eventide.operators.components import connected_components

SLACK = 1e-6  # distances are rounded; bounds give way by so much
LEAST_BLOCK, MOST_BLOCK = 2048, 32_768  # rows of a block
BLOCK_BYTES = 8 << 20  # of a block's vectors at most
MOST_PIVOTS = 1024
VISITORS = 1 << 17  # that pass a block in one task
LINKS = "node long, code long, links long, other long"


class Cells:
    """Unit vectors dealt to their nearest pivot, those within half the radius of it apart from the others.

    Any two vectors of such an inner cell are within the radius, so its links
    need no comparison. ``low`` and ``high`` are the least and greatest
    distance of a cell's vectors to their pivot.
    """

    def __init__(self, pivots: np.ndarray, radius: float):
        self.pivots, self.radius = pivots, radius

    def distances(self, units: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * units @ self.pivots.T, 0))

    def place(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell of each vector and its distance to the pivot."""
        far = self.distances(units)
        near = far.argmin(axis=1)
        r = far[np.arange(len(far)), near]
        return 2 * near + (r > self.radius / 2 - SLACK), r

    def describe(self, table: pd.DataFrame, block_rows: int) -> None:
        self.names, self.low, self.high = (table[c].to_numpy() for c in ("cell", "low", "high"))
        self.copies, self.first = table["copies"].to_numpy(), table["first"].to_numpy()
        self.blocks = -(-table["n"].to_numpy() // block_rows)
        self.start = np.cumsum(self.blocks) - self.blocks

    def reach(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and cell: whether all of the cell is linked to it, and whether some of it may be."""
        far = self.distances(units)[:, self.names // 2]
        whole = (self.names % 2 == 0) & (far + self.high <= self.radius - SLACK)
        return whole, ~whole & (np.maximum(far - self.high, self.low - far) <= self.radius + SLACK)


def _compare(held: tuple, units: np.ndarray, node: np.ndarray, code: np.ndarray, cosine: float) -> list[tuple]:
    """Links of each visitor with a block's members, and enough of them by name to connect all that are linked."""
    members, names, codes, copies, group = held
    near = units @ members.T >= cosine
    near &= (node[:, None] != names) | (code[:, None] != codes)
    found = []
    for i in np.flatnonzero(near.any(axis=1)):
        linked = np.flatnonzero(near[i])
        first, *others = np.unique(group[linked]).tolist()
        found.append((node[i], code[i], int(copies[linked].sum()), names[first]))
        if others:  # this visitor joins groups of members that were apart so far
            group[np.isin(group, others)] = first
            found += [(names[x], 0, 0, names[first]) for x in others]
    return found


def linked_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine``, which must be positive, and group them.

    Reads ``vec_id`` and ``vector``, an array of numbers; shorter ones are
    padded with zeros. Returns one row per input row: ``vec_id``, ``n_links``
    (other rows linked directly), ``component_id`` (the smallest id reachable
    by links, its own included) and ``kept``, true where that is its own id.
    Vectors that are null, empty, all zeros or hold a null or a value that is
    not finite link with nothing, nor do rows without an id. Rows that repeat an id are linked to each other's groups.

    Equal vectors are one point with a number of copies. Points go to the
    nearest of some sampled pivots; one visits every cell that may hold a link
    by the triangle inequality. Cells are cut into blocks of bounded size, and
    any two blocks that may hold a link meet in a task, which reads them where
    they were written. So what lies on disk grows with the vectors, not with
    their pairs, which are counted and never written out.
    Where all distances are alike, as among random vectors of many dimensions,
    no bound excludes a cell and all blocks meet.
    """
    spark = vectors.sparkSession
    valid = usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "vector", F.coalesce(valid, F.lit(False)).alias("valid"))
    points = (rows.where("valid").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
              .withColumn("code", F.xxhash64("vector")))
    points = saved(points, "different-vectors")
    total, width = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = rows.where("not valid").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not total:
        return alone
    block_rows = int(np.clip(total // int(spark.conf.get("spark.sql.shuffle.partitions")), LEAST_BLOCK, MOST_BLOCK))
    block_rows = max(1, min(block_rows, BLOCK_BYTES // (8 * width)))

    def units(column: pd.Series) -> np.ndarray:
        matrix = as_matrix(column, width)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # squares neither vanish nor overflow
        return matrix / np.sqrt((matrix ** 2).sum(axis=1, keepdims=True))

    sample = points.orderBy("code", "node").limit(int(np.clip(total // block_rows, 8, MOST_PIVOTS))).select("vector").toPandas()
    cells = Cells(units(sample["vector"]), float(np.sqrt(2 - 2 * cosine)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            matrix = units(batch["vector"])
            cell, r = cells.place(matrix)
            yield batch[["node", "code", "copies"]].assign(unit=pack(matrix), cell=cell, r=r)

    placed = saved(points.select("node", "code", "copies", "vector").mapInPandas(
        place, "node long, code long, copies long, unit binary, cell long, r double"), "placed-vectors")
    cells.describe(placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.sum("copies").alias("copies"), F.min("node").alias("first"),
        F.min("r").alias("low"), F.max("r").alias("high")).orderBy("cell").toPandas(), block_rows)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            home = np.searchsorted(cells.names, batch["cell"].to_numpy())
            yield batch.drop(columns=["cell", "r"]).assign(home=home, block=cells.start[home] + batch["code"].to_numpy() % cells.blocks[home])

    def bundle(rows: pd.DataFrame) -> pd.DataFrame:
        """A block as one row: its columns as bytes, and the cells that its vectors are linked to as a whole or may be in part."""
        whole, some = cells.reach(unpack(rows["unit"], width))
        return pd.DataFrame({"block": rows["block"].iloc[:1], "home": rows["home"].iloc[:1], "cells": [np.flatnonzero(some.any(axis=0))],
                             **{c: [rows[c].to_numpy().tobytes()] for c in ("node", "code", "copies")}, "unit": [b"".join(rows["unit"])],
                             "whole": [np.packbits(whole, axis=1).tobytes()], "some": [np.packbits(some, axis=1).tobytes()]})

    def numbers(data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.int64)

    def flags(data: bytes, rows: int) -> np.ndarray:
        return np.frombuffer(data, np.uint8).reshape(rows, -1)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links with cells that lie wholly within the radius."""
        for block in (b for batch in batches for b in batch.itertuples()):
            node, code, copies = numbers(block.node), numbers(block.code), numbers(block.copies)
            whole = flags(block.whole, len(node))
            for at in range(0, len(node), 1000):
                row, cell = np.nonzero(np.unpackbits(whole[at:at + 1000], axis=1))
                row += at
                own = np.where(cell == block.home, copies[row], 0)
                yield pd.DataFrame({"node": node[row], "code": code[row], "links": cells.copies[cell] - own, "other": cells.first[cell]})

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links of the vectors of one block with those of another."""
        held: dict[int, tuple] = {}  # the few blocks that all visitors of a task pass
        for pair in (p for batch in batches for p in batch.itertuples()):
            if pair.block not in held:
                names = numbers(pair.names)
                held[pair.block] = (np.frombuffer(pair.members).reshape(-1, width), names, numbers(pair.codes), numbers(pair.copies), np.arange(len(names)))
            node, code, units = numbers(pair.node), numbers(pair.code), np.frombuffer(pair.unit).reshape(-1, width)
            rows = np.flatnonzero(flags(pair.some, len(node))[:, pair.home // 8] >> (7 - pair.home % 8) & 1)
            found = [link for at in range(0, len(rows), CHUNK) for part in [rows[at:at + CHUNK]]
                     for link in _compare(held[pair.block], units[part], node[part], code[part], cosine)]
            yield pd.DataFrame(found, columns=["node", "code", "links", "other"], dtype="int64")

    count = int(cells.blocks.sum())
    blocks = saved(placed.mapInPandas(deal, "node long, code long, copies long, unit binary, home long, block long")
                   .repartition(count, "block").groupBy("block").applyInPandas(
                       bundle, "block long, home long, cells array<long>, node binary, code binary, copies binary, unit binary, whole binary, some binary"),
                   "vector-blocks")
    visitors = blocks.select("cells", "node", "code", "unit", "some").repartition(total // VISITORS + 1)
    members = blocks.select("block", "home", *(F.col(a).alias(b) for a, b in (("node", "names"), ("code", "codes"), ("copies", "copies"), ("unit", "members"))))
    met = visitors.crossJoin(members.repartition(count)).where(F.array_contains("cells", F.col("home"))).drop("cells").mapInPandas(visit, LINKS)
    links = saved(blocks.select("home", "node", "code", "copies", "whole").mapInPandas(settle, LINKS).union(met), "vector-links")
    roots = connected_components(links, "node", "other")
    counts = links.groupBy("node", "code").agg(F.sum("links").alias("links"))
    groups = (points.join(counts, ["node", "code"], "left").join(roots, "node", "left")
              .select("vector", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "node").alias("component_id"), F.col("copies").alias("uses")))
    found = look_up(rows.where("valid"), saved(groups.drop("copies"), "vector-groups"), "vector", "uses")
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")).union(alone)
