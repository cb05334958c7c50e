"""Hard negatives for contrastive training, by inner-product search in cover trees."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.blocks import as_matrix, meet, pack, unpack, usable
from eventide.llm.store import saved

LEAF = 32
SLACK = 1e-6  # relative to the greatest distance, for rounding in the bounds
LEAST_BLOCK, MOST_BLOCK = 1024, 4096  # rows of one tree
MOST_CENTRES = 1024
ASKS = "ask long, vec_id long, label {kind}, low double, high double, unit binary"
FOUND = "ask long, found_id long, score long"


class Lift:
    """Gives all candidates the same length by one more coordinate, where queries have 0.

    Distances then follow from inner products, and bounds on the one are bounds on the other.
    """

    def __init__(self, top: float):
        self.top = top  # length of the longest candidate

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([vectors, np.sqrt(np.maximum(self.top ** 2 - (vectors ** 2).sum(axis=1), 0))[:, None]])

    def bounds(self, squares, products, radius):
        """Least and greatest inner product with anything within ``radius`` of centres whose ``products`` are known."""
        whole = squares + self.top ** 2
        far = np.sqrt(np.maximum(whole - 2 * products, 0))
        slack = SLACK * (1 + whole)
        return (whole - (far + radius) ** 2) / 2 - slack, (whole - np.maximum(far - radius, 0) ** 2) / 2 + slack


class CoverTree:
    """Nested balls: the members of a node lie within its covering radius, its children's centres over half of that apart.

    Members are stored so that those held by a node itself, not by a child, are
    neighbours. ``nodes`` has for each node the range of its own members and its children.
    """

    def __init__(self, points: np.ndarray, lift: Lift):
        self.lift, self.order, self.nodes = lift, [], []
        self.centres, self.radii = [], []
        self._grow(lift.candidates(points), np.arange(len(points)))
        self.order = np.array(self.order)
        self.points, self.radii = points[self.order], np.array(self.radii)
        self.centres = points[self.centres]

    def _grow(self, points: np.ndarray, members: np.ndarray) -> int:
        far = np.sqrt(((points[members] - points[members[0]]) ** 2).sum(axis=1))
        name, radius = len(self.nodes), float(far.max())
        self.nodes.append(None)
        self.centres.append(members[0])
        self.radii.append(radius)
        own, groups = (members, []) if len(members) <= LEAF or radius < 1e-9 * self.lift.top else self._split(points, members, radius / 2)
        start = len(self.order)
        self.order.extend(own)
        self.nodes[name] = (start, len(self.order), [self._grow(points, g) for g in groups])
        return name

    @staticmethod
    def _split(points: np.ndarray, members: np.ndarray, reach: float) -> tuple[list[int], list[np.ndarray]]:
        """Cover ``members`` by balls around some of them; a ball with one member is no node of its own."""
        own, groups, rest = [], [], points[members]
        squares = (rest ** 2).sum(axis=1)
        while len(members):
            near = squares + squares[0] - 2 * (rest @ rest[0]) <= reach ** 2
            near[0] = True
            if near.sum() == 1:
                own.append(members[0])
            else:
                groups.append(members[near])
            members, rest, squares = members[~near], rest[~near], squares[~near]
        return own, groups

    def best(self, query: np.ndarray, low: float, high: float, k: int, ids: np.ndarray, fits: np.ndarray) -> list[tuple[int, int]]:
        """The ``k`` best members with ``fits`` and a score in the window, as (id, score); ties go to the smaller id.

        Nodes are opened in the order of the best score they can hold. One
        that lies outside the window, or under the k-th best score, is never opened.
        """
        square, open_nodes, found = float(query @ query), [(-np.inf, 0)], []
        while open_nodes:
            bound, node = heappop(open_nodes)
            if -bound < low:
                break
            start, end, children = self.nodes[node]
            scores = self.points[start:end] @ query
            some = np.flatnonzero((scores >= low) & (scores <= high) & fits[start:end])
            if len(some):
                found += zip((-scores[some]).tolist(), ids[start + some].tolist())
                found = sorted(found)[:k]
                low = max(low, -found[-1][0]) if len(found) == k else low
            if children:
                least, most = self.lift.bounds(square, self.centres[children] @ query, self.radii[children])
                for i in np.flatnonzero((most >= low) & (least <= high)):
                    heappush(open_nodes, (-float(most[i]), children[i]))
        return [(name, int(-score)) for score, name in found]


class WindowSearch:
    """Searches all candidates for the best scores inside a window, for many queries at once.

    The top of the tree is a level of sampled centres with their covering radii. Each
    centre's candidates are cut into blocks of bounded size, and each block grows its own tree where it is held.
    """

    def __init__(self, candidates: DataFrame):
        spark = candidates.sparkSession
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        total, self.width, top = candidates.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        self.total, self.width = total, max(self.width or 1, 1)
        self.lift, self.kind = Lift(float(np.sqrt(top or 0.0))), candidates.schema["label"].dataType.simpleString()
        block_rows = int(np.clip(total // int(spark.conf.get("spark.sql.shuffle.partitions")), LEAST_BLOCK, MOST_BLOCK))
        sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(int(np.clip(total // block_rows, 4, MOST_CENTRES)))
        self.centres = as_matrix(sample.select("vector").toPandas()["vector"], self.width)
        lifted, width, lift = self.lift.candidates(self.centres), self.width, self.lift

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in (b for b in batches if len(b)):
                points = as_matrix(batch["vector"], width)
                near = lift.candidates(points)
                far = (near ** 2).sum(axis=1)[:, None] + (lifted ** 2).sum(axis=1) - 2 * near @ lifted.T
                cell = far.argmin(axis=1)
                yield batch[["vec_id", "label"]].assign(unit=pack(points), cell=cell, r=np.sqrt(np.maximum(far[np.arange(len(far)), cell], 0)))

        self.placed = candidates
        if total:
            self.placed = saved(candidates.mapInPandas(place, f"vec_id long, label {self.kind}, unit binary, cell long, r double"), "placed-candidates")
            cells = self.placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("r").alias("r")).orderBy("cell").toPandas()
            self.cells, self.radii = cells["cell"].to_numpy(), cells["r"].to_numpy()
            self.blocks = -(-cells["n"].to_numpy() // block_rows)
            self.start = np.cumsum(self.blocks) - self.blocks

    def best(self, asks: DataFrame, k: int, same_label: bool, home: bool = False) -> DataFrame:
        """The ``k`` best candidates for each row of ``asks``, with their ``rank``.

        ``asks`` has the columns of ``ASKS``. Candidates have the label of the
        query, or any other one, and are no rows of its id. With ``home``, only the
        query's nearest centre is searched, which gives a first limit.
        """
        width, lift = self.width, self.lift
        centres, radii, blocks, start = self.centres[self.cells], self.radii, self.blocks, self.start
        of_cell = lambda values: F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(self.cells, values) for x in pair]), F.col("cell"))
        members = self.placed.select(
            F.lit(-1).cast("long").alias("ask"), "vec_id", "label", F.lit(0.0).alias("low"), F.lit(0.0).alias("high"), "unit",
            (of_cell(start) + F.pmod(F.xxhash64("vec_id"), of_cell(blocks))).cast("long").alias("block"), F.lit(True).alias("member"))

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in (b.iloc[i:i + 1000] for b in batches for i in range(0, len(b), 1000)):
                queries = unpack(batch["unit"], width)
                least, most = lift.bounds((queries ** 2).sum(axis=1)[:, None], queries @ centres.T, radii)
                wanted = (most >= batch["low"].to_numpy()[:, None]) & (least <= batch["high"].to_numpy()[:, None])
                if home:
                    wanted = np.arange(len(centres)) == (queries @ centres.T).argmax(axis=1)[:, None]
                row, cell = np.nonzero(wanted)
                n = blocks[cell]
                row, first = np.repeat(row, n), np.repeat(start[cell] - (np.cumsum(n) - n), n)
                yield batch.iloc[row].assign(block=first + np.arange(len(row)), member=False)

        def prepare(rows: pd.DataFrame) -> tuple:
            tree = CoverTree(unpack(rows["unit"], width), lift)
            return tree, rows["vec_id"].to_numpy()[tree.order], rows["label"].to_numpy()[tree.order]

        def compare(held: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            tree, ids, labels = held
            found = []
            for ask, name, label, low, high, query in zip(*(rows[c] for c in ("ask", "vec_id", "label", "low", "high")), unpack(rows["unit"], width)):
                fits = ((labels == label) == same_label) & (ids != name)
                found += [(ask, *hit) for hit in tree.best(query, low, high, k, ids, fits)]
            return pd.DataFrame(found, columns=["ask", "found_id", "score"], dtype="int64")

        rows = f"{ASKS.format(kind=self.kind)}, block long, member boolean"
        met = meet(members.union(asks.mapInPandas(visit, rows)), prepare, compare, FOUND)
        order = Window.partitionBy("ask").orderBy(F.desc("score"), "found_id")
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's own positives.

    ``vectors`` and ``anchors`` have ``vec_id``, ``vector`` (array of whole
    numbers) and ``label``. Scores are inner products, exact below 2^53. An
    anchor's positives are the ``positives`` best other rows of its label;
    for each of them come the ``negatives`` best rows of other labels whose
    score is ``least`` to ``most`` per cent of the positive's. Ties go to smaller
    ids, and fewer rows are returned where there are no more. Rows with a null
    in any of the three columns or inside the vector take no part, and equal rows count once.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    rows, asked = (d.select("vec_id", "label", "vector").where(usable("vector")).dropna().distinct() for d in (vectors, anchors))
    search = WindowSearch(rows)
    if not search.total:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    width = max(search.width, 1)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["ask", "vec_id", "label"]].assign(low=-np.inf, high=np.inf, unit=pack(as_matrix(batch["vector"], width)))

    asks = saved(asked.select(F.monotonically_increasing_id().alias("ask"), "vec_id", "label", "vector")
                 .mapInPandas(packed, ASKS.format(kind=search.kind)), "anchors")
    first = search.best(asks, positives, True, home=True).where(F.col("rank") == positives).select("ask", F.col("score").cast("double").alias("limit"))
    limited = saved(asks.join(first, "ask", "left").select("ask", "vec_id", "label", F.coalesce("limit", "low").alias("low"), "high", "unit"), "limited-anchors")
    near = search.best(limited, positives, True).select("ask", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))

    # Positives of one score share a window.
    windows = near.groupBy("ask", "positive_score").agg(F.sort_array(F.collect_list("positive_id")).alias("positive_ids"))
    windows = saved(windows.join(asks.select("ask", "vec_id", "label", "unit"), "ask").select(
        F.monotonically_increasing_id().alias("ask"), "vec_id", "label", "unit", "positive_score", "positive_ids",
        F.ceil(F.col("positive_score") * least / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * most / 100).cast("double").alias("high")), "score-windows")
    hard = search.best(windows.where("low <= high").select("ask", "vec_id", "label", "low", "high", "unit"), negatives, False)
    return (hard.join(windows, "ask").select(
        F.col("vec_id").alias("anchor_id"), F.explode("positive_ids").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score")))
