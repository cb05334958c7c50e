"""Linked vectors and hard negatives against brute-force versions."""

import numpy as np
import pytest

from eventide.llm import negatives, vectors

ROWS = "vec_id long, vector array<double>, label int, node long, links long"


def table(spark, rows):
    """Rows of (vec_id, vector, label), with columns that operators must not trip over."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, 1, 2)
                                  for i, v, label in rows], ROWS)


def linked(rows, cosine):
    ids = [i for i, _ in rows]
    units = np.array([v for _, v in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    top = dict(zip(ids, ids))
    while True:
        new = {i: min([top[i], *(top[ids[j]] for j in np.flatnonzero(near[n]))]) for n, i in enumerate(ids)}
        if new == top:
            return {i: (int(near[n].sum()), top[i], top[i] == i) for n, i in enumerate(ids)}
        top = new


@pytest.mark.parametrize("dims, spread", [(3, 0.6), (24, 0.18)])
def test_linked_vectors_match_brute_force(spark, monkeypatch, dims, spread):
    monkeypatch.setattr(vectors, "LEAST_BLOCK", 40)
    monkeypatch.setattr(vectors, "VISITORS", 300)
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(12, dims))
    points = centres[rng.integers(0, 12, 600)] + spread * rng.normal(size=(600, dims))
    points[100:250] = points[100]  # a large group of copies
    points[250:400] = points[100] + 0.02 * rng.normal(size=(150, dims))  # and of near copies
    points[400:410] *= 1e200
    points[410:420] *= 1e-200
    rows = [(1000 - i, v) for i, v in enumerate(points)]
    odd = [(-1, None), (-2, [0.0] * dims), (-3, [None] * dims), (-4, [float("nan")] * dims), (-5, [float("inf")] + [0.0] * (dims - 1)), (-6, [])]
    unit = [(i, v / np.abs(v).max()) for i, v in rows]
    want = linked(unit, 0.9) | {i: (0, i, True) for i, _ in odd}
    got = {r["vec_id"]: tuple(r)[1:] for r in vectors.linked_vectors(table(spark, [(i, v, 0) for i, v in rows + odd])).collect()}
    assert got == want
    assert vectors.linked_vectors(table(spark, [])).count() == 0
    assert vectors.linked_vectors(table(spark, [(7, [1.0, 0.0], 0), (7, [1.0, 0.0], 0)])).count() == 2


def test_vectors_without_order_are_dealt_out_only_a_few_times(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAST_BLOCK", 20)
    rows = [(i, v, 0) for i, v in enumerate(np.random.default_rng(4).normal(size=(600, 24)))]
    frame, dealt = type(spark.range(1)), []
    keep = frame.repartition

    def repartition(self, *args):
        dealt.append(self.count())
        return keep(self, *args)

    monkeypatch.setattr(frame, "repartition", repartition)
    assert vectors.linked_vectors(table(spark, rows)).count() == 600
    assert sum(dealt) <= 3 * 600


def mined(rows, anchors, least=50, most=95):
    out = set()
    for a, v, label in anchors:
        score = lambda r: int(np.dot(r[1], v))
        order = lambda found: sorted(found, key=lambda r: (-score(r), r[0]))
        for p in order([r for r in rows if r[2] == label and r[0] != a])[:5]:
            window = [r for r in rows if r[2] != label and least * score(p) <= 100 * score(r) <= most * score(p)]
            out |= {(a, p[0], n, r[0], score(p), score(r)) for n, r in enumerate(order(window)[:3], 1)}
    return out


@pytest.mark.parametrize("dims", [2, 20])
def test_hard_negatives_match_brute_force(spark, monkeypatch, dims):
    monkeypatch.setattr(negatives, "LEAST_BLOCK", 60)
    rng = np.random.default_rng(dims)
    centres = rng.integers(-200, 200, (9, dims))
    points = centres[rng.integers(0, 9, 500)] + rng.integers(-60, 60, (500, dims))
    points[100:250] = points[100]
    labels = rng.integers(0, 4, 500)
    labels[0] = 77  # alone with its label
    rows = [(i, v, int(k)) for i, (v, k) in enumerate(zip(points, labels))]
    whole = table(spark, [*rows, (900, None, 1), (901, points[3], None), (902, [None] * dims, 1)]).withColumn(
        "vector", negatives.F.col("vector").cast("array<long>"))
    got = negatives.hard_negatives(whole, whole.where("vec_id % 20 = 0")).collect()
    assert {tuple(r) for r in got} == mined(rows, rows[::20]) and len(got) == len(set(got)) > 100
    assert negatives.hard_negatives(whole.limit(0), whole).count() == 0


def test_cover_tree_bounds_hold():
    rng = np.random.default_rng(3)
    points = np.repeat(rng.integers(-99, 99, (60, 5)), rng.integers(1, 9, 60), axis=0).astype(float)
    lift = negatives.Lift(float(np.sqrt((points ** 2).sum(axis=1).max())))
    tree = negatives.CoverTree(points, lift)
    lifted = lift.candidates(points)

    def members(node):
        start, end, children = tree.nodes[node]
        return [*tree.order[start:end], *(m for c in children for m in members(c))]

    assert sorted(members(0)) == list(range(len(points)))
    for node, centre in enumerate(lift.candidates(tree.centres)):
        assert np.linalg.norm(lifted[members(node)] - centre, axis=1).max() <= tree.radii[node] + 1e-6
