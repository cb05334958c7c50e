"""Components of small graphs."""

import random

from eventide.operators import components


def test_components_of_paths_stars_and_repeats(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 40)] + [(7, 7), (300, 200), (200, 300)]
    rng.shuffle(edges)
    found = {r["node"]: r["root"] for r in components.connected_components(
        spark.createDataFrame([*edges, (None, 5)], "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 0 for i in range(1, 40)}, 300: 200}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
