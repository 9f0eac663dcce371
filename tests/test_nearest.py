"""The search for nearest points finds what comparing all pairs finds, and looks at few of them."""

import numpy as np

from indikit.operators.nearest import cells_in_reach, in_cells, nearest_points

AXES = ("x", "y", "z")


def table(spark, where):
    rows = [(f"p{n:04}", *map(float, x), n % 3 == 0) for n, x in enumerate(where)]
    return spark.createDataFrame(rows, "key string, x double, y double, z double, asked boolean")


def test_finds_the_nearest_in_few_cells(spark):
    where = np.random.default_rng(5).normal(size=(3000, 3)) * [1, 3, 0.1]  # made-up points
    points = table(spark, where)
    found = {}
    for row in nearest_points(points, "key", AXES, 4, 1e-6, 50).collect():
        found.setdefault(row.key, []).append((row.distance, row.near))
    away = np.sqrt(((where[::3, None] - where) ** 2).sum(axis=2))
    wanted = np.argsort(away, axis=1)[:, :4]
    assert len(found) == 1000
    assert all([int(x[1][1:]) for x in sorted(found[f"p{3 * n:04}"])[:4]] == list(row) for n, row in enumerate(wanted))
    placed = in_cells(points, AXES, 50).checkpoint()
    assert placed.select("cell").distinct().count() == 64
    assert cells_in_reach(placed, "key", AXES, 4, 1e-6).count() < 1000 * 64 / 8


def test_few_and_equal_points(spark):
    points = table(spark, [[0, 0, 0]] * 3 + [[1, 0, 0]])
    for together in (1, 100):
        found = nearest_points(points, "key", AXES, 10, 1e-6, together).collect()
        assert sorted((x.key, x.near, x.distance) for x in found) == [
            (a, b, float((a == "p0003") != (b == "p0003"))) for a in ("p0000", "p0003") for b in ("p0000", "p0001", "p0002", "p0003")]
    assert nearest_points(points.limit(0), "key", AXES, 10, 1e-6, 2).count() == 0
