"""Extremely randomised trees: where they split, what their leaves hold, and odd inputs."""

from __future__ import annotations

import numpy as np
import pytest

from fuelgrid.models.extra_trees import ExtraTreesRegressor, random_tree

RANDOM = np.random.default_rng(4)
RAW = ("speed", "acceleration")


def rows_of(spark, x, y):
    return spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y, strict=True)],
                                 "speed double, acceleration double, fuel_rate double").repartition(3)


def line_grid(n):
    """One row in each of ``n`` bins of the first feature, from 0 to n - 1; the second is constant."""
    splits = [np.arange(n - 1) + 0.5, np.array([])]
    edges = [(np.r_[0, splits[0]], np.r_[splits[0], n - 1]), (np.zeros(1), np.zeros(1))]
    return splits, np.ones((n, 1)), np.arange(n, dtype=float).reshape(n, 1), edges


def test_thresholds_are_uniform_between_the_ends():
    *grid, edges = line_grid(11)
    lefts = [int((tree == tree[0]).sum()) for tree in
             (random_tree(*grid, edges, 1, np.random.default_rng(i)) for i in range(4000))]
    shares = np.bincount(lefts, minlength=11)[1:] / 4000
    assert len(shares) == 10 and shares.min() > 0.07 and shares.max() < 0.13


def test_a_leaf_holds_the_mean_of_its_rows():
    *grid, edges = line_grid(40)
    for depth in (1, 3, 5):
        tree = random_tree(*grid, edges, depth, np.random.default_rng(depth))
        leaves = np.unique(tree)
        assert 1 < len(leaves) <= 2**depth
        assert all(np.arange(40)[tree == value].mean() == pytest.approx(value) for value in leaves)


def test_deep_trees_learn_every_cell(spark):
    x = np.column_stack([RANDOM.integers(0, 9, 400), RANDOM.integers(-3, 4, 400)])
    y = RANDOM.normal(size=400)
    found = ExtraTreesRegressor(40, 30, features=RAW).fit(rows_of(spark, x, y)).transform(rows_of(spark, x, y)).collect()
    assert len(found) == 400
    for r in found[:50]:
        same = (x == [r.speed, r.acceleration]).all(axis=1)
        assert r.prediction == pytest.approx(y[same].mean(), abs=1e-9)


def test_constant_features_and_no_rows(spark):
    rows = rows_of(spark, [(1, 0)] * 4, [1, 2, 3, 6])
    assert {r.prediction for r in ExtraTreesRegressor(3, 5, features=RAW).fit(rows).transform(rows).collect()} == {3.0}
    with pytest.raises(ValueError, match="no training rows"):
        ExtraTreesRegressor(3, 5, features=RAW).fit(rows.limit(0))
