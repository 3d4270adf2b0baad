"""Extremely randomised regression trees (Geurts, Ernst and Wehenkel, 2006) on two features.

Every tree sees the whole training set. At each node one threshold per feature is drawn
uniformly between the node's lowest and highest value of it, and the better of the two
splits is kept. A drawn threshold moves to the nearest split point of the
:mod:`~fuelgrid.models.grid` that the training rows fill, so a tree needs only the grid.

The trees are grown in Spark tasks, each with its own. A task returns the sum of its
trees' values on every cell, so what comes back doesn't grow with the number of trees,
their depth or the rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.models.grid import GridModel, label_grid

# Groups of trees that are grown apart; each returns 8 bytes for each cell of the grid.
GROUPS = 32


def numbered(node: np.ndarray) -> tuple[np.ndarray, int]:
    """The nodes numbered anew without gaps, and how many there are."""
    used = np.bincount(node) > 0
    return (np.cumsum(used) - 1)[node], int(used.sum())


def random_tree(splits: list[np.ndarray], counts: np.ndarray, sums: np.ndarray,
                edges: list[tuple[np.ndarray, np.ndarray]], max_depth: int,
                draw: np.random.Generator) -> np.ndarray:
    """The values of one tree on every cell; ``edges`` holds each bin's lowest and highest value by feature."""
    shape = counts.shape
    place = [np.repeat(np.arange(shape[0]), shape[1]), np.tile(np.arange(shape[1]), shape[0])]
    weight, total = counts.ravel(), sums.ravel()
    filled = np.flatnonzero(weight)
    middles = [(s[1:] + s[:-1]) / 2 for s in splits]
    node, n_nodes = np.zeros(weight.size, np.int64), 1
    for _ in range(max_depth):
        node_of_filled = node[filled]
        cuts, gains = np.zeros((2, n_nodes), np.int64), np.full((2, n_nodes), -np.inf)
        for f in range(2):
            low, high = np.full(n_nodes, shape[f]), np.full(n_nodes, -1)
            np.minimum.at(low, node_of_filled, place[f][filled])
            np.maximum.at(high, node_of_filled, place[f][filled])
            u = draw.random(n_nodes)
            can = np.flatnonzero(high > low)
            if not len(can):
                continue
            start, end = edges[f][0][low[can]], edges[f][1][high[can]]
            nearest = np.searchsorted(middles[f], start + u[can] * (end - start))
            cuts[f, can] = nearest.clip(low[can], high[can] - 1)
            right = place[f][filled] > cuts[f][node_of_filled]
            side = 2 * node_of_filled + right
            n = np.bincount(side, weight[filled], 2 * n_nodes).reshape(-1, 2)[can]
            s = np.bincount(side, total[filled], 2 * n_nodes).reshape(-1, 2)[can]
            gains[f, can] = (s**2 / n).sum(axis=1)
        feature = gains.argmax(axis=0)
        split = gains.max(axis=0) > -np.inf
        if not split.any():
            break
        beyond = np.where(feature[node] == 0, place[0], place[1]) > cuts[feature, np.arange(n_nodes)][node]
        # Both sides of a split hold training rows, so no node is without a mean.
        node, n_nodes = numbered(2 * node + (split[node] & beyond))
    return (np.bincount(node, total, n_nodes) / np.bincount(node, weight, n_nodes))[node]


def grow_groups(batches, grid, edges, n_trees: int, max_depth: int, seed: int):
    """For each group number, the summed values of every ``GROUPS``-th tree from there on."""
    splits, counts, sums = grid.value
    for batch in batches:
        for group in batch["id"]:
            values = np.zeros(counts.size)
            for tree in range(group, n_trees, GROUPS):
                values += random_tree(splits, counts, sums, edges, max_depth, np.random.default_rng([seed, tree]))
            yield pd.DataFrame({"id": [group], "values": [values.tobytes()]})


class ExtraTreesRegressor:
    """Estimator of a :class:`GridModel` on two feature columns without nulls."""

    def __init__(self, n_trees: int = 100, max_depth: int = 10, seed: int = 42,
                 features=("speed_z", "acceleration_z"), label: str = "fuel_rate",
                 max_bins: int = 256):
        self.n_trees = n_trees
        self.max_depth = max_depth
        self.seed = seed
        self.features = list(features)
        self.label = label
        self.max_bins = max_bins

    def fit(self, train: DataFrame) -> GridModel:
        spark = train.sparkSession
        grid = label_grid(train, self.features, self.label, self.max_bins)
        ends = train.agg(*[f(name) for name in self.features for f in (F.min, F.max)]).first()
        edges = [(np.r_[ends[2 * i], s], np.r_[s, ends[2 * i + 1]]) for i, s in enumerate(grid.splits)]
        n_groups = min(GROUPS, self.n_trees)
        sent = spark.sparkContext.broadcast((grid.splits, grid.counts, grid.sums))
        grow = partial(grow_groups, grid=sent, edges=edges, n_trees=self.n_trees,
                       max_depth=self.max_depth, seed=self.seed)
        groups = spark.range(0, n_groups, 1, n_groups).mapInPandas(grow, "id long, values binary").collect()
        # Added in a fixed order, so that a seed always gives the same model.
        total = sum(np.frombuffer(bytes(g["values"])) for g in sorted(groups, key=lambda g: g["id"]))
        return GridModel(grid.splits, total / self.n_trees, self.features)
