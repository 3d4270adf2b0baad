"""Feed-forward regressor fitted on all rows at once.

Architecture: inputs -> ReLU layers (50, 25 by default) -> linear output;
loss is half the mean squared error plus ``alpha / 2n`` times the squared
weights (biases unpenalised).

Each pass broadcasts the current weights; every task sums the loss and the
gradient over its rows in NumPy, Spark adds the sums up, and the driver takes a
quasi-Newton step (L-BFGS: Nocedal, 1980). The method is the same for any number
of rows and partitions. Sums are added as decimals, whose order does not matter,
so a seed repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

_PARTIAL = StructType([StructField("i", LongType()), StructField("v", DoubleType())])

# Steps whose curvature is remembered, and halvings tried before a step is given up.
MEMORY, HALVINGS = 10, 12


def init_weights(sizes, seed: int):
    """Glorot-uniform weights and biases for layer sizes ``sizes``."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = np.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-bound, bound, (fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, fan_out))
    return params


def flatten(params) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(vec: np.ndarray, sizes):
    out, at = [], 0
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        out.append(vec[at:at + fan_in * fan_out].reshape(fan_in, fan_out))
        at += fan_in * fan_out
        out.append(vec[at:at + fan_out])
        at += fan_out
    return out


def forward(params, x):
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for j in range(n_layers):
        h = h @ params[2 * j] + params[2 * j + 1]
        if j < n_layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return acts


def loss_and_gradient(params, x, y) -> tuple[float, np.ndarray]:
    """Half the squared error summed over the rows, and its gradient."""
    acts = forward(params, x)
    delta = acts[-1] - y[:, None]
    loss = 0.5 * float((delta ** 2).sum())
    grads = [None] * len(params)
    for j in reversed(range(len(params) // 2)):
        grads[2 * j] = acts[j].T @ delta
        grads[2 * j + 1] = delta.sum(axis=0)
        if j > 0:
            delta = (delta @ params[2 * j].T) * (acts[j] > 0)
    return loss, flatten(grads)


def minimise(function, start: np.ndarray, passes: int, tol: float) -> np.ndarray:
    """L-BFGS with step halving; ``function`` gives the value and the gradient at a point.

    Ends after ``passes`` evaluations, or when ten steps together gain less than ``tol`` of the value.
    """
    at, (value, slope) = start, function(start)
    used, pairs, values = 1, [], [value]
    while used < passes:
        step, weights = -slope, []
        for s, g in reversed(pairs):
            weights.append((s @ step) / (s @ g))
            step = step - weights[-1] * g
        if pairs:
            s, g = pairs[-1]
            step = step * ((s @ g) / (g @ g))
        else:
            step = step / max(1.0, np.linalg.norm(slope))
        for (s, g), w in zip(pairs, reversed(weights)):
            step = step + s * (w - (g @ step) / (s @ g))
        size, fall = 1.0, slope @ step
        for _ in range(HALVINGS):
            new_value, new_slope = function(at + size * step)
            used += 1
            if new_value <= value + 1e-4 * size * fall or used >= passes:
                break
            size /= 2
        if not new_value < value:
            if not pairs:
                break
            pairs = []  # start again along the slope
            continue
        moved, turned = size * step, new_slope - slope
        if moved @ turned > 1e-12:
            pairs = [*pairs, (moved, turned)][-MEMORY:]
        at, value, slope = at + moved, new_value, new_slope
        values.append(value)
        if len(values) > 10 and values[-11] - value < tol * value:
            break
    return at


class MLPModel:
    def __init__(self, weights: np.ndarray, sizes, features):
        self.weights = weights
        self.sizes = list(sizes)
        self.features = list(features)

    def transform(self, df: DataFrame) -> DataFrame:
        bc = df.sparkSession.sparkContext.broadcast((self.weights, self.sizes))
        a, b = self.features
        schema = StructType([*df.schema.fields, StructField("prediction", DoubleType())])

        def predict(batches):
            w, sizes = bc.value
            params = unflatten(w, sizes)
            for pdf in batches:
                x = np.column_stack([pdf[a].to_numpy(float), pdf[b].to_numpy(float)])
                pdf["prediction"] = forward(params, x)[-1][:, 0] if len(pdf) else []
                yield pdf

        return df.mapInPandas(predict, schema)


class MLPRegressor:
    """Estimator of :class:`MLPModel` on two feature columns."""

    def __init__(self, hidden=(50, 25), alpha: float = 1e-4, max_iter: int = 500,
                 seed: int = 42, features=("speed_z", "acceleration_z"),
                 label: str = "fuel_rate", tol: float = 1e-3):
        self.hidden = tuple(hidden)
        self.alpha = alpha
        self.max_iter = max_iter
        self.seed = seed
        self.features = list(features)
        self.label = label
        self.tol = tol

    def fit(self, train: DataFrame) -> MLPModel:
        """``max_iter`` bounds the passes over the rows."""
        a, b = self.features
        rows = train.select(F.col(a).alias("x0"), F.col(b).alias("x1"),
                            F.col(self.label).alias("y")).persist()
        n = rows.count()
        if n == 0:
            raise ValueError("no training rows")
        sizes = [2, *self.hidden, 1]
        start = init_weights(sizes, self.seed)
        penalised = flatten([np.full(p.shape, float(p.ndim == 2)) for p in start])

        def mean_loss(weights):
            sums = _sums(rows, weights, sizes)
            decay = self.alpha * penalised * weights
            return ((sums[-1] + 0.5 * decay @ weights) / n, (sums[:-1] + decay) / n)

        weights = minimise(mean_loss, flatten(start), self.max_iter, self.tol)
        rows.unpersist()
        return MLPModel(weights, sizes, self.features)


def _sums(rows: DataFrame, weights: np.ndarray, sizes) -> np.ndarray:
    """The gradient and, last, the loss, summed over all rows."""
    sent = rows.sparkSession.sparkContext.broadcast(weights)

    def partial(batches):
        params, total = unflatten(sent.value, sizes), np.zeros(len(sent.value) + 1)
        for pdf in batches:
            x = np.column_stack([pdf["x0"].to_numpy(float), pdf["x1"].to_numpy(float)])
            loss, gradient = loss_and_gradient(params, x, pdf["y"].to_numpy(float))
            total += np.append(gradient, loss)
        yield pd.DataFrame({"i": np.arange(len(total)), "v": total})

    # One row for each weight of the network.
    found = rows.mapInPandas(partial, _PARTIAL).groupBy("i").agg(
        F.sum(F.col("v").cast("decimal(28,12)")).cast("double").alias("v")).toPandas()
    sent.unpersist()
    return found.sort_values("i")["v"].to_numpy()
