"""Least squares, ridge and lasso for two features, exactly.

With two features every one of these fits is determined by the means and
the 2x2 population covariance of the features and their covariance with
the label. Spark computes those in one aggregate with a numerically stable
merge; the driver then solves a 2x2 system. No training row leaves the
executors.

Objectives (intercept never penalised, features unscaled):

* least squares: sum of squared residuals;
* ridge: sum of squared residuals + alpha * |w|^2;
* lasso: (1 / 2n) * sum of squared residuals + alpha * |w|_1.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("speed", "acceleration")
LABEL = "fuel_rate"


@dataclass(frozen=True)
class Moments:
    n: int
    mean_x: tuple[float, float]
    mean_y: float
    cxx: tuple[tuple[float, float], tuple[float, float]]
    cxy: tuple[float, float]


def moments(train: DataFrame, features=FEATURES, label: str = LABEL) -> Moments:
    """Means and population covariances of the training rows, in one pass."""
    a, b = features
    row = train.agg(
        F.count("*").alias("n"),
        F.avg(a).alias("ma"), F.avg(b).alias("mb"), F.avg(label).alias("my"),
        F.var_pop(a).alias("vaa"), F.var_pop(b).alias("vbb"), F.covar_pop(a, b).alias("cab"),
        F.covar_pop(a, label).alias("cay"), F.covar_pop(b, label).alias("cby"),
    ).first()
    if not row["n"]:
        raise ValueError("no training rows")
    return Moments(int(row["n"]), (row["ma"], row["mb"]), row["my"],
                   ((row["vaa"], row["cab"]), (row["cab"], row["vbb"])),
                   (row["cay"], row["cby"]))


def _solve2(m, v):
    (a, b), (c, d) = m
    det = a * d - b * c
    if det == 0:
        raise ZeroDivisionError("singular system")
    return ((d * v[0] - b * v[1]) / det, (a * v[1] - c * v[0]) / det)


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: fuel_rate = intercept + w . (speed, acceleration)."""

    name: str
    intercept: float
    coef: tuple[float, float]
    n_train: int

    def predict(self, features=FEATURES) -> Column:
        return (F.lit(self.intercept) + F.lit(self.coef[0]) * F.col(features[0])
                + F.lit(self.coef[1]) * F.col(features[1]))


def _intercept(mo: Moments, w) -> float:
    return mo.mean_y - w[0] * mo.mean_x[0] - w[1] * mo.mean_x[1]


def _min_norm_lstsq(mo: Moments):
    """Least squares; with a constant feature, the other feature alone."""
    try:
        return _solve2(mo.cxx, mo.cxy)
    except ZeroDivisionError:
        (a, _), (_, d) = mo.cxx
        if a:
            return (mo.cxy[0] / a, 0.0)
        return (0.0, mo.cxy[1] / d if d else 0.0)


def fit_linear(mo: Moments) -> LinearFit:
    w = _min_norm_lstsq(mo)
    return LinearFit("Linear Regression", _intercept(mo, w), w, mo.n)


def fit_ridge(mo: Moments, alpha: float = 1.0) -> LinearFit:
    n = mo.n
    (a, b), (c, d) = mo.cxx
    m = ((n * a + alpha, n * b), (n * c, n * d + alpha))
    w = _solve2(m, (n * mo.cxy[0], n * mo.cxy[1]))
    return LinearFit("Ridge", _intercept(mo, w), w, n)


def fit_lasso(mo: Moments, alpha: float = 0.1) -> LinearFit:
    """Exact lasso: the KKT point among the nine sign patterns of two slopes.

    On centred data the objective is ``0.5 w'Cw - c'w + alpha |w|_1`` (C, c
    the population covariances), convex, so the pattern whose stationary
    point is sign-consistent and satisfies the KKT bounds is the optimum.
    """
    C, c = mo.cxx, mo.cxy

    def objective(w):
        quad = 0.5 * (w[0] * (C[0][0] * w[0] + C[0][1] * w[1])
                      + w[1] * (C[1][0] * w[0] + C[1][1] * w[1]))
        return quad - c[0] * w[0] - c[1] * w[1] + alpha * (abs(w[0]) + abs(w[1]))

    best = None
    for s in product((-1, 0, 1), repeat=2):
        active = [j for j in range(2) if s[j] != 0]
        w = [0.0, 0.0]
        try:
            if len(active) == 2:
                w = list(_solve2(C, (c[0] - alpha * s[0], c[1] - alpha * s[1])))
            elif len(active) == 1:
                j = active[0]
                if C[j][j] == 0:
                    continue
                w[j] = (c[j] - alpha * s[j]) / C[j][j]
        except ZeroDivisionError:
            continue
        if any(w[j] * s[j] <= 0 for j in active):
            continue
        ok = True
        for j in range(2):
            if s[j] == 0:
                grad = c[j] - C[j][0] * w[0] - C[j][1] * w[1]
                if abs(grad) > alpha * (1 + 1e-12) + 1e-15:
                    ok = False
        if ok:
            cand = (objective(w), tuple(w))
            best = cand if best is None or cand[0] < best[0] else best
    w = best[1] if best else (0.0, 0.0)
    return LinearFit("Lasso", _intercept(mo, w), w, mo.n)


def coefficients_frame(spark, fit: LinearFit) -> DataFrame:
    """The fitted coefficients as a one-row table."""
    return spark.createDataFrame(
        [(float(fit.intercept), float(fit.coef[0]), float(fit.coef[1]), int(fit.n_train))],
        "intercept double, coef_speed double, coef_acceleration double, n_train bigint",
    )


class FittedLinear:
    """A fitted linear model as a transformer adding ``prediction``."""

    def __init__(self, fit: LinearFit):
        self.fit_ = fit

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.fit_.predict())


class LinearEstimator:
    """Least squares, ridge or lasso on unscaled speed and acceleration."""

    def __init__(self, kind: str = "linear", alpha: float | None = None):
        self.kind = kind
        self.alpha = alpha

    def fit_moments(self, mo: Moments) -> LinearFit:
        if self.kind == "linear":
            return fit_linear(mo)
        if self.kind == "ridge":
            return fit_ridge(mo, 1.0 if self.alpha is None else self.alpha)
        if self.kind == "lasso":
            return fit_lasso(mo, 0.1 if self.alpha is None else self.alpha)
        raise ValueError(f"unknown linear model {self.kind!r}")

    def fit(self, train: DataFrame) -> FittedLinear:
        return FittedLinear(self.fit_moments(moments(train)))
