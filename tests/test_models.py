"""Model fits against closed forms, brute force and a planted signal."""

from __future__ import annotations

import numpy as np
import pytest

from fuelgrid.models import catalog, linear, storage
from fuelgrid.models.extra_trees import ExtraTreesRegressor
from fuelgrid.models.knn import KNNRegressor
from fuelgrid.models.mlp import MLPRegressor
from fuelgrid.models.scaling import Standardized
from fuelgrid.plans import experiments


def planted(spark, n=600, seed=0, vehicles=6):
    # Invented rows: fuel rate driven by speed and acceleration, plus noise.
    rng = np.random.default_rng(seed)
    speed = rng.uniform(0, 120, n)
    acc = rng.normal(0, 5, n)
    rate = 0.2 + 0.01 * speed + 0.03 * np.maximum(acc, 0) + rng.normal(0, 0.05, n)
    rows = [(f"v{i % vehicles}", int(i), float(s), float(a), float(r))
            for i, (s, a, r) in enumerate(zip(speed, acc, rate))]
    return spark.createDataFrame(
        rows, "vehicle_id string, bucket bigint, speed double, acceleration double, "
              "fuel_rate double")


@pytest.fixture(scope="module")
def data(spark):
    df = planted(spark).persist()
    train = df.where("vehicle_id NOT IN ('v0', 'v1')")
    test = df.where("vehicle_id IN ('v0', 'v1')")
    return df, train, test, df.toPandas()


def test_least_squares_and_ridge_match_closed_forms(data):
    _, train, _, pdf = data
    tr = pdf[~pdf.vehicle_id.isin(["v0", "v1"])]
    x = np.column_stack([np.ones(len(tr)), tr.speed, tr.acceleration])
    y = tr.fuel_rate.to_numpy()
    mo = linear.moments(train)
    ols = linear.fit_linear(mo)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose([ols.intercept, *ols.coef], beta, rtol=1e-8, atol=1e-10)
    xc = x[:, 1:] - x[:, 1:].mean(axis=0)
    w = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(2), xc.T @ (y - y.mean()))
    ridge = linear.fit_ridge(mo, 1.0)
    assert np.allclose(ridge.coef, w, rtol=1e-8)


def test_lasso_reaches_the_optimum(data):
    _, train, _, pdf = data
    tr = pdf[~pdf.vehicle_id.isin(["v0", "v1"])]
    x = np.column_stack([tr.speed, tr.acceleration])
    y = tr.fuel_rate.to_numpy()
    for alpha in (0.001, 0.1, 5.0):
        fit = linear.fit_lasso(linear.moments(train), alpha)
        xc, yc = x - x.mean(axis=0), y - y.mean()
        w = np.zeros(2)
        for _ in range(20000):  # plain coordinate descent as the brute force
            for j in range(2):
                rj = yc - xc @ w + xc[:, j] * w[j]
                rho = xc[:, j] @ rj / len(y)
                w[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / (xc[:, j] @ xc[:, j] / len(y))
        assert np.allclose(fit.coef, w, atol=1e-7), (alpha, fit.coef, w)


def _mean_r2(model, train, test):
    return experiments.holdout_scores(model, experiments.HoldoutData(None, None, train, test)) \
        .toPandas().r2.mean()


class Mean:
    def __init__(self, value):
        self.value = value

    def fit(self, df):
        return self

    def transform(self, df):
        from pyspark.sql import functions as F
        return df.withColumn("prediction", F.lit(self.value))


def test_knn_equals_brute_force_with_ties(spark):
    # Invented points: many identical training points, so ties at the k-th distance occur.
    rng = np.random.default_rng(3)
    rows = [(f"v{i % 3}", i, float(rng.integers(0, 4)), float(rng.integers(0, 4)),
             float(rng.normal())) for i in range(200)]
    train = spark.createDataFrame(rows, "vehicle_id string, bucket bigint, speed_z double, "
                                        "acceleration_z double, fuel_rate double")
    qs = [("q", i, float(a), float(b), 0.0) for i, (a, b) in
          enumerate([(0.5, 0.5), (3, 3), (10, -10), (1, 2)])]
    test = spark.createDataFrame(qs, train.schema)
    got = {r.bucket: r.prediction for r in KNNRegressor(5).fit(train).transform(test).collect()}
    pts = np.array([(r[2], r[3]) for r in rows])
    for i, (_, _, a, b, _) in enumerate(qs):
        d2 = (pts[:, 0] - a) ** 2 + (pts[:, 1] - b) ** 2
        order = sorted(range(len(rows)), key=lambda j: (d2[j], rows[j][0], rows[j][1]))[:5]
        assert np.isclose(got[i], np.mean([rows[j][4] for j in order]))


def test_knn_equals_brute_force_over_dense_and_sparse_regions(spark):
    # Invented points: a tight cluster beside a wide sparse halo, so queries
    # finish in different doubling rounds of the grid search.
    rng = np.random.default_rng(11)
    dense = rng.normal(0.0, 0.01, size=(300, 2))
    sparse = rng.uniform(-50.0, 50.0, size=(60, 2))
    pts = np.vstack([dense, sparse])
    rows = [(f"v{i % 4}", i, float(x), float(y), float(rng.normal()))
            for i, (x, y) in enumerate(pts)]
    train = spark.createDataFrame(rows, "vehicle_id string, bucket bigint, speed_z double, "
                                        "acceleration_z double, fuel_rate double")
    q_pts = np.vstack([rng.normal(0.0, 0.01, size=(20, 2)), rng.uniform(-80, 80, size=(20, 2))])
    qs = [("q", i, float(a), float(b), 0.0) for i, (a, b) in enumerate(q_pts)]
    test = spark.createDataFrame(qs, train.schema)
    got = {r.bucket: r.prediction for r in KNNRegressor(5).fit(train).transform(test).collect()}
    assert len(got) == len(qs)
    for i, (_, _, a, b, _) in enumerate(qs):
        d2 = (pts[:, 0] - a) ** 2 + (pts[:, 1] - b) ** 2
        order = sorted(range(len(rows)), key=lambda j: (d2[j], rows[j][0], rows[j][1]))[:5]
        assert np.isclose(got[i], np.mean([rows[j][4] for j in order]))


def test_extra_trees_repeat_under_a_seed(data):
    _, train, test, _ = data
    a = Standardized(ExtraTreesRegressor(5, 6, seed=7)).fit(train).transform(test)
    b = Standardized(ExtraTreesRegressor(5, 6, seed=7)).fit(train).transform(test)
    pa = sorted((r.bucket, r.prediction) for r in a.collect())
    pb = sorted((r.bucket, r.prediction) for r in b.collect())
    assert pa == pb


def test_one_wild_reading_keeps_the_cells_narrow(spark):
    # Invented points; the last one's speed is far beyond any vehicle's.
    rng = np.random.default_rng(17)
    pts = np.vstack([rng.normal(size=(400, 2)), [[1e5, 0.0]]])
    rows = [(f"v{i % 4}", i, float(x), float(y), float(rng.normal())) for i, (x, y) in enumerate(pts)]
    train = spark.createDataFrame(rows, "vehicle_id string, bucket bigint, speed_z double, "
                                        "acceleration_z double, fuel_rate double")
    model = KNNRegressor(5).fit(train)
    ref = train.select(train.speed_z.alias("x0"), train.acceleration_z.alias("x1"))
    assert model.start_width(ref, len(rows), 1e5) < 2 * model.start_width(ref.where("x0 < 1e5"), len(rows), 10.0)
    got = {r.bucket: r.prediction for r in model.transform(train.where("bucket < 20")).collect()}
    for i in range(20):
        d2 = ((pts - pts[i]) ** 2).sum(axis=1)
        assert np.isclose(got[i], np.mean([rows[j][4] for j in np.argsort(d2)[:5]]))


@pytest.mark.parametrize("name, family, settings", [
    ("Linear Regression", "linear", {}), ("Ridge", "linear", {"scaled": True}), ("Lasso", "linear", {}),
    ("Decision Tree", "tree", {}), ("Random Forest", "forest", {}), ("Extra Trees", "forest", {}),
    ("Gradient Boosting", "boosting", {}), ("KNN", "neighbours", {}), ("MLP", "neural", {}),
])
def test_saved_models_predict_the_same(spark, data, tmp_path, name, family, settings):
    _, train, test, _ = data
    spec = {"model_name": name, "family": family, "scaled": family != "linear", "n_trees": 3,
            "max_depth": 3, "max_iter": 5} | settings
    model = catalog.build(spec).fit(train)
    storage.save(spark, model, str(tmp_path / "model"))
    again = storage.load(spark, str(tmp_path / "model"))
    a = sorted((r.bucket, r.prediction) for r in model.transform(test).collect())
    b = sorted((r.bucket, r.prediction) for r in again.transform(test).collect())
    assert a and a == b


def test_unknown_model_names_are_refused():
    with pytest.raises(ValueError, match="Extra Ridge"):
        catalog.build({"model_name": "Extra Ridge", "family": "linear", "scaled": False})


def test_default_network_trains_as_long_as_the_leaderboards():
    listed = catalog.build({"model_name": "MLP", "family": "neural", "scaled": True}).estimator
    assert vars(MLPRegressor()) == vars(listed)
