"""Folds of whole vehicles, and what is built on their predictions."""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pytest

from fuelgrid.plans import crossvalidation

SCHEMA = "vehicle_id string, bucket long, speed double, acceleration double, fuel_rate double"


@pytest.fixture(scope="module")
def features(spark):
    """Made-up driving of seven vehicles; ``v3`` burns half as much again as the others."""
    random, rows = np.random.default_rng(2), []
    for v in range(7):
        for bucket in range(150):
            speed = float(random.uniform(0, 120))
            rows.append((f"v{v}", bucket, speed, float(random.normal()), (0.2 + speed / 100) * (1.5 if v == 3 else 1)))
    return spark.createDataFrame(rows, SCHEMA)


def test_vehicles_are_dealt_in_turn(features):
    found = {r.vehicle_id: r.fold for r in crossvalidation.deal_folds(features).collect()}
    order = sorted((f"v{i}" for i in range(7)), key=lambda v: md5(f"42:{v}".encode()).hexdigest())
    assert found == {v: i % 5 for i, v in enumerate(order)}


def test_excess_fuel_names_the_thirsty_vehicle(spark, features):
    predicted = crossvalidation.predict_folds(spark, features, [40], [4])
    found = {r.vehicle_id: r for r in crossvalidation.excess_fuel(predicted, 120).collect()}
    assert len(found) == 7 and {r.n_buckets for r in found.values()} == {150}
    assert max(found, key=lambda v: found[v].excess_pct) == "v3" and 25 < found["v3"].excess_pct < 60


def test_a_vehicle_never_trains_its_own_model(spark, features):
    """Doubling a vehicle's fuel doubles what it used and leaves what is expected of it."""
    doubled = features.selectExpr("vehicle_id", "bucket", "speed", "acceleration",
                                  "IF(vehicle_id = 'v5', 2, 1) * fuel_rate AS fuel_rate")
    before, after = (
        crossvalidation.excess_fuel(crossvalidation.predict_folds(spark, rows, [10], [3]), 120)
        .where("vehicle_id = 'v5'").first() for rows in (features, doubled))
    assert after.fuel_ml == pytest.approx(2 * before.fuel_ml)
    assert after.expected_ml == pytest.approx(before.expected_ml)


def test_settings_are_ranked(spark, features):
    table = crossvalidation.rank_settings(crossvalidation.predict_folds(spark, features, [1, 40], [4])).collect()
    assert {(r.n_trees, r.rank, r.n_vehicles) for r in table} == {(40, 1, 7), (1, 2, 7)}


def test_one_vehicle_has_no_folds(spark, features):
    assert crossvalidation.predict_folds(spark, features.where("vehicle_id = 'v1'"), [1], [1]) is None
