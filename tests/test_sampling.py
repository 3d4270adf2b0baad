"""Vehicle splits and exact row caps."""

from __future__ import annotations

import hashlib

import pytest

from fuelgrid.operators import sampling


def test_training_sizes_per_policy():
    sizes = {p: [sampling.training_size(p, n) for n in (4, 130, 131, 150)]
             for p in ("fleet", "leaderboard")}
    assert sizes == {"fleet": [3, 104, 104, 120], "leaderboard": [3, 104, 130, 130]}


def test_split_follows_seeded_hash_order(spark):
    ids = [f"99000{i:010d}" for i in range(40)]
    vehicles = spark.createDataFrame([(v,) for v in ids], "vehicle_id string")
    got = {r.vehicle_id: (r.ord, r.split) for r in
           sampling.split_vehicles(vehicles, "fleet").collect()}
    order = sorted(ids, key=lambda v: (hashlib.md5(f"42:{v}".encode()).hexdigest(), v))
    assert [got[v][0] for v in order] == list(range(1, 41))
    assert sum(s == "train" for _, s in got.values()) == 32


def test_split_fails_without_test_vehicles(spark):
    vehicles = spark.createDataFrame([("1",)], "vehicle_id string")
    with pytest.raises(ValueError):
        sampling.split_vehicles(vehicles, "leaderboard")


def test_cap_is_exact_and_reproducible(spark):
    rows = spark.createDataFrame([(f"v{i % 7}", i) for i in range(500)],
                                 "vehicle_id string, bucket bigint")
    a = sorted(tuple(r) for r in sampling.cap_training_rows(rows, 123).collect())
    b = sorted(tuple(r) for r in sampling.cap_training_rows(rows, 123).collect())
    assert len(a) == 123 and a == b
    want = sorted(((f"v{i % 7}", i) for i in range(500)),
                  key=lambda t: (hashlib.md5(f"42:{t[0]}:{t[1]}".encode()).hexdigest(), t))[:123]
    assert a == sorted(want)
    assert sampling.cap_training_rows(rows, 1000).count() == 500
