"""Grid positions, bounded spine and fills against worked examples and a dense brute force."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelgrid.operators import cleaning, timeseries as T

EPOCH = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "vehicle_id string, bucket bigint, gps_speed double, obd_speed double, fuel_consumed double"


def buckets_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_positions_step_over_holes_between_spans(spark):
    # One signal at 0 s and 60 s, another at 300 s and 360 s, 60 s buckets.
    rows = [("v", 0, 1.0, None, None), ("v", 1, 2.0, None, None),
            ("v", 5, None, None, 10.0), ("v", 6, None, None, 11.0)]
    got = T.densify_buckets(buckets_df(spark, rows)).orderBy("bucket").collect()
    assert [(r.bucket, r.pos) for r in got] == [(0, 0), (1, 1), (5, 2), (6, 3)]


def _series_rows(values):
    # The first and last positions carry a second signal so the grid spans them all.
    rows = []
    for i, v in enumerate(values):
        anchor = 1.0 if i in (0, len(values) - 1) else None
        if v is not None or anchor is not None:
            rows.append(("v", i, v, anchor, None))
    return rows


def _filled(spark, values, fill, limit):
    b = buckets_df(spark, _series_rows(values))
    if fill == "linear":
        spine = T.bounded_spine(b, 0, limit)
        out = T.interpolate_linear(spine, ["gps_speed"], limit)
    else:
        spine = T.bounded_spine(b, limit, limit)
        out = T.carry_fill(spine, ["gps_speed"], limit)
    got = {r.pos: r.gps_speed for r in out.collect()}
    return [got.get(i) for i in range(len(values))]


def test_linear_fill_worked_example(spark):
    values = [None, 0.0, None, None, None, None, None, None, None, 80.0, None, None]
    assert _filled(spark, values, "linear", 5) == [
        None, 0.0, 10.0, 20.0, 30.0, 40.0, 50.0, None, None, 80.0, 80.0, 80.0]


def test_forward_then_backward_fill_worked_example(spark):
    values = [None, 0.0, None, None, None, None, None, None, None, 80.0, None, None]
    assert _filled(spark, values, "carry", 3) == [
        0.0, 0.0, 0.0, 0.0, 0.0, None, 80.0, 80.0, 80.0, 80.0, 80.0, 80.0]


def dense_linear(values, limit):
    out = list(values)
    known = [i for i, v in enumerate(values) if v is not None]
    for i, v in enumerate(values):
        if v is not None:
            continue
        prev = [p for p in known if p < i]
        nxt = [q for q in known if q > i]
        if not prev or i - prev[-1] > limit:
            continue
        p = prev[-1]
        if nxt:
            q = nxt[0]
            out[i] = values[p] + (values[q] - values[p]) * (i - p) / (q - p)
        else:
            out[i] = values[p]
    return out


def dense_carry(values, limit):
    fwd = list(values)
    last = None
    for i, v in enumerate(values):
        if v is not None:
            last = i
        elif last is not None and i - last <= limit:
            fwd[i] = values[last]
    out = list(fwd)
    for i in range(len(values)):
        if out[i] is None:
            later = [j for j in range(i + 1, len(values)) if fwd[j] is not None]
            if later and later[0] - i <= limit:
                out[i] = fwd[later[0]]
    return out


series = st.lists(st.one_of(st.none(), st.integers(0, 120).map(float)), min_size=2, max_size=30)


@settings(max_examples=15, deadline=None)
@given(series)
def test_linear_fill_equals_dense_grid(spark, values):
    expected = dense_linear(values, 5)
    got = _filled(spark, values, "linear", 5)
    for i, (g, e) in enumerate(zip(got, expected)):
        if e is None:
            assert g is None, (i, got, expected)
        else:
            assert g is not None and math.isclose(g, e, rel_tol=1e-12, abs_tol=1e-12), (i, got, expected)


@settings(max_examples=15, deadline=None)
@given(series)
def test_carry_fill_equals_dense_grid(spark, values):
    assert _filled(spark, values, "carry", 3) == dense_carry(values, 3)


def test_resample_mean_counts_every_reading(spark):
    ts = [EPOCH + timedelta(seconds=s) for s in (0, 0, 5, 31)]
    rows = [("v", t, g, None, None) for t, g in zip(ts, (10.0, 20.0, 30.0, 40.0))]
    df = spark.createDataFrame(
        rows, "vehicle_id string, ts timestamp, gps_speed double, obd_speed double, "
              "fuel_consumed double")
    got = {r.bucket: r.gps_speed for r in T.resample_mean(df, 30).collect()}
    base = int(EPOCH.timestamp()) // 30
    assert got == {base: 20.0, base + 1: 40.0}


def test_period_must_divide_a_day():
    for bad in (7, 0, -30):
        try:
            T.check_period(bad)
        except ValueError:
            continue
        raise AssertionError(f"{bad} accepted")


def test_three_presets_on_one_vehicle(spark):
    # Invented readings: 10 s buckets, every signal in the header.
    rows = [
        ("v", 0, None, 15.0, 100.0), ("v", 1, None, 25.0, 110.0),
        ("v", 3, 45.0, 44.0, 150.0), ("v", 4, 50.0, 49.0, 5.0), ("v", 5, 40.0, 41.0, 35.0),
    ]
    b = buckets_df(spark, rows).withColumns({"has_gps": F.lit(True), "has_obd": F.lit(True)})
    open_gates = dict(min_filled=0, min_rates=0, min_clean=0)
    expected = {
        "linear": {1: (25.0, 10.0, 1.0), 2: (35.0, 10.0, 2.0), 3: (45.0, 10.0, 2.0),
                   5: (40.0, -10.0, 3.0)},
        "linear_complete": {3: (45.0, 10.0, 2.0), 5: (40.0, -10.0, 3.0)},
        "carry_complete": {3: (45.0, 20.0, 4.0), 5: (40.0, -10.0, 3.0)},
    }
    for name, want in expected.items():
        base = cleaning.PRESETS[name]
        preset = cleaning.Preset(base.fill, base.complete_cases, base.fill_limit, **open_gates)
        ann = cleaning.Cleaned(b, 10, preset).rates.where("passes_drop").collect()
        got = {r.bucket: (r.speed, r.acceleration, r.fuel_rate) for r in ann}
        assert got.keys() == want.keys(), (name, got)
        for k, v in want.items():
            assert np.allclose(got[k], v), (name, k, got[k], v)


def test_quartile_fences_and_zero_spread(spark):
    def rates(vehicle, values):
        # Counter readings whose increments over 1 s buckets are the given rates.
        out, total = [(vehicle, 0, 1.0, None, 0.0)], 0.0
        for i, r in enumerate(values, start=1):
            total += r
            out.append((vehicle, i, 1.0, None, total))
        return out

    rows = rates("a", [1, 2, 3, 4, 5, 100]) + rates("b", [0, 0, 0, 0, 9])
    b = buckets_df(spark, rows).withColumns({"has_gps": F.lit(True), "has_obd": F.lit(False)})
    preset = cleaning.Preset("linear", False, 5, min_filled=0, min_rates=0, min_clean=0)
    cleaned = cleaning.Cleaned(b, 1, preset)
    q = {r.vehicle_id: (r.q1, r.q3) for r in cleaned.quartiles.collect()}
    assert q["a"] == (2.25, 4.75)
    assert q["b"] == (0.0, 0.0)
    kept = sorted(r.fuel_rate for r in cleaned.features.where("vehicle_id = 'a'").collect())
    assert kept == [1, 2, 3, 4, 5]
    assert cleaned.features.where("vehicle_id = 'b'").count() == 0


def test_rates_need_no_quartiles(spark):
    b = buckets_df(spark, [("a", i, 1.0, None, float(i)) for i in range(60)]).withColumns(
        {"has_gps": F.lit(True), "has_obd": F.lit(False)})
    cleaned = cleaning.Cleaned(b, 1, cleaning.LINEAR)
    assert cleaned.counted.count() == 60 and "quartiles" not in vars(cleaned)
    assert cleaned.features.isEmpty() and "quartiles" in vars(cleaned)


def test_chunk_size_does_not_matter(spark):
    # Invented readings with gaps, resets and a far stray bucket.
    rng = np.random.default_rng(5)
    rows, total = [("a", -4000, 3.0, None, None)], 0.0
    for i in np.flatnonzero(rng.random(160) < 0.5).tolist():
        total = 0.0 if i == 80 else total + float(rng.integers(0, 9))
        rows.append(("a", i, float(rng.integers(0, 90)) if i % 3 else None, float(i), total))
    b = buckets_df(spark, rows).withColumns({"has_gps": F.lit(True), "has_obd": F.lit(True)})
    for fill in ("linear", "carry"):
        preset = cleaning.Preset(fill, False, 5, min_filled=0, min_rates=0, min_clean=0)
        whole, cut, single = (
            sorted(map(str, cleaning.Cleaned(b, 10, preset, chunk_positions=size).fenced.select(
                *cleaning.FEATURE_COLUMNS, "pos", "fuel_increment", "in_fence").collect()))
            for size in (10**9, 7, 1))
        assert len(whole) > 100 and whole == cut == single


def test_quantiles_equal_a_sort(spark):
    rng = np.random.default_rng(1)
    values = {"a": rng.exponential(3, 500), "b": rng.integers(0, 4, 101) / 2, "c": np.zeros(3),
              "d": np.array([7.0]), "e": np.array([1e-9, 5e9])}
    df = spark.createDataFrame([(k, float(x)) for k, v in values.items() for x in v],
                               "vehicle_id string, x double")
    got = cleaning.exact_quantiles(df, "x", {"low": 0.25, "high": 0.75}).collect()
    assert len(got) == len(values)
    for r in got:
        assert np.allclose((r.low, r.high), np.quantile(values[r.vehicle_id], [0.25, 0.75]), rtol=1e-12)


def test_means_do_not_depend_on_the_order_of_readings(spark):
    # Made-up speeds of one vehicle, the same ones in two orders.
    speeds = [(i % 50, 100 * abs(math.sin(i))) for i in range(1000)]
    means = []
    for rows in (speeds, speeds[::-1]):
        df = spark.createDataFrame(rows, "bucket int, speed double").coalesce(1)
        means.append({r.bucket: r.mean for r in df.groupBy("bucket").agg(T.steady_mean("speed").alias("mean")).collect()})
    assert means[0] == means[1]
    assert means[0][7] == pytest.approx(sum(v for b, v in speeds if b == 7) / 20, rel=1e-15)
