"""Driving reports against worked examples and plain loops over made-up readings."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelgrid.operators import driving, scores
from fuelgrid.operators import timeseries as T
from fuelgrid.sources import exports

RANDOM = np.random.default_rng(12)
TELEMETRY = "vehicle_id string, s long, gps_speed double, obd_speed double, fuel_consumed double"
GRID = "vehicle_id string, pos long, speed double, fuel_consumed double"


def telemetry_of(spark, rows):
    return spark.createDataFrame(rows, TELEMETRY).repartition(3).withColumn("ts", F.timestamp_seconds("s"))


def made_up_readings(n=900):
    """Readings of two vehicles with pauses, repeated seconds, missing signals and counter resets."""
    rows = []
    for vehicle in ("a", "b"):
        s, fuel = 1_770_000_000, 0.0
        for _ in range(n):
            s += int(RANDOM.choice([0, 1, 20, 300, 600, 601, 4000], p=[.1, .4, .3, .1, .03, .03, .04]))
            fuel = 0.0 if RANDOM.random() < 0.02 else fuel + float(RANDOM.integers(0, 50))
            gps, obd, counter = (float(v) if RANDOM.random() < 0.5 else None
                                 for v in (RANDOM.integers(0, 90), RANDOM.integers(0, 90), fuel))
            rows.append((vehicle, s, gps, obd, counter))
    return rows


def plain_trips(rows, gap_s):
    gps, obd, fuel = defaultdict(list), defaultdict(list), {}
    for _, s, g, o, f in rows:
        if g is not None:
            gps[s].append(g)
        if o is not None:
            obd[s].append(o)
        if f is not None:
            fuel[s] = max(f, fuel.get(s, f))
    speed = {s: np.mean(gps.get(s) or obd[s]) for s in gps.keys() | obd.keys()}
    runs = []
    for s in sorted(speed):
        if not runs or s - runs[-1][-1] > gap_s:
            runs.append([])
        runs[-1].append(s)
    for run in runs:
        km = sum((b - a) * (speed[a] + speed[b]) / 7200 for a, b in zip(run, run[1:]))
        counter = [fuel[s] for s in sorted(fuel) if run[0] <= s <= run[-1]]
        rises = sum(max(b - a, 0) for a, b in zip(counter, counter[1:])) if len(counter) > 1 else None
        if km > 0:
            yield run[0], run[-1], km, max(speed[s] for s in run), rises


def test_trips_equal_a_plain_loop(spark, monkeypatch):
    rows = made_up_readings()
    expected = {(v, start): rest for v in "ab" for start, *rest in plain_trips([r for r in rows if r[0] == v], 600)}
    narrow = lambda *args, **settings: neighbours(*args, **settings | {"chunk_positions": 500})
    neighbours = T.with_neighbours
    for function in (neighbours, narrow):
        monkeypatch.setattr(T, "with_neighbours", function)
        found = driving.trips(telemetry_of(spark, rows)).withColumns(
            {"start": F.unix_seconds("trip_start"), "end": F.unix_seconds("trip_end")}).collect()
        assert len(found) == len(expected) > 50
        for r in found:
            end, km, top, fuel = expected[r.vehicle_id, r.start]
            assert (r.end, r.max_speed) == (end, top) and r.km == pytest.approx(km)
            assert r.fuel_ml == (None if fuel is None else pytest.approx(fuel))


def test_a_minute_at_60_is_a_kilometre(spark):
    trip = driving.trips(telemetry_of(spark, [("v", 0, 60.0, 1.0, None), ("v", 60, None, 60.0, 5.0)])).collect()
    assert [(r.km, r.max_speed, r.fuel_ml) for r in trip] == [(1.0, 60.0, None)]


def test_traffic_counts_buckets_with_a_reading(spark):
    example = telemetry_of(spark, [("v", s, 1.0, None, None) for s in (0, 1, 40, 100, 100)] + [("v", 70, None, None, None)])
    found = driving.measured_traffic(example, [30]).first()
    assert (found.n_messages, found.measured_saved_pct) == (3, 25.0)
    assert found.nominal_saved_pct == pytest.approx(96.67, abs=0.01)
    rows, periods = made_up_readings(), [1, 30, 60, 86_400]
    counts = {r.period_s: r.n_messages for r in driving.measured_traffic(telemetry_of(spark, rows), periods).collect()}
    sent = [(v, s) for v, s, *signals in rows if any(x is not None for x in signals)]
    assert counts == {p: len({(v, s // p) for v, s in sent}) for p in periods}
    empty = driving.measured_traffic(example.limit(0), [30]).first()
    assert (empty.n_messages, empty.measured_saved_pct) == (0, None)


def test_idle_share(spark):
    rows = [("v", i, s, f) for i, (s, f) in enumerate([(0, 5), (0, 8), (0, 8), (20, 30)])]
    rows += [("reset", 0, 0, 9), ("reset", 1, 0, 2), ("reset", 2, None, 3), ("reset", 9, 0, 4), ("none", 0, 3, None)]
    grid = spark.createDataFrame([(v, p, *[None if x is None else float(x) for x in r]) for v, p, *r in rows], GRID)
    found = {r.vehicle_id: tuple(r)[1:] for r in driving.idle_share(grid).collect()}
    assert found == {"v": (4, 1, 1, 0.25), "reset": (3, 1, 0, pytest.approx(1 / 3)), "none": (0, 0, 0, None)}


def test_daily_fuel_use(spark):
    features = spark.createDataFrame(
        [("v", 2879, 60.0, 1.0), ("v", 2878, 60.0, 1.0), ("v", 2880, 0.0, 2.0)],
        "vehicle_id string, bucket long, speed double, fuel_rate double")
    found = {r.day: tuple(r)[2:] for r in driving.daily_fuel_use(features, 30).collect()}
    assert found == {date(1970, 1, 1): (2, 1.0, 60.0, 6.0), date(1970, 1, 2): (1, 0.0, 60.0, None)}


def test_counter_jumps(spark):
    steps = spark.createDataFrame(
        [("a", 1, None), ("a", 2, -9.0), ("a", 3, 50.0), ("a", 4, 70.0), ("a", 5, 10.0), ("b", 1, 3.0), ("c", 1, -1.0)],
        "vehicle_id string, bucket long, fuel_increment double")
    features = steps.where("bucket IN (4, 5)").select("vehicle_id", "bucket")
    found = {r.vehicle_id: tuple(r)[1:] for r in driving.counter_jumps(steps, features, 40).collect()}
    assert found == {"a": (3, 70.0, 2, 120.0, 1), "b": (1, 3.0, 0, 0.0, 0)}


def test_weekly_drift(spark):
    """Made-up predictions of two weeks; the second begins with a Monday's first bucket."""
    monday = datetime(2026, 3, 2, tzinfo=timezone.utc)
    at = lambda hours: int((monday + timedelta(hours=hours)).timestamp()) // 3600
    rows = [("a", at(-1), 1.0), ("a", at(-2), -1.0), ("b", at(-5), 3.0), ("a", at(0), 1.0), ("a", at(30), None)]
    log = spark.createDataFrame([("r", "m", 3600, v, b, 5.0, None if e is None else 5 + e, i) for i, (v, b, e) in enumerate(rows)],
                                "run_id string, model_name string, period_s int, vehicle_id string, bucket long, "
                                "actual_rate double, predicted_rate double, pred_id long")
    found = {r.week: tuple(r)[4:] for r in scores.weekly_drift(log.union(log)).collect()}
    assert found == {date(2026, 2, 23): (3, 2, 1.5, 2.0, 1.0), date(2026, 3, 2): (1, 1, 1.0, 1.0, 0.5)}


def test_overlapping_exports_merge_whole_lines(spark):
    """Made-up exports: an event in three files, one of them unlisted, and ids that aren't 19 digits."""
    event, other = "1" * 19, "2" * 19
    header = "time,cloud_event_id,TRACKS.MUNIC.GPS_SPEED (km/h),TRACKS.MUNIC.MDI_OBD_FUEL (ml)"
    line = lambda event_id, speed: f"2026-01-01 00:00:00, {event_id} ,{speed},"
    files = {"x/v.csv": [line(event, 1), line(other, 2), line("12", 3)], "y/v.csv": [line(event, ""), line(event, "")],
             "z/v.csv": [line(event, 9)], "y/w.csv": [line(event, 4)]}
    rows = [(name, i, text) for name, lines in files.items() for i, text in enumerate([header, *lines], 1)]
    lines = spark.createDataFrame(rows + rows[:3], "file_path string, line_no long, line string")
    listed = spark.createDataFrame([("x/v.csv", 1), ("y/v.csv", 5), ("y/w.csv", 1)], "file_path string, exported_at long")
    telemetry = exports.usable(exports.read_telemetry(lines, extra=("event_id",)))
    found = {(r.vehicle_id, r.event_id): (r.gps_speed, r.file_path, r.line_no, r.n_copies)
             for r in exports.merge_events(telemetry, listed).collect()}
    assert found == {("v", event): (None, "y/v.csv", 3, 4), ("v", other): (2.0, "x/v.csv", 3, 1),
                     ("w", event): (4.0, "y/w.csv", 2, 1)}
