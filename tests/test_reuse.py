"""Costly steps run once: parsing, cleaning, sorting, and what they leave on disk."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fuelgrid import jobs, session
from fuelgrid.operators import cleaning
from fuelgrid.operators import timeseries as T
from fuelgrid.plans import deployment
from fuelgrid.plans.fleet import Fleet
from fuelgrid.sources import exports


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_line_is_split_once(spark):
    lines = spark.createDataFrame([("a.csv", 1, "time")], "file_path string, line_no bigint, line string")
    own = optimized(exports.parse_lines(lines).select("ts", *T.SIGNALS, "bad_value"))
    assert own.count("split(line") == 1


def test_neighbours_take_one_sort(spark):
    rows = spark.range(9).select(F.lit("v").alias("vehicle_id"), F.col("id").alias("pos"))
    near = T.with_neighbours(rows, {"row": F.struct("pos")}, include_row=False)
    assert "pos#" in optimized(near) and "pos DESC" not in near._jdf.queryExecution().toString()
    found = {r.pos: (r._prev_row, r._next_row) for r in near.collect()}
    assert found[4] == ((3,), (5,)) and found[0][0] is None and found[8][1] is None


def test_strategies_share_one_cleaning(spark, sf001, monkeypatch):
    runs, clean = [], Fleet.clean
    monkeypatch.setattr(Fleet, "clean", lambda self, *a: runs.append(a) or clean(self, *a))
    assert jobs.compare_strategies(spark, sf001).count() == 2 and len(runs) == 1


def test_kept_telemetry_is_not_parsed_again(spark, sf001):
    fleet = Fleet(spark, sf001)
    n = fleet.telemetry.count()
    fleet.keep_telemetry()
    assert fleet.telemetry.count() == n and not any("export_lines" in f for f in fleet.telemetry.inputFiles())
    driving = deployment.driving(fleet.telemetry, 120)
    assert all("speed_grid" in f for f in driving.inputFiles())


def test_headers_are_found_once(spark, sf001):
    fleet = Fleet(spark, sf001)
    assert "InMemoryRelation" in optimized(fleet.telemetry)
    assert "InMemoryRelation" in optimized(fleet.header_flags)
    lines = fleet.table("export_lines")
    own = exports.vehicle_header_flags(exports.column_places(lines))
    assert sorted(map(tuple, fleet.header_flags.collect())) == sorted(map(tuple, own.collect()))


def test_released_cleaning_leaves_no_tables(spark):
    rows = [("a", i, 1.0, None, float(i)) for i in range(60)]
    buckets = spark.createDataFrame(
        rows, "vehicle_id string, bucket bigint, gps_speed double, obd_speed double, fuel_consumed double"
    ).withColumns({"has_gps": F.lit(True), "has_obd": F.lit(False)})
    root = session.shared_root(spark).removeprefix("file:") + "/fuelgrid"
    held = lambda: {name: len(os.listdir(f"{root}/{name}")) for name in ("filled", "rates", "quartiles", "gates")
                    if os.path.isdir(f"{root}/{name}")}
    before = held()
    cleaned = cleaning.Cleaned(buckets, 1, cleaning.LINEAR)
    assert cleaned.features.isEmpty() and held() != before
    cleaned.release()
    assert all(before.get(name, 0) == n for name, n in held().items())


def test_task_input_is_bounded(spark):
    session.configure(spark)
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        assert spark.conf.get(name) == session.TASK_BYTES
