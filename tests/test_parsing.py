"""Header binding, time parsing and value validation on invented export lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from fuelgrid import session
from fuelgrid.functions import columns as C
from fuelgrid.plans.fleet import Fleet
from fuelgrid.sources import exports

WIDE = ("time,received_at,cloud_event_id,TRACKS.MUNIC.GPS_SPEED (km/h),"
        "TRACKS.MUNIC.MDI_CC_DASHBOARD_FUEL_LEVEL_PERCENT (%),"
        "TRACKS.MUNIC.MDI_DASHBOARD_FUEL_LEVEL (%),TRACKS.MUNIC.MDI_OBD_FUEL (ml),"
        "TRACKS.MUNIC.MDI_OBD_SPEED (km/h)")
NARROW = ("time,received_at,cloud_event_id,TRACKS.MUNIC.GPS_SPEED (km/h),"
          "TRACKS.MUNIC.MDI_OBD_FUEL (ml)")


def lines_df(spark, files):
    rows = []
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((path, i, line))
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_cells_bind_to_each_files_own_header(spark):
    # Invented lines: the fuel counter is the 7th column in one layout, the 5th in the other.
    files = {
        "a/111.csv": [WIDE, "2024-01-01 00:00:01.500,x,1,10.0,,,500.0,12.0"],
        "b/222.csv": [NARROW, "2024-01-01 00:00:02,x,1, 20.5 ,700.0"],
    }
    got = {r.vehicle_id: r for r in exports.read_telemetry(lines_df(spark, files)).collect()}
    a, b = got["111"], got["222"]
    assert (a.gps_speed, a.obd_speed, a.fuel_consumed) == (10.0, 12.0, 500.0)
    assert (b.gps_speed, b.obd_speed, b.fuel_consumed) == (20.5, None, 700.0)
    assert a.ts == datetime(2024, 1, 1, 0, 0, 1) and b.ts == datetime(2024, 1, 1, 0, 0, 2)
    assert (a.has_obd, b.has_obd, b.has_fuel) == (True, False, True)


def test_tokens_junk_and_cell_counts(spark):
    # Invented dirty lines covering null tokens, infinities, junk and an extra cell.
    files = {"f/333.csv": [
        NARROW,
        "2024-01-01 00:00:01,x,1,NaN,null",
        "2024-01-01 00:00:02,x,1,inf,-inf",
        "2024-01-01 00:00:03,x,1,ERR,5",
        "2024-01-01 00:00:04,x,1,12,5,1",
        "not a time,x,1,3,4",
        "2026-02-30 10:00:00,x,1,3,4",
        "2024-01-01 00:00:01,x,1,NaN,null",
    ]}
    lines = lines_df(spark, files)
    dup = lines.where("line_no = 2").withColumn("line_no", F.lit(2).cast("bigint"))
    tel = {r.line_no: r for r in exports.read_telemetry(lines.unionByName(dup)).collect()}
    assert len(tel) == 7
    assert (tel[2].gps_speed, tel[2].fuel_consumed, tel[2].bad_value) == (None, None, False)
    assert (tel[3].gps_speed, tel[3].bad_value) == (None, False)
    assert tel[4].bad_value and tel[4].fuel_consumed == 5.0
    assert tel[5].bad_value and tel[5].gps_speed is None
    assert tel[6].ts is None and tel[7].ts is None
    q = {r.line_no: r.reason for r in exports.quarantine_bad_lines(lines).collect()}
    assert q == {4: "bad_value", 5: "cell_count", 6: "bad_time", 7: "bad_time"}


def test_vehicle_id_from_either_separator(spark):
    df = spark.createDataFrame([("x/y/123.csv",), ("C:\\d\\456.csv",), ("789.CSV",)], "p string")
    got = [r.v for r in df.select(C.vehicle_id_from_path(F.col("p")).alias("v")).collect()]
    assert got == ["123", "456", "789.CSV"]


def test_times_are_read_as_their_format_says(spark):
    # Made-up times: valid ones, others that a plain cast would take, and invalid dates.
    cells = ["2024-01-01 00:00:01", "2024-01-01 23:59:59.999", "2024-1-1 00:00:01", "2024-01-01", "2024-01-01T00:00:01",
             " 2024-01-01 00:00:01", "2024-01-01 00:00:01\n", "2024-01-01 00:00:01.5", "2024-01-01 00:00:01.123456",
             "2024-01-01 00:00:01Z", "2023-02-29 10:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:60", "0000-01-01 00:00:00", "", None]
    df = spark.createDataFrame([(x,) for x in cells], "cell string")
    plain = F.date_trunc("second", F.try_to_timestamp("cell", F.lit(C.TIME_FORMAT)))
    assert df.where(~C.parse_event_time(F.col("cell")).eqNullSafe(plain)).collect() == []
    assert df.where(C.parse_event_time(F.col("cell")).isNotNull()).count() >= 2


def test_shuffles_grow_with_the_lines(spark, sf0001, monkeypatch):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    n = Fleet(spark, sf0001).lines.count()
    assert spark.conf.get(name) == spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(session, "TASK_LINES", 50)
    telemetry = Fleet(spark, sf0001).telemetry
    assert int(spark.conf.get(name)) == -(-n // 50)
    monkeypatch.undo()
    assert telemetry.count() > 0 and Fleet(spark, sf0001).lines.count() == n


def test_lines_without_a_header_are_quarantined(spark):
    # Invented lines: the second file has lost its first line.
    df = lines_df(spark, {
        "a/111.csv": [NARROW, "2024-01-01 00:00:02,x,1,20.5,700.0"],
        "b/222.csv": [NARROW, "2024-01-01 00:00:02,x,1,20.5,700.0"],
    }).where("NOT (file_path = 'b/222.csv' AND line_no = 1)")
    assert exports.read_telemetry(df).count() == 2
    got = exports.quarantine_bad_lines(df).collect()
    assert [(r.file_path, r.line_no, r.reason) for r in got] == [("b/222.csv", 2, "cell_count")]
