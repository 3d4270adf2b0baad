"""Results that must survive interruptions, odd line ends and empty groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fuelgrid.functions import columns as C
from fuelgrid.operators import scores
from fuelgrid.plans import ingest


def test_white_space_of_any_system_is_trimmed(spark):
    # Made-up cells with tabs and Windows line ends.
    df = spark.createDataFrame([("12.0\t",), ("\r",), (" 7\r\n",), ("x\t",)], "cell string")
    rows = df.select(C.signal_value(F.col("cell")), C.signal_is_bad(F.col("cell"))).collect()
    assert [tuple(r) for r in rows] == [(12.0, False), (None, False), (7.0, False), (None, True)]


def test_histogram_states_the_groups_range(spark):
    rows = [("r", "m", 30, str(i), float(i), 0.1, 60) for i in range(5)]
    df = spark.createDataFrame(rows, "run_id string, model_name string, period_s int, vehicle_id string, r2 double, rmse double, n_rows long")
    found = scores.score_histogram(df, bins=2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in found] == [(0.0, 4.0, 2), (0.0, 4.0, 3)]


def test_interrupted_merge_keeps_the_last_version(spark, sf0001, tmp_path, monkeypatch):
    lines = spark.read.parquet(f"{sf0001}/export_lines.parquet")
    files = [r.file_path for r in lines.select("file_path").distinct().orderBy("file_path").limit(4).collect()]
    batch = lambda names: spark.createDataFrame([(x,) for x in names], "file_path string")
    store = ingest.FeatureStore(spark, str(tmp_path / "store"))
    assert store.current() is None
    first = store.merge(lines, batch(files[:2]))
    write, calls = ingest.writers.write_table, []

    def fail_late(df, path, partition_by=None):
        calls.append(path)
        if len(calls) == 3:
            raise OSError("made-up loss of the cluster")
        write(df, path, partition_by)

    monkeypatch.setattr(ingest.writers, "write_table", fail_late)
    with pytest.raises(OSError):
        store.merge(lines, batch(files[2:]))
    assert store.current() == first
    monkeypatch.setattr(ingest.writers, "write_table", write)
    store.merge(lines, batch(files[2:]))
    whole = ingest.FeatureStore(spark, str(tmp_path / "whole"))
    whole.merge(lines, batch(files))
    for part in ("features", "audit"):
        got, want = getattr(store, part)(), getattr(whole, part)()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_merge_rewrites_only_the_parts_it_touches(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/export_lines.parquet")
    files = lines.select("file_path").distinct()
    store = ingest.FeatureStore(spark, str(tmp_path / "store"), n_parts=16)
    first = store.merge(lines, files)
    features = store.features().collect()
    assert set(store.parts().values()) <= {first, None}
    second = ingest.FeatureStore(spark, str(tmp_path / "store")).merge(lines, files.orderBy("file_path").limit(1))
    assert len(store.parts()) == 16 and list(store.parts().values()).count(second) == 1
    assert len(list((tmp_path / "store" / "versions" / second / "audit").glob("part=*"))) == 1
    assert sorted(store.features().collect()) == sorted(features)


def test_a_vehicle_with_many_short_files_is_spread(spark, tmp_path, monkeypatch):
    # Invented exports: forty files of one vehicle, with five lines each.
    monkeypatch.setattr(ingest, "LINES_PER_FILE", 50)
    header = "time,TRACKS.MUNIC.GPS_SPEED (km/h)"
    rows = [(f"{day}/v.csv", i, header if i == 1 else f"2024-01-01 00:00:0{i},1.0") for day in range(40) for i in range(1, 7)]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    root = tmp_path / "table"
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalescing, "false")  # or Spark puts such small slices together again
    try:
        found = ingest.ingest_exports(spark, lines, lines.select("file_path").distinct(), str(root))
    finally:
        spark.conf.unset(coalescing)
    assert found.count() == 200 == found.select("file_path", "line_no").distinct().count()
    assert len(list(root.rglob("telemetry/vehicle_id=v/*.parquet"))) > 1


def test_repeated_ingestion_leaves_one_table(spark, tmp_path):
    # Invented lines: one good and one bad, and a file without data.
    header = "time,TRACKS.MUNIC.GPS_SPEED (km/h),TRACKS.MUNIC.MDI_OBD_FUEL (ml)"
    good = [("a/1.csv", i, f"2024-01-01 00:00:{i:02d},1.0,2.0") for i in range(2, 50)]
    lines = spark.createDataFrame(
        [("a/1.csv", 1, header), *good, ("a/1.csv", 50, "x,1.0,2.0"), ("a/2.csv", 1, header)],
        "file_path string, line_no bigint, line string").repartition(6)
    files = spark.createDataFrame([("a/1.csv",), ("a/2.csv",), ("a/3.csv",)], "file_path string")
    root = str(tmp_path / "table")
    for run in (1, 2):
        assert ingest.ingest_exports(spark, lines, files, root).count() == len(good)
        number, version = ingest.last_commit(spark, root)
        assert number == run
    newest = tmp_path / "table" / "versions" / version
    assert len(list((newest / "telemetry").rglob("*.parquet"))) == 1
    counts = spark.read.parquet(str(newest / "file_counts")).orderBy("file_path").collect()
    assert [tuple(r) for r in counts] == [("a/1.csv", 49, 48, 1), ("a/2.csv", 0, 0, 0), ("a/3.csv", 0, 0, 0)]
