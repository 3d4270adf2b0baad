"""Predictions of a stream against a plain computation over all readings."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelgrid.streaming.predictions import read_predictions, start_prediction_stream

HEADER = "time,TRACKS.MUNIC.GPS_SPEED (km/h),TRACKS.MUNIC.MDI_OBD_SPEED (km/h)"
START = datetime(2026, 2, 2, 23, 0, tzinfo=UTC)


class Doubling:
    """A made-up model."""

    def transform(self, df):
        return df.withColumn("prediction", 2 * F.col("speed") + F.col("acceleration"))


def made_up_files():
    """Readings of two vehicles over three hours around midnight, each vehicle's spread over five files."""
    random, files = np.random.default_rng(3), {}
    for vehicle in ("100000000000001", "100000000000002"):
        for i in range(5):
            at = random.choice(10_800, 12, replace=False)
            files[f"f{i}/{vehicle}.csv"] = [(int(s), *((int(v), None) if s % 3 else (None, int(v)))) for s, v in zip(at, random.integers(0, 120, 12), strict=True)]
    return files


def plain_predictions(files):
    signals = defaultdict(lambda: ([], []))
    for path, readings in files.items():
        for second, gps, obd in readings:
            bucket = int((START + timedelta(seconds=second)).timestamp()) // 120
            for held, value in zip(signals[path[-19:-4], bucket], (gps, obd), strict=True):
                held += [] if value is None else [value]
    speeds = {key: np.mean(gps or obd) for key, (gps, obd) in signals.items()}
    out = {}
    for vehicle, bucket in speeds:
        earlier = [b for v, b in speeds if v == vehicle and b < bucket]
        if earlier:
            near = bucket - max(earlier) <= 4
            step = speeds[vehicle, bucket] - speeds[vehicle, max(earlier)] if near else 0.0
            out[vehicle, bucket] = (speeds[vehicle, bucket], step, 2 * speeds[vehicle, bucket] + step)
    return out


def test_late_files_correct_predictions(spark, tmp_path):
    files = made_up_files()
    landing, table, checkpoint = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))
    time = lambda second: (START + timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S")
    for part in (0, 1, 2):
        lines = []
        for path in sorted(files)[part::3]:
            cells = [HEADER, *(f"{time(s)},{'' if g is None else g},{'' if o is None else o}" for s, g, o in files[path])]
            lines += [(path, i + 1, line) for i, line in enumerate(cells)]
        spark.createDataFrame(lines, "file_path string, line_no bigint, line string").repartition(2, "file_path").write.mode("append").parquet(landing)
        start_prediction_stream(spark, landing, table, checkpoint, Doubling(), files_per_trigger=1).awaitTermination()
    found = {(x.vehicle_id, x.bucket): tuple(x)[2:] for x in read_predictions(spark, table).collect()}
    expected = plain_predictions(files)
    assert found.keys() == expected.keys() and len(found) > 50
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)


def test_no_model(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))
    rows = [("a/100000000000001.csv", i + 1, x) for i, x in enumerate([HEADER, "2026-02-02 10:00:00,5,", "2026-02-02 10:02:00,7,"])]
    spark.createDataFrame(rows, "file_path string, line_no bigint, line string").coalesce(1).write.parquet(landing)
    start_prediction_stream(spark, landing, table, checkpoint, None).awaitTermination()
    assert [tuple(x)[2:] for x in read_predictions(spark, table).collect()] == [(7.0, 2.0, None)]


def test_sums_of_a_day_are_written_together(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))
    # Made-up readings: 30 vehicles on the same two days.
    rows = [(f"a/{100000000000001 + v}.csv", i + 1, x) for v in range(30)
            for i, x in enumerate([HEADER, f"2026-02-02 10:00:00,{v},", f"2026-02-03 10:00:00,{v},"])]
    spark.createDataFrame(rows, "file_path string, line_no bigint, line string").coalesce(1).write.parquet(landing)
    # Small partitions stay apart, as those of a large fleet do.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        start_prediction_stream(spark, landing, table, checkpoint, None).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    days = list((tmp_path / "table/speeds/batch_id=0").glob("day=*"))
    assert len(days) == 2 and all(len(list(day.glob("*.parquet"))) == 1 for day in days)
