"""Models at work: the cut after a vehicle's first readings, corrections, and fuel estimates."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelgrid.models import correction
from fuelgrid.operators import cleaning
from fuelgrid.plans import deployment

RANDOM = np.random.default_rng(8)
START = datetime(2026, 3, 1, 22)
TELEMETRY = ("vehicle_id string, ts timestamp, gps_speed double, obd_speed double, fuel_consumed double, "
             "bad_value boolean")


def test_cut_is_the_bucket_of_the_nth_reading(spark):
    rows = []
    for vehicle, n in (("a", 300), ("b", 100), ("c", 99)):
        times = [START + timedelta(seconds=int(s)) for s in RANDOM.integers(0, 3 * 86_400, n)]
        rows += [(vehicle, t, 1.0, None, None, False) for t in times]
        rows += [(vehicle, START, None, None, None, False), (vehicle, None, 5.0, None, None, False)]
    summary = cleaning.bucket_summary(spark.createDataFrame(rows, TELEMETRY), 30)
    found = {r.vehicle_id: r.cut for r in deployment.bucket_of_reading(summary, 100, 30).collect()}
    spark_seconds = spark.createDataFrame(rows, TELEMETRY).where("ts IS NOT NULL AND gps_speed IS NOT NULL").select(
        "vehicle_id", F.unix_seconds("ts").alias("s")).toPandas()
    expected = {v: sorted(part["s"])[99] // 30 for v, part in spark_seconds.groupby("vehicle_id") if len(part) >= 100}
    assert found == expected and set(found) == {"a", "b"}


def test_corrections_lower_the_error_of_later_rows(spark):
    """Each made-up vehicle burns a share more or less than the fleet's model says."""
    rows = []
    for v in range(12):
        for bucket in range(200):
            p = float(RANDOM.uniform(0.2, 2))
            rows.append((f"v{v}", bucket, p * (0.6 + 0.08 * v) + float(RANDOM.normal()) * 0.05, p))
    rows += [("one", 1, 2.0, 1.0), ("one", 9, 2.0, 1.0), ("late", 7, 1.0, 1.0), ("late", 8, 2.0, 1.0)]
    predicted = spark.createDataFrame(rows, "vehicle_id string, bucket long, fuel_rate double, prediction double")
    cut = F.when(F.col("vehicle_id").isin("one", "late"), 5).otherwise(60)
    cuts = predicted.select("vehicle_id").distinct().withColumn("cut", cut)
    found = deployment.tuned_scores(predicted, cuts).toPandas()
    assert len(found) == 12 and set(found["n_tuning"]) == {61} and set(found["n_scored"]) == {139}
    assert found["rmse_tuned"].mean() < 0.4 * found["rmse_fleet"].mean()


def test_few_rows_correct_little(spark):
    rows = spark.createDataFrame([("a", 3.0, 1.0)], "vehicle_id string, fuel_rate double, prediction double")
    found = correction.fit_corrections(rows, prior_rows=9.0).first()
    assert (found.offset, found.slope) == (pytest.approx(0.2), 0.0)


def test_vehicles_without_a_usable_counter(spark):
    kinds = {
        "none": [(10.0, None, None, False)], "zero": [(None, 5.0, None, False), (None, None, 0.0, False)],
        "counted": [(10.0, None, 0.0, False), (None, None, 7.0, False)], "bad": [(10.0, None, None, True)],
        "still": [(None, None, None, False)],
    }
    rows = [(name, START, *row) for name, part in kinds.items() for row in part]
    rows += [("zero", None, None, None, 9.0, False), ("still", None, 3.0, None, None, False)]
    found = deployment.without_fuel_counter(spark.createDataFrame(rows, TELEMETRY)).collect()
    assert {r.vehicle_id for r in found} == {"none", "zero"}


def test_daily_estimates(spark):
    """Buckets of 120 s around midnight: 30, a gap that is filled, 60 and, after a long gap, 10 km/h."""
    at = {0: 30.0, 2: 60.0, 40: 10.0}
    midnight = int(spark.sql("SELECT unix_seconds(TIMESTAMP '2026-03-02 00:00:00')").first()[0]) // 120
    times = spark.createDataFrame([((midnight - 1 + i) * 120, v) for i, v in at.items()], "s long, gps_speed double")
    telemetry = times.select(F.lit("v").alias("vehicle_id"), F.timestamp_seconds("s").alias("ts"), "gps_speed",
                             *[F.lit(None).cast("double").alias(x) for x in ("obd_speed", "fuel_consumed")])
    rows = deployment.driving(telemetry, 120)
    found = {r.bucket - midnight: (r.speed, r.acceleration) for r in rows.collect()}
    assert found == {0: (30.0, 0.0), 1: (60.0, 30.0), 2: (60.0, 0.0), 3: (60.0, 0.0), 4: (60.0, 0.0),
                     36: (10.0, -50.0), 37: (10.0, 0.0), 38: (10.0, 0.0), 39: (10.0, 0.0)}

    class Model:
        def transform(self, df):
            return df.withColumn("prediction", F.col("acceleration") / 10)

    day = deployment.daily_estimates(rows, Model(), 120).first()
    assert (str(day.day), day.n_buckets, day.fuel_ml) == ("2026-03-02", 9, 360.0)
    assert day.km == pytest.approx((30 + 4 * 60 + 4 * 10) / 30)
    assert deployment.daily_estimates(rows, None, 120).first().fuel_ml is None
