"""Fitted models at work: adapted to single vehicles, and applied where fuel isn't measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid import session
from fuelgrid.models import correction
from fuelgrid.operators import scores
from fuelgrid.operators import timeseries as T

SECONDS_PER_DAY = 86_400


def bucket_of_reading(summary: DataFrame, n: int, period_s: int) -> DataFrame:
    """``vehicle_id`` and ``cut``, the bucket of its n-th reading in time; vehicles with fewer have no row.

    ``summary`` holds each bucket's ``n_readings``. The day is found first and then the
    bucket within it, so a vehicle's whole history is never in one task.
    """
    buckets = summary.where(F.col("bucket").isNotNull() & (F.col("n_readings") > 0)).select(
        "vehicle_id", "bucket", "n_readings", F.floor(F.col("bucket") * period_s / SECONDS_PER_DAY).alias("day"))
    days = buckets.groupBy("vehicle_id", "day").agg(F.sum("n_readings").alias("in_day"))
    up_to = F.sum("in_day").over(Window.partitionBy("vehicle_id").orderBy("day"))
    day = days.withColumn("before", up_to - F.col("in_day")).where(
        (F.col("before") < n) & (F.col("before") + F.col("in_day") >= n)).drop("in_day")
    within = F.sum("n_readings").over(Window.partitionBy("vehicle_id").orderBy("bucket"))
    reached = buckets.join(day, ["vehicle_id", "day"]).withColumn("so_far", F.col("before") + within)
    return reached.where(F.col("so_far") >= n).groupBy("vehicle_id").agg(F.min("bucket").alias("cut"))


def tuned_scores(predicted: DataFrame, cuts: DataFrame) -> DataFrame:
    """Each vehicle's scores after its ``cut`` before and after a correction fitted up to it.

    ``predicted`` holds the fleet model's ``prediction`` of all rows. Vehicles need one row
    up to the cut and two after it.
    """
    placed = predicted.join(cuts, "vehicle_id")
    corrections = correction.fit_corrections(placed.where(F.col("bucket") <= F.col("cut")))
    later = placed.where(F.col("bucket") > F.col("cut")).join(corrections, "vehicle_id").withColumn(
        "tuned", correction.corrected())
    fleet = scores.score_predictions(later, ["vehicle_id", "n_tuning"])
    tuned = scores.score_predictions(later, ["vehicle_id"], prediction="tuned")
    return fleet.where("n_samples >= 2").select(
        "vehicle_id", "n_tuning", F.col("n_samples").alias("n_scored"), F.col("r2").alias("r2_fleet"),
        F.col("rmse").alias("rmse_fleet")
    ).join(tuned.select("vehicle_id", F.col("r2").alias("r2_tuned"), F.col("rmse").alias("rmse_tuned")), "vehicle_id")


def without_fuel_counter(telemetry: DataFrame) -> DataFrame:
    """Vehicles with a speed, no malformed value, and a fuel counter that is absent or stays at zero."""
    timed = F.col("ts").isNotNull()
    speed = timed & (F.col("gps_speed").isNotNull() | F.col("obd_speed").isNotNull())
    seen = telemetry.groupBy("vehicle_id").agg(
        F.bool_or(speed).alias("speed"), F.bool_or("bad_value").alias("bad"),
        F.bool_or(F.coalesce(timed & (F.col("fuel_consumed") != 0), F.lit(False))).alias("fuel"))
    return seen.where("speed AND NOT bad AND NOT fuel").select("vehicle_id")


def driving(telemetry: DataFrame, period_s: int, limit: int = 3) -> DataFrame:
    """``vehicle_id``, ``bucket``, ``speed`` and ``acceleration`` on a grid of the speed signals alone."""
    buckets = session.saved(
        T.resample_mean(telemetry.withColumn("fuel_consumed", F.lit(None).cast("double")), period_s), "speed_buckets")
    grid = session.saved(T.carry_grid(buckets, limit).where("speed IS NOT NULL").select(
        "vehicle_id", "bucket", "pos", "speed"), "speed_grid")
    near = T.with_neighbours(grid, {"row": F.struct("pos", "speed")}, include_row=False)
    rows = near.where("_prev_row IS NOT NULL")
    return rows.select("vehicle_id", "bucket", "speed", (F.col("speed") - F.col("_prev_row.speed")).alias("acceleration"))


def daily_estimates(rows: DataFrame, model, period_s: int) -> DataFrame:
    """Distance and estimated fuel per vehicle and UTC day; fuel is null without a ``model``."""
    if model is None:
        rows = rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        rows = model.transform(rows)
    rate = F.when(F.col("prediction") < 0, 0.0).otherwise(F.col("prediction"))
    day = F.to_date(F.timestamp_seconds(F.col("bucket") * period_s))
    return rows.groupBy("vehicle_id", day.alias("day")).agg(
        F.count("*").alias("n_buckets"), (F.sum("speed") * period_s / 3600).alias("km"),
        (F.sum(rate) * period_s).alias("fuel_ml"))
