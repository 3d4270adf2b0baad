"""Reports on how vehicles are driven: fuel use, idling, counter jumps, trips and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid import session
from fuelgrid.operators import timeseries as T

SECONDS_PER_DAY = 86_400

# Counter rises up to this many ml come from rounding in the gap filling.
ROUNDING_ML = 1e-6


def daily_fuel_use(features: DataFrame, period_s: int) -> DataFrame:
    """Distance, fuel and litres per 100 km of each vehicle and UTC day with feature rows."""
    day = F.date_from_unix_date(F.floor(F.col("bucket") * period_s / SECONDS_PER_DAY).cast("int"))
    sums = features.groupBy("vehicle_id", day.alias("day")).agg(
        F.count("*").alias("n_buckets"), (F.sum("speed") * period_s / 3600).alias("km"),
        (F.sum("fuel_rate") * period_s).alias("fuel_ml"))
    return sums.withColumn("l_per_100km", F.when(F.col("km") != 0, F.col("fuel_ml") / (10 * F.col("km"))))


def idle_share(grid: DataFrame) -> DataFrame:
    """Per vehicle of a filled grid: its known buckets, and those spent idling and driving.

    A bucket is known with both speed and fuel. It is idle at speed 0 when the counter has
    risen since the known bucket before, however long ago.
    """
    grid = session.saved(grid.select("vehicle_id", "pos", "speed", "fuel_consumed"), "idle_grid")
    known = T.with_neighbours(grid.where("speed IS NOT NULL AND fuel_consumed IS NOT NULL"),
                              {"row": F.struct("pos", "fuel_consumed")}, include_row=False)
    rise = F.col("fuel_consumed") - F.col("_prev_row.fuel_consumed")
    counts = known.groupBy("vehicle_id").agg(
        F.count("*").alias("n_buckets"),
        F.count_if((F.col("speed") == 0) & (rise > ROUNDING_ML)).alias("n_idle"),
        F.count_if(F.col("speed") > 0).alias("n_driving"))
    every = grid.select("vehicle_id").distinct().join(counts, "vehicle_id", "left").fillna(0)
    return every.withColumn("idle_share", F.when(
        F.col("n_buckets") > 0, F.col("n_idle") / F.col("n_buckets")))


def counter_jumps(increments: DataFrame, features: DataFrame, tank_ml: float) -> DataFrame:
    """Per vehicle: counter increments above ``tank_ml``, and how many of them are in ``features``.

    ``increments`` are all steps between kept buckets; counter resets and first buckets don't count.
    """
    steps = increments.where("fuel_increment >= 0").select("vehicle_id", "bucket", "fuel_increment")
    jump = F.col("fuel_increment") > tank_ml
    counts = steps.groupBy("vehicle_id").agg(
        F.count("*").alias("n_increments"), F.max("fuel_increment").alias("max_increment_ml"),
        F.count_if(jump).alias("n_jumps"),
        F.coalesce(F.sum(F.when(jump, F.col("fuel_increment"))), F.lit(0.0)).alias("jump_ml"))
    kept = steps.where(jump).join(features, ["vehicle_id", "bucket"], "left_semi").groupBy(
        "vehicle_id").agg(F.count("*").alias("n_kept"))
    return counts.join(kept, "vehicle_id", "left").fillna(0, "n_kept")


def trips(telemetry: DataFrame, gap_s: int = 600) -> DataFrame:
    """Each vehicle's trips: runs of seconds with a speed, no more than ``gap_s`` apart, that cover a distance.

    A second's speed is the mean GPS speed, else the mean OBD speed. Fuel is the sum of the
    counter's rises within the trip, null with fewer than two readings. A vehicle's history
    is cut into chunks, so no task holds all of it.
    """
    second = F.unix_seconds("ts")
    seconds = telemetry.where("ts IS NOT NULL").groupBy("vehicle_id", second.alias("pos")).agg(
        F.coalesce(F.avg("gps_speed"), F.avg("obd_speed")).alias("speed"),
        F.max("fuel_consumed").alias("fuel")
    ).where("speed IS NOT NULL OR fuel IS NOT NULL")
    moving = F.when(F.col("speed").isNotNull(), F.struct("pos", "speed"))
    counted = F.when(F.col("fuel").isNotNull(), F.struct("pos", "fuel"))
    near = T.with_neighbours(session.saved(seconds, "trip_seconds"), {"speed": moving, "fuel": counted}, include_row=False)
    since = F.col("pos") - F.col("_prev_speed.pos")
    starts = F.col("speed").isNotNull() & F.coalesce(since > gap_s, F.lit(True))
    steps = session.saved(near.select(
        "vehicle_id", "pos", "speed", "fuel", starts.alias("starts"),
        (since * (F.col("speed") + F.col("_prev_speed.speed")) / 7200).alias("km"),
        F.col("_prev_fuel").alias("fuel_before")), "trip_steps")
    placed = T.with_neighbours(steps, {
        "start": F.when(F.col("starts"), F.struct("pos")),
        "speed": F.when(F.col("speed").isNotNull(), F.struct("pos", "starts"))})
    # Counter readings between two runs belong to neither.
    inside = F.col("speed").isNotNull() | ~F.col("_next_speed.starts")
    rows = placed.where(F.col("_prev_start").isNotNull() & F.col("_next_speed").isNotNull() & inside).withColumn(
        "start", F.col("_prev_start.pos"))
    rise = F.when(F.col("fuel").isNotNull() & (F.col("fuel_before.pos") >= F.col("start")),
                  F.greatest(F.col("fuel") - F.col("fuel_before.fuel"), F.lit(0.0)))
    runs = rows.groupBy("vehicle_id", "start").agg(
        F.max(F.when(F.col("speed").isNotNull(), F.col("pos"))).alias("end"),
        F.sum(F.when(~F.col("starts"), F.col("km"))).alias("km"), F.max("speed").alias("max_speed"),
        F.sum(rise).alias("fuel_ml"))
    return runs.where("km > 0").select(
        "vehicle_id", F.timestamp_seconds("start").alias("trip_start"),
        F.timestamp_seconds("end").alias("trip_end"), "km", "max_speed", "fuel_ml")


def measured_traffic(telemetry: DataFrame, periods: list[int]) -> DataFrame:
    """Messages that the fleet sends at each period, one for each bucket with a reading.

    Periods divide a day, so buckets lie within one: a vehicle's day has at most 86,400
    seconds, and every period is counted in one pass over them.
    """
    second = F.unix_seconds("ts")
    reading = "ts IS NOT NULL AND (gps_speed IS NOT NULL OR obd_speed IS NOT NULL OR fuel_consumed IS NOT NULL)"
    seconds = telemetry.where(reading).select(
        "vehicle_id", F.floor(second / SECONDS_PER_DAY).alias("day"), second.alias("s")).distinct()
    before = F.lag("s").over(Window.partitionBy("vehicle_id", "day").orderBy("s"))
    first_of = lambda p: F.coalesce(F.floor(F.col("s") / p) != F.floor(F.col("before") / p), F.lit(True))
    counts = seconds.withColumn("before", before).agg(
        F.count("*").alias("every_second"), *[F.count_if(first_of(p)).alias(f"n_{p}") for p in periods])
    rows = F.array(*[F.struct(F.lit(p).cast("int").alias("period_s"), F.col(f"n_{p}").alias("n_messages"))
                     for p in periods]).cast("array<struct<period_s: int, n_messages: bigint>>")
    return counts.select("every_second", F.inline(rows)).select(
        "period_s", "n_messages",
        F.when(F.col("every_second") > 0, 100 - 100 * F.col("n_messages") / F.col("every_second"))
        .alias("measured_saved_pct"),
        (F.lit(100.0) - F.lit(100.0) / F.col("period_s")).alias("nominal_saved_pct"))
