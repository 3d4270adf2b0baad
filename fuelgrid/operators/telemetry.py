"""Per-vehicle checks on parsed telemetry, before any bucketing.

All are aggregations with map-side partial combine, so a vehicle holding a
large share of the lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.columns import SIGNALS
from fuelgrid.operators.joins import lookup_join


def drop_invalid_time(telemetry: DataFrame) -> DataFrame:
    """Per vehicle: data lines, those with a valid time, and whether none has one."""
    return telemetry.groupBy("vehicle_id").agg(
        F.count("*").alias("n_rows"),
        F.count("ts").alias("n_valid_time"),
    ).withColumn("no_valid_time", F.col("n_valid_time") == 0)


def require_signals(telemetry: DataFrame, header_flags: DataFrame,
                    max_vehicles: int | None = None) -> DataFrame:
    """Per vehicle with data: which signals its headers name, and eligibility.

    Header presence decides: a fuel column that is never filled still counts.
    """
    vehicles = telemetry.select("vehicle_id").distinct()
    out = lookup_join(vehicles, header_flags, "vehicle_id", "left", max_vehicles)
    return out.select(
        "vehicle_id",
        F.coalesce("has_gps", F.lit(False)).alias("has_gps"),
        F.coalesce("has_obd", F.lit(False)).alias("has_obd"),
        F.coalesce("has_fuel", F.lit(False)).alias("has_fuel"),
    ).withColumn(
        "eligible", F.col("has_fuel") & (F.col("has_gps") | F.col("has_obd"))
    )


def select_signals(telemetry: DataFrame, header_flags: DataFrame,
                   max_vehicles: int | None = None) -> DataFrame:
    """Per vehicle and signal named in its headers: readings and their time span.

    Rows with no valid time, or carrying no signal at all, are ignored.
    """
    rows = telemetry.where(
        F.col("ts").isNotNull()
        & (F.col("gps_speed").isNotNull() | F.col("obd_speed").isNotNull()
           | F.col("fuel_consumed").isNotNull())
    )
    aggs = []
    for s in SIGNALS:
        reading = F.col(s).isNotNull()
        aggs += [
            F.count_if(reading).alias(f"n_{s}"),
            F.min(F.when(reading, F.col("ts"))).alias(f"first_{s}"),
            F.max(F.when(reading, F.col("ts"))).alias(f"last_{s}"),
        ]
    per_vehicle = rows.groupBy("vehicle_id").agg(*aggs)
    per_vehicle = lookup_join(per_vehicle, header_flags, "vehicle_id", "left", max_vehicles)
    present = {"gps_speed": "has_gps", "obd_speed": "has_obd", "fuel_consumed": "has_fuel"}
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(s).alias("signal"),
            F.col(f"n_{s}").alias("n_readings"),
            F.col(f"first_{s}").alias("first_ts"),
            F.col(f"last_{s}").alias("last_ts"),
            F.coalesce(F.col(present[s]), F.lit(False)).alias("present"),
        )
        for s in SIGNALS
    ])).alias("sig")
    return (per_vehicle.select("vehicle_id", stacked)
            .where(F.col("sig.present"))
            .select("vehicle_id", "sig.signal", "sig.n_readings", "sig.first_ts", "sig.last_ts"))


def vehicle_status_flags(telemetry: DataFrame, header_flags: DataFrame,
                         max_vehicles: int | None = None) -> DataFrame:
    """Per vehicle with data lines: counts and flags the early cleaning gates use."""
    counts = telemetry.groupBy("vehicle_id").agg(
        F.count("*").alias("n_lines"),
        F.count("ts").alias("n_valid_time"),
        F.bool_or("bad_value").alias("any_bad_value"),
    )
    return with_header_flags(counts, header_flags, max_vehicles)


def with_header_flags(counts: DataFrame, header_flags: DataFrame,
                      max_vehicles: int | None = None) -> DataFrame:
    out = lookup_join(counts, header_flags, "vehicle_id", "left", max_vehicles)
    return out.select(
        "vehicle_id", "n_lines", "n_valid_time", "any_bad_value",
        F.coalesce("has_gps", F.lit(False)).alias("has_gps"),
        F.coalesce("has_obd", F.lit(False)).alias("has_obd"),
        F.coalesce("has_fuel", F.lit(False)).alias("has_fuel"),
    )
