"""Scalar column expressions: parsing, masking and labelling.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export header names of the columns the cleaning reads.
TIME_HEADER = "time"
GPS_HEADER = "TRACKS.MUNIC.GPS_SPEED (km/h)"
OBD_HEADER = "TRACKS.MUNIC.MDI_OBD_SPEED (km/h)"
FUEL_HEADER = "TRACKS.MUNIC.MDI_OBD_FUEL (ml)"
EVENT_HEADER = "cloud_event_id"

# Event-time layout: whole seconds with optional milliseconds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]"
# Times that a cast reads as that format does, several times faster.
PLAIN_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"

# Cell text read as "no reading" (compared lower-cased, after trimming).
NULL_TOKENS = ("na", "nan", "null")
INFINITY_TOKENS = ("inf", "-inf")

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

SIGNALS = ("gps_speed", "obd_speed", "fuel_consumed")


def vehicle_id_from_path(path: Column) -> Column:
    """File name after the last '/' or '\\', without a final '.csv'."""
    name = F.substring_index(F.substring_index(path, "/", -1), "\\", -1)
    stem = F.left(name, F.length(name) - 4)
    return F.when(name.endswith(".csv"), stem).otherwise(F.regexp_replace(name, r"\.csv$", ""))


def parse_event_time(cell: Column) -> Column:
    """Event time truncated to the second; null when blank or invalid."""
    parsed = F.when(cell.rlike(PLAIN_TIME), cell.try_cast("timestamp")).otherwise(
        F.try_to_timestamp(cell, F.lit(TIME_FORMAT)))
    return F.date_trunc("second", parsed)


def trimmed_text(cell: Column) -> Column:
    """The cell without white space at its ends: spaces, tabs and line ends of any system."""
    return F.btrim(cell, F.lit(" \t\r\n\f\v"))


def signal_value(cell: Column) -> Column:
    """A signal cell as a double; null for no reading, infinity or junk."""
    trimmed = trimmed_text(cell)
    return F.when((cell != "") & trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def signal_is_bad(cell: Column) -> Column:
    """True when a cell holds text that is neither a reading nor missing."""
    trimmed = trimmed_text(cell)
    missing = F.lower(trimmed).isin("", *NULL_TOKENS, *INFINITY_TOKENS)
    return F.coalesce((cell != "") & ~trimmed.rlike(DECIMAL_PATTERN) & ~missing, F.lit(False))


def finite_or_null(col: Column) -> Column:
    """NaN and +-infinity become null."""
    return F.when(
        ~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col
    )


def counter_increment_rate(increment: Column, period_s: int) -> Column:
    """Fuel rate in ml/s over the nominal period; a negative step is a reset."""
    return F.when(increment >= 0, increment) / F.lit(float(period_s))


def tier(value: Column, cuts: list[tuple[float, str]], floor_label: str) -> Column:
    """Label by strict '>' cut-offs tried in order; the rest get floor_label."""
    expr = None
    for cut, label in cuts:
        expr = (F.when(value > cut, label) if expr is None
                else expr.when(value > cut, label))
    return expr.otherwise(floor_label)


# Tier cut-offs for vehicles, models and periods (strict '>').
VEHICLE_TIERS = [(0.5, "good"), (0.3, "fair")]
MODEL_TIERS = [(0.4, "good"), (0.2, "fair")]
PERIOD_TIERS = [(0.45, "excellent"), (0.40, "good"), (0.35, "fair")]
