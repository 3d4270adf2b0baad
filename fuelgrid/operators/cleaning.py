"""Cleaning presets: from parsed telemetry to per-bucket features.

Order of steps, shared by the three presets::

    clean telemetry -> resample_mean -> grid and spine -> GPS-else-OBD speed
      -> fill -> keep buckets with speed and fuel (gate 50)
      -> differences -> mask counter resets -> rate -> drop (gate 50)
      -> per-vehicle quartiles -> reject zero IQR -> fence filter (gate 100)

Only the fill and the drop vary:

========================  ==========================  ==================
preset                    fill                        drop after the rate
========================  ==========================  ==================
``linear``                linear, limit 5, all cols   null rates
``linear_complete``       linear, limit 5, all cols   complete cases
``carry_complete``        forward/backward, limit 3   complete cases
========================  ==========================  ==================

Gates are not applied as they happen. Each vehicle's counts and quartiles are
aggregated into one small table and joined onto its rows, and the gates become
one final filter. Features, the audit and the gate report all read the same
tables. No step holds all rows of a vehicle in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid import session
from fuelgrid.functions import columns as C
from fuelgrid.operators import timeseries as T
from fuelgrid.operators.joins import lookup_join
from fuelgrid.operators.telemetry import with_header_flags

FEATURE_COLUMNS = ["vehicle_id", "bucket", "speed", "acceleration", "fuel_rate"]


@dataclass(frozen=True)
class Preset:
    """Settings of one cleaning preset."""

    fill: str  # 'linear' or 'carry'
    complete_cases: bool
    fill_limit: int
    min_filled: int = 50
    min_rates: int = 50
    min_clean: int = 100
    iqr_k: float = 1.5


LINEAR = Preset(fill="linear", complete_cases=False, fill_limit=5)
LINEAR_COMPLETE = Preset(fill="linear", complete_cases=True, fill_limit=5)
CARRY_COMPLETE = Preset(fill="carry", complete_cases=True, fill_limit=3)

PRESETS = {"linear": LINEAR, "linear_complete": LINEAR_COMPLETE, "carry_complete": CARRY_COMPLETE}


def bucket_summary(telemetry: DataFrame, period_s: int) -> DataFrame:
    """One row per vehicle and bucket (null bucket: lines without a valid time).

    Holds the bucket means and the line counts and bad-value flags the
    vehicle checks need, so the raw lines are scanned and shuffled once for
    both. The aggregate combines partially before its shuffle.
    """
    period_s = T.check_period(period_s)
    reading = (F.col("gps_speed").isNotNull() | F.col("obd_speed").isNotNull()
               | F.col("fuel_consumed").isNotNull())
    bucket = F.when(F.col("ts").isNotNull(), T.bucket_of(F.col("ts"), period_s))
    return telemetry.groupBy("vehicle_id", bucket.alias("bucket")).agg(
        F.count("*").alias("n_lines"),
        F.bool_or("bad_value").alias("any_bad_value"),
        F.count_if(reading & F.col("ts").isNotNull()).alias("n_readings"),
        *[T.steady_mean(c).alias(c) for c in C.SIGNALS],
    )


def status_from_summary(summary: DataFrame, header_flags: DataFrame,
                        max_vehicles: int | None = None) -> DataFrame:
    """Per vehicle: lines, lines with a valid time, bad values, header signals."""
    counts = summary.groupBy("vehicle_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("bucket").isNotNull(), F.col("n_lines"))), F.lit(0))
        .cast("bigint").alias("n_valid_time"),
        F.bool_or("any_bad_value").alias("any_bad_value"),
    )
    return with_header_flags(counts, header_flags, max_vehicles)


def clean_vehicles(status: DataFrame) -> DataFrame:
    """Vehicles with a valid time, a fuel and a speed column, and no bad value."""
    return status.where(
        F.col("has_fuel") & (F.col("has_gps") | F.col("has_obd"))
        & ~F.col("any_bad_value") & (F.col("n_valid_time") > 0)
    ).select("vehicle_id", "has_gps", "has_obd")


def buckets_from_summary(summary: DataFrame, status: DataFrame,
                         max_vehicles: int | None = None) -> DataFrame:
    """Bucket means of clean vehicles, with their header flags."""
    rows = summary.where(F.col("bucket").isNotNull() & (F.col("n_readings") > 0)).select(
        "vehicle_id", "bucket", *C.SIGNALS)
    return lookup_join(rows, clean_vehicles(status), "vehicle_id", "inner", max_vehicles)


def filled_grid(buckets: DataFrame, preset: Preset,
                chunk_positions: int = T.CHUNK_POSITIONS) -> DataFrame:
    """Grid rows after the preset's fill; header flags are carried along."""
    flags = ["has_gps", "has_obd"]
    if preset.fill == "linear":
        spine = T.with_speed(T.bounded_spine(buckets, 0, preset.fill_limit, keep=flags))
        return T.interpolate_linear(spine, [*C.SIGNALS, "speed"], preset.fill_limit,
                                    chunk_positions)
    spine = T.with_speed(T.bounded_spine(buckets, preset.fill_limit, preset.fill_limit,
                                         keep=flags))
    return T.carry_fill(spine, ["speed", "fuel_consumed"], preset.fill_limit, chunk_positions)


def exact_quantiles(rows: DataFrame, col: str, fractions: dict[str, float]) -> DataFrame:
    """Per vehicle: exact, linearly interpolated quantiles of ``col``, which is not negative.

    Values are counted in bins about 1 % wide; only the bins that hold a wanted
    rank are sorted, so no task sees all values of a vehicle.
    """
    value = F.col(col)
    counted = rows.where(value.isNotNull()).groupBy("vehicle_id", value.alias("_v")).agg(
        F.count("*").alias("_n")
    ).withColumn("_bin", F.when(F.col("_v") > 0, F.floor(F.log2("_v") * 64)).otherwise(-(1 << 20)))
    v = Window.partitionBy("vehicle_id")
    bins = counted.groupBy("vehicle_id", "_bin").agg(F.sum("_n").alias("_in_bin")).select(
        "vehicle_id", "_bin", "_in_bin",
        (F.sum("_in_bin").over(v.orderBy("_bin").rowsBetween(T.UNBOUNDED, 0))
         - F.col("_in_bin")).alias("_start"),
        F.sum("_in_bin").over(v).alias("_total"))
    ranks = {}
    for name, fraction in fractions.items():
        at = (F.col("_total") - 1) * F.lit(fraction)
        ranks |= {f"_lo_{name}": F.floor(at), f"_hi_{name}": F.ceil(at), f"_at_{name}": at}
    bins = bins.withColumns(ranks)
    sides = [r for r in ranks if not r.startswith("_at_")]
    wanted = F.lit(False)
    for r in sides:
        wanted |= (F.col(r) >= F.col("_start")) & (F.col(r) < F.col("_start") + F.col("_in_bin"))
    up_to = Window.partitionBy("vehicle_id", "_bin").orderBy("_v").rowsBetween(T.UNBOUNDED, 0)
    placed = counted.join(bins.where(wanted), ["vehicle_id", "_bin"]).withColumn(
        "_end", F.col("_start") + F.sum("_n").over(up_to))
    here = lambda r: (F.col(r) < F.col("_end")) & (F.col(r) >= F.col("_end") - F.col("_n"))
    found = placed.groupBy("vehicle_id").agg(
        *[F.max(F.when(here(r), F.col("_v"))).alias(r) for r in sides],
        *[F.first(r).alias(r) for r in ranks if r.startswith("_at_")])
    out = []
    for name in fractions:
        lo, hi, at = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_at_{name}")
        out.append(F.when(lo == hi, lo).otherwise(
            (F.ceil(at) - at) * lo + (at - F.floor(at)) * hi).alias(name))
    return found.select("vehicle_id", *out)


class Cleaned:
    """One preset's cleaning of the whole fleet, and the views taken from it.

    A stage runs when a view first needs it, and once: its rows go into a table of the
    shared folder that later views read. The rates alone need neither quartiles nor fences.
    """

    def __init__(self, buckets: DataFrame, period_s: int, preset: Preset,
                 status: DataFrame | None = None, summary: DataFrame | None = None,
                 chunk_positions: int = T.CHUNK_POSITIONS):
        self.buckets = buckets
        self.period_s = T.check_period(period_s)
        self.preset = preset
        self.status = status
        self.summary = summary
        self.chunk_positions = chunk_positions
        self._tables = session.Scratch(buckets.sparkSession)

    @cached_property
    def rates(self) -> DataFrame:
        """Grid rows with speed and fuel, their differences and rates.

        Adds ``acceleration``, ``fuel_increment``, ``fuel_rate`` and ``passes_drop``.
        """
        grid = filled_grid(self.buckets, self.preset, self.chunk_positions)
        filled = session.Scratch(grid.sparkSession)
        kept = filled.saved(
            grid.where(F.col("speed").isNotNull() & F.col("fuel_consumed").isNotNull()), "filled")
        row = F.struct("pos", "speed", "fuel_consumed")
        out = T.with_neighbours(kept, {"row": row}, include_row=False,
                                chunk_positions=self.chunk_positions)
        out = out.withColumns({
            "acceleration": F.col("speed") - F.col("_prev_row.speed"),
            "fuel_increment": F.col("fuel_consumed") - F.col("_prev_row.fuel_consumed"),
        }).drop("_prev_row", "_next_row")
        out = out.withColumn(
            "fuel_rate", C.counter_increment_rate(F.col("fuel_increment"), self.period_s)
        )
        passes = F.col("fuel_rate").isNotNull()
        if self.preset.complete_cases:
            fin = {c: C.finite_or_null(F.col(c))
                   for c in ["speed", "fuel_consumed", "acceleration", "fuel_rate",
                             "gps_speed", "obd_speed"]}
            out = out.withColumns(fin)
            passes &= (
                F.col("speed").isNotNull() & F.col("fuel_consumed").isNotNull()
                & F.col("acceleration").isNotNull()
                & (~F.col("has_gps") | F.col("gps_speed").isNotNull())
                & (~F.col("has_obd") | F.col("obd_speed").isNotNull())
            )
        # The speed sources and the filled grid have done their part.
        rates = self._tables.saved(out.withColumn("passes_drop", passes).drop(
            "gps_speed", "obd_speed", "has_gps", "has_obd"), "rates")
        filled.remove()
        return rates

    @cached_property
    def counts(self) -> DataFrame:
        """Per vehicle: ``n_filled`` grid rows and ``n_rates`` that pass the drop."""
        return self.rates.groupBy("vehicle_id").agg(
            F.count("*").alias("n_filled"), F.count_if("passes_drop").alias("n_rates"))

    @property
    def counted(self) -> DataFrame:
        """:attr:`rates` of the vehicles with enough filled rows, with their ``counts``."""
        enough = self.counts.where(F.col("n_filled") >= self.preset.min_filled)
        return self.rates.join(enough, "vehicle_id")

    @cached_property
    def quartiles(self) -> DataFrame:
        """:attr:`counts` with each vehicle's quartiles ``q1`` and ``q3`` of the rates, null without any."""
        found = exact_quantiles(self.rates.where("passes_drop"), "fuel_rate",
                                {"q1": 0.25, "q3": 0.75})
        return self._tables.saved(self.counts.join(found, "vehicle_id", "left"), "quartiles")

    @property
    def fenced(self) -> DataFrame:
        """:attr:`rates` with the vehicle's quartiles and whether a row lies ``in_fence``."""
        spread = F.lit(self.preset.iqr_k) * (F.col("q3") - F.col("q1"))
        in_fence = F.coalesce(F.col("passes_drop") & F.col("fuel_rate").between(
            F.col("q1") - spread, F.col("q3") + spread), F.lit(False))
        return self.rates.join(self.quartiles, "vehicle_id").withColumn("in_fence", in_fence)

    @cached_property
    def gate_counts(self) -> DataFrame:
        """Per vehicle that reached the grid: the row count at each gate, and ``accepted``."""
        n_clean = self.fenced.groupBy("vehicle_id").agg(F.count_if("in_fence").alias("n_clean"))
        accepted = (
            (F.col("n_filled") >= self.preset.min_filled)
            & (F.col("n_rates") >= self.preset.min_rates)
            & (F.col("q3") > F.col("q1")) & (F.col("n_clean") >= self.preset.min_clean)
        )
        return self._tables.saved(self.quartiles.join(n_clean, "vehicle_id").withColumn(
            "accepted", F.coalesce(accepted, F.lit(False))), "gates")

    @property
    def features(self) -> DataFrame:
        """Feature rows of accepted vehicles."""
        accepted = self.gate_counts.where("accepted").select("vehicle_id")
        return self.fenced.where("in_fence").join(accepted, "vehicle_id", "left_semi").select(
            *FEATURE_COLUMNS)

    def release(self) -> None:
        """Drop all intermediate data; no view can be read after this."""
        self._tables.remove()
        if self.summary is not None:
            self.summary.unpersist()


def require_min_rows(status: DataFrame, gate_counts: DataFrame, preset: Preset,
                     max_vehicles: int | None = None) -> DataFrame:
    """Where every clean vehicle stands against the row-count gates."""
    base = clean_vehicles(status).select("vehicle_id")
    out = lookup_join(base, gate_counts, "vehicle_id", "left", max_vehicles)
    n_filled = F.coalesce(F.col("n_filled"), F.lit(0)).cast("bigint")
    reached_rates = n_filled >= preset.min_filled
    n_rates = F.when(reached_rates, F.coalesce("n_rates", F.lit(0))).otherwise(0).cast("bigint")
    spread = F.coalesce(F.col("q3") > F.col("q1"), F.lit(False))
    reached_clean = reached_rates & (n_rates >= preset.min_rates) & spread
    n_clean = F.when(reached_clean, F.coalesce("n_clean", F.lit(0))).otherwise(0).cast("bigint")
    return out.select(
        "vehicle_id",
        n_filled.alias("n_filled"),
        n_rates.alias("n_rates"),
        n_clean.alias("n_clean"),
        (reached_clean & (n_clean >= preset.min_clean)).alias("accepted"),
    )


def vehicle_audit(vehicles: DataFrame, status: DataFrame, gate_counts: DataFrame,
                  preset: Preset, max_vehicles: int | None = None) -> DataFrame:
    """Every listed vehicle with the first cleaning gate it failed, or accepted.

    ``vehicles`` has one row per distinct ``vehicle_id``; vehicles whose files
    are all empty are rejected for having no valid time.
    """
    out = lookup_join(vehicles, status, "vehicle_id", "left", max_vehicles)
    out = lookup_join(out, gate_counts, "vehicle_id", "left", max_vehicles)
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    n_filled = F.coalesce(F.col("n_filled"), F.lit(0))
    n_rates = F.coalesce(F.col("n_rates"), F.lit(0))
    n_clean = F.coalesce(F.col("n_clean"), F.lit(0))
    no_time = F.coalesce(F.col("n_valid_time"), F.lit(0)) == 0
    status_col = (
        F.when(no_time, "no_valid_time")
        .when(~F.coalesce("has_fuel", F.lit(False)), "no_fuel_signal")
        .when(~(F.coalesce("has_gps", F.lit(False)) | F.coalesce("has_obd", F.lit(False))),
              "no_speed_signal")
        .when(F.coalesce("any_bad_value", F.lit(False)), "bad_value")
        .when(n_filled < preset.min_filled, "too_few_aligned")
        .when(n_rates < preset.min_rates, "too_few_rates")
        .when(~F.coalesce(F.col("q3") > F.col("q1"), F.lit(False)), "zero_iqr")
        .when(n_clean < preset.min_clean, "too_few_clean")
        .otherwise("accepted")
    )
    rows = (
        F.when(F.col("status").isin("no_valid_time", "no_fuel_signal", "no_speed_signal",
                                    "bad_value"), n_lines)
        .when(F.col("status") == "too_few_aligned", n_filled)
        .when(F.col("status").isin("too_few_rates", "zero_iqr"), n_rates)
        .otherwise(n_clean)
    )
    return (out.withColumn("status", status_col)
            .select("vehicle_id", "status", rows.cast("bigint").alias("n_rows")))


def clean(telemetry: DataFrame, header_flags: DataFrame, period_s: int,
          preset: Preset = LINEAR, max_vehicles: int | None = None) -> Cleaned:
    """Run one cleaning preset over the whole fleet."""
    # Persisted: the vehicle checks and the bucket means both read it, so the
    # raw lines are scanned and shuffled once.
    summary = bucket_summary(telemetry, period_s).persist()
    status = status_from_summary(summary, header_flags, max_vehicles)
    buckets = buckets_from_summary(summary, status, max_vehicles)
    return Cleaned(buckets, period_s, preset, status, summary)
