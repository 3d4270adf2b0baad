"""Shared inputs of the fleet jobs: tables, parsed telemetry and cleaning."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fuelgrid import session
from fuelgrid.functions.columns import SIGNALS
from fuelgrid.operators import cleaning
from fuelgrid.operators.telemetry import vehicle_status_flags
from fuelgrid.sources import exports


class Fleet:
    """Lazy views over one folder of fleet tables.

    Nothing is computed until a job acts on a view; views that several
    plans share (the parsed telemetry) are built once per instance.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = session.configure(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return exports.load_table(self.spark, self.data_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        lines = self.table("export_lines")
        session.spread_lines(self.spark, lines.count())
        return lines

    @cached_property
    def files(self) -> DataFrame:
        return self.table("export_files")

    @cached_property
    def n_files(self) -> int:
        """Listed files: a cheap upper bound on per-file and per-vehicle lookups."""
        return self.files.count()

    @cached_property
    def headers(self) -> DataFrame:
        """Where each file's header puts the known columns; kept, as finding it reads all lines."""
        return exports.column_places(self.lines).persist()

    @cached_property
    def telemetry(self) -> DataFrame:
        return exports.read_telemetry(self.lines, self.n_files, headers=self.headers)

    def keep_telemetry(self) -> None:
        """Parse the lines now, into a table that all later cleaning reads.

        For plans that need the telemetry several times; the table holds what cleaning needs.
        """
        self.telemetry = session.saved(
            self.telemetry.select("vehicle_id", "ts", *SIGNALS, "bad_value"), "telemetry")

    @cached_property
    def header_flags(self) -> DataFrame:
        return exports.vehicle_header_flags(self.headers)

    @cached_property
    def status(self) -> DataFrame:
        return vehicle_status_flags(self.telemetry, self.header_flags, self.n_files)

    @cached_property
    def vehicles(self) -> DataFrame:
        """Distinct vehicle ids of all listed files, empty files included."""
        return exports.list_vehicles(self.files).select("vehicle_id").distinct()

    def buckets(self, period_s: int) -> DataFrame:
        """Bucket means of clean vehicles, with their header flags."""
        summary = cleaning.bucket_summary(self.telemetry, period_s).persist()
        status = cleaning.status_from_summary(summary, self.header_flags, self.n_files)
        return cleaning.buckets_from_summary(summary, status, self.n_files)

    def clean(self, period_s: int, preset: cleaning.Preset = cleaning.LINEAR) -> cleaning.Cleaned:
        return cleaning.clean(self.telemetry, self.header_flags, period_s, preset,
                              self.n_files)

    def audit(self, cleaned: cleaning.Cleaned) -> DataFrame:
        return cleaning.vehicle_audit(self.vehicles, cleaned.status, cleaned.gate_counts,
                                      cleaned.preset, self.n_files)

    def persisted_features(self, cleaned: cleaning.Cleaned, job: str) -> DataFrame:
        """Write the features once and read them back.

        Model fitting scans the features many times; reading a written table
        keeps each scan from replaying the cleaning and cuts the lineage, so a
        lost executor costs only its own partitions.
        """
        path = f"{session.output_dir(self.spark, job)}/features"
        cleaned.features.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
