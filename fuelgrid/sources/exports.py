"""Scans of the raw fleet exports.

``export_lines`` holds every line of every exported CSV file, one row per
line, with line 1 the file's header. Headers differ between files, so cells
are bound to the names in each file's own header, never to positions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.functions import columns as C
from fuelgrid.operators.joins import lookup_join

TABLES = ("export_files", "export_lines", "prediction_log", "model_specs", "sweep_periods")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the fleet tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): retried uploads stored some twice."""
    return lines.dropDuplicates(["file_path", "line_no"])


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: its header text and where each known column sits (1-based, 0 if absent)."""
    hdr = lines.where(F.col("line_no") == 1).select(
        "file_path", F.col("line").alias("header")
    )
    names = F.transform(F.split(F.col("header"), ",", -1), C.trimmed_text)
    return hdr.select(
        "file_path",
        "header",
        F.size(names).alias("n_header_cells"),
        F.array_position(names, C.TIME_HEADER).cast("int").alias("time_idx"),
        F.array_position(names, C.GPS_HEADER).cast("int").alias("gps_idx"),
        F.array_position(names, C.OBD_HEADER).cast("int").alias("obd_idx"),
        F.array_position(names, C.FUEL_HEADER).cast("int").alias("fuel_idx"),
        F.array_position(names, C.EVENT_HEADER).cast("int").alias("event_idx"),
    ).withColumns({
        "has_gps": F.col("gps_idx") > 0,
        "has_obd": F.col("obd_idx") > 0,
        "has_fuel": F.col("fuel_idx") > 0,
    })


def column_places(lines: DataFrame) -> DataFrame:
    """:func:`file_headers` of the files' header lines, repeated ones once, without their text."""
    return file_headers(distinct_lines(lines.where(F.col("line_no") == 1))).drop("header")


def _cell(cells, idx):
    return F.when(idx > 0, F.get(cells, idx - 1))


def parse_lines(lines: DataFrame, max_files: int | None = None) -> DataFrame:
    """Typed rows of every data line, with the checks that decide quarantine.

    Beside the telemetry columns it keeps ``line``, ``count_mismatch``,
    ``bad_time`` and ``bad_signal`` so validation and ingestion share one scan.
    ``max_files`` bounds the number of files, and so of header rows. Lines of a
    file without a header can't be bound to columns; they count as mismatched.
    """
    return _parse_each(distinct_lines(lines), max_files)


def _parse_each(lines: DataFrame, max_files: int | None, headers: DataFrame | None = None) -> DataFrame:
    """:func:`parse_lines` of every row, repeated ones included."""
    headers = headers or column_places(lines)
    data = lines.where(F.col("line_no") >= 2)
    joined = lookup_join(data, headers, "file_path", "left", max_rows=max_files)
    # Each step adds columns that the next one uses several times, so a line is split once.
    rows = joined.withColumn("cells", F.split(F.col("line"), ",", -1))
    signals = {"gps_speed": "gps_idx", "obd_speed": "obd_idx", "fuel_consumed": "fuel_idx"}
    rows = rows.withColumns({
        "count_mismatch": F.coalesce(F.size("cells") != F.col("n_header_cells"), F.lit(True)),
        "ts": C.parse_event_time(_cell(F.col("cells"), F.col("time_idx"))),
        **{f"{s}_cell": _cell(F.col("cells"), F.col(idx)) for s, idx in signals.items()},
    })
    rows = rows.withColumn("bad_signal", reduce(or_, [C.signal_is_bad(F.col(f"{s}_cell")) for s in signals]))
    return rows.select(
        "file_path",
        "line_no",
        C.vehicle_id_from_path(F.col("file_path")).alias("vehicle_id"),
        "ts",
        *[F.when(~F.col("count_mismatch"), C.signal_value(F.col(f"{s}_cell"))).alias(s) for s in signals],
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_gps", "has_obd", "has_fuel")],
        (F.col("count_mismatch") | F.col("bad_signal")).alias("bad_value"),
        "line",
        "count_mismatch",
        F.col("ts").isNull().alias("bad_time"),
        "bad_signal",
        C.trimmed_text(_cell(F.col("cells"), F.col("event_idx"))).alias("event_id"),
    )


TELEMETRY_COLUMNS = [
    "file_path", "line_no", "vehicle_id", "ts", "gps_speed", "obd_speed",
    "fuel_consumed", "has_gps", "has_obd", "has_fuel", "bad_value",
]


def read_telemetry(lines: DataFrame, max_files: int | None = None,
                   extra: tuple[str, ...] = (), headers: DataFrame | None = None) -> DataFrame:
    """Typed telemetry, one row per data line, cells bound by header name.

    ``extra`` names further columns of :func:`parse_lines` to keep. ``headers`` are the lines'
    :func:`column_places`, if they are known already.

    Repeated rows go after parsing: what is shuffled and compared then are numbers, not
    the lines' text.
    """
    values = [c for c in TELEMETRY_COLUMNS if c not in ("file_path", "line_no", "vehicle_id")]
    values += extra
    rows = _parse_each(lines, max_files, headers).groupBy("file_path", "line_no").agg(
        *[F.first(c).alias(c) for c in values])
    return rows.withColumn("vehicle_id", C.vehicle_id_from_path(F.col("file_path"))).select(
        *TELEMETRY_COLUMNS, *extra)


def usable(telemetry: DataFrame) -> DataFrame:
    """The rows with a valid time and no malformed value, which ingestion keeps."""
    return telemetry.where("ts IS NOT NULL AND NOT bad_value")


def merge_events(telemetry: DataFrame, files: DataFrame, max_files: int | None = None) -> DataFrame:
    """One row per vehicle and device event, whole from the line exported last, with its number of lines.

    ``telemetry`` holds ``event_id``; lines without an id of 19 digits are left out. Ties go to
    the greatest path and line number, and files that ``files`` doesn't list count as oldest.
    """
    exported = files.select("file_path", "exported_at")
    lines = lookup_join(telemetry.where(F.col("event_id").rlike("^[0-9]{19}$")), exported, "file_path",
                        "left", max_files)
    values = ["ts", "gps_speed", "obd_speed", "fuel_consumed", "file_path", "line_no"]
    latest = F.max_by(F.struct(*values), F.struct("exported_at", "file_path", "line_no"))
    return lines.groupBy("vehicle_id", "event_id").agg(
        latest.alias("line"), F.count("*").alias("n_copies")
    ).select("vehicle_id", "event_id", "line.*", "n_copies")


def quarantine_bad_lines(lines: DataFrame, max_files: int | None = None) -> DataFrame:
    """Data lines with a wrong cell count, an unreadable time or a malformed value."""
    parsed = _parse_each(lines, max_files)
    reason = (
        F.when(F.col("count_mismatch"), "cell_count")
        .when(F.col("bad_time"), "bad_time")
        .when(F.col("bad_signal"), "bad_value")
    )
    return (parsed.select("file_path", "line_no", reason.alias("reason"), "line")
            .where(F.col("reason").isNotNull()).dropDuplicates(["file_path", "line_no"]))


def list_vehicles(files: DataFrame) -> DataFrame:
    """Every listed export file with the vehicle its path names."""
    return files.select(
        "file_path",
        C.vehicle_id_from_path(F.col("file_path")).alias("vehicle_id"),
        "n_lines",
        (F.col("n_lines") <= 1).alias("is_empty"),
    )


def vehicle_id_from_path(files: DataFrame) -> DataFrame:
    """Vehicle id taken from each path, checked against the listing's own."""
    path_id = C.vehicle_id_from_path(F.col("file_path"))
    listed = F.col("vehicle_id")
    return files.select(
        "file_path",
        path_id.alias("path_vehicle_id"),
        listed.alias("listed_vehicle_id"),
        F.when(listed.isNotNull(), path_id == listed).alias("agrees"),
    )


def header_layouts(lines: DataFrame) -> DataFrame:
    """Distinct header layouts, the signals each names, and their files and lines."""
    lines = distinct_lines(lines)
    per_file = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count_if(F.col("line_no") >= 2).alias("n_data_lines"),
    ).where(F.col("header").isNotNull())
    names = F.transform(F.split(F.col("header"), ",", -1), C.trimmed_text)
    return per_file.groupBy("header").agg(
        F.count("*").alias("n_files"),
        F.sum("n_data_lines").alias("n_data_lines"),
    ).select(
        "header",
        F.size(names).cast("int").alias("n_columns"),
        F.array_contains(names, C.GPS_HEADER).alias("has_gps"),
        F.array_contains(names, C.OBD_HEADER).alias("has_obd"),
        F.array_contains(names, C.FUEL_HEADER).alias("has_fuel"),
        "n_files",
        "n_data_lines",
    )


def vehicle_header_flags(headers: DataFrame) -> DataFrame:
    """Per vehicle: whether any of its files' headers, given as :func:`column_places`, names each signal."""
    return headers.groupBy(
        C.vehicle_id_from_path(F.col("file_path")).alias("vehicle_id")
    ).agg(
        F.bool_or("has_gps").alias("has_gps"),
        F.bool_or("has_obd").alias("has_obd"),
        F.bool_or("has_fuel").alias("has_fuel"),
    )
