"""Folders of vehicle CSV files, read as telemetry or imported as the tables that all jobs read."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelgrid import session
from fuelgrid.functions import columns as C
from fuelgrid.sources import exports


def _reader(spark: SparkSession):
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path``, ``line_no`` (from 1) and ``line`` of every line of the CSV files below ``folder``.

    Large files are read in blocks by several tasks. Lines are counted within their
    block, and a table with one row per block says how many lines came before it.
    Lines end in LF or CRLF.
    """
    scan = _reader(spark).text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.regexp_replace("value", r"\r\z", "").alias("line"))
    # Blocks depend on the cluster's size at the time of the scan, so it is made once.
    scan = session.saved(scan, "csv_lines")
    blocks = scan.groupBy("file_path", "block").agg(F.min("id").alias("first"),
                                                    F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = session.saved(blocks.select(
        "file_path", "block",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift")),
        "csv_blocks")
    return scan.join(blocks, ["file_path", "block"]).select(
        "file_path", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def path_below(path: Column, folder: str) -> Column:
    """The part of a scanned file's path that follows ``folder``, with '/' between names."""
    # Scans give paths as URIs: only '%' and what follows it stands for another character.
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    start = "/" + re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).strip("/") + "/"
    return F.substring(plain, F.locate(start, plain) + len(start), F.length(plain))


def read_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Typed telemetry of every CSV file below ``folder``, one row per data line that isn't blank.

    Cells are bound to the names in their own file's first line. ``file_path`` is relative
    to the folder. Files that are empty or hold only a header give no rows.
    """
    lines = read_lines(spark, folder).withColumn("file_path", path_below(F.col("file_path"), folder))
    filled = lines.where((F.col("line_no") == 1) | (C.trimmed_text(F.col("line")) != ""))
    return exports.read_telemetry(filled)


def read_files(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    """One row per CSV file below ``folder`` with its number of ``lines``.

    Scans leave empty files out, so these come from the paths that Spark has listed;
    their ``exported_at`` is null.
    """
    files = _reader(spark).format("binaryFile").load(folder)
    # Local paths are listed with three slashes and scanned with one.
    paths = [(path.replace("file:///", "file:/", 1),) for path in files.inputFiles()]
    listed = spark.createDataFrame(paths, "file_path string")
    details = files.select(F.col("_metadata.file_path").alias("file_path"), "length",
                           F.col("modificationTime").alias("exported_at"))
    counts = lines.groupBy("file_path").agg(F.count("*").alias("n_lines"))
    return listed.join(details, "file_path", "left").join(counts, "file_path", "left").select(
        "file_path", C.vehicle_id_from_path(F.col("file_path")).alias("vehicle_id"),
        F.coalesce("length", F.lit(0)).alias("size_bytes"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "exported_at")


def import_folder(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Write the tables ``export_lines`` and ``export_files`` of ``folder`` to ``data_dir``.

    Fails if ``data_dir`` already holds them.
    """
    read_lines(spark, folder).write.parquet(f"{data_dir}/export_lines.parquet")
    lines = spark.read.parquet(f"{data_dir}/export_lines.parquet")
    read_files(spark, folder, lines).write.parquet(f"{data_dir}/export_files.parquet")
