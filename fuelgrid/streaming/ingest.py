"""Streaming ingestion of export lines into the telemetry table.

Export lines arrive as files in a landing folder, each file's lines
together. Every micro-batch is parsed with the batch rules (cells bound to
the file's own header, duplicate lines counted once) and the valid rows are
written to ``batch_id=<id>`` of the telemetry table. A replayed batch
overwrites its own folder, so each batch lands exactly once; the stream's
checkpoint records progress, so a restart resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from fuelgrid import session
from fuelgrid.plans.ingest import INGEST_COLUMNS
from fuelgrid.sources import exports

LINE_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])


def valid_rows(lines: DataFrame) -> DataFrame:
    """The telemetry of whole files' lines: rows with a time and without malformed values."""
    n_files = lines.where("line_no = 1").count()
    return exports.usable(exports.read_telemetry(lines, n_files)).select(*INGEST_COLUMNS)


def start_line_stream(spark: SparkSession, landing: str, checkpoint: str,
                      write_batch: Callable[[DataFrame, int], None], files_per_trigger: int = 8,
                      available_now: bool = True) -> StreamingQuery:
    """Start a stream that hands the line files (Parquet) arriving in ``landing`` to ``write_batch``."""
    session.configure(spark)
    source = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation",
                                                                  checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_telemetry_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           files_per_trigger: int = 8, available_now: bool = True
                           ) -> StreamingQuery:
    """Start the stream from ``landing`` (Parquet line files) into ``table``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid_rows(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return start_line_stream(spark, landing, checkpoint, write_batch, files_per_trigger, available_now)


def read_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows the stream has written, without the batch folder column."""
    schema = StructType([
        StructField("file_path", StringType()), StructField("line_no", LongType()),
        StructField("vehicle_id", StringType()), StructField("ts", TimestampType()),
        *[StructField(c, DoubleType()) for c in ("gps_speed", "obd_speed", "fuel_consumed")],
        *[StructField(c, BooleanType()) for c in ("has_gps", "has_obd", "has_fuel")],
    ])
    return spark.read.schema(schema).parquet(table).select(*INGEST_COLUMNS)
