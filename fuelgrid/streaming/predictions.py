"""Fuel-rate predictions for telemetry as it arrives.

Every micro-batch adds its readings to sums per vehicle and bucket, then logs a
prediction for each bucket that it changes: those with new readings, and those
right after them, whose acceleration depends on them. A bucket's last logged
prediction counts, so late readings correct what was predicted without them.

Sums and predictions lie in one folder for each batch. A replayed batch overwrites
its own, so a stop at any point neither loses nor repeats a reading. Sums are also
split by day, and a batch reads those of its own days and their neighbours alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fuelgrid.operators.timeseries import bucket_of
from fuelgrid.streaming.ingest import start_line_stream, valid_rows

SPEEDS = ("vehicle_id string, bucket bigint, gps_sum double, gps_n bigint, obd_sum double, obd_n bigint, "
          "batch_id bigint, day bigint")
PREDICTIONS = ("vehicle_id string, bucket bigint, speed double, acceleration double, predicted_rate double, "
               "batch_id bigint")
SECONDS_PER_DAY = 86_400


def speed_sums(telemetry: DataFrame, period_s: int) -> DataFrame:
    """Sums and counts of both speed signals per vehicle and bucket, and the bucket's day."""
    rows = telemetry.where(F.col("gps_speed").isNotNull() | F.col("obd_speed").isNotNull())
    sums = rows.groupBy("vehicle_id", bucket_of(F.col("ts"), period_s).alias("bucket")).agg(
        F.sum("gps_speed").alias("gps_sum"), F.count("gps_speed").alias("gps_n"),
        F.sum("obd_speed").alias("obd_sum"), F.count("obd_speed").alias("obd_n"))
    return sums.withColumn("day", F.floor(F.col("bucket") * period_s / SECONDS_PER_DAY))


def changed_buckets(speeds: DataFrame, batch_id: int, max_gap: int) -> DataFrame:
    """``speed`` and ``acceleration`` of the buckets that the batch changes.

    Acceleration is the difference to the vehicle's bucket before if it lies at most
    ``max_gap`` buckets back, else 0. The window holds one row for each of a vehicle's
    buckets in the days read, however many readings these have.
    """
    mean = lambda signal: F.try_divide(F.sum(f"{signal}_sum"), F.sum(f"{signal}_n"))
    merged = speeds.groupBy("vehicle_id", "bucket").agg(
        F.coalesce(mean("gps"), mean("obd")).alias("speed"), (F.max("batch_id") == batch_id).alias("new"))
    before = F.lag(F.struct("bucket", "speed", "new")).over(Window.partitionBy("vehicle_id").orderBy("bucket"))
    rows = merged.withColumn("before", before).withColumn(
        "near", F.coalesce(F.col("bucket") - F.col("before.bucket") <= max_gap, F.lit(False)))
    step = F.when(F.col("near"), F.col("speed") - F.col("before.speed")).otherwise(0.0)
    return rows.where(F.col("new") | (F.col("near") & F.col("before.new"))).select(
        "vehicle_id", "bucket", "speed", step.alias("acceleration"))


def start_prediction_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, model,
                            period_s: int = 120, max_gap: int = 4, files_per_trigger: int = 8,
                            available_now: bool = True) -> StreamingQuery:
    """Start predicting for the line files that arrive in ``landing``; ``table`` keeps sums and predictions.

    ``model`` is a fitted one that takes speed and acceleration. With None, all predictions are null.
    """
    def predict_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        # Each day's sums go to few tasks: else every task writes a small file for every day.
        speed_sums(valid_rows(batch), period_s).hint("rebalance", "day").write.mode("overwrite").partitionBy(
            "day").parquet(f"{table}/speeds/batch_id={batch_id}")
        speeds = own.read.schema(SPEEDS).parquet(f"{table}/speeds")
        days = [x.day for x in speeds.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        around = sorted({day + step for day in days for step in (-1, 0, 1)})
        rows = changed_buckets(speeds.where(F.col("day").isin(around)), batch_id, max_gap)
        found = model.transform(rows) if model else rows.withColumn("prediction", F.lit(None).cast("double"))
        found.select("vehicle_id", "bucket", "speed", "acceleration", F.col("prediction").alias("predicted_rate")
                     ).write.mode("overwrite").parquet(f"{table}/predictions/batch_id={batch_id}")

    return start_line_stream(spark, landing, checkpoint, predict_batch, files_per_trigger, available_now)


def read_predictions(spark: SparkSession, table: str) -> DataFrame:
    """The last prediction for each vehicle and bucket, without vehicles' first buckets.

    Nothing is known before a vehicle's first bucket, so its acceleration means nothing.
    Which one is first can change as readings arrive late; that is why it is logged too.
    """
    logged = spark.read.schema(PREDICTIONS).parquet(f"{table}/predictions")
    last = logged.groupBy("vehicle_id", "bucket").agg(
        F.max_by(F.struct("speed", "acceleration", "predicted_rate"), "batch_id").alias("last"))
    first = logged.groupBy("vehicle_id").agg(F.min("bucket").alias("first"))
    return last.join(first, "vehicle_id").where("bucket > first").select("vehicle_id", "bucket", "last.*")
