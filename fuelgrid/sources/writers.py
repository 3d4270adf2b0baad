"""Report and table writers, each with the reader that proves the round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_report(df: DataFrame, path: str) -> str:
    """Write a table as header-bearing CSV; returns the path."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV report back with its header, typed by ``schema``."""
    return spark.read.option("header", True).schema(schema).csv(path)


def model_dir_name(model_name):
    """Output name of a model: its name with each space replaced by '_'."""
    return F.translate(model_name, " ", "_")


def write_scores_by_model(scores: DataFrame, path: str) -> str:
    """One CSV output per model, under ``model_dir=<name with underscores>``."""
    out = scores.withColumn("model_dir", model_dir_name(F.col("model_name"))).drop("model_name")
    out.write.mode("overwrite").option("header", True).partitionBy("model_dir").csv(path)
    return path


def read_scores_by_model(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Everything written by :func:`write_scores_by_model`, with ``model_dir``."""
    return (spark.read.option("header", True)
            .option("basePath", path)
            .schema(schema).csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite a Parquet table; rewriting the same rows is idempotent."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_json_record(df: DataFrame, path: str) -> str:
    """Write a (small) record table as JSON lines in one file."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def read_json_record(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
