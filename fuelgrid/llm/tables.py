"""Intermediate tables in the shared folder, and values for all tasks."""

from __future__ import annotations

from functools import cached_property
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.session import output_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read from there.

    This cuts the lineage, so what follows survives lost executors without
    computing ``df`` again. The folder is new for each call.
    """
    path = output_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sent_if_small(df: DataFrame, row_bytes: int, limit: int = 16 << 20) -> DataFrame:
    """``df`` marked for broadcasting if its rows, of about ``row_bytes`` each, stay below ``limit`` bytes.

    A larger table is joined by shuffling. ``df`` should be cheap to count, as saved tables are.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


class Sent:
    """A broadcast value of this package's classes, which reach workers that don't have the package."""

    def __init__(self, spark: SparkSession, value: Any):
        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        return cloudpickle.loads(self.packed.value)
