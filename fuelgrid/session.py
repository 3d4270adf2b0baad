"""Session settings and the shared output folder.

Jobs write reports and intermediate tables under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


# Compressed input of one task. Telemetry takes about ten times as much once it is
# grouped in memory, so larger tables mean more tasks and not larger ones.
TASK_BYTES = "16m"
# Lines that a shuffle gives to one task at most, on average.
TASK_LINES = 400_000


def ship_code() -> None:
    """Pickle this package's functions by value into Python tasks.

    Batch functions passed to ``mapInPandas`` then run on executors that do
    not have the package installed.
    """
    import fuelgrid

    cloudpickle.register_pickle_by_value(fuelgrid)


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the telemetry semantics depend on.

    Timestamps carry no zone and are read as UTC; adaptive execution
    coalesces small shuffles and splits skewed join partitions. Tasks take
    ``TASK_BYTES`` of input, so their memory doesn't grow with the tables.
    """
    ship_code()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    return spark


def spread_lines(spark: SparkSession, n_lines: int) -> None:
    """Let shuffles have a partition for every ``TASK_LINES`` lines, if that is more than the session's number.

    Adaptive execution puts small partitions together but can't divide those of an aggregate.
    """
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_lines // TASK_LINES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", n)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: outputs must survive the loss of
    any executor, so a local temporary folder is no substitute.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "their outputs and lineage cuts"
            )
        # A single-machine session: its own scratch folder is shared by all tasks.
        root = tempfile.mkdtemp(prefix="fuelgrid-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, unique: bool = True) -> str:
    """A folder for one job's outputs under the shared root.

    ``unique`` gives each call its own folder so concurrent runs never
    collide; idempotent jobs pass ``unique=False`` to reuse a fixed folder.
    """
    base = f"{shared_root(spark)}/fuelgrid/{job}"
    return f"{base}/{uuid.uuid4().hex}" if unique else base


class Scratch:
    """Tables that :func:`saved` writes for one plan, removed together when it needs them no more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: list[str] = []

    def saved(self, df: DataFrame, job: str) -> DataFrame:
        """:func:`saved`, until :meth:`remove`."""
        path = output_dir(self.spark, job)
        self._paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the tables written so far."""
        while self._paths:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop())
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared root and read from there.

    What follows reads the table instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
