"""Tables and models that are replaced as a whole.

A new version is written beside the earlier ones and becomes the current one only
when its last table is complete. Whoever reads meanwhile keeps the version before, and
so does everyone after a writer was stopped half-way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_COMMITS = StructType([StructField("number", LongType()), StructField("version", StringType())])


def last_commit(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and id of the newest complete version under ``root``; (0, None) before the first."""
    try:
        commits = spark.read.schema(_COMMITS).parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    row = commits.orderBy(F.desc("number"), "version").first()
    return (row["number"], row["version"]) if row else (0, None)


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Make a version whose tables are all written the newest one."""
    row = spark.createDataFrame([(last_commit(spark, root)[0] + 1, version)], _COMMITS)
    row.coalesce(1).write.mode("append").parquet(f"{root}/commits")
