"""Vehicle splits, exact row caps, pooling and exclusion.

Orders are defined by seeded MD5 hashes, which are reproducible across
engines and independent of file listing order. A global position in such an
order is computed with a range-partitioned sort plus per-partition offsets,
never with a window over a single partition.
"""

from __future__ import annotations

from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fuelgrid.operators.joins import lookup_join


def seeded_hash(seed: int, *cols: Column) -> Column:
    """Lower-case hex MD5 of ``seed:col1:col2...``."""
    parts = [F.lit(str(seed))]
    for c in cols:
        parts += [F.lit(":"), c.cast("string")]
    return F.md5(F.concat(*parts))


def with_ordinal(df: DataFrame, order: list[str], name: str = "ord") -> DataFrame:
    """Adds the 1-based position of each row in the total order ``order``.

    Rows are range-partitioned and sorted on the order columns; each
    partition's row count is collected (one number per partition), and a
    pandas batch pass adds the running index plus the partition's offset.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = ranged.persist()
    counts = dict(ranged.groupBy("_pid").count().collect())
    pids = sorted(counts)
    starts = dict(zip(pids, [0, *accumulate(counts[p] for p in pids)]))
    out_schema = StructType([*ranged.schema.fields, StructField(name, LongType(), False)])

    def number(batches):
        seen = 0
        for pdf in batches:
            if pdf.empty:
                continue
            start = starts[int(pdf["_pid"].iloc[0])] + seen
            pdf[name] = pd.RangeIndex(start + 1, start + 1 + len(pdf)).to_numpy(dtype="int64")
            seen += len(pdf)
            yield pdf

    return ranged.mapInPandas(number, out_schema).drop("_pid")


POLICIES = ("fleet", "leaderboard", "fixed")


def training_size(policy: str, n: int) -> int:
    """Training vehicles for a fleet of n under a split policy."""
    if policy == "fleet":
        return min(120, (8 * n) // 10)
    if policy == "leaderboard":
        return 130 if n > 130 else max(1, (8 * n) // 10)
    if policy == "fixed":
        return 120
    raise ValueError(f"unknown split policy {policy!r}; expected one of {POLICIES}")


def split_vehicles(vehicles: DataFrame, policy: str = "fleet", seed: int = 42) -> DataFrame:
    """Whole vehicles cut into 'train' and 'test' by seeded hash order.

    ``vehicles`` has one row per distinct ``vehicle_id``. Raises when the
    policy leaves no test vehicle.
    """
    keyed = vehicles.select("vehicle_id", seeded_hash(seed, F.col("vehicle_id")).alias("_h"))
    n = keyed.count()
    n_train = training_size(policy, n)
    if n_train >= n:
        raise ValueError(
            f"split policy {policy!r} puts {n_train} of {n} vehicles in training and "
            "leaves no test vehicle"
        )
    ranked = with_ordinal(keyed, ["_h", "vehicle_id"])
    return ranked.select(
        "vehicle_id",
        F.col("ord").cast("int").alias("ord"),
        F.when(F.col("ord") <= n_train, "train").otherwise("test").alias("split"),
    )


def cap_training_rows(rows: DataFrame, n: int = 1_500_000, seed: int = 42) -> DataFrame:
    """At most n rows, chosen reproducibly without replacement.

    When there are more, the n rows first in the order of the seeded hash of
    (vehicle_id, bucket), ties by vehicle_id and bucket, are kept.
    """
    if rows.count() <= n:
        return rows
    keyed = rows.withColumn("_h", seeded_hash(seed, F.col("vehicle_id"), F.col("bucket")))
    ranked = with_ordinal(keyed, ["_h", "vehicle_id", "bucket"])
    return ranked.where(F.col("ord") <= n).drop("_h", "ord")


def pool_vehicles(features: DataFrame, split: DataFrame, which: str = "train",
                  max_vehicles: int | None = None) -> DataFrame:
    """Feature rows of the vehicles marked ``which`` in the split."""
    chosen = split.where(F.col("split") == which).select("vehicle_id")
    return lookup_join(features, chosen, "vehicle_id", "left_semi", max_vehicles)


def most_rows_vehicle(features: DataFrame) -> str:
    """The accepted vehicle with the most feature rows (ties: smallest id)."""
    top = (features.groupBy("vehicle_id").count()
           .orderBy(F.desc("count"), F.asc("vehicle_id")).limit(1).collect())
    if not top:
        raise ValueError("no accepted vehicle")
    return top[0]["vehicle_id"]


def fleet_coverage(audit: DataFrame, split: DataFrame,
                   max_vehicles: int | None = None) -> DataFrame:
    """Per split: vehicles offered, vehicles accepted, and their feature rows."""
    joined = lookup_join(split.select("vehicle_id", "split"), audit, "vehicle_id", "left",
                         max_vehicles)
    accepted = F.col("status") == "accepted"
    return joined.groupBy("split").agg(
        F.count("*").alias("n_vehicles"),
        F.count_if(accepted).alias("n_accepted"),
        F.coalesce(F.sum(F.when(accepted, F.col("n_rows"))), F.lit(0)).cast("bigint")
        .alias("n_rows"),
    )
