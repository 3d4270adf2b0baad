"""Exact k-nearest-neighbour regression in a two-dimensional feature space.

Prediction for a query point is the mean label of its k nearest training
rows by Euclidean distance, ties at the k-th distance broken by the
smallest (vehicle_id, bucket).

Distributed search
------------------
* Training points are hashed into square grid cells of width h; each query
  is equi-joined to the 3x3 block of cells around its own. Every training
  point outside the block is farther than h, so a query whose k-th
  candidate lies within h is final. The others retry with h doubled, and
  once h spans the whole feature range the block holds every point.
* h starts well below the mean spacing of the training points (by the
  factor ``start_shrink``), measured where most of them lie: one wild
  reading must not widen the cells of all others. Standardised driving features crowd around a
  few values, so queries there finish on a block close to their own k-th
  distance instead of joining thousands of candidates; queries in sparse
  regions take a few more doubling rounds.
* At most k training rows per identical point can ever be chosen (ties go
  to the smallest keys), so each identical point keeps its k smallest keys
  first, in two salted rounds that never gather one hot point in one task.
* Identical query points share one answer, so queries are deduplicated
  before the join and the answers joined back to the scored rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid import session


class KNNModel:
    def __init__(self, train: DataFrame, k: int, features, label: str, keys, salt: int,
                 start_shrink: float = 16.0):
        self.start_shrink = start_shrink
        self.train = train
        self.k = k
        self.features = list(features)
        self.label = label
        self.keys = list(keys)
        self.salt = salt

    def _reference_points(self) -> DataFrame:
        a, b = self.features
        k1, k2 = self.keys
        pts = self.train.select(F.col(a).alias("x0"), F.col(b).alias("x1"),
                                F.col(self.label).alias("y"),
                                F.col(k1).alias("k1"), F.col(k2).alias("k2"))
        salted = pts.withColumn("_s", F.abs(F.hash("k1", "k2")) % self.salt)
        order = [F.asc("k1"), F.asc("k2")]
        w1 = Window.partitionBy("x0", "x1", "_s").orderBy(*order)
        first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= self.k)
        w2 = Window.partitionBy("x0", "x1").orderBy(*order)
        return (first.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= self.k)
                .drop("_r", "_s"))

    def start_width(self, ref: DataFrame, n_ref: int, full_range: float) -> float:
        """The first cell width, from the range of the middle nine tenths of the points."""
        middle = ref.approxQuantile(["x0", "x1"], [0.05, 0.95], 0.01)
        spread = max(high - low for low, high in middle) or full_range
        return spread / max(1.0, math.sqrt(n_ref / self.k)) / self.start_shrink

    def transform(self, df: DataFrame) -> DataFrame:
        a, b = self.features
        k = self.k
        session.shared_root(df.sparkSession)
        n_train = self.train.count()
        if n_train == 0:
            raise ValueError("no training rows")
        if n_train <= k:
            mean = self.train.agg(F.avg(self.label)).first()[0]
            return df.withColumn("prediction", F.lit(float(mean)))
        ref = self._reference_points().persist()
        span_row = ref.agg(F.min("x0"), F.max("x0"), F.min("x1"), F.max("x1"),
                           F.count("*")).first()
        queries = df.select(F.col(a).alias("q0"), F.col(b).alias("q1")).distinct().persist()
        lo0, hi0, lo1, hi1, n_ref = span_row
        # The block is certain to hold every point once h spans training
        # points and queries together.
        q = queries.agg(F.min("q0"), F.max("q0"), F.min("q1"), F.max("q1")).first()
        span = max(max(hi0, q[1]) - min(lo0, q[0]), max(hi1, q[3]) - min(lo1, q[2]), 1e-12)
        h = self.start_width(ref, n_ref, max(hi0 - lo0, hi1 - lo1, 1e-12))
        answers = None
        pending = queries
        while True:
            cells = ref.select("*", F.floor(F.col("x0") / h).alias("cx"),
                               F.floor(F.col("x1") / h).alias("cy"))
            offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                                for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
            probe = pending.select("q0", "q1", F.explode(offsets).alias("o")).select(
                "q0", "q1",
                (F.floor(F.col("q0") / h) + F.col("o.dx")).alias("cx"),
                (F.floor(F.col("q1") / h) + F.col("o.dy")).alias("cy"))
            cand = probe.join(cells, ["cx", "cy"]).withColumn(
                "d2", (F.col("q0") - F.col("x0")) ** 2 + (F.col("q1") - F.col("x1")) ** 2)
            w = Window.partitionBy("q0", "q1").orderBy("d2", "k1", "k2")
            top = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            per_query = top.groupBy("q0", "q1").agg(
                F.count("*").alias("n"), F.max("d2").alias("kth"), F.avg("y").alias("prediction"))
            final = h >= span
            done = per_query.where((F.col("n") >= k) & (F.col("kth") <= h * h) | F.lit(final))
            # Each round is checkpointed: the next round's plan starts from
            # stored rows instead of nesting every earlier round twice.
            done = done.select("q0", "q1", "prediction").checkpoint()
            answers = done if answers is None else answers.unionByName(done)
            if final:
                break
            pending = pending.join(done.select("q0", "q1"), ["q0", "q1"], "left_anti").checkpoint()
            if pending.isEmpty():
                break
            h *= 2.0
        ref.unpersist()
        queries.unpersist()
        out = df.join(answers.withColumnRenamed("q0", a).withColumnRenamed("q1", b), [a, b],
                      "left")
        return out


class KNNRegressor:
    """Estimator of :class:`KNNModel` on two feature columns."""

    def __init__(self, k: int = 5, features=("speed_z", "acceleration_z"),
                 label: str = "fuel_rate", keys=("vehicle_id", "bucket"), salt: int = 16,
                 start_shrink: float = 16.0):
        self.start_shrink = start_shrink
        self.k = k
        self.features = features
        self.label = label
        self.keys = keys
        self.salt = salt

    def fit(self, train: DataFrame) -> KNNModel:
        return KNNModel(train, self.k, self.features, self.label, self.keys, self.salt,
                        self.start_shrink)
