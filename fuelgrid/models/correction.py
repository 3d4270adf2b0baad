"""Small per-vehicle corrections on top of a fleet model.

A vehicle's error is taken to be a line in the fleet model's prediction. Offset and
slope follow from five sums over the vehicle's own rows, so one grouped aggregate fits
the corrections of all vehicles. Both are drawn towards no correction, the more the
fewer rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows without error that each vehicle counts as having besides its own.
PRIOR_ROWS = 25.0


def fit_corrections(predicted: DataFrame, label: str = "fuel_rate", prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """``vehicle_id``, ``n_tuning``, ``centre``, ``offset`` and ``slope`` from rows with a ``prediction``."""
    error = F.col(label) - F.col("prediction")
    sums = predicted.groupBy("vehicle_id").agg(
        F.count("*").alias("n_tuning"), F.avg("prediction").alias("centre"), F.avg(error).alias("error"),
        F.covar_pop("prediction", error).alias("covariance"), F.var_pop("prediction").alias("variance"))
    share = F.col("n_tuning") / (F.col("n_tuning") + F.lit(prior_rows))
    line = F.when(F.col("variance") > 0, F.col("covariance") / F.col("variance")).otherwise(0.0)
    return sums.select("vehicle_id", "n_tuning", "centre", (F.col("error") * share).alias("offset"),
                       (line * share).alias("slope"))


def corrected() -> Column:
    """The corrected prediction of a row that was joined with its vehicle's correction."""
    return F.col("prediction") + F.col("offset") + F.col("slope") * (F.col("prediction") - F.col("centre"))
