"""Boosted models fitted on some of the fleet's vehicles and applied to the others, in turn.

Whole vehicles are dealt to folds, so each is predicted by a model that has never seen it.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelgrid import session
from fuelgrid.models.boosting import BoostedTreesRegressor
from fuelgrid.models.scaling import StandardizedModel, ZScore
from fuelgrid.models.trees import FEATURES, SCALED
from fuelgrid.operators import sampling, scores
from fuelgrid.plans import parallel

N_FOLDS = 5


def deal_folds(features: DataFrame, seed: int = 42, n_folds: int = N_FOLDS) -> DataFrame:
    """``vehicle_id`` and ``fold`` of every vehicle with features, dealt in turn in seeded hash order."""
    vehicles = features.select("vehicle_id").distinct()
    ranked = sampling.with_ordinal(
        vehicles.withColumn("_h", sampling.seeded_hash(seed, F.col("vehicle_id"))), ["_h", "vehicle_id"])
    return ranked.select("vehicle_id", ((F.col("ord") - 1) % n_folds).cast("int").alias("fold"))


def predict_folds(spark: SparkSession, features: DataFrame, n_trees: list[int], max_depths: list[int],
                  learning_rate: float = 0.1) -> DataFrame | None:
    """``features`` with the ``prediction`` of each setting's model of the other folds; None without two vehicles.

    The models of several tree counts come from one fit, which is kept at each count.
    """
    folds = session.saved(deal_folds(features), "folds")
    dealt = session.saved(features.join(folds, "vehicle_id"), "dealt")
    filled = [r["fold"] for r in folds.select("fold").distinct().orderBy("fold").collect()]
    if len(filled) < 2:
        return None

    def one_fit(fold: int, max_depth: int) -> DataFrame:
        train, test = dealt.where(F.col("fold") != fold), dealt.where(F.col("fold") == fold)
        scaler = ZScore(inputCols=FEATURES, outputCols=SCALED).fit(train)
        counts = sorted(n_trees)
        models = BoostedTreesRegressor(max_depth=max_depth, learning_rate=learning_rate).fit_stages(
            scaler.transform(train), counts)
        parts = [StandardizedModel(scaler, model).transform(test).select(
            F.lit(n).cast("int").alias("n_trees"), F.lit(max_depth).cast("int").alias("max_depth"),
            *features.columns, "prediction") for n, model in zip(counts, models, strict=True)]
        return session.saved(reduce(DataFrame.unionByName, parts), "fold_predictions")

    fits = [partial(one_fit, fold, depth) for fold in filled for depth in max_depths]
    return reduce(DataFrame.unionByName, parallel.run_side_by_side(spark, fits))


def rank_settings(predicted: DataFrame) -> DataFrame:
    """Per setting: the summary of its vehicles' scores, and its rank by mean R²."""
    by = ["n_trees", "max_depth"]
    each = scores.scored(scores.score_predictions(predicted, [*by, "vehicle_id"]))
    table = each.groupBy(*by).agg(*scores.summary_aggs(with_rmse_std=False))
    # One row per setting: ranking them in one partition is free.
    best = Window.orderBy(F.desc_nulls_last("r2_mean"), *by)
    return table.select(*by, "r2_mean", "r2_median", "r2_std", "rmse_mean", "n_vehicles",
                        F.row_number().over(best).cast("int").alias("rank"))


def excess_fuel(predicted: DataFrame, period_s: int) -> DataFrame:
    """Per vehicle: its fuel beside what the other vehicles' model expects for the same driving."""
    expected = F.greatest(F.col("prediction"), F.lit(0.0))
    sums = predicted.groupBy("vehicle_id").agg(
        F.count("*").alias("n_buckets"), (F.sum("speed") * period_s / 3600).alias("km"),
        (F.sum("fuel_rate") * period_s).alias("fuel_ml"), (F.sum(expected) * period_s).alias("expected_ml"))
    excess = 100 * (F.col("fuel_ml") - F.col("expected_ml")) / F.col("expected_ml")
    return sums.withColumn("excess_pct", F.when(F.col("expected_ml") != 0, excess))
