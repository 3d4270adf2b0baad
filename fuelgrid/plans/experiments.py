"""Train on pooled vehicles, score each held-out vehicle, summarise.

A model is anything with ``fit(train) -> fitted`` where ``fitted.transform``
adds a ``prediction`` column: ``pyspark.ml`` pipelines and the estimators of
:mod:`fuelgrid.models` all qualify. Training and test sets are whole
vehicles, so no vehicle's rows are on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.operators import cleaning, sampling, scores
from fuelgrid.plans.fleet import Fleet

SCORE_COLUMNS = ["vehicle_id", "r2", "rmse", "n_samples"]


@dataclass
class HoldoutData:
    """Features of one cleaning run and the vehicle split applied to them."""

    features: DataFrame
    split: DataFrame
    train: DataFrame
    test: DataFrame


def holdout_data(fleet: Fleet, period_s: int, policy: str, cap: int | None,
                 preset: cleaning.Preset = cleaning.LINEAR, job: str = "holdout",
                 seed: int = 42, split: DataFrame | None = None,
                 cleaned: cleaning.Cleaned | None = None, feats: DataFrame | None = None) -> HoldoutData:
    """Clean once, unless it is ``cleaned`` already, split whole vehicles, pool and cap the training rows.

    ``feats`` are the features if they are written already.
    """
    if feats is None:
        own = None if cleaned else fleet.clean(period_s, preset)
        feats = fleet.persisted_features(cleaned or own, job)
        if own:
            own.release()
    if split is None:
        split = sampling.split_vehicles(fleet.vehicles, policy, seed)
    split = split.persist()
    train = sampling.pool_vehicles(feats, split, "train", fleet.n_files)
    if cap is not None:
        train = sampling.cap_training_rows(train, cap, seed)
    test = sampling.pool_vehicles(feats, split, "test", fleet.n_files)
    return HoldoutData(feats, split, train, test)


def predict(model, train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit on the training rows and add ``prediction`` to the test rows."""
    fitted = model.fit(train)
    return fitted.transform(test)


def score_by_vehicle(pred: DataFrame) -> DataFrame:
    """Per-vehicle R² about the vehicle's own mean, RMSE and row count."""
    return scores.score_predictions(pred, ["vehicle_id"]).select(*SCORE_COLUMNS)


def holdout_scores(model, data: HoldoutData) -> DataFrame:
    return score_by_vehicle(predict(model, data.train, data.test))


def strategy_summary(scored: DataFrame) -> DataFrame:
    """Per strategy: R² and RMSE summary, band counts and share of good vehicles."""
    s = scored.where(F.col("r2").isNotNull())
    out = s.groupBy("strategy").agg(*scores.summary_aggs(), *scores.band_counts())
    return out.select(
        "strategy", "r2_mean", "r2_median", "r2_std", "rmse_mean", "rmse_std",
        "n_vehicles", "n_good", "n_fair", "n_poor",
        (100.0 * F.col("n_good") / F.col("n_vehicles")).alias("pct_good"))


def leaderboard(per_model: DataFrame) -> DataFrame:
    """Models ranked by mean per-vehicle R² on the held-out vehicles."""
    s = per_model.where(F.col("r2").isNotNull())
    board = s.groupBy("model_name").agg(
        *scores.summary_aggs(with_rmse_std=False), *scores.band_counts())
    # One row per candidate model: ranking them in one partition is free.
    w = Window.orderBy(F.desc_nulls_last("r2_mean"), F.asc("model_name"))
    return board.select(
        "model_name", "r2_mean", "r2_median", "r2_std", "rmse_mean", "n_vehicles",
        "n_good", "n_fair", "n_poor", F.row_number().over(w).cast("int").alias("rank"))
