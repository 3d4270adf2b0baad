"""Runnable jobs: each takes a SparkSession and the folder of fleet tables.

Every function here reads the tables in ``data_dir`` (``export_files``,
``export_lines``, ``prediction_log``, ``model_specs``, ``sweep_periods``),
runs one plan over all of them and returns the result as a DataFrame.
Jobs that persist results write them under the shared checkpoint folder
and return what they read back.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid import session
from fuelgrid.models import catalog, linear, storage, trees
from fuelgrid.models.extra_trees import ExtraTreesRegressor
from fuelgrid.models.knn import KNNRegressor
from fuelgrid.models.mlp import MLPRegressor
from fuelgrid.models.scaling import Standardized, ZScore
from fuelgrid.operators import cleaning, driving, sampling, scores, timeseries
from fuelgrid.operators import telemetry as tel
from fuelgrid.operators.joins import lookup_join
from fuelgrid.plans import crossvalidation, deployment, experiments, ingest, parallel
from fuelgrid.plans.fleet import Fleet
from fuelgrid.sources import exports, writers

# --------------------------------------------------------------------------
# Scans
# --------------------------------------------------------------------------


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry of every data line, cells bound by each file's header."""
    return Fleet(spark, data_dir).telemetry


def list_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed export file and the vehicle its path names."""
    return exports.list_vehicles(Fleet(spark, data_dir).files)


def vehicle_id_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle id from each file's path, checked against the listing."""
    return exports.vehicle_id_from_path(Fleet(spark, data_dir).files)


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct CSV header layouts and the signals each carries."""
    return exports.header_layouts(Fleet(spark, data_dir).lines)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines set aside for a wrong cell count, bad time or bad value."""
    fleet = Fleet(spark, data_dir)
    return exports.quarantine_bad_lines(fleet.lines, fleet.n_files)


# --------------------------------------------------------------------------
# Telemetry checks
# --------------------------------------------------------------------------


def drop_invalid_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: data lines, those with a valid time, and whether none has."""
    return tel.drop_invalid_time(Fleet(spark, data_dir).telemetry)


def select_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and signal: readings surviving time parsing, and their span."""
    fleet = Fleet(spark, data_dir)
    return tel.select_signals(fleet.telemetry, fleet.header_flags, fleet.n_files)


def require_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose headers carry the fuel counter and a speed source."""
    fleet = Fleet(spark, data_dir)
    return tel.require_signals(fleet.telemetry, fleet.header_flags, fleet.n_files)


# --------------------------------------------------------------------------
# Time series
# --------------------------------------------------------------------------


def _buckets(fleet: Fleet, period_s: int) -> DataFrame:
    return fleet.buckets(period_s).drop("has_gps", "has_obd")


def resample_mean(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Mean of each signal per vehicle and tumbling bucket."""
    return _buckets(Fleet(spark, data_dir), period_s)


def densify_buckets(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Observed buckets on each vehicle's grid, with grid positions."""
    return timeseries.densify_buckets(_buckets(Fleet(spark, data_dir), period_s))


def align_signals(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Aligned signals per grid bucket with GPS-else-OBD speed."""
    return timeseries.align_signals(_buckets(Fleet(spark, data_dir), period_s))


def interpolate_linear(spark: SparkSession, data_dir: str, period_s: int = 30,
                       limit: int = 5) -> DataFrame:
    """Grid after linear filling of every signal and speed."""
    return timeseries.linear_grid(_buckets(Fleet(spark, data_dir), period_s), limit)


def forward_fill(spark: SparkSession, data_dir: str, period_s: int = 30,
                 limit: int = 3) -> DataFrame:
    """Grid after carrying speed and fuel counter forward."""
    return timeseries.forward_grid(_buckets(Fleet(spark, data_dir), period_s), limit)


def backward_fill(spark: SparkSession, data_dir: str, period_s: int = 30,
                  limit: int = 3) -> DataFrame:
    """Grid after forward then backward carrying of speed and fuel counter."""
    return timeseries.carry_grid(_buckets(Fleet(spark, data_dir), period_s), limit)


def drop_unfilled_buckets(spark: SparkSession, data_dir: str, period_s: int = 30,
                          limit: int = 5) -> DataFrame:
    """Per vehicle: grid rows after filling, those with speed and fuel, and the gate."""
    grid = timeseries.linear_grid(_buckets(Fleet(spark, data_dir), period_s), limit)
    kept = F.col("speed").isNotNull() & F.col("fuel_consumed").isNotNull()
    return grid.groupBy("vehicle_id").agg(
        F.count("*").alias("n_grid"), F.count_if(kept).alias("n_kept")
    ).withColumn("passes", F.col("n_kept") >= 50)


# --------------------------------------------------------------------------
# Cleaning stages
# --------------------------------------------------------------------------


def _linear(spark, data_dir, period_s=30):
    fleet = Fleet(spark, data_dir)
    return fleet, fleet.clean(period_s, cleaning.LINEAR)


def step_differences(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Speed and counter change since the previous kept bucket."""
    _, c = _linear(spark, data_dir, period_s)
    return c.counted.select(
        "vehicle_id", "bucket", "speed", "fuel_consumed", "acceleration", "fuel_increment")


def fuel_rate_from_counter(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Fuel rate in ml/s from counter increments, resets masked."""
    _, c = _linear(spark, data_dir, period_s)
    return c.counted.where("fuel_rate IS NOT NULL").select(
        *cleaning.FEATURE_COLUMNS)


def complete_cases(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Rows whose derived values and every header speed source are present."""
    fleet = Fleet(spark, data_dir)
    c = fleet.clean(period_s, cleaning.LINEAR_COMPLETE)
    return c.counted.where("passes_drop").select(
        *cleaning.FEATURE_COLUMNS)


_ENOUGH_RATES = "n_filled >= 50 AND n_rates >= 50"


def vehicle_quartiles(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Exact interpolated quartiles of each vehicle's fuel rate."""
    _, c = _linear(spark, data_dir, period_s)
    return c.quartiles.where(_ENOUGH_RATES).select(
        "vehicle_id", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def approx_vehicle_quartiles(spark: SparkSession, data_dir: str, period_s: int = 30,
                             accuracy: int = 10_000) -> DataFrame:
    """Per-vehicle fuel-rate quartiles from a mergeable sketch.

    ``percentile_approx`` with accuracy A has rank error at most n / A, and
    its partial sketches merge across tasks, so no vehicle's values are ever
    gathered in one place.
    """
    _, c = _linear(spark, data_dir, period_s)
    rates = c.counted.where(_ENOUGH_RATES).where("passes_drop").select("vehicle_id", "fuel_rate")
    q = F.percentile_approx("fuel_rate", [0.25, 0.75], accuracy)
    return rates.groupBy("vehicle_id").agg(
        F.count("*").alias("n_rates"), q.alias("_q")
    ).select("vehicle_id", "n_rates", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
             (F.col("_q")[1] - F.col("_q")[0]).alias("iqr"))


def iqr_filter(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Rates inside each vehicle's 1.5-IQR fences; zero-spread vehicles dropped."""
    _, c = _linear(spark, data_dir, period_s)
    return c.fenced.where(_ENOUGH_RATES).where("q3 > q1 AND in_fence").select(
        *cleaning.FEATURE_COLUMNS)


def require_min_rows(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Each clean vehicle's row counts against the cleaning gates."""
    fleet, c = _linear(spark, data_dir, period_s)
    return cleaning.require_min_rows(c.status, c.gate_counts, c.preset, fleet.n_files)


def vehicle_audit(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Every listed vehicle, accepted or with the first gate it failed; written out."""
    fleet, c = _linear(spark, data_dir, period_s)
    path = f"{session.output_dir(spark, 'vehicle_audit')}/audit"
    writers.write_table(fleet.audit(c), path)
    return spark.read.parquet(path)


def _clean_and_write(spark, data_dir, period_s, preset, job):
    fleet = Fleet(spark, data_dir)
    c = fleet.clean(period_s, preset)
    out = session.output_dir(spark, job)
    writers.write_table(c.features, f"{out}/features")
    writers.write_table(fleet.audit(c), f"{out}/audit")
    c.release()
    return spark.read.parquet(f"{out}/features")


def clean_linear_features(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Features with linear gap filling; writes the features and the audit."""
    return _clean_and_write(spark, data_dir, period_s, cleaning.LINEAR, "clean_linear")


def clean_linear_complete_features(spark: SparkSession, data_dir: str,
                                   period_s: int = 30) -> DataFrame:
    """Features with linear filling and the complete-case drop."""
    return _clean_and_write(spark, data_dir, period_s, cleaning.LINEAR_COMPLETE,
                            "clean_linear_complete")


def clean_carry_complete_features(spark: SparkSession, data_dir: str,
                                  period_s: int = 120) -> DataFrame:
    """Features with forward-then-backward carrying and the complete-case drop."""
    return _clean_and_write(spark, data_dir, period_s, cleaning.CARRY_COMPLETE,
                            "clean_carry_complete")


# --------------------------------------------------------------------------
# Driving reports
# --------------------------------------------------------------------------


def daily_fuel_use(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Distance, fuel and litres per 100 km of each vehicle and day; written as a table."""
    _, c = _linear(spark, data_dir, period_s)
    return session.saved(driving.daily_fuel_use(c.features, period_s), "daily_fuel_use")


def vehicle_idle_share(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Share of each vehicle's known buckets that it spends standing with the engine on."""
    return driving.idle_share(interpolate_linear(spark, data_dir, period_s))


def counter_jump_report(spark: SparkSession, data_dir: str, period_s: int = 30,
                        tank_ml: float = 40_000) -> DataFrame:
    """Fuel-counter increments larger than a tank, and those that the outlier filter leaves."""
    _, c = _linear(spark, data_dir, period_s)
    return driving.counter_jumps(c.counted, c.features, tank_ml)


def trip_report(spark: SparkSession, data_dir: str, gap_s: int = 600) -> DataFrame:
    """Begin, end, distance, top speed and fuel of every trip."""
    return driving.trips(exports.usable(Fleet(spark, data_dir).telemetry), gap_s)


def measured_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic that each sampling period saves on the fleet's real readings, beside the nominal saving."""
    fleet = Fleet(spark, data_dir)
    # Valid periods divide a day, so there are at most 96.
    valid = scores.bandwidth_usage(fleet.table("sweep_periods")).where("valid").select("period_s").distinct()
    periods = sorted(r["period_s"] for r in valid.collect())
    return driving.measured_traffic(exports.usable(fleet.telemetry), periods)


def merge_overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history per vehicle from exports that overlap: each device event once, as last exported."""
    fleet = Fleet(spark, data_dir)
    lines = exports.usable(exports.read_telemetry(fleet.lines, fleet.n_files, extra=("event_id",)))
    return exports.merge_events(lines, fleet.files, fleet.n_files)


# --------------------------------------------------------------------------
# Score reports over the prediction log
# --------------------------------------------------------------------------


def _scores(spark, data_dir) -> DataFrame:
    return scores.vehicle_scores(Fleet(spark, data_dir).table("prediction_log"))


def vehicle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle R² and RMSE of logged predictions; written as a table."""
    path = f"{session.output_dir(spark, 'vehicle_scores')}/scores"
    writers.write_table(_scores(spark, data_dir), path)
    return spark.read.parquet(path)


def weekly_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deployed model's error week by week, against its first week."""
    return scores.weekly_drift(Fleet(spark, data_dir).table("prediction_log"))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and spread of per-vehicle scores per run, model, period."""
    return scores.score_summary(_scores(spark, data_dir))


def score_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good, fair and poor vehicle counts per run, model, period."""
    return scores.score_band_counts(_scores(spark, data_dir))


def score_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band shares in percent per run, model, period."""
    return scores.score_band_shares(_scores(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width R² histogram per run, model, period."""
    return scores.score_histogram(_scores(spark, data_dir), bins)


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of R² per run, model, period."""
    return scores.score_box_stats(_scores(spark, data_dir))


def rank_vehicles_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles ranked by R² within run, model, period."""
    return scores.rank_vehicles_by_score(_scores(spark, data_dir))


def top_and_bottom_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best and five worst vehicles per run, model, period."""
    return scores.top_and_bottom_vehicles(_scores(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best model by mean R² per run and period."""
    return scores.best_model(_scores(spark, data_dir))


def best_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best sampling period by mean R² per run and model."""
    return scores.best_period(_scores(spark, data_dir))


def period_sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep table; written as CSV with a header and read back."""
    table = scores.period_sweep_summary(_scores(spark, data_dir))
    path = f"{session.output_dir(spark, 'period_sweep_summary')}/sweep"
    writers.write_report(table, path)
    return writers.read_report(spark, path, table.schema)


def period_tradeoff(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Mean R² against bandwidth saved at one period."""
    return scores.period_tradeoff(_scores(spark, data_dir), period_s)


def score_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean R² plus and minus one population standard deviation per period."""
    return scores.score_envelope(_scores(spark, data_dir))


def score_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality tiers of vehicles, models and periods."""
    return scores.score_tiers(_scores(spark, data_dir))


def model_leaderboard_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by mean R² per run and period, with bands and family."""
    fleet = Fleet(spark, data_dir)
    return scores.model_leaderboard_from_log(
        scores.vehicle_scores(fleet.table("prediction_log")), fleet.table("model_specs"))


def bandwidth_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sampling periods and the traffic each implies."""
    return scores.bandwidth_usage(Fleet(spark, data_dir).table("sweep_periods"))


def write_score_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle scores written as CSV with a header, read back typed."""
    table = _scores(spark, data_dir)
    path = f"{session.output_dir(spark, 'score_reports')}/scores"
    writers.write_report(table, path)
    return writers.read_report(spark, path, table.schema)


def write_scores_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle scores as one CSV output per model, read back."""
    table = _scores(spark, data_dir)
    path = f"{session.output_dir(spark, 'scores_by_model')}/scores"
    writers.write_scores_by_model(table, path)
    back = table.drop("model_name").withColumn("model_dir", F.lit("x"))
    return writers.read_scores_by_model(spark, path, back.schema).select(
        "model_dir", "run_id", "period_s", "vehicle_id", "r2", "rmse", "n_samples")


def save_run_config(spark: SparkSession, data_dir: str, run_id: str | None = None,
                    model_name: str = "Gradient Boosting", period_s: int = 120,
                    n_trees: int = 200, max_depth: int = 7) -> DataFrame:
    """The chosen configuration with its summary metrics, as a JSON record.

    Without ``run_id``, the first run (by id) that scored ``model_name`` at
    ``period_s`` is used.
    """
    summary = scores.score_summary(_scores(spark, data_dir)).where(
        (F.col("model_name") == model_name) & (F.col("period_s") == period_s))
    if run_id is not None:
        summary = summary.where(F.col("run_id") == run_id)
    else:
        summary = summary.orderBy("run_id").limit(1)
    record = summary.select(
        F.col("model_name").alias("algorithm"),
        F.array(F.lit("speed"), F.lit("acceleration")).alias("features"),
        F.col("period_s").cast("int").alias("period_s"),
        F.lit(n_trees).cast("int").alias("n_trees"),
        F.lit(max_depth).cast("int").alias("max_depth"),
        "r2_mean", "r2_median", "rmse_mean",
        (F.lit(100.0) - F.lit(100.0) / F.col("period_s")).alias("bandwidth_saved_pct"),
    )
    path = f"{session.output_dir(spark, 'run_config')}/config"
    writers.write_json_record(record, path)
    return writers.read_json_record(spark, path, record.schema)



# --------------------------------------------------------------------------
# Splits, pooling and scaling
# --------------------------------------------------------------------------


def split_vehicles(spark: SparkSession, data_dir: str, policy: str = "fleet",
                   seed: int = 42) -> DataFrame:
    """Whole vehicles cut into training and test sets by seeded hash order."""
    return sampling.split_vehicles(Fleet(spark, data_dir).vehicles, policy, seed)


def fleet_coverage(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Per split: vehicles offered, accepted, and their feature rows."""
    fleet, c = _linear(spark, data_dir, period_s)
    split = sampling.split_vehicles(fleet.vehicles, "fleet")
    return sampling.fleet_coverage(fleet.audit(c), split)


def pool_training_vehicles(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Feature rows of the accepted training vehicles (fleet split)."""
    fleet = Fleet(spark, data_dir)
    feats = fleet.clean(period_s, cleaning.LINEAR).features
    return sampling.pool_vehicles(feats, sampling.split_vehicles(fleet.vehicles, "fleet"))


def exclude_vehicle(spark: SparkSession, data_dir: str, vehicle_id: str | None = None,
                    period_s: int = 30) -> DataFrame:
    """All accepted vehicles' features but one named vehicle's.

    Without ``vehicle_id`` the vehicle with the most feature rows is left out.
    """
    fleet = Fleet(spark, data_dir)
    feats = fleet.persisted_features(fleet.clean(period_s, cleaning.LINEAR), "exclude_vehicle")
    if vehicle_id is None:
        vehicle_id = sampling.most_rows_vehicle(feats)
    return feats.where(F.col("vehicle_id") != vehicle_id)


def _leaderboard_data(spark, data_dir, job, cap=1_500_000):
    fleet = Fleet(spark, data_dir)
    return fleet, experiments.holdout_data(fleet, 120, "leaderboard", cap, job=job)


def cap_training_rows(spark: SparkSession, data_dir: str, n: int = 1_500_000,
                      seed: int = 42) -> DataFrame:
    """Training rows capped at an exact count by seeded hash order."""
    _, d = _leaderboard_data(spark, data_dir, "cap_training_rows", cap=None)
    return sampling.cap_training_rows(d.train, n, seed)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test rows z-scored with training statistics only."""
    _, d = _leaderboard_data(spark, data_dir, "standardize_features")
    model = ZScore(inputCols=["speed", "acceleration"],
                   outputCols=["speed_z", "acceleration_z"]).fit(d.train)
    rows = d.features.join(F.broadcast(d.split), "vehicle_id").where(
        F.col("split").isin("train", "test"))
    return model.transform(rows).select("vehicle_id", "bucket", "split", "speed_z",
                                        "acceleration_z")


def _linear_fit(spark, data_dir, kind):
    _, d = _leaderboard_data(spark, data_dir, f"fit_{kind}")
    fit = linear.LinearEstimator(kind).fit_moments(linear.moments(d.train))
    return linear.coefficients_frame(spark, fit)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients over the pooled training rows."""
    return _linear_fit(spark, data_dir, "linear")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients (alpha 1) over the pooled training rows."""
    return _linear_fit(spark, data_dir, "ridge")


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients (alpha 0.1) over the pooled training rows."""
    return _linear_fit(spark, data_dir, "lasso")


def predict_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linear model's prediction for every held-out feature row."""
    _, d = _leaderboard_data(spark, data_dir, "predict_held_out")
    mo = linear.moments(d.train)
    out = None
    for kind in ("linear", "ridge", "lasso"):
        fit = linear.LinearEstimator(kind).fit_moments(mo)
        part = d.test.select(F.lit(fit.name).alias("model_name"), "vehicle_id", "bucket",
                             "fuel_rate", fit.predict().alias("prediction"))
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------
# Single models on the leaderboard split
# --------------------------------------------------------------------------


def _holdout_job(spark, data_dir, job, model):
    _, d = _leaderboard_data(spark, data_dir, job)
    return experiments.holdout_scores(model, d)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression tree of depth 10, scored per held-out vehicle."""
    return _holdout_job(spark, data_dir, "fit_decision_tree", trees.decision_tree())


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree random forest of depth 10, scored per held-out vehicle."""
    return _holdout_job(spark, data_dir, "fit_random_forest", trees.random_forest())


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 x depth 5, learning rate 0.1), scored per held-out vehicle."""
    return _holdout_job(spark, data_dir, "fit_gradient_boosting", trees.gradient_boosting())


def fit_extra_trees(spark: SparkSession, data_dir: str, n_trees: int = 100,
                    max_depth: int = 10) -> DataFrame:
    """Extremely randomised trees (100 x depth 10), scored per held-out vehicle."""
    model = Standardized(ExtraTreesRegressor(n_trees=n_trees, max_depth=max_depth, seed=42))
    return _holdout_job(spark, data_dir, "fit_extra_trees", model)


# --------------------------------------------------------------------------
# Training strategies
# --------------------------------------------------------------------------


def _fleet_extra_trees(n_trees=200, max_depth=15):
    return Standardized(ExtraTreesRegressor(n_trees=n_trees, max_depth=max_depth, seed=42))


def _fleet_holdout(fleet, period_s=30, feats=None):
    d = experiments.holdout_data(fleet, period_s, "fleet", None, job="fleet_holdout", feats=feats)
    return experiments.holdout_scores(_fleet_extra_trees(), d)


def _single_vehicle(feats, vehicle_id=None):
    if vehicle_id is None:
        vehicle_id = sampling.most_rows_vehicle(feats)
    train = feats.where(F.col("vehicle_id") == vehicle_id)
    test = feats.where(F.col("vehicle_id") != vehicle_id)
    pred = experiments.predict(_fleet_extra_trees(), train, test)
    return experiments.score_by_vehicle(pred)


def fleet_holdout_scores(spark: SparkSession, data_dir: str, period_s: int = 30) -> DataFrame:
    """Train on pooled fleet vehicles, score each held-out vehicle; writes CSV."""
    table = _fleet_holdout(Fleet(spark, data_dir), period_s)
    path = f"{session.output_dir(spark, 'fleet_holdout_scores')}/scores"
    writers.write_report(table, path)
    return writers.read_report(spark, path, table.schema)


def single_vehicle_transfer(spark: SparkSession, data_dir: str, vehicle_id: str | None = None,
                            period_s: int = 30) -> DataFrame:
    """Train on one vehicle (default: most feature rows), score every other."""
    fleet = Fleet(spark, data_dir)
    feats = fleet.persisted_features(fleet.clean(period_s, cleaning.LINEAR), "single_vehicle")
    return _single_vehicle(feats, vehicle_id)


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-vehicle against fleet training, summarised per strategy; writes CSV.

    Cleans once for both.
    """
    fleet = Fleet(spark, data_dir)
    feats = fleet.persisted_features(fleet.clean(30, cleaning.LINEAR), "compare_strategies")

    def scored(fn, strategy):
        part = fn().withColumn("strategy", F.lit(strategy)).persist()
        part.count()
        return part

    single, pooled = parallel.run_side_by_side(
        spark, [partial(scored, partial(_single_vehicle, feats), "single"),
                partial(scored, partial(_fleet_holdout, fleet, feats=feats), "fleet")])
    table = experiments.strategy_summary(single.unionByName(pooled))
    path = f"{session.output_dir(spark, 'compare_strategies')}/summary"
    writers.write_report(table, path)
    return writers.read_report(spark, path, table.schema)


def knn_regression(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean label of the k nearest training rows in z-scored feature space."""
    _, d = _leaderboard_data(spark, data_dir, "knn_regression")
    pred = experiments.predict(Standardized(KNNRegressor(k)), d.train, d.test)
    return pred.select("vehicle_id", "bucket", "fuel_rate", "prediction")


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hidden-layer ReLU regressor (50, 25), scored per held-out vehicle."""
    return _holdout_job(spark, data_dir, "fit_mlp", Standardized(MLPRegressor()))


# --------------------------------------------------------------------------
# Experiments
# --------------------------------------------------------------------------


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine candidate regressors on one split, ranked by mean per-vehicle R².

    Cleans once; writes the leaderboard and one score CSV per model, and
    writes the winner and top three beside them.
    """
    fleet, d = _leaderboard_data(spark, data_dir, "model_leaderboard")
    specs = [r.asDict() for r in fleet.table("model_specs").collect()]
    train = d.train.persist()
    test = d.test.persist()
    train.count()
    test.count()

    def one_model(spec):
        pred = experiments.predict(catalog.build(spec), train, test)
        # A row for each vehicle: written, they take few files, whatever the lines took to shuffle.
        return session.saved(experiments.score_by_vehicle(pred).withColumn(
            "model_name", F.lit(spec["model_name"])), "model_leaderboard/parts")

    # The candidates share one split and are fitted independently: run them together.
    parts = parallel.run_side_by_side(
        spark, [partial(one_model, s) for s in sorted(specs, key=lambda s: s["model_name"])])
    per_model = reduce(DataFrame.unionByName, parts)
    out = session.output_dir(spark, "model_leaderboard")
    writers.write_scores_by_model(per_model, f"{out}/scores")
    board = experiments.leaderboard(per_model)
    writers.write_report(board, f"{out}/leaderboard")
    back = writers.read_report(spark, f"{out}/leaderboard", board.schema)
    writers.write_report(back.where(F.col("rank") <= 3).select("rank", "model_name", "r2_mean"),
                         f"{out}/top3")
    return back


def save_reload_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate model saved and loaded again, with both copies' predictions of each held-out row.

    The loaded copy takes raw speed and acceleration and needs only what was saved.
    """
    fleet, d = _leaderboard_data(spark, data_dir, "save_reload_models")
    specs = [r.asDict() for r in fleet.table("model_specs").collect()]
    train = session.saved(d.train, "save_reload_models/train")
    test = session.saved(d.test.select("vehicle_id", "bucket", "speed", "acceleration", "fuel_rate"),
                         "save_reload_models/test")
    out = session.output_dir(spark, "save_reload_models")
    columns = ["vehicle_id", "bucket", "fuel_rate"]

    def one_model(spec):
        name = spec["model_name"]
        fitted = catalog.build(spec).fit(train)
        path = f"{out}/models/{name.replace(' ', '_')}"
        storage.save(spark, fitted, path)
        before = fitted.transform(test).select(*columns, F.col("prediction").alias("fitted_prediction"))
        again = storage.load(spark, path).transform(test)
        after = again.select("vehicle_id", "bucket", F.col("prediction").alias("reloaded_prediction"))
        both = before.join(after, ["vehicle_id", "bucket"], "left")
        return session.saved(both.select(F.lit(name).alias("model_name"), *both.columns),
                             "save_reload_models/predictions")

    parts = parallel.run_side_by_side(
        spark, [partial(one_model, s) for s in sorted(specs, key=lambda s: s["model_name"])])
    table = reduce(DataFrame.unionByName, parts)
    differs = table.where(~F.col("fitted_prediction").eqNullSafe(F.col("reloaded_prediction")))
    if not differs.isEmpty():
        raise RuntimeError(f"a reloaded model predicts otherwise: {differs.first()}")
    return table.select("model_name", *columns, "fitted_prediction", "reloaded_prediction")


def period_sweep(spark: SparkSession, data_dir: str, n_trees: int = 200,
                 max_depth: int = 7, learning_rate: float = 0.1,
                 cap: int = 100_000) -> DataFrame:
    """Re-clean, refit and rescore at every valid sampling period.

    The telemetry is parsed once and kept for all periods; the split
    is made once so every period starts from the same vehicles. Periods
    without training rows are skipped. Writes the sweep table, the best
    period and the 30 s trade-off.
    """
    fleet = Fleet(spark, data_dir)
    periods = [r["period_s"] for r in scores.bandwidth_usage(fleet.table("sweep_periods"))
               .where("valid").orderBy("period_s").collect()]
    fleet.keep_telemetry()
    split = sampling.split_vehicles(fleet.vehicles, "fleet").persist()
    split.count()

    def one_period(p):
        d = experiments.holdout_data(fleet, p, "fleet", cap, cleaning.LINEAR_COMPLETE,
                                     job=f"period_sweep_{p}", split=split)
        if d.train.limit(1).count() == 0:
            return None
        model = trees.gradient_boosting(n_trees, max_depth, learning_rate)
        s = experiments.holdout_scores(model, d).withColumns({
            "run_id": F.lit("sweep"), "model_name": F.lit("Gradient Boosting"),
            "period_s": F.lit(p).cast("int")}).persist()
        s.count()
        return s

    # Periods are independent fits over small feature tables: run them together.
    fitted = [s for s in parallel.run_side_by_side(
        spark, [partial(one_period, p) for p in periods]) if s is not None]
    if not fitted:
        raise ValueError("no sampling period has training rows")
    rows = reduce(DataFrame.unionByName, fitted)
    sweep = scores.period_sweep_summary(rows).select(
        "period", "period_s", "r2_mean", "r2_median", "r2_std", "rmse_mean", "rmse_std",
        "n_vehicles", "n_good", "n_fair", "n_poor", "bandwidth_pct")
    out = session.output_dir(spark, "period_sweep")
    writers.write_report(sweep, f"{out}/sweep")
    back = writers.read_report(spark, f"{out}/sweep", sweep.schema)
    best = scores.best_row(back.withColumn("_g", F.lit(1)), ["_g"],
                           [F.desc_nulls_last("r2_mean"), F.asc("period_s")]).drop("_g")
    writers.write_report(best.select("period_s", "r2_mean", "n_vehicles"), f"{out}/best_period")
    writers.write_report(
        back.where(F.col("period_s") == 30).select(
            "period_s", "r2_mean",
            (F.lit(100.0) - F.col("bandwidth_pct")).alias("bandwidth_saved_pct")),
        f"{out}/tradeoff_30s")
    return back


def _predict_folds(spark, data_dir, n_trees, max_depths, period_s):
    fleet = Fleet(spark, data_dir)
    feats = fleet.persisted_features(fleet.clean(period_s, cleaning.CARRY_COMPLETE), "folds_features")
    return crossvalidation.predict_folds(spark, feats, n_trees, max_depths)


def tune_boosting(spark: SparkSession, data_dir: str, n_trees: tuple[int, ...] = (100, 200),
                  max_depths: tuple[int, ...] = (5, 7), period_s: int = 120) -> DataFrame:
    """Tree counts and depths of the final model ranked by cross-validation over whole vehicles.

    There are no rows when fewer than two vehicles are accepted.
    """
    predicted = _predict_folds(spark, data_dir, list(n_trees), list(max_depths), period_s)
    if predicted is None:
        return spark.createDataFrame([], "n_trees int, max_depth int, r2_mean double, r2_median double, "
                                         "r2_std double, rmse_mean double, n_vehicles bigint, rank int")
    return crossvalidation.rank_settings(predicted)


def excess_fuel_report(spark: SparkSession, data_dir: str, n_trees: int = 200, max_depth: int = 7,
                       period_s: int = 120) -> DataFrame:
    """Each vehicle's fuel beside what a model of other vehicles expects for the same driving.

    There are no rows when fewer than two vehicles are accepted.
    """
    predicted = _predict_folds(spark, data_dir, [n_trees], [max_depth], period_s)
    if predicted is None:
        return spark.createDataFrame([], "vehicle_id string, n_buckets bigint, km double, fuel_ml double, "
                                         "expected_ml double, excess_pct double")
    return crossvalidation.excess_fuel(predicted, period_s)


def _fit_final(fleet: Fleet, out: str, period_s: int = 120, n_trees: int = 200, max_depth: int = 7,
               learning_rate: float = 0.1, cap: int = 1_500_000) -> experiments.HoldoutData:
    """Fits the final model and saves it, with its scaler, as ``out``/model; without training rows there is none."""
    cleaned = fleet.clean(period_s, cleaning.CARRY_COMPLETE)
    writers.write_table(fleet.audit(cleaned), f"{out}/audit")
    d = experiments.holdout_data(fleet, period_s, "fleet", cap, job="train_final_model", cleaned=cleaned)
    if not d.train.isEmpty():
        model = trees.gradient_boosting(n_trees, max_depth, learning_rate).fit(d.train)
        storage.save(fleet.spark, model, f"{out}/model")
    return d


def final_model(fleet: Fleet, period_s: int = 120):
    """The final model, fitted, saved and loaded again; None without training rows."""
    out = session.output_dir(fleet.spark, "final_model")
    trained = not _fit_final(fleet, out, period_s).train.isEmpty()
    return storage.load(fleet.spark, f"{out}/model") if trained else None


def train_final_model(spark: SparkSession, data_dir: str, period_s: int = 120,
                      n_trees: int = 200, max_depth: int = 7, learning_rate: float = 0.1,
                      cap: int = 1_500_000) -> DataFrame:
    """Carry-fill cleaning, final boosted model, per-vehicle scores.

    Writes the scores as CSV, the fitted scaler and model, the run configuration and
    the vehicle audit. The scores are those of the model as loaded again.
    """
    fleet = Fleet(spark, data_dir)
    out = session.output_dir(spark, "train_final_model")
    d = _fit_final(fleet, out, period_s, n_trees, max_depth, learning_rate, cap)
    pred = storage.load(spark, f"{out}/model").transform(d.test)
    table = experiments.score_by_vehicle(pred)
    writers.write_report(table, f"{out}/scores")
    back = writers.read_report(spark, f"{out}/scores", table.schema)
    summary = scores.score_summary(back.withColumn("_g", F.lit(1)), ["_g"])
    # Without an accepted test vehicle the record holds the settings and no metrics.
    config = spark.range(1).join(summary, F.lit(True), "left").select(
        F.lit("Gradient Boosting").alias("algorithm"),
        F.array(F.lit("speed"), F.lit("acceleration")).alias("features"),
        F.lit(period_s).cast("int").alias("period_s"),
        F.lit(n_trees).cast("int").alias("n_trees"),
        F.lit(max_depth).cast("int").alias("max_depth"),
        "r2_mean", "r2_median", "rmse_mean",
        F.lit(100.0 - 100.0 / period_s).alias("bandwidth_saved_pct"))
    writers.write_json_record(config, f"{out}/run_config")
    return back


def estimate_missing_fuel(spark: SparkSession, data_dir: str, period_s: int = 120) -> DataFrame:
    """Daily distance and estimated fuel of the vehicles that report speed but no usable fuel counter.

    Trains and saves the final model, loads it, and applies it to those vehicles' speed.
    """
    fleet = Fleet(spark, data_dir)
    fleet.keep_telemetry()
    out = session.output_dir(spark, "estimate_missing_fuel")
    model = final_model(fleet, period_s)
    vehicles = deployment.without_fuel_counter(fleet.telemetry)
    rows = deployment.driving(lookup_join(fleet.telemetry, vehicles, "vehicle_id", max_rows=fleet.n_files), period_s)
    writers.write_table(deployment.daily_estimates(rows, model, period_s), f"{out}/estimates")
    return spark.read.parquet(f"{out}/estimates")


def fine_tune_per_vehicle(spark: SparkSession, data_dir: str, n_readings: int = 500,
                          period_s: int = 30) -> DataFrame:
    """Scores of the fleet model on each held-out vehicle's later data, before and after adapting it.

    A vehicle's features up to its ``n_readings``-th reading adapt the model to it.
    """
    fleet = Fleet(spark, data_dir)
    cleaned = fleet.clean(period_s, cleaning.LINEAR)
    d = experiments.holdout_data(fleet, period_s, "fleet", None, job="fine_tune_per_vehicle", cleaned=cleaned)
    predicted = session.saved(experiments.predict(_fleet_extra_trees(), d.train, d.test).select(
        "vehicle_id", "bucket", "fuel_rate", "prediction"), "fine_tune_per_vehicle")
    cuts = deployment.bucket_of_reading(cleaned.summary, n_readings, period_s)
    table = deployment.tuned_scores(predicted, cuts)
    path = f"{session.output_dir(spark, 'fine_tune_per_vehicle')}/scores"
    writers.write_report(table, path)
    return writers.read_report(spark, path, table.schema)


# --------------------------------------------------------------------------
# Ingestion
# --------------------------------------------------------------------------


def ingest_fleet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all exports; write telemetry (by vehicle), quarantine, file counts."""
    fleet = Fleet(spark, data_dir)
    root = session.output_dir(spark, "ingest_fleet_exports", unique=False)
    return ingest.ingest_exports(spark, fleet.lines, fleet.files, root)
