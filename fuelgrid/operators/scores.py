"""Per-vehicle scores and the reports built on them.

Scores are computed per vehicle and then averaged without weights, so every
vehicle counts once whatever its row count. ``GROUP`` is the report key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.functions import columns as C

GROUP = ["run_id", "model_name", "period_s"]


def r2_rmse_aggs(label: str, prediction: str) -> list[Column]:
    """Aggregates giving R² about the group's own label mean, RMSE and count.

    SST is ``n * var_pop``, whose merge is numerically stable and exactly 0
    for a constant label; then R² is 1 for a perfect fit, else 0. With fewer
    than two rows R² is null.
    """
    err = F.col(label) - F.col(prediction)
    n = F.count("*")
    sse = F.sum(err * err)
    sst = F.var_pop(label) * n
    r2 = (F.when(n < 2, F.lit(None).cast("double"))
          .when(sst == 0, F.when(sse == 0, 1.0).otherwise(0.0))
          .otherwise(1 - sse / sst))
    return [r2.alias("r2"), F.sqrt(sse / n).alias("rmse"), n.alias("n_samples")]


def score_predictions(pred: DataFrame, keys: list[str], label: str = "fuel_rate",
                      prediction: str = "prediction") -> DataFrame:
    """Per-key R², RMSE and row count of a prediction table."""
    return pred.groupBy(*keys).agg(*r2_rmse_aggs(label, prediction))


def usable_predictions(log: DataFrame) -> DataFrame:
    """One row per logged prediction, retries removed, unusable values dropped.

    Rows sharing run, model, vehicle and bucket are one prediction; the one
    with the lowest ``pred_id`` is kept. The table is first partitioned by
    (run, model, vehicle), which serves both this and the per-vehicle score
    aggregation, so the log is shuffled once.
    """
    kept = (
        log.repartition("run_id", "model_name", "vehicle_id")
        .groupBy("run_id", "model_name", "vehicle_id", "bucket")
        .agg(F.min_by(F.struct("period_s", "actual_rate", "predicted_rate"),
                      F.col("pred_id")).alias("r"))
        .select("run_id", "model_name", "vehicle_id", "bucket", "r.*")
    )
    ok = (F.col("actual_rate").isNotNull() & ~F.isnan("actual_rate")
          & F.col("predicted_rate").isNotNull() & ~F.isnan("predicted_rate"))
    return kept.where(ok)


def vehicle_scores(log: DataFrame) -> DataFrame:
    """R², RMSE and sample count per run, model, period and vehicle."""
    scores = score_predictions(usable_predictions(log), [*GROUP, "vehicle_id"],
                               "actual_rate", "predicted_rate")
    return scores.select(*GROUP, "vehicle_id", "r2", "rmse", "n_samples")


def weekly_drift(log: DataFrame) -> DataFrame:
    """Error of each run, model and period by week of the scored buckets, every vehicle weighing equally.

    ``week`` is a Monday (UTC). ``rmse_ratio`` compares the week with the first one.
    """
    day = F.floor(F.col("bucket") * F.col("period_s") / 86_400)
    # Day 0 was a Thursday.
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))
    error = F.col("predicted_rate") - F.col("actual_rate")
    vehicles = usable_predictions(log).groupBy(*GROUP, monday.alias("week"), "vehicle_id").agg(
        F.count("*").alias("n"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"))
    weeks = vehicles.groupBy(*GROUP, "week").agg(
        F.sum("n").alias("n_samples"), F.count("*").alias("n_vehicles"),
        F.avg("bias").alias("bias"), F.avg("rmse").alias("rmse_mean"))
    first = F.first("rmse_mean").over(Window.partitionBy(*GROUP).orderBy("week"))
    return weeks.withColumn("_first", first).withColumn(
        "rmse_ratio", F.when(F.col("_first") != 0, F.col("rmse_mean") / F.col("_first"))).drop("_first")


def band_counts(col: str = "r2") -> list[Column]:
    r2 = F.col(col)
    return [
        F.count_if(r2 > 0.5).alias("n_good"),
        F.count_if((r2 >= 0.3) & (r2 <= 0.5)).alias("n_fair"),
        F.count_if(r2 < 0.3).alias("n_poor"),
    ]


def summary_aggs(population: bool = False, with_rmse_std: bool = True) -> list[Column]:
    std = F.stddev_pop if population else F.stddev_samp
    aggs = [
        F.avg("r2").alias("r2_mean"),
        F.median("r2").alias("r2_median"),
        std("r2").alias("r2_std"),
        F.avg("rmse").alias("rmse_mean"),
    ]
    if with_rmse_std:
        aggs.append(std("rmse").alias("rmse_std"))
    return aggs + [F.count("*").alias("n_vehicles")]


def scored(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("r2").isNotNull())


def score_summary(scores: DataFrame, by: list[str] = GROUP, population: bool = False) -> DataFrame:
    """Mean, median and spread of per-vehicle scores; vehicles weigh equally."""
    return scored(scores).groupBy(*by).agg(*summary_aggs(population))


def score_band_counts(scores: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """Vehicles with good (> 0.5), fair (0.3..0.5) and poor (< 0.3) R²."""
    return scored(scores).groupBy(*by).agg(*band_counts(), F.count("*").alias("n_vehicles"))


def score_band_shares(scores: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """Each band's share of scored vehicles, in percent."""
    counts = score_band_counts(scores, by)
    n = F.col("n_vehicles")
    return counts.select(
        *by,
        (100.0 * F.col("n_good") / n).alias("pct_good"),
        (100.0 * F.col("n_fair") / n).alias("pct_fair"),
        (100.0 * F.col("n_poor") / n).alias("pct_poor"),
        (100.0 * (F.col("n_good") + F.col("n_fair")) / n).alias("pct_good_or_fair"),
    )


def score_histogram(scores: DataFrame, bins: int = 20, by: list[str] = GROUP) -> DataFrame:
    """Equal-width histogram of R² per group, empty bins included.

    ``lo`` and ``hi`` are the group's range. Bin i covers ``[lo + (i-1)w, lo + iw)``
    with ``w = (hi - lo) / bins``; the last also holds the maximum.
    When all values are equal the range is widened by 0.5 each side.
    """
    s = scored(scores)
    w = Window.partitionBy(*by)
    lo0, hi0 = F.min("r2").over(w), F.max("r2").over(w)
    s = s.withColumns({"_lo0": lo0, "_hi0": hi0}).withColumns({
        "_lo": F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")),
        "_hi": F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")),
    }).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    guess = F.least(F.greatest(F.floor((F.col("r2") - F.col("_lo")) / F.col("_w")) + 1,
                               F.lit(1)), F.lit(bins)).cast("int")
    s = s.withColumn("_b", guess)
    left = F.col("_lo") + (F.col("_b") - 1) * F.col("_w")
    right = F.col("_lo") + F.col("_b") * F.col("_w")
    s = s.withColumn("bin", F.when(F.col("r2") < left, F.col("_b") - 1)
                     .when((F.col("_b") < bins) & (F.col("r2") >= right), F.col("_b") + 1)
                     .otherwise(F.col("_b")))
    counts = s.groupBy(*by, "bin").agg(F.count("*").alias("n"))
    groups = s.groupBy(*by).agg(F.first("_lo").alias("glo"), F.first("_hi").alias("ghi"),
                                F.first("_w").alias("gw"))
    grid = groups.select(*by, "glo", "ghi", "gw",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(
        *by, "bin",
        F.col("glo").alias("lo"),
        F.col("ghi").alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def score_box_stats(scores: DataFrame, by: list[str] = GROUP, col: str = "r2") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count."""
    s = scores.where(F.col(col).isNotNull())
    w = Window.partitionBy(*by)
    s = s.withColumn("_q", F.percentile(col, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w))
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    lo = q1 - 1.5 * (q3 - q1)
    hi = q3 + 1.5 * (q3 - q1)
    inside = F.col(col).between(lo, hi)
    return s.groupBy(*by).agg(
        F.first(q1).alias("q1"),
        F.first(med).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(inside, F.col(col))).alias("whisker_lo"),
        F.max(F.when(inside, F.col(col))).alias("whisker_hi"),
        F.count_if(~inside).alias("n_outliers"),
    )


def rank_vehicles_by_score(scores: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """Rank 1 for the highest R² in each group; ties by vehicle_id."""
    w = Window.partitionBy(*by).orderBy(F.desc("r2"), F.asc("vehicle_id"))
    return scored(scores).select(*by, "vehicle_id", "r2",
                                 F.row_number().over(w).cast("int").alias("rank"))


def top_and_bottom_vehicles(scores: DataFrame, k: int = 5, by: list[str] = GROUP) -> DataFrame:
    """The k best vehicles (positions 1..k) and the k worst (k+1..2k, worst last)."""
    s = scored(scores)
    top_w = Window.partitionBy(*by).orderBy(F.desc("r2"), F.asc("vehicle_id"))
    bot_w = Window.partitionBy(*by).orderBy(F.asc("r2"), F.desc("vehicle_id"))
    s = s.withColumns({
        "_top": F.row_number().over(top_w),
        "_bot": F.row_number().over(bot_w),
        "_m": F.least(F.count("*").over(Window.partitionBy(*by)), F.lit(k)),
    })
    top = s.where(F.col("_top") <= k).select(
        *by, F.lit("top").alias("list"), F.col("_top").cast("int").alias("position"),
        "vehicle_id", "r2")
    bottom = s.where(F.col("_bot") <= k).select(
        *by, F.lit("bottom").alias("list"),
        (F.lit(k + 1) + F.col("_m") - F.col("_bot")).cast("int").alias("position"),
        "vehicle_id", "r2")
    return top.unionByName(bottom)


def best_row(table: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group in the given order."""
    w = Window.partitionBy(*by).orderBy(*order)
    return table.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def best_model(scores: DataFrame) -> DataFrame:
    """Per run and period, the model with the highest mean R² (ties by name)."""
    summary = score_summary(scores)
    best = best_row(summary, ["run_id", "period_s"],
                    [F.desc_nulls_last("r2_mean"), F.asc("model_name")])
    return best.select("run_id", "period_s", "model_name", "r2_mean", "n_vehicles")


def period_sweep_summary(scores: DataFrame) -> DataFrame:
    """Per run, model and period: scores with population spread, bands, bandwidth."""
    s = scored(scores)
    out = s.groupBy(*GROUP).agg(*summary_aggs(population=True), *band_counts())
    return out.select(
        "run_id", "model_name", "period_s",
        F.concat(F.col("period_s").cast("string"), F.lit("s")).alias("period"),
        "r2_mean", "r2_median", "r2_std", "rmse_mean", "rmse_std", "n_vehicles",
        "n_good", "n_fair", "n_poor",
        (F.lit(100.0) / F.col("period_s")).alias("bandwidth_pct"),
    )


def best_period(scores: DataFrame) -> DataFrame:
    """Per run and model, the period with the highest mean R² (ties: smallest)."""
    sweep = period_sweep_summary(scores)
    best = best_row(sweep, ["run_id", "model_name"],
                    [F.desc_nulls_last("r2_mean"), F.asc("period_s")])
    return best.select("run_id", "model_name", "period_s", "r2_mean", "n_vehicles",
                       (F.lit(100.0) - F.lit(100.0) / F.col("period_s")).alias("bandwidth_saved_pct"))


def period_tradeoff(scores: DataFrame, period_s: int = 30) -> DataFrame:
    """Mean R² and bandwidth saved at one sampling period."""
    sweep = period_sweep_summary(scores).where(F.col("period_s") == period_s)
    return sweep.select("run_id", "model_name", "period_s", "r2_mean",
                        (F.lit(100.0) - F.lit(100.0) / F.col("period_s")).alias("bandwidth_saved_pct"))


def score_envelope(scores: DataFrame) -> DataFrame:
    """Mean R² plus and minus one population standard deviation."""
    sweep = period_sweep_summary(scores)
    return sweep.select("run_id", "model_name", "period_s", "r2_mean",
                        (F.col("r2_mean") - F.col("r2_std")).alias("r2_lo"),
                        (F.col("r2_mean") + F.col("r2_std")).alias("r2_hi"))


def score_tiers(scores: DataFrame) -> DataFrame:
    """Quality tiers of vehicles, models and periods by strict cut-offs."""
    veh = scored(scores).select(
        F.lit("vehicle").alias("kind"), "run_id", "model_name", "period_s",
        F.col("vehicle_id").alias("item"), F.col("r2").alias("value"),
        C.tier(F.col("r2"), C.VEHICLE_TIERS, "poor").alias("tier"))
    summary = score_summary(scores)
    model = summary.select(
        F.lit("model").alias("kind"), "run_id", "model_name", "period_s",
        F.col("model_name").alias("item"), F.col("r2_mean").alias("value"),
        C.tier(F.col("r2_mean"), C.MODEL_TIERS, "poor").alias("tier"))
    period = summary.select(
        F.lit("period").alias("kind"), "run_id", "model_name", "period_s",
        F.col("period_s").cast("string").alias("item"), F.col("r2_mean").alias("value"),
        C.tier(F.col("r2_mean"), C.PERIOD_TIERS, "poor").alias("tier"))
    return veh.unionByName(model).unionByName(period)


def model_leaderboard_from_log(scores: DataFrame, specs: DataFrame) -> DataFrame:
    """Models ranked by mean R² per run and period, with bands and family."""
    s = scored(scores)
    board = s.groupBy(*GROUP).agg(*summary_aggs(with_rmse_std=False), *band_counts())
    board = board.join(F.broadcast(specs.select("model_name", "family")), "model_name", "left")
    w = Window.partitionBy("run_id", "period_s").orderBy(F.desc_nulls_last("r2_mean"),
                                                          F.asc("model_name"))
    return board.select(
        "run_id", "model_name", "period_s", "family", "r2_mean", "r2_median", "r2_std",
        "rmse_mean", "n_vehicles", "n_good", "n_fair", "n_poor",
        F.row_number().over(w).cast("int").alias("rank"))


def bandwidth_usage(periods: DataFrame) -> DataFrame:
    """Parse ``'30s'``-style labels; traffic relative to one-second sampling."""
    label = F.trim(F.col("period_label"))
    digits = F.regexp_extract(label, r"^([0-9]+)s$", 1)
    period_s = F.when(digits != "", digits.try_cast("int"))
    out = periods.select("period_label", "enabled", period_s.alias("period_s"))
    valid = (F.col("enabled") & F.col("period_s").isNotNull() & (F.col("period_s") > 0)
             & (F.lit(86_400) % F.col("period_s") == 0))
    pct = F.lit(100.0) / F.col("period_s")
    return out.select(
        "period_label", "period_s",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, pct).alias("bandwidth_pct"),
        F.when(valid, F.lit(100.0) - pct).alias("bandwidth_saved_pct"),
    )
