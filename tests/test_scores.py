"""Per-vehicle scores and reports on the worked examples."""

from __future__ import annotations

import math

from fuelgrid.operators import scores


def pred_df(spark, rows):
    return spark.createDataFrame(rows, "vehicle_id string, fuel_rate double, prediction double")


def test_r2_and_rmse_examples(spark):
    rows = [("a", 1.0, 3.0), ("a", 2.0, 2.0), ("a", 3.0, 1.0),
            ("b", 2.0, 2.0), ("b", 2.0, 2.0), ("c", 2.0, 3.0), ("c", 2.0, 2.0), ("d", 1.0, 1.0)]
    got = {r.vehicle_id: r for r in scores.score_predictions(pred_df(spark, rows),
                                                              ["vehicle_id"]).collect()}
    assert math.isclose(got["a"].r2, -3.0) and math.isclose(got["a"].rmse, 1.632993, abs_tol=1e-6)
    assert got["b"].r2 == 1.0 and got["c"].r2 == 0.0 and got["d"].r2 is None


def score_rows(spark, r2s):
    rows = [("run", "m", 30, f"v{i}", float(r), 0.5, 10) for i, r in enumerate(r2s)]
    return spark.createDataFrame(
        rows, "run_id string, model_name string, period_s int, vehicle_id string, r2 double, "
              "rmse double, n_samples bigint")


def test_summary_bands_and_box_examples(spark):
    s = score_rows(spark, [-0.2, 0.3, 0.5, 0.8])
    summ = scores.score_summary(s).first()
    assert math.isclose(summ.r2_mean, 0.35) and math.isclose(summ.r2_median, 0.4)
    assert math.isclose(summ.r2_std, 0.420317, abs_tol=1e-6)
    pop = scores.period_sweep_summary(s).first()
    assert math.isclose(pop.r2_std, 0.364005, abs_tol=1e-6)
    bands = scores.score_band_counts(s).first()
    assert (bands.n_good, bands.n_fair, bands.n_poor) == (1, 2, 1)
    box = scores.score_box_stats(score_rows(spark, [1, 2, 3, 4, 5, 100])).first()
    assert (box.median, box.whisker_lo, box.whisker_hi, box.n_outliers) == (3.5, 1, 5, 1)
    tiers = {r.item: r.tier for r in scores.score_tiers(s).where("kind = 'vehicle'").collect()}
    assert tiers["v1"] == "poor" and tiers["v2"] == "fair"


def test_histogram_two_bins(spark):
    h = scores.score_histogram(score_rows(spark, [0, 1, 2, 3, 4]), bins=2)
    assert [r.n for r in h.orderBy("bin").collect()] == [2, 3]
    flat = scores.score_histogram(score_rows(spark, [1, 1]), bins=2).orderBy("bin").collect()
    assert [r.n for r in flat] == [0, 2] and flat[0].lo == 0.5


def test_top_and_bottom_positions(spark):
    tb = scores.top_and_bottom_vehicles(score_rows(spark, [0.1, 0.9, 0.5])).collect()
    bottom = sorted((r.position, r.vehicle_id) for r in tb if r.list == "bottom")
    assert bottom == [(6, "v1"), (7, "v2"), (8, "v0")]
