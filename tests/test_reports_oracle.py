"""Score reports and export scans against their reference SQL, run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from fuelgrid import jobs
from fuelgrid.operators import scores_sql
from fuelgrid.sources import exports_sql
from tests.compare import assert_same_rows

TABLES = ("export_files", "export_lines", "prediction_log", "model_specs", "sweep_periods")

CASES = [
    ("vehicle_scores", scores_sql.VEHICLE_SCORES_SQL, ["run_id", "model_name", "period_s", "vehicle_id"]),
    ("score_summary", scores_sql.SCORE_SUMMARY_SQL, ["run_id", "model_name", "period_s"]),
    ("score_band_counts", scores_sql.SCORE_BAND_COUNTS_SQL, ["run_id", "model_name", "period_s"]),
    ("score_band_shares", scores_sql.SCORE_BAND_SHARES_SQL, ["run_id", "model_name", "period_s"]),
    ("rank_vehicles_by_score", scores_sql.RANK_VEHICLES_BY_SCORE_SQL,
     ["run_id", "model_name", "period_s", "vehicle_id"]),
    ("top_and_bottom_vehicles", scores_sql.TOP_AND_BOTTOM_VEHICLES_SQL,
     ["run_id", "model_name", "period_s", "list", "position"]),
    ("period_sweep_summary", scores_sql.PERIOD_SWEEP_SUMMARY_SQL, ["run_id", "model_name", "period_s"]),
    ("period_tradeoff", scores_sql.PERIOD_TRADEOFF_SQL, ["run_id", "model_name"]),
    ("score_envelope", scores_sql.SCORE_ENVELOPE_SQL, ["run_id", "model_name", "period_s"]),
    ("best_model", scores_sql.BEST_MODEL_SQL, ["run_id", "period_s"]),
    ("best_period", scores_sql.BEST_PERIOD_SQL, ["run_id", "model_name"]),
    ("model_leaderboard_from_log", scores_sql.MODEL_LEADERBOARD_FROM_LOG_SQL,
     ["run_id", "period_s", "model_name"]),
    ("score_box_stats", scores_sql.SCORE_BOX_STATS_SQL, ["run_id", "model_name", "period_s"]),
    ("bandwidth_usage", scores_sql.BANDWIDTH_USAGE_SQL, ["period_label"]),
    ("list_vehicles", exports_sql.LIST_VEHICLES_SQL, ["file_path"]),
    ("vehicle_id_from_path", exports_sql.VEHICLE_ID_FROM_PATH_SQL, ["file_path"]),
    ("header_layouts", exports_sql.HEADER_LAYOUTS_SQL, ["header"]),
    ("read_telemetry", exports_sql.READ_TELEMETRY_SQL, ["file_path", "line_no"]),
    ("quarantine_bad_lines", exports_sql.QUARANTINE_BAD_LINES_SQL, ["file_path", "line_no"]),
    ("drop_invalid_time", exports_sql.DROP_INVALID_TIME_SQL, ["vehicle_id"]),
    ("select_signals", exports_sql.SELECT_SIGNALS_SQL, ["vehicle_id", "signal"]),
    ("require_signals", exports_sql.REQUIRE_SIGNALS_SQL, ["vehicle_id"]),
    ("resample_mean", exports_sql.RESAMPLE_MEAN_SQL, ["vehicle_id", "bucket"]),
    ("densify_buckets", exports_sql.DENSIFY_BUCKETS_SQL, ["vehicle_id", "bucket"]),
    ("align_signals", exports_sql.ALIGN_SIGNALS_SQL, ["vehicle_id", "bucket"]),
]


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql, keys):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} tables not present")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    expected = con.execute(sql).fetchdf()
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = expected[list(actual.columns)]
    assert_same_rows(actual, expected, keys)
