"""Reference SQL for the score reports, used to cross-check the DataFrame plans.

Each constant is standard SQL over the stored tables (``prediction_log``,
``model_specs``, ``sweep_periods``) registered as views under those names;
the DuckDB dialect is assumed for ``isnan`` and ``median``.
"""

_USABLE = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, model_name, vehicle_id, bucket
                               ORDER BY pred_id) AS rn
  FROM prediction_log),
kept AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND actual_rate IS NOT NULL AND NOT isnan(actual_rate)
    AND predicted_rate IS NOT NULL AND NOT isnan(predicted_rate)),
scores AS (
  SELECT run_id, model_name, period_s, vehicle_id,
    CASE WHEN count(*) < 2 THEN NULL
         WHEN var_pop(actual_rate) * count(*) = 0
           THEN CASE WHEN sum((actual_rate - predicted_rate) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum((actual_rate - predicted_rate) ^ 2) / (var_pop(actual_rate) * count(*))
    END AS r2,
    sqrt(avg((actual_rate - predicted_rate) ^ 2)) AS rmse,
    count(*)::BIGINT AS n_samples
  FROM kept GROUP BY run_id, model_name, period_s, vehicle_id),
scored AS (SELECT * FROM scores WHERE r2 IS NOT NULL)
"""

VEHICLE_SCORES_SQL = _USABLE + "SELECT * FROM scores"

SCORE_SUMMARY_SQL = _USABLE + """
SELECT run_id, model_name, period_s, avg(r2) AS r2_mean, median(r2) AS r2_median,
       stddev_samp(r2) AS r2_std, avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std,
       count(*)::BIGINT AS n_vehicles
FROM scored GROUP BY run_id, model_name, period_s
"""

SCORE_BAND_COUNTS_SQL = _USABLE + """
SELECT run_id, model_name, period_s,
       count(*) FILTER (WHERE r2 > 0.5)::BIGINT AS n_good,
       count(*) FILTER (WHERE r2 >= 0.3 AND r2 <= 0.5)::BIGINT AS n_fair,
       count(*) FILTER (WHERE r2 < 0.3)::BIGINT AS n_poor,
       count(*)::BIGINT AS n_vehicles
FROM scored GROUP BY run_id, model_name, period_s
"""

SCORE_BAND_SHARES_SQL = _USABLE + """
SELECT run_id, model_name, period_s,
       100.0 * count(*) FILTER (WHERE r2 > 0.5) / count(*) AS pct_good,
       100.0 * count(*) FILTER (WHERE r2 >= 0.3 AND r2 <= 0.5) / count(*) AS pct_fair,
       100.0 * count(*) FILTER (WHERE r2 < 0.3) / count(*) AS pct_poor,
       100.0 * count(*) FILTER (WHERE r2 >= 0.3) / count(*) AS pct_good_or_fair
FROM scored GROUP BY run_id, model_name, period_s
"""

RANK_VEHICLES_BY_SCORE_SQL = _USABLE + """
SELECT run_id, model_name, period_s, vehicle_id, r2,
       row_number() OVER (PARTITION BY run_id, model_name, period_s
                          ORDER BY r2 DESC, vehicle_id)::INT AS rank
FROM scored
"""

TOP_AND_BOTTOM_VEHICLES_SQL = _USABLE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, model_name, period_s
                               ORDER BY r2 DESC, vehicle_id) AS top_rn,
            row_number() OVER (PARTITION BY run_id, model_name, period_s
                               ORDER BY r2, vehicle_id DESC) AS bot_rn,
            least(count(*) OVER (PARTITION BY run_id, model_name, period_s), 5) AS m
  FROM scored)
SELECT run_id, model_name, period_s, 'top' AS list, top_rn::INT AS position, vehicle_id, r2
FROM numbered WHERE top_rn <= 5
UNION ALL
SELECT run_id, model_name, period_s, 'bottom', (6 + m - bot_rn)::INT, vehicle_id, r2
FROM numbered WHERE bot_rn <= 5
"""

_SUMMARY = _USABLE + """,
summary AS (
  SELECT run_id, model_name, period_s, avg(r2) AS r2_mean, median(r2) AS r2_median,
         stddev_pop(r2) AS r2_std, avg(rmse) AS rmse_mean, stddev_pop(rmse) AS rmse_std,
         count(*)::BIGINT AS n_vehicles,
         count(*) FILTER (WHERE r2 > 0.5)::BIGINT AS n_good,
         count(*) FILTER (WHERE r2 >= 0.3 AND r2 <= 0.5)::BIGINT AS n_fair,
         count(*) FILTER (WHERE r2 < 0.3)::BIGINT AS n_poor
  FROM scored GROUP BY run_id, model_name, period_s)
"""

PERIOD_SWEEP_SUMMARY_SQL = _SUMMARY + """
SELECT run_id, model_name, period_s, period_s::VARCHAR || 's' AS period, r2_mean, r2_median,
       r2_std, rmse_mean, rmse_std, n_vehicles, n_good, n_fair, n_poor,
       100.0 / period_s AS bandwidth_pct
FROM summary
"""

PERIOD_TRADEOFF_SQL = _SUMMARY + """
SELECT run_id, model_name, period_s, r2_mean, 100.0 - 100.0 / period_s AS bandwidth_saved_pct
FROM summary WHERE period_s = 30
"""

SCORE_ENVELOPE_SQL = _SUMMARY + """
SELECT run_id, model_name, period_s, r2_mean, r2_mean - r2_std AS r2_lo, r2_mean + r2_std AS r2_hi
FROM summary
"""

BEST_MODEL_SQL = _SUMMARY + """,
best AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, period_s
                               ORDER BY r2_mean DESC NULLS LAST, model_name) AS rn
  FROM summary)
SELECT run_id, period_s, model_name, r2_mean, n_vehicles FROM best WHERE rn = 1
"""

BEST_PERIOD_SQL = _SUMMARY + """,
best AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, model_name
                               ORDER BY r2_mean DESC NULLS LAST, period_s) AS rn
  FROM summary)
SELECT run_id, model_name, period_s, r2_mean, n_vehicles,
       100.0 - 100.0 / period_s AS bandwidth_saved_pct
FROM best WHERE rn = 1
"""

MODEL_LEADERBOARD_FROM_LOG_SQL = _USABLE + """,
board AS (
  SELECT run_id, model_name, period_s, avg(r2) AS r2_mean, median(r2) AS r2_median,
         stddev_samp(r2) AS r2_std, avg(rmse) AS rmse_mean, count(*)::BIGINT AS n_vehicles,
         count(*) FILTER (WHERE r2 > 0.5)::BIGINT AS n_good,
         count(*) FILTER (WHERE r2 >= 0.3 AND r2 <= 0.5)::BIGINT AS n_fair,
         count(*) FILTER (WHERE r2 < 0.3)::BIGINT AS n_poor
  FROM scored GROUP BY run_id, model_name, period_s)
SELECT b.run_id, b.model_name, b.period_s, m.family, b.r2_mean, b.r2_median, b.r2_std,
       b.rmse_mean, b.n_vehicles, b.n_good, b.n_fair, b.n_poor,
       row_number() OVER (PARTITION BY b.run_id, b.period_s
                          ORDER BY b.r2_mean DESC NULLS LAST, b.model_name)::INT AS rank
FROM board b LEFT JOIN model_specs m ON m.model_name = b.model_name
"""

SCORE_BOX_STATS_SQL = _USABLE + """,
q AS (
  SELECT run_id, model_name, period_s, quantile_cont(r2, 0.25) AS q1,
         quantile_cont(r2, 0.5) AS median, quantile_cont(r2, 0.75) AS q3
  FROM scored GROUP BY run_id, model_name, period_s)
SELECT q.run_id, q.model_name, q.period_s, q1, median, q3,
       min(r2) FILTER (WHERE r2 BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
         AS whisker_lo,
       max(r2) FILTER (WHERE r2 BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
         AS whisker_hi,
       count(*) FILTER (WHERE NOT (r2 BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)))
         ::BIGINT AS n_outliers
FROM q JOIN scored s ON s.run_id = q.run_id AND s.model_name = q.model_name
                     AND s.period_s = q.period_s
GROUP BY q.run_id, q.model_name, q.period_s, q1, median, q3
"""

BANDWIDTH_USAGE_SQL = """
WITH p AS (
  SELECT period_label, enabled,
         CASE WHEN regexp_matches(trim(period_label), '^[0-9]+s$')
              THEN TRY_CAST(regexp_extract(trim(period_label), '^([0-9]+)s$', 1) AS INTEGER)
         END AS period_s
  FROM sweep_periods),
v AS (
  SELECT *, coalesce(enabled AND period_s IS NOT NULL AND period_s > 0
                     AND 86400 % period_s = 0, false) AS valid
  FROM p)
SELECT period_label, period_s, valid,
       CASE WHEN valid THEN 100.0 / period_s END AS bandwidth_pct,
       CASE WHEN valid THEN 100.0 - 100.0 / period_s END AS bandwidth_saved_pct
FROM v
"""

