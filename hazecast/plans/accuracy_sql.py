"""DuckDB reference SQL for the accuracy queries."""

from hazecast.plans.common_sql import R2, RMSE, season_sql

# Spark rounds half away from zero when formatting decimals. This factor makes printf match.
_HALF_UP = "(1 + 1e-14)"

ADVISORIES = f"""
    SELECT prediction_id, pollutant, predicted, threshold, unit_measure,
           predicted > threshold AS exceeded, upper(pollutant) AS pollutant_label,
           printf('%.2f %s', predicted * {_HALF_UP}, unit_measure) AS shown,
           printf(if(exceeded,
                     'Warning: %s is expected above its recommended limit of %s %s. '
                         || 'People with sensitive airways should spend less time outdoors.',
                     'All clear: %s is expected to stay within its recommended limit of %s %s.'),
                  pollutant_label, threshold::VARCHAR, unit_measure) AS advisory
    FROM prediction_log JOIN thresholds USING (pollutant)"""

RUN_SCORES = f"""
    SELECT *, printf('%.2f%%', 100 * r2 * {_HALF_UP}) AS r2_label,
           printf('%.4f', rmse * {_HALF_UP}) AS rmse_label
    FROM (SELECT run_id, pollutant, count(*) AS n_rows, {RMSE} AS rmse, {R2} AS r2,
                 min(actual) AS min_actual, max(actual) AS max_actual
          FROM prediction_log GROUP BY ALL)"""

SCATTER_TABLE = f"""
    SELECT prediction_id, run_id, pollutant, actual, predicted, min_actual, max_actual, r2
    FROM prediction_log JOIN ({RUN_SCORES}) USING (run_id, pollutant)"""

RECENT_TRACE = """
    SELECT run_id, pollutant,
           (row_number() OVER (PARTITION BY run_id, pollutant
                               ORDER BY date_start, site_code, prediction_id) - 1)::INT AS step_no,
           prediction_id, date_start, site_code, actual, predicted
    FROM (FROM prediction_log
          QUALIFY row_number() OVER (
              PARTITION BY run_id, pollutant
              ORDER BY date_start DESC, site_code DESC, prediction_id DESC) <= 100)"""

SITE_SEASON_ERRORS = f"""
    SELECT run_id, pollutant, site_code, {season_sql("date_start")} AS saison, count(*) AS n_rows,
           avg(predicted - actual) AS bias, {RMSE} AS rmse, {R2} AS r2
    FROM prediction_log GROUP BY ALL"""

RUN_COMPARISON = """
    WITH points AS (
        SELECT *, abs(predicted - actual) AS miss FROM prediction_log
        QUALIFY prediction_id
                = max(prediction_id) OVER (PARTITION BY run_id, pollutant, site_code, date_start))
    SELECT pollutant, a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_shared,
           sqrt(avg(a.miss ** 2)) AS rmse_a, sqrt(avg(b.miss ** 2)) AS rmse_b,
           count(*) FILTER (b.miss - a.miss > 1e-10) AS n_a_closer,
           count(*) FILTER (a.miss - b.miss > 1e-10) AS n_b_closer
    FROM points a JOIN points b USING (pollutant, site_code, date_start)
    WHERE a.run_id < b.run_id GROUP BY ALL"""

WARNING_OUTCOMES = """
    SELECT *, n_hits / nullif(n_hits + n_misses, 0) AS hit_rate,
           n_false_alarms / nullif(n_hits + n_false_alarms, 0) AS false_alarm_share
    FROM (SELECT run_id, pollutant,
                 count(*) FILTER (predicted > threshold AND actual > threshold) AS n_hits,
                 count(*) FILTER (predicted > threshold AND actual <= threshold) AS n_false_alarms,
                 count(*) FILTER (predicted <= threshold AND actual > threshold) AS n_misses,
                 count(*) FILTER (predicted <= threshold AND actual <= threshold) AS n_all_clear
          FROM prediction_log JOIN thresholds USING (pollutant) GROUP BY ALL)"""
