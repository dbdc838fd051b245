"""DuckDB SQL for the expected output of each streaming job after it processes a full table."""

from hazecast.plans.common_sql import (
    POLLUTANTS,
    LATEST_DELIVERIES,
    MEASURED_READINGS,
    R2,
    RMSE,
    accepted,
    expand_template,
    series_features_sql,
)
from hazecast.plans.preparation_sql import EXPORT_READINGS

INGESTED_EXPORTS = f"SELECT * FROM ({EXPORT_READINGS}) WHERE code_quality = 'A'"

INGESTED_READINGS = f"SELECT DISTINCT * FROM ({accepted()})"

LIVE_ALIGNMENT = f"""
    SELECT site_code, date_start, {expand_template("max(valeur) FILTER (pollutant = '{0}') AS {0}")},
           count(*)::INT AS n_pollutants, max(received_at) AS updated_at
    FROM ({LATEST_DELIVERIES}) WHERE pollutant IN {POLLUTANTS} GROUP BY ALL"""

DAILY_EXCEEDANCES = f"""
    SELECT site_code, pollutant, date_start::DATE AS reading_day, count(*) AS n_readings,
           avg(valeur) AS day_mean, max(valeur) AS day_max, threshold
    FROM ({MEASURED_READINGS}) JOIN thresholds USING (pollutant)
    GROUP BY ALL HAVING avg(valeur) - threshold > 1e-9"""

_SERIES = f"""
    SELECT site_code, pollutant, date_start, valeur,
           row_number() OVER (PARTITION BY site_code, pollutant ORDER BY date_start) AS seq
    FROM ({LATEST_DELIVERIES})"""
_FEATURES = [
    *(f"lag{k}" for k in (1, 7, 14, 28)),
    *(
        f"{stat}{n}"
        for n in (3, 7, 14, 28)
        for stat in ("rolling", "std", "max", "min")
    ),
    *(f"diff{k}" for k in (1, 7, 14, 28)),
    *(f"ewm{span}" for span in (7, 14, 28)),
]

SERIES_SNAPSHOT = f"""
    SELECT site_code, pollutant, date_start AS latest_at, valeur AS latest,
           {expand_template("valeur_{0} AS {0}", _FEATURES)}
    FROM ({series_features_sql(_SERIES, "site_code, pollutant", ["valeur"])})
    QUALIFY seq = max(seq) OVER (PARTITION BY site_code, pollutant)"""

MONTHLY_SCORES = f"""
    SELECT run_id, pollutant, date_trunc('month', date_start)::DATE AS month_start,
           count(*) AS n_rows, avg(predicted - actual) AS bias, {RMSE} AS rmse, {R2} AS r2
    FROM prediction_log GROUP BY ALL"""
