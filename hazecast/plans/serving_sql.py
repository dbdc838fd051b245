"""DuckDB SQL equivalents of the site and forecast request queries."""

from hazecast.plans.common_sql import (
    VALID_REQUESTS,
    POLLUTANTS,
    ROW_ORDER,
    SERVING_FEATURES,
    TRAINING_FEATURES,
    POLLUTANT_COLUMNS,
    calendar_sql,
    expand_template,
    feature_lists_sql,
    series_features_sql,
    model_inputs,
    numbered_series_sql,
)

_SERIES_BY_SITE_NAME = numbered_series_sql(key="site_name")

SITE_DIRECTORY = f"""
    SELECT site_name, row_number() OVER (ORDER BY {ROW_ORDER}) AS list_no,
           date_start AS first_seen, latitude, longitude, 'Localité : ' || site_name AS marker
    FROM ({_SERIES_BY_SITE_NAME}) WHERE seq = 1"""

_LABEL_ID_TEMPLATE = (
    "CASE WHEN {0} IS NOT NULL THEN dense_rank() OVER (ORDER BY {0}) - 1 END AS {0}_id"
)

SITE_LABELS = f"""
    SELECT date_start, {expand_template(_LABEL_ID_TEMPLATE, ("site_name", "site_code"))}, site_name, site_code
    FROM observation_archive"""

FIRST_SITE_HISTORY = f"""
    SELECT seq, {ROW_ORDER} FROM ({_SERIES_BY_SITE_NAME})
    WHERE site_name = (SELECT site_name FROM ({SITE_DIRECTORY}) WHERE list_no = 1)"""

REQUESTED_HISTORY = f"""
    SELECT seq, {ROW_ORDER}, seq = max(seq) OVER (PARTITION BY site_name) AS is_latest
    FROM ({_SERIES_BY_SITE_NAME}) WHERE site_name IN (SELECT site_name FROM forecast_requests)"""

_ZERO_FILLED_FEATURES = expand_template(
    expand_template(
        "0::DOUBLE AS {{0}}_{0}",
        [name for name in TRAINING_FEATURES if name not in SERVING_FEATURES],
    )
)
_LATEST_SERVING_FEATURES = f"""
    SELECT * REPLACE ({_ZERO_FILLED_FEATURES}) FROM ({series_features_sql(_SERIES_BY_SITE_NAME, "site_name")})
    QUALIFY seq = max(seq) OVER (PARTITION BY site_name)"""

SITE_SNAPSHOT = f"""
    SELECT site_name, seq AS n_rows, date_start, {POLLUTANT_COLUMNS}, {feature_lists_sql(SERVING_FEATURES)}
    FROM ({_LATEST_SERVING_FEATURES})"""

VALIDATED_REQUESTS = f"""
    SELECT request_id, site_name, wanted AS forecast_date, r.forecast_date IS NULL AS defaulted,
           wanted BETWEEN DATE '2024-12-01' AND DATE '2030-12-31' AS in_range,
           EXISTS (FROM observation_archive a WHERE a.site_name = r.site_name) AS known_site,
           {calendar_sql("wanted")},
           (['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'])
               [isodow(wanted)] AS day_name
    FROM (SELECT *, coalesce(forecast_date, DATE '2024-12-20') AS wanted
          FROM forecast_requests) r"""

_INPUTS = " UNION ALL ".join(
    f"""SELECT request_id, '{pollutant}' AS pollutant, site_name, forecast_date,
               [{", ".join(model_inputs(pollutant))}]::DOUBLE[] AS features
        FROM joined""" for pollutant in POLLUTANTS
)

REQUEST_INPUTS = f"""
    WITH joined AS MATERIALIZED (
        SELECT *, {calendar_sql("forecast_date")}
        FROM ({VALID_REQUESTS})
        JOIN ({SITE_DIRECTORY}) USING (site_name)
        JOIN (SELECT * EXCLUDE (latitude, longitude) FROM ({_LATEST_SERVING_FEATURES})) USING (site_name))
    {_INPUTS}"""

AS_OF_REQUEST_LEVELS = f"""
    SELECT request_id, pollutant, forecast_date, len(history) AS n_history, latest_at,
           history[1] AS latest, history[2] AS lag1, history[8] AS lag7,
           list_avg(history[:7]) AS rolling7, list_avg(history[:28]) AS rolling28
    FROM (SELECT request_id, pollutant, forecast_date, max(date_start) AS latest_at,
                 list(valeur ORDER BY date_start DESC, valeur DESC) AS history
          FROM ({VALID_REQUESTS}) JOIN readings USING (site_name)
          WHERE code_quality = 'A' AND isfinite(valeur) AND pollutant IN {POLLUTANTS}
            AND date_start < forecast_date
          GROUP BY ALL)"""

_FEATURES = [
    f"{pollutant}_{suffix}" for pollutant in POLLUTANTS for suffix in TRAINING_FEATURES
]

SERVING_SKEW = f"""
    WITH trained AS (
        FROM ({series_features_sql(numbered_series_sql())})
        QUALIFY seq = max(seq) OVER (PARTITION BY site_name, site_code)),
    distances AS (
        SELECT unnest({_FEATURES}) AS feature,
               unnest([{expand_template("abs(trained.{0} - served.{0})", _FEATURES)}]) AS distance
        FROM trained JOIN ({_LATEST_SERVING_FEATURES}) served USING (site_name, site_code))
    SELECT feature, count(gap) AS n_sites, count(*) FILTER (gap > 0) AS n_different,
           avg(gap) AS mean_gap, max(gap) AS max_gap
    FROM (SELECT unnest({_FEATURES}) AS feature)
    LEFT JOIN (SELECT feature, if(distance <= 0.00001, 0, distance) AS gap FROM distances)
         USING (feature)
    GROUP BY ALL"""

FORECAST_STATUSES = f"""
    SELECT request_id, pollutant, site_name, forecast_date,
           CASE WHEN n_rows IS NULL THEN 'unknown_site'
                WHEN n_rows <= 28 THEN 'insufficient_history'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'no_location'
                ELSE 'ok' END AS status,
           threshold, unit_measure
    FROM ({VALID_REQUESTS})
    LEFT JOIN ({SITE_DIRECTORY}) USING (site_name)
    LEFT JOIN (SELECT site_name, count(*) AS n_rows FROM observation_archive GROUP BY ALL)
         USING (site_name),
    thresholds"""
