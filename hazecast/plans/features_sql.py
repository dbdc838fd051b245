"""DuckDB reference SQL for the feature and split queries."""

from hazecast.plans.common_sql import (
    DIFF_FEATURES,
    OBSERVATION_COLUMNS,
    EWM_FEATURES,
    POLLUTANTS,
    IS_COMPLETE,
    LAG_FEATURES,
    R2,
    RMSE,
    ROLLING_FEATURES,
    TRAINING_FEATURES,
    POLLUTANT_COLUMNS,
    calendar_sql,
    expand_template,
    feature_lists_sql,
    series_features_sql,
    model_inputs,
    numbered_series_sql,
    prepared_observations_sql,
    split,
)

_SERIES_FEATURES = series_features_sql(numbered_series_sql())
_SERIES_COLUMNS = f"site_code, seq, date_start, {POLLUTANT_COLUMNS}"
_MATRIX_COLUMNS = f"{OBSERVATION_COLUMNS}, {calendar_sql('date_start')}, {feature_lists_sql(TRAINING_FEATURES)}"
_MATRIX = f"SELECT *, {calendar_sql('date_start')} FROM ({_SERIES_FEATURES}) WHERE COLUMNS(*) IS NOT NULL"

LAGS_AND_DIFFERENCES = f"SELECT {_SERIES_COLUMNS}, {feature_lists_sql(LAG_FEATURES + DIFF_FEATURES)} FROM ({_SERIES_FEATURES})"

ROLLING_STATISTICS = f"SELECT {_SERIES_COLUMNS}, {feature_lists_sql(ROLLING_FEATURES)} FROM ({_SERIES_FEATURES})"

EXPONENTIAL_MEANS = f"""
    SELECT {_SERIES_COLUMNS}, {expand_template(expand_template("{{0}}_{0}", EWM_FEATURES))} FROM ({_SERIES_FEATURES})"""

FEATURE_MATRIX = f"SELECT seq, {_MATRIX_COLUMNS} FROM ({_SERIES_FEATURES}) WHERE COLUMNS(*) IS NOT NULL"

_SHIFTED_FEATURES = expand_template(
    expand_template(
        "lag({{0}}_{0}) OVER w AS {{0}}_{0}",
        ROLLING_FEATURES + DIFF_FEATURES + EWM_FEATURES,
    )
)

CAUSAL_MATRIX = f"""
    SELECT seq, {_MATRIX_COLUMNS}
    FROM (SELECT * REPLACE ({_SHIFTED_FEATURES}) FROM ({_SERIES_FEATURES})
          WINDOW w AS (PARTITION BY site_code ORDER BY seq))
    WHERE COLUMNS(*) IS NOT NULL"""

_EXAMPLES = " UNION ALL ".join(
    f"""SELECT '{pollutant}' AS pollutant, site_code, seq, {pollutant} AS label,
               [{", ".join(model_inputs(pollutant))}]::DOUBLE[] AS features
        FROM matrix""" for pollutant in POLLUTANTS
)

DESIGN_MATRIX = f"WITH matrix AS MATERIALIZED ({_MATRIX}) {_EXAMPLES}"

_INPUTS = ", ".join(
    str((pollutant, input_no, feature))
    for pollutant in POLLUTANTS
    for input_no, feature in enumerate(model_inputs(pollutant), 1)
)

INPUT_RANGES = f"""
    SELECT pollutant, input_no, feature,
           min(features[input_no]) AS lowest, max(features[input_no]) AS highest
    FROM (VALUES {_INPUTS}) inputs(pollutant, input_no, feature)
    LEFT JOIN ({DESIGN_MATRIX}) USING (pollutant)
    GROUP BY ALL"""

TRAINING_TABLE = f"""
    SELECT row_no, split, fold, {_MATRIX_COLUMNS}
    FROM ({split(series_features_sql(numbered_series_sql(f"({prepared_observations_sql()})")))})"""

_SPLIT = split(numbered_series_sql())

HOLDOUT_AND_FOLDS = (
    f"SELECT row_no, site_code, seq, date_start, split, fold FROM ({_SPLIT})"
)

DROPPED_ROWS_BY_SITE = f"""
    SELECT site_code, count(*) AS n_rows, count(*) FILTER (seq <= 28) AS n_warmup,
           count(*) FILTER (seq > 28 AND NOT ({IS_COMPLETE})) AS n_incomplete,
           count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM ({numbered_series_sql()})
    LEFT JOIN (SELECT site_code, seq, split FROM ({_SPLIT})) USING (site_code, seq)
    GROUP BY ALL"""

LABEL_PROFILE = f"""
    WITH labels AS (
        SELECT *, count(*) OVER (PARTITION BY pollutant, segment, label) AS frequency
        FROM (SELECT if(split = 'test', 'test', 'fold' || fold) AS segment, date_start,
                     unnest({list(POLLUTANTS)}) AS pollutant, unnest([{POLLUTANT_COLUMNS}]) AS label
              FROM ({_SPLIT})))
    SELECT pollutant, segment, count(*) AS n_rows,
           min(date_start) AS first_at, max(date_start) AS last_at,
           avg(label) AS label_mean, var_pop(label) AS label_variance,
           first(label ORDER BY frequency DESC, label) AS top_label,
           max(frequency) / count(*) AS top_share
    FROM labels GROUP BY ALL"""

BASELINE_SCORES = f"""
    WITH series AS (
        SELECT site_code, seq, unnest({list(POLLUTANTS)}) AS pollutant, unnest([{POLLUTANT_COLUMNS}]) AS actual
        FROM ({numbered_series_sql()})),
    guessed AS (
        SELECT *, [lag(actual, 1) OVER w, lag(actual, 7) OVER w,
                   -- avg can miss the mean of equal values in its last bit, which R² would notice.
                   if(min(actual) OVER past = max(actual) OVER past,
                      min(actual) OVER past, avg(actual) OVER past)] AS guesses
        FROM series
        WINDOW w AS (PARTITION BY site_code, pollutant ORDER BY seq),
               past AS (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
    SELECT pollutant, baseline, count(*) AS n_rows, {RMSE} AS rmse, {R2} AS r2
    FROM (SELECT *, unnest(['lag1', 'lag7', 'mean28']) AS baseline, unnest(guesses) AS predicted
          FROM guessed SEMI JOIN (FROM ({_SPLIT}) WHERE split = 'test') USING (site_code, seq))
    GROUP BY ALL"""

_ALL_INPUTS = list(
    dict.fromkeys(name for pollutant in POLLUTANTS for name in model_inputs(pollutant))
)
_UNPIVOTED_INPUTS = f"""{calendar_sql("date_start")}, unnest({_ALL_INPUTS}) AS feature,
    unnest([{", ".join(_ALL_INPUTS)}]::DOUBLE[]) AS x"""

INPUT_DRIFT = f"""
    WITH before AS (
        SELECT feature, count(*) AS n_old, avg(x) AS old_mean, stddev_pop(x) AS old_std,
               min(x) AS low, max(x) AS high
        FROM (SELECT {_UNPIVOTED_INPUTS} FROM ({split(_SERIES_FEATURES)}) WHERE split = 'train') GROUP BY ALL),
    after AS (
        SELECT feature, count(*) AS n_new, avg(x) AS new_mean, stddev_pop(x) AS new_std,
               count(*) FILTER (low - x > 1e-5) AS n_below,
               count(*) FILTER (x - high > 1e-5) AS n_above
        FROM (SELECT {_UNPIVOTED_INPUTS} FROM ({split(series_features_sql(numbered_series_sql(f"({prepared_observations_sql()})")))}))
        LEFT JOIN before USING (feature) GROUP BY ALL)
    SELECT feature, coalesce(n_old, 0) AS n_old, coalesce(n_new, 0) AS n_new, old_mean, new_mean,
           old_std, new_std,
           if(old_std > 1e-5, (new_mean - old_mean) / old_std, NULL) AS mean_shift,
           coalesce(n_below, 0) AS n_below, coalesce(n_above, 0) AS n_above
    FROM (SELECT unnest({_ALL_INPUTS}) AS feature)
    LEFT JOIN before USING (feature) LEFT JOIN after USING (feature)"""
