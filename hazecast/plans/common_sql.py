"""Shared SQL fragments for the DuckDB reference queries.

The reference queries implement each definition directly, with plain joins and whole-series
windows. They share no code with the Spark queries, so a common bug cannot go undetected in both.
"""

from collections.abc import Iterable

POLLUTANTS = ("pm2_5", "pm10", "no2", "o3", "co")
POLLUTANT_COLUMNS = ", ".join(POLLUTANTS)
KEY_COLUMNS = (
    "date_start, site_code, site_name, unit_measure, code_quality, latitude, longitude"
)
ROW_ORDER = f"{KEY_COLUMNS}, {POLLUTANT_COLUMNS}"
OBSERVATION_COLUMNS = (
    "date_start, site_code, site_name, pm2_5, unit_measure, code_quality, latitude, longitude,"
    " pm10, no2, o3, co"
)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in ROW_ORDER.split(", "))

LAG_FEATURES = [f"lag{k}" for k in (1, 2, 3, 7, 14, 21, 28)]
ROLLING_FEATURES = [
    f"{stat}{n}"
    for stat in ("rolling", "std", "max", "min")
    for n in (3, 7, 14, 21, 28)
]
DIFF_FEATURES = [f"diff{k}" for k in (1, 7, 14, 28)]
EWM_FEATURES = [f"ewm{span}" for span in (7, 14, 28)]
TRAINING_FEATURES = LAG_FEATURES + ROLLING_FEATURES + DIFF_FEATURES + EWM_FEATURES
SERVING_FEATURES = [
    name
    for name in TRAINING_FEATURES
    if name not in ("lag2", "lag3") and not name.endswith("21")
]


def expand_template(
    template: str, items: Iterable[object] = POLLUTANTS, between: str = ", "
) -> str:
    """Substitute each item for ``{0}`` in ``template`` and join the results with ``between``."""
    return between.join(template.format(item) for item in items)


def season_sql(timestamp_col: str) -> str:
    """Return a SQL expression for the season number."""
    return f"([1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1])[month({timestamp_col})]"


def calendar_sql(timestamp_col: str, day_of_year: bool = True) -> str:
    """Return SQL expressions for the calendar features."""
    columns = (
        f"(isodow({timestamp_col}) - 1)::INT AS jour_semaine, month({timestamp_col})::INT AS mois,"
        f" {season_sql(timestamp_col)} AS saison"
    )
    return (
        f"{columns}, dayofyear({timestamp_col})::INT AS jour_annee"
        if day_of_year
        else columns
    )


def accepted(source: str = "readings") -> str:
    """Return SQL for the accepted readings of the five pollutants, with non-finite numbers as null."""
    cleaned_columns = expand_template(
        "if(isfinite({0}), {0}, NULL) AS {0}", ("latitude", "longitude", "valeur")
    )
    return f"""
        SELECT pollutant, date_start, site_code, site_name, unit_measure, code_quality, {cleaned_columns}
        FROM {source} WHERE code_quality = 'A' AND pollutant IN {POLLUTANTS}"""


def aligned(source: str = "readings", keys: str = KEY_COLUMNS) -> str:
    """Return SQL that left-joins the distinct keys to each pollutant's readings."""
    join_condition = expand_template(
        "k.{0} IS NOT DISTINCT FROM r_{{0}}.{0}", keys.split(", "), " AND "
    )
    join_template = f"LEFT JOIN (FROM accepted WHERE pollutant = '{{0}}') r_{{0}} ON {join_condition}"
    return f"""
        WITH accepted AS MATERIALIZED ({accepted(source)})
        SELECT k.*, {expand_template("r_{0}.valeur AS {0}")}
        FROM (SELECT DISTINCT {keys} FROM accepted) k {expand_template(join_template, between=" ")}"""


def prepared_observations_sql(source: str = "readings") -> str:
    """Return SQL that mean-imputes nulls in the aligned readings and adds calendar features."""
    return f"""
        SELECT {OBSERVATION_COLUMNS}, {calendar_sql("date_start", day_of_year=False)}
        FROM (SELECT {KEY_COLUMNS}, {expand_template("coalesce({0}, avg({0}) OVER ()) AS {0}")}
              FROM ({aligned(source)}))"""


def numbered_series_sql(
    source: str = "observation_archive", key: str = "site_code"
) -> str:
    """Return SQL that numbers the observations within each ``key`` as ``seq``."""
    return f"""
        SELECT {ROW_ORDER}, row_number() OVER (PARTITION BY {key} ORDER BY {ROW_ORDER}) AS seq
        FROM {source} WHERE {key} IS NOT NULL"""


def series_features_sql(
    series_sql: str, key: str = "site_code", value_columns: Iterable[str] = POLLUTANTS
) -> str:
    """Return SQL that adds all 34 features for each of ``value_columns`` to a numbered series."""
    aggregates = {"rolling": "avg", "std": "stddev_samp", "max": "max", "min": "min"}
    window_templates = [
        *(f"lag({{0}}, {k}) OVER w AS {{0}}_lag{k}" for k in (1, 2, 3, 7, 14, 21, 28)),
        *(f"{{0}} - lag({{0}}, {k}) OVER w AS {{0}}_diff{k}" for k in (1, 7, 14, 28)),
        *(
            f"{function}({{0}}) OVER (w ROWS {n - 1} PRECEDING) AS {{0}}_{stat}{n}"
            for stat, function in aggregates.items()
            for n in (3, 7, 14, 21, 28)
        ),
    ]
    weights = expand_template(
        "pow(1 - 2 / ({0} + 1), a.seq - b.seq) AS w{0}", (7, 14, 28)
    )
    ewm_template = expand_template(
        "sum({{0}} * w{0}) / sum(w{0}) AS {{0}}_ewm{0}", (7, 14, 28)
    )
    return f"""
        WITH series AS MATERIALIZED ({series_sql}),
        weighted AS (
            SELECT {key}, a.seq, {expand_template("b.{0}", value_columns)}, {weights}
            FROM series a JOIN series b USING ({key}) WHERE b.seq <= a.seq),
        exponential AS (SELECT {key}, seq, {expand_template(ewm_template, value_columns)} FROM weighted GROUP BY ALL)
        SELECT *, {expand_template(", ".join(window_templates), value_columns)}
        FROM series JOIN exponential USING ({key}, seq)
        WINDOW w AS (PARTITION BY {key} ORDER BY seq)"""


def feature_lists_sql(suffixes: Iterable[str]) -> str:
    """Return SQL expressions that combine each pollutant's features into one list column."""
    return expand_template(
        f"[{expand_template('{{0}}_{0}', suffixes)}] AS {{0}}_features"
    )


def model_inputs(pollutant: str) -> list[str]:
    """Return the ordered input feature names for a pollutant's model."""
    features = ["jour_semaine", "mois", "saison", "jour_annee", "latitude", "longitude"]
    features += [f"{pollutant}_{suffix}" for suffix in TRAINING_FEATURES]
    if pollutant == "pm10":
        pm2_5_suffixes = (
            "lag1 lag7 lag14 rolling7 rolling14 rolling28 std7 max7 min7".split()
        )
        features += [f"pm2_5_{suffix}" for suffix in pm2_5_suffixes] + [
            "no2_lag1",
            "no2_rolling7",
            "no2_std7",
        ]
    return features


def split(series_sql: str, warmup: int = 28) -> str:
    """Return SQL that assigns a row number, split and fold to the usable rows of a numbered series."""
    return f"""
        SELECT *, CASE WHEN split = 'train'
                       THEN ntile(5) OVER (PARTITION BY split ORDER BY row_no) - 1 END::INT AS fold
        FROM (SELECT *, if(row_no * 5 > 4 * count(*) OVER (), 'test', 'train') AS split
              FROM (SELECT *, row_number() OVER (ORDER BY {ROW_ORDER}, seq) AS row_no
                    FROM ({series_sql}) WHERE seq > {warmup} AND {IS_COMPLETE}))"""


MEASURED_READINGS = """
    FROM readings WHERE code_quality = 'A' AND isfinite(valeur) AND site_code IS NOT NULL"""

LATEST_DELIVERIES = f"""{MEASURED_READINGS}
    QUALIFY row_number() OVER (
        PARTITION BY site_code, pollutant, date_start ORDER BY received_at DESC, valeur DESC) = 1"""

VALID_REQUESTS = """
    FROM (SELECT request_id, site_name, coalesce(forecast_date, DATE '2024-12-20') AS forecast_date
          FROM forecast_requests)
    WHERE forecast_date BETWEEN DATE '2024-12-01' AND DATE '2030-12-31'"""

RMSE = "sqrt(avg((predicted - actual) ** 2))"
R2 = """CASE WHEN min(actual) = max(actual) THEN (max(abs(predicted - actual)) = 0)::INT::DOUBLE
             ELSE 1 - sum((predicted - actual) ** 2) / (var_pop(actual) * count(*)) END"""
