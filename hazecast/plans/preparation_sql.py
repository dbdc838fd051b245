"""DuckDB SQL equivalents of the preparation queries."""

from hazecast.plans.common_sql import (
    OBSERVATION_COLUMNS,
    KEY_COLUMNS,
    accepted,
    aligned,
    calendar_sql,
    expand_template,
    prepared_observations_sql,
)

ACCEPTED_READINGS = accepted()

ALIGNED_POLLUTANTS = aligned()

ALIGNED_WITHOUT_UNIT = aligned(
    keys="date_start, site_code, site_name, latitude, longitude"
)

PREPARED_OBSERVATIONS = prepared_observations_sql()

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^;"]*'
_HEADER_TO_COLUMN = {
    "Date de début": "moment",
    "code site": "site_code",
    "nom site": "site_name",
    "unité de mesure": "unit_measure",
    "code qualité": "code_quality",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "valeur": "valeur",
}
_NUMERIC_COLUMNS = ("latitude", "longitude", "valeur")
_EXTRACTED_FIELDS = ", ".join(
    f"nullif(nullif(nullif(cells[list_position(names, '{header}')], ''), 'NA'), 'NaN') AS {name}"
    for header, name in _HEADER_TO_COLUMN.items()
)
_HAS_VALID_HEADER = expand_template(
    "len(list_filter(names, lambda n: n = '{0}')) = 1", _HEADER_TO_COLUMN, " AND "
)
_HAS_INVALID_NUMBER = expand_template(
    r"NOT regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?')", _NUMERIC_COLUMNS, " OR "
)

_VALIDATED_LINES = rf"""
    WITH texts AS (
        SELECT *, regexp_split_to_array(regexp_replace(file_text, '\r?\n$', ''), '\r?\n') AS parts
        FROM export_files),
    lines AS (
        SELECT file_id, folder, file_name, unnest(parts) AS line,
               generate_subscripts(parts, 1)::BIGINT AS line_no
        FROM texts),
    fields AS (
        SELECT *, if(line_no = 1, regexp_replace(line, '^' || chr(65279), ''), line) AS bare,
               CASE WHEN regexp_full_match(bare, '(?:{_FIELD_PATTERN})(?:;(?:{_FIELD_PATTERN}))*') THEN
                   list_transform(regexp_extract_all(bare || ';', '({_FIELD_PATTERN});', 1),
                       lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS cells
        FROM lines),
    picked AS (
        SELECT *, {_EXTRACTED_FIELDS},
               CASE WHEN file_name NOT IN ({expand_template("'{0}.csv'")}) THEN 'ignored'
                    WHEN {_HAS_VALID_HEADER} THEN 'ok' ELSE 'bad_header' END AS status
        FROM fields JOIN (SELECT file_id, cells AS names FROM fields WHERE line_no = 1)
             USING (file_id)),
    timed AS (
        SELECT *, CASE WHEN regexp_full_match(moment, '\d{{4}}[/-]\d\d[/-]\d\d \d\d:\d\d:\d\d')
                        AND moment NOT LIKE '0000%'
                       THEN try_strptime(replace(moment, '/', '-'), '%Y-%m-%d %H:%M:%S')
                  END AS date_start
        FROM picked)
    SELECT *, CASE WHEN status != 'ok' THEN status
                   WHEN line_no = 1 THEN 'header'
                   WHEN line = '' THEN 'empty'
                   WHEN cells IS NULL OR len(cells) != len(names) THEN 'bad_fields'
                   WHEN date_start IS NULL THEN 'bad_date'
                   WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
                   ELSE 'accepted' END AS verdict
    FROM timed WHERE status = 'ok' OR line_no = 1"""

EXPORT_READINGS = f"""
    SELECT file_id, line_no, file_name[:-5] AS pollutant, date_start, site_code, site_name,
           unit_measure, code_quality, {expand_template("try_cast({0} AS DOUBLE) AS {0}", _NUMERIC_COLUMNS)}
    FROM ({_VALIDATED_LINES}) WHERE verdict = 'accepted'"""

EXPORT_QUARANTINE = f"""
    SELECT file_id, folder, file_name, line_no, verdict, line
    FROM ({_VALIDATED_LINES}) WHERE verdict NOT IN ('accepted', 'header')"""

_COUNTED_STATUSES = ("bad_fields", "bad_date", "bad_number", "accepted")

EXPORT_AUDIT = f"""
    SELECT *, EXISTS (
        FROM export_files this JOIN export_files other USING (file_name, file_text)
        WHERE this.file_id = audit.file_id AND other.file_id < this.file_id) AS is_repeat
    FROM (SELECT file_id, file_name, status,
                 count(*) FILTER (line_no > 1 AND line != '') AS n_lines,
                 {expand_template("count(*) FILTER (verdict = '{0}') AS n_{0}", _COUNTED_STATUSES)},
                 count(*) FILTER (verdict = 'accepted' AND code_quality = 'A') AS n_quality_a
          FROM ({_VALIDATED_LINES}) GROUP BY ALL) audit"""

OBSERVATIONS_FROM_EXPORTS = prepared_observations_sql(f"({EXPORT_READINGS})")

IMPUTED_FROM_TRAINING_PERIOD = f"""
    WITH aligned AS MATERIALIZED ({aligned()}),
    cutoff AS (
        SELECT date_start FROM aligned
        QUALIFY row_number() OVER (ORDER BY date_start)
                = count(*) OVER () - ceil(count(*) OVER () / 5) + 1),
    marked AS (SELECT *, date_start < (FROM cutoff) AS is_train FROM aligned),
    means AS (SELECT *, {expand_template("avg({0}) FILTER (is_train) OVER () AS mean_{0}")} FROM marked)
    SELECT {KEY_COLUMNS}, {expand_template("coalesce(m.{0}, mean_{0}) AS {0}")}, is_train,
           {expand_template("(m.{0} IS NULL AND mean_{0} IS NOT NULL)::INT", between=" + ")} AS n_filled
    FROM means m"""

OBSERVATIONS_PER_SITE = f"""
    WITH aligned AS MATERIALIZED ({aligned()})
    SELECT site_code, count(*) AS n_observations,
           (SELECT count(*) FROM aligned) AS total_observations,
           (SELECT count(DISTINCT site_code) FROM aligned) AS total_sites
    FROM aligned WHERE site_code IS NOT NULL GROUP BY site_code"""

_STRING_COLUMNS = ("site_code", "site_name", "unit_measure", "code_quality")

ARCHIVE_AFTER_CSV_ROUND_TRIP = f"""
    SELECT {OBSERVATION_COLUMNS}, {calendar_sql("date_start", day_of_year=False)}
    FROM (SELECT * REPLACE ({expand_template("nullif({0}, '') AS {0}", _STRING_COLUMNS)}) FROM observation_archive)"""

_HAS_CONFLICT_TEMPLATE = "count(DISTINCT valeur) FILTER (pollutant = '{0}') > 1"

DUPLICATE_KEYS = f"""
    SELECT * EXCLUDE (conflicting),
           {expand_template("greatest(n_{0}, 1)", between=" * ")} AS n_aligned_rows, conflicting
    FROM (SELECT date_start, site_code, site_name, unit_measure, latitude, longitude,
                 {expand_template("count(*) FILTER (pollutant = '{0}') AS n_{0}")},
                 {expand_template(_HAS_CONFLICT_TEMPLATE, between=" OR ")} AS conflicting
          FROM ({accepted()}) GROUP BY ALL)
    WHERE greatest({expand_template("n_{0}")}) > 1"""

_IMPUTED_SHARE_TEMPLATE = """
    SELECT site_code, '{0}' AS pollutant, count(*) AS n_rows, count(*) - count({0}) AS n_filled,
           n_filled / n_rows AS filled_share, any_value(fill) AS fill_value,
           avg({0}) AS measured_mean, avg(coalesce({0}, fill)) AS prepared_mean
    FROM (SELECT *, avg({0}) OVER () AS fill FROM aligned)
    WHERE site_code IS NOT NULL GROUP BY site_code"""

IMPUTED_SHARES = f"""
    WITH aligned AS MATERIALIZED ({aligned()})
    {expand_template(_IMPUTED_SHARE_TEMPLATE, between=" UNION ALL ")}"""

REVISED_READINGS = """
    WITH original AS (
        FROM (SELECT * REPLACE (CASE WHEN isfinite(valeur) THEN valeur END AS valeur) FROM readings)
        WHERE site_code IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY pollutant, site_code, date_start
            ORDER BY received_at DESC, valeur DESC NULLS LAST, code_quality, unit_measure) = 1),
    revised AS (
        FROM reading_revisions
        QUALIFY row_number() OVER (
            PARTITION BY pollutant, site_code, date_start
            ORDER BY revised_at DESC, revision_id DESC) = 1)
    SELECT pollutant, site_code, date_start, valeur, code_quality, unit_measure,
           NULL::BIGINT AS revision_id
    FROM original ANTI JOIN revised USING (pollutant, site_code, date_start)
    UNION ALL
    SELECT pollutant, site_code, date_start, CASE WHEN isfinite(valeur) THEN valeur END,
           code_quality, unit_measure, revision_id
    FROM revised WHERE NOT withdrawn"""

REFRESH_HISTORY = f"""
    SELECT *
    FROM (SELECT date_trunc('quarter', received_at)::DATE AS batch_start, count(*) AS n_received
          FROM readings GROUP BY ALL) batch,
    LATERAL (
        SELECT count(*) AS n_observations, count(DISTINCT site_code) AS n_sites,
               {expand_template("avg({0}) AS mean_{0}")}
        FROM ({aligned("(FROM readings WHERE received_at < batch_start + INTERVAL 3 MONTH)")}))"""
