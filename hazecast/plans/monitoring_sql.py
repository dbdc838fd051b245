"""DuckDB SQL equivalents of the monitoring queries."""

from hazecast.plans.common_sql import (
    POLLUTANTS,
    LATEST_DELIVERIES,
    MEASURED_READINGS,
    POLLUTANT_COLUMNS,
    calendar_sql,
    expand_template,
    numbered_series_sql,
    prepared_observations_sql,
    season_sql,
)

_SERIES_WINDOW = "PARTITION BY site_code, pollutant ORDER BY date_start"
_CORRELATION = """
    CASE WHEN min(a.valeur) < max(a.valeur) AND min(b.valeur) < max(b.valeur)
         THEN corr(a.valeur, b.valeur) END"""

LATEST_MEANS = f"""
    WITH newest AS (
        FROM ({numbered_series_sql(f"({prepared_observations_sql()})")})
        QUALIFY seq > max(seq) OVER (PARTITION BY site_code) - 7)
    SELECT site_code, pollutant, max(date_start) AS latest_at, avg(level) AS rolling7,
           threshold, unit_measure, avg(level) - threshold > 1e-9 AS exceeded
    FROM (SELECT site_code, date_start,
                 unnest({list(POLLUTANTS)}) AS pollutant, unnest([{POLLUTANT_COLUMNS}]) AS level
          FROM newest)
    JOIN thresholds USING (pollutant)
    GROUP BY site_code, pollutant, threshold, unit_measure"""

_RANGE_FRAME_TEMPLATE = (
    "(w RANGE (INTERVAL {0} DAY - INTERVAL 1 MICROSECOND) PRECEDING)"
)
_ROLLING_AGGS_TEMPLATE = f"count(*) OVER {_RANGE_FRAME_TEMPLATE} AS n_{{0}}d, avg(valeur) OVER {_RANGE_FRAME_TEMPLATE} AS mean_{{0}}d"

TIME_BASED_ROLLING_MEANS = f"""
    SELECT site_code, pollutant, date_start, valeur, {expand_template(_ROLLING_AGGS_TEMPLATE, (3, 7, 14, 21, 28))}
    FROM ({LATEST_DELIVERIES}) WINDOW w AS ({_SERIES_WINDOW})"""

_DAILY_AGGREGATES = f"""
    SELECT site_code, pollutant, date_start::DATE AS reading_day,
           count(*) AS n_readings, avg(valeur) AS day_mean, max(valeur) AS day_max
    FROM ({LATEST_DELIVERIES}) GROUP BY ALL"""

DAILY_SERIES = f"""
    WITH measured_days AS ({_DAILY_AGGREGATES})
    FROM measured_days
    UNION ALL
    SELECT site_code, pollutant, reading_day + unnest(range(1, apart))::INT, 0, day_mean, NULL
    FROM (SELECT *, lead(reading_day) OVER (PARTITION BY site_code, pollutant ORDER BY reading_day)
                    - reading_day AS apart
          FROM measured_days)
    WHERE apart <= 29"""

EXCEEDANCE_RANKING = f"""
    SELECT *, rank() OVER (PARTITION BY pollutant, reading_year ORDER BY n_exceeded DESC)
              AS site_rank
    FROM (SELECT pollutant, year(reading_day)::INT AS reading_year, site_code, count(*) AS n_days,
                 count(*) FILTER (day_mean - threshold > 1e-9) AS n_exceeded,
                 max(day_mean) AS worst_day_mean
          FROM ({_DAILY_AGGREGATES}) JOIN thresholds USING (pollutant) GROUP BY ALL)"""

EPISODES = f"""
    WITH flagged AS (
        SELECT site_code, pollutant, date_start, valeur, threshold,
               coalesce(lag(valeur) OVER w <= threshold
                        OR date_start > lag(date_start) OVER w + INTERVAL 24 HOUR, true) AS opens
        FROM ({LATEST_DELIVERIES}) JOIN thresholds USING (pollutant) WINDOW w AS ({_SERIES_WINDOW}))
    SELECT site_code, pollutant, min(date_start) AS started_at, max(date_start) AS ended_at,
           count(*) AS n_readings, max(valeur) AS peak,
           first(date_start ORDER BY valeur DESC, date_start) AS peak_at
    FROM (SELECT *, sum(opens::INT) OVER ({_SERIES_WINDOW}) AS episode
          FROM flagged WHERE valeur > threshold)
    GROUP BY site_code, pollutant, episode"""

CALENDAR_PROFILE = f"""
    SELECT pollutant, coalesce(r.saison, -1) AS saison,
           coalesce(r.jour_semaine, -1) AS jour_semaine,
           count(*) AS n_readings, count(DISTINCT site_code) AS n_sites, avg(valeur) AS mean_level,
           avg((valeur > threshold)::INT) AS exceeded_share
    FROM (SELECT *, {calendar_sql("date_start")} FROM ({LATEST_DELIVERIES})) r
    JOIN thresholds USING (pollutant)
    GROUP BY pollutant, CUBE (r.saison, r.jour_semaine)"""

POLLUTANT_CORRELATIONS = f"""
    WITH points AS (FROM ({LATEST_DELIVERIES}) WHERE pollutant IN {POLLUTANTS})
    SELECT a.pollutant AS pollutant_a, b.pollutant AS pollutant_b,
           {season_sql("date_start")} AS saison, count(*) AS n_pairs, {_CORRELATION} AS correlation
    FROM points a JOIN points b USING (site_code, date_start)
    WHERE a.pollutant < b.pollutant GROUP BY ALL"""

AUTOCORRELATIONS = f"""
    WITH points AS (SELECT *, row_number() OVER ({_SERIES_WINDOW}) AS seq FROM ({LATEST_DELIVERIES}))
    SELECT site_code, pollutant, lag_rows, count(*) AS n_pairs, {_CORRELATION} AS correlation
    FROM (SELECT *, unnest([1, 2, 3, 7, 14, 21, 28]) AS lag_rows FROM points) a
    JOIN points b USING (site_code, pollutant)
    WHERE b.seq = a.seq - lag_rows GROUP BY ALL"""

AUTOREGRESSIONS = f"""
    WITH pairs AS (
        SELECT site_code, pollutant, date_start, valeur AS y, lag(valeur) OVER ({_SERIES_WINDOW}) AS x
        FROM ({LATEST_DELIVERIES}) WHERE pollutant IN {POLLUTANTS} QUALIFY x IS NOT NULL),
    fitted AS (
        SELECT site_code, pollutant, count(*) AS n_pairs,
               if(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
               if(min(x) = max(x), avg(y), regr_intercept(y, x)) AS intercept
        FROM pairs GROUP BY ALL HAVING count(*) >= 28)
    SELECT site_code, pollutant, n_pairs, slope, intercept,
           sqrt(avg((intercept + slope * x - y) ** 2)) AS rmse,
           arg_max(intercept + slope * y, date_start) AS next_predicted
    FROM pairs JOIN fitted USING (site_code, pollutant) GROUP BY ALL"""

QUALITY_COVERAGE = """
    SELECT site_code, pollutant, date_trunc('month', date_start)::DATE AS month_start,
           count(*) AS n_rows, count(*) FILTER (ok) AS n_accepted,
           count(*) FILTER (ok AND (valeur IS NULL OR NOT isfinite(valeur))) AS n_missing,
           count(*) FILTER (ok AND isfinite(valeur) AND valeur < 0) AS n_negative,
           count(*) FILTER (ok AND received_at > date_start + INTERVAL 48 HOUR) AS n_late,
           count(*) FILTER (ok) - count(DISTINCT date_start) FILTER (ok) AS n_repeats
    FROM (SELECT *, code_quality = 'A' AS ok FROM readings WHERE site_code IS NOT NULL)
    GROUP BY ALL"""

CADENCE_AND_GAPS = f"""
    WITH steps AS (
        SELECT *, (epoch_us(lead(date_start) OVER ({_SERIES_WINDOW})) - epoch_us(date_start))
                  // 1000000 AS step
        FROM (SELECT DISTINCT site_code, pollutant, date_start FROM ({MEASURED_READINGS}))),
    usual AS (
        SELECT site_code, pollutant, first(step ORDER BY n DESC, step) AS usual_step_s
        FROM (SELECT site_code, pollutant, step, count(step) AS n FROM steps GROUP BY ALL)
        GROUP BY ALL)
    SELECT site_code, pollutant, count(*) AS n_times,
           min(date_start) AS first_at, max(date_start) AS last_at, usual_step_s,
           count(*) FILTER (step > usual_step_s) AS n_gaps, max(step) AS longest_step_s,
           first(date_start ORDER BY step DESC, date_start) FILTER (step IS NOT NULL)
               AS longest_from
    FROM steps JOIN usual USING (site_code, pollutant) GROUP BY ALL"""

EXACT_NETWORK_COUNTS = f"""
    WITH dated AS (SELECT *, date_trunc('month', date_start)::DATE AS month_start FROM ({MEASURED_READINGS}))
    SELECT *, (SELECT count(DISTINCT site_code) FROM dated d
               WHERE d.pollutant = m.pollutant AND d.month_start <= m.month_start) AS sites_to_date
    FROM (SELECT pollutant, month_start, count(*) AS n_readings, count(DISTINCT site_code) AS sites,
                 count(DISTINCT (site_code, date_start)) AS site_times
          FROM dated GROUP BY ALL) m"""

IDENTITY_GROUPS = """
    WITH RECURSIVE sightings AS (
        FROM (SELECT site_code, site_name FROM readings
              UNION SELECT site_code, site_name FROM observation_archive)
        WHERE site_code IS NOT NULL),
    reachable(site_code, other) AS (
        SELECT DISTINCT site_code, site_code FROM sightings
        UNION
        SELECT r.site_code, b.site_code
        FROM reachable r JOIN sightings a ON a.site_code = r.other
        JOIN sightings b ON b.site_name = a.site_name)
    SELECT r.site_code, min(other) AS group_code, count(DISTINCT other) AS n_codes,
           count(DISTINCT site_name) AS n_names
    FROM reachable r JOIN sightings s ON s.site_code = r.other GROUP BY ALL"""
