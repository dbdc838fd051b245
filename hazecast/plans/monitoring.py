"""Queries for monitoring network health and air quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazecast.operators.elapsed import time_based_rolling_means
from hazecast.operators.grid import TRAINING_GRID
from hazecast.operators.observations import prepare_observations
from hazecast.operators.readings import latest_deliveries, filter_measured_readings
from hazecast.operators.sites import identity_groups
from hazecast.reports import air, dependence, feed
from hazecast.schema import POLLUTANTS
from hazecast.sources.tables import read_table


def _load_measured_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_measured_readings(read_table(spark, data_dir, "readings"))


def _load_deduplicated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_deliveries(_load_measured_readings(spark, data_dir))


def _thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "thresholds")


def latest_mean_vs_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare observations and flag series whose last seven values average above the threshold."""
    observations = prepare_observations(
        read_table(spark, data_dir, "readings")
    ).observations
    return air.compute_latest_means(observations, _thresholds(spark, data_dir))


def elapsed_time_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means over days, not rows, so sites of any cadence are comparable."""
    return time_based_rolling_means(
        _load_measured_readings(spark, data_dir), days=TRAINING_GRID.windows
    )


def daily_site_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a daily cadence, so a lag of seven rows equals one week."""
    return air.build_daily_series(_load_deduplicated_readings(spark, data_dir))


def exceedance_days_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by the number of days above the threshold, per pollutant and year."""
    return air.rank_by_exceedance_days(
        _load_deduplicated_readings(spark, data_dir), _thresholds(spark, data_dir)
    )


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pollution episodes: runs of consecutive readings above the threshold at one site."""
    return air.find_exceedance_episodes(
        _load_measured_readings(spark, data_dir), _thresholds(spark, data_dir)
    )


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each pollutant's levels by season and weekday, with subtotals."""
    return air.aggregate_levels_by_calendar(
        _load_deduplicated_readings(spark, data_dir), _thresholds(spark, data_dir)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's approximate median and upper percentiles, with the thresholds."""
    return air.estimate_level_quantiles(
        _load_measured_readings(spark, data_dir), _thresholds(spark, data_dir)
    )


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season correlations between pollutants measured at the same site and time."""
    return dependence.compute_correlations_by_season(
        _load_measured_readings(spark, data_dir)
    )


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series at the lags used by the models."""
    return dependence.compute_autocorrelations(_load_measured_readings(spark, data_dir))


def site_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear autoregressive model per site and pollutant, and predict the next reading."""
    modelled_readings = _load_measured_readings(spark, data_dir).filter(
        col("pollutant").isin(*POLLUTANTS)
    )
    return dependence.fit_autoregressions(modelled_readings)


def site_quality_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, missing, negative, late and duplicate readings per series and month."""
    return feed.compute_quality_coverage(read_table(spark, data_dir, "readings"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' most common cadence and its gaps, which row-based lags ignore."""
    return feed.compute_cadence_and_gaps(_load_measured_readings(spark, data_dir))


def approx_network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the active network per pollutant and month."""
    return feed.estimate_network_activity(_load_measured_readings(spark, data_dir))


def site_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site codes linked by shared or changed names across the feed and the archive."""
    recent_sites, archived_sites = (
        read_table(spark, data_dir, name).select("site_code", "site_name")
        for name in ("readings", "observation_archive")
    )
    return identity_groups(recent_sites.union(archived_sites))
