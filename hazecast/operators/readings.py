"""Shared quality filters and deduplication for raw readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, struct

from hazecast.functions.statistics import finite_or_null, is_finite
from hazecast.operators.ordering import descending
from hazecast.operators.series import build_series_blocks
from hazecast.operators.skew import join_small_table
from hazecast.schema import (
    ACCEPTED_QUALITY,
    POLLUTANTS,
    READING_COLUMNS,
    SERIES_KEYS,
    require_columns,
)

_READING_KEY = (*SERIES_KEYS, "date_start")
_DEDUP_ORDER = ("received_at", "valeur")


def filter_quality(
    readings: DataFrame, quality_code: str = ACCEPTED_QUALITY
) -> DataFrame:
    """Keep the readings whose quality is exactly ``quality_code``."""
    return readings.filter(col("code_quality") == quality_code)


def filter_accepted_readings(
    readings: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return accepted readings of ``pollutants`` for preparation, with non-finite numbers as null.

    Readings with a null value are retained, and no range validation is applied.
    """
    require_columns(readings, READING_COLUMNS, "the readings table")
    accepted_df = filter_quality(readings).filter(col("pollutant").isin(*pollutants))
    cleaned_columns = {
        name: finite_or_null(name) for name in ("latitude", "longitude", "valeur")
    }
    return accepted_df.withColumns(cleaned_columns).select(*READING_COLUMNS, *keep)


def filter_measured_readings(
    readings: DataFrame, site_col: str = "site_code"
) -> DataFrame:
    """Return accepted readings with a finite value and a non-null ``site_col``."""
    return filter_quality(readings).filter(
        is_finite("valeur") & col(site_col).isNotNull()
    )


def latest_deliveries(measured_df: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the last received (highest value on ties)."""
    latest = F.max(struct(*_DEDUP_ORDER)).alias("winner")
    return (
        measured_df.groupBy(*_READING_KEY).agg(latest).select(*_READING_KEY, "winner.*")
    )


def build_reading_blocks(measured_df: DataFrame, history: int) -> DataFrame:
    """Split the latest deliveries into time-ordered series blocks overlapping by ``history`` rows."""
    order_by = [asc("date_start"), *descending(_DEDUP_ORDER)]
    df = measured_df.select(*_READING_KEY, *_DEDUP_ORDER)
    return build_series_blocks(df, SERIES_KEYS, order_by, history, one_per="date_start")


def with_threshold(
    df: DataFrame, thresholds: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add each pollutant's ``threshold`` and ``extra_columns``, dropping unmatched pollutants."""
    joined_df = join_small_table(
        df, thresholds.select("pollutant", "threshold", *extra_columns), ["pollutant"]
    )
    return joined_df.select(*df.columns, "threshold", *extra_columns)
