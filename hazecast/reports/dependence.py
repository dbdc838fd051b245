"""Correlation and autoregression reports that inform feature selection."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    inline,
    lag,
    lit,
    max_by,
    regr_count,
    struct,
    var_pop,
    when,
)

from hazecast.functions.dates import season
from hazecast.functions.statistics import all_equal, correlation
from hazecast.operators.grid import TRAINING_GRID
from hazecast.operators.readings import build_reading_blocks
from hazecast.operators.series import block_window, drop_overlap_rows
from hazecast.schema import POLLUTANTS, SERIES_KEYS


def compute_correlations_by_season(
    measured_df: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Compute pairwise pollutant correlations by season, matching readings on site and time."""
    latest_value_exprs = [
        F.max(when(col("pollutant") == p, struct("received_at", "valeur")))[
            "valeur"
        ].alias(p)
        for p in pollutants
    ]
    pivoted_df = (
        measured_df.filter(col("pollutant").isin(*pollutants))
        .groupBy("site_code", "date_start")
        .agg(*latest_value_exprs)
    )
    pair_stats = [
        struct(
            lit(a).alias("pollutant_a"),
            lit(b).alias("pollutant_b"),
            "saison",
            regr_count(a, b).alias("n_pairs"),
            correlation(a, b).alias("correlation"),
        )
        for a, b in combinations(sorted(pollutants), 2)
    ]
    return (
        pivoted_df.withColumn("saison", season("date_start"))
        .groupBy("saison")
        .agg(array(*pair_stats).alias("pairs"))
        .select(inline("pairs"))
        .filter("n_pairs > 0")
    )


def compute_autocorrelations(
    measured_df: DataFrame, lags: Sequence[int] = TRAINING_GRID.lags
) -> DataFrame:
    """Compute each series' autocorrelation at the given lags, which are row offsets."""
    window = block_window(SERIES_KEYS)
    lag_exprs = {f"lag{k}": lag("valeur", k).over(window) for k in lags}
    lagged_df = drop_overlap_rows(
        build_reading_blocks(measured_df, max(lags)).withColumns(lag_exprs)
    )
    lag_stats = [
        struct(
            lit(k).alias("lag_rows"),
            count(f"lag{k}").alias("n_pairs"),
            correlation("valeur", f"lag{k}").alias("correlation"),
        )
        for k in lags
    ]
    series_stats = lagged_df.groupBy(*SERIES_KEYS).agg(array(*lag_stats).alias("lags"))
    return series_stats.select(*SERIES_KEYS, inline("lags")).filter("n_pairs > 0")


def fit_autoregressions(
    measured_df: DataFrame, min_pairs: int = TRAINING_GRID.warmup
) -> DataFrame:
    """Fit a least-squares AR(1) model to each series and predict its next value.

    The fit uses moments that can be merged across tasks, so no task has to hold a whole series.
    """
    previous_value = lag("valeur").over(block_window(SERIES_KEYS))
    lagged_df = drop_overlap_rows(
        build_reading_blocks(measured_df, history=1).withColumn("x", previous_value)
    )
    y = when(col("x").isNotNull(), col("valeur"))
    moments = lagged_df.groupBy(*SERIES_KEYS).agg(
        count("x").alias("n_pairs"),
        all_equal("x").alias("flat"),
        avg("x").alias("mean_x"),
        avg(y).alias("mean_y"),
        var_pop("x").alias("var_x"),
        var_pop(y).alias("var_y"),
        covar_pop("x", y).alias("covariance"),
        max_by("valeur", "seq").alias("latest"),
    )
    return (
        moments.filter(col("n_pairs") >= min_pairs)
        .withColumn("slope", expr("if(flat, 0D, try_divide(covariance, var_x))"))
        .withColumn("intercept", expr("mean_y - slope * mean_x"))
        .selectExpr(
            *SERIES_KEYS,
            "n_pairs",
            "slope",
            "intercept",
            "sqrt(greatest(var_y - slope * covariance, 0D)) AS rmse",
            "intercept + slope * latest AS next_predicted",
        )
    )
