"""Reports on measured pollution levels and threshold exceedances.

``deduped_df`` holds one reading per series and timestamp, as returned by ``latest_deliveries``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    year,
)

from hazecast.functions.dates import period_start, with_calendar_features
from hazecast.functions.statistics import exceeds, mean_exceeds
from hazecast.operators.ordering import descending
from hazecast.operators.readings import build_reading_blocks, with_threshold
from hazecast.operators.series import BLOCK, IS_OVERLAP, block_window, first_rows
from hazecast.operators.skew import skew_aware_join
from hazecast.schema import POLLUTANTS, ROW_ORDER, SERIES_KEYS
from hazecast.sources.scratch import truncate_lineage

_QUANTILE_ACCURACY = 2_000


def compute_latest_means(
    observations: DataFrame, thresholds: DataFrame, n_rows: int = 7
) -> DataFrame:
    """Compare each pollutant's mean over a site's last ``n_rows`` observations to its threshold."""
    mean_col = f"rolling{n_rows}"
    latest_df = first_rows(observations, ["site_code"], descending(ROW_ORDER), n_rows)
    site_means = latest_df.groupBy("site_code").agg(
        F.max("date_start").alias("latest_at"), *(avg(p).alias(p) for p in POLLUTANTS)
    )
    unpivoted_df = site_means.unpivot(
        ["site_code", "latest_at"], list(POLLUTANTS), "pollutant", mean_col
    )
    joined_df = with_threshold(
        unpivoted_df.select(*SERIES_KEYS, "latest_at", mean_col),
        thresholds,
        "unit_measure",
    )
    return joined_df.withColumn("exceeded", mean_exceeds(mean_col))


def aggregate_daily_levels(deduped_df: DataFrame) -> DataFrame:
    """Compute the count, mean and maximum of each series for every day with readings."""
    return deduped_df.groupBy(
        *SERIES_KEYS, period_start("date_start", "day").alias("reading_day")
    ).agg(
        count("*").alias("n_readings"),
        avg("valeur").alias("day_mean"),
        F.max("valeur").alias("day_max"),
    )


def build_daily_series(deduped_df: DataFrame, max_gap_days: int = 28) -> DataFrame:
    """Build daily levels, forward-filling the mean across gaps of up to ``max_gap_days`` days."""
    # With one row per day, window partitions stay small even for high-frequency series.
    next_day = lead("reading_day").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("reading_day")
    )
    daily_df = aggregate_daily_levels(deduped_df).withColumn(
        "gap", datediff(next_day, "reading_day") - 1
    )
    days_to_fill = when(col("gap") <= max_gap_days, col("gap")).otherwise(0)
    is_measured = col("offset") == 0
    return daily_df.withColumn(
        "offset", explode(sequence(lit(0), days_to_fill))
    ).select(
        *SERIES_KEYS,
        date_add("reading_day", "offset").alias("reading_day"),
        when(is_measured, col("n_readings")).otherwise(0).alias("n_readings"),
        "day_mean",
        when(is_measured, col("day_max")).alias("day_max"),
    )


def rank_by_exceedance_days(deduped_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Rank sites within each pollutant and year by their number of exceedance days."""
    partition_keys = ("pollutant", "reading_year")
    daily_df = with_threshold(aggregate_daily_levels(deduped_df), thresholds)
    site_stats = truncate_lineage(
        daily_df.groupBy(
            "pollutant", year("reading_day").alias("reading_year"), "site_code"
        ).agg(
            count("*").alias("n_days"),
            count_if(mean_exceeds("day_mean")).alias("n_exceeded"),
            F.max("day_mean").alias("worst_day_mean"),
        )
    )
    # Rank the distinct day counts (at most 367 a year) instead of sites to keep the window small.
    histogram = site_stats.groupBy(*partition_keys, "n_exceeded").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*partition_keys).orderBy(desc("n_exceeded"))
    )
    ranks = histogram.withColumn("site_rank", cumulative_count - col("count") + 1)
    return skew_aware_join(site_stats, ranks, [*partition_keys, "n_exceeded"]).select(
        *site_stats.columns, "site_rank"
    )


def find_exceedance_episodes(
    measured_df: DataFrame, thresholds: DataFrame, max_gap_hours: int = 24
) -> DataFrame:
    """Find runs of consecutive readings above the threshold, with their time range and peak."""
    blocks = with_threshold(build_reading_blocks(measured_df, history=1), thresholds)
    window = block_window(SERIES_KEYS)
    gap = col("date_start") - lag("date_start").over(window)
    continues_episode = (lag("valeur").over(window) > col("threshold")) & (
        gap <= expr(f"INTERVAL {max_gap_hours} HOURS")
    )
    episode_start = when(continues_episode, None).otherwise(col("date_start"))
    partial_episodes = (
        blocks.withColumn("opens_at", episode_start)
        .filter(exceeds("valeur") & ~col(IS_OVERLAP))
        .withColumn("started_at", last("opens_at", ignorenulls=True).over(window))
        .groupBy(*SERIES_KEYS, BLOCK, "started_at")
        .agg(
            F.max("date_start").alias("ended_at"),
            count("*").alias("n_readings"),
            F.min(struct((-col("valeur")).alias("negated"), "date_start")).alias("top"),
        )
    )
    return (
        _propagate_episode_starts(partial_episodes)
        .groupBy(*SERIES_KEYS, "lane", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("n_readings").alias("n_readings"),
            (-F.min("top")["negated"]).alias("peak"),
            F.min("top")["date_start"].alias("peak_at"),
        )
        .drop("lane")
    )


def _propagate_episode_starts(partial_episodes: DataFrame) -> DataFrame:
    """Forward-fill ``started_at`` for episodes that continue from an earlier block.

    Only a block's first and last partial episode can cross a block boundary. These get a null
    ``lane``, so they share one window partition per series, with at most two rows per block.
    Every other episode gets its own partition.
    """
    last_start = F.max("started_at").over(Window.partitionBy(*SERIES_KEYS, BLOCK))
    subpartition_key = when(col("started_at") < last_start, col("started_at"))
    fill_window = Window.partitionBy(*SERIES_KEYS, "lane").orderBy("ended_at")
    return partial_episodes.withColumn("lane", subpartition_key).withColumn(
        "started_at", last("started_at", ignorenulls=True).over(fill_window)
    )


def aggregate_levels_by_calendar(
    deduped_df: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Compute mean level and exceedance rate by season and weekday; -1 marks a subtotal."""
    # The grouping sets expand each input row four times, so pre-aggregate by site.
    site_stats = (
        with_calendar_features(with_threshold(deduped_df, thresholds))
        .groupBy(*SERIES_KEYS, "saison", "jour_semaine")
        .agg(
            count("*").alias("n"),
            F.sum("valeur").alias("total"),
            count_if(exceeds("valeur")).alias("n_above"),
        )
    )
    grouping_sets = (["saison", "jour_semaine"], ["saison"], ["jour_semaine"], [])
    return (
        site_stats.groupingSets(
            [["pollutant", *group_keys] for group_keys in grouping_sets],
            "pollutant",
            "saison",
            "jour_semaine",
        )
        .agg(
            F.sum("n").alias("n_readings"),
            count_distinct("site_code").alias("n_sites"),
            (F.sum("total") / F.sum("n")).alias("mean_level"),
            (F.sum("n_above") / F.sum("n")).alias("exceeded_share"),
        )
        .fillna(-1, ["saison", "jour_semaine"])
    )


def estimate_level_quantiles(
    measured_df: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Estimate each series' median, 90th and 98th percentiles, and attach its threshold."""
    quantiles = measured_df.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_readings"),
        percentile_approx("valeur", [0.5, 0.9, 0.98], _QUANTILE_ACCURACY).alias("q"),
    )
    return with_threshold(quantiles, thresholds).selectExpr(
        *SERIES_KEYS,
        "n_readings",
        "threshold",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p98",
    )
