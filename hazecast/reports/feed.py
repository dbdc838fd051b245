"""Data quality reports on the feed's ingested, rejected and imputed readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    max_by,
    sha2,
    try_divide,
    when,
    xxhash64,
)

from hazecast.functions.dates import period_start, seconds_between
from hazecast.functions.statistics import finite_or_null
from hazecast.operators.alignment import compute_key_multiplicities
from hazecast.operators.imputation import mean_of_totals, partial_totals
from hazecast.operators.reshape import stack_pollutants
from hazecast.operators.series import (
    block_window,
    drop_overlap_rows,
    build_series_blocks,
)
from hazecast.operators.skew import skew_aware_join
from hazecast.schema import ACCEPTED_QUALITY, POLLUTANTS, SERIES_KEYS
from hazecast.sources.exports import parse_export_table
from hazecast.sources.scratch import truncate_lineage

_LATE_ARRIVAL_THRESHOLD = "INTERVAL 48 HOURS"
# 2^14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def audit_exports(files: DataFrame) -> DataFrame:
    """Report each file's status, line counts by validation result, and whether it is a duplicate.

    Files are compared by digest to avoid shuffling their contents.
    """
    parsed_df = parse_export_table(files.withColumn("digest", sha2("file_text", 256)))
    line_statuses = ("bad_fields", "bad_date", "bad_number", "accepted")
    line_status = col("verdict")
    is_quality_a = (line_status == "accepted") & (
        col("code_quality") == ACCEPTED_QUALITY
    )
    audits = truncate_lineage(
        parsed_df.groupBy("file_id", "file_name", "status", "digest").agg(
            count_if(line_status.isin(*line_statuses)).alias("n_lines"),
            *(
                count_if(line_status == name).alias(f"n_{name}")
                for name in line_statuses
            ),
            count_if(is_quality_a).alias("n_quality_a"),
        )
    )
    first_deliveries = audits.groupBy("file_name", "digest").agg(
        F.min("file_id").alias("original")
    )
    return skew_aware_join(audits, first_deliveries, ["file_name", "digest"]).select(
        *audits.drop("digest").columns,
        (col("file_id") > col("original")).alias("is_repeat"),
    )


def repeated_keys(accepted_df: DataFrame) -> DataFrame:
    """Return the join keys whose duplicate readings cause fan-out during alignment."""
    return (
        compute_key_multiplicities(accepted_df)
        .filter("n_aligned_rows > 1")
        .drop("code_quality")
    )


def compute_imputed_shares(aligned_df: DataFrame) -> DataFrame:
    """Compute the fraction of each series imputed with the global mean, and its effect."""
    site_totals = truncate_lineage(
        aligned_df.groupBy("site_code").agg(*partial_totals())
    )
    fill_values = site_totals.agg(
        *(mean_of_totals(p).alias(p) for p in POLLUTANTS)
    ).first()

    def build_imputation_metrics(pollutant: str) -> dict[str, Column]:
        n_rows = col("n_rows")
        total = col(f"sum_{pollutant}")
        n_filled = n_rows - col(f"n_{pollutant}")
        fill_value = lit(fill_values[pollutant]).cast("double")
        return {
            "n_rows": n_rows,
            "n_filled": n_filled,
            "filled_share": n_filled / n_rows,
            "fill_value": fill_value,
            "measured_mean": try_divide(total, f"n_{pollutant}"),
            "prepared_mean": (coalesce(total, lit(0.0)) + n_filled * fill_value)
            / n_rows,
        }

    return stack_pollutants(
        site_totals.filter("site_code IS NOT NULL"),
        ["site_code"],
        build_imputation_metrics,
    )


def compute_quality_coverage(readings: DataFrame) -> DataFrame:
    """Count accepted readings and their remaining data quality issues by series and month."""
    is_accepted = col("code_quality") == ACCEPTED_QUALITY
    value = finite_or_null("valeur")
    is_late = col("received_at") - col("date_start") > expr(_LATE_ARRIVAL_THRESHOLD)
    n_timestamps = count_distinct(when(is_accepted, col("date_start")))
    return (
        readings.filter("site_code IS NOT NULL")
        .groupBy(*SERIES_KEYS, period_start("date_start", "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_accepted).alias("n_accepted"),
            count_if(is_accepted & value.isNull()).alias("n_missing"),
            count_if(is_accepted & (value < 0)).alias("n_negative"),
            count_if(is_accepted & is_late).alias("n_late"),
            (count_if(is_accepted) - n_timestamps).alias("n_repeats"),
        )
    )


def compute_cadence_and_gaps(measured_df: DataFrame) -> DataFrame:
    """Find each series' most frequent sampling interval and report longer intervals as gaps."""
    timestamps = measured_df.select(*SERIES_KEYS, "date_start")
    blocks = build_series_blocks(
        timestamps, SERIES_KEYS, [asc("date_start")], history=1, one_per="date_start"
    )
    lagged_df = drop_overlap_rows(
        blocks.withColumn("previous", lag("date_start").over(block_window(SERIES_KEYS)))
    )

    # Intervals sum to the series' time span, so even a dense series has few distinct intervals.
    interval = seconds_between(col("previous"), col("date_start")).alias("step")
    histogram = lagged_df.groupBy(*SERIES_KEYS, interval).agg(
        count("*").alias("n"),
        F.min("previous").alias("first_from"),
        F.min("date_start").alias("first_at"),
        F.max("date_start").alias("last_at"),
    )
    frequency_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        col("step").isNull(), desc("n"), "step"
    )
    is_gap = col("step") > col("usual")
    return (
        histogram.withColumn("usual", first("step").over(frequency_window))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("n").alias("n_times"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("usual").alias("usual_step_s"),
            F.sum(when(is_gap, col("n")).otherwise(0)).alias("n_gaps"),
            F.max("step").alias("longest_step_s"),
            max_by("first_from", "step").alias("longest_from"),
        )
    )


def estimate_network_activity(measured_df: DataFrame) -> DataFrame:
    """Estimate distinct sites, site-time pairs and cumulative sites by pollutant and month."""
    sketches = measured_df.groupBy(
        "pollutant", period_start("date_start", "month").alias("month_start")
    ).agg(
        count("*").alias("n_readings"),
        hll_sketch_agg(xxhash64("site_code"), _SKETCH_BITS).alias("sites"),
        hll_sketch_agg(xxhash64("site_code", "date_start"), _SKETCH_BITS).alias(
            "site_times"
        ),
    )
    cumulative_window = Window.partitionBy("pollutant").orderBy("month_start")
    sketches = sketches.withColumn(
        "sites_to_date", hll_union_agg("sites").over(cumulative_window)
    )
    # Union each sketch with itself so the estimate depends only on its registers, not row order.
    estimates = (
        hll_sketch_estimate(hll_union(name, name)).alias(f"approx_{name}")
        for name in ("sites", "site_times", "sites_to_date")
    )
    return sketches.select("pollutant", "month_start", "n_readings", *estimates)
