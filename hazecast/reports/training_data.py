"""Reports on the training data: the train/test split, labels and features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    struct,
    when,
    zip_with,
)

from hazecast.functions.statistics import variance
from hazecast.operators.features import (
    add_features,
    required_lookback_rows,
    build_site_blocks,
)
from hazecast.operators.grid import SERVING_GRID, TRAINING_GRID, FeatureGrid
from hazecast.operators.reshape import (
    as_array,
    conform_features,
    stack,
    stack_pollutants,
)
from hazecast.operators.series import (
    first_rows,
    is_last_in_block,
    build_blocks_from_numbered,
    drop_overlap_rows,
)
from hazecast.operators.sites import site_snapshot
from hazecast.operators.splits import Split
from hazecast.reports.accuracy import error_summary
from hazecast.schema import POLLUTANTS
from hazecast.sources.tables import small_table

# Maps each naive baseline to the causal feature used as its prediction.
_BASELINES = {"lag1": "lag1", "lag7": "lag7", "mean28": "rolling28"}
_BASELINE_GRID = FeatureGrid(lags=(1, 7), windows=(28,), causal=True)

# Serving and training values within this tolerance are treated as equal.
_EQUALITY_TOLERANCE = 1e-5


def count_dropped_rows_by_site(split: Split, warmup: int) -> DataFrame:
    """Count each site's warm-up, incomplete, training and holdout rows."""
    is_warmup = col("seq") <= warmup
    return split.rows.groupBy("site_code").agg(
        count("*").alias("n_rows"),
        count_if(is_warmup).alias("n_warmup"),
        count_if(~is_warmup & col("split").isNull()).alias("n_incomplete"),
        count_if(col("split") == "train").alias("n_train"),
        count_if(col("split") == "test").alias("n_test"),
    )


def profile_labels(split: Split) -> DataFrame:
    """Compute the labels' time range, mean, variance and mode by pollutant and fold or holdout."""
    group_keys = ["pollutant", "segment"]
    segment = coalesce(concat(lit("fold"), col("fold").cast("string")), "split")
    labels = stack_pollutants(
        split.usable.withColumn("segment", segment),
        ["segment", "date_start"],
        lambda pollutant: {"label": col(pollutant)},
    )
    label_stats = labels.groupBy(*group_keys).agg(
        count("*").alias("n_rows"),
        F.min("date_start").alias("first_at"),
        F.max("date_start").alias("last_at"),
        avg("label").alias("label_mean"),
        variance("label").alias("label_variance"),
    )
    # Count by label value first so that no single task has to hold all distinct labels.
    mode_struct = F.min(struct((-col("count")).alias("negated"), "label"))
    modes = (
        labels.groupBy(*group_keys, "label")
        .count()
        .groupBy(*group_keys)
        .agg(mode_struct["label"].alias("top_label"), F.max("count").alias("top_count"))
    )
    mode_share = col("top_count") / col("n_rows")
    return (
        label_stats.join(modes, group_keys)
        .withColumn("top_share", mode_share)
        .drop("top_count")
    )


def score_baselines(split: Split) -> DataFrame:
    """Score naive forecasts on the holdout set as a benchmark for trained models."""
    blocks = build_blocks_from_numbered(
        split.rows, ["site_code"], required_lookback_rows(_BASELINE_GRID)
    )
    holdout_df = drop_overlap_rows(
        add_features(blocks, ["site_code"], _BASELINE_GRID)
    ).filter("split = 'test'")
    forecasts = (
        {
            "pollutant": lit(pollutant),
            "baseline": lit(baseline),
            "actual": col(pollutant),
            "predicted": col(f"{pollutant}_{feature}"),
        }
        for pollutant in POLLUTANTS
        for baseline, feature in _BASELINES.items()
    )
    return error_summary(
        stack(holdout_df, [], forecasts), ["pollutant", "baseline"]
    ).drop("bias")


def compute_feature_ranges(feature_matrix: DataFrame, features: list[str]) -> DataFrame:
    """Compute each feature's minimum and maximum; both are null for an empty matrix."""
    min_expr = F.min("value").alias("lowest")
    max_expr = F.max("value").alias("highest")
    return _aggregate_by_feature(
        feature_matrix, as_array(features), features, [min_expr, max_expr]
    )


def compute_serving_skew(
    observations: DataFrame,
    training_grid: FeatureGrid = TRAINING_GRID,
    serving_grid: FeatureGrid = SERVING_GRID,
) -> DataFrame:
    """Measure training-serving skew per feature, using the latest values for each site name.

    Skew has two causes: serving zero-fills some features, and it partitions series by site name
    whereas training partitions them by site code.
    """
    features = training_grid.names(*POLLUTANTS)
    feature_array = as_array(features)
    site_keys = ["site_name", "site_code"]

    # Only the last row per site name in each block needs features, however often the name changes.
    blocks = build_site_blocks(observations, training_grid)
    blocks = blocks.withColumn(
        "may_be_last", is_last_in_block("site_name", ["site_code"])
    )
    last_block_rows = drop_overlap_rows(
        add_features(blocks, ["site_code"], training_grid)
    ).filter("may_be_last")
    candidates = last_block_rows.select(
        *site_keys, col("seq").alias("position"), feature_array.alias("trained")
    )
    training_df = first_rows(candidates, site_keys, [desc("position")], 1)

    snapshot = conform_features(
        site_snapshot(observations, serving_grid), features, keep=site_keys
    )
    serving_df = snapshot.select(*site_keys, feature_array.alias("served"))

    agg_exprs = [
        count("value").alias("n_sites"),
        count_if(col("value") > 0).alias("n_different"),
        avg("value").alias("mean_gap"),
        F.max("value").alias("max_gap"),
    ]
    abs_diffs = zip_with("trained", "served", _feature_difference)
    report = _aggregate_by_feature(
        training_df.join(serving_df, site_keys), abs_diffs, features, agg_exprs
    )
    return report.fillna(0, ["n_sites", "n_different"])


def _aggregate_by_feature(
    df: DataFrame, feature_array: Column, features: list[str], agg_exprs: list[Column]
) -> DataFrame:
    """Explode ``feature_array`` into a ``value`` column and aggregate to one row per feature."""
    exploded_df = df.select(posexplode(feature_array).alias("index", "value"))
    records = ({"index": index, "feature": name} for index, name in enumerate(features))
    feature_lookup = small_table(df.sparkSession, records, "index int, feature string")
    return feature_lookup.join(
        exploded_df.groupBy("index").agg(*agg_exprs), "index", "left"
    ).drop("index")


def _feature_difference(trained: Column, served: Column) -> Column:
    abs_diff = F.abs(trained - served)
    return when(abs_diff <= _EQUALITY_TOLERANCE, 0.0).otherwise(abs_diff)
