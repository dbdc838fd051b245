"""Reports on feature drift relative to the training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sqrt,
    when,
)

from hazecast.functions.statistics import variance
from hazecast.operators.reshape import as_array
from hazecast.sources.tables import small_table

# Smaller differences and standard deviations are floating-point noise in derived features.
_TOLERANCE = 1e-5

_DRIFT_SCHEMA = (
    "feature string, n_old long, n_new long, old_mean double, new_mean double, old_std double,"
    " new_std double, mean_shift double, n_below long, n_above long"
)


def compute_input_drift(
    reference_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's moments, mean shift and out-of-range counts against the reference.

    The shift is in reference standard deviations. Each DataFrame is scanned once, and only one
    row per feature is collected to the driver.
    """
    reference_profiles = _profile_inputs(
        reference_df,
        features,
        "old",
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )

    def get_reference_bound(name: str) -> Column:
        bounds = (
            lit(profile.get(name)).cast("double") for profile in reference_profiles
        )
        return array(*bounds)[col("input")]

    current_profiles = _profile_inputs(
        current_df,
        features,
        "new",
        count_if(get_reference_bound("low") - col("value") > _TOLERANCE).alias(
            "n_below"
        ),
        count_if(col("value") - get_reference_bound("high") > _TOLERANCE).alias(
            "n_above"
        ),
    )
    default_counts = dict.fromkeys(("n_old", "n_new", "n_below", "n_above"), 0)
    records = [
        {"feature": f, **default_counts, **reference, **current}
        for f, reference, current in zip(features, reference_profiles, current_profiles)
    ]
    mean_shift = (col("new_mean") - col("old_mean")) / col("old_std")
    drift_df = small_table(reference_df.sparkSession, records, _DRIFT_SCHEMA)
    return drift_df.withColumn(
        "mean_shift", when(col("old_std") > _TOLERANCE, mean_shift)
    )


def _profile_inputs(
    df: DataFrame, features: Sequence[str], dataset_name: str, *extra_aggs: Column
) -> list[dict]:
    """Return one dict of statistics per feature, in order; the dicts are empty if ``df`` is."""
    feature_array = as_array(features).cast("array<double>")
    exploded_df = df.select(posexplode(feature_array).alias("input", "value"))
    profiles = exploded_df.groupBy("input").agg(
        count("*").alias(f"n_{dataset_name}"),
        avg("value").alias(f"{dataset_name}_mean"),
        sqrt(variance("value")).alias(f"{dataset_name}_std"),
        *extra_aggs,
    )
    profiles_by_index = {row.input: row.asDict() for row in profiles.collect()}
    return [profiles_by_index.get(index, {}) for index in range(len(features))]
