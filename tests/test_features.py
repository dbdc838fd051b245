"""Test time series features, snapshots and splits against hand-computed values and pandas."""

import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazecast.models.inputs import default_manifest, model_inputs
from hazecast.operators.elapsed import time_based_rolling_means
from hazecast.operators.features import (
    build_feature_matrix,
    build_site_features,
    build_split_feature_matrix,
)
from hazecast.operators.grid import SERVING_GRID, TRAINING_GRID, FeatureGrid
from hazecast.operators.reshape import conform_features
from hazecast.operators.skew import MIN_HOT_ROWS_SETTING, min_hot_rows
from hazecast.operators.splits import SplitRule, split_observations
from hazecast.sources.tables import small_table
from tests.plan_checks import get_query_plan
from tests.rows import make_observation, make_reading, table


def series(spark, values, **overrides):
    records = [
        make_observation(float(value), hour, **overrides)
        for hour, value in enumerate(values)
    ]
    return table(spark, "observation_archive", reversed(records))


def generate_noise(n, seed=1):
    return np.random.default_rng(seed).normal(20, 8, n)


def test_short_series_features_match_hand_computed_values(spark):
    grid = FeatureGrid(lags=(1,), windows=(3,), diffs=(1,), spans=(7,))
    features = (
        build_site_features(series(spark, [10, 20, 40, 30, 30, 30]), grid)
        .orderBy("seq")
        .toArrow()
    )
    expected = {
        "lag1": [None, 10, 20, 40, 30, 30],
        "diff1": [None, 10, 20, -10, 0, 0],
        "rolling3": [10, 15, 23.333333, 30, 33.333333, 30],
        "std3": [None, 7.071068, 15.275252, 10, 5.773503, 0],
        "max3": [10, 20, 40, 40, 40, 30],
        "min3": [10, 10, 10, 20, 30, 30],
        "ewm7": [10, 15.714286, 26.216216, 27.6, 28.386684, 28.877339],
    }
    for suffix, values in expected.items():
        assert features[f"o3_{suffix}"].to_pylist() == pytest.approx(values), suffix


def test_ewm_matches_pandas_on_long_series_with_spikes(spark, either_size):
    values = generate_noise(20_000)
    values[[0, 966, 967, 13_815]] = 1e12, -1e9, 1e9, 1e12
    grid = FeatureGrid(spans=(2, 7, 28, 100))
    features = build_site_features(series(spark, values), grid).orderBy("seq").toArrow()
    for span in grid.spans:
        expected = pd.Series(values).ewm(span=span).mean()
        np.testing.assert_allclose(features[f"co_ewm{span}"], expected, rtol=1e-9)


@pytest.mark.parametrize("spans", [(7, 14, 28), (2, 60)])
def test_ewm_does_not_truncate_decay_of_extreme_values(
    spark, either_size, configure, spans
):
    n_rows = 50_000
    spikes = {966: 9.99e37, 12_000: 1e300, 33_000: 1e290, 41_000: 1e60}
    if min_hot_rows(spark) > 3:
        configure(MIN_HOT_ROWS_SETTING, n_rows)
    values = np.full(n_rows, 10.0)
    values[list(spikes)] = list(spikes.values())
    features_df = build_site_features(
        series(spark, values), FeatureGrid(spans=spans)
    ).orderBy("seq")
    means = features_df.select(*(f"co_ewm{span}" for span in spans)).toArrow()
    for span in spans:
        expected = pd.Series(values).ewm(span=span).mean()
        np.testing.assert_allclose(means[f"co_ewm{span}"], expected, rtol=1e-9)


def test_feature_matrix_drops_28_warmup_rows_per_site(spark):
    site_dfs = [
        series(spark, generate_noise(n), site_code=f"S{n}") for n in (28, 29, 40)
    ]
    features_df = build_feature_matrix(
        site_dfs[0].union(site_dfs[1]).union(site_dfs[2])
    )
    assert dict(features_df.groupBy("site_code").count().collect()) == {
        "S29": 1,
        "S40": 12,
    }
    assert len(features_df.drop("seq").columns) == 186


def test_all_features_share_one_shuffle(spark):
    observations_df = series(spark, generate_noise(30))
    split = split_observations(observations_df, TRAINING_GRID.warmup)
    for features_df in (
        build_feature_matrix(observations_df),
        build_split_feature_matrix(split),
    ):
        assert get_query_plan(features_df).count("Exchange hashpartitioning") == 1


def test_time_based_rolling_means_stay_accurate_after_outliers(spark, either_size):
    rng = random.Random(5)
    outliers = {72: 1e18, 200: 9.99e37, 500: 5e6, 600.5 + 2**-10: 1e30}
    hours = sorted(
        {rng.randrange(4000) / 4 for _ in range(600)} | {0, 144, 600.5, *outliers}
    )
    values = {hour: outliers.get(hour) or rng.uniform(0, 50) for hour in hours}
    readings_df = table(
        spark, "readings", (make_reading("o3", v, hour) for hour, v in values.items())
    )
    result = time_based_rolling_means(readings_df, [3]).orderBy("date_start").toArrow()
    windows = [[values[h] for h in hours if hour - 72 < h <= hour] for hour in hours]
    assert result["n_3d"].to_pylist() == [len(window) for window in windows]
    expected_means = [math.fsum(window) / len(window) for window in windows]
    np.testing.assert_allclose(result["mean_3d"], expected_means, rtol=1e-9)


def test_conform_features_zero_fills_missing_columns_and_preserves_nulls(spark):
    df = small_table(spark, [{"b": None, "c": 1.0}], "b double, c double")
    assert conform_features(df, ["a", "b"]).first().asDict() == {"a": 0.0, "b": None}


def test_model_inputs():
    input_counts = {
        pollutant: len(inputs) for pollutant, inputs in default_manifest().items()
    }
    assert input_counts == {"pm2_5": 40, "pm10": 52, "no2": 40, "o3": 40, "co": 40}
    lag1_inputs = model_inputs("pm10", FeatureGrid(lags=(1,)))
    assert lag1_inputs[6:] == ("pm10_lag1", "pm2_5_lag1", "no2_lag1")
    assert len(set(TRAINING_GRID.suffixes) - set(SERVING_GRID.suffixes)) == 7


def test_split_sizes():
    assert SplitRule().n_train(11) == 8
    assert SplitRule().n_train(15) == 12
    assert SplitRule().fold_ends(13) == [3, 6, 9, 11, 13]


@given(n_train=st.integers(0, 10**15), n_folds=st.integers(2, 20))
def test_folds_cover_training_rows_evenly(n_train, n_folds):
    sizes = np.diff([0, *SplitRule(n_folds=n_folds).fold_ends(n_train)]).tolist()
    assert sum(sizes) == n_train
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1


def test_incomplete_rows_are_excluded_from_split_but_used_for_features(spark):
    records = [
        make_observation(hour, hour, latitude=None if hour == 3 else 1.0)
        for hour in range(8)
    ]
    grid = FeatureGrid(lags=(1,))
    split = split_observations(
        table(spark, "observation_archive", records),
        grid.warmup,
        SplitRule(Fraction(1, 3), 2),
    )
    features_df = (
        build_split_feature_matrix(split, grid)
        .orderBy("row_no")
        .select("o3_lag1", "split", "fold")
    )
    assert features_df.collect() == [
        *[(0, "train", 0), (1, "train", 0), (3, "train", 1), (4, "train", 1)],
        *[(5, "test", None), (6, "test", None)],
    ]
