"""Test calendar features, metrics and text output against hand-computed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from hazecast.functions import dates, statistics
from hazecast.sources.tables import small_table
from tests.rows import collect_column


def test_calendar_features(spark):
    expected = {
        date(2024, 1, 1): (0, 1, 1, 1, "Lundi"),
        date(2024, 2, 29): (3, 2, 1, 60, "Jeudi"),
        date(2024, 3, 1): (4, 3, 2, 61, "Vendredi"),
        date(2024, 6, 2): (6, 6, 3, 154, "Dimanche"),
        date(2024, 11, 30): (5, 11, 4, 335, "Samedi"),
        date(2024, 12, 31): (1, 12, 1, 366, "Mardi"),
    }
    days_df = small_table(spark, ({"day": day} for day in expected), "day date")
    calendar_df = dates.with_calendar_features(days_df, "day").withColumn(
        "name", dates.weekday_name("day")
    )
    assert {row[0]: row[1:] for row in calendar_df.collect()} == expected


def test_parse_timestamp_accepts_only_valid_times_in_export_format(spark):
    expected = {
        "2025/03/30 02:30:00": datetime(2025, 3, 30, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025/02/29 00:00:00": None,
        "2025/01/01 23:59:60": None,
        "2025/01/01 24:00:00": None,
        "0000/01/01 00:00:00": None,
        "2025/01/01T00:00:00": None,
        "2025/01/01 00:00:00\n": None,
        "01/01/2025 00:00:00": None,
    }
    df = small_table(spark, ({"text": text} for text in expected), "text string")
    assert (
        dict(df.select("text", dates.parse_timestamp(col("text"))).collect())
        == expected
    )


def test_parse_timestamp_with_custom_format_is_timezone_naive(spark):
    expected = {
        "30/03/2025 02:30": datetime(2025, 3, 30, 2, 30),
        "31/02/2025 00:00": None,
    }
    df = small_table(spark, ({"text": text} for text in expected), "text string")
    parsed_col = dates.parse_timestamp(col("text"), "dd/MM/yyyy HH:mm")
    assert dict(df.select("text", parsed_col).collect()) == expected


def test_non_finite_numbers_become_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    df = small_table(spark, ({"x": x} for x in values), "x double")
    cleaned_df = df.select(statistics.finite_or_null("x").alias("x"))
    assert collect_column(cleaned_df, "x") == [1.5, -1e308, None, None, None, None]


@pytest.mark.parametrize(
    ("actual", "predicted", "rmse", "r2"),
    [
        ([1, 2, 3], [2, 3, 4], 1, -0.5),
        ([0.1, 0.1, 0.1], [0.1, 0.1, 0.1], 0, 1),
        ([0.1, 0.1, 0.1], [1.1, 1.1, 1.1], 1, 0),
        ([7], [5], 2, 0),
        ([1e9 + 1, 1e9 + 2, 1e9 + 3], [1e9 + 2] * 3, math.sqrt(2 / 3), 0),
    ],
)
def test_rmse_and_r2(spark, actual, predicted, rmse, r2):
    records = ({"actual": a, "predicted": p} for a, p in zip(actual, predicted))
    predictions_df = small_table(spark, records, "actual double, predicted double")
    assert tuple(
        predictions_df.agg(statistics.rmse(), statistics.r2()).first()
    ) == pytest.approx((rmse, r2))
