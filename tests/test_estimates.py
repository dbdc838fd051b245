"""Test that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.plans import accuracy, monitoring, monitoring_sql
from hazecast.plans.common_sql import MEASURED_READINGS
from hazecast.reports.feed import estimate_network_activity
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def assert_near_quantile(estimate, values, quantile, rank_error):
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def run_grouped_query(sql, data_dir):
    rows = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def test_concentration_quantiles_are_within_tolerance(spark, data_dir):
    values_by_group = run_grouped_query(
        f"""SELECT site_code, pollutant, list(valeur)
            FROM ({MEASURED_READINGS}) JOIN thresholds USING (pollutant) GROUP BY ALL""",
        data_dir,
    )
    for row in monitoring.approx_value_quantiles(spark, data_dir).collect():
        values = values_by_group.pop((row.site_code, row.pollutant))
        assert row.n_readings == len(values)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p98, 0.98)):
            assert_near_quantile(estimate, values, quantile, 0.005)
    assert not values_by_group


def test_residual_quantiles_are_within_tolerance(spark, data_dir):
    sql = "SELECT run_id, pollutant, list(actual - predicted) FROM prediction_log GROUP BY ALL"
    residuals_by_group = run_grouped_query(sql, data_dir)
    for row in accuracy.approx_error_quantiles(spark, data_dir).collect():
        residuals = residuals_by_group.pop((row.run_id, row.pollutant))
        assert row.n_rows == len(residuals)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_quantile(estimate, residuals, quantile, 0.001)
    assert not residuals_by_group


def test_network_counts_are_within_tolerance(spark, data_dir):
    rows = run_sql(monitoring_sql.EXACT_NETWORK_COUNTS, data_dir).to_pylist()
    exact = sorted(tuple(row.values()) for row in rows)
    estimated = sorted(monitoring.approx_network_counts(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimate, expected in zip(estimated, exact):
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_large_network_counts_ignore_duplicates_and_row_order(spark):
    readings_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "'o3' AS pollutant",
        "string(id) AS site_code",
        "make_timestamp_ntz(2025, int(1 + id % 2), 1, 0, 0, 0) AS date_start",
    )
    baseline_df = estimate_network_activity(readings_df)
    duplicated_df = (
        readings_df.union(readings_df)
        .repartition(5)
        .sortWithinPartitions(F.hash("site_code"))
    )
    assert_same_rows(
        estimate_network_activity(duplicated_df).drop("n_readings"),
        baseline_df.drop("n_readings"),
    )
    assert max(baseline_df.collect())[3:] == pytest.approx(
        (30_000, 30_000, 60_000), rel=0.05
    )
