"""Test that all features of a series share one sort, since each sort buffers the task's rows."""

import re
from unittest.mock import patch

import pytest

from hazecast.operators.features import build_split_feature_matrix
from hazecast.operators.grid import TRAINING_GRID
from hazecast.operators.splits import split_observations
from hazecast.reports import training_data
from hazecast.sources.tables import read_table
from tests.odd_tables import write_table
from tests.plan_checks import get_query_plan
from tests.rows import collect_column, make_observation, table


@pytest.fixture
def data_dir(tmp_path):
    records = [make_observation(float(hour), hour) for hour in range(40)]
    write_table(
        tmp_path / "observation_archive.parquet", "observation_archive", records
    )
    return str(tmp_path)


def count_series_sorts(df) -> int:
    return get_query_plan(df).count("Sort [site_code")


def test_split_feature_matrix_uses_a_single_series_sort(spark, data_dir):
    archive_df = read_table(spark, data_dir, "observation_archive")
    split = split_observations(archive_df, TRAINING_GRID.warmup)
    assert count_series_sorts(build_split_feature_matrix(split)) == 1


def test_alternating_site_names_produce_one_feature_row_each(spark):
    records = [
        make_observation(float(hour), hour, site_name="AB"[hour % 2])
        for hour in range(40)
    ]
    with patch.object(
        training_data, "first_rows", wraps=training_data.first_rows
    ) as first_rows_spy:
        training_data.compute_serving_skew(table(spark, "observation_archive", records))
    assert collect_column(first_rows_spy.call_args.args[0], "position", "position") == [
        39,
        40,
    ]
