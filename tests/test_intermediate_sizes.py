"""Test that aligned readings are materialized compactly when they are read multiple times."""

import pyarrow.parquet as pq
import pytest
from hazecast.plans import preparation
from hazecast.schema import POLLUTANTS
from hazecast.sources.tables import read_table
from tests.odd_tables import write_table
from tests.plan_checks import get_query_plan
from tests.rows import make_reading


@pytest.fixture
def data_dir(tmp_path):
    records = [
        make_reading(pollutant, float(hour), hour)
        for pollutant in POLLUTANTS
        for hour in range(5)
    ]
    write_table(tmp_path / "readings.parquet", "readings", records)
    return str(tmp_path)


def test_impute_from_training_rows_prunes_unused_columns(spark, data_dir):
    imputed_df = preparation.impute_from_training_rows(spark, data_dir).select("o3")
    assert "ReadSchema: struct<o3:double>" in get_query_plan(imputed_df)
