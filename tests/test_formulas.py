"""Test that rolling statistics use cheap arithmetic, since they run on every training row."""

from hazecast.operators.features import build_site_features
from hazecast.operators.grid import FeatureGrid
from tests.plan_checks import get_query_plan
from tests.rows import collect_column, make_observation, table


def test_rolling_stddev_does_not_use_pow(spark):
    archive_df = table(
        spark,
        "observation_archive",
        [make_observation(2.0 * hour, hour) for hour in range(4)],
    )
    stddev_df = build_site_features(archive_df, FeatureGrid(windows=(3,))).select(
        "seq", "co_std3"
    )
    assert "POW" not in get_query_plan(stddev_df).upper()
    assert collect_column(stddev_df, "co_std3", "seq") == [None, 2**0.5, 2, 2]
