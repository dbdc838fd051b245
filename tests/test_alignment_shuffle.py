"""Test that alignment shuffles the readings exactly once, before aggregating them."""

from hazecast.operators.alignment import align_pollutants
from tests.plan_checks import get_query_plan
from tests.rows import make_reading, table


def test_simultaneous_readings_with_null_site_code_shuffle_once_before_aggregation(
    spark,
):
    records = [
        {**make_reading("no2", 1.0), "site_code": None, "site_name": str(n)}
        for n in range(60)
    ]
    aligned_df = align_pollutants(table(spark, "readings", records))
    _, *pre_shuffle_plans = get_query_plan(aligned_df).split("Exchange")
    assert len(pre_shuffle_plans) == 1
    assert "collect_list" not in pre_shuffle_plans[0]
    assert aligned_df.count() == 60
