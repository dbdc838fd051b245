"""Tests that task size stays bounded as data grows, regardless of the shuffle partition setting."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, count_if, lag, lit, spark_partition_id

from hazecast.operators.ordering import ascending, number_rows
from hazecast.operators.series import (
    BLOCK,
    block_window,
    number_series,
    build_blocks_from_numbered,
    build_series_blocks,
)
from tests.plan_checks import get_query_plan
from tests.rows import collect_column

KEYS = ["key"]


@pytest.fixture
def series(spark, configure):
    configure("spark.hazecast.rowsPerTask", 300)
    return spark.range(9000).selectExpr("id % 1500 AS key", "id AS value")


def max_task_rows(df) -> int:
    sizes_df = df.groupBy(spark_partition_id()).agg(count_if(col("seq") > 0).alias("n"))
    return max(collect_column(sizes_df, "n"))


def test_many_short_series_are_sorted_in_small_tasks(series):
    numbered_df = number_series(series, KEYS, ascending(["value"]))
    assert max_task_rows(numbered_df) < 600
    assert max_task_rows(build_blocks_from_numbered(numbered_df, KEYS, 1)) < 600
    assert (
        max_task_rows(build_series_blocks(series, KEYS, ascending(["value"]), 1)) < 600
    )


def test_global_sort_uses_small_range_partitions(series):
    numbered_df, total = number_rows(series, ascending(["value"]), "seq", n_rows=9000)
    assert total == numbered_df.filter("seq = value + 1").count() == 9000
    assert max_task_rows(numbered_df) < 600


def test_block_windows_need_no_extra_shuffle(series):
    blocks_df = build_series_blocks(series, KEYS, ascending(["value"]), 1)
    lagged_df = blocks_df.withColumn("previous", lag("value").over(block_window(KEYS)))
    assert get_query_plan(lagged_df).count("Exchange") == 1


def test_long_series_is_deduplicated_in_small_tasks(spark, configure):
    configure("spark.hazecast.rowsPerTask", 300)
    configure("spark.hazecast.minHotRows", 200)
    df = spark.range(9000).selectExpr(
        "id div 9000 AS key", "id div 3 AS at", "id AS value"
    )
    with patch(
        "hazecast.operators.series.number_rows", wraps=number_rows
    ) as number_rows_spy:
        blocks_df = build_series_blocks(
            df, KEYS, ascending(["at", "value"]), 0, one_per="at"
        )
    assert (
        max_task_rows(number_rows_spy.call_args.args[0].withColumn("seq", lit(1))) < 300
    )
    assert collect_column(blocks_df, "value", "seq") == list(range(0, 9000, 3))


def test_oversized_series_is_split_regardless_of_row_share(spark, configure):
    configure("spark.hazecast.rowsPerTask", 300)
    configure("spark.hazecast.minHotRows", 200)
    df = spark.range(700_000).selectExpr("greatest(id - 399, 0) AS key", "id AS value")
    with patch(
        "hazecast.operators.series.deal_by_key", lambda blocks_df, *_: blocks_df
    ):
        longest_series_df = build_series_blocks(
            df, KEYS, ascending(["value"]), 0
        ).filter("key = 0")
    assert (
        collect_column(longest_series_df.groupBy(BLOCK).count(), "count") == [100] * 4
    )


def test_partition_count_accounts_for_overlap_rows(spark, configure):
    configure("spark.hazecast.rowsPerTask", 300)
    configure("spark.hazecast.minHotRows", 200)
    df = spark.range(9000).selectExpr("id div 9000 AS key", "id AS value")
    blocks_df = build_series_blocks(df, KEYS, ascending(["value"]), 25)
    assert blocks_df.count() / blocks_df.rdd.getNumPartitions() <= 300
