"""Tests that hot keys are detected and distributed across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from hazecast.operators.alignment import align_pollutants
from hazecast.operators.components import find_component_roots
from hazecast.operators.ordering import (
    ascending,
    descending,
    find_nth_timestamp,
    number_rows,
)
from hazecast.operators.series import (
    BLOCK,
    block_window,
    first_rows,
    number_series,
    drop_overlap_rows,
    build_series_blocks,
)
from hazecast.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    find_hot_keys,
    skew_aware_join,
    join_small_table,
)
from hazecast.sources.tables import small_table
from tests.comparison import assert_same_rows
from tests.plan_checks import get_query_plan
from tests.rows import collect_column, timestamp_at_hour, make_reading, table

N_ROWS = 9000


@pytest.fixture
def skewed(spark, as_if_large, configure):
    """Key 0 holds a third of the rows, most of them identical. Some keys and values are null."""
    configure(MIN_HOT_ROWS_SETTING, 200)
    return spark.range(0, N_ROWS, 1, 16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN 1 + id % 97 END AS key",
        "CASE WHEN id % 3 = 0 AND id % 30 != 0 THEN 5 WHEN id % 11 != 0 THEN id % 700 END AS value",
    )


def max_partition_share(df) -> float:
    sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_detects_only_the_hot_key(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_column(
        skewed.filter(hot_keys.matches).select("key").distinct(), "key"
    ) == [0]
    assert not find_hot_keys(skewed.filter("key > 0"), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(120).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS payload"
    )
    assert_same_rows(
        skew_aware_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(100).selectExpr("id AS key", "id AS payload")
    assert max_partition_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert max_partition_share(skew_aware_join(skewed, lookup_df, ["key"])) < 1 / 4


def test_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        skew_aware_join(skewed, spark.range(3).selectExpr("int(id) AS key"), ["key"])


def test_broadcasts_only_small_tables(spark, skewed):
    small_df, large_df = (spark.range(n).toDF("key") for n in (100, 50_000))
    assert "BroadcastHashJoin" in get_query_plan(
        join_small_table(skewed, small_df, ["key"])
    )
    assert "BroadcastHashJoin" not in get_query_plan(
        join_small_table(skewed, large_df, ["key"])
    )


def test_numbers_rows_in_order_without_partition_skew(skewed):
    order = ascending(["key", "value"])
    numbered_df, total = number_rows(skewed, order, "n")
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    assert_same_rows(numbered_df, skewed.withColumn("n", row_number))
    assert total == N_ROWS
    assert max_partition_share(numbered_df) < 1 / 5


def test_numbers_only_rows_matching_condition(spark, as_if_large):
    condition = expr("nullif(id % 3, 1) = 0")
    numbered_df, total = number_rows(
        spark.range(30), descending(["id"]), "n", condition
    )
    assert total == 10
    assert collect_column(numbered_df, "n", "id") == [
        10 - i // 3 if i % 3 == 0 else None for i in range(30)
    ]


def test_block_windows_match_full_series_windows(skewed):
    order = ascending(["value"])
    blocks_df = build_series_blocks(skewed, ["key"], order, history=9)
    assert (
        max(collect_column(blocks_df.groupBy("key", BLOCK).count(), "count")) <= 200 + 9
    )

    series_window = Window.partitionBy("key").orderBy(*order)
    expected_df = skewed.dropna(subset="key").select(
        "*",
        F.row_number().over(series_window).cast("long").alias("seq"),
        F.sum("value").over(series_window.rowsBetween(-9, 0)).alias("total"),
    )
    rolling_sum = F.sum("value").over(block_window(["key"]).rowsBetween(-9, 0))
    assert_same_rows(
        drop_overlap_rows(blocks_df.withColumn("total", rolling_sum)), expected_df
    )


def test_series_length_matches_row_count_per_key(skewed):
    numbered_df = number_series(skewed, ["key"], ascending(["value"]))
    lengths = dict(numbered_df.select("key", "series_length").distinct().collect())
    assert lengths == Counter(
        key for key in collect_column(skewed, "key") if key is not None
    )


@pytest.mark.parametrize("n", [2, 2900])
def test_first_rows_returns_top_n_per_series(skewed, n):
    order = descending(["value"])
    rank = F.row_number().over(Window.partitionBy("key").orderBy(*order)).cast("long")
    expected_df = (
        skewed.dropna(subset="key").withColumn("seq", rank).filter(col("seq") <= n)
    )
    assert_same_rows(first_rows(skewed, ["key"], order, n), expected_df)


def test_find_nth_timestamp_has_subsecond_precision(spark):
    timestamps = [
        timestamp_at_hour(-30),
        *[timestamp_at_hour(2)] * 3,
        timestamp_at_hour(2 + 1e-4),
        timestamp_at_hour(2 + 2e-4),
        timestamp_at_hour(3),
        timestamp_at_hour(99),
    ]
    df = small_table(
        spark, ({"at": ts} for ts in reversed(timestamps)), "at timestamp_ntz"
    )
    assert [find_nth_timestamp(df, "at", n) for n in (1, 4, 5, 6, 8, 9)] == [
        *(timestamps[n - 1] for n in (1, 4, 5, 6, 8)),
        None,
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = list(range(500))
    random.Random(3).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:490]
    cycle = nodes[490:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges_df = small_table(
        spark, ({"a": a, "b": b} for a, b in edges * 2), "a int, b int"
    )
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert sorted(find_component_roots(edges_df).collect()) == sorted(expected)


def test_high_fanout_alignment_is_distributed_across_partitions(spark):
    pollutants = ("pm2_5", "pm10", "no2", "o3")
    records = [
        make_reading(pollutant, float(value))
        for pollutant in pollutants
        for value in range(50)
    ]
    aligned_df = align_pollutants(table(spark, "readings", records))
    assert max_partition_share(aligned_df) < 1 / 4
    combination_id = "bigint(((pm2_5 * 50 + pm10) * 50 + no2) * 50 + o3)"
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(id))")
    expected = spark.range(50**4).selectExpr(*checksum_exprs).first()
    assert (
        aligned_df.selectExpr(f"{combination_id} AS id")
        .selectExpr(*checksum_exprs)
        .first()
        == expected
    )
