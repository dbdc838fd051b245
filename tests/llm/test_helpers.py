"""Tests for Bloom filter joins and Arrow rebatching."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazecast.llm import joins
from hazecast.llm.batches import slice_batches, rebatch_by_key
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_colliding_columns


@pytest.mark.parametrize("capacity", [0, 10**6], ids=["too many keys", "screened"])
def test_bloom_filter_joins_match_regular_joins(
    spark, monkeypatch, as_if_large, capacity
):
    monkeypatch.setattr(joins, "_MAX_SCREENED_KEYS", capacity)
    df = with_colliding_columns(
        spark.range(600).selectExpr("id AS payload", "nullif(id % 300, 7) AS id")
    )
    lookup_df = spark.range(0, 400, 9).selectExpr("id", "-id AS note")
    annotated = joins.annotate(df, lookup_df, ["id"]).select("id", "payload", "note")
    assert_same_rows(
        annotated, df.join(lookup_df, "id", "left").select(*annotated.columns)
    )
    assert_same_rows(
        joins.anti_join(df, lookup_df, ["id"]), df.filter("id IS NULL OR id % 9 > 0")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, non_matches = joins.split_by_bloom_filter(
        spark.range(300_000), spark.range(100_000), ["id"]
    )
    assert non_matches.filter("id < 100000").isEmpty() and candidates.count() < 100_100


@given(st.lists(st.lists(st.booleans(), min_size=1, max_size=4), max_size=5))
def test_rebatch_by_key_keeps_each_group_in_one_batch(key_increments):
    key = 0
    batches = [
        pa.record_batch({"key": [key := key + step for step in steps]})
        for steps in key_increments
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == [
        key for batch in batches for key in batch["key"].to_pylist()
    ]
    assert all(
        previous[-1] != current[0]
        for previous, current in zip(rebatched, rebatched[1:])
    )


def test_slice_batches_limits_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["aaa", None, "bb", "c" * 50, "d"]})
    slices = [part["text"].to_pylist() for part in slice_batches([batch], limit=5)]
    assert slices == [["aaa", None, "bb"], ["c" * 50], ["d"]]
