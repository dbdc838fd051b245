"""Test random sharding for exact shard sizes, uniformity and plans without Python operators."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazecast.llm import queries
from hazecast.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_records,
    with_colliding_columns,
)
from tests.plan_checks import assert_scalable_plan, get_query_plan


def assert_evenly_filled(rows, n_shards):
    assignments = sorted((row["slot"], row["shard"]) for row in rows)
    assert assignments == [divmod(position, n_shards) for position in range(len(rows))]


@pytest.mark.parametrize("unit", [10, 10**10])
def test_communication_matrix_has_exact_marginals_and_hypergeometric_cells(unit):
    source_sizes = np.array([1, 0, 3, 2]) * unit
    shard_sizes = [2 * unit] * 3
    rng = np.random.default_rng(0)
    samples = np.array(
        [
            sample_communication_matrix(source_sizes, shard_sizes, rng)
            for _ in range(1500)
        ]
    )
    assert (samples.sum(axis=2) == source_sizes).all() and (
        samples.sum(axis=1) == shard_sizes
    ).all()
    variance = 3 * unit * (1 / 3) * (2 / 3) * (3 * unit / (6 * unit - 1))
    z_scores = (samples[:, 2, 1] - unit) / variance**0.5
    assert abs(z_scores.mean()) < 0.1 and z_scores.std() == pytest.approx(1, abs=0.06)


def test_shards_sample_corpus_evenly_with_scalable_plan(spark, corpus_dir, documents):
    sharded_df = queries.shuffled_shards(spark, corpus_dir)
    assert_scalable_plan(sharded_df)
    assert "RDD" not in get_query_plan(sharded_df)
    rows = collect_records(sharded_df, "doc_id")
    assert_evenly_filled(rows, 40)
    encoded_texts = [text.encode() for text in documents["text"].to_pylist()]
    actual = [
        (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) for row in rows
    ]
    assert actual == [
        (len(text) + 16, zlib.crc32(text), "rows", None) for text in encoded_texts
    ]


def test_shuffle_is_uniform_and_deterministic_for_a_given_seed(spark, as_if_large):
    df = spark.range(20_003)
    sharded_df = shuffle_into_shards(df, 7)
    assert_same_rows(shuffle_into_shards(df.repartition(5), 7), sharded_df)
    rows, reseeded_rows = (
        collect_records(s, "id")
        for s in (sharded_df, shuffle_into_shards(df, 7, seed=1))
    )
    assert_evenly_filled(rows, 7)
    same_shard_fraction = np.mean(
        [a["shard"] == b["shard"] for a, b in zip(rows, reseeded_rows)]
    )
    assert same_shard_fraction == pytest.approx(1 / 7, abs=0.01)
    histogram = Counter(
        (row["id"] // 4001, row["shard"], row["slot"] // 572) for row in rows
    )
    counts = np.array(list(histogram.values()))
    assert len(counts) == 175 and 0.6 < counts.var() / counts.mean() < 1.3


def test_assigns_a_slot_to_every_edge_case_row(spark):
    docs_df = with_colliding_columns(
        make_corpus(spark, EDGE_CASE_TEXTS * 2, [None, 1] * 11)
    )
    for n_shards in (1, 40):
        sharded_df = shuffle_into_shards(docs_df, n_shards)
        assert_evenly_filled(collect_records(sharded_df, "slot"), n_shards)
        assert_same_rows(
            sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot")
        )
    assert (
        shuffle_into_shards(
            docs_df.selectExpr("doc_id", "map(1, 2) AS tags"), 3
        ).count()
        == 22
    )
    assert shuffle_into_shards(docs_df.limit(0), 3).isEmpty()


def test_distributes_duplicate_keys_randomly_across_shards(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "id % 2 AS parity"
    )
    sharded_df = shuffle_into_shards(df, 40, keys=["doc_id"])
    assert_same_rows(
        shuffle_into_shards(df.repartition(5), 40, keys=["doc_id"]), sharded_df
    )
    rows = collect_records(sharded_df, "slot")
    assert_evenly_filled(rows, 40)
    counts = np.bincount(
        [row["shard"] for row in rows if row["doc_id"] is None], minlength=40
    )
    # About a third of each shard's 225 rows have a null key (hypergeometric standard deviation 7).
    assert counts.sum() == 3000 and 4 < counts.std() < 10


def test_written_shards_are_sorted_by_slot(spark, tmp_path, as_if_large):
    write_shards(shuffle_into_shards(spark.range(500), 2), f"{tmp_path}/out")
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(250))
