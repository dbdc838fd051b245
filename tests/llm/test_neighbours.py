"""Test nearest-neighbour search against a brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazecast.llm import neighbours, queries
from hazecast.llm.neighbours import Quantizer, build_index, search
from hazecast.sources.tables import small_table
from tests.llm.corpora import collect_records, with_colliding_columns


def make_embeddings_df(spark, rows):
    records = ({"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in rows)
    return with_colliding_columns(
        small_table(spark, records, "vec_id long, embedding array<double>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall(results, vectors, k):
    """Assert that scores match the exact cosine similarities and return recall@k."""
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(similarities, -2)
    exact_scores = [similarities[row["query_id"], row["vec_id"]] for row in results]
    assert [row["score"] for row in results] == pytest.approx(exact_scores, abs=1e-14)
    true_neighbours = np.argsort(-similarities, axis=1)[:, :k]
    return np.mean(
        [row["vec_id"] in true_neighbours[row["query_id"]] for row in results]
    )


def test_search_has_high_recall_on_sample_embeddings(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    results = collect_records(
        queries.nearest_vectors(spark, corpus_dir), "query_id", "rank"
    )
    expected_keys = [
        (query_id, rank)
        for query_id in range(0, len(table), 50)
        for rank in range(1, 6)
    ]
    assert [(row["query_id"], row["rank"]) for row in results] == expected_keys
    assert recall(results, np.array(table["embedding"].to_pylist()), 5) >= 0.98


def test_blockwise_search_has_high_recall_on_uncentred_vectors(spark):
    vectors = np.random.default_rng(0).normal(3, 1, (900, 40))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    results = collect_records(
        search(build_index(df, sample_rows=50), df, 3, block_rows=300), "rank"
    )
    assert len(results) == 2700 and recall(results, vectors, 3) >= 0.99


def test_quantized_estimates_are_unbiased_with_bounded_error():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(600, 300)))
    quantizer = Quantizer({})
    codes, scale, _, error_std = quantizer.encode(vectors[100:])
    errors = (
        vectors[:100]
        @ (quantizer.decode(codes, scale, 300) - vectors[100:]).T
        / error_std
    )
    assert codes.shape == (500, 40)
    assert abs(errors.mean()) < 0.02 and 0.9 < errors.std() < 1.05
    assert (errors < -3).mean() < 0.003


def test_error_bounds_prune_most_exact_comparisons(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(3000, 64))
    index = build_index(make_embeddings_df(spark, enumerate(vectors.tolist())))
    block = index.rows.toArrow()
    comparison_counts = []
    original_cosines = neighbours._cosines

    def cosines_spy(left, right, left_indices, right_indices):
        comparison_counts.append(len(left_indices))
        return original_cosines(left, right, left_indices, right_indices)

    monkeypatch.setattr(neighbours, "_cosines", cosines_spy)
    assert list(neighbours._search_block(index.quantizer, block[:20], block, 5, 3.0))
    assert sum(comparison_counts) < 0.1 * 20 * 3000


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [1e300, 1e300]),
        (3, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
    ]
    edge_case_rows = [(None, [1.0, 0.0]), (5, [1.0, 0.0, 0.0]), valid_rows[0]]
    df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors, 10), *valid_rows, *edge_case_rows]
    )
    results = collect_records(search(build_index(df), df, 5), "query_id", "rank")
    assert len(results) == 4 * 3
    assert [(row["vec_id"], row["score"]) for row in results[:3]] == [
        (3, pytest.approx(0.5**0.5)),
        (4, pytest.approx(0.5**0.5)),
        (2, -1.0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert search(build_index(empty_df), single_row_df, 5).isEmpty()
    assert search(build_index(single_row_df), empty_df, 5).isEmpty()
