"""Test that boosting over many blocks launches few tasks and collects one aggregate per pass."""

import pickle
from unittest.mock import patch

import numpy as np
from pyspark import RDD

from hazecast.models import boosting
from hazecast.models.settings import Boosting, Forest
from hazecast.models.trees import Tree, predict_per_tree
from hazecast.sources.scratch import truncate_lineage
from tests.test_learners import (
    LABELS,
    compute_reference_leaf_values,
    examples,
    collect_predictions,
)


def test_boosting_coalesces_blocks_and_collects_one_partition_per_pass(
    spark, monkeypatch
):
    train_df = truncate_lineage(
        examples(spark).repartition(20, "row_no").sortWithinPartitions("row_no")
    )
    gather = boosting._gather
    collect = RDD.collect
    task_counts = []
    collected_partition_counts = []

    def record_partition_counts(action, counts):
        return lambda rdd: counts.append(rdd.getNumPartitions()) or action(rdd)

    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_PACK", 100)
    monkeypatch.setattr(boosting, "_MOST_ADDED_AT_ONCE", 4)
    monkeypatch.setattr(
        boosting, "_gather", record_partition_counts(gather, task_counts)
    )
    monkeypatch.setattr(
        RDD, "collect", record_partition_counts(collect, collected_partition_counts)
    )
    settings = Boosting(n_trees=1, learning_rate=1, subsample=1)
    (model,) = boosting.fit_boosted(train_df, [(settings, [0, 1])])
    assert (task_counts, collected_partition_counts) == ([6, 6, 6], [1, 1, 1])
    tree_settings = Forest(max_depth=3, min_leaf_rows=1, min_split_rows=2)
    leaf_values = compute_reference_leaf_values(np.arange(len(LABELS)), tree_settings)
    expected = [leaf_values[row_index] for row_index in range(len(LABELS))]
    np.testing.assert_allclose(
        collect_predictions(model, train_df), expected, atol=1e-6
    )


def test_block_leaf_assignment_matches_traversal_for_shallow_and_deep_trees():
    rng = np.random.default_rng(5)
    bins = rng.integers(256, size=(500, 4), dtype=np.uint8)
    tree = Tree.of_leaves(np.zeros(1))
    block = boosting._Block(bins.T.copy(), np.zeros(500))
    for depth in range(1, 9):
        n = 2 ** (depth - 1)
        splits = rng.integers(4, size=n), rng.integers(255, size=n)
        tree = tree.split(np.arange(n - 1, 2 * n - 1), *splits, np.zeros(2 * n))
        expected = tree.descend(bins, np.arange(500), depth)
        np.testing.assert_array_equal(block.reached(tree, depth), expected)


def test_blocks_are_cached_deserialized_with_disk_spill(spark):
    with patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        boosting.fit_boosted(
            examples(spark), [(Boosting(n_trees=1, max_depth=1), [0, 1])]
        )
    storage_levels = [call.args[1] for call in persist_spy.call_args_list]
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


def test_subsampling_shares_one_random_draw_across_fold_sizes():
    settings = Boosting()
    root = Tree.of_leaves(np.zeros(1))
    blocks = {
        n: boosting._Block(np.zeros((1, n), np.uint8), np.arange(n))
        for n in (40, 90, 70)
    }
    requests = dict.fromkeys(
        blocks, boosting._HistogramRequest(settings, [], 6, root, 0, np.zeros(1, int))
    )
    with patch.object(np.random, "default_rng", wraps=np.random.default_rng) as rng_spy:
        histograms_by_size = boosting._compute_block_histograms(requests, 2, blocks)
    assert rng_spy.call_count == 1
    for n_rows, histograms in histograms_by_size.items():
        uniform_draws = np.random.default_rng([settings.seed, 6, 2]).random(n_rows)
        sample_indices = np.flatnonzero(uniform_draws < settings.subsample)
        assert histograms[0, 0, 0] == complex(len(sample_indices), sample_indices.sum())


def test_small_trees_predict_without_per_row_traversal():
    edge_values = np.array([np.nan, -np.inf, np.inf, -1.5, 0, 0.1, 2], np.float32)
    features = np.random.default_rng(2).choice(edge_values, (2000, 3))
    tree = Tree.of_leaves(np.zeros(1)).split([0], [0], [0.1], np.array([1.0, 2.0]))
    tree = tree.split([1, 2], [1, 2], [-np.inf, np.inf], np.arange(3.0, 7.0))
    tree = tree.split([4, 5], [2, 1], [np.nan, -1.5], np.arange(7.0, 11.0))
    expected = tree.value[tree.descend(features, np.arange(2000), 3)]
    with patch.object(Tree, "descend", side_effect=AssertionError):
        (predictions,) = predict_per_tree([tree], features, 3)
    np.testing.assert_array_equal(predictions, expected)


def test_histogram_serialization_is_compact_and_lossless():
    rng = np.random.default_rng(4)
    root = Tree.of_leaves(np.zeros(1))
    requests = {
        0: boosting._HistogramRequest(
            Boosting(subsample=1), [], 0, root, 0, np.zeros(1, int)
        )
    }
    for n_rows, max_bytes_per_cell in ((0, 10), (255, 10), (256, 11), (65_536, 13)):
        blocks = {
            0: boosting._Block(np.ones((8, n_rows), np.uint8), rng.normal(size=n_rows))
        }
        payload = list(
            boosting._compute_pack_histograms(requests, 0, iter([(0, blocks)]))
        )
        assert len(pickle.dumps(payload)) < 8 * 128 * max_bytes_per_cell
        expected = boosting._compute_block_histograms(requests, 0, blocks)
        np.testing.assert_equal(boosting._sum_histograms_in_order(payload), expected)
