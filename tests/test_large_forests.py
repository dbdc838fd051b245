"""Test that forests with many blocks and nodes train, save and predict in bounded chunks."""

from unittest.mock import patch

import numpy as np
from pyspark import RDD

from hazecast.models import forest, trees
from hazecast.models.forest import fit_forest
from hazecast.models.settings import Forest
from tests.test_learners import examples, collect_predictions


def test_coalescing_blocks_preserves_bootstrap_samples(spark, monkeypatch):
    settings = Forest(n_trees=2, max_depth=3)
    train_df = examples(spark)
    baseline_model = fit_forest(train_df, settings, 3)
    monkeypatch.setattr(forest, "_FEWEST_PACKS", 2)
    with patch.object(
        RDD, "collect", autospec=True, side_effect=RDD.collect
    ) as collect_spy:
        coalesced_model = fit_forest(train_df, settings, 3)
    assert (
        max(call.args[0].getNumPartitions() for call in collect_spy.call_args_list) == 2
    )
    np.testing.assert_allclose(
        collect_predictions(coalesced_model, train_df),
        collect_predictions(baseline_model, train_df),
        atol=1e-4,
    )


def test_trees_are_saved_and_loaded_in_chunks(spark, monkeypatch, tmp_path):
    settings = Forest(n_trees=5, max_depth=2)
    train_df = examples(spark)
    model = fit_forest(train_df, settings, 3)
    path = str(tmp_path / "trees")
    expected = collect_predictions(model, train_df)
    monkeypatch.setattr(trees, "_NODES_PER_PIECE", 14)
    with patch.object(
        spark, "createDataFrame", wraps=spark.createDataFrame
    ) as create_df_spy:
        model.save(spark, path)
    assert [len(call.args[0]) for call in create_df_spy.call_args_list] == [2, 2, 1]
    loaded_model = trees.Trees.load(spark, path, settings)
    assert collect_predictions(loaded_model, train_df) == expected
    np.testing.assert_array_equal(loaded_model.gains, model.gains)


def test_route_lookup_matches_threshold_traversal():
    rng = np.random.default_rng(7)
    bins = rng.integers(256, size=(4000, 5), dtype=np.uint8)
    tree = trees.Tree.of_leaves([0.0])
    row_indices = np.arange(0, 4000, 2)
    leaves = np.zeros(1, int)
    for level in range(12):
        assigned_nodes = forest._Routes.of(tree).follow(bins, row_indices * 5, level)
        np.testing.assert_array_equal(
            assigned_nodes, tree.descend(bins, row_indices, level)
        )
        nodes = leaves[: len(leaves) * 3 // 4 + 1]
        first_child = len(tree.left)
        splits = rng.integers(5, size=len(nodes)), rng.choice(
            [0, 90, 170, 254], len(nodes)
        )
        tree = tree.split(nodes, *splits, np.zeros(2 * len(nodes)))
        leaves = np.arange(first_child, len(tree.left))


def test_bootstrap_counts_preserve_poisson_tail():
    uniform_draws = np.random.default_rng([42, 1, 3, 5]).random(400_000, np.float32)
    counts = forest.sample_bootstrap_counts(Forest(), 3, 5, len(uniform_draws))
    np.testing.assert_array_equal(
        counts, (uniform_draws >= forest._POISSON_CDF).sum(axis=0)
    )
    assert counts.max() >= 7


def test_jointly_trained_forests_match_standalone_fits(spark):
    candidates = [Forest(n_trees=3, max_depth=1), Forest(n_trees=2, max_depth=3)]
    train_df = examples(spark)
    for settings, model in zip(
        candidates, forest.fit_forests(train_df, candidates, 3), strict=True
    ):
        standalone_model = fit_forest(train_df, settings, 3)
        assert model.settings == settings and len(model.members) == settings.n_trees
        np.testing.assert_equal(
            (model.members, model.gains),
            (standalone_model.members, standalone_model.gains),
        )


def test_chunked_histograms_for_wide_levels_are_bitwise_identical(monkeypatch):
    rng = np.random.default_rng(9)
    sizes = (900, 1, 1300)
    blocks = [
        (rng.integers(32, size=(9, n), dtype=np.uint8), rng.random(n)) for n in sizes
    ]
    indexed_blocks = list(enumerate(blocks))
    scales = trees.Scales(2201, 0.5, 0.3, 0, 1, np.zeros((9, 31)))
    builder = forest._LevelBuilder(Forest(), scales)
    root = trees.Tree.of_leaves(np.array([0.5]))
    state = forest._Growth(root, np.zeros(1, np.int32), np.zeros(9))
    for level in range(9):
        expected = builder.histogram(0, state, level, indexed_blocks)
        with monkeypatch.context() as scoped_patch, patch.object(
            np, "zeros", wraps=np.zeros
        ) as zeros_spy:
            scoped_patch.setattr(forest, "_CELLS_AT_ONCE", 300)
            assert builder.histogram(0, state, level, indexed_blocks) == expected
        assert max(call.args[0] for call in zeros_spy.call_args_list) <= 300
        state = state.after(builder.split(0, state, level, [expected]))
    assert len(state.open_nodes) > 20
