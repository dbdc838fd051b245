"""Test the level-wise tree learners against a recursive, node-by-node reference implementation."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, spark_partition_id

from hazecast.models import boosting, forest
from hazecast.models.boosting import fit_boosted
from hazecast.models.forest import fit_forest
from hazecast.models.settings import LABEL_COL, FEATURES_COL, Boosting, Forest
from hazecast.sources.scratch import truncate_lineage
from tests.rows import collect_column

RNG = np.random.default_rng(3)
FEATURES = RNG.integers(12, size=(600, 4)).astype(np.float32)
LABELS = FEATURES[:, 0] ** 2 - 5 * FEATURES[:, 1] + RNG.normal(size=600)


def examples(spark, labels=LABELS):
    columns = {
        "row_no": range(len(labels)),
        LABEL_COL: labels,
        FEATURES_COL: list(FEATURES[: len(labels)]),
    }
    df = spark.createDataFrame(pa.table(columns)).withColumn("fold", col("row_no") % 2)
    return truncate_lineage(df.repartition(3, "row_no").sortWithinPartitions("row_no"))


def collect_predictions(model, df):
    return collect_column(model.predict(df, "predicted"), "predicted", "row_no")


def compute_reference_leaf_values(sample_indices, settings, targets=LABELS, depth=0):
    """Return the leaf value for each sampled row, using an exhaustive split search at each node."""
    labels = targets[sample_indices]
    split_masks = [
        FEATURES[sample_indices, n] <= threshold
        for n in range(4)
        for threshold in range(12)
    ]
    split_masks = [
        left
        for left in split_masks
        if min(left.sum(), (~left).sum()) >= settings.min_leaf_rows
    ]
    if (
        depth == settings.max_depth
        or len(sample_indices) < settings.min_split_rows
        or not split_masks
    ):
        return dict.fromkeys(sample_indices, labels.mean())
    best_split = min(
        split_masks,
        key=lambda left: sum(labels[mask].var() * mask.sum() for mask in (left, ~left)),
    )
    left, right = (
        compute_reference_leaf_values(
            sample_indices[mask], settings, targets, depth + 1
        )
        for mask in (best_split, ~best_split)
    )
    return left | right


def test_each_tree_selects_best_splits_for_its_bootstrap_sample(spark):
    settings = Forest(n_trees=3, max_depth=7, inputs_per_split="all")
    train_df = examples(spark)
    partition_ids = np.array(
        collect_column(
            train_df.withColumn("task", spark_partition_id()), "task", "row_no"
        )
    )
    for tree_index, tree in enumerate(fit_forest(train_df, settings, 3).members):
        sample_indices = []
        for partition_id in range(3):
            row_indices = np.flatnonzero(partition_ids == partition_id)
            sample_indices += list(
                np.repeat(
                    row_indices,
                    forest.sample_bootstrap_counts(
                        settings, tree_index, partition_id, len(row_indices)
                    ),
                )
            )
        expected = compute_reference_leaf_values(np.array(sample_indices), settings)
        leaves = tree.descend(FEATURES, np.array(list(expected)), settings.max_depth)
        np.testing.assert_allclose(
            tree.value[leaves], list(expected.values()), atol=1e-4
        )


def test_bootstrap_counts_follow_poisson_with_mean_one():
    frequencies = (
        np.bincount(forest.sample_bootstrap_counts(Forest(), 0, 0, 400_000))[:5]
        / 400_000
    )
    np.testing.assert_allclose(frequencies, np.exp(-1) / [1, 1, 2, 6, 24], atol=0.003)


def test_empty_bootstrap_sample_yields_single_leaf(spark):
    settings = Forest(n_trees=12)
    train_df = examples(spark, [2.5])
    assert collect_predictions(fit_forest(train_df, settings, 3), train_df) == [2.5]


def test_training_trees_in_batches_yields_same_forest(spark, monkeypatch):
    settings = Forest(n_trees=6, max_depth=3)
    train_df = examples(spark)
    unbatched_model = fit_forest(train_df, settings, 3)
    monkeypatch.setattr(forest, "_NODES_PER_GROVE", 64)
    assert collect_predictions(
        fit_forest(train_df, settings, 3), train_df
    ) == collect_predictions(unbatched_model, train_df)
    assert len({tree.value.tobytes() for tree in unbatched_model.members}) == 6
    assert unbatched_model.importances().argsort()[-2:].tolist() == [1, 0]


def test_constant_labels_yield_no_splits_and_exact_predictions(spark):
    train_df = examples(spark, [0.441279] * 50)
    forest_model = fit_forest(train_df, Forest(n_trees=7), 3)
    assert {len(tree.value) for tree in forest_model.members} == {1}
    assert set(collect_predictions(forest_model, train_df)) == {0.441279}
    (boosted_model,) = fit_boosted(train_df, [(Boosting(n_trees=2), [0, 1])])
    assert set(collect_predictions(boosted_model, train_df)) == {0.441279}


def test_boosting_fits_each_tree_to_residuals(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", boosting._PASSES_PER_UPDATE)
    train_df = examples(spark)
    tree_settings = Forest(max_depth=3, min_leaf_rows=1, min_split_rows=2)
    (model,) = fit_boosted(
        train_df, [(Boosting(n_trees=11, learning_rate=0.3, subsample=1), [0, 1])]
    )
    expected = np.full(len(LABELS), LABELS.mean())
    for _ in range(11):
        leaf_values = compute_reference_leaf_values(
            np.arange(len(LABELS)), tree_settings, LABELS - expected
        )
        expected[list(leaf_values)] += 0.3 * np.array(list(leaf_values.values()))
    np.testing.assert_allclose(
        collect_predictions(model, train_df), expected, atol=1e-6
    )


def test_jointly_trained_boosted_models_are_independent(spark, monkeypatch):
    train_df = examples(spark)
    fit_spec = (Boosting(n_trees=2, max_depth=2), [1])
    _, joint_model, all_folds_model = fit_boosted(
        train_df, [(Boosting(n_trees=1), [0]), fit_spec, (fit_spec[0], [0, 1])]
    )
    monkeypatch.setattr(boosting, "_MOST_GATHERED_AT_ONCE", 1)
    (standalone_model,) = fit_boosted(train_df.filter("fold = 1"), [fit_spec])
    assert (
        collect_predictions(standalone_model, train_df)
        == collect_predictions(joint_model, train_df)
        != collect_predictions(all_folds_model, train_df)
    )


def test_shorter_ensemble_reuses_prefix_of_longer_and_matches_standalone_fit(spark):
    train_df = examples(spark)
    fit_spec = (Boosting(n_trees=2), [0, 1])
    short_model, long_model = fit_boosted(
        train_df, [fit_spec, (Boosting(n_trees=3), [1, 0])]
    )
    (standalone_model,) = fit_boosted(train_df, [fit_spec])
    assert (
        short_model.members[-1] is long_model.members[1]
        and short_model.settings == standalone_model.settings
    )
    assert (
        collect_predictions(short_model, train_df)
        == collect_predictions(standalone_model, train_df)
        != collect_predictions(long_model, train_df)
    )
    np.testing.assert_array_equal(
        short_model.importances(), standalone_model.importances()
    )
