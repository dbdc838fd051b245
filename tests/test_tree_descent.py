"""Tests that tree traversal reads a column-major batch without copying it."""

import tracemalloc

import numpy as np

from hazecast.models.trees import Tree


def test_traversal_does_not_copy_column_major_input():
    features = np.asfortranarray(
        np.random.default_rng(1).random((5000, 200), np.float32)
    )
    features[::7, 150] = np.nan
    tree = Tree.of_leaves(np.zeros(1)).split([0], [150], [0.5], np.zeros(2))
    tree = tree.split([2], [199], [0.25], np.zeros(2))
    row_indices = np.arange(0, 5000, 2)
    tracemalloc.start()
    leaves = tree.descend(features, row_indices, 3)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = np.where(
        features[row_indices, 150] > 0.5, 3 + (features[row_indices, 199] > 0.25), 1
    )
    np.testing.assert_array_equal(leaves, expected)
    assert peak_bytes < features.nbytes / 10
