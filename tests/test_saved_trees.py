"""Tests that large ensembles are saved, loaded and applied without redundant copies or work."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hazecast.models import trees
from hazecast.models.settings import FEATURES_COL, Forest
from hazecast.models.trees import Tree, Trees
from tests.rows import collect_column, table


def make_full_forest(n_trees: int, depth: int) -> Trees:
    """Build full binary trees that split a single feature at 0, with node indices as values."""
    tree = Tree.of_leaves(np.zeros(1))
    for n in 2 ** np.arange(depth):
        tree = tree.split(
            np.arange(n - 1, 2 * n - 1), 0, 0, np.arange(2.0 * n - 1, 4 * n - 1)
        )
    return Trees([tree] * n_trees, np.ones((n_trees, 1)), Forest(n_trees, depth))


def test_loaded_forest_is_not_retained_in_driver_memory(spark, monkeypatch, tmp_path):
    forest = make_full_forest(16, 14)
    path = str(tmp_path / "trees")
    monkeypatch.setattr(trees, "_NODES_PER_PIECE", 1 << 18)
    forest.save(spark, path)
    tracemalloc.start()
    try:
        loaded = Trees.load(spark, path, forest.settings)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        retained_bytes
        < sum(array.nbytes for tree in forest.members for array in tree) / 4
    )
    df = spark.range(2).selectExpr("id", f"array(float(id)) AS {FEATURES_COL}")
    assert collect_column(loaded.predict(df, "leaf"), "leaf", "id") == [
        2**14 - 1,
        2**15 - 2,
    ]
    np.testing.assert_equal(loaded.first(9).members, forest.members[:9])


def test_nodes_are_saved_as_binary_and_list_format_still_loads(spark, tmp_path):
    forest = make_full_forest(2, 3)
    binary_path = str(tmp_path / "packed")
    list_path = str(tmp_path / "listed")
    forest.save(spark, binary_path)
    assert {
        dict(spark.read.parquet(binary_path).dtypes)[name] for name in Tree._fields
    } == {"binary"}
    list_columns = dict(zip(Tree._fields, map(list, zip(*forest.members))))
    pq.write_table(
        pa.table({"number": [0, 1], **list_columns, "gains": list(forest.gains)}),
        list_path,
    )
    for path in (binary_path, list_path):
        loaded = list(Trees.load(spark, path, forest.settings).members)
        np.testing.assert_equal(loaded, forest.members)
        assert [array.dtype for array in loaded[0]] == [
            array.dtype for array in forest.members[0]
        ]


def test_null_feature_vector_yields_null_prediction(spark):
    forest = make_full_forest(2, 2)
    features_expr = f"if(id % 2 = 1, array(float(id - 1)), NULL) AS {FEATURES_COL}"
    for n_rows, expected in ((5, [None, 3, None, 6, None]), (1, [None])):
        df = spark.range(n_rows, numPartitions=1).selectExpr("id", features_expr)
        assert collect_column(forest.predict(df, "leaf"), "leaf", "id") == expected
