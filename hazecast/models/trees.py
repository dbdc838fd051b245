"""Array-backed regression trees: split selection, prediction and persistence."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_set,
    count,
    length,
    pmod,
    posexplode,
    size,
    sort_array,
    std,
    xxhash64,
)

from hazecast.executors import ship_library
from hazecast.models.settings import LABEL_COL, FEATURES_COL, Forest, Settings

# Approximate sample size used to compute each feature's quantile bins.
_QUANTILE_ROWS = 10_000
# Gains below this fraction of the label variance are rounding noise.
_MIN_GAIN = 1e-10
# Deep forests exceed Spark's message size limit, so trees are sent in chunks (18 bytes per node).
_NODES_PER_PIECE = 1_000_000
# Up to this node count, scanning every split is faster than traversing the tree.
_MAX_SCAN_NODES = 31


class Tree(NamedTuple):
    """Tree nodes in level order. The right child is at ``left + 1``; a leaf points to itself."""

    input: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, values: np.ndarray, first: int = 0) -> "Tree":
        """Create unconnected leaves with node ids starting at ``first``."""
        n = len(values)
        node_ids = np.arange(first, first + n, dtype=np.int32)
        return cls(
            np.zeros(n, np.int16), np.full(n, np.inf, np.float32), node_ids, values
        )

    def split(self, nodes, feature_ids, thresholds, child_values: np.ndarray) -> "Tree":
        """Return a new tree with two child leaves appended for each of ``nodes``."""
        children = Tree.of_leaves(child_values, len(self.left))
        tree = Tree(*map(np.concatenate, zip(self, children)))
        tree.input[nodes], tree.threshold[nodes] = feature_ids, thresholds
        tree.left[nodes] = children.left[::2]
        return tree

    def on_inputs(self, edges: np.ndarray) -> "Tree":
        """Return a tree with bin-index thresholds replaced by the bins' upper ``edges``."""
        is_split = np.isfinite(self.threshold)
        threshold = self.threshold.copy()
        threshold[is_split] = edges[
            self.input[is_split], threshold[is_split].astype(int)
        ]
        return self._replace(threshold=threshold)

    def descend(
        self, features: np.ndarray, row_indices: np.ndarray, n_levels: int
    ) -> np.ndarray:
        """Traverse ``n_levels`` levels and return the node reached by each selected row.

        Rows at the same node test the same feature, so ``features`` is read in column-major order.
        A matrix that is already column-major is not copied.
        """
        flat = features.ravel("F")
        nodes = np.zeros(len(row_indices), np.intp)
        offsets = self.input.astype(np.intp) * len(features)
        left = self.left.astype(np.intp)
        for _ in range(n_levels):
            # Indices are always in bounds; "wrap" is used only because it is the fastest mode.
            indices = offsets.take(nodes, mode="wrap")
            indices += row_indices
            goes_right = flat.take(indices, mode="wrap") > self.threshold.take(
                nodes, mode="wrap"
            )
            nodes = left.take(nodes, mode="wrap")
            nodes += goes_right
        return nodes

    def sweep(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf id, given ``columns`` of shape (n_features, n_rows).

        Every split is evaluated on all rows, which is faster than traversal for small trees.
        The tree must have fewer than 256 nodes.
        """
        nodes = np.zeros(columns.shape[1], np.uint8)
        for node in np.flatnonzero(self.left != np.arange(len(self.left))).tolist():
            goes_right = columns[self.input[node]] > columns.dtype.type(
                self.threshold[node]
            )
            step = goes_right.view(np.uint8) + (int(self.left[node]) - node)
            nodes += step * (nodes == node).view(np.uint8)
        return nodes


# Arrays are stored as bytes: Parquet lists would encode a forest's millions of nodes one by one.
_STORAGE_DTYPES = dict(zip(Tree._fields, map(np.dtype, ("<i2", "<f4", "<i4", "<f8"))))


class Splits(NamedTuple):
    """The best split for each node index in ``places``.

    ``candidate`` is the chosen candidate feature, ``upto`` the last bin of the left child and
    ``gain`` the squared error reduction. ``sizes`` and ``means`` interleave the left and right
    children.
    """

    places: np.ndarray
    candidate: np.ndarray
    upto: np.ndarray
    gain: np.ndarray
    sizes: np.ndarray
    means: np.ndarray


def find_best_splits(
    n_left: np.ndarray, sum_left: np.ndarray, min_leaf: int, min_split: int
) -> Splits:
    """Find the splits that minimise squared error, given cumulative histograms.

    ``n_left`` and ``sum_left`` have shape (n_nodes, n_bins, n_candidates).
    """
    n_candidates = n_left.shape[2]
    n_left, sum_left = (total.reshape(len(total), -1) for total in (n_left, sum_left))
    n_all = np.maximum(n_left[:, -1:], 1)
    sum_all = sum_left[:, -1:]
    n_right = n_all - n_left
    gains = _compute_gains_per_row(n_left, n_right, sum_left, sum_all / n_all, min_leaf)
    gain = gains.max(axis=1) * n_all[:, 0]
    nodes = np.flatnonzero((gain > _MIN_GAIN) & (n_all[:, 0] >= min_split))
    best_idx = nodes, gains.argmax(axis=1)[nodes]
    sizes = np.column_stack([n_left[best_idx], n_right[best_idx]]).ravel()
    sums = np.column_stack(
        [sum_left[best_idx], sum_all[nodes, 0] - sum_left[best_idx]]
    ).ravel()
    split_bin, candidate = np.divmod(best_idx[1], n_candidates)
    return Splits(nodes, candidate, split_bin, gain[nodes], sizes, sums / sizes)


def find_best_sparse_splits(
    cells: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    shape: tuple[int, int, int],
    min_leaf: int,
    min_split: int,
) -> Splits:
    """Find the best splits from a sparse histogram; see ``find_best_splits``.

    ``cells`` holds the sorted flat indices of the non-empty (node, candidate, bin) entries.
    A single cumulative sum spans all nodes, so ``sums`` should be centred per node.
    """
    n_nodes, n_candidates, n_bins = shape
    bounds = cells.searchsorted(np.arange(n_nodes * n_candidates + 1) * n_bins)
    prefix_counts, prefix_sums = (
        np.append(0, values).cumsum() for values in (counts, sums)
    )
    n_left, sum_left = (
        total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds))
        for total in (prefix_counts, prefix_sums)
    )
    n_all = np.diff(prefix_counts[bounds])
    sum_all = np.diff(prefix_sums[bounds])
    n_right = np.repeat(n_all, np.diff(bounds)) - n_left
    means = np.repeat(sum_all / np.maximum(n_all, 1), np.diff(bounds))
    gains = _compute_gains_per_row(n_left, n_right, sum_left, means, min_leaf)

    node_bounds = bounds[::n_candidates]
    node_sizes = n_all[::n_candidates]
    # The appended zero handles a root node with an empty bootstrap sample.
    max_gains = np.maximum.reduceat(np.append(gains, 0), node_bounds[:-1])
    nodes = np.flatnonzero(
        (max_gains * node_sizes > _MIN_GAIN) & (node_sizes >= min_split)
    )
    max_indices = np.flatnonzero(gains == np.repeat(max_gains, np.diff(node_bounds)))
    best_idx = max_indices[max_indices.searchsorted(node_bounds[nodes])]
    group, split_bin = np.divmod(cells[best_idx], n_bins)
    sizes = np.column_stack([n_left[best_idx], n_right[best_idx]]).ravel()
    child_sums = np.column_stack(
        [sum_left[best_idx], sum_all[group] - sum_left[best_idx]]
    ).ravel()
    gain = (max_gains * node_sizes)[nodes]
    return Splits(
        nodes, group % n_candidates, split_bin, gain, sizes, child_sums / sizes
    )


def _compute_gains_per_row(
    n_left, n_right, sum_left, mean, min_leaf: int
) -> np.ndarray:
    """Return each split's squared error reduction per node row, or 0 if a child is too small."""
    gains = (sum_left - n_left * mean) ** 2 / np.maximum(n_left * n_right, 1)
    gains *= np.minimum(n_left, n_right) >= min_leaf
    return gains


class Scales(NamedTuple):
    """Label statistics and per-feature bin ``edges``, computed at the start of training."""

    n_rows: int
    mean: float
    spread: float
    lowest: float
    highest: float
    edges: np.ndarray

    @classmethod
    def measure(cls, df: DataFrame, n_bins: int) -> "Scales":
        """Compute label statistics and bin edges.

        Edges are quantiles of each feature's distinct values. The last bin has no upper edge.
        """
        # Casting to float hides rounding differences caused by the merge order of partial sums.
        moments = avg(LABEL_COL).cast("float"), std(LABEL_COL).cast("float")
        label_stats = df.agg(count("*"), *moments, F.min(LABEL_COL), F.max(LABEL_COL))
        n_rows, mean, stddev, *bounds = label_stats.first()
        quantile = f"values[size(values) * k DIV {n_bins}]"
        edges_df = (
            df.filter(pmod(xxhash64("row_no"), n_rows) < _QUANTILE_ROWS)
            .select(posexplode(FEATURES_COL).alias("input", "value"))
            .groupBy("input")
            .agg(sort_array(collect_set("value")).alias("values"))
            .selectExpr(
                "input", f"transform(sequence(1, {n_bins - 1}), k -> {quantile})"
            )
        )
        edges = np.array([row[1] for row in sorted(edges_df.collect())], np.float32)
        return cls(n_rows, float(np.clip(mean, *bounds)), stddev or 1.0, *bounds, edges)

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value in a feature matrix."""
        columns = [
            edges.searchsorted(column) for edges, column in zip(self.edges, features.T)
        ]
        return np.stack(columns, axis=1, dtype=np.uint8, casting="unsafe")


class _BroadcastTrees(Sequence[Tree]):
    """A sequence of trees broadcast in chunks, which each process loads lazily on access."""

    def __init__(self, spark: SparkSession, chunks: Iterable[list[Tree]]):
        ship_library(spark)
        self._places = []
        for chunk in chunks:
            broadcast = spark.sparkContext.broadcast(chunk)
            self._places += [(broadcast, offset) for offset in range(len(chunk))]

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, index: int | slice) -> Tree | list[Tree]:
        if isinstance(index, slice):
            return [
                broadcast.value[offset] for broadcast, offset in self._places[index]
            ]
        broadcast, offset = self._places[index]
        return broadcast.value[offset]


@dataclass(frozen=True, eq=False)
class Trees:
    """A fitted tree ensemble. Predictions are averaged for a forest and summed for boosting.

    ``gains`` holds the squared error reduction per tree and feature.
    """

    members: Sequence[Tree]
    gains: np.ndarray
    settings: Settings

    @classmethod
    def load(cls, spark: SparkSession, path: str, settings: Settings) -> "Trees":
        """Load a saved ensemble, broadcasting each chunk instead of keeping it in memory."""
        df, gains = spark.read.parquet(path), []

        def read_chunk(chunk: tuple[int, ...]) -> list[Tree]:
            chunk_df = df.filter(col("number").between(chunk[0], chunk[-1]))
            table = chunk_df.toArrow().sort_by("number")
            gains.extend(column_to_arrays(table, "gains"))
            return list(
                map(Tree, *(_decode_node_field(table, name) for name in Tree._fields))
            )

        is_packed = dict(df.dtypes)["input"] == "binary"
        n_nodes = (
            length("input") / _STORAGE_DTYPES["input"].itemsize
            if is_packed
            else size("input")
        )
        chunks = _plan_broadcast_chunks(
            *df.agg(count("*"), F.max(n_nodes).cast("int")).first()
        )
        members = _BroadcastTrees(spark, map(read_chunk, chunks))
        pa.default_memory_pool().release_unused()
        return cls(members, np.stack(gains), settings)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one Parquet row per tree, with each of its arrays as little-endian bytes."""
        for chunk in self._numbers_by_piece:
            columns = {
                name: [
                    getattr(self.members[n], name).astype(dtype).tobytes()
                    for n in chunk
                ]
                for name, dtype in _STORAGE_DTYPES.items()
            }
            table = pa.table(
                {"number": chunk, **columns, "gains": [self.gains[n] for n in chunk]}
            )
            mode = "append" if chunk[0] else "errorifexists"
            spark.createDataFrame(table).coalesce(1).write.parquet(path, mode)

    def first(self, n_trees: int) -> "Trees":
        """Return an ensemble of the first ``n_trees`` trees."""
        settings = replace(self.settings, n_trees=n_trees)
        return Trees(self.members[:n_trees], self.gains[:n_trees], settings)

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add the prediction for each row's feature vector as column ``output``."""
        return df.withColumn(output, self.staged([len(self.members)])[0])

    def staged(self, sizes: Sequence[int]) -> Column:
        """Return an array of predictions from the first n trees, for each n in ascending ``sizes``.

        Null feature vectors are not scored and yield null.
        """
        members = self._shared_members
        depth = self.settings.max_depth
        is_averaged = isinstance(self.settings, Forest)

        @arrow_udf("array<double>")
        def tree_predictions(vectors: pa.Array) -> pa.Array:
            if vectors.null_count == len(vectors):
                return pa.nulls(len(vectors), pa.list_(pa.float64()))
            features = vectors_to_matrix(vectors.drop_null())
            stages = []
            for n, value in enumerate(predict_per_tree(members, features, depth), 1):
                if n == 1:
                    total = value
                else:
                    # A running mean keeps the mean of equal values exact.
                    total = total + ((value - total) / n if is_averaged else value)
                if n in sizes:
                    stages.append(total)
            valid_counts = np.append(
                0, vectors.is_valid().to_numpy(zero_copy_only=False)
            ).cumsum()
            offsets = pa.array(valid_counts * len(stages), pa.int32())
            values = np.transpose(stages)
            return pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=vectors.is_null()
            )

        return tree_predictions(FEATURES_COL)

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total gain, or zeros if the total is zero."""
        return self.gains.sum(axis=0) / (self.gains.sum() or 1)

    @property
    def _numbers_by_piece(self) -> list[tuple[int, ...]]:
        return _plan_broadcast_chunks(
            len(self.members), max(len(tree.left) for tree in self.members)
        )

    @cached_property
    def _shared_members(self) -> _BroadcastTrees:
        """The trees, broadcast once and reused. Their size is bounded by the settings."""
        if isinstance(self.members, _BroadcastTrees):
            return self.members
        chunks = ([self.members[n] for n in chunk] for chunk in self._numbers_by_piece)
        return _BroadcastTrees(SparkSession.active(), chunks)


def predict_per_tree(
    trees: Iterable[Tree], features: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions for the rows of ``features``."""
    row_indices = np.arange(len(features))
    columns = np.ascontiguousarray(features.T)
    for tree in trees:
        if len(tree.left) <= _MAX_SCAN_NODES:
            yield tree.value.take(tree.sweep(columns))
        else:
            yield tree.value.take(tree.descend(columns.T, row_indices, depth))


def _plan_broadcast_chunks(n_trees: int, max_nodes: int) -> list[tuple[int, ...]]:
    """Group tree indices into broadcast chunks."""
    return list(batched(range(n_trees), max(_NODES_PER_PIECE // max_nodes, 1)))


def _decode_node_field(table: pa.Table, name: str) -> list[np.ndarray]:
    """Decode one field of the saved trees. Earlier releases stored lists instead of bytes."""
    if pa.types.is_list(table[name].type):
        return column_to_arrays(table, name)
    return [
        np.frombuffer(entry.as_buffer(), _STORAGE_DTYPES[name]).copy()
        for entry in table[name]
    ]


def vectors_to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def column_to_arrays(table: pa.Table, name: str) -> list[np.ndarray]:
    """Convert an Arrow list column to one NumPy array per row."""
    return [np.array(entry.values) for entry in table[name]]
