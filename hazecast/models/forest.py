"""Distributed random forest training that grows one level of a batch of trees per Spark job.

Each task routes its rows through the current trees and aggregates them into histograms by open
(still splittable) node, candidate feature and bin. The histograms are shuffled by tree and merged,
and the best splits form the next level. A task only reads its own partition of the rows. Histograms
of deep nodes are sparse, so only non-empty cells are shuffled and searched.

At deep levels, the histograms of a small partition are larger than its rows. Each task therefore
processes many blocks, binned once, and tree batches train concurrently to keep the cluster busy.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hazecast.concurrency import map_concurrently
from hazecast.executors import spare_loaded_modules
from hazecast.models.blocks import build_packed_blocks
from hazecast.models.settings import Forest
from hazecast.models.trees import Scales, Tree, Trees, find_best_sparse_splits

# Maximum number of nodes that one job grows, and therefore broadcasts. A node takes 18 bytes.
_NODES_PER_GROVE = 1_000_000
# A binned row takes one byte per feature and eight for its label.
_ROWS_PER_PACK, _FEWEST_PACKS = 1_500_000, 4
# Number of histogram cells (16 bytes each) that fit in the CPU cache during aggregation.
_CELLS_AT_ONCE = 1 << 15

# The Poisson(1) CDF, truncated where it becomes indistinguishable from 1 in single precision.
_POISSON_CDF = np.cumsum(
    [[1 / math.e / math.factorial(n)] for n in range(10)], 0, np.float32
)
# Only about 2% of rows are sampled at least this many times.
_HIGH_DRAW_COUNT = 4

# A bitmap with one bit per (node, candidate, bin) cell, and the counts and sums of non-empty cells.
_Histogram = tuple[bytes, bytes, bytes]
# A block's ID, its bins indexed by feature and row, and its labels.
_Block = tuple[int, tuple[np.ndarray, np.ndarray]]


class _LevelSplits(NamedTuple):
    """The splits chosen for ``nodes``, their children's values, and which children are open."""

    nodes: np.ndarray
    inputs: np.ndarray
    upto: np.ndarray
    values: np.ndarray
    is_open: np.ndarray
    gains: np.ndarray


class _Growth(NamedTuple):
    """Training state: a tree with bin thresholds, its open leaves, and the gain per feature."""

    tree: Tree
    open_nodes: np.ndarray
    gains: np.ndarray

    def after(self, splits: _LevelSplits) -> "_Growth":
        tree = self.tree.split(splits.nodes, splits.inputs, splits.upto, splits.values)
        open_nodes = tree.left[len(self.tree.left) :][splits.is_open]
        return _Growth(tree, open_nodes, self.gains + splits.gains)


class _BootstrapSample(NamedTuple):
    """Sampled rows, with their open-node indices in ``places`` and ``bins`` by candidate and row.

    ``weights`` is complex, so one addition updates a cell's count (real) and sum (imaginary).
    """

    places: np.ndarray
    weights: np.ndarray
    bins: np.ndarray


class _Routes(NamedTuple):
    """A traversal table for a binned tree, where a row's next node is ``(jump[node] + bin) >> 8``.

    A bin above the threshold produces a carry into the node index, which saves a lookup and a
    comparison at each step.
    """

    input: np.ndarray
    jump: np.ndarray

    @classmethod
    def of(cls, tree: Tree) -> "_Routes":
        headroom = 255 - np.minimum(tree.threshold, 255).astype(np.intp)
        return cls(
            tree.input.astype(np.intp), (tree.left.astype(np.intp) << 8) + headroom
        )

    def by_input(self, n_rows: int) -> "_Routes":
        """Return routes for feature-major bins, with ``n_rows`` contiguous values per feature."""
        return self._replace(input=self.input * n_rows)

    def follow(
        self, bins: np.ndarray, row_offsets: np.ndarray, n_levels: int
    ) -> np.ndarray:
        """Return the node each row reaches, given its offset into the flattened ``bins``."""
        nodes = 0
        for _ in range(n_levels):
            row_bins = _take(bins, _take_with_offsets(self.input, nodes, row_offsets))
            nodes = _take_with_offsets(self.jump, nodes, row_bins)
            nodes >>= 8
        return np.broadcast_to(nodes, row_offsets.shape)


def _take(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the values at the in-bounds indices ``places``. Wrap mode is used only for speed."""
    return values.take(places, mode="wrap")


def _take_with_offsets(
    values: np.ndarray, places: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return ``values[places] + offsets``, adding in place to reduce CPU cache pressure."""
    result = _take(values, places)
    result += offsets
    return result


def fit_forest(train_df: DataFrame, settings: Forest, n_tasks: int) -> Trees:
    """Fit a random forest.

    The ``n_tasks`` partitions and their row order must be fixed, as the bootstrap depends on them.
    """
    return fit_forests(train_df, [settings], n_tasks)[0]


def fit_forests(
    train_df: DataFrame, configs: Sequence[Forest], n_tasks: int
) -> list[Trees]:
    """Like ``fit_forest``, but fit several forests that differ only in tree count and depth.

    Random sampling depends on neither, so a smaller forest consists of the top levels of a larger
    one's first trees, and each level of each tree is grown only once.
    """
    if len({config.stump for config in configs}) != 1:
        raise ValueError(
            "forests that grow together may differ only in their trees and depth"
        )
    settings = configs[0].stump
    n_trees = max(config.n_trees for config in configs)
    depths = {config.max_depth for config in configs}
    spark = train_df.sparkSession
    scales = Scales.measure(train_df, settings.max_bins)
    n_partitions = min(
        n_tasks, max(_FEWEST_PACKS, math.ceil(scales.n_rows / _ROWS_PER_PACK))
    )
    blocks = build_packed_blocks(
        train_df, lit(0), lambda _, y, x: (scales.bins(x).T.copy(), y), n_partitions
    )
    # Unlike caching, checkpointing does not tie the few partitions to the executors that made them.
    blocks.checkpoint()
    blocks.count()
    root = Tree.of_leaves(np.array([scales.mean]))
    initial_state = _Growth(root, np.zeros(1, np.int32), np.zeros(len(scales.edges)))

    def fit_batch(tree_ids: Sequence[int]) -> dict[int, list[_Growth]]:
        states, by_depth = dict.fromkeys(tree_ids, initial_state), {}
        for level in range(max(depths)):
            n_needed = max(
                config.n_trees for config in configs if config.max_depth > level
            )
            states = {i: state for i, state in states.items() if i < n_needed}
            if active := {
                i: state for i, state in states.items() if len(state.open_nodes)
            }:
                states |= _grow_level(
                    blocks, active, level, _LevelBuilder(settings, scales)
                )
            if level + 1 in depths:
                by_depth[level + 1] = list(states.values())
        return by_depth

    max_batch_size = max(
        _NODES_PER_GROVE // min(2 << max(depths), 2 * scales.n_rows), 1
    )
    concurrency = math.ceil(2 * spark.sparkContext.defaultParallelism / n_partitions)
    batches = batched(
        range(n_trees), min(max_batch_size, math.ceil(n_trees / concurrency))
    )
    results = map_concurrently(spark, fit_batch, batches, concurrency)

    def build_forest(config: Forest) -> Trees:
        states = list(chain(*(result[config.max_depth] for result in results)))[
            : config.n_trees
        ]
        trees = [state.tree.on_inputs(scales.edges) for state in states]
        return Trees(trees, np.stack([state.gains for state in states]), config)

    return [build_forest(config) for config in configs]


@dataclass(frozen=True)
class _LevelBuilder:
    """Computes one level's histograms and splits, using residuals from each node's value."""

    settings: Forest
    scales: Scales

    def candidates(self, number: int, level: int, n_nodes: int) -> np.ndarray:
        """Sample the candidate features of each open node, identically in every task."""
        rng = np.random.default_rng([self.settings.seed, 0, number, level])
        n_features = len(self.scales.edges)
        bounds = np.arange(
            n_features - self.settings.n_candidates(n_features), n_features
        )
        # Floyd's sampling without replacement.
        sampled = (rng.random((len(bounds), n_nodes)) * (bounds[:, None] + 1)).astype(
            np.intp
        )
        for i in range(1, len(bounds)):
            np.putmask(sampled[i], (sampled[:i] == sampled[i]).any(axis=0), bounds[i])
        return sampled

    def histogram(
        self, number: int, state: _Growth, level: int, blocks: Sequence[_Block]
    ) -> _Histogram:
        """Build one task's partial histogram for a tree: a non-empty bitmap, counts and sums."""
        n_open = len(state.open_nodes)
        n_bins = self.settings.max_bins
        width = n_bins * self.settings.n_candidates(len(self.scales.edges))
        samples = self._drawn(number, state, level, blocks)
        mask = []
        chunks = []
        for size, batch in _batch_by_node_range(
            samples, n_open, max(_CELLS_AT_ONCE // width, 1)
        ):
            totals = np.zeros(size * width, complex)
            for node_idx, weights, bins in batch:
                offsets = node_idx * width
                cells = np.empty_like(node_idx)
                for i, row_bins in enumerate(bins):
                    np.add.at(
                        totals[i * n_bins :],
                        np.add(offsets, row_bins, out=cells),
                        weights,
                    )
            mask.append(totals.real > 0)
            chunks.append(_take(totals, np.flatnonzero(mask[-1])))

        mask = np.concatenate(mask)
        cell_stats = np.concatenate(chunks)
        # The counts' high bytes are nearly all 0, so they compress well when stored contiguously.
        count_bytes = cell_stats.real.astype("<u4").view(np.uint8).reshape(-1, 4).T
        parts = (
            np.packbits(mask),
            count_bytes.copy(),
            cell_stats.imag.astype(np.float32),
        )
        return tuple(part.tobytes() for part in parts)

    def split(
        self, number: int, state: _Growth, level: int, histograms
    ) -> _LevelSplits:
        """Find the split that most reduces the squared error of each open node."""
        candidates = self.candidates(number, level, len(state.open_nodes))
        shape = len(state.open_nodes), len(candidates), self.settings.max_bins
        limits = self.settings.min_leaf_rows, self.settings.min_split_rows
        splits = find_best_sparse_splits(
            *_merge_histograms(histograms, math.prod(shape)), shape, *limits
        )
        nodes = state.open_nodes[splits.places]
        inputs = candidates[splits.candidate, splits.places]
        values = (
            np.repeat(state.tree.value[nodes], 2) + splits.means * self.scales.spread
        )
        return _LevelSplits(
            nodes,
            inputs.astype(np.int16),
            splits.upto.astype(np.uint8),
            np.clip(values, self.scales.lowest, self.scales.highest),
            splits.sizes >= self.settings.min_split_rows,
            np.bincount(inputs, splits.gain, len(state.gains)),
        )

    def _drawn(
        self, number: int, state: _Growth, level: int, blocks: Sequence[_Block]
    ) -> Iterator[_BootstrapSample]:
        """Yield a tree's bootstrap sample of each block, limited to rows in open nodes."""
        tree, n_open = state.tree, len(state.open_nodes)
        node_to_idx = np.full(len(tree.left), -1)
        routes = _Routes.of(tree)
        node_to_idx[state.open_nodes] = np.arange(n_open)
        candidates = self.candidates(number, level, n_open)
        values = tree.value[state.open_nodes]
        for block_id, (bins, labels) in blocks:
            counts = sample_bootstrap_counts(
                self.settings, number, block_id, len(labels)
            )
            rows = np.flatnonzero(counts > 0)
            node_idx = _take(
                node_to_idx, routes.by_input(len(labels)).follow(bins, rows, level)
            )
            if not (is_open := node_idx >= 0).all():
                selected = np.flatnonzero(is_open)
                rows, node_idx = _take(rows, selected), _take(node_idx, selected)
            residuals = (
                _take(labels, rows) - _take(values, node_idx)
            ) / self.scales.spread
            weights = _take(counts, rows).astype(complex)
            np.multiply(weights.real, residuals, out=weights.imag)
            offsets = candidates * len(labels)
            row_bins = [
                _take(bins, _take_with_offsets(base, node_idx, rows))
                for base in offsets
            ]
            yield _BootstrapSample(node_idx, weights, np.stack(row_bins))


def _batch_by_node_range(
    samples: Iterable[_BootstrapSample], n_open: int, size: int
) -> Iterator[tuple[int, Iterable[_BootstrapSample]]]:
    """Yield the node count and rows of each range of ``size`` open nodes, reindexed from 0.

    Row order is preserved, so floating-point rounding does not depend on the batch size.
    """
    if n_open <= size:
        yield n_open, samples
        return
    node_idx, weights, bins = (
        np.concatenate(parts, axis=-1) for parts in zip(*samples)
    )
    starts = range(0, n_open, size)
    batch_ids = node_idx // size
    # Narrow integer types are sorted in linear time.
    order = batch_ids.astype(np.min_scalar_type(len(starts))).argsort(kind="stable")
    ends = np.bincount(batch_ids, minlength=len(starts)).cumsum()
    for start, rows in zip(starts, np.split(order, ends[:-1])):
        row_bins = bins.take(rows, axis=1, mode="wrap")
        batch = _BootstrapSample(
            _take_with_offsets(node_idx, rows, -start), _take(weights, rows), row_bins
        )
        yield min(size, n_open - start), [batch]


def sample_bootstrap_counts(
    settings: Forest, number: int, block_id: int, n_rows: int
) -> np.ndarray:
    """Return how many times tree ``number`` samples each row of a block."""
    rng = np.random.default_rng([settings.seed, 1, number, block_id])
    uniform = rng.random(n_rows, np.float32)
    counts = (
        (uniform >= _POISSON_CDF[:_HIGH_DRAW_COUNT])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )
    tail_idx = np.flatnonzero(counts == _HIGH_DRAW_COUNT)
    counts[tail_idx] = _POISSON_CDF.ravel().searchsorted(uniform[tail_idx], "right")
    return counts


def _merge_histograms(
    histograms: Iterable[_Histogram], n_cells: int
) -> tuple[np.ndarray, ...]:
    """Merge partial histograms as they arrive. Return non-empty cell indices, counts and sums."""
    totals = np.zeros(n_cells, complex)
    for bitmap, counts, sums in histograms:
        cells = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        )
        count_bytes = np.frombuffer(counts, np.uint8).reshape(4, -1)
        partial_stats = (
            np.column_stack(list(count_bytes)).view("<u4").ravel().astype(complex)
        )
        partial_stats.imag = np.frombuffer(sums, np.float32)
        np.add.at(totals, cells, partial_stats)
    cells = np.flatnonzero(totals.real > 0)
    cell_stats = totals.take(cells)
    return cells, cell_stats.real, cell_stats.imag


def _grow_level(
    blocks: RDD, states: dict[int, _Growth], level: int, builder: _LevelBuilder
) -> dict[int, _Growth]:
    states_bc = blocks.context.broadcast(states)

    def build_histograms(
        partition_id: int, partition: Iterator[_Block]
    ) -> Iterator[tuple]:
        spare_loaded_modules()
        if local_blocks := list(partition):
            for number, state in states_bc.value.items():
                yield (number, partition_id), builder.histogram(
                    number, state, level, local_blocks
                )

    def find_splits(records: Iterator[tuple]) -> Iterator[tuple[int, _LevelSplits]]:
        spare_loaded_modules()
        for number, group in groupby(records, lambda record: record[0][0]):
            histograms = (histogram for _, histogram in group)
            yield number, builder.split(
                number, states_bc.value[number], level, histograms
            )

    # Merging in partition order makes the sums, and therefore the trees, deterministic.
    by_tree = blocks.mapPartitionsWithIndex(
        build_histograms
    ).repartitionAndSortWithinPartitions(
        min(blocks.getNumPartitions(), len(states)), lambda key: key[0]
    )
    tree_splits = by_tree.mapPartitions(find_splits).collect()
    by_tree.cleanShuffleDependencies()
    states_bc.destroy()
    return {number: states[number].after(splits) for number, splits in tree_splits}
