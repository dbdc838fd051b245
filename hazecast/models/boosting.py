"""Gradient boosting in which each Spark job grows one tree level for several fits at once.

Boosting runs hundreds of short sequential passes, so job scheduling dominates its runtime.
Cross-validation folds, hyperparameter candidates and refits therefore share each pass. Every task
aggregates its rows' residuals into histograms by node, feature and bin. These are merged on the
executors, so the amount of data collected to the driver does not grow with the row count.

Between passes, each task's binned rows and residuals stay cached as NumPy blocks. They are kept in
an RDD because a DataFrame would have to be planned and converted again on every pass.
"""

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazecast.concurrency import map_concurrently
from hazecast.executors import spare_loaded_modules
from hazecast.models.blocks import build_packed_blocks
from hazecast.models.settings import Boosting
from hazecast.models.trees import Scales, Tree, Trees, find_best_splits

# Completed trees are sent with every pass until they are applied to the cached residuals.
_PASSES_PER_UPDATE = 15
_PASSES_PER_CHECKPOINT = 10 * _PASSES_PER_UPDATE
_MOST_GATHERED_AT_ONCE = 4
_MOST_ADDED_AT_ONCE = 32
# Below the minimum, launching a task takes longer than the pass itself.
_MIN_ROWS_PER_PACK = 150_000
_MAX_ROWS_PER_PACK = 1_000_000
_FEWEST_PACKS, _MOST_SMALL_PACKS = 4, 12
# Up to this tree size, testing all rows at every node is faster than traversing each row's path.
_MAX_SCAN_NODES = 127

_FitSpecs = Sequence[tuple[Boosting, Collection[int]]]


class _BinningKey(NamedTuple):
    """Key that groups fits sharing the same scales and a single copy of the binned rows."""

    folds: tuple[int, ...]
    max_bins: int


class _Block(NamedTuple):
    """A block of one fit's rows: ``bins`` indexed by feature and row, and standardized residuals."""

    bins: np.ndarray
    residuals: np.ndarray

    def reached(self, tree: Tree, n_levels: int) -> np.ndarray:
        """Return the leaf index of each row."""
        if len(tree.left) > _MAX_SCAN_NODES:
            return tree.descend(self.bins.T, np.arange(len(self.residuals)), n_levels)
        return tree.sweep(self.bins)

    def after(self, trees: Sequence[Tree], depth: int) -> "_Block":
        predictions = sum(tree.value.take(self.reached(tree, depth)) for tree in trees)
        return _Block(self.bins, self.residuals - predictions)


class _HistogramRequest(NamedTuple):
    """A fit's request for one pass: histograms for ``nodes`` of the tree at index ``number``."""

    settings: Boosting
    pending: Sequence[Tree]
    number: int
    tree: Tree
    level: int
    nodes: np.ndarray

    @property
    def draw(self) -> tuple[int, int]:
        """The RNG seed key. Requests with the same key share a block's per-row random values."""
        return self.settings.seed, self.number

    def answer(self, block: _Block, random_values: np.ndarray) -> np.ndarray:
        """Compute subsample counts (real) and residual sums (imaginary) by feature, node and bin."""
        bins, residuals = block.after(self.pending, self.settings.max_depth)
        is_sampled = random_values[: len(residuals)] < self.settings.subsample
        node_offsets = np.full(len(self.tree.left), -1)
        node_offsets[self.nodes] = np.arange(len(self.nodes)) * self.settings.max_bins
        row_offsets = node_offsets.take(block.reached(self.tree, self.level))
        row_indices = np.flatnonzero(is_sampled & (row_offsets >= 0))
        row_offsets = row_offsets.take(row_indices)
        weights = np.ones(len(row_indices), complex)
        weights.imag = residuals.take(row_indices)
        histograms = np.zeros(
            (len(bins), len(self.nodes) * self.settings.max_bins), complex
        )
        cell_indices = np.empty(len(row_indices), np.intp)
        # Row indices are always in bounds; "wrap" is used only because it is the fastest mode.
        for histogram, feature_bins in zip(
            histograms, bins.take(row_indices, axis=1, mode="wrap")
        ):
            if len(self.nodes) == 1:
                cell_indices[:] = feature_bins
            else:
                np.add(row_offsets, feature_bins, out=cell_indices)
            np.add.at(histogram, cell_indices, weights)
        return histograms.reshape(len(bins), len(self.nodes), -1)


class _FitState:
    """Training state of one ensemble. Thresholds are bin indices until training is finished."""

    def __init__(self, settings: Boosting, scales: Scales):
        self._settings = settings
        self._scales = scales
        self._trees: list[Tree] = []
        self._gains = np.zeros((settings.n_trees, len(scales.edges)))
        self._n_applied = 0
        self._start_tree()

    @property
    def is_finished(self) -> bool:
        return len(self._trees) == self._settings.n_trees

    def request(self) -> _HistogramRequest:
        """Request only each smaller sibling's histogram; subtraction from the parent gives the other."""
        pending = self._trees[self._n_applied :]
        nodes = self._open[self._asked]
        return _HistogramRequest(
            self._settings, pending, len(self._trees), self._tree, self._level, nodes
        )

    def mark_applied(self) -> None:
        self._n_applied = len(self._trees)

    def grow(self, histograms: np.ndarray) -> None:
        by_node = histograms.transpose(1, 2, 0)
        totals = histograms = np.stack([by_node.real, by_node.imag]).cumsum(axis=2)
        if self._level:
            totals = np.repeat(self._parents - histograms, 2, axis=1)
            totals[:, self._asked] = histograms
        splits = find_best_splits(*totals, min_leaf=1, min_split=2)
        first_child = len(self._tree.left)
        leaf_values = splits.means * self._settings.learning_rate
        self._tree = self._tree.split(
            self._open[splits.places], splits.candidate, splits.upto, leaf_values
        )
        np.add.at(self._gains[len(self._trees)], splits.candidate, splits.gain)
        self._level += 1
        self._open = np.arange(first_child, len(self._tree.left))
        self._asked = 2 * np.arange(len(splits.places)) + (
            splits.sizes[1::2] < splits.sizes[::2]
        )
        self._parents = totals[:, splits.places]
        if self._level == self._settings.max_depth or not len(self._open):
            self._trees.append(self._tree)
            self._start_tree()

    def result(self) -> Trees:
        """Return the trees in original feature and label units, with the mean added to the first."""
        scales, rescaled_trees = self._scales, []
        for tree in self._trees:
            value = tree.value * scales.spread + (0 if rescaled_trees else scales.mean)
            rescaled_trees.append(tree.on_inputs(scales.edges)._replace(value=value))
        return Trees(rescaled_trees, self._gains, self._settings)

    def _start_tree(self) -> None:
        self._tree, self._level, self._parents = Tree.of_leaves(np.zeros(1)), 0, None
        self._open = self._asked = np.zeros(1, np.intp)


def fit_boosted(df: DataFrame, specs: _FitSpecs) -> list[Trees]:
    """Fit one ensemble per ``(settings, folds)`` pair in ``specs``, on the rows of those folds.

    The partitioning and row order of ``df`` must be deterministic, as subsampling depends on them.
    Fits are independent of each other. When specs differ only in tree count, the largest ensemble
    is trained and then truncated to produce the others.
    """

    def get_fit_key(settings: Boosting, folds: Collection[int]) -> tuple:
        return replace(settings, n_trees=1), frozenset(folds)

    largest_specs = {
        get_fit_key(*spec): spec
        for spec in sorted(specs, key=lambda spec: spec[0].n_trees)
    }
    ensembles = dict(
        zip(largest_specs, _fit_boosted_batch(df, list(largest_specs.values())))
    )
    return [
        ensembles[get_fit_key(settings, folds)].first(settings.n_trees)
        for settings, folds in specs
    ]


def _fit_boosted_batch(df: DataFrame, specs: _FitSpecs) -> list[Trees]:
    def compute_scales(key: _BinningKey) -> Scales:
        return Scales.measure(df.filter(col("fold").isin(*key.folds)), key.max_bins)

    binning_keys = [
        _BinningKey(tuple(sorted(folds)), settings.max_bins)
        for settings, folds in specs
    ]
    distinct_keys = list(dict.fromkeys(binning_keys))
    scales_by_key = dict(
        zip(
            distinct_keys,
            map_concurrently(df.sparkSession, compute_scales, distinct_keys),
        )
    )
    fits = [
        _FitState(settings, scales_by_key[key])
        for (settings, _), key in zip(specs, binning_keys)
    ]
    make_blocks = partial(_make_blocks, binning_keys, scales_by_key)
    blocks = _cache_blocks(
        build_packed_blocks(
            df, col("fold"), make_blocks, _choose_pack_count(df.count())
        )
    )

    for n_passes in count(1):
        active_fits = {
            fit_id: fit for fit_id, fit in enumerate(fits) if not fit.is_finished
        }
        if not active_fits:
            break
        previous_blocks = blocks
        if n_passes % _PASSES_PER_UPDATE == 0:
            blocks = _cache_blocks(
                blocks.map(partial(_update_blocks, _build_requests(active_fits)))
            )
            for fit in active_fits.values():
                fit.mark_applied()
        if n_passes % _PASSES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        histograms = _gather(
            blocks.mapPartitionsWithIndex(
                partial(_compute_pack_histograms, _build_requests(active_fits))
            )
        )
        for fit_id, fit in active_fits.items():
            fit.grow(histograms[fit_id])
        if previous_blocks is not blocks:
            previous_blocks.unpersist()
    blocks.unpersist()
    return [fit.result() for fit in fits]


def _choose_pack_count(n_rows: int) -> int:
    """Choose the pack count from the row count alone, so sums round identically on any cluster."""
    n_small_packs = min(math.ceil(n_rows / _MIN_ROWS_PER_PACK), _MOST_SMALL_PACKS)
    return max(_FEWEST_PACKS, n_small_packs, math.ceil(n_rows / _MAX_ROWS_PER_PACK))


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist blocks deserialized, since Spark would decompress a serialized cache on every pass."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _build_requests(fits: dict[int, _FitState]) -> dict[int, _HistogramRequest]:
    return {fit_id: fit.request() for fit_id, fit in fits.items()}


def _make_blocks(
    binning_keys: list[_BinningKey],
    scales_by_key: dict[_BinningKey, Scales],
    folds,
    labels,
    features,
) -> dict[int, _Block]:
    blocks = {}
    for key, scales in scales_by_key.items():
        fold_mask = np.isin(folds, key.folds)
        residuals = (labels[fold_mask] - scales.mean) / scales.spread
        blocks[key] = _Block(scales.bins(features[fold_mask]).T.copy(), residuals)
    return {fit_id: blocks[key] for fit_id, key in enumerate(binning_keys)}


def _update_blocks(
    requests: dict[int, _HistogramRequest], record: tuple[int, dict]
) -> tuple[int, dict]:
    block_id, blocks = record
    return block_id, {
        i: blocks[i].after(r.pending, r.settings.max_depth) for i, r in requests.items()
    }


def _compute_pack_histograms(
    requests: dict[int, _HistogramRequest],
    pack_id: int,
    records: Iterator[tuple[int, dict]],
) -> Iterator[tuple[int, dict]]:
    spare_loaded_modules()
    yield pack_id, _compress_histograms(
        _sum_histograms(
            _compute_block_histograms(requests, block_id, blocks)
            for block_id, blocks in records
        )
    )


def _compute_block_histograms(
    requests: dict[int, _HistogramRequest], block_id: int, blocks: dict[int, _Block]
) -> dict[int, np.ndarray]:
    """Compute each fit's histograms for one block.

    Random values are drawn once per seed key and shared across folds and candidates. A fit with
    fewer rows uses a prefix of them.
    """
    n_rows = max(len(blocks[fit_id].residuals) for fit_id in requests)
    seed_keys = {request.draw for request in requests.values()}
    random_values = {
        key: np.random.default_rng([*key, block_id]).random(n_rows) for key in seed_keys
    }
    return {
        i: request.answer(blocks[i], random_values[request.draw])
        for i, request in requests.items()
    }


def _gather(partials: RDD) -> dict[int, np.ndarray]:
    """Sum all tasks' histograms, tree-reducing on the executors if there are more than a few."""
    n_partitions = partials.getNumPartitions()
    if n_partitions > _MOST_GATHERED_AT_ONCE:
        while n_partitions > 1:
            n_partitions = math.ceil(n_partitions / _MOST_ADDED_AT_ONCE)
            partials = partials.partitionBy(n_partitions).mapPartitionsWithIndex(
                _merge_histogram_group
            )
    return _sum_histograms_in_order(partials.collect())


def _merge_histogram_group(
    group_id: int, partials: Iterator[tuple[int, dict]]
) -> Iterator[tuple[int, dict]]:
    spare_loaded_modules()
    yield group_id, _compress_histograms(_sum_histograms_in_order(partials))


def _sum_histograms_in_order(partials) -> dict[int, np.ndarray]:
    """Sum partial histograms in key order, so that the sums and resulting trees are reproducible."""
    return _sum_histograms(
        _decompress_histograms(compressed)
        for _, compressed in sorted(partials, key=lambda item: item[0])
    )


def _compress_histograms(histograms_by_fit: dict[int, np.ndarray]) -> dict[int, tuple]:
    """Split histograms into counts and sums for transfer, using the smallest dtype for the counts."""
    return {
        fit_id: (
            hist.real.astype(np.min_scalar_type(int(hist.real.max()))),
            hist.imag.copy(),
        )
        for fit_id, hist in histograms_by_fit.items()
    }


def _decompress_histograms(compressed: dict[int, tuple]) -> dict[int, np.ndarray]:
    return {fit_id: counts + 1j * sums for fit_id, (counts, sums) in compressed.items()}


def _sum_histograms(partials: Iterable[dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals = {}
    for histograms_by_fit in partials:
        for fit_id, histograms in histograms_by_fit.items():
            totals[fit_id] = totals.get(fit_id, 0) + histograms
    return totals
