"""Nearest-neighbour search by cosine similarity, using randomly rotated one-bit quantization.

This follows Gao and Long, "RaBitQ" (2024). A unit vector's residual from the data centroid is
randomly rotated, and only its signs are kept. With three correction scalars, these bits give
an unbiased estimate of any inner product and a bound on its error. A vector is scored exactly
only if its upper confidence bound reaches the k-th best cosine similarity found so far.

A search compares every query block with every index block, so a task's memory depends only on the
block size. Blocks are assigned by id hash, so duplicate vectors are spread across all of them.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from hazecast.executors import Batches, map_batches
from hazecast.llm.batches import matrix_to_binary, binary_to_matrix, find_run_offsets
from hazecast.llm.texts import column_named
from hazecast.sources.scratch import store

_QUERIES_PER_BATCH = 256
_COMPONENTS_PER_BATCH = 1 << 20
# Number of vectors per requested neighbour that are scored first to set the pruning threshold.
_SEEDS_PER_NEIGHBOUR = 3

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors to codes of at least ``min_bits`` bits. ``centres`` is keyed by dimension."""

    centres: Mapping[int, np.ndarray]
    min_bits: int = 256
    seed: int = 0

    def centre(self, dimension: int) -> np.ndarray:
        """Return the centroid used to compute residuals."""
        return self.centres.get(dimension, np.zeros(dimension))

    def rotation(self, dimension: int) -> np.ndarray:
        """Return a matrix of orthonormal rows that pads a vector to the code length and rotates it."""
        return _make_random_rotation(
            dimension, 64 * math.ceil(max(dimension, self.min_bits) / 64), self.seed
        )

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode unit vectors as packed bits, with their ``scale``, ``shift`` and ``spread``."""
        centre = self.centre(unit_vectors.shape[1])
        rotation = self.rotation(unit_vectors.shape[1])
        residuals = unit_vectors - centre
        rotated = residuals @ rotation
        n_bits = rotation.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norms, l1_norms, out=np.zeros(len(unit_vectors)), where=l1_norms > 0
        )
        spread = np.sqrt(
            np.maximum(n_bits * scale**2 - squared_norms, 0) / (n_bits - 1)
        )
        return np.packbits(rotated > 0, axis=1), scale, residuals @ centre, spread

    def decode(
        self, codes: np.ndarray, scale: np.ndarray, dimension: int
    ) -> np.ndarray:
        """Reconstruct approximate residuals from codes, for estimating inner products."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return signs @ self.rotation(dimension).T.astype(np.float32) * scale[:, None]


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their codes and correction scalars."""

    rows: DataFrame
    quantizer: Quantizer


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_bits: int = 256,
    sample_rows: int = 2048,
    seed: int = 0,
) -> VectorIndex:
    """Encode all valid vectors. Only the centroid is fitted, on at most ``sample_rows`` of them.

    A row is skipped if its id is null, or if its vector is null, empty, zero, or has a null or
    non-finite component. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id", lit(seed)))
        .limit(sample_rows)
        .toArrow()
    )
    centres = {
        dimension: _l2_normalise(
            _to_scaled_matrix(group["vector"].combine_chunks())
        ).mean(axis=0)
        for dimension, group in _group_by_dimension(sample)
    }
    quantizer = Quantizer(centres, min_bits, seed)

    def encode_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for _, group in _group_by_dimension(batch):
                codes, *scalars = quantizer.encode(
                    _l2_normalise(_to_scaled_matrix(group["vector"]))
                )
                yield [
                    *group.columns,
                    matrix_to_binary(codes),
                    *(x.astype(np.float32) for x in scalars),
                ]

    schema = f"""vec_id long, vector {dict(valid_vectors.dtypes)["vector"]}, dimension int,
        code binary, scale float, shift float, spread float"""
    return VectorIndex(
        store(map_batches(valid_vectors, encode_batches, schema), "vector-index"),
        quantizer,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    error_width: float = 3.0,
    block_rows: int = 4096,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the exact cosine
    similarity in double precision, and ties are broken by the smaller id. A true neighbour is missed
    only if its estimate is more than ``error_width`` standard errors too low.

    A query is compared with all vectors of the same dimension except those with its own id, and
    returns fewer than ``k`` rows only if there are no more. Invalid query vectors and empty tables
    produce no rows. Rows are deduplicated by id and dimension, keeping the lexicographically
    smallest vector.
    """
    query_df = _filter_valid_vectors(queries, id_col, vector_col)
    n_index_blocks = math.ceil(index.rows.count() / block_rows) or 1
    n_query_blocks = math.ceil(query_df.count() / block_rows) or 1
    tile_keys = ("dimension", "query_block", "index_block")
    query_df = query_df.withColumn("query_block", _assign_block(n_query_blocks))
    query_df = query_df.withColumn("index_block", _explode_block_ids(n_index_blocks))
    index_df = index.rows.withColumn("query_block", _explode_block_ids(n_query_blocks))
    index_df = index_df.withColumn("index_block", _assign_block(n_index_blocks))
    quantizer = index.quantizer

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        match_batches = _search_block(
            quantizer, query_block, index_block, k, error_width
        )
        return pa.Table.from_batches(match_batches, _MATCH_SCHEMA)

    matches = (
        query_df.groupBy(*tile_keys)
        .cogroup(index_df.groupBy(*tile_keys))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _search_block(
    quantizer: Quantizer, queries: pa.Table, block: pa.Table, k: int, error_width: float
) -> Iterator[pa.RecordBatch]:
    if not queries.num_rows or not block.num_rows:
        return
    queries, block = _deduplicate_by_id(queries), _deduplicate_by_id(block)
    query_ids = queries["vec_id"].to_numpy()
    index_ids = block["vec_id"].to_numpy()
    query_vectors, index_vectors = (
        _to_scaled_matrix(table["vector"].combine_chunks())
        for table in (queries, block)
    )
    scale, shift, spread = (
        block[name].to_numpy() for name in ("scale", "shift", "spread")
    )
    centre = quantizer.centre(query_vectors.shape[1])
    decoded = quantizer.decode(
        binary_to_matrix(block["code"].combine_chunks()), scale, len(centre)
    )
    n_seeds = min(_SEEDS_PER_NEIGHBOUR * k, len(index_ids))

    for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
        batch, batch_ids = (
            x[start : start + _QUERIES_PER_BATCH] for x in (query_vectors, query_ids)
        )
        residuals = (_l2_normalise(batch) - centre).astype(np.float32)
        estimates = residuals @ decoded.T + shift
        estimates += (_l2_normalise(batch) @ centre)[:, None]
        is_not_self = batch_ids[:, None] != index_ids
        # The last term allows for single-precision rounding error.
        error_bounds = (
            error_width * np.linalg.norm(residuals, axis=1)[:, None] * spread + 1e-5
        )

        is_seed = np.zeros(estimates.shape, bool)
        seeds = np.argpartition(-estimates, n_seeds - 1, axis=1)[:, :n_seeds]
        np.put_along_axis(is_seed, seeds, True, axis=1)
        seed_scores = np.where(
            is_not_self[is_seed],
            _cosines(batch, index_vectors, *np.nonzero(is_seed)),
            -np.inf,
        )
        thresholds = np.sort(seed_scores.reshape(len(batch), n_seeds), axis=1)[
            :, -min(k, n_seeds)
        ]

        rows, columns = np.nonzero(
            (is_seed | (estimates + error_bounds >= thresholds[:, None])) & is_not_self
        )
        scores = _cosines(batch, index_vectors, rows, columns)
        order = np.lexsort((index_ids[columns], -scores, rows))
        offsets = find_run_offsets(rows)
        top_k = order[
            np.arange(len(rows)) - np.repeat(offsets[:-1], np.diff(offsets)) < k
        ]
        yield pa.record_batch(
            [batch_ids[rows[top_k]], index_ids[columns[top_k]], scores[top_k]],
            _MATCH_SCHEMA,
        )


def _deduplicate_by_id(block: pa.Table) -> pa.Table:
    """Keep one row per id. All rows with an id are in the same block, so no shuffle is needed."""
    ids = block["vec_id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return block
    components = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    order = np.lexsort([*components.T[::-1], ids])
    return block.take(order[find_run_offsets(ids[order])[:-1]])


def _cosines(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
):
    """Compute exact cosine similarities of row pairs. Equal vectors get bitwise identical results."""
    scores = np.empty(len(left_indices))
    step = max(_COMPONENTS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(scores), step):
        a = left[left_indices[start : start + step]]
        b = right[right_indices[start : start + step]]
        norms = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        scores[start : start + step] = (a * b).sum(axis=1) / norms
    return scores


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        column_named(id_col).cast("long").alias("vec_id"),
        column_named(vector_col).alias("vector"),
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return df.filter(is_valid).withColumn("dimension", size("vector"))


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), n_blocks).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _group_by_dimension(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    for dimension in pc.unique(rows["dimension"]).to_pylist():
        yield dimension, rows.filter(pc.equal(rows["dimension"], dimension))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _make_random_rotation(dimension: int, n_bits: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_bits, dimension)))
    return (q * np.sign(np.diag(r))).T
