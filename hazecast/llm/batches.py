"""Helpers for resizing Arrow batches and processing contiguous runs of values with NumPy."""

from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hazecast.executors import Batches

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``limit`` bytes or elements of ``column``, without splitting rows."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_offsets = sizes_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, stop in pairwise(find_run_offsets(row_offsets // limit)):
            yield batch.slice(start, stop - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by an integer ``key`` so that no key spans two batches."""

    def concat_batches(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(chunks).combine_chunks().to_batches()[0]

    pending, pending_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_run_start = find_run_offsets(keys)[-2]
        if last_run_start or (pending and keys[0] != pending_key):
            yield concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
        pending_key = keys[-1]
    if pending:
        yield concat_batches(pending)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values in ``keys``."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values`` along the first axis. Empty runs sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=sums.dtype
    )
    return sums


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a non-null string or binary array."""
    _, offsets_buffer, data = (binary_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per run of the flat array ``data``."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return get_bytes_and_offsets(values)[0].reshape(len(values), -1)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_values(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each value in a non-null string or binary array."""
    byte_strings = to_python_values(values.cast(pa.large_binary()))
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings, repeat(seed)), np.uint64, len(values)
    )
