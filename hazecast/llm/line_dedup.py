"""Deduplicate lines that are repeated across many documents, using two Bloom filters.

The first filter tracks bits set at least once and the second tracks bits set at least twice. A
line that appears in two documents has all its bits set in the second filter, so any line that
fails this test is known to be unique. Only the remaining candidate lines are shuffled. They are
counted by their exact text, and one document is chosen to retain each repeated line.

The larger the corpus, the more documents contain a line to drop. The most frequent lines, up to
``max_shared_bytes``, are therefore broadcast and removed map-side. A document is shuffled only if
one of the other repeated lines must be dropped from it.

The filters are built in segments, and tasks emit only the positions of the bits they set. Filter
size scales with the corpus up to ``max_filter_bytes``. A more saturated filter produces more false
positives and a larger shuffle, but never changes the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    flatten,
    floor,
    lit,
    log2,
    octet_length,
    replace,
)

from hazecast.executors import Batches, map_batches
from hazecast.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    hash_values,
    to_list_array,
    to_python_values,
    get_bytes_and_offsets,
    find_run_offsets,
    offsets_to_run_ids,
    slice_batches,
    sum_runs,
)
from hazecast.llm.joins import annotate, salted_join, split_by_bloom_filter
from hazecast.llm.texts import ROW_KEY_FIELD, select_id_and_text, with_row_key
from hazecast.sources.scratch import store

_WHITE_SPACE = " \t\n\v\f\r"
_SEGMENT_BITS = 1 << 16
_BITS_PER_LINE = 12
# Memory overhead of a broadcast line in a worker's dictionary, excluding its text.
_BYTES_PER_ENTRY = 120


@dataclass(frozen=True)
class _LineKeys:
    """Distinct line keys per document in a batch: their ``rows``, ``texts`` and ``line_numbers``."""

    rows: np.ndarray
    texts: pa.Array
    line_numbers: pa.ListArray


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = 128 << 20,
    max_shared_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped`` per row.

    Lines are split on line feeds and keyed by their text, with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``min_length`` code points and appears in at least
    ``min_documents`` rows, its lines are dropped from every document except the one with the
    smallest id (or the largest, with ``keep="last"``).

    Null or empty text counts as one empty line. Duplicate rows count as separate documents and
    produce the same output. A row with a null id retains a repeated line only if every row
    containing that line has a null id. Other columns are ignored, and empty input returns an empty
    result.
    """
    if min_documents < 2:
        raise ValueError("a line cannot be repeated in fewer than two documents")
    agg_func = {"first": F.min, "last": F.max}[keep]
    texts = with_row_key(select_id_and_text(docs, id_col, text_col))
    candidates = store(
        suspected_lines(texts, min_length, max_filter_bytes), "suspected-lines"
    )
    repeated_lines = store(
        candidates.groupBy("key")
        .agg(
            count("*").alias("n_documents"), agg_func("row_key.doc_id").alias("keeper")
        )
        .filter(col("n_documents") >= min_documents),
        "repeated-lines",
    )
    is_broadcast = _is_top_repeated_line(repeated_lines, max_shared_bytes)
    tail_lines = repeated_lines.filter(~is_broadcast)
    lines_to_drop = store(
        salted_join(
            split_by_bloom_filter(candidates, tail_lines, ["key"])[0],
            tail_lines,
            ["key"],
        )
        .filter("NOT row_key.doc_id <=> keeper")
        .groupBy("row_key")
        .agg(flatten(collect_set("line_numbers")).alias("dropped")),
        "dropped-lines",
    )
    return _remove_lines(
        annotate(texts, lines_to_drop, ["row_key"]), repeated_lines.filter(is_broadcast)
    )


def _is_top_repeated_line(repeated_lines: DataFrame, max_bytes: int) -> Column:
    """Build a predicate for the top lines by document frequency that fit in ``max_bytes``."""
    # Eight buckets per doubling of the document count gives at most a few hundred for any corpus.
    frequency_bucket = floor(8 * log2("n_documents"))
    sizes = repeated_lines.groupBy(frequency_bucket).agg(
        F.sum(octet_length("key") + _BYTES_PER_ENTRY)
    )
    n_bytes = 0
    for bucket, size in sorted(sizes.collect(), reverse=True):
        n_bytes += size
        if n_bytes > max_bytes:
            return frequency_bucket > bucket
    return lit(True)


def _remove_lines(texts: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """Remove lines indexed by ``dropped``, and ``frequent_lines`` except in their ``keeper`` doc."""
    lookup_df = frequent_lines.select(col("key").cast("binary"), "keeper")
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        dict(lookup_df.collect())
    )

    def filter_lines(batches: Batches) -> Iterator[list]:
        get_keeper_id = broadcast_lookup.value.get
        for batch in slice_batches(batches):
            split = pc.split_pattern(batch["text"], "\n")
            lines = split.flatten()
            offsets = split.offsets.to_numpy().astype(np.int64)
            n_lines = np.diff(offsets)
            keys = to_python_values(_normalise_lines(lines).cast(pa.large_binary()))
            doc_ids = np.array(batch["doc_id"].to_pylist(), object).repeat(n_lines)
            drop_mask = (
                np.fromiter(map(get_keeper_id, keys, doc_ids), object, len(keys))
                != doc_ids
            )
            n_listed = pc.list_value_length(batch["dropped"]).fill_null(0).to_numpy()
            drop_mask[
                offsets[:-1].repeat(n_listed) + batch["dropped"].flatten().to_numpy()
            ] = True
            n_dropped = sum_runs(drop_mask, offsets)
            retained_lines = to_list_array(
                lines.filter(~drop_mask), sizes_to_offsets(n_lines - n_dropped)
            )
            deduplicated_text = pc.binary_join(
                retained_lines, pa.scalar("\n", lines.type)
            )
            yield [batch["doc_id"], deduplicated_text, n_lines, n_dropped]

    schema = "doc_id long, text string, n_lines long, n_dropped long"
    return map_batches(texts.select("doc_id", "text", "dropped"), filter_lines, schema)


def suspected_lines(
    texts: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    """Return ``row_key``, ``key`` and ``line_numbers`` for long lines that may recur across rows."""
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    n_lines = texts.agg(F.sum(n_newlines + 1)).first()[0] or 0
    n_bits = min(_BITS_PER_LINE * n_lines, 8 * max_filter_bytes)
    n_segments = max(math.ceil(n_bits / _SEGMENT_BITS), 1)
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_repeated_key_filter(texts, min_length, n_segments)
    )

    def probe_filter(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            keys = _extract_line_keys(batch["text"], min_length)
            bits = _filter_bits(keys.texts, n_segments)
            hits = np.flatnonzero(
                (bloom_filter.value[bits >> 3] >> (bits & 7) & 1).all(axis=1)
            )
            row_keys = batch["row_key"].take(keys.rows[hits])
            yield [row_keys, keys.texts.take(hits), keys.line_numbers.take(hits)]

    return map_batches(
        texts, probe_filter, f"{ROW_KEY_FIELD}, key string, line_numbers array<int>"
    )


def _build_repeated_key_filter(
    texts: DataFrame, min_length: int, n_segments: int
) -> np.ndarray:
    """Build the packed Bloom filter of bits set at least twice by keys that meet ``min_length``."""

    def emit_bit_offsets(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, limit=16 << 20):
            keys = _extract_line_keys(batch["text"], min_length)
            bits, counts = np.unique(
                _filter_bits(keys.texts, n_segments), return_counts=True
            )
            # Counts above two add no information, so cap them to bound the cost of frequent lines.
            bits = np.repeat(bits, np.minimum(counts, 2))
            bounds = find_run_offsets(bits // _SEGMENT_BITS)
            yield [
                bits[bounds[:-1]] // _SEGMENT_BITS,
                to_binary_array(bits.astype("<u2"), bounds),
            ]

    def merge_segments(batches: Batches) -> Iterator[list]:
        seen_once: dict[int, np.ndarray] = {}
        seen_twice: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches, "offsets"):
            segments = batch["segment"].to_numpy()
            for start, stop in pairwise(find_run_offsets(segments)):
                segment = int(segments[start])
                offsets = get_bytes_and_offsets(batch["offsets"][start:stop])[0].view(
                    "<u2"
                )
                counts = np.bincount(offsets, minlength=_SEGMENT_BITS)
                seen, repeated = np.packbits(
                    [counts > 0, counts > 1], axis=1, bitorder="little"
                )
                seen_twice[segment] = (
                    seen_twice.get(segment, 0)
                    | repeated
                    | (seen_once.get(segment, 0) & seen)
                )
                seen_once[segment] = seen_once.get(segment, 0) | seen
        yield [list(seen_twice), [bits.tobytes() for bits in seen_twice.values()]]

    updates = map_batches(
        texts.select("text"), emit_bit_offsets, "segment int, offsets binary"
    )
    by_segment = updates.repartition("segment").sortWithinPartitions("segment")
    bloom_filter = np.zeros((n_segments, _SEGMENT_BITS // 8), np.uint8)
    for segment, bits in map_batches(
        by_segment, merge_segments, "segment int, twice binary"
    ).collect():
        bloom_filter[segment] = np.frombuffer(bits, np.uint8)
    return bloom_filter.ravel()


def _normalise_lines(lines: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim(lines, _WHITE_SPACE))


def _extract_line_keys(texts: pa.Array, min_length: int) -> _LineKeys:
    lines = pc.split_pattern(texts, "\n")
    row_offsets = lines.offsets.to_numpy()
    keys = _normalise_lines(lines.flatten())
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    codes = keys.dictionary_encode().indices.to_numpy()[eligible_indices]
    rows = offsets_to_run_ids(row_offsets)[eligible_indices]

    composite_keys = rows << 32 | codes
    order = np.argsort(composite_keys, kind="stable")
    bounds = find_run_offsets(composite_keys[order])
    first_indices = order[bounds[:-1]]
    line_numbers = (eligible_indices - row_offsets[rows])[order].astype(np.int32)
    return _LineKeys(
        rows[first_indices],
        keys.take(eligible_indices[first_indices]),
        to_list_array(line_numbers, bounds),
    )


def _filter_bits(keys: pa.Array, n_segments: int) -> np.ndarray:
    """Return three Bloom filter bit positions per key, all within one segment."""
    segments = (hash_values(keys, seed=1) % np.uint64(n_segments)).astype(np.int64)
    offsets = hash_values(keys).view(np.uint16).reshape(-1, 4)[:, :3]
    return segments[:, None] * _SEGMENT_BITS + offsets
