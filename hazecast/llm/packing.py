"""Bin packing of tokenized documents into fixed-capacity sequences.

Pieces longer than a third of the capacity are *large*: at most two fit in a sequence. They are
paired greedily, the longest with the longest that still fits. Smaller pieces are then placed by
best-fit decreasing: longest first, into the smallest gap that fits or else into a new sequence.

Pieces of equal length are interchangeable, so the plan is computed once from the length histogram,
whose size depends only on the capacity. Spark then numbers the pieces of each length and looks up
their placements. The result matches a single pass over the whole corpus, with no space wasted at
partition boundaries.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from hazecast.executors import Batches, map_batches
from hazecast.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    offsets_to_run_ids,
    slice_batches,
)
from hazecast.llm.numbering import count_at_most, assign_group_positions
from hazecast.llm.texts import column_named, comparable_columns, select_id_and_text
from hazecast.llm.tokenizing import ID_TYPE, broadcast_tokenizer, load_codec
from hazecast.sources.scratch import store


class Placement(NamedTuple):
    """An assignment of ``per_sequence`` equal-length pieces to each sequence in a range."""

    length: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first_sequence: int
    n_sequences: int


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``, which are packed as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece with only the end
    id. Every row is encoded, including those with null or duplicate ids. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Iterator[list]:
        codec = load_codec(tokenizer.value)
        for batch in slice_batches(batches):
            data, byte_offsets = get_bytes_and_offsets(codec.encode(batch["text"]))
            end_offsets = byte_offsets[1:] // ID_TYPE.itemsize
            token_ids = np.insert(data.view(ID_TYPE), end_offsets, end_id)
            token_counts = np.diff(end_offsets, prepend=0) + 1
            piece_offsets = sizes_to_offsets(-(-token_counts // capacity))
            doc_index = offsets_to_run_ids(piece_offsets)
            piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
            length = np.minimum(
                token_counts[doc_index] - piece_index * capacity, capacity
            )
            packed_ids = to_binary_array(token_ids, sizes_to_offsets(length))
            yield [
                batch["doc_id"].take(doc_index),
                piece_index,
                piece_index * capacity,
                length,
                packed_ids,
            ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_id_and_text(docs, id_col, text_col), tokenize_batches, schema
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on rows that have a ``length``.

    Sequences are numbered from 0 and filled without gaps. All other columns are passed through, so
    drop unneeded ones first. Duplicate rows are placed separately. The result depends only on the
    rows, not on their order or the cluster. Empty input returns an empty result. Raises ValueError
    if a length is null or outside 1 to ``capacity``.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    hash_cols = comparable_columns(pieces, passthrough_cols)
    hashed = pieces.select(
        col("length").cast("long").alias("length"),
        xxhash64(*hash_cols).alias("draw"),
        F.hash(*hash_cols).alias("tie"),
        struct(*map(column_named, passthrough_cols)).alias("row"),
    )
    stored_pieces = store(hashed, "pieces")

    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(stored_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = stored_pieces.sparkSession.createDataFrame(
        _group_placements_by_length(plan_sequences(histogram, capacity))
    )

    with_counts = stored_pieces.join(
        broadcast(plan.select("length", "n_pieces")), "length"
    )
    numbered = assign_group_positions(
        with_counts, "length", col("n_pieces"), col("draw"), "tie"
    )
    placement_index = count_at_most(col("ends"), col("position"), 4 * capacity)
    with_placements = numbered.join(broadcast(plan.drop("n_pieces")), "length").select(
        "row", "length", "position", get("places", placement_index).alias("place")
    )
    return with_placements.selectExpr(
        "row.*",
        "place.first_sequence + (position - place.first) DIV place.per_sequence AS sequence_id",
        "place.offset + (position - place.first) % place.per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with packed ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    Each length splits at most two runs of sequences, so the plan does not grow with the counts.
    """
    large_counts = {
        length: n for length, n in histogram.items() if 3 * length > capacity
    }
    placements, runs = _pair_large_pieces(large_counts, capacity)
    n_sequences = sum(run.n_sequences for run in runs)
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        remaining = histogram[length]
        while remaining:
            best_fit = bisect_left(runs, (length,))
            if best_fit < len(runs):
                run = runs.pop(best_fit)
            else:
                run = _SequenceRun(
                    capacity, n_sequences, -(-remaining // (capacity // length))
                )
                n_sequences += run.n_sequences
            # Placing a piece makes the best-fit gap smaller, so fill it before moving to the next.
            per_sequence = min(run.gap // length, remaining)
            n_used = min(run.n_sequences, remaining // per_sequence)
            placements.append(
                Placement(
                    length, run.first_sequence, n_used, per_sequence, capacity - run.gap
                )
            )
            remaining -= n_used * per_sequence
            insort(
                runs,
                _SequenceRun(
                    run.gap - per_sequence * length, run.first_sequence, n_used
                ),
            )
            if n_used < run.n_sequences:
                insort(
                    runs,
                    _SequenceRun(
                        run.gap, run.first_sequence + n_used, run.n_sequences - n_used
                    ),
                )
    return placements


def _pair_large_pieces(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Placement], list[_SequenceRun]]:
    """Start each sequence with the longest remaining piece and add the longest that fits, if any."""
    remaining, lengths = dict(counts), sorted(counts)
    placements, runs, n_sequences = [], [], 0
    while lengths:
        longest = lengths[-1]
        n_candidates = len(lengths) if remaining[longest] > 1 else len(lengths) - 1
        n_fitting = bisect_right(lengths, capacity - longest, hi=n_candidates)
        piece_lengths = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
        n = min(
            remaining[length] // piece_lengths.count(length) for length in piece_lengths
        )
        for length, offset in zip(piece_lengths, (0, longest)):
            placements.append(Placement(length, n_sequences, n, 1, offset))
            remaining[length] -= n
            if not remaining[length]:
                lengths.pop(bisect_left(lengths, length))
        runs.append(_SequenceRun(capacity - sum(piece_lengths), n_sequences, n))
        n_sequences += n
    return placements, sorted(runs)


def _group_placements_by_length(placements: list[Placement]) -> pa.Table:
    """Return one row per length, with its placements (``places``) and end positions (``ends``)."""
    rows_by_length: dict[int, dict] = {}
    for placement in placements:
        length = placement.length
        row = rows_by_length.setdefault(
            length, {"length": length, "n_pieces": 0, "ends": [], "places": []}
        )
        row["places"].append({"first": row["n_pieces"], **placement._asdict()})
        row["n_pieces"] += placement.n_sequences * placement.per_sequence
        row["ends"].append(row["n_pieces"])
    long_type = pa.int64()
    placement_type = pa.struct(
        dict.fromkeys(("first", "first_sequence", "per_sequence", "offset"), long_type)
    )
    schema = {
        "length": long_type,
        "n_pieces": long_type,
        "ends": pa.list_(long_type),
        "places": pa.list_(placement_type),
    }
    return pa.Table.from_pylist(list(rows_by_length.values()), pa.schema(schema))
