"""Test sequence packing against a sequential reference and with a lossless round trip."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.packing import (
    assemble_sequences,
    pack,
    plan_sequences,
    tokenize_into_pieces,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_records,
    with_colliding_columns,
)


def reference_packing(lengths, capacity):
    """Pair the large pieces greedily, then pack the rest using best-fit decreasing."""
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop()])
        if candidate_lengths := [
            n for n in large_lengths if n + sequences[-1][0] <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            sequences[-1].append(candidate_lengths[-1])
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_sequences := [
            pieces for pieces in sequences if sum(pieces) + length <= capacity
        ]:
            max(candidate_sequences, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


def sequence_sizes(packed_df):
    """Assert that each sequence is contiguous and return the sorted sequence lengths."""
    sizes = []
    rows = collect_records(packed_df, "sequence_id", "offset")
    for _, pieces in groupby(rows, lambda row: row["sequence_id"]):
        offsets, lengths = zip(*((row["offset"], row["length"]) for row in pieces))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        sizes.append(sum(lengths))
    return sorted(sizes)


def expected_pieces(tokenizer, text, capacity):
    token_ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    return [
        token_ids[start : start + capacity].tobytes()
        for start in range(0, len(token_ids), capacity)
    ]


@given(st.lists(st.integers(1, 24), max_size=60))
def test_packing_plan_matches_reference_implementation(lengths):
    sequences = defaultdict(list)
    for placement in plan_sequences(Counter(lengths), 24):
        for sequence_id in range(
            placement.first_sequence, placement.first_sequence + placement.n_sequences
        ):
            assert sum(sequences[sequence_id]) == placement.offset
            sequences[sequence_id] += [placement.length] * placement.per_sequence
    assert sorted(sum(sequences.values(), [])) == sorted(lengths)
    assert sorted(map(sum, sequences.values())) == sorted(
        map(sum, reference_packing(lengths, 24))
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert len(plan_sequences(dict(enumerate(counts, 1)), 2048)) < 20_000


def test_sample_corpus_matches_reference_packing(
    spark, corpus_dir, documents, tokenizer
):
    packed_df = queries.packed_sequences(spark, corpus_dir)
    expected = [
        (row["doc_id"], n, 2048 * n, len(ids) // 4, zlib.crc32(ids))
        for row in documents.to_pylist()
        for n, ids in enumerate(expected_pieces(tokenizer, row["text"], 2048))
    ]
    assert sorted(packed_df.drop("sequence_id", "offset").collect()) == expected
    sizes = sequence_sizes(packed_df)
    assert sizes == sorted(
        map(sum, reference_packing([piece[3] for piece in expected], 2048))
    )
    assert len(sizes) < 1.01 * sum(sizes) / 2048


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer, tokenizer_path
):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "twice", "twice", "no id"]
    docs_df = with_colliding_columns(
        make_corpus(spark, texts, [*range(len(texts) - 3), 77, 77, None])
    )
    sequences_df = assemble_sequences(
        pack(tokenize_into_pieces(docs_df, tokenizer_path, 64, 0), 64)
    )
    actual = [
        piece.tobytes()
        for row in sequences_df.collect()
        for piece in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    assert sorted(actual) == sorted(
        ids for t in texts for ids in expected_pieces(tokenizer, t, 64)
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_if_large):
    length_expr = "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    pieces_df = with_colliding_columns(spark.range(3000).selectExpr("id", length_expr))
    packed_df = pack(pieces_df, 50)
    assert_same_rows(pack(pieces_df.repartition(5), 50), packed_df)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert max(sequence_sizes(packed_df)) == 50 and packed_df.count() == 3000


def test_accepts_empty_input_and_map_columns_but_rejects_invalid_lengths(
    spark, tokenizer_path
):
    assert pack(
        tokenize_into_pieces(make_corpus(spark, []), tokenizer_path, 8, 0), 8
    ).isEmpty()
    assert (
        pack(spark.range(3).selectExpr("8 AS length", "map(1, 2) AS tags"), 8).count()
        == 3
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.range(10).selectExpr("nullif(id, 4) AS length"), 8)
