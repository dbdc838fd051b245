"""Tests that encoding with chunk reuse matches tokenizing the full text."""

import hashlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazecast.llm import queries
from hazecast.llm.chunk_encoding import (
    find_chunk_offsets,
    decode_documents,
    encode_documents,
    join_chunks,
)
from hazecast.llm.tokenizing import Codec, vocabulary_path
from hazecast.sources.tables import small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    collect_records,
    with_colliding_columns,
)

FRAGMENTS = [
    *"a Z's.1é\u0301\n\t\xa0Σ",
    " ",
    "  ",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "!?",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def path(request):
    return vocabulary_path(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return Codec(Path(path).read_bytes())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_token_ids_match_reference_tokenizer(
    spark, corpus_dir, documents, tokenizer
):
    rows = collect_records(queries.token_digests(spark, corpus_dir), "doc_id")
    for row, text in zip(rows, documents["text"].to_pylist(), strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            sha256(" ".join(map(str, ids))),
        )
        assert row["decoded_sha256"] == sha256(
            tokenizer.decode(ids, skip_special_tokens=False)
        )
    assert any(row["reused_bytes"] for row in rows)


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=EDGE_CASE_TEXT_STRATEGY | st.text(),
    cuts=st.sets(st.integers(1, 60), max_size=8),
)
def test_encoding_is_independent_of_chunk_boundaries(codec, text, cuts):
    bounds = sorted({0, len(text), *(cut for cut in cuts if cut < len(text))})
    chunks = [
        (text[a:b].encode(), codec.encode_one(text[a:b])) for a, b in pairwise(bounds)
    ]
    assert join_chunks(chunks, codec.encode_phrase) == codec.encode_one(text)
    assert codec.encode(pa.array([text])).to_pylist() == [codec.encode_one(text)]


def test_chunk_boundaries_are_content_defined():
    def get_offsets_from_end(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return set(
            len(data) - find_chunk_offsets(data, np.array([0, len(data)]), 256)[1:]
        )

    passage = random_text(2000, 1, "abcdé漢")
    assert 30 < len(get_offsets_from_end(passage)) < 90
    assert get_offsets_from_end(passage) <= get_offsets_from_end(
        random_text(77, 2) + passage
    )


def test_edge_case_and_duplicate_documents_round_trip(spark, path, as_if_large):
    passage = random_text(600, 1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(f"{random_text(n, n)}{passage}{random_text(9, -n)}" for n in range(12)),
        passage,
    ]
    doc_ids = [*range(len(texts) - 4), 3, None, None, 7]
    docs = with_colliding_columns(make_corpus(spark, [*texts, passage], [*doc_ids, 7]))
    encoded = encode_documents(docs, path, decode=True).toArrow()
    reference_tokenizer = Tokenizer.from_file(path)

    expected = []
    for doc_id, text in zip([*doc_ids, 7], [*texts, passage]):
        token_ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append({"doc_id": doc_id, "ids": token_ids, "decoded": decoded})
    actual = encoded.drop_columns("reused_bytes").to_pylist()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sum(encoded["reused_bytes"].to_pylist()) > 2 * 0.9 * len(EDGE_CASE_TEXTS[-1])
    decoded_separately = decode_documents(
        spark.createDataFrame(encoded), path
    ).toArrow()
    assert sorted(decoded_separately["decoded"].to_pylist()) == sorted(
        encoded["decoded"].to_pylist()
    )


def test_handles_empty_input_and_invalid_token_ids(spark, tokenizer_path):
    assert encode_documents(make_corpus(spark, []), tokenizer_path).isEmpty()
    records = [{"doc_id": 1, "ids": None}, {"doc_id": 2, "ids": [None, -1, 0, 10**6]}]
    encoded = small_table(spark, records, "doc_id long, ids array<int>")
    assert sorted(decode_documents(encoded, tokenizer_path).collect()) == [
        (1, ""),
        (2, "!"),
    ]
