"""Tests for exact deduplication against reference SQL, with and without a history index."""

import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, substring

from hazecast.llm import queries
from hazecast.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_history_index,
    sha256,
)
from hazecast.llm.perfect_hash import PerfectHash
from hazecast.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    make_corpus,
    with_colliding_columns,
)


def one_byte(text):
    """Return a one-byte digest to force hash collisions."""
    return substring(sha256(text), 1, 1)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 20_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = pa.array([hashlib.sha256(b"%d" % n).digest() for n in range(n_keys + 50)])
    perfect_hash = PerfectHash.build(keys[:n_keys])
    assert sorted(perfect_hash.slots(keys[:n_keys])) == list(range(n_keys))
    assert all(-1 <= slot < n_keys for slot in perfect_hash.slots(keys[n_keys:]))
    assert 8 * len(perfect_hash.bits) <= 3.5 * n_keys + 32


def test_sample_documents_match_reference_sql(spark, corpus_dir, documents):
    expected = run_duckdb_query(EXACT_DUPLICATE_GROUPS, documents=documents)
    assert_same_rows(queries.exact_duplicate_groups(spark, corpus_dir), expected)


def test_handles_edge_case_texts_and_skewed_duplicates(spark, either_size):
    text_variants = [
        "a b",
        "a \t\r\n b",
        "a\x0b\x0cb",
        " a b",
        "\n a  b",
        "A b",
        "a\xa0b",
    ]
    docs = make_corpus(
        spark,
        [
            *(str(n * (n % 3 > 0)) for n in range(900)),
            *EDGE_CASE_TEXTS * 2,
            *text_variants,
        ],
    )
    groups = find_exact_duplicates(with_colliding_columns(docs), shard_keys=10)
    actual = groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")
    assert_same_rows(
        actual, run_duckdb_query(EXACT_DUPLICATE_GROUPS, documents=docs.toArrow())
    )


@pytest.mark.parametrize("digest", [sha256, one_byte])
def test_deduplicates_new_batch_against_saved_index(spark, tmp_path, digest):
    history = make_corpus(
        spark, [f"old {n % 300}" for n in range(400)], range(1000, 1400)
    )
    build_history_index(history, digest=digest).save(f"{tmp_path}/index")
    texts = [f"old  {n}" for n in range(50)] + [f"new {n // 2}" for n in range(400)]
    new_docs = make_corpus(spark, texts)
    groups = find_exact_duplicates(
        new_docs, DigestIndex.load(f"{tmp_path}/index", history, digest)
    )
    assert sorted(groups.drop("digest").collect()) == [
        *((n, 1000 + n, 1, False) for n in range(50)),
        *((n, n - n % 2, 2, n % 2 == 0) for n in range(50, 450)),
    ]


def test_handles_empty_input_and_duplicate_or_null_ids(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).isEmpty()
    groups = find_exact_duplicates(
        make_corpus(spark, [*"aaaabc"], [1, 1, 2, None, 2, None])
    ).drop("digest")
    assert sorted(groups.collect(), key=repr) == [
        *[(1, 1, 4, True)] * 2,
        (2, 1, 4, False),
        (2, 2, 1, True),
        (None, 1, 4, False),
        (None, None, 1, True),
    ]


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a  b"),
        (2, "own"),
        (None, "a\tb"),
        (3, None),
        (4, ""),
    ]
    rows += [(None, "nameless")] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    docs = docs.selectExpr("*", "map(1, 2) AS row", "'x' AS draw", "7 AS row_key")
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(None, "nameless"), (1, "a b"), (2, "own"), (3, None)]
    assert deduplicated.orderBy("doc_id").collect() == [
        (*row, {1: 2}, "x", 7) for row in expected
    ]
    assert drop_exact_duplicates(docs.limit(0)).isEmpty()
