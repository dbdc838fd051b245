"""Tests for line-level deduplication against reference SQL."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import sha2

from hazecast.llm import line_dedup, queries
from hazecast.llm.line_dedup import drop_repeated_lines, suspected_lines
from hazecast.llm.queries_sql import REMAINING_LINES
from hazecast.llm.texts import with_row_key
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    make_corpus,
    random_text,
    with_colliding_columns,
)
from tests.rows import collect_column

NOTICE = "This notice is long enough to be dropped, café."


def test_sample_documents_match_reference_sql(spark, corpus_dir, documents):
    expected = run_duckdb_query(REMAINING_LINES, documents=documents)
    assert_same_rows(queries.repeated_lines(spark, corpus_dir), expected)


@pytest.mark.parametrize("max_filter_bytes", [1, 1 << 20], ids=["overfull", "roomy"])
def test_handles_edge_case_lines_for_any_filter_size(
    spark, as_if_large, max_filter_bytes
):
    variants = [
        NOTICE,
        f" \t{NOTICE}\r",
        NOTICE.replace("This", "THIS"),
        f"{NOTICE}\n\n{NOTICE}\n",
    ]
    line_in_four_docs = random_text(12, 1)
    boundary_length_lines = f"{'é' * 39}\n{'\U0001f3ed' * 40}"
    unique_lines = "\n".join(f"line {n:040}" for n in range(60_000))
    texts = [
        *EDGE_CASE_TEXTS * 5,
        *(
            f"{variant}\n{line_in_four_docs}\n{line_in_four_docs}\n{boundary_length_lines}"
            for variant in variants
        ),
        f"{NOTICE.upper()}\n\xa0{NOTICE}\n{boundary_length_lines}",
        f"{unique_lines}\n{NOTICE}",
        f"{NOTICE}\n{NOTICE}",
    ]
    docs = make_corpus(spark, texts)
    options = {"keep": "last", "max_filter_bytes": max_filter_bytes}
    cleaned = drop_repeated_lines(with_colliding_columns(docs), **options)
    digests = cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")
    assert_same_rows(
        digests, run_duckdb_query(REMAINING_LINES, documents=docs.toArrow())
    )


def test_duplicate_candidates_have_few_false_positives(spark):
    texts = [
        "\n".join([NOTICE, *(f"{n} {k:040}" for k in range(100))]) for n in range(200)
    ]
    keys = collect_column(
        suspected_lines(with_row_key(make_corpus(spark, texts)), 40, 1 << 20), "key"
    )
    assert keys.count(NOTICE.lower()) == 200 and len(keys) < 200 + 0.02 * 20_000


def test_keeps_line_in_first_document_with_duplicate_or_null_ids(spark):
    texts = [f"{NOTICE}\n{suffix}" for suffix in "aabbc"] + ["d"]
    cleaned = drop_repeated_lines(make_corpus(spark, texts, [1, 1, 2, 2, None, 2]))
    assert sorted(collect_column(cleaned, "text")) == [*texts[:2], "b", "b", "c", "d"]
    assert drop_repeated_lines(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("options", "n_joined"),
    [({}, 0), ({"max_shared_bytes": 200}, 4), ({"max_shared_bytes": 0}, 19)],
    ids=["all shared", "one shared", "none shared"],
)
def test_joins_only_documents_with_non_broadcast_lines_to_drop(
    spark, options, n_joined
):
    rare_line = "A rarer line, which only five of the documents hold."
    texts = [
        f"{n}\n{NOTICE}\n" + (f"{rare_line}\n {NOTICE}" if n < 5 else "")
        for n in range(20)
    ]
    docs = make_corpus(spark, [*texts, None, ""])
    with patch.object(
        line_dedup, "annotate", wraps=line_dedup.annotate
    ) as annotate_spy:
        cleaned = drop_repeated_lines(docs, keep="last", **options)
    assert annotate_spy.call_args.args[1].count() == n_joined
    digests = cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")
    assert_same_rows(
        digests, run_duckdb_query(REMAINING_LINES, documents=docs.toArrow())
    )
