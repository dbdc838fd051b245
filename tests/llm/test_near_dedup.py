"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazecast.llm import near_dedup, queries
from hazecast.llm.minhash import MinHash
from hazecast.llm.near_dedup import find_near_duplicates
from hazecast.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    make_corpus,
    random_text,
    with_colliding_columns,
)

MINHASH = MinHash(shingle_words=4)


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_sketch_pairs(n_common, n_pairs=1500):
    """Return MinHash sketches for set pairs with intersection size ``n_common`` and union size 100."""
    elements = np.random.default_rng(0).integers(
        1 << 64, size=(n_pairs, 100), dtype=np.uint64
    )
    n_exclusive = (100 - n_common) // 2
    return MINHASH.sketch(
        [*elements[:, n_exclusive:], *elements[:, : 100 - n_exclusive]]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAÉé \n\x0b\x1c\xa0", max_size=30), min_size=1, max_size=5))
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashed = [set(hashes) for hashes in MINHASH.hashed_shingles(pa.array(texts))]
    exact = [MINHASH.shingles(text.encode()) for text in texts]
    hashed_overlaps, exact_overlaps = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, exact)
    )
    assert hashed_overlaps == exact_overlaps


@pytest.mark.parametrize(("n_common", "n_surviving"), [(80, 1500), (50, 0)])
def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(n_common, n_surviving):
    buckets, signatures = make_sketch_pairs(n_common)
    collisions = buckets[:1500] == buckets[1500:]
    assert collisions.mean() == pytest.approx(
        (n_common / 100) ** MINHASH.band_rows, abs=0.01
    )
    assert collisions.any(axis=1).sum() >= n_surviving
    assert (
        len(MINHASH.survivors(signatures, np.arange(1500), np.arange(1500, 3000)))
        == n_surviving
    )


def test_pruning_thresholds_match_posterior_probability():
    rates = np.linspace(0, 1, 200_001)
    for batch, min_matches in enumerate(MINHASH.matches_needed, 1):
        densities = (
            rates**m * (1 - rates) ** (32 * batch - m)
            for m in (min_matches - 1, min_matches)
        )
        pruned_posterior, retained_posterior = (
            d[rates >= 0.8 + 0.2 / 256].sum() / d.sum() for d in densities
        )
        assert pruned_posterior < MINHASH.miss_probability <= retained_posterior


def test_sample_corpus_matches_reference_sql(spark, corpus_dir, documents):
    expected = run_duckdb_query(NEAR_DUPLICATE_GROUPS, documents=documents)
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_handles_transitive_matches_dense_clusters_and_edge_cases_with_small_tiles(
    spark, as_if_large
):
    words = random_text(400, 1).split()
    base_text = random_text(100, 2)
    boilerplate = random_text(60, 3)
    boundary_words = random_text(13, 4).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(words[start : start + 103]) for start in range(0, 290, 10)),
        *(apply_random_edits(base_text, 1 + n % 3, n) for n in range(150)),
        *(f"{boilerplate} {random_text(5 + n % 9, 100 + n)}" for n in range(90)),
        *[
            " ".join(boundary_words),
            " ".join(boundary_words[:11]),
            " ".join(boundary_words[3:]),
        ],
        *[
            "One two",
            "one\tTWO ",
            "one two three",
            "ÉTÉ",
            "été",
            apply_random_edits(EDGE_CASE_TEXTS[-1], 200, 1),
        ],
    ]
    random.Random(0).shuffle(texts)
    docs_df = make_corpus(spark, texts)
    result_df = find_near_duplicates(
        with_colliding_columns(docs_df), MINHASH, block_rows=8
    )
    assert_same_rows(
        result_df, run_duckdb_query(NEAR_DUPLICATE_GROUPS, documents=docs_df.toArrow())
    )


def test_tile_assignments_scale_linearly_with_component_size(spark):
    members_df = spark.range(20_000).selectExpr(
        "1L AS bucket",
        "0 AS band",
        "id AS doc_id",
        "100L AS n_bytes",
        "-1L AS pivot",
        "20000 AS n",
    )
    roots_df = spark.range(11, 20_000).selectExpr("id AS node", "10L AS root")
    tile_sizes_df = (
        near_dedup._assign_remaining_tiles(members_df, roots_df, block_rows=500)
        .groupBy("tile")
        .count()
    )
    n_assignments, max_tile_size = tile_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert n_assignments < 21_000 and max_tile_size < 600


def test_assigns_members_once_and_replicates_pivot_across_small_tiles(spark):
    members_df = spark.range(20_000).selectExpr(
        "posexplode(array(7L, 8L)) AS (band, bucket)",
        "id AS doc_id",
        "if(id % 100 = 1, 500000L, 100L) AS n_bytes",
        "0L AS pivot",
        "20000L AS n",
    )
    assignments = near_dedup._assign_pivot_tiles(members_df).toPandas()
    pivots = assignments[assignments.doc_id == 0]
    non_pivots = assignments[assignments.doc_id != 0]
    assert sorted(non_pivots.doc_id) == list(range(1, 20_000))
    assert sorted(pivots.tile) == sorted(set(non_pivots.tile)) and len(pivots) < 1500
    assert non_pivots.tile.value_counts().max() < 64
    assert non_pivots[non_pivots.doc_id % 100 == 1].tile.value_counts().max() < 4


def test_handles_empty_input_and_duplicate_or_null_ids(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()
    text_a = random_text(200, 1)
    text_b = random_text(200, 2)
    texts = [text_a, text_a, text_a, text_a, text_b, apply_random_edits(text_b, 1, 1)]
    result_df = find_near_duplicates(
        make_corpus(spark, texts, [1, 1, None, 2, 2, 3])
    ).drop("n_shingles")
    expected = [
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
        (None, None, True),
    ]
    assert sorted(result_df.collect(), key=repr) == expected
