"""Score documents by their marginal likelihood under a subword unigram model.

The model samples pieces independently from an existing vocabulary until it emits the end-of-text
token (Kudo, "Subword Regularization", 2018). A text's probability is the sum over all its
segmentations, computed with the forward algorithm. Pieces never span whitespace, so the sum
factorises over words.

The vocabulary is fixed. Piece probabilities are initialised from the vocabulary's scores and
fitted to all words of the training corpus by expectation-maximisation (EM). A smoothed word
unigram model over the same counts serves as the baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from hazecast.executors import Batches, map_batches
from hazecast.llm.batches import sizes_to_offsets, to_list_array, slice_batches
from hazecast.llm.joins import salted_join
from hazecast.llm.lattice import load_vocabulary
from hazecast.llm.texts import select_id_and_text, split_words, select_text
from hazecast.llm.tokenizing import broadcast_tokenizer
from hazecast.sources.scratch import store

# Additive smoothing for both word and piece counts.
_PSEUDO_COUNT = 0.5
# A lattice uses on the order of a hundred bytes per input character.
_LATTICE_BYTES = 128 << 10
_MAX_BROADCAST_WORD_LENGTH = 32


@dataclass(frozen=True)
class UnigramModel:
    """A fitted model with per-piece ``log_probs`` and the training corpus's ``word_counts``.

    ``n_tokens`` includes one end token per training document; ``n_distinct`` includes it once.
    """

    vocabulary: Broadcast
    log_probs: np.ndarray
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int


def train_unigram_model(
    docs: DataFrame, vocabulary_path: str, text_col: str = "text", n_iterations: int = 2
) -> UnigramModel:
    """Count ASCII-lowercased words and fit the piece probabilities of a SentencePiece vocabulary.

    If ``n_iterations=0`` or the input is empty, the vocabulary file's scores are used. Null text is
    treated as empty, and duplicate rows are counted separately.
    """
    texts = select_text(docs, text_col)

    def count_words(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            yield [words.distinct, np.bincount(words.codes)]

    partial_counts = map_batches(texts, count_words, "word string, n long")
    word_counts = store(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    n_words, n_distinct = word_counts.agg(F.sum("n"), F.count("*")).first()
    n_documents = texts.count()

    vocabulary = broadcast_tokenizer(docs.sparkSession, vocabulary_path)
    pieces = load_vocabulary(vocabulary.value)
    log_probs = pieces.initial_log_probs()
    for _ in range(n_iterations if n_documents else 0):
        piece_counts = (
            _compute_expected_counts(word_counts, vocabulary, log_probs) + _PSEUDO_COUNT
        )
        piece_counts[pieces.end_piece] += n_documents
        log_probs = np.log(piece_counts / piece_counts.sum())
    corpus_stats = (
        n_documents,
        (n_words or 0) + n_documents,
        n_distinct + (n_documents > 0),
    )
    return UnigramModel(vocabulary, log_probs, word_counts, *corpus_stats)


def score_documents(
    docs: DataFrame,
    model: UnigramModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    Tokens are the words plus one end token; known tokens are those seen in training. ``score`` is
    the log10 marginal probability of the full text, and ``base_score`` is its log10 probability
    under the word unigram model.

    Up to ``broadcast_words`` of the most frequent short words are broadcast and looked up map-side
    to avoid shuffling them. Counts for all other words come from a join, so no word is omitted.

    Null or empty text consists of the end token only. Every row is scored, including rows with null
    or duplicate ids. Other columns are ignored, and empty input returns an empty result.
    """
    partial_scores = _score_map_side(
        select_id_and_text(docs, id_col, text_col), model, broadcast_words
    )
    partial_scores = store(
        partial_scores.withColumn("row", monotonically_increasing_id()),
        "partial-scores",
    )
    rare_words = partial_scores.select("row", explode("rare_words").alias("word"))
    rare_totals = (
        salted_join(rare_words, model.word_counts, ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(log10(col("n") / _PSEUDO_COUNT + 1)).alias("rare_gain"),
        )
    )

    oov_log_prob = math.log10(
        _PSEUDO_COUNT / (model.n_tokens + _PSEUDO_COUNT * (model.n_distinct + 1))
    )
    end_gain = math.log10(model.n_documents / _PSEUDO_COUNT + 1)
    gain = col("gain") + coalesce("rare_gain", lit(0.0)) + end_gain
    n_known = (
        col("n_known") + coalesce("rare_known", lit(0)) + int(model.n_documents > 0)
    )
    return partial_scores.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (col("n_tokens") * oov_log_prob + gain).alias("base_score"),
        "score",
    )


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected corpus count under the current probabilities (the E-step)."""

    def accumulate_counts(batches: Batches) -> Iterator[list]:
        counts = np.zeros(len(log_probs))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            lattice = load_vocabulary(vocabulary.value).lattice(batch["word"])
            counts += lattice.expected_counts(log_probs, batch["n"].to_numpy())
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        word_counts, accumulate_counts, "piece int, uses double"
    )
    total_counts = np.zeros(len(log_probs))
    for piece, count in partial_counts.groupBy("piece").sum("uses").collect():
        total_counts[piece] = count
    return total_counts


def _compute_log_marginals(
    words: pa.Array, vocabulary: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    batches = slice_batches([pa.record_batch({"word": words})], "word", _LATTICE_BYTES)
    lattices = (
        load_vocabulary(vocabulary.value).lattice(batch["word"]) for batch in batches
    )
    return np.concatenate(
        [[], *(lattice.log_marginals(log_probs) for lattice in lattices)]
    )


def _collect_frequent_words(model: UnigramModel, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` most frequent short words, with ``n`` and ``log_marginal``."""
    vocabulary = model.vocabulary
    log_probs = model.log_probs
    short_words = model.word_counts.where(
        octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    # Select whole frequency buckets from a histogram of at most 64 * 8 rows.
    frequency_bucket = floor(8 * log2("n"))
    min_bucket, capacity = math.inf, max_words
    for bucket, size in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        capacity -= size
        if capacity >= 0:
            min_bucket = bucket

    def add_marginals(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield [
                *batch.columns,
                _compute_log_marginals(batch["word"], vocabulary, log_probs),
            ]

    schema = "word string, n long, log_marginal double"
    return map_batches(
        short_words.where(frequency_bucket >= min_bucket), add_marginals, schema
    ).toArrow()


def _score_map_side(
    texts: DataFrame, model: UnigramModel, broadcast_words: int
) -> DataFrame:
    """Compute the full ``score``, baseline terms for frequent words, and ``rare_words`` to join."""
    vocabulary = model.vocabulary
    log_probs = model.log_probs
    end_log_prob = log_probs[load_vocabulary(vocabulary.value).end_piece]
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(model, broadcast_words)
    )

    def score_batches(batches: Batches) -> Iterator[list]:
        lookup_table = broadcast_lookup.value
        word_index = pd.Index(lookup_table["word"].to_numpy(), dtype=object)
        gains = np.append(
            np.log10(lookup_table["n"].to_numpy() / _PSEUDO_COUNT + 1), 0.0
        )
        cached_marginals = np.append(lookup_table["log_marginal"].to_numpy(), 0.0)
        for batch in slice_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            lookup_indices = word_index.get_indexer(
                words.distinct.to_numpy(zero_copy_only=False)
            )
            is_rare = lookup_indices < 0
            marginals = cached_marginals[lookup_indices]
            distinct_rare = words.distinct.filter(is_rare)
            marginals[is_rare] = _compute_log_marginals(
                distinct_rare, vocabulary, log_probs
            )
            is_rare_token = is_rare[words.codes]
            rare_words = words.distinct.take(words.codes[is_rare_token])
            yield [
                batch["doc_id"],
                np.diff(words.bounds) + 1,
                words.sum_by_text(~is_rare),
                words.sum_by_text(gains[lookup_indices]),
                (words.sum_by_text(marginals) + end_log_prob) / math.log(10),
                to_list_array(
                    rare_words, sizes_to_offsets(is_rare_token)[words.bounds]
                ),
            ]

    schema = """doc_id long, n_tokens long, n_known long, gain double, score double,
        rare_words array<string>"""
    return map_batches(texts, score_batches, schema)
