"""Language identification with error-correcting output codes.

Each language has a codeword (Dietterich and Bakiri, 1995). Each bit has a linear classifier over
hashed character n-grams that separates languages with a 1 from those with a 0. The predicted
language is the one whose codeword minimizes the loss against the classifier margins. Each bit's
loss is weighted by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2010).
A prediction is ambiguous if a second codeword is almost as close, or if no codeword is close.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from hazecast.executors import Batches, map_batches, ship_library
from hazecast.llm.batches import (
    sizes_to_offsets,
    to_python_values,
    slice_batches,
    sum_runs,
)
from hazecast.llm.texts import Words, column_named, split_words

UNDETERMINED = "und"

# These two limits bound the size of the collected counts and the broadcast weights.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17

_N_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
# Weight of the all-language background distribution used to smooth n-gram frequencies.
_SMOOTHING = 0.01
# Pseudocount of neutral n-grams added to every text, which lowers confidence on short texts.
_PRIOR_NGRAMS = 12
# Target log-odds of a bit for a typical text in the language it finds hardest to classify.
_TYPICAL_MARGIN = 4.0
# An uninformative text has a loss of log 2 against every codeword; a typical text has 0.02.
_OUTLIER_LOSS = 0.4

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language ``codewords`` (-1 or 1) and ``loss_weights``, and per-bit n-gram ``weights``."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds per bit, and whether the text contains a letter."""
        words = split_words(texts)
        buckets, offsets = _hash_ngrams(words)
        n_ngrams = words.sum_by_text(np.diff(offsets))
        sums = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            sums[:, bit] = words.sum_by_text(sum_runs(weights.take(buckets), offsets))
        return sums / (n_ngrams + _PRIOR_NGRAMS)[:, None], n_ngrams > 0

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text against each language's codeword."""
        positive_loss = (
            np.logaddexp(0, -margins) @ (self.loss_weights * (self.codewords > 0)).T
        )
        negative_loss = (
            np.logaddexp(0, margins) @ (self.loss_weights * (self.codewords < 0)).T
        )
        return positive_loss + negative_loss

    def classify(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        """Predict the language of each text. Texts must be non-null."""
        margins, has_letter = self.margins(texts)
        losses = self.losses(margins)
        min_loss = losses.min(axis=1)
        # Two codewords differ in about half of the bits, so twice the loss gives log-odds.
        odds = np.exp(-2 * (losses - min_loss[:, None]))
        probs = odds / odds.sum(axis=1, keepdims=True) * has_letter[:, None]
        second_score, top_score = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)[
            :, -2:
        ].T
        label_idx = np.where(has_letter, losses.argmin(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_idx)
        ambiguous = (
            (top_score - second_score < min_score_gap)
            | (min_loss > _OUTLIER_LOSS)
            | ~has_letter
        )
        fields = [labels, pa.array(top_score), pa.array(ambiguous)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "ambiguous"])


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    id_col: str = "doc_id",
    rows_per_language: int = 10_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on full texts, sampling up to about ``rows_per_language`` rows for each language.

    The id is used only for sampling. Rows with no label or no letters contribute nothing.
    If no rows remain, the model has no languages and predicts every text as undetermined.
    """
    text, label = (column_named(name).cast("string") for name in (text_col, label_col))
    sample_hash = pmod(xxhash64(lit(seed), column_named(id_col), text), 1 << 40) / (
        1 << 40
    )
    labelled = docs.select(
        text.alias("text"), label.alias("label"), sample_hash.alias("draw")
    )
    labelled = labelled.filter("label IS NOT NULL")
    label_counts = dict(
        labelled.groupBy("label").count().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    fractions = lit([rows_per_language / n for n in label_counts.values()]).cast(
        "array<double>"
    )
    sample = _encode_labels(labelled, tuple(label_counts)).filter(
        col("draw") < fractions[col("language")]
    )
    ngram_counts = _count_ngrams(sample, len(label_counts))

    has_ngrams = ngram_counts.any(axis=1)
    languages = tuple(compress(label_counts, has_ngrams))
    codewords = make_codewords(len(languages), seed)
    if not languages:
        return LanguageModel(languages, codewords, np.zeros((0, _N_BUCKETS)), codewords)
    weights = _compute_bit_weights(ngram_counts[has_ngrams], codewords)
    model = LanguageModel(languages, codewords, weights, np.ones(codewords.shape))
    correct_counts = _count_correct_bits(_encode_labels(sample, languages), model)
    return replace(
        model, loss_weights=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column, min_score_gap: float = 0.2
) -> Column:
    """Classify the full text into a struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``, or if it is far
    from all codewords, as with mixed or unknown languages. Ties go to the first language by name.
    Text that is null or has no letters is ``und`` and ambiguous, with a score of 0.
    """
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), lit(True)).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def classify(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts.fill_null("")})])
        return pa.concat_arrays(
            [
                broadcast_model.value.classify(batch["text"], min_score_gap)
                for batch in batches
            ]
        )

    return classify(text.cast("string"))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score_gap: float = 0.2,
) -> DataFrame:
    """Add the ``predict_language`` fields as columns, replacing any with the same names."""
    prediction = predict_language(
        docs.sparkSession, model, column_named(text_col), min_score_gap
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score_gap: float = 0.2,
) -> DataFrame:
    """Return the rows with an unambiguous language prediction, with their columns unchanged."""
    prediction = predict_language(
        docs.sparkSession, model, column_named(text_col), min_score_gap
    )
    return docs.filter(~prediction["ambiguous"])


def make_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build an exhaustive code for a few languages, or a well-separated random code for more."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.tile((np.arange(n_languages) % 2 * 2 - 1)[:, None], n_bits)
    rng = np.random.default_rng(seed)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _hash_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets of the distinct words, and each word's offset into them.

    Hashing is case-insensitive, and non-letters count as word boundaries. An n-gram must have a
    letter within its first two positions, and may have boundaries only at its ends.
    """
    lowered = pc.utf8_lower(words.distinct)
    joined = " ".join(["", *to_python_values(lowered)]) + " " * _MAX_NGRAM_LENGTH
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    n_positions = len(code_points) - _MAX_NGRAM_LENGTH

    buckets = np.empty((n_positions, _MAX_NGRAM_LENGTH), np.int32)
    valid = np.empty((n_positions, _MAX_NGRAM_LENGTH), bool)
    hashes = np.zeros(n_positions, np.uint32)
    inside_word = np.ones(n_positions, bool)
    for last in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes >> 15) ^ hashes ^ code_points[last : last + n_positions]
        ) * _HASH_MULTIPLIER
        buckets[:, last] = hashes >> (32 - _BUCKET_BITS)
        if last < 2:
            valid[:, last] = (
                is_letter[:n_positions] | is_letter[last : last + n_positions]
            )
        else:
            inside_word &= is_letter[last - 1 : last - 1 + n_positions]
            valid[:, last] = inside_word
    valid_idx = np.flatnonzero(valid)
    word_starts = sizes_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)
    return buckets.ravel()[valid_idx].astype(np.intp), valid_idx.searchsorted(
        word_starts * _MAX_NGRAM_LENGTH
    )


def _encode_labels(labelled: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Add the label's index in ``languages`` as ``language``; drop null text and unknown labels."""
    position = array_position(lit(list(languages)).cast("array<string>"), col("label"))
    indexed = labelled.withColumn(
        "language", when(position > 0, position - 1).cast("int")
    )
    return indexed.filter("language IS NOT NULL AND text IS NOT NULL")


def _count_ngrams(sample: DataFrame, n_languages: int) -> np.ndarray:
    def count_batch_ngrams(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            for language in pc.unique(batch["language"]).to_pylist():
                words = split_words(
                    batch["text"].filter(pc.equal(batch["language"], language))
                )
                buckets, offsets = _hash_ngrams(words)
                occurrences = np.repeat(np.bincount(words.codes), np.diff(offsets))
                counts = np.bincount(buckets, occurrences, _N_BUCKETS)
                observed = np.flatnonzero(counts)
                yield [language * _N_BUCKETS + observed, counts[observed]]

    partial_counts = map_batches(sample, count_batch_ngrams, "cell long, n double")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((n_languages, _N_BUCKETS), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_bit_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute each bit's log ratios of n-gram frequencies, centred between its two classes."""
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    observed = freqs.any(axis=0)
    freqs = freqs[:, observed]
    smoothing = _SMOOTHING * freqs.mean(axis=0)
    weights = np.zeros((codewords.shape[1], _N_BUCKETS), np.float32)
    for bit, is_positive in enumerate(codewords.T > 0):
        pos_freqs = freqs[is_positive].mean(axis=0)
        neg_freqs = freqs[~is_positive].mean(axis=0)
        log_ratios = np.log((pos_freqs + smoothing) / (neg_freqs + smoothing))
        expected_scores = freqs @ log_ratios
        min_pos = expected_scores[is_positive].min()
        max_neg = expected_scores[~is_positive].max()
        half_gap = max((min_pos - max_neg) / 2, 0.1)
        weights[bit, observed] = (
            (log_ratios - (min_pos + max_neg) / 2) * _TYPICAL_MARGIN / half_gap
        )
    return weights


def _count_correct_bits(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Count correct predictions per language and bit, with add-one smoothing."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def count_correct(batches: Batches) -> Iterator[list]:
        codewords = broadcast_model.value.codewords
        counts = np.zeros(codewords.shape, np.int64)
        for batch in slice_batches(batches):
            language = batch["language"].to_numpy()
            margins, _ = broadcast_model.value.margins(batch["text"])
            np.add.at(counts, language, margins * codewords[language] > 0)
        yield [np.arange(counts.size), counts.ravel()]

    correct_counts = np.ones(model.codewords.shape)
    partial_counts = map_batches(sample, count_correct, "cell long, n long")
    for cell, n in partial_counts.groupBy("cell").sum("n").collect():
        correct_counts.ravel()[cell] += n
    return correct_counts
