"""Shingling, MinHash sketches and Bayesian pruning of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.batches import hash_values, offsets_to_run_ids
from hazecast.llm.texts import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512
# Signatures store one byte per MinHash value, so distinct values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate search.

    Two texts are similar if their sets of ``shingle_words``-word shingles have a Jaccard index of
    at least ``threshold_percent``. They form a candidate pair if they match in any of ``n_bands``
    bands of ``band_rows`` MinHash values; with the defaults, the false negative rate at the
    threshold is 2 in 100,000. A candidate is pruned once its posterior probability of being similar
    falls below ``miss_probability``, which is checked after each of ``n_batches`` batches of
    additional MinHash values.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    n_bands: int = 36
    band_rows: int = 6
    n_batches: int = 8
    batch_size: int = 32
    miss_probability: float = 1e-6
    seed: int = 0

    def is_similar(self, n_common, n_left, n_right):
        """Check whether the given intersection and set sizes meet the Jaccard threshold."""
        return 100 * n_common >= self.threshold_percent * (n_left + n_right - n_common)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a UTF-8 text. Text with too few words is one shingle."""
        words = text.lower().split()
        return set(
            zip(*(words[n:] for n in range(min(self.shingle_words, len(words)))))
        )

    def hashed_shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad between texts so that a short text still produces one complete shingle.
        padding = self.shingle_words - 1
        n_positions = len(words.codes) + padding * len(texts)
        padded = np.zeros(n_positions + padding, np.uint64)
        positions = np.arange(len(words.codes)) + padding * offsets_to_run_ids(
            words.bounds
        )
        padded[positions] = hash_values(words.distinct)[words.codes]
        hashes = np.zeros(n_positions, np.uint64)
        for offset in range(self.shingle_words):
            hashes = (
                (hashes >> 29) ^ hashes ^ padded[offset : offset + n_positions]
            ) * _HASH_MULTIPLIER

        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        for start, n_words in zip(starts.tolist(), np.diff(words.bounds).tolist()):
            doc_hashes = np.sort(
                hashes[start : start + max(n_words - padding, min(n_words, 1))]
            )
            yield np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each hashed set's LSH bucket per band and a signature independent of the bands."""
        minhashes = np.full(
            (len(shingle_sets), len(self._multipliers)), 0xFFFFFFFF, np.uint32
        )
        for doc_minhashes, hashes in zip(minhashes, shingle_sets):
            values = (hashes >> 32).astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                permuted = (
                    values[start : start + _SHINGLES_PER_BATCH, None]
                    * self._multipliers
                )
                np.minimum(doc_minhashes, permuted.min(axis=0), out=doc_minhashes)
        n_band_hashes = self.n_bands * self.band_rows
        buckets = np.arange(self.n_bands, dtype=np.uint64) * _HASH_MULTIPLIER
        for row in np.hsplit(minhashes[:, :n_band_hashes], self.band_rows):
            buckets = ((buckets >> 29) ^ buckets ^ row) * _HASH_MULTIPLIER
        return buckets.view(np.int64), (
            minhashes[:, n_band_hashes:] * _HASH_MULTIPLIER >> 56
        ).astype(np.uint8)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of candidate pairs whose signatures pass pruning in every batch."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, self.n_batches), self.matches_needed
        ):
            matches += (batch[left[active]] == batch[right[active]]).sum(axis=1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(active):
                break
        return active

    @cached_property
    def matches_needed(self) -> list[int]:
        """Minimum cumulative matches after each batch for a posterior of ``miss_probability``.

        With a uniform prior on the match rate, m matches in n comparisons give the posterior
        Beta(m + 1, n - m + 1). Its mass above a given rate equals the binomial CDF P(X <= m) for
        n + 1 trials.
        """
        threshold = self.threshold_percent / 100
        rate = min(threshold + (1 - threshold) * _COLLISION_PROBABILITY, 1 - 1e-12)
        min_matches = []
        for batch in range(1, self.n_batches + 1):
            n = batch * self.batch_size + 1
            log_pmf = [
                math.log(math.comb(n, m))
                + m * math.log(rate)
                + (n - m) * math.log1p(-rate)
                for m in range(n)
            ]
            posterior = np.cumsum(np.exp(log_pmf))
            min_matches.append(
                min(int(posterior.searchsorted(self.miss_probability)), n - 1)
            )
        return min_matches

    @cached_property
    def _multipliers(self) -> np.ndarray:
        n_hashes = self.n_bands * self.band_rows + self.n_batches * self.batch_size
        rng = np.random.default_rng(self.seed)
        return rng.integers(1 << 32, size=n_hashes, dtype=np.uint32) | 1
