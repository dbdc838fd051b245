"""Subword segmentation lattices and the forward-backward algorithm in log space."""

from dataclasses import dataclass
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hazecast.llm.batches import (
    sizes_to_offsets,
    to_python_values,
    find_run_offsets,
    offsets_to_run_ids,
)

_WORD_START = "▁"
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class Lattice:
    """A lattice with pieces as edges. Word ``i`` spans nodes ``bounds[i]`` to ``bounds[i + 1] - 1``.

    Edges are sorted into ``levels`` by their start offset within the word. An out-of-vocabulary
    character has an edge with ``piece = -1``; ``byte_edges`` and ``byte_pieces`` hold its byte
    fallback.
    """

    bounds: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    levels: np.ndarray
    byte_edges: np.ndarray
    byte_pieces: np.ndarray

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log marginal probability over all of its segmentations."""
        return self._forward(self._edge_weights(log_probs))[self.bounds[1:] - 1]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected piece counts over all segmentations, weighted by ``word_counts``."""
        weights = self._edge_weights(log_probs)
        forward = self._forward(weights)
        backward = self._backward(weights)
        word_idx = offsets_to_run_ids(self.bounds)[self.source]
        edge_log_probs = forward[self.source] + weights + backward[self.target]
        edge_counts = (
            np.exp(edge_log_probs - backward[self.bounds[word_idx]])
            * word_counts[word_idx]
        )
        piece_counts = np.bincount(self.piece + 1, edge_counts, len(log_probs) + 1)[1:]
        return piece_counts + np.bincount(
            self.byte_pieces, edge_counts[self.byte_edges], len(log_probs)
        )

    def _edge_weights(self, log_probs: np.ndarray) -> np.ndarray:
        weights = np.append(log_probs, 0.0)[self.piece]
        np.add.at(weights, self.byte_edges, log_probs[self.byte_pieces])
        return weights

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        levels = pairwise(self.levels)
        return self._sweep(self.bounds[:-1], self.source, self.target, weights, levels)

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        levels = reversed(list(pairwise(self.levels)))
        return self._sweep(
            self.bounds[1:] - 1, self.target, self.source, weights, levels
        )

    def _sweep(self, start_nodes, sources, targets, weights, levels) -> np.ndarray:
        log_mass = np.full(self.bounds[-1], -np.inf)
        log_mass[start_nodes] = 0.0
        for start, stop in levels:
            np.logaddexp.at(
                log_mass,
                targets[start:stop],
                log_mass[sources[start:stop]] + weights[start:stop],
            )
        return log_mass


class Vocabulary:
    """A trie of a SentencePiece model's pieces. Words are prefixed with a space."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        pieces = range(model.get_piece_size())
        self.end_piece = model.eos_id()
        self.scores = np.array([model.get_score(piece) for piece in pieces])
        # Without byte fallback, every byte maps to the unknown token.
        self._piece_of_byte = [
            model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]

        transitions: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        for piece in pieces:
            if (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_byte(piece)
            ):
                continue
            node = 0
            for char in model.id_to_piece(piece).replace(_WORD_START, " "):
                transition_key = node << _CODE_POINT_BITS | ord(char)
                node = transitions.setdefault(transition_key, len(transitions) + 1)
            piece_by_node[node] = piece
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def initial_log_probs(self) -> np.ndarray:
        """Convert the model's piece scores to normalized log probabilities.

        Unigram scores are already log probabilities. BPE scores are negated merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        are_ranks = np.all(self.scores == np.round(self.scores))
        log_weights = (
            -np.log1p(np.abs(self.scores)) if are_ranks else self.scores.copy()
        )
        unscored = self.scores == 0
        log_weights[unscored] = np.median(log_weights[~unscored])
        return log_weights - np.logaddexp.reduce(log_weights)

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice of piece matches by traversing the trie from all positions at once."""
        joined = "".join(f" {word}\n" for word in to_python_values(words))
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        bounds = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        # No piece contains this sentinel, so every traversal stops at the end of its word.
        code_points[bounds[1:] - 1] = (1 << _CODE_POINT_BITS) - 1

        starts = np.delete(np.arange(len(code_points)), bounds[1:] - 1)
        nodes, edges = np.zeros(len(starts), np.int64), []
        for length in count(1):
            transition_keys = (
                nodes << _CODE_POINT_BITS | code_points[starts + length - 1]
            )
            nodes = self._steps.get_indexer(transition_keys) + 1
            pieces = self._piece_at[nodes]
            matches = np.flatnonzero((pieces >= 0) | (length == 1))
            edges.append((starts[matches], starts[matches] + length, pieces[matches]))
            active = np.flatnonzero(nodes)
            if not len(active):
                break
            starts, nodes = starts[active], nodes[active]

        source, target, piece = map(np.concatenate, zip(*edges))
        depth = np.arange(len(code_points)) - np.repeat(bounds[:-1], np.diff(bounds))
        level = depth.astype(np.min_scalar_type(depth.max(initial=0)))[source]
        order = np.argsort(level, kind="stable")
        source, target, piece = source[order], target[order], piece[order]
        fallback_pairs = [
            (edge, self._piece_of_byte[byte])
            for edge in np.flatnonzero(piece < 0)
            for byte in joined[source[edge]].encode()
        ]
        byte_fallback = np.array(fallback_pairs, np.int64).reshape(-1, 2).T
        return Lattice(
            bounds,
            source,
            target,
            piece,
            find_run_offsets(level[order]),
            *byte_fallback,
        )


@lru_cache(maxsize=1)
def load_vocabulary(model_proto: bytes) -> Vocabulary:
    """Load the vocabulary trie, cached on each worker across tasks."""
    return Vocabulary(model_proto)
