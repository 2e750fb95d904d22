"""A linear-chain conditional random field over words, with hashed features and learned transitions.

Each text is one chain. It is split into segments only to vectorize over all segments in a batch. Each sweep passes
its messages across segment boundaries to the next sweep, until they converge. That takes at most one sweep per
segment, and usually two in total, because the influence of an incoming message decays quickly along the chain.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from postvigil.llm.arrays import RowGroups, sizes_to_offsets, scramble, segment_indices
from postvigil.llm.words import TokenizedTexts

SEGMENT_WORDS = 128

# A boundary message has converged once its relative change in a sweep is within this tolerance.
BOUNDARY_TOLERANCE = 1e-10

LEARNING_RATE = 0.3


def iter_epochs(batches: Sequence, min_steps: int) -> Iterator:
    """Cycle through ``batches`` for two epochs or ``min_steps`` steps, whichever is longer."""
    return itertools.islice(itertools.cycle(batches), max(2 * len(batches), min_steps))


class Features:
    """Hashed features for each distinct word in a batch of texts."""

    def __init__(self, words: TokenizedTexts):
        groups = RowGroups(words.keys)
        self._words = words
        self._owners = []
        self._hashes = []
        self.keys = words.keys[groups.firsts]
        self.numbers = groups.numbers()
        self._starts = words.starts[groups.firsts]
        self._ends = words.ends[groups.firsts]
        self.add(np.zeros(len(self.keys), np.uint64)).add(self.keys)

    def add(self, values: np.ndarray, word_idx: np.ndarray | None = None) -> Features:
        """Add a feature type, with one value per distinct word or per entry of ``word_idx``."""
        self._hashes.append(scramble(values + np.uint64(len(self._hashes) << 56)))
        self._owners.append(np.arange(len(values)) if word_idx is None else word_idx)
        return self

    def add_affixes(
        self, prefix_lengths: Iterable[int], suffix_lengths: Iterable[int]
    ) -> Features:
        """Add each word's prefixes and suffixes of the given lengths."""
        for length in prefix_lengths:
            self.add(
                self._words.hash_between(
                    self._starts, np.minimum(self._starts + length, self._ends)
                )
            )
        for length in suffix_lengths:
            self.add(
                self._words.hash_between(
                    np.maximum(self._ends - length, self._starts), self._ends
                )
            )
        return self

    def add_ngrams(self, lengths: Iterable[int]) -> Features:
        """Add each word's character n-grams of the given lengths."""
        for length in lengths:
            word_idx, offsets = segment_indices(
                np.maximum(self._ends - self._starts - length + 1, 0)
            )
            starts = self._starts[word_idx] + offsets
            self.add(self._words.hash_between(starts, starts + length), word_idx)
        return self

    def hashed(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's word index and its index into the ``2 ** bits`` weights."""
        return np.concatenate(self._owners), (
            np.concatenate(self._hashes) >> 64 - bits
        ).view(np.int64)


class Chains:
    """Word sequences of lengths ``counts`` in time-major layout, with the longest segment first within each step."""

    def __init__(self, features: Features, counts: np.ndarray, bits: int):
        self.owners, self.features = features.hashed(bits)
        self.different_words = len(features.keys)
        segments, steps = np.divmod(segment_indices(counts)[1], SEGMENT_WORDS)
        lengths = np.diff(np.flatnonzero(steps == 0), append=len(steps))
        offsets = sizes_to_offsets(np.bincount(steps, minlength=1))
        self.places = offsets[steps] + np.repeat(
            np.argsort(np.argsort(-lengths, kind="stable")), lengths
        )
        self.numbers = self.by_step(features.numbers)
        self.openings = slice(0, offsets[1])
        # (previous words, current words) slices for each step after the first.
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                offsets.tolist(), offsets[1:].tolist(), offsets[2:].tolist()
            )
        ]
        # (previous words, current words) positions at the segment boundaries within a chain.
        boundaries = np.flatnonzero((steps == 0) & (segments > 0))
        self.seams = self.places[boundaries - 1], self.places[boundaries]
        self.most_segments = segments.max(initial=0) + 1

    def by_step(self, values: np.ndarray) -> np.ndarray:
        """Reorder ``values`` from text order to time-major order."""
        reordered = np.empty_like(values)
        reordered[self.places] = values
        return reordered


@dataclass
class Crf:
    """A CRF parameterized by ``weights[label, feature]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the ``[label, word]`` marginal probabilities, in text order."""
        return self._forward_backward(chains)[0].take(chains.places, axis=1)

    @classmethod
    def fit(
        cls, batches: Iterable[tuple[Chains, np.ndarray]], num_labels: int, bits: int
    ) -> Crf:
        """Maximize the likelihood of the word labels with AdaGrad, taking one step per batch."""
        crf = cls(
            np.zeros((num_labels, 1 << bits), np.float32),
            np.zeros((num_labels, num_labels), np.float32),
        )
        accumulators = [np.ones_like(crf.weights), np.ones_like(crf.transitions)]
        for chains, labels in batches:
            for params, acc, grad in zip(
                (crf.weights, crf.transitions),
                accumulators,
                crf.gradient(chains, labels),
            ):
                acc += grad * grad
                params += LEARNING_RATE * grad / np.sqrt(acc)
        return crf

    def gradient(
        self, chains: Chains, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the log-likelihood of ``labels`` with respect to the weights and transitions."""
        num_labels, num_features = self.weights.shape
        marginals, expected_counts = self._forward_backward(chains)
        one_hot = np.eye(num_labels)[:, chains.by_step(labels)]
        observed_counts = sum(
            one_hot[:, prev] @ one_hot[:, curr].T
            for prev, curr in [*chains.steps, chains.seams]
        )
        word_grads = (
            np.bincount(chains.numbers, row, chains.different_words)
            for row in one_hot - marginals
        )
        feature_grads = [
            np.bincount(chains.features, row[chains.owners], num_features)
            for row in word_grads
        ]
        return np.array(feature_grads, np.float32), (
            observed_counts - expected_counts
        ).astype(np.float32)

    def _forward_backward(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals in time-major order and the expected transition counts."""
        feature_weights = (row[chains.features] for row in self.weights)
        scores = np.array(
            [
                np.bincount(chains.owners, row, chains.different_words)
                for row in feature_weights
            ]
        )
        emissions = np.exp(scores - scores.max(axis=0)).take(chains.numbers, axis=1)
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        return _backward_pass(
            chains, _forward(chains, emissions, exp_transitions), exp_transitions
        )


def _forward(
    chains: Chains, emissions: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Return the probability of each label at each word, conditioned on the words up to that position."""
    segment_ends, segment_starts = chains.seams
    beliefs = np.empty_like(emissions)
    boundary_messages = np.ones((len(exp_transitions), len(segment_starts)))
    for _ in range(chains.most_segments):
        beliefs[:] = emissions
        beliefs[:, segment_starts] *= boundary_messages
        beliefs[:, chains.openings] /= beliefs[:, chains.openings].sum(axis=0)
        for prev, curr in chains.steps:
            beliefs[:, curr] *= exp_transitions.T @ beliefs[:, prev]
            beliefs[:, curr] /= beliefs[:, curr].sum(axis=0)
        prev_messages = boundary_messages
        boundary_messages = exp_transitions.T @ beliefs[:, segment_ends]
        if np.allclose(prev_messages, boundary_messages, BOUNDARY_TOLERANCE, atol=0):
            break
    return beliefs


def _backward_pass(
    chains: Chains, forward: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Smooth the ``forward`` probabilities with the later words. Return marginals and expected transition counts."""
    segment_ends, segment_starts = chains.seams
    beliefs = np.empty_like(forward)
    boundary_messages = np.ones((len(exp_transitions), len(segment_ends)))
    for _ in range(chains.most_segments):
        beliefs[:], pairwise_sums = forward, np.zeros_like(exp_transitions)
        beliefs[:, segment_ends] *= boundary_messages
        for prev, curr in reversed(chains.steps):
            ratios = beliefs[:, curr] / (exp_transitions.T @ forward[:, prev])
            pairwise_sums += forward[:, prev] @ ratios.T
            beliefs[:, prev] *= exp_transitions @ ratios
        boundary_ratios = beliefs[:, segment_starts] / (
            exp_transitions.T @ forward[:, segment_ends]
        )
        prev_messages = boundary_messages
        boundary_messages = exp_transitions @ boundary_ratios
        if np.allclose(prev_messages, boundary_messages, BOUNDARY_TOLERANCE, atol=0):
            break
    return (
        beliefs,
        (pairwise_sums + forward[:, segment_ends] @ boundary_ratios.T)
        * exp_transitions,
    )
