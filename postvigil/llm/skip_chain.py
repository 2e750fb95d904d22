"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

Each token is linked to its adjacent tokens, and by skip edges to distant identical or similar tokens. All edges of
one type share a table of potentials. Only consecutive occurrences are linked, so the number of edges is linear rather
than quadratic in a word's frequency.

Label 0 means "outside any entity". Messages are stored relative to the message of a token that is certainly outside.
Most tokens are outside and stay inactive until they receive a message, so computation is limited to the few regions
where beliefs are still changing.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# Entity odds and log-message changes below this threshold are treated as zero.
TOLERANCE = 0.02

# Loopy belief propagation may not converge, so cap the number of sweeps. A sweep is one pass over every edge type.
MAX_SWEEPS = 50

LEARNING_RATE = 0.25

_TOKENS_AT_ONCE = 1 << 15


@dataclass
class Graph:
    """Token graph with weight indices in ``features[template, token]`` and edges in ``neighbors[direction, token]``.

    A missing neighbour is -1. Directions ``2 * edge_type`` and ``2 * edge_type + 1`` run forward and backward along
    edges of one type. Type 0 is the linear chain.
    """

    features: np.ndarray
    neighbors: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, edges: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> Graph:
        """Build a graph from the (earlier, later) token indices of each edge type. Edges of one type must not branch."""
        neighbors = np.full((2 * len(edges), features.shape[1]), -1, np.int32)
        for edge_type, (src, dst) in enumerate(edges):
            neighbors[2 * edge_type, src], neighbors[2 * edge_type + 1, dst] = dst, src
        return cls(features, neighbors)


@dataclass
class SkipChainCrf:
    """CRF with log-space ``weights[feature, label]`` and ``potentials[edge type, earlier label, later label]``."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, graph: Graph, tolerance: float = TOLERANCE) -> np.ndarray:
        """Return the marginal probabilities, indexed by ``[token, label]``."""
        return _softmax(self._propagate(graph, tolerance)[0])

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[Graph, np.ndarray]],
        features: int,
        labels: int,
        edge_types: int,
    ) -> SkipChainCrf:
        """Maximise the likelihood of the token labels with AdaGrad, taking one step per batch."""
        crf = cls(
            np.zeros((features, labels), np.float32),
            np.zeros((edge_types, labels, labels), np.float32),
        )
        weight_accum = np.ones_like(crf.weights)
        potential_accum = np.ones_like(crf.potentials)
        for graph, true_labels in batches:
            feature_ids, weight_grads, potential_grads = crf.gradient(
                graph, true_labels
            )
            # Freeze the chain potentials for the outside label, since the feature weights can express them. The end
            # of a text then behaves like an outside neighbour.
            potential_grads[0, 0, :] = potential_grads[0, :, 0] = 0
            weight_accum[feature_ids] += weight_grads**2
            potential_accum += potential_grads**2
            crf.weights[feature_ids] += (
                LEARNING_RATE * weight_grads / np.sqrt(weight_accum[feature_ids])
            )
            crf.potentials += LEARNING_RATE * potential_grads / np.sqrt(potential_accum)
        return crf

    def gradient(
        self, graph: Graph, true_labels: np.ndarray, tolerance: float = TOLERANCE
    ) -> tuple[np.ndarray, ...]:
        """Return the active feature ids and the log-likelihood gradients for their weights and for the potentials."""
        beliefs, messages = self._propagate(graph, tolerance)
        observed = np.eye(beliefs.shape[1], dtype=np.float32)[true_labels]
        grads = np.empty_like(self.potentials)
        for edge_type, coupling in enumerate(np.exp(self._couplings()[::2])):
            src = np.flatnonzero(graph.neighbors[2 * edge_type] >= 0)
            dst = graph.neighbors[2 * edge_type, src]
            src_probs = _softmax(beliefs[src] - messages[2 * edge_type + 1, dst])
            dst_probs = _softmax(beliefs[dst] - messages[2 * edge_type, src])
            src_probs /= ((src_probs @ coupling) * dst_probs).sum(axis=1, keepdims=True)
            grads[edge_type] = (
                observed[src].T @ observed[dst] - (src_probs.T @ dst_probs) * coupling
            )
        feature_ids, inverse = np.unique(graph.features.ravel(), return_inverse=True)
        errors = np.tile((observed - _softmax(beliefs)).T, len(graph.features))
        return (
            feature_ids,
            np.stack(
                [np.bincount(inverse, row, len(feature_ids)) for row in errors], axis=1
            ),
            grads,
        )

    def _propagate(
        self, graph: Graph, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run belief propagation. Return log-space ``beliefs[token, label]`` and ``messages[direction, sender, label]``."""
        beliefs = self._resting_beliefs(graph)
        couplings = self._couplings()
        messages = np.zeros((len(couplings), *beliefs.shape), np.float32)
        outside, *entities = beliefs.T
        senders = np.flatnonzero(
            functools.reduce(np.maximum, entities) - outside
            > np.log(tolerance / len(entities))
        )
        for _ in range(MAX_SWEEPS):
            if not len(senders):
                break
            updated = [
                _send_messages(
                    beliefs,
                    messages,
                    direction,
                    batch,
                    graph.neighbors[direction],
                    coupling,
                    tolerance,
                )
                for direction, coupling in enumerate(np.exp(couplings))
                for batch in _schedule_messages(senders, direction)
            ]
            senders = np.unique(np.concatenate(updated))
        return beliefs, messages

    def _resting_beliefs(self, graph: Graph) -> np.ndarray:
        """Return each token's initial beliefs, assuming all its neighbours have the outside label."""
        directions = np.arange(len(graph.neighbors))
        mask_bits = (np.arange(1 << len(directions))[:, None] >> directions & 1).astype(
            np.float32
        )
        neighbor_masks = sum(
            (neighbors >= 0).astype(np.uint8) << bit
            for bit, neighbors in enumerate(graph.neighbors)
        )
        beliefs = (mask_bits @ self._directed()[:, :, 0]).take(neighbor_masks, axis=0)
        for start in range(0, len(beliefs), _TOKENS_AT_ONCE):
            for features in graph.features[:, start : start + _TOKENS_AT_ONCE]:
                beliefs[start : start + _TOKENS_AT_ONCE] += self.weights.take(
                    features, axis=0
                )
        return beliefs

    def _directed(self) -> np.ndarray:
        """Return the potentials indexed by ``[direction, token label, neighbour label]``."""
        return np.array(
            [table for forward in self.potentials for table in (forward, forward.T)]
        )

    def _couplings(self) -> np.ndarray:
        """Return the potentials minus the terms in the initial beliefs. Entries are 0 where either label is outside."""
        directed = self._directed()
        return directed - directed[:, :1] - directed[:, :, :1] + directed[:, :1, :1]


def _schedule_messages(senders: np.ndarray, direction: int) -> list[np.ndarray]:
    """Split ``senders`` into bounded batches, ordered so that each token sends before it receives."""
    batches = np.array_split(senders, len(senders) // _TOKENS_AT_ONCE + 1)
    return batches if direction % 2 else batches[::-1]


def _send_messages(
    beliefs: np.ndarray,
    messages: np.ndarray,
    direction: int,
    senders: np.ndarray,
    neighbors: np.ndarray,
    coupling: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Update the messages from ``senders`` in one direction, and return the tokens whose beliefs changed."""
    senders = senders[neighbors[senders] >= 0]
    receivers = neighbors[senders]
    new_messages = np.log(
        _softmax(beliefs[senders] - messages[direction ^ 1, receivers]) @ coupling
    )
    delta = new_messages - new_messages[:, :1] - messages[direction, senders]
    changed = np.flatnonzero(
        (np.abs(delta) > tolerance) @ np.ones(len(coupling), np.float32)
    )
    messages[direction, senders[changed]] += delta[changed]
    beliefs[receivers[changed]] += delta[changed]
    return receivers[changed]


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax. Works on the transpose because NumPy is slow on many short rows."""
    scores = logits.T.copy()
    scores -= scores.max(axis=0)
    np.exp(scores.clip(-60, out=scores), out=scores)
    scores /= scores.sum(axis=0)
    return scores.T
