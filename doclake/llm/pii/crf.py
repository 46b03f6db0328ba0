"""A skip-chain conditional random field (CRF), with inference by loopy belief propagation.

See Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information
Extraction" (2004). All skip edges share one table of potentials, so a name detected confidently at
one position becomes more likely at its other mentions.

A word's mentions in a document form a star graph with the most confident one as the *hub*, so each
is one edge from the context cue. The hub receives only the mean of their messages, or none if it is
already confident on its own. This stops many mentions without a title from outweighing a clear one.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doclake.llm.pii.graph import NO_WORDS, Graph

LABELS = ("harmless", "name", "phone", "number", "secret")

# Each round propagates evidence to a token's neighbours and all its mentions, regardless of count.
# A fixed number of rounds keeps each text's result independent of the rest of the batch.
MESSAGE_PASSING_ROUNDS = 8

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2
_MOMENTUM, _SCALE_MEMORY = 0.7, 0.98
_REGULARIZATION_STRENGTH = 0.01


class Weights(NamedTuple):
    """Log potentials for each label and feature (unary) and each label pair on an edge (pairwise).

    ``features`` has one column per hash in ``vocabulary``, plus a zero column for unknown hashes.
    ``ordinary`` holds the common words used to build the training graphs; inference graphs must be
    built with the same words.
    """

    vocabulary: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    ordinary: np.ndarray = NO_WORDS


class _EdgeBeliefs(NamedTuple):
    """Edges and the cavity beliefs of their endpoints, each excluding the other's message."""

    edges: np.ndarray
    earlier: np.ndarray
    later: np.ndarray


def compute_marginals(
    graph: Graph, weights: Weights, is_confident: np.ndarray | None = None
) -> np.ndarray:
    """Return the marginal probability of each label (rows) for each variable (columns).

    A hub flagged in ``is_confident`` sends messages to its other mentions but ignores theirs.
    """
    beliefs, *_ = _propagate_beliefs(
        _index_features(graph, weights.vocabulary), weights, is_confident
    )
    return beliefs


def fit(batches: Sequence[tuple[Graph, np.ndarray]]) -> Weights:
    """Fit the weights by maximising the regularised conditional likelihood.

    Each batch is a graph and its labels as indices into LABELS, and each step uses one batch. The
    gradient is the observed counts minus the expected counts under the propagated beliefs. Features
    missing from most batches are treated as noise and get no weight.
    """
    n_labels = len(LABELS)
    batch_hashes = np.concatenate([np.unique(graph.features) for graph, _ in batches])
    hashes, n_batches = np.unique(batch_hashes, return_counts=True)
    vocabulary = hashes[2 * n_batches >= len(batches)]
    one_hot = np.eye(n_labels, dtype=np.float32)
    encoded_batches = [
        (_index_features(graph, vocabulary), one_hot[:, labels])
        for graph, labels in batches
    ]

    widths = len(vocabulary) + 1, n_labels, n_labels
    tables = [np.zeros((n_labels, width), np.float32) for width in widths]
    velocities, scales = ([np.zeros_like(table) for table in tables] for _ in range(2))
    weights = Weights(vocabulary, *tables)
    lr_schedule = np.linspace(_LEARNING_RATE, 0, _TRAINING_STEPS)
    for learning_rate, (graph, targets) in zip(
        lr_schedule, itertools.cycle(encoded_batches)
    ):
        gradients = _compute_gradients(graph, weights, targets)
        for table, gradient, velocity, scale in zip(
            tables, gradients, velocities, scales
        ):
            gradient -= _REGULARIZATION_STRENGTH * table
            velocity += (1 - _MOMENTUM) * (gradient - velocity)
            scale += (1 - _SCALE_MEMORY) * (gradient**2 - scale)
            table += learning_rate * velocity / (np.sqrt(scale) + 0.1)
    return weights


def _index_features(graph: Graph, vocabulary: np.ndarray) -> Graph:
    """Return the graph with its feature hashes replaced by column indices into the weights."""
    columns = pc.index_in(graph.features.ravel(), pa.array(vocabulary)).fill_null(
        len(vocabulary)
    )
    return graph._replace(features=columns.to_numpy().reshape(graph.features.shape))


def _compute_gradients(
    graph: Graph, weights: Weights, targets: np.ndarray
) -> list[np.ndarray]:
    beliefs, chain_beliefs, skip_beliefs = _propagate_beliefs(graph, weights)
    n_feature_types = len(graph.features)
    n_columns = weights.features.shape[1]
    feature_grad = [
        np.bincount(
            graph.features.ravel(), np.tile(residual, n_feature_types), n_columns
        )
        for residual in targets - beliefs
    ]

    def compute_edge_gradient(
        table: np.ndarray, edges: np.ndarray, earlier: np.ndarray, later: np.ndarray
    ):
        potentials = np.exp(table)
        normalizers = (earlier * (potentials @ later)).sum(axis=0)
        expected = potentials * ((earlier / normalizers) @ later.T)
        return targets[:, edges[0]] @ targets[:, edges[1]].T - expected

    chain_grad = compute_edge_gradient(weights.chain, *chain_beliefs)
    skip_grad = compute_edge_gradient(weights.skip, *skip_beliefs)
    is_known = np.arange(n_columns) < len(weights.vocabulary)
    return [
        np.array(feature_grad, np.float32) * is_known,
        chain_grad,
        (skip_grad + skip_grad.T) / 2,
    ]


def _propagate_beliefs(
    graph: Graph, weights: Weights, is_confident: np.ndarray | None = None
) -> tuple[np.ndarray, _EdgeBeliefs, _EdgeBeliefs]:
    """Run sum-product message passing along all edges in both directions.

    Returns the marginals and the beliefs on the chain and skip edges. A variable has at most one
    chain edge per direction, so each direction is a single vectorised operation.
    """
    beliefs = sum(
        weights.features.take(feature_ids, axis=1) for feature_ids in graph.features
    )
    potentials = np.exp(weights.chain.T), np.exp(weights.chain)
    chain_messages = np.zeros((2, len(LABELS), graph.chain.shape[1]), np.float32)
    groups = _MentionGroups(graph, beliefs, is_confident)
    skip_messages = np.zeros((len(LABELS), len(groups.members)), np.float32)

    def compute_cavity(side: int) -> np.ndarray:
        return _softmax(
            beliefs.take(graph.chain[side], axis=1) - chain_messages[1 - side]
        )

    for _ in range(MESSAGE_PASSING_ROUNDS):
        for side in (0, 1):
            message = np.log(potentials[side] @ compute_cavity(side))
            beliefs[:, graph.chain[1 - side]] += message - chain_messages[side]
            chain_messages[side] = message
        local_scores = beliefs.take(groups.members, axis=1) - skip_messages
        skip_messages, *skip_cavities = groups.exchange(
            local_scores, np.exp(weights.skip)
        )
        beliefs[:, groups.members] = local_scores + skip_messages
    return (
        _softmax(beliefs),
        _EdgeBeliefs(graph.chain, compute_cavity(0), compute_cavity(1)),
        groups.pairs(*skip_cavities),
    )


class _MentionGroups:
    """Variables of repeated words, stored in ``members`` as one contiguous group per word and text.

    A group's hub is the mention least likely to be harmless according to its unary ``scores``.
    Mentions flagged in ``graph.echoes`` have no context cue and are never the hub.
    """

    def __init__(
        self, graph: Graph, scores: np.ndarray, is_confident: np.ndarray | None
    ) -> None:
        first_mentions, other_mentions = graph.skip
        edge_offsets = np.flatnonzero(np.diff(first_mentions, prepend=-1))
        self.members = np.insert(
            other_mentions, edge_offsets, first_mentions[edge_offsets]
        )
        self._starts = edge_offsets + np.arange(len(edge_offsets))
        self._sizes = np.diff(self._starts, append=len(self.members))

        harmless_scores = (
            _softmax(scores.take(self.members, axis=1))[0]
            + 2 * graph.echoes[self.members]
        )
        candidates = np.flatnonzero(
            harmless_scores
            == self._spread(np.minimum.reduceat(harmless_scores, self._starts))
        )
        self._hubs = candidates[candidates.searchsorted(self._starts)]
        self._is_early = self.members < self._spread(self.members[self._hubs])
        message_weights = np.ones(len(self.members), np.float32)
        message_weights[self._hubs] = 0
        if is_confident is not None:
            message_weights *= self._spread(~is_confident[self.members[self._hubs]])
        self._shares = message_weights / self._spread(
            np.add.reduceat(message_weights, self._starts).clip(1)
        )

    def exchange(
        self, local_scores: np.ndarray, potentials: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each member's incoming skip message, followed by the cavity beliefs for `pairs`."""
        member_cavity = _softmax(local_scores)
        to_hub = self._sent(member_cavity, potentials.T)
        mean_to_hub = np.add.reduceat(self._shares * to_hub, self._starts, axis=1)
        hub_cavity = _softmax(
            self._spread(local_scores.take(self._hubs, axis=1) + mean_to_hub) - to_hub
        )
        incoming = self._sent(hub_cavity, potentials)
        incoming[:, self._hubs] = mean_to_hub
        return incoming, member_cavity, hub_cavity

    def pairs(self, member_cavity: np.ndarray, hub_cavity: np.ndarray) -> _EdgeBeliefs:
        """Return the edges between the hubs and the other members, with their cavity beliefs."""
        edges = np.sort([self.members, self._spread(self.members[self._hubs])], axis=0)
        cavities = np.where(self._is_early, member_cavity, hub_cavity), np.where(
            self._is_early, hub_cavity, member_cavity
        )
        return _EdgeBeliefs(
            *(np.delete(array, self._hubs, axis=1) for array in (edges, *cavities))
        )

    def _sent(self, beliefs: np.ndarray, potentials: np.ndarray) -> np.ndarray:
        return np.log(
            np.where(self._is_early, potentials @ beliefs, potentials.T @ beliefs)
        )

    def _spread(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self._sizes, axis=-1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    # Clamp the scores to avoid slow float32 subnormals.
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -50))
    return exp_scores / exp_scores.sum(axis=0)
