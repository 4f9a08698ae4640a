"""A skip-chain conditional random field (Sutton and McCallum, 2004), batched over documents.

Label 0 means "outside any entity". Belief and message arrays have one row per label.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from eventwarden.llm.arrays import find_runs

SWEEPS = 5
MIN_SCORE = -30.0


@dataclass(frozen=True)
class TokenGraph:
    """Tokens with their features and edges.

    ``features`` has one row per template and one column per token. Chain edges connect adjacent
    tokens within a document, and ``firsts`` holds the index of each document's first token. Skip
    edges connect the tokens in ``mentions`` that have equal ``mention_keys``.
    """

    features: np.ndarray
    firsts: np.ndarray
    mentions: np.ndarray
    mention_keys: np.ndarray


@dataclass(frozen=True)
class Weights:
    """Log potentials: unary per feature and label, and pairwise for chain and skip edges."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


@dataclass(frozen=True)
class Edges:
    """Edges of one type, with each endpoint's beliefs excluding the message from the other."""

    sources: np.ndarray
    targets: np.ndarray
    source_beliefs: np.ndarray
    target_beliefs: np.ndarray

    def gradient(self, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return observed minus expected counts of label pairs."""
        potential = np.exp(weights)
        normalisers = (self.source_beliefs * (potential @ self.target_beliefs)).sum(
            axis=0
        )
        gradient = -potential * (
            (self.source_beliefs / normalisers) @ self.target_beliefs.T
        )
        np.add.at(gradient, (labels[self.sources], labels[self.targets]), 1)
        return gradient


def _normalise_beliefs(beliefs: np.ndarray) -> np.ndarray:
    return beliefs / beliefs.sum(axis=0)


class BeliefPropagation:
    """Loopy sum-product message passing, with each sweep's messages computed together.

    The mentions of a token form a star graph whose hub has the strongest unary evidence. The cost
    is linear in the number of mentions, and evidence propagates between any two of them within
    two sweeps. The hub averages the messages from its spokes because repeated mentions are not
    independent: many uninformative mentions must not outweigh a single confident one.
    """

    def __init__(self, graph: TokenGraph, weights: Weights) -> None:
        self.graph = graph
        self.chain = np.exp(weights.chain)
        self.skip = np.exp(weights.skip)
        scores = sum(
            weights.unary.take(template, axis=0) for template in graph.features
        ).T.copy()
        self.potentials = np.exp(np.maximum(scores - scores.max(axis=0), MIN_SCORE))

        mention_scores = scores[:, graph.mentions]
        order = np.lexsort(
            (mention_scores[0] - mention_scores[1:].max(axis=0), graph.mention_keys)
        )
        starts, sizes = find_runs(graph.mention_keys[order])
        self.spokes = np.delete(graph.mentions[order], starts)
        self.hubs = np.repeat(graph.mentions[order[starts]], sizes - 1)

        self.evidence = self.potentials.copy()
        self.from_left = np.ones_like(scores)
        self.from_right = np.ones_like(scores)
        for _ in range(SWEEPS):
            self._pass_along_chains()
            self._pass_along_skip_edges()

    def _pass_along_chains(self) -> None:
        forward = self.evidence * self.from_left
        backward = self.evidence * self.from_right
        self.from_left[:, 1:] = _normalise_beliefs(self.chain.T @ forward)[:, :-1]
        self.from_right[:, :-1] = _normalise_beliefs(self.chain @ backward)[:, 1:]
        self.from_left[:, self.graph.firsts] = 1
        self.from_right[:, self.graph.firsts - 1] = 1

    def _without_skip_edges(self, tokens: np.ndarray) -> np.ndarray:
        chain_messages = self.from_left[:, tokens] * self.from_right[:, tokens]
        return _normalise_beliefs(self.potentials[:, tokens] * chain_messages)

    def _pass_along_skip_edges(self) -> None:
        starts, degrees = find_runs(self.hubs)
        log_incoming = np.log(self.skip @ self._without_skip_edges(self.spokes))
        log_incoming /= np.repeat(degrees, degrees)
        log_totals = np.add.reduceat(log_incoming, starts, axis=1)
        from_other_spokes = np.exp(
            np.repeat(log_totals, degrees, axis=1) - log_incoming
        )
        self.hub_beliefs = self._without_skip_edges(self.hubs) * from_other_spokes
        outgoing = _normalise_beliefs(self.skip.T @ self.hub_beliefs)
        hubs = self.hubs[starts]
        self.evidence[:, hubs] = self.potentials[:, hubs] * _normalise_beliefs(
            np.exp(log_totals)
        )
        self.evidence[:, self.spokes] = self.potentials[:, self.spokes] * outgoing

    def marginals(self) -> np.ndarray:
        """Return the approximate marginal distribution over labels for each token."""
        return _normalise_beliefs(self.evidence * self.from_left * self.from_right)

    def chain_edges(self) -> Edges:
        """Return the edges between adjacent tokens."""
        targets = np.delete(np.arange(self.evidence.shape[1]), self.graph.firsts)
        forward = self.evidence * self.from_left
        backward = self.evidence * self.from_right
        return Edges(
            targets - 1, targets, forward[:, targets - 1], backward[:, targets]
        )

    def skip_edges(self) -> Edges:
        """Return the edges between mentions of the same token."""
        spoke_beliefs = self._without_skip_edges(self.spokes)
        return Edges(self.hubs, self.spokes, self.hub_beliefs, spoke_beliefs)


def fit(
    graph: TokenGraph,
    labels: np.ndarray,
    label_count: int,
    feature_count: int,
    *,
    steps: int = 80,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.3,
) -> Weights:
    """Maximise the L2-penalised likelihood with AdaGrad, using beliefs to approximate marginals."""
    feature_ids, inverse = np.unique(graph.features, return_inverse=True)
    graph = replace(graph, features=inverse.reshape(graph.features.shape))
    one_hot_labels = np.eye(label_count)[:, labels]
    params = [
        np.zeros((n, label_count), np.float32)
        for n in (len(feature_ids), label_count, label_count)
    ]
    accumulators = [np.full(param.shape, 1.0) for param in params]
    weights = Weights(*params)
    for _ in range(steps):
        beliefs = BeliefPropagation(graph, weights)
        errors = np.tile(one_hot_labels - beliefs.marginals(), len(graph.features))
        gradients = (
            np.stack(
                [np.bincount(graph.features.ravel(), error) for error in errors], axis=1
            ),
            beliefs.chain_edges().gradient(weights.chain, labels),
            beliefs.skip_edges().gradient(weights.skip, labels),
        )
        for param, accumulator, gradient in zip(
            params, accumulators, gradients, strict=True
        ):
            gradient -= l2_penalty * param
            accumulator += gradient**2
            param += learning_rate * gradient / np.sqrt(accumulator)
    unary = np.zeros((feature_count, label_count), np.float32)
    unary[feature_ids] = weights.unary
    return replace(weights, unary=unary)
