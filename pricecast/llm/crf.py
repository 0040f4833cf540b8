"""A linear-chain conditional random field (CRF) with binary labels."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """A sequence with each item's feature names, incoming transition type (0-based) and, for training, label."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]
    labels: Sequence[bool] = ()


@dataclass(frozen=True)
class Crf:
    """Scores a label sequence as the feature ``weights`` of its positive items plus ``transitions[step][from][to]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def from_json(cls, json_str: str) -> "Crf":
        return cls(**json.loads(json_str))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def decode(self, chain: Chain) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to False."""
        neg_score = 0.0
        pos_score = -np.inf
        backpointers = []
        for features, step in zip(chain.features, chain.steps):
            (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions[step]
            backpointers.append(
                (
                    pos_score + pos_to_neg > neg_score + neg_to_neg,
                    pos_score + pos_to_pos > neg_score + neg_to_pos,
                )
            )
            emission = sum(filter(None, map(self.weights.get, features)))
            neg_score, pos_score = (
                max(neg_score + neg_to_neg, pos_score + pos_to_neg),
                max(neg_score + neg_to_pos, pos_score + pos_to_pos) + emission,
            )
        label, labels = pos_score > neg_score, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        n_step_kinds: int,
        l2_penalty: float = 0.3,
        n_epochs: int = 120,
    ) -> "Crf":
        """Maximize the L2-regularized conditional log-likelihood of the labels using full-batch Adam."""
        item_features = [features for chain in chains for features in chain.features]
        if not item_features:
            raise ValueError("there is nothing to learn from")
        feature_names, feature_indices = np.unique(
            [name for features in item_features for name in features],
            return_inverse=True,
        )
        item_indices = np.repeat(
            np.arange(len(item_features)), [len(features) for features in item_features]
        )
        steps = np.array([step for chain in chains for step in chain.steps])
        labels = np.array([label for chain in chains for label in chain.labels], int)
        positions = np.array(
            [position for chain in chains for position in range(len(chain.steps))]
        )
        indices_by_position = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
        )
        observed = np.zeros((len(item_features), 2, 2))
        observed[
            np.arange(len(item_features)), np.roll(labels, 1) * (positions > 0), labels
        ] = 1

        parameters, first_moment, second_moment = np.zeros(
            (3, len(feature_names) + 4 * n_step_kinds)
        )
        weights = parameters[: len(feature_names)]
        transitions = parameters[len(feature_names) :].reshape(-1, 2, 2)
        for epoch in range(1, n_epochs + 1):
            scores = transitions[steps]
            scores[:, :, 1] += np.bincount(
                item_indices, weights[feature_indices], len(item_features)
            )[:, None]
            residuals = observed - compute_pairwise_marginals(
                scores, indices_by_position
            )
            weight_grad = np.bincount(
                feature_indices,
                residuals[:, :, 1].sum(axis=1)[item_indices],
                len(feature_names),
            )
            transition_grads = [
                residuals[steps == kind].sum(axis=0).ravel()
                for kind in range(n_step_kinds)
            ]
            gradient = (
                np.concatenate([weight_grad, *transition_grads])
                - l2_penalty * parameters
            )
            first_moment = 0.8 * first_moment + 0.2 * gradient
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            parameters += (
                0.3
                * (1 - epoch / (n_epochs + 1))
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        return cls(
            dict(zip(feature_names.tolist(), weights.tolist())), transitions.tolist()
        )


def compute_pairwise_marginals(
    scores: np.ndarray, indices_by_position: Sequence[np.ndarray]
) -> np.ndarray:
    """Run forward-backward on all chains at once and return marginals indexed by ``[item, previous label, label]``.

    ``scores`` uses the same indexing, and ``indices_by_position`` lists the item indices at each chain position.
    The initial state of every chain is False.
    """
    factors = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    alpha = np.tile([1.0, 0.0], (len(scores), 1))
    beta = np.ones((len(scores), 2))
    for indices in indices_by_position[1:]:
        forward = np.einsum("ia,iab->ib", alpha[indices - 1], factors[indices - 1])
        alpha[indices] = forward / forward.sum(axis=1, keepdims=True)
    for indices in reversed(indices_by_position[1:]):
        backward = np.einsum("iab,ib->ia", factors[indices], beta[indices])
        beta[indices - 1] = backward / backward.sum(axis=1, keepdims=True)
    joint = alpha[:, :, None] * factors * beta[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)
