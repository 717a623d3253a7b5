"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences.

Label 0 means "outside". Every sequence is implicitly padded with that label at both ends.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from farehouse.llm.optimize import minimize
from farehouse.llm.ragged import find_runs

_L1, _L2, _STEPS, _RATE = 0.05, 0.1, 100, 0.3


def _indices_by_timestep(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Return the token indices of all sequences at each timestep, ordered by descending sequence length."""
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each token's label on the best path, given token-by-label ``scores`` and sequence ``offsets``.

    If a token's "outside" score leads by more than any pair of transitions can offset, every best path labels it
    outside. Sequences are split at those tokens, and the remaining segments are decoded as one batch.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    max_gain = (two_step_scores - two_step_scores[:, :1]).max(axis=(0, 2))
    candidate_masks = [
        scores[:, label] + max_gain[label] > scores[:, 0]
        for label in range(1, len(transitions))
    ]
    starts, ends = find_runs(np.logical_or.reduce(candidate_masks), offsets)
    timesteps = _indices_by_timestep(starts, ends)
    backpointers = []
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    for tokens in timesteps:
        path_scores = best_scores[: len(tokens), :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1))
        best_scores[: len(tokens)] = path_scores.max(axis=1) + scores[tokens]
    labels = np.zeros(len(scores), np.uint8)
    current_labels = (best_scores + transitions[:, 0]).argmax(axis=1)
    for tokens in reversed(timesteps):
        labels[tokens] = current_labels[: len(tokens)]
        current_labels[: len(tokens)] = backpointers.pop()[
            np.arange(len(tokens)), labels[tokens]
        ]
    return labels


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    timesteps = _indices_by_timestep(offsets[:-1], offsets[1:])
    outside_one_hot = np.eye(len(exp_transitions))[0]
    prev_alpha = np.zeros(scores.shape)
    alpha = np.tile(outside_one_hot, (len(timesteps[0]), 1))
    for tokens in timesteps:
        prev_alpha[tokens] = alpha[: len(tokens)]
        unscaled_alpha = prev_alpha[tokens] @ exp_transitions * emissions[tokens]
        alpha[: len(tokens)] = unscaled_alpha / unscaled_alpha.sum(
            axis=1, keepdims=True
        )
    end_scores = alpha * exp_transitions[:, 0]
    expected_counts = np.outer(
        (end_scores / end_scores.sum(axis=1, keepdims=True)).sum(axis=0),
        outside_one_hot,
    )
    marginals = np.zeros(scores.shape)
    beta = np.tile(exp_transitions[:, 0], (len(alpha), 1))
    for tokens in reversed(timesteps):
        forward = prev_alpha[tokens] @ exp_transitions
        backward = emissions[tokens] * beta[: len(tokens)]
        backward /= (forward * backward).sum(axis=1, keepdims=True)
        marginals[tokens] = forward * backward
        expected_counts += prev_alpha[tokens].T @ backward * exp_transitions
        beta[: len(tokens)] = backward @ exp_transitions.T
    return marginals, expected_counts


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF with feature ``weights`` indexed by bucket and label, and label-to-label ``transitions`` weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, features: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Predict the most likely labels. Each array in ``features`` holds one bucket index per token."""
        return viterbi_decode(
            sum(self.weights.take(buckets, axis=0) for buckets in features),
            offsets,
            self.transitions,
        )


def fit_crf(
    features: Iterable[np.ndarray],
    offsets: np.ndarray,
    labels: np.ndarray,
    n_buckets: int,
    n_labels: int,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the regularized conditional likelihood of ``labels``."""
    features = np.array(list(features))
    used_buckets, feature_indices = np.unique(features, return_inverse=True)
    feature_indices, one_hot_labels = (
        feature_indices.reshape(features.shape),
        np.eye(n_labels)[labels],
    )
    padded_labels = np.insert(labels, np.unique(offsets), 0)
    observed_counts = np.zeros((n_labels, n_labels))
    np.add.at(observed_counts, (padded_labels[:-1], padded_labels[1:]), 1)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        scores = sum(parameters.take(indices, axis=0) for indices in feature_indices)
        marginals, expected_counts = forward_backward(
            scores, offsets, parameters[len(used_buckets) :]
        )
        errors = (
            np.tile(error, len(feature_indices))
            for error in (marginals - one_hot_labels).T
        )
        weight_gradient = np.column_stack(
            [np.bincount(feature_indices.ravel(), error) for error in errors]
        )
        return (
            np.vstack([weight_gradient, expected_counts - observed_counts])
            + _L2 * parameters
        )

    fitted_params = minimize(
        compute_gradient,
        np.zeros((len(used_buckets) + n_labels, n_labels)),
        _L1,
        _STEPS,
        _RATE,
    )
    weights = np.zeros((n_buckets, n_labels), np.float32)
    weights[used_buckets] = fitted_params[: len(used_buckets)]
    return LinearChainCRF(weights, fitted_params[len(used_buckets) :])
