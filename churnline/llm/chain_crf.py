"""A linear-chain conditional random field (CRF) with the labels bad (0) and good (1).

Chains are processed in batches: their positions are concatenated as the rows of one feature matrix,
and `offsets` marks the start of each chain.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200


class Chains:
    """Per-position inputs, including adjacent positions' features, and the traversal order."""

    def __init__(self, features: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self.firsts = offsets[:-1][lengths > 0]
        self.lasts = offsets[1:][lengths > 0] - 1
        prev_features = np.roll(features, 1, axis=0)
        next_features = np.roll(features, -1, axis=0)
        prev_features[self.firsts], next_features[self.lasts] = 0, 0
        boundary_flags = np.zeros((len(features), 2))
        boundary_flags[self.firsts, 0] = boundary_flags[self.lasts, 1] = 1
        self.inputs = np.column_stack(
            [
                features,
                prev_features,
                next_features,
                boundary_flags,
                np.ones(len(features)),
            ]
        )

        # Group row indices by time step across all chains, starting from the second position.
        time_steps = np.arange(len(features)) - np.repeat(offsets[:-1], lengths)
        self.later = np.flatnonzero(time_steps)
        self.steps = np.split(
            np.argsort(time_steps), np.cumsum(np.bincount(time_steps))
        )[1:-1]


@dataclass(frozen=True)
class ChainCrf:
    """Scores a label sequence as the sum of `inputs @ weights` at good positions plus transitions."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability that each position is good, given its entire chain."""
        _, forward, backward = self._forward_backward(chains)
        return _softmax(forward + backward)[:, 1]

    def loss(self, chains: Chains, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of `labels` and its gradient w.r.t. weights and transitions."""
        emissions, forward, backward = self._forward_backward(chains)
        non_initial = chains.later
        transition_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        observed_score = (
            emissions[:, 1] @ labels + self.transitions.ravel() @ transition_counts
        )
        log_partition = np.logaddexp(*forward[chains.lasts].T).sum()

        marginals = _softmax(forward + backward)[:, 1]
        pair_scores = (
            forward[non_initial - 1, :, None]
            + self.transitions
            + (emissions + backward)[non_initial, None, :]
        )
        expected_counts = _softmax(pair_scores.reshape(-1, 4)).sum(axis=0)
        gradient = np.append(
            (marginals - labels) @ chains.inputs, expected_counts - transition_counts
        )
        return log_partition - observed_score, gradient

    def _forward_backward(
        self, chains: Chains
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the emission, forward and backward log scores for each position and label."""
        emissions = np.column_stack(
            [np.zeros(len(chains.inputs)), chains.inputs @ self.weights]
        )
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for rows in chains.steps:
            forward[rows] += _log_matmul(forward[rows - 1], self.transitions)
        for rows in reversed(chains.steps):
            backward[rows - 1] = _log_matmul(
                emissions[rows] + backward[rows], self.transitions.T
            )
        return emissions, forward, backward


def fit_crf(chains: Chains, labels: np.ndarray, l2_penalty: float) -> ChainCrf:
    """Fit a CRF by L2-regularized maximum likelihood. With no labels, all parameters are zero."""

    def build_crf(parameters: np.ndarray) -> ChainCrf:
        return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_crf(parameters).loss(chains, labels)
        return (
            loss + l2_penalty * parameters @ parameters / 2,
            gradient + l2_penalty * parameters,
        )

    # The inputs are strongly correlated, so initialize the Hessian from their second moments.
    moments = len(labels) * np.eye(chains.inputs.shape[1] + 4)
    moments[:-4, :-4] = chains.inputs.T @ chains.inputs
    initial_hessian = moments / 100 + l2_penalty * np.eye(len(moments))
    return build_crf(_minimize(objective, np.linalg.inv(initial_hessian)))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    inverse_hessian: np.ndarray,
) -> np.ndarray:
    """Minimize a strictly convex function using BFGS with backtracking line search, starting at zero."""
    point = np.zeros(len(inverse_hessian))
    identity = np.eye(len(inverse_hessian))
    value, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= 1e-4 * max(value, 1):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 3
        gradient_delta = trial[1] - gradient
        point, (value, gradient) = point + step, trial
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
    return point


def _log_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.logaddexp(rows[:, :1] + matrix[0], rows[:, 1:] + matrix[1])


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(log_weights.T)
    weights = np.exp(columns - columns.max(axis=0))
    return (weights / weights.sum(axis=0)).T
