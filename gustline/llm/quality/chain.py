"""A binary linear-chain conditional random field (CRF), vectorized over many chains.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). The score of a label
sequence is the weighted feature sum of the items labelled 1, plus ``agreement`` for each adjacent
pair with the same label. Chains are concatenated in flat arrays, with a separate ``lengths`` array.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ITERATIONS = 200
_GRADIENT_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature ``weights`` and the ``agreement`` score for equal adjacent labels."""

    weights: tuple[float, ...]
    agreement: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        emissions = features @ np.array(self.weights)
        forward, backward = _forward_backward(emissions, lengths, self.agreement)
        return _sigmoid(forward + backward - emissions)


def fit_chain(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> ChainModel:
    """Fit a CRF by maximizing log-likelihood minus ``penalty`` times half the squared L2 norm."""

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = negative_log_likelihood(parameters, features, labels, lengths)
        value += penalty * (parameters @ parameters) / 2
        return value / len(labels), (gradient + penalty * parameters) / len(labels)

    initial = np.zeros(features.shape[1] + 1)
    *weights, agreement = (
        _minimize(loss, initial) if len(labels) else initial
    ).tolist()
    return ChainModel(tuple(weights), agreement)


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient at ``parameters`` (the weights, then the agreement)."""
    emissions = features @ parameters[:-1]
    agreement = parameters[-1]
    forward, backward = _forward_backward(emissions, lengths, agreement)
    chain_ends = np.cumsum(lengths[lengths > 0]) - 1
    pair_starts = np.delete(np.arange(len(labels)), chain_ends)
    left = forward[pair_starts]
    right = backward[pair_starts + 1]

    num_agreements = np.count_nonzero(labels[pair_starts] == labels[pair_starts + 1])
    log_partition = (
        np.logaddexp(left, agreement).sum() + np.logaddexp(forward[chain_ends], 0).sum()
    )
    expected_labels = _sigmoid(forward + backward - emissions)
    agreement_log_odds = (
        agreement + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    gradient = np.append(
        (expected_labels - labels) @ features,
        _sigmoid(agreement_log_odds).sum() - num_agreements,
    )
    return log_partition - emissions @ labels - agreement * num_agreements, gradient


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, agreement: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log odds, both including its own emission score."""
    longest_first = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    def propagate(starts: np.ndarray, direction: int) -> np.ndarray:
        log_odds = emissions.copy()
        for step in range(1, len(active_counts)):
            indices = starts[: active_counts[step]] + direction * step
            previous = log_odds[indices - direction]
            log_odds[indices] += np.logaddexp(previous + agreement, 0) - np.logaddexp(
                previous, agreement
            )
        return log_odds

    return propagate(ends - lengths, 1), propagate(ends - 1, -1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex loss using BFGS with a backtracking line search."""
    identity = inverse_hessian = np.eye(len(point))
    value, gradient = loss(point)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            break
        step = -inverse_hessian @ gradient
        while (trial := loss(point + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        gradient_delta = trial[1] - gradient
        if (curvature := step @ gradient_delta) <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            projection @ inverse_hessian @ projection.T
            + np.outer(step, step) / curvature
        )
        point, (value, gradient) = point + step, trial
    return point
