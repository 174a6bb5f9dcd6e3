"""A binary (good/bad) linear-chain conditional random field (CRF), vectorised over many chains."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from aislecast.llm.arrays import group_indices, concat_ranges, run_bounds

RIDGE = 1.0
MAX_STEPS = 80
LBFGS_HISTORY_SIZE = 10

# Assumed fraction of incorrect labels. Prevents individual mislabelled examples from dominating the fit.
LABEL_NOISE = 0.005

# Step size for the finite-difference derivative of the marginals.
FINITE_DIFFERENCE_STEP = 1e-4


class Chains:
    """A batch of contiguously stored sequences, with item weights normalised within each chain."""

    def __init__(self, bounds: np.ndarray, weights: np.ndarray):
        lengths = np.diff(bounds)
        self.count = len(lengths)
        self.chain = group_indices(lengths)
        self.shares = weights / np.maximum(self.sums(weights), 1)[self.chain]
        position = concat_ranges(0, lengths)
        order = np.argsort(position, kind="stable")
        # Item indices grouped by zero-based position within their chain, starting at position 1.
        self.fronts = np.split(order, run_bounds(position[order]))[2:-1]
        self.followers = np.flatnonzero(position)

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.chain, values, self.count).astype(float)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF scoring ``features @ weights + bias`` per good item and ``cohesion`` per pair of equal adjacent labels."""

    weights: np.ndarray
    bias: float = 0.0
    cohesion: float = 0.0

    def marginals(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """Return each item's marginal probability of being labelled good."""
        return forward_backward(
            (features * self.weights).sum(axis=1) + self.bias, self.cohesion, chains
        )[0]

    def good_shares(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """Return the expected weighted fraction of good items per chain, or 0 for a chain with zero weight."""
        return np.minimum(
            chains.sums(chains.shares * self.marginals(features, chains)), 1
        )


def forward_backward(
    emissions: np.ndarray, cohesion: float, chains: Chains
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(good) and P(same label as the previous item) for each item. Messages are passed as log odds."""

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + cohesion, 0) - np.logaddexp(log_odds, cohesion)

    forward = emissions.copy()
    backward = emissions.copy()
    for indices in chains.fronts:
        forward[indices] += compute_message(forward[indices - 1])
    for indices in reversed(chains.fronts):
        backward[indices - 1] += compute_message(backward[indices])
    left = forward[chains.followers - 1]
    right = backward[chains.followers]
    p_same = np.zeros(len(emissions))
    p_same[chains.followers] = _logistic(
        cohesion + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    return _logistic(forward + backward - emissions), p_same


def fit_crf(features: np.ndarray, chains: Chains, labels: np.ndarray) -> LinearChainCRF:
    """Fit a CRF so that ``good_shares`` predicts one binary label per chain. Item-level labels are latent.

    The derivative of a chain's expected good fraction with respect to a parameter is the covariance of that fraction
    with the parameter's feature. It is estimated by perturbing the emission scores along the normalised item weights
    and measuring the change in the feature's expectation (Domke, 2010), so a gradient costs two forward-backward
    passes.
    """
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    inputs = np.column_stack([(features - mean) / scale, np.ones(len(features))])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = inputs @ parameters[:-1]
        cohesion = parameters[-1]
        p_good, p_same = forward_backward(emissions, cohesion, chains)
        perturbed_good, perturbed_same = forward_backward(
            emissions + FINITE_DIFFERENCE_STEP * chains.shares, cohesion, chains
        )
        predicted = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * chains.sums(
            chains.shares * p_good
        )
        likelihood = np.where(labels == 1, predicted, 1 - predicted)
        grad_scale = (
            (1 - 2 * labels)
            * (1 - 2 * LABEL_NOISE)
            / likelihood
            / FINITE_DIFFERENCE_STEP
        )[chains.chain]
        grad = np.append(
            (grad_scale * (perturbed_good - p_good)) @ inputs,
            grad_scale @ (perturbed_same - p_same),
        )
        return (
            RIDGE * parameters @ parameters / 2 - np.log(likelihood).sum(),
            grad + RIDGE * parameters,
        )

    *scaled_weights, bias, cohesion = _minimize_lbfgs(
        loss_and_gradient, np.zeros(inputs.shape[1] + 1)
    )
    weights = np.array(scaled_weights) / scale
    return LinearChainCRF(weights, bias - weights @ mean, cohesion)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise the objective using limited-memory BFGS with a backtracking line search."""
    loss, grad = objective(x)
    history = []
    for _ in range(MAX_STEPS):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.linalg.norm(grad), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(x + direction))[0] > loss + 1e-4 * grad @ direction:
            direction /= 2
            if np.abs(direction).max() < 1e-5:
                return x
        if direction @ (trial[1] - grad) > 0:
            history = [*history, (direction, trial[1] - grad)][-LBFGS_HISTORY_SIZE:]
        improvement, x, (loss, grad) = loss - trial[0], x + direction, trial
        if improvement < 1e-5 * loss:
            break
    return x
