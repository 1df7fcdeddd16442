"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

A single weight vector scores each example, and P(grade > g) = sigmoid(score - threshold[g]), with
thresholds in ascending order.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

MAX_ITERATIONS = 300
RELATIVE_TOLERANCE = 1e-8
LBFGS_HISTORY_SIZE = 10
MIN_STEP_SIZE = 1e-12

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > g) for each score and each threshold index g."""
    return _sigmoid(scores[:, None] - thresholds)


def fit(
    example_ids: np.ndarray,
    feature_ids: np.ndarray,
    grades: np.ndarray,
    feature_count: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by minimising the negative log-likelihood plus ``penalty / 2 * ||weights||^2``.

    Features are in coordinate (COO) format: example ``example_ids[i]`` has feature ``feature_ids[i]``.
    ``grades`` must contain every integer from 0 to its maximum, which must be at least 1.
    """

    def decode_thresholds(parameters: np.ndarray) -> np.ndarray:
        # Thresholds are encoded as the first value followed by log gaps, which keeps them ordered.
        return np.cumsum(
            [parameters[feature_count], *np.exp(parameters[feature_count + 1 :])]
        )

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:feature_count]
        thresholds = decode_thresholds(parameters)
        scores = np.bincount(example_ids, weights[feature_ids], len(grades))
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        # The likelihood is sigmoid(upper) - sigmoid(lower), written as a product to avoid catastrophic cancellation.
        gap = -np.expm1(lower - upper)
        nll = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap))
        grad_lower = _sigmoid(lower) + (1 / gap - 1)
        grad_upper = -_sigmoid(-upper) - (1 / gap - 1)

        grad_weights = penalty * weights - np.bincount(
            feature_ids, (grad_lower + grad_upper)[example_ids], feature_count
        )
        grad_thresholds = (
            np.bincount(grades, grad_lower)[1:] + np.bincount(grades, grad_upper)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *np.diff(thresholds),
        ]
        return nll + penalty / 2 * weights @ weights, np.concatenate(
            [grad_weights, grad_threshold_params]
        )

    solution = _minimise(loss, np.zeros(feature_count + grades.max()))
    return solution[:feature_count], decode_thresholds(solution)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@np.errstate(all="ignore")
def _minimise(loss: Loss, point: np.ndarray) -> np.ndarray:
    """Minimise ``loss`` using L-BFGS with a backtracking line search, which also rejects steps that overflow."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, grad = loss(point)
    for _ in range(MAX_ITERATIONS):
        step = -_newton_step(grad, history)
        while not (trial := loss(point + step))[0] <= value + 1e-4 * (grad @ step):
            step /= 2
            if not np.abs(step).max() > MIN_STEP_SIZE:
                return point
        if step @ (grad_delta := trial[1] - grad) > 0:
            history.append((step, grad_delta))
        point = point + step
        improvement = value - trial[0]
        value, grad = trial
        if improvement <= RELATIVE_TOLERANCE * value:
            break
    return point


def _newton_step(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return grad / max(np.abs(grad).max(), 1)
    direction, alphas = grad.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
