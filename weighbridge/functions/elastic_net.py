"""One proximal Newton step of elastic-net logistic regression, in NumPy.

The output of ``compute_derivatives`` is additive across blocks of rows, so the same solver fits a
small group in one task and a large group across many. The first coefficient is the intercept.
"""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-4
_MAX_INNER_ITERATIONS = 2_000


class Penalty(NamedTuple):
    """Regularisation strength and L1 ratio, applied to standardised coefficients."""

    strength: float
    l1_share: float


class SolverState(NamedTuple):
    """State between iterations: the ``trial`` coefficients to evaluate next and the best so far."""

    trial: np.ndarray
    best: np.ndarray
    best_objective: float
    deviations: np.ndarray
    is_done: bool


def compute_derivatives(block: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the total weight, loss, gradient and Hessian as one flat array.

    Each row of ``block`` holds the weight, the label and then the features.
    """
    weight, label = block[:, 0], block[:, 1]
    design = np.column_stack([np.ones(len(block)), block[:, 2:]])
    margin = design @ coefficients
    probs = probability(margin)
    loss = weight @ (np.logaddexp(0, margin) - label * margin)
    with np.errstate(over="ignore", invalid="ignore"):
        hessian = (design.T * (weight * probs * (1 - probs))) @ design
    gradient = (weight * (probs - label)) @ design
    return np.concatenate([[weight.sum(), loss], gradient, hessian.flat])


def probability(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def advance_solver(
    state: SolverState | None, totals: np.ndarray, penalty: Penalty
) -> SolverState:
    """Run one iteration, given the summed ``compute_derivatives`` output at ``state.trial``.

    If ``state`` is None, the derivatives must be evaluated at 0. Features that overflow when
    squared stop the solver immediately, with NaN trial coefficients.
    """
    n_coefs = int(len(totals) ** 0.5)
    if state is None and not np.isfinite(totals).all():
        return SolverState(
            np.full(n_coefs, np.nan),
            np.zeros(n_coefs),
            np.inf,
            np.zeros(n_coefs - 1),
            True,
        )
    means = totals / totals[0]
    loss = means[1]
    gradient = means[2 : 2 + n_coefs]
    hessian = means[2 + n_coefs :].reshape(n_coefs, n_coefs)
    feature_means = hessian[0, 1:] / hessian[0, 0]
    centred_hessian = hessian[1:, 1:] - np.outer(feature_means, hessian[0, 1:])
    if state is None:
        # At 0 every row has the same curvature, so the Hessian gives the feature variances.
        variances = centred_hessian.diagonal() / hessian[0, 0]
        std_devs = np.sqrt(np.where(variances > 1e-13 * feature_means**2, variances, 0))
        state = SolverState(
            np.zeros(n_coefs), np.zeros(n_coefs), np.inf, std_devs, False
        )

    l1 = penalty.strength * penalty.l1_share
    l2 = penalty.strength * (1 - penalty.l1_share)
    scaled_coefs = state.trial[1:] * state.deviations
    objective = (
        loss + l1 * abs(scaled_coefs).sum() + l2 * (scaled_coefs @ scaled_coefs) / 2
    )
    if not objective <= state.best_objective + 1e-12:
        return state._replace(trial=(state.trial + state.best) / 2)

    inv_std = np.divide(
        1, state.deviations, out=np.zeros(n_coefs - 1), where=state.deviations > 0
    )
    scaled_gradient = (gradient[1:] - feature_means * gradient[0]) * inv_std
    coef_step = (
        _minimise_quadratic_model(
            scaled_coefs,
            scaled_gradient,
            centred_hessian * np.outer(inv_std, inv_std),
            l1,
            l2,
        )
        - scaled_coefs
    )
    intercept_step = -gradient[0] / hessian[0, 0]
    step = np.concatenate(
        [[intercept_step - feature_means @ (coef_step * inv_std)], coef_step * inv_std]
    )
    converged = bool(max(abs(intercept_step), abs(coef_step).max()) < _TOLERANCE)
    return SolverState(
        state.trial + step, state.trial, float(objective), state.deviations, converged
    )


def _minimise_quadratic_model(
    initial_coefs: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Minimise the penalised quadratic model at ``initial_coefs`` by iterative soft thresholding."""
    step_size = 1 / (np.linalg.eigvalsh(hessian)[-1] + l2 + 1e-12)
    iteration_matrix = (
        np.eye(len(initial_coefs)) * (1 - step_size * l2) - step_size * hessian
    )
    offset = step_size * (hessian @ initial_coefs - gradient)
    coefs = initial_coefs
    for _ in range(_MAX_INNER_ITERATIONS):
        raw_coefs = iteration_matrix @ coefs + offset
        prev_coefs = coefs
        coefs = raw_coefs - np.minimum(
            np.maximum(raw_coefs, -step_size * l1), step_size * l1
        )
        if abs(coefs - prev_coefs).max() < _TOLERANCE / 100:
            break
    return coefs
