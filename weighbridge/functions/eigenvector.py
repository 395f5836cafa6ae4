"""Weights from pairwise comparisons (Saaty 1977), vectorised over small matrices in NumPy.

A comparison set for ``n`` criteria is an array of log ratios, with NaN for missing pairs. Each pair
appears once, as the lower-indexed criterion over the higher-indexed one, in ``pair_index`` order.
"""

import numpy as np

_NEWTON_STEPS = 2_000
_MAX_STEP_HALVINGS = 30
_TOLERANCE = 1e-9

# Prevents overflow in the matrices, even for extremely inconsistent ratios.
_MAX_LOG_RATIO = 600.0


def pair_index(i, j):
    """Return the flat index of the zero-based criteria ``i < j``. Accepts numbers or columns."""
    return j * (j - 1) / 2 + i


def compute_priorities(log_ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised weights and principal eigenvalues for equal-sized sets, one set per row.

    Missing pairs are imputed with the values that minimise the eigenvalue (Bozoki, Fulop and Ronyai
    2010). A set whose comparison graph is disconnected gives NaN. If imputation does not converge,
    the weights are NaN and the eigenvalue is that of the last iteration.
    """
    n = int((2 * log_ratios.shape[1]) ** 0.5) + 1
    j, i = np.tril_indices(n, -1)
    contrasts = np.eye(n)[i] - np.eye(n)[j]
    is_observed = ~np.isnan(log_ratios)

    # The determinant is n squared times the number of spanning trees of the comparison graph.
    normal_matrices = np.einsum("sp,pi,pj->sij", is_observed, contrasts, contrasts) + 1
    is_connected = np.linalg.det(normal_matrices) > 0.5
    normal_matrices[~is_connected] = np.eye(n)

    # Dividing out the least-squares weights preserves the eigenvalue, scales entries to near 1, and
    # gives a good initial estimate of the missing pairs.
    log_weights = np.linalg.solve(
        normal_matrices, (np.nan_to_num(log_ratios) @ contrasts)[..., None]
    )[..., 0]
    residuals = np.nan_to_num(log_ratios - log_weights @ contrasts.T)
    unconverged = _impute_missing_pairs(
        residuals, ~is_observed & is_connected[:, None], n
    )

    eigenvalues, eigenvectors = _principal_eigenpairs(
        _build_comparison_matrices(residuals, n)
    )
    weights = eigenvectors * np.exp(
        log_weights - log_weights.max(axis=1, keepdims=True)
    )
    weights /= weights.sum(axis=1, keepdims=True)
    weights[unconverged] = weights[~is_connected] = eigenvalues[~is_connected] = np.nan
    return weights, eigenvalues


def _impute_missing_pairs(
    residuals: np.ndarray, is_missing: np.ndarray, n: int
) -> np.ndarray:
    """Impute in place to the eigenvalue's unique minimum. Return indices of unconverged sets."""
    active = np.flatnonzero(is_missing.any(axis=1))
    for _ in range(_NEWTON_STEPS):
        if not len(active):
            break
        eigenvalues, step = _newton_step(
            _build_comparison_matrices(residuals[active], n), is_missing[active]
        )
        for _ in range(_MAX_STEP_HALVINGS):
            new_eigenvalues, _ = _principal_eigenpairs(
                _build_comparison_matrices(residuals[active] + step, n)
            )
            overshot = new_eigenvalues > eigenvalues * (1 + 1e-13)
            if not overshot.any():
                break
            step[overshot] /= 2
        residuals[active] += step
        active = active[
            (abs(step).max(axis=1) > _TOLERANCE) & (new_eigenvalues < eigenvalues)
        ]
    return active


def _newton_step(
    matrices: np.ndarray, is_missing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and the Newton step from their first- and second-order perturbations."""
    n = matrices.shape[-1]
    j, i = np.tril_indices(n, -1)
    identity = np.eye(n)
    eigenvalues, right_vectors = _principal_eigenpairs(matrices)

    # After rescaling to a Markov transition matrix, the right eigenvector is all ones and the left
    # eigenvector is the stationary distribution.
    transition = matrices * np.maximum(right_vectors, np.finfo(float).tiny)[:, None, :]
    transition /= transition.sum(axis=2, keepdims=True)
    stationary = np.linalg.pinv(identity - transition + 1).sum(axis=1)
    fundamental = (
        np.linalg.pinv(identity - transition + stationary[:, None, :])
        - stationary[:, None, :]
    )

    forward = transition[:, i, j, None]
    backward = transition[:, j, i, None]
    outflow = stationary[:, i, None] * forward
    inflow = stationary[:, j, None] * backward
    left_terms = outflow * identity[j] - inflow * identity[i]
    right_terms = forward * identity[i] - backward * identity[j]
    cross_terms = left_terms @ fundamental @ right_terms.transpose(0, 2, 1)
    hessian = (
        cross_terms
        + cross_terms.transpose(0, 2, 1)
        + (outflow + inflow) * np.eye(len(j))
    )

    hessian *= is_missing[:, :, None] & is_missing[:, None, :]
    step = np.linalg.pinv(hessian, hermitian=True) @ (inflow - outflow)
    return eigenvalues, step[..., 0] * is_missing


def _build_comparison_matrices(log_ratios: np.ndarray, n: int) -> np.ndarray:
    j, i = np.tril_indices(n, -1)
    log_matrices = np.zeros((len(log_ratios), n, n))
    log_matrices[:, i, j], log_matrices[:, j, i] = log_ratios, -log_ratios
    return np.exp(log_matrices.clip(-_MAX_LOG_RATIO, _MAX_LOG_RATIO))


def _principal_eigenpairs(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eig(matrices)
    batch_idx = np.arange(len(matrices))
    principal_idx = eigenvalues.real.argmax(axis=1)
    return eigenvalues.real[batch_idx, principal_idx], abs(
        eigenvectors[batch_idx, :, principal_idx]
    )
