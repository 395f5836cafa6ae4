"""The augmented Dickey-Fuller regression on blocks of observations, in NumPy.

The number of regressors grows with the series length, which rules out fixed column expressions.
Each block is reduced to the triangular R factor of its design matrix. Factors are merged by
stacking and refactorising them, and the merged factor gives the fit for every lag order.
"""

import math
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Number of design matrix rows held in memory at a time.
SLICE_ROWS = 16_384

_RELATIVE_TOLERANCE = 1e-10
_MAX_CONDITION_NUMBER = 1e8
# Cross-products below this threshold have lost precision to underflow.
_MIN_CROSS_PRODUCT = 1e-280


def max_lag(n: int) -> int:
    """Return the maximum lag order for ``n`` observations, using the rule of Schwert (1989)."""
    return min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2) if n >= 4 else 0


def factorise_short_series(series: Sequence[np.ndarray], lags: int) -> np.ndarray:
    """Compute the R factors of several complete series in one batched QR decomposition."""
    lengths = np.array([len(values) for values in series])
    is_observed = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(is_observed.shape)
    padded[is_observed] = np.concatenate(series)
    return np.linalg.qr(
        _build_design_matrix(padded, lags) * is_observed[:, lags + 1 :, None], mode="r"
    )


def factorise_block(values: np.ndarray, lags: int) -> np.ndarray:
    """Compute the R factor over all observations that have ``lags + 1`` preceding values.

    A Cholesky decomposition of the cross-products is far faster than QR but loses twice as many
    digits, so it is used only when the matrix is well conditioned.
    """
    n_rows = len(values) - lags - 1
    factor = np.zeros((lags + 3, lags + 3))
    if n_rows > lags + 3:
        with np.errstate(over="ignore", invalid="ignore"):
            means, products = _centred_cross_products(values, lags)
        if _is_well_conditioned(products):
            factor[0] = np.append(1, means) * math.sqrt(n_rows)
            factor[1:, 1:] = np.linalg.cholesky(products).T
            return factor
    for start in range(0, n_rows, SLICE_ROWS):
        design = _build_design_matrix(
            values[start : start + SLICE_ROWS + lags + 1], lags
        )
        factor = merge_factors([factor, design])
    return factor


def differenced_factor(
    factor: np.ndarray, head: np.ndarray, order: int, lags: int
) -> np.ndarray:
    """Derive the R factor of a series differenced ``order`` times from its undifferenced factor.

    ``factor`` must have been computed with more lags. The new columns are differences of its
    columns, and the extra leading rows available with fewer lags come from the ``head`` of the
    series. One pass over the data therefore covers every differencing order.
    """
    level = factor[:, 1:2]
    diffs = np.roll(factor[:, 2:], 1, axis=1)
    for _ in range(order):
        level = diffs[:, 1:2]
        diffs = diffs[:, :-1] - diffs[:, 1:]
    blocks = [np.hstack([factor[:, :1], level, diffs[:, 1 : lags + 1], diffs[:, :1]])]
    differenced_head = np.diff(head[: len(factor) - 2], order)
    if len(differenced_head) > lags + 1:
        blocks.append(_build_design_matrix(differenced_head, lags))
    return merge_factors(blocks)


def merge_factors(factors: Sequence[np.ndarray]) -> np.ndarray:
    """Merge R factors into a single factor covering all of their underlying rows."""
    return np.linalg.qr(np.concatenate(factors), mode="r")


def select_best_fits(
    factors: np.ndarray, heads: np.ndarray, n: np.ndarray, noise_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the AIC-selected lag order and the t-ratio of the lagged level for each series.

    All series must have the same ``max_lag``. Each factor covers the rows available at that lag
    order. The selected fit also uses the extra leading rows available with fewer lags, which come
    from ``heads``, the first ``max_lag + 1`` observations. The t-ratio is NaN for a fit that is
    singular or perfect to within the series' floating-point ``noise_floor``.
    """
    lag_limit = factors.shape[-1] - 3
    n_common_rows = (n - 1 - lag_limit)[:, None]
    rss = np.cumsum(factors[:, :1:-1, -1] ** 2, axis=1)[:, ::-1]
    rss = np.maximum(
        rss, noise_floor[:, None] ** 2 * n_common_rows + np.finfo(float).tiny
    )
    aic = n_common_rows * np.log(rss) + 2 * np.arange(lag_limit + 1)
    is_full_rank = np.logical_and.accumulate(
        _independent_column_mask(factors, noise_floor)[:, :-1], axis=1
    )
    best_lags = np.where(is_full_rank, aic, np.inf).argmin(axis=1)

    t_ratios = np.empty(len(factors))
    for lags in np.unique(best_lags):
        mask = best_lags == lags
        rows = factors[mask][..., [*range(lags + 2), -1]]
        if lags < lag_limit:
            rows = np.concatenate(
                [rows, _build_design_matrix(heads[mask], lags)], axis=1
            )
        level_last_order = [0, *range(2, lags + 2), 1, -1]
        r_factors = np.linalg.qr(rows[..., level_last_order], mode="r")
        residual_std = abs(r_factors[:, -1, -1]) / np.sqrt(
            (n[mask] - 1 - lags) - (lags + 2)
        )
        residual_std[
            ~_independent_column_mask(r_factors, noise_floor[mask]).all(axis=1)
        ] = np.nan
        t_ratios[mask] = (
            r_factors[:, -2, -1] * np.sign(r_factors[:, -2, -2]) / residual_std
        )
    return best_lags, t_ratios


def _build_design_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build the columns: constant, lagged level, ``lags`` lagged differences, current difference."""
    diffs_by_lag = sliding_window_view(np.diff(values), lags + 1, axis=-1)[..., ::-1]
    level = values[..., lags:-1, None]
    columns = [np.ones_like(level), level, diffs_by_lag[..., 1:], diffs_by_lag[..., :1]]
    return np.concatenate(columns, axis=-1)


def _centred_cross_products(
    values: np.ndarray, lags: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and centred cross-products of the design matrix, excluding the constant.

    Each lag column is the previous one shifted by a row, so only the first needs a pass over the
    data. The rest are updated incrementally from the rows entering and leaving the window.
    """
    level, diffs = values[lags:-1], np.diff(values)
    drift = diffs.mean()
    diffs -= drift
    entering = diffs[:lags][::-1]
    leaving = diffs[::-1][:lags]
    sums = diffs[lags:].sum() + np.append(0, np.cumsum(entering - leaving))

    products = np.empty((lags + 2, lags + 2))
    products[0, 0] = level.var() * len(level)
    products[0, 1:] = products[1:, 0] = np.correlate(diffs, level - level.mean())[::-1]
    lagged = products[1:, 1:]
    lagged[0] = lagged[:, 0] = np.correlate(diffs, diffs[lags:])[::-1]
    for lag in range(lags):
        lagged[lag + 1, 1:] = (
            lagged[lag, :-1] + entering[lag] * entering - leaving[lag] * leaving
        )
    lagged -= np.outer(sums, sums) / len(level)

    means = np.append(level.mean(), drift + sums / len(level))
    response_last_order = [0, *range(2, lags + 2), 1]
    return (
        means[response_last_order],
        products[np.ix_(response_last_order, response_last_order)],
    )


def _is_well_conditioned(products: np.ndarray) -> bool:
    if (
        not np.isfinite(products).all()
        or products.diagonal().min() < _MIN_CROSS_PRODUCT
    ):
        return False
    scale = np.sqrt(products.diagonal())
    eigenvalues = np.linalg.eigvalsh(products / np.outer(scale, scale))
    return eigenvalues[0] * _MAX_CONDITION_NUMBER > eigenvalues[-1]


def _independent_column_mask(
    factors: np.ndarray, noise_floor: np.ndarray
) -> np.ndarray:
    """Return whether each column after the constant is linearly independent of those before it."""
    centred_norms = np.sqrt((factors[:, 1:, 1:] ** 2).sum(axis=1))
    sqrt_n_rows = abs(factors[:, 0, :1])
    residual_norms = abs(factors.diagonal(axis1=1, axis2=2)[:, 1:])
    return residual_norms > np.maximum(
        centred_norms * _RELATIVE_TOLERANCE, noise_floor[:, None] * sqrt_n_rows
    )
