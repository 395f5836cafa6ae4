"""Single-series reference implementations of the time-series statistics, from their definitions."""

import math
from collections.abc import Callable

import numpy as np
from numpy.polynomial.legendre import leggauss
from numpy.polynomial.polynomial import polyval

_NODES, _WEIGHTS = leggauss(1_000)


def fit_ols(response: np.ndarray, *regressors: np.ndarray) -> tuple | None:
    """Return the coefficients, SSR and t-statistics, or ``None`` for a singular or perfect fit."""
    design = np.column_stack(regressors)
    augmented = np.column_stack([design, response])
    norms = np.linalg.norm(augmented, axis=0)
    if (
        not norms.all()
        or np.linalg.matrix_rank(augmented / norms, tol=1e-11) < augmented.shape[1]
    ):
        return None
    pseudoinverse = np.linalg.pinv(design / norms[:-1]) / norms[:-1, None]
    coefficients = pseudoinverse @ response
    ssr = ((response - design @ coefficients) ** 2).sum()
    variances = ssr / (len(design) - design.shape[1]) * (pseudoinverse**2).sum(axis=1)
    return coefficients, ssr, coefficients / np.sqrt(variances)


def f_survival(statistic: float, dof: int) -> float:
    """Compute the upper tail probability of the F(1, ``dof``) distribution by quadrature."""
    upper_limit = math.atan2(math.sqrt(dof), math.sqrt(statistic))
    integral = (
        upper_limit / 2 * _WEIGHTS @ np.sin(upper_limit * (_NODES + 1) / 2) ** (dof - 1)
    )
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return _zero_if_negligible(2 * integral * scale)


def is_testable(*variables: np.ndarray) -> bool:
    return all(len(values) >= 20 and np.ptp(values) > 1e-12 for values in variables)


def is_collinear(y: np.ndarray, x: np.ndarray) -> bool:
    return np.corrcoef(y, x)[0, 1] ** 2 > 0.9999985


def build_adf_design(
    z: np.ndarray, lags: int, skip: int, constant: bool
) -> list[np.ndarray]:
    diffs, t = np.diff(z), np.arange(skip, len(z) - 1)
    lagged_diffs = [diffs[t - lag] for lag in range(1, lags + 1)]
    return [diffs[t], z[t], *lagged_diffs, *[np.ones(len(t))] * constant]


def adf_statistic(z: np.ndarray, lags: int, constant: bool = True) -> float | None:
    fit = (
        fit_ols(*build_adf_design(z, lags, lags, constant)) if is_testable(z) else None
    )
    return fit and fit[2][0]


def select_lags_by_aic(z: np.ndarray, max_lags: int, constant: bool) -> int:
    def aic(lags: int) -> float:
        response, *regressors = build_adf_design(z, lags, max_lags, constant)
        design = np.column_stack(regressors)
        ssr = ((response - design @ np.linalg.lstsq(design, response)[0]) ** 2).sum()
        return len(response) * math.log(max(ssr, 1e-20)) + 2 * lags

    return min(range(max_lags + 1), key=aic)


def adf_test(z: np.ndarray) -> tuple:
    """Return the lag order, tau, p-value and whether the series is stationary."""
    if not is_testable(z):
        return (None,) * 4
    lags = select_lags_by_aic(
        z, min(math.ceil(12 * (len(z) / 100) ** 0.25), len(z) // 2 - 2), True
    )
    tau = adf_statistic(z, lags)
    if tau is None:
        return (None,) * 4
    polynomial = (
        [2.1659, 1.4412, 0.038269]
        if tau <= -1.61
        else [1.7339, 0.93202, -0.12745, -0.010368]
    )
    p_value = _tau_p_value(tau, polynomial, -18.83, 2.74)
    return lags, tau, p_value, p_value < 0.05


def engle_granger_test(y: np.ndarray, x: np.ndarray) -> tuple:
    """Return the intercept, slope, lag order, tau, p-value and whether y and x are cointegrated."""
    if not is_testable(y, x):
        return (None,) * 6
    slope, intercept = np.polyfit(x, y, 1)
    if is_collinear(y, x):
        return intercept, slope, None, None, 0.0, True
    residual = y - intercept - slope * x
    lags = select_lags_by_aic(residual, 1, False)
    tau = adf_statistic(residual, lags, False)
    polynomial = (
        [2.92, 1.5012, 0.039796]
        if tau <= -2.62
        else [2.1945, 0.64695, -0.29198, -0.042377]
    )
    p_value = _tau_p_value(tau, polynomial, -18.86, 0.92)
    return intercept, slope, lags, tau, p_value, p_value < 0.05


def fit_var_equation(response: np.ndarray, y: np.ndarray, x: np.ndarray) -> tuple:
    """Return the intercept, both lag coefficients and residual variance of a VAR(1) equation."""
    can_fit = is_testable(y, x) and not is_collinear(y, x)
    fit = (
        fit_ols(response[1:], np.ones(len(y) - 1), y[:-1], x[:-1]) if can_fit else None
    )
    return (*fit[0], fit[1] / (len(y) - 4)) if fit else (None,) * 4


def granger_test(y: np.ndarray, x: np.ndarray) -> tuple:
    """Return the F statistic and its SSR-based and VAR-based p-values."""
    variance = fit_var_equation(y, y, x)[3]
    dof = len(y) - 4
    if variance is None:
        return (None,) * 3
    statistic = max(
        fit_ols(y[1:], np.ones(len(y) - 1), y[:-1])[1] / variance - dof, 0.0
    )
    return statistic, f_survival(statistic, dof), f_survival(statistic, 2 * dof)


def fit_vecm(y: np.ndarray, x: np.ndarray) -> tuple:
    """Return the cointegration coefficient beta, two loadings alpha and four short-run gammas."""
    if not is_testable(y, x) or is_collinear(y, x):
        return (None,) * 7
    points = np.column_stack([y, x])
    diffs = np.diff(points, axis=0)
    response = diffs[1:]
    level = points[1:-1]
    lagged_diffs = diffs[:-1]
    if fit_ols(*response.T, level, lagged_diffs) is None:
        return (None,) * 7
    r0, r1 = (
        target - lagged_diffs @ np.linalg.lstsq(lagged_diffs, target)[0]
        for target in (response, level)
    )
    eigvals, eigvecs = np.linalg.eig(
        np.linalg.lstsq(r1, r0)[0] @ np.linalg.lstsq(r0, r1)[0]
    )
    beta = eigvecs[:, eigvals.argmax()] / eigvecs[0, eigvals.argmax()]
    coefficients = np.linalg.lstsq(
        np.column_stack([level @ beta, lagged_diffs]), response
    )[0]
    return beta[1], *coefficients[0], *coefficients[1:].T.ravel()


def find_integration_order(y: np.ndarray, x: np.ndarray) -> int | None:
    return next(
        (
            d
            for d in (1, 2, 3)
            if adf_test(np.diff(y, d))[3] and adf_test(np.diff(x, d))[3]
        ),
        None,
    )


def causality_test(y: np.ndarray, x: np.ndarray) -> tuple:
    """Return the selected model type and the Granger causality p-value."""
    model, p_value = None, None
    if adf_test(y)[3] and adf_test(x)[3]:
        model, p_value = "VAR", granger_test(y, x)[2]
    elif engle_granger_test(y, x)[5]:
        model, p_value = "VEC", granger_test(y, x)[1]
    elif d := find_integration_order(y, x):
        model = f"VAR_DIFF_{d}"
        p_value = granger_test(np.diff(y, d), np.diff(x, d))[2]
    return (None, None) if p_value is None else (model, p_value)


def fit_predictor(y: np.ndarray, x: np.ndarray, model: str) -> Callable | None:
    """Fit the model and return a function that predicts the next point from the history."""
    d = int(model[-1]) if "DIFF" in model else 0
    differenced = np.diff(y, d), np.diff(x, d)
    if model == "VEC":
        fit = fit_vecm(y, x)
    else:
        fit = [
            value
            for response in differenced
            for value in fit_var_equation(response, *differenced)[:3]
        ]

    def predict_next(points: np.ndarray) -> np.ndarray:
        if model == "VEC":
            error_correction = np.array(fit[1:3]) * (points[-1] @ [1, fit[0]])
            return (
                points[-1]
                + error_correction
                + np.reshape(fit[3:], (2, 2)) @ (points[-1] - points[-2])
            )
        last_diffs = [
            np.diff(points[-d - 1 :], order, axis=0)[-1] for order in range(d + 1)
        ]
        return np.reshape(fit, (2, 3)) @ [1, *last_diffs[-1]] + sum(last_diffs[:-1])

    return None if None in fit else predict_next


def forecast_steps(
    points: np.ndarray, predict_next: Callable, steps: int, shock=(0, 0)
) -> np.ndarray:
    for step in range(steps):
        points = np.vstack([points, predict_next(points) + (0 if step else shock)])
    return points[-steps:]


def forecast(y: np.ndarray, x: np.ndarray, model: str) -> list[tuple]:
    """Forecast the next seven points."""
    if not (predict_next := fit_predictor(y, x, model)):
        return [(None, None)] * 7
    return list(map(tuple, forecast_steps(np.column_stack([y, x]), predict_next, 7)))


def impulse_response(y: np.ndarray, x: np.ndarray, model: str) -> list[tuple]:
    """Return the responses of y and x to a unit shock in x at steps 1 to 7.

    Each row also holds the share of y's forecast error variance attributable to x.
    """
    if not (predict_next := fit_predictor(y, x, model)):
        return [(None,) * 3] * 7
    points = np.column_stack([y, x])
    min_history = {"VAR": 1, "VEC": 2}.get(model) or int(model[-1]) + 1
    residuals = np.array(
        [points[t] - predict_next(points[:t]) for t in range(min_history, len(y))]
    )
    (yy, xy), (_, xx) = residuals.T @ residuals
    baseline, *shocked = (
        forecast_steps(0 * points, predict_next, 8, s) for s in [(0, 0), (1, 0), (0, 1)]
    )
    (a, _), (b, x_response) = ((path - baseline).T for path in shocked)
    variance_share = (b**2 * (xx - xy**2 / yy)).cumsum() / (
        a**2 * yy + 2 * a * b * xy + b**2 * xx
    ).cumsum()
    return list(zip(b, x_response, variance_share, strict=True))[1:]


def _tau_p_value(
    tau: float, polynomial: list[float], tau_min: float, tau_max: float
) -> float:
    if not tau_min <= tau <= tau_max:
        return float(tau > tau_max)
    return _zero_if_negligible(math.erfc(-polyval(tau, polynomial) / math.sqrt(2)) / 2)


def _zero_if_negligible(probability: float) -> float:
    return float(probability) if probability >= 1e-12 else 0.0
