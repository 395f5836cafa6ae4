"""Single-machine reference solvers for the linear models, favouring correctness over speed."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from tests.support import Tables

FEATURES = [f"feature{number}" for number in range(1, 11)]

Predictor = Callable[[pd.DataFrame], np.ndarray]


def load_complete_subjects(tables: Tables) -> pd.DataFrame:
    df = tables.frame("FROM subjects WHERE treatment IN (0, 1) AND label IN (0, 1)")
    return with_class_weights(df.dropna(subset=FEATURES))


def with_class_weights(df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(weight=len(df) / df.groupby("label").label.transform("size"))


def fit_elastic_net(train_df: pd.DataFrame) -> Predictor:
    """Fit the preset elastic-net logistic regression by proximal gradient descent."""
    weight, standardise = _fit_standardiser(train_df)
    design = standardise(train_df)
    label = train_df.label.to_numpy()
    penalty = np.array([0] + [0.05] * len(FEATURES))
    coefficients, step_size = np.zeros(len(penalty)), 0.35
    for _ in range(50_000):
        gradient = (weight * (_sigmoid(design @ coefficients) - label)) @ design
        unthresholded = coefficients - step_size * (gradient + penalty * coefficients)
        previous = coefficients
        coefficients = np.sign(unthresholded) * np.maximum(
            abs(unthresholded) - step_size * penalty, 0
        )
        if abs(coefficients - previous).max() < 1e-10:
            break
    return lambda df: _sigmoid(standardise(df) @ coefficients)


def uplift(train_df: pd.DataFrame, scoring_df: pd.DataFrame) -> np.ndarray:
    """Return the treated probability, the untreated probability and their difference as columns."""
    arms = [train_df[train_df.treatment == treatment] for treatment in (1, 0)]
    if any(arm.label.nunique() < 2 for arm in arms):
        return np.full((len(scoring_df), 3), np.nan)
    treated, untreated = (fit_elastic_net(arm)(scoring_df) for arm in arms)
    return np.column_stack([treated, untreated, treated - untreated])


def fit_logistic_mle(
    train_df: pd.DataFrame, features: list[str], label_col: str
) -> Predictor:
    """Fit an unweighted, unpenalised logistic regression by Newton's method."""

    def build_design(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(df)), df[features]])

    x, coefficients = build_design(train_df), np.zeros(len(features) + 1)
    for _ in range(30):
        p = _sigmoid(x @ coefficients)
        coefficients += np.linalg.solve(
            (x.T * (p * (1 - p))) @ x, (train_df[label_col] - p) @ x
        )
    return lambda df: _sigmoid(build_design(df) @ coefficients)


def hinge_objective_ratio(df: pd.DataFrame) -> float:
    """Return the primal hinge objective of ``margin`` over a dual lower bound on the optimum."""
    weight, standardise = _fit_standardiser(df)
    design = standardise(df)
    sign = 2 * df.label.to_numpy() - 1
    reg_param = 0.01
    coefficients = np.linalg.lstsq(design, df.margin)[0]
    primal = (
        weight @ np.maximum(1 - sign * df.margin, 0)
        + reg_param * coefficients[1:] @ coefficients[1:] / 2
    )

    # Gradient descent on a slightly smoothed hinge loss yields nearly optimal dual variables.
    iterate = coefficients
    velocity = 0.0
    smoothing = 0.02
    for _ in range(4_000):
        dual = weight * np.clip((1 - sign * (design @ iterate)) / smoothing, 0, 1)
        gradient = reg_param * np.append(0, iterate[1:]) - (dual * sign) @ design
        velocity = 0.95 * velocity - smoothing / 5 * gradient
        iterate = iterate + velocity
    class_totals = np.array([dual[sign < 0].sum(), dual[sign > 0].sum()])
    dual *= (class_totals.min() / class_totals)[df.label]
    weighted_sum = (dual * sign) @ design[:, 1:]
    return primal / (dual.sum() - weighted_sum @ weighted_sum / (2 * reg_param))


def _fit_standardiser(train_df: pd.DataFrame) -> tuple[np.ndarray, Predictor]:
    weight = (train_df.weight / train_df.weight.sum()).to_numpy()
    values = train_df[FEATURES].to_numpy()
    mean = weight @ values
    std = np.sqrt(weight @ (values - mean) ** 2)
    std[np.ptp(values, axis=0) == 0] = np.inf

    def standardise(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(df)), (df[FEATURES] - mean) / std])

    return weight, standardise


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))
