"""Unpenalised logistic regression by Newton's method, with one aggregation per iteration.

Newton's method is invariant to feature scaling, so outliers only add iterations. It also detects
separation: if a step reduces no row's margin, it could be repeated indefinitely and the likelihood
has no finite maximum.
"""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weighbridge.functions.columns import quote_identifier

log = logging.getLogger(__name__)

# The iterations needed for an outlier are roughly the logarithm of its magnitude.
_MAX_STEPS = 500
_TOLERANCE = 1e-6


def fit_log_odds(
    df: DataFrame, features: Sequence[str], label_col: str
) -> Column | None:
    """Return the maximum-likelihood log odds of label 1, or ``None`` if there is no finite fit."""
    feature_exprs = [f"double({quote_identifier(name)})" for name in features]
    summary = df.selectExpr(
        f"avg({quote_identifier(label_col)}) AS share",
        *[
            f"array(min({v}), percentile_approx({v}, 0.5, 100), max({v}))"
            for v in feature_exprs
        ],
    ).first()
    if summary.share in (None, 0, 1):
        return _warn_no_fit("the rows don't have both outcomes")
    non_constant = {
        v: stats
        for v, stats in zip(feature_exprs, summary[1:], strict=True)
        if stats[0] < stats[2]
    }
    # Centre each feature on its median to preserve precision even with extreme outliers.
    terms = [
        "1D",
        *(
            f"({v} - {_double_literal_sql(median)})"
            for v, (_, median, _) in non_constant.items()
        ),
    ]
    max_abs = np.array(
        [
            1,
            *(
                max(high - median, median - low)
                for low, median, high in non_constant.values()
            ),
        ]
    )
    design_df = df.selectExpr(
        f"2D * {quote_identifier(label_col)} - 1 AS sign",
        *[f"{t} AS x{i}" for i, t in enumerate(terms)],
    )

    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    coefficients[0] = np.log(summary.share / (1 - summary.share))
    for _ in range(_MAX_STEPS):
        significant_step = np.where(abs(step) * max_abs > _TOLERANCE, step, 0)
        evaluation = _evaluate_loss(design_df, coefficients + step, significant_step)
        if significant_step.any() and not evaluation.harms_some_row:
            return _warn_no_fit("the features separate the outcomes")
        if not np.isfinite(
            [evaluation.loss, *evaluation.gradient, *evaluation.hessian]
        ).all():
            return _warn_no_fit("a feature is too large to be squared")
        if evaluation.loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        coefficients = coefficients + step
        best_loss = evaluation.loss
        step = _newton_step(evaluation)
        if abs(step) @ max_abs < _TOLERANCE or (
            significant_step.any() and evaluation.largest_move < _TOLERANCE
        ):
            return F.expr(_linear_combination_sql(coefficients + step, terms))
    return _warn_no_fit(f"it has not settled after {_MAX_STEPS} steps")


def _evaluate_loss(
    design_df: DataFrame, coefficients: np.ndarray, step: np.ndarray
) -> Row:
    """Compute the loss, its derivatives and the effect of the last step on the row margins."""
    term_columns = design_df.columns[1:]
    hessian_exprs = [
        f"sum(hit * miss * {a} * {b})"
        for a, b in combinations_with_replacement(term_columns, 2)
    ]
    return (
        design_df.selectExpr(
            "*",
            f"sign * {_linear_combination_sql(coefficients, term_columns)} AS margin",
            f"sign * {_linear_combination_sql(step, term_columns)} AS move",
            f"{_linear_combination_sql(abs(step), [f'abs({name})' for name in term_columns])} AS size",
        )
        .selectExpr(
            "*", "1 / (1 + exp(-margin)) AS hit", "1 / (1 + exp(margin)) AS miss"
        )
        .selectExpr(
            "sum(greatest(-margin, 0) + log1p(exp(-abs(margin)))) AS loss",
            f"array({', '.join(f'sum(sign * miss * {name})' for name in term_columns)}) AS gradient",
            f"array({', '.join(hessian_exprs)}) AS hessian",
            f"bool_or(move < -{_TOLERANCE} * size) AS harms_some_row",
            "max(abs(move) / greatest(abs(margin), 1)) AS largest_move",
        )
        .first()
    )


def _newton_step(evaluation: Row) -> np.ndarray:
    """Solve for the Newton step, using the minimum-norm solution as features may be collinear."""
    hessian = np.zeros((len(evaluation.gradient),) * 2)
    upper_indices = np.triu_indices_from(hessian)
    hessian[upper_indices] = hessian.T[upper_indices] = evaluation.hessian
    scale = np.sqrt(np.maximum(hessian.diagonal(), np.finfo(float).tiny))
    return (
        np.linalg.lstsq(
            hessian / np.outer(scale, scale), evaluation.gradient / scale, 1e-13
        )[0]
        / scale
    )


def _linear_combination_sql(weights: np.ndarray, terms: Sequence[str]) -> str:
    return f"({' + '.join(f'{_double_literal_sql(w)} * {t}' for w, t in zip(weights, terms, strict=True))})"


def _double_literal_sql(value: float) -> str:
    return f"double('{float(value)!r}')"


def _warn_no_fit(reason: str) -> None:
    log.warning(
        "There is no finite logistic fit, because %s. All its scores are null.", reason
    )
