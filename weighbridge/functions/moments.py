"""Least squares with a few regressors, as column expressions over aggregated cross-products.

Spark merges the cross-products like any other aggregate, so a group can have any number of rows.
The regression is then solved on the group's aggregated row by partialling out one regressor at a
time.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.columns import all_of

# A variable counts as fully explained if its residual variance is below this fraction of the total.
_RELATIVE_TOLERANCE = 1e-12


class Moments:
    """Second moments of named variables. ``moments("a")`` is short for ``moments("a", "a")``."""

    def __init__(self, product: Callable[[str, str], Column]) -> None:
        self._product = cache(product)

    def __call__(self, first: str, second: str | None = None) -> Column:
        return self._product(*sorted([first, second or first]))

    def slope(self, response: str, regressor: str) -> Column:
        """Return the slope of a simple regression of ``response`` on ``regressor``."""
        return F.try_divide(self(response, regressor), self(regressor))

    def correlation(self, first: str, second: str) -> Column:
        return F.try_divide(
            self(first, second), F.sqrt(self(first)) * F.sqrt(self(second))
        )

    def given(self, *regressors: str) -> "Moments":
        """Return the moments of the residuals after regressing each variable on ``regressors``."""
        if not regressors:
            return self
        first, *others = regressors
        residual = Moments(
            lambda a, b: self(a, b) - self.slope(a, first) * self(b, first)
        )
        return residual.given(*others)

    def with_sum(self, name: str, first: str, factor: Column, second: str) -> "Moments":
        """Add the variable ``name = first + factor * second``."""

        def product(a: str, b: str) -> Column:
            if a == name:
                return product(first, b) + factor * product(second, b)
            return product(b, a) if b == name else self(a, b)

        return Moments(product)

    def t_ratio(self, response: str, regressors: Sequence[str], dof: Column) -> Column:
        """Return the last regressor's coefficient divided by its standard error."""
        *others, last = regressors
        residual = self.given(*others)
        error_variance = F.try_divide(residual.given(last)(response), dof)
        return F.try_divide(
            residual(response, last), F.sqrt(residual(last)) * F.sqrt(error_variance)
        )

    def independent(
        self, names: Sequence[str], noise_floor: Callable[[str], Column]
    ) -> Column:
        """Return whether the variables are linearly independent, allowing for ``noise_floor``.

        With the response listed last, this rules out both a singular and a perfect fit.
        """
        return all_of(
            has_residual_variance(
                self.given(*names[:index])(name), self(name), noise_floor(name)
            )
            for index, name in enumerate(names)
        )

    def columns(self, prefix: str, names: Iterable[str]) -> dict[str, Column]:
        """Return the moments as named columns for ``stored`` to read, keeping expressions small."""
        return {
            _moment_column_name(prefix, a, b): self(a, b)
            for a, b in _variable_pairs(names)
        }


def stored(prefix: str) -> Moments:
    """Read moments from existing columns with the given prefix.

    The columns come from ``covariance_aggregates``, ``raw_product_aggregates`` or
    ``Moments.columns``.
    """
    return Moments(lambda a, b: F.col(_moment_column_name(prefix, a, b)))


def covariance_aggregates(prefix: str, variables: Mapping[str, str]) -> list[Column]:
    """Build mean and covariance aggregates for regressions with a constant.

    ``variables`` maps names to SQL expressions, which must all be null on the same rows.
    """
    means = [f"avg({expr}) AS {prefix}_mean_{name}" for name, expr in variables.items()]
    covariances = [
        f"covar_pop({variables[a]}, {variables[b]}) AS {_moment_column_name(prefix, a, b)}"
        for a, b in _variable_pairs(variables)
    ]
    return list(map(F.expr, means + covariances))


def raw_product_aggregates(prefix: str, variables: Mapping[str, str]) -> list[Column]:
    """Build uncentred cross-product aggregates for regressions without a constant."""
    return [
        F.expr(
            f"avg({variables[a]} * {variables[b]}) AS {_moment_column_name(prefix, a, b)}"
        )
        for a, b in _variable_pairs(variables)
    ]


def single_row_covariances(prefix: str, variables: Mapping[str, str]) -> dict[str, str]:
    """Return the SQL for each ``covariance_aggregates`` column over a single row."""
    means = {f"{prefix}_mean_{name}": expr for name, expr in variables.items()}
    return means | {
        _moment_column_name(prefix, a, b): "0" for a, b in _variable_pairs(variables)
    }


def pool_covariances(
    partials_df: DataFrame,
    keys: Sequence[str],
    samples: Mapping[str, tuple[Sequence[str], str]],
    *other_aggregates: Column,
) -> DataFrame:
    """Merge partial ``covariance_aggregates`` results into overall means and covariances per key.

    Expects only a few rows per key. ``samples`` maps each prefix to its variable names and its row
    count column.
    """
    window = Window.partitionBy(*keys)
    overall_means = {}
    agg_exprs = []
    for prefix, (names, count_col) in samples.items():
        mean_cols = {name: f"{prefix}_mean_{name}" for name in names}
        n_rows = F.sum(count_col).over(window)
        for mean_col in mean_cols.values():
            weighted_sum = F.expr(f"sum({count_col} * {mean_col})").over(window)
            overall_means[f"overall_{mean_col}"] = F.try_divide(weighted_sum, n_rows)
            agg_exprs.append(f"max(overall_{mean_col}) AS {mean_col}")
        for a, b in _variable_pairs(names):
            within = _moment_column_name(prefix, a, b)
            between = " * ".join(
                f"({mean_cols[name]} - overall_{mean_cols[name]})" for name in (a, b)
            )
            product_sum = f"sum({count_col} * ({within} + {between}))"
            agg_exprs.append(f"try_divide({product_sum}, sum({count_col})) AS {within}")
    return (
        partials_df.withColumns(overall_means)
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs), *other_aggregates)
    )


def mean(prefix: str, name: str) -> Column:
    """Return a mean column produced by ``covariance_aggregates``."""
    return F.col(f"{prefix}_mean_{name}")


def has_residual_variance(
    residual_var: Column, total_var: Column, noise_floor: Column
) -> Column:
    """Return whether a residual variance is finite and exceeds floating-point error. Never null."""
    threshold = F.greatest(total_var * _RELATIVE_TOLERANCE, noise_floor * noise_floor)
    return F.coalesce(
        (residual_var > threshold) & (residual_var < math.inf), F.lit(False)
    )


def _variable_pairs(names: Iterable[str]) -> Iterable[tuple[str, str]]:
    return combinations_with_replacement(sorted(names), 2)


def _moment_column_name(prefix: str, a: str, b: str) -> str:
    return f"{prefix}_{min(a, b)}_{max(a, b)}"
