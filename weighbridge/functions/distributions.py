"""Tail probabilities as column expressions.

Spark has no built-in error or beta function, but it bundles Apache Commons Math and can call it
through ``reflect``, which keeps evaluation in the JVM. These expressions run once per statistical
test, not once per input row.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMONS_MATH_PACKAGE = "org.apache.commons.math3.special"

# Probabilities below this threshold are negligible and are reported as 0.
_MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class TauDistribution:
    """Null distribution of a unit-root test statistic, following MacKinnon (1994).

    The p-value is the standard normal CDF of a polynomial in the statistic. ``left`` and ``right``
    hold its coefficients, in ascending order of degree, on either side of ``switch``.
    """

    lowest: float
    switch: float
    highest: float
    left: tuple[float, ...]
    right: tuple[float, ...]

    def p_value(self, tau: Column) -> Column:
        """Return the probability of a statistic less than or equal to ``tau``."""

        def evaluate_poly(coefficients: tuple[float, ...]) -> Column:
            return reduce(lambda acc, coef: acc * tau + coef, reversed(coefficients))

        z = F.when(tau <= self.switch, evaluate_poly(self.left)).otherwise(
            evaluate_poly(self.right)
        )
        return (
            F.when(tau > self.highest, 1.0)
            .when(tau < self.lowest, 0.0)
            .otherwise(_zero_if_negligible(normal_cdf(z)))
        )


# MacKinnon's published values for regressions with a constant, for one and two series respectively.
DICKEY_FULLER = TauDistribution(
    lowest=-18.83,
    switch=-1.61,
    highest=2.74,
    left=(2.1659, 1.4412, 0.038269),
    right=(1.7339, 0.93202, -0.12745, -0.010368),
)
ENGLE_GRANGER = TauDistribution(
    lowest=-18.86,
    switch=-2.62,
    highest=0.92,
    left=(2.92, 1.5012, 0.039796),
    right=(2.1945, 0.64695, -0.29198, -0.042377),
)


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF at ``z``."""
    return F.when(
        z.isNotNull(), _call_special_function("Erf", "erfc", -z / math.sqrt(2)) / 2
    )


def f_survival(statistic: Column, dof: Column) -> Column:
    """Return the upper tail of the F distribution with 1 and ``dof`` degrees of freedom."""
    upper_limit = dof / (dof + statistic)
    tail = _call_special_function(
        "Beta", "regularizedBeta", upper_limit, dof / 2.0, F.lit(0.5)
    )
    return F.when(statistic.isNotNull() & (dof > 0), _zero_if_negligible(tail))


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    return F.reflect(
        F.lit(f"{_COMMONS_MATH_PACKAGE}.{class_name}"), F.lit(method), *args
    ).cast("double")


def _zero_if_negligible(probability: Column) -> Column:
    return F.when(probability < _MIN_PROBABILITY, 0.0).otherwise(probability)
