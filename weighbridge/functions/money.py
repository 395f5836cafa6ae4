"""Exact fixed-point money arithmetic in 64-bit integers, which are far faster than Spark decimals.

Amounts are integer cents, and rates are integer *points* (millionths). A *factor* is a rate
multiplier with ten decimal places, stored as a struct of its integer part (``whole``) and its
fractional part in units of 10**-10 (``steps``).
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_AMOUNT = 10**9
POINTS_PER_UNIT = 10**6
TOTAL_CENTS_TYPE = "decimal(28,0)"

_FACTOR_SCALE = 10**10
_CENT = Decimal("0.01")


def to_hundredths(name: str, at_most: float) -> Column:
    """Convert a column to integer hundredths. Out-of-range or inexact values fail the job."""
    return _to_fixed_point(name, at_most, 100, "two")


def to_points(name: str) -> Column:
    """Convert rates from 0 to 1 to points. A rate with more than six decimals fails the job."""
    return _to_fixed_point(name, 1, POINTS_PER_UNIT, "six")


def cents_to_amount(cents: Column | str, digits: int = 18) -> Column:
    """Convert integer cents to a decimal amount with two decimal places."""
    cents = F.col(cents) if isinstance(cents, str) else cents
    return (cents.cast(f"decimal({digits},0)") * F.lit(_CENT)).cast(
        f"decimal({digits},2)"
    )


def cents_to_total(cents: Column | str) -> Column:
    """Convert a sum of cents to a ``decimal(28,2)`` amount."""
    return cents_to_amount(cents, digits=28)


def total(cents: str, where: str = "true") -> Column:
    """Sum the SQL expression ``cents`` as a ``decimal(28,0)``, or return 0 if no rows match.

    The sum can overflow 64 bits on a large table, so the high and low bits are summed separately.
    """
    value = f"IF({where}, {cents}, 0)"
    high_sum = f"CAST(sum(shiftright({value}, 16)) AS DECIMAL(19, 0))"
    return F.expr(
        f"CAST(nvl({high_sum} * 65536 + sum({value} & 65535), 0) AS {TOTAL_CENTS_TYPE})"
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two totals as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def net_cents(cents: str, points: str) -> Column:
    """Return the net amount after a discount of at most 100%, rounded half up to a cent."""
    return F.expr(
        f"({cents} * ({POINTS_PER_UNIT} - {points}) + {POINTS_PER_UNIT // 2}) DIV {POINTS_PER_UNIT}"
    )


def scaled_net_cents(cents: str, points: str, factor: str) -> Column:
    """Return the net amount after ``factor`` times the discount, rounded half away from zero.

    Uses long multiplication, splitting the factor's fractional part into five-digit groups so that
    every partial product fits in 64 bits.
    """
    base_cents, base_remainder = (
        f"({cents} * {points} {op} {POINTS_PER_UNIT})" for op in ("DIV", "%")
    )
    high, low = (f"({factor}.steps {op} 100000)" for op in ("DIV", "%"))
    # Partial products of the discount in units of 10**-16, 10**-10 and 10**-6 cents. Each carries
    # into the next, and the last includes half a cent for rounding.
    term_e16 = f"({base_remainder} * {factor}.steps)"
    term_e10 = f"({base_cents} * {low} + {term_e16} DIV 1000000)"
    product_e6 = f"{base_cents} * {high} * 10 + {base_remainder} * {factor}.whole"
    term_e6 = f"({product_e6} + {term_e10} DIV 10000 + 500000)"
    net_half_down = f"({cents} - {base_cents} * {factor}.whole - {term_e6} DIV 1000000)"
    is_tie = f"{term_e6} % 1000000 = 0 AND {term_e10} % 10000 = 0 AND {term_e16} % 1000000 = 0"
    return F.expr(f"{net_half_down} + IF({is_tie} AND {net_half_down} >= 0, 1, 0)")


def scaled_rate(points: str, factor: str) -> Column:
    """Return a rate multiplied by ``factor``, as a double."""
    return F.expr(f"{points} / 1e4 * ({factor}.whole * 1e10 + {factor}.steps) / 1e12")


def factor_to_double(factor: str) -> Column:
    """Convert a factor to a double."""
    return F.expr(f"({factor}.whole * 1e10 + {factor}.steps) / 1e10")


def percent_to_factor(percent: Column) -> Column:
    """Convert an integer percentage to a factor."""
    return _make_factor(
        _integer_divide(percent, F.lit(100)), percent % 100 * (_FACTOR_SCALE // 100)
    )


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient of two positive integer-valued decimals as a factor, rounded half up.

    Uses long division because Spark keeps only six places when dividing high-precision decimals.
    """
    scaled_remainder = (numerator % denominator) * (2 * _FACTOR_SCALE)
    fractional_part = _integer_divide(scaled_remainder + denominator, denominator * 2)
    return _make_factor(_integer_divide(numerator, denominator), fractional_part)


def _to_fixed_point(
    name: str, at_most: float, multiplier: int, places_label: str
) -> Column:
    scaled = f"double({name}) * {multiplier}"
    is_valid = (
        f"{name} >= 0 AND {name} <= {at_most} AND abs({scaled} - rint({scaled})) < 1e-3"
    )
    error_message = f"'{name} is not from 0 to {at_most}, or has more than {places_label} decimals.'"
    return F.expr(
        f"IF(NOT ({is_valid}), raise_error({error_message}), bigint(rint({scaled})))"
    )


def _make_factor(integer_part: Column, fractional_part: Column) -> Column:
    return F.struct(integer_part.alias("whole"), fractional_part.alias("steps"))


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)
