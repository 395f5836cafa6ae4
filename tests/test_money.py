"""Test money arithmetic against Python's exact decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from weighbridge.functions import money
from weighbridge.sources.tables import create_small_dataframe

EXACT_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


def factor_to_decimal(factor) -> Decimal:
    return factor.whole + Decimal(factor.steps) / 10**10


def test_net_cents_are_exact_for_rounding_ties_and_extreme_values(spark):
    rng = random.Random(1)
    multipliers = [
        "1",
        "2",
        "2.5",
        "7.77",
        "1.0000000001",
        "0.9999999999",
        "123456.0000000005",
    ]
    cases = [
        (
            rng.choice(
                [1, 5, 50, 99_999_999_999, rng.randrange(1, 10 ** rng.randint(2, 11))]
            ),
            rng.choice([0, 1, 10**5, 125_000, 500_000, 10**6, rng.randrange(10**6)]),
            Decimal(rng.choice([*multipliers, f"{rng.uniform(1, 9):.10f}"])),
        )
        for _ in range(20_000)
    ]
    df = create_small_dataframe(
        spark,
        [
            (cents, points, divmod(int(m * 10**10), 10**10))
            for cents, points, m in cases
        ],
        "cents long, points long, factor struct<whole: long, steps: long>",
    )
    base_col = money.net_cents("cents", "points")
    scaled_col = money.scaled_net_cents(*df.columns)
    result = df.select("*", base_col, scaled_col)
    with localcontext(EXACT_CONTEXT):
        for cents, points, factor, base, scaled in result.collect():
            assert base == (cents * (1 - Decimal(points) / 10**6)).quantize(1)
            assert scaled == (
                cents * (1 - points * factor_to_decimal(factor) / 10**6)
            ).quantize(1)


def test_ratios_are_exact_to_ten_decimal_places(spark):
    cases = [
        (1, 3),
        (2, 3),
        (10**26 + 1, 3 * 10**24),
        (2 * 10**10 + 1, 2 * 10**10),
        (10**12, 1),
    ]
    df = create_small_dataframe(spark, cases, "a decimal(38,0), b decimal(38,0)")
    with localcontext(EXACT_CONTEXT):
        for a, b, ratio in df.select(
            "*", money.exact_ratio(F.col("a"), F.col("b"))
        ).collect():
            assert factor_to_decimal(ratio) == (a / b).quantize(Decimal("1e-10"))


def test_totals_do_not_overflow_at_64_bits(spark):
    values = [2**62 + 12_345] * 5 + [-70_001, None]
    df = create_small_dataframe(spark, [(value,) for value in values], "cents long")
    totals = df.agg(
        money.total("cents"), money.total("cents", where="cents = 0")
    ).first()
    assert totals == (sum(values[:-1]), 0)


def test_to_hundredths_converts_exactly_and_rejects_invalid_values(spark):
    def convert(*values):
        df = create_small_dataframe(
            spark, [(value,) for value in values], "amount double"
        )
        cents = money.to_hundredths("amount", at_most=money.MAX_AMOUNT)
        return [row[0] for row in df.select(cents).collect()]

    assert convert(0.29, 1.15, 999_999_999.99, None) == [29, 115, 99_999_999_999, None]
    for value in (0.125, -1.0, 2e9, float("nan")):
        with pytest.raises(SparkRuntimeException, match="more than two decimals"):
            convert(value)
