"""Find where the boost ends and what multiplier spends the rest of the budget.

Running totals never fall, so the boosted offers are a prefix of the priority order and one cutoff
describes them all. A large set of offers is therefore never sorted. It is summed by range, and
only the ranges in which a target is crossed are looked at priority by priority.

The steps work on *bands*: one offer, or a run of them that all get the same rule. A band has its
last ``priority``, its count ``n`` and its sums ``cents``, ``base_cents`` and ``boosted_cents``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions import money
from weighbridge.operators.discount import terms
from weighbridge.operators.discount.terms import PORTFOLIO, Policy
from weighbridge.operators.ranges import END, RANGE, Ranges, split_ranges


def compute_shared_budget(offers: DataFrame, policy: Policy) -> DataFrame:
    """One row, as described in ``settle``, for ``prioritised`` offers that share a budget."""
    constants = policy.columns()
    ranges = split_ranges(offers, [], terms.priority_order(offers))
    return compute_budgets_from_bands(
        _build_bands(offers.withColumns(constants), ranges).withColumns(constants), []
    )


def compute_portfolio_budgets(offers: DataFrame, portfolios: DataFrame) -> DataFrame:
    """One row, as described in ``settle``, per known portfolio with ``prioritised`` offers."""
    all_terms = terms.get_portfolio_terms(portfolios)
    ranges = split_ranges(offers, [PORTFOLIO], terms.priority_order(offers))

    small = offers.filter(~ranges.is_split).withColumn("n", F.lit(1))
    small = _with_running_totals(small, [PORTFOLIO], F.col("base_cents")).join(
        all_terms, PORTFOLIO
    )
    budgets = compute_budgets_from_bands(
        small.withColumn("boosted_cents", terms.net_cents_at_factor("boost")),
        [PORTFOLIO],
    )
    if not ranges.n_cuts:
        return budgets

    # There are no more split portfolios than cuts.
    large_terms = F.broadcast(all_terms.filter(ranges.is_split))
    large = _build_bands(offers.join(large_terms, PORTFOLIO), ranges).join(
        large_terms, PORTFOLIO
    )
    return budgets.unionByName(compute_budgets_from_bands(large, [PORTFOLIO]))


def aggregate_into_bands(
    offers: DataFrame,
    ranges: Ranges,
    value_targets: Sequence[Column],
    count_targets: Sequence[Column],
    extra_sums: Sequence[str],
) -> DataFrame:
    """Sum offers into bands that pass or fail each target together, with their running totals.

    A range in which no target is crossed becomes one band, under the priority that closes it. In
    the other ranges, and in a group's last, each distinct priority is a band.
    """
    piece = [*ranges.keys, RANGE]
    targets = [("base", t) for t in value_targets] + [("n", t) for t in count_targets]
    placed = ranges.number(offers)
    totals = placed.groupBy(*piece).agg(
        F.count("*").alias("n"),
        F.sum("base_cents").cast(money.TOTAL_CENTS_TYPE).alias("base"),
        *[
            F.first(target).alias(f"target_{index}")
            for index, (_, target) in enumerate(targets)
        ],
    )
    is_open = F.col(END).isNull()
    for index, (measure, _) in enumerate(targets):
        reached = F.sum(measure).over(Window.partitionBy(*ranges.keys).orderBy(RANGE))
        is_open |= F.col(f"target_{index}").between(
            reached - F.col(measure), reached - 1
        )

    # At most two rows per cut, whatever the number of offers.
    verdicts = F.broadcast(
        ranges.with_end(totals).select(*piece, is_open.alias("is_open"))
    )
    bands = (
        placed.join(verdicts, piece, "left")
        .groupBy(*piece, F.when(F.col("is_open"), F.col("priority")).alias("priority"))
        .agg(
            F.count("*").alias("n"),
            *[F.sum(name).alias(name) for name in ("cents", "base_cents", *extra_sums)],
        )
    )
    bands = ranges.with_end(bands).withColumn("priority", F.coalesce("priority", END))
    return _with_running_totals(
        bands, ranges.keys, F.col("base_cents").cast(money.TOTAL_CENTS_TYPE)
    )


def compute_budgets_from_bands(bands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce bands, which carry their running totals and terms, to one budget per group.

    ``cutoff`` is the last boosted priority, null if nothing is boosted, and the factor
    ``rebalance`` applies to all later ones. ``gross1``, ``gross2``, ``used1`` and ``used2`` are
    each rule's gross value and first-pass discount in cents. ``available`` is what the budget
    leaves for rule 2, in hundredths of a cent. A budget that the first pass already exceeds is
    ``over_cap``; nothing is scaled down then.
    """
    tests = {
        "within_value": terms.WITHIN_VALUE_TARGET,
        "within_count": terms.WITHIN_COUNT_TARGET,
    }
    bands = bands.withColumns({name: F.expr(test) for name, test in tests.items()})
    boosted = "within_value OR within_count"
    others = "NOT (within_value OR within_count)"

    # Taking the structs field by field keeps this a hash aggregate in generated code.
    depth = f"IF({boosted}, running_count, NULL)"
    fields = bands.schema["priority"].dataType.names
    last_boosted = ", ".join(
        f"max_by(priority.{name}, {depth}) AS {name}" for name in fields
    )
    totals = bands.groupBy(*keys).agg(
        F.expr(f"IF(bool_or({boosted}), struct({last_boosted}), NULL) AS cutoff"),
        F.expr("struct(max(boost.whole) AS whole, max(boost.steps) AS steps) AS boost"),
        F.expr("nvl(max(cap_points), 0) AS cap_points"),
        F.expr("sum(IF(within_value, n, 0)) AS n_within_value"),
        F.expr("sum(IF(within_count, n, 0)) AS n_within_count"),
        money.total("cents", boosted).alias("gross1"),
        money.total("cents", others).alias("gross2"),
        money.total("cents - boosted_cents", boosted).alias("used1"),
        money.total("cents - base_cents", others).alias("used2"),
    )
    available = F.col("available")
    needed = F.col("used2") * 100
    rebalance = F.when(
        (needed > 0) & (needed <= available), money.exact_ratio(available, needed)
    )
    unchanged = money.percent_to_factor(F.lit(100).cast("long"))
    return totals.withColumn(
        "available", F.expr("(gross1 + gross2) * cap_points - used1 * 100")
    ).withColumns(
        {"over_cap": needed > available, "rebalance": rebalance.otherwise(unchanged)}
    )


def first_pass_rate() -> Column:
    """A budget's discount before rebalancing, as a share of its gross value."""
    return money.share(F.expr("used1 + used2"), F.expr("gross1 + gross2"))


def _build_bands(offers_with_terms: DataFrame, ranges: Ranges) -> DataFrame:
    offers = offers_with_terms.withColumn(
        "boosted_cents", terms.net_cents_at_factor("boost")
    )
    targets = [F.col("target_cents")], [F.col("count_target")]
    return aggregate_into_bands(offers, ranges, *targets, extra_sums=["boosted_cents"])


def _with_running_totals(
    bands: DataFrame, keys: Sequence[str], base_cents: Column
) -> DataFrame:
    """Add running totals to bands, of which a group has no more than a few ranges' worth."""
    so_far = Window.partitionBy(*keys).orderBy(*terms.priority_order(bands))
    running = {"running_cents": F.sum(base_cents), "running_count": F.sum("n")}
    return bands.withColumns(
        {name: value.over(so_far) for name, value in running.items()}
    )
