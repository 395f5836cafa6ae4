"""Test discount jobs against reference SQL and allocation rules against worked examples."""

import json
from decimal import Decimal

import pytest

from tests.support import build_parametrize_args, get_physical_plan
from weighbridge.operators.discount import allocation, reports, terms
from weighbridge.operators.discount.terms import Policy
from weighbridge.plans import discount, discount_sql

SQL_BY_JOB = {
    discount.discount_allocation: discount_sql.ALLOCATION,
    discount.discount_rates: discount_sql.EFFECTIVE_RATES,
    discount.discount_boost: discount_sql.QUOTES,
    discount.discount_eligibility: discount_sql.ELIGIBILITY,
    discount.discount_budget: discount_sql.BUDGET_STATEMENT,
    discount.discount_remainder_preview: discount_sql.REMAINDER_PREVIEW,
    discount.discount_scenario_sweep: discount_sql.SCENARIO_SWEEP,
    discount.discount_by_uplift: discount_sql.ALLOCATION_BY_UPLIFT,
    discount.discount_price_list: discount_sql.ALLOCATION_AT_LIST_RATES,
    discount.discount_by_portfolio: discount_sql.ALLOCATION_BY_PORTFOLIO,
    discount.discount_portfolio_budgets: discount_sql.PORTFOLIO_BUDGET_STATEMENTS,
    discount.discount_portfolio_audit: discount_sql.PORTFOLIO_AUDIT,
    discount.discount_capped_allocation: discount_sql.CAPPED_ALLOCATION,
    discount.discount_tier_rollup: discount_sql.TIER_ROLLUP,
    discount.discount_customer_documents: discount_sql.CUSTOMER_DOCUMENTS,
}

# Offers 2 and 3 tie. The cumulative net amounts are 800, 1450, 1450, 2950 and 3650.
FIVE_OFFERS = [
    (1, 1, 1, 1000.0, 0.20),
    (2, 1, 1, 500.0, 0.30),
    (3, 1, 1, 500.0, 0.40),
    (4, 1, 2, 2000.0, 0.25),
    (5, 2, 1, 1000.0, 0.30),
]

# Each case is (value target, count target, cap, expected boosted count, expected net amounts).
WORKED_EXAMPLES = {
    "a tie stays out together": (1200, 2, 0.40, 1, "600 291.30 221.74 1304.35 582.61"),
    "the count target alone": (0, 3, 0.54, 3, "600 200 100 1000 400"),
    "already over the cap": (1450, 0, 0.30, 3, "600 200 100 1500 700"),
    "a net goes negative": (2950, 0, 0.70, 4, "600 200 100 1000 -400"),
    "nothing left to rebalance": (0, 5, 0.70, 5, "600 200 100 1000 400"),
    "nothing boosted": (0, 0, 0.54, 0, "600 200 100 1000 400"),
}


@pytest.mark.parametrize(**build_parametrize_args(SQL_BY_JOB))
def test_job_matches_reference_sql(spark, tables, job, sql):
    tables.assert_states(job(spark, tables.path), sql)


def test_approx_reach_is_close_to_exact_count(spark, tables):
    estimated = discount.discount_reach_approx(spark, tables.path).toPandas()
    exact = tables.frame(discount_sql.EXACT_MONTHLY_REACH)
    joined = estimated.merge(exact, on=["month_start", "rule", "n_offers"])
    assert len(joined) == len(estimated) == len(exact)
    assert (
        (joined.n_customers_x - joined.n_customers_y).abs()
        <= 0.02 * joined.n_customers_y
    ).all()


def test_allocation_matches_worked_examples(spark):
    portfolios = spark.createDataFrame(
        [
            (name, float(case[0]), *case[1:3], 2.0)
            for name, case in WORKED_EXAMPLES.items()
        ],
        "portfolio_id string, value_target double, count_target long, cap double, boost double",
    )
    offers = spark.createDataFrame(
        [(name, *offer) for name in WORKED_EXAMPLES for offer in FIVE_OFFERS],
        "portfolio_id string, offer_id long, tier int, subtier int, amount double, rate double",
    )
    repriced = allocation.allocate_by_portfolio(
        terms.prioritise_offers(offers), portfolios
    )
    rows = repriced.orderBy("offer_id").collect()
    for name, (*_, n_boosted, net_amounts) in WORKED_EXAMPLES.items():
        portfolio_rows = [row for row in rows if row.portfolio_id == name]
        assert [row.rule for row in portfolio_rows] == [1] * n_boosted + [2] * (
            5 - n_boosted
        ), name
        assert [row.net_amount for row in portfolio_rows] == list(
            map(Decimal, net_amounts.split())
        ), name


def test_rollup_of_empty_input_has_grand_total_row(spark):
    schema = "tier int, subtier int, rule int, cents long, net_cents long"
    empty_df = spark.createDataFrame([], schema)
    assert reports.build_tier_rollup(empty_df).collect() == [
        ("all", None, None, 0, 0, 0, 0, None)
    ]


def test_rerun_overwrites_stored_prices(spark, sample, tmp_path):
    output = str(tmp_path / "prices")
    n_offers = discount.discount_allocation(spark, sample.path, output=output).count()
    discount.discount_allocation(
        spark,
        sample.path,
        value_target=0,
        count_target=0,
        cap=0.5,
        boost=3,
        output=output,
    )
    stored = sample.frame(f"FROM '{output}/*.parquet' JOIN offers USING (offer_id)")
    assert len(stored) == n_offers and set(stored.rule) == {2}
    assert float(stored.net_amount.sum()) == pytest.approx(
        stored.amount.sum() / 2, rel=1e-6
    )


def test_customer_documents_are_written_as_json_lines(spark, sample, tmp_path):
    result = discount.discount_customer_documents(
        spark, sample.path, output=str(tmp_path / "out")
    )
    lines = [
        line
        for file in tmp_path.glob("out/part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == sorted(row.document for row in result.collect())
    assert list(json.loads(lines[0])) == ["customer_id", "boosted", "rebalanced"]


def test_single_budget_allocation_avoids_shuffle_and_prunes_columns(spark, sample):
    offers = terms.prioritise_offers(
        spark.read.parquet(f"{sample.path}/offers.parquet")
    )
    plan = get_physical_plan(
        allocation.allocate(offers, Policy()).select("offer_id", "net_amount")
    )
    assert "Exchange" not in plan and "created_at" not in plan


@pytest.mark.parametrize(
    "setting", [{"cap": 1.2}, {"boost": 0.5}, {"value_target": -1}, {"boost": 1.125}]
)
def test_invalid_policy_is_rejected(setting):
    with pytest.raises(ValueError):
        Policy(**setting)
