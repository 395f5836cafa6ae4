"""DuckDB reference queries for the discount jobs with default parameters."""

from weighbridge.plans.uplift_sql import CUSTOMER_UPLIFT

_DECIMAL_OFFERS = """
    SELECT * REPLACE (amount::DECIMAL(11, 2) AS amount, rate::DECIMAL(7, 6) AS rate) FROM offers
"""

_DECIMAL_PORTFOLIOS = """
    SELECT portfolio_id, least(value_target, 1e24)::DECIMAL(28, 2) AS value_target, count_target,
           cap::DECIMAL(3, 2) AS cap, boost::DECIMAL(23, 10) AS boost, max_rate
    FROM portfolios
"""

_PRICED_OFFERS = f"""
    SELECT *, round(amount * (1 - rate), 2) AS base_net
    FROM ({_DECIMAL_OFFERS}) WHERE amount IS NOT NULL AND rate IS NOT NULL
"""

_DEFAULT_BUDGET_TERMS = "0 AS budget_id, 5000000 AS value_target, 3000 AS count_target, 0.7 AS cap, 2 AS boost"

_SHARED_BUDGET_OFFERS = f"SELECT *, {_DEFAULT_BUDGET_TERMS} FROM ({_PRICED_OFFERS})"

PORTFOLIO_OFFERS = f"""
    SELECT *, portfolio_id AS budget_id
    FROM ({_PRICED_OFFERS}) JOIN ({_DECIMAL_PORTFOLIOS}) USING (portfolio_id)
"""

_TIER_ORDER = "tier NULLS FIRST, subtier NULLS FIRST, amount DESC"


def _allocation_sql(offers_sql: str, order_by: str = _TIER_ORDER) -> str:
    return f"""
        WITH running AS (
            SELECT *, sum(base_net) OVER so_far AS running_net,
                   count(*) OVER so_far AS running_count
            FROM ({offers_sql})
            WINDOW so_far AS (PARTITION BY budget_id ORDER BY {order_by})
        ), ruled AS (
            SELECT *,
                   if(running_net <= value_target OR running_count <= count_target, 1, 2) AS rule,
                   if(rule = 1, round(amount * (1 - boost * rate), 2), base_net) AS first_pass_net
            FROM running
        ), budgets AS (
            SELECT budget_id, sum(amount) AS gross, max(cap) * sum(amount) AS budget,
                   sum(if(rule = 1, amount - first_pass_net, 0)) AS used1,
                   sum(if(rule = 2, amount - first_pass_net, 0)) AS used2
            FROM ruled GROUP BY budget_id
        ), solved AS (
            SELECT *, ((budget - used1) * 10000)::HUGEINT AS a, (used2 * 10000)::HUGEINT AS b,
                   if(b = 0 OR a < b, 10000000000, (a * 20000000000 + b) // (2 * b))
                       ::DECIMAL(23, 0) * 0.0000000001 AS rebalance
            FROM budgets
        )
        SELECT *, if(rule = 1, boost, rebalance)::DECIMAL(23, 10) AS factor,
               factor::DOUBLE AS multiplier, (rate * factor)::DOUBLE AS applied_rate,
               round(amount * (1 - rate * factor), 2)::DECIMAL(18, 2) AS net_amount
        FROM ruled JOIN solved USING (budget_id)
    """


def quotes_sql(boost_expr: str) -> str:
    """Build a query for base and boosted prices. ``boost_expr`` may use portfolio columns."""
    return f"""
        SELECT offer_id, round(amount * (1 - rate), 2)::DECIMAL(18, 2) AS base_net,
               (rate * {boost_expr})::DOUBLE AS boosted_rate,
               round(amount * (1 - rate * {boost_expr}), 2)::DECIMAL(18, 2) AS boosted_net
        FROM ({_DECIMAL_OFFERS}) LEFT JOIN ({_DECIMAL_PORTFOLIOS}) USING (portfolio_id)
    """


_SHARED_ALLOCATION = _allocation_sql(_SHARED_BUDGET_OFFERS)
_PORTFOLIO_ALLOCATION = _allocation_sql(PORTFOLIO_OFFERS)
_PRICE_COLUMNS = "rule, multiplier, applied_rate, net_amount"

QUOTES = quotes_sql("2")

ALLOCATION = f"SELECT offer_id, {_PRICE_COLUMNS} FROM ({_SHARED_ALLOCATION})"

ALLOCATION_BY_PORTFOLIO = (
    f"SELECT offer_id, portfolio_id, {_PRICE_COLUMNS} FROM ({_PORTFOLIO_ALLOCATION})"
)

_OFFERS_WITH_UPLIFT = (
    f"FROM ({_SHARED_BUDGET_OFFERS}) LEFT JOIN ({CUSTOMER_UPLIFT}) USING (customer_id)"
)

ALLOCATION_BY_UPLIFT = f"""
    SELECT offer_id, uplift, {_PRICE_COLUMNS}
    FROM ({_allocation_sql(_OFFERS_WITH_UPLIFT, "uplift DESC NULLS LAST, amount DESC")})
"""

_LIST_RATE_OFFERS = f"""
    SELECT *, round(amount * (1 - rate), 2) AS base_net, {_DEFAULT_BUDGET_TERMS}
    FROM (
        SELECT * REPLACE (((2 * given + worth) // (2 * worth))::DECIMAL(7, 0) * 0.000001 AS rate)
        FROM (
            SELECT *, (sum(amount * rate) OVER alike * 100000000)::HUGEINT AS given,
                   (sum(if(rate IS NULL, NULL, amount)) OVER alike * 100)::HUGEINT AS worth
            FROM ({_DECIMAL_OFFERS}) WINDOW alike AS (PARTITION BY portfolio_id, tier, subtier)
        )
    )
    WHERE amount IS NOT NULL AND rate IS NOT NULL
"""

ALLOCATION_AT_LIST_RATES = f"""
    SELECT offer_id, rate::DECIMAL(7, 6) AS list_rate, {_PRICE_COLUMNS} FROM ({_allocation_sql(_LIST_RATE_OFFERS)})
"""

ELIGIBILITY = f"""
    SELECT offer_id, running_net::DECIMAL(28, 2) AS running_net, running_count, rule,
           first_pass_net::DECIMAL(18, 2) AS first_pass_net
    FROM ({_SHARED_ALLOCATION})
"""

_STATEMENT_AGGREGATES = """
    coalesce(sum(cap * amount) FILTER (rule = 1), 0)::DECIMAL(28, 4) AS allowed1,
    coalesce(sum(cap * amount) FILTER (rule = 2), 0)::DECIMAL(28, 4) AS allowed2,
    coalesce(max(o.used1), 0)::DECIMAL(28, 2) AS used1,
    coalesce(max(o.used2), 0)::DECIMAL(28, 2) AS used2,
    coalesce(max(budget - o.used1), 0)::DECIMAL(28, 4) AS available,
    max((o.used1 + o.used2)::DOUBLE / gross::DOUBLE) AS first_pass_rate,
    coalesce(max(rebalance), 1)::DOUBLE AS multiplier
"""

BUDGET_STATEMENT = f"SELECT {_STATEMENT_AGGREGATES} FROM ({_SHARED_ALLOCATION}) o"

PORTFOLIO_BUDGET_STATEMENTS = f"""
    SELECT portfolio_id, {_STATEMENT_AGGREGATES} FROM ({_PORTFOLIO_ALLOCATION}) o GROUP BY portfolio_id
"""

EFFECTIVE_RATES = f"""
    SELECT *, 1 - net::DOUBLE / nullif(gross, 0)::DOUBLE AS effective_rate
    FROM (
        SELECT stage, scope, count(offer_id) AS n_offers,
               coalesce(sum(amount), 0)::DECIMAL(28, 2) AS gross,
               coalesce(sum(if(stage = 'final', net_amount, first_pass_net)), 0)
                   ::DECIMAL(28, 2) AS net
        FROM (VALUES ('first_pass', 'all', 1, 2), ('final', 'all', 1, 2),
                     ('final', 'rule_1', 1, 1), ('final', 'rule_2', 2, 2)
                     ) AS scopes(stage, scope, low, high)
        LEFT JOIN ({_SHARED_ALLOCATION}) ON rule BETWEEN low AND high
        GROUP BY stage, scope
    )
"""

REMAINDER_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY {_TIER_ORDER}, offer_id)::INT AS position,
           offer_id, tier, subtier, amount::DECIMAL(18, 2) AS amount, applied_rate, net_amount
    FROM ({_SHARED_ALLOCATION}) WHERE rule = 2
    ORDER BY 1 LIMIT 20
"""

_SCENARIO_OFFERS = f"""
    SELECT *, (value_target, count_target, boost, cap) AS budget_id
    FROM ({_PRICED_OFFERS}), unnest([5000000, 50000000, 500000000]) v(value_target),
         unnest([3000, 30000]) n(count_target), unnest([1.5, 2.0, 2.5]) m(boost),
         unnest([0.4, 0.7]) c(cap)
"""

SCENARIO_SWEEP = f"""
    SELECT value_target::BIGINT AS value_target, count_target::BIGINT AS count_target,
           boost::DECIMAL(4, 2) AS boost, cap::DECIMAL(4, 2) AS cap,
           count(*) FILTER (rule = 1) AS n_boosted,
           max((used1 + used2)::DOUBLE / gross::DOUBLE) AS first_pass_rate,
           max(rebalance)::DOUBLE AS multiplier,
           1 - sum(net_amount)::DOUBLE / sum(amount)::DOUBLE AS final_rate,
           count(*) FILTER (net_amount < 0) AS n_negative
    FROM ({_allocation_sql(_SCENARIO_OFFERS)}) GROUP BY ALL
"""

PORTFOLIO_AUDIT = f"""
    WITH outcomes AS (
        SELECT portfolio_id, count(*) AS priced, count(*) FILTER (rule = 1) AS boosted,
               count(*) FILTER (net_amount < 0) AS negative,
               count(*) FILTER (running_net <= value_target)
                   - count(*) FILTER (running_count <= count_target) AS value_lead,
               bool_or(used1 + used2 > budget) AS over_cap,
               1 - sum(net_amount)::DOUBLE / sum(amount)::DOUBLE AS final_rate
        FROM ({_PORTFOLIO_ALLOCATION}) GROUP BY ALL
    ), gaps AS (
        SELECT portfolio_id, count(*) AS unpriced
        FROM offers WHERE amount IS NULL OR rate IS NULL GROUP BY ALL
    )
    SELECT portfolio_id, coalesce(unpriced, 0) AS n_unpriced, coalesce(priced, 0) AS n_priced,
           coalesce(boosted, 0) AS n_boosted, coalesce(negative, 0) AS n_negative,
           CASE sign(value_lead) WHEN 1 THEN 'value' WHEN -1 THEN 'count' WHEN 0 THEN 'equal' END
               AS decided_by,
           over_cap, final_rate
    FROM portfolios LEFT JOIN outcomes USING (portfolio_id) LEFT JOIN gaps USING (portfolio_id)
"""

# Spend is piecewise linear in the multiplier, with breakpoints where a rate reaches the ceiling.
CAPPED_ALLOCATION = f"""
    WITH ruled AS (
        SELECT offer_id, portfolio_id, rule, amount::DOUBLE AS amount, rate::DOUBLE AS rate,
               boost::DOUBLE AS boost, budget::DOUBLE AS budget, coalesce(max_rate, 1) AS top
        FROM ({_PORTFOLIO_ALLOCATION})
    ), corners AS (
        SELECT portfolio_id, top / rate AS m FROM ruled WHERE rule = 2 AND rate > 0 AND rate < top
        UNION SELECT portfolio_id, 1 FROM ruled
    ), spending AS (
        SELECT portfolio_id, m,
               sum(amount * least(top, rate * if(rule = 1, boost, m))) - max(budget) AS excess
        FROM corners JOIN ruled USING (portfolio_id) GROUP BY ALL
    ), brackets AS (
        SELECT portfolio_id,
               max(m) FILTER (excess < 0) AS low, max(excess) FILTER (excess < 0) AS at_low,
               min(m) FILTER (excess >= 0) AS high, min(excess) FILTER (excess >= 0) AS at_high
        FROM spending GROUP BY ALL
    ), solved AS (
        SELECT portfolio_id, coalesce(low - at_low * (high - low) / (at_high - at_low), low, 1) AS m
        FROM brackets
    )
    SELECT offer_id, portfolio_id, rule, least(top, rate * if(rule = 1, boost, m)) AS applied_rate,
           amount * applied_rate AS discount
    FROM ruled JOIN solved USING (portfolio_id)
"""

TIER_ROLLUP = f"""
    SELECT CASE grouping(tier, subtier) WHEN 0 THEN 'subtier' WHEN 1 THEN 'tier' ELSE 'all' END
               AS level,
           tier, subtier, count(*) AS n_offers, count(*) FILTER (rule = 1) AS n_boosted,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS gross,
           coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS net,
           1 - sum(net_amount)::DOUBLE / sum(amount)::DOUBLE AS effective_rate
    FROM ({_PORTFOLIO_ALLOCATION}) GROUP BY ROLLUP (tier, subtier)
"""

EXACT_MONTHLY_REACH = f"""
    SELECT date_trunc('month', created_at)::DATE AS month_start, rule, count(*) AS n_offers,
           count(DISTINCT customer_id) AS n_customers
    FROM ({_PORTFOLIO_ALLOCATION}) GROUP BY ALL
"""

CUSTOMER_DOCUMENTS = f"""
    SELECT customer_id, count(*) AS n_offers, sum(net_amount)::DECIMAL(28, 2) AS total_net,
           to_json(struct_pack(
               customer_id,
               boosted := coalesce(list(entry ORDER BY offer_id) FILTER (rule = 1), []),
               rebalanced := coalesce(list(entry ORDER BY offer_id) FILTER (rule = 2), [])
           ))::VARCHAR AS document
    FROM (
        SELECT *, struct_pack(offer_id, portfolio_id, net_amount := net_amount::VARCHAR) AS entry
        FROM ({_PORTFOLIO_ALLOCATION}) WHERE customer_id IS NOT NULL
    )
    GROUP BY customer_id
"""

DAILY_DEMAND = f"""
    SELECT portfolio_id, created_at::DATE AS day, sum(amount)::DOUBLE AS y,
           (sum(rate) * 100)::DOUBLE / (count(*) * 100) AS x
    FROM ({_PRICED_OFFERS}) WHERE portfolio_id IS NOT NULL GROUP BY ALL
"""
