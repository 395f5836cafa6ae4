"""DuckDB reference queries for the final output of streaming jobs with no batch equivalent."""

from weighbridge.plans.discount_sql import PORTFOLIO_OFFERS, quotes_sql
from weighbridge.plans.records_sql import DOCUMENTS

PORTFOLIO_QUOTES = quotes_sql("coalesce(boost, 2)")

MONTHLY_SPEND = f"""
    SELECT portfolio_id, date_trunc('month', created_at)::DATE AS month_start, count(*) AS n_offers,
           sum(amount)::DECIMAL(28, 2) AS gross, sum(amount - base_net)::DECIMAL(28, 2) AS spent,
           spent::DOUBLE / gross::DOUBLE AS effective_rate, spent > max(cap) * gross AS over_cap
    FROM ({PORTFOLIO_OFFERS}) GROUP BY portfolio_id, month_start
"""

FIRST_COME_DECISIONS = f"""
    SELECT offer_id, portfolio_id, (sum(base_net) OVER so_far)::DECIMAL(28, 2) AS running_net,
           count(*) OVER so_far AS running_count,
           if(running_net <= value_target OR running_count <= count_target, 1, 2) AS rule,
           round(amount * (1 - rate * if(rule = 1, boost, 1)), 2)::DECIMAL(18, 2) AS net_amount
    FROM ({PORTFOLIO_OFFERS}) WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY offer_id)
"""

RECEIVED_DOCUMENTS = f"""
    SELECT * FROM ({DOCUMENTS})
    WHERE header_id IN (
        SELECT header_id FROM doc_arrays WHERE list_name IN ('remarks', 'goods', 'fees')
    )
"""
