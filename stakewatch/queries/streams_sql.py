"""DuckDB reference SQL for the final results of the streaming queries."""

from stakewatch.queries.accounts_sql import matched_bets_sql
from stakewatch.queries.alerts_sql import alert_report_sql
from stakewatch.queries.common_sql import RESPONSE_BETS, prepared

STREAM_RESPONSE_INGEST = f"""
SELECT response_id, bet_no, id, customer_id, state, side, virtual_size, virtual_size_matched, virtual_profit,
       last_update_time, client_id, currency_ref_rate, pt
FROM {prepared(RESPONSE_BETS)}
"""


def _slice_alerts_sql(place: int) -> str:
    start = f"(SELECT DISTINCT slice_from FROM api_responses ORDER BY 1 LIMIT 1 OFFSET {place})"
    history = (
        f"(FROM bet_history UNION ALL BY NAME FROM streamed WHERE slice_from < {start})"
    )
    alerts = alert_report_sql(history, f"(FROM streamed WHERE slice_from = {start})")
    return f"SELECT {start} AS slice_from, id, customer_id, prob_1, daily_profit FROM {alerts}"


# Covers the six slices of a single day.
STREAM_SLICE_ALERTS = f"""
WITH streamed AS MATERIALIZED {prepared(RESPONSE_BETS)}
{" UNION ALL ".join(map(_slice_alerts_sql, range(6)))}
"""

STREAM_LATEST_BET_STATE = """
SELECT id, customer_id, state, virtual_profit, min(last_update_time) OVER (PARTITION BY id) AS first_update_time,
       last_update_time
FROM raw_bets
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_update_time DESC, state DESC,
                           virtual_profit DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
"""

STREAM_SLICE_TOTALS = """
SELECT floor(last_update_time / 14400000)::BIGINT * 14400000 AS slice_from, event_type_name, count(*) AS n_bets,
       count(*) FILTER (state = 4) AS n_won,
       coalesce(sum(virtual_size_matched / nullif(currency_rate, 0)), 0) AS total_matched_size,
       coalesce(sum(virtual_profit / nullif(currency_rate, 0)), 0) AS total_profit
FROM (SELECT DISTINCT * FROM raw_bets WHERE state IN (4, 5)) GROUP BY ALL
"""

STREAM_OPPOSING_BETS = f"""
WITH bets AS {matched_bets_sql("raw_bets")}
SELECT DISTINCT b.id AS back_id, b.customer_id AS back_customer, l.id AS lay_id, l.customer_id AS lay_customer,
       b.market_id, b.matched_date, b.price, b.customer_id = l.customer_id AS same_account
FROM bets b JOIN bets l USING (match_no) WHERE b.side AND NOT l.side
"""

STREAM_ACCOUNT_TOTALS = """
WITH bets AS (
    SELECT customer_id, state, side, price, matched_date, virtual_size, virtual_size_matched, virtual_profit,
           false AS is_new
    FROM bet_history
    UNION ALL
    SELECT customer_id, state, side, price, matched_date, virtual_size, virtual_size_matched / currency_rate,
           virtual_profit / currency_rate, true
    FROM raw_bets WHERE currency_rate <> 0
)
SELECT customer_id, count(*) AS n_bets, count(*) FILTER (is_new) AS n_new,
       coalesce(sum(virtual_profit), 0) AS total_profit,
       coalesce(sum(virtual_size_matched * if(side, 1, price - 1)), 0) AS total_stakes,
       min(matched_date) AS registration_time
FROM bets WHERE state IN (4, 5) AND customer_id IS NOT NULL AND virtual_size IS NOT NULL GROUP BY customer_id
"""
