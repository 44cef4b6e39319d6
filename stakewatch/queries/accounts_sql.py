"""DuckDB reference SQL for the account queries."""

from stakewatch.queries.common_sql import MATCH_MONTH, ON_TIMELINE, SELECTION

# The exact counts that approx_active_accounts estimates.
EXACT_ACTIVE_ACCOUNTS = f"""
SELECT ['month_sport', 'month', 'sport', 'all'][grouping(year_month, event_type_name) + 1] AS grain,
       year_month, event_type_name, count(*) AS n_rows, count(DISTINCT customer_id) AS n_accounts
FROM (SELECT *, {MATCH_MONTH} AS year_month FROM bet_history WHERE state IN (4, 5) AND {ON_TIMELINE})
GROUP BY CUBE (year_month, event_type_name) HAVING count(*) > 0
"""

ACCOUNT_BETTING_PACE = f"""
WITH paced AS (
    SELECT *, count(*) OVER (timeline RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) AS burst,
           matched_date - lag(matched_date) OVER timeline AS gap
    FROM (SELECT DISTINCT customer_id, id, matched_date FROM bet_history WHERE state IN (4, 5) AND {ON_TIMELINE})
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY matched_date)
)
SELECT customer_id, count(*) AS n_bets, max(burst) AS peak_burst,
       first(matched_date ORDER BY burst DESC, matched_date) AS peak_at, median(gap::DOUBLE) AS median_gap_ms
FROM paced GROUP BY customer_id
"""

_CONFIRMED_BETS = "(SELECT * FROM bet_history WHERE customer_id IS NOT NULL AND id IN (SELECT id FROM fraud_ids))"

CONFIRMED_ACCOUNT_EXTRACT = f"""
SELECT id, customer_id, state, matched_date, last_update_time,
       virtual_profit / nullif(currency_rate, 0) AS converted_profit, n_confirmed, last_confirmed
FROM raw_bets JOIN (
    SELECT customer_id, count(DISTINCT id) AS n_confirmed, max(matched_date) AS last_confirmed
    FROM {_CONFIRMED_BETS} GROUP BY customer_id
) USING (customer_id)
WHERE state IN (4, 5)
"""


def matched_bets_sql(bets: str) -> str:
    """Build a subquery of the settled bets with a usable counterparty join key, numbering each match."""
    return f"""(
    SELECT *, dense_rank() OVER (ORDER BY {SELECTION}, matched_date, price) AS match_no FROM {bets}
    WHERE state IN (4, 5) AND {ON_TIMELINE} AND market_id IS NOT NULL AND market_start_time IS NOT NULL
      AND price IS NOT NULL
)"""


SELF_MATCHED_ACCOUNTS = f"""
WITH bets AS {matched_bets_sql("bet_history")},
own AS (
    SELECT customer_id, count(DISTINCT match_no) AS n_self_matches, max(b.matched_date) AS last_self_match
    FROM bets b JOIN bets l USING (customer_id, match_no) WHERE b.side AND NOT l.side GROUP BY customer_id
)
SELECT customer_id, n_matches, n_self_matches, n_self_matches / n_matches AS self_match_share, last_self_match
FROM own JOIN (SELECT customer_id, count(DISTINCT match_no) AS n_matches FROM bets GROUP BY 1) USING (customer_id)
"""

OPPOSING_ACCOUNT_PAIRS = f"""
WITH bets AS {matched_bets_sql("bet_history")},
beats AS (
    SELECT w.customer_id AS winner_id, l.customer_id AS loser_id, count(DISTINCT match_no) AS n_matches,
           count(DISTINCT w.market_id) AS n_markets, min(w.matched_date) AS first_match,
           max(w.matched_date) AS last_match
    FROM bets w JOIN bets l USING (match_no)
    WHERE w.state = 4 AND l.state = 5 AND w.side <> l.side AND w.customer_id <> l.customer_id GROUP BY ALL
)
SELECT b.*, coalesce(r.n_matches, 0) AS n_reverse
FROM beats b LEFT JOIN beats r ON r.winner_id = b.loser_id AND r.loser_id = b.winner_id
WHERE b.n_matches >= 3
"""

FUND_PASSING_RINGS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({OPPOSING_ACCOUNT_PAIRS}),
links AS (SELECT winner_id AS account, loser_id AS partner FROM pairs UNION SELECT loser_id, winner_id FROM pairs),
reach AS (
    SELECT account AS customer_id, account FROM links
    UNION
    SELECT customer_id, partner FROM reach JOIN links USING (account)
), members AS (
    SELECT customer_id, min(account) AS ring_id, count(*) AS ring_size,
           (SELECT count(*) FROM links WHERE links.account = customer_id) AS n_partners,
           customer_id IN (SELECT customer_id FROM {_CONFIRMED_BETS}) AS is_confirmed
    FROM reach GROUP BY customer_id
)
SELECT *, count(*) FILTER (is_confirmed) OVER (PARTITION BY ring_id) AS ring_confirmed FROM members
"""

FUND_FLOW_TRACING = f"""
WITH RECURSIVE steps AS MATERIALIZED ({OPPOSING_ACCOUNT_PAIRS}),
routes(customer_id, hops, collector_id) USING KEY (customer_id) AS (
    SELECT DISTINCT winner_id, 0, winner_id FROM steps WHERE winner_id NOT IN (SELECT loser_id FROM steps)
    UNION ALL
    SELECT loser_id, min(hops) + 1, min(collector_id) FROM routes JOIN steps ON winner_id = customer_id
    WHERE loser_id NOT IN (SELECT customer_id FROM recurring.routes) GROUP BY loser_id
)
SELECT * FROM (SELECT winner_id AS customer_id FROM steps UNION SELECT loser_id FROM steps)
LEFT JOIN routes USING (customer_id)
"""

_LATEST_BETS = "(FROM bet_history QUALIFY last_update_time = max(last_update_time) OVER (PARTITION BY id))"

PASSED_FUND_AMOUNTS = f"""
WITH bets AS (
    SELECT *, greatest(if(state = 4, virtual_profit, -virtual_profit), 0) AS amount,
           sum(amount) OVER (PARTITION BY match_no, state, side) AS total
    FROM (SELECT DISTINCT match_no, id, customer_id, state, side, virtual_profit FROM {matched_bets_sql(_LATEST_BETS)})
), passed AS (
    SELECT w.customer_id AS winner_id, l.customer_id AS loser_id,
           sum(w.amount * l.amount / nullif(greatest(w.total, l.total), 0)) AS amount
    FROM bets w JOIN bets l USING (match_no) WHERE w.state = 4 AND l.state = 5 AND w.side <> l.side GROUP BY ALL
)
SELECT p.winner_id, p.loser_id, coalesce(onward.amount, 0) AS passed_amount, coalesce(back.amount, 0) AS reverse_amount,
       ring_id, sum(passed_amount) OVER (PARTITION BY ring_id) AS ring_amount
FROM ({OPPOSING_ACCOUNT_PAIRS}) p
JOIN ({FUND_PASSING_RINGS}) ON customer_id = p.winner_id
LEFT JOIN passed onward ON onward.winner_id = p.winner_id AND onward.loser_id = p.loser_id
LEFT JOIN passed back ON back.winner_id = p.loser_id AND back.loser_id = p.winner_id
"""
