"""DuckDB reference SQL for the feature queries."""

from stakewatch.queries.common_sql import (
    BATCH,
    CLEAN_HISTORY,
    HISTORY_FEATURES,
    IN_SELECTION,
    MODEL_INPUTS,
    ON_TIMELINE,
    SELECTION,
    clean,
    features,
    safe_divide_sql,
)

_ACCOUNT_7D_WINDOW = "(PARTITION BY customer_id ORDER BY matched_date RANGE BETWEEN 604799999 PRECEDING AND CURRENT ROW)"
_SELECTION_10M_WINDOW = f"(PARTITION BY {SELECTION} ORDER BY matched_date RANGE BETWEEN 600000 PRECEDING AND 1 PRECEDING)"

CLEAN_SETTLED_BETS = f"""
SELECT id, customer_id, state, side, in_play, virtual_size, matched_date, creation_date, settled_date, last_update_time
FROM {CLEAN_HISTORY}
"""

LAY_ADJUSTED_BETS = f"""
SELECT id, state, side, stake, back_price, profit_ratio, total_matched_ratio FROM {HISTORY_FEATURES}
"""

ACCOUNT_DAY_WINDOW = f"""
SELECT id, customer_id, matched_date, daily_profit, daily_stakes, daily_roi FROM {HISTORY_FEATURES}
"""

ACCOUNT_RUNNING_TOTALS = f"""
SELECT id, customer_id, matched_date, num_of_client_bets_before_bet, total_client_profit_before_bet,
       total_client_stakes, total_client_roi_before_bet
FROM {HISTORY_FEATURES}
"""

ACCOUNT_PNL_7DAYS = f"""
SELECT id, customer_id, matched_date, CASE WHEN {ON_TIMELINE} THEN fsum(virtual_profit) OVER week END AS pnl_7days
FROM {CLEAN_HISTORY}
WINDOW week AS {_ACCOUNT_7D_WINDOW}
"""

BET_TIME_GAPS = f"""
SELECT id, customer_id, matched_date, registration_time, time_since_first_bet, betplace_matchstart_timedifference,
       bet_create_matched_timedifference
FROM {HISTORY_FEATURES}
"""

ACCOUNT_LIFETIME_ROI = f"""
SELECT *, {safe_divide_sql("total_profit", "total_stakes")} AS total_client_roi
FROM (
    SELECT customer_id, count(*) AS n_bets, count(*) FILTER (state = 4) AS n_won,
           coalesce(sum(virtual_profit), 0) AS total_profit, coalesce(sum(stake), 0) AS total_stakes
    FROM {CLEAN_HISTORY} WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""

POINT_IN_TIME_FEATURES = f"""
WITH bets AS {CLEAN_HISTORY},
records AS (
    SELECT customer_id AS account, settled_date, sum(count(*)) OVER so_far AS n,
           sum(sum(virtual_profit)) OVER so_far AS profit, sum(sum(stake)) OVER so_far AS stakes
    FROM bets WHERE settled_date IS NOT NULL GROUP BY customer_id, settled_date
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY settled_date)
)
SELECT id, customer_id, matched_date,
       CASE WHEN {ON_TIMELINE} THEN coalesce(n, 0)::BIGINT END AS known_bets,
       CASE WHEN {ON_TIMELINE} THEN coalesce(profit, 0) END AS known_profit,
       CASE WHEN {ON_TIMELINE} THEN coalesce(stakes, 0) END AS known_stakes,
       known_profit / nullif(known_stakes, 0) AS known_roi
FROM bets ASOF LEFT JOIN records ON customer_id = account AND matched_date > records.settled_date
"""

SELECTION_BET_POSITION = f"""
SELECT id, market_id, matched_date, total_selection_bets_num, total_selection_stakes, num_of_selection_bets_before
FROM {HISTORY_FEATURES}
"""

SELECTION_HOUR_PRICE = f"SELECT id, market_id, matched_date, avg_price_1h, price_ratio FROM {HISTORY_FEATURES}"

SELECTION_PRICE_10M = f"""
SELECT id, market_id, matched_date,
       CASE WHEN {IN_SELECTION} AND matched_date IS NOT NULL THEN avg(back_price) OVER lately END AS avg_price_10m
FROM {CLEAN_HISTORY}
WINDOW lately AS {_SELECTION_10M_WINDOW}
"""

SELECTION_PRICE_RANGE = f"""
SELECT {SELECTION}, count(back_price) AS n_prices, min(back_price) AS min_price, max(back_price) AS max_price,
       max_price - min_price AS price_range
FROM {CLEAN_HISTORY} WHERE {IN_SELECTION} GROUP BY {SELECTION}
"""

COMPETITION_COUNTS = f"""
SELECT id, competition_name,
       nullif(count(competition_name) OVER (PARTITION BY competition_name), 0) AS competition_counts
FROM {CLEAN_HISTORY}
"""

CATEGORY_CODES = f"""
SELECT id, customer_id, selection_encoded, event_name_encoded, customerid_encoded FROM {HISTORY_FEATURES}
"""

MODEL_INPUT_MATRIX = (
    f"SELECT id, customer_id, matched_date, {MODEL_INPUTS} FROM {HISTORY_FEATURES}"
)

CANDIDATE_INPUT_MATRIX = f"""
SELECT id, customer_id, matched_date,
       nullif(count(competition_name) OVER (PARTITION BY competition_name), 0) AS competition_counts,
       CASE WHEN {ON_TIMELINE} THEN fsum(virtual_profit) OVER week END AS pnl_7days,
       total_client_roi,
       CASE WHEN {IN_SELECTION} AND matched_date IS NOT NULL THEN avg(back_price) OVER lately END AS avg_price_10m,
       CASE WHEN {IN_SELECTION} THEN max(back_price) OVER selection - min(back_price) OVER selection END AS price_range
FROM {CLEAN_HISTORY} LEFT JOIN ({ACCOUNT_LIFETIME_ROI}) USING (customer_id)
WINDOW week AS {_ACCOUNT_7D_WINDOW}, lately AS {_SELECTION_10M_WINDOW}, selection AS (PARTITION BY {SELECTION})
"""

FEATURE_TABLES_BUILD = f"""
SELECT id, customer_id, id IN (SELECT id FROM raw_bets) AS is_new, state, side, in_play, matched_date, last_update_time,
       stake, back_price, profit_ratio, total_matched_ratio, daily_profit, daily_stakes, daily_roi,
       num_of_client_bets_before_bet, total_client_profit_before_bet, total_client_stakes, total_client_roi_before_bet,
       registration_time, time_since_first_bet, betplace_matchstart_timedifference, bet_create_matched_timedifference,
       selection_encoded, event_name_encoded, customerid_encoded,
       total_selection_bets_num, total_selection_stakes, num_of_selection_bets_before, avg_price_1h, price_ratio
FROM {features("bet_history", BATCH)}
"""

LATE_BET_FEATURE_REFRESH = f"""
WITH stored AS MATERIALIZED {HISTORY_FEATURES},
gains AS (
    SELECT s.arrival, count(*) AS n_added, fsum(a.virtual_profit) AS profit, fsum(a.stake) AS stakes
    FROM stored s JOIN {clean(BATCH)} a ON a.customer_id = s.customer_id
     AND a.matched_date > s.matched_date - 43200000 AND a.matched_date <= s.matched_date + 43200000
    GROUP BY s.arrival
)
SELECT id, customer_id, matched_date, n_added, s.daily_profit AS old_daily_profit, s.daily_stakes AS old_daily_stakes,
       coalesce(s.daily_profit + profit, s.daily_profit, profit) AS daily_profit,
       coalesce(s.daily_stakes + stakes, s.daily_stakes, stakes) AS daily_stakes
FROM stored s JOIN gains USING (arrival)
"""
