"""DuckDB reference SQL for the scoring and alert queries."""

from stakewatch.queries.common_sql import (
    BATCH,
    HISTORY_FEATURES,
    RESPONSE_BETS,
    features,
    prepared,
    scored_rows_sql,
    scored_new_bets_sql,
)


def alert_report_sql(
    history: str, batch: str, min_profit: int = 300, extra_columns: str = ""
) -> str:
    """Return SQL for the alert report of one batch."""
    return f"""(
    SELECT id, customer_id, prob_1, daily_profit, currency_margin,
           daily_profit * currency_margin AS expected_company_saved_cost, event_type_name,
           epoch_ms(creation_date) AS creation_date, epoch_ms(matched_date) AS matched_date,
           epoch_ms(market_start_time) AS market_start_time, epoch_ms(last_modified) AS last_modified,
           back_price AS price, side, virtual_size, stake AS virtual_size_matched, virtual_profit, {extra_columns}
    FROM {scored_new_bets_sql(history, batch)} WHERE prob_1 >= 0.5 AND daily_profit >= {min_profit}
)"""


def _daily_alerts_sql(day: str) -> str:
    def updated_bets_sql(date_condition: str) -> str:
        return prepared(
            f"(SELECT * FROM raw_bets WHERE state IN (4, 5) AND epoch_ms(last_update_time)::DATE {date_condition})"
        )

    previous_batches = updated_bets_sql(
        f"BETWEEN DATE '2025-03-16' AND DATE '{day}' - 1"
    )
    alerts = alert_report_sql(
        f"(FROM bet_history UNION ALL BY NAME FROM {previous_batches})",
        updated_bets_sql(f"= DATE '{day}'"),
    )
    return f"SELECT DATE '{day}' AS batch_date, id, customer_id, prob_1, daily_profit FROM {alerts}"


DAILY_FRAUD_RUN = (
    f"SELECT * FROM {alert_report_sql('bet_history', prepared(RESPONSE_BETS))}"
)

_ANALYST_COLUMNS = """
    total_client_roi_before_bet, num_of_selection_bets_before, num_of_client_bets_before_bet, price_ratio, profit_ratio
"""
DAILY_EXTENDED_REPORT = f"SELECT * FROM {alert_report_sql('bet_history', prepared(RESPONSE_BETS), 500, _ANALYST_COLUMNS)}"

DAILY_CATCH_UP_RESTART = " UNION ALL ".join(
    map(_daily_alerts_sql, ("2025-03-16", "2025-03-17", "2025-03-18"))
)

NEW_BET_SCORING = f"""
SELECT id, customer_id, state, daily_profit, log_odds, 1 - prob_1 AS prob_0, prob_1,
       (prob_1 > 0.5)::INT AS predicted_labels
FROM {scored_new_bets_sql("bet_history", BATCH)}
"""

DAILY_ALERT_REPORT = f"SELECT * FROM {alert_report_sql('bet_history', BATCH)}"

FLAGGED_ACCOUNT_SUMMARY = f"""
SELECT customer_id, count(*) AS n_alerts, count(DISTINCT id) AS n_bets, max(prob_1) AS max_prob,
       max(daily_profit) AS max_daily_profit, max(expected_company_saved_cost) AS max_saved_cost,
       count(*) OVER () AS flagged_accounts
FROM ({DAILY_ALERT_REPORT}) GROUP BY customer_id
"""

HIGH_PROFIT_BETS = f"""
SELECT id, customer_id, daily_profit, daily_profit * currency_margin AS expected_company_saved_cost,
       rank() OVER (ORDER BY daily_profit DESC, customer_id DESC, id) AS list_rank
FROM {HISTORY_FEATURES} WHERE daily_profit >= 300
"""


def _earlier_bet_scores_sql(relation: str) -> str:
    return f"""(
    SELECT id, max(prob_1) AS prob, max(daily_profit) AS profit,
           coalesce(bool_or(prob_1 >= 0.5 AND daily_profit >= 300), false) AS alerts
    FROM {scored_rows_sql(relation)} WHERE id NOT IN (SELECT id FROM raw_bets) GROUP BY id
)"""


EARLIER_BET_RESCORE = f"""
SELECT id, CASE WHEN o.alerts AND n.alerts THEN 'kept' WHEN n.alerts THEN 'raised' ELSE 'withdrawn' END AS alert_change,
       o.prob AS old_prob, o.profit AS old_daily_profit, n.prob AS new_prob, n.profit AS new_daily_profit
FROM {_earlier_bet_scores_sql(HISTORY_FEATURES)} o JOIN {_earlier_bet_scores_sql(features("bet_history", BATCH))} n USING (id)
WHERE o.alerts OR n.alerts
"""
