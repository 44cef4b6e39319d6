"""DuckDB reference SQL for the backtesting queries."""

from stakewatch.queries.common_sql import (
    CUTOFF_MS,
    EXCLUDED_MONTHS,
    HISTORY_FEATURES,
    IN_SELECTION,
    INPUT_NAMES,
    MATCH_MONTH,
    MODEL_INPUTS,
    ON_TIMELINE,
    SELECTION,
    safe_divide_sql,
    labelled_rows_sql,
    scored_rows_sql,
)

_WINNING_BETS = f"(SELECT * FROM {labelled_rows_sql(HISTORY_FEATURES)} WHERE state = 4)"

_SCORED_WINNING_BETS = f"""(
    SELECT *, (prob_1 > 0.5)::INT AS predicted, {MATCH_MONTH} AS year_month,
           if(matched_date < {CUTOFF_MS}, 'older', 'newer') AS period_name
    FROM {scored_rows_sql(_WINNING_BETS)} WHERE matched_date IS NOT NULL
)"""

DEPLOYED_MODEL_CONFUSION = f"""
SELECT year_month,
       count(*) FILTER (fraud = 0 AND predicted = 0) AS tn, count(*) FILTER (fraud = 0 AND predicted = 1) AS fp,
       count(*) FILTER (fraud = 1 AND predicted = 0) AS fn, count(*) FILTER (fraud = 1 AND predicted = 1) AS tp,
       avg((fraud = predicted)::INT) AS accuracy
FROM {_SCORED_WINNING_BETS} GROUP BY year_month
"""

DEPLOYED_MODEL_CLASS_REPORT = f"""
WITH classes AS (
    SELECT period_name, label::VARCHAR AS class_name,
           coalesce(avg((fraud = label)::INT) FILTER (predicted = label), 0) AS precision_score,
           coalesce(avg((predicted = label)::INT) FILTER (fraud = label), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (fraud = label) AS support
    FROM (SELECT *, unnest([0, 1]) AS label FROM {_SCORED_WINNING_BETS}) GROUP BY period_name, label
)
FROM classes
UNION ALL
SELECT period_name, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY period_name
UNION ALL
SELECT period_name, 'weighted', wavg(precision_score, support), wavg(recall_score, support), wavg(f1_score, support),
       sum(support)::BIGINT
FROM classes GROUP BY period_name
"""

DEPLOYED_MODEL_RANKING = f"""
WITH placed AS (
    SELECT period_name, fraud, avg(fraud) OVER (PARTITION BY period_name ORDER BY prob_1 DESC) AS fraud_share,
           sum(1 - fraud) OVER (PARTITION BY period_name ORDER BY prob_1)
               - sum(1 - fraud) OVER (PARTITION BY period_name, prob_1) / 2 AS others_beaten
    FROM {_SCORED_WINNING_BETS}
)
SELECT period_name, count(*) FILTER (fraud = 1) AS n_fraud, count(*) FILTER (fraud = 0) AS n_other,
       avg(others_beaten) FILTER (fraud = 1) / nullif(n_other, 0) AS roc_area,
       avg(fraud_share) FILTER (fraud = 1) AS average_precision
FROM placed GROUP BY period_name
"""

ALERT_THRESHOLD_SWEEP = f"""
WITH winners AS MATERIALIZED {_SCORED_WINNING_BETS},
thresholds AS (SELECT range::INT AS min_prob_pct, unnest([0, 300, 500]) AS min_profit FROM range(5, 100, 5))
SELECT min_prob_pct, min_profit, count(id) AS n_flagged, count(DISTINCT customer_id) AS n_accounts,
       count(*) FILTER (fraud = 1) AS n_caught, coalesce(avg(fraud), 0) AS precision_score,
       coalesce(sum(fraud) / nullif((SELECT sum(fraud) FROM winners), 0), 0) AS recall_score
FROM thresholds LEFT JOIN winners ON prob_1 >= min_prob_pct / 100 AND daily_profit >= min_profit
GROUP BY min_prob_pct, min_profit
"""

HIDDEN_FRAUD_CANDIDATES = f"""
SELECT year_month, row_number() OVER (PARTITION BY year_month ORDER BY prob_1 DESC, id)::INT AS review_rank, id, prob_1
FROM (SELECT year_month, id, max(prob_1) AS prob_1 FROM {_SCORED_WINNING_BETS} WHERE fraud = 0 GROUP BY ALL)
WHERE prob_1 >= 0.5 QUALIFY review_rank <= 100
"""

FRAUD_FEATURE_CONTRAST = f"""
SELECT feature, fraud, count(value) AS n_values, count(*) - count(value) AS n_null, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT fraud, unnest({INPUT_NAMES}) AS feature, unnest([{", ".join(INPUT_NAMES)}]) AS value FROM {_WINNING_BETS})
GROUP BY feature, fraud
"""

DEPLOYED_MODEL_CALIBRATION = f"""
WITH banded AS MATERIALIZED (
    SELECT if(year_month IN {EXCLUDED_MONTHS}, 'excluded', period_name) AS period, fraud, prob_1,
           least(floor(10 * prob_1), 9)::INT AS band_no
    FROM {_SCORED_WINNING_BETS}
)
SELECT period AS period_name, band_no, count(*) AS n_rows, sum(fraud)::BIGINT AS n_fraud, avg(prob_1) AS mean_prob,
       avg(fraud) AS fraud_rate,
       (SELECT avg(fraud) FROM banded h WHERE h.period = b.period AND h.band_no >= b.band_no) AS fraud_rate_from
FROM banded b GROUP BY period, band_no
"""

ALERT_FOLLOW_UP = f"""
WITH alerts AS (
    SELECT DISTINCT epoch_ms(last_update_time)::DATE AS batch_date, id
    FROM {scored_rows_sql(f"(FROM {HISTORY_FEATURES} WHERE daily_profit >= 300 AND last_update_time IS NOT NULL)")}
    WHERE prob_1 >= 0.5
), delays AS (
    SELECT batch_date, count(c.id) > 0 AS is_listed, min(confirmed_at) - epoch_ms((batch_date + 1)::TIMESTAMP) AS delay
    FROM alerts a LEFT JOIN fraud_confirmations c ON a.id = c.id GROUP BY batch_date, a.id
)
SELECT batch_date, count(*) AS n_alerts, count(*) FILTER (delay >= 0) AS n_confirmed,
       count(*) FILTER (delay < 0) AS n_known, count(*) FILTER (is_listed AND delay IS NULL) AS n_undated,
       n_confirmed / n_alerts AS confirmed_share, median(delay::DOUBLE) FILTER (delay >= 0) AS median_delay_ms,
       max(delay) FILTER (delay >= 0) AS max_delay_ms
FROM delays GROUP BY batch_date
"""

_LIFETIME_ROI = safe_divide_sql(
    "coalesce(sum(virtual_profit) OVER account, 0)",
    "coalesce(sum(stake) OVER account, 0)",
)

FEATURE_CORRELATIONS = f"""
WITH variables AS (
    SELECT {MODEL_INPUTS}, fraud, row_number() OVER () AS row_id,
        nullif(count(competition_name) OVER (PARTITION BY competition_name), 0) AS competition_counts,
        CASE WHEN {ON_TIMELINE} THEN fsum(virtual_profit) OVER last_week END AS pnl_7days,
        CASE WHEN customer_id IS NOT NULL THEN {_LIFETIME_ROI} END AS total_client_roi,
        CASE WHEN {IN_SELECTION} AND matched_date IS NOT NULL THEN avg(back_price) OVER just_before END
            AS avg_price_10m,
        CASE WHEN {IN_SELECTION} THEN max(back_price) OVER selection - min(back_price) OVER selection END AS price_range
    FROM {labelled_rows_sql(HISTORY_FEATURES)}
    WINDOW account AS (PARTITION BY customer_id), selection AS (PARTITION BY {SELECTION}),
           last_week AS (account ORDER BY matched_date RANGE 604799999 PRECEDING),
           just_before AS (selection ORDER BY matched_date RANGE BETWEEN 600000 PRECEDING AND 1 PRECEDING)
), cells AS MATERIALIZED (
    FROM (SELECT COLUMNS(*)::DOUBLE FROM variables WHERE state = 4)
    UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE row_id)))
)
SELECT a.name AS feature_a, b.name AS feature_b, count(a.x + b.x) AS n_rows,
       CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
            THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.name < b.name GROUP BY a.name, b.name
"""
