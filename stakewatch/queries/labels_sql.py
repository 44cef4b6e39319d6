"""DuckDB reference SQL for the label queries."""

from stakewatch.queries.common_sql import (
    CUTOFF_MS,
    EXCLUDED_MONTHS,
    HISTORY_FEATURES,
    MATCH_MONTH,
    MODEL_INPUTS,
    labelled_rows_sql,
)

FRAUD_LIST_LOAD = """
WITH trimmed AS (SELECT line_no, trim(line_text, ' ' || chr(9) || chr(13)) AS text FROM fraud_id_lines)
SELECT line_no, CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT) END AS id,
       CASE WHEN text = '' THEN 'blank' WHEN id IS NULL THEN 'bad' ELSE 'ok' END AS verdict
FROM trimmed
"""

FRAUD_LIST_MERGE = f"""
WITH lines AS (SELECT id FROM ({FRAUD_LIST_LOAD}) WHERE verdict = 'ok')
SELECT id,
       CASE WHEN id NOT IN (FROM lines) THEN 'stored' WHEN id NOT IN (FROM fraud_ids) THEN 'lines' ELSE 'both' END
           AS listed_in,
       CASE WHEN id IN (SELECT id FROM bet_history) THEN 'history' WHEN id IN (SELECT id FROM raw_bets) THEN 'batch'
            ELSE 'nowhere' END AS found_in
FROM (FROM fraud_ids UNION FROM lines)
"""

MONTHLY_LABEL_COVERAGE = f"""
WITH months AS (
    SELECT {MATCH_MONTH} AS year_month, count(*) AS n_winning, sum(fraud)::BIGINT AS n_fraud
    FROM {labelled_rows_sql("bet_history")} WHERE state = 4 AND virtual_size IS NOT NULL AND matched_date IS NOT NULL GROUP BY 1
)
SELECT *, n_fraud / n_winning AS fraud_rate,
       fraud_rate / nullif(sum(n_fraud) OVER () / sum(n_winning) OVER (), 0) AS relative_rate,
       year_month IN {EXCLUDED_MONTHS} AS is_excluded, if(is_excluded, n_fraud, n_winning) AS n_usable
FROM months
"""

# All rows eligible for sampling. Matches the sampled sets as long as neither period exceeds 200,000 negatives.
TRAINING_SETS_BUILD = f"""
SELECT if(matched_date < {CUTOFF_MS}, 'training', 'validation') AS set_name, fraud, id, matched_date,
       CASE WHEN fraud = 0 THEN {MATCH_MONTH} END AS year_month, {MODEL_INPUTS}
FROM {labelled_rows_sql(HISTORY_FEATURES)}
WHERE state = 4 AND matched_date IS NOT NULL AND (fraud = 1 OR {MATCH_MONTH} NOT IN {EXCLUDED_MONTHS})
"""

LABEL_MATURITY = """
WITH bets AS (
    SELECT id, strftime(epoch_ms(min(matched_date)), '%Y-%m') AS year_month, min(confirmed_at) AS confirmed_at
    FROM bet_history JOIN fraud_confirmations USING (id)
    WHERE state = 4 AND virtual_size IS NOT NULL AND matched_date IS NOT NULL GROUP BY id
), runs AS (
    SELECT *, unnest(generate_series(
        (year_month || '-01')::TIMESTAMP + INTERVAL 1 MONTH, TIMESTAMP '2025-04-01', INTERVAL 1 MONTH)) AS run
    FROM bets
)
SELECT year_month, run::DATE AS run_date, count(*) AS n_fraud, count(*) - count(confirmed_at) AS n_undated,
       count(*) FILTER (confirmed_at < epoch_ms(run)) AS n_known, n_known / n_fraud AS known_share
FROM runs GROUP BY year_month, run
"""
