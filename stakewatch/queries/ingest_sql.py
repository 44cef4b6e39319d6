"""DuckDB reference SQL for the ingest queries."""

from stakewatch.queries.common_sql import (
    BATCH,
    VALIDATED_RESPONSES,
    RESPONSE_BETS,
    RESPONSE_OBJECTS,
)

DAILY_BET_EXTRACT = """
WITH slices AS (
    SELECT range::INT AS slice_no, epoch_ms(TIMESTAMP '2025-03-16 20:00:00') - range * 14400000 AS slice_from
    FROM range(6)
)
SELECT slice_no, slice_from, id, customer_id, state, matched_date, last_update_time, virtual_size, virtual_profit
FROM raw_bets JOIN slices ON last_update_time >= slice_from AND last_update_time < slice_from + 14400000
WHERE state IN (4, 5)
"""

BACKFILL_CHUNK_LANDING = """
WITH sliced AS (
    SELECT *, ceil((epoch_ms(TIMESTAMP '2025-03-19') - last_update_time) / 14400000)::BIGINT - 1 AS slice_no
    FROM raw_bets WHERE state IN (4, 5)
)
SELECT slice_no, slice_no // 400 AS chunk_no, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       min(last_update_time) AS first_update, max(last_update_time) AS last_update
FROM sliced WHERE slice_no >= 0 GROUP BY slice_no
"""

RESPONSE_LANDING = f"SELECT * EXCLUDE (slice_from) FROM {RESPONSE_BETS}"

DAILY_BATCH_PREPARE = f"SELECT * FROM {BATCH}"

RESPONSE_SLICE_AUDIT = f"""
WITH judged AS {VALIDATED_RESPONSES},
ids AS (
    SELECT slice_from, slice_to, count(DISTINCT bet ->> 'id') AS n_ids
    FROM (SELECT slice_from, slice_to, unnest(bets) AS bet FROM judged) GROUP BY ALL
)
SELECT slice_from, slice_to, count(*) AS n_responses, count(*) FILTER (bets IS NULL) AS n_rejected,
       count(*) FILTER (len(bets) = 0) AS n_empty,
       count(*) FILTER (len(bets) > 0) - count(DISTINCT body) FILTER (len(bets) > 0) AS n_repeated,
       coalesce(sum(len(bets)), 0)::BIGINT AS n_bets, coalesce(max(n_ids), 0) AS n_ids,
       bool_or(bets IS NULL) AS needs_refetch
FROM judged LEFT JOIN ids USING (slice_from, slice_to) GROUP BY slice_from, slice_to
"""

RESPONSE_FIELD_CENSUS = f"""
WITH objects AS {RESPONSE_OBJECTS},
members AS (SELECT unnest(json_keys(bet)) AS field_name, lower(unnest(json_type(bet, '$.*'))) AS kind FROM objects),
counted AS (
    SELECT field_name, CASE WHEN kind = 'varchar' THEN 'string'
                            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
           count(*) AS n_values
    FROM members GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM objects) - sum(n_values) OVER (PARTITION BY field_name))::BIGINT AS n_absent,
       field_name IN (SELECT column_name FROM (DESCRIBE raw_bets)) AS is_known
FROM counted
"""

RAW_BET_VALIDATION = """
SELECT id, state, last_update_time,
       CASE WHEN state NOT IN (4, 5) THEN 'not_settled'
            WHEN virtual_size IS NULL THEN 'no_size'
            WHEN coalesce(currency_rate, 0) = 0 THEN 'bad_rate'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN matched_date IS NULL THEN 'no_match_time'
            WHEN market_id IS NULL OR market_start_time IS NULL THEN 'no_market'
            WHEN coalesce(price, 0) <= 1 THEN 'bad_price'
            WHEN virtual_size_matched IS NULL OR virtual_profit IS NULL THEN 'no_amount'
            ELSE 'ok' END AS verdict
FROM raw_bets
"""

ENRICHMENT_GAP_REPORT = """
WITH customers AS (SELECT customer_id, count(*) AS n_bets FROM raw_bets WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, n_bets, count(client_id) AS n_account_rows,
       count(client_id) FILTER (NOT EXISTS (FROM currency_rates r WHERE r.currency_code = a.currency_code))
           AS n_unknown_currency,
       n_bets * greatest(count(client_id) - 1, 0) AS n_extra_rows
FROM customers LEFT JOIN bettor_accounts a ON client_id = customer_id
GROUP BY customer_id, n_bets HAVING n_account_rows <> 1 OR n_unknown_currency > 0
"""
