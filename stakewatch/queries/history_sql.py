"""DuckDB reference SQL for the history queries."""

from stakewatch.queries.common_sql import BATCH, IN_SELECTION, SELECTION, clean

_HISTORY_AND_BATCH = f"""(
    SELECT *, false AS from_batch FROM bet_history UNION ALL BY NAME SELECT *, true AS from_batch FROM {BATCH}
)"""

HISTORY_APPEND = f"""
SELECT last_update_time[:10]::DATE AS update_day, from_batch, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(bet_channel) AS n_with_channel, coalesce(sum(virtual_profit), 0) AS total_profit
FROM {_HISTORY_AND_BATCH} GROUP BY ALL
"""

HISTORY_UPSERT_LATEST = f"""
SELECT id, customer_id, state, virtual_profit, pt, last_update_time,
       CASE WHEN id NOT IN (SELECT id FROM bet_history) THEN 'inserted' WHEN from_batch THEN 'updated' ELSE 'kept' END
           AS merge_action
FROM {_HISTORY_AND_BATCH}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_update_time DESC, from_batch, state DESC,
                           virtual_profit DESC NULLS LAST, pt DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
"""

SELECTION_TOTALS_MERGE = f"""
SELECT {SELECTION}, count(*) AS total_selection_bets_num, coalesce(sum(stake), 0) AS total_selection_stakes,
       CASE WHEN bool_and(from_batch) THEN 'inserted' WHEN bool_or(from_batch) THEN 'updated' ELSE 'kept' END
           AS merge_action
FROM {clean(_HISTORY_AND_BATCH)} WHERE {IN_SELECTION} GROUP BY ALL
"""

REPEATED_BET_AUDIT = """
WITH placed AS (
    SELECT id, last_update_time, virtual_profit, h AS whole_row,
           row_number() OVER (PARTITION BY id ORDER BY last_update_time DESC, virtual_profit DESC NULLS LAST) AS place
    FROM bet_history h
)
SELECT id, count(*) AS n_rows, count(DISTINCT last_update_time) AS n_versions,
       CASE WHEN n_versions > 1 THEN 'resettled' WHEN count(DISTINCT whole_row) = 1 THEN 'copy' ELSE 'conflict' END
           AS repeat_kind,
       max(virtual_profit) FILTER (place = 1) AS current_profit,
       coalesce(sum(virtual_profit) FILTER (place > 1), 0) AS excess_profit
FROM placed GROUP BY id HAVING count(*) > 1
"""

HISTORY_LATEST_UPDATES = """
SELECT row_number() OVER (ORDER BY last_update_time DESC, id, state, customer_id, virtual_profit)::INT AS row_no,
       id, customer_id, state, last_update_time, virtual_profit
FROM bet_history QUALIFY row_no <= 1000
"""

HISTORY_COLUMN_PROFILE = """
WITH months AS (
    SELECT last_update_time[:7] AS year_month, count(*) AS n_rows, count(COLUMNS(*)) FROM bet_history GROUP BY 1
),
cells AS (UNPIVOT months ON COLUMNS(* EXCLUDE (year_month, n_rows)) INTO NAME column_name VALUE n_filled)
SELECT year_month, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END
           AS column_type,
       n_filled, n_rows - n_filled AS n_null
FROM cells JOIN (DESCRIBE bet_history) USING (column_name)
"""
