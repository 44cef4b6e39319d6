"""Shared DuckDB SQL fragments for the reference queries, written for readability rather than scale."""

CUTOFF_MS = "epoch_ms(TIMESTAMP '2025-01-28')"
MATCH_MONTH = "strftime(epoch_ms(matched_date), '%Y-%m')"
SELECTION = "event_name, market_id, selection_name, market_start_time"
IN_SELECTION = "market_id IS NOT NULL AND market_start_time IS NOT NULL"
ON_TIMELINE = "customer_id IS NOT NULL AND matched_date IS NOT NULL"

EXCLUDED_MONTHS = """(
    '2022-04', '2022-05', '2022-06', '2022-07', '2023-05', '2023-08', '2023-10', '2023-11', '2023-12',
    '2024-06', '2024-07', '2024-10', '2025-03'
)"""

MODEL_INPUTS = """
    num_of_client_bets_before_bet, profit_ratio, price_ratio, total_client_roi_before_bet, state, currency_ref_rate,
    side, betplace_matchstart_timedifference, handicap, in_play, num_of_selection_bets_before, back_liquidity,
    lay_liquidity, bet_create_matched_timedifference, total_matched_ratio, daily_profit, daily_stakes
"""
INPUT_NAMES = MODEL_INPUTS.replace(",", " ").split()

_TIE_COLUMNS = """
    id last_update_time from_batch virtual_profit stake back_price state side in_play handicap virtual_size
    total_matched back_liquidity lay_liquidity currency_ref_rate currency_margin creation_date last_modified
    event_type_name market_id market_start_time event_name selection_name competition_name
"""
_TIE_ORDER = ", ".join(f"{name} NULLS FIRST" for name in _TIE_COLUMNS.split())


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return a SQL division expression where a non-zero value divided by 0 is 0, and 0 / 0 is null."""
    return f"CASE WHEN {denominator} = 0 AND {numerator} <> 0 THEN 0 ELSE {numerator} / nullif({denominator}, 0) END"


def _format_timestamp_sql(column: str) -> str:
    return f"strftime(epoch_ms({column}), '%Y-%m-%d %H:%M:%S') AS {column}"


def _to_epoch_ms_sql(column: str) -> str:
    return f"epoch_ms(try_strptime({column}, '%Y-%m-%d %H:%M:%S')) AS {column}"


def prepared(raw_bets: str) -> str:
    """Return SQL that enriches raw bets with account and rate data and converts their amounts and timestamps."""
    return f"""(
    SELECT b.* REPLACE (
               virtual_size / nullif(currency_rate, 0) AS virtual_size,
               virtual_size_matched / nullif(currency_rate, 0) AS virtual_size_matched,
               virtual_size_remaining / nullif(currency_rate, 0) AS virtual_size_remaining,
               virtual_profit / nullif(currency_rate, 0) AS virtual_profit,
               {_format_timestamp_sql("creation_date")}, {_format_timestamp_sql("settled_date")}, {_format_timestamp_sql("last_update_time")}),
           a.client_id, r.currency_ref_rate, a.pt, a.pt_from_me
    FROM {raw_bets} b
    LEFT JOIN bettor_accounts a ON a.client_id = b.customer_id
    LEFT JOIN (SELECT currency_code, arg_max(ref_rate, entry_no) AS currency_ref_rate FROM currency_rates GROUP BY 1) r
           ON r.currency_code = a.currency_code
)"""


def clean(stored_bets: str) -> str:
    """Return SQL that filters to valid settled bets, makes flags and times numeric, and adds stake and back price."""
    return f"""(
    SELECT * REPLACE (side::INT AS side, in_play::INT AS in_play,
                      {_to_epoch_ms_sql("creation_date")}, {_to_epoch_ms_sql("settled_date")}, {_to_epoch_ms_sql("last_update_time")}),
           CASE WHEN side THEN virtual_size_matched ELSE virtual_size_matched * (price - 1) END AS stake,
           CASE WHEN side THEN price ELSE 1 + 1 / nullif(price - 1, 0) END AS back_price
    FROM {stored_bets} WHERE state IN (4, 5) AND virtual_size IS NOT NULL
)"""


def features(history: str, batch: str | None = None) -> str:
    """Return SQL that computes all derived features over the history and an optional batch."""
    bets_sql = f"SELECT *, false AS from_batch FROM {history}"
    if batch:
        bets_sql += f" UNION ALL BY NAME SELECT *, true AS from_batch FROM {batch}"
    return f"""(
    WITH bets AS (
        SELECT *, row_number() OVER (ORDER BY {_TIE_ORDER}) AS arrival FROM {clean(f"({bets_sql})")}
    ), totals AS (
        SELECT *,
            CASE WHEN {ON_TIMELINE} THEN fsum(virtual_profit) OVER around_day END AS daily_profit,
            CASE WHEN {ON_TIMELINE} THEN fsum(stake) OVER around_day END AS daily_stakes,
            CASE WHEN {ON_TIMELINE} THEN row_number() OVER life - 1 END AS num_of_client_bets_before_bet,
            CASE WHEN {ON_TIMELINE} AND virtual_profit IS NOT NULL THEN sum(virtual_profit) OVER life END
                AS total_client_profit_before_bet,
            CASE WHEN {ON_TIMELINE} AND stake IS NOT NULL THEN sum(stake) OVER life END AS total_client_stakes,
            CASE WHEN customer_id IS NOT NULL THEN min(matched_date) OVER (PARTITION BY customer_id) END
                AS registration_time,
            if(selection_name IS NULL, 0, dense_rank() OVER (ORDER BY selection_name))::DOUBLE - 1 AS selection_encoded,
            if(event_name IS NULL, 0, dense_rank() OVER (ORDER BY event_name))::DOUBLE - 1 AS event_name_encoded,
            if(customer_id IS NULL, 0, dense_rank() OVER (ORDER BY customer_id))::DOUBLE - 1 AS customerid_encoded,
            CASE WHEN {IN_SELECTION} THEN count(*) OVER selection END AS total_selection_bets_num,
            CASE WHEN {IN_SELECTION} THEN coalesce(sum(stake) OVER selection, 0) END AS total_selection_stakes,
            CASE WHEN {IN_SELECTION} AND matched_date IS NOT NULL THEN row_number() OVER in_selection - 1 END
                AS num_of_selection_bets_before,
            CASE WHEN {IN_SELECTION} AND matched_date IS NOT NULL THEN avg(back_price) OVER around_hour END
                AS avg_price_1h
        FROM bets
        WINDOW around_day AS (PARTITION BY customer_id ORDER BY matched_date
                              RANGE BETWEEN 43199999 PRECEDING AND 43200000 FOLLOWING),
               life AS (PARTITION BY customer_id ORDER BY matched_date, arrival ROWS UNBOUNDED PRECEDING),
               selection AS (PARTITION BY {SELECTION}),
               in_selection AS (PARTITION BY {SELECTION} ORDER BY matched_date, customer_id, arrival),
               around_hour AS (PARTITION BY {SELECTION} ORDER BY matched_date
                               RANGE BETWEEN 1799999 PRECEDING AND 1800000 FOLLOWING)
    )
    SELECT *,
           {safe_divide_sql("virtual_profit", "stake")} AS profit_ratio,
           {safe_divide_sql("stake", "total_matched")} AS total_matched_ratio,
           {safe_divide_sql("daily_profit", "daily_stakes")} AS daily_roi,
           {safe_divide_sql("back_price", "avg_price_1h")} AS price_ratio,
           total_client_profit_before_bet / nullif(total_client_stakes, 0) AS total_client_roi_before_bet,
           matched_date - registration_time AS time_since_first_bet,
           market_start_time - matched_date AS betplace_matchstart_timedifference,
           matched_date - creation_date AS bet_create_matched_timedifference
    FROM totals
)"""


def scored_rows_sql(relation: str) -> str:
    """Return SQL that adds ``log_odds`` and ``prob_1`` to feature rows by traversing every tree in model_nodes."""
    feature_cases = " ".join(
        f"WHEN '{name}' THEN b.{name}::DOUBLE" for name in INPUT_NAMES
    )
    return f"""(
    WITH RECURSIVE unscored AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {relation}),
    walk AS (
        SELECT row_id, node_id FROM unscored, model_nodes WHERE node_depth = 0
        UNION ALL
        SELECT row_id, CASE (CASE n.feature {feature_cases} END) < n.threshold
                           WHEN true THEN yes_node WHEN false THEN no_node ELSE missing_node END
        FROM walk JOIN model_nodes n USING (node_id) JOIN unscored b USING (row_id)
        WHERE n.feature <> 'leaf'
    ), margins AS (
        SELECT row_id, sum(leaf_value ORDER BY tree_id) AS log_odds
        FROM walk JOIN model_nodes USING (node_id) WHERE feature = 'leaf' GROUP BY row_id
    )
    SELECT *, 1 / (1 + exp(-log_odds)) AS prob_1 FROM unscored JOIN margins USING (row_id)
)"""


def scored_new_bets_sql(history: str, batch: str) -> str:
    """Return SQL that scores the feature rows whose id is in the batch."""
    return scored_rows_sql(
        f"(SELECT * FROM {features(history, batch)} WHERE id IN (SELECT id FROM {batch}))"
    )


def labelled_rows_sql(relation: str) -> str:
    """Return SQL that adds the ``fraud`` label to each row."""
    return (
        f"(SELECT *, (id IN (SELECT id FROM fraud_ids))::INT AS fraud FROM {relation})"
    )


BATCH = prepared("raw_bets")
CLEAN_HISTORY = clean("bet_history")
HISTORY_FEATURES = features("bet_history")

VALIDATED_RESPONSES = """(
    SELECT *, CASE WHEN json_type(parsed, '$.bets') = 'ARRAY' THEN json_extract(parsed, '$.bets[*]') END AS bets
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM api_responses)
)"""

RESPONSE_OBJECTS = f"""(
    SELECT * FROM (
        SELECT response_id, slice_from, (generate_subscripts(bets, 1) - 1)::INT AS bet_no, unnest(bets) AS bet
        FROM {VALIDATED_RESPONSES}
    ) WHERE json_type(bet) = 'OBJECT'
)"""

RESPONSE_BETS = f"""(
    SELECT slice_from, response_id, bet_no, unnest(json_transform(bet, '{{
        "id": "BIGINT", "customer_id": "BIGINT", "state": "INT", "side": "BOOLEAN", "in_play": "BOOLEAN",
        "price": "DOUBLE", "handicap": "DOUBLE", "virtual_size": "DOUBLE", "virtual_size_matched": "DOUBLE",
        "virtual_size_remaining": "DOUBLE", "virtual_profit": "DOUBLE", "total_matched": "DOUBLE",
        "back_liquidity": "DOUBLE", "lay_liquidity": "DOUBLE", "currency_rate": "DOUBLE", "currency_margin": "DOUBLE",
        "event_type_name": "VARCHAR", "event_name": "VARCHAR", "selection_name": "VARCHAR", "market_id": "BIGINT",
        "market_start_time": "BIGINT", "matched_date": "BIGINT", "last_modified": "BIGINT", "creation_date": "BIGINT",
        "settled_date": "BIGINT", "last_update_time": "BIGINT", "competition_name": "VARCHAR", "bet_channel": "VARCHAR"
    }}'))
    FROM {RESPONSE_OBJECTS}
)"""
