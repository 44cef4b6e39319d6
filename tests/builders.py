"""Test data builders. All bets, accounts, names and responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stakewatch import schemas
from stakewatch.functions.times import MINUTE_MS, midnight_ms
from stakewatch.sources.tables import InputTables, create_small_dataframe

DAY = date(2025, 3, 16)
DAY_START_MS = midnight_ms(DAY)


def make_raw_bet(bet_id: int, minute: float = 0, **overrides: object) -> dict:
    """Build a winning back bet in the raw source format, matched ``minute`` minutes into ``DAY``."""
    timestamp_ms = DAY_START_MS + int(minute * MINUTE_MS)
    return {
        "id": bet_id,
        "customer_id": 10,
        "state": 4,
        "side": True,
        "in_play": False,
        "price": 2.0,
        "handicap": 0.0,
        "virtual_size": 100.0,
        "virtual_size_matched": 100.0,
        "virtual_size_remaining": 0.0,
        "virtual_profit": 100.0,
        "total_matched": 1000.0,
        "back_liquidity": 50.0,
        "lay_liquidity": 60.0,
        "currency_rate": 1.0,
        "currency_margin": 0.1,
        "event_type_name": "Darts",
        "event_name": "Reds v Blues",
        "selection_name": "Reds",
        "market_id": 1,
        "market_start_time": DAY_START_MS,
        "matched_date": timestamp_ms,
        "last_modified": timestamp_ms,
        "creation_date": timestamp_ms,
        "settled_date": timestamp_ms,
        "last_update_time": timestamp_ms,
        "competition_name": "Cup",
        "bet_channel": "web",
    } | overrides


def make_stored_bet(bet_id: int, minute: float = 0, **overrides: object) -> dict:
    """Build the same bet as ``make_raw_bet``, in the history table's schema."""
    bet = make_raw_bet(bet_id, minute)
    timestamp_str = datetime.fromtimestamp(bet["matched_date"] // 1000, UTC).strftime(
        "%Y-%m-%d %H:%M:%S"
    )
    account = {"client_id": 10, "currency_ref_rate": 1.0, "pt": 0.5, "pt_from_me": 0.0}
    return (
        bet
        | dict.fromkeys(schemas.STRING_TIMESTAMP_COLUMNS, timestamp_str)
        | account
        | overrides
    )


def response(
    response_id: int, body: str | list[dict] | None, slice_from: int = DAY_START_MS
) -> dict:
    """Build an API response from a raw body or a list of bets to serialize as JSON."""
    return {
        "response_id": response_id,
        "slice_from": slice_from,
        "slice_to": slice_from + 240 * MINUTE_MS,
        "received_at": datetime(2025, 3, 17, tzinfo=UTC),
        "status_code": 200,
        "body": json.dumps({"bets": body}) if isinstance(body, list) else body,
    }


def table(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    return create_small_dataframe(
        spark,
        [[record[name] for name in schema.names] for record in records],
        schema.toDDL(),
    )


def raw_bets(spark: SparkSession, bets: Iterable[Mapping]) -> DataFrame:
    return table(spark, schemas.SERVICE_BETS, bets)


def history(spark: SparkSession, bets: Iterable[Mapping]) -> DataFrame:
    return table(spark, schemas.HISTORY, bets)


def responses(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return table(spark, schemas.RESPONSES, records)


def make_decision_stump(
    spark: SparkSession, feature: str = "profit_ratio", threshold: float = 2.0
) -> DataFrame:
    """Build a single-split model that flags bets whose ``feature`` is at least ``threshold``."""
    nodes = [
        (1, 0, 0, feature, threshold, 2, 3, 2, 0.0, 10.0),
        (2, 0, 1, "leaf", 0.0, 2, 2, 2, -2.0, 9.0),
        (3, 0, 1, "leaf", 0.0, 3, 3, 3, 0.0, 1.0),
    ]
    return create_small_dataframe(spark, nodes, schemas.MODEL_NODES.toDDL())


def write_sample_tables(spark: SparkSession, output_dir: Path) -> InputTables:
    """Write three days of input data in which account 10 wins one suspicious and one normal bet per day."""
    daily_bets = [
        [
            make_raw_bet(10 + n, 1440 * n + 60, virtual_profit=400.0),
            make_raw_bet(20 + n, 1440 * n + 300),
        ]
        for n in range(3)
    ]
    suspicious_bet, normal_bet = daily_bets[0]
    inputs = {
        "bet_history": history(
            spark, [make_stored_bet(1, -60), make_stored_bet(2, -30, customer_id=20)]
        ),
        "raw_bets": raw_bets(spark, [bet for bets in daily_bets for bet in bets]),
        "api_responses": responses(
            spark,
            [
                response(1, [suspicious_bet]),
                response(2, "<html>"),
                response(3, [normal_bet], DAY_START_MS + 240 * MINUTE_MS),
            ],
        ),
        "bettor_accounts": create_small_dataframe(
            spark, [(10, "AAA", 0.5, 0.0)], schemas.ACCOUNTS.toDDL()
        ),
        "currency_rates": create_small_dataframe(
            spark, [(1, "AAA", 1.0)], schemas.CURRENCY_RATES.toDDL()
        ),
        "model_nodes": make_decision_stump(spark),
    }
    for name, df in inputs.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return InputTables(spark, str(output_dir))


_NON_NULL_COLUMNS = {"id", "state", "side", "in_play", "last_update_time", "client_id"}
_TABLES_ALLOWING_DUPLICATES = {
    "bet_history",
    "raw_bets",
    "bettor_accounts",
    "fraud_ids",
    "fraud_confirmations",
}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables, duplicating about 1 in 12 rows and nulling about 1 in 50 values where allowed."""
    with duckdb.connect() as connection:
        for name in (
            *_TABLES_ALLOWING_DUPLICATES,
            "api_responses",
            "currency_rates",
            "fraud_id_lines",
            "model_nodes",
        ):
            source_path = source_dir / f"{name}.parquet"
            relation = connection.sql(f"FROM '{source_path}'")
            if name in _TABLES_ALLOWING_DUPLICATES:
                select_list = ", ".join(
                    (
                        column
                        if column in _NON_NULL_COLUMNS
                        else f"if(hash(concat(file_row_number, '{column}', copy)) % 50 = 0, NULL, {column}) AS {column}"
                    )
                    for column in relation.columns
                )
                duplicate_expr = (
                    "unnest(if(hash(file_row_number) % 12 = 0, [0, 1], [0])) AS copy"
                )
                scan_expr = f"read_parquet('{source_path}', file_row_number = true)"
                relation = connection.sql(
                    f"SELECT {select_list} FROM (SELECT *, {duplicate_expr} FROM {scan_expr})"
                )
            relation.write_parquet(str(target_dir / source_path.name))
