"""Replay stored tables through the streaming jobs, restarting each job between input batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakewatch import schemas
from stakewatch.queries.common import resolve_deployment
from stakewatch.sources.responses import ORIGIN
from stakewatch.sources.scratch import new_scratch_path
from stakewatch.sources.tables import InputTables
from stakewatch.streaming.bets import (
    AccountTotals,
    LatestBetState,
    OpposingBets,
    SliceTotals,
)
from stakewatch.streaming.inbox import Inbox, StreamJob
from stakewatch.streaming.responses import ResponseIngest, SliceAlerts, split_by_slice

_N_DELIVERIES = 3


def _split_into_unordered_batches(df: DataFrame) -> list[DataFrame]:
    """Randomly split all rows into batches to simulate out-of-order arrival."""
    return df.randomSplit([1.0] * _N_DELIVERIES, seed=0)


def _create_response_inbox(spark: SparkSession) -> Inbox:
    return Inbox(spark, new_scratch_path(spark, "inbox"), schemas.RESPONSES)


def _replay_bets(job: StreamJob, raw_bets: DataFrame) -> DataFrame:
    """Replay ``raw_bets`` through ``job``, using the table's validated schema so extra columns pass through."""
    spark = raw_bets.sparkSession
    return job.replay(
        _split_into_unordered_batches(raw_bets),
        Inbox(spark, new_scratch_path(spark, "inbox"), raw_bets.schema),
    )


def stream_response_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse, enrich and store bets from incoming API responses with exactly-once semantics."""
    tables = InputTables(spark, data_dir)
    job = ResponseIngest(
        output or new_scratch_path(spark, "response-ingest"),
        tables.accounts,
        tables.rates,
    )
    bet_columns = (
        "id",
        "customer_id",
        "state",
        "side",
        "virtual_size",
        "virtual_size_matched",
        "virtual_profit",
    )
    account_columns = ("client_id", "currency_ref_rate", "pt")
    ingested_df = job.replay(
        _split_into_unordered_batches(tables.responses), _create_response_inbox(spark)
    )
    return ingested_df.select(
        *ORIGIN, *bet_columns, "last_update_time", *account_columns
    )


def stream_slice_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deployed: str | None = None,
) -> DataFrame:
    """Raise alerts after every four-hour slice instead of once a day."""
    tables = InputTables(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "slice-alerts")
    model = resolve_deployment(tables, deployed).model()
    job = SliceAlerts(
        output_dir, tables.accounts, tables.rates, tables.path("bet_history"), model
    )
    alerts_df = job.replay(
        split_by_slice(tables.responses).values(), _create_response_inbox(spark)
    )
    return alerts_df.select("slice_from", "id", "customer_id", "prob_1", "daily_profit")


def stream_latest_bet_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each bet's latest state, handling duplicate, late and corrected updates."""
    job = LatestBetState(spark, output or new_scratch_path(spark, "bet-state"))
    return _replay_bets(job, InputTables(spark, data_dir).raw_bets)


def stream_slice_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate deduplicated updates by four-hour slice and sport to monitor the feed."""
    job = SliceTotals(spark, output or new_scratch_path(spark, "slice-totals"))
    return _replay_bets(job, InputTables(spark, data_dir).raw_bets)


def stream_opposing_bets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the back and lay sides of each match as they arrive to identify counterparties."""
    job = OpposingBets(spark, output or new_scratch_path(spark, "opposing-bets"))
    return _replay_bets(job, InputTables(spark, data_dir).raw_bets)


def stream_account_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each account's lifetime totals without rescanning the history."""
    tables = InputTables(spark, data_dir)
    job = AccountTotals(spark, output or new_scratch_path(spark, "account-totals"))
    job.start_from(tables.history)
    return _replay_bets(job, tables.raw_bets)
