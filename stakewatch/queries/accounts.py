"""Account investigation queries: betting activity, fraud history and counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakewatch.analysis.activity import (
    compute_betting_frequency,
    estimate_active_accounts,
)
from stakewatch.analysis.collusion import (
    find_rings,
    opposing_pairs,
    passed_amounts,
    find_self_matches,
    trace_funds,
)
from stakewatch.analysis.confirmations import get_confirmed_account_bets
from stakewatch.sources.tables import InputTables


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active accounts per month and sport, with subtotals and a grand total."""
    return estimate_active_accounts(InputTables(spark, data_dir).history)


def account_betting_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's peak bets per minute and median gap between bets, to detect bots."""
    return compute_betting_frequency(InputTables(spark, data_dir).history)


def confirmed_account_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new settled bets of every account that already has confirmed fraud."""
    tables = InputTables(spark, data_dir)
    return get_confirmed_account_bets(tables.raw_bets, tables.history, tables.fraud_ids)


def self_matched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that bet against themselves, which account pair analysis does not detect."""
    return find_self_matches(InputTables(spark, data_dir).history)


def opposing_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs where one repeatedly wins bets matched against the other."""
    return opposing_pairs(InputTables(spark, data_dir).history)


def fund_passing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings (connected components of opposing pairs), and flag the accounts with confirmed fraud."""
    tables = InputTables(spark, data_dir)
    return find_rings(opposing_pairs(tables.history), tables.history, tables.fraud_ids)


def fund_flow_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account in an opposing pair, find the nearest final recipient of the transferred funds."""
    return trace_funds(opposing_pairs(InputTables(spark, data_dir).history))


def passed_fund_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount transferred in each direction for every opposing pair, and the total for its ring."""
    return passed_amounts(InputTables(spark, data_dir).history)
