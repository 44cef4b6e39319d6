"""Transform raw bets into a batch that conforms to the history schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, try_divide

from stakewatch import schemas
from stakewatch.functions.times import ms_to_text


def select_account_columns(accounts: DataFrame) -> DataFrame:
    """Select the account export columns used to enrich bets, renaming ``currency_code`` to ``account_currency``."""
    schemas.require_columns(accounts, schemas.ACCOUNTS, "accounts")
    return accounts.select(
        "client_id", col("currency_code").alias("account_currency"), "pt", "pt_from_me"
    )


def join_currency_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Replace ``account_currency`` with ``currency_ref_rate``, using the latest entry for each currency code."""
    schemas.require_columns(rates, schemas.CURRENCY_RATES, "currency rates")
    latest_rates = rates.groupBy(col("currency_code").alias("_code")).agg(
        max_by("ref_rate", "entry_no").alias("_rate")
    )
    return (
        df.join(latest_rates, col("account_currency") == col("_code"), "left")
        .withColumn("account_currency", col("_rate"))
        .withColumnRenamed("account_currency", "currency_ref_rate")
        .drop("_code", "_rate")
    )


def convert_amounts(bets: DataFrame) -> DataFrame:
    """Divide the four amount columns by the bet's ``currency_rate``. A rate of 0 yields nulls."""
    return bets.withColumns(
        {name: try_divide(name, "currency_rate") for name in schemas.AMOUNT_COLUMNS}
    )


def prepare_batch(bets: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert the amounts, format three timestamp columns as strings and enrich with account columns.

    Bets with no matching account are kept, and duplicate account rows duplicate that account's bets.
    """
    schemas.require_columns(bets, schemas.RAW_BETS, "bets")
    converted = convert_amounts(bets).withColumns(
        {name: ms_to_text(col(name)) for name in schemas.STRING_TIMESTAMP_COLUMNS}
    )
    enriched = converted.join(
        select_account_columns(accounts), col("customer_id") == col("client_id"), "left"
    )
    return join_currency_rates(enriched, rates)
