"""Bet filters, cleaning and row-level features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide, when

from stakewatch.functions.ratios import guarded_ratio
from stakewatch.functions.times import text_to_ms
from stakewatch.schemas import SETTLED_STATES, STRING_TIMESTAMP_COLUMNS, WON


def filter_settled_bets(
    bets: DataFrame, states: Sequence[int] = SETTLED_STATES
) -> DataFrame:
    """Return the settled (won or lost) bets."""
    return bets.filter(col("state").isin(*states))


def filter_winning_bets(bets: DataFrame) -> DataFrame:
    """Return the winning bets."""
    return bets.filter(col("state") == WON)


def filter_usable_bets(bets: DataFrame) -> DataFrame:
    """Return settled bets with a non-null size. Only these get features or contribute to other bets' features."""
    return filter_settled_bets(bets).filter(col("virtual_size").isNotNull())


def add_back_equivalents(bets: DataFrame) -> DataFrame:
    """Add ``stake`` and ``back_price``, expressing each lay as the equivalent back bet against its selection.

    The source columns are left unchanged, so this is idempotent.
    """
    is_lay = col("side").cast("int") == 0
    matched_size = col("virtual_size_matched")
    price = col("price")
    return bets.withColumns(
        {
            "stake": when(is_lay, matched_size * (price - 1)).otherwise(matched_size),
            "back_price": when(is_lay, 1 + try_divide(lit(1.0), price - 1)).otherwise(
                price
            ),
        }
    )


def clean_bets(bets: DataFrame) -> DataFrame:
    """Filter a history or prepared batch to usable bets, make flags and times numeric, and add back equivalents."""
    flag_cols = {name: col(name).cast("int") for name in ("side", "in_play")}
    timestamp_cols = {name: text_to_ms(col(name)) for name in STRING_TIMESTAMP_COLUMNS}
    return add_back_equivalents(
        filter_usable_bets(bets).withColumns(flag_cols | timestamp_cols)
    )


def add_bet_features(bets: DataFrame) -> DataFrame:
    """Add each cleaned bet's ROI, share of matched volume, and match-to-start and creation-to-match times in ms."""
    stake = col("stake")
    matched_date = col("matched_date")
    return bets.withColumns(
        {
            "profit_ratio": guarded_ratio(col("virtual_profit"), stake),
            "total_matched_ratio": guarded_ratio(stake, col("total_matched")),
            "betplace_matchstart_timedifference": col("market_start_time")
            - matched_date,
            "bet_create_matched_timedifference": matched_date - col("creation_date"),
        }
    )
