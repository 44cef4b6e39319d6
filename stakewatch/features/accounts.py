"""Account-level features. Bets with no account or match time get nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from stakewatch.features.timelines import ACCOUNT_TIMELINE, FeatureGroup
from stakewatch.functions.aggregates import sum_or_zero
from stakewatch.functions.ratios import guarded_ratio
from stakewatch.functions.times import DAY_MS
from stakewatch.operators.windows import (
    MIN,
    KeyedWindow,
    add_window_aggregates,
    centred_frame,
    partition_agg,
    running_agg,
    sliding_sum,
    trailing_frame,
)
from stakewatch.schemas import WON


def _null_if_no_account(column: str) -> Column:
    return when(col("customer_id").isNotNull(), col(column))


def has_account_and_match_time() -> Column:
    """Return a predicate for bets with both an account and a match time."""
    return col("customer_id").isNotNull() & col("matched_date").isNotNull()


def day_window_features(window_ms: int = DAY_MS) -> FeatureGroup:
    """Define the account's profit, stakes and ROI over a 24-hour window centred on the bet."""
    frame = centred_frame(window_ms)
    profit = col("daily_profit")
    stakes = col("daily_stakes")
    return FeatureGroup(
        ACCOUNT_TIMELINE,
        totals={
            "daily_profit": sliding_sum(_null_if_no_account("virtual_profit"), frame),
            "daily_stakes": sliding_sum(_null_if_no_account("stake"), frame),
        },
        features={
            "daily_profit": profit,
            "daily_stakes": stakes,
            "daily_roi": guarded_ratio(profit, stakes),
        },
    )


def running_totals() -> FeatureGroup:
    """Define the account's prior bet count and its cumulative profit, stakes and ROI.

    Despite their names, the totals include the current bet. Each is null if that bet's own amount is null.
    """
    is_valid = has_account_and_match_time()
    bet_profit = when(is_valid, col("virtual_profit"))
    bet_stake = when(is_valid, col("stake"))
    running_profit = when(bet_profit.isNotNull(), col("profit_so_far"))
    running_stakes = when(bet_stake.isNotNull(), col("stakes_so_far"))
    return FeatureGroup(
        ACCOUNT_TIMELINE,
        totals={
            "account_bets_so_far": running_agg(is_valid.cast("int")),
            "profit_so_far": running_agg(bet_profit),
            "stakes_so_far": running_agg(bet_stake),
        },
        features={
            "num_of_client_bets_before_bet": when(
                is_valid, col("account_bets_so_far") - 1
            ),
            "total_client_profit_before_bet": running_profit,
            "total_client_stakes": running_stakes,
            "total_client_roi_before_bet": try_divide(running_profit, running_stakes),
        },
    )


def account_age() -> FeatureGroup:
    """Define the match time of the account's first bet and the milliseconds elapsed from it to the current bet."""
    first_bet_time = col("registration_time")
    return FeatureGroup(
        ACCOUNT_TIMELINE,
        totals={
            "registration_time": partition_agg(_null_if_no_account("matched_date"), MIN)
        },
        features={
            "registration_time": first_bet_time,
            "time_since_first_bet": col("matched_date") - first_bet_time,
        },
    )


def week_profit(window_ms: int = 7 * DAY_MS) -> FeatureGroup:
    """Define the account's profit over a trailing seven-day window, including the current bet."""
    return FeatureGroup(
        ACCOUNT_TIMELINE,
        totals={
            "pnl_7days": sliding_sum(
                _null_if_no_account("virtual_profit"), trailing_frame(window_ms)
            )
        },
        features={"pnl_7days": col("pnl_7days")},
    )


def lifetime_roi() -> FeatureGroup:
    """Define the account's lifetime ROI as a per-bet feature, matching :func:`compute_lifetime_totals`."""
    profit = zeroifnull("lifetime_profit")
    stakes = zeroifnull("lifetime_stakes")
    return FeatureGroup(
        ACCOUNT_TIMELINE,
        totals={
            "lifetime_profit": partition_agg(_null_if_no_account("virtual_profit")),
            "lifetime_stakes": partition_agg(_null_if_no_account("stake")),
        },
        features={"total_client_roi": guarded_ratio(profit, stakes)},
    )


def compute_lifetime_totals(bets: DataFrame) -> DataFrame:
    """Aggregate cleaned bets into one row per account with bet counts, profit, stakes and ROI."""
    totals = (
        bets.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_bets"),
            count_if(col("state") == WON).alias("n_won"),
            sum_or_zero("virtual_profit").alias("total_profit"),
            sum_or_zero("stake").alias("total_stakes"),
        )
    )
    return totals.withColumn(
        "total_client_roi", guarded_ratio(col("total_profit"), col("total_stakes"))
    )


def add_point_in_time_stats(bets: DataFrame) -> DataFrame:
    """Add point-in-time account statistics as of each cleaned bet's match time.

    A result is only known once its bet is settled. Settlement and match events are unioned and ordered by
    time, with matches first on ties, so each bet gets the running totals of strictly earlier settlements.
    """
    settlement_events = bets.filter(
        "customer_id IS NOT NULL AND settled_date IS NOT NULL"
    ).selectExpr(
        "id",
        "customer_id",
        "settled_date AS _moment",
        "true AS _is_settlement",
        "1 AS _bets",
        "virtual_profit AS _profit",
        "stake AS _stakes",
    )
    match_events = bets.withColumns(
        {"_moment": col("matched_date"), "_is_settlement": lit(False)}
    )
    totals = {
        f"known{column}": running_agg(col(column))
        for column in ("_bets", "_profit", "_stakes")
    }
    timeline = add_window_aggregates(
        match_events.unionByName(settlement_events, allowMissingColumns=True),
        KeyedWindow(["customer_id"], ["_moment", "_is_settlement", "id"], totals),
    )
    as_of_cols = [
        when(has_account_and_match_time(), zeroifnull(name)).alias(name)
        for name in totals
    ]
    return (
        timeline.filter("NOT _is_settlement")
        .select(*bets.columns, *as_of_cols)
        .withColumn("known_roi", try_divide("known_profit", "known_stakes"))
    )
