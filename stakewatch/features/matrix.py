"""Feature table builders for the model inputs, the candidate inputs and the full feature set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stakewatch.features import accounts, selections
from stakewatch.features.bets import add_bet_features, clean_bets
from stakewatch.features.codes import IS_CARRIER, carried_codes, code_carriers
from stakewatch.features.timelines import (
    ACCOUNT_TIMELINE,
    FROM_BATCH,
    SELECTION_TIMELINE,
    TIE_BREAKERS,
    FeatureGroup,
    add_features,
)
from stakewatch.functions.packing import pack_columns, unpack_columns
from stakewatch.operators.sieve import flag_matched_without_shuffle
from stakewatch.schemas import HISTORY
from stakewatch.session import session_settings, run_concurrently
from stakewatch.sources.tables import write_table

# The inputs of the fraud model, in training order.
MODEL_INPUTS = (
    "num_of_client_bets_before_bet",
    "profit_ratio",
    "price_ratio",
    "total_client_roi_before_bet",
    "state",
    "currency_ref_rate",
    "side",
    "betplace_matchstart_timedifference",
    "handicap",
    "in_play",
    "num_of_selection_bets_before",
    "back_liquidity",
    "lay_liquidity",
    "bet_create_matched_timedifference",
    "total_matched_ratio",
    "daily_profit",
    "daily_stakes",
)

# Features that no deployed model uses yet.
CANDIDATE_INPUTS = (
    "competition_counts",
    "pnl_7days",
    "total_client_roi",
    "avg_price_10m",
    "price_range",
)

# Allow more concurrent writers than output partitions, so tasks skip the sort by partition column before writing.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def select_model_columns(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Clean the history and select only the columns needed for features, models and reports."""
    origin_cols = [FROM_BATCH] if FROM_BATCH in history.columns else []
    return clean_bets(history).select(
        *ACCOUNT_TIMELINE.keys,
        *ACCOUNT_TIMELINE.order,
        *origin_cols,
        *TIE_BREAKERS,
        *extra_cols,
    )


def add_model_inputs(
    bets: DataFrame, *extra_groups: FeatureGroup, is_bet: Column | bool = True
) -> DataFrame:
    """Add all model inputs to cleaned bets, computing any extra feature groups in the same two shuffles."""
    groups = (
        accounts.day_window_features(),
        accounts.running_totals(),
        selections.bet_position(is_bet),
        selections.hour_price(),
    )
    return add_bet_features(add_features(bets, *groups, *extra_groups))


def build_model_features(history: DataFrame) -> DataFrame:
    """Return the history's usable bets with all model inputs."""
    return add_model_inputs(select_model_columns(history))


def build_candidate_features(history: DataFrame) -> DataFrame:
    """Return the history's usable bets with all model inputs and candidate inputs."""
    bets = select_model_columns(history, "competition_name")
    groups = (
        accounts.week_profit(),
        accounts.lifetime_roi(),
        selections.recent_price(),
        selections.price_spread(),
    )
    return selections.add_competition_counts(add_model_inputs(bets, *groups), bets)


def union_with_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union the history with a prepared batch by column name, without deduplicating."""
    tagged_history = history.withColumn(FROM_BATCH, lit(False))
    tagged_batch = batch.withColumn(FROM_BATCH, lit(True))
    return tagged_history.unionByName(tagged_batch, allowMissingColumns=True)


def build_all_features(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the usable bets of both inputs with all 21 derived features. ``is_new`` flags ids found in the batch.

    The bets are shuffled twice, by account and by selection.
    """
    bets = clean_bets(union_with_batch(history, batch))
    is_bet = col(IS_CARRIER).isNull()
    # Batch rows are always new, so only ids present in both the batch and the history need a lookup.
    updated_ids = history.select("id").intersect(batch.select("id"))
    flagged_bets, carriers = run_concurrently(
        bets.sparkSession,
        lambda: flag_matched_without_shuffle(bets, updated_ids, ["id"], "id", "is_new"),
        lambda: code_carriers(bets),
    )
    flagged_bets = flagged_bets.withColumn("is_new", col("is_new") | col(FROM_BATCH))
    combined = flagged_bets.unionByName(carriers, allowMissingColumns=True)
    groups = (
        accounts.account_age(),
        carried_codes(ACCOUNT_TIMELINE),
        carried_codes(SELECTION_TIMELINE),
    )
    non_window_cols = flagged_bets.drop(
        *ACCOUNT_TIMELINE.keys, *ACCOUNT_TIMELINE.order, *TIE_BREAKERS
    ).columns
    passthrough_cols = [
        name for name in non_window_cols if name in (*HISTORY.names, "is_new")
    ]
    features = add_model_inputs(
        pack_columns(combined, passthrough_cols, "_only_stored"), *groups, is_bet=is_bet
    )
    return unpack_columns(features.filter(is_bet), "_only_stored").drop(
        IS_CARRIER, FROM_BATCH
    )


def write_feature_tables(history: DataFrame, batch: DataFrame, path: str) -> DataFrame:
    """Overwrite the feature tables for historical and new bets, and return them as one DataFrame.

    They are the ``is_new=false`` and ``is_new=true`` partitions under ``path``, so one pass writes both.
    """
    features = build_all_features(history, batch)
    with session_settings(features.sparkSession, _CONCURRENT_WRITER_CONF):
        return write_table(features, path, partition_by=["is_new"])
