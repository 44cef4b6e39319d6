"""Queries that compute features for historical bets, by feature group and combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakewatch.features import accounts, selections
from stakewatch.features.bets import add_bet_features, clean_bets
from stakewatch.features.codes import CODE_COLUMNS, add_category_codes
from stakewatch.features.matrix import (
    CANDIDATE_INPUTS,
    MODEL_INPUTS,
    build_candidate_features,
    build_model_features,
    write_feature_tables,
)
from stakewatch.features.refresh import DayWindowTable
from stakewatch.features.timelines import FeatureGroup, add_features
from stakewatch.queries.common import (
    LAST_NEW_DAY,
    SELECTION_COLUMNS,
    build_batch,
    materialize_batch,
)
from stakewatch.schemas import STRING_TIMESTAMP_COLUMNS
from stakewatch.sources.scratch import new_scratch_path
from stakewatch.sources.tables import InputTables

_LAY_FEATURES = ("stake", "back_price", "profit_ratio", "total_matched_ratio")
_WAITS = ("betplace_matchstart_timedifference", "bet_create_matched_timedifference")


def _load_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bets(InputTables(spark, data_dir).history)


def _load_timeline_bets(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    base_columns = (
        "id",
        "customer_id",
        "matched_date",
        "last_update_time",
        "virtual_profit",
        "stake",
        "back_price",
    )
    return add_bet_features(_load_clean_history(spark, data_dir)).select(
        *dict.fromkeys((*base_columns, *more))
    )


def _compute_feature_group(
    spark: SparkSession, data_dir: str, group: FeatureGroup, *more: str
) -> DataFrame:
    """Return the group's features with each bet's id, account or market key, match time and the columns in ``more``."""
    bets = add_features(
        _load_timeline_bets(spark, data_dir, *group.timeline.keys, *more), group
    )
    return bets.select(
        "id", group.timeline.keys[0], "matched_date", *group.features, *more
    )


def clean_settled_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid settled bets in the history, with flags and timestamps converted to numbers."""
    base_columns = (
        "id",
        "customer_id",
        "state",
        "side",
        "in_play",
        "virtual_size",
        "matched_date",
    )
    return _load_clean_history(spark, data_dir).select(
        *base_columns, *STRING_TIMESTAMP_COLUMNS
    )


def lay_adjusted_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bet's back-equivalent stake and price, ROI and share of the matched volume."""
    return add_bet_features(_load_clean_history(spark, data_dir)).select(
        "id", "state", "side", *_LAY_FEATURES
    )


def account_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's profit, stakes and ROI over a 24-hour window centred on each bet."""
    return _compute_feature_group(spark, data_dir, accounts.day_window_features())


def account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's prior bet count and cumulative profit, stakes and ROI at each bet."""
    return _compute_feature_group(spark, data_dir, accounts.running_totals())


def account_pnl_7days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's trailing seven-day profit at each bet."""
    return _compute_feature_group(spark, data_dir, accounts.week_profit())


def bet_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account age, time to market start and creation-to-match delay for each bet."""
    return _compute_feature_group(spark, data_dir, accounts.account_age(), *_WAITS)


def account_lifetime_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime profit, stakes and ROI per account."""
    return accounts.compute_lifetime_totals(_load_clean_history(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account statistics as of each bet's match time to prevent data leakage."""
    bets = accounts.add_point_in_time_stats(
        _load_timeline_bets(spark, data_dir, "settled_date")
    )
    return bets.select(
        "id",
        "customer_id",
        "matched_date",
        "known_bets",
        "known_profit",
        "known_stakes",
        "known_roi",
    )


def selection_bet_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selection's total bet count, total stakes and number of previously matched bets for each bet."""
    return _compute_feature_group(spark, data_dir, selections.bet_position())


def selection_hour_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each bet's price to its selection's mean price over a centred one-hour window."""
    return _compute_feature_group(spark, data_dir, selections.hour_price())


def selection_price_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selection's mean price over the ten minutes before each bet."""
    return _compute_feature_group(spark, data_dir, selections.recent_price())


def selection_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and range of matched prices per selection."""
    price_ranges = selections.compute_price_ranges(_load_clean_history(spark, data_dir))
    return price_ranges.select(
        *SELECTION_COLUMNS, "n_prices", "min_price", "max_price", "price_range"
    )


def competition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each bet's competition occurs in the history to identify rare competitions."""
    bets = _load_clean_history(spark, data_dir).select("id", "competition_name")
    return selections.add_competition_counts(bets, bets)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each bet's selection name, event name and account as dense ordinal codes."""
    bets = _load_clean_history(spark, data_dir)
    return add_category_codes(bets, bets).select(
        "id", "customer_id", *CODE_COLUMNS.values()
    )


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 17 model inputs for every valid historical bet."""
    features = build_model_features(InputTables(spark, data_dir).history)
    return features.select("id", "customer_id", "matched_date", *MODEL_INPUTS)


def candidate_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five candidate features, not yet used by any model, for every valid historical bet."""
    features = build_candidate_features(InputTables(spark, data_dir).history)
    return features.select("id", "customer_id", "matched_date", *CANDIDATE_INPUTS)


def feature_tables_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute all features over the history and new batch, and write the feature tables for historical and new bets."""
    tables = InputTables(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "daily")
    features = write_feature_tables(
        tables.history, materialize_batch(tables), f"{output_dir}/features"
    )
    return features.select(
        *(
            "id",
            "customer_id",
            "is_new",
            "state",
            "side",
            "in_play",
            "matched_date",
            "last_update_time",
        ),
        *_LAY_FEATURES,
        *accounts.day_window_features().features,
        *accounts.running_totals().features,
        *accounts.account_age().features,
        *_WAITS,
        *CODE_COLUMNS.values(),
        *selections.bet_position().features,
        *selections.hour_price().features,
    )


def late_bet_feature_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the history's 24-hour features, apply the batch incrementally, and return the updated historical rows."""
    tables = InputTables(spark, data_dir)
    window_table = DayWindowTable(
        spark, output or new_scratch_path(spark, "day-windows")
    )
    window_table.start(tables.history)
    updated_rows = window_table.add(build_batch(tables), LAST_NEW_DAY.isoformat())
    value_columns = (
        "old_daily_profit",
        "old_daily_stakes",
        "daily_profit",
        "daily_stakes",
    )
    return updated_rows.select(
        "id", "customer_id", "matched_date", "n_added", *value_columns
    )
