"""Incremental refresh of stored 24-hour account features as bets arrive, without reprocessing the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, monotonically_increasing_id

from stakewatch.features.accounts import day_window_features, has_account_and_match_time
from stakewatch.features.bets import clean_bets
from stakewatch.features.timelines import ACCOUNT_TIMELINE, FeatureGroup, add_features
from stakewatch.functions.times import DAY_MS, floor_ms
from stakewatch.operators.joins import keep_matched
from stakewatch.operators.sieve import prefilter_by_keys
from stakewatch.operators.windows import centred_frame, sliding_sum
from stakewatch.sources.keyed_tables import MERGE_ACTION, KeyedTable
from stakewatch.sources.layouts import monthly_partitioning
from stakewatch.sources.scratch import staged

# Bet ids are not unique, so rows use a surrogate key: the source batch id and a row id within that batch.
_ROW_KEY = ("added_in", "row_no")
_BET_COLUMNS = ("id", "customer_id", "matched_date", "virtual_profit", "stake")


class DayWindowTable:
    """Feature table with one row per usable bet, holding ``daily_profit``, ``daily_stakes`` and ``daily_roi``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, _ROW_KEY, monthly_partitioning("matched_date")
        )

    def start(self, history: DataFrame, batch_id: str = "history") -> None:
        """Initialize the table with the history's features, unless ``batch_id`` has already been written."""
        if not self.table.has(batch_id):
            features = add_features(
                clean_bets(history).select(*_BET_COLUMNS), day_window_features()
            )
            self.table.put(_mark_as_inserts(features, batch_id), batch_id)

    def add(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Idempotently insert a prepared batch and update the existing rows whose windows contain its bets.

        Returns the updated rows, with ``n_added`` and their previous values.
        """
        if not self.table.has(batch_id):
            new_bets = staged(
                _mark_as_inserts(clean_bets(batch).select(*_BET_COLUMNS), batch_id),
                "added-bets",
            )
            window_bets = staged(
                self._stored_near(new_bets).unionByName(
                    new_bets, allowMissingColumns=True
                ),
                "nearby-bets",
            )
            is_insert = col(MERGE_ACTION) == "inserted"
            insert_count_group = FeatureGroup(
                ACCOUNT_TIMELINE,
                totals={
                    "n_added": sliding_sum(is_insert.cast("int"), centred_frame(DAY_MS))
                },
                features={"n_added": col("n_added").cast("long")},
            )
            features = add_features(
                window_bets, day_window_features(), insert_count_group
            )
            self.table.put(features.filter(is_insert | (col("n_added") > 0)), batch_id)
        return self.table.changes(batch_id).filter(col(MERGE_ACTION) == "updated")

    def _stored_near(self, new_bets: DataFrame) -> DataFrame:
        """Read the account's rows for each new bet's day and both adjacent days, covering every affected window."""
        day = floor_ms(col("matched_date"), DAY_MS)
        days = explode(array(day - DAY_MS, day, day + DAY_MS)).alias("day")
        affected_days = new_bets.filter(has_account_and_match_time()).select(
            "customer_id", days
        )
        join_keys = ("customer_id", "day")
        day_bounds = affected_days.select(
            explode(array("day", col("day") + DAY_MS - 1)).alias("matched_date")
        )
        existing_rows = self.table.read_near(
            day_bounds,
            lambda df: prefilter_by_keys(
                df.withColumn("day", day), affected_days, join_keys, along="day"
            ),
        )
        return keep_matched(existing_rows, affected_days, join_keys).select(
            *_ROW_KEY,
            *_BET_COLUMNS,
            col("daily_profit").alias("old_daily_profit"),
            col("daily_stakes").alias("old_daily_stakes"),
            lit("updated").alias(MERGE_ACTION),
        )


def _mark_as_inserts(df: DataFrame, batch_id: str) -> DataFrame:
    key_cols = dict(zip(_ROW_KEY, (lit(batch_id), monotonically_increasing_id())))
    return df.withColumns({**key_cols, MERGE_ACTION: lit("inserted")})
