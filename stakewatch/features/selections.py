"""Selection-level and competition-level features.

A null name is a valid selection key value, but a bet with no market or start time belongs to no selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from stakewatch.features.timelines import SELECTION_TIMELINE, FeatureGroup
from stakewatch.functions.aggregates import sum_or_zero
from stakewatch.functions.ratios import guarded_ratio
from stakewatch.functions.times import HOUR_MS, MINUTE_MS
from stakewatch.operators.joins import null_safe_join
from stakewatch.operators.windows import (
    MAX,
    MIN,
    centred_frame,
    just_before,
    partition_agg,
    running_agg,
    sliding_mean,
)
from stakewatch.schemas import SELECTION_KEY
from stakewatch.sources.scratch import staged


def _has_selection_key() -> Column:
    return col("market_id").isNotNull() & col("market_start_time").isNotNull()


def _selection_price() -> Column:
    return when(_has_selection_key(), col("back_price"))


def bet_position(is_bet: Column | bool = True) -> FeatureGroup:
    """Define the selection's total bet count, total stakes and number of bets preceding the current one."""
    has_selection = _has_selection_key()
    has_selection_and_time = has_selection & col("matched_date").isNotNull()
    return FeatureGroup(
        SELECTION_TIMELINE,
        totals={
            "selection_bets": partition_agg(lit(is_bet).cast("int")),
            "selection_stakes": partition_agg(col("stake")),
            "selection_bets_so_far": running_agg(has_selection_and_time.cast("int")),
        },
        features={
            "total_selection_bets_num": when(has_selection, col("selection_bets")),
            "total_selection_stakes": when(
                has_selection, zeroifnull("selection_stakes")
            ),
            "num_of_selection_bets_before": when(
                has_selection_and_time, col("selection_bets_so_far") - 1
            ),
        },
    )


def hour_price(window_ms: int = HOUR_MS) -> FeatureGroup:
    """Define the selection's mean price over a centred one-hour window, and the ratio of the bet's price to it."""
    avg_price = col("avg_price_1h")
    return FeatureGroup(
        SELECTION_TIMELINE,
        totals={
            "avg_price_1h": sliding_mean(_selection_price(), centred_frame(window_ms))
        },
        features={
            "avg_price_1h": avg_price,
            "price_ratio": guarded_ratio(col("back_price"), avg_price),
        },
    )


def recent_price(window_ms: int = 10 * MINUTE_MS) -> FeatureGroup:
    """Define the selection's mean price over the ten minutes before the bet."""
    return FeatureGroup(
        SELECTION_TIMELINE,
        totals={
            "avg_price_10m": sliding_mean(_selection_price(), just_before(window_ms))
        },
        features={"avg_price_10m": col("avg_price_10m")},
    )


def price_spread() -> FeatureGroup:
    """Define the selection's price range as a per-bet feature, matching :func:`compute_price_ranges`."""
    price = _selection_price()
    return FeatureGroup(
        SELECTION_TIMELINE,
        totals={
            "min_price": partition_agg(price, MIN),
            "max_price": partition_agg(price, MAX),
        },
        features={"price_range": col("max_price") - col("min_price")},
    )


def selection_totals(bets: DataFrame) -> DataFrame:
    """Aggregate cleaned bets into one row per selection with its bet count and total stakes."""
    return (
        bets.filter(_has_selection_key())
        .groupBy(*SELECTION_KEY)
        .agg(
            count("*").alias("total_selection_bets_num"),
            sum_or_zero("stake").alias("total_selection_stakes"),
        )
    )


def compute_price_ranges(bets: DataFrame) -> DataFrame:
    """Aggregate cleaned bets into one row per selection with its minimum price, maximum price and price range."""
    return (
        bets.filter(_has_selection_key())
        .groupBy(*SELECTION_KEY)
        .agg(
            count("back_price").alias("n_prices"),
            F.min("back_price").alias("min_price"),
            F.max("back_price").alias("max_price"),
        )
        .withColumn("price_range", col("max_price") - col("min_price"))
    )


def add_competition_counts(
    df: DataFrame, bets: DataFrame, column: str = "competition_name"
) -> DataFrame:
    """Add each competition's frequency in ``bets`` to ``df``. Rows with no competition get null."""
    counts = (
        bets.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("competition_counts"))
    )
    # Materialize the counts so Spark knows their size and can choose a join strategy without first shuffling df.
    return null_safe_join(df, staged(counts, "competition-counts"), [column])
