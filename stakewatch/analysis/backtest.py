"""Model backtesting on scored and labelled historical winning bets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    least,
    lit,
    row_number,
)

from stakewatch.functions.ratios import ratio_or_zero
from stakewatch.models.training_sets import LABEL
from stakewatch.sources.scratch import staged
from stakewatch.sources.tables import create_small_dataframe


def sweep_thresholds(
    scored: DataFrame,
    prob_pcts: Sequence[int] = range(5, 100, 5),
    min_profits: Sequence[int] = (0, 300, 500),
) -> DataFrame:
    """Compute flagged bet and account counts, precision and recall for each probability and profit threshold pair.

    Bets are pre-aggregated by account and thresholds met, so only the aggregated rows are exploded.
    """
    prob_thresholds_met = F.filter(
        lit(list(prob_pcts)), lambda pct: col("prob_1") >= pct / 100
    )
    profit_thresholds_met = F.filter(
        lit(list(min_profits)), lambda min_profit: col("daily_profit") >= min_profit
    )
    counts = scored.groupBy(
        "customer_id",
        prob_thresholds_met.alias("pcts"),
        profit_thresholds_met.alias("profits"),
    ).agg(count("*").alias("n_rows"), F.sum(LABEL).alias("n_fraud"))
    counts = staged(counts, "threshold-cells")
    flagged = (
        counts.withColumn("min_prob_pct", explode("pcts"))
        .withColumn("min_profit", explode("profits"))
        .groupBy("min_prob_pct", "min_profit")
        .agg(
            F.sum("n_rows").alias("n_flagged"),
            count_distinct("customer_id").alias("n_accounts"),
            F.sum("n_fraud").alias("n_caught"),
        )
    )
    grid = create_small_dataframe(
        scored.sparkSession,
        product(prob_pcts, min_profits),
        "min_prob_pct int, min_profit int",
    )
    true_positives = col("n_caught")
    total_fraud = counts.agg(F.sum("n_fraud")).scalar()
    metrics = {
        "precision_score": ratio_or_zero(true_positives, col("n_flagged")),
        "recall_score": ratio_or_zero(true_positives, total_fraud),
    }
    return grid.join(flagged, grid.columns, "left").fillna(0).withColumns(metrics)


def find_top_unconfirmed_bets(
    scored: DataFrame, top_n: int = 100, min_prob: float = 0.5
) -> DataFrame:
    """Return each month's ``top_n`` highest-scoring unconfirmed bets for manual review.

    Spark applies the rank limit within each task before the shuffle, so no task receives a whole month.
    """
    candidates = scored.filter((col(LABEL) == 0) & (col("prob_1") >= min_prob))
    rank_window = Window.partitionBy("year_month").orderBy(desc("prob_1"), "id")
    return (
        candidates.groupBy("year_month", "id")
        .agg(F.max("prob_1").alias("prob_1"))
        .select(
            "year_month",
            row_number().over(rank_window).alias("review_rank"),
            "id",
            "prob_1",
        )
        .filter(col("review_rank") <= top_n)
    )


def compute_calibration_table(
    scored: DataFrame, group_col: str, n_bins: int = 10
) -> DataFrame:
    """Compute the mean probability, fraud rate and top-down cumulative fraud rate per group and ``prob_1`` bin."""
    bin_index = (
        least(floor(n_bins * col("prob_1")), lit(n_bins - 1))
        .cast("int")
        .alias("band_no")
    )
    bins = scored.groupBy(group_col, bin_index).agg(
        count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_fraud"),
        avg("prob_1").alias("mean_prob"),
    )
    cumulative_window = Window.partitionBy(group_col).orderBy(desc("band_no"))
    cumulative_rate = F.sum("n_fraud").over(cumulative_window) / F.sum("n_rows").over(
        cumulative_window
    )
    return bins.withColumns(
        {
            "fraud_rate": col("n_fraud") / col("n_rows"),
            "fraud_rate_from": cumulative_rate,
        }
    )
