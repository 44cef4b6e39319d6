"""Account activity metrics: active account counts and betting frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from stakewatch.features.accounts import has_account_and_match_time
from stakewatch.features.bets import filter_settled_bets
from stakewatch.functions.times import MINUTE_MS, year_month
from stakewatch.operators.joins import null_safe_join
from stakewatch.operators.ranking import compute_exact_median
from stakewatch.operators.windows import (
    MAX,
    KeyedWindow,
    add_window_aggregates,
    preceding_agg,
    sliding_sum,
    trailing_frame,
)
from stakewatch.sources.scratch import staged

# Grouping levels of the month-by-sport cube, indexed by Spark's grouping_id().
_GROUPING_LEVELS = ("month_sport", "month", "sport", "all")

# A sketch keeps 2**14 hashes: it is exact up to that many accounts, and has a standard error of 0.8% beyond.
_HLL_LG_CONFIG_K = 14


def estimate_active_accounts(history: DataFrame) -> DataFrame:
    """Count rows and estimate distinct accounts by month and sport, by month, by sport, and overall.

    A single scan builds one theta sketch per month and sport, and the coarser grains merge those sketches.
    A merged sketch depends only on the set of accounts, so row order and duplicates do not affect it.
    """
    bets = filter_settled_bets(history).filter(has_account_and_match_time())
    sketches = bets.groupBy(
        year_month(col("matched_date")).alias("year_month"), "event_type_name"
    ).agg(
        count("*").alias("n_rows"),
        theta_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("accounts"),
    )
    cube_totals = sketches.cube("year_month", "event_type_name").agg(
        lit(list(_GROUPING_LEVELS))[grouping_id()].alias("grain"),
        F.sum("n_rows").alias("n_rows"),
        theta_sketch_estimate(theta_union_agg("accounts", _HLL_LG_CONFIG_K)).alias(
            "approx_accounts"
        ),
    )
    return cube_totals.select(
        "grain", "year_month", "event_type_name", "n_rows", "approx_accounts"
    )


def compute_betting_frequency(
    history: DataFrame, burst_window_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute two bot indicators per account: peak bets in a sliding window and median gap between bets."""
    bets = (
        filter_settled_bets(history)
        .filter(has_account_and_match_time())
        .select("customer_id", "id", "matched_date")
        .distinct()
    )
    matched_date = col("matched_date")
    aggs = {
        "burst": sliding_sum(lit(1), trailing_frame(burst_window_ms)),
        "previous": preceding_agg(matched_date, MAX),
    }
    windowed = add_window_aggregates(
        staged(bets, "distinct-bets"),
        KeyedWindow(["customer_id"], ["matched_date", "id"], aggs),
    )
    windowed = windowed.selectExpr(
        "customer_id",
        "matched_date",
        "bigint(burst) AS burst",
        "matched_date - previous AS gap",
    )
    windowed = staged(windowed, "paced-bets")
    peaks = windowed.groupBy("customer_id").agg(
        count("*").alias("n_bets"),
        F.max("burst").alias("peak_burst"),
        F.min(struct(-col("burst"), matched_date))["matched_date"].alias("peak_at"),
    )
    return null_safe_join(
        peaks,
        compute_exact_median(windowed, ["customer_id"], "gap", "median_gap_ms"),
        ["customer_id"],
    )
