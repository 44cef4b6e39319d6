"""Incremental computation of a batch's model inputs, without windowing over the full history.

A new bet's features depend on its selection, on its account's bets within twelve hours, and only on
aggregates of the account's earlier bets. So only the bets that the windows need are shuffled and sorted,
and their scan is bounded by the batch's ids and timestamps. The remaining history is aggregated map-side
or, for recurring jobs, replaced by precomputed totals and not scanned at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when, zeroifnull

from stakewatch.features.accounts import has_account_and_match_time
from stakewatch.features.bets import add_back_equivalents, filter_usable_bets
from stakewatch.features.matrix import (
    add_model_inputs,
    select_model_columns,
    union_with_batch,
)
from stakewatch.functions.times import DAY_MS, floor_ms
from stakewatch.operators.joins import keep_matched, null_safe_join
from stakewatch.operators.sieve import N_BUCKETS, add_lookup_bounds, prefilter_by_keys
from stakewatch.sources.scratch import staged
from stakewatch.sources.stores import BATCH_ID, BatchTable, BetHistory

PERIOD_MS = 30 * DAY_MS

_MAX_TIMESTAMP_MS = 2**63 - 1
_TOTAL_COLUMNS = ("earlier_bets", "earlier_profit", "earlier_stakes")


def build_new_bet_features(
    history: DataFrame,
    batch: DataFrame,
    totals: DataFrame | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Compute model inputs for every usable row whose id is in the batch, including older versions.

    ``totals`` optionally supplies the history's :func:`compute_period_totals` output. The batch is scanned
    several times, so it should be materialized.
    """
    bets = filter_usable_bets(union_with_batch(history, batch))
    new_keys = _get_new_bet_keys(bets, batch, n_buckets)
    match_time = col("matched_date")
    market_start = col("market_start_time")
    account_keys = new_keys.filter(has_account_and_match_time())
    max_timestamp = lit(_MAX_TIMESTAMP_MS)
    min_exprs = F.min(when(has_account_and_match_time(), match_time)), F.min(
        market_start
    )
    min_match_time, min_market_start = new_keys.agg(
        *(coalesce(expr, max_timestamp) for expr in min_exprs)
    ).first()
    min_window_start = min_match_time - DAY_MS // 2

    with_bounds = add_lookup_bounds(
        bets, account_keys, ["customer_id"], match_time, "new_times", n_buckets
    )
    with_bounds = add_lookup_bounds(
        with_bounds,
        new_keys,
        ["market_id"],
        coalesce(market_start, max_timestamp),
        "new_starts",
        n_buckets,
    )
    window_start = col("new_times.lowest") - DAY_MS // 2
    in_window = (
        (match_time > window_start)
        | (coalesce(market_start, max_timestamp) >= col("new_starts.lowest"))
    ).eqNullSafe(True)
    window_bets = with_bounds.filter(
        (
            (match_time > min_window_start)
            | (market_start >= min_market_start)
            | market_start.isNull()
        )
        & in_window
    )
    window_bets = staged(select_model_columns(window_bets), "near-bets")
    features = keep_matched(add_model_inputs(window_bets), batch, ["id"])

    prior_bets = add_back_equivalents(
        with_bounds.filter(~in_window & (match_time <= window_start))
    )
    if totals is None:
        return _apply_prior_totals(_get_bet_contributions(prior_bets), features)
    open_period_start = min_window_start - min_window_start % PERIOD_MS
    closed_totals = prefilter_by_keys(
        totals.filter(col("period") < open_period_start),
        account_keys,
        ["customer_id"],
        "customer_id",
        n_buckets,
    )
    # An old bet on a new bet's selection is in both the totals and the windows; subtract it to avoid double counting.
    overlap_correction = _get_bet_contributions(
        window_bets.filter(match_time < open_period_start), sign=-1
    )
    contributions = (
        _get_bet_contributions(prior_bets.filter(match_time >= open_period_start))
        .unionByName(closed_totals.drop("period"))
        .unionByName(overlap_correction)
    )
    return _apply_prior_totals(contributions, features)


def compute_period_totals(history: DataFrame) -> DataFrame:
    """Aggregate the count, profit and stakes of usable bets by account and ``period`` of length ``PERIOD_MS``."""
    period = floor_ms(col("matched_date"), PERIOD_MS).alias("period")
    valid_bets = add_back_equivalents(
        filter_usable_bets(history).filter(has_account_and_match_time())
    )
    return _sum_contributions(
        _get_bet_contributions(valid_bets, period), "customer_id", "period"
    )


@dataclass(frozen=True)
class HistoryWithTotals:
    """A bet history paired with a table that caches :func:`compute_period_totals` for each of its segments."""

    history: BetHistory
    totals: BatchTable

    def features_of(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Run :func:`build_new_bet_features` on the history before this batch, caching segment totals on first use."""
        segments = self.history.pieces_before(batch_id)
        cached_segments = set(self.totals.batches())
        for name in segments.keys() - cached_segments:
            self.totals.write(
                compute_period_totals(self.totals.spark.read.parquet(segments[name])),
                name,
            )
        return build_new_bet_features(
            self.history.before(batch_id),
            batch,
            self.totals.read(list(segments)).drop(BATCH_ID),
        )


def _get_new_bet_keys(bets: DataFrame, batch: DataFrame, n_buckets: int) -> DataFrame:
    keys = bets.select(
        "id", "customer_id", "matched_date", "market_id", "market_start_time"
    )
    min_id, max_id = batch.agg(F.min("id"), F.max("id")).first()
    keys_in_range = keys.filter(col("id").between(min_id, max_id) | col("id").isNull())
    return staged(
        keep_matched(
            prefilter_by_keys(keys_in_range, batch, ["id"], "id", n_buckets),
            batch,
            ["id"],
        ),
        "new-bet-keys",
    )


def _get_bet_contributions(
    bets: DataFrame, *extra_cols: Column, sign: int = 1
) -> DataFrame:
    """Return each bet's contribution to its account's totals."""
    amounts = lit(1).cast("long"), col("virtual_profit"), col("stake")
    contribution_cols = (
        (sign * amount).alias(name) for name, amount in zip(_TOTAL_COLUMNS, amounts)
    )
    return bets.select("customer_id", *extra_cols, *contribution_cols)


def _sum_contributions(contributions: DataFrame, *keys: str) -> DataFrame:
    return contributions.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def _apply_prior_totals(contributions: DataFrame, features: DataFrame) -> DataFrame:
    """Adjust the cumulative account features for earlier bets that were excluded from the windows."""
    profit = col("total_client_profit_before_bet") + zeroifnull("earlier_profit")
    stakes = col("total_client_stakes") + zeroifnull("earlier_stakes")
    adjusted_cols = {
        "num_of_client_bets_before_bet": col("num_of_client_bets_before_bet")
        + zeroifnull("earlier_bets"),
        "total_client_profit_before_bet": profit,
        "total_client_stakes": stakes,
        "total_client_roi_before_bet": try_divide(profit, stakes),
    }
    prior_totals = _sum_contributions(contributions, "customer_id")
    return (
        null_safe_join(features, prior_totals, ["customer_id"])
        .withColumns(adjusted_cols)
        .select(*features.columns)
    )
