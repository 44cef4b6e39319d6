"""Table partitioning schemes, chosen so that a batch of mostly recent bets touches few partitions."""

from __future__ import annotations

from stakewatch.functions.times import DAY_MS
from stakewatch.sources.keyed_tables import RangePartitioning

BET_ID_PARTITIONING = RangePartitioning("id", 1 << 24)
ACCOUNT_PARTITIONING = RangePartitioning("customer_id", 1 << 18)


def monthly_partitioning(time_col: str) -> RangePartitioning:
    """Return a partitioning by 30-day ranges of an epoch-millisecond column."""
    return RangePartitioning(time_col, 30 * DAY_MS)
