"""Window features over the bets of an account or selection, ordered by match time.

Features are declared in groups. All groups that share a timeline are computed together, so any
number of them costs one shuffle by account and one by selection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stakewatch.functions.packing import pack_columns, unpack_columns
from stakewatch.operators.windows import (
    KeyedWindow,
    WindowAggregate,
    add_window_aggregates,
)
from stakewatch.schemas import SELECTION_KEY

# True for rows that the current batch adds to the history; they sort last among tied rows.
FROM_BATCH = "from_batch"

_NO_CUSTOMER = "_no_customer"
_DETAILS = "_details"

_AMOUNT_COLUMNS = ("virtual_profit", "stake", "back_price")

# The windows use these only as sort keys, so they are packed into one struct, which sorts field by field.
_DETAIL_COLUMNS = (
    "state",
    "side",
    "in_play",
    "handicap",
    "virtual_size",
    "total_matched",
    "back_liquidity",
    "lay_liquidity",
    "currency_ref_rate",
    "currency_margin",
    "creation_date",
    "last_modified",
    "event_type_name",
)

# Break ties between versions of a bet on every other column visible to a model or report,
# so that scores do not depend on the row order of the input files.
TIE_BREAKERS = (*_AMOUNT_COLUMNS, *_DETAIL_COLUMNS, *SELECTION_KEY)


@dataclass(frozen=True)
class Timeline:
    """The partition keys and sort order of a window over bets."""

    keys: tuple[str, ...]
    order: tuple[str, ...]


ACCOUNT_TIMELINE = Timeline(
    ("customer_id",), ("matched_date", "id", "last_update_time")
)
SELECTION_TIMELINE = Timeline(
    SELECTION_KEY,
    ("matched_date", _NO_CUSTOMER, "customer_id", "id", "last_update_time"),
)


@dataclass(frozen=True, eq=False)
class FeatureGroup:
    """Window aggregates over a timeline and the features derived from them. Only the features are output."""

    timeline: Timeline
    totals: Mapping[str, WindowAggregate]
    features: Mapping[str, Column]


def add_features(bets: DataFrame, *groups: FeatureGroup) -> DataFrame:
    """Add the feature columns defined by ``groups`` to cleaned bets."""
    sortable = bets.withColumn(_NO_CUSTOMER, col("customer_id").isNull())
    totals: dict[Timeline, dict[str, WindowAggregate]] = {}
    for group in groups:
        totals.setdefault(group.timeline, {}).update(group.totals)
    detail_columns = [name for name in _DETAIL_COLUMNS if name in bets.columns]
    is_packed = detail_columns and any(map(_needs_tie_breakers, totals.values()))
    if is_packed:
        sortable = pack_columns(sortable, detail_columns, _DETAILS)
    aggregated = add_window_aggregates(
        sortable, *(_build_window(*entry, sortable.columns) for entry in totals.items())
    )
    if is_packed:
        aggregated = unpack_columns(aggregated, _DETAILS)

    features = {
        name: value for group in groups for name, value in group.features.items()
    }
    temp_columns = [
        name for group in groups for name in group.totals if name not in features
    ]
    return aggregated.withColumns(features).drop(_NO_CUSTOMER, *temp_columns)


def _needs_tie_breakers(totals: Mapping[str, WindowAggregate]) -> bool:
    return not all(
        aggregate.frame or aggregate.spans_key for aggregate in totals.values()
    )


def _build_window(
    timeline: Timeline, totals: Mapping[str, WindowAggregate], columns: Sequence[str]
) -> KeyedWindow:
    if not _needs_tie_breakers(totals):
        # Avoid reading the tie-breaker columns.
        return KeyedWindow(timeline.keys, ("matched_date", "id"), totals)
    order = (*timeline.order, FROM_BATCH) if FROM_BATCH in columns else timeline.order
    tie_breakers = [
        name
        for name in (*_AMOUNT_COLUMNS, _DETAILS, *SELECTION_KEY, "competition_name")
        if name in columns
    ]
    return KeyedWindow(timeline.keys, order, totals, tie_breakers)
