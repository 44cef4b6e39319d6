"""Running, sliding and per-key window aggregates that handle skewed keys.

A standard Spark window sends all rows of a key to one task. Here the few hot keys that are too large
for that are split into contiguous shards. Each shard is windowed independently, and the contribution
of the other shards comes from a small table of partial aggregates. In both cases the rows are shuffled
and sorted once per window, and a table without hot keys gets the same plan as a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import pairwise
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    when,
    zeroifnull,
)

from stakewatch.operators.joins import null_safe_join
from stakewatch.operators.shards import (
    ShardBoundaries,
    find_shard_boundaries,
    get_min_shard_rows,
    position,
)
from stakewatch.session import get_shuffle_partitions
from stakewatch.sources.scratch import staged

_SHARD = "_shard"
_OWN_SHARD = "_own_shard"
_ROW_ID = "_row_id"

# Sliding sums split each value into multiples of these units plus a remainder. Each band spans 30 bits,
# which leaves enough headroom in a double to sum millions of values without losing precision.
_BAND_UNITS = (2.0**20, 2.0**-10, 2.0**-40)


class Aggregator(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = Aggregator(F.min, least)
MAX = Aggregator(F.max, greatest)


@dataclass(frozen=True, eq=False)
class RowAggregate:
    """An aggregate from the key's first row through ``last_row``, an offset from the current row."""

    value: Column
    fold: Aggregator
    last_row: int
    frame = None

    @property
    def spans_key(self) -> bool:
        """Whether the frame covers all rows of the key, giving each the same result."""
        return self.last_row == Window.unboundedFollowing

    def terms(self) -> list[Column]:
        """Return the columns to aggregate."""
        return [self.value]

    def result(self, aggregated_terms: Sequence[Column]) -> Column:
        """Build the result column from the aggregated terms."""
        return aggregated_terms[0]


@dataclass(frozen=True, eq=False)
class SlidingAggregate:
    """A sum or mean over the key's rows whose time falls within ``frame``, a pair of inclusive offsets.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key, so this takes
    the difference of two cumulative sums instead. Summing each magnitude band separately keeps that
    difference exact: values outside the frame introduce no rounding error.
    """

    value: Column
    frame: tuple[int, int]
    mean: bool
    fold = SUM
    spans_key = False

    def terms(self) -> list[Column]:
        """Return the columns to aggregate: a count, then the value's magnitude bands from largest to smallest."""
        value = self.value.cast("double")
        rounded = [
            lit(0.0),
            *(rint(value * (1 / unit)) * unit for unit in _BAND_UNITS),
            value,
        ]
        return [
            value.isNotNull().cast("long"),
            *(finer - coarser for coarser, finer in pairwise(rounded)),
        ]

    def result(self, aggregated_terms: Sequence[Column]) -> Column:
        """Build the result column from the aggregated terms; null if the frame has no non-null values."""
        count, *bands = aggregated_terms
        total = reduce(add, bands)
        return when(count > 0, total / count if self.mean else total)


WindowAggregate = RowAggregate | SlidingAggregate


def running_agg(value: Column, aggregator: Aggregator = SUM) -> WindowAggregate:
    """Aggregate ``value`` over the key's rows up to and including the current row."""
    return RowAggregate(value, aggregator, Window.currentRow)


def preceding_agg(value: Column, aggregator: Aggregator = SUM) -> WindowAggregate:
    """Aggregate ``value`` over the key's rows before the current row; null for the first row."""
    return RowAggregate(value, aggregator, -1)


def partition_agg(value: Column, aggregator: Aggregator = SUM) -> WindowAggregate:
    """Aggregate ``value`` over all rows of the key."""
    return RowAggregate(value, aggregator, Window.unboundedFollowing)


def sliding_sum(value: Column, frame: tuple[int, int]) -> WindowAggregate:
    """Sum ``value`` over a time frame around the current row, ties included."""
    return SlidingAggregate(value, frame, mean=False)


def sliding_mean(value: Column, frame: tuple[int, int]) -> WindowAggregate:
    """Average ``value`` over a time frame around the current row, ties included."""
    return SlidingAggregate(value, frame, mean=True)


def centred_frame(width: int) -> tuple[int, int]:
    """Return the inclusive offsets for the frame (t - width/2, t + width/2]."""
    return width // 2 - width + 1, width // 2


def trailing_frame(width: int) -> tuple[int, int]:
    """Return the inclusive offsets for the frame (t - width, t]."""
    return 1 - width, 0


def just_before(width: int) -> tuple[int, int]:
    """Return the inclusive offsets for the frame [t - width, t)."""
    return -width, -1


class _AggregateTerm(NamedTuple):
    name: str
    value: Column
    output: str
    total: WindowAggregate


@dataclass(frozen=True, eq=False)
class KeyedWindow:
    """Named aggregates over a window partitioned by ``keys``, or over the whole table if there are no keys.

    Rows are sorted ascending by ``order``, nulls first. Sliding aggregates use its first column as the time.
    ``ties`` lists tie-breaker columns; hot key detection reads them only when tied rows must be split across shards.
    """

    keys: Sequence[str]
    order: Sequence[str]
    totals: Mapping[str, WindowAggregate]
    ties: Sequence[str] = ()

    @cached_property
    def terms(self) -> list[_AggregateTerm]:
        """The terms to aggregate, across all output columns."""
        return [
            _AggregateTerm(f"_{output}_{i}", value, output, aggregate)
            for output, aggregate in self.totals.items()
            for i, value in enumerate(aggregate.terms())
        ]

    @cached_property
    def positions(self) -> dict[str, Column]:
        """A row's own sort position, and the positions at which it enters and leaves each sliding frame."""
        time, *other_cols = map(col, self.order)
        points = {_OWN_SHARD: (time, 0)}
        for start, end in sorted(
            {aggregate.frame for aggregate in self.totals.values() if aggregate.frame}
        ):
            first, last = _shard_range_columns((start, end))
            points |= {first: (time - end, -1), last: (time - start, 1)}
        return {
            name: position(self.keys, [ts, lit(edge), *other_cols])
            for name, (ts, edge) in points.items()
        }


def _shard_range_columns(frame: tuple[int, int]) -> tuple[str, str]:
    """Return the column names for the first and last shard that a row contributes to for this frame."""
    return f"_first_shard{frame}", f"_last_shard{frame}"


def add_window_aggregates(df: DataFrame, *windows: KeyedWindow) -> DataFrame:
    """Add each window's aggregate columns to ``df``. Fully tied rows have the same order in all windows.

    The key and order columns are scanned eagerly to detect hot keys, and the input is read again later,
    so an expensive or non-deterministic input should be staged first.
    """
    min_rows = (
        get_min_shard_rows(df.sparkSession)
        if all(window.keys for window in windows)
        else 1
    )
    all_bounds = find_shard_boundaries(
        df, [window.positions.values() for window in windows], min_rows
    )
    result = df.withColumn(_ROW_ID, monotonically_increasing_id())
    if any(bounds and bounds.has_oversized_tie for bounds in all_bounds):
        # The sort order is unchanged, but the boundaries now use the full sort key. Splitting duplicate rows
        # across shards requires a row id that is stable across reads.
        df = result = staged(result, "numbered-rows")
        windows = [
            replace(window, order=_get_sort_columns(window), ties=())
            for window in windows
        ]
        all_bounds = find_shard_boundaries(
            df, [window.positions.values() for window in windows], min_rows
        )

    for window, bounds in zip(windows, all_bounds):
        result = (
            _add_sharded_aggregates(result, df, window, bounds)
            if bounds
            else _add_unsharded_aggregates(result, window)
        )
    return result.drop(_ROW_ID)


def _get_sort_columns(window: KeyedWindow) -> list[str]:
    return list(dict.fromkeys((*window.order, *window.ties, _ROW_ID)))


def _add_unsharded_aggregates(df: DataFrame, window: KeyedWindow) -> DataFrame:
    partitioned = df.repartition(*window.keys) if window.keys else df
    aggregated = _aggregate_within_groups(
        partitioned, window, window.keys, is_own=lit(True)
    )
    return aggregated.select(
        *df.columns, *_build_result_columns(window, lambda term: col(term.name))
    )


def _add_sharded_aggregates(
    df: DataFrame, source: DataFrame, window: KeyedWindow, bounds: ShardBoundaries
) -> DataFrame:
    """Aggregate per shard, replicating each row to the shards where it enters or leaves a sliding frame."""
    positions = window.positions
    n_tasks = get_shuffle_partitions(df.sparkSession)
    # Most rows stay in shard 0, so skip array_distinct for them: it builds a hash set for every row.
    shards = array(*positions)
    target_shards = when(array_max(shards) > 0, array_distinct(shards)).otherwise(
        array(lit(0))
    )
    sharded = bounds.add_shards(df, positions).withColumn(
        _SHARD, explode(target_shards)
    )
    # Assign a key's shards to tasks round-robin. Hash partitioning would put several on the same task.
    task = (pmod(positions[_OWN_SHARD]["key"], lit(n_tasks)) + col(_SHARD)).cast("int")
    sharded = sharded.withColumns(
        {"_is_own": col(_SHARD) == col(_OWN_SHARD), "_task": task}
    ).drop(*positions)
    partitioned = sharded.repartitionById(n_tasks, "_task")
    aggregated = _aggregate_within_groups(
        partitioned, window, (*window.keys, _SHARD, "_task"), col("_is_own")
    )

    # One row per shard of a hot key, so the number of shard boundaries limits the size of this broadcast.
    hot_key_rows = bounds.add_shards(
        source.filter(bounds.divides(positions[_OWN_SHARD])), positions
    )
    cross_shard = broadcast(_compute_cross_shard_aggregates(hot_key_rows, window))

    def merge_partials(term: _AggregateTerm) -> Column:
        local = col(term.name)
        carried = col(f"{term.name}_carried")
        return (
            coalesce(carried, local)
            if term.total.spans_key
            else term.total.fold.merge(carried, local)
        )

    return null_safe_join(aggregated, cross_shard, (*window.keys, _SHARD)).select(
        *df.columns, *_build_result_columns(window, merge_partials)
    )


def _build_result_columns(
    window: KeyedWindow, get_term_value: Callable[[_AggregateTerm], Column]
) -> list[Column]:
    return [
        aggregate.result(
            [get_term_value(term) for term in window.terms if term.output == output]
        ).alias(output)
        for output, aggregate in window.totals.items()
    ]


def _aggregate_within_groups(
    df: DataFrame, window: KeyedWindow, group_cols: Sequence[str], is_own: Column
) -> DataFrame:
    """Aggregate every term per group. Replicated rows (``is_own`` is false) only affect sliding aggregates."""
    sort_cols = _get_sort_columns(window)
    time_window = Window.partitionBy(*group_cols).orderBy(sort_cols[0])
    row_window = Window.partitionBy(*group_cols).orderBy(*sort_cols)

    def aggregate_range_frame(term: _AggregateTerm) -> Column:
        start, end = term.total.frame
        sum_through_end, sum_before_start = (
            zeroifnull(
                F.sum(term.name).over(
                    time_window.rangeBetween(Window.unboundedPreceding, offset)
                )
            )
            for offset in (end, start - 1)
        )
        return sum_through_end - sum_before_start

    def aggregate_row_frame(term: _AggregateTerm) -> Column:
        frame = row_window.rowsBetween(Window.unboundedPreceding, term.total.last_row)
        return term.total.fold.aggregate(term.name).over(frame)

    # Sort before adding the many term columns to keep the sorted rows narrow.
    return (
        df.sortWithinPartitions(*group_cols, *sort_cols)
        .withColumns({term.name: term.value for term in window.terms})
        .withColumns(
            {
                term.name: aggregate_range_frame(term)
                for term in window.terms
                if term.total.frame
            }
        )
        .filter(is_own)
        .withColumns(
            {
                term.name: aggregate_row_frame(term)
                for term in window.terms
                if not term.total.frame
            }
        )
    )


def _compute_cross_shard_aggregates(df: DataFrame, window: KeyedWindow) -> DataFrame:
    """For each shard of a hot key, compute each term's contribution from rows outside that shard."""
    shard = col(_SHARD)
    shards = array(*window.positions)
    is_in_shard = array_contains(shards, shard)
    has_time = col(window.order[0]).isNotNull()

    def pre_aggregate(term: _AggregateTerm) -> Column:
        return term.total.fold.aggregate(
            when(has_time, term.value) if term.total.frame else term.value
        )

    def aggregate_per_shard(term: _AggregateTerm) -> Column:
        frame = term.total.frame
        contributes = (
            shard.between(*map(col, _shard_range_columns(frame))) & ~is_in_shard
            if frame
            else shard == col(_OWN_SHARD)
        )
        return term.total.fold.aggregate(when(contributes, col(term.name)))

    def combine_shards(term: _AggregateTerm) -> Column:
        if term.total.frame:
            return col(term.name)
        last_shard = Window.unboundedFollowing if term.total.spans_key else -1
        frame = (
            Window.partitionBy(*window.keys)
            .orderBy(_SHARD)
            .rowsBetween(Window.unboundedPreceding, last_shard)
        )
        return term.total.fold.aggregate(term.name).over(frame)

    return (
        df.groupBy(*window.keys, *window.positions)
        .agg(*(pre_aggregate(term).alias(term.name) for term in window.terms))
        .withColumn(_SHARD, explode(sequence(array_min(shards), array_max(shards))))
        .groupBy(*window.keys, _SHARD)
        .agg(*(aggregate_per_shard(term).alias(term.name) for term in window.terms))
        .select(
            *window.keys,
            _SHARD,
            *(
                combine_shards(term).alias(f"{term.name}_carried")
                for term in window.terms
            ),
        )
    )
