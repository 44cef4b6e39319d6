"""Row indices, ranks and medians, computed without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stakewatch.functions.ratios import integer_divide
from stakewatch.operators.windows import (
    KeyedWindow,
    add_window_aggregates,
    partition_agg,
    running_agg,
)
from stakewatch.sources.scratch import staged


def add_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index per key, ascending by ``order_by``. Tied rows get consecutive indices."""
    numbered_df = add_window_aggregates(
        df, KeyedWindow(keys, order_by, {output_col: running_agg(lit(1))})
    )
    return numbered_df.withColumn(output_col, col(output_col) - 1)


def add_rank(df: DataFrame, order_by: Sequence[Column], output_col: str) -> DataFrame:
    """Add a one-based global rank, ascending by ``order_by``. As in SQL RANK, ties share a rank and leave a gap."""
    sort_keys = {f"_rank_{i}": value for i, value in enumerate(order_by)}
    global_window = KeyedWindow((), list(sort_keys), {"_place": running_agg(lit(1))})
    tie_window = KeyedWindow(
        list(sort_keys), list(sort_keys), {"_tied_place": running_agg(lit(1))}
    )
    numbered_df = add_window_aggregates(
        staged(df.withColumns(sort_keys), "unranked"), tie_window, global_window
    )
    return numbered_df.select(
        *df.columns, (col("_place") - col("_tied_place") + 1).alias(output_col)
    )


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per key with the exact median of its non-null values, computed from value counts."""
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("tied"))
    )
    value_count = col("tied")
    cumulative_count = col("so_far")
    n_values = col("n_values")
    window = KeyedWindow(
        keys,
        [value_col],
        {"so_far": running_agg(value_count), "n_values": partition_agg(value_count)},
    )

    def get_value_at(position: Column) -> Column:
        return F.max(
            when(
                position.between(cumulative_count - value_count + 1, cumulative_count),
                col(value_col),
            )
        )

    lower = get_value_at(integer_divide(n_values + 1, 2))
    upper = get_value_at(integer_divide(n_values + 2, 2))
    return (
        add_window_aggregates(staged(counts_df, "value-counts"), window)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias(output_col))
    )
