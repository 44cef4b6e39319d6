"""A salted many-to-many join for keys that may be skewed on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stakewatch.operators.joins import null_safe_join
from stakewatch.session import get_shuffle_partitions

_MAX_BLOCKS = 10_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 1_000
) -> DataFrame:
    """Inner join on ``keys``, salting each hot key into blocks that are spread across tasks.

    Adaptive query execution detects skew from a join's input size, so it misses a key whose few
    megabytes of input produce billions of output rows. Both sides are scanned twice.
    """
    keys_df = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    is_left = col("is_left")
    n_left, n_right = (
        least(ceil(count_if(side) / block_rows), lit(_MAX_BLOCKS))
        for side in (is_left, ~is_left)
    )
    block_counts_df = (
        keys_df.groupBy(*keys)
        .agg(n_left.alias("_left"), n_right.alias("_right"))
        .filter("_left > 0 AND _right > 0")
    )
    salted_keys = [*keys, "_left", "_right"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted_df = null_safe_join(df, block_counts_df, keys, "inner").withColumn(
            salt_col, pmod(xxhash64(*df.columns), salt_col)
        )
        replicated_df = salted_df.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )
        # An explicit partition count stops Spark from coalescing the partitions because their input looks small.
        return replicated_df.repartition(
            get_shuffle_partitions(df.sparkSession), *salted_keys
        )

    return (
        add_salt(left, "_left", "_right")
        .join(add_salt(right, "_right", "_left"), salted_keys)
        .drop("_left", "_right")
    )
