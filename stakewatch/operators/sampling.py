"""Exact-size samples, splits and folds that are determined by the data and a seed, regardless of partitioning.

Each row gets a sample key, the hash of its key columns. Each kind of sampling salts the hash
differently, so that they are independent of one another even with the same seed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from stakewatch.operators.ranking import add_row_index

_SAMPLE_KEY = "_ticket"
_BUCKET = "_bucket"
_ROW_INDEX = "_place"

# Sample keys are counted in 2**12 buckets, based on their leading bits.
_BUCKET_BITS = 12


def _ticket(salt: str, seed: int, key_cols: Sequence[str]) -> Column:
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def _flag_lowest_sample_keys(
    df: DataFrame,
    sample_key: Column,
    key_cols: Sequence[str],
    get_sample_size: Callable[[int], int],
    flag_col: str,
) -> DataFrame:
    """Flag the ``get_sample_size(row count)`` rows with the lowest sample keys. Only the boundary bucket is sorted."""
    bucket = col(_BUCKET)
    bucketed_df = df.withColumn(_SAMPLE_KEY, sample_key).withColumn(
        _BUCKET, shiftright(_SAMPLE_KEY, 64 - _BUCKET_BITS)
    )
    bucket_sizes = sorted(bucketed_df.groupBy(_BUCKET).count().collect())
    n_remaining = get_sample_size(sum(size for _, size in bucket_sizes))
    for bucket_id, size in bucket_sizes:
        if n_remaining < size:
            non_boundary_df = bucketed_df.filter(bucket != bucket_id).withColumn(
                flag_col, bucket < bucket_id
            )
            boundary_df = add_row_index(
                bucketed_df.filter(bucket == bucket_id),
                [_BUCKET],
                [_SAMPLE_KEY, *key_cols],
                _ROW_INDEX,
            )
            boundary_df = boundary_df.withColumn(
                flag_col, col(_ROW_INDEX) < n_remaining
            ).drop(_ROW_INDEX)
            return non_boundary_df.unionByName(boundary_df).drop(_SAMPLE_KEY, _BUCKET)
        n_remaining -= size
    return df.withColumn(flag_col, lit(True))


def sample_exact(
    df: DataFrame, n: int, seed: int, key_cols: Sequence[str]
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer."""
    flagged_df = _flag_lowest_sample_keys(
        df, _ticket("sample", seed, key_cols), key_cols, lambda _: n, "_drawn"
    )
    return flagged_df.filter("_drawn").drop("_drawn")


def assign_holdout_split(
    df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split_name``: 'test' for exactly ``ceil(test_fraction * n)`` rows, 'train' for the rest."""
    fraction = Fraction(str(test_fraction))
    sample_key = _ticket("holdout", seed, key_cols)
    flagged_df = _flag_lowest_sample_keys(
        df,
        sample_key,
        key_cols,
        lambda n_rows: math.ceil(fraction * n_rows),
        "split_name",
    )
    return flagged_df.withColumn(
        "split_name", when(col("split_name"), "test").otherwise("train")
    )


def assign_stratified_folds(
    df: DataFrame, label_col: str, key_cols: Sequence[str], n_folds: int = 5
) -> DataFrame:
    """Add ``fold_no``, assigning each class round-robin in hash order so its fold sizes differ by at most 1."""
    indexed_df = add_row_index(
        df.withColumn(_SAMPLE_KEY, _ticket("folds", 0, key_cols)),
        [label_col],
        [_SAMPLE_KEY, *key_cols],
        _ROW_INDEX,
    )
    return indexed_df.withColumn(
        "fold_no", (col(_ROW_INDEX) % n_folds).cast("int")
    ).drop(_SAMPLE_KEY, _ROW_INDEX)
