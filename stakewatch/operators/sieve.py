"""Prefilter a large table before joining it with a batch that may be too large to broadcast.

The batch's keys are hashed into a fixed number of buckets, each storing the min and max of one value,
such as an id or a timestamp. This summary is bounded regardless of batch size, so it is safe to broadcast.
With few keys most buckets are empty; with many, the min/max ranges still prune much older rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from stakewatch.operators.joins import flag_matched, null_safe_join
from stakewatch.sources.scratch import staged

# Each bucket stores three numbers, so a full summary takes about 100 MB.
N_BUCKETS = 1 << 21


def add_lookup_bounds(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Add the struct ``output_col``, whose ``lowest`` and ``highest`` bound the key's values in ``lookup_df``.

    Hash collisions may widen the range. If the struct is null, the key is definitely not in ``lookup_df``.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"the key {', '.join(keys)} needs the same types on both sides, or it would hash differently"
        )
    bucket = pmod(xxhash64(*keys), lit(n_buckets))
    bounds = struct(F.min(value).alias("lowest"), F.max(value).alias("highest"))
    summary_df = lookup_df.groupBy(bucket.alias("_bucket")).agg(
        bounds.alias(output_col)
    )
    return df.join(broadcast(summary_df), bucket == col("_bucket"), "left").drop(
        "_bucket"
    )


def prefilter_by_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    along: str,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Return all rows whose key exists in ``lookup_df``, plus possible false positives, without shuffling ``df``.

    ``along`` is a numeric key column, ideally one that increases over time.
    """
    return (
        _flag_candidate_matches(df, lookup_df, keys, along, n_buckets)
        .filter("_possible")
        .drop("_possible")
    )


def flag_matched_without_shuffle(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    along: str,
    flag_col: str,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Like ``flag_matched``, but for rows that are too wide to shuffle just to add a flag.

    Up to ``n_buckets`` distinct lookup keys are broadcast directly. Above that, ``df`` is prefiltered and only
    the candidate matches are shuffled; they are joined once and materialised.
    """
    keys_df = staged(lookup_df.select(*keys).distinct(), "listed-keys")
    if keys_df.count() <= n_buckets:
        joined_df = null_safe_join(
            df, broadcast(keys_df.withColumn(flag_col, lit(True))), keys
        )
        return joined_df.withColumn(flag_col, col(flag_col).isNotNull())
    flagged_df = _flag_candidate_matches(df, keys_df, keys, along, n_buckets)
    candidates_df = staged(
        flag_matched(
            flagged_df.filter("_possible").drop("_possible"), keys_df, keys, flag_col
        ),
        "possible-rows",
    )
    return (
        flagged_df.filter("NOT _possible")
        .withColumnRenamed("_possible", flag_col)
        .unionByName(candidates_df)
    )


def _flag_candidate_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], along: str, n_buckets: int
) -> DataFrame:
    value = col(along)
    with_bounds_df = add_lookup_bounds(df, lookup_df, keys, value, "_listed", n_buckets)
    in_range = value.isNull() | value.between(
        col("_listed.lowest"), col("_listed.highest")
    ).eqNullSafe(True)
    return with_bounds_df.withColumn(
        "_possible", col("_listed").isNotNull() & in_range
    ).drop("_listed")
