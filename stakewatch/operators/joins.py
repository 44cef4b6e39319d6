"""Joins between a large, possibly skewed table and a lookup table with at most one row per key.

Join keys use null-safe equality. This treats null as a regular key value, and it also gives the right
side its own exchange. Adaptive query execution (AQE) only splits a skewed partition when both sides come
directly from an exchange, which is not the case when the right side was just grouped by the same keys.
No join hints are used: Spark broadcasts the right side only when it finds it small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` with null-safe equality, keeping only the left key columns."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def flag_matched(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``lookup_df``."""
    keys_df = lookup_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return null_safe_join(df, keys_df, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def keep_matched(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``, which may contain duplicate keys.

    Avoids a semi join, because Spark would push it below any prefilter already applied to ``df``.
    """
    return null_safe_join(df, lookup_df.select(*keys).distinct(), keys, "inner")


def drop_matched(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``lookup_df``. Avoids an anti join; see ``keep_matched`` for why."""
    return (
        flag_matched(df, lookup_df, keys, "_is_listed")
        .filter("NOT _is_listed")
        .drop("_is_listed")
    )
