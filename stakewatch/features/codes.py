"""Ordinal encoding of names and accounts: each code is the value's 0-based rank among the distinct values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when, xxhash64

from stakewatch.features.timelines import (
    ACCOUNT_TIMELINE,
    SELECTION_TIMELINE,
    FeatureGroup,
    Timeline,
)
from stakewatch.operators.joins import null_safe_join
from stakewatch.operators.ranking import add_row_index
from stakewatch.operators.windows import MAX, partition_agg
from stakewatch.sources.scratch import staged

# Maps each categorical column to its encoded output column.
CODE_COLUMNS = {
    "selection_name": "selection_encoded",
    "event_name": "event_name_encoded",
    "customer_id": "customerid_encoded",
}
MISSING_CODE = -1.0

# Marker column: true for the synthetic rows from :func:`code_carriers`, null for bets.
IS_CARRIER = "is_carrier"


def add_category_codes(
    df: DataFrame, bets: DataFrame, code_cols: Mapping[str, str] = CODE_COLUMNS
) -> DataFrame:
    """Ordinal-encode the columns of ``df`` using the distinct values in ``bets``. ``df`` should have few columns."""
    categories = _get_distinct_keys(bets, [[name] for name in code_cols]).dropna(
        how="all", subset=list(code_cols)
    )
    encodings = staged(
        add_row_index(
            staged(categories, "category-values"), ["key_no"], list(code_cols), "code"
        ),
        "code-book",
    )
    for key_no, (column, code_col) in enumerate(code_cols.items()):
        lookup = encodings.filter(col("key_no") == key_no).select(
            column, col("code").cast("double").alias(code_col)
        )
        df = null_safe_join(df, lookup, [column])
    return df.fillna(MISSING_CODE, subset=list(code_cols.values()))


def code_carriers(bets: DataFrame) -> DataFrame:
    """Build one synthetic carrier row per account and per selection, holding its category codes.

    Joining full bet rows to three lookup tables would add three shuffles. Carrier rows share the two existing
    window shuffles instead, where :func:`carried_codes` propagates their codes to bets in the same window partition.
    """
    keys = staged(
        _get_distinct_keys(bets, [ACCOUNT_TIMELINE.keys, SELECTION_TIMELINE.keys]),
        "timeline-keys",
    )
    # On the other timeline a carrier has only missing codes and affects no aggregate, so any partition key is safe.
    is_account = col("key_no") == 0
    key_hash = xxhash64(*keys.columns)
    salted_keys = {
        "customer_id": when(is_account, col("customer_id")).otherwise(key_hash),
        "market_id": when(is_account, key_hash).otherwise(col("market_id")),
    }
    carriers = add_category_codes(keys, keys).withColumns(
        {**salted_keys, IS_CARRIER: lit(True)}
    )
    return staged(carriers.drop("key_no"), "code-carriers")


def carried_codes(timeline: Timeline) -> FeatureGroup:
    """Define the category codes for a timeline's partition key, propagated from its carrier row."""
    code_cols = [
        code_col for column, code_col in CODE_COLUMNS.items() if column in timeline.keys
    ]
    aggregates = {f"{name}_of_key": partition_agg(col(name), MAX) for name in code_cols}
    return FeatureGroup(
        timeline, aggregates, {name: col(f"{name}_of_key") for name in code_cols}
    )


def _get_distinct_keys(bets: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Return the distinct values of several keys in one pass. Columns outside a row's key (``key_no``) are null."""
    columns = [name for key in keys for name in key]
    key_structs = [
        struct(
            lit(i).alias("key_no"),
            *(when(lit(name in key), col(name)).alias(name) for name in columns),
        )
        for i, key in enumerate(keys)
    ]
    return bets.select(inline(array(*key_structs))).distinct()
