"""Data quality checks for the bet history: load reconciliation, null counts and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from stakewatch.functions.aggregates import sum_or_zero
from stakewatch.operators.joins import keep_matched, null_safe_join
from stakewatch.sources.scratch import staged


def get_latest_updates(history: DataFrame, n_rows: int = 1_000) -> DataFrame:
    """Return the most recently updated rows, numbered from 1. Only each partition's top ``n_rows`` are shuffled."""
    updates = history.select(
        "id", "customer_id", "state", "last_update_time", "virtual_profit"
    )
    order = [
        desc("last_update_time"),
        *map(asc_nulls_last, ("id", "state", "customer_id", "virtual_profit")),
    ]
    return (
        updates.orderBy(*order)
        .limit(n_rows)
        .select(row_number().over(Window.orderBy(*order)).alias("row_no"), "*")
    )


def summarize_loads(history: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate row counts, bet counts and profit by update day, to reconcile a load with its source."""
    update_day = (
        substring("last_update_time", 1, len("yyyy-MM-dd"))
        .try_cast("date")
        .alias("update_day")
    )
    channel = col("bet_channel") if "bet_channel" in history.columns else lit(None)
    return history.groupBy(update_day, *group_cols).agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        count(channel).alias("n_with_channel"),
        sum_or_zero("virtual_profit").alias("total_profit"),
    )


def profile_columns(df: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the data type, non-null count and null count of each column, per group."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(column_type).alias("column_type"),
            count(f"`{name}`").alias("n_filled"),
        )
        for name, column_type in df.dtypes
    ]
    counts = df.groupBy(*group_cols).agg(
        count("*").alias("_n_rows"), array(*column_stats).alias("_columns")
    )
    profile = counts.select("*", inline("_columns")).withColumn(
        "n_null", col("_n_rows") - col("n_filled")
    )
    return profile.drop("_n_rows", "_columns")


def audit_duplicates(history: DataFrame) -> DataFrame:
    """Report duplicate bets in the history and the profit overcounted as a result.

    A bet is classified as 'resettled' if it has multiple update times, 'copy' if its rows are identical,
    and 'conflict' otherwise. Its current row is the latest one, with ties broken by highest profit.
    """
    duplicate_ids = history.groupBy("id").count().filter("count > 1")
    version = struct("last_update_time", "virtual_profit").alias("version")
    distinct_rows = (
        keep_matched(history, duplicate_ids, ["id"])
        .groupBy(*history.columns)
        .agg(count("*").alias("n_copies"))
    )
    versions = distinct_rows.groupBy("id", version).agg(
        F.sum("n_copies").alias("n"), count("*").alias("n_forms")
    )
    versions = staged(versions, "bet-versions")
    current_versions = versions.groupBy("id").agg(F.max("version").alias("current"))

    n_versions = count_distinct("version.last_update_time")
    duplicate_type = (
        when(n_versions > 1, "resettled")
        .when(F.sum("n_forms") == 1, "copy")
        .otherwise("conflict")
    )
    n_excess = col("n") - (col("version") == col("current")).cast("int")
    return (
        null_safe_join(versions, current_versions, ["id"])
        .groupBy("id")
        .agg(
            F.sum("n").alias("n_rows"),
            n_versions.alias("n_versions"),
            duplicate_type.alias("repeat_kind"),
            F.max("current.virtual_profit").alias("current_profit"),
            sum_or_zero(n_excess * col("version.virtual_profit")).alias(
                "excess_profit"
            ),
        )
    )
