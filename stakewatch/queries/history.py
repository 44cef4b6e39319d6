"""Incremental loads and data quality checks for the bet history and its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from stakewatch.analysis import history_quality
from stakewatch.plans.upkeep import CurrentBets, SelectionTotals
from stakewatch.queries.common import LAST_NEW_DAY, SELECTION_COLUMNS, build_batch
from stakewatch.sources.keyed_tables import MERGE_ACTION
from stakewatch.sources.scratch import new_scratch_path
from stakewatch.sources.stores import BATCH_ID, BatchTable
from stakewatch.sources.tables import InputTables

_HISTORY = "history"
_BATCH = LAST_NEW_DAY.isoformat()


def history_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history, append the batch twice to demonstrate idempotency, and summarize the rows by day."""
    tables = InputTables(spark, data_dir)
    history_table = BatchTable(spark, output or new_scratch_path(spark, "history"))
    batch_df = build_batch(tables)
    history_table.write(tables.history, _HISTORY)
    history_table.write(batch_df, _BATCH)
    history_table.write(batch_df, _BATCH)
    return history_quality.summarize_loads(
        history_table.read(), (col(BATCH_ID) == _BATCH).alias("from_batch")
    )


def history_upsert_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the history and the batch, and return each bet's latest record with its merge action."""
    tables = InputTables(spark, data_dir)
    current_bets = CurrentBets(spark, output or new_scratch_path(spark, "current-bets"))
    current_bets.upsert(tables.history, _HISTORY)
    current_bets.upsert(build_batch(tables), _BATCH)
    bet_columns = (
        "id",
        "customer_id",
        "state",
        "virtual_profit",
        "pt",
        "last_update_time",
    )
    return current_bets.table.read_actions(_BATCH).select(*bet_columns, MERGE_ACTION)


def selection_totals_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store bet counts and stake totals per selection, then merge the batch twice to demonstrate idempotency."""
    tables = InputTables(spark, data_dir)
    totals = SelectionTotals(
        spark, output or new_scratch_path(spark, "selection-totals")
    )
    batch_df = build_batch(tables)
    totals.add(tables.history, _HISTORY)
    totals.add(batch_df, _BATCH)
    totals.add(batch_df, _BATCH)
    value_columns = ("total_selection_bets_num", "total_selection_stakes")
    return totals.table.read_actions(_BATCH).select(
        *SELECTION_COLUMNS, *value_columns, MERGE_ACTION
    )


def repeated_bet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate bets in the history and the resulting overcounted profit."""
    return history_quality.audit_duplicates(InputTables(spark, data_dir).history)


def history_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most recently updated rows as a data freshness check."""
    return history_quality.get_latest_updates(InputTables(spark, data_dir).history)


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type and null count by month to show when it became usable."""
    month = substring("last_update_time", 1, len("yyyy-MM")).alias("year_month")
    return history_quality.profile_columns(InputTables(spark, data_dir).history, month)
