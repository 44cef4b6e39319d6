"""Setup helpers and constants shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from stakewatch.features.prepare import prepare_batch
from stakewatch.plans.deployment import Deployment, Locations
from stakewatch.sources.scratch import new_scratch_path, staged
from stakewatch.sources.tables import InputTables

# Date range after the stored history. When all raw bets are processed as one batch, its date is the last day.
FIRST_NEW_DAY = date(2025, 3, 16)
LAST_NEW_DAY = date(2025, 3, 18)

# Selection key columns, in output order.
SELECTION_COLUMNS = ("event_name", "market_id", "selection_name", "market_start_time")


def build_batch(tables: InputTables) -> DataFrame:
    """Enrich all raw bets with account and rate data and convert their amounts and timestamps."""
    return prepare_batch(tables.raw_bets, tables.accounts, tables.rates)


def materialize_batch(tables: InputTables) -> DataFrame:
    """Write the prepared batch to scratch storage so that jobs can reuse it without recomputing it."""
    return staged(build_batch(tables), "batch")


def resolve_deployment(tables: InputTables, deployment_dir: str | None) -> Deployment:
    """Return the deployment that writes to ``deployment_dir``, defaulting to a fresh one in a scratch directory."""
    return Deployment(
        tables.spark,
        Locations.of(tables, deployment_dir or new_scratch_path(tables.spark, "jobs")),
    )
