"""Bet ingestion and data quality checks on the source feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from stakewatch.analysis import feed_quality
from stakewatch.plans.backfill import Backfill
from stakewatch.queries.common import FIRST_NEW_DAY, LAST_NEW_DAY, build_batch
from stakewatch.schemas import SETTLED_STATES
from stakewatch.sources.responses import land_responses
from stakewatch.sources.scratch import new_scratch_path
from stakewatch.sources.slices import Slices, extract_bets
from stakewatch.sources.stores import BatchTable
from stakewatch.sources.tables import InputTables, write_table


def daily_bet_extract(
    spark: SparkSession,
    data_dir: str,
    day: date = FIRST_NEW_DAY,
    states: Sequence[int] = SETTLED_STATES,
    customer_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Land one day's bets in six four-hour slices, overwriting any previous load for that day."""
    bets_df = extract_bets(
        InputTables(spark, data_dir).raw_bets, Slices.of_day(day), states, customer_id
    )
    landed_df = BatchTable(spark, output or new_scratch_path(spark, "landing")).write(
        bets_df, day.isoformat()
    )
    bet_columns = (
        "id",
        "customer_id",
        "state",
        "matched_date",
        "last_update_time",
        "virtual_size",
        "virtual_profit",
    )
    return landed_df.select(col("slice_no").cast("int"), "slice_from", *bet_columns)


def backfill_chunk_landing(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_NEW_DAY,
    output: str | None = None,
) -> DataFrame:
    """Backfill settled bets through ``last_day`` and return counts per slice.

    The first run loads only the newest chunk; the second resumes with the rest.
    """
    slices = Slices(Slices.of_day(last_day).end_ms)
    backfill = Backfill(
        InputTables(spark, data_dir).raw_bets,
        slices,
        output or new_scratch_path(spark, "backfill"),
    )
    backfill.run(max_chunks=1)
    backfill.run()
    return (
        backfill.read()
        .groupBy("slice_no", "chunk_no")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id").alias("n_ids"),
            F.min("last_update_time").alias("first_update"),
            F.max("last_update_time").alias("last_update"),
        )
    )


def response_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse API responses into typed bets, land them, and quarantine invalid responses."""
    output_dir = output or new_scratch_path(spark, "landing")
    return land_responses(
        InputTables(spark, data_dir).responses, f"{output_dir}/responses"
    ).bets


def daily_batch_prepare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the raw bets, convert them to the history schema, and overwrite the previous batch."""
    output_dir = output or new_scratch_path(spark, "daily")
    return write_table(build_batch(InputTables(spark, data_dir)), f"{output_dir}/batch")


def response_slice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize received and rejected responses per requested slice to identify slices to refetch."""
    return feed_quality.audit_slices(InputTables(spark, data_dir).responses)


def response_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in API responses to detect schema drift before it breaks the load."""
    return feed_quality.profile_json_fields(InputTables(spark, data_dir).responses)


def raw_bet_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the raw bets, quarantine invalid rows, and return each row's verdict."""
    output_dir = output or new_scratch_path(spark, "validation")
    bets_df = InputTables(spark, data_dir).raw_bets
    validated_df = feed_quality.quarantine_invalid_bets(
        bets_df, f"{output_dir}/ok", f"{output_dir}/quarantine"
    )
    return validated_df.select("id", "state", "last_update_time", "verdict")


def enrichment_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with missing or duplicate account records, or an unknown currency."""
    tables = InputTables(spark, data_dir)
    return feed_quality.find_enrichment_gaps(
        tables.raw_bets, tables.accounts, tables.rates
    )
