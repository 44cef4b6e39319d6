"""Queries for maintaining confirmed fraud labels and sampling labelled data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stakewatch.analysis.confirmations import (
    compute_label_availability,
    compute_label_coverage,
    locate_ids,
)
from stakewatch.features.matrix import MODEL_INPUTS
from stakewatch.models.training_sets import (
    LABEL,
    SetDesign,
    downsample_negatives,
    labelled_ids,
)
from stakewatch.operators import sampling
from stakewatch.plans.monthly import MonthlyJob, stage_winners
from stakewatch.plans.upkeep import FraudLabels
from stakewatch.sources.fraud_list import load_fraud_list
from stakewatch.sources.scratch import new_scratch_path, staged
from stakewatch.sources.tables import InputTables


def _stage_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return staged(labelled_ids(tables.history, tables.fraud_ids), "labelled-ids")


def fraud_list_load(
    spark: SparkSession,
    data_dir: str,
    text_file: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each line of the manually maintained fraud list, read from ``text_file`` or the input table."""
    path = text_file or InputTables(spark, data_dir).path("fraud_id_lines")
    return load_fraud_list(spark, path, strict).select("line_no", "id", "verdict")


def fraud_list_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly confirmed fraud IDs into the stored labels and report which match a known bet."""
    tables = InputTables(spark, data_dir)
    labels = FraudLabels(spark, output or new_scratch_path(spark, "labels"))
    labels.add_ids(tables.fraud_ids, "stored")
    labels.add_lines(load_fraud_list(spark, tables.path("fraud_id_lines")), "lines")
    return locate_ids(labels.read(), tables.history, tables.raw_bets)


def monthly_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly confirmed fraud rate to decide which months to sample negatives from."""
    tables = InputTables(spark, data_dir)
    return compute_label_coverage(tables.history, tables.fraud_ids)


def label_maturity(
    spark: SparkSession, data_dir: str, last_run: date = date(2025, 4, 1)
) -> DataFrame:
    """Count each month's fraud labels available at each later retraining run.

    This shows when a month's labels are complete enough for training.
    """
    tables = InputTables(spark, data_dir)
    return compute_label_availability(tables.history, tables.confirmations, last_run)


def training_sets_build(
    spark: SparkSession,
    data_dir: str,
    design: SetDesign = SetDesign(),
    output: str | None = None,
) -> DataFrame:
    """Label winning bets, split by time, downsample negatives, and write the training and validation sets."""
    tables = InputTables(spark, data_dir)
    job = MonthlyJob(spark, output or new_scratch_path(spark, "monthly"))
    training_df, validation_df = job.write_sets(
        stage_winners(tables.history, tables.fraud_ids), design
    )
    columns = (LABEL, "id", "matched_date", "year_month", *MODEL_INPUTS)
    tagged_training_df = training_df.select(lit("training").alias("set_name"), *columns)
    return tagged_training_df.union(validation_df.select(lit("validation"), *columns))


def negative_downsample(
    spark: SparkSession, data_dir: str, per_fraud: int = 10, seed: int = 53
) -> DataFrame:
    """Keep all winning bets confirmed as fraud and deterministically sample exactly ``per_fraud`` negatives for each."""
    return downsample_negatives(
        _stage_labelled_ids(spark, data_dir), per_fraud, seed, ["id"]
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split winning bets 80/20 by ID so that duplicates of a bet cannot leak across splits."""
    return sampling.assign_holdout_split(_stage_labelled_ids(spark, data_dir), ["id"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign winning bets to five folds, stratified by label."""
    return sampling.assign_stratified_folds(
        _stage_labelled_ids(spark, data_dir), LABEL, ["id"]
    )
