"""Queries that score and explain new bets with the deployed model and build the trader reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stakewatch.analysis import alerts, explanations
from stakewatch.features.bets import clean_bets
from stakewatch.features.matrix import (
    MODEL_INPUTS,
    build_model_features,
    union_with_batch,
)
from stakewatch.features.new_bets import build_new_bet_features
from stakewatch.models.trees import TreeModel
from stakewatch.operators.joins import drop_matched
from stakewatch.plans.daily import DailyJob, ResponseSource, TableSource
from stakewatch.queries.common import (
    FIRST_NEW_DAY,
    LAST_NEW_DAY,
    resolve_deployment,
    materialize_batch,
)
from stakewatch.sources.scratch import new_scratch_path
from stakewatch.sources.tables import InputTables


def _load_new_bets_and_model(
    spark: SparkSession, data_dir: str, deployed: str | None
) -> tuple[DataFrame, TreeModel]:
    tables = InputTables(spark, data_dir)
    return (
        build_new_bet_features(tables.history, materialize_batch(tables)),
        resolve_deployment(tables, deployed).model(),
    )


def daily_fraud_run(
    spark: SparkSession,
    data_dir: str,
    day: date = FIRST_NEW_DAY,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job end to end: ingest the day's API responses, write the alert report and update the history."""
    tables = InputTables(spark, data_dir)
    return DailyJob(
        spark,
        ResponseSource(tables.path("api_responses")),
        resolve_deployment(tables, output).locations,
    ).run(day)


def daily_extended_report(
    spark: SparkSession,
    data_dir: str,
    day: date = FIRST_NEW_DAY,
    rule: alerts.AlertRule = alerts.ANALYST_RULE,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job and return the analyst report, which has five extra features and a higher profit threshold."""
    tables = InputTables(spark, data_dir)
    source = ResponseSource(tables.path("api_responses"))
    locations = resolve_deployment(tables, output).locations
    job = DailyJob(spark, source, locations, analyst_rule=rule)
    job.run(day)
    return job.analyst_report(day)


def daily_catch_up_restart(
    spark: SparkSession,
    data_dir: str,
    write_features: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Simulate a three-day backfill that is interrupted after the second day's report and then resumed."""
    tables = InputTables(spark, data_dir)
    source = TableSource(tables.path("raw_bets"))
    locations = resolve_deployment(tables, output).locations

    interrupted_job = DailyJob(spark, source, locations, write_features=write_features)
    interrupted_job.run(FIRST_NEW_DAY)
    interrupted_job.report(FIRST_NEW_DAY + timedelta(days=1))

    resumed_job = DailyJob(spark, source, locations, write_features=write_features)
    resumed_job.catch_up(FIRST_NEW_DAY, LAST_NEW_DAY)
    return resumed_job.reports().select(
        "batch_date", "id", "customer_id", "prob_1", "daily_profit"
    )


def new_bet_scoring(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Predict the fraud probability of each new bet."""
    new_bets, model = _load_new_bets_and_model(spark, data_dir, deployed)
    score_columns = ("log_odds", "prob_0", "prob_1", "predicted_labels")
    return model.score(new_bets).select(
        "id", "customer_id", "state", "daily_profit", *score_columns
    )


def daily_alert_report(
    spark: SparkSession,
    data_dir: str,
    rule: alerts.AlertRule = alerts.TRADER_RULE,
    output: str | None = None,
    deployed: str | None = None,
) -> DataFrame:
    """Write the sorted trader CSV report of likely fraud with a material profit, overwriting the previous report."""
    output_dir = output or new_scratch_path(spark, "daily")
    flagged_bets = alerts.find_alerts(
        *_load_new_bets_and_model(spark, data_dir, deployed), rule
    )
    return alerts.write_alert_report(flagged_bets, f"{output_dir}/alert_report")


def flagged_account_summary(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Aggregate the alerts to one row per account."""
    return alerts.summarize_accounts(
        alerts.find_alerts(*_load_new_bets_and_model(spark, data_dir, deployed))
    )


def high_profit_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical bets whose account profit is at least 300 over a centred 24-hour window. Uses no model."""
    return alerts.screen_by_profit(clean_bets(InputTables(spark, data_dir).history))


def new_bet_attributions(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Return the SHAP value of every model input for each new bet."""
    new_bets, model = _load_new_bets_and_model(spark, data_dir, deployed)
    attributions = model.explain(model.score(new_bets), MODEL_INPUTS)
    return attributions.select(
        "id",
        "customer_id",
        "log_odds",
        "base_value",
        *(f"shap_{name}" for name in MODEL_INPUTS),
    )


def attribution_summary(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Rank the model inputs by SHAP feature importance on the new bets."""
    new_bets, model = _load_new_bets_and_model(spark, data_dir, deployed)
    return explanations.rank_feature_importance(
        model.explain(new_bets, MODEL_INPUTS), MODEL_INPUTS
    )


def attribution_by_value(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Aggregate each model input's attributions on the new bets by feature value bin."""
    new_bets, model = _load_new_bets_and_model(spark, data_dir, deployed)
    return explanations.compute_attribution_by_bin(
        model.explain(new_bets, MODEL_INPUTS), MODEL_INPUTS
    )


def alert_reasons(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Return the three model inputs that increased each alert's score the most, for trader review."""
    new_bets, model = _load_new_bets_and_model(spark, data_dir, deployed)
    attributions = model.explain(alerts.get_flagged_bets(new_bets, model), MODEL_INPUTS)
    reasons = explanations.get_top_reasons(attributions, MODEL_INPUTS)
    return reasons.select(
        "id", "customer_id", "prob_1", "reason_rank", "feature", "value", "attribution"
    )


def earlier_bet_rescore(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Rescore historical bets with features updated by the batch and mark each alert as kept, raised or withdrawn."""
    tables = InputTables(spark, data_dir)
    batch = materialize_batch(tables)
    old_features = build_model_features(tables.history)
    new_features = build_model_features(union_with_batch(tables.history, batch))
    return drop_matched(
        alerts.diff_alerts(
            old_features, new_features, resolve_deployment(tables, deployed).model()
        ),
        batch,
        ["id"],
    )
