"""Queries for training, tuning, validating and publishing the classifier."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stakewatch.analysis import alerts
from stakewatch.features.matrix import (
    CANDIDATE_INPUTS,
    MODEL_INPUTS,
    build_candidate_features,
    write_feature_tables,
)
from stakewatch.features.new_bets import build_new_bet_features
from stakewatch.models.classifier import Classifier, Settings
from stakewatch.models.experiments import (
    compare_feature_sets,
    evaluate_scored_sets,
    run_walk_forward,
)
from stakewatch.models.training_sets import LABEL, SetDesign, get_labelled_winning_bets
from stakewatch.models.tuning import PARAM_GRIDS, ParamGrid, cross_validate
from stakewatch.plans.daily import DailyJob, TableSource, explain_daily_scores
from stakewatch.plans.monthly import (
    IN_TEST,
    IN_TRAIN,
    MonthlyJob,
    fit_for_recall,
    split_for_testing,
    stage_winners,
    load_winning_bets,
)
from stakewatch.queries.common import (
    FIRST_NEW_DAY,
    LAST_NEW_DAY,
    resolve_deployment,
    materialize_batch,
)
from stakewatch.sources.scratch import new_scratch_path, staged
from stakewatch.sources.tables import InputTables

BACKTEST_MONTHS = ("2024-11", "2024-12", "2025-01", "2025-02")

_DESIGN = SetDesign()


def _prepare_winning_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return stage_winners(tables.history, tables.fraud_ids)


def _create_monthly_job(spark: SparkSession, output: str | None) -> MonthlyJob:
    return MonthlyJob(spark, output or new_scratch_path(spark, "monthly"))


def _fit_and_reload_model(
    job: MonthlyJob, winning_bets_df: DataFrame, settings: Settings
) -> Classifier:
    """Fit a model on the full training set, save it, and return the reloaded model."""
    job.fit_and_save(
        staged(_DESIGN.training_set(winning_bets_df), "training-set"), settings
    )
    return Classifier.load(job.spark, job.model_path)


def monthly_retrain_run(
    spark: SparkSession,
    data_dir: str,
    design: SetDesign = _DESIGN,
    grid: ParamGrid = PARAM_GRIDS["quick"],
    baseline_settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Run the full monthly job and return confusion matrix counts for the baseline and tuned models on each set."""
    return _create_monthly_job(spark, output).run(
        _prepare_winning_bets(spark, data_dir), design, grid, baseline_settings
    )


def baseline_model_train(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Train on 80% of the training set, score the full set, and report metrics per split."""
    split_df = split_for_testing(
        _DESIGN.training_set(_prepare_winning_bets(spark, data_dir))
    )
    scored_df = Classifier.fit(split_df.filter(IN_TRAIN), settings=settings).score(
        split_df
    )
    _create_monthly_job(spark, output).report_quality(scored_df, "split_name")
    return scored_df.select("id", LABEL, "split_name", "prob_1", "predicted_labels")


def model_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train a classifier and rank its features by importance."""
    split_df = split_for_testing(
        _DESIGN.training_set(_prepare_winning_bets(spark, data_dir))
    )
    return Classifier.fit(split_df.filter(IN_TRAIN), settings=settings).importances(
        spark
    )


def model_grid_search(
    spark: SparkSession,
    data_dir: str,
    grid: ParamGrid = PARAM_GRIDS["quick"],
    output: str | None = None,
) -> DataFrame:
    """Run a cross-validated grid search, then refit, save and evaluate the best model."""
    split_df = split_for_testing(
        _DESIGN.training_set(_prepare_winning_bets(spark, data_dir))
    )
    job = _create_monthly_job(spark, output)
    search_result = job.search(split_df.filter(IN_TRAIN), grid)
    tuned_model = job.fit_and_save(
        split_df.filter(IN_TRAIN), search_result.best.settings
    )
    job.report_quality(tuned_model.score(split_df), "split_name")
    return search_result.table(spark)


def later_period_validation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Train, save and reload a model, then evaluate it on the out-of-time validation set."""
    winning_bets_df = _prepare_winning_bets(spark, data_dir)
    job = _create_monthly_job(spark, output)
    scored_df = staged(
        _fit_and_reload_model(job, winning_bets_df, settings).score(
            _DESIGN.validation_set(winning_bets_df)
        ),
        "validation-scores",
    )
    job.report_quality(scored_df)
    return scored_df.select("id", "matched_date", LABEL, "prob_1", "predicted_labels")


def validation_cross_validate(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run five-fold cross-validation on the validation set to check how stable accuracy is on recent bets."""
    (trial,) = cross_validate(
        _DESIGN.validation_set(_prepare_winning_bets(spark, data_dir)), [settings]
    )
    return trial.table(spark)


def retrained_model_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    rule: alerts.AlertRule = alerts.ANALYST_RULE,
    output: str | None = None,
) -> DataFrame:
    """Retrain the model, score new bets above the rule's profit threshold, and report the flagged bets."""
    tables = InputTables(spark, data_dir)
    job = _create_monthly_job(spark, output)
    model = _fit_and_reload_model(
        job, stage_winners(tables.history, tables.fraud_ids), settings
    )
    scored_df = model.score(
        alerts.filter_by_min_profit(
            build_new_bet_features(tables.history, materialize_batch(tables)),
            rule.min_profit,
        )
    )
    is_flagged = rule.flags(model).alias("flagged")
    report_df = staged(
        alerts.select_report_columns(scored_df, *alerts.ANALYST_SCHEMA, is_flagged),
        "analyst-rows",
    )
    alerts.write_alert_report(
        report_df.filter("flagged").drop("flagged"), f"{job.output}/alerts"
    )
    return report_df


def retrained_model_challenge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    deployed: str | None = None,
) -> DataFrame:
    """Run a champion/challenger comparison of the deployed and retrained models on the same validation set."""
    winning_bets_df = _prepare_winning_bets(spark, data_dir)
    models = {
        "deployed": resolve_deployment(InputTables(spark, data_dir), deployed).model(),
        "retrained": Classifier.fit(
            _DESIGN.training_set(winning_bets_df), settings=settings
        ),
    }
    validation_df = _DESIGN.validation_set(winning_bets_df)
    metrics_df = evaluate_scored_sets(
        {name: model.score(validation_df) for name, model in models.items()}
    )
    return metrics_df.selectExpr(
        "name AS model_name",
        "n_rows",
        "n_fraud",
        "tp",
        "fp",
        "roc_area",
        "average_precision",
    )


def model_publish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Train a model and publish it as a table of tree nodes after verifying score parity on the validation set."""
    winning_bets_df = _prepare_winning_bets(spark, data_dir)
    classifier = Classifier.fit(
        _DESIGN.training_set(winning_bets_df), settings=settings
    )
    registry = resolve_deployment(InputTables(spark, data_dir), output).registry
    comparison_df = registry.publish(
        classifier, _DESIGN.validation_set(winning_bets_df)
    )
    return comparison_df.select("id", LABEL, "fitted_prob", "stored_prob")


def published_model_explanations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Publish a new model, append two days to the history, and return the third day's scores and SHAP values."""
    tables = InputTables(spark, data_dir)
    job = DailyJob(
        spark,
        TableSource(tables.path("raw_bets")),
        resolve_deployment(tables, output).locations,
    )
    model_publish(spark, data_dir, settings, job.locations.output)
    for day in (FIRST_NEW_DAY, FIRST_NEW_DAY + timedelta(days=1)):
        job.history.appended.write(job.prepare(day), day.isoformat())
    job.prepare(LAST_NEW_DAY)
    score_columns = (
        "prob_1",
        "flagged",
        "log_odds",
        "base_value",
        *(f"shap_{name}" for name in MODEL_INPUTS),
    )
    return explain_daily_scores(job.deployment, LAST_NEW_DAY).select(
        "id", "customer_id", "daily_profit", *score_columns
    )


def stored_features_retrain(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Write the daily feature tables, retrain on history features only, and score the training and validation sets."""
    tables = InputTables(spark, data_dir)
    job = _create_monthly_job(spark, output)
    write_feature_tables(
        tables.history, materialize_batch(tables), f"{job.output}/features"
    )
    training_df, validation_df = job.write_sets(
        load_winning_bets(f"{job.output}/features", tables.fraud_ids), _DESIGN
    )
    job.fit_and_save(training_df, settings)
    combined_df = training_df.withColumn("set_name", lit("training")).union(
        validation_df.select("*", lit("validation"))
    )
    scored_df = Classifier.load(spark, job.model_path).score(combined_df)
    job.report_quality(scored_df.filter("set_name = 'validation'"))
    bet_columns = (
        "id",
        "matched_date",
        "num_of_client_bets_before_bet",
        "price_ratio",
        "daily_profit",
    )
    return scored_df.select(
        "set_name", LABEL, *bet_columns, "prob_1", "predicted_labels"
    )


def recall_first_model(
    spark: SparkSession,
    data_dir: str,
    recall: float = 0.9,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Tune the threshold for the target holdout ``recall``, save the model, and score the test and validation sets."""
    winning_bets_df = _prepare_winning_bets(spark, data_dir)
    split_df = split_for_testing(_DESIGN.training_set(winning_bets_df))
    model = fit_for_recall(split_df, recall, settings)
    model.save(spark, _create_monthly_job(spark, output).model_path)
    validation_df = _DESIGN.validation_set(winning_bets_df).withColumn(
        "split_name", lit("validation")
    )
    return model.score(split_df.filter(IN_TEST).unionByName(validation_df)).select(
        col("split_name").alias("set_name"),
        "id",
        LABEL,
        "prob_1",
        lit(model.min_prob).alias("min_prob"),
        (col("prob_1") >= model.min_prob).alias("flagged"),
    )


def feature_set_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train one model per candidate feature set and evaluate each on the out-of-time validation set."""
    tables = InputTables(spark, data_dir)
    winning_bets_df = get_labelled_winning_bets(
        build_candidate_features(tables.history),
        tables.fraud_ids,
        (*MODEL_INPUTS, *CANDIDATE_INPUTS),
    )
    return compare_feature_sets(staged(winning_bets_df, "winners"), settings=settings)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = BACKTEST_MONTHS,
    settings: Settings = Settings(),
) -> DataFrame:
    """Backtest monthly retraining: for each month, fit on all earlier bets and evaluate on that month."""
    return run_walk_forward(
        _prepare_winning_bets(spark, data_dir), months, settings=settings
    )
