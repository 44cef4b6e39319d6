"""Queries that backtest the deployed model on historical bets and monitor its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stakewatch.analysis.alerts import get_flagged_bets
from stakewatch.analysis.backtest import (
    compute_calibration_table,
    sweep_thresholds,
    find_top_unconfirmed_bets,
)
from stakewatch.analysis.confirmations import summarize_alert_confirmations
from stakewatch.analysis.feature_stats import (
    compute_correlations,
    describe_features,
    estimate_percentiles,
)
from stakewatch.features.bets import filter_winning_bets
from stakewatch.features.matrix import (
    CANDIDATE_INPUTS,
    MODEL_INPUTS,
    build_candidate_features,
    build_model_features,
)
from stakewatch.models.metrics import (
    build_classification_report,
    compute_confusion_counts,
    compute_ranking_metrics,
)
from stakewatch.models.training_sets import (
    LABEL,
    POORLY_LABELLED_MONTHS,
    label_bets,
    get_labelled_winning_bets,
    period_name,
)
from stakewatch.queries.common import resolve_deployment
from stakewatch.sources.tables import InputTables

_BY_PERIOD = ["period_name"]


def _score_winning_bets(
    spark: SparkSession, data_dir: str, deployed: str | None
) -> DataFrame:
    tables = InputTables(spark, data_dir)
    deployment = resolve_deployment(tables, deployed)
    winning_bets = get_labelled_winning_bets(
        build_model_features(deployment.history.read()), tables.fraud_ids
    )
    return deployment.model().score(winning_bets.select("*", period_name()))


def deployed_model_confusion(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Compute the model's confusion matrix and accuracy per month."""
    return compute_confusion_counts(
        _score_winning_bets(spark, data_dir, deployed), ["year_month"]
    ).drop("n_rows")


def deployed_model_class_report(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Compute the model's precision, recall and F1 per class, before and after the validation cutoff."""
    return build_classification_report(
        compute_confusion_counts(
            _score_winning_bets(spark, data_dir, deployed), _BY_PERIOD
        ),
        _BY_PERIOD,
    )


def deployed_model_ranking(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Compute threshold-independent ranking metrics (ROC AUC and average precision) per period."""
    return compute_ranking_metrics(
        _score_winning_bets(spark, data_dir, deployed), _BY_PERIOD
    )


def deployed_model_calibration(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Compute the confirmed fraud rate in ten probability bins, reporting poorly labelled months separately."""
    period = when(
        col("year_month").isin(*POORLY_LABELLED_MONTHS), "excluded"
    ).otherwise(col("period_name"))
    return compute_calibration_table(
        _score_winning_bets(spark, data_dir, deployed).withColumn(
            "period_name", period
        ),
        "period_name",
    )


def alert_follow_up(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Compute the staff confirmation rate and confirmation delay of the model's alerts for each day of the history."""
    tables = InputTables(spark, data_dir)
    deployment = resolve_deployment(tables, deployed)
    return summarize_alert_confirmations(
        get_flagged_bets(
            build_model_features(deployment.history.read()), deployment.model()
        ),
        tables.confirmations,
    )


def alert_threshold_sweep(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Evaluate each pair of probability and profit thresholds to trade off alert volume against recall."""
    return sweep_thresholds(_score_winning_bets(spark, data_dir, deployed))


def hidden_fraud_candidates(
    spark: SparkSession, data_dir: str, deployed: str | None = None
) -> DataFrame:
    """Return the top 100 unconfirmed winning bets per month by fraud probability."""
    return find_top_unconfirmed_bets(_score_winning_bets(spark, data_dir, deployed))


def fraud_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model input statistics for confirmed fraud and other winning bets to find discriminative features."""
    tables = InputTables(spark, data_dir)
    winning_bets = label_bets(
        filter_winning_bets(build_model_features(tables.history)), tables.fraud_ids
    )
    feature_stats = describe_features(winning_bets, LABEL, MODEL_INPUTS)
    return feature_stats.select("feature", *feature_stats.drop("feature").columns)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the model inputs, candidate features and label to find redundant features."""
    tables = InputTables(spark, data_dir)
    winning_bets = label_bets(
        filter_winning_bets(build_candidate_features(tables.history)), tables.fraud_ids
    )
    return compute_correlations(winning_bets, (*MODEL_INPUTS, *CANDIDATE_INPUTS, LABEL))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model input percentiles before and after the cutoff to detect drift that requires retraining."""
    features = build_model_features(InputTables(spark, data_dir).history).filter(
        col("matched_date").isNotNull()
    )
    return estimate_percentiles(
        features.select("*", period_name()), "period_name", MODEL_INPUTS
    )
