"""Compare models across feature sets and training periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stakewatch.features.matrix import CANDIDATE_INPUTS, MODEL_INPUTS
from stakewatch.models.classifier import Classifier, Settings
from stakewatch.models.metrics import compute_confusion_counts, compute_ranking_metrics
from stakewatch.models.training_sets import LABEL, SetDesign
from stakewatch.session import run_concurrently
from stakewatch.sources.scratch import staged
from stakewatch.sources.tables import create_small_dataframe


def _inputs_without(*excluded: str) -> tuple[str, ...]:
    return tuple(name for name in MODEL_INPUTS if name not in excluded)


FEATURE_SETS = {
    "current": MODEL_INPUTS,
    "no_liquidity": _inputs_without("back_liquidity", "lay_liquidity"),
    "no_windows": _inputs_without("daily_profit", "daily_stakes", "price_ratio"),
    "extended": (*MODEL_INPUTS, *CANDIDATE_INPUTS),
}


class Experiment(NamedTuple):
    """The training set, test set and features for one model."""

    train: DataFrame
    test: DataFrame
    features: Sequence[str] = MODEL_INPUTS


def evaluate_scored_sets(scored_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute confusion counts and ranking metrics for each named, non-empty set of scored rows."""
    columns = (LABEL, "prob_1", "predicted_labels")
    named_dfs = (
        df.select(lit(name).alias("name"), *columns) for name, df in scored_sets.items()
    )
    scores = staged(reduce(DataFrame.unionByName, named_dfs), "compared-scores")
    return compute_confusion_counts(scores, ["name"]).join(
        compute_ranking_metrics(scores, ["name"]), "name"
    )


def run_experiments(
    spark: SparkSession, experiments: Mapping[str, Experiment], settings: Settings
) -> DataFrame:
    """Run each experiment and return its name, n_features, n_train and test-set n_rows, n_fraud, tp, fp and roc_area."""
    fit = partial(Classifier.fit, settings=settings, n_fits=len(experiments))
    fit_tasks = (
        partial(fit, train_df, features)
        for train_df, _, features in experiments.values()
    )
    models = dict(zip(experiments, run_concurrently(spark, *fit_tasks)))
    metrics = evaluate_scored_sets(
        {name: model.score(experiments[name].test) for name, model in models.items()}
    )
    sizes = [
        (name, len(features), train_df.count())
        for name, (train_df, _, features) in experiments.items()
    ]
    count_cols = ["n_rows", "n_fraud", "tp", "fp"]
    results = create_small_dataframe(
        spark, sizes, "name string, n_features int, n_train long"
    ).join(metrics, "name", "left")
    return results.fillna(0, count_cols).select(
        "name", "n_features", "n_train", *count_cols, "roc_area"
    )


def compare_feature_sets(
    winners: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    sampling: SetDesign = SetDesign(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit one model per feature set on the same training set, and evaluate each on the validation set."""
    train_df = staged(sampling.training_set(winners), "training-set")
    validation_df = staged(sampling.validation_set(winners), "validation-set")
    experiments = {
        name: Experiment(train_df, validation_df, features)
        for name, features in feature_sets.items()
    }
    results = run_experiments(winners.sparkSession, experiments, settings)
    return results.withColumnsRenamed({"name": "feature_set", "n_rows": "n_validation"})


def run_walk_forward(
    winners: DataFrame,
    months: Sequence[str],
    sampling: SetDesign = SetDesign(),
    settings: Settings = Settings(),
) -> DataFrame:
    """For each ``yyyy-MM`` month, train on a sample of earlier data and evaluate on all of that month's winners."""
    experiments = {
        month: Experiment(
            train=replace(
                sampling, cutoff=date.fromisoformat(f"{month}-01")
            ).training_set(winners),
            test=winners.filter(col("year_month") == month),
        )
        for month in months
    }
    results = run_experiments(winners.sparkSession, experiments, settings)
    return results.withColumnRenamed("name", "year_month").drop("n_features")
