"""Tests for classifier training, persistence, tuning and evaluation on synthetic data with a known fraud rule."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date
from unittest import mock

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit

from stakewatch.analysis.alerts import AlertRule, get_flagged_bets
from stakewatch.functions.times import DAY_MS, midnight_ms
from stakewatch.models import metrics
from stakewatch.models.classifier import Classifier, Settings
from stakewatch.models.experiments import Experiment, run_experiments
from stakewatch.models.registry import ModelRegistry
from stakewatch.models.training_sets import (
    ROW_KEY_COLUMNS,
    SetDesign,
    get_labelled_winning_bets,
)
from stakewatch.models.trees import ModelError, TreeModel
from stakewatch.models.tuning import (
    PARAM_GRIDS,
    FoldResult,
    GridSearchResult,
    Trial,
    cross_validate,
)
from stakewatch.session import session_settings
from stakewatch.sources.stores import BatchTable
from stakewatch.sources.tables import create_small_dataframe
from tests.builders import make_decision_stump
from tests.support import SimulatedCrash, assert_same_rows, crashing, roc_area

FEATURES = ("high", "low", "noise", "constant")
SMALL_MODEL_SETTINGS = Settings(
    n_trees=3, max_depth=3, learning_rate=0.5, subsample=0.9
)


def make_synthetic_fraud_data(spark, seed: int, n_rows: int = 600):
    """Generate rows labelled as fraud when ``high`` is null or at least 8, and ``low`` is null or at most 4."""
    rng = random.Random(seed)
    rows = []
    for n in range(n_rows):
        high, low = (rng.choice([None, None, *range(10)]) for _ in range(2))
        rows.append(
            (
                n,
                high,
                low,
                rng.random(),
                4,
                int((high is None or high >= 8) and (low is None or low <= 4)),
            )
        )
    bets_df = create_small_dataframe(
        spark,
        rows,
        "id long, high double, low long, noise double, constant int, fraud int",
    )
    return bets_df.withColumns({name: col("id") for name in ROW_KEY_COLUMNS})


@pytest.fixture(scope="module")
def classifier(spark):
    return Classifier.fit(
        make_synthetic_fraud_data(spark, 1), FEATURES, SMALL_MODEL_SETTINGS
    )


def predict_probabilities(model, df) -> list:
    return model.score(df).select("id", "prob_1").collect()


def test_splits_learn_default_direction_for_nulls(spark, classifier):
    holdout_metrics = metrics.compute_confusion_counts(
        classifier.score(make_synthetic_fraud_data(spark, 2))
    ).first()
    assert (holdout_metrics.n_rows, holdout_metrics.accuracy) == (600, 1.0)
    importances = classifier.importances(spark).orderBy("importance_rank").collect()
    assert {row.feature for row in importances[:2]} == {"high", "low"}
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert {row.feature: row.importance for row in importances}["constant"] == 0


def test_saved_model_is_unchanged_after_failed_overwrite(spark, classifier, tmp_path):
    replace(classifier, min_prob=0.3).save(spark, str(tmp_path))
    with crashing(DataFrameWriter, "parquet"), pytest.raises(SimulatedCrash):
        classifier.first(spark, 1).save(spark, str(tmp_path))
    loaded_model = Classifier.load(spark, str(tmp_path))
    df = make_synthetic_fraud_data(spark, 2)
    assert (loaded_model.features, loaded_model.min_prob) == (FEATURES, 0.3)
    assert predict_probabilities(
        loaded_model, df.select(*reversed(df.columns))
    ) == predict_probabilities(classifier, df)


def test_node_table_scores_match_classifier_at_split_thresholds(spark, classifier):
    nodes_df = classifier.nodes(spark)
    nodes_by_id = {node.node_id: node for node in nodes_df.collect()}
    splits = [node for node in nodes_by_id.values() if node.feature != "leaf"]
    assert all(
        node.cover == nodes_by_id[node.yes_node].cover + nodes_by_id[node.no_node].cover
        for node in splits
    )
    df = make_synthetic_fraud_data(spark, 3).withColumns(
        {"high": col("high") + 0.5, "low": col("low") + 0.5}
    )
    assert_same_rows(
        predict_probabilities(TreeModel.load(nodes_df), df),
        predict_probabilities(classifier, df),
    )


def test_truncated_ensemble_matches_smaller_model_regardless_of_partitioning(spark):
    df = make_synthetic_fraud_data(spark, 4).withColumn(
        "fraud", expr("int(fraud = 1 OR id % 7 = 0)")
    )
    larger_model = Classifier.fit(df, FEATURES, SMALL_MODEL_SETTINGS)
    smaller_model = Classifier.fit(
        df.repartition(3), FEATURES, SMALL_MODEL_SETTINGS._replace(n_trees=2)
    )
    assert_same_rows(
        predict_probabilities(larger_model.first(spark, 2), df),
        predict_probabilities(smaller_model, df),
    )


def test_shuffle_blocks_per_tree_level_grow_at_most_linearly_with_row_count(spark):
    def count_training_partitions(n_rows: int) -> int:
        df = spark.range(n_rows).selectExpr("id", "int(id % 2) AS fraud")
        with mock.patch.object(
            GBTClassifier, "fit", side_effect=SimulatedCrash
        ) as mock_fit, pytest.raises(SimulatedCrash):
            Classifier.fit(df, ["id"])
        (training_df,) = mock_fit.call_args.args
        assert training_df.count() == n_rows
        return training_df.rdd.getNumPartitions()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        n_partitions_small = count_training_partitions(125_000)
        n_partitions_large = count_training_partitions(500_000)
    assert n_partitions_small**2 < n_partitions_large**2 <= 4 * n_partitions_small**2


def test_concurrent_experiments_each_use_fewer_partitions(spark):
    df = spark.range(500_000).selectExpr("id", "int(id % 2) AS fraud")

    def count_training_partitions(names: str) -> int:
        with mock.patch.object(
            GBTClassifier, "fit", side_effect=SimulatedCrash
        ) as mock_fit, pytest.raises(SimulatedCrash):
            run_experiments(
                spark,
                dict.fromkeys(names, Experiment(df, df, ["id"])),
                SMALL_MODEL_SETTINGS,
            )
        return mock_fit.call_args.args[0].rdd.getNumPartitions()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert 2 * count_training_partitions("abcd") == count_training_partitions("a")


def test_registry_promotes_model_only_after_score_parity_check(
    spark, classifier, tmp_path, monkeypatch
):
    registry = ModelRegistry(BatchTable(spark, str(tmp_path)))
    df = make_synthetic_fraud_data(spark, 2, n_rows=50)
    assert registry.current() is None
    registry.publish(replace(classifier, min_prob=0.3), df)

    monkeypatch.setattr(
        Classifier, "nodes", lambda *_: make_decision_stump(spark, "noise")
    )
    with pytest.raises(ModelError, match="not published"):
        registry.publish(classifier, df)
    with crashing(BatchTable, "write", on_call=2), pytest.raises(SimulatedCrash):
        registry.publish(classifier, df, tolerance=1)
    assert registry.current().min_prob == 0.3
    assert_same_rows(
        predict_probabilities(registry.current(), df),
        predict_probabilities(classifier, df),
    )


def test_alert_rule_defaults_to_model_threshold(spark):
    df = make_synthetic_fraud_data(spark, 1, n_rows=5).withColumn(
        "daily_profit", lit(300)
    )
    low_threshold_model = replace(
        TreeModel.load(make_decision_stump(spark, "noise")), min_prob=0.1
    )
    assert (
        get_flagged_bets(df, low_threshold_model).count(),
        get_flagged_bets(df, low_threshold_model, AlertRule(min_prob=0.5)).count(),
    ) == (5, 0)


def test_cross_validation_bypasses_node_table_and_its_size_limit(spark):
    with crashing(TreeModel, "load"):
        trials = cross_validate(
            make_synthetic_fraud_data(spark, 1),
            [Settings(1, 1), Settings(4, 1, 1.0)],
            FEATURES,
            2,
        )
    assert trials[0].mean() < trials[1].mean()


def test_cross_validation_handles_single_row(spark):
    (trial,) = cross_validate(
        make_synthetic_fraud_data(spark, 1, n_rows=1).withColumn("fraud", lit(0)),
        [Settings(1, 1)],
        FEATURES,
        2,
    )
    assert [tuple(row) for row in trial.table(spark).collect()] == [
        (0, 1, 0, 1, 1.0, 1.0),
        (1, 0, 0, 0, None, 1.0),
    ]


def test_grid_search_selects_simplest_top_scoring_candidate():
    high_precision_folds = [FoldResult(tn=8, fp=0, fn=1, tp=1)]
    high_recall_folds = [FoldResult(tn=5, fp=3, fn=0, tp=2)]
    trials = [
        Trial(Settings(n_trees, depth), high_precision_folds)
        for n_trees, depth in [(5, 5), (20, 3), (10, 3)]
    ]
    trials.append(Trial(Settings(1, 1), high_recall_folds))
    assert GridSearchResult(trials, "accuracy").best.settings == Settings(10, 3)
    assert GridSearchResult(trials, "recall").best.settings == Settings(1, 1)
    assert len(PARAM_GRIDS["production"].candidates()) == 81


def test_metrics_are_zero_for_class_with_no_predictions(spark):
    scored_df = create_small_dataframe(
        spark, [(0, 0), (0, 0), (0, 0), (1, 0)], "fraud int, predicted_labels int"
    )
    assert_same_rows(
        metrics.build_classification_report(
            metrics.compute_confusion_counts(scored_df)
        ).collect(),
        [
            ("0", 0.75, 1, 6 / 7, 3),
            ("1", 0, 0, 0, 1),
            ("macro", 0.375, 0.5, 3 / 7, 4),
            ("weighted", 0.5625, 0.75, 9 / 14, 4),
        ],
    )


def test_ranking_metrics_and_recall_threshold_handle_ties(spark, tiny_shards):
    rng = random.Random(5)
    labels = [int(rng.random() < 0.2) for _ in range(400)]
    scores = [rng.randrange(40 * label, 100) / 100 for label in labels]
    rows = [("mixed", *row) for row in zip(labels, scores)] + [
        ("honest", 0, 0.5),
        ("crooked", 1, 0.5),
    ]
    scored_df = create_small_dataframe(
        spark, rows, "name string, fraud int, prob_1 double"
    )

    fraud_scores = sorted(
        (score for label, score in zip(labels, scores) if label), reverse=True
    )
    precisions = [
        sum(threshold <= score for score in fraud_scores)
        / sum(threshold <= score for score in scores)
        for threshold in fraud_scores
    ]
    mixed_metrics = (
        "mixed",
        len(fraud_scores),
        400 - len(fraud_scores),
        roc_area(labels, scores),
        sum(precisions) / len(fraud_scores),
    )
    expected = [
        mixed_metrics,
        ("honest", 0, 1, None, None),
        ("crooked", 1, 0, None, 1.0),
    ]
    assert_same_rows(
        metrics.compute_ranking_metrics(scored_df, ["name"]).collect(), expected
    )

    expected_threshold = max(
        threshold
        for threshold in fraud_scores
        if 10 * sum(score >= threshold for score in fraud_scores)
        >= 9 * len(fraud_scores)
    )
    assert (
        metrics.find_threshold_for_recall(scored_df.filter("name = 'mixed'"), 0.9)
        == expected_threshold
    )
    assert (
        metrics.find_threshold_for_recall(scored_df.filter("name = 'honest'"), 0.9)
        == 0.5
    )


def test_sampling_keeps_all_positives_and_draws_negatives_outside_excluded_months(
    spark,
):
    config = SetDesign(date(2025, 2, 10), excluded_months=["2025-01"], n_negatives=5)
    cutoff_ms = midnight_ms(config.cutoff)
    january_ms = midnight_ms(config.cutoff) - 20 * DAY_MS
    rows = [
        (1, 4, january_ms),
        (1, 4, january_ms),
        (2, 4, january_ms),
        (3, 4, cutoff_ms),
        (4, 5, cutoff_ms),
        (5, 4, None),
    ]
    rows += [(bet_id, 4, cutoff_ms - 1) for bet_id in range(100, 130)]
    bets_df = create_small_dataframe(
        spark, rows, "id long, state int, matched_date long"
    )
    sequence_columns = ("num_of_client_bets_before_bet", "num_of_selection_bets_before")
    fraud_ids_df = create_small_dataframe(spark, [(1,), (1,), (4,), (5,)], "id long")
    winning_bets_df = get_labelled_winning_bets(
        bets_df.withColumns(dict.fromkeys(("customer_id", *sequence_columns), lit(0))),
        fraud_ids_df,
        sequence_columns,
    )

    training_df = config.training_set(winning_bets_df).select("fraud", "year_month")
    assert_same_rows(training_df.collect(), [(1, None)] * 2 + [(0, "2025-02")] * 5)
    assert_same_rows(
        config.validation_set(winning_bets_df).select("id", "fraud").collect(), [(3, 0)]
    )
