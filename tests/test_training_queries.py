"""Test sampling and model training queries for exact row counts and accuracy on held-out bets."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest

from stakewatch.features.matrix import MODEL_INPUTS
from stakewatch.models.classifier import QUICK_HYPERPARAMETERS, Classifier
from stakewatch.models.registry import ModelRegistry
from stakewatch.models.trees import ModelError, TreeModel
from stakewatch.plans import monthly
from stakewatch.plans.daily import DailyJob, TableSource
from stakewatch.queries import (
    alerts_sql,
    common_sql,
    features_sql,
    labels,
    labels_sql,
    training,
)
from stakewatch.queries.common import LAST_NEW_DAY, resolve_deployment
from stakewatch.sources.stores import BatchTable
from stakewatch.sources.tables import InputTables
from tests.builders import make_decision_stump
from tests.support import assert_same_rows, roc_area, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module", autouse=True)
def winners_computed_once(spark, data_dir):
    """Stage the labelled features once for all queries. Another module checks these features against SQL."""
    tables = InputTables(spark, data_dir)
    winning_bets_df = monthly.stage_winners(tables.history, tables.fraud_ids)
    with pytest.MonkeyPatch.context() as patch:
        for module in (monthly, training):
            patch.setattr(module, "stage_winners", lambda *_: winning_bets_df)
        yield


@pytest.fixture(scope="module")
def sets(data_dir) -> dict[str, pd.DataFrame]:
    columns, rows = run_sql(labels_sql.TRAINING_SETS_BUILD, data_dir)
    return dict(list(pd.DataFrame(rows, columns=columns).groupby("set_name")))


@pytest.fixture(scope="module")
def labelled_ids(data_dir) -> list[tuple]:
    winning_bets_sql = "FROM bet_history WHERE state = 4 AND virtual_size IS NOT NULL"
    return run_sql(
        f"SELECT DISTINCT id, (id IN (FROM fraud_ids))::INT {winning_bets_sql}",
        data_dir,
    )[1]


def assert_same_bets(result: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert_same_rows(zip(result.id, result.fraud), zip(expected.id, expected.fraud))


def read_report(report_dir: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, report_dir.glob("*/*.csv")))


def assert_quality_reported(
    output_dir: Path, scored: pd.DataFrame, filter_expr: str = "index >= 0"
) -> None:
    confusion, class_metrics = (
        read_report(output_dir / "reports" / name).query(filter_expr)
        for name in ("confusion", "classes")
    )
    assert confusion.accuracy.item() == pytest.approx(
        (scored.fraud == scored.predicted_labels).mean()
    )
    recall = scored[scored.fraud == 1].predicted_labels.mean()
    assert class_metrics[
        class_metrics.class_name == "1"
    ].recall_score.item() == pytest.approx(recall)


def test_downsampling_keeps_ten_negatives_per_positive(spark, data_dir, labelled_ids):
    sampled_rows = [
        tuple(row) for row in labels.negative_downsample(spark, data_dir).collect()
    ]
    n_fraud = sum(fraud for _, fraud in labelled_ids)
    assert len(set(sampled_rows) & set(labelled_ids)) == len(sampled_rows)
    assert Counter(fraud for _, fraud in sampled_rows) == {1: n_fraud, 0: 10 * n_fraud}


def test_each_bet_is_assigned_to_exactly_one_split(spark, data_dir, labelled_ids):
    split_rows = labels.holdout_split(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in split_rows], labelled_ids)
    assert sum(row.split_name == "test" for row in split_rows) == math.ceil(
        len(split_rows) / 5
    )


def test_each_bet_is_assigned_to_exactly_one_stratified_fold(
    spark, data_dir, labelled_ids
):
    folds = labels.stratified_folds(spark, data_dir).toPandas()
    assert_same_rows(zip(folds.id, folds.fraud), labelled_ids)
    sizes = pd.crosstab(folds.fold_no, folds.fraud)
    assert list(sizes.index) == [0, 1, 2, 3, 4]
    assert (sizes.max() - sizes.min() <= 1).all()


def test_baseline_model_has_high_holdout_auc(spark, data_dir, sets, tmp_path):
    scored = training.baseline_model_train(
        spark, data_dir, output=str(tmp_path)
    ).toPandas()
    test_set = scored[scored.split_name == "test"]
    assert_same_bets(scored, sets["training"])
    assert len(test_set) == math.ceil(len(scored) / 5)
    assert (scored.predicted_labels == (scored.prob_1 > 0.5)).all()
    assert roc_area(test_set.fraud, test_set.prob_1) > 0.9
    assert_quality_reported(tmp_path, test_set, "split_name == 'test'")


def test_feature_importances_sum_to_one(spark, data_dir):
    importances = (
        training.model_feature_importance(
            spark, data_dir, settings=QUICK_HYPERPARAMETERS
        )
        .toPandas()
        .set_index("feature")
    )
    assert sorted(importances.index) == sorted(MODEL_INPUTS)
    assert (
        importances.importance.sum(),
        importances.importance["state"],
    ) == pytest.approx((1, 0))
    assert importances.sort_values("importance_rank").importance.is_monotonic_decreasing


def test_saved_model_has_high_out_of_time_auc(spark, data_dir, sets, tmp_path):
    scored = training.later_period_validation(
        spark, data_dir, settings=QUICK_HYPERPARAMETERS, output=str(tmp_path)
    ).toPandas()
    assert_same_bets(scored, sets["validation"])
    assert roc_area(scored.fraud, scored.prob_1) > 0.9
    assert_quality_reported(tmp_path, scored)


def test_training_and_scoring_read_materialized_sets_without_resampling(
    spark, data_dir
):
    tables = InputTables(spark, data_dir)
    winning_bet_files = set(
        training.stage_winners(tables.history, tables.fraud_ids).inputFiles()
    )
    with mock.patch.object(Classifier, "fit", wraps=Classifier.fit) as fit_spy:
        scored_df = training.later_period_validation(
            spark, data_dir, QUICK_HYPERPARAMETERS._replace(n_trees=1)
        )
    for df in (fit_spy.call_args.args[0], scored_df):
        assert df.inputFiles() and winning_bet_files.isdisjoint(df.inputFiles())


def test_retraining_reads_stored_features(spark, data_dir, tmp_path):
    scored = training.stored_features_retrain(
        spark, data_dir, QUICK_HYPERPARAMETERS, str(tmp_path)
    ).toPandas()
    stored_features_sql = common_sql.labelled_rows_sql(
        f"({features_sql.FEATURE_TABLES_BUILD})"
    )
    _, expected = run_sql(
        f"""SELECT if(matched_date < {common_sql.CUTOFF_MS}, 'training', 'validation'), fraud, id,
            coalesce(daily_profit, 0)
        FROM {stored_features_sql} WHERE NOT is_new AND state = 4 AND matched_date IS NOT NULL
            AND (fraud = 1 OR {common_sql.MATCH_MONTH} NOT IN {common_sql.EXCLUDED_MONTHS})""",
        data_dir,
    )
    assert_same_rows(
        zip(scored.set_name, scored.fraud, scored.id, scored.daily_profit.fillna(0)),
        expected,
    )
    validation = scored.query("set_name == 'validation'")
    assert roc_area(validation.fraud, validation.prob_1) > 0.9
    assert_quality_reported(tmp_path, validation)

    spark.read.parquet(f"{tmp_path}/features").drop("price_ratio").write.parquet(
        f"{tmp_path}/lacking"
    )
    with pytest.raises(ModelError, match="price_ratio"):
        monthly.load_winning_bets(f"{tmp_path}/lacking", spark.range(1))


def test_published_model_shap_explanations_match_alerts(spark, data_dir, tmp_path):
    explanations = training.published_model_explanations(
        spark, data_dir, QUICK_HYPERPARAMETERS, str(tmp_path)
    ).toPandas()
    assert (
        explanations.filter(regex="^shap_|base_value").sum(axis=1)
        - explanations.log_odds
    ).abs().max() < 1e-9
    assert explanations.base_value.nunique() == 1 and not explanations.shap_state.any()
    tables = InputTables(spark, data_dir)
    job = DailyJob(
        spark,
        TableSource(tables.path("raw_bets")),
        resolve_deployment(tables, str(tmp_path)).locations,
    )
    flagged = explanations[explanations.flagged]
    assert len(flagged) and job.deployment.registry.current()
    assert_same_rows(
        job.report(LAST_NEW_DAY).select("id", "prob_1").collect(),
        zip(flagged.id, flagged.prob_1),
    )


def test_published_model_scores_match_fitted_model(spark, data_dir, sets):
    scored = training.model_publish(
        spark, data_dir, settings=QUICK_HYPERPARAMETERS
    ).toPandas()
    assert_same_bets(scored, sets["validation"])
    assert (scored.fitted_prob - scored.stored_prob).abs().max() < 1e-12
    assert roc_area(scored.fraud, scored.stored_prob) > 0.9


def test_champion_and_challenger_are_evaluated_on_validation_set(spark, data_dir, sets):
    comparison_df = training.retrained_model_challenge(
        spark, data_dir, settings=QUICK_HYPERPARAMETERS
    )
    results = {row.model_name: row for row in comparison_df.collect()}
    validation_sql = (
        f"(FROM ({labels_sql.TRAINING_SETS_BUILD}) WHERE set_name = 'validation')"
    )
    _, deployed_scores = run_sql(
        f"SELECT fraud, prob_1 FROM {common_sql.scored_rows_sql(validation_sql)}",
        data_dir,
    )
    assert results["deployed"].roc_area == pytest.approx(
        roc_area(*zip(*deployed_scores))
    )
    assert results["retrained"].n_rows == len(sets["validation"])
    assert results["retrained"].roc_area > 0.9


def test_selects_highest_threshold_with_90_percent_recall(
    spark, data_dir, sets, tmp_path
):
    scored = training.recall_first_model(
        spark, data_dir, settings=QUICK_HYPERPARAMETERS, output=str(tmp_path)
    ).toPandas()
    holdout_fraud = scored.query("set_name == 'test' and fraud == 1")
    validation = scored.query("set_name == 'validation'")
    assert (
        holdout_fraud.flagged.mean()
        >= 0.9
        > (holdout_fraud.prob_1 > holdout_fraud.min_prob).mean()
    )
    assert_same_bets(validation, sets["validation"])
    flag_rates = validation.groupby("fraud").flagged.mean()
    assert flag_rates[1] >= 0.75 and flag_rates[0] <= 0.25
    assert Classifier.load(spark, f"{tmp_path}/model").min_prob == scored.min_prob[0]


def test_cross_validation_folds_cover_validation_set(spark, data_dir, sets):
    folds = training.validation_cross_validate(
        spark, data_dir, settings=QUICK_HYPERPARAMETERS
    ).toPandas()
    validation = sets["validation"]
    assert (len(folds), folds.n_rows.sum(), folds.n_fraud.sum()) == (
        5,
        len(validation),
        validation.fraud.sum(),
    )
    assert folds.mean_accuracy[0] == pytest.approx(
        (folds.n_right / folds.n_rows).mean()
    )
    assert folds.mean_accuracy[0] > 1 - validation.fraud.mean()


def test_grid_search_saves_best_model(spark, data_dir, sets, tmp_path):
    candidates = training.model_grid_search(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    (best,) = (row for row in candidates if row.is_best)
    assert {row[:2] for row in candidates} == {(5, 3), (5, 5), (10, 3), (10, 5)}
    assert best.n_rows == len(sets["training"]) * 4 // 5
    assert (
        best.mean_accuracy
        == max(row.mean_accuracy for row in candidates)
        > 1 - sets["training"].fraud.mean()
    )
    saved_model = Classifier.load(spark, f"{tmp_path}/model")
    assert (
        saved_model.booster.getNumTrees,
        saved_model.booster.getMaxDepth(),
        saved_model.features,
    ) == (*best[:2], MODEL_INPUTS)


def test_monthly_job_reports_on_baseline_and_tuned_models(
    spark, data_dir, sets, tmp_path
):
    metrics_df = training.monthly_retrain_run(
        spark, data_dir, baseline_settings=QUICK_HYPERPARAMETERS, output=str(tmp_path)
    )
    results = metrics_df.collect()
    n_test = math.ceil(len(sets["training"]) / 5)
    sizes = {"train": len(sets["training"]) - n_test, "test": n_test}
    expected = [
        (model, *size) for model in ("baseline", "tuned") for size in sizes.items()
    ]
    assert_same_rows(
        [row[:3] for row in results],
        [*expected, ("tuned", "validation", len(sets["validation"]))],
    )
    assert all(
        row.tp / (row.tp + row.fn) > 0.5 > row.fp / (row.fp + row.tn) for row in results
    )
    report_names = {report_dir.name for report_dir in (tmp_path / "reports").iterdir()}
    assert report_names == {
        "importances",
        "grid_search",
        "validation_folds",
        "confusion",
        "classes",
    }

    registry = ModelRegistry(BatchTable(spark, f"{tmp_path}/published"))
    job = monthly.MonthlyJob(spark, str(tmp_path))
    oracle_model = TreeModel.load(make_decision_stump(spark, "fraud", 0.5))
    assert not job.publish(registry, rival=oracle_model) and registry.current() is None
    assert job.publish(
        registry, rival=TreeModel.load(make_decision_stump(spark, "handicap"))
    )
    assert set(registry.current().features) <= set(MODEL_INPUTS)


def test_retrained_model_scores_all_new_bets_meeting_higher_profit_threshold(
    spark, data_dir, tmp_path
):
    rows = training.retrained_model_alerts(
        spark, data_dir, settings=QUICK_HYPERPARAMETERS, output=str(tmp_path)
    ).collect()
    high_profit_sql = f"SELECT id, daily_profit FROM ({alerts_sql.NEW_BET_SCORING}) WHERE daily_profit >= 500"
    _, expected = run_sql(high_profit_sql, data_dir)
    assert_same_rows([(row.id, row.daily_profit) for row in rows], expected)
    assert {(row.flagged, row.prob_1 >= 0.5) for row in rows} == {
        (True, True),
        (False, False),
    }
    assert sorted(read_report(tmp_path / "alerts").id) == sorted(
        row.id for row in rows if row.flagged
    )


def test_feature_sets_are_evaluated_on_same_bets(spark, data_dir, sets):
    results = training.feature_set_comparison(
        spark, data_dir, settings=QUICK_HYPERPARAMETERS
    ).collect()
    sizes = (
        len(sets["training"]),
        len(sets["validation"]),
        sets["validation"].fraud.sum(),
    )
    n_features = {"current": 17, "no_liquidity": 15, "no_windows": 14, "extended": 22}
    assert_same_rows(
        [row[:5] for row in results],
        [(*feature_set, *sizes) for feature_set in n_features.items()],
    )
    assert min(row.roc_area for row in results) > 0.9


def test_walk_forward_backtest_trains_only_on_earlier_months(spark, data_dir, sets):
    results = training.walk_forward_backtest(
        spark, data_dir, settings=QUICK_HYPERPARAMETERS
    ).collect()
    bets = pd.concat(sets.values())
    months = pd.to_datetime(bets.matched_date, unit="ms").dt.strftime("%Y-%m")
    expected = [
        (
            month,
            (months < month).sum(),
            (months == month).sum(),
            bets.fraud[months == month].sum(),
        )
        for month in training.BACKTEST_MONTHS
    ]
    assert_same_rows([row[:4] for row in results], expected)
    assert min(row.roc_area for row in results if row.n_fraud) > 0.85
