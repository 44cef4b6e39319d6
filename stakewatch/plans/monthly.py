"""The monthly job: label and sample the history, train a baseline, tune a model and validate it."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from stakewatch.features.matrix import MODEL_INPUTS, build_model_features
from stakewatch.models.classifier import Classifier, Settings
from stakewatch.models.experiments import evaluate_scored_sets
from stakewatch.models.metrics import (
    build_classification_report,
    compute_confusion_counts,
    find_threshold_for_recall,
)
from stakewatch.models.registry import ModelRegistry
from stakewatch.models.training_sets import (
    LABEL,
    ROW_KEY_COLUMNS,
    SetDesign,
    get_labelled_winning_bets,
)
from stakewatch.models.trees import TreeModel, require_features
from stakewatch.models.tuning import (
    PARAM_GRIDS,
    ParamGrid,
    GridSearchResult,
    cross_validate,
    grid_search,
)
from stakewatch.operators.sampling import assign_holdout_split
from stakewatch.session import run_concurrently
from stakewatch.sources.csv_reports import write_csv
from stakewatch.sources.scratch import staged
from stakewatch.sources.tables import is_complete, write_table

IN_TRAIN = "split_name = 'train'"
IN_TEST = "split_name = 'test'"


def stage_winners(history: DataFrame, fraud_ids: DataFrame) -> DataFrame:
    """Stage the labelled winning bets with their features, so later sampling does not recompute them."""
    return staged(
        get_labelled_winning_bets(build_model_features(history), fraud_ids), "winners"
    )


def load_winning_bets(features_path: str, fraud_ids: DataFrame) -> DataFrame:
    """Stage the history's labelled winning bets from the daily job's feature table, without recomputing features."""
    spark = fraud_ids.sparkSession
    if not is_complete(spark, features_path):
        raise FileNotFoundError(
            f"the daily job has not finished writing {features_path}"
        )
    features = spark.read.parquet(features_path).filter(~col("is_new").cast("boolean"))
    require_features(features, MODEL_INPUTS)
    return staged(get_labelled_winning_bets(features, fraud_ids), "winners")


def split_for_testing(training: DataFrame) -> DataFrame:
    """Assign the training set's rows to an 80/20 train/test split, recorded in ``split_name``."""
    return staged(assign_holdout_split(training, ROW_KEY_COLUMNS), "split")


def fit_for_recall(
    split: DataFrame, recall: float = 0.9, settings: Settings = Settings()
) -> Classifier:
    """Fit on the train split, and tune the threshold to reach the target ``recall`` on the test split."""
    return _tune_threshold(
        Classifier.fit(split.filter(IN_TRAIN), settings=settings), split, recall
    )


def _tune_threshold(
    classifier: Classifier, split: DataFrame, recall: float
) -> Classifier:
    return replace(
        classifier,
        min_prob=find_threshold_for_recall(
            classifier.score(split.filter(IN_TEST)), recall
        ),
    )


@dataclass(frozen=True)
class MonthlyJob:
    """The monthly training job. Each run overwrites the datasets, model and CSV reports under ``output``."""

    spark: SparkSession
    output: str

    def run(
        self,
        winning_bets: DataFrame,
        sampling: SetDesign = SetDesign(),
        grid: ParamGrid = PARAM_GRIDS["production"],
        baseline_settings: Settings = Settings(),
        recall: float | None = None,
    ) -> DataFrame:
        """Run the job on materialised ``winning_bets``, and return the confusion counts per model and dataset.

        If ``recall`` is set, the model is saved with the threshold that reaches that recall on the test split.
        """
        training, validation = self.write_sets(winning_bets, sampling)
        if training.isEmpty():
            raise ValueError(
                f"no usable winning bet was matched before {sampling.cutoff}, so the saved model stays"
            )
        split = split_for_testing(training)
        train = split.filter(IN_TRAIN)

        best_settings = self.search(train, grid).best.settings
        baseline, tuned, (cv_result,) = run_concurrently(
            self.spark,
            lambda: Classifier.fit(train, settings=baseline_settings),
            lambda: Classifier.fit(train, settings=best_settings),
            lambda: cross_validate(validation, [best_settings]),
        )
        (_tune_threshold(tuned, split, recall) if recall else tuned).save(
            self.spark, self.model_path
        )
        self.report("importances", baseline.importances(self.spark))
        self.report("validation_folds", cv_result.table(self.spark))

        def predict(model_name: str, model: Classifier, df: DataFrame) -> DataFrame:
            group_cols = lit(model_name).alias("model_name"), col("split_name").alias(
                "set_name"
            )
            return model.score(df).select(*group_cols, LABEL, "predicted_labels")

        all_splits = split.unionByName(
            validation.withColumn("split_name", lit("validation"))
        )
        scored = predict("baseline", baseline, split).unionByName(
            predict("tuned", tuned, all_splits)
        )
        return self.report_quality(scored, "model_name", "set_name")

    def write_sets(
        self, winning_bets: DataFrame, sampling: SetDesign
    ) -> tuple[DataFrame, DataFrame]:
        """Write the training and validation sets, and return both read back from storage."""
        training = write_table(
            sampling.training_set(winning_bets), f"{self.output}/training_set"
        )
        return training, write_table(
            sampling.validation_set(winning_bets), f"{self.output}/validation_set"
        )

    def search(self, train: DataFrame, grid: ParamGrid) -> GridSearchResult:
        """Run a cross-validated grid search, and report each candidate's accuracy and the best candidate."""
        result = grid_search(train, grid)
        self.report("grid_search", result.table(self.spark))
        return result

    def fit_and_save(self, train: DataFrame, settings: Settings) -> Classifier:
        """Fit and save a model, overwriting the previous one."""
        classifier = Classifier.fit(train, settings=settings)
        classifier.save(self.spark, self.model_path)
        return classifier

    def publish(self, registry: ModelRegistry, rival: TreeModel | None = None) -> bool:
        """Publish the saved model for daily scoring, after checking its exported form gives the same validation scores.

        Return False without publishing if ``rival`` has a higher average precision on the validation set.
        """
        validation = self.spark.read.parquet(f"{self.output}/validation_set")
        model = Classifier.load(self.spark, self.model_path)
        if rival:
            metrics = evaluate_scored_sets(
                {
                    "retrained": model.score(validation),
                    "deployed": rival.score(validation),
                }
            )
            avg_precision = dict(
                self.report("challenge", metrics)
                .select("name", zeroifnull("average_precision"))
                .collect()
            )
            if avg_precision.get("retrained", 0) < avg_precision.get("deployed", 0):
                return False
        registry.publish(model, validation)
        return True

    @property
    def model_path(self) -> str:
        """The path where the job saves its model."""
        return f"{self.output}/model"

    def report(self, name: str, summary: DataFrame) -> DataFrame:
        """Write a small summary (one row per feature, candidate or fold) as a single CSV file, and read it back."""
        return write_csv(summary.coalesce(1), f"{self.output}/reports/{name}")

    def report_quality(self, scored: DataFrame, *group_cols: str) -> DataFrame:
        """Write each group's confusion and classification reports, and return the confusion counts and accuracy."""
        confusion = self.report(
            "confusion", compute_confusion_counts(scored, group_cols)
        )
        self.report("classes", build_classification_report(confusion, group_cols))
        return confusion
