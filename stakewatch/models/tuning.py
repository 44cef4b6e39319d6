"""Cross-validation and grid search. Each fit is a distributed job, and several run concurrently."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stakewatch.features.matrix import MODEL_INPUTS
from stakewatch.models.classifier import Classifier, Settings
from stakewatch.models.metrics import compute_confusion_counts
from stakewatch.models.training_sets import LABEL, ROW_KEY_COLUMNS
from stakewatch.operators.sampling import assign_stratified_folds
from stakewatch.session import run_concurrently
from stakewatch.sources.scratch import staged
from stakewatch.sources.tables import create_small_dataframe


class ParamGrid(NamedTuple):
    """The values to search for each hyperparameter."""

    n_trees: Sequence[int]
    max_depth: Sequence[int]
    learning_rate: Sequence[float]
    subsample: Sequence[float]

    def candidates(self) -> list[Settings]:
        """Return every hyperparameter combination in the grid."""
        return [Settings(*values) for values in product(*self)]


PARAM_GRIDS = {
    "production": ParamGrid(
        (1400, 1500, 1600), (15, 16, 17), (0.07, 0.08, 0.09), (0.8, 0.9, 1.0)
    ),
    "analyst": ParamGrid((1300, 1400), (11, 12), (0.08, 0.09), (0.8, 0.9)),
    "quick": ParamGrid((5, 10), (3, 5), (0.09,), (0.9,)),
}


class FoldResult(NamedTuple):
    """The confusion counts of one held-out fold."""

    tn: int = 0
    fp: int = 0
    fn: int = 0
    tp: int = 0

    @property
    def accuracy(self) -> float | None:
        """The fraction of correct predictions, or None for an empty fold."""
        return (self.tn + self.tp) / sum(self) if any(self) else None

    @property
    def recall(self) -> float | None:
        """The fraction of fraud rows detected, or None for a fold without fraud."""
        return self.tp / (self.tp + self.fn) if self.tp + self.fn else None


@dataclass(frozen=True)
class Trial:
    """Per-fold results for one hyperparameter candidate."""

    settings: Settings
    folds: Sequence[FoldResult]

    def mean(self, metric: str = "accuracy") -> float | None:
        """Return the unweighted mean of 'accuracy' or 'recall' over the folds where it is defined."""
        values = [
            value for fold in self.folds if (value := getattr(fold, metric)) is not None
        ]
        return fmean(values) if values else None

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per fold."""
        rows = [
            (
                fold_no,
                sum(fold),
                fold.tp + fold.fn,
                fold.tn + fold.tp,
                fold.accuracy,
                self.mean(),
            )
            for fold_no, fold in enumerate(self.folds)
        ]
        schema = "fold_no int, n_rows long, n_fraud long, n_right long, accuracy double, mean_accuracy double"
        return create_small_dataframe(spark, rows, schema)


def cross_validate(
    df: DataFrame,
    candidates: Sequence[Settings],
    features: Sequence[str] = MODEL_INPUTS,
    n_folds: int = 5,
) -> list[Trial]:
    """Run stratified k-fold cross-validation, using the same folds for every candidate.

    Boosting adds trees sequentially, so candidates that differ only in ``n_trees`` share one fit:
    the smaller models are obtained by truncating the largest.
    """
    folds_df = staged(
        assign_stratified_folds(df, LABEL, ROW_KEY_COLUMNS, n_folds), "folds"
    )
    candidate_groups: dict[Settings, list[Settings]] = {}
    for params in candidates:
        candidate_groups.setdefault(params._replace(n_trees=0), []).append(params)

    def evaluate_fold(
        group: Sequence[Settings], fold_no: int
    ) -> dict[tuple[Settings, int], FoldResult]:
        is_held_out = col("fold_no") == fold_no
        results = {}
        for params, model in _fit_candidate_group(
            folds_df.filter(~is_held_out), features, group
        ).items():
            counts_df = compute_confusion_counts(
                model.score(folds_df.filter(is_held_out))
            ).select(*FoldResult._fields)
            results[params, fold_no] = FoldResult(*counts_df.first())
        return results

    jobs = [
        partial(evaluate_fold, group, fold_no)
        for group in candidate_groups.values()
        for fold_no in range(n_folds)
    ]
    results = ChainMap(*run_concurrently(df.sparkSession, *jobs))
    return [
        Trial(params, [results[params, fold_no] for fold_no in range(n_folds)])
        for params in candidates
    ]


def _fit_candidate_group(
    df: DataFrame, features: Sequence[str], group: Sequence[Settings]
) -> dict[Settings, Classifier]:
    largest_model = Classifier.fit(df, features, max(group))
    return {
        params: largest_model.first(df.sparkSession, params.n_trees) for params in group
    }


@dataclass(frozen=True)
class GridSearchResult:
    """The trials of a grid search and the ``metric`` used to compare them."""

    trials: Sequence[Trial]
    metric: str

    @property
    def best(self) -> Trial:
        """The trial with the highest mean metric. Ties are broken by lower depth, then by fewer trees."""

        def sort_key(trial: Trial) -> tuple:
            return (
                trial.mean(self.metric) or 0.0,
                -trial.settings.max_depth,
                -trial.settings.n_trees,
            )

        return max(self.trials, key=sort_key)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per candidate."""
        best = self.best
        rows = [
            (
                *trial.settings,
                sum(map(sum, trial.folds)),
                trial.mean(self.metric),
                trial is best,
            )
            for trial in self.trials
        ]
        params_schema = (
            "n_trees int, max_depth int, learning_rate double, subsample double"
        )
        return create_small_dataframe(
            spark,
            rows,
            f"{params_schema}, n_rows long, mean_{self.metric} double, is_best boolean",
        )


def grid_search(
    df: DataFrame,
    grid: ParamGrid,
    features: Sequence[str] = MODEL_INPUTS,
    n_folds: int = 5,
    metric: str = "accuracy",
) -> GridSearchResult:
    """Cross-validate every hyperparameter combination in the grid."""
    if metric not in ("accuracy", "recall"):
        raise ValueError(f"the metric must be 'accuracy' or 'recall', not {metric!r}")
    return GridSearchResult(
        cross_validate(df, grid.candidates(), features, n_folds), metric
    )
