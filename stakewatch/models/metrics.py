"""Exact classification metrics, computed from ``fraud``, ``predicted_labels`` and ``prob_1`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from stakewatch.functions.ratios import ratio_or_zero
from stakewatch.models.training_sets import LABEL
from stakewatch.operators.windows import (
    KeyedWindow,
    add_window_aggregates,
    partition_agg,
    running_agg,
)
from stakewatch.sources.scratch import staged

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def compute_confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``tn``, ``fp``, ``fn``, ``tp`` and ``accuracy`` for each group."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    count_exprs = [
        count_if((col(LABEL) == label) & (col("predicted_labels") == prediction)).alias(
            cell
        )
        for cell, (label, prediction) in cells.items()
    ]
    counts_df = scored_df.groupBy(*by).agg(count("*").alias("n_rows"), *count_exprs)
    return counts_df.withColumn("accuracy", try_divide(col("tn") + col("tp"), "n_rows"))


def build_classification_report(
    confusion_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus 'macro' and 'weighted' averages, from confusion counts."""
    tn, fp, fn, tp, n_rows = map(col, ("tn", "fp", "fn", "tp", "n_rows"))

    def compute_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        f1_score = ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg)
        return [
            ratio_or_zero(true_pos, true_pos + false_pos),
            ratio_or_zero(true_pos, true_pos + false_neg),
            f1_score,
        ]

    def build_row(class_name: str, values: Sequence[Column], support: Column) -> Column:
        metric_cols = (
            value.alias(name) for name, value in zip(_METRIC_COLUMNS, values)
        )
        return struct(
            lit(class_name).alias("class_name"), *metric_cols, support.alias("support")
        )

    negative_metrics = compute_metrics(tn, fn, fp)
    positive_metrics = compute_metrics(tp, fp, fn)
    macro = [(neg + pos) / 2 for neg, pos in zip(negative_metrics, positive_metrics)]
    weighted = [
        (neg * (tn + fp) + pos * (tp + fn)) / n_rows
        for neg, pos in zip(negative_metrics, positive_metrics)
    ]
    report_rows = array(
        build_row("0", negative_metrics, tn + fp),
        build_row("1", positive_metrics, tp + fn),
        build_row("macro", macro, n_rows),
        build_row("weighted", weighted, n_rows),
    )
    return confusion_df.filter(n_rows > 0).select(*by, inline(report_rows))


def _build_score_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each group and distinct score, count fraud and non-fraud rows at the score, at or above it, and in total."""
    score_counts_df = scored_df.groupBy(
        *by, (-col("prob_1")).alias("negated_score")
    ).agg(
        count_if(col(LABEL) == 1).alias("fraud_at"),
        count_if(col(LABEL) == 0).alias("other_at"),
    )
    fraud_at = col("fraud_at")
    other_at = col("other_at")
    aggregates = {
        "fraud_reached": running_agg(fraud_at),
        "other_reached": running_agg(other_at),
        "n_fraud": partition_agg(fraud_at),
        "n_other": partition_agg(other_at),
    }
    return add_window_aggregates(
        staged(score_counts_df, "score-steps"),
        KeyedWindow(by, ["negated_score"], aggregates),
    )


def compute_ranking_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_fraud``, ``n_other``, ``roc_area`` and ``average_precision`` for each group, without binning."""
    fraud_at = col("fraud_at").cast("double")
    cumulative_fraud = col("fraud_reached")
    negatives_below = col("n_other") - col("other_reached") + col("other_at") / 2
    precision = cumulative_fraud / (cumulative_fraud + col("other_reached"))
    n_pairs = col("n_fraud").cast("double") * col("n_other")
    return (
        _build_score_curve(scored_df, by)
        .groupBy(*by, "n_fraud", "n_other")
        .agg(
            try_divide(F.sum(fraud_at * negatives_below), n_pairs).alias("roc_area"),
            try_divide(F.sum(fraud_at * precision), "n_fraud").alias(
                "average_precision"
            ),
        )
    )


def find_threshold_for_recall(
    scored_df: DataFrame, recall: float, default: float = 0.5
) -> float:
    """Return the highest ``prob_1`` threshold that achieves ``recall``, or ``default`` if there are no fraud rows."""
    target = Fraction(str(recall))
    curve_df = _build_score_curve(scored_df.filter(col(LABEL) == 1), [LABEL])
    eligible_df = curve_df.filter(
        col("fraud_reached") * target.denominator >= col("n_fraud") * target.numerator
    )
    (threshold,) = eligible_df.agg(-F.min("negated_score")).first()
    return default if threshold is None else threshold
