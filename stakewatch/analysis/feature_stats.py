"""Feature distribution statistics. Rows are aggregated map-side, so only partial aggregates are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from stakewatch.sources.tables import create_small_dataframe

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _aggregate_per_feature(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    build_aggs: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    feature_stats = [
        struct(lit(name).alias("feature"), *build_aggs(col(name).cast("double")))
        for name in features
    ]
    return (
        df.groupBy(group_col)
        .agg(array(*feature_stats).alias("measured"))
        .select(group_col, inline("measured"))
    )


def describe_features(
    df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute the non-null count, null count, mean, standard deviation, min and max per group and feature."""

    def build_aggs(value: Column) -> list[Column]:
        return [
            count(value).alias("n_values"),
            (count("*") - count(value)).alias("n_null"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ]

    return _aggregate_per_feature(df, group_col, features, build_aggs)


def estimate_percentiles(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per group and feature, with a relative rank error of at most 1/``accuracy``.

    Every task shuffles a sketch of thousands of values for each group and feature. The feature is part of the
    grouping key so that no single task has to merge the sketches of all features.
    """
    values = array(*(col(name).cast("double") for name in features))
    estimates = percentile_approx(
        "_value", [pct / 100 for pct in percentiles], accuracy
    )
    feature_stats = (
        df.select(group_col, posexplode(values).alias("_feature_no", "_value"))
        .groupBy(group_col, "_feature_no")
        .agg(count("_value").alias("n_values"), estimates.alias("approx_value"))
        .withColumns(
            {
                "feature": lit(list(features))[col("_feature_no")],
                "pct": lit(list(percentiles)),
            }
        )
    )
    exploded = feature_stats.select(
        group_col, "feature", "n_values", inline(arrays_zip("pct", "approx_value"))
    )
    return exploded.select(group_col, "feature", "pct", "n_values", "approx_value")


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over rows that have both; null if either is constant.

    Rows are exploded into pairs and partially aggregated in the same task, so each task shuffles one row per pair.
    """
    names = sorted(features)
    values = df.select(
        array(*(col(name).cast("double") for name in names)).alias("values")
    )
    exploded = values.select("values", posexplode("values").alias("a", "x"))
    value_pairs = (
        exploded.select("a", "x", posexplode("values").alias("b", "y"))
        .filter("a < b")
        .dropna()
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    aggs = count("*").alias("n_rows"), when(has_variance, correlation).alias(
        "correlation"
    )
    pair_stats = value_pairs.groupBy("a", "b").agg(*aggs)
    pairs = [(a, b, names[a], names[b]) for a, b in combinations(range(len(names)), 2)]
    all_pairs = create_small_dataframe(
        df.sparkSession, pairs, "a int, b int, feature_a string, feature_b string"
    )
    return (
        all_pairs.join(pair_stats, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["n_rows"])
    )
