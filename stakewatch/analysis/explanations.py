"""SHAP attribution reports: feature importance, direction of effect, and the top reasons a bet was flagged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from stakewatch.sources.scratch import staged


def _attributions(features: Sequence[str]) -> Column:
    """Build an array with one (attribution, feature, value) struct per feature."""
    struct_template = (
        "struct(`shap_{0}` AS attribution, '{0}' AS feature, double(`{0}`) AS value)"
    )
    return array(*(expr(struct_template.format(name)) for name in features))


def rank_feature_importance(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by mean absolute attribution. Return no rows if the input is empty."""
    feature_stats = [
        struct(
            (-avg(F.abs(f"shap_{name}"))).alias("negated_mean"),
            lit(name).alias("feature"),
            F.min(f"shap_{name}").alias("min_attribution"),
            F.max(f"shap_{name}").alias("max_attribution"),
        )
        for name in features
    ]
    summary = explained.agg(
        count("*").alias("n_rows"), sort_array(array(*feature_stats)).alias("ranking")
    )
    ranked = summary.filter("n_rows > 0").select(
        "n_rows", posexplode("ranking").alias("place", "influence")
    )
    return ranked.select(
        "influence.feature",
        "n_rows",
        F.abs("influence.negated_mean").alias("mean_abs_attribution"),
        "influence.min_attribution",
        "influence.max_attribution",
        (col("place") + 1).alias("feature_rank"),
    )


def compute_attribution_by_bin(
    explained: DataFrame, features: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute each feature's mean attribution per value bin, showing whether high or low values raise the score.

    Bin edges are approximate quantiles, and equal values fall in the same bin. Null values get a null ``band``.
    """
    bets = staged(
        explained.select(*features, *(f"shap_{name}" for name in features)),
        "explained-bets",
    )
    quantiles = [i / n_bins for i in range(1, n_bins)]
    bin_edges = bets.agg(
        array(
            *(
                percentile_approx(col(name).cast("double"), quantiles)
                for name in features
            )
        )
    )
    attributions = bets.select(
        posexplode(_attributions(features)).alias("place", "entry")
    )
    attributions = attributions.select(
        "entry.*", bin_edges.scalar()[col("place")].alias("edges")
    )
    value = col("value")
    bin_index = when(
        value.isNotNull(), size(F.filter("edges", lambda edge: edge < value))
    )
    return attributions.groupBy("feature", bin_index.alias("band")).agg(
        count("*").alias("n_rows"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg("attribution").alias("mean_attribution"),
    )


def get_top_reasons(
    explained: DataFrame, features: Sequence[str], n_reasons: int = 3
) -> DataFrame:
    """Return one row for each of a bet's top ``n_reasons`` positive attributions, ranked by ``reason_rank``."""
    positive_attributions = F.filter(
        _attributions(features), lambda entry: entry["attribution"] > 0
    )
    top_attributions = F.slice(
        sort_array(positive_attributions, asc=False), 1, n_reasons
    )
    reasons = explained.select(
        "*", posexplode(top_attributions).alias("place", "reason")
    )
    rank = (col("place") + 1).alias("reason_rank")
    return reasons.select(
        *explained.columns, rank, "reason.feature", "reason.value", "reason.attribution"
    )
