"""Test a stored tree model's scores and SHAP values against brute-force reference results."""

from __future__ import annotations

import math
import random
from itertools import combinations, count

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from stakewatch import schemas
from stakewatch.analysis.explanations import rank_feature_importance
from stakewatch.features.matrix import MODEL_INPUTS
from stakewatch.models.trees import ModelError, TreeModel
from stakewatch.queries import alerts, alerts_sql
from stakewatch.sources.tables import create_small_dataframe
from tests.builders import make_decision_stump, table
from tests.support import assert_same_rows, final_plan, run_sql

FEATURES = ("a", "b", "c", "d", "e")


def make_random_trees(rng: random.Random) -> dict[int, dict]:
    """Generate random trees, from a single leaf up to depth 8, whose paths often split on the same feature twice."""
    nodes, node_ids = {}, count(100, 7)

    def build_subtree(tree_id: int, depth: int, max_depth: int, cover: float) -> int:
        node_id = next(node_ids)
        node = {
            "node_id": node_id,
            "tree_id": tree_id,
            "node_depth": depth,
            "cover": cover,
            "threshold": 0.0,
        }
        if depth == max_depth or (depth > 1 and rng.random() < 0.35):
            links = dict.fromkeys(("yes_node", "no_node", "missing_node"), node_id)
            nodes[node_id] = (
                node | links | {"feature": "leaf", "leaf_value": rng.uniform(-1, 1)}
            )
        else:
            yes_frac = rng.uniform(0.05, 0.95)
            yes, no = (
                build_subtree(tree_id, depth + 1, max_depth, cover * frac)
                for frac in (yes_frac, 1 - yes_frac)
            )
            links = {
                "yes_node": yes,
                "no_node": no,
                "missing_node": rng.choice([yes, no]),
            }
            split = {
                "feature": rng.choice(FEATURES),
                "threshold": float(rng.randrange(4)),
                "leaf_value": 0.0,
            }
            nodes[node_id] = node | links | split
        return node_id

    for tree_id, max_depth in enumerate([0, 1, 3, 8, 8]):
        build_subtree(tree_id, 0, max_depth, 1000.0)
    return nodes


def expected_value(nodes: dict[int, dict], bet, known_features) -> float:
    def evaluate_node(node: dict) -> float:
        if node["feature"] == "leaf":
            return node["leaf_value"]
        if node["feature"] in known_features:
            value = bet[node["feature"]]
            branch = (
                "missing_node"
                if value is None
                else "yes_node" if value < node["threshold"] else "no_node"
            )
            return evaluate_node(nodes[node[branch]])
        children = nodes[node["yes_node"]], nodes[node["no_node"]]
        return (
            sum(evaluate_node(child) * child["cover"] for child in children)
            / node["cover"]
        )

    return sum(
        evaluate_node(node) for node in nodes.values() if node["node_depth"] == 0
    )


def shapley_value(nodes: dict[int, dict], bet, feature: str) -> float:
    other_features = [name for name in FEATURES if name != feature]
    return sum(
        (
            expected_value(nodes, bet, (*coalition, feature))
            - expected_value(nodes, bet, coalition)
        )
        / (len(FEATURES) * math.comb(len(other_features), size))
        for size in range(len(FEATURES))
        for coalition in combinations(other_features, size)
    )


@pytest.mark.parametrize("n_bets", [1, 60])
def test_scores_and_attributions_match_brute_force(spark, n_bets):
    rng = random.Random(4)
    nodes = make_random_trees(rng)
    rows = [
        [rng.choice([None, -1, 0, 1, 2, 3]) for _ in FEATURES] for _ in range(n_bets)
    ]
    bets_df = create_small_dataframe(
        spark, rows, "e long, d double, c int, b double, a double"
    ).coalesce(1)
    model = TreeModel.load(table(spark, schemas.MODEL_NODES, nodes.values()))
    explained_bets = model.explain(
        model.score(bets_df), (*FEATURES, "unused")
    ).collect()
    assert len(explained_bets) == n_bets
    for bet in explained_bets:
        log_odds = expected_value(nodes, bet, FEATURES)
        assert (bet.log_odds, bet.prob_1) == pytest.approx(
            (log_odds, 1 / (1 + math.exp(-log_odds))), abs=1e-12
        )
        assert (bet.base_value, bet.shap_unused) == pytest.approx(
            (expected_value(nodes, bet, ()), 0), abs=1e-12
        )
        for feature in FEATURES:
            assert bet[f"shap_{feature}"] == pytest.approx(
                shapley_value(nodes, bet, feature), abs=1e-12
            )


def test_model_without_splits_returns_base_value_and_zero_attribution(spark):
    leaf_df = (
        make_decision_stump(spark).where("node_id = 2").withColumn("node_depth", lit(0))
    )
    model = TreeModel.load(leaf_df)
    bet = model.explain(model.score(spark.range(1)), ["a"]).first()
    assert (bet.log_odds, bet.base_value, bet.shap_a) == (-2, -2, 0)


def test_probability_at_threshold_is_not_fraud_and_filter_does_not_rerun_udf(spark):
    bets_df = create_small_dataframe(spark, [(1.0,), (2.0,)], "profit_ratio double")
    filtered_df = (
        TreeModel.load(make_decision_stump(spark)).score(bets_df).where("prob_1 >= 0.5")
    )
    assert final_plan(filtered_df).count("ArrowEvalPython") == 1
    assert [(bet.prob_1, bet.predicted_labels) for bet in filtered_df.collect()] == [
        (0.5, 0)
    ]


def test_score_raises_on_missing_feature_column(spark):
    with pytest.raises(ModelError, match="lacks: profit_ratio"):
        TreeModel.load(make_decision_stump(spark)).score(spark.range(1))


def test_load_rejects_malformed_and_oversized_models(spark):
    df = make_decision_stump(spark)
    cyclic_df = df.withColumn(
        "no_node", when(col("node_id") == 1, col("node_id")).otherwise(col("no_node"))
    )
    for invalid_df in (
        df.limit(0),
        df.where("node_id > 1"),
        df.where("node_id < 3"),
        df.union(df),
        cyclic_df,
    ):
        with pytest.raises(ModelError):
            TreeModel.load(invalid_df)
    with pytest.raises(ModelError, match="more than 2 nodes"):
        TreeModel.load(df, max_nodes=2)


def test_feature_importance_is_empty_for_empty_input(spark):
    assert rank_feature_importance(
        create_small_dataframe(spark, [], "shap_a double"), ["a"]
    ).isEmpty()


@pytest.fixture(scope="module")
def explained(spark, awkward_dir):
    attributions_pdf = alerts.new_bet_attributions(spark, awkward_dir).toPandas()
    return attributions_pdf.rename(columns=lambda name: name.removeprefix("shap_"))


def test_base_value_plus_attributions_equals_log_odds_for_new_bets(
    explained, awkward_dir
):
    _, expected_scores = run_sql(
        f"SELECT id, log_odds FROM ({alerts_sql.NEW_BET_SCORING})", awkward_dir
    )
    assert_same_rows(zip(explained.id, explained.log_odds), expected_scores)
    total = explained.base_value + explained[list(MODEL_INPUTS)].sum(axis="columns")
    np.testing.assert_allclose(total, explained.log_odds, atol=1e-10)


def test_features_are_ranked_by_mean_absolute_attribution(
    spark, explained, awkward_dir
):
    summary = alerts.attribution_summary(spark, awkward_dir).collect()
    mean_abs_shap = explained[list(MODEL_INPUTS)].abs().mean()
    ranked_features = sorted(
        MODEL_INPUTS, key=lambda feature: (-mean_abs_shap[feature], feature)
    )
    expected = [
        (
            feature,
            len(explained),
            mean_abs_shap[feature],
            explained[feature].min(),
            explained[feature].max(),
            rank,
        )
        for rank, feature in enumerate(ranked_features, start=1)
    ]
    assert_same_rows(summary, expected)


def test_value_bands_are_disjoint_and_preserve_row_and_attribution_totals(
    spark, explained, awkward_dir
):
    all_bands_pdf = alerts.attribution_by_value(spark, awkward_dir).toPandas()
    for feature in MODEL_INPUTS:
        bands_pdf = all_bands_pdf[all_bands_pdf.feature == feature].sort_values("band")
        assert bands_pdf.n_rows.sum() == len(explained)
        assert (bands_pdf.n_rows * bands_pdf.mean_attribution).sum() == pytest.approx(
            explained[feature].sum()
        )
        non_null_pdf = bands_pdf.dropna()
        assert (
            non_null_pdf.max_value.to_numpy()[:-1]
            < non_null_pdf.min_value.to_numpy()[1:]
        ).all()
    band_sizes = (
        all_bands_pdf[all_bands_pdf.feature == "back_liquidity"].dropna().n_rows
    )
    assert list(band_sizes) == pytest.approx([band_sizes.mean()] * 10, rel=0.05)


def test_alert_reasons_are_top_three_features_by_attribution(
    spark, explained, awkward_dir
):
    reasons = alerts.alert_reasons(spark, awkward_dir).collect()
    _, flagged_bets = run_sql(
        f"SELECT id, prob_1 FROM ({alerts_sql.DAILY_ALERT_REPORT})", awkward_dir
    )
    expected = []
    for bet_id, prob_1 in flagged_bets:
        bet_mask = (explained.id == bet_id) & np.isclose(
            1 / (1 + np.exp(-explained.log_odds)), prob_1, rtol=1e-12
        )
        top_attributions = (
            explained.loc[bet_mask, list(MODEL_INPUTS)].iloc[0].nlargest(3)
        )
        expected += [
            (bet_id, rank, feature)
            for rank, feature in enumerate(top_attributions.index, start=1)
        ]
    assert_same_rows(
        [(row.id, row.reason_rank, row.feature) for row in reasons], expected
    )
