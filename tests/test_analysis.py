"""Tests for report behaviour not covered by the reference SQL: approximations, sort order and skewed matches."""

from __future__ import annotations

import csv
import random
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from stakewatch.analysis import alerts
from stakewatch.analysis.activity import estimate_active_accounts
from stakewatch.analysis.collusion import opposing_pairs, passed_amounts
from stakewatch.analysis.feature_stats import PERCENTILES, estimate_percentiles
from stakewatch.features.matrix import MODEL_INPUTS, build_model_features
from stakewatch.models.trees import TreeModel
from stakewatch.queries import accounts, accounts_sql, common_sql, evaluation
from stakewatch.session import session_settings
from stakewatch.sources.tables import create_small_dataframe
from tests.builders import history, make_stored_bet, make_decision_stump
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def test_bet_at_both_thresholds_is_reported_as_back_equivalent(spark):
    bets = [
        make_stored_bet(1, customer_id=1, virtual_profit=300.0, side=False, price=1.5),
        make_stored_bet(2, customer_id=2, virtual_profit=299.5),
        make_stored_bet(
            3, customer_id=3, virtual_profit=900.0, virtual_size_matched=900.0
        ),
        make_stored_bet(4, customer_id=None, virtual_profit=900.0),
    ]
    (alert,) = alerts.find_alerts(
        build_model_features(history(spark, bets)),
        TreeModel.load(make_decision_stump(spark)),
    ).collect()
    assert (alert.id, alert.prob_1, alert.expected_company_saved_cost) == (1, 0.5, 30)
    assert (alert.side, alert.price, alert.virtual_size_matched) == (0, 3, 50)


def test_report_is_globally_sorted_across_balanced_files(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (n, rng.randrange(3), rng.choice([0.5, 0.9]), rng.choice([300.0, 1000.0]))
        for n in range(200)
    ]
    rows += [rows[0]] * 200
    flagged_df = create_small_dataframe(
        spark, rows, "id long, customer_id long, prob_1 double, daily_profit double"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        alerts.write_alert_report(flagged_df, str(tmp_path))
    rows_per_file = [
        list(csv.DictReader(file.read_text().splitlines()))
        for file in sorted(tmp_path.glob("*/*.csv"))
    ]
    written_ids = [int(row["id"]) for file_rows in rows_per_file for row in file_rows]
    assert max(map(len, rows_per_file)) < 100
    assert written_ids == [
        row[0]
        for row in sorted(rows, key=lambda row: (-row[3], -row[1], -row[2], row[0]))
    ]


@pytest.mark.parametrize("crowded_from", [1, 12])
def test_skew_handling_preserves_all_opposing_pairs(spark, tmp_path, crowded_from):
    rng = random.Random(7)
    bets = [
        make_stored_bet(
            n,
            rng.choice([0, 0, 0, 1, 1, *range(12)]),
            customer_id=rng.choice([None, *range(14)]),
            state=rng.choice([4, 5]),
            side=rng.random() < 0.5,
            market_id=rng.choice([1, 2]),
            selection_name=rng.choice([None, "Reds"]),
        )
        for n in range(500)
    ]
    history_df = history(spark, bets)
    pq.write_table(history_df.toArrow(), tmp_path / "bet_history.parquet")
    assert_matches_sql(
        opposing_pairs(history_df, crowded_from=crowded_from),
        accounts_sql.OPPOSING_ACCOUNT_PAIRS,
        tmp_path,
    )


def test_skewed_matches_do_not_cause_join_explosion(spark):
    """A naive self-join on the two skewed matches would produce five billion rows."""
    participants_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS customer_id", "id % 2 AS matched_date"
    )
    participants_df = participants_df.union(
        create_small_dataframe(
            spark, [(0, 7), (1, 7)], "customer_id long, matched_date long"
        )
    )
    constants = {
        "market_id": 1,
        "market_start_time": 0,
        "price": 2.0,
        "event_name": "Final",
        "selection_name": "Reds",
    }
    bets_df = participants_df.selectExpr(
        "*", "customer_id % 2 = 0 AS side", "4 + customer_id % 2 AS state"
    )
    bets_df = bets_df.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    assert [tuple(row) for row in opposing_pairs(bets_df).collect()] == [
        (0, 1, 3, 1, 0, 7, 0)
    ]


def test_passed_amounts_are_computed_only_for_opposing_pair_matches(
    spark, staging_folder
):
    loss_fields = {"state": 5, "side": False, "virtual_profit": -100.0}
    bets = [make_stored_bet(n, n, customer_id=1) for n in range(3)]
    bets += [make_stored_bet(10 + n, n, customer_id=2, **loss_fields) for n in range(3)]
    # A winner outside the pair takes half of the first match's winnings; the last match's loss is later voided.
    bets += [
        make_stored_bet(20, 0, customer_id=3),
        make_stored_bet(12, 60, customer_id=2, state=6),
    ]
    unopposed_bets = [make_stored_bet(n, n, customer_id=n) for n in range(100, 1100)]
    assert_same_rows(
        passed_amounts(history(spark, bets + unopposed_bets)).collect(),
        [(1, 2, 150, 0, 1, 150)],
    )
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in staging_folder.glob("*/*.parquet")
        )
        < len(unopposed_bets) / 10
    )


def test_approx_active_accounts_is_exact_for_small_groups(spark, awkward_dir):
    estimates_df = accounts.approx_active_accounts(
        spark, awkward_dir
    ).withColumnRenamed("approx_accounts", "n_accounts")
    assert_matches_sql(estimates_df, accounts_sql.EXACT_ACTIVE_ACCOUNTS, awkward_dir)


def test_large_group_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    bets_df = spark.range(150_000).selectExpr(
        "id AS customer_id",
        "4 AS state",
        "id AS matched_date",
        "'Darts' AS event_type_name",
    )
    estimates, estimates_with_duplicates = (
        {row.approx_accounts for row in estimate_active_accounts(df).collect()}
        for df in (bets_df, bets_df.union(bets_df).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert list(estimates) == [pytest.approx(150_000, rel=0.03)]


def test_approx_percentiles_are_within_rank_tolerance(spark, awkward_dir):
    sql = f"""
        SELECT if(matched_date < {common_sql.CUTOFF_MS}, 'older', 'newer'), {common_sql.MODEL_INPUTS}
        FROM {common_sql.HISTORY_FEATURES} WHERE matched_date IS NOT NULL
    """
    _, bets = run_sql(sql, awkward_dir)
    estimates = {
        row[:3]: row[3:]
        for row in evaluation.approx_feature_quantiles(spark, awkward_dir).collect()
    }
    assert len(estimates) == 2 * len(MODEL_INPUTS) * len(PERCENTILES)
    for period in ("older", "newer"):
        for col_index, feature in enumerate(MODEL_INPUTS, start=1):
            values = sorted(
                bet[col_index]
                for bet in bets
                if bet[0] == period and bet[col_index] is not None
            )
            for pct in PERCENTILES:
                n_values, estimate = estimates[period, feature, pct]
                value_tol = 1e-9 * abs(estimate)
                rank_tol = 0.001 * n_values + 1
                min_rank = bisect_left(values, estimate - value_tol) + 1
                max_rank = bisect_right(values, estimate + value_tol)
                assert n_values == len(values) and min_rank <= max_rank
                assert (
                    min_rank - rank_tol <= n_values * pct / 100 <= max_rank + rank_tol
                )


def test_single_group_sketches_are_merged_in_multiple_tasks(spark):
    features = {f"times_{n}": col("id") * n for n in range(1, 13)} | {
        "blank": lit(None)
    }
    df = spark.range(1, 101).withColumns({"period": lit("all"), **features})
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        medians_df = estimate_percentiles(df, "period", list(features), [50])
        rows = medians_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [("all", f"times_{n}", 50, 100, 50 * n) for n in range(1, 13)],
    )
    assert len({row.task for row in rows}) >= 4
