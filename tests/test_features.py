"""Tests for bet features against hand-computed expected values."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, lit, sequence, when

from stakewatch import schemas
from stakewatch.features import accounts
from stakewatch.features.bets import add_bet_features, clean_bets, add_back_equivalents
from stakewatch.features.codes import add_category_codes
from stakewatch.features.matrix import (
    CANDIDATE_INPUTS,
    build_all_features,
    build_candidate_features,
    build_model_features,
    union_with_batch,
    write_feature_tables,
)
from stakewatch.features.new_bets import (
    PERIOD_MS,
    HistoryWithTotals,
    build_new_bet_features,
    compute_period_totals,
)
from stakewatch.features.prepare import prepare_batch
from stakewatch.features.refresh import DayWindowTable
from stakewatch.features.timelines import add_features
from stakewatch.models.trees import TreeModel
from stakewatch.operators.joins import keep_matched
from stakewatch.operators.shards import MIN_SHARD_ROWS_SETTING
from stakewatch.queries.common import build_batch
from stakewatch.queries.features import account_day_window, model_input_matrix
from stakewatch.session import session_settings
from stakewatch.sources.scratch import staged
from stakewatch.sources.stores import BatchTable, BetHistory
from stakewatch.sources.tables import InputTables, create_small_dataframe
from tests.builders import (
    DAY_START_MS,
    history,
    make_raw_bet,
    raw_bets,
    make_stored_bet,
    make_decision_stump,
)
from tests.support import assert_same_rows, final_plan


def collect_sorted_by_id(df, *columns) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("id", *columns).select(*columns).collect()]


def test_model_features_match_hand_computed_values(spark):
    columns = (
        "customer_id",
        "state",
        "side",
        "price",
        "virtual_size",
        "virtual_size_matched",
        "virtual_profit",
    )
    bets = [
        make_stored_bet(
            bet_id, minute, total_matched=total_matched, **dict(zip(columns, values))
        )
        for bet_id, minute, *values, total_matched in [
            (1, 0, 10, 4, True, 3, 100, 100, 200, 1000),
            (2, 30, 20, 5, False, 3, 100, 100, -200, 1000),
            (3, 720, 10, 4, False, 5, 100, 100, 100, 0),
            (4, 720, 10, 5, True, 3.75, 50, 50, -50, 500),
            (5, 3000, 30, 4, True, 2, 10, 0, 0, 0),
            (6, 3010, 30, 4, True, 2, 10, 0, 5, 100),
            (7, 60, 10, 2, True, 2, 10, 10, 0, 100),
            (8, 60, 20, 4, True, 2, None, 10, 10, 100),
        ]
    ]
    features_df = build_model_features(history(spark, bets)).select(
        *("id", "stake", "back_price", "profit_ratio", "total_matched_ratio"),
        *(
            "daily_profit",
            "daily_stakes",
            "daily_roi",
            "num_of_client_bets_before_bet",
            "total_client_roi_before_bet",
        ),
        *("num_of_selection_bets_before", "avg_price_1h", "price_ratio"),
    )
    expected = [
        (1, 100, 3, 2, 0.1, 250, 550, 5 / 11, 0, 2, 0, 2.25, 4 / 3),
        (2, 200, 1.5, -1, 0.2, -200, 200, -1, 0, -1, 1, 1.5, 1),
        (3, 400, 1.25, 0.25, 0, 50, 450, 1 / 9, 1, 0.6, 2, 2.5, 0.5),
        (4, 50, 3.75, -1, 0.1, 50, 450, 1 / 9, 2, 5 / 11, 3, 2.5, 1.5),
        (5, 0, 2, None, None, 5, 0, 0, 0, None, 4, 2, 1),
        (6, 0, 2, 0, 0, 5, 0, 0, 1, None, 5, 2, 1),
    ]
    assert_same_rows(features_df.collect(), expected)


def test_lay_bets_convert_to_back_equivalents_including_price_one(spark):
    bets_df = clean_bets(
        history(
            spark,
            [
                make_stored_bet(1, side=False, price=1.0),
                make_stored_bet(2, side=False, price=5.0),
            ],
        )
    )
    assert collect_sorted_by_id(
        add_back_equivalents(bets_df), "stake", "back_price"
    ) == [(0, None), (400, 1.25)]


def test_nulls_propagate_only_to_dependent_features(spark):
    bets = [
        make_stored_bet(1, 0, virtual_profit=1.0, selection_name=None),
        make_stored_bet(2, 1, virtual_profit=None, selection_name=None),
        make_stored_bet(3, 2, virtual_profit=2.0, market_id=None),
        make_stored_bet(4, 3, customer_id=None),
        make_stored_bet(5, 4, matched_date=None),
    ]
    account_columns = ("total_client_profit_before_bet", "daily_profit")
    selection_columns = ("total_selection_bets_num", "num_of_selection_bets_before")
    assert collect_sorted_by_id(
        build_model_features(history(spark, bets)), *account_columns, *selection_columns
    ) == [
        (1, 3, 2, 0),
        (None, 3, 2, 1),
        (3, 3, None, None),
        (None, None, 2, 0),
        (None, None, 2, None),
    ]


def test_candidate_features_at_window_frame_boundaries(spark):
    week_minutes = 7 * 24 * 60
    bets = [
        make_stored_bet(1, 0, price=2.0),
        make_stored_bet(2, 10, price=4.0),
        make_stored_bet(3, 10, price=9.0),
        make_stored_bet(4, week_minutes, price=3.0, virtual_profit=-100.0),
        make_stored_bet(5, 5, customer_id=None, market_id=None),
    ]
    history_df = history(spark, bets).withColumn(
        "competition_name", when(col("id") < 5, "Cup")
    )
    assert collect_sorted_by_id(
        build_candidate_features(history_df), *CANDIDATE_INPUTS
    ) == [
        (4, 100, 0.5, None, 7),
        (4, 300, 0.5, 2, 7),
        (4, 300, 0.5, 2, 7),
        (4, 100, 0.5, None, 7),
        (None, None, None, None, None),
    ]


def test_point_in_time_stats_include_only_previously_settled_bets(spark):
    bets = [
        make_stored_bet(1, 0, settled_date="2025-03-16 00:10:00"),
        make_stored_bet(2, 10, settled_date="not a time"),
        make_stored_bet(3, 11),
        make_stored_bet(4, 11, matched_date=None),
        make_stored_bet(5, 12),
    ]
    stats_df = accounts.add_point_in_time_stats(clean_bets(history(spark, bets)))
    assert collect_sorted_by_id(stats_df, "known_bets", "known_roi") == [
        (0, None),
        (0, None),
        (1, 1),
        (None, None),
        (3, 1),
    ]


def test_category_codes_follow_code_point_and_numeric_order(spark, tiny_shards):
    names = ["b", None, "a", "B", "a ", "\U0001d400", "Ｚ", "a"]
    df = create_small_dataframe(
        spark,
        [(n, name, 12 - n) for n, name in enumerate(names)],
        "id long, name string, account long",
    )
    code_columns = {"name": "name_code", "account": "account_code"}
    encoded_rows = collect_sorted_by_id(
        add_category_codes(df, df, code_columns), *code_columns.values()
    )
    assert encoded_rows == list(zip([3, -1, 1, 0, 2, 5, 4, 1], range(7, -1, -1)))


def test_prepare_batch_enriches_bets_and_validates_schema(spark):
    account_rows = [(10, "AAA", 0.1, 0.0), (20, "aaa", 0.2, 0.0), (20, None, 0.3, 0.0)]
    accounts_df = create_small_dataframe(spark, account_rows, schemas.ACCOUNTS.toDDL())
    rates_df = create_small_dataframe(
        spark, [(2, "AAA", 2.5), (1, "AAA", 9.0)], schemas.CURRENCY_RATES.toDDL()
    )
    raw_df = raw_bets(
        spark,
        [
            make_raw_bet(
                1,
                currency_rate=4.0,
                creation_date=DAY_START_MS + 1_999,
                matched_date=DAY_START_MS + 2_000,
            ),
            make_raw_bet(2, customer_id=20, currency_rate=0.0),
            make_raw_bet(3, customer_id=None),
        ],
    )
    batch_df = prepare_batch(raw_df, accounts_df, rates_df)
    assert collect_sorted_by_id(
        batch_df,
        "id",
        "pt",
        "currency_ref_rate",
        "virtual_profit",
        "total_matched",
        "bet_channel",
    ) == [
        (1, 0.1, 2.5, 25, 1000, "web"),
        (2, 0.2, None, None, 1000, "web"),
        (2, 0.3, None, None, 1000, "web"),
        (3, None, None, 100, 1000, "web"),
    ]
    assert collect_sorted_by_id(
        add_bet_features(clean_bets(batch_df)), "bet_create_matched_timedifference"
    ) == [(1_000,), (0,)]
    with pytest.raises(
        schemas.SchemaError, match="id is string, not bigint; price is missing"
    ):
        prepare_batch(
            raw_df.drop("price").withColumn("id", lit("1")), accounts_df, rates_df
        )


def test_earlier_versions_of_batch_bets_are_flagged_new_and_ordered_first(
    spark, tmp_path
):
    history_df = history(
        spark,
        [make_stored_bet(1, pt=0.9), make_stored_bet(2, 1), make_stored_bet(3, 2)],
    )
    batch_df = history(
        spark, [make_stored_bet(1, virtual_profit=-1.0), make_stored_bet(2, state=6)]
    ).withColumn("extra", lit("x"))
    write_feature_tables(history_df, batch_df, str(tmp_path))
    columns = (
        "id",
        "num_of_client_bets_before_bet",
        "num_of_selection_bets_before",
        "pt",
        "extra",
    )
    new_rows, old_rows = (
        collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/is_new={flag}"), *columns)
        for flag in ("true", "false")
    )
    assert new_rows == [(1, 0, 0, 0.9, None), (1, 1, 1, 0.5, "x"), (2, 2, 2, 0.5, None)]
    assert old_rows == [(3, 3, 3, 0.5, None)]


def test_flagging_new_bets_stages_only_ids_of_earlier_versions(spark, staging_folder):
    history_df = history(spark, [make_stored_bet(bet_id) for bet_id in (None, 1, 1, 2)])
    batch_df = history(spark, [make_stored_bet(bet_id) for bet_id in (None, 1, 3, 3)])
    flags = collect_sorted_by_id(
        build_all_features(history_df, batch_df), "id", "is_new"
    )
    assert (
        flags == [(None, True)] * 2 + [(1, True)] * 3 + [(2, False)] + [(3, True)] * 2
    )
    assert not any(
        "price" in pq.read_schema(file).names
        for file in staging_folder.glob("*/*.parquet")
    )


def test_duplicates_of_unrelated_bet_do_not_affect_scores(spark):
    versions = [
        make_stored_bet(n, customer_id=n, market_id=n, virtual_profit=profit)
        for n in range(20)
        for profit in (50.0, 300.0)
    ]
    unrelated_df = history(spark, [make_stored_bet(99, customer_id=99, market_id=99)])
    model = TreeModel.load(make_decision_stump(spark, "total_client_roi_before_bet"))

    def score_with_duplicates(n_copies: int) -> list:
        duplicates_df = unrelated_df.select(
            "*", explode(sequence(lit(1), lit(n_copies)))
        ).drop("col")
        return (
            model.score(
                build_model_features(history(spark, versions).union(duplicates_df))
            )
            .filter("id < 99")
            .collect()
        )

    with session_settings(spark, {MIN_SHARD_ROWS_SETTING: "200"}):
        assert_same_rows(score_with_duplicates(5_000), score_with_duplicates(1))


def test_history_pruning_preserves_new_bet_features(spark, awkward_dir):
    tables = InputTables(spark, awkward_dir)
    batch_df = staged(build_batch(tables).sample(0.1, seed=1), "batch")
    expected = keep_matched(
        build_model_features(union_with_batch(tables.history, batch_df)),
        batch_df,
        ["id"],
    ).collect()
    assert any(not row.from_batch for row in expected)
    assert_same_rows(
        build_new_bet_features(tables.history, batch_df).collect(), expected
    )
    totals_df = compute_period_totals(tables.history)
    assert_same_rows(
        build_new_bet_features(
            tables.history, batch_df, totals_df, n_buckets=16
        ).collect(),
        expected,
    )


def test_stored_totals_avoid_scanning_old_bets_and_refresh_on_batch_overwrite(
    spark, tmp_path
):
    old_bet_minute = -100 * 24 * 60
    history(
        spark,
        [
            make_stored_bet(0, old_bet_minute),
            make_stored_bet(1, old_bet_minute, market_id=7),
        ],
    ).write.parquet(f"{tmp_path}/base")
    bet_history = BetHistory(
        f"{tmp_path}/base", BatchTable(spark, f"{tmp_path}/appended")
    )
    history_with_totals = HistoryWithTotals(
        bet_history, BatchTable(spark, f"{tmp_path}/totals")
    )
    for n_appended in (1, 3):
        bet_history.appended.write(
            history(
                spark, [make_stored_bet(2, old_bet_minute, market_id=7)] * n_appended
            ),
            "a",
        )
        features_df = history_with_totals.features_of(
            history(spark, [make_stored_bet(3)]), "b"
        )
        assert collect_sorted_by_id(features_df, "num_of_client_bets_before_bet") == [
            (2 + n_appended,)
        ]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        (scan,) = (
            line
            for line in final_plan(features_df).splitlines()
            if f"{tmp_path}/base" in line
        )
    assert (
        f"GreaterThanOrEqual(matched_date,{DAY_START_MS - DAY_START_MS % PERIOD_MS})"
        in scan
    )


def test_incremental_window_refresh_matches_full_recomputation(
    spark, data_root, tmp_path
):
    tables = InputTables(spark, f"{data_root}/sf0.001")
    batch_df = staged(build_batch(tables), "batch")
    day_windows = DayWindowTable(spark, str(tmp_path))
    day_windows.start(tables.history)
    day_windows.add(batch_df.filter("side"), "backs")
    day_windows.add(batch_df.filter("NOT side"), "lays")
    day_windows.add(batch_df.filter("side"), "backs")
    all_bets_df = clean_bets(
        tables.history.unionByName(batch_df, allowMissingColumns=True)
    )
    columns = ("id", "matched_date", "daily_profit", "daily_stakes", "daily_roi")
    assert collect_sorted_by_id(
        day_windows.table.read(), *columns
    ) == collect_sorted_by_id(
        add_features(all_bets_df, accounts.day_window_features()), *columns
    )


def test_model_input_plan_has_two_shuffles_and_no_python_udfs(spark, data_root):
    plan = final_plan(model_input_matrix(spark, f"{data_root}/sf0.001"))
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("FileScan")) == (
        2,
        2,
        1,
    )
    assert "Python" not in plan
    assert "PushedFilters: [In(state, [4,5]), IsNotNull(virtual_size)]" in plan


def test_full_rows_are_shuffled_twice_when_sharded_without_auto_broadcast(
    spark, data_root
):
    tables = InputTables(spark, f"{data_root}/sf0.001")
    with session_settings(
        spark,
        {MIN_SHARD_ROWS_SETTING: "50", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        execution = build_all_features(
            tables.history, staged(build_batch(tables), "batch")
        )._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        "_shard" in plan
        and sum("bet_channel" in columns for columns in shuffle_inputs) == 2
    )


def test_feature_tables_use_concurrent_writers_to_avoid_partition_sort(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    max_writers_by_path = {}

    def spy_on_write(writer, path, **options):
        max_writers_by_path[path] = int(spark.conf.get(config_key))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    with session_settings(spark, {config_key: "0"}):
        written_df = write_feature_tables(
            history(spark, [make_stored_bet(1)]),
            history(spark, [make_stored_bet(2)]),
            str(tmp_path),
        )
        assert (
            max_writers_by_path[str(tmp_path)] > 2 and spark.conf.get(config_key) == "0"
        )
    assert collect_sorted_by_id(written_df, "is_new") == [(False,), (True,)]


def test_passthrough_columns_are_packed_for_windows_and_restored_unchanged(spark):
    versions = [
        make_stored_bet(1, handicap=handicap, pt=pt)
        for handicap, pt in [(1.5, 0.1), (None, None), (-2.0, 0.3)]
    ]
    history_df = history(spark, versions)
    batch_df = history(spark, [make_stored_bet(2, 1, bet_channel=None)])
    features_df = build_all_features(history_df, batch_df)
    bets_df = clean_bets(history_df.union(batch_df))
    plan = spark._jvm.PythonSQLUtils.explainString(
        features_df._jdf.queryExecution(), "formatted"
    )
    window_inputs = re.findall(r"\) Window\nInput \[\d+\]: (.*)", plan)
    assert window_inputs and not any(
        "handicap" in columns or "pt_from_me" in columns for columns in window_inputs
    )
    assert features_df.dtypes[: len(bets_df.columns)] == bets_df.dtypes
    assert_same_rows(features_df.select(*bets_df.columns).collect(), bets_df.collect())
    assert collect_sorted_by_id(
        features_df, "handicap", "num_of_client_bets_before_bet"
    ) == [(None, 0), (-2.0, 1), (1.5, 2), (0.0, 3)]


def test_account_window_scan_prunes_string_columns(spark, data_root):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(account_day_window(spark, f"{data_root}/sf0.001"))
    assert "string" not in plan.split("ReadSchema:")[1]
