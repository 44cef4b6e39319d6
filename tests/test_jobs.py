"""Tests for the daily job, backfill and CLI, including idempotency and crash recovery."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from stakewatch import cli
from stakewatch.analysis import alerts
from stakewatch.plans.daily import DailyJob, ResponseSource, TableSource
from stakewatch.plans.deployment import Locations
from stakewatch.sources.csv_reports import write_csv
from stakewatch.sources.stores import BatchTable
from tests.builders import DAY, DAY_START_MS, make_raw_bet, make_decision_stump
from tests.support import SimulatedCrash, assert_same_rows, crashing, inject_failure


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_daily_job_is_idempotent(spark, exchange, tmp_path):
    job = DailyJob(
        spark,
        ResponseSource(exchange.path("api_responses")),
        Locations.of(exchange, str(tmp_path)),
    )
    with crashing(alerts, "write_alert_report"), pytest.raises(SimulatedCrash):
        job.run(DAY)
    assert collect_ids(job.history.read()) == [1, 2]
    with pytest.raises(ValueError, match="no complete report"):
        job.close(DAY)

    report = job.run(DAY).collect()
    assert [(alert.id, alert.daily_profit) for alert in report] == [(10, 600)]
    assert job.run(DAY).collect() == report
    assert collect_ids(job.history.read()) == [1, 2, 10, 20]
    assert dict(job.finished_days().collect()) == {DAY: 1}
    rejected_df = spark.read.parquet(
        f"{tmp_path}/landing/{DAY}/responses/is_rejected=true"
    )
    assert [row.response.body for row in rejected_df.collect()] == ["<html>"]
    assert collect_ids(spark.read.parquet(f"{tmp_path}/features/is_new=true")) == [
        10,
        20,
    ]


def test_backfill_recovers_from_crash_after_append_without_gaps_or_duplicates(
    spark, exchange, tmp_path
):
    job = DailyJob(
        spark,
        TableSource(exchange.path("raw_bets")),
        Locations.of(exchange, str(tmp_path)),
    )
    days = [DAY + timedelta(days=n) for n in range(4)]
    with crashing(alerts, "count_flagged_accounts", on_call=2), pytest.raises(
        SimulatedCrash
    ):
        job.catch_up(days[0], days[-1])
    assert dict(job.finished_days().collect()) == {DAY: 1}

    # Also simulate reruns of the first day that fail while overwriting its batch and its report.
    with pytest.raises(Exception, match="died midway"):
        job.history.appended.write(inject_failure(exchange.history), DAY.isoformat())
    with pytest.raises(Exception, match="died midway"):
        write_csv(inject_failure(job.reports()), f"{tmp_path}/alerts/batch_date={DAY}")
    job.catch_up(days[0], days[-1])
    assert dict(job.finished_days().collect()) == dict(zip(days, [1, 1, 1, 0]))
    assert collect_ids(job.history.read()) == [1, 2, 10, 11, 12, 20, 21, 22]
    reports_df = job.reports().select("batch_date", "id", "daily_profit")
    assert_same_rows(reports_df.collect(), zip(days, [10, 11, 12], [600, 500, 500]))


def test_multi_day_backfill_rejects_single_day_response_source(
    spark, exchange, tmp_path
):
    job = DailyJob(
        spark,
        ResponseSource(exchange.path("api_responses")),
        Locations.of(exchange, str(tmp_path)),
    )
    with pytest.raises(ValueError, match="several days"):
        job.catch_up(DAY, DAY + timedelta(days=1))


def test_reports_and_explanations_use_published_model(spark, exchange, tmp_path):
    BatchTable(spark, f"{tmp_path}/models").write(
        make_decision_stump(spark, threshold=0.5), "version-000000"
    )
    path_args = ["--data", exchange.folder, "--output", str(tmp_path)]
    cli.main(
        [
            *path_args,
            "daily",
            str(DAY),
            "--min-profit",
            "600",
            "--alerts-only",
            "--extended",
        ],
        spark,
    )
    assert not (tmp_path / "features").exists()
    assert collect_ids(
        spark.read.csv(f"{tmp_path}/alerts", header=True, inferSchema=True)
    ) == [10, 20]
    extended_report_df = spark.read.csv(
        f"{tmp_path}/analyst_alerts", header=True, inferSchema=True
    )
    assert dict(extended_report_df.select("id", "profit_ratio").collect()) == {
        10: 4,
        20: 1,
    }

    cli.main([*path_args, "explain", str(DAY)], spark)
    explanations_df = spark.read.parquet(f"{tmp_path}/explanations").select(
        "id", "flagged", "shap_profit_ratio"
    )
    assert_same_rows(explanations_df.collect(), [(10, True, 1.8), (20, True, 1.8)])
    cli.main([*path_args, "query", "alert_reasons"], spark)
    reasons_df = spark.read.parquet(f"{tmp_path}/queries/alert_reasons").filter(
        "reason_rank = 1"
    )
    assert collect_ids(reasons_df) == [10, 11, 12, 20, 21, 22]


def test_daily_command_reads_fetched_responses(spark, exchange, tmp_path, monkeypatch):
    suspicious_payload = json.dumps({"bets": [make_raw_bet(7, virtual_profit=400.0)]})

    def fake_fetch(slice_from: int, slice_to: int) -> list[tuple[int, str]]:
        return [
            (200, suspicious_payload if slice_from == DAY_START_MS else '{"bets": []}')
        ]

    monkeypatch.setattr(cli, "http_fetch", lambda url, headers, states: fake_fetch)
    path_args = ["--data", exchange.folder, "--output", str(tmp_path)]
    cli.main(
        [
            *path_args,
            "fetch",
            str(DAY),
            "--url",
            "https://bets.invalid",
            "--request-minutes",
            "120",
        ],
        spark,
    )
    cli.main(
        [
            *path_args,
            "daily",
            str(DAY),
            "--responses",
            f"{tmp_path}/responses/{{date}}",
        ],
        spark,
    )
    assert collect_ids(
        spark.read.csv(f"{tmp_path}/alerts", header=True, inferSchema=True)
    ) == [7]


def test_query_command_writes_result(spark, exchange, tmp_path):
    cli.main(
        [
            "--data",
            exchange.folder,
            "--output",
            str(tmp_path),
            "query",
            "clean_settled_bets",
        ],
        spark,
    )
    assert collect_ids(
        spark.read.parquet(f"{tmp_path}/queries/clean_settled_bets")
    ) == [1, 2]
