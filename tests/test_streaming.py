"""Test streaming recovery: each job crashes between writing and committing its second micro-batch, then restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from stakewatch import schemas
from stakewatch.functions.times import DAY_MS, HOUR_MS
from stakewatch.models.trees import TreeModel
from stakewatch.streaming.bets import (
    AccountTotals,
    LatestBetState,
    OpposingBets,
    SliceTotals,
)
from stakewatch.streaming.inbox import Inbox, StreamJob
from stakewatch.streaming.responses import ResponseIngest, SliceAlerts
from tests.builders import DAY_START_MS, make_raw_bet, raw_bets, response, responses
from tests.support import assert_same_rows, crashing

A_YEAR_EARLIER = -365 * 24 * 60


def run_with_crash(job: StreamJob, first_batch, second_batch, third_batch):
    inbox = Inbox(first_batch.sparkSession, f"{job.path}/inbox", first_batch.schema)
    job.replay([first_batch], inbox)
    inbox.deliver(second_batch)
    with crashing(job, "store", after=True), pytest.raises(StreamingQueryException):
        job.catch_up(inbox)
    return job.replay([third_batch], inbox)


def test_responses_are_ingested_exactly_once(spark, exchange, tmp_path):
    job = ResponseIngest(str(tmp_path), exchange.accounts, exchange.rates)
    page = [make_raw_bet(1, currency_rate=2.0)]
    batches = (
        [response(1, page)],
        [response(2, page), response(3, "<html>")],
        [response(4, [])],
    )
    bets_df = run_with_crash(job, *(responses(spark, rows) for rows in batches))
    assert_same_rows(
        bets_df.select("response_id", "virtual_profit", "pt").collect(),
        [(1, 50, 0.5), (2, 50, 0.5)],
    )
    assert [row.response_id for row in job.quarantine.read().collect()] == [3]


def test_slice_alerts_have_no_lookahead_and_are_emitted_once(spark, exchange, tmp_path):
    model = TreeModel.load(exchange.model_nodes)
    job = SliceAlerts(
        str(tmp_path),
        exchange.accounts,
        exchange.rates,
        exchange.path("bet_history"),
        model,
    )
    pages = [
        response(
            n,
            [make_raw_bet(10 + n, 240 * n, virtual_profit=200.0)],
            DAY_START_MS + 4 * HOUR_MS * n,
        )
        for n in range(3)
    ]
    batches = [pages[1], pages[0]], [pages[2]], [response(9, "<html>")]
    alerts_df = run_with_crash(job, *(responses(spark, rows) for rows in batches))
    expected = [
        (page["slice_from"], 10 + n, 300 + 200 * n) for n, page in enumerate(pages)
    ]
    assert_same_rows(
        alerts_df.select("slice_from", "id", "daily_profit").collect(), expected
    )
    assert sorted(row.id for row in job.history.read().collect()) == [1, 2, 10, 11, 12]


def test_late_update_does_not_overwrite_newer_state(spark, tmp_path):
    batches = (
        [make_raw_bet(1, 5)],
        [make_raw_bet(1, 5, state=6, virtual_profit=None)],
        [make_raw_bet(1, A_YEAR_EARLIER, state=2)],
    )
    bets_df = run_with_crash(
        LatestBetState(spark, str(tmp_path)),
        *(raw_bets(spark, rows) for rows in batches),
    )
    assert_same_rows(
        bets_df.collect(),
        [(1, 10, 6, None, DAY_START_MS - 365 * DAY_MS, DAY_START_MS + 300_000)],
    )


def test_slice_totals_deduplicate_redelivered_updates(spark, tmp_path):
    won = make_raw_bet(1)
    lost = make_raw_bet(1, state=5)
    unconvertible = make_raw_bet(2, A_YEAR_EARLIER, currency_rate=0.0)
    batches = [won, won], [won, lost], [lost, unconvertible]
    totals_df = run_with_crash(
        SliceTotals(spark, str(tmp_path)), *(raw_bets(spark, rows) for rows in batches)
    )
    assert_same_rows(
        totals_df.collect(),
        [
            (DAY_START_MS, "Darts", 2, 1, 200, 200),
            (DAY_START_MS - 365 * DAY_MS, "Darts", 1, 1, 0, 0),
        ],
    )


def test_account_totals_do_not_double_count_batches(spark, exchange, tmp_path):
    job = AccountTotals(spark, str(tmp_path))
    job.start_from(exchange.history)
    job.start_from(exchange.history)
    batches = (
        [make_raw_bet(5, currency_rate=0.0)],
        [make_raw_bet(6, currency_rate=2.0)] * 2,
        [make_raw_bet(7, A_YEAR_EARLIER)],
    )
    totals_df = run_with_crash(job, *(raw_bets(spark, rows) for rows in batches))
    assert_same_rows(
        totals_df.filter("customer_id = 10").collect(),
        [(10, 4, 3, 300, 300, DAY_START_MS - 365 * DAY_MS)],
    )


def test_opposing_bets_are_paired_once_across_batches(spark, tmp_path):
    job = OpposingBets(spark, str(tmp_path))
    back = make_raw_bet(1, event_name=None)
    lay = make_raw_bet(2, event_name=None, side=False, customer_id=20)
    batches = (
        [back],
        [lay, back],
        [back | {"id": 3}, lay | {"id": 4, "customer_id": 10}, lay | {"price": 3.0}],
    )
    pairs_df = run_with_crash(job, *(raw_bets(spark, rows) for rows in batches))
    expected = [(1, 2, False), (1, 4, True), (3, 2, False), (3, 4, True)]
    assert_same_rows(
        pairs_df.select("back_id", "lay_id", "same_account").collect(), expected
    )
    assert job.pairs.read().count() == 4


def test_running_job_splits_backlog_into_micro_batches(spark, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/inbox", schemas.SERVICE_BETS, max_batch_bytes=1)
    for bet_id in range(2):
        inbox.deliver(raw_bets(spark, [make_raw_bet(bet_id)]))
    job = LatestBetState(spark, str(tmp_path))
    query = job.start(inbox, every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.read().select("batch_id").distinct().count() == 2
