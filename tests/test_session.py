"""Test concurrent jobs and temporary settings on a shared SparkSession."""

from __future__ import annotations

import time

import pytest

from stakewatch.session import session_settings, run_concurrently
from tests.support import SimulatedCrash


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "monthly")
    try:
        assert run_concurrently(
            spark, spark.range(3).count, lambda: sc.getLocalProperty("owner")
        ) == [3, "monthly"]
    finally:
        sc.setLocalProperty("owner", None)


def test_failed_job_cancels_pending_jobs(spark):
    finished = []

    def fail() -> None:
        raise SimulatedCrash

    def run_slow_job() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, *[run_slow_job] * 20, at_once=1)
    assert len(finished) < 20


def test_session_settings_are_restored_after_failure(spark):
    with pytest.raises(SimulatedCrash), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        raise SimulatedCrash
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == ("8", None)
