"""Test reading responses, slices and fraud lists, and writing reports. All malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stakewatch.analysis.feed_quality import (
    audit_slices,
    profile_json_fields,
    quarantine_invalid_bets,
)
from stakewatch.session import session_settings
from stakewatch.sources import scratch
from stakewatch.sources.csv_reports import read_csv, write_csv
from stakewatch.sources.fraud_list import FraudListError, load_fraud_list
from stakewatch.sources.tables import create_small_dataframe
from tests.builders import make_raw_bet, raw_bets, response, responses
from tests.support import assert_same_rows, inject_failure

BAD_BODIES = [
    None,
    "",
    "  ",
    "<html>down</html>",
    '{"error": "too many requests"}',
    '{"bets": null}',
    '{"bets": {"id": 1}}',
    '{"bets": "[]"}',
    '{"BETS": []}',
    '{"bets": [{"id": 1}, {"id": 2',
    '{"bets": [{"id": 1}]',
    '{"bets": [{"id": 1}]} <html>',
    '{"bets": [{"id": 1}]}{"bets": []}',
    '{"bets": [{"id": 1}]}, {"bets": []}',
    '{"bets": [{"id": 1}]}]',
    '{"bets": [{"id": 1}]}, {}] rest',
    '[{"bets": [{"id": 1}]}]',
    "{'bets': []}",
    '{"bets": [{"price": NaN}]}',
    '{"bets": [{"id": 1},]}',
    "null",
]


def test_field_profile_distinguishes_json_types(spark):
    bets = [
        {"id": 1, "ID": "1", "x": {"id": None}},
        {"id": 2.5e300, "x": [1]},
        {"id": None, "x": True},
        {},
    ]
    assert_same_rows(
        profile_json_fields(
            responses(spark, [response(1, bets), response(2, '{"bets": [{"y": 1}')])
        ).collect(),
        [
            ("id", "number", 2, 1, True),
            ("id", "null", 1, 1, True),
            ("ID", "string", 1, 3, False),
            ("x", "object", 1, 1, False),
            ("x", "array", 1, 1, False),
            ("x", "boolean", 1, 1, False),
        ],
    )


def test_valid_bets_pass_unchanged_and_invalid_bets_are_quarantined(spark, tmp_path):
    valid_bet = make_raw_bet(1, event_name=None, virtual_size=0.0)
    invalid_bet = make_raw_bet(2, price=1.0, virtual_profit=None)
    quarantine_invalid_bets(
        raw_bets(spark, [valid_bet, invalid_bet]),
        f"{tmp_path}/ok",
        f"{tmp_path}/faulty",
    )
    assert [row.asDict() for row in spark.read.parquet(f"{tmp_path}/ok").collect()] == [
        valid_bet
    ]
    quarantined = spark.read.parquet(f"{tmp_path}/faulty").collect()
    assert [row.asDict() for row in quarantined] == [
        invalid_bet | {"verdict": "bad_price"}
    ]


def test_fraud_list_lines_are_numbered_in_order_across_file_splits(spark, tmp_path):
    cases = [
        (" 12\t\r", 12, "ok"),
        ("+" + "0" * 30 + "7", 7, "ok"),
        (str(-(2**63)), -(2**63), "ok"),
        ("", None, "blank"),
        (" \r", None, "blank"),
        *(
            (text, None, "bad")
            for text in (
                str(2**63),
                "1.0",
                "1e3",
                "# 5",
                "1 2",
                "1\r2",
                "١",
                "+",
                "\f1",
            )
        ),
        *((str(n), n, "ok") for n in range(300)),
    ]
    path = tmp_path / "confirmed.txt"
    path.write_bytes("".join(f"{text}\n" for text, _, _ in cases).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines_df = load_fraud_list(spark, str(path)).select(
            "line_no", "line_text", "id", "verdict"
        )
        assert_same_rows(
            lines_df.collect(), [(n, *case) for n, case in enumerate(cases, start=1)]
        )
    with pytest.raises(FraudListError, match="line 4"):
        load_fraud_list(spark, str(path), strict=True)


def test_valid_fraud_list_loads_in_strict_mode(spark, tmp_path):
    path = tmp_path / "confirmed.txt"
    path.write_text("5\n5")
    assert [
        row.id for row in load_fraud_list(spark, str(path), strict=True).collect()
    ] == [5, 5]


EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    'a,"b"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "null",
    "\\N",
    "\U0001d400",
]


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.text('a ,"\\\n\r\té'), st.floats(allow_nan=False, allow_infinity=False)
        ),
        min_size=40,
    )
)
def test_report_round_trips_through_csv(spark, tmp_path, generated):
    values = [*((text, None) for text in EDGE_CASE_TEXTS), *generated]
    rows = [
        (n, text, datetime(2025, 3, 9, 2, 30, 0, 123_000), amount)
        for n, (text, amount) in enumerate(values)
    ]
    report_df = create_small_dataframe(
        spark, rows, "id long, text string, time timestamp_ntz, amount double"
    )
    assert [
        tuple(row)
        for row in write_csv(report_df, str(tmp_path)).orderBy("id").collect()
    ] == rows


def test_failed_overwrite_preserves_existing_report(spark, tmp_path):
    write_csv(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="died midway"):
        write_csv(inject_failure(spark.range(5)), str(tmp_path))
    assert read_csv(spark, str(tmp_path), "id long").count() == 2
    assert write_csv(spark.range(3), str(tmp_path)).count() == 3


def test_staged_tables_are_written_to_configured_checkpoint_dir(spark):
    (file,) = scratch.staged(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_staging_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(scratch.staged(spark.range(1), "before"))
    with scratch.staging_scope(spark):
        scoped_dir = get_table_dir(scratch.staged(spark.range(1), "inside"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
