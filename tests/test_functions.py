"""Tests for column expressions. The session time zone is not UTC, so these also verify time zone independence."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from stakewatch.functions import times
from stakewatch.functions.digests import row_digest
from stakewatch.functions.ratios import guarded_ratio, ratio_or_zero, integer_divide
from stakewatch.sources.tables import create_small_dataframe


def apply_column_function(spark, schema: str, rows: list[tuple], function) -> list:
    df = create_small_dataframe(spark, rows, schema)
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def test_time_conversions_use_utc(spark):
    # The third value is 02:30 UTC, a wall-clock time that falls in the session time zone's DST gap.
    epoch_ms = [0, 1_999, 1_741_487_400_123, -1, 1_738_367_999_999]
    timestamps = [datetime(1970, 1, 1) + timedelta(milliseconds=ms) for ms in epoch_ms]
    rows = [(ms,) for ms in (*epoch_ms, None)]
    assert apply_column_function(spark, "ms long", rows, times.ms_to_timestamp) == [
        *timestamps,
        None,
    ]
    assert apply_column_function(spark, "ms long", rows, times.ms_to_text) == [
        *(f"{ts:%Y-%m-%d %H:%M:%S}" for ts in timestamps),
        None,
    ]
    assert apply_column_function(spark, "ms long", rows, times.year_month) == [
        *(f"{ts:%Y-%m}" for ts in timestamps),
        None,
    ]
    round_trip_ms = apply_column_function(
        spark, "ms long", rows, lambda ms: times.text_to_ms(times.ms_to_text(ms))
    )
    assert round_trip_ms == [*(ms // 1000 * 1000 for ms in epoch_ms), None]


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        "",
        "n/a",
        "2024",
        "2024-01-01",
        "2024-02-30 00:00:00",
        "2024-01-01 25:00:00",
        "2024-01-01 00:00:00+01",
    ]
    assert apply_column_function(
        spark, "text string", list(zip(texts)), times.text_to_ms
    ) == [None] * len(texts)


def test_floor_ms_rounds_down_before_and_after_epoch(spark):
    assert apply_column_function(
        spark, "ms long", [(19,), (20,), (-1,)], lambda ms: times.floor_ms(ms, 10)
    ) == [10, 20, -10]


def test_ratios_handle_zero_and_null_operands(spark):
    rows = [(1.0, 4.0), (5.0, 0.0), (-5.0, -0.0), (0.0, 0.0), (None, 0.0), (1.0, None)]
    assert apply_column_function(spark, "a double, b double", rows, guarded_ratio) == [
        0.25,
        0,
        0,
        None,
        None,
        None,
    ]
    assert apply_column_function(spark, "a double, b double", rows, ratio_or_zero) == [
        0.25,
        0,
        0,
        0,
        0,
        0,
    ]
    assert apply_column_function(
        spark, "a long", [(2**62 + 3,)], lambda a: integer_divide(a, 2)
    ) == [2**61 + 1]


def test_row_digests_match_only_for_equal_rows(spark):
    distinct_rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("a ", None, 0.0),
        ("a", None, None),
    ]
    df = create_small_dataframe(
        spark,
        [*distinct_rows, ("a", None, -0.0)],
        "one string, other string, amount double",
    )
    assert df.select(row_digest(df.schema)).distinct().count() == len(distinct_rows)
