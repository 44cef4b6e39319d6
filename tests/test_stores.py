"""Test that table writes are idempotent and safe to interrupt."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stakewatch.plans.upkeep import CurrentBets, FraudLabels
from stakewatch.sources.fraud_list import validate_lines
from stakewatch.sources.keyed_tables import (
    KeyedTable,
    RangePartitioning,
    resolve_by_aggregates,
)
from stakewatch.sources.stores import BatchTable
from stakewatch.sources.tables import create_small_dataframe
from tests.builders import history, make_stored_bet
from tests.support import assert_same_rows, inject_failure


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }


def test_batch_overwrite_preserves_other_batches_and_allows_schema_evolution(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    table.write(spark.range(2), "2025-03-16")
    original_mtimes = get_parquet_mtimes(f"{tmp_path}/batch_id=2025-03-16")
    table.write(spark.range(9), "2025-03-17")
    table.write(spark.range(1).withColumn("channel", lit("web")), "2025-03-17")
    expected = [
        (0, None, "2025-03-16"),
        (1, None, "2025-03-16"),
        (0, "web", "2025-03-17"),
    ]
    assert_same_rows(table.read().collect(), expected)
    assert get_parquet_mtimes(f"{tmp_path}/batch_id=2025-03-16") == original_mtimes


def test_read_skips_uncommitted_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(spark.range(1), "done")
    table.write(spark.range(5), "torn")
    (success_marker,) = tmp_path.glob("*torn/*/_SUCCESS")
    success_marker.unlink()
    assert_same_rows(table.read().collect(), [(0, "done")])


def test_failed_overwrite_preserves_existing_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(spark.range(2), "day")
    with pytest.raises(Exception, match="died midway"):
        table.write(inject_failure(spark.range(5)), "day")
    assert_same_rows(table.read().collect(), [(0, "day"), (1, "day")])


def test_write_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError, match="batch id"):
        BatchTable(spark, str(tmp_path)).write(spark.range(1), "a/../../b")


def test_merge_stays_idempotent_after_partition_compaction(spark, tmp_path):
    totals = KeyedTable(
        spark, str(tmp_path), ["key"], RangePartitioning("key", 10), max_changes=2
    )
    batches = {
        "none": [],
        "z": [(1, 1), (None, 1)],
        "y": [(1, 2), (1, 3)],
        "x": [(2, 1), (1, 1)],
        "w": [(None, 5)],
    }
    batches |= {"v": [(2, 1), (-30, 4)]}
    expected: dict[int | None, int] = {}
    for batch_id, rows in batches.items():
        totals.merge(
            create_small_dataframe(spark, rows, "key long, n long"),
            batch_id,
            resolve_by_aggregates(n=F.sum),
        )
        for key, n in rows:
            expected[key] = expected.get(key, 0) + n
        assert_same_rows(totals.read().select("key", "n").collect(), expected.items())
    totals.merge(
        create_small_dataframe(spark, batches["y"], "key long, n long"),
        "y",
        resolve_by_aggregates(n=F.sum),
    )
    expected_actions = [
        (1, 7, "kept"),
        (None, 6, "kept"),
        (2, 2, "updated"),
        (-30, 4, "inserted"),
    ]
    assert_same_rows(totals.read_actions("v").collect(), expected_actions)
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("*.whole.*/rows/part*")
    ] == ["part=0"]
    assert sum("part=0" in file for file in totals.read().inputFiles()) == 2


def test_merge_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    totals = KeyedTable(
        spark, str(tmp_path), ["id"], RangePartitioning("id", 10), max_changes=1
    )
    totals.merge(
        spark.range(30).withColumn("n", lit(1)), "first", resolve_by_aggregates(n=F.sum)
    )
    unaffected_files = {
        file: file.read_bytes() for file in tmp_path.glob("*/rows/part=1/*.parquet")
    }
    for file in unaffected_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not a table")
    totals.merge(
        create_small_dataframe(spark, [(5, 1), (25, 1)], "id long, n long"),
        "second",
        resolve_by_aggregates(n=F.sum),
    )
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert unaffected_files and dict(totals.read()["id", "n"].collect()) == {
        n: 1 + (n in (5, 25)) for n in range(30)
    }


def test_upsert_replaces_stored_bet_only_with_newer_update(spark, tmp_path):
    current_bets = CurrentBets(spark, str(tmp_path))
    current_bets.upsert(
        history(spark, [make_stored_bet(bet_id, 10) for bet_id in (1, 2, 3)]), "history"
    )
    original_rows = current_bets.table.read().collect()
    updates = [
        make_stored_bet(1, 5, state=6),
        make_stored_bet(2, 10, state=6),
        make_stored_bet(3, 11, virtual_profit=None),
    ]
    batch_df = history(
        spark, [*updates, make_stored_bet(4, pt=None), make_stored_bet(4)]
    )

    current_bets.upsert(batch_df, "batch")
    (success_marker,) = tmp_path.glob("*.batch/_SUCCESS")
    success_marker.unlink()
    assert_same_rows(current_bets.table.read().collect(), original_rows)

    current_bets.upsert(batch_df, "batch")
    merged_df = current_bets.table.read_actions("batch").select(
        "id", "state", "virtual_profit", "pt", "merge_action"
    )
    unchanged_rows = [(bet_id, 4, 100, 0.5, "kept") for bet_id in (1, 2)]
    assert_same_rows(
        merged_df.collect(),
        [*unchanged_rows, (3, 4, None, 0.5, "updated"), (4, 4, 100, 0.5, "inserted")],
    )
    current_bets.upsert(batch_df, "same-rows-again")
    assert current_bets.table.changes("same-rows-again").isEmpty()


def test_invalid_fraud_list_lines_are_quarantined(spark, tmp_path):
    labels = FraudLabels(spark, str(tmp_path))
    lines_df = create_small_dataframe(
        spark,
        enumerate(["2", "", "3", "three", "3"], start=1),
        "line_no long, line_text string",
    )
    labels.add_ids(spark.range(1, 3), "table")
    labels.add_lines(validate_lines(lines_df), "list")
    assert dict(labels.read().collect()) == {1: "stored", 2: "both", 3: "lines"}
    assert dict(labels.quarantine.read().select("line_no", "verdict").collect()) == {
        2: "blank",
        4: "bad",
    }
