"""Shared test helpers."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, monotonically_increasing_id


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _same_value(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row
    )


def _same_row(one: Sequence, other: Sequence) -> bool:
    return len(one) == len(other) and all(map(_same_value, one, other))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, with a tolerance of 1e-9 for floats."""
    actual, expected = sorted(map(tuple, actual), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [pair for pair in zip(actual, expected) if not _same_row(*pair)]
    remaining_expected = [row for _, row in mismatches]
    for row, _ in mismatches:
        matching_row = next(
            (other for other in remaining_expected if _same_row(row, other)), None
        )
        assert (
            matching_row is not None
        ), f"unexpected row {row}; the first row still wanted is {remaining_expected[0]}"
        remaining_expected.remove(matching_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert rows, "the tables should give the query something to do"
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def roc_area(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by brute force as the fraction of correctly ranked (fraud, non-fraud) pairs."""
    labels = np.array(labels)
    scores = np.array(scores)
    return (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean()) / 2


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing(
    owner: object, name: str, on_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a function to raise ``SimulatedCrash`` on call number ``on_call``, before or after the original runs."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(owner, name, wrapper):
        yield


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises at execution time, so that a write fails after it has started."""
    return df.filter(
        assert_true(monotonically_increasing_id() < 0, "died midway").isNull()
    )


def final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
