"""Check that every query with reference SQL returns the same rows as DuckDB on edge-case data."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec

import pytest

from stakewatch.cli import get_named_queries
from stakewatch.queries import features, features_sql
from stakewatch.session import session_settings
from tests.support import assert_matches_sql


def queries_with_sql() -> list:
    params = []
    for name, query in get_named_queries().items():
        module_name = f"{query.__module__}_sql"
        if find_spec(module_name) and (
            sql := getattr(importlib.import_module(module_name), name.upper(), None)
        ):
            params.append(pytest.param(query, sql, id=name))
    return params


@pytest.fixture(scope="module")
def started(request, spark, awkward_dir):
    """Yield a future per selected query. Queries run concurrently because a single one leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_equals_its_sql"
    ]
    queries = [
        item.callspec.params["query"]
        for item in selected_tests
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(query, spark, awkward_dir) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), queries_with_sql())
def test_query_equals_its_sql(started, awkward_dir, query, sql):
    assert_matches_sql(started[query].result(), sql, awkward_dir)


def test_features_match_sql_when_many_accounts_and_selections_are_sharded(
    spark, awkward_dir, tiny_shards
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        matrix_df = features.model_input_matrix(spark, awkward_dir)
        assert_matches_sql(matrix_df, features_sql.MODEL_INPUT_MATRIX, awkward_dir)
