"""Test sharded window aggregates against a brute-force reference under different kinds of data skew."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import array, array_distinct, col, explode, lit

from stakewatch.operators import windows as w
from stakewatch.operators.shards import find_shard_boundaries
from tests.support import assert_same_rows, final_plan

SCHEMA = "key string, time long, id long, value double"
FRAMES = {
    "around": w.centred_frame(40),
    "behind": w.trailing_frame(300),
    "before": w.just_before(10),
}


def make_keyed_window(keys=("key",)) -> w.KeyedWindow:
    value_col = col("value")
    return w.KeyedWindow(
        keys,
        ("time", "id"),
        {
            "place": w.running_agg(lit(1)),
            "so_far": w.running_agg(value_col),
            "previous_time": w.preceding_agg(col("time"), w.MAX),
            "total": w.partition_agg(value_col),
            "lowest": w.partition_agg(value_col, w.MIN),
            "around": w.sliding_sum(value_col, FRAMES["around"]),
            "behind": w.sliding_sum(value_col, FRAMES["behind"]),
            "before": w.sliding_mean(value_col, FRAMES["before"]),
        },
    )


def brute_force_aggregates(rows: list[tuple], keyed: bool = True) -> list[tuple]:
    def non_nulls(subset):
        return [row[3] for row in subset if row[3] is not None]

    def sql_sum(subset):
        return math.fsum(non_nulls(subset)) if non_nulls(subset) else None

    expected = []
    for key in {row[0] if keyed else None for row in rows}:
        group = [row for row in rows if not keyed or row[0] == key]
        group.sort(key=lambda row: (row[1] is not None, row[1] or 0, row[2]))
        timestamped_rows = [row for row in group if row[1] is not None]
        for i, row in enumerate(group):
            centred, trailing, preceding = (
                [
                    other
                    for other in timestamped_rows
                    if row[1] is not None and start <= other[1] - row[1] <= end
                ]
                for start, end in FRAMES.values()
            )
            previous_time = group[i - 1][1] if i else None
            mean = (
                sql_sum(preceding) / len(non_nulls(preceding))
                if non_nulls(preceding)
                else None
            )
            aggs = (i + 1, sql_sum(group[: i + 1]), previous_time, sql_sum(group))
            expected.append(
                (
                    *row,
                    *aggs,
                    min(non_nulls(group), default=None),
                    sql_sum(centred),
                    sql_sum(trailing),
                    mean,
                )
            )
    return expected


def make_skewed_rows(skew: str) -> list[tuple]:
    rng = random.Random(skew)

    def random_value():
        return rng.choice([None, 0.0, 0.1, -13.57, 300.0, rng.uniform(-1e4, 1e4)])

    keys = [None, "", "A", *"abcdefghijklmnop"]
    rows = [
        (rng.choice(keys), rng.choice([None, *range(-50, 400, 10)]), n, random_value())
        for n in range(400)
    ]
    make_hot_key_row = {
        "long_life": lambda n: ("hot", rng.randrange(-100, 2000), n, random_value()),
        "burst": lambda n: ("a", rng.randrange(100, 125), n, random_value()),
        "one_instant": lambda n: ("a", 120, n, random_value()),
        "copies": lambda n: ("a", 120, 999, 0.1),
        "no_key": lambda n: (None, rng.randrange(500), n, random_value()),
        "no_time": lambda n: ("a", None, n, random_value()),
    }[skew]
    rows += [make_hot_key_row(n) for n in range(400, 700)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "skew", ["long_life", "burst", "one_instant", "copies", "no_key", "no_time"]
)
def test_sharded_aggregates_match_brute_force(spark, tiny_shards, skew):
    rows = make_skewed_rows(skew)
    result_df = w.add_window_aggregates(
        spark.createDataFrame(rows, SCHEMA), make_keyed_window()
    )
    assert "_shard" in final_plan(result_df)
    assert_same_rows(result_df.collect(), brute_force_aggregates(rows))


def test_aggregates_are_unchanged_after_shuffle_output_loss(spark, tiny_shards):
    rows = make_skewed_rows("copies")
    result_df = w.add_window_aggregates(
        spark.createDataFrame(rows, SCHEMA), make_keyed_window()
    )
    result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), brute_force_aggregates(rows))


def test_table_without_hot_keys_is_shuffled_and_sorted_once(spark):
    rows = make_skewed_rows("long_life")
    result_df = w.add_window_aggregates(
        spark.createDataFrame(rows, SCHEMA), make_keyed_window()
    )
    plan = final_plan(result_df)
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert_same_rows(result_df.collect(), brute_force_aggregates(rows))


@pytest.mark.parametrize("n_rows", [0, 1, 2, 300])
def test_aggregates_without_partition_keys_match_brute_force(spark, n_rows):
    rows = make_skewed_rows("burst")[:n_rows]
    result_df = w.add_window_aggregates(
        spark.createDataFrame(rows, SCHEMA), make_keyed_window(keys=())
    )
    assert_same_rows(result_df.collect(), brute_force_aggregates(rows, keyed=False))


def test_sliding_sum_has_no_rounding_error_from_values_outside_frame(spark):
    amounts = [1e17, 0.1, 123456.789, 1e-7, 300.0, 0.0, 13.57]
    df = spark.createDataFrame(
        [("a", 100 * n, n, amount) for n, amount in enumerate(amounts)], SCHEMA
    )
    window = w.KeyedWindow(
        ["key"], ["time"], {"alone": w.sliding_sum(col("value"), w.centred_frame(10))}
    )
    assert [
        row.alone for row in w.add_window_aggregates(df, window).orderBy("id").collect()
    ] == amounts


@pytest.mark.parametrize("time", ["id * 7", "id % 5", "0L"])
def test_hot_key_is_split_into_balanced_shards(spark, time):
    n_rows = 300_000
    df = spark.range(n_rows).selectExpr(
        "string(if(id % 3 = 0, -1, id)) AS key", f"{time} AS time", "id"
    )
    window = w.KeyedWindow(
        ["key"], ["time", "id"], {"n": w.sliding_sum(lit(1), w.centred_frame(1000))}
    )
    (boundaries,) = find_shard_boundaries(df, [window.positions.values()], min_rows=1)
    sharded_df = boundaries.add_shards(df.filter("key = '-1'"), window.positions)
    assignments_df = sharded_df.select(
        explode(array_distinct(array(*window.positions))).alias("shard")
    )
    shard_sizes = [
        row["count"] for row in assignments_df.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) >= n_rows / 3
    assert max(shard_sizes) < sum(shard_sizes) / 4


def test_duplicate_rows_are_ordered_consistently_across_windows(spark):
    df = spark.createDataFrame(
        [(n % 2, 0, 5) for n in range(60)], "one int, other int, time long"
    )
    first = w.KeyedWindow(["one"], ["time"], {"first": w.running_agg(lit(1))})
    second = w.KeyedWindow(
        ["other"], ["time", "one"], {"second": w.running_agg(lit(1))}
    )
    assert all(
        row.second == row.first + 30 * row.one
        for row in w.add_window_aggregates(df, first, second).collect()
    )


def test_tie_breaking_is_unaffected_by_duplicates_of_another_key(spark):
    df = spark.range(40).selectExpr(
        "id div 2 AS key", "0L AS time", "double(-id) AS value"
    )
    window = w.KeyedWindow(
        ["key"], ["time"], {"place": w.running_agg(lit(1))}, ties=["value"]
    )
    for n_duplicates in (10, 200_000):
        ranked_df = w.add_window_aggregates(
            df.union(spark.range(n_duplicates).selectExpr("-1L", "0L", "0D")), window
        )
        assert ("_shard" in final_plan(ranked_df.filter("key >= 0"))) == (
            n_duplicates > 10
        )
        assert dict(ranked_df.filter("key >= 0")["value", "place"].collect()) == {
            -n: 2 - n % 2 for n in range(40)
        }
