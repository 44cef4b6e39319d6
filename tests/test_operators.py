"""Test join, ranking, sampling and graph operators against plain Python reference results."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from stakewatch.operators import graph, sampling
from stakewatch.operators.joins import (
    drop_matched,
    flag_matched,
    keep_matched,
    null_safe_join,
)
from stakewatch.operators.pairing import skew_join
from stakewatch.operators.ranking import add_rank, compute_exact_median
from stakewatch.operators.sieve import (
    N_BUCKETS,
    flag_matched_without_shuffle,
    prefilter_by_keys,
)
from stakewatch.session import session_settings
from stakewatch.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, final_plan


def test_key_matching_is_null_safe_and_does_not_duplicate_rows(spark):
    df = create_small_dataframe(spark, [(1,), (1,), (2,), (None,)], "key long")
    lookup_df = create_small_dataframe(spark, [(1,), (1,), (None,), (3,)], "key long")
    assert_same_rows(
        keep_matched(df, lookup_df, ["key"]).collect(), [(1,), (1,), (None,)]
    )
    assert_same_rows(drop_matched(df, lookup_df, ["key"]).collect(), [(2,)])
    flagged_df = flag_matched(df, lookup_df, ["key"], "listed")
    assert_same_rows(
        flagged_df.collect(), [(1, True), (1, True), (2, False), (None, True)]
    )


def test_null_safe_join_splits_skewed_partition_when_broadcast_is_disabled(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with session_settings(spark, skew_conf):
        df = spark.range(0, 40_000, 1, 8).selectExpr(
            "if(id % 4 = 0, id, -1) AS key", "md5(string(id)) AS text"
        )
        assert "skew=true" in final_plan(
            null_safe_join(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize(("n_buckets", "at_most"), [(N_BUCKETS, 335), (4, 1_001)])
def test_prefilter_keeps_all_matches_and_few_false_positives_without_shuffle(
    spark, n_buckets, at_most
):
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id")
    lookup_df = df.filter("id IS NULL OR (id >= 9000 AND id % 3 = 0)")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prefiltered_df = prefilter_by_keys(df, lookup_df, ["id"], "id", n_buckets)
        assert set(lookup_df.collect()) <= set(prefiltered_df.collect())
        assert prefiltered_df.count() <= at_most
        plan = final_plan(keep_matched(prefiltered_df, lookup_df, ["id"]))
    assert plan.index("SortMergeJoin") < plan.index(
        "BroadcastHashJoin"
    ), "the sieve should lie below the shuffle"
    with pytest.raises(TypeError, match="same types"):
        prefilter_by_keys(df, lookup_df.selectExpr("int(id)"), ["id"], "id")


@pytest.mark.parametrize("n_buckets", [2, N_BUCKETS])
def test_broadcast_and_prefilter_paths_produce_same_flags(spark, n_buckets):
    keys = [None, 0, 0, *range(1, 20)]
    lookup_keys = [None, 3, 3, 7, 15, 40]
    df, lookup_df = (
        create_small_dataframe(spark, zip(values), "id long")
        for values in (keys, lookup_keys)
    )
    flagged_df = flag_matched_without_shuffle(
        df, lookup_df, ["id"], "id", "is_listed", n_buckets
    )
    assert_same_rows(flagged_df.collect(), [(key, key in lookup_keys) for key in keys])


def test_skew_join_spreads_hot_key_across_partitions_and_keeps_all_pairs(spark):
    left = [("hot", n) for n in range(40)] + [("cold", 1), ("cold", 1), ("alone", 2)]
    right = [("hot", n) for n in range(25)] + [("cold", None), ("lonely", 3)]
    input_dfs = create_small_dataframe(
        spark, left, "key string, a int"
    ), create_small_dataframe(spark, right, "key string, b int")
    joined_rows = (
        skew_join(*input_dfs, ["key"], block_rows=6)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    ]
    assert_same_rows([row[:3] for row in joined_rows], expected)
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 3


def test_tied_rows_share_a_rank(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0.0, 2.5, -1.0]), rng.randrange(20)) for _ in range(150)] + [
        (2.5, 3)
    ] * 100
    ranked_df = add_rank(
        create_small_dataframe(spark, rows, "a double, b int"),
        [-col("a"), col("b")],
        "rank",
    )
    assert_same_rows(
        ranked_df.collect(),
        [(a, b, 1 + sum((-c, d) < (-a, b) for c, d in rows)) for a, b in rows],
    )


def test_medians_are_exact(spark, tiny_shards):
    rng = random.Random(2)
    groups = {"one": [7], "even": [1, 2], "ties": [0, 0, 0, 9], None: [5, 1, 3]}
    groups["large"] = [rng.randrange(500) for _ in range(400)]
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [("empty", None)]
    medians_df = compute_exact_median(
        create_small_dataframe(spark, rows, "key string, value long"),
        ["key"],
        "value",
        "median",
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_sample_is_exact_uniform_and_deterministic(spark):
    df = spark.range(20_000)
    sampled_ids = collect_ids(sampling.sample_exact(df, 4_001, 53, ["id"]))
    assert len(sampled_ids) == len(set(sampled_ids)) == 4_001
    assert all(
        320 < count < 480
        for count in Counter(bet_id // 2_000 for bet_id in sampled_ids).values()
    )
    assert sampled_ids == collect_ids(
        sampling.sample_exact(df.repartition(5), 4_001, 53, ["id"])
    )
    assert (
        len(
            set(sampled_ids)
            & set(collect_ids(sampling.sample_exact(df, 4_001, 54, ["id"])))
        )
        < 1_000
    )


@pytest.mark.parametrize(("n", "expected"), [(0, 0), (37, 37), (100, 100), (500, 100)])
def test_sample_size_is_exact_with_duplicate_rows(spark, n, expected):
    assert (
        sampling.sample_exact(
            spark.range(100).select(lit(7).alias("id")), n, 1, ["id"]
        ).count()
        == expected
    )


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (11, 3), (35, 7), (5_001, 1_001)]
)
def test_holdout_size_is_one_fifth_rounded_up(spark, n_rows, n_test):
    split_rows = sampling.assign_holdout_split(spark.range(n_rows), ["id"]).collect()
    assert sorted(row.id for row in split_rows) == list(range(n_rows))
    assert Counter(row.split_name for row in split_rows) == +Counter(
        test=n_test, train=n_rows - n_test
    )


def test_holdout_split_is_independent_of_sample_with_same_seed(spark):
    df = spark.range(10_000)
    test_ids = collect_ids(
        sampling.assign_holdout_split(df, ["id"], seed=42).filter("split_name = 'test'")
    )
    assert (
        320
        < len(
            set(test_ids)
            & set(collect_ids(sampling.sample_exact(df, 2_000, 42, ["id"])))
        )
        < 480
    )


def test_stratified_folds_preserve_class_balance_regardless_of_partitioning(
    spark, tiny_shards
):
    df = spark.range(1_004).withColumn("fraud", (col("id") < 3).cast("int"))
    folds = sampling.assign_stratified_folds(df, "fraud", ["id"]).collect()
    sizes = Counter((row.fraud, row.fold_no) for row in folds)
    assert sorted(sizes[0, fold] for fold in range(5)) == [200, 200, 200, 200, 201]
    assert sorted(sizes[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]
    assert_same_rows(
        sampling.assign_stratified_folds(df.repartition(3), "fraud", ["id"]).collect(),
        folds,
    )


def make_mixed_graph_edges() -> list[tuple[int, int]]:
    """Build a long shuffled chain (half bidirectional), a hub, cycles with and without an exit, forks and random edges."""
    rng = random.Random(3)
    chain = rng.sample(range(1_000, 2_000), 150)
    edges = [*pairwise(chain), *pairwise(reversed(chain[70:-1]))]
    edges += [(spoke, 3_000) for spoke in range(3_001, 3_100)] + [(3_000, chain[40])]
    edges += [(1, 2), (2, 3), (3, 1), (4, 1)] + [(11, 12), (12, 11), (12, 13), (12, 13)]
    edges += [(21, 23), (21, 22), (22, 25), (23, 24), (20, 21), (-5, 20)]
    edges += [(rng.randrange(500, 560), rng.randrange(500, 580)) for _ in range(90)]
    return [(source, target) for source, target in edges if source != target]


def count_passes(monkeypatch) -> list[str]:
    staged_names, original_staged = [], graph.staged
    monkeypatch.setattr(
        graph,
        "staged",
        lambda df, name: staged_names.append(name) or original_staged(df, name),
    )
    return staged_names


def test_connected_components_converge_in_few_passes(spark, monkeypatch):
    edges = make_mixed_graph_edges()
    passes = count_passes(monkeypatch)
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    result_df = graph.find_connected_components(
        create_small_dataframe(spark, edges, "source long, target long")
    )
    assert_same_rows(
        result_df.collect(),
        [(node, min(component)) for node, component in components.items()],
    )
    assert len(passes) < 12


def test_nearest_sinks_converge_in_few_passes(spark, monkeypatch):
    edges = make_mixed_graph_edges()
    passes = count_passes(monkeypatch)
    nodes = {node for edge in edges for node in edge}
    routes = {sink: (0, sink) for sink in nodes - {source for source, _ in edges}}
    for _ in nodes:
        for source, target in edges:
            if target in routes:
                candidate = routes[target][0] + 1, routes[target][1]
                routes[source] = min(routes.get(source, candidate), candidate)
    result_df = graph.find_nearest_sinks(
        create_small_dataframe(spark, edges, "source long, target long")
    )
    assert_same_rows(
        result_df.collect(), [(node, *routes.get(node, (None, None))) for node in nodes]
    )
    assert passes.count("routes") < 12
