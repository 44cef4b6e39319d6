from __future__ import annotations

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stakewatch.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from stakewatch.llm.mixing import MixSettings, materialize_mix, plan_mix, cycle_weights
from stakewatch.llm.queries import source_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_text,
    spaced_words,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SETTINGS = MixSettings(block_words=16, shard_blocks=50)
WEIGHTS = cycle_weights(5, 2, 1)

ROWS = [
    *((n, generate_text(n, 10 + n), ("b", "c", None)[n % 3]) for n in range(60)),
    (100, generate_text(100, 45), "Z"),
    (101, generate_text(101, 1500), "c"),
    (102, None, "wordless"),
    *[(103, "the same row again", "b")] * 40,
    *((*row, None) for row in EDGE_CASE_ROWS),
]


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 12)), max_size=6),
    st.integers(0, 50),
)
def test_sainte_lague_allocates_seats_to_highest_quotients(parties, n_seats):
    def compute_quotients(allocation):
        return sorted(
            Fraction(vote, 2 * n + 1)
            for (vote, _), n_allocated in zip(parties, allocation)
            for n in range(n_allocated)
            if vote
        )

    votes, caps = np.array(parties, int).reshape(-1, 2).T
    seats = apportion_sainte_lague(votes, caps, n_seats)
    assert compute_quotients(seats)[::-1] == compute_quotients(caps)[::-1][:n_seats]
    assert (seats <= apportion_sainte_lague(votes, caps, n_seats + 1)).all() and (
        seats <= caps
    ).all()


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(100, [5, 2, 1, 1, 0], [6, 40, 99, 99, 99]) == [
        6,
        40,
        27,
        27,
        0,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(
        table(spark, ROWS, DOCUMENT_SCHEMA), "size", "block", "target"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, WEIGHTS, SETTINGS)


def test_sources_meet_target_word_counts(mix):
    rows = mix.documents.collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, source, len(spaced_words(text))) for doc_id, text, source in ROWS],
    )
    remaining_words = sum(row.size for row in rows) - 135
    targets = {
        "Z": 135,
        "b": remaining_words * 2 / 5,
        "c": remaining_words / 5,
        "wordless": 0,
        None: remaining_words * 2 / 5,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            <= 2 * SETTINGS.block_words
        )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)


def test_packs_texts_into_fixed_size_blocks_matching_quotas(docs, mix):
    segments = materialize_mix(docs, mix).collect()
    assert all(
        len(spaced_words(segment.text)) == segment.n_words for segment in segments
    )
    assert all(
        any(
            segment.text in text
            for doc_id, text, _ in ROWS
            if doc_id == segment.doc_id and text
        )
        for segment in segments
    )
    block_sizes = Counter()
    for segment in sorted(segments, key=lambda segment: segment.place):
        assert (
            segment.place == block_sizes[segment.shard, segment.source, segment.block]
        )
        block_sizes[segment.shard, segment.source, segment.block] += segment.n_words
    assert all(
        n_words == 16
        for (_, source, _), n_words in block_sizes.items()
        if source != "Z"
    )
    quotas = {
        (row.shard, row.source): row.n_draws
        for row in mix.quotas.join(mix.sources, "source_no").collect()
    }
    assert Counter(block_key[:2] for block_key in block_sizes) == quotas
    assert set(
        sorted(Counter(block_key[0] for block_key in block_sizes).values())[1:]
    ) == {50}


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, docs, mix):
    reordered_mix = plan_mix(
        table(spark, reversed(ROWS), DOCUMENT_SCHEMA).repartition(5), WEIGHTS, SETTINGS
    )
    assert_same_rows(reordered_mix.documents.collect(), mix.documents.collect())
    assert set(
        plan_mix(docs, WEIGHTS, replace(SETTINGS, seed=1)).documents.collect()
    ) != set(mix.documents.collect())


def test_handles_empty_input(spark):
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    mix = plan_mix(empty_df, {"a": 1})
    assert (
        mix.documents.collect() == [] and materialize_mix(empty_df, mix).collect() == []
    )


def test_source_mix_query_uses_corpus_word_count_as_budget(spark, data_root):
    source_totals = (
        source_mix(spark, f"{data_root}/sf0.01")
        .groupBy("source", "target")
        .sum("size", "taken")
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        sum(row["sum(size)"] for row in source_totals)
    )
    assert all(
        abs(row["sum(taken)"] - row.target) <= MixSettings().block_words
        for row in source_totals
    )
