from __future__ import annotations

import numpy as np
import pytest

from stakewatch.llm import jaccard
from stakewatch.llm.arrays import RaggedArray
from stakewatch.llm.incidence import compute_intersection_sizes
from stakewatch.llm.jaccard import (
    BlockingSettings,
    SimilaritySettings,
    drop_near_duplicates,
    link_near_duplicates,
)
from stakewatch.llm.queries import near_duplicate_components
from stakewatch.llm.tables import CorpusTables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    edited,
    generate_text,
    spaced_words,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def reference_similarity_join(rows, shingle_size, threshold_percent):
    """Yield (doc_id, n_shingles, component_id, n_links) for each document using all-pairs Jaccard similarity."""
    doc_words = [spaced_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in doc_words
    ]
    adjacency = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if j != i
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited = {i}
        while frontier := set().union(*(adjacency[j] for j in visited)) - visited:
            visited |= frontier
        yield doc_id, len(shingle_sets[i]), min(
            {rows[j][0] for j in visited} - {None}, default=None
        ), len(adjacency[i])


def test_intersection_sizes_match_dense_matrix_product():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n, 6000)) < rng.choice([0.01, 0.5], 6000) for n in (150, 90)
    )
    sets = [
        RaggedArray.of_rows(*np.nonzero(matrix)[::-1], len(matrix))
        for matrix in (left, right)
    ]
    assert (compute_intersection_sizes(*sets) == left.astype(float) @ right.T).all()


def make_near_duplicate_rows():
    vocabulary = [f"w{n}" for n in range(200)]
    texts = [
        edited(generate_text(cluster, 150), n, n % 7)
        for cluster in range(3)
        for n in range(25)
    ]
    texts += [" ".join(vocabulary[start : start + 60]) for start in range(0, 120, 4)]
    texts += [
        " ".join(f"x{word}" for word in vocabulary[:n]) for n in (103, 88, 75, 50)
    ]
    texts += [f"{generate_text(50, 90)} {generate_text(60 + n, n)}" for n in range(25)]
    texts += ["One  two", "one two\n", "one two three", "ÉTÉ", "été"]
    texts += [generate_text(70, 30_000), edited(generate_text(70, 30_000), 1, 99)]
    return (
        [((n * 37) % 151, text) for n, text in enumerate(texts)]
        + EDGE_CASE_ROWS
        + [(None, "ONE TWO")]
    )


@pytest.mark.parametrize(
    "similarity, blocking",
    [
        (SimilaritySettings(4, 85), BlockingSettings(100_000, 7, 2000)),
        (SimilaritySettings(2, 50), BlockingSettings()),
    ],
)
def test_components_and_links_match_reference(spark, similarity, blocking):
    docs = with_clashing_columns(
        table(spark, make_near_duplicate_rows()), "n_links", "size", "group"
    )
    linked_df = link_near_duplicates(docs, similarity, blocking).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert_same_rows(
        linked_df.collect(),
        reference_similarity_join(
            make_near_duplicate_rows(), similarity.n_words, similarity.percent
        ),
    )


def test_deduplication_keeps_one_row_per_component(spark):
    base_text = generate_text(1, 300)
    rows = [
        (5, base_text),
        (None, base_text),
        (2, edited(base_text, 1, 2)),
        (2, edited(base_text, 2, 2)),
        (8, generate_text(2, 300)),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(table(spark, rows), "text_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [(2,), (8,), *(row[:1] for row in EDGE_CASE_ROWS[:-1])],
    )


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(2, 50)]
)
def test_deduplication_matches_reference_across_many_stripes(spark, similarity):
    rows = list(enumerate(text for _, text in make_near_duplicate_rows()))
    deduplicated_df = drop_near_duplicates(
        table(spark, rows), similarity, BlockingSettings(stripe_rows=2)
    )
    expected_ids = {
        (component_id,)
        for _, _, component_id, _ in reference_similarity_join(
            rows, similarity.n_words, similarity.percent
        )
    }
    assert_same_rows(deduplicated_df.select("doc_id").collect(), expected_ids)


def test_deduplication_limits_row_replication_for_large_clusters(spark, monkeypatch):
    base_text = generate_text(1, 200)
    tile_row_counts = []
    original_fn = jaccard._deal_out
    rows = [(n, edited(base_text, n, 1)) for n in range(600)] + [
        (600, f"{base_text} {generate_text(2, 60)}")
    ]
    monkeypatch.setattr(
        jaccard,
        "_deal_out",
        lambda tiles_df: tile_row_counts.append(tiles_df.count())
        or original_fn(tiles_df),
    )
    deduplicated_df = drop_near_duplicates(
        table(spark, rows), blocking=BlockingSettings(stripe_rows=20)
    )
    assert_same_rows(deduplicated_df.select("doc_id").collect(), [(0,), (600,)])
    assert sum(tile_row_counts) < 6 * len(
        rows
    ), "all pairs of stripes would take each row 30 times"


def test_handles_empty_input(spark):
    assert link_near_duplicates(table(spark, [])).collect() == []
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_near_duplicate_query_matches_reference(spark, data_root):
    rows = (
        CorpusTables(spark, f"{data_root}/sf0.001")
        .documents.select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        near_duplicate_components(spark, f"{data_root}/sf0.001").collect(),
        reference_similarity_join(rows, 4, 85),
    )
