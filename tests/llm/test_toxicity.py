from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from stakewatch.llm.arrays import RaggedArray
from stakewatch.llm.block_max import BlockMaxIndex, SparseVectors
from stakewatch.llm.queries import toxicity_scores
from stakewatch.llm.tables import CorpusTables
from stakewatch.llm.toxicity import ToxicitySettings, fit_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edited,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import roc_area

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as toxic terms.
INSULTS = ["grubwit", "snarkle", "flumph", "blatherer"]


def to_sparse(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        RaggedArray.of_rows(terms, rows, len(matrix)), matrix[rows, terms]
    )


def to_dense(vectors, n_terms):
    matrix = np.zeros((len(vectors.terms), n_terms))
    matrix[vectors.terms.rows, vectors.terms.values] = vectors.weights
    return matrix


@pytest.mark.parametrize("n_rows", [0, 3, 64, 700])
def test_block_max_search_matches_brute_force(n_rows):
    rng = np.random.default_rng(n_rows)
    rows, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) / 4
        for n in (n_rows, 1500)
    )
    neighbour_ids, scores = BlockMaxIndex.build(to_sparse(rows), 30).nearest(
        to_sparse(queries), 5
    )
    for all_scores, top_ids, top_scores in zip(queries @ rows.T, neighbour_ids, scores):
        expected = [
            row
            for row in np.argsort(-all_scores, kind="stable")[:5]
            if all_scores[row] > 0
        ]
        assert top_ids[top_scores > 0].tolist() == expected
        assert top_scores[top_scores > 0].tolist() == all_scores[expected].tolist()


def test_prunes_blocks_that_cannot_improve_top_k():
    index = BlockMaxIndex.build(to_sparse(np.linspace(0.1, 1, 640)[:, None]), 1)
    with mock.patch.object(
        BlockMaxIndex, "_products", autospec=True, side_effect=BlockMaxIndex._products
    ) as products_spy:
        assert index.nearest(to_sparse(np.ones((1, 1))), 2)[0].tolist() == [[639, 638]]
    assert products_spy.call_count == 1


def rude(seed):
    return f"{generate_text(seed, 40)} {INSULTS[seed % 4]}, {generate_text(seed + 10_000, 40)} {INSULTS[seed // 4 % 4].upper()}!"


@pytest.fixture(scope="module")
def texts():
    near_duplicates = [
        f"{edited(generate_text(700, 200), n, 2)} grubwit snarkle harmless"
        for n in range(30)
    ]
    return [
        *map(rude, range(60)),
        *near_duplicates,
        *(generate_text(1000 + n, 80) for n in range(300)),
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(n, int(n < 90)) for n in range(len(texts))]
    labels += [(0, 0), (1, 1), (None, 1), (100, None), (9001, 1), (9005, 0)]
    return fit_toxicity_model(
        table(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        table(spark, labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_texts_by_nearest_neighbours(spark, texts, model):
    toxic_rows = [(2000 + n, rude(2000 + n)) for n in range(16)] + [
        (2100, " ".join(map(rude, range(3000))))
    ]
    clean_rows = [
        (3000, f"{generate_text(5, 80)} harmless"),
        (3001, generate_text(6, 400_000) + " grubwit"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(table(spark, toxic_rows + clean_rows), "score")
    scored_rows = model.score(docs).collect()
    assert sorted(row.doc_id for row in scored_rows if row.score >= 0.5) == [
        doc_id for doc_id, _ in toxic_rows
    ]
    assert all(
        0 < row.score < 1 and bool(row.neighbours) == bool((row.text or "").strip())
        for row in scored_rows
    )

    def vectorize(input_texts):
        return to_dense(model.vectors(pa.array(input_texts)), len(model.idf))

    example_vectors = vectorize(texts[:61] + texts[90:])
    for row in scored_rows[:5]:
        top_similarities = np.sort(example_vectors @ vectorize([row.text])[0])[::-1][
            :15
        ]
        assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
            top_similarities
        )

    non_toxic_df = model.drop_toxic(docs)
    assert non_toxic_df.columns == docs.columns and non_toxic_df.count() == len(
        clean_rows
    )


def test_near_duplicate_examples_do_not_add_toxic_terms(model):
    assert len(model.words) == len(INSULTS)


def test_retains_rarest_of_thousands_of_toxic_terms(spark):
    # Synthetic insults: 2,100 appear in twelve examples each, and one appears in only ten.
    rng = np.random.default_rng(0)
    toxic_doc_words = [[] for _ in range(200)]
    for term_id in range(2100):
        for n in rng.choice(len(toxic_doc_words), 12, replace=False):
            toxic_doc_words[n].append(f"snarkle{term_id}")
    texts = [
        *map(" ".join, toxic_doc_words),
        *(f"grubwit only{n}" for n in range(10)),
        *(f"plain{n}" for n in range(210)),
    ]
    labels = [(n, int(n < 210)) for n in range(len(texts))]
    model = fit_toxicity_model(
        table(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)
    )
    assert [
        row.text
        for row in model.drop_toxic(
            table(spark, [(1, "you grubwit"), (2, "you")])
        ).collect()
    ] == ["you"]
    assert len(model.words) == 2101


@pytest.mark.parametrize(
    "rows, labels", [([], []), (EDGE_CASE_ROWS, [(9004, 0), (9005, 0)])]
)
def test_keeps_all_documents_when_fit_without_toxic_examples(spark, rows, labels):
    docs = table(spark, rows)
    model = fit_toxicity_model(
        docs, table(spark, labels, LABEL_SCHEMA), ToxicitySettings(max_examples=1)
    )
    assert len(model.example_ids) <= 1 and model.drop_toxic(docs).count() == len(rows)


def test_held_out_scores_meet_auc_accuracy_and_calibration_thresholds(spark, data_root):
    corpus_dir = f"{data_root}/sf0.1"
    scored_df = toxicity_scores(spark, corpus_dir).join(
        CorpusTables(spark, corpus_dir).labels, "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert roc_area(held_out.toxic, held_out.score) > 0.93
    assert (held_out.toxic == held_out.predicted).mean() > 0.98
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
