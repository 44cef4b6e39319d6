"""The insults and the email address in these tests are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from stakewatch.llm.tables import stored
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edited,
    generate_text,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLEAN_DOCS = {n: generate_text(n, 120) for n in range(150)}
TOXIC_DOCS = {
    200 + n: f"grubwit {generate_text(200 + n, 100)} snarkle" for n in range(40)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: edited(CLEAN_DOCS[2], 0, 1)}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 50)} {generate_text(401, 12)}"}
PII_DOCS = {500: f"{generate_text(500, 50)} jo@mail.example"}


def documents(spark):
    rows = [
        *(
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
        ).items(),
        *EDGE_CASE_ROWS,
    ]
    sources = ("a", "b", None)
    rows_with_metadata = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], len(text) if text else None)
        for doc_id, text in rows
    ]
    return table(spark, rows_with_metadata, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
        if doc_id % 4
    ]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(
        spark, [(1, generate_text(401, 12))], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_targeted_rows_and_columns(spark, folder):
    docs = with_clashing_columns(
        documents(spark), "score", "spans", "clean_text", "size"
    )
    expected_dtypes, dropped_ids, rows = docs.dtypes, {}, docs.collect()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.dtypes == expected_dtypes
        previous_rows, rows = rows, docs.collect()
        dropped_ids[name] = {row.doc_id for row in previous_rows} - {
            row.doc_id for row in rows
        }
    assert list(dropped_ids.values()) == [
        set(TOXIC_DOCS),
        set(DUPLICATE_DOCS),
        set(CONTAMINATED_DOCS),
        set(),
    ]
    assert len(rows) == len(CLEAN_DOCS) + len(PII_DOCS) + len(EDGE_CASE_ROWS) - 1
    assert all(row.spans == row.clean_text == row.score == "mine" for row in rows)
    assert all(
        row.text == CLEAN_DOCS[row.doc_id] for row in rows if row.doc_id in CLEAN_DOCS
    )
    masked_text = f"{generate_text(500, 50)} [EMAIL]"
    assert [(row.text, row.n_chars) for row in rows if row.doc_id == 500] == [
        (masked_text, len(masked_text))
    ]

    word_counts = dict(
        corpus_pipeline.mix_sources(spark, docs, folder)
        .groupBy("source")
        .sum("n_words")
        .collect()
    )
    shares = [
        word_counts[source] / sum(word_counts.values()) for source in ("a", "b", None)
    ]
    assert shares == pytest.approx([5 / 8, 2 / 8, 1 / 8], rel=0.05)


def test_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
