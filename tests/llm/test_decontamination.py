from __future__ import annotations

import hashlib
import re
from unittest import mock

import pytest

from stakewatch.llm import decontamination
from stakewatch.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from stakewatch.llm.queries import benchmark_contamination
from stakewatch.llm.tables import CorpusTables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_no_python_udfs,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_contamination(rows, benchmark_items):
    """Yield (doc_id, n_words, hit_words, item_ids) for each document using a brute-force n-gram lookup."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hits = [
            (start, n)
            for n in range(1, 11)
            for start in range(len(words) - n + 1)
            if words[start : start + n] in ngram_index
        ]
        item_ids = set().union(
            *(ngram_index[words[start : start + n]] for start, n in hits)
        ) - {None}
        yield doc_id, len(words), sorted(
            {start + i for start, n in hits for i in range(n)}
        ), sorted(item_ids)


QUESTION = generate_text(1, 25, 4000)
BENCHMARK = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION[40:]),
    (3, "Very ROW!"),
    (None, "Öther"),
    (4, "?!"),
    (5, None),
]
ROWS = [
    (1, f"{generate_text(2, 30)} {QUESTION.replace(' ', ' -_').replace('b', 'B')}"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, f"{generate_text(3, 200_000)} {QUESTION} {QUESTION}"),
    (4, "öther, very"),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize("broadcast_hashes", [1000, 8])
def test_mark_contamination_matches_reference(spark, broadcast_hashes):
    docs = with_clashing_columns(table(spark, ROWS), "n_words", "text_hash", "words")
    with mock.patch.object(decontamination, "MAX_BROADCAST_HASHES", broadcast_hashes):
        marked_df = mark_contamination(docs, table(spark, BENCHMARK, ITEM_SCHEMA))
    assert_no_python_udfs(marked_df)
    assert_same_rows(
        marked_df["doc_id", "n_words", "hit_words", "item_ids"].collect(),
        reference_contamination(ROWS, BENCHMARK),
    )


def test_removes_contaminated_documents_or_spans(spark):
    docs = table(
        spark,
        [
            (1, "- Keep, very row; this."),
            (1, "very\nrow"),
            (1, "row very"),
            (None, None),
        ],
    )
    benchmark_df = table(spark, BENCHMARK, ITEM_SCHEMA)
    assert_same_rows(
        drop_contaminated(docs, benchmark_df).collect(), [(1, "row very"), (None, None)]
    )
    cleaned_rows = (
        remove_contaminated_spans(docs, benchmark_df).select("clean_text").collect()
    )
    assert_same_rows(cleaned_rows, [("- Keep, this.",), ("",), ("row very",), (None,)])


def test_handles_empty_inputs(spark):
    assert (
        mark_contamination(
            table(spark, []), table(spark, BENCHMARK, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert_same_rows(
        drop_contaminated(
            table(spark, EDGE_CASE_ROWS), table(spark, [], ITEM_SCHEMA)
        ).collect(),
        EDGE_CASE_ROWS,
    )


def test_contamination_query_matches_reference(spark, data_root):
    tables = CorpusTables(spark, f"{data_root}/sf0.01")
    reference_rows = reference_contamination(
        tables.documents["doc_id", "text"].collect(), tables.benchmark.collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_words),
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(hit_words),
        )
        for doc_id, n_words, hit_words, item_ids in reference_rows
    ]
    assert_same_rows(benchmark_contamination(spark, tables.folder).collect(), expected)
