from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from stakewatch.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    filter_trusted_documents,
)
from stakewatch.llm.queries import quality_verdicts
from stakewatch.llm.tables import CorpusTables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_text,
    spaced_words,
    table,
    with_clashing_columns,
)


def reference_statistics(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx\r\n",
        "#<é>\xa0|\x1c&",
        generate_text(1, 19),
        generate_text(1, 20),
        generate_text(2, 500_000),
    ]
    texts += [
        f"{generate_text(3, 15)} {generate_text(4, n)} {generate_text(3, 15)}"
        for n in (69, 70)
    ]
    docs = table(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    actual = score_quality(
        with_clashing_columns(docs, "kept", "measures"), fit_quality_model(docs, docs)
    ).collect()
    assert len(actual) == len(texts) + len(EDGE_CASE_ROWS)
    for row in actual:
        assert tuple(row[name] for name in STATISTICS) == reference_statistics(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert (
            row.kept == (not row.base_failed and row.log_ratio >= -0.1)
            and row.measures == "mine"
        )


def test_score_is_mean_log_ratio_of_two_multinomials(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
        return tokens + list(zip(tokens, tokens[1:]))

    texts = ["The cat sat.", "the ÉLAN sat", "buy!!! now!!! the cat", ""]
    n_buckets = 1 << 20
    trusted_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )

    def compute_log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (trusted_counts[ngram] + n_buckets * raw_prob)
            / (trusted_counts.total() + n_buckets)
            / raw_prob
        )

    docs = table(spark, enumerate(texts))
    labels_df = table(
        spark,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 1), (3, 0)],
        "doc_id long, quality int",
    )
    for row in score_quality(
        docs,
        fit_quality_model(filter_trusted_documents(docs, labels_df), docs, n_buckets),
    ).collect():
        log_ratios = list(map(compute_log_ratio, extract_ngrams(row.text)))
        assert row.log_ratio == pytest.approx(sum(log_ratios) / max(len(log_ratios), 1))


def test_only_base_rules_reject_when_trusted_set_is_empty(spark):
    docs = table(spark, [(1, generate_text(1, 50)), (2, "short")])
    empty_df = table(spark, [])
    assert dict(
        score_quality(docs, fit_quality_model(empty_df, docs))[
            "doc_id", "kept"
        ].collect()
    ) == {1: True, 2: False}
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect() == []
    )


def test_predictions_agree_with_held_out_labels(spark, data_root):
    tables = CorpusTables(spark, f"{data_root}/sf0.01")
    model = fit_quality_model(
        filter_trusted_documents(
            tables.documents, tables.labels.filter("doc_id < 600")
        ),
        tables.documents,
    )
    held_out_df = score_quality(tables.documents, model).join(
        tables.labels.filter("doc_id >= 600"), "doc_id"
    )
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.9
    assert (
        quality_verdicts(spark, tables.folder).filter("kept AND base_failed").isEmpty()
    )
