"""Quality filtering that selects documents more similar to a trusted set than to the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). Instead of resampling, each document's log-likelihood
ratio is normalised by its n-gram count and compared with a threshold, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stakewatch.llm.arrays import (
    RaggedArray,
    compute_corpus_histogram,
    ranges_to_mask,
    make_text_udf,
)
from stakewatch.llm.expressions import to_valid_utf8
from stakewatch.llm.tables import broadcast_if_small, pack_row, unpack_row
from stakewatch.llm.tokens import (
    WHITESPACE_SPLIT_CLASSES,
    WORD_AND_SYMBOL_CLASSES,
    chain,
    hash_ngrams,
    ngram_starts,
    normalise,
    hash_tokens,
)

N_BUCKETS = 16_384
MIN_LOG_RATIO = -0.1

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram model storing log p(bucket | trusted) - log p(bucket | raw) for each bucket."""

    log_ratios: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log ratio of each text's n-grams, or 0 if it has none."""
        totals = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for buckets in _hash_to_buckets(texts, len(self.log_ratios)):
            totals += np.bincount(
                buckets.rows, self.log_ratios[buckets.values], len(texts)
            )
            counts += buckets.lengths
        return totals / np.maximum(counts, 1)


def fit_quality_model(
    trusted: DataFrame, raw: DataFrame, n_buckets: int = N_BUCKETS
) -> QualityModel:
    """Fit the model on all n-grams in both DataFrames, collecting only ``n_buckets`` counts from each.

    The trusted distribution is smoothed towards the raw one, so all log ratios are 0 if ``trusted`` has no words.
    """
    trusted_counts = _count_buckets(trusted, n_buckets)
    raw_counts = _count_buckets(raw, n_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    trusted_probs = (trusted_counts + n_buckets * raw_probs) / (
        trusted_counts.sum() + n_buckets
    )
    return QualityModel(np.log(trusted_probs / raw_probs))


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have at least one row with quality = 1 in ``labels`` (doc_id, quality)."""
    trusted_ids = labels.filter(col("quality") == 1).select("doc_id")
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")


def score_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the ``STATISTICS``, base_failed, log_ratio and kept to every row of ``docs`` (text), without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in 8-word windows that
    occur more than once. ``base_failed`` flags texts that are too short (including null and empty texts) or too
    repetitive. Other texts are kept if ``log_ratio`` >= ``min_log_ratio``. The default is slightly below 0
    so that a corpus as good as the trusted set does not lose half its documents to random variation.
    """
    metrics_schema = (
        ", ".join(f"{name} long" for name in STATISTICS) + ", log_ratio double"
    )
    metrics_udf = make_text_udf(
        lambda texts: {
            **_compute_text_statistics(texts),
            "log_ratio": model.score(texts),
        },
        metrics_schema,
    )

    def get_metric(name: str) -> Column:
        return col("measures")[name]

    n_words = get_metric("n_words")
    fails_heuristics = (n_words < MIN_WORDS) | (
        100 * get_metric("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    new_columns = {name: get_metric(name) for name in STATISTICS} | {
        "base_failed": fails_heuristics,
        "kept": ~fails_heuristics & (get_metric("log_ratio") >= min_log_ratio),
        "log_ratio": get_metric("log_ratio"),
    }
    return unpack_row(
        pack_row(docs, measures=metrics_udf(to_valid_utf8("text"))), new_columns
    )


def _hash_to_buckets(texts: pa.Array, n_buckets: int) -> Iterator[RaggedArray]:
    tokens = hash_tokens(
        RaggedArray.of_texts(normalise(texts)), WORD_AND_SYMBOL_CLASSES
    )
    for ngrams in (tokens, hash_ngrams(tokens, 2)):
        yield RaggedArray(
            (ngrams.values % np.uint64(n_buckets)).view(np.int64), ngrams.offsets
        )


def _count_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def get_bucket_ids(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [buckets.values for buckets in _hash_to_buckets(texts, n_buckets)]
        )

    return compute_corpus_histogram(docs, get_bucket_ids, n_buckets)


def _compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = RaggedArray.of_texts(texts)
    words = hash_tokens(text_bytes, WHITESPACE_SPLIT_CLASSES)
    is_continuation_byte = (text_bytes.values & 0xC0) == 0x80
    return {
        "n_words": words.lengths,
        "word_chars": text_bytes.lengths
        - text_bytes.count(
            is_continuation_byte | (WHITESPACE_SPLIT_CLASSES[text_bytes.values] == 0)
        ),
        "n_symbols": text_bytes.count(
            np.isin(np.arange(256), list(SYMBOLS))[text_bytes.values]
        ),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()),
            np.int64,
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    windows = hash_ngrams(words, REPEAT_WINDOW)
    doc_window_hashes = chain(windows.values, windows.rows.view(np.uint64))
    _, inverse, counts = np.unique(
        doc_window_hashes, return_inverse=True, return_counts=True
    )
    starts = ngram_starts(words, REPEAT_WINDOW).values[counts[inverse] > 1]
    return words.count(
        ranges_to_mask(len(words.values), starts, starts + REPEAT_WINDOW)
    )
