from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stakewatch.llm.queries import repeated_bytes
from stakewatch.llm.repeats import remove_duplicate_substrings
from stakewatch.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from stakewatch.llm.tables import CorpusTables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edited,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def reference_repeat_removal(rows, length, keep_first):
    """Yield (doc_id, removed_spans, kept_bytes) for each document by counting every `length`-byte sliding window."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + length]
        for _, data in encoded_docs
        for start in range(len(data) - length + 1)
    )
    seen = set()
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen if keep_first else window_counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], kept_bytes


@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=8, max_size=60), st.integers(1, 8)
)
def test_longest_previous_factors_match_brute_force(values, depth):
    data = bytes(values)
    suffixes, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data) - depth + 1), depth
    )
    for start, length, match_index in zip(
        suffixes, *longest_previous_factors(suffixes, lcp)
    ):
        assert length == max(
            (
                len(commonprefix([data[start : start + depth], data[prev_start:]]))
                for prev_start in range(start)
            ),
            default=0,
        )
        assert not length or (
            suffixes[match_index] < start
            and data.startswith(data[start : start + length], suffixes[match_index])
        )


def make_overlapping_repeat_rows():
    rng = random.Random(5)
    passage = generate_text(1, 30)
    base_text = generate_text(2, 200)
    texts = [
        base_text,
        base_text,
        "a" * 300,
        "ab" * 90 + "c",
        "né " * 70,
        passage[:19],
        passage[19:],
        f"{passage} {passage}",
    ]
    texts += [edited(base_text, n, 1 + n) for n in range(12)]
    texts += [
        f"{generate_text(10 + n, n)} {passage[n:]} {generate_text(60 + n, 9)}"
        for n in range(40)
    ]
    texts += [
        "".join(rng.choices("ab\0", [8, 1, 1], k=rng.randrange(150))) for _ in range(60)
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "keep_first, max_bucket", [(True, 1000), (True, 3), (False, 1000), (False, 3)]
)
def test_substring_deduplication_matches_reference(spark, keep_first, max_bucket):
    rows = make_overlapping_repeat_rows() + (
        EDGE_CASE_ROWS[:-1] if keep_first else EDGE_CASE_ROWS
    )
    docs = with_clashing_columns(table(spark, reversed(rows)), "position", "kept_text")
    actual = remove_duplicate_substrings(docs, 20, keep_first, max_bucket).collect()
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="replace")
        and row.position == "mine"
        for row in actual
    )
    assert_same_rows(
        [
            (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes)
            for row in actual
        ],
        reference_repeat_removal(rows, 20, keep_first),
    )


def test_handles_very_long_texts_and_first_occurrence_ties(spark):
    long_text = generate_text(3, 60_000, 4000)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, f"#{long_text[150_000:150_400]}#"),
        (3, "z" * 200_000),
    ]
    actual = (
        remove_duplicate_substrings(table(spark, rows))
        .select("doc_id", "kept_text")
        .collect()
    )
    assert sorted(actual) == [(1, long_text), (1, long_text), (2, "##"), (3, "z")]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


def test_repeated_bytes_query_matches_reference(spark, data_root):
    corpus_dir = f"{data_root}/sf0.001"
    rows = CorpusTables(spark, corpus_dir).documents.select("doc_id", "text").collect()
    sizes = [len(row.text.encode()) for row in rows]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (doc_id, spans, kept_bytes) in zip(
            sizes, reference_repeat_removal(rows, 200, False)
        )
    ]
    assert_same_rows(repeated_bytes(spark, corpus_dir).collect(), expected)
