from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stakewatch.llm.arrays import RaggedArray, iter_group_chunks
from stakewatch.llm.tokens import (
    WHITESPACE_SPLIT_CLASSES,
    build_shingle_sets,
    hash_tokens,
)
from tests.llm.corpora import spaced_words

texts = st.lists(st.text("ab é\n\t\x00\xa0", max_size=30), max_size=6)


@given(texts)
def test_token_hashes_map_one_to_one_to_words(texts):
    tokens = hash_tokens(
        RaggedArray.of_texts(pa.array(["skipped", *texts])[1:]),
        WHITESPACE_SPLIT_CLASSES,
    )
    words = [spaced_words(text) for text in texts]
    assert tokens.lengths.tolist() == list(map(len, words))
    flat_words = sum(words, [])
    assert (
        len(set(flat_words))
        == len(set(tokens.values))
        == len(set(zip(flat_words, tokens.values)))
    )


@given(texts, st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, n):
    shingle_sets = build_shingle_sets(
        hash_tokens(
            RaggedArray.of_texts(pa.array(texts, pa.string())), WHITESPACE_SPLIT_CLASSES
        ),
        n,
    )
    expected = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in map(spaced_words, texts)
    ]
    assert shingle_sets.lengths.tolist() == list(map(len, expected))
    assert len(set(shingle_sets.values)) == len(set().union(*expected))


@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9), st.integers(1, 9))
def test_chunking_keeps_groups_intact_and_preserves_rows(keys, batch_size, limit):
    arrow_table = pa.table(
        {"key": np.array(sorted(keys), int), "weight": np.ones(len(keys), int)}
    )
    chunks = [
        chunk["key"].to_pylist()
        for chunk in iter_group_chunks(
            arrow_table.to_batches(batch_size), ["key"], "weight", limit
        )
    ]
    assert sum(chunks, []) == sorted(keys)
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))
    assert all(len(chunk) - chunk.count(chunk[-1]) < limit for chunk in chunks)
