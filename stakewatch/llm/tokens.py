"""Vectorised token and n-gram hashing, with 64-bit hashes that are deterministic across tasks."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stakewatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_classes(separators: str, symbols: str = "") -> np.ndarray:
    classes = np.ones(256, np.uint8)
    classes[list(separators.encode())] = 0
    classes[list(symbols.encode())] = 2
    return classes


# A token is a maximal run of bytes of the same non-zero class; class 0 marks separators.
WHITESPACE_SPLIT_CLASSES = _build_byte_classes(string.whitespace)
PUNCTUATION_SPLIT_CLASSES = _build_byte_classes(string.whitespace + string.punctuation)
WORD_AND_SYMBOL_CLASSES = _build_byte_classes(string.whitespace, string.punctuation)


def normalise(texts: pa.Array) -> pa.Array:
    """Lowercase texts and pad non-ASCII, non-word characters with spaces. Input must be valid UTF-8."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", r" \0 "
    )


def hash_tokens(texts: RaggedArray, class_lookup: np.ndarray) -> RaggedArray:
    """Tokenise each text and return its token hashes in order."""
    byte_classes = class_lookup[texts.values]
    in_token = byte_classes != 0
    is_run_start = run_start_mask(byte_classes)
    is_run_start[texts.offsets[:-1][texts.lengths > 0]] = True
    bounds = np.append(np.flatnonzero(is_run_start), len(byte_classes))
    is_token = in_token[bounds[:-1]]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(np.diff(bounds)[is_token])),
        pa.py_buffer(texts.values[in_token]),
    ]
    tokens = pa.Array.from_buffers(
        pa.large_binary(), is_token.sum(), buffers
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return RaggedArray(
        hashes[tokens.indices.to_numpy()],
        np.searchsorted(bounds[:-1][is_token], texts.offsets),
    )


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise; the result depends on argument order."""
    mixed = first * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; ``combine`` must tolerate overlapping ranges."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def ngram_starts(tokens: RaggedArray, n: int) -> RaggedArray:
    """Return the start indices in ``tokens.values`` of each text's n-grams."""
    counts = np.maximum(tokens.lengths - n + 1, 0)
    return RaggedArray(
        concat_ranges(tokens.offsets[:-1], counts), lengths_to_offsets(counts)
    )


def hash_ngrams(tokens: RaggedArray, n: int) -> RaggedArray:
    """Return each text's n-gram hashes in order; texts with fewer than ``n`` tokens have none."""
    starts = ngram_starts(tokens, n)
    return RaggedArray(
        sliding_reduce(tokens.values, n, chain)[starts.values], starts.offsets
    )


def count_values_per_row(items: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with their counts."""
    values = items.values.copy()
    for row in np.split(values, items.offsets[1:-1]):
        row.sort()
    run_starts = np.flatnonzero(run_start_mask(items.rows, values))
    return RaggedArray(
        values[run_starts], np.searchsorted(run_starts, items.offsets)
    ), np.diff(run_starts, append=len(values))


def build_shingle_sets(tokens: RaggedArray, n: int) -> RaggedArray:
    """Return each text's distinct n-gram hashes. Short texts are padded to one shingle; texts without tokens have none."""
    pad_lengths = np.where(tokens.lengths > 0, np.maximum(n - tokens.lengths, 0), 0)
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], pad_lengths), 0)
    return count_values_per_row(
        hash_ngrams(
            RaggedArray(padded, lengths_to_offsets(tokens.lengths + pad_lengths)), n
        )
    )[0]
