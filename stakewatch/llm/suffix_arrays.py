"""Sparse suffix arrays and longest previous factors, computed in memory within a single task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``prefix_length`` bytes; each must be at least that long.

    Return the suffix array and its longest common prefix (LCP) array, capped at ``prefix_length``.
    """
    prefixes = sliding_window_view(data, prefix_length)[starts]
    order = np.argsort(prefixes.view(f"S{prefix_length}").ravel())
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), prefix_length + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return starts[order], mismatches.argmax(axis=1)


def longest_previous_factors(
    suffixes: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and suffix array index of each suffix's longest match earlier in the data.

    The match is the previous or next smaller position in suffix order; see Crochemore and Ilie,
    "Computing Longest Previous Factor in linear time and applications" (2008). The index is undefined
    where the length is 0.
    """
    prev_indices, prev_lengths = _find_previous_smaller(suffixes, lcp)
    next_indices, next_lengths = (
        array[::-1]
        for array in _find_previous_smaller(suffixes[::-1], np.roll(lcp[::-1], 1))
    )
    match_indices = np.where(
        prev_lengths >= next_lengths, prev_indices, len(suffixes) - 1 - next_indices
    )
    return np.maximum(prev_lengths, next_lengths), match_indices


def _find_previous_smaller(
    suffixes: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the index of each entry's previous smaller value, and their common prefix length, by pointer jumping."""
    pointers = np.arange(len(suffixes)) - 1
    lengths = lcp.copy()
    active = np.arange(len(suffixes))
    while len(
        active := active[
            (lengths[active] > 0) & (suffixes[pointers[active]] > suffixes[active])
        ]
    ):
        targets = pointers[active]
        pointers[active], lengths[active] = pointers[targets], np.minimum(
            lengths[active], lengths[targets]
        )
    return pointers, lengths
