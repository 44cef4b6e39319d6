"""Block multiplication of a sparse incidence matrix, and connected components of the resulting graph."""

from __future__ import annotations

import numpy as np

from stakewatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
)

_DENSITY_THRESHOLD = 1 / 128
_PANEL_COLUMNS = 2048
_PAIR_BATCH_SIZE = 1 << 21


def compute_intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in ``left`` and ``right``.

    Each incidence matrix column contributes 1 to every pair of rows that contain it. Most columns are sparse,
    so their pairs are enumerated; those above the density threshold are multiplied as dense panels instead.
    """
    columns, column_indices = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_columns, right_columns = np.split(column_indices, [len(left.values)])
    right_counts = np.bincount(right_columns, minlength=len(columns))
    n_pairs = np.bincount(left_columns, minlength=len(columns)) * right_counts
    is_dense = n_pairs > _DENSITY_THRESHOLD * len(left) * len(right)
    product = np.zeros((len(left), len(right)), np.int64)

    panel_ids, positions = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _PANEL_COLUMNS
    )

    def build_panel(
        sets: RaggedArray, set_columns: np.ndarray, panel_id: int
    ) -> np.ndarray:
        dense = np.zeros((len(sets), _PANEL_COLUMNS), np.float32)
        in_panel = panel_ids[set_columns] == panel_id
        dense[sets.rows[in_panel], positions[set_columns[in_panel]]] = 1
        return dense

    for panel_id in range(panel_ids.max(initial=-1) + 1):
        product += (
            build_panel(left, left_columns, panel_id)
            @ build_panel(right, right_columns, panel_id).T
        ).astype(np.int64)

    sparse_entries = np.flatnonzero((~is_dense & (n_pairs > 0))[left_columns])
    if len(sparse_entries):
        postings = right.rows[np.argsort(right_columns)]
        offsets = lengths_to_offsets(right_counts)
        for start, end in split_by_weight(
            right_counts[left_columns[sparse_entries]], _PAIR_BATCH_SIZE
        ):
            rows = left.rows[sparse_entries[start:end]]
            cols = left_columns[sparse_entries[start:end]]
            indices = (
                np.repeat(rows, right_counts[cols]) * len(right)
                + postings[concat_ranges(offsets[cols], right_counts[cols])]
            )
            product += np.bincount(indices, minlength=product.size).reshape(
                product.shape
            )
    return product


def label_connected_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    roots = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        needs_merge = roots[sources] != roots[targets]
        sources = roots[sources[needs_merge]]
        targets = roots[targets[needs_merge]]
    return roots
