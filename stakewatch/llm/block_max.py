"""Exact top-k search by dot product in a block-max inverted index.

As in Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), every posting list
is split into blocks that store their maximum weight. Here all lists share the same block boundaries, so a
query has one upper bound per block and queries can be processed in batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stakewatch.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

BLOCK_ROWS = 64

_QUERY_BATCH_SIZE = 1024
_DECIMALS = 12


class SparseVectors(NamedTuple):
    """Sparse row vectors, stored as term IDs with a positive weight for each."""

    terms: RaggedArray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> SparseVectors:
        """Return the rows at ``indices``, in that order."""
        lengths = self.terms.lengths[indices]
        entries = concat_ranges(self.terms.offsets[indices], lengths)
        return SparseVectors(
            RaggedArray(self.terms.values[entries], lengths_to_offsets(lengths)),
            self.weights[entries],
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index with a posting list and its maximum weight for each (term, block) pair."""

    postings: SparseVectors
    block_max: np.ndarray

    @classmethod
    def build(cls, vectors: SparseVectors, n_terms: int) -> BlockMaxIndex:
        """Build an index over ``vectors``. Pruning is most effective when similar rows are adjacent."""
        n_blocks = -(-len(vectors.terms) // BLOCK_ROWS)
        blocks, positions = np.divmod(vectors.terms.rows, BLOCK_ROWS)
        list_ids = vectors.terms.values * n_blocks + blocks
        order = np.argsort(list_ids, kind="stable")
        block_max = np.zeros(n_terms * n_blocks)
        np.maximum.at(block_max, list_ids, vectors.weights)
        postings = SparseVectors(
            RaggedArray.of_rows(positions[order], list_ids[order], len(block_max)),
            vectors.weights[order],
        )
        return cls(postings, block_max.reshape(n_terms, n_blocks))

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and dot products, highest first. Ties go to the lower index.

        If fewer than ``k`` rows share a term with the query, the remaining entries are padding with a score of 0.
        """
        n_queries = len(queries.terms)
        rows = np.zeros((n_queries, k), np.int64)
        scores = np.zeros((n_queries, k))
        for start in range(0, n_queries, _QUERY_BATCH_SIZE):
            end = min(start + _QUERY_BATCH_SIZE, n_queries)
            self._search(
                queries.take(np.arange(start, end)), rows[start:end], scores[start:end]
            )
        return rows, scores

    def _search(
        self, queries: SparseVectors, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Scan each query's blocks by descending upper bound, updating its top k in place until no block can improve it."""
        dense_queries = np.zeros((len(rows), len(self.block_max)))
        dense_queries[queries.terms.rows, queries.terms.values] = queries.weights
        upper_bounds = dense_queries @ self.block_max
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[np.arange(len(rows)), blocks]
            active = np.flatnonzero(
                (upper_bound > 0) & (upper_bound + 10.0**-_DECIMALS >= scores[:, -1])
            )
            if not len(active):
                return
            block_scores = self._products(queries.take(active), blocks[active])
            can_improve = block_scores.max(axis=1) >= scores[active, -1]
            active = active[can_improve]
            merged_scores = np.hstack([scores[active], block_scores[can_improve]])
            merged_rows = np.hstack(
                [
                    rows[active],
                    blocks[active, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS),
                ]
            )
            top_k = np.lexsort((merged_rows, -merged_scores))[:, : rows.shape[1]]
            rows[active], scores[active] = np.take_along_axis(
                merged_rows, top_k, 1
            ), np.take_along_axis(merged_scores, top_k, 1)

    def _products(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Compute the dot products of each query with the rows of its corresponding block."""
        query_ids = queries.terms.rows
        postings = self.postings.take(
            queries.terms.values * self.block_max.shape[1] + blocks[query_ids]
        )
        flat_indices = (
            query_ids[postings.terms.rows] * BLOCK_ROWS + postings.terms.values
        )
        scores = np.bincount(
            flat_indices,
            queries.weights[postings.terms.rows] * postings.weights,
            len(blocks) * BLOCK_ROWS,
        )
        return scores.reshape(-1, BLOCK_ROWS).round(_DECIMALS)
