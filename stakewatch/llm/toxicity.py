"""Score text toxicity with a k-nearest-neighbours classifier using exact TF-IDF cosine similarity."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from stakewatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    make_text_udf,
    to_struct_array,
)
from stakewatch.llm.block_max import BlockMaxIndex, SparseVectors
from stakewatch.llm.expressions import to_valid_utf8
from stakewatch.llm.tables import pack_row, unpack_row
from stakewatch.llm.toxic_terms import (
    TermSelectionSettings,
    compute_idf,
    sample_labelled_examples,
    select_discriminative_words,
    term_counts,
)

_MIN_DISTANCE = 0.05
_PREDICTION_SCHEMA = (
    "score double, neighbours array<struct<doc_id: long, cosine: double, toxic: int>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Attributes:
        n_neighbours: Number of nearest neighbours used to score a text.
        max_examples: Maximum number of labelled documents to train on. Together with the vocabulary size,
            this bounds the index, which is collected to the driver and sent to every executor.
        calibration_examples: Maximum number of examples used for leave-one-out score calibration.
        other_word_weights: Candidate IDF multipliers for out-of-vocabulary words. With a lower weight, a long
            text needs fewer discriminative words to be similar to a toxic example.
        terms: Vocabulary selection settings.
    """

    n_neighbours: int = 15
    max_examples: int = 50_000
    calibration_examples: int = 10_000
    other_word_weights: tuple[float, ...] = (0.1, 0.2, 0.4)
    terms: TermSelectionSettings = TermSelectionSettings()


class _Examples(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    terms: RaggedArray
    counts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: vocabulary, indexed examples and a logistic curve mapping votes to probabilities."""

    words: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    n_neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 and the supporting ``neighbours`` to each row of ``docs`` (text).

        ``neighbours`` lists (doc_id, cosine, toxic) for the nearest examples, nearest first. The score depends
        only on the text. A text with no words has no neighbours and scores the same as one with no toxic neighbours.
        """
        predictions = pack_row(
            docs,
            judged=make_text_udf(self._judge, _PREDICTION_SCHEMA)(
                to_valid_utf8("text")
            ),
        )
        return unpack_row(
            predictions,
            {"score": col("judged.score"), "neighbours": col("judged.neighbours")},
        )

    def drop_toxic(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``min_score``."""
        return unpack_row(
            self.score(pack_row(docs, text=col("text"))).filter(
                col("score") < min_score
            ),
            {},
        )

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Convert texts to TF-IDF vectors."""
        return _tf_idf(*term_counts(texts, self.words), self.idf)

    def _judge(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        indices, cosines = self.index.nearest(self.vectors(texts), self.n_neighbours)
        neighbours = _filter_neighbours(cosines > 0, indices, cosines)
        indices = neighbours.terms.values
        fields = {
            "doc_id": self.example_ids[indices],
            "cosine": neighbours.weights,
            "toxic": self.example_labels[indices],
        }
        scores = _logistic(self._vote(neighbours), self.curve)
        return {
            "score": scores,
            "neighbours": neighbours.terms.lists(to_struct_array(fields)),
        }

    def _vote(self, neighbours: SparseVectors) -> np.ndarray:
        """Return each text's fraction of toxic neighbours, weighted by inverse cosine distance."""
        indices = neighbours.terms
        weights = 1 / (1 - neighbours.weights + _MIN_DISTANCE)
        normalised_weights = weights / np.bincount(indices.rows, weights)[indices.rows]
        return np.bincount(
            indices.rows,
            normalised_weights * self.example_labels[indices.values],
            len(indices),
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the ``docs`` (doc_id, text) that have ``labels`` (doc_id, toxic); IDF uses all documents.

    Rows with a null id, a null label or no words are excluded. Duplicate ids resolve to the maximum label
    and the minimum text. Scores are calibrated by Platt scaling (Platt, 1999) on leave-one-out votes, and
    the out-of-vocabulary weight with the lowest squared error is selected.
    If there are no toxic examples, all scores are below 0.5.
    """
    sample = sample_labelled_examples(docs, labels, settings.max_examples)
    vocabulary = select_discriminative_words(sample, settings.terms)
    idf = compute_idf(docs, vocabulary)
    examples = _collect_examples(sample, vocabulary)
    trials = (
        _fit_calibrated_model(
            vocabulary, np.append(idf[:-1], weight * idf[-1]), examples, settings
        )
        for weight in settings.other_word_weights
    )
    return min(trials, key=lambda trial: trial[1])[0]


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. Null ids are never held out."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def _tf_idf(terms: RaggedArray, counts: np.ndarray, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalised TF-IDF vectors, using the square root of each count as the TF."""
    weights = np.sqrt(counts) * idf[terms.values]
    return SparseVectors(
        terms, weights / np.sqrt(np.bincount(terms.rows, weights**2))[terms.rows]
    )


def _filter_neighbours(
    mask: np.ndarray, indices: np.ndarray, cosines: np.ndarray
) -> SparseVectors:
    return SparseVectors(
        RaggedArray(indices[mask], lengths_to_offsets(mask.sum(axis=1))), cosines[mask]
    )


def _collect_examples(sample: DataFrame, vocabulary: np.ndarray) -> _Examples:
    """Collect the examples' term counts, sorted by id hash to give a pseudorandom order."""

    def count_terms(texts: pa.Array) -> dict[str, pa.Array]:
        terms, counts = term_counts(texts, vocabulary)
        return {"terms": terms.lists(), "counts": terms.lists(counts)}

    counts_df = sample.withColumn(
        "counted",
        make_text_udf(count_terms, "terms array<int>, counts array<int>")("text"),
    )
    table = (
        counts_df.select(
            xxhash64("doc_id").alias("lot"), "doc_id", "toxic", "counted.*"
        )
        .toArrow()
        .sort_by("lot")
    )
    terms = RaggedArray.of_lists(table["terms"])
    counts = RaggedArray.of_lists(table["counts"]).values
    return _Examples(
        table["doc_id"].to_numpy(), table["toxic"].to_numpy(), terms, counts
    )


def _select_rows_to_index(vectors: SparseVectors, max_copies: int) -> np.ndarray:
    """Return row indices sorted by their highest-weighted terms, which keeps the block-max bounds tight.

    Only the first ``max_copies`` identical vectors are kept: ties go to the earlier row, so the rest are never returned.
    """
    vector_counts, top_terms = Counter(), {}
    for row, (start, end) in enumerate(pairwise(vectors.terms.offsets)):
        terms = vectors.terms.values[start:end]
        weights = vectors.weights[start:end]
        vector_counts[key := (terms.tobytes(), weights.tobytes())] += 1
        if vector_counts[key] <= max_copies:
            top_terms[row] = terms[np.argsort(-weights, kind="stable")[:3]].tolist()
    return np.array(sorted(top_terms, key=top_terms.get), np.int64)


def _fit_calibrated_model(
    vocabulary: np.ndarray,
    idf: np.ndarray,
    examples: _Examples,
    settings: ToxicitySettings,
) -> tuple[ToxicityModel, float]:
    """Fit and calibrate a model, and return it with its leave-one-out sum of squared errors."""
    vectors = _tf_idf(examples.terms, examples.counts, idf)
    k = settings.n_neighbours
    indexed_rows = _select_rows_to_index(vectors, k + 1)
    index = BlockMaxIndex.build(vectors.take(indexed_rows), len(idf))
    model = ToxicityModel(
        vocabulary,
        idf,
        index,
        examples.ids[indexed_rows],
        examples.labels[indexed_rows],
        k,
    )

    labels = examples.labels[: settings.calibration_examples]
    indices, cosines = index.nearest(vectors.take(np.arange(len(labels))), k + 1)
    is_candidate = (cosines > 0) & (
        indexed_rows[indices] != np.arange(len(labels))[:, None]
    )
    votes = model._vote(
        _filter_neighbours(
            is_candidate & (is_candidate.cumsum(axis=1) <= k), indices, cosines
        )
    )
    coefficients = _fit_logistic_curve(votes, labels)
    return replace(model, curve=coefficients), float(
        np.sum((_logistic(votes, coefficients) - labels) ** 2)
    )


def _logistic(
    votes: np.ndarray, coefficients: tuple[float, float] | np.ndarray
) -> np.ndarray:
    slope, intercept = coefficients
    return 1 / (1 + np.exp(-(slope * votes + intercept)))


def _fit_logistic_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on smoothed labels, using Newton's method with clipped steps.

    Weak L2 regularisation towards a majority-vote prior keeps the solution unique when the votes underdetermine it.
    """
    n_toxic = np.count_nonzero(labels)
    n_clean = np.count_nonzero(labels == 0)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    prior = np.array([8.0, -4.0])
    reg_param = 0.01
    coefficients = prior.copy()
    for _ in range(100):
        probs = _logistic(votes, coefficients)
        gradient = inputs.T @ (probs - targets) + reg_param * (coefficients - prior)
        step = np.linalg.solve(
            (inputs.T * probs * (1 - probs)) @ inputs + reg_param * np.eye(2), gradient
        )
        coefficients -= step / max(1.0, np.linalg.norm(step))
    return float(coefficients[0]), float(coefficients[1])
