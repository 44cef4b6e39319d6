"""Training example sampling and feature selection for the toxicity model.

With the full vocabulary, the nearest neighbours would simply be examples with the same language and topic. The
vocabulary is therefore limited to words associated with one label, plus a final out-of-vocabulary (OOV) term for
all other words. The OOV term makes cosine similarity depend on the density of discriminative words in a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    log,
    xxhash64,
    zeroifnull,
)

from stakewatch.llm.arrays import (
    RaggedArray,
    compute_corpus_histogram,
    lengths_to_offsets,
    make_text_udf,
    iter_text_chunks,
)
from stakewatch.llm.expressions import to_valid_utf8
from stakewatch.llm.tables import stored
from stakewatch.llm.tokens import (
    PUNCTUATION_SPLIT_CLASSES,
    chain,
    normalise,
    build_shingle_sets,
    count_values_per_row,
    hash_tokens,
)

_BANDS, _HASHES_PER_BAND = 8, 3


@dataclass(frozen=True)
class TermSelectionSettings:
    """Thresholds for selecting discriminative words.

    Attributes:
        min_significance: Minimum G statistic between a word and the label; 10.83 corresponds to p = 0.001.
        min_odds_ratio: Minimum factor by which a word must raise or lower the odds of toxicity.
    """

    min_significance: float = 10.83
    min_odds_ratio: float = 20.0


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (doc_id, toxic, text) for at most ``max_examples`` documents, sampled by doc_id hash.

    Near-duplicates are dropped, since copies of one toxic text would make all of its rare words look toxic.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sample = (
        labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    texts = labelled.groupBy("doc_id", "toxic").agg(
        to_valid_utf8(F.min("text")).alias("text")
    )
    bands = make_text_udf(_minhash_bands, "bands array<long>")("text")["bands"]
    with_bands = stored(texts.withColumn("bands", bands), "examples")

    doc_bands = with_bands.select("doc_id", "toxic", explode("bands").alias("band"))
    first_doc_per_band = doc_bands.groupBy("band", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated_ids = (
        first_doc_per_band.groupBy("doc_id")
        .count()
        .filter(col("count") == _BANDS)
        .select("doc_id")
    )
    return with_bands.drop("bands").join(
        broadcast(stored(deduplicated_ids, "original-examples")), "doc_id"
    )


def select_discriminative_words(
    examples: DataFrame, settings: TermSelectionSettings
) -> np.ndarray:
    """Return the sorted hashes of all words associated with one label; their number is bounded only by the examples."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            doc_words, _ = count_values_per_row(_hash_words(chunk["text"]))
            words, word_indices, doc_freqs = np.unique(
                doc_words.values, return_inverse=True, return_counts=True
            )
            n_toxic = np.bincount(
                word_indices[chunk["toxic"].to_numpy()[doc_words.rows] == 1],
                minlength=len(words),
            )
            yield pa.record_batch(
                {
                    "word": words.view(np.int64),
                    "toxic": n_toxic,
                    "clean": doc_freqs - n_toxic,
                }
            )

    prior = examples.agg(
        (count_if(col("toxic") == 1) + 0.5) / (count("*") + 1)
    ).first()[0]
    partial_counts = examples.mapInArrow(
        count_words, "word long, toxic long, clean long"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    n_toxic, n_clean = col("toxic"), col("clean")

    def g_test_term(observed: Column, class_prior: float) -> Column:
        return zeroifnull(
            2 * observed * log(observed / (class_prior * (n_toxic + n_clean)))
        )

    g_statistic = g_test_term(n_toxic, prior) + g_test_term(n_clean, 1 - prior)
    effect_size = F.abs(log((n_toxic + 0.5) / (n_clean + 0.5) * (1 - prior) / prior))
    selected_words = counts.filter(
        (g_statistic >= settings.min_significance)
        & (effect_size >= np.log(settings.min_odds_ratio))
    )
    return np.sort(
        selected_words.select("word").toArrow()["word"].to_numpy().view(np.uint64)
    )


def term_counts(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct vocabulary indices and their counts; OOV words map to ``len(vocabulary)``."""
    word_hashes = _hash_words(texts)
    term_indices = pc.index_in(word_hashes.values, pa.array(vocabulary)).fill_null(
        len(vocabulary)
    )
    return count_values_per_row(
        RaggedArray(term_indices.to_numpy(), word_hashes.offsets)
    )


def compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""
    doc_freqs = compute_corpus_histogram(
        docs,
        lambda texts: term_counts(texts, vocabulary)[0].values,
        len(vocabulary) + 1,
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _hash_words(texts: pa.Array) -> RaggedArray:
    return hash_tokens(
        RaggedArray.of_texts(normalise(texts)), PUNCTUATION_SPLIT_CLASSES
    )


def _minhash_bands(texts: pa.Array) -> dict[str, pa.Array]:
    """Compute MinHash LSH band keys. Near-duplicates very likely share a key; texts without words have none."""
    shingles = build_shingle_sets(_hash_words(texts), 3)
    starts = shingles.offsets[:-1][shingles.lengths > 0]
    hashes = shingles.values
    bands = np.zeros((len(starts), _BANDS), np.uint64)
    for i in range(_BANDS * _HASHES_PER_BAND):
        hashes = chain(hashes, shingles.values)
        bands[:, i % _BANDS] = chain(
            bands[:, i % _BANDS], np.minimum.reduceat(hashes, starts)
        )
    return {
        "bands": RaggedArray(
            bands.view(np.int64).ravel(),
            lengths_to_offsets(_BANDS * (shingles.lengths > 0)),
        ).lists()
    }
