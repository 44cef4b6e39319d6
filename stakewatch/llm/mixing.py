"""Mix corpus sources according to target weights, using blocks with a fixed word count.

Each source's documents are concatenated in a seeded order, repeated once per allowed epoch, and split into
blocks. Sainte-Lague apportionment assigns each source an integer number of blocks per output shard, so that
every shard, and every prefix of the shard sequence, matches the targets as closely as possible.
Blocks are then sampled with a seeded permutation, exhausting each epoch before starting the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from stakewatch.functions.binding import bind
from stakewatch.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from stakewatch.llm.expressions import WORD_PATTERN, digest, index_range, null_to_empty
from stakewatch.llm.tables import stored
from stakewatch.operators.joins import null_safe_join
from stakewatch.operators.windows import KeyedWindow, add_window_aggregates, running_agg
from stakewatch.sources.tables import create_small_dataframe

MAX_SOURCES = 100_000

# A prime larger than any block count, so modular multiplication by it permutes the block indices.
_STRIDE = 2**61 - 1
_BLOCKS_PER_CHUNK = 1 << 14
_QUOTAS_SCHEMA = "shard long, source_no long, first_draw long, n_draws long"
_SOURCES_SCHEMA = """
    source string, source_no long, words_before long, source_size long, target double, n_blocks long, quota long
"""

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a corpus mix.

    Attributes:
        total_share: Output word count as a multiple of the corpus word count.
        max_epochs: Maximum number of times a word can be sampled.
        block_words: Words per block. Also the approximate maximum deviation of a source from its target.
        shard_blocks: Blocks per shard, except for the last shard.
        seed: Random seed for document ordering and block sampling.
    """

    total_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a corpus mix.

    Attributes:
        sources: source, source_no, words_before (word offset), source_size, target, n_blocks (blocks available)
            and quota (blocks sampled).
        quotas: shard, source_no, first_draw and n_draws (the source's block count in the shard).
        pieces: One row per document segment. shard, source, block and place (word offset within the block) give
            its output position; epoch, doc_id, row_key, first_word and n_words identify its origin.
        documents: doc_id, source, size, source_size, target and taken (words sampled) for every input row.
    """

    sources: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame


class _SourcePlan(NamedTuple):
    source: str | None
    source_no: int
    words_before: int
    source_size: int
    target: float
    n_blocks: int
    quota: int


def cycle_weights(*weights: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns ``weights`` to sources in order, cycling as needed."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, source, text). The plan is independent of row order and partitioning.

    ``weights`` is a mapping from source to weight, or a function that builds one from the source names, sorted
    by code point with null last. Null is treated as a regular source. Sources with no weight or no words are
    not sampled. Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. Texts without words have size 0, and duplicate rows count as separate documents. One total per
    source is collected to the driver, so more than ``MAX_SOURCES`` sources raises ValueError.
    """
    word_count = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")
    doc_sizes = stored(
        docs.select("doc_id", "source", _row_key(), word_count.alias("size")), "sizes"
    )
    source_plans = _plan_sources(doc_sizes, weights, settings)
    sources = broadcast(
        create_small_dataframe(docs.sparkSession, source_plans, _SOURCES_SCHEMA)
    )
    quotas = _allocate_shard_quotas(
        docs.sparkSession, source_plans, settings.shard_blocks
    )

    doc_offsets = null_safe_join(
        _add_doc_offsets(doc_sizes, sources, settings.seed),
        sources,
        ["source"],
        "inner",
    )
    sampled_blocks = _sample_blocks(quotas.join(sources, "source_no"), settings)
    # Force a sort-merge join: Spark underestimates row counts after explode and would broadcast one side.
    segments = _split_docs_by_block(doc_offsets, settings).join(
        sampled_blocks.hint("merge"), ["source_no", "block"]
    )

    doc_keys = ["source_no", "end", "size"]
    doc_totals = doc_offsets.join(
        segments.groupBy(*doc_keys).agg(F.sum("n_words").alias("taken")),
        doc_keys,
        "left",
    )
    return MixPlan(
        sources,
        quotas,
        segments.select(
            "shard",
            "source",
            "block",
            "place",
            "epoch",
            "doc_id",
            "row_key",
            "first_word",
            "n_words",
        ),
        doc_totals.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        ),
    )


def materialize_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return ``mix.pieces`` with each segment's ``text``, preserving the original whitespace after each word."""
    words = regexp_extract_all("text", lit(rf"{WORD_PATTERN}\s*"), 0)
    texts = docs.select(_row_key(), "text").dropDuplicates(["row_key"])
    fields = [name for name in mix.pieces.columns if name != "row_key"]
    # Duplicates of one row can make up an entire source, so join segments to their text in chunks of blocks.
    by_chunk = mix.pieces.groupBy("row_key", _div(col("block"), _BLOCKS_PER_CHUNK))
    chunks = by_chunk.agg(collect_list(struct(*fields)).alias("pieces"))

    def add_segment_text(doc_words: Column) -> Column:
        def extract_text(segment: Column) -> Column:
            segment_words = transform(
                index_range(segment["n_words"]),
                lambda i: doc_words[segment["first_word"] + i],
            )
            return array_join(segment_words, "")

        return transform(
            "pieces", lambda segment: segment.withField("text", extract_text(segment))
        )

    return chunks.join(texts, "row_key").select(inline(bind(words, add_segment_text)))


def _row_key() -> Column:
    return digest(
        concat(to_json(struct("doc_id", "source")), null_to_empty("text"))
    ).alias("row_key")


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights | Callable, settings: MixSettings
) -> list[_SourcePlan]:
    totals = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    names = sorted(totals, key=lambda name: (name is None, name))
    weights = weights(names) if callable(weights) else weights
    sizes = [totals[name] for name in names]
    capacities = [settings.max_epochs * size for size in sizes]
    shares = allocate_capped_shares(
        round(settings.total_share * sum(sizes)),
        [weights.get(name, 0) for name in names],
        capacities,
    )

    targets = np.array(shares, float)
    n_blocks = -(-np.array(capacities, np.int64) // settings.block_words)
    quotas = apportion_sainte_lague(
        targets, n_blocks, round(sum(shares) / settings.block_words)
    )
    indices = range(len(names))
    offsets = accumulate(sizes, initial=0)
    return list(
        map(
            _SourcePlan,
            names,
            indices,
            offsets,
            sizes,
            targets.tolist(),
            n_blocks.tolist(),
            quotas.tolist(),
        )
    )


def _add_doc_offsets(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add each document's end offset within its source. Uses one running total over all sources to avoid skew."""
    with_sort_key = null_safe_join(doc_sizes, sources, ["source"], "inner").withColumn(
        "lot", xxhash64(lit(seed), "row_key")
    )
    window = KeyedWindow(
        (),
        ["source_no", "lot"],
        {"words_so_far": running_agg(col("size"))},
        ties=["row_key"],
    )
    end = (col("words_so_far") - col("words_before")).alias("end")
    return stored(
        add_window_aggregates(with_sort_key, window).select(*doc_sizes.columns, end),
        "layout",
    )


def _allocate_shard_quotas(
    spark: SparkSession, source_plans: list[_SourcePlan], shard_blocks: int
) -> DataFrame:
    """Compute each shard's quotas as the difference between the cumulative apportionments at its end and start."""
    targets = np.array([source.target for source in source_plans])
    n_blocks = np.array([source.n_blocks for source in source_plans], np.int64)
    total_blocks = sum(source.quota for source in source_plans)

    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            before, after = (
                apportion_sainte_lague(
                    targets, n_blocks, min(n * shard_blocks, total_blocks)
                )
                for n in (shard, shard + 1)
            )
            source_indices = np.flatnonzero(after > before)
            quota = {
                "source_no": source_indices,
                "first_draw": before[source_indices],
                "n_draws": (after - before)[source_indices],
            }
            yield pa.record_batch(
                {"shard": np.full(len(source_indices), shard), **quota}
            )

    shards = spark.range(-(-total_blocks // shard_blocks))
    return shards.mapInArrow(apportion, _QUOTAS_SCHEMA)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _blocks_per_round(settings: MixSettings) -> Column:
    """Return the size of a sampling round: the number of full blocks in one epoch, with a minimum of 1."""
    return greatest(_div(col("source_size"), settings.block_words), lit(1))


def _sample_blocks(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Return (shard, source_no, block), sampling each round of a source's blocks with a seeded permutation."""
    draws = quotas.withColumn("n", explode(index_range(col("n_draws"))))
    draw_index = col("first_draw") + col("n")
    index_in_round = draw_index % _blocks_per_round(settings)
    round_start = draw_index - index_in_round
    round_size = least(_blocks_per_round(settings), col("n_blocks") - round_start)
    shift = xxhash64(lit(settings.seed), "source", round_start)
    permuted_index = pmod(
        index_in_round.cast("decimal(18, 0)") * _STRIDE + shift, round_size
    ).cast("long")
    return draws.select(
        "shard", "source_no", (round_start + permuted_index).alias("block")
    )


def _split_docs_by_block(doc_offsets: DataFrame, settings: MixSettings) -> DataFrame:
    """Split documents at block boundaries, for every epoch that their source's quota can sample from."""
    block_size = settings.block_words
    doc_size = col("size")
    doc_start = col("epoch") * col("source_size") + col("end") - doc_size
    offset_limit = (
        ceil(col("quota") / _blocks_per_round(settings))
        * _blocks_per_round(settings)
        * block_size
    )
    doc_epochs = doc_offsets.filter(doc_size > 0).withColumn(
        "epoch", explode(index_range(lit(settings.max_epochs)))
    )
    blocks = sequence(
        _div(doc_start, block_size), _div(doc_start + doc_size - 1, block_size)
    )
    segment_start = greatest(col("block") * block_size - doc_start, lit(0))
    segment_end = least((col("block") + 1) * block_size - doc_start, doc_size)
    segments = doc_epochs.filter(doc_start < offset_limit).withColumn(
        "block", explode(blocks)
    )
    new_columns = {
        "place": (doc_start + segment_start) % block_size,
        "first_word": segment_start,
        "n_words": segment_end - segment_start,
    }
    return segments.withColumns(
        {name: value.cast("int") for name, value in new_columns.items()}
    )
