"""Remove long duplicate substrings from a corpus using suffix arrays.

Implements the exact substring deduplication of Lee et al., "Deduplicating Training Data Makes Language Models
Better" (2022). A *window* is a substring of ``min_bytes`` bytes within a document. Sorting every suffix would
shuffle many times the corpus size, so suffix arrays are built per bucket, and only where duplicates are possible:

1. A window's *anchor* is the minimum hash of its fixed-length substrings (a minimizer). Identical windows have
   the same anchor, as do most adjacent windows; a run of windows that share an anchor is a *segment*.
2. Segments are counted and deduplicated by hash, keeping the first occurrence, so exact copies cause no skew.
3. The segments of each anchor are concatenated in corpus order and their suffixes sorted. A window is a
   duplicate if its longest previous factor covers it. Anchors with a single segment need no search.

An anchor at the edge of a very common passage can have too many distinct segments for one task. The segments
of these hot anchors are split into single windows, each keyed by its own content, and deduplicated again as in
step 2. That leaves one window per key, so no search is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    make_valid_utf8,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stakewatch.functions.binding import bind
from stakewatch.llm.arrays import (
    RaggedArray,
    ranges_to_mask,
    lengths_to_offsets,
    make_text_udf,
    concat_ranges,
    to_struct_array,
    iter_text_chunks,
    iter_group_chunks,
)
from stakewatch.llm.expressions import index_range, null_to_empty
from stakewatch.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from stakewatch.llm.tables import (
    broadcast_if_small,
    repartition_and_sort,
    pack_row,
    stored,
    unpack_row,
)
from stakewatch.llm.tokens import chain, sliding_reduce
from stakewatch.operators.joins import null_safe_join
from stakewatch.session import get_shuffle_partitions

MIN_BYTES = 200
MAX_BUCKET_SEGMENTS = 20_000

_MIN_BUCKET_LIMIT = 500
_TILE_BYTES = 1 << 15
_SEGMENT_BATCH_SIZE = 1 << 16
_SUFFIX_BATCH_SIZE = 1 << 15
_BYTE_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)

_DOC_KEY = ["position", "text_hash"]
_RUN_SCHEMA = "position long, text_hash long, start int, n_windows int"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    max_bucket_size: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Add removed_spans, kept_bytes and kept_text to every row of ``docs`` (doc_id, text).

    A byte of the UTF-8 text is removed if it lies in a window that also occurs earlier in the corpus, or anywhere
    else when ``keep_first`` is false. Windows may overlap and are matched against the original input.
    ``removed_spans`` lists the maximal (start, end) ranges of removed bytes. In ``kept_text``, a partially removed
    character becomes the Unicode replacement character.

    The corpus is ordered by doc_id, nulls last, and then by text hash. Rows that match on both share a corpus
    position and get the same result. Null texts are treated as empty, and texts shorter than a window are
    unchanged. ``max_bucket_size`` caps the segments per anchor sent to one task and does not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("a window needs at least two bytes")
    packed = pack_row(docs, **_doc_columns())
    texts = packed.select(*_DOC_KEY, "text")
    segments = stored(
        _group_segments_by_document(texts, min_bytes, keep_first, max_bucket_size),
        "segments",
    )

    candidates = texts.dropDuplicates(_DOC_KEY).join(
        segments.filter(size("shared") > 0), _DOC_KEY
    )
    buckets = repartition_and_sort(
        _pieces(candidates, min_bytes).filter("NOT crowded"),
        ["anchor"],
        (*_DOC_KEY, "start"),
    )
    bucket_runs = buckets.mapInArrow(
        partial(_search_buckets, length=min_bytes, keep_first=keep_first), _RUN_SCHEMA
    )
    runs = bucket_runs.union(
        _deduplicate_hot_anchor_windows(candidates, min_bytes)
        .filter(_should_keep_first_copy(keep_first))
        .select(bucket_runs.columns)
    )
    runs_by_doc = stored(
        runs.groupBy(*_DOC_KEY).agg(
            collect_list(struct("start", "n_windows")).alias("found")
        ),
        "runs",
    )

    joined = packed.join(segments.select(*_DOC_KEY, "alone"), _DOC_KEY, "left").join(
        runs_by_doc, _DOC_KEY, "left"
    )
    retained_runs = concat("alone", coalesce("found", array()))
    dedup_udf = make_text_udf(
        partial(_remove_duplicate_windows, length=min_bytes),
        "spans array<struct<start: int, end: int>>, kept binary",
    )
    result = joined.select(
        "row",
        dedup_udf("text", retained_runs["start"], retained_runs["n_windows"]).alias(
            "cut"
        ),
    )
    kept_bytes = col("cut.kept")
    return unpack_row(
        result,
        {
            "removed_spans": col("cut.spans"),
            "kept_bytes": kept_bytes,
            "kept_text": make_valid_utf8(kept_bytes.cast("string")),
        },
    )


def _doc_columns() -> dict[str, Column]:
    text = null_to_empty("text")
    position = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return {
        "position": position,
        "text_hash": xxhash64(text),
        "text": text.cast("binary"),
    }


def _deduplicate_segments(
    segments: DataFrame, keys: list[str], copies: Column
) -> DataFrame:
    first_occurrence = F.min(struct(*_DOC_KEY, "start", "n_windows")).alias("first")
    return (
        segments.groupBy(*keys)
        .agg(first_occurrence, F.sum(copies).alias("copies"))
        .select(*keys, "copies", "first.*")
    )


def _group_segments_by_document(
    texts: DataFrame, length: int, keep_first: bool, max_bucket_size: int
) -> DataFrame:
    """Group first-occurrence segments by document into ``alone`` (retained without a search) and ``shared`` (to search)."""
    all_segments = texts.mapInArrow(
        partial(_iter_segment_batches, length=length),
        f"{_RUN_SCHEMA}, anchor long, content long",
    )
    distinct_segments = stored(
        _deduplicate_segments(all_segments, ["anchor", "content"], lit(1)).drop(
            "content"
        ),
        "first-segments",
    )
    bucket_sizes = stored(
        distinct_segments.groupBy("anchor").count().filter("count > 1"), "buckets"
    )
    avg_partition_size = bucket_sizes.agg(zeroifnull(F.sum("count"))).first()[
        0
    ] // get_shuffle_partitions(texts.sparkSession)
    is_hot_anchor = col("count") > min(
        max(avg_partition_size, _MIN_BUCKET_LIMIT), max_bucket_size
    )

    is_singleton = col("count").isNull()
    singleton_segment = when(
        is_singleton & _should_keep_first_copy(keep_first), struct("start", "n_windows")
    )
    shared_segment = when(
        ~is_singleton,
        struct(
            "start", "n_windows", "copies", "anchor", is_hot_anchor.alias("crowded")
        ),
    )
    by_document = null_safe_join(
        distinct_segments, broadcast_if_small(bucket_sizes), ["anchor"]
    ).groupBy(*_DOC_KEY)
    return by_document.agg(
        collect_list(singleton_segment).alias("alone"),
        collect_list(shared_segment).alias("shared"),
    )


def _should_keep_first_copy(keep_first: bool) -> Column:
    """Return whether to keep a first occurrence that shares no window with a different segment."""
    return lit(keep_first) | (col("copies") == 1)


def _pieces(candidates: DataFrame, length: int) -> DataFrame:
    """Explode ``shared`` into one row per segment, including the segment's bytes."""

    def with_bytes(text: Column) -> Column:
        return transform(
            "shared",
            lambda segment: segment.withField(
                "text",
                substring(
                    text, segment["start"] + 1, segment["n_windows"] + length - 1
                ),
            ),
        )

    return candidates.select(*_DOC_KEY, inline(bind(col("text"), with_bytes)))


def _deduplicate_hot_anchor_windows(candidates: DataFrame, length: int) -> DataFrame:
    """Return the first occurrence of each window that belongs to a hot anchor."""
    hot_segments = _pieces(
        candidates.filter(array_contains("shared.crowded", True)), length
    ).filter("crowded")
    offset = col("shift")
    windows = hot_segments.withColumn(
        "shift", explode(index_range(col("n_windows")))
    ).withColumns(
        {
            "start": col("start") + offset,
            "n_windows": lit(1),
            "text": substring("text", offset + 1, length),
        }
    )
    return _deduplicate_segments(windows, ["text"], col("copies"))


def _split_into_segments(
    texts: RaggedArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start offset, window count and anchor of each segment.

    A segment ends where the anchor's leftmost position changes, so it never contains duplicate windows.
    """
    anchor_bytes = max(1, 2 * length // 5)
    is_text_start = np.zeros(len(texts.values) + 1, bool)
    is_text_start[texts.offsets] = True
    starts, anchors = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for tile_start in range(0, len(texts.values) - length + 1, _TILE_BYTES):
        scan_start = max(tile_start - 1, 0)
        hashes = sliding_reduce(
            _BYTE_HASHES[
                texts.values[scan_start : tile_start + _TILE_BYTES + length - 1]
            ],
            anchor_bytes,
            chain,
        )
        min_hashes = sliding_reduce(hashes, length - anchor_bytes + 1, np.minimum)
        is_segment_start = is_text_start[
            scan_start : scan_start + len(min_hashes)
        ].copy()
        is_segment_start[1:] |= (min_hashes[1:] != min_hashes[:-1]) | (
            min_hashes[:-1] == hashes[: len(min_hashes) - 1]
        )
        segment_starts = tile_start + np.flatnonzero(
            is_segment_start[tile_start - scan_start :]
        )
        starts.append(segment_starts)
        anchors.append(min_hashes[segment_starts - scan_start])
    starts, anchors = np.concatenate(starts), np.concatenate(anchors)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    n_windows = np.minimum(
        np.diff(starts, append=len(texts.values)),
        texts.offsets[rows + 1] - length + 1 - starts,
    )
    return tuple(column[n_windows > 0] for column in (rows, starts, n_windows, anchors))


def _build_run_columns(
    table: pa.Table | pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> dict:
    keys = {key: table[key].to_numpy()[rows] for key in _DOC_KEY}
    return {
        **keys,
        "start": starts.astype(np.int32),
        "n_windows": sizes.astype(np.int32),
    }


def _iter_segment_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts = RaggedArray.of_texts(chunk["text"])
        data, segment_columns = memoryview(texts.values), _split_into_segments(
            texts, length
        )
        # Cap the batch size: a text of one repeated character produces a segment per byte.
        for batch_start in range(0, len(segment_columns[0]), _SEGMENT_BATCH_SIZE):
            rows, starts, n_windows, anchors = (
                column[batch_start : batch_start + _SEGMENT_BATCH_SIZE]
                for column in segment_columns
            )
            bounds = zip(starts.tolist(), (starts + n_windows + length - 1).tolist())
            content_hashes = np.array(
                [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds],
                np.uint64,
            )
            hash_columns = {
                "anchor": anchors.view(np.int64),
                "content": content_hashes.view(np.int64),
            }
            yield pa.record_batch(
                _build_run_columns(chunk, rows, starts - texts.offsets[rows], n_windows)
                | hash_columns
            )


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _partition_by_prefix(
    data: np.ndarray, starts: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Hash-partition suffixes to limit sort memory; identical windows land in the same partition."""
    n_partitions = len(starts) // (2 * _SUFFIX_BATCH_SIZE) + 1
    partition_ids = np.zeros(len(starts), np.uint32)
    for offset in range(0, length, length // 4 + 1):
        partition_ids = partition_ids * np.uint32(257) + data[offset:][starts]
    partition_ids %= np.uint32(n_partitions)
    return (starts[partition_ids == i] for i in range(n_partitions))


def _search_buckets(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Search each anchor bucket for duplicates and yield the runs of windows to retain."""
    for table in iter_group_chunks(
        batches, ["anchor"], "n_windows", _SUFFIX_BATCH_SIZE
    ):
        segments = RaggedArray.of_texts(table["text"])
        n_windows = table["n_windows"].to_numpy()
        window_starts = concat_ranges(segments.offsets[:-1], n_windows)
        keep_mask = np.zeros(len(segments.values), bool)
        keep_mask[window_starts] = keep_first | np.repeat(
            table["copies"].to_numpy() == 1, n_windows
        )
        for starts in _partition_by_prefix(segments.values, window_starts, length):
            suffixes, lcp = sort_suffixes(segments.values, starts, length)
            match_lengths, match_indices = longest_previous_factors(suffixes, lcp)
            keep_mask[suffixes[match_lengths == length]] = False
            if not keep_first:
                keep_mask[suffixes[match_indices[match_lengths == length]]] = False
        starts, ends = _find_runs(keep_mask)
        rows = np.searchsorted(segments.offsets, starts, "right") - 1
        starts_in_doc = (
            table["start"].to_numpy()[rows] + starts - segments.offsets[rows]
        )
        yield pa.record_batch(
            _build_run_columns(table, rows, starts_in_doc, ends - starts)
        )


def _remove_duplicate_windows(
    data: pa.Array, spared_starts: pa.Array, spared_sizes: pa.Array, length: int
) -> dict[str, pa.Array]:
    """Remove the bytes of every window outside the retained runs (``spared_starts``, ``spared_sizes``)."""
    texts = RaggedArray.of_texts(data)
    run_starts = RaggedArray.of_lists(spared_starts)
    retained_starts = texts.offsets[run_starts.rows] + run_starts.values
    tail_starts = np.maximum(texts.offsets[:-1], texts.offsets[1:] - length + 1)
    ends = np.concatenate(
        [retained_starts + RaggedArray.of_lists(spared_sizes).values, texts.offsets[1:]]
    )
    starts, ends = _find_runs(
        ~ranges_to_mask(
            len(texts.values), np.concatenate([retained_starts, tail_starts]), ends
        )
    )
    ends = ends + length - 1

    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    merge_indices = np.flatnonzero((starts[1:] <= ends[:-1]) & (rows[1:] == rows[:-1]))
    rows = np.delete(rows, merge_indices + 1)
    starts = np.delete(starts, merge_indices + 1)
    ends = np.delete(ends, merge_indices)
    spans = to_struct_array(
        {"start": starts - texts.offsets[rows], "end": ends - texts.offsets[rows]}
    )

    kept_offsets = lengths_to_offsets(
        texts.lengths - np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    )
    buffers = [
        None,
        pa.py_buffer(kept_offsets),
        pa.py_buffer(texts.values[~ranges_to_mask(len(texts.values), starts, ends)]),
    ]
    return {
        "spans": RaggedArray.of_rows(starts, rows, len(texts)).lists(spans),
        "kept": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
    }
