"""NumPy and Arrow helpers for code that runs inside tasks, on chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stakewatch.llm.expressions import to_valid_utf8

CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths laid end to end: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """The bytes of texts that are not null."""
        texts = plain(texts).cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Arrow lists of numbers; a null list is an empty one."""
        lists = plain(lists)
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        )

    @classmethod
    def of_rows(cls, values: np.ndarray, rows: np.ndarray, n_rows: int) -> RaggedArray:
        """Values with the ascending number of the row that each belongs to."""
        return cls(values, lengths_to_offsets(np.bincount(rows, minlength=n_rows)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def between(self, first: int, end: int) -> RaggedArray:
        """The rows from ``first`` up to ``end``, excluded."""
        offsets = self.offsets[first : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many values of each row are flagged."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))

    def lists(self, values: pa.Array | np.ndarray | None = None) -> pa.ListArray:
        """The rows as Arrow lists, of their own values or of as many others."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values if values is None else values
        )


def plain(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The values as one array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_struct_array(fields: Mapping[str, pa.Array | np.ndarray]) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """0 and the running totals of ``lengths``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges [start, start + length), one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges [start, end)."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, ends, np.int32(-1))
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before; the first does."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive ranges that weigh no more than ``limit`` and their last row."""
    return pairwise(
        [
            *np.flatnonzero(
                run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
            ).tolist(),
            len(weights),
        ]
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in chunks whose column ``text`` holds about ``CHUNK_BYTES``."""
    for batch in batches:
        for first, end in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[first:end]


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], keys: list[str], weight: str, limit: int
) -> Iterator[pa.Table]:
    """Rows sorted by ``keys``, in chunks of about ``limit`` by the column ``weight`` that split no group."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else ()), batch]
        )
        bounds = np.append(
            np.flatnonzero(run_start_mask(*(table[key].to_numpy() for key in keys))),
            len(table),
        )
        weights = np.diff(lengths_to_offsets(table[weight].to_numpy())[bounds])
        *finished, pending = [
            table[bounds[first] : bounds[end]]
            for first, end in split_by_weight(weights, limit)
        ] or [None]
        yield from finished
    if pending:
        yield pending


def make_text_udf(
    kernel: Callable[..., Mapping[str, pa.Array | np.ndarray]], fields: str
) -> Callable[..., Column]:
    """A column function that gives ``kernel`` chunks of non-null texts, and of any further arguments."""
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def in_chunks(texts: pa.Array, *others: pa.Array) -> pa.Array:
        parts = split_by_weight(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        results = [
            to_struct_array(kernel(*(column[first:end] for column in (texts, *others))))
            for first, end in parts
        ]
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(result.cast(arrow_type) for result in results)]
        )

    return arrow_udf(in_chunks, schema)


def compute_corpus_histogram(
    docs: DataFrame, bins_of: Callable[[pa.Array], np.ndarray], n_bins: int
) -> np.ndarray:
    """How often ``bins_of`` names each bin over all texts. A task sends one count per bin, however much it reads."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for chunk in iter_text_chunks(batches):
            counts += np.bincount(bins_of(chunk["text"]), minlength=n_bins)
        yield pa.record_batch({"bin": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial = docs.select(to_valid_utf8("text").alias("text")).mapInArrow(
        count_partition, "bin long, n long"
    )
    totals = partial.groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bin"].to_numpy(), totals["n"].to_numpy(), n_bins)
