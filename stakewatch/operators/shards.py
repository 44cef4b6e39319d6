"""Split the ordered rows of hot keys into evenly sized shards.

A *position* is a struct whose first field is the hash of a row's key and whose other fields give the
row's sort order within that key. Shard boundaries are positions taken from a sample, as in range partitioning.
The sample only affects how the work is distributed, never the results.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    flatten,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType

from stakewatch.session import get_shuffle_partitions

# Keys with fewer rows than this setting are never sharded, as a single task handles them quickly.
MIN_SHARD_ROWS_SETTING = "spark.stakewatch.minShardRows"
MIN_SHARD_ROWS = 20_000

# Approximate cap on the number of boundaries regardless of table size. It also bounds the sample size.
MAX_SHARDS = 32_768

_SHARDS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SHARD = 20


def position(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Build a row's global sort position: a struct of its key hash followed by its ``order_by`` values."""
    key_hash = xxhash64(*keys) if keys else lit(0)
    return struct(
        key_hash.alias("key"),
        *(value.alias(f"order_{i}") for i, value in enumerate(order_by)),
    )


@dataclass(frozen=True)
class ShardBoundaries:
    """The ascending positions at which a new shard starts."""

    positions: list[dict]
    array_type: DataType
    has_oversized_tie: bool

    @classmethod
    def from_marks(
        cls, quantiles: list[dict], array_type: DataType
    ) -> ShardBoundaries | None:
        """Create a boundary at each evenly spaced quantile that has the same key as the previous one."""
        spans = [
            (start, end)
            for start, end in pairwise(quantiles)
            if start["key"] == end["key"]
        ]
        if not spans:
            return None
        return cls(
            [end for _, end in spans],
            array_type,
            any(start == end for start, end in spans),
        )

    def divides(self, row_position: Column) -> Column:
        """Return whether the position belongs to a sharded key."""
        return row_position["key"].isin(
            sorted({boundary["key"] for boundary in self.positions})
        )

    def add_shards(self, df: DataFrame, positions: Mapping[str, Column]) -> DataFrame:
        """Add a shard id for each named position, using binary search to count the boundaries at or before it.

        Unsharded keys stay in shard 0.
        """
        boundaries = from_json(lit(json.dumps(self.positions)), self.array_type)
        strides = lit(
            [1 << bit for bit in reversed(range(len(self.positions).bit_length()))]
        )

        def find_shard(row_position: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    try_element_at(boundaries, index + stride) <= row_position,
                    index + stride,
                ).otherwise(index)

            return aggregate(strides, lit(0), advance)

        position_cols = list(positions.values())
        sharded_df = df.withColumn(
            "_shards",
            when(
                self.divides(position_cols[0]),
                transform(array(*position_cols), find_shard),
            ),
        )
        shard_cols = {
            name: zeroifnull(col("_shards")[i]) for i, name in enumerate(positions)
        }
        return sharded_df.withColumns(shard_cols).drop("_shards")


def get_min_shard_rows(spark: SparkSession) -> int:
    """Return the configured row count below which sharding a key is not worth the overhead."""
    return int(spark.conf.get(MIN_SHARD_ROWS_SETTING, str(MIN_SHARD_ROWS)))


def find_shard_boundaries(
    df: DataFrame, layouts: Sequence[Collection[Column]], min_rows: int
) -> list[ShardBoundaries | None]:
    """Find the shard boundaries of several layouts in one pass, returning None for a layout with no hot key.

    A layout lists the positions at which a row generates work, so the boundaries balance their combined load.
    """
    n_rows = df.count()
    n_shards = min(
        MAX_SHARDS, _SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    rows_per_shard = max(min_rows, n_rows // n_shards, 1)
    if n_rows <= rows_per_shard:
        return [None] * len(layouts)
    samples_per_shard = min(_SAMPLED_ROWS_PER_SHARD, rows_per_shard)

    def compute_quantiles(positions: Collection[Column]) -> Column:
        spacing = samples_per_shard * len(positions)
        sorted_positions = sort_array(flatten(collect_list(array(*positions))))
        return F.filter(sorted_positions, lambda _, index: index % spacing == 0)

    sample_df = df.sample(fraction=samples_per_shard / rows_per_shard, seed=0)
    quantiles_df = sample_df.agg(
        *(
            compute_quantiles(positions).alias(f"layout_{i}")
            for i, positions in enumerate(layouts)
        )
    )
    (json_row,) = quantiles_df.select(*map(to_json, quantiles_df.columns)).collect()
    return [
        ShardBoundaries.from_marks(json.loads(text), field.dataType)
        for text, field in zip(json_row, quantiles_df.schema)
    ]
