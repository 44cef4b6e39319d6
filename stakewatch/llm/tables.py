"""Corpus input tables and helpers for staging and joining intermediate DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct

from stakewatch.session import session_settings, get_shuffle_partitions
from stakewatch.sources.scratch import staged

MAX_BROADCAST_ROWS = 500_000

_STAGING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` to shared storage and read it back, so Spark can clean up upstream shuffle files."""
    with session_settings(df.sparkSession, _STAGING_CONF):
        return staged(df, name)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows. Triggers a count and assumes narrow rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def pack_row(df: DataFrame, **derived_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``derived_columns`` at the top level."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in derived_columns.items()),
    )


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Reverse ``pack_row`` and append ``new_columns``, replacing input columns with the same names."""
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    passthrough_columns = [col("row")[name].alias(name) for name in passthrough_names]
    return df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )


def repartition_and_sort(
    df: DataFrame, keys: list[str], order_by: tuple[str, ...] = ()
) -> DataFrame:
    """Repartition by ``keys`` and sort each partition by ``keys``, then ``order_by``."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *order_by)


@dataclass(frozen=True)
class CorpusTables:
    """Reader for corpus tables stored as ``<name>.parquet`` under ``folder``."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def documents(self) -> DataFrame:
        """Corpus documents: doc_id, text, lang, source, n_chars."""
        return self._read("documents")

    @cached_property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: doc_id, quality (0 or 1), toxic (0 or 1)."""
        return self._read("labels")

    @cached_property
    def benchmark(self) -> DataFrame:
        """Evaluation items to exclude from training data: item_id, text."""
        return self._read("benchmark")

    @cached_property
    def pages(self) -> DataFrame:
        """Crawled pages: page_id, url, html."""
        return self._read("pages")

    @cached_property
    def conversations(self) -> DataFrame:
        """Chat turns: conv_id, turn, role, text."""
        return self._read("conversations")
