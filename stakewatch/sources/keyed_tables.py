"""Parquet tables with one row per key, updated by partition-level batch upserts.

Each merge commits to its own directory, and readers only see completed commits, so merges are atomic and
idempotent. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, floor, lit, max_by, struct, when

from stakewatch.operators.joins import drop_matched
from stakewatch.operators.sieve import prefilter_by_keys
from stakewatch.sources.stores import BATCH_ID, validate_batch_id
from stakewatch.sources.tables import (
    list_complete_folders,
    writer_with_success_marker,
    glob_paths,
    write_table,
)

MERGE_ACTION = "merge_action"
_COMMIT_NO = "commit_no"
_PARTITION = "part"
_NULL_PARTITION = -(2**63)

Resolver = Callable[[Sequence[str]], Column]
"""Takes the value column names and returns an aggregate expression that reduces a key's rows to one struct."""

# Resolvers can use this column to distinguish a key's stored row from incoming batch rows.
IS_STORED = "is_stored"


def resolve_by_aggregates(**aggregates: Callable[[str], Column]) -> Resolver:
    """Build a resolver that applies a separate aggregate to each column, e.g. ``n_bets=F.sum``."""
    return lambda columns: struct(
        *(aggregates[name](name).alias(name) for name in columns)
    )


def resolve_by_max_row(*order_by: str) -> Resolver:
    """Build a resolver that keeps the row ranking highest on ``order_by``, with nulls ranking lowest."""
    return lambda columns: F.max(struct(*dict.fromkeys((*order_by, *columns))))


class RangePartitioning(NamedTuple):
    """Fixed-``width`` ranges of an integer column that is immutable per key and ideally increases over time."""

    column: str
    width: int

    def number(self) -> Column:
        """Return each row's partition number. Nulls go to a dedicated partition."""
        return coalesce(
            floor(col(self.column) / self.width), lit(_NULL_PARTITION)
        ).alias(_PARTITION)


class _Commit(NamedTuple):
    """A single write, containing either a delta or a full snapshot of the partitions it touches."""

    number: str
    kind: str
    batch_id: str

    @property
    def folder(self) -> str:
        return ".".join(self)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, partitioned according to ``parts``.

    A merge scans only the partitions its batch touches, shuffles only stored rows that may match the batch, and
    writes only changed rows, which supersede earlier versions of their keys. A partition is compacted once it
    has more than ``max_changes`` commits. Superseded data is no longer read, but its directories remain
    as a record of which batches were merged.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    parts: RangePartitioning
    max_changes: int = 30

    def has(self, batch_id: str) -> bool:
        """Return whether this batch has already been committed."""
        return any(commit.batch_id == batch_id for commit in self._commits())

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._commits())

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``batch_id`` and ``merge_action`` of its last change."""
        return self._read_parts(self._layers())

    def read_near(
        self, lookup_df: DataFrame, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the current rows that pass ``prefilter``, pruned to the partitions and range of ``lookup_df``.

        ``prefilter`` runs before deduplication, so it must treat a key's versions alike. Collects one row per partition.
        """
        range_col = col(self.parts.column)
        ranges = (
            lookup_df.groupBy(self.parts.number())
            .agg(F.min(range_col), F.max(range_col))
            .collect()
        )
        bounds = [
            bound for _, *min_max in ranges for bound in min_max if bound is not None
        ]
        commits_by_partition = self._layers()
        partitions = [partition for partition, *_ in ranges]
        segments = [
            (commit, partition)
            for partition in partitions
            for commit in commits_by_partition.get(partition, ())
        ]
        in_range = range_col.isNull() | range_col.between(
            min(bounds, default=0), max(bounds, default=0)
        )
        return self._newest(prefilter(self._rows(segments).filter(in_range)), segments)

    def read_actions(self, batch_id: str) -> DataFrame:
        """Return the current rows with the latest batch's merge action: 'inserted', 'updated' or 'kept'."""
        action = when(col(BATCH_ID) == batch_id, col(MERGE_ACTION)).otherwise("kept")
        return self.read().withColumn(MERGE_ACTION, action).drop(BATCH_ID)

    def changes(self, batch_id: str) -> DataFrame:
        """Return the rows that a merged batch inserted or updated, as of its commit."""
        batch_commit = next(
            commit for commit in self._commits() if commit.batch_id == batch_id
        )
        return self._rows(
            [segment for segment in self._pieces() if segment[0] == batch_commit],
            like=batch_commit,
        ).drop(_COMMIT_NO)

    def merge(self, batch: DataFrame, batch_id: str, resolver: Resolver) -> None:
        """Upsert a batch, combining each key's incoming and stored rows with ``resolver``. Idempotent per batch id."""
        if self.has(batch_id):
            return
        combined = batch.withColumn(IS_STORED, lit(False))
        if table_exists := self.exists():
            # The prefilter may return false positives. Those rows resolve unchanged and are not rewritten.
            stored = self.read_near(
                batch,
                lambda df: prefilter_by_keys(
                    df, batch, self.keys, along=self.parts.column
                ),
            )
            stored = stored.drop(BATCH_ID, MERGE_ACTION).withColumn(
                IS_STORED, lit(True)
            )
            combined = stored.unionByName(combined, allowMissingColumns=True)
        value_cols = [
            name for name in combined.columns if name not in (*self.keys, IS_STORED)
        ]
        old_values = (
            first(when(col(IS_STORED), struct(*value_cols)), ignorenulls=True)
            if table_exists
            else lit(None)
        )
        resolved = combined.groupBy(*self.keys).agg(
            resolver(value_cols).alias("new"), old_values.alias("old")
        )
        new_values = [col("new")[name].alias(name) for name in value_cols]
        action = (
            when(col("old").isNull(), "inserted")
            .otherwise("updated")
            .alias(MERGE_ACTION)
        )
        changed = resolved.filter(~struct(*new_values).eqNullSafe(col("old")))
        self.put(changed.select(*self.keys, *new_values, action), batch_id)

    def put(self, df: DataFrame, batch_id: str) -> None:
        """Commit resolved rows (at most one per key, each with a ``merge_action``), then compact if needed."""
        self._write(df.withColumn(BATCH_ID, lit(batch_id)), "changes", batch_id)
        if to_compact := {
            partition: commits
            for partition, commits in self._layers().items()
            if len(commits) > self.max_changes
        }:
            self._write(self._read_parts(to_compact), "whole", batch_id)

    def _write(self, df: DataFrame, kind: str, batch_id: str) -> None:
        """Write the data files, then an empty Parquet file that records the schema and completes the commit."""
        commit_no = (
            max((int(commit.number) for commit in self._commits()), default=0) + 1
        )
        commit_path = f"{self.path}/{_Commit(f'{commit_no:010d}', kind, validate_batch_id(batch_id)).folder}"
        versioned = df.withColumn(_COMMIT_NO, lit(commit_no))
        partitioned = versioned.select("*", self.parts.number()).hint(
            "rebalance", _PARTITION
        )
        write_table(
            partitioned.sortWithinPartitions(_PARTITION, self.parts.column),
            f"{commit_path}/rows",
            [_PARTITION],
        )
        writer_with_success_marker(versioned.limit(0)).parquet(
            commit_path, mode="append"
        )

    def _read_parts(self, commits_by_partition: dict[int, list[_Commit]]) -> DataFrame:
        """Read each partition's base commit and apply its deltas. Only delta rows need deduplication."""
        base = self._rows(
            [
                (commits[0], partition)
                for partition, commits in commits_by_partition.items()
            ]
        )
        delta_segments = [
            (commit, partition)
            for partition, commits in commits_by_partition.items()
            for commit in commits[1:]
        ]
        if not delta_segments:
            return base.drop(_COMMIT_NO)
        changed = self._rows(delta_segments)
        unchanged = drop_matched(base, changed, self.keys).drop(_COMMIT_NO)
        return unchanged.unionByName(
            self._newest(changed, delta_segments), allowMissingColumns=True
        )

    def _rows(
        self, segments: Collection[tuple[_Commit, int]], like: _Commit | None = None
    ) -> DataFrame:
        """Read the given segments. If empty, return no rows with the schema of ``like`` or the latest commit."""
        commits = sorted({commit for commit, _ in segments}) or [
            like or self._commits()[-1]
        ]
        schema_paths = [f"{self.path}/{commit.folder}/*.parquet" for commit in commits]
        schema = self.spark.read.parquet(
            *schema_paths, mergeSchema=len(schema_paths) > 1
        ).schema
        data_paths = [
            f"{self.path}/{commit.folder}/rows/{_PARTITION}={partition}"
            for commit, partition in segments
        ]
        return self.spark.read.schema(schema).parquet(*data_paths)

    def _newest(
        self, df: DataFrame, segments: Collection[tuple[_Commit, int]]
    ) -> DataFrame:
        """Deduplicate rows read from ``segments``, keeping the latest version of each key."""
        if len(segments) > len({partition for _, partition in segments}):
            latest_row = max_by(struct(*df.columns), _COMMIT_NO)
            df = df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
        return df.drop(_COMMIT_NO)

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*folder.split("."))
            for folder in list_complete_folders(self.spark, self.path)
        ]

    def _pieces(self) -> list[tuple[_Commit, int]]:
        """List the (commit, partition) segments of all completed commits, oldest first."""
        commits = {commit.folder: commit for commit in self._commits()}
        if not commits:
            raise FileNotFoundError(f"nothing has been merged into {self.path}")
        segment_dirs = (
            path.split("/")[-3::2]
            for path in glob_paths(self.spark, f"{self.path}/*/rows/{_PARTITION}=*")
        )
        return sorted(
            (commits[name], int(partition_dir.partition("=")[2]))
            for name, partition_dir in segment_dirs
            if name in commits
        )

    def _layers(self) -> dict[int, list[_Commit]]:
        """Map each partition to its latest full snapshot, if any, and the delta commits that follow it."""
        commits_by_partition: dict[int, list[_Commit]] = {}
        for commit, partition in self._pieces():
            commits_by_partition[partition] = (
                [commit]
                if commit.kind == "whole"
                else [*commits_by_partition.get(partition, ()), commit]
            )
        return commits_by_partition
