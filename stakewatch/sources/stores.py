"""Parquet tables with atomic, idempotent batch writes, so jobs can be safely interrupted or retried.

Each batch is written to its own directory, and readers only see completed writes.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stakewatch import schemas
from stakewatch.sources.copies import (
    SNAPSHOT_KEY,
    SnapshotStore,
    find_current_snapshots,
)
from stakewatch.sources.tables import read_table, write_table

BATCH_ID = "batch_id"


def validate_batch_id(batch_id: str) -> str:
    """Return ``batch_id`` if it is safe to use in a directory name, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[\w-]+", batch_id, re.ASCII):
        raise ValueError(
            f"a batch id may hold only letters, digits, '_' and '-', not {batch_id!r}"
        )
    return batch_id


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by ``batch_id``. Rewriting a batch overwrites only that partition."""

    spark: SparkSession
    path: str

    def folders(self) -> dict[str, str]:
        """Map each completed batch id to its directory, in ascending id order."""
        snapshots = find_current_snapshots(self.spark, f"{self.path}/{BATCH_ID}=*")
        return {
            name.removeprefix(f"{BATCH_ID}="): path for name, path in snapshots.items()
        }

    def batches(self) -> list[str]:
        """Return the ids of completed batches in ascending order."""
        return list(self.folders())

    def next_id(self, prefix: str) -> str:
        """Return the next batch id for a table whose ids are sequential, starting at ``<prefix>-000000``."""
        sequence_numbers = [
            int(batch_id.removeprefix(f"{prefix}-")) for batch_id in self.batches()
        ]
        return f"{prefix}-{max(sequence_numbers, default=-1) + 1:06d}"

    def write(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Write a batch and read it back. Any previous snapshot stays visible until the write completes."""
        return write_table(
            df,
            SnapshotStore(
                self.spark, f"{self.path}/{BATCH_ID}={validate_batch_id(batch_id)}"
            ).fresh(),
        )

    def read(
        self, batch_ids: Sequence[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given batches, or all by default. If ``schema`` is omitted, their schemas are merged."""
        paths_by_batch = self.folders()
        paths = [
            paths_by_batch[batch_id]
            for batch_id in (paths_by_batch if batch_ids is None else batch_ids)
        ]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no complete batch in {self.path}")
            return (
                self.spark.read.schema(schema)
                .parquet()
                .withColumn(BATCH_ID, lit(None).cast("string"))
            )
        reader = self.spark.read.option("basePath", self.path)
        df = (
            reader.schema(schema) if schema else reader.option("mergeSchema", True)
        ).parquet(*paths)
        return df.withColumn(BATCH_ID, col(BATCH_ID).cast("string")).drop(SNAPSHOT_KEY)

    def batches_before(self, batch_id: str) -> list[str]:
        """Return the ids of completed batches that sort before ``batch_id``."""
        return [stored_id for stored_id in self.batches() if stored_id < batch_id]


@dataclass(frozen=True)
class BetHistory:
    """All prepared bets to date: an immutable base table plus appended batches."""

    base_path: str
    appended: BatchTable

    def read(self) -> DataFrame:
        """Read the full history."""
        return self._with(self.appended.batches())

    def before(self, batch_id: str) -> DataFrame:
        """Read the history prior to ``batch_id``, excluding that batch and later ones even if already appended."""
        return self._with(self.appended.batches_before(batch_id))

    def pieces_before(self, batch_id: str) -> dict[str, str]:
        """Return the history paths prior to ``batch_id``, keyed by names that change when a batch is overwritten."""
        paths_by_batch = {
            stored_id: path
            for stored_id, path in self.appended.folders().items()
            if stored_id < batch_id
        }
        paths_by_version = {
            f"{stored_id}-{path.rpartition('=')[2]}": path
            for stored_id, path in paths_by_batch.items()
        }
        return {"base": self.base_path, **paths_by_version}

    def _with(self, batch_ids: Sequence[str]) -> DataFrame:
        bets = read_table(self.appended.spark, self.base_path, schemas.HISTORY)
        if batch_ids:
            bets = bets.unionByName(
                self.appended.read(batch_ids).drop(BATCH_ID), allowMissingColumns=True
            )
        return bets
