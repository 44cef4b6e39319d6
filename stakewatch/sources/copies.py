"""Atomic directory overwrites using versioned snapshots.

Each write goes to a new ``copy=<number>`` directory, and readers use the latest committed snapshot.
The current snapshot is never modified, so an interrupted write leaves readers with either the old or the
new data. Superseded snapshots can be expired.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from stakewatch.sources.tables import SUCCESS_MARKER, glob_paths

SNAPSHOT_KEY = "copy"


@dataclass(frozen=True)
class SnapshotStore:
    """Versioned snapshots under ``path``. A snapshot is committed once it contains the ``marker`` file."""

    spark: SparkSession
    path: str
    marker: str = SUCCESS_MARKER

    def fresh(self) -> str:
        """Return the next snapshot path, numbered after all existing snapshots, including uncommitted ones."""
        versions = [
            int(snapshot_path.rpartition("=")[2])
            for snapshot_path in glob_paths(self.spark, f"{self.path}/{SNAPSHOT_KEY}=*")
        ]
        return f"{self.path}/{SNAPSHOT_KEY}={max(versions, default=-1) + 1:06d}"

    def exists(self) -> bool:
        """Return whether a committed snapshot exists."""
        return bool(find_current_snapshots(self.spark, self.path, self.marker))

    def current(self) -> str:
        """Return the path of the latest committed snapshot."""
        for snapshot_path in find_current_snapshots(
            self.spark, self.path, self.marker
        ).values():
            return snapshot_path
        raise FileNotFoundError(f"nothing has been written completely to {self.path}")


def find_current_snapshots(
    spark: SparkSession, pattern: str, marker: str = SUCCESS_MARKER
) -> dict[str, str]:
    """Map the name of each directory matching ``pattern`` to its latest committed snapshot path, sorted by name."""
    marker_paths = glob_paths(spark, f"{pattern}/{SNAPSHOT_KEY}=*/{marker}")
    snapshot_paths = [
        marker_path.removesuffix(f"/{marker}") for marker_path in marker_paths
    ]
    return dict(
        sorted(
            (snapshot_path.split("/")[-2], snapshot_path)
            for snapshot_path in snapshot_paths
        )
    )
