"""Stage intermediate results in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stakewatch.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stakewatch-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(table: DataFrame, name: str) -> DataFrame:
    """Materialize ``table`` as Parquet and return a DataFrame that reads the staged copy.

    Unlike a checkpoint, the copy supports column pruning and gives Spark accurate size statistics.
    """
    path = new_scratch_path(table.sparkSession, name)
    _staged_in_scope.get([]).append(path)
    return write_table(table, path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On successful exit, delete only the tables that this thread staged inside the block."""
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, staged_paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
