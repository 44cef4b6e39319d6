"""A Parquet file streaming source and the base class for jobs that process it incrementally."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stakewatch.sources.scratch import staging_scope


@dataclass(frozen=True)
class Inbox:
    """A landing directory with a fixed schema. ``max_batch_bytes`` splits a large backlog into micro-batches."""

    spark: SparkSession
    path: str
    schema: StructType
    max_batch_bytes: int | None = None

    def deliver(self, df: DataFrame) -> None:
        """Append rows as new Parquet files."""
        df.write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future files."""
        reader = self.spark.readStream.schema(self.schema)
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.parquet(self.path)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path`` and resumes from them on restart.

    After a failure, Spark replays the unfinished micro-batch with the same id. Each job keys its writes
    by that id, which gives exactly-once semantics.
    """

    def __init__(self, path: str):
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: str) -> None:
        """Write one prepared micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, inbox: Inbox, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or with ``availableNow`` if omitted."""
        writer = self.prepare(inbox.stream()).writeStream.option(
            "checkpointLocation", f"{self.path}/progress"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(self._store_and_tidy).start()

    def _store_and_tidy(self, batch: DataFrame, epoch_id: int) -> None:
        with staging_scope(batch.sparkSession):
            self.store(batch, f"stream-{epoch_id:010d}")

    def catch_up(self, inbox: Inbox) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(inbox).awaitTermination()

    def replay(self, batches: Iterable[DataFrame], inbox: Inbox) -> DataFrame:
        """Replay stored batches through the job, restarting the query for each, and return the output."""
        for batch in batches:
            inbox.deliver(batch)
            self.catch_up(inbox)
        return self.read()
