"""Read and write pages as ``.warc.zst`` archives with a shared compression dictionary.

Each record is a separate Zstandard frame, which allows random access by offset. Small frames compress
poorly, so a dictionary is trained on the records and stored at the start of every archive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, substring, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakewatch.llm.arrays import iter_text_chunks
from stakewatch.llm.expressions import null_to_empty
from stakewatch.llm.tables import stored
from stakewatch.llm.warc_records import (
    EMPTY_FRAME,
    Page,
    build_record,
    build_dictionary_frame,
    parse_record,
    split_archive,
    train_dictionary,
)

RECORDS_SCHEMA = """
    archive string, offset long, length long, page_id long, url string, record_id string, record_type string,
    refers_to long, payload_bytes long, payload_digest string, payload binary
"""

_ROW_BYTES = 1 << 20

Item = TypeVar("Item")


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Attributes:
        min_revisit_bytes: Minimum payload size to deduplicate. Below it, a revisit record saves no space.
        file_mb: Approximate archive size in MB. Each read task holds one archive in memory.
        level: Zstandard compression level.
        dictionary_bytes: Maximum dictionary size.
        sample_records: Maximum number of records collected to train the dictionary.
        sample_bytes: Maximum number of payload bytes collected per sampled record.
    """

    min_revisit_bytes: int = 100
    file_mb: int = 32
    level: int = 6
    dictionary_bytes: int = 110 << 10
    sample_records: int = 2_000
    sample_bytes: int = 16 << 10


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to the new directory ``path``.

    The payload is the UTF-8 encoded html, or empty if it is null. Identical payloads are deduplicated: the
    lowest page_id is stored in full and the others become revisit records. Null ids sort last, and rows tied
    for the lowest id are all stored. A null URL is written as ``about:blank``; in other URLs, spaces, control
    and non-ASCII characters are percent-encoded. Empty input produces no records.

    Output goes through Spark's text writer, so any file system works and failed or duplicate task attempts
    leave no extra output. The writer ends each row with a separator, which is set to an empty skippable frame.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("text")
    )
    dictionary = _train_compression_dictionary(payloads, date, settings)
    compress = partial(
        _iter_archive_batches, dictionary=dictionary, date=date, settings=settings
    )
    frames_df = _add_revisit_targets(payloads, settings.min_revisit_bytes).mapInArrow(
        compress, "frames binary"
    )
    writer = frames_df.select(col("frames").cast("string")).write.option(
        "maxRecordsPerFile", settings.file_mb
    )
    writer.text(path, compression="none", lineSep=EMPTY_FRAME.decode("ascii"))
    _rename_archives(pages.sparkSession, path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``write_warc`` directory as one ``RECORDS_SCHEMA`` row per record. A corrupt record fails the job.

    Revisit records have a null payload, but report the size and digest of the original payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for offset, length, record in split_archive(content.as_buffer()):
                    yield {
                        "archive": archive_path,
                        "offset": offset,
                        "length": length,
                        **parse_record(record),
                    }, len(record)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in _batch_by_size(iter_records(batches))
        )

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_archives, RECORDS_SCHEMA)
    )


def _train_compression_dictionary(
    payloads: DataFrame, date: str, settings: ArchiveSettings
) -> bytes:
    fraction = min(1.0, settings.sample_records / max(payloads.count(), 1))
    sample = payloads.sample(fraction=fraction, seed=0).withColumn(
        "text", substring("text", 1, settings.sample_bytes)
    )
    rows = sample.limit(settings.sample_records).toArrow().to_pylist()
    records = [
        build_record(Page(row["page_id"], row["url"]), row["text"], date)
        for row in rows
    ]
    return train_dictionary(records, settings.dictionary_bytes, date)


def _add_revisit_targets(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the page that a duplicate payload refers to, or null if the row is stored in full."""
    hashed_df = payloads.withColumn("digest", unhex(sha2("text", 256)))
    page_ref = when(col("page_id").isNotNull(), struct("page_id", "url"))
    by_digest = hashed_df.where(F.length("text") >= min_bytes).groupBy("digest")
    duplicates_df = (
        by_digest.agg(F.min(page_ref).alias("first"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    original = when(~col("page_id").eqNullSafe(col("first.page_id")), col("first"))
    joined_df = hashed_df.join(
        stored(duplicates_df, "repeated-payloads"), "digest", "left"
    )
    return joined_df.select("page_id", "url", "text", original.alias("original"))


def _batch_by_size(sized_items: Iterable[tuple[Item, int]]) -> Iterator[list[Item]]:
    """Group consecutive items into batches of roughly ``_ROW_BYTES`` bytes."""
    batch, batch_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_bytes += size
        if batch_bytes >= _ROW_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_archive_batches(
    batches: Iterator[pa.RecordBatch],
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
) -> Iterator[pa.RecordBatch]:
    """Yield rows of about 1 MB of compressed frames, prepending the dictionary to the first row of each file."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        settings.level, compression_dict, write_checksum=True
    )

    def iter_frames() -> Iterator[tuple[bytes, int]]:
        for chunk in iter_text_chunks(batches):
            for row in chunk.to_pylist():
                original = row["original"] and Page(**row["original"])
                frame = compressor.compress(
                    build_record(
                        Page(row["page_id"], row["url"]), row["text"], date, original
                    )
                )
                yield frame, len(frame)

    for row_index, frames in enumerate(_batch_by_size(iter_frames())):
        header = (
            b"" if row_index % settings.file_mb else build_dictionary_frame(dictionary)
        )
        yield pa.record_batch({"frames": [b"".join([header, *frames])]})


def _rename_archives(spark: SparkSession, path: str) -> None:
    """Change the extension of the output files from ``.txt`` to ``.warc.zst``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in file_system.listStatus(hadoop_path(path)):
        file_path = status.getPath().toString()
        if file_path.endswith(".txt") and not file_system.rename(
            status.getPath(), hadoop_path(f"{file_path[:-4]}.warc.zst")
        ):
            raise OSError(f"could not rename {file_path}")
