"""CSV report I/O that round-trips nulls, empty strings, quotes and line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from stakewatch.sources.copies import SnapshotStore, find_current_snapshots
from stakewatch.sources.tables import writer_with_success_marker

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them when
# `nullValue` is non-empty, so use a sentinel of Unicode noncharacters that should never appear in the data.
_NULL_SENTINEL = "\uffff\ufffe"


def write_csv(report_df: DataFrame, path: str) -> DataFrame:
    """Write the report as a new snapshot under ``path`` and return the DataFrame read back from it.

    Each part file has a header. Sort order is preserved when part files are read in filename order.
    """
    writer_with_success_marker(report_df).options(**_CSV_OPTIONS).csv(
        SnapshotStore(report_df.sparkSession, path).fresh()
    )
    return read_csv(report_df.sparkSession, path, report_df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the latest committed snapshot of a report."""
    return _build_csv_reader(spark, schema).csv(SnapshotStore(spark, path).current())


def read_csv_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest committed snapshot of each ``<column>=<value>`` partition under ``path``.

    The partition column must be the last column of ``schema``.
    """
    snapshot_paths = list(find_current_snapshots(spark, f"{path}/*").values())
    return (
        _build_csv_reader(spark, schema)
        .option("basePath", path)
        .csv(snapshot_paths)
        .select(*StructType.fromDDL(schema).names)
    )


def _build_csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST"
    )
