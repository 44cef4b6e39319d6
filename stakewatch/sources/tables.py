"""Read and write Parquet tables on any file system accessible to Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakewatch import schemas

SUCCESS_MARKER = "_SUCCESS"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table and validate that it has the columns in ``schema``. Extra columns are preserved."""
    return schemas.require_columns(spark.read.parquet(path), schema, path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Arrow makes it a local relation that needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits a ``_SUCCESS`` marker regardless of cluster defaults."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the written files."""
    writer = writer_with_success_marker(df).option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in matches or ()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return bool(glob_paths(spark, f"{path}/{SUCCESS_MARKER}"))


def list_complete_folders(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent_dir`` that have a ``_SUCCESS`` marker."""
    return sorted(
        marker.split("/")[-2]
        for marker in glob_paths(spark, f"{parent_dir}/*/{SUCCESS_MARKER}")
    )


@dataclass(frozen=True)
class InputTables:
    """The input tables, each stored as ``<name>.parquet`` in one directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    @cached_property
    def history(self) -> DataFrame:
        """Prepared bets from all previous days."""
        return self._read("bet_history", schemas.HISTORY)

    @cached_property
    def raw_bets(self) -> DataFrame:
        """Raw bets from the source, one row per update."""
        return self._read("raw_bets", schemas.RAW_BETS)

    @cached_property
    def responses(self) -> DataFrame:
        """Stored API responses from the bet service."""
        return self._read("api_responses", schemas.RESPONSES)

    @cached_property
    def accounts(self) -> DataFrame:
        """The account export."""
        return self._read("bettor_accounts", schemas.ACCOUNTS)

    @cached_property
    def rates(self) -> DataFrame:
        """Currency exchange rates."""
        return self._read("currency_rates", schemas.CURRENCY_RATES)

    @cached_property
    def fraud_ids(self) -> DataFrame:
        """The ids of bets that staff confirmed as fraud."""
        return self._read("fraud_ids", schemas.FRAUD_IDS)

    @cached_property
    def confirmations(self) -> DataFrame:
        """The log of when staff confirmed each fraudulent bet."""
        return self._read("fraud_confirmations", schemas.FRAUD_CONFIRMATIONS)

    @cached_property
    def model_nodes(self) -> DataFrame:
        """The deployed model, one row per tree node."""
        return self._read("model_nodes", schemas.MODEL_NODES)
