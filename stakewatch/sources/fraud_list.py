"""Load the manually maintained list of confirmed fraud, expected to contain one bet id per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_extract, when

from stakewatch import schemas
from stakewatch.operators.ranking import add_row_index
from stakewatch.sources.scratch import staged
from stakewatch.sources.tables import read_table

_BLANK_LINE_PATTERN = r"\A[ \t\r]*\z"
_ID_LINE_PATTERN = r"\A[ \t\r]*([+-]?[0-9]+)[ \t\r]*\z"


class FraudListError(ValueError):
    """Raised when the fraud list contains a line that is not a valid bet id."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read (line_no, line_text) rows from a text file or a ``.parquet`` table with those columns.

    Large text files are read in parallel; lines are numbered from 1 in file offset order.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, schemas.FRAUD_ID_LINES)
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("in_block"),
        "value",
    )
    indexed_lines = add_row_index(
        staged(lines, "lines"),
        (),
        ["file_path", "file_block_start", "in_block"],
        "place",
    )
    return indexed_lines.select(
        (col("place") + 1).alias("line_no"), col("value").alias("line_text")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``id`` and a validation ``verdict`` ('ok', 'blank' or 'bad') to each line."""
    bet_id = regexp_extract("line_text", _ID_LINE_PATTERN, 1).try_cast("long")
    verdict = when(col("id").isNotNull(), "ok").when(
        col("line_text").rlike(_BLANK_LINE_PATTERN), "blank"
    )
    return lines.withColumn("id", bet_id).withColumn(
        "verdict", verdict.otherwise("bad")
    )


def load_fraud_list(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read and validate the fraud list. If ``strict``, raise an error reporting the first blank or invalid line."""
    lines = validate_lines(read_lines(spark, path))
    if strict and (
        invalid_line := lines.filter("verdict <> 'ok'").orderBy("line_no").first()
    ):
        raise FraudListError(
            f"{path}, line {invalid_line.line_no}: {invalid_line.line_text!r} is not a bet id"
        )
    return lines
