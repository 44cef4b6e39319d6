"""Pack columns into a struct to reduce copying in long query plans.

Each operator in a plan copies a row field by field, but copies a struct as a single block of bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def pack_columns(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Pack ``columns`` into the struct ``name``. The originals remain; Spark prunes each after its last use."""
    return df.withColumn(name, struct(*columns))


def unpack_columns(df: DataFrame, name: str) -> DataFrame:
    """Restore the columns packed in the struct ``name`` to their original positions and drop the struct."""
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
