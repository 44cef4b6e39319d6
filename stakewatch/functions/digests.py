"""Hash digests for comparing wide values without shuffling the values themselves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.types import DoubleType, StructType


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return unhex(sha2(text, 256))


def row_digest(schema: StructType) -> Column:
    """Hash all columns of a row. Rows that are equal under null-safe comparison get the same digest."""
    double_columns = {field.name for field in schema if field.dataType == DoubleType()}
    # Adding 0 normalizes -0.0 to 0.0, so that equal values hash the same.
    values = [
        (col(name) + 0.0).alias(name) if name in double_columns else name
        for name in schema.names
    ]
    return text_digest(to_json(struct(*values)))
