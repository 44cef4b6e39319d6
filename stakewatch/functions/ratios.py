"""Division helpers with defined behavior for a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """Compute a feature ratio: a non-zero value divided by 0 is 0, while 0 / 0 is null."""
    return when((denominator == 0) & (numerator != 0), 0.0).otherwise(
        try_divide(numerator, denominator)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Compute a ratio for precision or recall, returning 0 on division by zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(numerator: Column, denominator: int) -> Column:
    """Apply integer division, which unlike ``floor(a / b)`` is exact for every 64-bit integer."""
    return call_function("div", numerator, lit(denominator))
