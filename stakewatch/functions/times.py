"""Conversions between epoch milliseconds, UTC timestamps and UTC timestamp strings.

All conversions use TIMESTAMP_NTZ, so results do not depend on the session or system time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, substring, when

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def ms_to_timestamp(ms: Column) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return expr(_EPOCH) + ms * expr("INTERVAL '0.001' SECOND")


def ms_to_text(ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``, truncating to seconds."""
    return substring(ms_to_timestamp(ms).cast("string"), 1, _TIMESTAMP_LENGTH)


def text_to_ms(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into epoch milliseconds, returning null for any other input."""
    timestamp = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return (timestamp - expr(_EPOCH)).cast("long") * 1000


def year_month(ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM``."""
    return substring(ms_to_timestamp(ms).cast("date").cast("string"), 1, len("yyyy-MM"))


def floor_ms(ms: Column, step_ms: int) -> Column:
    """Round ``ms`` down to a multiple of ``step_ms``."""
    return ms - pmod(ms, lit(step_ms))
