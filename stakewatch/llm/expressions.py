"""String and array column expressions that run in near-linear time on very long values."""

from __future__ import annotations

import codecs
import string
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    concat,
    decode,
    encode,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from stakewatch.functions.binding import bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Apply ``null_to_empty`` and replace invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, which preserves the string length."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """Return a 128-bit hash of ``text`` for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes, doubling the stride on each pass."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return bind(
        values,
        lambda initial: aggregate(
            index_range(ceil(log2(size(initial))).cast("int")), initial, scan_level
        ),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return (start, end, value) for the leftmost non-overlapping matches. Offsets are in code points, end exclusive."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), build_spans)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that slices ``text`` by the code point range [start, end).

    ``substring`` scans from the first character on every call; a fixed-width UTF-32 copy allows random access.
    """

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        return lambda start, end: decode(
            concat(
                lit(codecs.BOM_UTF32_BE),
                substring(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    return bind(encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))
