"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from stakewatch.functions.binding import bind
from stakewatch.llm.expressions import find_match_spans


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        # The translation maps each digit d to the digit sum of 2 * d.
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def passes_luhn(digits: Column) -> Column:
        weighted_digits = transform(
            regexp_extract_all(reverse(digits), lit("."), 0), apply_luhn_weight
        )
        return (
            aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0
        )

    return bind(
        _extract_digits(value),
        lambda digits: length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


class IdentifierType(NamedTuple):
    """An identifier type, with its regex pattern and a validator for matches."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# runtime and stack overflows on long runs of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    IdentifierType(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    IdentifierType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    IdentifierType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
IDENTIFIER_KINDS = tuple(identifier.kind for identifier in IDENTIFIER_TYPES)


def may_contain_identifier(text: Column) -> Column:
    """Check whether ``text`` could contain an identifier. This is a cheap prefilter with no false negatives."""
    return text.rlike("[0-9@]")


def find_identifier_spans(text: Column, identifier: IdentifierType) -> Column:
    """Return (start, end, value, kind) for each valid match. Matches that fail validation are not rescanned."""
    valid_spans = F.filter(
        find_match_spans(text, identifier.pattern),
        lambda span: identifier.is_valid(span["value"]),
    )
    return transform(
        valid_spans, lambda span: span.withField("kind", lit(identifier.kind))
    )


def entity_of(span: Column) -> Column:
    """Return a span's normalized entity key, which is the same for all formatting variants of an identifier."""
    normalized = when(
        span["kind"].isin("card", "phone"), _extract_digits(span["value"])
    ).otherwise(lower(span["value"]))
    return concat_ws(":", span["kind"], normalized)
