"""Allow or block URLs by host and path rules and by a list of addresses, with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stakewatch.llm.expressions import ascii_lower, null_to_empty
from stakewatch.llm.tables import pack_row, stored, unpack_row

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only say where a visitor came from.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"

_WORDS_PER_BLOCK = 8
MAX_BLOCKS = 1 << 20


class UrlRule(NamedTuple):
    """A verdict for a lower-case host and its subdomains, on the paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of one page, or null for a URL without a host.

    The scheme, user, leading ``www.``, default port, final slashes, tracking parameters and fragment go,
    and the other parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"(?s)\A(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = regexp_replace(url_path(url), r"(?<!/)/++\z", "")
    parameters = regexp_extract_all(
        regexp_extract(url, _URL_PARTS_PATTERN, 3), lit("[^&]+"), 0
    )
    query = array_join(
        sort_array(
            F.filter(
                parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)
            )
        ),
        "&",
    )
    return when(host != "", concat_ws("?", concat(host, path), nullif(query, lit(""))))


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A table of 512-bit blocks. A key sets one bit in each 64-bit word of one block, so a probe is one lookup."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(cls, keys: DataFrame, key: str, bits_per_key: int) -> BlockedBloomFilter:
        """Past ``MAX_BLOCKS``, which is 64 MB, the filter stops growing and lets more false positives through."""
        n_blocks = min(
            MAX_BLOCKS, keys.count() * bits_per_key // (64 * _WORDS_PER_BLOCK) + 1
        )
        words = [bit_or(bit).alias(word) for word, bit in cls._bits(key).items()]
        blocks = keys.groupBy(pmod(xxhash64(key), n_blocks).alias("block")).agg(*words)
        return cls(stored(blocks, "bloom-filter"), n_blocks)

    @staticmethod
    def _bits(key: str) -> dict[str, Column]:
        places = xxhash64(lit("bits"), key)
        return {
            f"word_{n}": call_function(
                "shiftleft", lit(1).cast("long"), pmod(shiftright(places, 6 * n), 64)
            )
            for n in range(_WORDS_PER_BLOCK)
        }

    def probe(self, rows: DataFrame, key: str, flag: str) -> DataFrame:
        """Add the boolean ``flag``, which is true for every key of the filter and for a few others."""
        all_set = reduce(
            and_,
            (col(word).bitwiseAND(bit) != 0 for word, bit in self._bits(key).items()),
        )
        own_block = pmod(xxhash64(key), self.n_blocks) == col("block")
        possible = col(key).isNotNull() & col("block").isNotNull() & all_set
        return rows.join(broadcast(self.blocks), own_block, "left").select(
            *rows.columns, possible.alias(flag)
        )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Add host, path, canonical_url, listed, rule and verdict to every row of ``pages`` (url).

    ``listed`` says exactly whether ``blocklist`` (url) holds the same canonical URL: a Bloom filter clears
    most pages where they lie, and only the possible hits are shuffled to a hash join with the list. The
    verdict is that of the longest rule that fits, block winning a tie; without one it is block for listed
    pages and allow for the rest. A URL that is null or has no ``://`` has an empty host and path and is
    never listed. Repeated pages stay repeated, and repeats in the list change nothing.
    """
    listed = (
        blocklist.select(canonical_url(col("url")).alias("listed_url"))
        .dropna()
        .distinct()
    )
    listed = stored(listed, "listed-urls")
    bloom = BlockedBloomFilter.build(listed, "listed_url", bits_per_url)

    probed = bloom.probe(
        pack_row(pages, canonical=canonical_url(col("url"))), "canonical", "possible"
    )
    same_url = col("canonical") == col("listed_url")
    verified = probed.filter("possible").join(
        listed.hint("shuffle_hash"), same_url, "left"
    )
    judged = verified.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    )

    parts = judged.withColumns(
        {"host": url_host(col("row.url")), "path": url_path(col("row.url"))}
    )
    ruled = parts.withColumn(
        "best", _match_longest_rule(col("host"), col("path"), rules)
    )
    is_listed = col("listed_url").isNotNull()
    return unpack_row(
        ruled,
        {
            "host": col("host"),
            "path": col("path"),
            "canonical_url": col("canonical"),
            "listed": is_listed,
            "rule": col("best.rule"),
            "verdict": coalesce(
                "best.verdict", when(is_listed, "block").otherwise("allow")
            ),
        },
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def outcome(rule: UrlRule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        return when(
            fits,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    return coalesce(
        *map(outcome, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
