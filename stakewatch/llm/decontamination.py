"""Find and remove the passages of benchmark items in training texts, with built-in functions only.

A word is a run of digits, ASCII letters and non-ASCII characters, with A to Z lower-cased, so punctuation
and spacing hide no copy. An item's windows are its runs of ``window`` words; a shorter item is one window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from stakewatch.functions.binding import bind
from stakewatch.llm.expressions import ascii_lower, index_range, null_to_empty
from stakewatch.llm.tables import broadcast_if_small, pack_row, stored, unpack_row
from stakewatch.operators.joins import null_safe_join

WINDOW = 10
MAX_BROADCAST_HASHES = 4_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_DOC_KEY = ["doc_id", "text_hash"]


def mark_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Add n_words, hit_words and item_ids to every row of ``docs`` (doc_id, text).

    ``hit_words`` are the sorted places, from 0, of the words inside any occurrence of a window of ``items``
    (item_id, text), and ``item_ids`` the sorted ids of those items. A null text has no words. An item
    without words matches nothing, and one with a null id hits words without being named. Repeated items
    count once; repeated documents each get their row.
    """
    found = _find_contaminated_docs(docs, items, window)
    rows = pack_row(
        docs,
        **_doc_key(),
        n_words=regexp_count(null_to_empty("text"), lit(_WORD)).cast("long"),
    )
    lists = {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
    return unpack_row(
        null_safe_join(rows, found, _DOC_KEY), {"n_words": col("n_words"), **lists}
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW
) -> DataFrame:
    """The rows of ``docs`` in which ``mark_contamination`` would hit no word."""
    found = _find_contaminated_docs(docs, items, window).select(
        *_DOC_KEY, lit(True).alias("is_hit")
    )
    return unpack_row(
        null_safe_join(
            pack_row(docs, **_doc_key()), broadcast_if_small(found), _DOC_KEY
        ).filter("is_hit IS NULL"),
        {},
    )


def remove_contaminated_spans(
    docs: DataFrame, items: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Like ``mark_contamination``, and add ``clean_text``: the text without each hit word and the gap after it."""
    text = col("text")
    hit_words = col("hit_words")
    kept_places = array_except(index_range(col("n_words").cast("int")), hit_words)
    spaced_words = regexp_extract_all(text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    kept = bind(
        spaced_words,
        lambda words: array_join(
            transform(kept_places, lambda place: words[place]), ""
        ),
    )
    cut = concat(regexp_extract(text, f"^[{_SEPARATORS}]*", 0), kept)
    marked = mark_contamination(docs, items, window)
    return marked.withColumn(
        "clean_text", when(size(hit_words) > 0, cut).otherwise(text)
    )


def _doc_key() -> dict[str, Column]:
    """Rows that share an id are told apart by their texts."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower(null_to_empty("text")), lit(_WORD), 0).alias(
        "words"
    )


def _explode_ngram_starts(length: Column | int) -> Column:
    return explode(index_range(size("words") - length + 1))


def _ngram() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ").alias(
        "ngram"
    )


def _hash_ngram(words: Column, start: Column, length: int) -> Column:
    return xxhash64(*(get(words, start + n) for n in range(length)))


def _build_benchmark_ngrams(items: DataFrame, window: int) -> DataFrame:
    """(ngram, length, item_ids) for each different window of the items."""
    worded = items.select("item_id", _tokenize()).withColumn(
        "length", least(size("words"), lit(window))
    )
    windows = worded.filter("length > 0").withColumn(
        "start", _explode_ngram_starts(col("length"))
    )
    return windows.groupBy(_ngram(), "length").agg(
        collect_set("item_id").alias("item_ids")
    )


def _find_candidate_hits(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, ngram) for the windows of the documents whose hash is in the broadcast set.

    Only as many words are hashed as the shortest test window has, so one probe per place serves all
    lengths. A set of more than ``MAX_BROADCAST_HASHES`` is broadcast in parts, with a scan for each.
    """
    n_ngrams, shortest = ngrams.agg(
        count("*"), coalesce(F.min("length"), lit(1))
    ).first()
    n_parts = n_ngrams // MAX_BROADCAST_HASHES + 1
    hashes = ngrams.select(
        _hash_ngram(split("ngram", " "), lit(0), shortest).alias("hash"), "length"
    ).distinct()
    worded = docs.select(
        *(value.alias(name) for name, value in _doc_key().items()), _tokenize()
    )
    windows = worded.withColumn("start", _explode_ngram_starts(shortest))
    same_hash = _hash_ngram(col("words"), col("start"), shortest) == col("hash")
    parts = (
        broadcast(hashes.filter(pmod("hash", n_parts) == part))
        for part in range(n_parts)
    )
    scans = (
        windows.join(part, same_hash).select(*_DOC_KEY, "start", _ngram())
        for part in parts
    )
    return reduce(lambda hits, more: hits.union(more), scans)


def _find_contaminated_docs(
    docs: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """(doc_id, text_hash, hit_words, item_ids) for the documents with a hit that holds word for word."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    ngrams = stored(_build_benchmark_ngrams(items, window), "test-ngrams")
    possible = (
        _find_candidate_hits(docs, ngrams)
        .groupBy(*_DOC_KEY, "ngram")
        .agg(collect_set("start").alias("starts"))
    )
    places = flatten(
        transform("starts", lambda start: sequence(start, start + col("length") - 1))
    )

    def merged(values: Column | str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(values))))

    verified = possible.join(ngrams, "ngram").groupBy(*_DOC_KEY)
    return stored(
        verified.agg(
            merged(places).alias("hit_words"), merged("item_ids").alias("item_ids")
        ),
        "hits",
    )
