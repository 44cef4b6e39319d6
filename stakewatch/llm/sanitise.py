"""Mask personal data, and the terms that would give it away, with built-in functions only.

This follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). An entity c carries the information IC(c) = -log p(c), of which a term t discloses
PMI(c; t) = log p(c, t) / (p(c) p(t)). The probabilities are shares of all documents of the corpus, so a term
occurs with an entity wherever one text holds both, however far apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    ceil,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exists,
    explode,
    format_string,
    greatest,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    max_by,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
)

from stakewatch.functions.binding import bind
from stakewatch.llm.expressions import (
    digest,
    find_match_spans,
    null_to_empty,
    prefix_scan,
    with_slicer,
)
from stakewatch.llm.identifiers import (
    IDENTIFIER_TYPES,
    IdentifierType,
    entity_of,
    may_contain_identifier,
    find_identifier_spans,
)
from stakewatch.llm.tables import pack_row, stored, unpack_row
from stakewatch.operators.joins import null_safe_join

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected, and how much of it a term may disclose.

    Attributes:
        protected_terms: Single words to protect like identifiers, such as a diagnosis; case is ignored.
        max_disclosure: The share PMI / IC of an entity's information from which a term counts as revealing.
        min_contexts: The pair must be seen in so many different texts; copies of one text prove nothing.
        stem_length: A revealing term is generalised to so many of its first characters.
        everywhere: Replace a revealing term in every text, not only in those that mention its entity. This
            also protects an entity where it is merely implied, at the price of rare words in unrelated texts.
    """

    protected_terms: tuple[str, ...] = ()
    max_disclosure: float = 0.9
    min_contexts: int = 2
    stem_length: int = 2
    everywhere: bool = False


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add ``spans`` and ``clean_text`` to every row of ``docs`` (text).

    ``spans`` lists (start, end, kind, replacement) by start, in code points with the end excluded. Its kinds
    are email, ip, card, phone and protected for mentions of an entity, which may overlap, and generalised
    or removed for the terms that reveal one. A revealing term is removed only if its stem would reveal too
    much as well. ``clean_text`` has the replacements in place, one for spans that overlap. A text without
    spans, such as a null or empty one, stays as it is. Repeated rows count repeatedly and get equal results.
    """
    text = null_to_empty("text")
    rows = pack_row(docs, text=text)
    suspect = lit(policy.everywhere) | _may_mention_entity(text, policy)
    suspects = rows.filter(suspect).withColumns(
        {"digest": digest(text), "mentions": _find_mentions(text, policy)}
    )

    texts = _get_texts_with_mentions(docs, policy)
    revealing = _compute_revealing_terms(docs, texts, policy)
    risky = (
        _find_term_occurrences(suspects, revealing)
        if policy.everywhere
        else _filter_cooccurring_terms(_find_term_occurrences(texts, revealing), texts)
    )
    spanned = null_safe_join(
        suspects, stored(_group_replacements_by_text(risky), "replacements"), ["digest"]
    ).select(
        "row",
        "text",
        _find_redaction_spans(col("text"), col("mentions"), col("replacements")).alias(
            "spans"
        ),
    )
    spans = col("spans")
    original = col("row.text")
    rewritten = when(size(spans) > 0, _replace_spans(col("text"), spans)).otherwise(
        original
    )
    untouched = unpack_row(
        rows.filter(~suspect),
        {"spans": array().cast(_SPANS_SCHEMA), "clean_text": original},
    )
    return untouched.union(
        unpack_row(spanned, {"spans": spans, "clean_text": rewritten})
    )


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """The evidence behind ``sanitise``: (entity, term, disclosure, replacement) for every revealing term."""
    return _compute_revealing_terms(
        docs, _get_texts_with_mentions(docs, policy), policy
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(
        transform(
            regexp_extract_all(text, lit(TERM_PATTERN), 0), lambda term: lower(term)
        )
    )


def _may_mention_entity(text: Column, policy: RedactionPolicy) -> Column:
    if not policy.protected_terms:
        return may_contain_identifier(text)
    return may_contain_identifier(text) | exists(
        _extract_terms(text), lambda term: _is_protected(term, policy)
    )


def _is_protected(term: Column, policy: RedactionPolicy) -> Column:
    return lower(term).isin([protected.lower() for protected in policy.protected_terms])


def _find_mentions(text: Column, policy: RedactionPolicy) -> Column:
    listed = IdentifierType(
        "protected", TERM_PATTERN, lambda term: _is_protected(term, policy)
    )
    identifiers = (
        (*IDENTIFIER_TYPES, listed) if policy.protected_terms else IDENTIFIER_TYPES
    )
    return concat(
        *(find_identifier_spans(text, identifier) for identifier in identifiers)
    )


def _get_texts_with_mentions(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """(digest, text, copies, mentions) for each different text that mentions an entity."""
    text = col("text")
    suspects = (
        docs.filter(_may_mention_entity(text, policy))
        .groupBy("text")
        .agg(count("*").alias("copies"))
    )
    found = suspects.withColumns(
        {"digest": digest(text), "mentions": _find_mentions(text, policy)}
    )
    return stored(found, "mentions").filter(size("mentions") > 0)


def _extract_entities(mentions: Column) -> Column:
    return array_distinct(transform(mentions, entity_of))


def _find_frequent_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """(digest, copies, entity, n_entity) for those entities of each text that enough different texts mention."""
    mentioned = texts.select(
        "digest", "copies", explode(_extract_entities(col("mentions"))).alias("entity")
    )
    counts = mentioned.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), count("*").alias("n_texts")
    )
    recurring = counts.filter(col("n_texts") >= policy.min_contexts).drop("n_texts")
    return stored(
        null_safe_join(mentioned, recurring, ["entity"], "inner"), "recurring-entities"
    )


def _count_cooccurrences(
    texts: DataFrame, terms: DataFrame, n_docs: float, policy: RedactionPolicy
) -> DataFrame:
    """(entity, term, n_entity, n_term, n_both) for the pairs that enough different texts hold, and that may reveal.

    As n_both <= n_entity, a term only discloses the share d if n_term <= n_entity^d * n_docs^(1 - d). Commoner
    terms are dropped before they are paired, which loses no revealing pair.
    """
    share = policy.max_disclosure
    most = ceil(F.pow("n_entity", share) * F.pow(lit(n_docs), 1 - share))
    entities = _find_frequent_entities(texts, policy).withColumn("max_n_term", most)
    may_reveal = col("n_term") <= col("max_n_term")

    bounds = entities.groupBy("digest").agg(F.max("max_n_term").alias("max_n_term"))
    held = null_safe_join(texts, bounds, ["digest"], "inner").select(
        "digest", "max_n_term", explode(_extract_terms(col("text"))).alias("term")
    )
    repeated = terms.filter(col("n_term") >= policy.min_contexts)
    rare = (
        null_safe_join(held, repeated, ["term"], "inner")
        .filter(may_reveal)
        .drop("max_n_term")
    )
    pairs = (
        rare.join(entities, "digest")
        .filter(may_reveal)
        .groupBy("entity", "term", "n_entity", "n_term")
    )
    counts = pairs.agg(F.sum("copies").alias("n_both"), count("*").alias("n_texts"))
    return counts.filter(col("n_texts") >= policy.min_contexts)


def _compute_revealing_terms(
    docs: DataFrame, texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    n_docs = float(docs.count())
    stem = substring("term", 1, policy.stem_length)
    every_term = docs.select(explode(_extract_terms(col("text"))).alias("term"))
    terms = stored(
        every_term.groupBy("term").agg(count("*").alias("n_term")), "term-counts"
    )
    stems = terms.groupBy(stem.alias("stem")).agg(F.max("n_term").alias("n_stem"))

    def disclosure(n_both: str, n_term: str) -> Column:
        information = log(n_docs / col("n_entity"))
        return try_divide(log(col(n_both) / col(n_term)) + information, information)

    pairs = _count_cooccurrences(texts, terms, n_docs, policy)
    scored = pairs.withColumns(
        {"disclosure": disclosure("n_both", "n_term"), "stem": stem}
    )
    revealing = null_safe_join(
        scored.filter(col("disclosure") >= policy.max_disclosure), stems, ["stem"]
    )
    # At worst a stem is no more common than its commonest term, and accompanies every mention.
    stem_is_safe = disclosure("n_entity", "n_stem") < policy.max_disclosure
    replacement = when(
        stem_is_safe & (col("stem") != col("term")), concat("stem", lit("*"))
    )
    return revealing.select(
        "entity",
        "term",
        "disclosure",
        replacement.otherwise(REDACTION_PLACEHOLDER).alias("replacement"),
    )


def _find_term_occurrences(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    return texts.select(
        "digest", explode(_extract_terms(col("text"))).alias("term")
    ).join(revealing, "term")


def _filter_cooccurring_terms(uses: DataFrame, texts: DataFrame) -> DataFrame:
    own_entities = texts.select(
        "digest", explode(_extract_entities(col("mentions"))).alias("entity")
    )
    return uses.join(own_entities, ["digest", "entity"], "left_semi")


def _group_replacements_by_text(risky: DataFrame) -> DataFrame:
    """(digest, replacements): a map from each risky term of a text to what takes its place."""
    strictest = max_by("replacement", col("replacement") == REDACTION_PLACEHOLDER)
    per_term = risky.groupBy("digest", "term").agg(strictest.alias("replacement"))
    entries = collect_list(struct("term", "replacement"))
    return per_term.groupBy("digest").agg(
        map_from_entries(entries).alias("replacements")
    )


def _make_span(match: Column, kind: Column, replacement: Column) -> Column:
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return struct(start, end, kind.alias("kind"), replacement.alias("replacement"))


def _running_max_end(spans: Column) -> Column:
    """For spans in order of start, where the first 0, 1, 2 and so on of them end."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _find_redaction_spans(
    text: Column, mentions: Column, replacements: Column
) -> Column:
    """The mentions, and the revealing terms that do not lie within one."""

    def term_span(term: Column) -> Column:
        replacement = try_element_at(replacements, lower(term["value"]))
        return _make_span(
            term,
            when(replacement == REDACTION_PLACEHOLDER, "removed").otherwise(
                "generalised"
            ),
            replacement,
        )

    def is_term(span: Column) -> Column:
        return span["kind"].isin("removed", "generalised")

    def in_order(spans: Column) -> Column:
        keyed = transform(
            spans,
            lambda at: struct(at["start"], -at["end"], is_term(at), at.alias("span")),
        )
        return sort_array(keyed)["span"]

    def uncovered(spans: Column) -> Column:
        return bind(
            _running_max_end(spans),
            lambda to: F.filter(
                spans, lambda at, i: ~is_term(at) | (at["end"] > to[i])
            ),
        )

    masks = transform(
        mentions,
        lambda at: _make_span(at, at["kind"], format_string("[%s]", upper(at["kind"]))),
    )
    terms = F.filter(
        transform(find_match_spans(text, TERM_PATTERN), term_span),
        lambda span: span["replacement"].isNotNull(),
    )
    return bind(
        in_order(when(replacements.isNull(), masks).otherwise(concat(masks, terms))),
        uncovered,
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    def pieces(cut, covered: Column) -> Column:
        def up_to(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= covered[i],
                concat(cut(covered[i], span["start"]), span["replacement"]),
            )

        return concat(
            array_join(transform(spans, up_to), ""),
            cut(element_at(covered, -1), length(text)),
        )

    return with_slicer(
        text,
        lambda cut: bind(_running_max_end(spans), lambda covered: pieces(cut, covered)),
    )
