"""All addresses, numbers and names in these tests are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from stakewatch.llm.queries import personal_data_spans
from stakewatch.llm.sanitise import RedactionPolicy, find_revealing_terms, sanitise
from stakewatch.llm.tables import CorpusTables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    generate_text,
    table,
    with_clashing_columns,
)


def _digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def _is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(_digits(value)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(_digits(value)) <= 15),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_patterns(spark):
    fragments = [
        "4111111111111111",
        "4111 1111-1111 1111",
        "10.0.0.255",
        "000010.1.1.256",
        "+1 (555) 010-0199",
        "a@b.c",
    ]
    fragments += ["_x@d.e", *"@.-+( )7é😀\ufeff\n"]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12)))) for n in range(400)
    ] + EDGE_CASE_ROWS
    sanitised_df = sanitise(
        with_clashing_columns(table(spark, rows), "spans", "mentions"),
        RedactionPolicy(min_contexts=1000),
    )
    assert_no_python_udfs(sanitised_df)
    actual = sanitised_df.collect()
    assert len(actual) == len(rows) and {row.mentions for row in actual} == {"mine"}
    for row in actual:
        expected = reference_pii_spans(row.text)
        assert sorted(
            (span.kind, span.start, span.end) for span in row.spans
        ) == sorted(expected)
        masked_offsets = {
            offset for _, start, end in expected for offset in range(start, end)
        }
        remaining_text = row.text and "".join(
            char for offset, char in enumerate(row.text) if offset not in masked_offsets
        )
        assert (
            row.clean_text and re.sub(r"\[(EMAIL|IP|CARD|PHONE)]", "", row.clean_text)
        ) == remaining_text


@pytest.fixture(scope="module")
def letters(spark):
    """Build a corpus where two rare words co-occur with one email address; only the first has a common stem."""
    signed_rows = [
        (
            n,
            f"{generate_text(n, 9)} Bakersfield Zyx ba jo@mail.example {generate_text(n + 50, 60)} ZYX",
        )
        for n in range(5)
    ]
    duplicate_rows = [
        (10 + n, "Quux only ever stands in copies with 10.1.2.3") for n in range(9)
    ]
    medical_rows = [
        (20 + n, f"{generate_text(n + 70, 9)} Glumpox needs vexamol") for n in range(4)
    ]
    return table(
        spark,
        signed_rows
        + duplicate_rows
        + medical_rows
        + [(100 + n, generate_text(n + 100, 40)) for n in range(200)],
    )


def test_revealing_terms_are_generalised_or_removed(letters):
    rows_by_id = {
        row.doc_id: row
        for row in sanitise(
            letters, RedactionPolicy(protected_terms=("glumpox",))
        ).collect()
    }
    assert (
        rows_by_id[0].clean_text
        == f"{generate_text(0, 9)} ba* [REDACTED] ba [EMAIL] {generate_text(50, 60)} [REDACTED]"
    )
    assert [span.kind for span in rows_by_id[0].spans] == [
        "generalised",
        "removed",
        "email",
        "removed",
    ]
    assert rows_by_id[10].clean_text == "Quux only ever stands in copies with [IP]"
    assert rows_by_id[20].clean_text.endswith("[PROTECTED] ne* [REDACTED]")
    assert all(
        row.clean_text == row.text
        for doc_id, row in rows_by_id.items()
        if doc_id >= 100
    )


def test_disclosure_is_pointwise_mutual_information_over_information_content(
    spark, letters
):
    docs = letters.union(table(spark, [(999, "Zyx elsewhere")]))
    (row,) = find_revealing_terms(docs).filter("term = 'zyx'").collect()
    assert row.entity == "email:jo@mail.example"
    assert row.disclosure == pytest.approx(
        math.log(5 * 219 / (5 * 6)) / math.log(219 / 5)
    )


def test_everywhere_option_redacts_terms_in_documents_without_the_entity(
    spark, letters
):
    docs = letters.union(table(spark, [(999, "Zyx elsewhere")]))
    for everywhere, expected in [
        (False, "Zyx elsewhere"),
        (True, "[REDACTED] elsewhere"),
    ]:
        assert (
            sanitise(docs, RedactionPolicy(everywhere=everywhere))
            .filter("doc_id = 999")
            .first()
            .clean_text
            == expected
        )


def test_masks_signature_shared_by_distinct_documents(spark):
    # The signature is synthetic.
    signature = f"{generate_text(1, 40)} Zyx Qwerton, Xylo jo@mail.example {generate_text(2, 40)}"
    signed_rows = [(n, f"{generate_text(n + 10, 20)} {signature}") for n in range(30)]
    clean_rows = [
        (
            100 + n,
            f"{generate_text(1, 40)} {generate_text(n + 100, 80)} {generate_text(2, 40)}",
        )
        for n in range(200)
    ]
    actual = dict(
        sanitise(table(spark, signed_rows + clean_rows))
        .select("doc_id", "clean_text")
        .collect()
    )
    masked_signature = f"{generate_text(1, 40)} [REDACTED] [REDACTED], [REDACTED] [EMAIL] {generate_text(2, 40)}"
    assert actual == {
        n: f"{generate_text(n + 10, 20)} {masked_signature}" for n in range(30)
    } | dict(clean_rows)


def test_masks_name_regardless_of_distance_from_email(spark):
    # The documents are synthetic.
    pii_rows = [(n, f"Zyx {generate_text(n, 200)} jo@mail.example") for n in range(5)]
    clean_rows = [(100 + n, generate_text(n % 5, 200)) for n in range(200)]
    actual = dict(
        sanitise(table(spark, pii_rows + clean_rows))
        .select("doc_id", "clean_text")
        .collect()
    )
    assert actual == {
        n: f"[REDACTED] {generate_text(n, 200)} [EMAIL]" for n in range(5)
    } | dict(clean_rows)


@pytest.mark.parametrize("max_disclosure", [0.55, 0.9, 1.0])
def test_revealing_terms_match_brute_force(spark, max_disclosure):
    # The email addresses are synthetic.
    texts = [
        f"name{n % 7} {generate_text(n, 120, 3000)} a{n % 7}@mail.example b{n % 25}@mail.example"
        for n in range(40)
    ]
    texts += texts[15:25] + [generate_text(100 + n, 120, 3000) for n in range(100)]

    def extract_terms(text):
        return set(re.findall(r"\w+", text))

    def extract_entities(text):
        return {
            f"{kind}:{text[start:end]}"
            for kind, start, end in reference_pii_spans(text)
        }

    doc_freq = Counter(
        item for text in texts for item in extract_terms(text) | extract_entities(text)
    )
    cooccurrence_counts = Counter(
        pair
        for text in texts
        for pair in product(extract_entities(text), extract_terms(text))
    )
    distinct_text_counts = Counter(
        pair
        for text in set(texts)
        for pair in product(extract_entities(text), extract_terms(text))
    )
    expected = {}
    for (entity, term), count in cooccurrence_counts.items():
        pmi = math.log(count * len(texts) / (doc_freq[entity] * doc_freq[term]))
        disclosure = pmi / math.log(len(texts) / doc_freq[entity])
        if distinct_text_counts[entity, term] >= 2 and disclosure >= max_disclosure:
            expected[entity, term] = disclosure

    actual = find_revealing_terms(
        table(spark, enumerate(texts)), RedactionPolicy(max_disclosure=max_disclosure)
    ).collect()
    assert expected and {
        (row.entity, row.term): row.disclosure for row in actual
    } == pytest.approx(expected)


def test_handles_very_long_texts(spark):
    texts = [
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "é 1.2.3.4 " * 20_000,
        "x@" + "y." * 100_000 + "z",
    ]
    rows = list(enumerate(texts, start=1))
    actual = dict(sanitise(table(spark, rows)).select("doc_id", "clean_text").collect())
    assert actual == {1: rows[0][1], 2: rows[1][1], 3: "é [IP] " * 20_000, 4: "[EMAIL]"}


def test_handles_empty_input(spark):
    assert sanitise(table(spark, [])).collect() == []


def test_personal_data_query_lists_identifier_spans_first(spark, data_root):
    corpus_dir = f"{data_root}/sf0.001"
    texts = dict(
        CorpusTables(spark, corpus_dir).documents.select("doc_id", "text").collect()
    )
    actual = personal_data_spans(spark, corpus_dir).collect()
    assert len(actual) == len(texts) and any(row.n_email for row in actual)
    for row in actual:
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(
            expected_spans.encode()
        ).hexdigest() and row.spans.startswith(expected_spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            expected_spans.count(kind) for kind in REFERENCE_PII_RULES
        ]
