"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from stakewatch.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

# Covers null and duplicate IDs; null, empty and blank texts; and an exact duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, None),
    (None, "a row whose id was lost on the way"),
    (9004, "two different texts share this id"),
    (9004, "and this is the Öther one 😀 of the two"),
    (9005, "this very row comes twice in the table"),
    (9005, "this very row comes twice in the table"),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).coalesce(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus a non-comparable map column with a dotted name."""
    clashing_columns = {
        name: lit("mine") for name in ("row", "digest", "count", *names)
    }
    return df.withColumns({**clashing_columns, "odd.name": create_map(lit(1), lit(2))})


def generate_text(seed: int, n_words: int, vocab_size: int = 400) -> str:
    """Generate synthetic words with Zipf-like frequencies and occasional line breaks. Frequent words are shorter."""
    rng = random.Random(seed)
    ranks = rng.choices(
        range(vocab_size), [1 / (rank + 5) for rank in range(vocab_size)], k=n_words
    )
    words = (
        "".join(
            ("ba", "ké", "di", "mo", "tu", "ra", "ne", "so")[int(d)]
            for d in f"{rank:o}"
        )
        for rank in ranks
    )
    return "".join(word + rng.choice(" " * 15 + "\n") for word in words).strip()


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.getrandbits(32), 1, 4000)
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
