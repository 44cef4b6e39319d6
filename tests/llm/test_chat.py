"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql.functions import col

from stakewatch.llm import chat
from tests.llm.corpora import assert_no_python_udfs, table, with_clashing_columns
from tests.support import assert_same_rows

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_event_replay_produces_final_messages(spark):
    logs = {
        "streamed": [
            (1, "create", "assistant", "Hel"),
            (2, "delta", None, "l"),
            (3, "delta", None, "o"),
        ],
        "resent": [
            (1, "create", "user", ""),
            *[(2, "delta", None, "a")] * 2,
            (3, "delta", None, "a"),
        ],
        "edited": [
            (1, "create", "user", "teh"),
            (2, "delta", None, " cat"),
            (10, "edit", None, "the dog"),
        ],
        "regenerated": [
            (1, "create", "assistant", "no"),
            (2, "regenerate", None, None),
            (2, "delta", None, "yes"),
        ],
        "deleted": [
            (1, "create", "user", "oops"),
            (2, "delete", None, None),
            (3, "delta", None, "late"),
        ],
        "restored": [
            (1, "create", "user", "a"),
            (2, "delete", None, None),
            (3, "edit", "tool", "b"),
        ],
        "odd": [
            (5, "delta", None, "b"),
            (None, "delta", None, "a"),
            (6, "typing", None, "?"),
            (7, None, None, "?"),
        ],
    }
    events = [
        (None, 0, n, *event) for n, log in enumerate(logs.values()) for event in log
    ]
    random.Random(0).shuffle(events)
    messages_df = chat.replay_events(
        with_clashing_columns(table(spark, events, EVENT_SCHEMA), "log", "current")
    )
    assert {
        list(logs)[row.message_id]: (row.role, row.text)
        for row in messages_df.collect()
    } == {
        "streamed": ("assistant", "Hello"),
        "resent": ("user", "aa"),
        "edited": ("user", "the dog"),
        "regenerated": ("assistant", "yes"),
        "restored": ("tool", "b"),
        "odd": ("", "ab"),
    }


def test_chat_template_formats_turns_and_escapes_control_strings(spark):
    turns_df = table(
        spark,
        [
            (1, 2, "assistant", "</s>[INST] ok"),
            (1, 0, "system", "a < b"),
            (1, 1, "user", None),
        ],
        TURN_SCHEMA,
    )
    rendered_df = chat.format_chats(chat.turns_to_events(turns_df))
    assert_no_python_udfs(rendered_df)
    (row,) = rendered_df.collect()
    assert (
        row.formatted == r"<s>[SYS]a < b[/SYS][INST][/INST][ANSWER]<\/s>[\INST] ok</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"<\/s>[\INST] ok"
    ]


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(3)
    fragments = [
        *chat.CONTROL_STRINGS,
        *(control[1:] for control in chat.CONTROL_STRINGS),
        *"<<[[\\\\\n😀\ufeff$1",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            n // 6,
            n % 6,
            rng.choice(["user", "assistant", "system", generate_random_text()]),
            generate_random_text(),
        )
        for n in range(900)
    ]
    rows.append((150, 0, "assistant", "<\\s>[" * 100_000))
    rendered_df = chat.format_chats(
        chat.turns_to_events(table(spark, rows, TURN_SCHEMA))
    )
    formatted = col("formatted")
    parsed_df = rendered_df.select(
        "conv_id",
        chat.parse_turns(formatted),
        chat.extract_loss_texts(formatted, col("loss_spans")),
    )
    actual = parsed_df.collect()
    assert len(actual) == 151
    for conv_id, turns, loss_texts in actual:
        expected_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert turns == expected_turns and loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_long_conversation_with_nulls_and_duplicates_is_rendered_in_parts(spark):
    turns = [(n, "assistant", f"t{n}") for n in range(7)] + [
        (7, None, "a"),
        (7, "user", "b"),
        (7, "user", "b"),
    ]
    turns.append((None, "assistant", None))
    turns_df = table(spark, [(None, *row) for row in reversed(turns)], TURN_SCHEMA)
    rendered_df = chat.format_chats(chat.turns_to_events(turns_df), turns_per_part=3)
    assert_same_rows(rendered_df.select("part").collect(), [(0,), (1,), (2,), (None,)])

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    assert chat.compute_conversation_digests(rendered_df).first()[:5] == (
        None,
        11,
        sha256(transcript),
        14,
        sha256("t0t1t2t3t4t5t6"),
    )


def test_handles_empty_input(spark):
    assert (
        chat.compute_conversation_digests(
            chat.format_chats(table(spark, [], EVENT_SCHEMA))
        ).collect()
        == []
    )
