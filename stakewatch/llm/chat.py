r"""Rebuild conversations from their event logs and render them for training, with built-in functions only.

A rendered conversation reads ``<s>[SYS]...[/SYS][INST]...[/INST][ANSWER]...</s>``, and a turn of any other
role ``[ROLE]name[TEXT]...[/TEXT]``. Where a text holds one of these control strings, a backslash goes in
after its first character: ``</s>`` becomes ``<\/s>``, and that in turn ``<\\/s>``. Nothing else changes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    floor,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from stakewatch.functions.binding import bind
from stakewatch.llm.expressions import null_to_empty, prefix_scan, with_slicer
from stakewatch.llm.tables import broadcast_if_small, stored
from stakewatch.operators.joins import null_safe_join

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
OTHER_MARKS = ("[TEXT]", "[/TEXT]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    ROLE,
    *OTHER_MARKS,
    *(mark for pair in ROLE_DELIMITERS.values() for mark in pair),
)

TURNS_PER_PART = 4096

_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]
_OVERWRITE_EVENT_KINDS = ("create", "edit", "regenerate", "delete")


def _regex_alternation(strings) -> str:
    return "(?:" + "|".join(map(re.escape, strings)) + ")"


def _control_prefix_pattern(consumed: str) -> str:
    """A pattern for the first character of a control string, however often escaped, and then ``consumed``."""
    heads = (
        rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return rf"(?=[<\[])({'|'.join(heads)}){consumed}"


def escape(text: Column) -> Column:
    """A text in which no control string is left."""
    return regexp_replace(text, _control_prefix_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, _control_prefix_pattern(r"\\"), "$1")


def _part_number(turns_per_part: int) -> Column:
    return floor(col("turn") / turns_per_part)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """The log that creates each row of ``turns`` (conv_id, turn, role, text) as a message of its own.

    Rows that share a turn, repeated ones too, all stay, ordered by role and then text.
    """
    part = col("conv_id"), _part_number(TURNS_PER_PART)
    place = row_number().over(
        Window.partitionBy(*part).orderBy(
            "turn", null_to_empty("role"), null_to_empty("text")
        )
    )
    created = [
        place.alias("message_id"),
        lit(0).alias("seq"),
        lit("create").alias("kind"),
    ]
    return turns.repartition(*part).select("conv_id", "turn", *created, "role", "text")


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Fold a log (conv_id, turn, message_id, seq, kind, role, text) into its final messages.

    The result has conv_id, part, turn, message_id, role and text. A message's events apply in order of ``seq``:
    create, edit and regenerate set its text, delta appends to it, and delete removes the message until its
    text is set again. Its role is the last one named, or empty. An event that was delivered twice applies
    once, and one of another or no kind not at all. A null ``seq`` comes first; among events of one ``seq``
    deltas come last, and the rest is settled by kind, text and role. Null ids are ids like any other.

    A conversation is one ``part`` unless its turn numbers reach ``turns_per_part``. Then each such stretch of
    turns is a part, so that no task gets a huge one whole. Messages without a turn form a last part, the null one.
    """
    known = events.filter(
        col("kind").isin("delta", *_OVERWRITE_EVENT_KINDS)
    ).withColumn("part", _part_number(turns_per_part))
    is_delta = (col("kind") == "delta").alias("is_delta")
    event = struct("seq", is_delta, "kind", null_to_empty("text").alias("text"), "role")
    logs = known.groupBy(*_MESSAGE_KEY).agg(sort_array(collect_set(event)).alias("log"))

    log = col("log")
    last_reset = array_max(
        transform(log, lambda entry, i: when(entry["is_delta"], 0).otherwise(i))
    )
    folded = logs.withColumn("current", F.slice(log, last_reset + 1, size(log)))
    role = null_to_empty(try_element_at(array_compact(log["role"]), lit(-1)))
    return folded.filter(col("current")[0]["kind"] != "delete").select(
        *_MESSAGE_KEY, role.alias("role"), array_join("current.text", "").alias("text")
    )


def render_messages(messages: DataFrame) -> DataFrame:
    """Render the messages of ``fold_events`` as (conv_id, part, formatted, loss_spans); a part can be read alone.

    ``loss_spans`` lists (start, end) of each assistant text within ``formatted``, in code points with the
    end excluded.
    """
    role = col("role")
    marks = array(
        concat(lit(ROLE), escape(role), lit(OTHER_MARKS[0])), lit(OTHER_MARKS[1])
    )
    for name, pair in ROLE_DELIMITERS.items():
        marks = when(role == name, lit(list(pair))).otherwise(marks)
    turn = struct(
        "turn",
        "message_id",
        role,
        concat(marks[0], escape(col("text")), marks[1]).alias("marked"),
    )
    parts = messages.groupBy(*_PART_KEY).agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def loss_span(turn: Column, marked_so_far: Column) -> Column:
        opening, closing = map(len, ROLE_DELIMITERS["assistant"])
        end = len(BOS_TOKEN) + marked_so_far
        span = struct(
            (end - length(turn["marked"]) + opening).alias("start"),
            (end - closing).alias("end"),
        )
        return when(turn["role"] == "assistant", span)

    lengths = transform("turns.marked", lambda marked: length(marked))
    return parts.select(
        "conv_id",
        "part",
        concat(lit(BOS_TOKEN), array_join("turns.marked", "")).alias("formatted"),
        array_compact(zip_with("turns", prefix_scan(lengths), loss_span)).alias(
            "loss_spans"
        ),
    )


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``fold_events`` and then ``render``."""
    return render_messages(replay_events(events, turns_per_part))


def parse_turns(formatted: Column) -> Column:
    """Read (role, text) of every turn back from a rendered text."""
    openings, closings = zip(OTHER_MARKS, *ROLE_DELIMITERS.values())
    pattern = rf"(?s)(?:{re.escape(ROLE)}(.*?))?({_regex_alternation(openings)})(.*?){_regex_alternation(closings)}"
    roles = create_map(
        *(
            lit(value)
            for name, (opening, _) in ROLE_DELIMITERS.items()
            for value in (opening, name)
        )
    )

    def parse(marked: Column) -> Column:
        name, opening, text = (
            regexp_extract(marked, pattern, group) for group in (1, 2, 3)
        )
        role = coalesce(try_element_at(roles, opening), unescape(name))
        return struct(role.alias("role"), unescape(text).alias("text"))

    return transform(regexp_extract_all(formatted, lit(pattern), 0), parse)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return with_slicer(
        formatted,
        lambda cut: transform(
            loss_spans, lambda at: unescape(cut(at["start"], at["end"]))
        ),
    )


def compute_conversation_digests(rendered: DataFrame) -> DataFrame:
    """Checksums of what can be read back from ``render``'s output, to hold against the source.

    Gives conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn), loss_chars and
    loss_sha256 (of all text under the mask) and formatted_chars. SHA-256 cannot be put together from
    parts, so this check, unlike the rendering, needs each conversation to fit in a row.
    """
    formatted = col("formatted")
    newline = lit("\n")

    def read_back(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat(turn["role"], newline, turn["text"], newline)
        )
        return struct(
            isnull("part").alias("is_last"),
            col("part"),
            size(turns).alias("n_turns"),
            length(formatted).alias("formatted_chars"),
            array_join(lines, "").alias("turns"),
            array_join(extract_loss_texts(formatted, col("loss_spans")), "").alias(
                "loss"
            ),
        )

    parts = rendered.select(
        "conv_id", bind(parse_turns(formatted), read_back).alias("read")
    )
    later_parts = rendered.filter(~col("part").eqNullSafe(0)).select(
        "conv_id", lit(True).alias("is_long")
    )
    marked = null_safe_join(
        parts,
        broadcast_if_small(stored(later_parts.distinct(), "long-chats")),
        ["conv_id"],
    )
    gathered = (
        marked.filter("is_long")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("read")).alias("parts"))
    )
    whole = gathered.union(
        marked.filter("is_long IS NULL").select("conv_id", array("read"))
    )

    def total(name: str) -> Column:
        return aggregate(
            col("parts")[name], lit(0).cast("long"), lambda so_far, n: so_far + n
        ).alias(name)

    loss = array_join("parts.loss", "")
    return whole.select(
        "conv_id",
        total("n_turns"),
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss).cast("long").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        total("formatted_chars"),
    )
