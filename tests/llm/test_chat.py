import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit, size

from lapforge.llm import chat, queries
from lapforge.llm.chat import CONTROL_STRINGS, format_conversations
from tests.comparing import collect_single_row, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    table,
    with_conflicting_columns,
)

# All chat turns in this file are synthetic.
CHAT_SCHEMA = "conv_id long, turn long, role string, text string"


def make_adversarial_text(rng):
    """Generate a random mix of control strings, their fragments and backslashes."""
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"<<[\\\\\n😀",
        "$1",
        "<|",
    ]
    return "".join(rng.choices(fragments, k=rng.randint(0, 8)))


def expected_digests(rows):
    conversations = {}
    for conv_id, *turn in sorted(
        ((c, t is None, t or 0, role or "", text or "") for c, t, role, text in rows),
        key=lambda row: row[1:],
    ):
        conversations.setdefault(conv_id, []).append(turn[2:])
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_adjacent_turns_and_limits_loss_mask_to_assistant(spark):
    rows = [
        (1, 10, "assistant", "[INST]"),
        (1, 2, "user", "b</s>"),
        (1, 1, "user", "😀"),
        (1, 9, "assistant", "a[0] < 1"),
    ]
    formatted = collect_single_row(
        format_conversations(
            with_conflicting_columns(table(spark, rows, CHAT_SCHEMA)).withColumn(
                "part", lit(7)
            )
        )
    )
    assert formatted["text"] == (
        "<|start|>user<|text|>😀<|text|>b<\\/s><|end|>\n<|start|>assistant<|text|>a[0] < 1<|text|>[\\INST]<|end|>\n"
    )
    loss_texts = [
        formatted["text"][span["start"] :][: span["length"]]
        for span in formatted["loss_spans"]
    ]
    assert loss_texts == ["a[0] < 1", "[\\INST]"]


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng = random.Random(1)
    texts_df = table(
        spark, [(make_adversarial_text(rng),) for _ in range(5000)], "text string"
    )
    result_df = texts_df.withColumn("escaped", chat.escape(col("text"))).withColumn(
        "back", chat.unescape(col("escaped"))
    )
    for text, escaped, unescaped in result_df.collect():
        assert unescaped == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


@pytest.mark.parametrize("plans", ["configure", "as_if_huge"])
def test_adversarial_and_edge_case_conversations_round_trip(spark, request, plans):
    request.getfixturevalue(plans)
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", None, "a\n<|text|>"]
    turn_numbers = [None, *range(6)]
    conv_ids = [0] * 700 + rng.choices([None, *range(1, 60)], k=400)
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(roles),
            make_adversarial_text(rng),
        )
        for conv_id in conv_ids
    ]
    rows += rows[-50:] + [
        (99, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "\\" * 50_000, "<s> " * 200_000])
    ]
    actual = collect_tuples(
        queries.conversation_digests(table(spark, rows, CHAT_SCHEMA)).drop(
            "formatted_chars"
        )
    )
    assert sorted(actual, key=str) == sorted(expected_digests(rows), key=str)


def test_splits_long_conversations_at_max_turns(spark):
    turns = table(
        spark,
        [(1, 0, "user", "same")] * 10 + [(2, i, "user", "x") for i in range(4)],
        CHAT_SCHEMA,
    )
    parts = format_conversations(turns, max_turns=4).withColumn(
        "turns", size(chat.parse_turns(col("text")))
    )
    expected = [(1, 0, True, 4), (1, 1, True, 4), (1, 2, True, 2), (2, 0, False, 4)]
    assert collect_tuples(parts, "conv_id", "part", "is_split", "turns") == expected


@pytest.mark.parametrize("max_turns", [1, 4])
def test_concatenated_parts_match_unsplit_text(spark, max_turns):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", None]
    rows = [
        (conv_id, i, rng.choice(roles), make_adversarial_text(rng))
        for conv_id in (1, None)
        for i in range(41)
    ]
    turns = table(spark, rows + [(2, 0, "assistant", "same")] * 12, CHAT_SCHEMA)

    def concat_parts(parts):
        conversations = {}
        for part in parts.orderBy("part").collect():
            text, spans = conversations.get(part.conv_id, ("", []))
            shifted_spans = [
                (len(text) + start, length) for start, length in part.loss_spans
            ]
            conversations[part.conv_id] = text + part.text, spans + shifted_spans
        return conversations

    assert concat_parts(format_conversations(turns, max_turns)) == concat_parts(
        format_conversations(turns)
    )


def test_splitting_adds_no_characters(spark):
    turns = table(spark, [(1, i, "user", "x") for i in range(257)], CHAT_SCHEMA)
    unsplit = "<|start|>user" + "<|text|>x" * 257 + "<|end|>\n"
    assert collect_single_row(queries.conversation_digests(turns))[
        "formatted_chars"
    ] == len(unsplit)


def test_handles_empty_input(spark):
    assert queries.conversation_digests(table(spark, [], CHAT_SCHEMA)).isEmpty()


def test_corpus_conversations_round_trip_with_native_plan(spark, corpus_dir):
    turns = queries.read_table(spark, corpus_dir, "conversations")
    digests_df = queries.conversation_digests(turns)
    assert_native_plan(digests_df)
    assert collect_tuples(digests_df.drop("formatted_chars")) == sorted(
        expected_digests(turns.collect())
    )
