r"""Format conversations for training with a reversible chat template, using only Spark expressions.

Adjacent turns with the same role are merged into one message, with a separate text field per turn::

    <|start|>user<|text|>Hello<|text|>Anyone there?<|end|>\n<|start|>assistant<|text|>Yes<|end|>\n

Control strings in a text or role are escaped with a backslash after the first character, so ``</s>`` becomes
``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``. The text is otherwise unchanged.

Null texts and roles are treated as empty strings. Null turn numbers sort last, and ties are broken by role,
then text. Turns are not deduplicated, and all rows with a null ``conv_id`` form one conversation.
Texts are never truncated. Other columns are ignored, regardless of their names.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from lapforge.operators.groups import split_by_group_size
from lapforge.operators.ordered import with_row_number

START = "<|start|>"
TEXT = "<|text|>"
END = "<|end|>"
# Template markers and the special tokens of common tokenizers.
CONTROL_STRINGS = (
    START,
    TEXT,
    END,
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
)

TRAINED_ROLE = "assistant"

# Position of a turn relative to a part.
_BEFORE, _WITHIN, _AFTER = -1, 0, 1


def format_conversations(turns: DataFrame, max_turns: int = 256) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, is_split, text, loss_spans, continued_role).

    ``loss_spans`` locates the assistant's texts as zero-based (start, length) pairs in code points. A conversation
    with at most ``max_turns`` turns produces one row, part 0. Longer ones are flagged ``is_split`` and split into
    parts of up to ``max_turns`` turns, so that no task has to hold the whole conversation. Concatenating the parts
    in order gives the unsplit text. If a message continues from the previous part, ``continued_role`` holds its
    role; otherwise it is null.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    df = turns.select(
        "conv_id",
        struct(col("turn").isNull().alias("is_last"), "turn", role, text).alias("turn"),
    )
    short_df, long_df = split_by_group_size(df, ["conv_id"], max_turns)
    formatted = _format_parts(
        short_df.withColumns({"part": lit(0), "side": lit(_WITHIN)}), is_split=False
    )
    if long_df is None:
        return formatted
    numbered_turns = with_row_number(long_df, ["conv_id"], ["turn"], "number")
    return formatted.unionByName(
        _format_parts(_split_into_parts(numbered_turns, max_turns), is_split=True)
    )


def parse_turns(text: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text back into an array of the original (role, text) turns.

    ``continued_role`` is required for a part that starts mid-message.
    """

    def parse_message(fields: Column) -> Column:
        header_role = unescape(substr(fields[0], lit(len(START) + 1)))
        role = (
            when(fields[0] == "", continued_role).otherwise(header_role).alias("role")
        )
        return transform(
            F.slice(fields, 2, size(fields)),
            lambda field: struct(role, unescape(field).alias("text")),
        )

    messages = transform(
        split(text, re.escape(END) + "\n"),
        lambda message: split(message, re.escape(TEXT)),
    )
    return flatten(transform(messages, parse_message))


def extract_trained_texts(text: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by ``loss_spans``."""
    return transform(
        loss_spans, lambda span: unescape(substr(text, span.start + 1, span.length))
    )


def escape(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character."""
    return regexp_replace(text, _control_start_pattern(backslashes="*"), r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, _control_start_pattern(backslashes="+") + r"\\", "$1")


def _control_start_pattern(backslashes: str) -> str:
    """Build a regex that captures the first character of a control string.

    ``backslashes`` is the quantifier for the backslashes between that character and the rest of the string.
    """
    patterns = (
        rf"{re.escape(control[0])}(?=\\{backslashes}{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    first_characters = re.escape(
        "".join(sorted({control[0] for control in CONTROL_STRINGS}))
    )
    return f"(?=[{first_characters}])({'|'.join(patterns)})"


def _split_into_parts(numbered_turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn to a ``part``, and copy boundary turns to the adjacent part, tagged with their ``side``."""
    index, side = col("number") - 1, col("side")
    is_boundary = ((side == _AFTER) & (index % max_turns == 0)) | (
        (side == _BEFORE) & (index % max_turns == max_turns - 1)
    )
    return (
        numbered_turns.withColumn("side", explode(lit([_BEFORE, _WITHIN, _AFTER])))
        .where((side == _WITHIN) | is_boundary)
        .withColumn("part", floor(index / max_turns).cast("int") - side)
    )


def _format_parts(turns: DataFrame, is_split: bool) -> DataFrame:
    def collect_side(side: int, col_name: str) -> Column:
        return collect_list(when(col("side") == side, col(col_name)))

    role_before, role_after = (
        get(collect_side(side, "turn.role"), 0) for side in (_BEFORE, _AFTER)
    )
    part_turns = collect_side(_WITHIN, "turn")
    starts_mid_message = role_before == array_min(part_turns).role
    ends_mid_message = role_after == array_max(part_turns).role
    parts = turns.groupBy("conv_id", "part").agg(
        size(part_turns).alias("turns"),
        _render_fragments(
            _merge_adjacent_turns(sort_array(part_turns)),
            starts_mid_message,
            ends_mid_message,
        ).alias("fragments"),
        when(starts_mid_message, role_before).alias("continued_role"),
    )
    return parts.where(col("turns") > 0).select(
        "conv_id",
        "part",
        lit(is_split).alias("is_split"),
        array_join("fragments.text", "").alias("text"),
        _loss_spans(col("fragments")).alias("loss_spans"),
        "continued_role",
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent turns with the same role into an array of (role, texts) messages."""

    def make_message(role: Column, texts: Column) -> Column:
        return struct(role.alias("role"), texts.alias("texts"))

    def add_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        preceding = F.slice(messages, 1, size(messages) - 1)
        merged = array_append(
            preceding, make_message(turn.role, array_append(last.texts, turn.text))
        )
        appended = array_append(messages, make_message(turn.role, array(turn.text)))
        return when(last.role == turn.role, merged).otherwise(appended)

    return aggregate(
        turns, array().cast("array<struct<role string, texts array<string>>>"), add_turn
    )


def _render_fragments(
    messages: Column, starts_mid_message: Column, ends_mid_message: Column
) -> Column:
    """Render the chat template as an array of (text, is_trained) fragments.

    The first header is omitted if ``starts_mid_message``, and the last end marker if ``ends_mid_message``.
    """

    def make_fragment(text: Column | str, is_trained: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(is_trained).alias("is_trained"))

    def render_message(message: Column) -> Column:
        is_trained = message.role == TRAINED_ROLE
        texts = transform(
            message.texts,
            lambda text: array(
                make_fragment(TEXT), make_fragment(escape(text), is_trained)
            ),
        )
        header = array(make_fragment(START), make_fragment(escape(message.role)))
        return concat(header, flatten(texts), array(make_fragment(END + "\n")))

    def trim_markers(fragments: Column) -> Column:
        header_size = when(starts_mid_message, 2).otherwise(0)
        end_size = when(ends_mid_message, 1).otherwise(0)
        return F.slice(
            fragments, header_size + 1, size(fragments) - header_size - end_size
        )

    # Bind the fragments to a lambda argument so the template is rendered once despite being referenced twice.
    return transform(array(flatten(transform(messages, render_message))), trim_markers)[
        0
    ]


def _loss_spans(fragments: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def add_fragment(acc: Column, fragment: Column) -> Column:
        length = F.length(fragment.text)
        updated_spans = array_append(
            acc.spans, struct(acc.at.alias("start"), length.alias("length"))
        )
        return make_state(
            acc.at + length,
            when(fragment.is_trained, updated_spans).otherwise(acc.spans),
        )

    empty_spans = array().cast("array<struct<start int, length int>>")
    return aggregate(
        fragments, make_state(lit(0), empty_spans), add_fragment, lambda acc: acc.spans
    )
