"""Format conversations for fine-tuning and parse them back, using only native Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello[SEP]Anyone there?[/INST][ANSWER]Yes.</s>[ROLE]tool[TEXT]42[/TEXT]

Consecutive turns with the same role are merged into one message, separated by `[SEP]`. Control tokens in the text
are escaped by inserting a backslash after their first character, even if backslashes are already present there.
This prevents text from injecting another turn, is reversible, and leaves all other text unchanged.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    element_at,
    encode,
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
    substring_index,
    transform,
    when,
    zip_with,
)

START, SEPARATOR = "<s>", "[SEP]"
# Opening and closing message markers for each role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between ROLE and ROLE_TEXT.
ROLE = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_END = "[/TEXT]"
TRAINED_ROLE = "assistant"

CONTROL_TOKENS = (
    START,
    SEPARATOR,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE,
    ROLE_TEXT,
    ROLE_END,
)
_CONTROL_TOKEN_LOOKAHEAD = (
    rf"(?=\\*+(?:{'|'.join(re.escape(token[1:]) for token in CONTROL_TOKENS)}))"
)
_MESSAGE_END = "|".join(
    map(re.escape, [*(closing for _, closing in ROLE_MARKERS.values()), ROLE_END])
)
# A fixed-width encoding. Its decoder strips one leading byte order mark (BOM).
_WIDE = "UTF-32"
_WIDTH = 4
_ORDER_MARK = "\ufeff".encode("utf-32-be")


def format_chats(turns_df: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Build one training example per `conv_id` and `part` from rows of `conv_id`, `turn`, `role` and `text`.

    `formatted` holds the example text. `loss_spans` holds its loss mask: the 0-based `start` and the `length`, in code
    points, of each assistant text. Each part covers `turns_per_part` turn numbers, so most conversations have only
    part 0, while very long ones are distributed across many tasks.

    Null texts and roles are treated as empty strings. Null turn numbers sort last in part 0, ties are broken by role
    and text, and duplicate rows are preserved. Rows with a null `conv_id` form one conversation. Text is never
    truncated, other columns are ignored regardless of name, and empty input produces no examples.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    parts_df = turns_df.select(
        "conv_id", get_part_index(turns_per_part).alias("part"), turn.alias("turn")
    )
    grouped_df = parts_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    marked_df = grouped_df.withColumn(
        "turns",
        flatten(transform(_group_turns_into_messages(col("turns")), _add_turn_markers)),
    )
    formatted = concat(
        lit(START), array_join(transform("turns", _render_turn), "")
    ).alias("formatted")
    return marked_df.select(
        "conv_id", "part", formatted, _loss_spans(col("turns")).alias("loss_spans")
    )


def get_part_index(turns_per_part: int = 1024) -> Column:
    """Return the index of the conversation part that contains each row's `turn`."""
    return coalesce(floor(col("turn") / turns_per_part), lit(0))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the `role` and original `text` of each turn."""
    messages = split(substr(formatted, lit(len(START) + 1)), _MESSAGE_END)
    parsed_messages = transform(array_remove(messages, ""), _parse_message)
    return flatten(transform(parsed_messages, _split_message_turns))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract all text covered by the loss mask, unescaped and concatenated without a separator.

    Spans are sliced from a fixed-width copy, because UTF-8 would require scanning from the start for every span.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substr(
            encoded, _WIDTH * span["start"] + 1, _WIDTH * span["length"]
        )
        return unescape(decode(concat(lit(_ORDER_MARK), span_bytes), _WIDE))

    texts = _evaluate_once(
        encode(formatted, _WIDE),
        lambda encoded: transform(loss_spans, lambda span: extract_span(encoded, span)),
    )
    return array_join(texts, "")


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def _group_turns_into_messages(turns: Column) -> Column:
    """Group consecutive turns with the same role into messages.

    Spark copies the `aggregate` accumulator at every step, so it stores only the end offset of each group.
    """

    def update_offsets(end_offsets: Column, is_continuation: Column) -> Column:
        completed = when(
            is_continuation, F.slice(end_offsets, 1, size(end_offsets) - 1)
        ).otherwise(end_offsets)
        return array_append(completed, element_at(end_offsets, -1) + 1)

    def split_at_offsets(offsets: Column) -> Column:
        end_offsets = F.slice(offsets, 2, size(offsets))
        return transform(
            end_offsets, lambda end, i: F.slice(turns, offsets[i] + 1, end - offsets[i])
        )

    same_role = transform(
        turns, lambda turn, i: turn["role"].eqNullSafe(get(turns, i - 1)["role"])
    )
    return aggregate(same_role, array(lit(0)), update_offsets, split_at_offsets)


def _add_turn_markers(message: Column) -> Column:
    """Return each turn's escaped `text`, its `before` and `after` markers, and a `trained` flag for the loss mask."""
    role = message[0]["role"]
    opening, closing = concat(lit(ROLE), escape(role), lit(ROLE_TEXT)), lit(ROLE_END)
    for role_name, (open_marker, close_marker) in ROLE_MARKERS.items():
        opening = when(role == role_name, open_marker).otherwise(opening)
        closing = when(role == role_name, close_marker).otherwise(closing)

    def add_markers(turn: Column, index: Column) -> Column:
        return struct(
            when(index == 0, opening).otherwise(SEPARATOR).alias("before"),
            escape(turn["text"]).alias("text"),
            when(index == size(message) - 1, closing).otherwise("").alias("after"),
            (role == TRAINED_ROLE).alias("trained"),
        )

    return transform(message, add_markers)


def _render_turn(turn: Column) -> Column:
    return concat(turn["before"], turn["text"], turn["after"])


def _loss_spans(turns: Column) -> Column:
    def append_offset(offsets: Column, turn: Column) -> Column:
        return array_append(
            offsets, element_at(offsets, -1) + F.length(_render_turn(turn))
        )

    def build_span(turn: Column, offset: Column) -> Column:
        start = offset + F.length(turn["before"])
        length = F.length(turn["text"]).cast("bigint")
        return when(
            turn["trained"], struct(start.alias("start"), length.alias("length"))
        )

    offsets = aggregate(turns, array(lit(len(START)).cast("bigint")), append_offset)
    return array_compact(zip_with(turns, offsets, build_span))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), func)[0]


def _parse_message(message: Column) -> Column:
    """Parse a message, without its closing marker, into its `role` and still-escaped `body`."""
    role = unescape(substr(substring_index(message, ROLE_TEXT, 1), lit(len(ROLE) + 1)))
    parsed = struct(
        role.alias("role"), substring_index(message, ROLE_TEXT, -1).alias("body")
    )
    for role_name, (open_marker, _) in ROLE_MARKERS.items():
        candidate = struct(
            lit(role_name).alias("role"),
            substr(message, lit(len(open_marker) + 1)).alias("body"),
        )
        parsed = when(message.startswith(open_marker), candidate).otherwise(parsed)
    return parsed


def _split_message_turns(message: Column) -> Column:
    texts = split(message["body"], re.escape(SEPARATOR))
    return transform(
        texts,
        lambda text: struct(
            message["role"].alias("role"), unescape(text).alias("text")
        ),
    )
