"""Tests for formatting and parsing conversations. All turns are synthetic."""

import hashlib
import re
from collections import defaultdict
from random import Random

from pyspark.sql.functions import col, size

from chartlake.llm.chat import (
    CONTROL_TOKENS,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from chartlake.llm.jobs import chat_digests
from chartlake.llm.tables import SCHEMAS, read_table
from chartlake.runtime import create_small_table
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_physical_plan


def turns(spark, rows):
    return create_small_table(spark, rows, SCHEMAS["conversations"]).repartition(3)


def reference_digests(rows: list[tuple]) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append(
            (conv_id, len(messages), transcript_hash, len(loss_text), loss_hash)
        )
    return digests


def test_template_merges_same_role_turns_escapes_control_tokens_and_sets_loss_spans(
    spark,
):
    messages = [
        ("system", "Be <b>rief"),
        ("user", "Hi"),
        ("user", "[INST]"),
        ("assistant", "🎻</s>"),
    ]
    messages += [("assistant", r"[\SEP]"), ("tool", None)]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    [example] = format_chats(turns(spark, rows[::-1])).collect()
    assert example.formatted == (
        r"<s>[SYS]Be <b>rief[/SYS][INST]Hi[SEP][\INST][/INST][ANSWER]🎻<\/s>[SEP][\\SEP]</s>[ROLE]tool[TEXT][/TEXT]"
    )
    span_texts = [
        example.formatted[start : start + length]
        for start, length in example.loss_spans
    ]
    assert span_texts == [r"🎻<\/s>", r"[\\SEP]"]


def test_adversarial_null_tied_and_duplicate_turns_round_trip(spark):
    rng = Random(1)
    fragments = [
        *CONTROL_TOKENS,
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "SEP]",
        "$1",
        "\n",
        "a",
        "\ufeff",
        "\ufffe",
    ]

    def generate_text() -> str | None:
        return (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.2
            else "".join(rng.choices(fragments, k=rng.randint(0, 6)))
        )

    def generate_role() -> str | None:
        return rng.choice(
            ["user", "assistant", "assistant", "system", None, generate_text()]
        )

    rows = [
        (
            rng.choice([None, *range(200)]),
            rng.choice([None, *range(6)]),
            generate_role(),
            generate_text(),
        )
        for _ in range(1500)
    ]
    rows += [*rows[:100], (500, 0, "assistant", generate_prose(1, 300_000))]
    df = with_conflicting_columns(
        turns(spark, rows), "part turns segments formatted several"
    )
    assert_same_rows(chat_digests(df).drop("formatted_chars"), reference_digests(rows))


def test_long_conversation_is_split_into_parts(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(-5, 3000)
    ]
    part_sizes = format_chats(turns(spark, rows)).select(
        "part", size(parse_turns(col("formatted")))
    )
    assert_same_rows(part_sizes, [(-1, 5), (0, 1024), (1, 1024), (2, 952)])
    assert_same_rows(
        chat_digests(turns(spark, rows)).drop("formatted_chars"),
        reference_digests(rows),
    )


def test_loss_spans_of_full_part_cover_exactly_the_assistant_turns(spark):
    rng = Random(2)
    rows = [
        (
            1,
            turn,
            rng.choice(["user", "assistant"]),
            f"\ufeff🎻{generate_prose(turn, turn % 50)}",
        )
        for turn in range(1024)
    ]
    examples = format_chats(turns(spark, rows))
    [example] = examples.withColumn(
        "trained", extract_loss_text(col("formatted"), col("loss_spans"))
    ).collect()
    assistant_texts = [text for *_, role, text in rows if role == "assistant"]
    assert [
        example.formatted[start : start + length]
        for start, length in example.loss_spans
    ] == assistant_texts
    assert example.trained == "".join(assistant_texts)


def test_sample_conversations_use_no_python_udfs_and_one_shuffle(
    spark, sample_dir, executed_plans
):
    df = read_table(spark, sample_dir, "conversations")
    assert_same_rows(
        chat_digests(df).drop("formatted_chars"), reference_digests(collect_rows(df))
    )
    assert not any(re.search("Python|Arrow|Pandas", plan) for plan in executed_plans)
    assert get_physical_plan(format_chats(df)).count("Exchange") == 1
    assert chat_digests(df.limit(0)).isEmpty()
