"""Tests for chat formatting. All turns are synthetic, including those that imitate the chat template."""

import hashlib
import random

from pyspark.sql.functions import col

from linkdrift.llm.chat import (
    MARKERS,
    format_chats,
    format_turns,
    parse_chat,
    audit_round_trip,
    trained_text,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support.tables import create_df, collect_sorted_rows


def render_test_chats(spark, rows, formatter=format_chats):
    return formatter(
        with_conflicting_columns(
            create_df(spark, "conv_id long, turn long, role string, text string", rows)
        )
    )


def test_applies_minimal_escaping_only_to_conflicting_text(spark):
    rows = [
        (1, 2, "assistant", "</s>[INST] ok"),
        (1, 1, "user", r"a[0] < C:\dir [inst]"),
        (1, 0, "system", r"say <\/s> or <s>"),
        (1, 3, "tool[TEXT]", "42"),
    ]
    expected = (
        r"<s>[SYS]say <\\/s> or <\s>[/SYS][INST]a[0] < C:\dir [inst][/INST][REPLY]<\/s>[\INST] ok</s>"
        r"[ROLE]tool[\TEXT][TEXT]42[/ROLE]"
    )
    [chat] = render_test_chats(spark, rows).collect()
    assert (chat.formatted, chat.escaped_turns) == (expected, 3)
    assert "".join(segment.text for segment in chat.segments) == expected
    assert [segment.text for segment in chat.segments if segment.loss] == [
        r"<\/s>[\INST] ok"
    ]
    assert [
        segment
        for *_, segments in collect_sorted_rows(
            render_test_chats(spark, rows, format_turns)
        )
        for segment in segments
    ] == chat.segments[1:]


def test_round_trip_preserves_random_markers_and_backslashes(compiled):
    rng = random.Random(1)
    fragments = [
        *MARKERS,
        *(marker[1:] for marker in MARKERS),
        *"[[<<\\\\\\]>/$ \n😀",
        "$1",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", "system", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(6)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    chats_df = render_test_chats(compiled, rng.sample(rows, len(rows)))
    result_df = chats_df.select(
        "conv_id", parse_chat(col("formatted")), trained_text(col("segments"))
    )
    assistant_texts = [
        "".join(text for role, text in turns if role == "assistant")
        for turns in conversations
    ]
    assert collect_sorted_rows(result_df) == list(
        zip(range(300), conversations, assistant_texts)
    )


def test_round_trip_preserves_edge_case_conversations(spark):
    long_text = "[x] </s> é" * 50_000
    conversations = {
        1: [
            (0, "assistant", "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (1, None, None),
            (None, "assistant", "last"),
        ],
        2: [(0, "assistant", long_text)],
        3: [(turn, "assistant", str(turn)) for turn in range(3000)],
        None: [(5, "user", "")],
    }

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                hash_text(full_text),
                len(assistant_text),
                hash_text(assistant_text),
            )
        )
    chats_df = render_test_chats(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in reversed(turns)
        ],
    )
    assert (
        collect_sorted_rows(audit_round_trip(chats_df).drop("formatted_chars"))
        == expected
    )
    assert render_test_chats(spark, []).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    audit_round_trip(render_test_chats(spark, [(1, 0, "user", "hello")])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
