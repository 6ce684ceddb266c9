"""Test that conversations round-trip through formatting and parsing. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import table
from wardline.llm.chat import (
    CONTROL_STRINGS,
    TURN_BYTES,
    compute_chat_digests,
    format_chats,
    parse_turns,
)

FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "\\\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "\n",
    "é字",
    "<\\/s>",
    "ok ",
]


def make_turns_df(spark, rows):
    long_type, string_type = pa.int64(), pa.string()
    return table(
        spark,
        rows,
        conv_id=long_type,
        turn=long_type,
        role=string_type,
        text=string_type,
    )


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "né</s>"),
        (1, 1, "user", "a\\b"),
        (1, 0, "system", None),
    ]
    (row,) = format_chats(
        make_turns_df(spark, [*rows, (1, 3, "[ANS]", "42")])
    ).collect()
    assert row.formatted == (
        r"<s>[SYS][/SYS][INST]a\\b[/INST][ANS]né<\/s></s>[ROLE][\ANS][TEXT]42[/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"né<\/s>"]


def test_conversations_round_trip_with_and_without_splitting(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([0, None, rng.randrange(60)]),
            rng.choice([None, *range(-5, 40)]),
            rng.choice(
                ["user", "assistant", "assistant", "system", "[TEXT]tool", None]
            ),
            rng.choice([None, "", *["".join(rng.choices(FRAGMENTS, k=6))] * 8]),
        )
        for _ in range(900)
    ]
    rows += [*rows[:50], (70, 0, "assistant", "long</s>" * 400_000)]
    turns_by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conversation[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    expected = set()
    for conv_id, turns in turns_by_conversation.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.add((conv_id, len(turns), digests[0], len(assistant_text), digests[1]))

    for turns_per_part in (1000, 4):
        actual = collect_sorted_rows(
            compute_chat_digests(make_turns_df(spark, rows), turns_per_part).drop(
                "formatted_chars"
            )
        )
        assert len(actual) == len(expected) and set(actual) == expected


def test_splits_long_conversation_into_bounded_parts(spark):
    parts_df = format_chats(
        make_turns_df(spark, [(1, turn, "assistant", "x") for turn in range(2500)])
    )
    assert [
        (row.part, len(row.loss_spans)) for row in parts_df.orderBy("part").collect()
    ] == [
        (0, 1000),
        (1, 1000),
        (2, 500),
    ]


@pytest.mark.parametrize("conv_id, turn", [(1, 7), (None, None)])
def test_parts_stay_bounded_when_all_turn_numbers_tie(
    spark, large_input_plans, conv_id, turn
):
    texts = ["same"] * 150 + [f"text {index:03}" for index in range(100)]
    rows = [(conv_id, turn, "user", text) for text in reversed(texts)]
    parts = collect_sorted_rows(
        format_chats(make_turns_df(spark, rows), turns_per_part=100),
        "part",
        "formatted",
    )
    parsed_texts = [
        [text for _, text in parse_turns(formatted)] for _, formatted in parts
    ]
    assert parsed_texts == [texts[:100], texts[100:200], texts[200:]]


def test_splits_by_size_and_ignores_turn_number_gaps(spark):
    rows = [(1, turn, "assistant", "x") for turn in (None, -5, 1000, 1_700_000_000)]
    rows += [(2, turn, "assistant", "x" * 4 * TURN_BYTES) for turn in range(3)]
    parts_df = format_chats(make_turns_df(spark, rows), turns_per_part=10)
    sizes_df = parts_df.selectExpr("conv_id", "part", "size(loss_spans)")
    assert collect_sorted_rows(sizes_df) == [(1, 0, 4), (2, 0, 2), (2, 1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(make_turns_df(spark, [])).isEmpty()
