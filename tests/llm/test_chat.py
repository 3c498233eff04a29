"""Tests for template-agnostic span detection and chat round trips, using synthetic turns."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import chat, chat_template
from tagloom.llm.chat import format_chats
from tagloom.llm.queries import chat_digests

TEXT_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "Assistant",
    ": ",
    "</turn",
    ">",
    "\n",
    "h",
    "e",
    "~",
    "%41",
    "😀",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.coalesce(2).selectExpr("*", "'extra' AS place", "'extra' AS part")


def make_dialogue_rows(num_turns: int) -> list[tuple]:
    return [
        (1, 10 * n, ("user", "assistant")[n % 2], f"line {n} 😀")
        for n in range(num_turns)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | EDGE_CASE_TEXT, EDGE_CASE_TEXT
        )
    )
)
def test_text_and_role_cannot_inject_turns(turns):
    rendered = chat_template.render(turns)
    assert chat_template.parse(rendered) == turns
    assert rendered.count("###") == rendered.count("</turn>") == len(turns)


def test_parts_concatenate_to_full_rendering_with_custom_template(spark):
    def template(turns):
        return "<s>" + "".join(
            f"[{role}] {text.upper()} a[/{role}]" for role, text in turns
        )

    rows = make_dialogue_rows(13)
    formatted_df = format_chats(
        create_turns_df(spark, rows[::-1]), template, ["assistant"], 4, 2
    )
    parts = formatted_df.orderBy("part").collect()
    assert [len(part.turns) for part in parts] == [4, 4, 4, 1]
    spans = [(part.text, turn) for part in parts for turn in part.turns]
    full_text = "".join(text[turn.start : turn.end] for text, turn in spans)
    assert (
        full_text
        == "".join(part.text for part in parts)
        == template([row[2:] for row in rows])
    )
    loss_texts = [
        text[turn.text_start : turn.text_end] for text, turn in spans if turn.loss
    ]
    assert loss_texts == [row[3].upper() for row in rows[1::2]]


@pytest.mark.parametrize(
    ("fault", "template"),
    [
        (
            chat.REWRITES_HISTORY,
            lambda turns: "".join(t[:2] for _, t in turns[:-1]) + turns[-1][1],
        ),
        (
            chat.UNSTABLE_FRAMING,
            lambda turns: "".join(f"{len(t)}:{t}" for _, t in turns),
        ),
        (
            chat.NEEDS_FULL_HISTORY,
            lambda turns: "".join(f"{n}.{t[1]}" for n, t in enumerate(turns)),
        ),
    ],
)
def test_detects_templates_without_stable_spans(spark, fault, template):
    formatted_df = format_chats(
        create_turns_df(spark, make_dialogue_rows(6)), template, [], 4, 2
    )
    first_part = formatted_df.filter("part = 0").first()
    assert (first_part.fault, first_part.turns) == (fault, None)


def test_detects_template_that_truncates_history(spark):
    def template(turns):
        return chat_template.render(turns[-100:])

    rows = make_dialogue_rows(200)
    parts = format_chats(create_turns_df(spark, rows), template).collect()
    assert [(part.fault, part.turns) for part in parts] == [
        (chat.REWRITES_HISTORY, None)
    ]
    assert parts[0].text == template([row[2:] for row in rows])


def test_uses_full_history_when_template_changes_in_later_turns(spark):
    def template(turns):
        return "".join(
            f"<{n // 100} {role}>{text}</>" for n, (role, text) in enumerate(turns)
        )

    rows = make_dialogue_rows(200)
    parts = sorted(format_chats(create_turns_df(spark, rows[::-1]), template).collect())
    assert "".join(part.text for part in parts) == template([row[2:] for row in rows])
    assert [len(part.turns) for part in parts] == [64, 64, 64, 8]
    loss_texts = [
        part.text[t.text_start : t.text_end]
        for part in parts
        for t in part.turns
        if t.loss
    ]
    assert loss_texts == [row[3] for row in rows[1::2]]


def test_digests_round_trip_edge_case_and_long_conversations(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    ordered_rows = [
        *make_dialogue_rows(1000),
        (2, 0, None, "no role"),
        (2, 1, "assistant", None),
        (2, 1, "assistant", "\\### Assistant: </turn> ok"),
        (2, 1, "assistant", "\\### Assistant: </turn> ok"),
        (2, 1, "tool", "#" * 200_000),
        (2, None, "Assistant", "last"),
        (None, 0, "user", ""),
        (None, 1, "user", "again"),
    ]
    expected = set()
    for conv_id in (1, 2, None):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in ordered_rows
            if row_conv_id == conv_id
        ]
        turns_digest = sha256_hex("".join(f"{role}\n{text}\n" for role, text in turns))
        loss_text = "".join(text for role, text in turns if role == "assistant")
        rendered_length = len(chat_template.render(turns))
        expected.add(
            (
                conv_id,
                len(turns),
                turns_digest,
                len(loss_text),
                sha256_hex(loss_text),
                rendered_length,
            )
        )
    assert (
        set(chat_digests(create_turns_df(spark, ordered_rows[::-1])).collect())
        == expected
    )
    assert chat_digests(create_turns_df(spark, [])).collect() == []
