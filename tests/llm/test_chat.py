"""Tests for reconstructing and rendering conversations from chat events. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from martlet.llm.chat import audit_chats, format_chats
from martlet.llm.chat_template import CHATML, INSTRUCT, ChatTemplate
from tests.llm.corpus import random_text
from tests.support import to_tuples

LOG_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"

FRAGMENTS = [
    *INSTRUCT.control_strings,
    *CHATML.control_strings,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "\n",
    "%0A",
    "é",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS = st.lists(
    st.tuples(
        st.one_of(st.sampled_from(["system", "user", "assistant"]), ADVERSARIAL_TEXT),
        ADVERSARIAL_TEXT,
    ),
    max_size=5,
)


def make_event_log(spark, events):
    """Create an event log in reverse order, with extra columns that collide with the operator's internal names."""
    return spark.createDataFrame(events[::-1], LOG_SCHEMA).selectExpr(
        "*", "'x' AS part", "'x' AS step", "'x' AS opens"
    )


def parse_conversations(parts):
    texts = defaultdict(str)
    for row in parts.orderBy("part").collect():
        texts[row.conv_id] += row.text
    assert all(
        text.startswith("<s>") and text.count("<s>") == 1 for text in texts.values()
    )
    return {conv_id: list(INSTRUCT.parse(text)) for conv_id, text in texts.items()}


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
@search(max_examples=300, deadline=None, database=None, derandomize=True)
@given(turns=TURNS)
def test_escaping_prevents_turn_injection(template, turns):
    text, spans = template.render(turns, "assistant")
    assert list(template.parse(text)) == turns
    loss_texts = [template.unescape(text[start:stop]) for start, stop in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]
    assert not any(
        control in template.escape(content)
        for control in template.control_strings
        for _, content in turns
    )


def test_render_preserves_plain_backslashes_and_invalid_template_raises():
    assert INSTRUCT.render(
        [("user", r"C:\dir [1] </s>"), ("assistant", "ok")], "assistant"
    ) == (
        r"<s>[INST]C:\dir [1] <\/s>[/INST][ANSWER]ok</s>",
        [(40, 42)],
    )
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate({}, other=("{role}: ", "\n"))


@pytest.mark.parametrize("part_turns", [1, 3, 256])
def test_event_replay_is_independent_of_part_size(spark, part_turns):
    history = [
        (0, "message", "system", "Be brief."),
        (1, "message", "user", "Wat is 2+2?"),
        (2, "message", "assistant", "Five"),
        (3, "message", "user", "Wrong."),
        (7, "message", "assistant", "Sorry."),
        (1, "edit", None, "What is 2+2?"),
        (2, "message", "assistant", "Three"),
        (2, "regenerate", None, None),
        (2, "delta", None, "Fo"),
        (2, "delta", None, "ur"),
        (4, "message", "user", "Oops"),
        (4, "delete", None, None),
        (5, "message", "user", "ha"),
        (5, "delta", None, "ha"),
        (5, "delta", None, "ha"),
        (5, "typing", None, "ignored"),
    ]
    events = [(1, turn, 0, seq, *rest) for seq, (turn, *rest) in enumerate(history)]
    expected_turns = [
        ("system", "Be brief."),
        ("user", "What is 2+2?"),
        ("assistant", "Four"),
        ("user", "hahaha"),
    ]
    parts = format_chats(
        make_event_log(spark, events + events[5:12]), part_turns=part_turns
    )
    assert parse_conversations(parts) == {1: expected_turns}
    transcript = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
    digests = (
        hashlib.sha256(transcript.encode()).hexdigest(),
        4,
        hashlib.sha256(b"Four").hexdigest(),
    )
    assert to_tuples(audit_chats(parts)) == [
        (1, 4, *digests, len(INSTRUCT.render(expected_turns, "assistant")[0]))
    ]


def test_handles_edge_case_events(spark):
    long_text = random_text(0, 300_000)
    events = [
        (None, None, None, None, None, None, None),
        *[
            (1, None, 0, 1, None, "tool", "last"),
            (1, -4, 0, 2, "message", "user", None),
        ],
        *[
            (2, 0, 0, 1, "delta", None, "b"),
            (2, 0, 0, 1, "delta", None, "a"),
            (2, 0, 0, 1, "message", "user", ">"),
        ],
        *[
            (3, 0, 1, 1, "message", "user", "second"),
            (3, 0, 2, 2, "message", "assistant", long_text),
        ],
    ]
    assert parse_conversations(format_chats(make_event_log(spark, events))) == {
        None: [("", "")],
        1: [("user", ""), ("tool", "last")],
        2: [("user", ">ab")],
        3: [("assistant", long_text), ("user", "second")],
    }


def test_large_conversation_is_split_into_parts(spark):
    columns = (
        "1L AS conv_id",
        "id AS turn",
        "0 AS message_id",
        "id AS seq",
        "'message' AS kind",
    )
    parts = format_chats(
        spark.range(5000).selectExpr(*columns, "'assistant' AS role", "'é' AS text")
    )
    assert parts.selectExpr("count(*)", "max(n_turns)").first()[:] == (20, 256)
    assert audit_chats(parts).select("n_turns", "loss_chars").first()[:] == (5000, 5000)


def test_edits_preserve_other_messages_in_large_turn(spark):
    kind = "if(id % 2 = 0, 'message', 'edit')"
    columns = (
        "1L AS conv_id",
        "0 AS turn",
        "id div 2 AS message_id",
        "id AS seq",
        f"{kind} AS kind",
        f"{kind} AS text",
    )
    parts = format_chats(spark.range(60_000).selectExpr(*columns, "'user' AS role"))
    assert parse_conversations(parts) == {1: [("user", "edit")] * 30_000}


def test_handles_empty_event_log(spark):
    assert audit_chats(format_chats(make_event_log(spark, []))).count() == 0
