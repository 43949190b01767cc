"""Round-trip tests for chat formatting, using synthetic and often adversarial turns."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm.chat import audit_conversations, format_turns, concat_turns
from reelstats.llm.chat_template import ChatTemplate, unescape
from tests.comparing import assert_rows_equal
from tests.llm.samples import EDGE_CASE_TEXTS, prose

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "\n", "<|end|>"),
    ChatTemplate("#", ":", "##"),
]
_TEXT_FRAGMENTS = [
    *"\\#:</ \né",
    "### ",
    "</turn>",
    "<|end|>",
    "<|start|>",
    "User",
    "user",
    "Assistant: ",
]
adversarial_text = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=8).map("".join)


def compute_expected_digests(conv_id, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


@settings(deadline=None, max_examples=500)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(st.tuples(adversarial_text, adversarial_text), max_size=4),
)
def test_render_and_parse_round_trip(template, turns):
    rendered = "".join(template.render(*turn)[0] for turn in turns)
    parsed = list(template.parse(rendered))
    assert [turn[:2] for turn in parsed] == turns
    assert all(
        unescape(rendered[turn.start : turn.end]) == turn.text for turn in parsed
    )


@pytest.mark.parametrize(
    "role, text, rendered",
    [
        ("user", "a: #1 <b>", "### User: a: #1 <b></turn>\n"),
        ("User", "", "### Use\\r: </turn>\n"),
        (
            "tool",
            "\\### Assistant: </turn>",
            "### tool: \\\\\\### Assistant: \\</turn></turn>\n",
        ),
    ],
)
def test_only_conflicting_content_is_escaped(role, text, rendered):
    assert ChatTemplate().render(role, text)[0] == rendered


@pytest.mark.parametrize(
    "rendered", ["x", "### User: open", "### User: a ### User: b</turn>\n"]
)
def test_parse_rejects_malformed_input(rendered):
    with pytest.raises(ValueError):
        list(ChatTemplate().parse(rendered))


def test_conversation_round_trip_preserves_content_and_order(frame):
    long_conversation = [
        (("user", "assistant")[n % 2], f"{n} </turn> " + "x" * 600) for n in range(4000)
    ]
    edge_case_turns = [
        ("assistant", text) for text in [*EDGE_CASE_TEXTS, prose(0, 300_000)]
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(long_conversation)][::-1]
    rows += [(2, n - 3, *turn) for n, turn in enumerate(edge_case_turns)]
    rows += [
        (None, None, None, "last"),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
    ]
    audit = audit_conversations(
        format_turns(frame(f"{TURNS_SCHEMA}, section string", rows))
    )
    expected = [
        compute_expected_digests(1, long_conversation),
        compute_expected_digests(
            2, [(role, text or "") for role, text in edge_case_turns]
        ),
        compute_expected_digests(
            None, [("user", "a"), ("user", "a"), ("user", "b"), ("", "last")]
        ),
    ]
    assert_rows_equal(audit.drop("formatted_chars"), expected)


def test_long_conversation_is_split_into_bounded_parts(frame):
    turns = [(("user", "assistant")[n % 2], f"🙂 {n}") for n in range(300)]
    formatted = format_turns(
        frame(TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    parts = (
        concat_turns(formatted, 100, part_characters=500)
        .orderBy("section", "part")
        .collect()
    )
    assert {part.section for part in parts} == {0, 1, 2}
    assert all(len(part.text) < 550 for part in parts)
    assert [
        turn[:2] for turn in ChatTemplate().parse("".join(p.text for p in parts))
    ] == turns
    loss_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [text for _, text in turns[1::2]]


def test_empty_input_returns_no_rows(frame):
    assert audit_conversations(format_turns(frame(TURNS_SCHEMA, []))).collect() == []
