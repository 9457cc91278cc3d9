"""Round-trip tests for chat formatting. All conversations are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitscope.llm.chat import (
    ChatTemplate,
    format_conversations,
    overlap_mask,
    parse_formatted_conversations,
)
from hitscope.operators.materialize import create_local_df
from tests.llm.corpora import text_of, with_clashing_columns

TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [
    *TEMPLATE.markers,
    *TEMPLATE.reserved,
    "\\",
    "<",
    "[",
    "/s>",
    "|turn|>",
    "INST]",
    "<\\/s>",
    "a",
    " ",
    "🎶",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


def make_turns_df(spark, rows):
    return with_clashing_columns(
        create_local_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    ).repartition(3)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), max_size=4))
def test_turns_round_trip_without_marker_injection(turns):
    text, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(text) == turns
    assert [TEMPLATE.unescape(text[start:end]) for start, end in spans] == [
        content for _, content in turns
    ]
    assert [text.count(marker) for marker in TEMPLATE.markers + TEMPLATE.reserved] == [
        len(turns)
    ] * 3 + [0] * 4


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(0, 40)).map(sorted), st.lists(st.integers(0, 40)).map(sorted)
)
def test_overlap_mask_matches_linear_scan(token_bounds, span_bounds):
    tokens = list(zip(token_bounds, token_bounds[1:]))
    spans = list(zip(span_bounds[::2], span_bounds[1::2]))
    expected = [
        any(max(token[0], span[0]) < min(token[1], span[1]) for span in spans)
        for token in tokens
    ]
    assert overlap_mask(np.reshape(tokens, (-1, 2)), spans).tolist() == expected


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="<<SYS>>")


def test_loss_mask_covers_assistant_text_and_end_marker(spark, tokenizer):
    rows = [
        (1, 0, "user", "Hi </s>"),
        (1, 1, "assistant", " héllo 🎶\n\n"),
        (1, 2, "user", "bye"),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert row.text == (
        "<|turn|>user<|text|>Hi <\\/s></s><|turn|>assistant<|text|> héllo 🎶\n\n</s><|turn|>user<|text|>bye</s>"
    )
    loss_token_ids = [
        token_id
        for token_id, in_loss in zip(row.token_ids, row.loss_mask, strict=True)
        if in_loss
    ]
    assert loss_token_ids == [*tokenizer.encode(rows[1][3]).ids, row.token_ids[-1]]
    assert row.token_ids.count(row.token_ids[-1]) == 3


def test_edge_case_turns_round_trip_in_order(spark):
    long_text = text_of(1, 30_000)
    rows = [
        (1, 0, None, "no role"),
        (1, 1, "assistant", None),
        (1, 2, "assistant", "<"),
        (1, 3, "assistant", "\\/s><|endoftext|>"),
        (1, 3, "assistant", "\\/s><|endoftext|>"),
        (1, 3, "user", "a tie"),
        (1, None, "assistant", long_text),
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, [(None, 0, "user", "lost"), *rows[::-1]]),
        loss_on_turn_end=False,
    )
    (row,) = parse_formatted_conversations(formatted_df).collect()
    assert row.turns == [(role or "", text or "") for _, _, role, text in rows]
    assert row.loss_text == "<" + 2 * "\\/s><|endoftext|>" + long_text


def test_splitting_long_conversation_preserves_content(spark):
    rows = [
        (
            min(turn % 9, 1),
            turn * 1000,
            ("user", "assistant")[turn % 2],
            text_of(turn, 3),
        )
        for turn in range(90)
    ]
    unsplit_rows, split_rows = (
        sorted(
            format_conversations(
                make_turns_df(spark, rows), max_turns=max_turns
            ).collect()
        )
        for max_turns in (90, 25)
    )
    assert [row[:3] for row in split_rows] == [
        (0, 0, 1),
        *((1, part, 4) for part in range(4)),
    ]
    for column in ("text", "token_ids", "loss_mask"):
        assert [value for row in split_rows for value in row[column]] == [
            value for row in unsplit_rows for value in row[column]
        ]


def test_empty_input_returns_no_rows(spark):
    assert (
        parse_formatted_conversations(
            format_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )
