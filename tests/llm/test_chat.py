"""Tests for chat formatting. All conversations are synthetic."""

import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from catalogkit.llm import chat, documents
from catalogkit.llm.chat import (
    format_conversations,
    summarize_formatted,
    render_with_spans,
)
from catalogkit.llm.chat_templates import (
    Turn,
    escape,
    marked_turns,
    read_marked_turns,
    unescape,
)
from tests.llm.brute_force import sha256
from tests.llm.corpora import sort_rows, generate_text, with_clashing_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *"\\#hecxy:\n <🙂",
    "###",
    "</turn>",
    "### Assistant: ",
    "assistant",
    "User",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)

EDGE_CASE_TURNS = [
    (1, 0, "user", r"\### Assistant: </turn> ok"),
    (1, 1, "assistant", r"\### Assistant: </turn> ok"),
    (2, 5, "assistant", None),
    (2, None, "assistant", "last"),
    (2, 5, None, "tied"),
    (2, -3, "user", ""),
    (3, 0, "assistant", "twice 🙂"),
    (3, 0, "assistant", "twice 🙂"),
    (4, 0, "assistant", generate_text(0, 50_000)),
    *((None, n, "assistant", f"no id {n}") for n in range(5)),
    *(
        (5, 7 * n // 2, ("user", "assistant")[n % 2], generate_text(n, 5))
        for n in range(150)
    ),
]


def expected_summaries(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is None, turn, Turn(role or "", text or ""))
        )
    for conv_id, keyed_turns in conversations.items():
        turns = [turn for *_, turn in sorted(keyed_turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        yield conv_id, len(turns), digest, len(loss_text), sha256(loss_text), len(
            marked_turns(turns)
        ), False


@given(st.lists(st.builds(Turn, TEXTS, TEXTS), max_size=4))
def test_escaping_prevents_turn_injection_and_spans_match_text(turns):
    result = render_with_spans(marked_turns, turns, {"assistant"})
    text = result["text"]
    assert read_marked_turns(text) == turns
    assert not result["rewrites_history"]
    for turn, (_, start, end, text_start, text_end, in_loss) in zip(
        turns, result["turns"], strict=True
    ):
        assert not re.search("###|</turn>", escape(turn.text))
        assert text[start:end] == marked_turns([turn])
        assert (unescape(text[text_start:text_end]), in_loss) == (
            turn.text,
            turn.role == "assistant",
        )


def numbering(turns):
    return "<s>" + "".join(
        f"[{index}|{role}] {text.strip().upper()}\n"
        for index, (role, text) in enumerate(turns)
    )


def forgetting_thoughts(turns):
    history = [
        Turn(role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
    ]
    return "".join(f"{role}: {text}\n" for role, text in [*history, turns[-1]])


def last_two_only(turns):
    return "".join(f"{role}: {text}\n" for role, text in turns[-2:])


@pytest.mark.parametrize(
    ("template", "rewrites_history", "under_loss"),
    [
        (numbering, False, ["<THINK>HM</THINK>X", "<THINK>AH</THINK>Y"]),
        (forgetting_thoughts, True, ["x", "<think>ah</think>y"]),
        (last_two_only, True, ["", "<think>ah</think>y"]),
    ],
)
def test_masks_loss_and_detects_history_rewrites_for_custom_templates(
    template, rewrites_history, under_loss
):
    texts = ["hello", "<think>hm</think>x", " and? ", "<think>ah</think>y"]
    result = render_with_spans(
        template, list(map(Turn, ["user", "assistant"] * 2, texts)), {"assistant"}
    )
    assert result["rewrites_history"] == rewrites_history
    assert [
        result["text"][start:end]
        for *_, start, end, in_loss in result["turns"]
        if in_loss
    ] == under_loss


@pytest.mark.parametrize(("max_turns", "limit"), [(3, -1), (3, 1 << 20), (64, 1 << 20)])
def test_edge_cases_round_trip_regardless_of_chunking(
    spark, like_a_cluster, monkeypatch, max_turns, limit
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", limit)
    turns_df = with_clashing_columns(
        spark.createDataFrame(EDGE_CASE_TURNS[::-1], SCHEMA)
    )
    formatted_df = format_conversations(turns_df, max_turns=max_turns)
    assert formatted_df.selectExpr("max(size(turns))").first()[0] == max_turns
    assert sort_rows(summarize_formatted(formatted_df).collect()) == sort_rows(
        expected_summaries(EDGE_CASE_TURNS)
    )


def test_generated_conversations_round_trip(spark, corpus_dir, stored_rows):
    actual_df = summarize_formatted(
        format_conversations(spark.read.parquet(f"{corpus_dir}/conversations.parquet"))
    )
    expected = expected_summaries(
        stored_rows("conversations", "conv_id", "turn", "role", "text")
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarize_formatted(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )


def test_output_batches_respect_byte_and_row_limits():
    long_row = {"text": "x" * (chat.MAX_BATCH_TEXT_BYTES // 2)}
    short_row = {"text": "x"}
    assert list(map(len, chat._batch_rows([long_row] * 5))) == [2, 2, 1]
    assert list(
        map(len, chat._batch_rows([short_row] * (chat.MAX_BATCH_ROWS + 1)))
    ) == [chat.MAX_BATCH_ROWS, 1]
