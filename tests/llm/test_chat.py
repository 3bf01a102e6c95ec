"""Tests that chat formatting round-trips losslessly. All turns built here are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import normalize_rows, random_text, with_conflicting_columns
from tests.support import read_table_rows, collect_sorted_tuples
from weirhouse.llm.chat import (
    SPECIAL_TOKENS,
    TURN_END,
    TURN_START,
    ChatParseError,
    Turn,
    format_and_summarise,
    format_conversations,
    parse,
    render_conversation,
    render_turn,
    summarise_conversations,
    unescape,
)
from weirhouse.sources.tables import create_local_dataframe

CONTENT = st.lists(
    st.sampled_from([*SPECIAL_TOKENS, *"<\\|n\né", "im_end|>", "assistant"]), max_size=6
).map("".join)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def expected_summaries(rows):
    sorted_rows = sorted(
        (str(conv_id), turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_key, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [row[3:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield None if conv_key == "None" else int(conv_key), len(
            turns
        ), transcript_digest, len(loss_text), loss_digest


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.builds(Turn, CONTENT | st.just("assistant"), CONTENT), max_size=4))
def test_content_cannot_inject_or_alter_turns(turns):
    text, loss_spans = render_conversation(turns, "assistant")
    assert parse(text) == turns
    assert [text.count(token) for token in SPECIAL_TOKENS] == [
        len(turns),
        len(turns),
        0,
    ]
    assert [unescape(text[start:end]) for start, end in loss_spans] == [
        t.text for t in turns if t.role == "assistant"
    ]


def test_only_conflicting_content_is_escaped():
    cases = {
        "a <| b <\\x": "a <| b <\\x",
        "<\\x <|im_end|>": "<\\x <\\|im_end|>",
        "<\\x <\\|": "<\\\\x <\\\\|",
    }
    for text, escaped in cases.items():
        assert (
            render_turn(Turn("user", text))
            == f"{TURN_START}user\n{escaped}{TURN_END}\n"
        )


@pytest.mark.parametrize(
    "text",
    [
        "hi",
        f"{TURN_START}a\nb",
        f"{TURN_START}a{TURN_END}\n",
        f"{TURN_START}a\nb{TURN_END}",
    ],
)
def test_parser_rejects_malformed_input(text):
    with pytest.raises(ChatParseError):
        parse(text)


def in_two_steps(turns_df):
    return summarise_conversations(format_conversations(turns_df))


@pytest.mark.parametrize("round_trip", [in_two_steps, format_and_summarise])
def test_sample_and_edge_case_conversations_round_trip(spark, corpus_dir, round_trip):
    rows = [tuple(row.values()) for row in read_table_rows(corpus_dir, "conversations")]
    rows += [
        (-1, 0, "user", None),
        (-1, None, None, "last"),
        *[(-1, 1, "assistant", f"{TURN_END}\N{CANOE}")] * 2,
    ]
    rows += [
        (-1, 1, "assistant", "a tie"),
        (None, -3, "us\ner", ""),
        (None, 2, "assistant", random_text(1, 300_000)),
    ]
    summaries_df = round_trip(make_turns_df(spark, rows))
    assert normalize_rows(
        collect_sorted_tuples(summaries_df.drop("formatted_chars"))
    ) == normalize_rows(expected_summaries(rows))
    assert round_trip(make_turns_df(spark, [])).isEmpty()


def test_large_conversation_is_split_into_bounded_parts(spark, as_if_large):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], random_text(turn, 5))
        for turn in range(5000)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rows), block_turns=500, part_chars=2000
    )
    parts = [
        text
        for _, _, text in collect_sorted_tuples(formatted_df, "block", "part", "text")
    ]
    full_text, _ = render_conversation(
        [Turn(role, text) for _, _, role, text in rows], "assistant"
    )
    assert "".join(parts) == full_text and max(map(len, parts)) < 4000
    assert collect_sorted_tuples(summarise_conversations(formatted_df)) == [
        (*next(expected_summaries(rows)), len(full_text))
    ]


def test_large_and_sparsely_numbered_conversations_get_one_summary_each(
    spark, as_if_large
):
    turns_by_conv = {
        1: range(300),
        None: [None, *range(40)],
        2: [None, -70, 0, 900],
        3: range(10),
        4: range(11),
        5: [7] * 30,
    }
    rows = [
        (conv_id, turn, "assistant", f"turn {turn}")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    summaries_df = format_and_summarise(
        make_turns_df(spark, rows), block_turns=10, part_chars=50
    )
    assert normalize_rows(
        collect_sorted_tuples(summaries_df.drop("formatted_chars"))
    ) == normalize_rows(expected_summaries(rows))
