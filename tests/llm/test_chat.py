"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickledger.llm.chat import (
    TokenBudget,
    format_conversations,
    plan_windows,
    compute_conversation_digests,
)
from clickledger.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    get_role_markers,
    parse_turns,
    unescape,
)
from clickledger.session import materialize
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_prose,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/s\n", "INST]"])
).map("".join)


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_hash, assistant_hash = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash


def audit(windows):
    return compute_conversation_digests(windows).drop("formatted_chars", "n_windows")


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    assert (
        parse_turns(
            "".join(escape(text).join(get_role_markers(role)) for role, text in turns)
        )
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_windows_are_filled_greedily_up_to_token_budget():
    budget = TokenBudget(tokens=21, history_turns=2, history_tokens=6)
    assert list(plan_windows([4, 5, 5, 3, 3, 6, 14, 30, 2], 0, 0, budget)) == [
        ([], range(5)),
        ([0, 3, 4], range(5, 6)),
        ([0], range(6, 7)),
        ([0], range(7, 8)),
        ([0], range(8, 9)),
    ]


@pytest.mark.parametrize("section_bits", [3, 10])
def test_splits_long_conversation_into_windows(spark, vocabulary, section_bits):
    turns = [("system", "Be brief.")]
    turns += [
        (("assistant", "user")[n % 2], f"{generate_prose(n, 1 + n % 9)} </s>")
        for n in range(1, 90)
    ]
    turns_df = make_df(
        spark, reversed([(1, n, *turn) for n, turn in enumerate(turns)]), TURN_SCHEMA
    )
    formatted = format_conversations(
        turns_df, vocabulary, TokenBudget(160, 2, 80), section_bits
    )

    turn_offset = 0
    for window in formatted.orderBy("section", "part").collect():
        window_turns = parse_turns(window.text)
        history, new_turns = (
            window_turns[: window.repeated_turns],
            window_turns[window.repeated_turns :],
        )
        assert history == (
            [turns[0], *turns[turn_offset - 2 : turn_offset]] if turn_offset else []
        )
        assert (
            new_turns and new_turns == turns[turn_offset : turn_offset + len(new_turns)]
        )
        loss_texts = [
            unescape(window.text[start:end]) for start, end in window.loss_spans
        ]
        assert loss_texts == [text for role, text in new_turns if role == "assistant"]
        text_tokens = len(
            vocabulary.encode(
                pa.array([escape(text) for _, text in window_turns])
            ).values
        )
        assert window.n_tokens == 1 + 2 * len(window_turns) + text_tokens <= 160
        turn_offset += len(new_turns)
    assert turn_offset == len(turns)
    assert_rows(audit(formatted), [expected_digests(1, turns)])


def test_edge_case_conversations(spark, vocabulary):
    conversations = {
        1: [(n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (-5, None, "a"),
            (0, "system", "late"),
            (0, "tool[TEXT]", "tie"),
            (None, "user", ""),
        ],
        3: [(7, "assistant", "again")] * 5000,
        None: [
            (0, "system", "a"),
            (1023, "system", "b"),
            (2**63 - 1, "assistant", "c"),
        ],
    }
    turns_df = make_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ],
        TURN_SCHEMA,
    )
    formatted = format_conversations(
        with_conflicting_columns(turns_df), vocabulary, TokenBudget()
    )
    expected = [
        expected_digests(conv_id, [turn[1:] for turn in turns])
        for conv_id, turns in conversations.items()
    ]
    assert_rows(audit(formatted), expected)
    over_budget = [
        parse_turns(row.text) for row in formatted.filter("over_budget").collect()
    ]
    assert over_budget == [[("assistant", text)] for text in EDGE_CASE_TEXTS[-2:]]


def test_whole_and_split_conversations_round_trip_in_any_row_order(spark, vocabulary):
    conversations = {
        1: [(0, "system", "s"), (1, "user", "u"), (7, "assistant", "one window")],
        2: [(40, "assistant", "one window in a late section")],
        3: [
            (0, "user", generate_prose(1, 30)),
            (1, "assistant", generate_prose(2, 30)),
        ],
        4: [(0, "user", "two sections"), (40, "assistant", "with nothing to repeat")],
        5: [(0, "assistant", "two sections"), (40, "system", "late")],
        None: [(0, "assistant", "a"), (8, "assistant", "b")],
    }
    turns_df = make_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ],
        TURN_SCHEMA,
    )
    windows = materialize(
        format_conversations(turns_df, vocabulary, TokenBudget(40), section_bits=3)
    )
    split_rows = [(conv_id, False) for conv_id in (3, 4, 5, None)]
    assert_rows(
        windows.select("conv_id", "is_whole"),
        [(1, True), (2, True), *split_rows, *split_rows],
    )
    expected = [
        expected_digests(conv_id, [turn[1:] for turn in turns])
        for conv_id, turns in conversations.items()
    ]
    assert_rows(audit(windows.orderBy(F.desc("section"), F.desc("part"))), expected)


def test_empty_input_returns_no_windows(spark, vocabulary):
    assert compute_conversation_digests(
        format_conversations(make_df(spark, [], TURN_SCHEMA), vocabulary, TokenBudget())
    ).isEmpty()
