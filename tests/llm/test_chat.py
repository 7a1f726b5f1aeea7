"""Tests for chat formatting and windowing. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, read_sample_rows, words
from tests.support import assert_rows_equal, make_df, sample_dir, tuples
from tillbook.llm import jobs
from tillbook.llm.chat import WindowBudget, choose_windows, format_chats
from tillbook.sources.tables import read_table


def _make_turns_df(spark, rows):
    df = make_df(spark, rows, "conv_id long, turn long, role string, text string")
    return df.withColumns(
        dict.fromkeys(["place", "block", "ordinal", "tokens"], F.lit("x"))
    )


def expected_digests(rows):
    """Yield the counts and digests expected from parsing each formatted conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is None, turn or 0, role is None, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]


@given(st.lists(st.integers(0, 30), min_size=1), st.booleans())
def test_windows_cover_each_turn_once_and_fill_token_budget(
    token_counts, pin_first_turn
):
    windows = choose_windows(token_counts, pin_first_turn, 0, WindowBudget(40, 2, 15))
    assert [n for _, start, stop in windows for n in range(start, stop)] == [
        *range(len(token_counts))
    ]
    for history_start, start, stop in windows:
        used_tokens = sum(token_counts[history_start:stop]) + (
            token_counts[0] if pin_first_turn and start else 0
        )
        assert (
            start - history_start <= 2 and sum(token_counts[history_start:start]) <= 15
        )
        assert used_tokens <= 40 or (
            stop == start + 1 and not sum(token_counts[history_start:start])
        )
        assert stop == len(token_counts) or used_tokens + token_counts[stop] > 40


@pytest.mark.parametrize("block_turns", [3, 512])
def test_later_window_repeats_system_turn_and_masks_history(spark, block_turns):
    messages = [
        ("system", "s"),
        ("user", "q1"),
        ("assistant", "é1"),
        ("user", "q2"),
        ("assistant", "a2"),
    ]
    turns_df = _make_turns_df(
        spark, [(1, 10 * n, *turn) for n, turn in enumerate(messages)]
    )
    first, second = sorted(
        tuples(format_chats(turns_df, WindowBudget(12, 1, 9), block_turns=block_turns))
    )
    lines = [f"### {role.title()}: {text}</turn>\n" for role, text in messages]
    split_index = min(4, block_turns)
    assert first[1:6] == (
        0,
        0,
        split_index,
        3 * split_index,
        "".join(lines[:split_index]),
    )
    assert second[1:6] == (
        split_index,
        2,
        5 - split_index,
        21 - 3 * split_index,
        "".join([lines[0], *lines[split_index - 1 :]]),
    )
    unmasked_texts = [
        [w[5][span["start"] : span["stop"]] for span in w[6]] for w in (first, second)
    ]
    assert unmasked_texts == [["é1"], ["a2"]]


@pytest.mark.usefixtures("large_data_routes")
def test_edge_case_rows_and_long_conversation_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "### User: ",
        "</turn>",
        "\n",
        "<",
        "/turn>",
        " é😀 ",
        "$1",
        "\r",
        ": ",
    ]
    roles = [
        "system",
        "user",
        "assistant",
        "assistant",
        "Assistant",
        'a: "b"\n',
        "",
        "Unknown",
        None,
    ]
    rows = [
        (
            n % 40 if n < 400 else 77,
            n,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(2_000)
    ]
    rows += [
        (77, -1, "system", "be brief"),
        (None, 1, "assistant", None),
        (None, None, "user", "last"),
    ]
    rows += [
        (50, 0, "user", "b"),
        (50, 0, "user", "a"),
        *[(50, 1, "assistant", random_text(0, 50_000))] * 2,
    ]
    actual = jobs.compute_conversation_digests(_make_turns_df(spark, rows))
    assert_rows_equal(
        actual.drop("formatted_chars", "n_windows"), expected_digests(rows)
    )


def test_empty_input_produces_no_windows(spark):
    assert jobs.compute_conversation_digests(_make_turns_df(spark, [])).isEmpty()


def test_sample_round_trips_with_windows_within_token_budget(spark):
    actual = jobs.compute_conversation_digests(
        read_table(spark, sample_dir("sf0.001"), "conversations")
    )
    rows = read_sample_rows("conversations", "conv_id", "turn", "role", "text")
    assert_rows_equal(
        actual.drop("formatted_chars", "n_windows"), expected_digests(rows)
    )
    windows = tuples(
        jobs.chat_windows(spark, sample_dir("sf0.001")).select("text", "n_tokens")
    )
    assert all(len(words(text)) == n_tokens <= 512 for text, n_tokens in windows)
