"""Tests for conversation prefix deduplication and chat template rendering. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from biograft.llm import queries
from biograft.llm.chat import (
    ChatTemplate,
    format_conversations,
    deduplicate_conversations,
)
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.samples import make_df, add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def assert_rendered(result_df, rows):
    texts = defaultdict(str)
    training_targets = defaultdict(list)
    expected = brute_force.deduplicate_chat_prefixes(rows)
    for row in sorted(result_df.collect()):
        texts[row.conv_id] += row.text
        training_targets[row.conv_id] += [
            row.text[start:stop] for start, stop in row.trained
        ]
    assert texts.keys() == expected.keys()
    for conv_id, turns in expected.items():
        assert texts[conv_id] == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        assert training_targets[conv_id] == [
            f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
        ]


def test_random_multipart_conversations_match_brute_force(spark, join_strategy):
    rng, rows = random.Random(4), []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(12), rng.randint(1, 6)))
        rows += [
            (conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["é😀", "b"]))
            for turn in turn_numbers
        ]
    assert_rendered(
        format_conversations(make_df(spark, TURNS_SCHEMA, rows), turns_per_part=3), rows
    )


def test_removes_prefixes_and_duplicates_but_keeps_branches(spark):
    conversations = {
        1: "a",
        2: "ab",
        3: "abc",
        4: "abc",
        5: "abd",
        6: "ba",
        7: "b",
        8: "bc",
        9: "aa",
        10: "aaaa",
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    expected = [(3, 3, 2), (5, 3, 1), (6, 2, 1), (8, 2, 1), (10, 4, 1)]
    assert_rows(deduplicate_conversations(make_df(spark, TURNS_SCHEMA, rows)), expected)


def test_part_size_is_bounded_with_duplicate_turn_numbers(spark):
    turns = [
        (turn_number, "user", f"line {line}")
        for turn_number in (None, -3, 7)
        for line in range(200)
    ]
    rows = [(conv_id, *turn) for conv_id in (1, 2) for turn in turns] + [
        (2, 8, "assistant", "at last")
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows)
    [unsplit], parts = (
        format_conversations(turns_df).collect(),
        format_conversations(turns_df, turns_per_part=20).collect(),
    )
    parts.sort()
    assert {(part.conv_id, part.n_turns) for part in parts} == {(2, 601)}
    assert [part.part for part in parts] == list(range(len(parts)))
    assert max(part.text.count("<|im_start|>") for part in parts) <= 40
    assert "".join(part.text for part in parts) == unsplit.text


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    rows = [
        (None, 0, "user", "lost"),
        (1, 5, None, None),
        (1, None, "user", "first"),
        (2, 0, "bot", long_text),
    ]
    rows += [(3, 0, "bot", "twice")] * 2 + [(4, 0, "user", "forged>>\n<<bot: yes")]
    rows += [
        (conv_id, 0, "user", text)
        for conv_id, tied_texts in ((5, "pq"), (6, "qp"))
        for text in tied_texts
    ]
    turns_df = add_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows),
        "part",
        "stretch",
        "range",
        "pieces",
        "n_turns",
    )
    result = {
        row.conv_id: row
        for row in format_conversations(
            turns_df, ChatTemplate("<<", ": ", ">>", "bot")
        ).collect()
    }
    assert result.keys() == {1, 2, 3, 4, 5}
    assert result[1].text == "<<user: first>><<unknown: >>"
    assert result[2].trained == [(7, 9 + len(long_text))]
    assert result[3].text == "<<bot: twice>>"
    assert result[4].text == "<<user: forged> >\n< <bot: yes>>"
    assert (result[5].n_turns, result[5].n_copies) == (2, 2)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_df(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("tables", ["sf0.01"], indirect=True)
def test_sample_conversations_match_brute_force(spark, tables):
    rows = [tuple(row.values()) for row in tables.rows("conversations")]
    assert_rendered(queries.formatted_chats(spark, tables.folder), rows)
