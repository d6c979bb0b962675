"""Tests that the compiled tokenizer automata match the output of the tokenizers library."""

import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from biograft.llm import bpe, queries
from biograft.llm.merge_automaton import compile_merges, build_token_emitter
from biograft.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from biograft.llm.token_counts import count_tokens
from biograft.llm.tokenizer import load_tokenizer, get_tokenizer_path
from biograft.llm.transducer import Transducer
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.brute_force import library, sha256, token_ids
from tests.llm.samples import (
    make_documents_df,
    generate_prose,
    make_df,
    add_conflicting_columns,
)

SNIPPETS = [
    *"a e S 1 23 ! ... - = ' 's 're 'll 'l 'r the aa </w> <|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
    *" \n\t\0\x1c\x85\xa0\N{LINE SEPARATOR}\N{COMBINING ACUTE ACCENT}\U00010d50éΣİ½漢😀",
    "  ",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "<|endoftext|>",
    "a" * 30_001,
    " " * 700 + "x",
    "-" * 999,
    generate_prose(60_000, 1),
    "é\0漢😀",
]


def generate_mixed_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(SNIPPETS, k=rng.randrange(14))) for _ in range(count)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize(
    "texts",
    [generate_mixed_texts(5000), EDGE_CASE_TEXTS[1:], [""], []],
    ids=["mixed", "odd", "empty", "none"],
)
def test_token_ids_and_counts_match_reference_tokenizer(name, texts):
    tokenizer = load_tokenizer(get_tokenizer_path(name))
    expected = token_ids(name, texts)
    assert tokenizer.encode(texts).to_pylist() == expected
    assert tokenizer.count(texts).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=40, deadline=None, database=None)
@given(texts=st.lists(st.text(), max_size=40))
def test_matches_reference_tokenizer_on_arbitrary_unicode(name, texts):
    assert load_tokenizer(get_tokenizer_path(name)).encode(
        texts
    ).to_pylist() == token_ids(name, texts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_chunking_long_texts_does_not_change_tokens(name, monkeypatch):
    monkeypatch.setattr("biograft.llm.tokenizer._STRETCH_CHARACTERS", 1)
    texts = ["".join(generate_mixed_texts(3000)), "", "a  b"]
    assert load_tokenizer(get_tokenizer_path(name)).encode(
        texts
    ).to_pylist() == token_ids(name, texts)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_applies_random_merges_in_order(seed):
    rng = random.Random(seed)
    lengths = [1, 1]
    merges = []
    for merged in range(2, 30):
        left, right = (rng.randrange(rng.randrange(merged) + 1) for _ in range(2))
        merges.append((left, right, merged))
        lengths.append(lengths[left] + lengths[right])
    automaton = compile_merges(merges, lengths)
    words = [rng.choices([0, 1], k=rng.randrange(1, 40)) for _ in range(60)]
    tokens = np.array(
        [
            automaton.boundary,
            *(token for word in words for token in [*word, automaton.boundary]),
        ],
        np.int32,
    )
    expected = "".join(map(chr, tokens))
    for left, right, merged in merges:
        expected = expected.replace(chr(left) + chr(right), chr(merged))

    automaton.trace(tokens)
    token_lengths = automaton.lengths[tokens]
    is_token_end = (
        build_token_emitter(token_lengths.max()).run(token_lengths[::-1])[::-1] == 1
    )
    assert tokens[is_token_end].tolist() == [
        ord(token) for token in expected if ord(token) != automaton.boundary
    ]


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 5000])
def test_composed_state_maps_match_sequential_run_when_states_never_converge(length):
    rng = np.random.default_rng(length)
    targets = np.stack([rng.permutation(7) for _ in range(3)], axis=1)
    transducer = Transducer(targets, rng.integers(4, size=(7, 3)))
    symbols = rng.integers(3, size=length)
    state, expected = 0, []
    for symbol in symbols:
        expected.append(transducer.outputs[state, symbol])
        state = transducer.targets[state, symbol]
    assert transducer.run(symbols).tolist() == expected
    assert (
        transducer.totals_before(symbols, np.arange(length + 1)).tolist()
        == np.cumsum([0, *expected]).tolist()
    )


def test_rejects_unsupported_tokenizer_config_and_merge_order(tmp_path):
    config = json.loads(library(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="Unsupported"):
        load_tokenizer(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="already in use"):
        compile_merges([(2, 0, 3), (0, 1, 2)], [1, 1, 2, 3])


def test_round_trip_and_token_counts_on_edge_case_rows(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "same id"),
        (3, "same id"),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, rows),
        "ids",
        "decoded",
        "N_TOKENS",
        "n_bytes",
        "over_limit",
        "a.b",
    )
    result_df = count_tokens(
        bpe.decode(bpe.encode(documents_df, path), path), path, limit=1
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "ids",
        "decoded",
        "n_bytes",
        "n_tokens",
        "over_limit",
    ]
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 3
    )
    expected = [
        (
            doc_id,
            text,
            "extra",
            ids,
            text or "",
            len((text or "").encode()),
            len(ids),
            len(ids) > 1,
        )
        for (doc_id, text), ids in zip(
            rows, token_ids(BYTE_TOKENIZER, [text for _, text in rows])
        )
    ]
    assert_rows(result_df, expected)


def test_decode_handles_invalid_ids_and_partial_characters(spark):
    partial_emoji_ids = token_ids(BYTE_TOKENIZER, ["😀"])[0][:1]
    ids_df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([64, None, -3, 99_999, 65],), (partial_emoji_ids,)],
    )
    decoded_df = bpe.decode(ids_df, get_tokenizer_path(BYTE_TOKENIZER)).select(
        "decoded"
    )
    assert_rows(
        decoded_df,
        [("",), ("",), ("ab",), (library(BYTE_TOKENIZER).decode(partial_emoji_ids),)],
    )


def test_empty_input_returns_no_rows(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    empty_df = make_documents_df(spark, [])
    assert (
        count_tokens(bpe.decode(bpe.encode(empty_df, path), path), path).collect() == []
    )


def test_matches_reference_tokenizer_on_sample_documents(spark, tables):
    rows = [(row["doc_id"], row["text"] or "") for row in tables.rows("documents")]
    encoded = list(zip(rows, token_ids(BYTE_TOKENIZER, [text for _, text in rows])))
    assert_rows(
        queries.bpe_round_trip(spark, tables.folder),
        [
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
            for (doc_id, text), ids in encoded
        ],
    )
    assert_rows(
        queries.document_token_counts(spark, tables.folder),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 512)
            for (doc_id, text), ids in encoded
        ],
    )
