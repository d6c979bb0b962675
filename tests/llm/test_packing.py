"""Tests that packing places every token exactly once, fills sequences, and balances their attention cost."""

import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from biograft.llm import queries
from biograft.llm.packing import (
    AttentionCost,
    Piece,
    assemble_sequences,
    balance,
    pack_documents,
)
from biograft.llm.queries import WORD_TOKENIZER
from biograft.llm.tokenizer import get_tokenizer_path
from tests.helpers import get_physical_plan
from tests.llm.brute_force import token_ids
from tests.llm.samples import make_documents_df, generate_prose, add_conflicting_columns


def check_contiguous_and_get_ends(spans):
    """Assert that (key, start, length) spans have no gaps or overlaps, and return the end offset for each key."""
    ends = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == ends[key] and length > 0
        ends[key] += length
    return ends


def test_assigns_longest_document_first_to_lowest_cost_sequence_that_fits():
    # The fourth document goes to the fuller sequence because its two short pieces cost less than one long piece.
    pieces = balance([7, 4, 4, 2, 1], 10, AttentionCost(1, 1))
    assert [piece.sequence for piece in pieces] == [0, 1, 1, 1, 0]


def test_splits_document_only_when_it_fits_no_sequence():
    pieces = balance([6, 6, 6], 10, AttentionCost())
    assert pieces == [
        Piece(0, 0, 6, 0, 0),
        Piece(1, 0, 6, 1, 0),
        Piece(2, 0, 4, 0, 6),
        Piece(2, 4, 2, 1, 6),
    ]


def test_balances_cost_better_than_first_fit():
    rng = random.Random(2)
    cost = AttentionCost(1, 0.01)
    lengths = [rng.randrange(1, 900) for _ in range(1000)]
    pieces, sequence_costs, bins = balance(lengths, 2048, cost), Counter(), []
    for piece in pieces:
        sequence_costs[piece.sequence] += cost.of(piece.length)
    for length in sorted(lengths, reverse=True):
        bins += (
            []
            if any(sum(bin_lengths) + length <= 2048 for bin_lengths in bins)
            else [[]]
        )
        next(
            bin_lengths for bin_lengths in bins if sum(bin_lengths) + length <= 2048
        ).append(length)
    assert (
        list(check_contiguous_and_get_ends(piece[:3] for piece in pieces).values())
        == lengths
    )
    assert len(sequence_costs) * 2048 - sum(lengths) < 2048
    assert (
        statistics.stdev(sequence_costs.values())
        < statistics.stdev(sum(map(cost.of, bin_lengths)) for bin_lengths in bins) / 3
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, generate_prose(9000, 1)),
        (5, "twice"),
        (5, "twice"),
        (5, "another text"),
    ]
    rows += [(doc_id, generate_prose(40, doc_id)) for doc_id in range(6, 60)]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, rows), "ids", "length", "offset", "sequence_id"
    )
    packed_df = pack_documents(
        documents_df,
        get_tokenizer_path(WORD_TOKENIZER),
        separator_id=1,
        capacity=100,
        pool_tokens=1000,
    )
    assert "Exchange" not in get_physical_plan(packed_df)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=100).collect()
    }
    actual = Counter()
    for piece in packed_df.collect():
        piece_tokens = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        actual.update(
            (piece.doc_id, piece.start + position, token)
            for position, token in enumerate(piece_tokens.tolist())
        )
    encoded = zip(rows, token_ids(WORD_TOKENIZER, [text for _, text in rows]))
    assert actual == Counter(
        (row[0], position, token)
        for row, ids in encoded
        for position, token in enumerate([*ids, 1])
    )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (100 - row.n_tokens)
        )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(doc_id, generate_prose(30, doc_id)) for doc_id in range(40)]
    path = get_tokenizer_path(WORD_TOKENIZER)
    forward_result, reversed_result = (
        pack_documents(
            make_documents_df(spark, input_rows).coalesce(1), path, 1, 256
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), get_tokenizer_path(WORD_TOKENIZER), 1
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        pack_documents(
            make_documents_df(spark, []),
            get_tokenizer_path(WORD_TOKENIZER),
            1,
            capacity=0,
        )


@pytest.mark.parametrize("tables", ["sf0.01"], indirect=True)
def test_packs_sample_documents_losslessly_with_high_fill_rate(spark, tables):
    rows = tables.rows("documents")
    pieces = queries.packed_sequences(spark, tables.folder).collect()
    tokens_by_doc = {
        row["doc_id"]: [*ids, 1]
        for row, ids in zip(
            rows, token_ids(WORD_TOKENIZER, [row["text"] for row in rows])
        )
    }
    for piece in pieces:
        piece_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(tokens_by_doc[piece.doc_id]),
        )
    assert check_contiguous_and_get_ends(piece[:3] for piece in pieces) == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sequence_lengths = check_contiguous_and_get_ends(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    ).values()
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
