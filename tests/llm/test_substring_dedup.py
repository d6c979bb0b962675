"""Tests that anchor-based substring deduplication matches a brute-force comparison of all windows."""

import random

import pytest

from biograft.llm import queries, queries_sql
from biograft.llm.substring_dedup import (
    DifferenceCover,
    annotate_duplicate_spans,
    remove_duplicate_spans,
)
from tests.helpers import assert_matches_sql, assert_rows, settings
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, make_df, add_conflicting_columns, words

SMALL_COVER = DifferenceCover(3, (0, 1))
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


def assert_matches_brute_force(result_df, rows, window):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, brute_force.split_words(row.kept_text))
        for row in result_df.collect()
    ]
    expected = [
        (doc_id, len(original_words), len(original_words) - len(kept_words), kept_words)
        for doc_id, original_words, kept_words in brute_force.deduplicate_substrings(
            rows, window
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_detects_window_length_duplicates_at_every_alignment(spark):
    texts = []
    for length in (49, 50):
        for first_offset in range(31):
            passage = words(length, f"{length}/{first_offset}")
            for offset in [first_offset, *range(31)]:
                texts.append(" ".join(words(offset, len(texts)) + passage))
    result_df = annotate_duplicate_spans(make_documents_df(spark, texts).repartition(5))
    assert_matches_brute_force(result_df, list(enumerate(texts)), 50)


def test_detects_overlapping_duplicates_with_two_word_vocabulary(spark, join_strategy):
    rng = random.Random(3)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(40))))
        for _ in range(80)
    ]
    with settings(spark, SMALL_BATCH_CONF):
        result_df = annotate_duplicate_spans(
            make_documents_df(spark, rows), 10, DifferenceCover(7, (0, 1, 3))
        )
        assert_matches_brute_force(result_df, rows, 10)


def test_matches_brute_force_on_edge_case_rows(spark):
    long_text = " ".join(words(100_000, "long"))
    rows = [
        (1, None),
        (2, ""),
        (None, "a b c d"),
        (4, "a b c d"),
        (4, "a b c d"),
        (4, "a b c d e"),
    ]
    rows += [(None, "a b c d")]
    rows += [
        (5, "x a b c d"),
        (5, "y y y y y"),
        (6, "p q r s p q r s"),
        (7, long_text),
        (8, f"é {long_text} ü"),
        (-3, "y y y y"),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, rows),
        "n_words",
        "kept_text",
        "spans",
        "identity",
        "document",
    )
    result_df = annotate_duplicate_spans(documents_df, 4, SMALL_COVER)
    assert result_df.columns[2:] == [
        "spans",
        "identity",
        "document",
        "n_words",
        "n_removed",
        "removed",
        "kept_text",
    ]
    assert_matches_brute_force(result_df, rows, 4)


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    texts = [
        "a b c d",
        " one\n\ntwo a\tb c  d\nthree\tfour\n",
        "a b\nc d",
        "last\na b c d\n",
        None,
        " ",
    ]
    documents_df = make_df(
        spark,
        "doc_id long, text string, n_chars long",
        [(*row, 99) for row in enumerate(texts)],
    )
    result_df = remove_duplicate_spans(documents_df, 4, SMALL_COVER)
    assert result_df.dtypes == documents_df.dtypes
    expected = [
        (0, "a b c d", 99),
        (1, " one\n\ntwo three\tfour\n", 21),
        (3, "last", 4),
        (4, None, 99),
        (5, " ", 99),
    ]
    assert_rows(result_df, expected)


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert annotate_duplicate_spans(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        annotate_duplicate_spans(make_documents_df(spark, []), window=30)


def test_matches_reference_sql_on_sample_documents(spark, tables):
    assert_matches_sql(
        queries.repeated_passages(spark, tables.folder),
        tables,
        queries_sql.REPEATED_PASSAGES,
    )
