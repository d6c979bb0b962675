"""Tests that the quality filter keeps prose, drops low-quality text, and computes exact base metrics."""

import numpy as np
import pytest

from biograft.llm import queries
from biograft.llm.quality import (
    drop_low_quality,
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    generate_prose,
    make_df,
    add_conflicting_columns,
)

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
GERMAN_STOP_WORDS = "der die und in den von zu das mit sich des auf für ist".split()


def test_jensen_shannon_distance_matches_known_values():
    assert jensen_shannon_distance(np.array([2, 6]), np.array([0.25, 0.75])) == 0
    assert jensen_shannon_distance(np.array([5, 0]), np.array([0.0, 1.0])) == 1
    assert jensen_shannon_distance(np.array([0, 0]), np.array([0.5, 0.5])) == 1
    assert jensen_shannon_distance(
        np.array([1, 0]), np.array([0.5, 0.5])
    ) == pytest.approx(0.311278**0.5)


def test_drops_low_quality_text_and_keeps_prose_regardless_of_language_label(spark):
    high_quality_rows = [
        (generate_prose(60 + 20 * seed, seed), "en") for seed in range(20)
    ]
    high_quality_rows += [
        (generate_prose(200, seed, GERMAN_STOP_WORDS), "de") for seed in range(12)
    ]
    high_quality_rows += [
        (generate_prose(400, 50, GERMAN_STOP_WORDS), "en"),
        (generate_prose(400, 51), None),
        (generate_prose(400, 52, ["ja", "ei", "se"]), "fi"),
    ]
    # The card numbers are synthetic test data.
    high_quality_rows += [
        (
            f"{generate_prose(70, 53)} 4000000000000002 4000000000000010 4000000000000028",
            "en",
        )
    ] * 2
    prose = generate_prose(400, 60)
    low_quality_texts = [
        prose.upper(),
        prose.replace(" ", " | "),
        prose.replace(" ", "### "),
        "buy now " * 90,
        "too short",
        None,
    ]
    low_quality_texts += [
        generate_prose(
            2000,
            61,
            ["zzz", "yyy", "xxx"] * 9 + [f"q{letter}" for letter in "abcdefghij"],
        )
    ]
    low_quality_rows = [
        *((text, "en") for text in low_quality_texts),
        (" ".join(map(str, range(900))), "en"),
        (prose.upper(), "fi"),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(high_quality_rows + low_quality_rows)
    ]
    documents_df = add_conflicting_columns(
        make_df(spark, LABELLED_DOCUMENTS_SCHEMA, rows),
        "kept",
        "document",
        "language",
        "n_words",
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert_rows(
        filtered_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in range(len(high_quality_rows))],
    )


def test_low_quality_majority_does_not_skew_language_profile(spark):
    menu_text = generate_prose(200, 99).replace(" ", " | ")
    texts = (
        [generate_prose(200, seed) for seed in range(20)]
        + [menu_text] * 30
        + [f"{menu_text} page {i}" for i in range(30)]
    )
    assert_rows(
        drop_low_quality(make_documents_df(spark, texts)).select("doc_id"),
        zip(range(20)),
    )


def test_language_profiles_respect_size_limits_and_apply_to_new_data(spark):
    rows = [
        (seed, generate_prose(100, seed), "en" if seed < 5 else f"x{seed}")
        for seed in range(9)
    ]
    profiles = fit_language_profiles(
        make_df(spark, LABELLED_DOCUMENTS_SCHEMA, rows),
        words=4,
        min_documents=1,
        max_languages=2,
    )
    assert list(profiles) == ["en", "x5"] and len(profiles["en"].words) == 4
    assert profiles["en"].word_shares.sum() == pytest.approx(1)
    assert (
        evaluate_quality(
            make_df(
                spark, LABELLED_DOCUMENTS_SCHEMA, [(1, generate_prose(99, 99), "en")]
            ),
            profiles,
        )
        .first()
        .kept
    )


def test_base_metrics_match_brute_force_on_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a b",
        "a a a a",
        "é\xa0è <b>\r\nx\n\n\nx\nx \n#",
        "a b c x a b c",
        generate_prose(80_000, 1),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a b")]
    quality_df = evaluate_quality(
        add_conflicting_columns(make_documents_df(spark, rows), "n_words", "kept")
    )
    expected = [
        (doc_id, *brute_force.compute_base_quality_metrics(text))
        for doc_id, text in rows
    ]
    assert_rows(
        quality_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_low_quality(make_df(spark, LABELLED_DOCUMENTS_SCHEMA, [])).collect() == []
    )


def test_sample_document_quality_matches_held_out_labels(spark, tables):
    quality_df = queries.quality_verdicts(spark, tables.folder).checkpoint()
    expected = [
        (row["doc_id"], *brute_force.compute_base_quality_metrics(row["text"]))
        for row in tables.rows("documents")
    ]
    assert_rows(quality_df.select(BASE_COLUMNS), expected)
    labels = {row["doc_id"]: row["quality"] for row in tables.rows("labels")}
    base_passed_rows = quality_df.where(~quality_df.base_failed).collect()
    assert (
        np.mean([row.kept for row in base_passed_rows if labels.get(row.doc_id) == 1])
        > 0.99
    )
    assert (
        np.mean([row.kept for row in base_passed_rows if labels.get(row.doc_id) == 0])
        < 0.1
    )
