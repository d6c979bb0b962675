"""Tests for fuzzy matching of names and terms by edit distance."""

import random
from collections import Counter, defaultdict

import pytest

from biograft.functions.text import folded
from biograft.operators.edit_distance import join_by_edit_distance
from biograft.queries import matching
from biograft.queries.requests import suggest_spellings
from biograft.runtime.session import ROWS_PER_TASK
from biograft.sources.tables import PERSON_COLUMNS
from tests.brute_force import is_plain_query, terms, find_within_two_edits
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_rows,
    evaluate_expression,
    get_physical_plan,
    settings,
)

ALPHABET = "ab c𠀑"


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *ALPHABET])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("crowding", [1000, 0.1, 0])
def test_edit_distance_join_finds_all_pairs_for_each_blocking_strategy(spark, crowding):
    rng = random.Random(crowding)
    targets = [
        "".join(rng.choices(ALPHABET, k=length))
        for length in [*range(14)] * 20 + [40, 300]
    ]
    probes = [add_typos(rng, target) for target in targets * 2]
    pairs = join_by_edit_distance(
        *(spark.createDataFrame([*side, None], "string") for side in (probes, targets)),
        crowding
    )
    matches_by_probe = {
        probe: find_within_two_edits(probe, set(targets)) for probe in probes
    }
    expected = [
        (probe, target, edits)
        for probe, matches in matches_by_probe.items()
        for edits, target in matches
    ]
    assert_rows(pairs, expected)
    assert "Cartesian" not in get_physical_plan(
        pairs
    ) and "NestedLoop" not in get_physical_plan(pairs)


def test_hot_keys_of_very_short_and_very_long_strings_are_salted(spark):
    strings = [
        prefix + chr(0x4E00 + offset)
        for offset in range(60)
        for prefix in ("", "x" * 300)
    ]
    strings_df = spark.createDataFrame(strings, "string")
    with settings(spark, NO_BROADCAST_CONF | {ROWS_PER_TASK.key: 500}):
        pairs = join_by_edit_distance(strings_df, strings_df)
        assert (
            "_left_piece" in get_physical_plan(pairs) and pairs.count() == 2 * 60 * 60
        )


def test_folding_normalizes_case_accents_and_punctuation(spark):
    texts = [" Grüštax  O'Néill-X. ", "GRÜŠTAX_o néill x", "Ø", "?!", None]
    assert evaluate_expression(spark, folded, texts) == [
        "grustax o neill x",
        "grustax o neill x",
        "ø",
        "",
        None,
    ]


def test_fuzzy_name_matching_agrees_with_brute_force(spark, tables):
    titles = {
        title
        for (title,) in tables.sql(
            "SELECT title FROM dump_pages WHERE ns = '0' AND title IS NOT NULL"
        )
    }
    unmatched_people = [
        row
        for row in tables.rows("people")
        if (row["name"] or "").strip(" ") and row["name"] not in titles
    ]
    matches_by_row = {
        row["row_id"]: find_within_two_edits(row["name"], titles)
        for row in unmatched_people
    }
    expected = [
        (row_id, *min(matches)[::-1], len(matches))
        for row_id, matches in matches_by_row.items()
        if matches
    ]
    assert_rows(matching.match_names_fuzzy(spark, tables.folder), expected)


def test_spelling_suggestions_match_brute_force(spark, tables):
    term_sets = (
        set(terms(" ".join(row[column] or "" for column in PERSON_COLUMNS)))
        for row in tables.rows("people")
    )
    doc_freqs = Counter(term for row_terms in term_sets for term in row_terms)
    requests_by_term = defaultdict(set)
    for request in tables.rows("search_requests"):
        if is_plain_query(request["query_text"]):
            for term in set(terms(request["query_text"])) - doc_freqs.keys():
                requests_by_term[term].add(request["request_id"])
    expected = []
    for term, request_ids in requests_by_term.items():
        candidates = [
            (edits, -doc_freqs[candidate], candidate)
            for edits, candidate in find_within_two_edits(term, doc_freqs)
        ]
        edits, _, suggestion = min(candidates, default=(None, None, None))
        expected.append((term, len(request_ids), suggestion, edits))
    assert_rows(suggest_spellings(spark, tables.folder), expected)
