"""Tests for labeling license notices and resolving overlapping matches."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from biograft.llm import queries
from biograft.llm.license_rules import RULES, Rule
from biograft.llm.licenses import scan_licenses
from tests.helpers import assert_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, add_conflicting_columns

NOTICES = {
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "see https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General\nPublic License": ["agpl"],
    "Released under the MIT License. Logo: All Rights Reserved!": ["mit", "reserved"],
    "Unauthorized copying of this file, via any medium, is strictly prohibited": [
        "proprietary"
    ],
    "TOUS DROITS RÉSERVÉS": ["reserved"],
    "Creative Commons Attribution - Pas d’Utilisation Commerciale": ["cc-by-nc"],
    "Er kam mit dem Zug. The general public waited, and Apache scouts reserved all rights.": [],
    "acc by, cc bye, écc by, cc\xa0by": [],
}


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.label)
@settings(max_examples=5, deadline=None, database=None)
@given(data=st.data())
def test_signature_matches_always_contain_rule_keyword(rule, data):
    matched_text = data.draw(
        st.from_regex(re.compile(rule.signature.lower()), fullmatch=True)
    )
    assert rule.keyword in matched_text.split(" ") and "" not in matched_text.split(" ")


def test_assigns_most_specific_label_without_python_udf_or_shuffle(spark):
    scanned_df = scan_licenses(make_documents_df(spark, NOTICES))
    assert {row.text: row.labels for row in scanned_df.collect()} == NOTICES
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))


def test_plan_uses_keyword_set_lookup_without_rewriting_text(spark):
    plan = get_physical_plan(scan_licenses(make_documents_df(spark, NOTICES)))
    assert "INSET" in plan and not re.search("translate|array_intersect", plan)


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark):
    characters = [*map(chr, range(256)), "\u2028", "\U0001f600"]
    scanned_df = scan_licenses(
        make_documents_df(spark, [f"cc{character}by" for character in characters])
    )
    expected = [
        (f"cc{c}by", 2, 1) if c.isascii() and not c.isalnum() else (f"cc{c}by", 1, 0)
        for c in characters
    ]
    assert_rows(scanned_df.selectExpr("text", "n_words", "size(matches)"), expected)


def test_case_is_ignored_for_ascii_letters_only(spark):
    # Synthetic notices. The Kelvin sign and long s are confusables that Unicode case-folds to k and s.
    expected_counts = {
        "cc by, CC BY, Cc bY": 3,
        "blue OAK model license": 1,
        "blue OA\u212a model license": 0,
        "oak, blue OA\u212a model license": 0,
        "all right\u017f reserved": 0,
        "LICENCIA PúBLICA GENERAL GNU": 1,
        "LICENCIA PÚBLICA GENERAL GNU": 0,
    }
    assert_rows(
        scan_licenses(make_documents_df(spark, expected_counts)).selectExpr(
            "text", "size(matches)"
        ),
        expected_counts.items(),
    )
    assert (
        scan_licenses(make_documents_df(spark, ["CC BY"]), rules=[]).first().matches
        == []
    )


def test_resolves_overlaps_by_containment_then_priority(spark):
    rules = [
        Rule("inner", "B c", 9, 1.0),
        Rule("outer", "a B c d", 1, 0.3),
        Rule("weak twin", "X y", 1, 0.3),
        Rule("strong twin", "X y", 2, 0.6),
        Rule("late twin", "X y", 2, 0.6),
        Rule("overlapping", "Y z", 1, 0.3),
        Rule("equal", "d E", 1, 0.3),
    ]
    result = scan_licenses(
        make_documents_df(spark, ["b c, a b c d e. x y z; y z"]), rules
    ).first()
    detections = [
        (match.label, match.first_word, match.last_word) for match in result.detections
    ]
    assert detections == [
        ("inner", 0, 1),
        ("outer", 2, 5),
        ("equal", 5, 6),
        ("strong twin", 7, 8),
        ("overlapping", 10, 11),
    ]
    assert (len(result.matches), result.score) == (9, 1.0)


def test_higher_priority_match_suppresses_non_adjacent_overlaps(spark):
    rules = [
        Rule("first", "A b c", 1, 0.3),
        Rule("between", "B c d", 1, 0.3),
        Rule("strong", "C d e", 2, 0.6),
    ]
    assert scan_licenses(
        make_documents_df(spark, ["a b c d e"]), rules
    ).first().labels == ["strong"]


def test_random_overlap_resolution_matches_brute_force(spark):
    rng, letters = random.Random(2), "abcdefghijkl"
    signatures = [
        " ".join(letters[start : start + rng.randint(3, 5)]).capitalize()
        for start in [*range(9)] * 2
    ]
    rules = [
        Rule(signature, signature, rng.randint(1, 4), 0.5) for signature in signatures
    ]
    texts = [
        " ".join(letters[start:stop] * 2)
        for start in range(8)
        for stop in range(start + 3, 13)
    ]
    for row in scan_licenses(make_documents_df(spark, texts), rules).collect():
        assert row.detections == brute_force.resolve_overlapping_matches(row.matches)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (4, "<7>cc<8>by"),
        (4, "<7>cc<8>by"),
        (5, "CC BY-SA, " * 40_000),
    ]
    scanned_df = scan_licenses(
        add_conflicting_columns(
            make_documents_df(spark, rows), "labels", "matches", "score", "words"
        )
    )
    result_df = scanned_df.selectExpr(
        "doc_id",
        "words",
        "n_words",
        "size(matches)",
        "size(detections)",
        "labels",
        "score",
    )
    expected = [(doc_id, "extra", 0, 0, 0, [], 0.0) for doc_id in (1, 2)] + [
        (4, "extra", 4, 0, 0, [], 0.0)
    ] * 2
    expected += [
        (None, "extra", 2, 1, 1, ["cc-by"], 0.5),
        (5, "extra", 120_000, 80_000, 40_000, ["cc-by-sa"], 0.9),
    ]
    assert_rows(result_df, expected)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, tables):
    notices_df = queries.license_notices(spark, tables.folder)
    expected = [
        (row["doc_id"], *brute_force.summarize_phrase_matches(row["text"]))
        for row in tables.rows("documents")
    ]
    assert_rows(notices_df.drop("labels", "score"), expected)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} < {
        row.labels for row in notices_df.collect()
    }
