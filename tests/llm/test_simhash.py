"""Tests that SimHash duplicate clusters match a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from biograft.llm import queries, simhash
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    generate_prose,
    make_df,
    add_conflicting_columns,
)

LONG_TEXT = generate_prose(70_000, 1)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two WORDS"),
        (5, "two\n\nwords"),
        (6, "É"),
        (7, "é"),
    ],
    *[
        (9, LONG_TEXT),
        (8, f"{LONG_TEXT} and an end"),
        (None, LONG_TEXT),
        (None, "nobody's"),
    ],
    *[
        (10, "said twice"),
        (10, "said twice"),
        (10, "the same id, another text"),
        (11, "a b c a b c a b c"),
    ],
]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_connected_components_match_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1, *(1 << bit for bit in range(64))}
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges = simhash.link_similar_fingerprints(
        make_df(spark, "fingerprint long", zip(signed_fingerprints)), radius
    ).collect()
    expected_adjacency = brute_force.build_hamming_adjacency(list(fingerprints), radius)
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for src, dst in edges:
        adjacency[signed_fingerprints.index(src), signed_fingerprints.index(dst)] = True
    assert len(edges) == adjacency.sum() and expected_adjacency[adjacency].all()
    assert brute_force.find_connected_components(
        signed_fingerprints, adjacency | adjacency.T
    ) == brute_force.find_connected_components(signed_fingerprints, expected_adjacency)


def test_clusters_match_brute_force_on_edge_case_rows(spark):
    documents_df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS),
        "fingerprint",
        "component_id",
        "node",
        "identity",
    )
    expected = [
        (
            doc_id,
            int.from_bytes(bytes.fromhex(fingerprint_hex), signed=True),
            canonical_id,
        )
        for doc_id, fingerprint_hex, canonical_id in brute_force.expected_simhash_rows(
            EDGE_CASE_ROWS
        )
    ]
    assert_rows(simhash.near_duplicates(documents_df), expected)


def test_keeps_one_row_per_duplicate_cluster(spark, join_strategy):
    duplicate_rows = [(doc_id, "a third of all rows") for doc_id in range(20, 50)]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + duplicate_rows),
        "identity",
        "document",
        "count",
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"), zip([1, 4, 6, 7, 8, None, 10, 10, 11, 20])
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(make_documents_df(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_clusters_match_brute_force_on_sample_documents(spark, tables):
    rows = [(row["doc_id"], row["text"]) for row in tables.rows("documents")]
    assert_rows(
        queries.simhash_duplicates(spark, tables.folder),
        brute_force.expected_simhash_rows(rows),
    )
