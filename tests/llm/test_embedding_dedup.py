"""Tests that HNSW near-duplicate detection matches an all-pairs comparison, with no false positives."""

import math

import numpy as np
import pytest

from biograft.llm import hnsw, queries
from biograft.llm.embedding_dedup import (
    IndexSettings,
    build_recall_report,
    find_near_duplicates,
)
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.samples import make_df, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each unit vector in ``vectors``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_recall_near_threshold_and_in_large_cluster(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((1500, 48)))
    cluster = rotate_vectors(np.tile(base[0], (900, 1)), 0.95, rng)
    chain = [base[1]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    above_threshold = rotate_vectors(base[100:400], 0.901, rng)
    below_threshold = rotate_vectors(base[400:500], 0.899, rng)
    vectors = np.concatenate(
        [
            base,
            cluster,
            chain,
            above_threshold,
            below_threshold,
            base[600:620],
            3 * base[600:610],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    actual = sorted(
        find_near_duplicates(
            make_df(spark, EMBEDDINGS_SCHEMA, zip(ids, vectors.tolist()))
        ).collect()
    )
    expected = sorted(brute_force.expected_embedding_rows(ids, vectors))
    assert [row.vec_id for row in actual] == sorted(ids)
    assert all(
        row.n_links <= exact_row[1] and row.component_id >= exact_row[2]
        for row, exact_row in zip(actual, expected)
    )
    for degree_range in (range(1, 3), range(3, len(ids))):
        assert (
            np.mean(
                [
                    tuple(row) == exact_row
                    for row, exact_row in zip(actual, expected)
                    if exact_row[1] in degree_range
                ]
            )
            > 0.98
        )


@pytest.mark.parametrize("shards", [1, 4, 7])
def test_compares_each_shard_pair_exactly_once(spark, shards):
    vectors = np.random.default_rng(3).standard_normal((150, 6))
    exhaustive_settings = IndexSettings(
        shard_values=vectors.size // shards + 1, min_shards=1, first_beam=150
    )
    result_df = find_near_duplicates(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        settings=exhaustive_settings,
    )
    assert_rows(result_df, brute_force.expected_embedding_rows(range(150), vectors))


def test_low_recall_increases_beam_width(spark):
    vectors = np.random.default_rng(2).standard_normal((1500, 48))
    low_recall_settings = IndexSettings(
        min_shards=2, degree=4, build_beam=8, first_beam=2, min_recall=0.95
    )
    report = build_recall_report(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        settings=low_recall_settings,
    ).collect()
    assert sum(row["count"] for row in report) == 1500
    assert all(2 < row.beam < row["count"] and row.recall >= 0.95 for row in report)


@pytest.mark.parametrize("count", [1, 2, 17, 600])
def test_hnsw_search_finds_every_indexed_vector(count):
    vectors = l2_normalize(
        np.random.default_rng(count).standard_normal((count, 16))
    ).astype(np.float32)
    neighbors, _ = hnsw.build(vectors, degree=8, beam=32).search(vectors, 16)
    assert neighbors[:, 0].tolist() == list(range(count))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [0.0, 0.0],
        [1.0, math.nan],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (11, [1.0, 0.0]),
        (10, [3e38, 1e36]),
        (12, [1e-40, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (13, [0.0, 1.0]),
        (13, [0.0, 1.0]),
        (13, [-1.0, 0.0]),
        (14, [1.0, 0.0, 0.0]),
        (None, [2.0]),
    ]
    embeddings_df = add_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), "node", "vector", "n_links", "kept"
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 13, 14]
    ]
    expected += [(vec_id, 3, 10, vec_id == 10) for vec_id in (10, 11, 12, None)]
    assert_rows(
        find_near_duplicates(embeddings_df),
        [*expected, (13, 1, 13, True), (13, 1, 13, True), (None, 0, None, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("tables", ["sf0.01"], indirect=True)
def test_sample_embeddings_match_brute_force(spark, tables):
    ids, vectors = zip(
        *((row["vec_id"], row["embedding"]) for row in tables.rows("embeddings"))
    )
    assert_rows(
        queries.embedding_duplicates(spark, tables.folder),
        brute_force.expected_embedding_rows(ids, vectors),
    )
