"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from biograft.operators import name_filter
from biograft.operators.estimates import (
    draw,
    estimate_frequent_terms,
    estimate_vocabulary_sizes,
)
from biograft.queries import estimates, extraction_sql
from biograft.sources.tables import PERSON_COLUMNS
from tests.brute_force import is_plain_query, terms
from tests.helpers import assert_rows, make_pages_df


def group_texts_by_namespace(tables):
    texts_by_ns = defaultdict(list)
    for ns, text in tables.sql(
        "SELECT coalesce(ns, ''), revision.text._value FROM dump_pages"
    ):
        texts_by_ns[ns].append(text)
    return texts_by_ns


def test_vocabulary_sizes_are_within_tolerance(spark, tables):
    texts_by_ns = group_texts_by_namespace(tables)
    rows = estimates.approx_vocabulary(spark, tables.folder).collect()
    assert {row.ns: row.pages for row in rows} == {
        ns: len(texts) for ns, texts in texts_by_ns.items()
    }
    for row in rows:
        exact_count = len(
            {term for text in texts_by_ns[row.ns] for term in terms(text)}
        )
        assert row.distinct_terms == pytest.approx(exact_count, rel=0.05, abs=2)


def test_vocabulary_size_is_zero_for_namespace_without_terms(spark):
    pages = make_pages_df(
        spark, {"ns": None}, {"ns": "", "page_text": "?"}, {"page_text": "a A b"}
    )
    assert_rows(estimate_vocabulary_sizes(pages), [("", 2, 0), ("0", 1, 2)])


def assert_frequent_term_estimates(rows, exact_counts):
    total = exact_counts.total()
    estimated_counts = {row.term: row.occurrences for row in rows}
    assert {row.total_terms for row in rows} == {total}
    assert {
        term for term, count in exact_counts.items() if count >= 0.002 * total
    } <= estimated_counts.keys()
    for term, estimate in estimated_counts.items():
        assert (
            exact_counts[term] >= 0.001 * total
            and abs(estimate - exact_counts[term]) <= 0.0005 * total
        )


def test_frequent_term_counts_are_within_tolerance(spark, tables):
    exact_counts = Counter(
        term
        for texts in group_texts_by_namespace(tables).values()
        for text in texts
        for term in terms(text)
    )
    assert_frequent_term_estimates(
        estimates.approx_frequent_terms(spark, tables.folder).collect(), exact_counts
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    term = (
        F.when(id_col % 450 == 0, "often")
        .when(id_col % 1100 == 1, "seldom")
        .otherwise(id_col.cast("string"))
    )
    exact_counts = Counter(
        "often" if n % 450 == 0 else "seldom" if n % 1100 == 1 else str(n)
        for n in range(500_000)
    )
    assert_frequent_term_estimates(
        estimate_frequent_terms(
            spark.range(500_000).select(term.alias("page_text"))
        ).collect(),
        exact_counts,
    )


def test_frequent_terms_are_empty_for_texts_without_terms(spark):
    assert estimate_frequent_terms(
        make_pages_df(spark, {"page_text": "?"}, {})
    ).isEmpty()


def test_page_length_quantiles_are_within_rank_error(spark, tables):
    texts_by_ns = group_texts_by_namespace(tables)
    rows = estimates.approx_page_lengths(spark, tables.folder).collect()
    assert {row.ns for row in rows} == {
        ns for ns, texts in texts_by_ns.items() if set(texts) != {None}
    }
    for row in rows:
        lengths = sorted(len(text) for text in texts_by_ns[row.ns] if text is not None)
        assert (row.pages, row.max_length) == (len(lengths), lengths[-1])
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert lengths.index(value) / len(lengths) <= quantile + 0.002
            assert (lengths.index(value) + lengths.count(value)) / len(
                lengths
            ) >= quantile - 0.002


@pytest.mark.parametrize("size", [0, 1, 9_999, 100_000, 100_001])
def test_sample_has_exact_size_and_is_independent_of_partitioning(spark, size):
    samples = [
        draw(spark.range(100_000, numPartitions=num_partitions), "id", size)
        for num_partitions in (1, 7)
    ]
    first, second = (
        sample.agg(F.count("*"), F.sum("id")).first() for sample in samples
    )
    assert first == second and first[0] == min(size, 100_000)


def test_match_rate_is_within_sampling_error(spark, tables):
    is_matched_sql = (
        f"coalesce(name IN (SELECT name FROM ({extraction_sql.PROFILES})), false)::INT"
    )
    [(row_count, exact_rate)] = tables.sql(
        f"SELECT count(*), avg({is_matched_sql}) FROM people"
    )
    [estimate] = estimates.approx_match_rate(spark, tables.folder).collect()
    assert (estimate.curated_rows, estimate.sample_rows) == (
        row_count,
        math.ceil(row_count / 10),
    )
    assert estimate.match_share == pytest.approx(
        exact_rate, abs=2 / math.sqrt(estimate.sample_rows)
    )


def test_hit_counts_are_within_tolerance(spark, tables):
    term_sets = [
        set(terms(" ".join(row[column] or "" for column in PERSON_COLUMNS)))
        for row in tables.rows("people")
    ]
    estimated_hits = dict(estimates.approx_hit_counts(spark, tables.folder).collect())
    assert estimated_hits.keys() == {
        row["query_text"]
        for row in tables.rows("search_requests")
        if is_plain_query(row["query_text"])
    }
    for text, hits in estimated_hits.items():
        query_terms = terms(text)
        exact_count = sum(
            not row_terms.isdisjoint(query_terms) for row_terms in term_sets
        )
        assert hits == pytest.approx(exact_count, rel=0.05, abs=2) and (hits == 0) == (
            exact_count == 0
        )


def test_name_filter_has_no_false_negatives(spark, tables):
    page_counts = dict(
        tables.sql(
            "SELECT title, count(*) FROM dump_pages WHERE ns = '0' AND title IS NOT NULL GROUP BY 1"
        )
    )
    curated_titles = page_counts.keys() & {row["name"] for row in tables.rows("people")}
    filtered_counts = dict(estimates.approx_name_filter(spark, tables.folder).collect())
    assert (
        curated_titles <= filtered_counts.keys()
        and filtered_counts.items() <= page_counts.items()
    )
    assert (
        len(filtered_counts) - len(curated_titles)
        <= 0.02 * (len(page_counts) - len(curated_titles)) + 3
    )


@pytest.mark.parametrize("count", [0, 50, 200_000])
def test_stored_bloom_filter_has_bounded_size_and_false_positive_rate(
    spark, tmp_path, count
):
    names = spark.range(count).select(F.format_string("Name %d", "id").alias("name"))
    name_filter.write_bloom_filter(names, str(tmp_path))
    assert (
        sum(part_file.stat().st_size for part_file in tmp_path.rglob("part-*"))
        <= 4 * count + 1024
    )
    pages = spark.range(count + 50_000).select(
        "id", F.format_string("Name %d", "id").alias("title")
    )
    filtered_pages = name_filter.apply_bloom_filter(pages, str(tmp_path))
    true_positives, false_positives = filtered_pages.agg(
        F.count_if(F.col("id") < count), F.count_if(F.col("id") >= count)
    ).first()
    assert true_positives == count and false_positives <= 0.02 * 50_000
