"""Tests for the merge policy and merge reports."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from biograft.operators import merge
from biograft.plans.merge_job import ENRICHED_TABLE, merge_tables
from biograft.queries import extraction, extraction_sql, matching, matching_sql, merging
from biograft.runtime import joins
from biograft.sources.store import TableStore
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_rows,
    make_biography,
    make_pages_df,
    make_people_df,
    settings,
)

PROFILES_SCHEMA = "page_id bigint, name string, description string, born string, occupation string, birthplace string"
UNMATCHED = "unmatched"

# Each case is (curated value, page value, overwrite result, fill result, conflict count).
TRUTH_TABLE = [
    *[(empty, UNMATCHED, None, None, 0) for empty in (None, "", "  ")],
    *[
        (empty, page_value, page_value, page_value, 0)
        for empty in (None, "", "  ")
        for page_value in ("", "x")
    ],
    ("x", UNMATCHED, "x", "x", 0),
    ("x", "", "x", "x", 0),
    ("x", "x", "x", "x", 0),
    ("x", "y", "y", "x", 1),
    (" x", "x", "x", " x", 1),
    ("\t", "x", "x", "\t", 1),
]


def make_profiles_df(spark, *rows):
    defaults = dict.fromkeys(merge.DEFAULT_MERGE_POLICY, "")
    return spark.createDataFrame(
        [
            {"page_id": page_id, **defaults, **row}
            for page_id, row in enumerate(rows, 1)
        ],
        PROFILES_SCHEMA,
    )


def test_merge_policy_matches_truth_table(spark, join_strategy):
    cases = list(enumerate(TRUTH_TABLE, 1))
    people = make_people_df(
        spark,
        *(
            {"name": str(n), "born": case[0], "description": case[0]}
            for n, case in cases
        )
    )
    profile_rows = [
        {"name": str(n), "born": case[1], "description": case[1]}
        for n, case in cases
        if case[1] != UNMATCHED
    ]
    enriched = merge.enrich(people, make_profiles_df(spark, *profile_rows))
    assert_rows(
        enriched.select("row_id", "born", "description", "conflicts"),
        [(n, *case[2:]) for n, case in cases],
    )


def test_reports_count_all_pairs_when_join_key_is_skewed_on_both_sides(
    spark, join_strategy
):
    curated_values = ["a", "b", None, "A "] * 10
    page_values = ["a", "c", ""] * 7
    hot_key_rows = [{"name": "Hot", "occupation": value} for value in curated_values]
    people = make_people_df(spark, *hot_key_rows, {"name": None}, {"name": "hot"})
    profiles = make_profiles_df(
        spark, *({"name": "Hot", "occupation": value} for value in page_values)
    )
    expected_conflicts = [
        (old, new)
        for old, new in itertools.product(curated_values, page_values)
        if old and new and old != new
    ]
    assert merge.enrich(people, profiles).count() == 40 * 21 + 2
    assert_rows(
        merge.build_report(people, profiles),
        [(42, 3, 21, 40, 842, len(expected_conflicts), 50.0)],
    )
    assert_rows(merge.compute_join_fanout(people, profiles), [("Hot", 40, 21, 3, 840)])
    conflicts = merge.find_conflicts(people, profiles).collect()
    assert Counter((row.curated_value, row.page_value) for row in conflicts) == Counter(
        expected_conflicts
    )
    assert {
        (row.curated_value, row.page_value) for row in conflicts if row.cosmetic
    } == {("A ", "a")}
    expected_outcomes = {
        "unmatched": 2,
        "both_empty": 70,
        "filled": 140,
        "page_empty": 210,
        "confirmed": 70,
        "overwritten": 350,
    }
    assert_rows(
        merge.count_outcomes(people, profiles)
        .where("field = 'occupation'")
        .drop("field"),
        expected_outcomes.items(),
    )


def test_report_has_null_rate_for_empty_input(spark):
    assert_rows(
        merge.build_report(make_people_df(spark), make_profiles_df(spark)),
        [(0, 0, 0, 0, 0, 0, None)],
    )


def test_enrich_adds_missing_columns_and_preserves_extra_columns(spark):
    people = spark.createDataFrame(
        [("kept", "A"), ("too", "B")], "`No. 1` string, name string"
    )
    enriched = merge.enrich(
        people, make_profiles_df(spark, {"name": "A", "born": "1900-01-01"})
    )
    assert enriched.columns == [
        "No. 1",
        "name",
        "born",
        "occupation",
        "birthplace",
        "description",
        "conflicts",
    ]
    assert_rows(
        enriched,
        [
            ("kept", "A", "1900-01-01", "", "", "", 0),
            ("too", "B", None, None, None, None, 0),
        ],
    )


@pytest.mark.parametrize(
    "columns",
    ["title string", "name string, Born string", "name string, conflicts int"],
)
def test_enrich_rejects_invalid_schema(spark, columns):
    with pytest.raises(ValueError):
        merge.enrich(spark.createDataFrame([], columns), make_profiles_df(spark))


def test_whole_line_parsing_fills_more_dates_than_basic_merge(spark, tables):
    iso_date_counts = [
        F.count_if(F.col(column).rlike(r"\A\d{4}-\d\d-\d\d\z"))
        for column in ("born", "died")
    ]
    malformed_count = F.count_if(F.col("occupation").contains("[["))
    basic = (
        merging.enrich_people(spark, tables.folder)
        .agg(*iso_date_counts, malformed_count)
        .first()
    )
    whole_line = (
        merging.enrich_from_whole_lines(spark, tables.folder)
        .agg(*iso_date_counts, malformed_count)
        .first()
    )
    assert (
        whole_line[0] > basic[0]
        and whole_line[1] > basic[1]
        and whole_line[2] == 0 < basic[2]
    )


def test_merge_overwrites_stored_table_and_drops_helper_column(spark, tmp_path):
    pages = make_pages_df(
        spark, {"title": "A", "page_text": make_biography(occupation="poet")}
    )
    merge_tables(make_people_df(spark, {"name": "Old"}), pages, str(tmp_path))
    people = make_people_df(spark, {"name": "A", "occupation": "cook"})
    assert_rows(merge_tables(people, pages, str(tmp_path)).select("conflicts"), [(1,)])
    stored = TableStore(spark, str(tmp_path)).read(ENRICHED_TABLE)
    assert stored.columns == people.columns
    assert_rows(stored.select("name", "occupation"), [("A", "poet")])


@pytest.mark.parametrize(
    "query, statement",
    [
        (extraction.build_profiles, extraction_sql.PROFILES),
        (extraction.extraction_funnel, extraction_sql.FUNNEL),
        (matching.missing_people, matching_sql.UNCURATED_PEOPLE),
        (matching.disambiguate_namesakes, matching_sql.DISAMBIGUATED_MATCHES),
    ],
    ids=["profiles", "funnel", "missing", "namesakes"],
)
@pytest.mark.parametrize("tables", ["sf0.01"], indirect=True)
def test_page_text_is_excluded_from_shuffle_joins(
    spark, tables, monkeypatch, query, statement
):
    shuffled_columns = []
    original_join = joins._salted_join
    monkeypatch.setattr(
        joins,
        "_salted_join",
        lambda left, *args: shuffled_columns.extend(left.columns)
        or original_join(left, *args),
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(query(spark, tables.folder), tables, statement)
    assert shuffled_columns and "page_text" not in shuffled_columns
