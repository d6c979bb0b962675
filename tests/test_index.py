"""Tests for tokenization, postings, and building and updating a stored index."""

import random
from collections import defaultdict
from datetime import datetime

import pytest
import regex
from pyspark.sql import functions as F

from biograft.functions import text
from biograft.functions.word_boundaries import bounded_terms
from biograft.plans import index_job
from biograft.plans.search_job import search_index
from biograft.queries import indexing
from biograft.runtime.joins import materialize_and_measure
from biograft.runtime.session import COMPACTION_THRESHOLD
from biograft.search import postings
from biograft.search.stored_index import StoredIndex
from biograft.sources import tsv
from biograft.sources.tables import PERSON_COLUMNS
from tests import brute_force
from tests.helpers import (
    assert_rows,
    make_changes_df,
    evaluate_expression,
    failing_after_write,
    make_people_df,
    get_physical_plan,
    make_queries_df,
    settings,
)


def positions_by_term(cell):
    positions = defaultdict(list)
    for position, term in enumerate(brute_force.terms(cell)):
        positions[term].append(position)
    return positions


def split_unicode_words(cell):
    segments = regex.split(r"(?V1w)\b", cell or "")
    return [
        segment.lower()
        for segment in segments
        if regex.search(r"[\p{L}\p{Nd}\p{Emoji_Presentation}]", segment)
    ]


def test_terms_are_lowercased_runs_of_letters_marks_and_numbers(spark):
    cells = [
        "O'Neill-Smith_3.14",
        "a b",
        "ÉCOLE École",
        "東京タワー",
        "ΟΔΟΣ.Α Α.Σ.",
        "İz",
        "?!",
        "",
    ]
    assert evaluate_expression(spark, text.terms, [*cells, None]) == [
        *map(brute_force.terms, cells),
        None,
    ]


def test_word_boundary_tokenizer_preserves_names_and_numbers(spark):
    cases = {
        "O'Brien's 3.14, 1,000 U.S.A. a-b snake_case": [
            "o'brien's",
            "3.14",
            "1,000",
            "u.s.a",
            "a",
            "b",
            "snake_case",
        ],
        "東京タワーです": ["東", "京", "タワー", "で", "す"],
        "ภาษาไทย 한국어 'quoted' __": ["ภาษาไทย", "한국어", "quoted"],
        "x" * 200_000: ["x" * 200_000],
    }
    assert evaluate_expression(spark, bounded_terms, list(cases)) == list(
        cases.values()
    )


def test_word_boundary_tokenizer_matches_reference_segmenter(spark, tables):
    expected = [
        (row["row_id"], field, position, term)
        for row in tables.rows("people")
        for field in PERSON_COLUMNS
        for position, term in enumerate(split_unicode_words(row[field]))
    ]
    assert_rows(indexing.tokenize_word_boundaries(spark, tables.folder), expected)


def test_large_cell_is_indexed_without_truncation_or_shuffle(spark):
    rng = random.Random(1)
    cell = " ".join(f"w{rng.randrange(40_000)}" for _ in range(150_000))
    documents = postings.as_documents(
        make_people_df(spark, {"description": cell}, {"name": " "}), "row_id"
    )
    postings_df = postings.postings(documents, positions=True).drop("opens")
    assert "Exchange" not in get_physical_plan(postings_df)
    expected = [
        (1, "description", 150_000, term, len(positions), positions)
        for term, positions in positions_by_term(cell).items()
    ]
    assert_rows(postings_df, expected)
    assert_rows(
        postings.postings(documents).drop("opens"),
        [posting[:-1] for posting in expected],
    )


def test_sample_file_postings_match_brute_force(spark, tables):
    lines, expected = tables.rows("people_files"), []
    headers = {
        line["file_name"]: brute_force.split_tsv_line(line["line"])
        for line in lines
        if line["line_no"] == 1
    }
    for line in (line for line in lines if line["line_no"] > 1):
        fields = map(postings.field_name, headers.get(line["file_name"], []))
        for field, cell in dict(
            reversed(list(zip(fields, brute_force.split_tsv_line(line["line"]))))
        ).items():
            expected += [
                (line["line_id"], field, term, len(positions), positions)
                for term, positions in positions_by_term(cell).items()
            ]
    assert_rows(indexing.build_search_index(spark, tables.folder), expected)


def test_indexing_infers_fields_from_headers_and_overwrites_existing_index(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    index_path = str(tmp_path / "index")
    with pytest.raises(FileNotFoundError):
        index_job.index_data(spark, str(data_dir), index_path)
    tsv.write_tsv(
        spark.createDataFrame([("Old\nname",)], "Name string"),
        str(tmp_path / "earlier"),
    )
    assert index_job.index_data(spark, str(tmp_path / "earlier"), index_path) == 1
    data_dir.mkdir()
    (data_dir / "a.tsv").write_text(
        "Known For\tknown_for\nRadium radium\tignored\tsurplus\n\t \n?\n"
    )
    (data_dir / "b.tsv").write_text("Height\n180\n180\n")
    assert index_job.index_data(spark, str(data_dir), index_path) == 4
    assert_rows(
        StoredIndex(spark, index_path).terms(),
        [("known_for", "radium", 1, 2), ("height", "180", 2, 2)],
    )
    assert_rows(
        spark.read.parquet(f"{index_path}/postings").select("term").distinct(),
        [("radium",), ("180",)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_quoted_fields_are_parsed_or_rejected(spark, tmp_path, line_end):
    data_dir = tmp_path / "data"
    index_path = str(tmp_path / "index")
    data_dir.mkdir()
    (data_dir / "a.tsv").write_text(
        line_end.join(["Name\tNote", 'A\t"one\ntwo"', '5" tall\t"x"', ""])
    )
    assert index_job.index_data(spark, str(data_dir), index_path) == 2
    assert_rows(
        StoredIndex(spark, index_path).fields(), [("name", 2, 3), ("note", 2, 3)]
    )
    (data_dir / "b.tsv").write_text("Height\n180\n")
    with pytest.raises(ValueError, match="line 2 of a.tsv"):
        index_job.index_data(spark, str(data_dir), index_path)


def test_missing_index_raises_and_empty_index_returns_no_hits(spark, tmp_path):
    queries = make_queries_df(spark, ["a", "a* +b"])
    with failing_after_write("fields"):
        index_job.index_people(make_people_df(spark, {"name": "a"}), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="search index"):
        search_index(queries, str(tmp_path))
    assert index_job.index_people(make_people_df(spark), str(tmp_path)) == 0
    assert search_index(queries, str(tmp_path)).isEmpty()


def test_lookup_uses_partition_pruning_and_predicate_pushdown(spark, tmp_path):
    index_job.index_people(
        make_people_df(spark, *({"name": f"n{i}"} for i in range(100))), str(tmp_path)
    )
    lookup_terms = materialize_and_measure(
        spark.range(1).select(F.lit("n7").alias("term"))
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        postings_df = (
            StoredIndex(spark, str(tmp_path))
            .lookup(lookup_terms, positions=False)
            .postings
        )
        plan = get_physical_plan(postings_df)
    assert regex.search(r"PartitionFilters: \[[^\]]*bucket#\d+ = \d", plan)
    assert "EqualTo(term,n7)" in plan and "positions" not in plan
    assert_rows(postings_df.select("doc_id"), [(8,)])


@pytest.mark.parametrize("compact_after", [2, 32])
def test_incremental_update_matches_full_rebuild(spark, tmp_path, compact_after):
    updated_path = str(tmp_path / "updated")
    rebuilt_path = str(tmp_path / "fresh")
    index_job.index_people(
        make_people_df(
            spark, {"name": "ant bat"}, {"name": "ant", "aka": "x"}, {"name": "cat"}
        ),
        updated_path,
    )
    first_batch = make_changes_df(
        spark,
        {"row_id": 2, "kind": "delete"},
        {"row_id": 3, "name": "dog"},
        {"row_id": 4, "born": "1"},
    )
    stale_change = {"row_id": 2, "name": "ghost", "changed_at": datetime(2024, 1, 1)}
    second_batch = make_changes_df(
        spark,
        {"change_id": 8, **stale_change},
        {"change_id": 9, "row_id": 3, "name": "bat bat"},
    )
    with failing_after_write("fields"):
        index_job.apply_changes(first_batch, updated_path)
    with settings(spark, {COMPACTION_THRESHOLD.key: compact_after}):
        assert [
            index_job.apply_changes(changes, updated_path)
            for changes in (first_batch, second_batch, first_batch)
        ] == [3, 1, 0]
    rows = [
        {"name": "ant bat"},
        {"row_id": 3, "name": "bat bat"},
        {"row_id": 4, "born": "1"},
    ]
    index_job.index_people(make_people_df(spark, *rows), rebuilt_path)
    for read_table in (
        StoredIndex.documents,
        StoredIndex.postings,
        StoredIndex.terms,
        StoredIndex.fields,
    ):
        assert_rows(
            read_table(StoredIndex(spark, updated_path)),
            read_table(StoredIndex(spark, rebuilt_path)).collect(),
        )
    queries = make_queries_df(spark, ["bat ant dog ghost", "1"])
    assert_rows(
        search_index(queries, updated_path, plain_only=True),
        search_index(queries, rebuilt_path).collect(),
    )
