"""Tests for reading, validating and writing TSV files."""

import csv
import logging
import random
import shutil

import pytest

from biograft.queries import storage
from biograft.sources import curated, tsv
from biograft.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_rows, settings

EDGE_CASE_CELLS = [
    "a\rb",
    "a\r\nb",
    "\n",
    " ",
    "  a ",
    "\t",
    '"',
    '""',
    'a"b',
    '"a"',
    "\\",
    '\\"',
]
EDGE_CASE_CELLS += ["NULL", "\\N", "#x", "𠀑", "", None]


def test_edge_case_cells_round_trip(spark, tmp_path):
    rows = [(value, row_id, value) for row_id, value in enumerate(EDGE_CASE_CELLS)]
    df = spark.createDataFrame(rows, "first string, id bigint, last string")
    path = tmp_path / "out"
    for _ in range(2):
        tsv.write_tsv(df, str(path))
    assert_rows(
        tsv.read_tsv(spark, str(path), df.schema),
        [(a or None, n, b or None) for a, n, b in rows],
    )
    csv_rows = []
    for part in path.glob("part-*.tsv"):
        with part.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file, delimiter="\t")
    assert {int(row["id"]): row["last"] for row in csv_rows} == {
        n: value or "" for _, n, value in rows
    }


def test_random_special_characters_round_trip(spark, tmp_path):
    rng = random.Random(1)
    cells = [
        "".join(rng.choices('a"\0\\\t\n\r #é', k=rng.randrange(1, 7)))
        for _ in range(6000)
    ]
    df = spark.createDataFrame(
        list(zip(range(3000), cells[::2], cells[1::2])), "id bigint, a string, b string"
    )
    tsv.write_tsv(df, str(tmp_path))
    assert_rows(tsv.read_tsv(spark, str(tmp_path), df.schema), df.collect())


def test_write_tsv_writes_header_for_empty_dataframe(spark, tmp_path):
    tsv.write_tsv(spark.createDataFrame([], "a string, b string"), str(tmp_path))
    assert [part.read_text() for part in tmp_path.glob("part-*")] == ["a\tb\n"]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_tsv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        tsv.write_tsv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_tsv_does_not_overwrite_output_of_another_run(spark, tmp_path):
    tsv.write_tsv(spark.range(3), str(tmp_path / "own"))
    previous_output = shutil.copytree(tmp_path / "own", tmp_path / "earlier")
    with pytest.raises(FileExistsError, match="this run did not write"):
        tsv.write_tsv(spark.range(1), str(previous_output))
    assert tsv.read_tsv(spark, str(previous_output), "id bigint").count() == 3


def test_read_lines_preserves_line_numbers_across_splits(
    spark, tmp_path, join_strategy
):
    (tmp_path / "big.tsv").write_text(
        "".join(f"line {line_no}\r\n" for line_no in range(1, 3001))
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_df = tsv.read_lines(spark, str(tmp_path / "big.tsv"))
    assert_rows(
        lines_df.drop("line_id"),
        [("big.tsv", line_no, f"line {line_no}") for line_no in range(1, 3001)],
    )


def test_read_people_uses_per_file_headers(spark, tmp_path, caplog):
    header = "\ufeffBorn\tName\tName\n"
    (tmp_path / "a.tsv").write_text(
        header + '1\t"A\t""x"""\tlater\textra\n \t\n\n2\n""\tB"b\\\nBorn\tName\n'
    )
    (tmp_path / "b.tsv").write_text("Name\tKnown For\n NULL \t\\N\n")
    (tmp_path / "c.tsv").write_text("name\nrefused\n")
    (tmp_path / "d.tsv").write_text("Title\nrefused too\n")
    with caplog.at_level(logging.WARNING):
        people_df = curated.read_people(spark, str(tmp_path))
    assert "c.tsv" in caplog.text and "d.tsv" in caplog.text
    expected = [
        ("a.tsv", 'A\t"x"', "1", None),
        ("a.tsv", None, "2", None),
        ("a.tsv", 'B"b\\', None, None),
        ("a.tsv", "Name", "Born", None),
        ("b.tsv", " NULL ", None, "\\N"),
    ]
    assert_rows(people_df.select("file_name", "name", "born", "known_for"), expected)


def test_read_people_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        curated.read_people(spark, str(tmp_path / "absent"))


def test_people_from_lines_matches_brute_force(spark, tables):
    expected = brute_force.parse_people_files(tables.rows("people_files"))
    assert_rows(
        curated.people_from_lines(
            read_table(spark, tables.folder, "people_files")
        ).drop("line_id"),
        expected,
    )


def test_check_people_files_matches_brute_force(spark, tables):
    expected_columns = ["Name", "Born", "Occupation", "Birthplace", "Description"]
    expected = []
    for file_name, (header_line, *body) in brute_force.group_lines_by_file(
        tables.rows("people_files")
    ).items():
        header, data = brute_force.split_tsv_line(header_line), [
            line for line in body if line.strip(" \t")
        ]
        width_diffs = [
            len(brute_force.split_tsv_line(line)) - len(header) for line in data
        ]
        missing_columns = ",".join(
            column for column in expected_columns[1:] if column not in header
        )
        case_mismatch = any(
            cell not in expected_columns and cell.capitalize() in expected_columns
            for cell in header
        )
        ragged_counts = sum(diff < 0 for diff in width_diffs), sum(
            diff > 0 for diff in width_diffs
        )
        counts = (
            len(body) - len(data),
            len(data),
            *ragged_counts,
            len(data) - len(set(data)),
        )
        expected.append(
            (file_name, "Name" in header, missing_columns, case_mismatch, *counts)
        )
    assert_rows(storage.check_people_files(spark, tables.folder), expected)


def test_validate_files_handles_missing_header_or_body(spark):
    rows = [(1, "headless", 2, "a"), (2, "bare", 1, "NAME\tBorn")]
    lines_df = spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no int, line string"
    )
    expected = [
        (
            "headless",
            False,
            "Born,Occupation,Birthplace,Description",
            False,
            0,
            1,
            0,
            1,
            0,
        ),
        ("bare", False, "Occupation,Birthplace,Description", True, 0, 0, 0, 0, 0),
    ]
    assert_rows(curated.validate_files(lines_df), expected)
