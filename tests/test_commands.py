"""End-to-end tests for the CLI commands and the resumable workflow."""

import csv

import pytest

from biograft.cli import main
from biograft.plans.workflow import Workflow
from biograft.queries import catalog
from biograft.streaming.requests import SearchSessionsJob
from tests.helpers import (
    assert_rows,
    make_biography,
    failing_after_write,
    make_page_xml,
    make_pages_df,
    make_people_df,
    make_queries_df,
    make_requests_df,
    write_dump,
)


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out.splitlines()

    return run_cli


def read_output_rows(output_dir):
    return [
        row
        for part_file in output_dir.glob("part-*")
        for row in csv.DictReader(part_file.open(), delimiter="\t")
    ]


def test_merge_index_and_search(command, tmp_path):
    curated_path, dump_path, output_dir, index_dir = (
        tmp_path / name for name in ("people.tsv", "dump.xml.bz2", "output", "index")
    )
    # Synthetic people and pages; the last record is intentionally truncated.
    curated_path.write_text(
        "Height\tName\tOccupation\n1.80\tAnn O'Hara\tcook\n\tBo O'Neill\t \n"
    )
    text = make_biography(
        'Ann is a [[poet]] of "Ulm". More.',
        birth_date="1900-1-2",
        occupation="[[poet]]",
    )
    write_dump(
        dump_path,
        [
            make_page_xml(1, "Ann O'Hara", text),
            make_page_xml(2, "Bo O'Neill (spy)", text),
            make_page_xml(3)[:50],
        ],
    )
    for _ in range(2):
        report = dict(
            line.split(": ")
            for line in command("merge", curated_path, dump_path, output_dir)
        )
    expected_counts = {
        "curated_rows": "2",
        "distinct_names": "2",
        "profiles": "1",
        "matched_rows": "1",
        "output_rows": "2",
    }
    assert report == expected_counts | {
        "fields_updated": "1",
        "match_pct": "50.0",
        "refused_files": "0",
        "case_clashes": "[]",
    }
    header = ["Height", "Name", "Occupation", "Born", "Birthplace", "Description"]
    enriched_row = [
        "1.80",
        "Ann O'Hara",
        "poet",
        "1900-01-02",
        "",
        'Ann is a poet of "Ulm".',
    ]
    expected = [
        list(zip(header, row))
        for row in (["", "Bo O'Neill", "", "", "", ""], enriched_row)
    ]
    assert sorted(list(row.items()) for row in read_output_rows(output_dir)) == expected

    assert command("index", output_dir, index_dir) == ["documents: 2"]
    summary, top_hit = command("search", index_dir, "O'Hara height:1.80 cook")
    assert summary == "matches: 1" and top_hit.endswith(
        """Ann O'Hara: Ann is a poet of "Ulm"."""
    )
    assert command("search", index_dir, "b?")[1].split() == [
        "1",
        "1.0000",
        "Bo",
        "O'Neill:",
        "N/A",
    ]
    assert command("search", index_dir, "(broken") == ["matches: 0"]
    assert command("extract", dump_path, tmp_path / "profiles") == ["profiles: 1"]


def test_invalid_input_fails_before_writing_output(command, tmp_path):
    curated_path, dump_path, output_dir = (
        tmp_path / name for name in ("people.tsv", "dump.xml", "output")
    )
    curated_path.write_text("Title\nA\n")
    assert "No page dump" in command(
        "merge", curated_path, dump_path, output_dir, status=1
    )
    write_dump(dump_path, [])
    assert "No curated table" in command(
        "merge", tmp_path / "absent", dump_path, output_dir, status=1
    )
    assert "Name column" in command(
        "merge", curated_path, dump_path, output_dir, status=1
    )
    curated_path.write_text("Name\toccupation\nA\tcook\n")
    assert "['occupation'] differ only in case" in command(
        "merge", curated_path, dump_path, output_dir, status=1
    )
    assert "No data to index" in command(
        "index", tmp_path / "absent", output_dir, status=1
    )
    assert "No finished search index" in command("search", output_dir, "a", status=1)
    assert "PATH_NOT_FOUND" in command(
        "run", "merge_report", tmp_path, output_dir, status=1
    )
    assert not output_dir.exists()


def test_merge_reports_rejected_files_and_allowed_case_conflicts(command, tmp_path):
    curated_dir = tmp_path / "lists"
    dump_path = tmp_path / "dump.xml"
    curated_dir.mkdir()
    for name, header in {"a": "Name\tborn", "b": "name", "c": "Title"}.items():
        (curated_dir / f"{name}.tsv").write_text(f"{header}\nA\n")
    write_dump(dump_path, [])
    report = command(
        "merge", curated_dir, dump_path, tmp_path / "output", "--allow-case-clashes"
    )
    assert report[-2:] == ["refused_files: 2", "case_clashes: ['born']"]


def test_jobs_are_listed_and_run_by_name(spark, command, tmp_path):
    job_names = [line.split()[0] for line in command("jobs") if line.startswith(" ")]
    assert (
        job_names[: len(catalog.get_all_jobs())] == list(catalog.get_all_jobs())
        and "search_sessions" in job_names
    )
    requests_path = tmp_path / "search_requests.parquet"
    make_requests_df(spark, {"query_text": "(a", "visitor_id": 1}).write.parquet(
        str(requests_path)
    )
    command("run", "check_query_syntax", tmp_path, tmp_path / "problems")
    assert_rows(spark.read.parquet(str(tmp_path / "problems")), [("(a", 1, "brackets")])
    command("stream", "search_sessions", tmp_path, requests_path, tmp_path / "sessions")
    assert SearchSessionsJob(spark, str(tmp_path / "sessions")).read().count() == 1


def test_workflow_reuses_completed_stages(spark, tmp_path):
    people_df = make_people_df(spark, {"name": "A", "occupation": "cook"})
    pages_df = make_pages_df(
        spark,
        *(
            {"title": "A", "page_text": make_biography(lead, occupation="poet")}
            for lead in ("Z.", "B.")
        ),
    )
    queries_df = make_queries_df(spark, ["poet", "cook"])
    workflow = Workflow(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="enriched table"):
        workflow.index()
    with failing_after_write("terms"):
        workflow.run(people_df, pages_df, queries_df)
    with pytest.raises(FileNotFoundError, match="search index"):
        workflow.search(queries_df)
    hits_df = Workflow(spark, str(tmp_path)).run(
        make_people_df(spark), pages_df, queries_df
    )
    assert_rows(hits_df.drop("score", "name"), [(0, 1, 1, "B.", 2), (0, 2, 1, "Z.", 2)])
    workflow.merge(people_df, make_pages_df(spark))
    assert_rows(
        workflow.run(people_df, pages_df, queries_df).select("query_id", "description"),
        [(1, "N/A")],
    )
    results_version = workflow.results.snapshot().number
    workflow.run(people_df, pages_df, queries_df)
    assert workflow.results.snapshot().number == results_version
    assert_rows(
        workflow.run(
            people_df, pages_df, make_queries_df(spark, ["coo*", "poet"])
        ).select("query_id"),
        [(0,)],
    )
    assert workflow.run(
        people_df, pages_df, make_queries_df(spark, ["coo*", "poet"]), plain_only=True
    ).isEmpty()
