"""Tests for reading XML dumps: input splits, corrupt record handling, and resuming after a restart."""

import os
import random
import re

import pytest

from biograft.plans import dump_jobs
from biograft.queries import extraction, storage
from biograft.sources import dump
from biograft.sources.dump_records import inspect_files, read_records
from biograft.sources.store import TableStore
from biograft.sources.tables import read_table
from tests.brute_force import parse_xml_element, parse_xml_page
from tests.helpers import (
    assert_rows,
    make_biography,
    failing_after_write,
    make_page_xml,
    settings,
    write_dump,
)

RECORDS_SCHEMA = "record_id bigint, file_name string, record string"

# Synthetic records, most of them intentionally malformed.
EDGE_CASE_RECORDS = [
    "<siteinfo><base>x</base></siteinfo>",
    make_page_xml(1, " A &amp;amp; &#x20011; ", " \n "),
    make_page_xml(2)[:-30],
    make_page_xml(3),
    make_page_xml(4).removesuffix("</page>"),
    make_page_xml(5, "bare & ampersand"),
    make_page_xml(6).replace("</id>", "</di>", 1),
    make_page_xml("x", ns="main").replace("02:30", "25:30"),
    make_page_xml(8, text="a<![CDATA[<b>]]><!-- c -->d").replace(
        "<page>", '<page lang="en"><pagecount>1</pagecount>'
    ),
    make_page_xml(9, text="", ns="-1").replace(
        "<ns>", '<redirect title="A &quot;b&quot;"/><ns>'
    ),
    make_page_xml(10, ns=""),
    make_page_xml(11)[:-3],
    "<page/>",
    make_page_xml(12).replace("</page>", "</page >"),
    make_page_xml(14).replace(
        "<ns>", '<Title>Other</Title><redirect Title="B"/><iD>5</iD><ns>'
    ),
    make_page_xml(15).replace(
        "<ns>", '<dc:title xmlns:dc="urn:test">Other</dc:title><ns>'
    ),
    make_page_xml(3),
    make_page_xml(13)[:60],
]

# Synthetic records containing page tags that are not record boundaries.
AMBIGUOUS_BOUNDARY_RECORDS = [
    make_page_xml(20, text="<![CDATA[a <page> b]]>"),
    make_page_xml(21, text=f"<![CDATA[</page>\n{make_page_xml(22)}\n<Title>]]>"),
    make_page_xml(23).replace("<ns>", "<!-- <page> --><ns>"),
    make_page_xml(24).replace("<ns>", "<?note </page> ?><ns>"),
    make_page_xml(25).replace("<ns>", "<extra><page>3</page></extra><ns>"),
    make_page_xml(26).replace("</page>", "<page/></page>"),
    make_page_xml(27).replace("</page>", "<page>3</page></page>"),
    f"<logitem>{make_page_xml(28)}</logitem>",
    f"<logitem>{make_page_xml(29)}\n{make_page_xml(30)}\n{make_page_xml(31)}</logitem>",
]


def expected_pages(file_name, records):
    return [page for record in records if (page := parse_xml_page(file_name, record))]


def get_rejection_reason(record):
    page = parse_xml_element(record)
    if page is None or page.tag != "page":
        return "malformed" if page is None else "not_page"
    rejection_checks = {
        "no_title": not page.findtext("title"),
        "bad_ns": not re.fullmatch("-?[0-9]+", page.findtext("ns") or ""),
        "no_text": not any(text.text for text in page.findall("revision/text")),
    }
    return next((reason for reason, failed in rejection_checks.items() if failed), None)


def test_corrupt_records_and_files_do_not_affect_valid_pages(spark, tmp_path):
    write_dump(tmp_path / "a.xml", EDGE_CASE_RECORDS)
    write_dump(tmp_path / "b.xml.bz2", EDGE_CASE_RECORDS)
    # Synthetic files that are intentionally unreadable.
    (tmp_path / "c.xml.bz2").write_bytes(b"not compressed at all")
    (tmp_path / "d.xml.gz").write_bytes(b"nor is this")
    (tmp_path / "e.xml").write_bytes(b"")
    (tmp_path / "f.xml.bz2").write_bytes((tmp_path / "b.xml.bz2").read_bytes()[:200])
    expected = expected_pages("a.xml", EDGE_CASE_RECORDS) + expected_pages(
        "b.xml.bz2", EDGE_CASE_RECORDS
    )
    assert_rows(dump.read_dump(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("name", ["big.xml", "big.xml.bz2"])
def test_reads_large_file_in_splits(spark, tmp_path, name):
    rng = random.Random(1)
    records = [
        make_page_xml(page_id, text=rng.randbytes(rng.randrange(1, 150)).hex())
        for page_id in range(4000)
    ]
    write_dump(tmp_path / name, records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_011}):
        pages_df = dump.read_dump(spark, str(tmp_path / name))
        assert pages_df.rdd.getNumPartitions() > 8
        assert_rows(pages_df, expected_pages(name, records))


def test_embedded_page_tags_do_not_split_records(spark, tmp_path):
    records_by_file = {
        "mixed.xml.bz2": [*EDGE_CASE_RECORDS, *AMBIGUOUS_BOUNDARY_RECORDS] * 2,
        "plain.xml": EDGE_CASE_RECORDS[:10],
    }
    for i, record in enumerate(AMBIGUOUS_BOUNDARY_RECORDS):
        records_by_file |= {
            f"alone{i}.xml": [record],
            f"between{i}.xml": [make_page_xml(1), record, make_page_xml(2)],
        }
    records_by_file["unclosed.xml"] = [
        make_page_xml(1, text="<![CDATA[")[:-30],
        make_page_xml(2),
        "<page><!-- cut",
        make_page_xml(3),
    ]
    for name, records in records_by_file.items():
        write_dump(tmp_path / name, records)
    expected = [
        page
        for name, records in records_by_file.items()
        for page in expected_pages(name, records)
    ]
    assert_rows(dump.read_dump(spark, str(tmp_path)), expected)
    assert [
        file.file_name
        for file in inspect_files(spark, str(tmp_path))
        if not file.tangled
    ] == ["plain.xml"]


def test_reads_file_with_ambiguous_boundaries_in_splits_and_reports_malformed_records(
    spark, tmp_path
):
    records = random.Random(2).choices(
        [*AMBIGUOUS_BOUNDARY_RECORDS, make_page_xml(1), make_page_xml(2)[:-30]], k=2000
    )
    write_dump(tmp_path / "a.xml", records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_011}):
        assert_rows(
            dump.read_dump(spark, str(tmp_path)), expected_pages("a.xml", records)
        )
    malformed_df = dump.diagnose_records(read_records(spark, str(tmp_path))).where(
        "reason = 'malformed'"
    )
    assert malformed_df.count() == records.count(make_page_xml(2)[:-30])


def test_phrase_filter_matches_across_character_references_comments_and_cdata(
    spark, tmp_path
):
    texts = [
        "{{Infobox",
        "&#123;{Infobox",
        "{{Info<!-- -->box",
        "{<![CDATA[{]]>Infobox",
        "nothing",
    ]
    write_dump(
        tmp_path / "a.xml",
        [make_page_xml(page_id, text=text) for page_id, text in enumerate(texts)],
    )
    pages_df = dump.read_dump(spark, str(tmp_path), mentioning=["{{Infobox"])
    assert_rows(pages_df.select("page_text"), [("{{Infobox",)] * 4)


def test_missing_dump_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        dump.read_dump(spark, str(tmp_path / "absent"))


def test_stores_each_record_once_as_valid_or_quarantined(spark, tmp_path):
    texts = [
        *EDGE_CASE_RECORDS,
        *AMBIGUOUS_BOUNDARY_RECORDS,
        make_page_xml(1) + "junk",
        make_page_xml(1) * 2,
    ]
    texts += ["<a/><a></a>", "<a></a><a></a>", "<a />", "", "text"]
    records_df = spark.createDataFrame(
        [(record_id, "f", text) for record_id, text in enumerate(texts)], RECORDS_SCHEMA
    )
    quarantined_df = dump_jobs.quarantine_records(records_df, str(tmp_path))
    assert_rows(
        quarantined_df.select("record", "reason"),
        [
            (text, get_rejection_reason(text))
            for text in texts
            if get_rejection_reason(text)
        ],
    )
    expected_statuses = [
        (record_id, "quarantined" if get_rejection_reason(text) else "sound")
        for record_id, text in enumerate(texts)
    ]
    assert_rows(
        TableStore(spark, str(tmp_path)).read("records").select("record_id", "verdict"),
        expected_statuses,
    )
    assert_rows(dump.pages_from_records(records_df), expected_pages("f", texts))


def test_matches_reference_xml_parser_on_sample_records(spark, tables):
    rows = tables.rows("dump_xml")
    pages = [
        page
        for row in rows
        if (page := parse_xml_page(row["file_name"], row["record"]))
    ]
    assert_rows(
        dump.pages_from_records(read_table(spark, tables.folder, "dump_xml")), pages
    )
    expected_quarantined = [
        (r["record_id"], r["file_name"], get_rejection_reason(r["record"]), r["record"])
        for r in rows
        if get_rejection_reason(r["record"])
    ]
    assert_rows(
        storage.quarantine_dump_records(spark, tables.folder), expected_quarantined
    )


def test_extraction_resumes_without_skipping_or_reprocessing_files(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    table_path = str(tmp_path / "table")
    dump_dir.mkdir()
    assert dump_jobs.extract_dump(spark, str(dump_dir), table_path).count() == 0
    for page_id in range(3):
        write_dump(
            dump_dir / f"part [{page_id}].xml",
            [make_page_xml(page_id, text=make_biography())] * 2,
        )
    assert (
        dump_jobs.extract_dump(
            spark, str(dump_dir), table_path, files_per_batch=1, stop_after=1
        ).count()
        == 2
    )

    with failing_after_write("profiles"):
        dump_jobs.extract_dump(spark, str(dump_dir), table_path)
    assert TableStore(spark, table_path).read("profiles").count() == 2

    # Change the processed file's content but keep its size and mtime, to detect whether it is read again.
    processed_path = dump_dir / "part [0].xml"
    original_stat = processed_path.stat()
    write_dump(processed_path, [make_page_xml(9, text=make_biography())] * 2)
    os.utime(processed_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    expected = [(f"part [{page_id}].xml", page_id) for page_id in range(3)] * 2
    for _ in range(2):
        assert_rows(
            dump_jobs.extract_dump(spark, str(dump_dir), table_path).select(
                "file_name", "page_id"
            ),
            expected,
        )


@pytest.mark.parametrize("name", ["b.xml", "b.xml.bz2"])
def test_reprocesses_partially_copied_file_once_complete(spark, tmp_path, name):
    dump_dir = tmp_path / "dump"
    table_path = str(tmp_path / "table")
    dump_dir.mkdir()
    write_dump(dump_dir / "a.xml", [make_page_xml(0, text=make_biography())])
    write_dump(
        dump_dir / name,
        [make_page_xml(page_id, text=make_biography()) for page_id in range(1, 5)],
    )
    full_content = (dump_dir / name).read_bytes()
    (dump_dir / name).write_bytes(full_content[: len(full_content) // 2])
    assert dump_jobs.extract_dump(spark, str(dump_dir), table_path).count() < 5
    (dump_dir / name).write_bytes(full_content)
    for _ in range(2):
        assert_rows(
            dump_jobs.extract_dump(spark, str(dump_dir), table_path).select("page_id"),
            zip(range(5)),
        )
    assert TableStore(spark, table_path).snapshot().number == 2


def test_profile_diff_reports_changes_between_dumps(spark, tmp_path):
    cook_bio = make_biography(occupation="cook")
    poet_bio = make_biography(occupation="poet")
    old_pages = [
        (1, title, "0", {"id": 1, "text": {"_value": cook_bio}})
        for title in ("Changed", "Lost", "Same", "Absent")
    ]
    schema = "page_id bigint, title string, ns string, revision struct<id bigint, text struct<_value string>>"
    spark.createDataFrame(old_pages, schema).write.parquet(
        str(tmp_path / "dump_pages.parquet")
    )
    new_pages = {
        "Changed": poet_bio,
        "Lost": "blanked",
        "Same": cook_bio,
        "New": poet_bio,
    }
    records = [
        (page_id, "f", make_page_xml(page_id, *page))
        for page_id, page in enumerate(new_pages.items())
    ]
    spark.createDataFrame(records, RECORDS_SCHEMA).write.parquet(
        str(tmp_path / "dump_xml.parquet")
    )
    diff_df = extraction.dump_profile_diff(spark, str(tmp_path))
    expected = [
        ("Changed", "cook", "poet", "changed"),
        ("Lost", "cook", None, "lost"),
        ("New", None, "poet", "gained"),
    ]
    assert_rows(diff_df.where("field = 'occupation'").drop("field"), expected)
    assert diff_df.count() == 9
