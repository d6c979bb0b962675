"""Tests that WARC files round-trip and derived records reference their source responses. All records are synthetic."""

import gzip
import hashlib
import json
import time
import zlib

import pytest

from biograft.llm import warc, web_pages
from biograft.llm.derivatives import build_derivatives, derive_records
from tests.helpers import get_physical_plan, settings
from tests.llm.samples import make_df, add_conflicting_columns

PAGE_HTML = """<!DOCTYPE html><html lang=fr><head><title> Café &amp; co </title><meta name="robots" content='a>b'>
<script>var end = "</p>";</script><style>p {}</style></head><body><!-- <p>hidden</p> --><h1>Menu</h1>
<p>Th<b>é</b>   1 &lt; 2,\n3 < 4<br><a HREF="/a?x=1&amp;y=2">suite</a></p>
<table><tr><td>a</td><td>b</td></tr></table>"""
PAGE_TEXT = "Menu\nThé 1 < 2, 3 < 4\nsuite\na b"


def make_http_response(body, *headers):
    return b"\r\n".join([b"HTTP/1.1 200 OK", *headers, b"", body])


def make_response_record(name, block, **extra_headers):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-03-01T12:00:00Z",
    }
    headers["WARC-Target-URI"] = f"https://example.org/{name}"
    return [
        *headers.items(),
        *((key.replace("_", "-"), value) for key, value in extra_headers.items()),
    ], block


def serialize_record(headers, block):
    lines = [
        "WARC/1.0",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip_preserves_arbitrary_blocks(spark, tmp_path, compression):
    nested_record = serialize_record(*make_response_record("inner", b"x"))
    blocks = [
        b"",
        None,
        bytes(range(256)),
        b"\r\n\r\n",
        nested_record * 2,
        b"a\r\n\r\nWARC/1.",
        b"y" * 3_000_000,
        b"\r\n",
    ]
    records = [
        make_response_record(i, block, Note="two\r\nlines")
        for i, block in enumerate(blocks)
    ]
    warc.write_warc(
        make_df(spark, warc.RECORD_SCHEMA, records).coalesce(2),
        str(tmp_path / "out"),
        compression,
    )
    result_df = warc.read_warc(spark, str(tmp_path / "out"))
    result_df = result_df.select(
        warc.header("warc-record-id"), warc.header("Note"), "block", "truncated"
    )
    assert sorted(result_df.collect()) == [
        (f"<urn:test:{i}>", "two lines", block or b"", False)
        for i, block in enumerate(blocks)
    ]


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    blocks = [b"first", b"", b"z" * 2**24, b"last"]
    records_df = make_df(
        spark,
        warc.RECORD_SCHEMA,
        [make_response_record(i, block) for i, block in enumerate(blocks)],
    )
    warc.write_warc(records_df.coalesce(1), str(tmp_path / "out"))
    [output_path] = (tmp_path / "out").glob("part-*.warc.gz")
    remaining_bytes = output_path.read_bytes()
    members = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(
            decompressor.decompress(remaining_bytes).replace(b"WARC/1.1", b"WARC/1.0")
        )
        assert decompressor.eof
        remaining_bytes = decompressor.unused_data
    assert list(filter(None, members)) == [
        serialize_record(*make_response_record(i, block))
        for i, block in enumerate(blocks)
    ]
    assert [
        row.block for row in warc.read_warc(spark, str(output_path)).collect()
    ] == blocks


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_warc(make_df(spark, warc.RECORD_SCHEMA, []), str(tmp_path / "out"))
    assert warc.read_warc(spark, str(tmp_path / "out")).collect() == []


def test_reads_uncompressed_file_in_splits_and_flags_truncated_record(spark, tmp_path):
    content = b"".join(
        serialize_record(*make_response_record(i, b"z" * 500)) for i in range(200)
    )
    (tmp_path / "cut.warc").write_bytes(content[:-100])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        records_df = warc.read_warc(spark, str(tmp_path))
        assert records_df.rdd.getNumPartitions() > 4
        actual = sorted((len(row.block), row.truncated) for row in records_df.collect())
    assert actual == [(404, True)] + [(500, False)] * 199


def test_invalid_content_length_does_not_affect_adjacent_records(spark, tmp_path):
    valid_record = serialize_record(*make_response_record("sound", b"12345"))
    corrupt_records = [
        valid_record.replace(b"Length: 5", b"Length: %s" % invalid_length)
        for invalid_length in (b"400", b"99999", b"9" * 15, b"?")
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(record + valid_record * 3 for record in corrupt_records)
    )
    actual = warc.read_warc(spark, str(tmp_path)).select("block", "truncated").collect()
    assert actual == [(b"12345", True), *[(b"12345", False)] * 3] * 4


def test_build_derivatives_end_to_end(spark, tmp_path):
    block = make_http_response(
        PAGE_HTML.encode(),
        b"Content-Type: text/html",
        b"Set-Cookie: a",
        b"Set-Cookie: b,\r\n c",
    )
    digests = {"WARC_Block_Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    source_headers, _ = make_response_record(
        "page", block, WARC_Payload_Digest=warc.digest(PAGE_HTML.encode()), **digests
    )
    members = [
        serialize_record([("WARC-Type", "warcinfo")], b"software: none"),
        serialize_record(source_headers, block),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    build_derivatives(spark, str(tmp_path / "crawl.warc.gz"), str(tmp_path / "out"))

    records = [
        (dict(row.headers), row.block)
        for row in warc.read_warc(spark, str(tmp_path / "out")).collect()
    ]
    (metadata_headers, metadata_json), (conversion_headers, text) = records
    assert (
        metadata_headers["WARC-Type"],
        conversion_headers["WARC-Type"],
        text.decode(),
    ) == ("metadata", "conversion", PAGE_TEXT)
    for (headers, content), (sibling_headers, _) in zip(records, reversed(records)):
        assert (
            headers["WARC-Refers-To"] == "<urn:test:page>"
            and headers["WARC-Target-URI"] == "https://example.org/page"
        )
        assert (
            headers["WARC-Concurrent-To"]
            == sibling_headers["WARC-Record-ID"]
            != headers["WARC-Record-ID"]
        )
        assert headers["WARC-Refers-To-Block-Digest"] == digests["WARC_Block_Digest"]
        assert headers["WARC-Block-Digest"] == warc.digest(content)
    metadata = json.loads(metadata_json)
    assert (
        metadata["warc_headers"][:-1] == list(map(list, source_headers))
        and metadata["problem"] is None
    )
    assert metadata["digests"] == {"block_matches": True, "payload_matches": True}
    assert metadata["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert metadata["page"] == {
        "title": "Café & co",
        "language": "fr",
        "metas": [{"name": "robots", "content": "a>b"}],
        "links": [{"element": "a", "url": "/a?x=1&y=2"}],
    }


def test_derive_records_handles_encoded_and_edge_case_responses(spark):
    gzipped_body = gzip.compress("<p>grüß</p>".encode("latin-1"))
    chunked_body = b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        gzipped_body[:5],
        len(gzipped_body) - 5,
        gzipped_body[5:],
    )
    encoding_headers = (
        b"Transfer-Encoding: chunked",
        b"Content-Encoding: gzip",
        b"Content-Type: text/html; charset=ISO-8859-1",
    )
    records = [
        make_response_record(
            "encoded", make_http_response(chunked_body, *encoding_headers)
        ),
        make_response_record(
            "plain",
            make_http_response(
                b"a <b>\xff", b"Content-Type: text/plain; charset=rot13"
            ),
        ),
        make_response_record(
            "image", make_http_response(b"\x89PNG", b"Content-Type: image/png")
        ),
        make_response_record(
            "damaged", make_http_response(b"\xff not gzip", b"Content-Encoding: gzip")
        ),
        make_response_record(
            "altered",
            make_http_response(b"now"),
            WARC_Payload_Digest=warc.digest(b"before"),
        ),
        make_response_record(
            "cut", make_http_response(b"<p>half"), Content_Length="999"
        ),
        make_response_record("long", make_http_response(b"<p>word " * 200_000)),
        make_response_record("null", None, Empty=None),
        *[make_response_record("twice", make_http_response(b""))] * 2,
        ([("warc-type", "response"), None], make_http_response(b"nameless")),
        (None, b"no headers"),
    ]
    derived_df = derive_records(
        add_conflicting_columns(
            make_df(spark, warc.RECORD_SCHEMA, records), "problem", "names", "record_id"
        )
    )
    rows = [
        (row, (row.target_uri or "").rpartition("/")[2]) for row in derived_df.collect()
    ]
    assert "Exchange" not in get_physical_plan(derived_df) and all(
        row.refers_to for row, _ in rows
    )
    assert len(rows) == 19 and len({row.record_id for row, _ in rows}) == 17
    assert {
        name: row.block.decode()
        for row, name in rows
        if row.record_type == "conversion"
    } == {
        "encoded": "grüß",
        "plain": "a <b>\N{REPLACEMENT CHARACTER}",
        "altered": "now",
        "cut": "half",
        "long": "\n".join(["word"] * 200_000),
        "twice": "",
        "": "nameless",
    }
    assert {name for row, name in rows if row.problem} == {
        "damaged",
        "altered",
        "cut",
        "null",
    }
    assert derive_records(make_df(spark, warc.RECORD_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "opening", ["<", "<a ", "<a b='", "<!--", "<script>", "<title></titl", "&#9", "9"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert web_pages.parse_html("seen &#" + opening * 200_000).text.startswith("seen")
    assert time.process_time() - start_time < 5
