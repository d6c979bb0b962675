"""Derive linked metadata (WAT) and plain-text conversion (WET) records from WARC responses.

Each derived record references its response in ``WARC-Refers-To`` and copies the response's URI, date and
digests, so it can be traced and verified without the original archive. No shuffle is required.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.llm import warc, web_pages
from biograft.llm.batches import (
    ddl_to_arrow_schema,
    iter_record_batches,
    limit_arrow_batch_size,
    iter_slices,
)
from biograft.llm.warc import Fields

_DERIVED_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, source_payload_digest string, "
    f"problem string, {warc.RECORD_SCHEMA}"
)
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Maps each derived record header to the response header it is copied from.
_INHERITED_HEADERS = {
    "WARC-Target-URI": "warc-target-uri",
    "WARC-Refers-To-Target-URI": "warc-target-uri",
    "WARC-Refers-To-Date": "warc-date",
    "WARC-Refers-To-Block-Digest": "warc-block-digest",
    "WARC-Refers-To-Payload-Digest": "warc-payload-digest",
    "WARC-Truncated": "warc-truncated",
}


def derive_records(records_df: DataFrame) -> DataFrame:
    """Return a ``metadata`` record for each response, plus a ``conversion`` record if it contains text.

    The metadata is JSON with the source's WARC and HTTP headers, its declared digests and whether they match,
    and the page's title, language, meta elements and links. The two records reference each other through
    ``WARC-Concurrent-To``. In addition to ``headers`` and ``block``, rows have ``record_type``, ``record_id``,
    ``refers_to``, ``target_uri``, ``source_payload_digest`` and the source's ``problem``, if any.

    Record ids are derived from the source id, so duplicate responses produce duplicate records. Missing source
    ids and digests are computed from the content. A null, empty or undecodable block produces only a metadata
    record that reports the error. Other record types and other columns are ignored.
    """
    schema = ddl_to_arrow_schema(_DERIVED_SCHEMA)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["block"])
        ):
            fields = map(zip, chunk["names"].to_pylist(), chunk["values"].to_pylist())
            derived_records = map(
                _iter_derived_records, map(list, fields), chunk["block"].to_pylist()
            )
            yield from iter_record_batches(
                (row for rows in derived_records for row in rows), schema, "block"
            )

    valid_headers = F.filter(
        "headers",
        lambda field: F.isnotnull(field["name"]) & F.isnotnull(field["value"]),
    )
    responses_df = records_df.where(warc.header("WARC-Type") == "response").select(
        valid_headers["name"].alias("names"),
        valid_headers["value"].alias("values"),
        F.nvl("block", F.lit(b"")).alias("block"),
    )
    return limit_arrow_batch_size(responses_df).mapInArrow(
        derive_batches, _DERIVED_SCHEMA
    )


def build_derivatives(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Derive records from the WARC files at ``input_path`` and write gzip WARC files to a new ``output_path``."""
    warc.write_warc(derive_records(warc.read_warc(spark, input_path)), output_path)


def _iter_derived_records(fields: Fields, block: bytes) -> Iterator[tuple]:
    source_headers = {name.lower(): value for name, value in reversed(fields)}
    metadata, payload, page = _extract_metadata(fields, source_headers, block)
    for name, content in (
        ("warc-block-digest", block),
        ("warc-payload-digest", payload),
    ):
        if name not in source_headers and content is not None:
            source_headers[name] = warc.digest(content)
    refers_to = source_headers.get("warc-record-id") or warc.record_id(
        json.dumps(source_headers)
    )

    contents = {
        "metadata": (
            "application/json",
            json.dumps(metadata, ensure_ascii=False).encode(),
        )
    }
    if page:
        contents["conversion"] = ("text/plain; charset=utf-8", page.text.encode())
    record_ids = {
        record_type: warc.record_id(f"{record_type} of {refers_to}")
        for record_type in contents
    }
    for record_type, (content_type, content) in contents.items():
        headers = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_ids[record_type]),
            ("WARC-Date", source_headers.get("warc-date", _UNKNOWN_DATE)),
            ("WARC-Refers-To", refers_to),
            *(
                ("WARC-Concurrent-To", other_id)
                for other_type, other_id in record_ids.items()
                if other_type != record_type
            ),
            *(
                (name, source_headers[key])
                for name, key in _INHERITED_HEADERS.items()
                if key in source_headers
            ),
            ("WARC-Block-Digest", warc.digest(content)),
            ("Content-Type", content_type),
            ("Content-Length", str(len(content))),
        ]
        lineage = (
            refers_to,
            source_headers.get("warc-target-uri"),
            source_headers.get("warc-payload-digest"),
            metadata["problem"],
        )
        yield record_type, record_ids[record_type], *lineage, headers, content


def _extract_metadata(
    fields: Fields, source_headers: dict[str, str], block: bytes
) -> tuple[dict, bytes | None, web_pages.Page | None]:
    """Return a response's metadata, payload and parsed page. The payload and page are None if unreadable."""
    digest_checks = {
        "block_matches": warc.digest_matches(
            source_headers.get("warc-block-digest"), block
        ),
        "payload_matches": None,
    }
    metadata, payload, page, error_message = (
        {"warc_headers": fields, "digests": digest_checks},
        None,
        None,
        None,
    )
    try:
        response = web_pages.parse_response(block)
        payload, expected_digest = web_pages.dechunk_body(response), source_headers.get(
            "warc-payload-digest"
        )
        # Some crawlers compute the payload digest before removing chunked transfer encoding, others after.
        matches = warc.digest_matches(expected_digest, payload) or warc.digest_matches(
            expected_digest, response.payload
        )
        digest_checks["payload_matches"] = matches
        metadata["http"] = {
            "status": response.status,
            "headers": response.fields,
            "payload_length": len(payload),
        }
        if page := web_pages.parse_page(response):
            metadata["page"] = {
                name: value for name, value in vars(page).items() if name != "text"
            }
    except web_pages.ResponseDecodeError as error:
        error_message = str(error)
    if source_headers.get("content-length", str(len(block))) != str(len(block)):
        error_message = "the block does not have its stated length"
    metadata["problem"] = error_message or (
        "a digest does not match" if False in digest_checks.values() else None
    )
    return metadata, payload, page
