"""Read and write WARC files (ISO 28500) as DataFrames with one row per record.

Each record has ``headers``, an ordered list of name-value fields, and ``block``, its binary content.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.llm.batches import (
    with_arrow_columns,
    ddl_to_arrow_schema,
    iter_record_batches,
    limit_arrow_batch_size,
)
from biograft.runtime import files

Fields = list[tuple[str, str]]

RECORD_SCHEMA = "headers array<struct<name string, value string>>, block binary"

# Lookahead limit for finding the end of a record whose block contains the record delimiter.
MAX_REASSEMBLED_BYTES = 256 * 1024 * 1024

_BLANK_LINE = b"\r\n\r\n"
_RECORD_DELIMITER = _BLANK_LINE + b"WARC/1."
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_FILE_EXTENSIONS = {"none": ".warc", "gzip": ".warc.gz"}


def header(name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is missing."""
    return F.get(
        F.filter(
            "headers", lambda field: field["name"].rlike(f"(?i)^{re.escape(name)}$")
        ),
        0,
    )["value"]


def get_field_value(fields: Fields, name: str) -> str | None:
    """Return the first value of the named field (case-insensitive), or ``None`` if it is missing."""
    return next((value for key, value in fields if key.lower() == name.lower()), None)


def parse_fields(header_bytes: bytes) -> Fields:
    """Parse the ``name: value`` lines of a WARC or HTTP header, unfolding continuation lines."""
    split_lines = (
        line.partition(":")
        for line in _LINE_CONTINUATION.sub(
            " ", header_bytes.decode(errors="replace")
        ).split("\n")
    )
    return [
        (name.strip(), value.strip()) for name, colon, value in split_lines if colon
    ]


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Compute a Base32 digest in the ``algorithm:value`` format used by WARC headers."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a labelled Base32 or hex digest. Return ``None`` if it is missing or unsupported."""
    label, _, value = (expected_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.upper().rstrip("=") in (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    )


def record_id(name: str) -> str:
    """Generate a deterministic record id from ``name`` so that task retries are idempotent."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read plain or gzip WARC files from ``path``, adding ``file`` and ``truncated`` columns.

    Files are streamed using the record delimiter as the line separator, and uncompressed files are splittable.
    Blocks that contain the delimiter are reassembled using ``Content-Length``. A record that is cut off by the end
    of its file or split, or that has no length, is returned with the available bytes and flagged as ``truncated``.
    """
    schema_ddl = f"file string, {RECORD_SCHEMA}, truncated boolean"
    arrow_schema = ddl_to_arrow_schema(schema_ddl)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in batches
            for row in zip(batch["split"].to_pylist(), batch["data"])
        )
        for split, split_parts in groupby(parts, key=lambda row: row[0]):
            records = _reassemble_records(data.as_py() for _, data in split_parts)
            yield from iter_record_batches(
                ((split["file_path"], *record) for record in records),
                arrow_schema,
                "block",
            )

    text_df = spark.read.text(
        path, lineSep=_RECORD_DELIMITER.decode(), recursiveFileLookup=True
    )
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    parts_df = text_df.select(split, F.col("value").cast("binary").alias("data"))
    return limit_arrow_batch_size(parts_df).mapInArrow(parse_partition, schema_ddl)


def _reassemble_records(parts: Iterator[bytes]) -> Iterator[tuple[Fields, bytes, bool]]:
    """Yield ``(fields, block, truncated)`` for each record.

    Parts are joined only if ``Content-Length`` ends at a record boundary, so a bad length does not consume later records.
    """
    lookahead = deque()

    def peek_parts() -> Iterator[bytes]:
        yield from lookahead
        for next_part in parts:
            lookahead.append(next_part)
            yield next_part

    while (part := lookahead.popleft() if lookahead else next(parts, None)) is not None:
        header_bytes = part.partition(_BLANK_LINE)[0]
        fields = parse_fields(header_bytes)
        start = len(header_bytes) + len(_BLANK_LINE)
        length_match = re.fullmatch(
            r"[0-9]{1,18}", get_field_value(fields, "Content-Length") or ""
        )
        end = start + int(length_match[0]) if length_match else len(part)
        if 0 < end - len(part) <= MAX_REASSEMBLED_BYTES:
            part = _RECORD_DELIMITER.join(
                [
                    part,
                    *(
                        lookahead.popleft()
                        for _ in range(
                            _count_parts_to_record_end(peek_parts(), end - len(part))
                        )
                    ),
                ]
            )
        yield fields, part[start:end], len(part) < end or not length_match


def _count_parts_to_record_end(parts: Iterable[bytes], remaining_bytes: int) -> int:
    """Count the parts needed to supply exactly ``remaining_bytes``. Return 0 if no record ends there."""
    for count, part in enumerate(parts, 1):
        remaining_bytes -= len(_RECORD_DELIMITER) + len(part)
        if remaining_bytes <= 0:
            return (
                count
                if remaining_bytes == 0 or part[remaining_bytes:] == _BLANK_LINE
                else 0
            )
    return 0


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records to a new directory of WARC 1.1 files, one per partition; ``compression`` is ``gzip`` or ``none``.

    With gzip, each record is a separate member, as the standard recommends, so that archive tools can seek to it.
    ``Content-Length`` is computed from the block. Null blocks are written as empty, fields with a null name or value
    are dropped, and line breaks within a field are replaced with spaces.
    """
    if compression not in _FILE_EXTENSIONS:
        raise ValueError(
            f"Unknown compression '{compression}'; choose from {sorted(_FILE_EXTENSIONS)}"
        )
    block = F.coalesce("block", F.lit(b""))
    fields = F.filter(
        "headers", lambda field: ~field["name"].rlike("(?i)^Content-Length$")
    )
    lines = F.transform(
        fields, lambda field: F.concat(field["name"], F.lit(": "), field["value"])
    )
    sanitized_lines = F.transform(
        lines, lambda line: F.regexp_replace(line, r"[\r\n]+", " ")
    )
    header_text = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        sanitized_lines,
        F.format_string("Content-Length: %d", F.length(block)),
    )
    output_df = records.select(
        F.concat(header_text.cast("binary"), F.lit(_BLANK_LINE), block).alias("data")
    )
    terminator = _BLANK_LINE.decode()
    if compression == "gzip":
        output_df = with_arrow_columns(
            output_df, _to_gzip_members, ["data"], "member binary"
        ).select("member")
        terminator = "\0"
    output_df.select(output_df[0].cast("string")).write.text(
        path, compression="none", lineSep=terminator
    )
    files.change_extensions(
        records.sparkSession, path, ".txt", _FILE_EXTENSIONS[compression]
    )


def _to_gzip_members(records: pa.Array) -> list[list[bytes]]:
    """Gzip each record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A member ends with the most significant byte of its uncompressed size. If that is nonzero, append an empty member.
    """
    members = (
        gzip.compress(record.as_py() + _BLANK_LINE, compresslevel=6, mtime=0)
        for record in records
    )
    return [
        [
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            for member in members
        ]
    ]
