"""Split XML dump files into records, reading input splits in parallel.

Spark's XML source reads each file in one task. This module instead uses the text source to split files into
fragments at ``</page>``, which also works for bzip2 files. That is correct as long as page tags only delimit
records. A quick first pass flags files where they may not as ``tangled``: a page tag appears in a comment or
CDATA section, or a page is nested in another element. The fragments of those files are reassembled.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from biograft.runtime import files
from biograft.runtime.scratch import evaluate_once
from biograft.runtime.session import pickle_module_by_value
from biograft.sources.lines import add_line_numbers, scan_lines

# Fragments per reassembly block, and the overlap on each side. A record cannot span more fragments than this.
FRAGMENTS_PER_BLOCK = 1000

_PAGE_START_PATTERN = r"<page[\s/>]"
_PAGE_END_TAG = "</page>"
_SECTION_DELIMITERS = {"!--": "-->", r"!\[CDATA\[": r"\]\]>", r"\?": r"\?>"}
_TAG_IN_SECTION_PATTERN = "|".join(
    f"{start}(?:(?!{end}|</?page).)*+(?!{end})"
    for start, end in _SECTION_DELIMITERS.items()
)
_FEED_CHUNK_BYTES = 8192
_START_TAG_PATTERN = re.compile(rb"<([^\s<>/!?]+)")


def inspect_files(
    spark: SparkSession, path: str, file_names: Sequence[str] | None = None
) -> list[Row]:
    """Return each readable ``file_name`` with the flags ``tangled`` (needs reassembly) and ``complete`` (root is closed)."""
    files.require_exists(spark, path, "page dump")
    line = F.col("line")
    gap = F.col("gap")
    position = F.struct("split", "line_id")

    def count_tags(pattern: str) -> Column:
        return F.regexp_count(gap, F.lit(pattern))

    lines = scan_lines(spark, path, _PAGE_END_TAG, file_names, tolerant=True)
    fragments = evaluate_once(
        lines, gap=F.regexp_extract(line, rf"(?s)\A.*?(?={_PAGE_START_PATTERN}|\z)", 0)
    )
    net_closed_tags = count_tags("</|/>") - count_tags("<[^/!?]")
    fragment_stats = fragments.select(
        "file_name",
        position.alias("place"),
        net_closed_tags.alias("closed"),
        ((net_closed_tags != 0) | (F.octet_length(gap) == F.octet_length(line)))
        .cast("int")
        .alias("uneven"),
        line.rlike(
            rf"(?s)<(?:{_TAG_IN_SECTION_PATTERN}|/page\s|page(?:\s[^<>]*)?/>)"
        ).alias("hides"),
        F.regexp_extract(gap, r"<([^\s<>/!?]+)", 1).alias("opens"),
        F.regexp_extract(
            F.substring_index(line, "<", -1), r"\A/([^\s>]+)\s*>\s*\z", 1
        ).alias("closes"),
    )
    boundaries = {
        name: F.struct("place", "closed", "uneven", name)
        for name in ("opens", "closes")
    }
    file_stats = fragment_stats.groupBy("file_name").agg(
        F.min(boundaries["opens"]).alias("first"),
        F.max(boundaries["closes"]).alias("last"),
        F.sum("uneven").alias("uneven"),
        F.bool_or("hides").alias("hides"),
    )
    return file_stats.selectExpr(
        "file_name",
        "hides OR uneven > first.uneven + last.uneven OR last.closed > 1 AS tangled",
        "first.opens != '' AND first.opens = last.closes AS complete",
    ).collect()


def read_records(
    spark: SparkSession, path: str, file_infos: Sequence[Row] | None = None
) -> DataFrame:
    """Return ``file_name`` and ``record`` for each page record, valid or malformed, in the files of ``file_infos``."""
    file_infos = inspect_files(spark, path) if file_infos is None else file_infos
    splittable_files, files_to_reassemble = (
        [info.file_name for info in file_infos if info.tangled == flag]
        for flag in (False, True)
    )
    # A truncated record has no end tag, so it shares a fragment with the next record.
    record_col = F.explode(
        F.split(F.concat("line", F.lit(_PAGE_END_TAG)), f"(?={_PAGE_START_PATTERN})")
    ).alias("record")
    records = scan_lines(
        spark, path, _PAGE_END_TAG, splittable_files, tolerant=True
    ).select("file_name", record_col)
    if files_to_reassemble:
        records = records.unionByName(
            _reassemble_records(
                add_line_numbers(
                    scan_lines(
                        spark, path, _PAGE_END_TAG, files_to_reassemble, tolerant=True
                    )
                )
            )
        )
    return records.where(
        F.substring("record", 1, len("<page>")).rlike(_PAGE_START_PATTERN)
    )


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Reassemble numbered fragments into top-level elements. Each block emits those that start in its own fragments."""

    def extract_block_records(
        key: tuple[pa.Scalar, pa.Scalar], block: pa.Table
    ) -> pa.Table:
        block = block.sort_by("line_no")
        parts = [line + _PAGE_END_TAG.encode() for line in block["line"].to_pylist()]
        data = b"".join(parts)
        end_offsets = list(accumulate(map(len, parts)))
        owner_blocks = block["home"].to_pylist()
        spans = _find_top_level_spans(
            data, starts_file=block["line_no"][0].as_py() == 1
        )
        block_records = [
            data[start:end]
            for start, end in spans
            if owner_blocks[bisect_right(end_offsets, start)] == key[1].as_py()
        ]
        return pa.table(
            {
                "file_name": pa.repeat(key[0], len(block_records)),
                "record": pa.array(block_records, pa.binary()),
            }
        )

    pickle_module_by_value(__name__)
    owner_block = F.floor(F.col("line_no") / FRAGMENTS_PER_BLOCK)
    block_cols = {
        "line": F.col("line").cast("binary"),
        "home": owner_block,
        "block": F.explode(F.sequence(owner_block - 1, owner_block + 1)),
    }
    blocks = fragments.withColumns(block_cols).groupBy("file_name", "block")
    records = blocks.applyInArrow(
        extract_block_records, "file_name string, record binary"
    )
    return records.withColumn("record", F.col("record").cast("string"))


def _find_top_level_spans(data: bytes, starts_file: bool) -> Iterator[tuple[int, int]]:
    """Yield the byte spans of the root's well-formed children, and of malformed pages up to the next page tag."""
    malformed_offsets = set()
    position = 0
    next_page_pattern = re.compile(rf"{_PAGE_START_PATTERN}|\Z".encode())
    while tag := _START_TAG_PATTERN.search(data, position):
        is_root = starts_file and position == 0 and tag[1] != b"page"
        end = (
            None
            if is_root or tag.start() in malformed_offsets
            else _find_element_end(data, tag.start(), malformed_offsets)
        )
        if end or tag[1] == b"page":
            yield tag.start(), end or next_page_pattern.search(data, tag.end()).start()
        position = end or tag.end()


def _find_element_end(
    data: bytes, start: int, malformed_offsets: set[int]
) -> int | None:
    """Return the element's end offset. If it is malformed, add all unclosed elements to ``malformed_offsets`` instead."""
    parser, open_offsets = expat.ParserCreate(), []

    def handle_end_element(_: str) -> None:
        open_offsets.pop()
        if not open_offsets:
            raise StopIteration(start + parser.CurrentByteIndex)

    parser.StartElementHandler = lambda *_: open_offsets.append(
        start + parser.CurrentByteIndex
    )
    parser.EndElementHandler = handle_end_element
    try:
        for offset in range(start, len(data), _FEED_CHUNK_BYTES):
            parser.Parse(data[offset : offset + _FEED_CHUNK_BYTES])
        parser.Parse(b"", True)
    except StopIteration as stop:
        is_self_closing = (
            data.endswith(b"/>", start, stop.value)
            and data.rfind(b"<", start, stop.value) == start
        )
        return stop.value if is_self_closing else data.index(b">", stop.value) + 1
    except expat.ExpatError:
        malformed_offsets.update(open_offsets)
    return None
