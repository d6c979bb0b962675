"""Read XML page dumps as typed rows. Records are parsed independently, so a corrupt one does not affect the others."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from biograft.functions.text import null_if_blank
from biograft.runtime.scratch import evaluate_once
from biograft.sources.dump_records import read_records

_PAGE_SCHEMA = """
    id string, title string, ns string, redirect struct<_title string>,
    revision array<struct<id string, timestamp string, contributor struct<username string, ip string>, text string>>,
    _damaged string
"""
_TIMESTAMP_PATTERN = r"\A\s*(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\s*\z"
_ELEMENT_NAME_PATTERN = r"\A\s*+<([\p{L}_:][^\s/<>&]*+)"
_UNPARSED_SECTION_PATTERN = r"!\[CDATA\[.*?(?:\]\]>|\z)|!--.*?(?:-->|\z)"
_ATTRIBUTE_PREFIX_PATTERN = (
    r"""redirect(?:\s++[a-z]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*+\s++"""
)
_NONSTANDARD_NAME_PATTERN = (
    rf"(?:{_ATTRIBUTE_PREFIX_PATTERN}|/?)(?:[\w.-]++:|[a-z]*+(?=[A-Z]))(\w)"
)


def _parse_page_xml(record: Column) -> Column:
    """Parse a page. ``from_xml`` would read ``Title`` or ``dc:title`` as ``title``, so first double a letter in such names."""
    sanitized = F.regexp_replace(
        record,
        f"(?s)<(?:{_UNPARSED_SECTION_PATTERN}|{_NONSTANDARD_NAME_PATTERN})",
        "$0$1",
    )
    return F.from_xml(
        sanitized,
        _PAGE_SCHEMA,
        {"ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_damaged"},
    )


def _is_valid_record() -> Column:
    return F.col("page").isNotNull() & F.col("page._damaged").isNull()


def _select_page_columns(parsed: DataFrame) -> DataFrame:
    """Flatten a parsed page into typed columns, using its last (most recent) revision."""
    revision = F.try_element_at("page.revision", F.lit(-1))
    author = revision.contributor
    return parsed.select(
        "file_name",
        F.col("page.id").try_cast("bigint").alias("page_id"),
        null_if_blank("page.title").alias("title"),
        null_if_blank("page.ns").alias("ns"),
        null_if_blank("page.redirect._title").alias("redirect_title"),
        revision.id.try_cast("bigint").alias("revision_id"),
        F.regexp_extract(revision.timestamp, _TIMESTAMP_PATTERN, 1)
        .try_cast("timestamp_ntz")
        .alias("revised_at"),
        F.coalesce(null_if_blank(author.username), null_if_blank(author.ip)).alias(
            "contributor"
        ),
        null_if_blank(revision.text).alias("page_text"),
    )


def _might_contain_phrases(phrases: Sequence[str]) -> Column:
    """Build a prefilter that is false only if ``record`` cannot contain any phrase, even via numeric entities or CDATA."""
    return reduce(
        or_,
        (
            F.col("record").contains(substring)
            for substring in [*phrases, "&#", "<!", "<?"]
        ),
    )


def read_dump(
    spark: SparkSession,
    path: str,
    inspected_files: Sequence[Row] | None = None,
    mentioning: Sequence[str] = (),
) -> DataFrame:
    """Read pages from the plain or compressed XML files at or below ``path``, or only from ``inspected_files``.

    Unreadable files and corrupt records are skipped; run ``diagnose_records`` on the output of
    ``read_records`` to find those records. A missing path raises ``FileNotFoundError``. Pass phrases as
    ``mentioning`` to drop most pages that contain none of them before parsing.
    """
    records = read_records(spark, path, inspected_files)
    if mentioning:
        records = records.where(_might_contain_phrases(mentioning))
    return _select_page_columns(
        evaluate_once(records, page=_parse_page_xml(F.col("record"))).where(
            _is_valid_record()
        )
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Add ``element``, the name of a record's root element, and the parsed ``page``.

    ``from_xml`` ignores everything after the first element closes. Renaming the record's first and
    last tags turns an early close with trailing content into a tag mismatch that the parser detects.
    """
    record = F.col("record")
    root_pattern = rf"(?s){_ELEMENT_NAME_PATTERN}(?![^<>]*/>)(.*)</\1\s*>\s*\z"
    extracted = evaluate_once(
        records,
        element=F.regexp_extract(record, _ELEMENT_NAME_PATTERN, 1),
        inside=F.regexp_extract(record, root_pattern, 2),
    )
    wrapped_xml = F.when(
        F.col("inside") != "",
        F.concat(F.lit("<_record"), "inside", F.lit("</_record>")),
    ).when(record.rlike(rf"{_ELEMENT_NAME_PATTERN}[^<>]*/>\s*\z"), record)
    return evaluate_once(extracted, page=_parse_page_xml(wrapped_xml))


def pages_from_records(records: DataFrame) -> DataFrame:
    """Parse rows of ``file_name`` and XML ``record`` into pages with the same schema as ``read_dump``."""
    return _select_page_columns(
        _parse_records(records).where(_is_valid_record() & (F.col("element") == "page"))
    )


def diagnose_records(records: DataFrame) -> DataFrame:
    """Add the ``reason`` a merge would drop each record, or null if the record is valid."""
    has_text = F.exists("page.revision", lambda revision: revision.text != "")
    reason = (
        F.when(~_is_valid_record(), "malformed")
        .when(F.col("element") != "page", "not_page")
        .when(null_if_blank("page.title").isNull(), "no_title")
        .when(~F.coalesce(F.col("page.ns").rlike(r"\A-?\d+\z"), F.lit(False)), "bad_ns")
        .when(~F.coalesce(has_text, F.lit(False)), "no_text")
    )
    return _parse_records(records).select(*records.columns, reason.alias("reason"))
