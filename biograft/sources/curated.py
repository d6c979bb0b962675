"""Read and validate curated lists of people: TSV files whose columns and column order vary."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.functions.text import null_if_blank
from biograft.runtime.joins import Measured, skew_aware_join, materialize_and_measure
from biograft.sources import tsv

log = logging.getLogger(__name__)

# Maps each recognized header name to its column name.
KNOWN_HEADERS = {
    "Name": "name",
    "Born": "born",
    "Occupation": "occupation",
    "Birthplace": "birthplace",
    "Description": "description",
    "AKA": "aka",
    "Died": "died",
    "Nationality": "nationality",
    "Known For": "known_for",
}
NAME_HEADER = "Name"
ENRICHED_HEADERS = ("Born", "Occupation", "Birthplace", "Description")


@dataclass(frozen=True)
class CuratedFiles:
    """The ``lines`` and ``headers`` of curated files, with metadata derived from the headers.

    ``header`` lists every header name in the accepted files, in order of first appearance. ``refused``
    lists the files rejected for lacking a Name column.
    """

    lines: DataFrame
    headers: Measured
    header: list[str]
    refused: list[str]

    @property
    def case_clashes(self) -> list[str]:
        """The header names that differ only in case from one that a merge reads or writes."""
        merge_headers = (NAME_HEADER, *ENRICHED_HEADERS)
        return [
            name
            for name in self.header
            if name not in merge_headers
            and name.lower() in map(str.lower, merge_headers)
        ]

    def people(self, columns: Mapping[str, str] = KNOWN_HEADERS) -> DataFrame:
        """Parse the files into the same rows as ``people_from_lines``."""
        return _parse_people(self.lines, self.headers, columns)


def map_headers_to_columns(header: Iterable[str]) -> dict[str, str]:
    """Map header names to column names. Unknown headers get numbered names, as they may differ only in case."""
    return {
        name: KNOWN_HEADERS.get(name, f"extra_{i}")
        for i, name in enumerate(dict.fromkeys(header))
    }


def people_from_lines(
    lines: DataFrame, columns: Mapping[str, str] = KNOWN_HEADERS
) -> DataFrame:
    """Parse each data line into ``file_name``, ``line_id`` and ``columns``, skipping files without a Name column.

    Values remain untrimmed strings. Missing columns and empty cells are null.
    """
    return _parse_people(lines, materialize_and_measure(tsv.headers(lines)), columns)


def _parse_people(
    lines: DataFrame, headers: Measured, columns: Mapping[str, str]
) -> DataFrame:
    positions = [
        (F.array_position("header", name) - 1).cast("int").alias(column)
        for name, column in columns.items()
    ]
    layouts = headers.where(F.array_contains("header", NAME_HEADER)).select(
        "file_name", *positions
    )
    values = [
        null_if_blank(F.get("cells", F.col(column))).alias(column)
        for column in columns.values()
    ]
    return skew_aware_join(tsv.parse_data_lines(lines), layouts, "file_name").select(
        "file_name", "line_id", *values
    )


def read_curated(spark: SparkSession, path: str) -> CuratedFiles:
    """Read the curated files at or below ``path``, logging a warning for each rejected file."""
    lines = tsv.read_lines(spark, path)
    headers = materialize_and_measure(tsv.headers(lines))
    combined_header = {}
    rejected_files = []
    for file_name, names in sorted(headers.rows.collect()):
        if NAME_HEADER in names:
            combined_header |= dict.fromkeys(names)
        else:
            rejected_files.append(file_name)
            log.warning("Refused %s for lacking a %s column", file_name, NAME_HEADER)
    return CuratedFiles(lines, headers, list(combined_header), rejected_files)


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated files at ``path`` into the same rows as ``people_from_lines``."""
    return read_curated(spark, path).people()


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Read the known columns from a merge's output files, filling missing columns with null."""
    file_columns = map_headers_to_columns(tsv.read_header(spark, path)).values()
    df = tsv.read_tsv(
        spark, path, ", ".join(f"{column} string" for column in file_columns)
    )
    null_string = F.lit(None).cast("string")
    return df.select(
        [
            column if column in file_columns else null_string.alias(column)
            for column in KNOWN_HEADERS.values()
        ]
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with the issues that would affect a merge: header problems and irregular line counts."""
    distinct_lines = (
        lines.select(
            "file_name",
            (F.col("line_no") > 1).alias("in_body"),
            tsv.is_data_line().alias("is_data"),
            "line",
        )
        .groupBy("file_name", "in_body", "is_data", "line")
        .count()
    )
    counts_by_width = distinct_lines.groupBy(
        "file_name",
        "in_body",
        "is_data",
        F.size(tsv.split_cells(F.col("line"))).alias("width"),
    ).agg(F.sum("count").alias("lines"), F.count("*").alias("different"))

    def sum_if(condition, value=F.col("lines")):
        return F.sum(F.when(condition, value).otherwise(0))

    header = F.col("header")
    is_data = F.col("is_data")
    expected = [NAME_HEADER, *ENRICHED_HEADERS]
    counts = {
        "blank_lines": sum_if(F.col("in_body") & ~is_data),
        "data_lines": sum_if(is_data),
        "short_lines": sum_if(is_data & (F.col("width") < F.size(header))),
        "long_lines": sum_if(is_data & (F.col("width") > F.size(header))),
        "repeated_lines": sum_if(is_data, F.col("lines") - F.col("different")),
    }
    has_case_clash = F.exists(
        header,
        lambda cell: ~cell.isin(expected)
        & F.lower(cell).isin([n.lower() for n in expected]),
    )
    return (
        counts_by_width.join(tsv.headers(lines), "file_name", "left")
        .withColumn("header", F.coalesce(header, F.array()))
        .groupBy("file_name", "header")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(
            "file_name",
            F.array_contains(header, NAME_HEADER).alias("has_name"),
            F.array_join(
                F.array_except(F.lit(list(ENRICHED_HEADERS)), header), ","
            ).alias("absent_columns"),
            has_case_clash.alias("case_clash"),
            *counts,
        )
    )
