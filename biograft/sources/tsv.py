"""Read and write TSV tables, with line-level parsing for files whose headers differ."""

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from biograft.runtime import files
from biograft.sources.lines import add_line_numbers, scan_lines

# Quotes are escaped by doubling. Whitespace and line breaks inside quotes are preserved, and nothing is trimmed.
_DIALECT = {
    "sep": "\t",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default the reader treats NUL as an escape character and drops it before a quote.
_READ_OPTIONS = {
    **_DIALECT,
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "recursiveFileLookup": True,
}
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_PART_FILE_PATTERN = re.compile(r"part-\d+-[-0-9a-f]{36}-c\d+\.tsv")

_written_files: defaultdict[str, files.ManagedFiles] = defaultdict(files.ManagedFiles)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a folder of UTF-8 TSV files with headers, replacing this process's previous output at ``path``.

    Null and ``''`` both become an empty cell. Fails if ``path`` contains any other file, even from an earlier run.
    """
    spark, managed_files = df.sparkSession, _written_files[path := path.rstrip("/")]
    existing_names = set(files.child_names(spark, path)) - {"_SUCCESS"}
    if unmanaged_names := sorted(
        name for name in existing_names if f"{path}/{name}" not in managed_files
    ):
        raise FileExistsError(
            f"{path} holds {unmanaged_names[0]}, which this run did not write; clear it or choose another"
        )
    df.write.options(**_DIALECT, header=True, emptyValue="", extension="tsv").mode(
        "append"
    ).csv(path)
    part_files = {
        f"{path}/{name}"
        for name in set(files.child_names(spark, path)) - existing_names
        if _PART_FILE_PATTERN.fullmatch(name)
    }
    for part_file in part_files:
        managed_files.add(part_file)
    managed_files.keep_only(spark, part_files)


def is_tsv_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains ``write_tsv`` output and nothing else."""
    names = set(files.child_names(spark, path)) - {"_SUCCESS"}
    return bool(names) and all(map(_PART_FILE_PATTERN.fullmatch, names))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of files that share the same header."""
    files.require_exists(spark, path, "tab-separated data")
    return [
        (name or "").rstrip("\r")
        for name in spark.read.options(**_READ_OPTIONS).csv(path).first() or ()
    ]


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_tsv`` output, matching columns to ``schema`` by position.

    Cells may contain line breaks, so files are not splittable; their size is bounded by the writer's tasks.
    """
    files.require_exists(spark, path, "tab-separated data")
    return spark.read.options(**_READ_OPTIONS, header=True).schema(schema).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at or under ``path`` as ``line_id``, ``file_name``, ``line_no`` and ``line``."""
    files.require_exists(spark, path, "tab-separated data")
    return add_line_numbers(
        scan_lines(spark, path, "\n").withColumn(
            "line", F.regexp_replace("line", r"\r\z", "")
        )
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the last cell of a line starts with a double quote that is not closed on that line."""
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{_QUOTED_CELL_PATTERN}|(?!"))[^\t]*+\t)*+"(?:[^"]++|"")*+\z'
    )


def split_cells(line: Column) -> Column:
    """Split a line into cells. A double-quoted cell may contain tabs and escapes inner quotes by doubling them."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.rlike(rf"\A{_QUOTED_CELL_PATTERN}\z"), unescaped).otherwise(
            cell
        )

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit("\t"), line),
        F.lit(rf"\t({_QUOTED_CELL_PATTERN}(?![^\t])|[^\t]*+)"),
    )
    return F.when(line.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(line, "\t")
    )


def is_data_line() -> Column:
    """Return whether a line follows the header and contains more than spaces and tabs."""
    return (F.col("line_no") > 1) & (F.btrim("line", F.lit(" \t")) != "")


def headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and the parsed ``header`` cells for each file that has a first line."""
    first_lines = (
        lines.where(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min_by("line", "line_id").alias("line"))
    )
    return first_lines.select("file_name", split_cells(F.col("line")).alias("header"))


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_id`` and the parsed ``cells`` for each data line."""
    return lines.where(is_data_line()).select(
        "file_name", "line_id", split_cells(F.col("line")).alias("cells")
    )
