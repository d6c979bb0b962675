"""Read text files in parallel splits and number their lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biograft.runtime import files
from biograft.runtime.joins import skew_aware_join
from biograft.runtime.scratch import materialize


def scan_lines(
    spark: SparkSession,
    path: str,
    separator: str,
    file_names: Sequence[str] | None = None,
    tolerant: bool = False,
) -> DataFrame:
    """Return ``line_id``, ``file_name``, ``split`` and ``line`` for files at or under ``path``, or only ``file_names``.

    IDs increase within a split. If ``tolerant`` is set, the remainder of an unreadable split is skipped.
    """
    root = files.get_input_root(spark, path)
    paths = [path] if file_names is None else [f"{root}/{name}" for name in file_names]
    reader = spark.read.option("ignoreCorruptFiles", tolerant)
    return reader.text(
        list(map(files.escape_glob, paths)), lineSep=separator, recursiveFileLookup=True
    ).select(
        F.monotonically_increasing_id().alias("line_id"),
        files.input_name_column(spark, path).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def add_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Number the output of ``scan_lines``, returning ``line_id``, ``file_name``, 1-based ``line_no`` and ``line``.

    Lines are numbered within their split and offset by the line counts of the preceding splits, so no
    task has to process a whole file.
    """
    lines = materialize(raw_lines)
    split_stats = lines.groupBy("file_name", "split").agg(
        F.max("line_id").alias("last_id"), F.count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = split_stats.select(
        "file_name", "split", (last_line_no - F.col("last_id")).alias("shift")
    )
    return skew_aware_join(lines, offsets, ["file_name", "split"]).select(
        "line_id",
        "file_name",
        (F.col("line_id") + F.col("shift")).alias("line_no"),
        "line",
    )
