"""Schemas and readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.runtime import files

PERSON_COLUMNS = (
    "name",
    "born",
    "occupation",
    "birthplace",
    "description",
    "aka",
    "died",
    "nationality",
    "known_for",
)

# Columns that order the feed entries for a key; the highest version takes precedence.
CHANGE_VERSION_COLUMNS = ("changed_at", "change_id")
EDIT_VERSION_COLUMNS = ("edited_at", "edit_id")

PEOPLE_CHANGES_SCHEMA = (
    "change_id bigint, row_id bigint, kind string, changed_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in PERSON_COLUMNS)
)
PAGE_EDITS_SCHEMA = (
    "edit_id bigint, page_id bigint, title string, ns string, kind string, "
    "edited_at timestamp_ntz, received_at timestamp_ntz, editor string, page_text string"
)
SEARCH_REQUESTS_SCHEMA = "request_id bigint, visitor_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, query_text string"

# Tables with a fixed schema. For any other table, such as ``people``, the schema is inferred.
_SCHEMAS = {
    "people_changes": PEOPLE_CHANGES_SCHEMA,
    "page_edits": PAGE_EDITS_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "people_files": "line_id bigint, file_name string, line_no bigint, line string",
    "dump_xml": "record_id bigint, file_name string, record string",
    "dump_pages": (
        "page_id bigint, title string, ns string, redirect struct<_title string>, revision struct<id bigint, "
        "timestamp timestamp_ntz, contributor struct<username string, ip string>, text struct<_value string>>"
    ),
    "saved_searches": "query_id bigint, query_text string",
    "search_judgments": "judgment_id bigint, query_id bigint, row_id bigint, grade bigint",
    "match_labels": "label_id bigint, row_id bigint, page_id bigint, same_person boolean",
}

_REPARTITION_BYTES_PER_CORE = 32 * 1024 * 1024


def read_parquet(
    spark: SparkSession, path: str, spread: bool = False, schema: str | None = None
) -> DataFrame:
    """Read the Parquet file or folder at ``path``.

    Set ``spread`` before expensive text processing: a table too small to give every core a row
    group is then repartitioned across all cores. Larger tables are never repartitioned.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread and files.size(spark, path) < num_cores * _REPARTITION_BYTES_PER_CORE:
        return df.repartition(num_cores)
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with ``read_parquet``, using its fixed schema if it has one."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", spread, _SCHEMAS.get(name))


def read_pages(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the nested ``dump_pages`` table and flatten it to match the XML reader's columns."""
    return read_table(spark, data_dir, "dump_pages", spread).select(
        "page_id",
        "title",
        "ns",
        F.col("redirect._title").alias("redirect_title"),
        F.col("revision.id").alias("revision_id"),
        F.col("revision.timestamp").alias("revised_at"),
        F.coalesce("revision.contributor.username", "revision.contributor.ip").alias(
            "contributor"
        ),
        F.col("revision.text._value").alias("page_text"),
    )
