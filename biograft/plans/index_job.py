"""The index command: build a stored index from tab-separated data, and keep it up to date."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.functions.text import null_if_blank
from biograft.runtime import files
from biograft.runtime.scratch import materialize
from biograft.search import postings
from biograft.search.postings import DEFAULT_ANALYZER
from biograft.search.ranking import NOT_AVAILABLE
from biograft.search.stored_index import build_index, update_index
from biograft.sources import tsv
from biograft.sources.keyed_table import REMOVED_COLUMN, get_latest_entries
from biograft.sources.tables import CHANGE_VERSION_COLUMNS, PERSON_COLUMNS, read_parquet

log = logging.getLogger(__name__)


def _read_tsv_documents(spark: SparkSession, path: str) -> DataFrame:
    if tsv.is_tsv_output(spark, path):
        return _read_multiline_tsv_documents(spark, path)
    lines = tsv.read_lines(spark, path)
    [first_unclosed_quote] = (
        lines.where(tsv.ends_inside_quotes(F.col("line")))
        .agg(F.min(F.struct("file_name", "line_no")))
        .first()
    )
    if not first_unclosed_quote:
        return postings.documents_from_lines(lines)
    if tsv.headers(lines).select("header").distinct().count() > 1:
        raise ValueError(
            f"A quoted cell runs past line {first_unclosed_quote.line_no} of {first_unclosed_quote.file_name}; "
            "files with line breaks in cells must all have the same header"
        )
    return _read_multiline_tsv_documents(spark, path)


def _read_multiline_tsv_documents(spark: SparkSession, path: str) -> DataFrame:
    fields = [postings.field_name(name) for name in tsv.read_header(spark, path)]
    table = tsv.read_tsv(
        spark, path, ", ".join(f"cell_{i} string" for i in range(len(fields)))
    )
    cells = {field: table[fields.index(field)] for field in fields}
    return table.select(
        F.monotonically_increasing_id().alias("doc_id"), postings.build_cell_map(cells)
    )


def _read_line_table_documents(spark: SparkSession, path: str) -> DataFrame:
    return postings.documents_from_lines(read_parquet(spark, path, spread=True))


LAYOUT_READERS = {
    "tsv": _read_tsv_documents,
    "multiline-tsv": _read_multiline_tsv_documents,
    "line-table": _read_line_table_documents,
}


def index_data(
    spark: SparkSession,
    data_path: str,
    index_path: str,
    layout: str = "tsv",
    analyzer: str = DEFAULT_ANALYZER,
) -> int:
    """Index each column as a separate field, overwriting any existing index; return the document count.

    The ``layout`` is ``tsv`` for files with arbitrary headers (which must match if quoted cells contain
    line breaks); ``multiline-tsv``, which skips the scan for multiline cells; or ``line-table`` for raw
    lines stored in Parquet (``line_id``, ``file_name``, ``line_no``, ``line``).
    """
    files.require_exists(spark, data_path, "data to index")
    doc_count = build_index(
        LAYOUT_READERS[layout](spark, data_path), index_path, analyzer
    )
    log.info("Indexed %d documents from %s into %s", doc_count, data_path, index_path)
    return doc_count


def index_people(
    people: DataFrame, index_path: str, analyzer: str = DEFAULT_ANALYZER
) -> int:
    """Index a curated table keyed by ``row_id``, which must be unique; return the document count."""
    return build_index(postings.as_documents(people, "row_id"), index_path, analyzer)


def index_enriched(
    enriched: DataFrame,
    index_path: str,
    analyzer: str = DEFAULT_ANALYZER,
    notes: Mapping | None = None,
) -> int:
    """Index merge output, which may contain duplicate ``row_id`` values; return the document count.

    Each row becomes a separate document, with ``row_id`` as a stored field. Document IDs are
    assigned in order of ``row_id`` and display description, which breaks ties between equal scores.
    """
    display_description = F.coalesce(null_if_blank("description"), F.lit(NOT_AVAILABLE))
    # The last sort key acts as a salt, letting a heavily duplicated row spread across range partitions.
    sorted_rows = enriched.withColumn("doc_id", F.spark_partition_id()).orderBy(
        "row_id", display_description, "doc_id"
    )
    rows_with_ids = materialize(
        sorted_rows.withColumn("doc_id", F.monotonically_increasing_id())
    )
    return build_index(
        postings.as_documents(rows_with_ids, "doc_id", ["row_id"]),
        index_path,
        analyzer,
        notes,
    )


def apply_changes(changes: DataFrame, index_path: str) -> int:
    """Apply a change feed to a curated table's index; return the number of changed rows."""
    latest_changes = get_latest_entries(changes, ["row_id"], CHANGE_VERSION_COLUMNS)
    updates = latest_changes.select(
        "row_id", *PERSON_COLUMNS, *CHANGE_VERSION_COLUMNS, REMOVED_COLUMN
    )
    return update_index(
        postings.as_documents(
            updates, "row_id", [*CHANGE_VERSION_COLUMNS, REMOVED_COLUMN]
        ),
        index_path,
        CHANGE_VERSION_COLUMNS,
    )
