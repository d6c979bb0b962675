"""Convert rows to documents, and build postings and term statistics from documents.

A document has a ``doc_id`` and ``cells``, a map from field name to text. A posting records
that a ``term`` occurs ``tf`` times, at ``positions``, in one cell of ``length`` terms. The ``opens``
flag marks the first posting of each cell, so that cells can be counted from postings.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.functions.text import terms
from biograft.functions.word_boundaries import bounded_terms
from biograft.runtime.joins import skew_aware_join
from biograft.runtime.scratch import evaluate_once
from biograft.sources import tsv

Analyzer = Callable[[Column | str], Column]

ANALYZERS: dict[str, Analyzer] = {"runs": terms, "word_boundaries": bounded_terms}
DEFAULT_ANALYZER = "runs"


def field_name(column: str) -> str:
    """Return the index field name for a column, e.g. ``known_for`` for ``Known For``."""
    return column.lower().replace(" ", "_")


def build_cell_map(values: Mapping[str, Column]) -> Column:
    """Build a document's ``cells`` map column from a mapping of field names to values."""
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values())).alias(
        "cells"
    )


def as_documents(
    df: DataFrame, id_column: str, stored_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert each row to a document with a field per string column. ``stored_columns`` are kept but not indexed."""
    values = {}
    for i, (name, dtype) in enumerate(df.dtypes):
        if dtype == "string" and name not in (id_column, *stored_columns):
            values.setdefault(field_name(name), df[i])
    return df.select(
        F.col(id_column).alias("doc_id"), build_cell_map(values), *stored_columns
    )


def documents_from_lines(lines: DataFrame) -> DataFrame:
    """Convert each TSV data line to a document, using its ``line_id`` as the ``doc_id``.

    Fields come from each file's own header. If several header names normalize to the same field,
    the first is used. Extra cells are dropped.
    """
    names = F.transform(
        "header", lambda name: F.replace(F.lower(name), F.lit(" "), F.lit("_"))
    )
    fields = F.array_distinct("names")
    layouts = evaluate_once(tsv.headers(lines), names=names).select(
        "file_name",
        fields.alias("fields"),
        F.transform(
            fields, lambda name: F.array_position("names", name).cast("int")
        ).alias("places"),
    )
    values = F.transform("places", lambda position: F.try_element_at("cells", position))
    return skew_aware_join(tsv.parse_data_lines(lines), layouts, "file_name").select(
        F.col("line_id").alias("doc_id"),
        F.map_from_arrays("fields", values).alias("cells"),
    )


def explode_cells(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``field`` and ``text`` for each cell that is neither null nor empty."""
    return documents.select(
        "doc_id", F.explode_outer("cells").alias("field", "text")
    ).where(F.col("text") != "")


def tokenize_documents(documents: DataFrame, analyze: Analyzer = terms) -> DataFrame:
    """Return one row per token: ``doc_id``, ``field``, zero-based ``position`` and ``term``."""
    return explode_cells(documents).select(
        "doc_id", "field", F.posexplode(analyze("text")).alias("position", "term")
    )


def _with_sorted_terms(cells: DataFrame, positions: bool) -> DataFrame:
    """Add ``sorted_terms`` and, if ``positions`` is set, their original positions as ``places``."""
    if not positions:
        return evaluate_once(cells, sorted_terms=F.sort_array("terms"))
    terms_with_positions = F.arrays_zip(
        "terms", F.sequence(F.lit(0), F.col("length") - 1).alias("places")
    )
    with_sorted_pairs = evaluate_once(cells, by_term=F.sort_array(terms_with_positions))
    return evaluate_once(
        with_sorted_pairs,
        sorted_terms=F.col("by_term.terms"),
        places=F.col("by_term.places"),
    )


def postings(
    documents: DataFrame, analyze: Analyzer = terms, positions: bool = False
) -> DataFrame:
    """Build the postings of all cells without a shuffle, by sorting and run-length encoding each cell's terms."""

    def is_boundary(i: Column) -> Column:
        return ~F.get("sorted_terms", i).eqNullSafe(F.get("sorted_terms", i - 1))

    cells = evaluate_once(explode_cells(documents), terms=analyze("text")).withColumn(
        "length", F.size("terms")
    )
    runs = (
        _with_sorted_terms(cells.where(F.col("length") > 0), positions)
        .withColumn("boundaries", F.filter(F.sequence(F.lit(0), "length"), is_boundary))
        .select(
            "*",
            F.posexplode(F.slice("boundaries", 2, F.col("length"))).alias("run", "end"),
        )
    )
    start = F.get("boundaries", F.col("run"))
    posting = {
        "term": F.get("sorted_terms", start),
        "tf": F.col("end") - start,
        "opens": F.col("run") == 0,
    }
    if positions:
        posting["positions"] = F.slice("places", start + 1, posting["tf"])
    return runs.select(
        "doc_id",
        "field",
        "length",
        *(value.alias(name) for name, value in posting.items())
    )


def compute_term_counts(cell_postings: DataFrame) -> DataFrame:
    """Compute ``df``, ``occurrences`` and ``cells`` (the count of ``opens`` postings) per field and term.

    Each cell has exactly one ``opens`` posting, so the field totals can be derived from this small table.
    """
    return cell_postings.groupBy("field", "term").agg(
        F.count("*").alias("df"),
        F.sum("tf").alias("occurrences"),
        F.count_if("opens").alias("cells"),
    )


def compute_field_totals(term_counts: DataFrame) -> DataFrame:
    """Roll up ``compute_term_counts`` output per field: ``cells`` that contain terms, and total ``occurrences``."""
    return term_counts.groupBy("field").agg(
        F.sum("cells").alias("cells"), F.sum("occurrences").alias("occurrences")
    )
