"""Vocabulary tables for a corpus: term dictionary, field statistics, keywords and prefix completions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.functions.text import distinct_terms, terms
from biograft.runtime.joins import skew_aware_join
from biograft.runtime.ordering import top_k_per_group
from biograft.runtime.scratch import evaluate_once, materialize
from biograft.search import bm25, postings


def build_term_dictionary(cell_postings: DataFrame) -> DataFrame:
    """Compute ``df``, ``occurrences`` and the field-level ``idf`` for each field and term."""
    term_counts = materialize(postings.compute_term_counts(cell_postings))
    cell_counts = postings.compute_field_totals(term_counts).select("field", "cells")
    return skew_aware_join(term_counts.drop("cells"), cell_counts, "field").select(
        "field", "term", "df", "occurrences", bm25.idf().alias("idf")
    )


def compute_field_statistics(documents: DataFrame) -> DataFrame:
    """Compute coverage, vocabulary size and length statistics for each field populated in at least one document."""
    cells = evaluate_once(postings.explode_cells(documents), terms=terms("text"))
    cell_terms = cells.select(
        "field",
        F.size("terms").alias("length"),
        F.array_distinct("terms").alias("terms"),
    )
    is_first_in_cell = F.coalesce("place", F.lit(0)) == 0
    term_stats = (
        cell_terms.select(
            "field", "length", F.posexplode_outer("terms").alias("place", "term")
        )
        .groupBy("field", "term")
        .agg(
            F.count_if(is_first_in_cell).alias("cells"),
            F.sum(F.when(is_first_in_cell, F.col("length"))).alias("occurrences"),
            F.max("length").alias("max_len"),
        )
    )
    return (
        term_stats.groupBy("field")
        .agg(
            F.lit(documents.count()).cast("long").alias("documents"),
            F.sum("cells").alias("stored_cells"),
            F.sum(F.when(F.isnotnull("term"), F.col("cells")).otherwise(0)).alias(
                "cells_with_terms"
            ),
            F.sum("occurrences").alias("total_terms"),
            F.count("term").alias("distinct_terms"),
            F.max("max_len").alias("max_len"),
        )
        .withColumn("avg_len", F.try_divide("total_terms", "cells_with_terms"))
    )


def extract_keywords(documents: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` terms of each cell by TF-IDF, with ``rank`` and ``score``."""
    cell_postings = materialize(postings.postings(documents).drop("length"))
    term_idf = build_term_dictionary(cell_postings).select("field", "term", "idf")
    scored = skew_aware_join(
        cell_postings.select("doc_id", "field", "term", "tf"),
        term_idf,
        ["field", "term"],
    ).select(
        "doc_id",
        "field",
        "term",
        bm25.round_score(F.col("tf") * F.col("idf")).alias("score"),
    )
    return top_k_per_group(scored, ["doc_id", "field"], [F.desc("score"), "term"], k)


def build_prefix_completions(
    df: DataFrame, columns: Sequence[str], k: int = 5
) -> DataFrame:
    """Return the top ``k`` completions by row count, with ``rank``, for every ``prefix`` of a term in ``columns``."""
    counts = (
        df.select(F.explode(distinct_terms(*columns)).alias("term"))
        .groupBy("term")
        .count()
    )
    prefixes = counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.length("term")))
    ).select(
        F.left("term", "length").alias("prefix"),
        "term",
        F.col("count").alias("row_count"),
    )
    completions = top_k_per_group(
        prefixes, ["prefix"], [F.desc("row_count"), "term"], k
    )
    return completions.select("prefix", "rank", "term", "row_count")
