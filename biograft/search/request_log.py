"""Analyze the search request log for syntax errors, unknown terms and zero-hit searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.functions.query_forms import is_plain, syntax_problem
from biograft.functions.text import distinct_terms
from biograft.operators.edit_distance import join_by_edit_distance
from biograft.operators.estimates import SKETCH_BITS
from biograft.runtime.joins import skew_aware_join, materialize_and_measure
from biograft.runtime.scratch import materialize
from biograft.search.hits import extract_row_terms


def _term_set_key() -> Column:
    """Build a canonical key shared by all queries with the same set of terms."""
    return F.array_join(F.sort_array(distinct_terms("query_text")), " ")


def _explode_term_sets(term_sets: DataFrame) -> DataFrame:
    return (
        term_sets.select("terms")
        .distinct()
        .withColumn("term", F.explode(F.split("terms", " ")))
    )


def _count_requests_by_text(requests: DataFrame) -> DataFrame:
    text = F.coalesce("query_text", F.lit("")).alias("query_text")
    return requests.groupBy(text).agg(F.count_distinct("request_id").alias("requests"))


def find_syntax_problems(requests: DataFrame) -> DataFrame:
    """Return each distinct ``query_text`` with its number of ``requests`` and its syntax ``problem``, if any."""
    return _count_requests_by_text(requests).withColumn(
        "problem", syntax_problem(F.col("query_text"))
    )


def estimate_hits(people: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate the number of ``hits`` for each distinct plain query.

    Each requested term gets one HyperLogLog sketch of the rows that contain it. A query then only
    needs a union of sketches, regardless of how many rows it matches.
    """
    plain_queries = (
        requests.select("query_text").distinct().where(is_plain("query_text"))
    )
    texts = materialize(plain_queries.withColumn("terms", _term_set_key()))
    query_terms = _explode_term_sets(texts)
    matched = skew_aware_join(
        extract_row_terms(people, ["row_id"]),
        query_terms.select("term").distinct(),
        "term",
        "semi",
    )
    sketches = matched.groupBy("term").agg(
        F.hll_sketch_agg("row_id", SKETCH_BITS).alias("sketch")
    )
    estimates = (
        skew_aware_join(query_terms, sketches, "term")
        .groupBy("terms")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("hits"))
    )
    return (
        skew_aware_join(texts, estimates, "terms", "left")
        .select("query_text", "hits")
        .fillna(0)
    )


def find_zero_hit_searches(people: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize zero-hit plain queries by set of ``terms``: request and visitor counts, first and last request time."""
    visitor_searches = materialize(
        requests.where(is_plain("query_text"))
        .select(
            "request_id", "visitor_id", "requested_at", _term_set_key().alias("terms")
        )
        .distinct()
        .groupBy("terms", "visitor_id")
        .agg(
            F.count("*").alias("requests"),
            F.min("requested_at").alias("first"),
            F.max("requested_at").alias("last"),
        )
    )
    matched = skew_aware_join(
        _explode_term_sets(visitor_searches),
        extract_row_terms(people, []).distinct(),
        "term",
        "semi",
    )
    summary = visitor_searches.groupBy("terms").agg(
        F.sum("requests").alias("requests"),
        F.count("visitor_id").alias("visitors"),
        F.min("first").alias("first_at"),
        F.max("last").alias("last_at"),
    )
    return summary.join(matched, "terms", "anti")


def get_spelling_suggestions(people: DataFrame, requests: DataFrame) -> DataFrame:
    """Suggest the closest known term within two edits for each unknown query term, breaking ties by frequency."""
    vocabulary = materialize_and_measure(
        extract_row_terms(people, []).groupBy("term").agg(F.count("*").alias("rows"))
    )
    query_terms = extract_row_terms(
        _count_requests_by_text(requests).where(is_plain("query_text")),
        ["requests"],
        ["query_text"],
    )
    request_counts = query_terms.groupBy("term").agg(
        F.sum("requests").alias("requests")
    )
    unknown = materialize(request_counts.join(vocabulary.side, "term", "anti"))
    candidates = join_by_edit_distance(
        unknown.select("term"), vocabulary.rows.select("term")
    ).withColumnRenamed("target", "term")
    suggestions = (
        skew_aware_join(candidates, vocabulary, "term")
        .groupBy("probe")
        .agg(
            F.min(
                F.struct("distance", -F.col("rows"), F.col("term").alias("suggestion"))
            ).alias("best")
        )
        .select(F.col("probe").alias("term"), "best.suggestion", "best.distance")
    )
    return unknown.join(suggestions, "term", "left")
