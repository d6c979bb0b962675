"""Retrieve the top-ranked documents for each query in a table of ``query_id`` and ``query_text``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.functions.text import null_if_blank
from biograft.runtime.joins import (
    Measured,
    skew_aware_join,
    measure_with_row_bound,
    materialize_and_measure,
)
from biograft.runtime.ordering import top_k_per_group, top_k_with_total
from biograft.search import bm25, postings
from biograft.search.index import Index
from biograft.search.matching import (
    SHARD,
    build_query_term_boosts,
    match,
    sum_term_weights,
)
from biograft.search.scoring import score_queries

# The default number of results, the fields to display, and the placeholder for an empty field.
DEFAULT_TOP_K = 10
DISPLAY_FIELDS = ("name", "description")
NOT_AVAILABLE = "N/A"


def get_top_hits(
    scores: DataFrame, k: int = DEFAULT_TOP_K, count: bool = False
) -> DataFrame:
    """Return the top ``k`` hits per query by rounded score, then ``doc_id``. If ``count`` is set, add ``total_hits``."""
    rounded = scores.withColumn("score", bm25.round_score(F.col("score")))
    order = [F.desc("score"), "doc_id"]
    columns = ["query_id", "rank", "doc_id", "score"]
    if not count:
        return top_k_per_group(rounded, ["query_id"], order, k).select(*columns)
    if k == 1:
        # Negating the score makes the top hit the minimum row, which can be found without ranking the rest.
        negated = rounded.select("query_id", (-F.col("score")).alias("score"), "doc_id")
        top_hits = top_k_with_total(
            negated, "query_id", ["score", "doc_id"], k, SHARD
        ).withColumn("score", -F.col("score"))
    else:
        top_hits = top_k_with_total(rounded, "query_id", order, k, within=SHARD)
    return top_hits.select(*columns, F.col("total").alias("total_hits"))


def search(
    index: Index, queries: DataFrame, k: int = DEFAULT_TOP_K, count: bool = False
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` of the top hits. Supports the full query syntax."""
    return get_top_hits(score_queries(index, queries), k, count)


def search_terms(
    index: Index, queries: DataFrame, k: int = DEFAULT_TOP_K, count: bool = False
) -> DataFrame:
    """Like ``search``, but treat each query as plain terms, without parsing operators."""
    matched = match(index, build_query_term_boosts(index, queries)).everywhere(
        sharded=not (count and k == 1)
    )
    return get_top_hits(sum_term_weights(matched), k, count)


def search_distinct_queries(
    queries: DataFrame, search_fn: Callable[[DataFrame], DataFrame], k: int
) -> Measured:
    """Search each distinct query text once, and join its hits (at most ``k``) back to every ``query_id`` with that text."""
    deduplicated = queries.groupBy("query_text").agg(
        F.min("query_id").alias("text_id"), F.count("*").alias("queries")
    )
    texts = materialize_and_measure(deduplicated, queries=F.sum("queries"))
    hits = search_fn(
        texts.rows.select(F.col("text_id").alias("query_id"), "query_text")
    )
    id_mapping = skew_aware_join(queries, texts, "query_text").select(
        "query_id", "text_id"
    )
    query_hits = skew_aware_join(
        id_mapping,
        measure_with_row_bound(
            hits.withColumnRenamed("query_id", "text_id"), k * texts.count
        ),
        "text_id",
    )
    return measure_with_row_bound(
        query_hits.drop("text_id"), k * (texts.totals["queries"] or 0)
    )


def with_stored_fields(
    hits: DataFrame | Measured, index: Index, fields: Sequence[str] = DISPLAY_FIELDS
) -> DataFrame:
    """Add the stored ``fields`` (``N/A`` if empty) and the document's other stored columns to each hit."""
    display_columns = {
        field: F.coalesce(null_if_blank(F.col("cells")[field]), F.lit(NOT_AVAILABLE))
        for field in fields
    }
    return skew_aware_join(
        index.documents().withColumns(display_columns).drop("cells"),
        hits,
        "doc_id",
        rescan=True,
    )


def explain_terms(
    index: Index, queries: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Break down the score of each ``search_terms`` hit by field and term, with the underlying counts."""
    matches = match(index, build_query_term_boosts(index, queries))
    contribution = F.col("boost") * bm25.weight()
    return matches.within(
        get_top_hits(sum_term_weights(matches.everywhere()), k)
    ).select(
        "query_id",
        "doc_id",
        "field",
        "term",
        "tf",
        "df",
        "length",
        contribution.alias("contribution"),
    )


def find_similar_documents(
    index: Index, seeds: DataFrame, fields: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Join each row of ``seeds`` to the ``k`` other documents that best match its ``seed_id``'s terms in ``fields``."""
    seeds = materialize_and_measure(seeds)
    seed_docs = skew_aware_join(
        index.documents().withColumnRenamed("doc_id", "seed_id"),
        seeds,
        "seed_id",
        "semi",
    )
    seed_terms = (
        postings.postings(
            seed_docs.withColumnRenamed("seed_id", "doc_id"), index.analyze
        )
        .where(F.col("field").isin(*fields))
        .select(
            F.col("doc_id").alias("query_id"),
            "field",
            "term",
            F.lit(1.0).alias("boost"),
        )
    )
    candidates = sum_term_weights(match(index, seed_terms).everywhere()).where(
        F.col("doc_id") != F.col("query_id")
    )
    return skew_aware_join(
        get_top_hits(candidates, k).withColumnRenamed("query_id", "seed_id"),
        seeds,
        "seed_id",
    )
