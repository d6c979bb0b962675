"""Ranking quality metrics computed from graded relevance judgments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.runtime.joins import Measured, skew_aware_join, materialize_and_measure
from biograft.runtime.ordering import top_k_per_group
from biograft.runtime.scratch import materialize
from biograft.search import bm25
from biograft.search.index import Index
from biograft.search.matching import build_query_term_boosts, match, sum_term_weights
from biograft.search.ranking import DEFAULT_TOP_K

MIN_RELEVANT_GAIN = 2


def aggregate_judgments(
    index: Index, queries: DataFrame, judgments: DataFrame
) -> Measured:
    """Return the mean grade per (``query_id``, ``doc_id``) as ``gain``, ignoring unknown queries and documents."""
    query_judgments = skew_aware_join(
        judgments, queries.select("query_id"), "query_id", "semi"
    )
    valid_judgments = skew_aware_join(
        query_judgments, index.documents().select("doc_id"), "doc_id", "semi"
    )
    return materialize_and_measure(
        valid_judgments.groupBy("query_id", "doc_id").agg(F.avg("grade").alias("gain"))
    )


def _compute_dcg(
    judged_pairs: DataFrame, order_by: Column, k: int, output_column: str
) -> DataFrame:
    top_k = top_k_per_group(judged_pairs, ["query_id"], [order_by], k)
    return top_k.groupBy("query_id").agg(
        F.sum(F.col("gain") / F.log2(F.col("rank") + 1)).alias(output_column)
    )


def compute_ranking_metrics(
    index: Index, queries: DataFrame, judgments: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute ``ndcg`` at ``k`` and ``reciprocal_rank`` for each query over its ``judged`` documents.

    Only judged pairs are scored. The first relevant document's rank is found by counting the documents
    ranked above it, which avoids sorting all of a query's judgments in a single task.
    """
    judged_pairs = aggregate_judgments(index, queries, judgments)
    scores = sum_term_weights(
        match(index, build_query_term_boosts(index, queries)).within(judged_pairs)
    )
    sort_key = F.struct(
        -bm25.round_score(F.coalesce("score", F.lit(0.0))), "doc_id"
    ).alias("place")
    scored_pairs = materialize(
        judged_pairs.rows.join(scores, ["query_id", "doc_id"], "left").select(
            "query_id", "gain", sort_key
        )
    )
    first_relevant = (
        scored_pairs.where(F.col("gain") >= MIN_RELEVANT_GAIN)
        .groupBy("query_id")
        .agg(F.min("place").alias("first"))
    )
    return (
        skew_aware_join(scored_pairs, first_relevant, "query_id", "left")
        .groupBy("query_id")
        .agg(
            F.count("*").alias("judged"),
            F.count_if(F.col("place") <= F.col("first")).alias("first_rank"),
        )
        .join(_compute_dcg(scored_pairs, F.col("place"), k, "actual"), "query_id")
        .join(_compute_dcg(scored_pairs, F.desc("gain"), k, "ideal"), "query_id")
        .select(
            "query_id",
            "judged",
            F.try_divide("actual", "ideal").alias("ndcg"),
            F.coalesce(F.try_divide(F.lit(1), "first_rank"), F.lit(0.0)).alias(
                "reciprocal_rank"
            ),
        )
    )
