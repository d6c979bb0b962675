"""Queries that run saved searches against the curated table and articles, and report on the hits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.functions import query_forms as forms
from biograft.plans.search_job import search_index
from biograft.plans.workflow import Workflow
from biograft.queries.extraction import build_profiles
from biograft.queries.inputs import (
    QueryPredicate,
    load_article_documents,
    load_judgments,
    load_people_documents,
    load_people_index,
    saved_searches,
)
from biograft.runtime.scratch import new_scratch_path
from biograft.search import evaluation, hits, ranking, scoring
from biograft.search.clauses import clause_table, single_clauses
from biograft.search.index import ScannedIndex
from biograft.search.postings import DEFAULT_ANALYZER, as_documents
from biograft.search.stored_index import build_index
from biograft.sources.tables import read_pages, read_table

SIMILARITY_FIELDS = ("occupation", "description", "known_for")


def _scan_and_rank(
    spark: SparkSession,
    data_dir: str,
    form: QueryPredicate,
    read: Callable = clause_table,
    count: bool = False,
) -> DataFrame:
    scores = scoring.score_queries(
        load_people_index(spark, data_dir), saved_searches(spark, data_dir, form), read
    )
    return ranking.get_top_hits(scores, count=count).withColumnRenamed(
        "doc_id", "row_id"
    )


def _build_index_and_search(
    spark: SparkSession,
    data_dir: str,
    analyzer: str = DEFAULT_ANALYZER,
    plain_only: bool = False,
) -> DataFrame:
    path = new_scratch_path(spark, "index")
    build_index(load_people_documents(spark, data_dir), path, analyzer)
    results = search_index(saved_searches(spark, data_dir), path, plain_only=plain_only)
    row_id = F.col("doc_id").alias("row_id")
    return results.select(
        "query_id", "rank", row_id, "score", "name", "description", "total_hits"
    )


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per plain saved search, ranked by BM25 over all fields of a stored index."""
    return _build_index_and_search(spark, data_dir, plain_only=True)


def search_full_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per saved search using the full query syntax; invalid queries return no rows."""
    return _build_index_and_search(spark, data_dir)


def search_word_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches with Unicode word-boundary tokenization, so ``O'Brien`` does not match ``O'Neill``."""
    return _build_index_and_search(spark, data_dir, analyzer="word_boundaries")


def enrich_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge, index and search workflow and return the top 10 enriched people per plain saved search."""
    people = read_table(spark, data_dir, "people")
    pages = read_pages(spark, data_dir, spread=True)
    workflow = Workflow(spark, new_scratch_path(spark, "workflow"))
    return workflow.run(people, pages, saved_searches(spark, data_dir), plain_only=True)


def search_required_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per query with ``+required`` and ``-excluded`` terms, evaluated per field."""
    return _scan_and_rank(spark, data_dir, forms.is_signed)


def search_boolean_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per query with nested ``AND``, ``OR`` and ``AND NOT``, evaluated per field."""
    return _scan_and_rank(spark, data_dir, forms.is_boolean_group)


def search_fielded_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per query with field-scoped or boosted terms."""
    return _scan_and_rank(spark, data_dir, forms.is_fielded_or_boosted)


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per exact phrase query, scoring the phrase as a single term."""
    return _scan_and_rank(spark, data_dir, forms.is_phrase, single_clauses)


def search_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per fuzzy query, matching all terms within the maximum edit distance."""
    return _scan_and_rank(spark, data_dir, forms.is_fuzzy, single_clauses)


def search_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per prefix or wildcard query by number of matching fields, with the total hit count."""
    return _scan_and_rank(
        spark, data_dir, forms.is_wildcard, single_clauses, count=True
    )


def search_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per regex query by number of matching fields, with the total hit count."""
    return _scan_and_rank(spark, data_dir, forms.is_regex, count=True)


def search_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per term range query by number of matching fields, with the total hit count."""
    return _scan_and_rank(spark, data_dir, forms.is_range, single_clauses, count=True)


def search_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated row and field that matches a phrase within its slop, with the match distance."""
    matches = scoring.phrase_distances(
        load_people_index(spark, data_dir),
        saved_searches(spark, data_dir, forms.is_proximity),
    )
    return matches.withColumnRenamed("doc_id", "row_id")


def search_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per plain saved search, using the full text to cover content not extracted."""
    index = ScannedIndex(load_article_documents(spark, data_dir))
    queries = saved_searches(spark, data_dir, forms.is_plain)
    return ranking.search_terms(index, queries).withColumnRenamed("doc_id", "page_id")


def search_documents_by_passage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents per benchmark passage, using the whole passage as the query."""
    documents = as_documents(
        read_table(spark, data_dir, "documents", spread=True).select("doc_id", "text"),
        "doc_id",
    )
    passages = (
        read_table(spark, data_dir, "benchmark")
        .select("item_id", "text")
        .toDF("query_id", "query_text")
    )
    return ranking.search_terms(ScannedIndex(documents), passages).withColumnRenamed(
        "query_id", "item_id"
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each top hit's score by field and term for the plain saved searches."""
    score_components = ranking.explain_terms(
        load_people_index(spark, data_dir),
        saved_searches(spark, data_dir, forms.is_plain),
    )
    return score_components.withColumnsRenamed({"doc_id": "row_id", "length": "len"})


def search_more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 people most similar to the top hit of each plain saved search."""
    index = load_people_index(spark, data_dir)
    seeds = ranking.search_terms(
        index, saved_searches(spark, data_dir, forms.is_plain), k=1
    )
    similar_docs = ranking.find_similar_documents(
        index,
        seeds.select("query_id", F.col("doc_id").alias("seed_id")),
        SIMILARITY_FIELDS,
    )
    results = similar_docs.select("query_id", "rank", "seed_id", "doc_id", "score")
    return results.withColumnsRenamed({"seed_id": "seed_row_id", "doc_id": "row_id"})


def count_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the people matching any term and all terms of each plain saved search."""
    return hits.count_hits(
        read_table(spark, data_dir, "people", spread=True),
        saved_searches(spark, data_dir),
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent occupations and nationalities across all hits of each plain saved search."""
    facet_counts = hits.compute_facets(
        read_table(spark, data_dir, "people", spread=True),
        saved_searches(spark, data_dir),
    )
    return facet_counts.select("query_id", "facet", "rank", "value", "hits")


def enrichment_search_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hit count of each plain saved search before and after enrichment."""
    people = read_table(spark, data_dir, "people", spread=True)
    return hits.compute_enrichment_gain(
        people, build_profiles(spark, data_dir), saved_searches(spark, data_dir)
    )


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for each plain saved search against the relevance judgments."""
    index = load_people_index(spark, data_dir)
    queries = saved_searches(spark, data_dir, forms.is_plain)
    return evaluation.compute_ranking_metrics(
        index, queries, load_judgments(spark, data_dir)
    )
