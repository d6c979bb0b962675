"""Shared loaders that read tables from a data directory and prepare them as job inputs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from biograft.operators.pages import get_current_articles
from biograft.search.index import ScannedIndex
from biograft.search.postings import as_documents
from biograft.sources.tables import read_pages, read_table

QueryPredicate = Callable[[str], Column]


def load_people_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated rows as documents with one field per string column."""
    return as_documents(read_table(spark, data_dir, "people", spread=True), "row_id")


def load_people_index(spark: SparkSession, data_dir: str) -> ScannedIndex:
    """Return an index that searches the curated rows by scanning them directly."""
    return ScannedIndex(load_people_documents(spark, data_dir))


def load_article_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest revision of each article as a document with a single full-text field."""
    return as_documents(
        get_current_articles(read_pages(spark, data_dir, spread=True)), "page_id"
    )


def saved_searches(
    spark: SparkSession, data_dir: str, predicate: QueryPredicate | None = None
) -> DataFrame:
    """Load the saved searches, optionally filtered by a ``predicate`` on the query text."""
    searches = read_table(spark, data_dir, "saved_searches")
    return searches.where(predicate("query_text")) if predicate else searches


def load_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load relevance judgments for (saved search, curated row) pairs, renaming ``row_id`` to ``doc_id``."""
    return read_table(spark, data_dir, "search_judgments").withColumnRenamed(
        "row_id", "doc_id"
    )
