"""Queries that train models and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from biograft.functions.query_forms import is_plain
from biograft.learning import (
    biographies,
    field_weights,
    occupations,
    page_matcher,
    themes,
)
from biograft.operators.pages import get_current_articles
from biograft.queries.inputs import load_judgments, load_people_index, saved_searches
from biograft.runtime.scratch import new_scratch_path
from biograft.sources.tables import read_pages, read_table


def predict_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the occupation from the description for unlabelled and held-out rows."""
    return occupations.predict_occupations(
        read_table(spark, data_dir, "people", spread=True)
    )


def classify_biographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether held-out articles and articles without an infobox are biographies."""
    return biographies.classify_biographies(
        get_current_articles(read_pages(spark, data_dir, spread=True))
    )


def learn_page_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each held-out labelled (curated row, page) pair refers to the same person."""
    labels = read_table(spark, data_dir, "match_labels")
    people = read_table(spark, data_dir, "people", spread=True)
    return page_matcher.classify_labelled_pairs(
        labels, people, read_pages(spark, data_dir, spread=True)
    )


def learn_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn field weights from the training searches and rank the judged people for each held-out search."""
    index = load_people_index(spark, data_dir)
    path = new_scratch_path(spark, "field-weights")
    queries = saved_searches(spark, data_dir)
    ranked = field_weights.validate_field_weights(
        index, queries, load_judgments(spark, data_dir), path
    )
    return ranked.withColumnRenamed("doc_id", "row_id")


def search_with_learned_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people per plain saved search, using stored field weights learned from all judgments."""
    index = load_people_index(spark, data_dir)
    path = new_scratch_path(spark, "field-weights")
    queries = saved_searches(spark, data_dir, is_plain)
    field_weights.learn_field_weights(
        index, queries, load_judgments(spark, data_dir), path
    )
    return field_weights.search_with_weights(index, queries, path).withColumnRenamed(
        "doc_id", "row_id"
    )


def cluster_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the curated people into eight topics for browsing without a query."""
    return themes.cluster_people(read_table(spark, data_dir, "people", spread=True))
