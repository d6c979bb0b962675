"""Reports on the search request log: syntax errors, misspellings and zero-hit searches."""

from pyspark.sql import DataFrame, SparkSession

from biograft.search import request_log
from biograft.sources.tables import read_table


def check_query_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged query text with any syntax error that would make it silently return no results."""
    return request_log.find_syntax_problems(
        read_table(spark, data_dir, "search_requests")
    )


def zero_hit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches with no hits, which indicate gaps in the curated table."""
    people = read_table(spark, data_dir, "people", spread=True)
    return request_log.find_zero_hit_searches(
        people, read_table(spark, data_dir, "search_requests")
    )


def suggest_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest indexed term for each query term missing from the curated table."""
    people = read_table(spark, data_dir, "people", spread=True)
    return request_log.get_spelling_suggestions(
        people, read_table(spark, data_dir, "search_requests")
    )
