"""Estimates from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.operators import estimates, name_filter
from biograft.operators.pages import select_titled_pages
from biograft.runtime.scratch import new_scratch_path
from biograft.search import request_log
from biograft.sources.tables import read_pages, read_table


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms in each namespace."""
    return estimates.estimate_vocabulary_sizes(read_pages(spark, data_dir, spread=True))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in the dump, as stop word candidates."""
    return estimates.estimate_frequent_terms(read_pages(spark, data_dir, spread=True))


def approx_page_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page length quantiles in each namespace."""
    return estimates.estimate_length_quantiles(read_pages(spark, data_dir))


def approx_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of curated rows that a merge would enrich, from a 10% random sample."""
    return estimates.estimate_match_rate(
        read_table(spark, data_dir, "people"), read_pages(spark, data_dir)
    )


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of people matching each plain query in the request log."""
    people = read_table(spark, data_dir, "people", spread=True)
    return request_log.estimate_hits(
        people, read_table(spark, data_dir, "search_requests")
    )


def approx_name_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages for each title that passes a stored Bloom filter of the curated names."""
    path = new_scratch_path(spark, "name-filter")
    name_filter.write_bloom_filter(read_table(spark, data_dir, "people"), path)
    candidates = name_filter.apply_bloom_filter(
        select_titled_pages(read_pages(spark, data_dir)).select("title"), path
    )
    return candidates.groupBy("title").agg(F.count("*").alias("pages"))
