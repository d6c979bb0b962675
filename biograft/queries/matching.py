"""Queries that match curated names to pages and analyze the redirect, link and category graphs."""

from pyspark.sql import DataFrame, SparkSession

from biograft.operators import links, names
from biograft.sources.tables import read_pages, read_table


def _load_people_and_pages(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "people"), read_pages(spark, data_dir, spread)


def unmatched_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated rows that the merge cannot enrich, with the reason for each."""
    return names.find_unmatched_people(
        *_load_people_and_pages(spark, data_dir, spread=True)
    )


def match_names_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match curated names to titles after normalizing case, accents, whitespace and punctuation."""
    return names.match_normalized_names(*_load_people_and_pages(spark, data_dir))


def match_names_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each curated name without a page to the closest title, to correct typos."""
    return names.find_nearest_titles(*_load_people_and_pages(spark, data_dir))


def disambiguate_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use birth dates to disambiguate pages about people with the same name."""
    return names.disambiguate_by_birth_date(*_load_people_and_pages(spark, data_dir))


def missing_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who have an article but no curated row, with the number of pages linking to each."""
    return names.find_uncurated_people(
        *_load_people_and_pages(spark, data_dir, spread=True)
    )


def people_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group curated rows that refer to the same person, using duplicate entries and transitive alias matches."""
    return names.group_duplicate_people(read_table(spark, data_dir, "people"))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, flagging cycles and dangling redirects."""
    return links.resolve_redirects(read_pages(spark, data_dir))


def enrich_through_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich people listed under an alias from the article that the alias redirects to."""
    return links.enrich_aliases(*_load_people_and_pages(spark, data_dir)).select(
        "row_id",
        "name",
        "final_title",
        "hops",
        "born",
        "occupation",
        "birthplace",
        "description",
    )


def article_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank as a measure of notability."""
    return links.compute_pagerank(*_load_people_and_pages(spark, data_dir, spread=True))


def people_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the curated table's coverage of each category, including subcategories at any depth."""
    return links.compute_category_coverage(*_load_people_and_pages(spark, data_dir))
