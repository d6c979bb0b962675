"""Queries that merge profiles into the curated table and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from biograft.operators import merge
from biograft.operators.infoboxes import WHOLE_LINE_FACTS
from biograft.operators.profiles import extract_profiles
from biograft.plans.merge_job import merge_tables
from biograft.queries.extraction import build_profiles
from biograft.runtime.scratch import new_scratch_path
from biograft.sources.tables import read_pages, read_table


def _load_people_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "people"), build_profiles(spark, data_dir)


def enrich_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the curated table from the dump: overwrite facts, fill missing descriptions and count conflicts."""
    people = read_table(spark, data_dir, "people")
    pages = read_pages(spark, data_dir, spread=True)
    return merge_tables(people, pages, new_scratch_path(spark, "enriched"))


def enrich_from_whole_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a merge that also parses date templates, month names, piped links and lists, and fills death dates."""
    people = read_table(spark, data_dir, "people")
    pages = read_pages(spark, data_dir, spread=True)
    policy = {**merge.DEFAULT_MERGE_POLICY, "died": merge.MergeRule.FILL}
    return merge.enrich(
        people, extract_profiles(pages, people, WHOLE_LINE_FACTS), policy
    )


def merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merge's match rate and its counts of rows, names, profiles and overwritten fields."""
    return merge.build_report(*_load_people_and_profiles(spark, data_dir))


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated value that a page overwrites, along with its replacement."""
    return merge.find_conflicts(*_load_people_and_profiles(spark, data_dir))


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field is filled, confirmed, overwritten or left unchanged by the merge."""
    return merge.count_outcomes(*_load_people_and_profiles(spark, data_dir))


def name_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the join fan-out for each name that is duplicated in the curated table or the dump."""
    return merge.compute_join_fanout(*_load_people_and_profiles(spark, data_dir))


def people_by_occupation_and_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched people by occupation and birth decade, with subtotals."""
    return merge.occupation_decade_counts(*_load_people_and_profiles(spark, data_dir))
