"""Jobs for each step of extracting profiles from dump pages."""

from pyspark.sql import DataFrame, SparkSession

from biograft.functions import markup
from biograft.operators import history, infoboxes, pages, profiles
from biograft.sources.dump import pages_from_records
from biograft.sources.tables import read_pages, read_table


def select_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select extraction candidates: main-namespace pages with an infobox marker and an unqualified title."""
    return pages.select_articles(read_pages(spark, data_dir)).select(
        "page_id", "title", "page_text"
    )


def match_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate articles whose title matches a curated name."""
    articles = pages.select_articles(read_pages(spark, data_dir))
    return pages.match_titles(articles, read_table(spark, data_dir, "people")).select(
        "page_id", "title"
    )


def latest_page_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest page per title, so that overlapping dump files do not duplicate merged rows."""
    return pages.get_latest_per_title(read_pages(spark, data_dir))


def split_infobox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the infobox and its type from each page's lead section."""
    infobox_pages = infoboxes.with_infobox(read_pages(spark, data_dir, spread=True))
    return infobox_pages.select(
        "page_id",
        "title",
        markup.extract_infobox_type("infobox").alias("infobox_type"),
        "infobox",
    )


def describe_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's lead section as plain text, along with its first sentence."""
    descriptions = profiles.with_description(read_pages(spark, data_dir, spread=True))
    return descriptions.select("page_id", "title", "lead_text", "description")


def strip_nested_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip templates of any depth from each page's text, and report the number of passes required."""
    return profiles.strip_templates(read_pages(spark, data_dir, spread=True)).select(
        "page_id", "clean_text", "passes"
    )


def extract_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each infobox's raw birth date, and normalize year-first dates to yyyy-MM-dd."""
    parsed = infoboxes.with_facts(read_pages(spark, data_dir, spread=True))
    return parsed.select(
        "page_id", "title", infoboxes.raw_birth_date().alias("birth_raw"), "born"
    )


def extract_written_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each infobox's birth date, including date templates and dates with month names."""
    parsed = infoboxes.with_written_birth_date(read_pages(spark, data_dir, spread=True))
    return parsed.select("page_id", "title", "form", "born")


def extract_infobox_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each infobox's occupation and birthplace, with markup removed."""
    parsed = infoboxes.with_facts(read_pages(spark, data_dir, spread=True))
    return parsed.select("page_id", "title", "occupation", "birthplace")


def infobox_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each infobox into key-value rows."""
    return infoboxes.extract_parameters(read_pages(spark, data_dir, spread=True))


def infobox_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which parameters each infobox type uses and how often they are populated."""
    return infoboxes.summarize_parameter_usage(read_pages(spark, data_dir, spread=True))


def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract profiles from articles whose title matches a curated name."""
    matched_profiles = profiles.extract_profiles(
        read_pages(spark, data_dir, spread=True), read_table(spark, data_dir, "people")
    )
    return matched_profiles.select("page_id", "name", *profiles.PROFILE_FIELDS)


def extraction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages kept and dropped by each profile extraction filter."""
    return profiles.compute_extraction_funnel(
        read_pages(spark, data_dir, spread=True), read_table(spark, data_dir, "people")
    )


def dump_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted values that changed between the full dump and the newer XML dump."""
    new_pages = pages_from_records(read_table(spark, data_dir, "dump_xml", spread=True))
    return profiles.diff_profiles(read_pages(spark, data_dir), new_pages)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's birth date, occupation and birthplace history, to trace or revert a bad overwrite."""
    return history.build_fact_history(
        read_table(spark, data_dir, "page_edits", spread=True)
    )
