"""Streaming job factories. Each job is initialized from the tables in ``data_dir`` and writes to ``path``."""

from pyspark.sql import SparkSession

from biograft.plans.index_job import index_people
from biograft.sources.store import TableStore
from biograft.sources.tables import read_pages, read_table
from biograft.streaming.changes import EnrichedPeopleJob, SearchAlertsJob
from biograft.streaming.edits import EditActivityJob, PageProfilesJob, TermStatisticsJob
from biograft.streaming.enriched_index import EnrichedIndexJob
from biograft.streaming.feeds import FeedJob
from biograft.streaming.requests import SearchAnswersJob, SearchSessionsJob


def page_profiles(spark: SparkSession, data_dir: str, path: str) -> FeedJob:
    """Maintain each page's current profile from page edits, without waiting for the next dump."""
    return PageProfilesJob(spark, path)


def term_statistics(spark: SparkSession, data_dir: str, path: str) -> FeedJob:
    """Maintain term frequencies over the current text of articles in the page edit feed."""
    return TermStatisticsJob(spark, path)


def edit_activity(spark: SparkSession, data_dir: str, path: str) -> FeedJob:
    """Aggregate edits to curated people's pages by hour, to detect vandalism before a merge propagates it."""
    return EditActivityJob(read_table(spark, data_dir, "people"), path)


def enriched_people(spark: SparkSession, data_dir: str, path: str) -> FeedJob:
    """From curators' changes: the enriched table, kept current row by row."""
    return EnrichedPeopleJob(
        read_table(spark, data_dir, "people"),
        read_pages(spark, data_dir, spread=True),
        path,
    )


def enriched_index(spark: SparkSession, data_dir: str, path: str) -> EnrichedIndexJob:
    """From page edits and curators' changes together: the enriched table and its search index."""
    return EnrichedIndexJob(
        read_table(spark, data_dir, "people"), read_pages(spark, data_dir), path
    )


def search_alerts(spark: SparkSession, data_dir: str, path: str) -> FeedJob:
    """Emit an alert when a row inserted or updated by a curator matches a saved search."""
    return SearchAlertsJob(read_table(spark, data_dir, "saved_searches"), path)


def search_answers(spark: SparkSession, data_dir: str, path: str) -> FeedJob:
    """Compute the top hit and hit count for each search request, using an index built on the first run."""
    index_path = f"{path}/index"
    if not TableStore(spark, index_path).exists():
        index_people(read_table(spark, data_dir, "people", spread=True), index_path)
    return SearchAnswersJob(spark, index_path, path)


def search_sessions(spark: SparkSession, data_dir: str, path: str) -> FeedJob:
    """Sessionize search requests by visitor, to show how often queries are reformulated."""
    return SearchSessionsJob(spark, path)


STREAM_JOBS = {
    "page_profiles": page_profiles,
    "term_statistics": term_statistics,
    "edit_activity": edit_activity,
    "enriched_people": enriched_people,
    "enriched_index": enriched_index,
    "search_alerts": search_alerts,
    "search_answers": search_answers,
    "search_sessions": search_sessions,
}
