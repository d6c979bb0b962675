"""Filter and deduplicate the rows of a page dump."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.functions import markup
from biograft.runtime.joins import skew_aware_join, materialize_and_measure
from biograft.runtime.ordering import get_latest_per_key

MAIN_NAMESPACE = "0"
CATEGORY_NAMESPACE = "14"


def in_main_namespace() -> Column:
    """Return true for articles and redirects. ``ns`` is compared as a string, so malformed values do not match."""
    return F.col("ns") == MAIN_NAMESPACE


def is_extraction_candidate() -> Column:
    """Return true for main-namespace pages with an infobox marker and an unqualified title."""
    return (
        in_main_namespace()
        & markup.has_infobox_marker("page_text")
        & markup.is_plain_title("title")
    )


def select_articles(pages: DataFrame) -> DataFrame:
    """Filter pages to extraction candidates, without deduplicating."""
    return pages.where(is_extraction_candidate())


def select_titled_pages(pages: DataFrame) -> DataFrame:
    """Return main-namespace pages with a non-null title, including redirects."""
    return pages.where(in_main_namespace() & F.col("title").isNotNull())


def get_distinct_titles(pages: DataFrame) -> DataFrame:
    """Return the distinct ``title`` values in the main namespace."""
    return select_titled_pages(pages).select("title").distinct()


def names_as_titles(people: DataFrame) -> DataFrame:
    """Return the distinct non-null curated names as a ``title`` column."""
    return (
        people.select(F.col("name").alias("title"))
        .where(F.col("title").isNotNull())
        .distinct()
    )


def match_titles(pages: DataFrame, people: DataFrame) -> DataFrame:
    """Return pages whose title exactly matches a curated name. Duplicate names do not add rows."""
    return skew_aware_join(pages, names_as_titles(people), "title", "semi", rescan=True)


def get_current_articles(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` and ``page_text`` for each article's highest revision, excluding redirects.

    Deduplication only shuffles page text for the few IDs that have duplicates.
    """
    articles = pages.where(in_main_namespace() & F.col("redirect_title").isNull())
    duplicate_ids = materialize_and_measure(
        articles.groupBy("page_id").count().where(F.col("count") > 1).select("page_id")
    )
    texts = articles.select("page_id", "revision_id", "page_text").dropna(
        subset="page_text"
    )
    unique_rows, duplicate_rows = (
        skew_aware_join(texts, duplicate_ids, "page_id", how, rescan=True)
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(
        get_latest_per_key(duplicate_rows, ["page_id"], ["revision_id", "page_text"])
    ).drop("revision_id")


def get_latest_per_title(pages: DataFrame) -> DataFrame:
    """Return the latest page per namespace and title, with the row count before deduplication as ``copies``."""
    latest_page = F.max(F.struct("revised_at", "revision_id", "page_id", "page_text"))
    return (
        pages.dropna(subset=["ns", "title"])
        .groupBy("ns", "title")
        .agg(latest_page.alias("page"), F.count("*").alias("copies"))
        .select(
            "ns",
            "title",
            "page.page_id",
            "page.revision_id",
            "page.revised_at",
            "page.page_text",
            "copies",
        )
    )
