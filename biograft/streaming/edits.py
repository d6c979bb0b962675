"""Streaming jobs that consume the page edit feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.functions.markup import has_infobox_marker
from biograft.operators.pages import (
    in_main_namespace,
    is_extraction_candidate,
    names_as_titles,
)
from biograft.operators.profiles import PROFILE_FIELDS, with_profile
from biograft.runtime.joins import (
    skew_aware_join,
    lookup_by_keys,
    materialize_and_measure,
)
from biograft.runtime.ordering import get_latest_per_key
from biograft.search import postings
from biograft.sources.keyed_table import (
    REMOVED_COLUMN,
    KeyedTable,
    get_latest_entries,
    filter_newer_entries,
)
from biograft.sources.ledger import AggregateTable
from biograft.sources.tables import EDIT_VERSION_COLUMNS, PAGE_EDITS_SCHEMA
from biograft.streaming.feeds import FeedJob, deduplicate_batch


def build_profile_updates(
    edits: DataFrame,
    key_cols: Sequence[str] = ("page_id",),
    version_cols: Sequence[str] = EDIT_VERSION_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract each page's profile from its latest edit, setting ``removed`` if the edit yields no profile.

    For a feed with other entry types, pass ``key_cols`` and ``version_cols`` covering them all, and the columns to ``keep``.
    """
    parsed_edits = with_profile(
        get_latest_entries(edits, key_cols, version_cols),
        ~F.col(REMOVED_COLUMN) & is_extraction_candidate(),
    )
    name = F.col("title").alias("name")
    removed = (~F.col("has_profile")).alias(REMOVED_COLUMN)
    return parsed_edits.select(
        "page_id", *EDIT_VERSION_COLUMNS, name, *PROFILE_FIELDS, removed, *keep
    )


class PageProfilesJob(FeedJob):
    """Maintain each page's profile as of its latest edit. An edit that yields no profile deletes the existing one."""

    FEED_SCHEMA = PAGE_EDITS_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, path, "page_id", EDIT_VERSION_COLUMNS)

    def apply(self, batch: DataFrame) -> None:
        self.table.merge(build_profile_updates(batch))

    def read(self) -> DataFrame:
        return self.table.read().select("page_id", "edit_id", "name", *PROFILE_FIELDS)


class TermStatisticsJob(FeedJob):
    """Maintain each term's document frequency (``df``) and ``occurrences`` over the current text of edited articles.

    Each batch adds the counts of its new texts and subtracts those of the texts they replace.
    Other pages are not tokenized again.
    """

    FEED_SCHEMA = PAGE_EDITS_SCHEMA

    _TERMS = AggregateTable("terms", ["df", "occurrences"])

    @staticmethod
    def _counts(pages: DataFrame) -> DataFrame:
        documents = postings.as_documents(
            pages.select("page_id", "page_text"), "page_id"
        )
        return postings.compute_term_counts(postings.postings(documents)).select(
            "term", "df", "occurrences"
        )

    @staticmethod
    def _newest(pages: DataFrame) -> DataFrame:
        return get_latest_per_key(pages, ["page_id"], EDIT_VERSION_COLUMNS)

    def apply(self, batch: DataFrame) -> None:
        article_text = F.when(
            ~F.col(REMOVED_COLUMN) & in_main_namespace(), F.col("page_text")
        ).alias("page_text")
        incoming_pages = get_latest_entries(
            batch, ["page_id"], EDIT_VERSION_COLUMNS
        ).select("page_id", *EDIT_VERSION_COLUMNS, article_text)
        with self.store.commit() as commit:
            if not commit.parts("pages"):
                self._TERMS.post(
                    commit, self._counts(commit.write("pages", incoming_pages))
                )
                return
            stored_pages = lookup_by_keys(commit.read("pages"), batch, "page_id")
            updates = filter_newer_entries(
                incoming_pages, stored_pages, "page_id", EDIT_VERSION_COLUMNS
            ).sortWithinPartitions("page_id")
            written_pages = commit.append("pages", updates, self._newest)
            replaced_pages = self._newest(stored_pages).join(
                written_pages, "page_id", "semi"
            )
            self._TERMS.post(
                commit, self._counts(written_pages), self._counts(replaced_pages)
            )

    def read(self) -> DataFrame:
        return self._TERMS.balance(self.store.finished("term statistics"))


class EditActivityJob(FeedJob):
    """Maintain hourly edit counts for curated people's pages. A late edit updates its event-time window."""

    FEED_SCHEMA = PAGE_EDITS_SCHEMA
    LATE_AFTER = timedelta(minutes=10)

    _HOURS = AggregateTable(
        "hours", ["edits", "editors", "without_infobox", "late_edits"]
    )
    _EDITOR_IN_HOUR = ["title", "hour_start", "editor"]

    def __init__(self, people: DataFrame, path: str):
        super().__init__(people.sparkSession, path)
        self.curated = materialize_and_measure(names_as_titles(people))

    def apply(self, batch: DataFrame) -> None:
        edits = batch.where(in_main_namespace()).select(
            "edit_id",
            "title",
            F.window("edited_at", "1 hour").start.alias("hour_start"),
            "editor",
            (~has_infobox_marker("page_text")).alias("without_infobox"),
            (F.col("received_at") > F.col("edited_at") + self.LATE_AFTER).alias("late"),
        )
        matched_edits = skew_aware_join(edits, self.curated, "title", "semi")
        with self.store.commit() as commit:
            stored_edits = (
                commit.read("edits")
                if commit.parts("edits")
                else matched_edits.where(F.lit(False))
            )
            new_edits = commit.append(
                "edits", deduplicate_batch(matched_edits, commit, "edits", "edit_id")
            )
            self._HOURS.post(commit, self._increments(new_edits, stored_edits))

    def _increments(self, new_edits: DataFrame, stored_edits: DataFrame) -> DataFrame:
        """Aggregate ``new_edits`` by title and hour, without recounting editors that ``stored_edits`` has in that group."""
        by_editor = new_edits.groupBy(self._EDITOR_IN_HOUR).agg(
            F.count("*").alias("edits"),
            F.count_if("without_infobox").alias("without_infobox"),
            F.count_if("late").alias("late_edits"),
        )
        recent_edits = stored_edits.where(
            F.col("hour_start") >= new_edits.agg(F.min("hour_start")).scalar()
        )
        counted_editors = recent_edits.select(
            *self._EDITOR_IN_HOUR, F.lit(True).alias("counted")
        ).distinct()
        return (
            by_editor.join(counted_editors, self._EDITOR_IN_HOUR, "left")
            .groupBy("title", "hour_start")
            .agg(
                F.sum("edits").alias("edits"),
                F.count_if(F.isnotnull("editor") & F.isnull("counted")).alias(
                    "editors"
                ),
                F.sum("without_infobox").alias("without_infobox"),
                F.sum("late_edits").alias("late_edits"),
            )
        )

    def read(self) -> DataFrame:
        return self._HOURS.balance(self.store.finished("edit activity"))
