"""Streaming jobs that consume the curator change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.operators import merge
from biograft.operators.profiles import PROFILE_FIELDS, extract_profiles
from biograft.runtime.joins import lookup_by_keys
from biograft.runtime.scratch import materialize
from biograft.search.hits import match_rows_to_queries, extract_query_terms
from biograft.sources.keyed_table import REMOVED_COLUMN, KeyedTable, get_latest_entries
from biograft.sources.store import TableStore
from biograft.sources.tables import (
    CHANGE_VERSION_COLUMNS,
    PEOPLE_CHANGES_SCHEMA,
    PERSON_COLUMNS,
)
from biograft.streaming.feeds import FeedJob, deduplicate_batch


class EnrichedPeopleJob(FeedJob):
    """The enriched table, kept current as curators add, change and delete rows.

    The first start stores the profiles of the whole dump, since any name may be curated later,
    and enriches ``people``. After that a change replaces all enriched copies of its row.
    """

    FEED_SCHEMA = PEOPLE_CHANGES_SCHEMA

    def __init__(self, people: DataFrame, pages: DataFrame, path: str):
        spark = people.sparkSession
        super().__init__(spark, path)
        self.table = KeyedTable(spark, path, "row_id", CHANGE_VERSION_COLUMNS)
        self.profiles = TableStore(spark, f"{path}/dump")
        if not self.table.exists():
            profiles = extract_profiles(pages).select("name", *PROFILE_FIELDS)
            with self.profiles.commit(replace=True) as commit:
                commit.write("profiles", profiles.sortWithinPartitions("name"))
            self.table.load(self._enriched(people.select("row_id", *PERSON_COLUMNS)))

    def _enriched(self, people: DataFrame) -> DataFrame:
        return merge.enrich(
            people, lookup_by_keys(self.profiles.read("profiles"), people, "name")
        )

    def apply(self, batch: DataFrame) -> None:
        latest_changes = get_latest_entries(batch, ["row_id"], CHANGE_VERSION_COLUMNS)
        updates = materialize(
            latest_changes.select(
                "row_id", *PERSON_COLUMNS, *CHANGE_VERSION_COLUMNS, REMOVED_COLUMN
            )
        )
        self.table.merge(self._enriched(updates))

    def read(self) -> DataFrame:
        return self.table.read().select("row_id", *PERSON_COLUMNS, merge.CONFLICTS)


class SearchAlertsJob(FeedJob):
    """Emit an alert for each change whose row contains every term of a plain saved search. Alerts are never retracted."""

    FEED_SCHEMA = PEOPLE_CHANGES_SCHEMA

    _CHANGE = ("change_id", "row_id", "changed_at")

    def __init__(self, saved_searches: DataFrame, path: str):
        super().__init__(saved_searches.sparkSession, path)
        self.wanted = extract_query_terms(saved_searches)

    def apply(self, batch: DataFrame) -> None:
        upserts = batch.where(F.col("kind") != "delete").select(
            *self._CHANGE, *PERSON_COLUMNS
        )
        with self.store.commit() as commit:
            matches = match_rows_to_queries(
                deduplicate_batch(upserts, commit, "alerts", "change_id"),
                self._CHANGE,
                self.wanted,
            )
            commit.append(
                "alerts", matches.where("holds_all").select("query_id", *self._CHANGE)
            )

    def read(self) -> DataFrame:
        return self.store.read("alerts")
