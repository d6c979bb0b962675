"""The enriched table and its search index, kept current from page edits and curators' changes together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.functions.text import null_if_blank
from biograft.operators import merge
from biograft.operators.pages import is_extraction_candidate
from biograft.operators.profiles import PROFILE_FIELDS, with_profile
from biograft.plans.search_job import search_index
from biograft.plans.upkeep import get_initial_pages
from biograft.runtime.joins import flag_members, lookup_by_keys, materialize_and_measure
from biograft.runtime.ordering import rank_within_groups, split_by_key_uniqueness
from biograft.runtime.scratch import materialize
from biograft.search.postings import as_documents
from biograft.search.ranking import NOT_AVAILABLE
from biograft.search.stored_index import StoredIndex, build_index, update_index
from biograft.sources.keyed_table import REMOVED_COLUMN, KeyedTable, get_latest_entries
from biograft.sources.tables import (
    CHANGE_VERSION_COLUMNS,
    EDIT_VERSION_COLUMNS,
    PAGE_EDITS_SCHEMA,
    PEOPLE_CHANGES_SCHEMA,
    PERSON_COLUMNS,
)
from biograft.streaming.edits import build_profile_updates
from biograft.streaming.feeds import FeedJob

_CURATED_COLUMNS = ("row_id", *PERSON_COLUMNS)


class EnrichedIndexJob(FeedJob):
    """Store enriched rows as index documents, so the table, postings and statistics are updated in one commit.

    The input is the union of both feeds. Each batch updates the stored profiles and curated rows, then
    enriches the affected rows and reindexes those that changed. These rows depend only on the batch and
    the stored state, so replaying a batch after an interruption at any point is idempotent.
    """

    FEED_SCHEMA = ", ".join(
        dict.fromkeys(f"{PAGE_EDITS_SCHEMA}, {PEOPLE_CHANGES_SCHEMA}".split(", "))
    )

    def __init__(self, people: DataFrame, pages: DataFrame, path: str):
        spark = people.sparkSession
        super().__init__(spark, path)
        self.profiles = KeyedTable(
            spark, f"{path}/profiles", "page_id", EDIT_VERSION_COLUMNS
        )
        self.curated = KeyedTable(
            spark, f"{path}/curated", "row_id", CHANGE_VERSION_COLUMNS
        )
        if not self.store.exists():
            parsed_pages = with_profile(
                get_initial_pages(pages), is_extraction_candidate()
            ).where("has_profile")
            self.profiles.load(
                parsed_pages.select(
                    "page_id", F.col("title").alias("name"), *PROFILE_FIELDS
                )
            )
            self.curated.load(people.select(*_CURATED_COLUMNS))
            build_index(_documents(self.curated.read(), self.profiles.read()), path)

    def apply(self, batch: DataFrame) -> None:
        edits, changes = _extract_updates(batch)
        self.profiles.merge(edits)
        self.curated.merge(changes)

        documents = self._index().documents()
        affected_ids = materialize_and_measure(
            changes.select("row_id")
            .union(_find_affected_row_ids(documents, edits))
            .distinct()
        )
        affected_rows = materialize(
            lookup_by_keys(self.curated.read(), affected_ids, "row_id")
        )
        new_docs = _documents(
            affected_rows, lookup_by_keys(self.profiles.read(), affected_rows, "name")
        )
        indexed_docs = materialize(lookup_by_keys(documents, affected_ids, "row_id"))
        metadata_cols = {
            REMOVED_COLUMN: F.isnull("cells"),
            "batch": F.lit(self.store.snapshot().number),
        }
        update_index(
            _diff_documents(new_docs, indexed_docs).withColumns(metadata_cols),
            self.store.path,
            ["batch"],
            indexed_docs,
        )

    def read(self) -> DataFrame:
        """The enriched table."""
        person_cols = [F.col("cells")[name].alias(name) for name in PERSON_COLUMNS]
        return self._index().documents().select("row_id", *person_cols)

    def search(self, queries: DataFrame, plain_only: bool = False) -> DataFrame:
        """Return the top ten enriched rows for each query, using only the stored index."""
        hits = search_index(queries, self.store.path, plain_only=plain_only)
        return hits.select(
            "query_id", "rank", "row_id", "score", "name", "description", "total_hits"
        )

    def _index(self) -> StoredIndex:
        return StoredIndex(self.store.spark, self.store.path)


def _extract_updates(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a batch's profile updates and its latest curator change for each row.

    Both are computed in one pass because filters are not pushed down in a micro-batch, so each pass reads all page texts.
    """
    is_edit = F.isnotnull("edit_id")
    is_change = F.isnotnull("change_id")
    change = F.when(
        is_change,
        F.struct(
            *_CURATED_COLUMNS,
            *CHANGE_VERSION_COLUMNS,
            (F.col("kind") == "delete").alias(REMOVED_COLUMN),
        ),
    )
    entries = (
        batch.where(is_edit | is_change)
        .withColumns({"is_edit": is_edit, "change": change})
        .drop(*PERSON_COLUMNS)
    )
    key_cols = ["page_id", "row_id", "is_edit"]
    version_cols = [*EDIT_VERSION_COLUMNS, *CHANGE_VERSION_COLUMNS]
    updates = materialize(
        build_profile_updates(entries, key_cols, version_cols, keep=["change"])
    )
    return updates.where(is_edit).drop("change"), updates.where(~is_edit).select(
        "change.*"
    )


def _find_affected_row_ids(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the ``row_id`` of each document that was enriched by an edited page, or whose name now matches its title."""
    # An index built without the ``title`` column stores names only in ``cells``.
    name = F.col("title") if "title" in documents.columns else F.col("cells")["name"]
    keys = flag_members(
        documents.select("row_id", "page_id", name.alias("name")),
        edits,
        "page_id",
        "losing",
    )
    keys = flag_members(keys, edits.where(~F.col(REMOVED_COLUMN)), "name", "gaining")
    return keys.where(F.col("losing") | F.col("gaining")).select("row_id")


def _diff_documents(new_docs: DataFrame, indexed_docs: DataFrame) -> DataFrame:
    """Return added or changed documents, plus the IDs of deleted documents with null ``cells``.

    Many edits do not change any field used for enrichment, so those documents keep their postings.
    """
    content = F.struct("page_id", F.map_values("cells").alias("texts"))
    joined = new_docs.join(
        indexed_docs.select("doc_id", content.alias("indexed")), "doc_id", "full"
    )
    return joined.where(~content.eqNullSafe(F.col("indexed"))).drop("indexed")


def _documents(curated: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one document per enriched row, with its source ``page_id`` and the ``title`` used to match pages.

    The document ID is the ``row_id`` plus a rank within it by displayed description, which breaks ties between hits.
    Only rows with a duplicate ``row_id`` are shuffled for ranking.
    """
    enriched = materialize(
        merge.enrich(
            curated.select(*_CURATED_COLUMNS), profiles, provenance=["page_id"]
        )
    )
    unique_rows, duplicate_rows = split_by_key_uniqueness(enriched, "row_id")
    display_description = F.coalesce(null_if_blank("description"), F.lit(NOT_AVAILABLE))
    ranked = unique_rows.withColumn("rank", F.lit(1)).unionByName(
        rank_within_groups(duplicate_rows, "row_id", [display_description, "page_id"])
    )
    keyed = ranked.withColumns(
        {"doc_id": F.struct("row_id", "rank"), "title": F.col("name")}
    )
    return as_documents(keyed, "doc_id", ["row_id", "page_id", "title"])
