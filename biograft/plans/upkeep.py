"""Incrementally update the stored page and curated tables from their change feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.runtime.ordering import get_latest_per_key, split_by_key_uniqueness
from biograft.runtime.scratch import new_scratch_path
from biograft.sources.keyed_table import REMOVED_COLUMN, KeyedTable, get_latest_entries
from biograft.sources.tables import (
    CHANGE_VERSION_COLUMNS,
    EDIT_VERSION_COLUMNS,
    PERSON_COLUMNS,
)

PAGE_COLUMNS = ("page_id", "title", "ns", "page_text")


def get_initial_pages(pages: DataFrame) -> DataFrame:
    """Return the highest revision of each page in a dump, as the initial snapshot for applying edits."""
    unique_rows, duplicate_rows = split_by_key_uniqueness(pages, "page_id")
    latest_revisions = get_latest_per_key(
        duplicate_rows, ["page_id"], ["revision_id", "title", "ns", "page_text"]
    )
    return unique_rows.unionByName(latest_revisions).select(*PAGE_COLUMNS)


def _stage_daily_batches(edits: DataFrame) -> DataFrame:
    """Stage the latest edit per page and arrival ``day``, partitioned by day, in a single pass over the feed."""
    spark = edits.sparkSession
    dated_edits = edits.withColumn("day", F.col("received_at").cast("date"))
    columns = (*PAGE_COLUMNS, *EDIT_VERSION_COLUMNS, REMOVED_COLUMN, "day")
    latest_edits = get_latest_entries(
        dated_edits, ["day", "page_id"], EDIT_VERSION_COLUMNS
    ).select(*columns)
    staging_path = new_scratch_path(spark, "daily-edits")
    latest_edits.hint("rebalance", "day").write.parquet(staging_path, partitionBy="day")
    return spark.read.schema(latest_edits.schema).parquet(staging_path)


def apply_page_edits(
    pages: DataFrame, edits: DataFrame, path: str, stop_after: int | None = None
) -> DataFrame:
    """Merge daily batches of edits into the page table at ``path``, initialized from the dump; return the table.

    Each day is committed together with a fingerprint of its edits. A restart skips unchanged
    days and reprocesses any day that has since received more edits.
    """
    table = KeyedTable(pages.sparkSession, path, "page_id", EDIT_VERSION_COLUMNS)
    if not table.exists():
        table.load(get_initial_pages(pages))
    batches = _stage_daily_batches(edits)
    committed_fingerprints = table.store.snapshot().notes
    daily_fingerprints = sorted(
        batches.groupBy("day").agg(F.bit_xor(F.xxhash64("edit_id"))).collect()
    )
    pending_days = [
        (day, fingerprint)
        for day, fingerprint in daily_fingerprints
        if committed_fingerprints.get(day.isoformat()) != fingerprint
    ]
    for day, fingerprint in pending_days[:stop_after]:
        table.merge(
            batches.where(F.col("day") == day).drop("day"),
            {day.isoformat(): fingerprint},
        )
    return table.read().select(*PAGE_COLUMNS, F.col("edit_id").alias("last_edit_id"))


def upsert_people(people: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Merge curator changes into the curated table at ``path``, initialized from ``people``; return the table."""
    columns = ("row_id", *PERSON_COLUMNS)
    table = KeyedTable(people.sparkSession, path, "row_id", CHANGE_VERSION_COLUMNS)
    if not table.exists():
        table.load(people.select(*columns))
    table.merge(
        get_latest_entries(changes, ["row_id"], CHANGE_VERSION_COLUMNS).select(
            *columns, *CHANGE_VERSION_COLUMNS, REMOVED_COLUMN
        )
    )
    return table.read().select(*columns, F.col("change_id").alias("last_change_id"))
