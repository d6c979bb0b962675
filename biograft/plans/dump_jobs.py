"""Jobs over raw XML dumps: resumable extraction and quarantine of invalid records."""

import json
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.functions.markup import INFOBOX_MARKERS
from biograft.operators.profiles import PROFILE_FIELDS, extract_profiles
from biograft.runtime import files
from biograft.runtime.joins import skew_aware_join
from biograft.runtime.ordering import get_latest_per_key
from biograft.sources import dump
from biograft.sources.dump_records import inspect_files
from biograft.sources.store import COMMIT_COLUMN, Commit, Snapshot, TableStore

FILES_PER_BATCH = 256

_PROFILES_TABLE = "profiles"
_INGESTION_LOG_TABLE = "readings"
_INGESTION_LOG_SCHEMA = (
    "file_name string, length bigint, modified bigint, complete boolean, batch int"
)


def extract_dump(
    spark: SparkSession,
    dump_path: str,
    table_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    stop_after: int | None = None,
) -> DataFrame:
    """Incrementally extract profiles from a dump's pending files into a stored table, and return the table.

    Each batch's profiles and ingestion log entries are committed atomically, so the job resumes
    where it left off after a failure or after ``stop_after`` batches.
    A file is skipped if it was read to the end of its root element and its size and modification time
    are unchanged. Incomplete or modified files are reprocessed after new files, and their rows are replaced.
    """
    files.require_exists(spark, dump_path, "page dump")
    store = TableStore(spark, table_path)
    root = files.get_input_root(spark, dump_path)
    file_stats = {
        name: files.get_size_and_mtime(spark, f"{root}/{name}")
        for name in files.list_input_names(spark, dump_path)
    }
    ingestions = (
        _get_latest_ingestions(store.snapshot()).collect() if store.exists() else []
    )
    ingested_stats = {
        row.file_name: (row.length, row.modified) if row.complete else None
        for row in ingestions
    }
    pending_files = sorted(
        (name for name in file_stats if ingested_stats.get(name) != file_stats[name]),
        key=ingested_stats.__contains__,
    )
    batches = (
        list(batched(pending_files, files_per_batch))
        if pending_files or store.exists()
        else [()]
    )
    for batch in batches[:stop_after]:
        inspected_files = inspect_files(spark, dump_path, batch)
        complete_files = {file.file_name for file in inspected_files if file.complete}
        profiles = extract_profiles(
            dump.read_dump(
                spark, dump_path, inspected_files, mentioning=INFOBOX_MARKERS
            )
        )
        with store.commit() as commit:
            commit.write(
                _PROFILES_TABLE,
                profiles.select("file_name", "page_id", "name", *PROFILE_FIELDS),
            )
            log_entries = [
                (name, *file_stats[name], name in complete_files) for name in batch
            ]
            commit.append(
                _INGESTION_LOG_TABLE, _build_ingestion_log(spark, log_entries, commit)
            )
    return read_extracted_profiles(spark, table_path)


def read_extracted_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the profiles written by ``extract_dump``, keeping only each file's latest ingestion."""
    snapshot = TableStore(spark, table_path).finished("profile table")
    latest_commits = _get_latest_ingestions(snapshot).select(
        "file_name", F.col("batch").alias(COMMIT_COLUMN)
    )
    return skew_aware_join(
        snapshot.read(_PROFILES_TABLE),
        latest_commits,
        ["file_name", COMMIT_COLUMN],
        "semi",
        rescan=True,
    ).drop(COMMIT_COLUMN)


def _build_ingestion_log(
    spark: SparkSession, log_entries: list[tuple[str, int, int, bool]], commit: Commit
) -> DataFrame:
    records = [
        dict(
            zip(("file_name", "length", "modified", "complete"), entry),
            batch=commit.number,
        )
        for entry in log_entries
    ]
    rows = F.inline(
        F.from_json(
            F.lit(json.dumps(records)), f"array<struct<{_INGESTION_LOG_SCHEMA}>>"
        )
    )
    return spark.range(0, 1, numPartitions=1).select(rows)


def _get_latest_ingestions(snapshot: Snapshot) -> DataFrame:
    return get_latest_per_key(
        snapshot.read(_INGESTION_LOG_TABLE), ["file_name"], ["batch"]
    )


def quarantine_records(records: DataFrame, path: str) -> DataFrame:
    """Write XML records to partition ``verdict=sound`` or, with a reason, ``verdict=quarantined``; return the latter."""
    verdict = F.when(F.isnull("reason"), "sound").otherwise("quarantined")
    with TableStore(records.sparkSession, path).commit(replace=True) as commit:
        stored_records = commit.write(
            "records",
            dump.diagnose_records(records).withColumn("verdict", verdict),
            "verdict",
        )
    return stored_records.where(F.col("verdict") == "quarantined").drop("verdict")
