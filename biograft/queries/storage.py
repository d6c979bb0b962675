"""Jobs that write tables. Each job reads its output back and returns it."""

from pyspark.sql import DataFrame, SparkSession

from biograft.plans import dump_jobs, upkeep
from biograft.runtime.scratch import new_scratch_path
from biograft.sources import curated, tsv
from biograft.sources.tables import read_pages, read_table


def export_people_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated people table to TSV files and read it back."""
    people = read_table(spark, data_dir, "people")
    path = new_scratch_path(spark, "people-tsv")
    tsv.write_tsv(people, path)
    return tsv.read_tsv(spark, path, people.schema)


def check_people_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each curated file for missing columns, header case mismatches, and ragged, blank or duplicate lines."""
    return curated.validate_files(read_table(spark, data_dir, "people_files"))


def quarantine_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the XML records that a merge would silently drop, and return each with its reason."""
    records = read_table(spark, data_dir, "dump_xml", spread=True)
    quarantined = dump_jobs.quarantine_records(
        records, new_scratch_path(spark, "quarantine")
    )
    return quarantined.select("record_id", "file_name", "reason", "record")


def apply_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily batches of edits, moves and deletions into the dump and return the updated page table."""
    edits = read_table(spark, data_dir, "page_edits")
    return upkeep.apply_page_edits(
        read_pages(spark, data_dir), edits, new_scratch_path(spark, "pages")
    )


def upsert_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the curators' inserts, updates and deletes into the people table and return the result."""
    people = read_table(spark, data_dir, "people")
    changes = read_table(spark, data_dir, "people_changes")
    return upkeep.upsert_people(people, changes, new_scratch_path(spark, "people"))
