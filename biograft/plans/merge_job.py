"""The merge command: enrich a curated table from a page dump and write the result."""

import logging

from pyspark.sql import DataFrame, SparkSession

from biograft.functions.markup import INFOBOX_MARKERS
from biograft.operators import merge
from biograft.operators.profiles import PROFILE_FIELDS, extract_profiles
from biograft.runtime import files
from biograft.runtime.scratch import materialize
from biograft.sources import curated, dump, tsv
from biograft.sources.store import TableStore

log = logging.getLogger(__name__)

ENRICHED_TABLE = "people"


def merge_files(
    spark: SparkSession,
    curated_path: str,
    dump_path: str,
    output_path: str,
    allow_case_clashes: bool = False,
) -> dict:
    """Enrich curated TSV files from an XML dump, write a directory of TSV files and return the run report.

    The output contains every input column under its original header, plus any missing enriched
    columns. Nothing is written if an input is missing. A header like ``occupation`` would collide
    with the enriched ``Occupation`` and shadow it in an index, so it is also rejected; with
    ``allow_case_clashes`` it is only reported.
    """
    files.require_exists(spark, curated_path, "curated table")
    files.require_exists(spark, dump_path, "page dump")
    curated_input = curated.read_curated(spark, curated_path)
    if curated_input.refused and not curated_input.header:
        raise ValueError(
            f"No file at {curated_path} has a {curated.NAME_HEADER} column"
        )
    if curated_input.case_clashes and not allow_case_clashes:
        raise ValueError(
            f"The headers {curated_input.case_clashes} differ only in case from columns of the merge"
        )
    column_mapping = curated.map_headers_to_columns(
        [*curated_input.header, curated.NAME_HEADER, *curated.ENRICHED_HEADERS]
    )
    people = curated_input.people(column_mapping).drop("file_name")
    pages = dump.read_dump(spark, dump_path, mentioning=INFOBOX_MARKERS)
    profiles = materialize(
        extract_profiles(pages, people).select("name", *PROFILE_FIELDS)
    )
    tsv.write_tsv(
        merge.enrich(people, profiles)
        .select(*column_mapping.values())
        .toDF(*column_mapping),
        output_path,
    )
    report = merge.build_report(people, profiles).first().asDict()
    report |= {
        "refused_files": len(curated_input.refused),
        "case_clashes": curated_input.case_clashes,
    }
    log.info(
        "Merged %s and %s into %s: %s", curated_path, dump_path, output_path, report
    )
    return report


def merge_tables(people: DataFrame, pages: DataFrame, output_path: str) -> DataFrame:
    """Store the enriched table in place of any earlier one, and return it with each row's ``conflicts``."""
    people = merge.with_merged_columns(people)
    enriched = merge.enrich(people, extract_profiles(pages, people))
    with TableStore(people.sparkSession, output_path).commit(replace=True) as commit:
        commit.write(ENRICHED_TABLE, enriched.drop(merge.CONFLICTS))
    return enriched
