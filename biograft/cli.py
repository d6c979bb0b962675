"""Enrich a curated table of people from an encyclopedia dump, index it and search it."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from biograft.plans.dump_jobs import FILES_PER_BATCH, extract_dump
from biograft.plans.index_job import LAYOUT_READERS, index_data
from biograft.plans.merge_job import merge_files
from biograft.plans.search_job import search_index
from biograft.plans.stream_jobs import STREAM_JOBS
from biograft.queries import catalog
from biograft.runtime.session import session_builder
from biograft.search.postings import ANALYZERS
from biograft.search.ranking import DEFAULT_TOP_K
from biograft.sources.store import TableStore
from biograft.streaming.feeds import read_feed


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _run_merge(options: argparse.Namespace) -> None:
    report = merge_files(
        _get_spark_session(),
        options.curated,
        options.dump,
        options.output,
        options.allow_case_clashes,
    )
    for name, value in report.items():
        print(f"{name}: {value}")


def _index(options: argparse.Namespace) -> None:
    print(
        f"documents: {index_data(_get_spark_session(), options.data, options.index, options.layout, options.analyzer)}"
    )
    for folder in TableStore(_get_spark_session(), options.index).unused_folders():
        print(f"no longer used: {folder}")


def _run_search(options: argparse.Namespace) -> None:
    query = (
        _get_spark_session()
        .range(1)
        .select(F.col("id").alias("query_id"), F.lit(options.query).alias("query_text"))
    )
    hits = sorted(
        search_index(query, options.index, options.top).collect(),
        key=lambda hit: hit.rank,
    )
    print(f"matches: {hits[0].total_hits if hits else 0}")
    for hit in hits:
        print(f"{hit.rank:>3}  {hit.score:.4f}  {hit.name}: {hit.description}")


def _run_extract(options: argparse.Namespace) -> None:
    print(
        f"profiles: {extract_dump(_get_spark_session(), options.dump, options.table, options.files_per_batch).count()}"
    )


def _run_stream(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    job = STREAM_JOBS[options.job](spark, options.data_dir, options.output)
    job.start(
        read_feed(spark, options.feed, job.FEED_SCHEMA), options.every
    ).awaitTermination()


def _run_job(options: argparse.Namespace) -> None:
    catalog.get_all_jobs()[options.job](
        _get_spark_session(), options.data_dir
    ).write.parquet(options.output)


def _list_jobs(_: argparse.Namespace) -> None:
    sections = {
        f"run: {catalog.get_docstring_summary(module)}": catalog.get_module_jobs(module)
        for module in catalog.JOB_MODULES
    }
    for heading, jobs in {
        **sections,
        "stream: Tables that follow a feed.": STREAM_JOBS,
    }.items():
        print(heading)
        for name, job in jobs.items():
            print(f"  {name:<34}{catalog.get_docstring_summary(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="biograft", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    merge = commands.add_parser("merge", help="enrich curated lists from a page dump")
    merge.add_argument(
        "curated", help="tab-separated file or folder with a Name column"
    )
    merge.add_argument("dump", help="XML file or folder, plain or compressed")
    merge.add_argument("output", help="folder for the enriched tab-separated files")
    merge.add_argument(
        "--allow-case-clashes",
        action="store_true",
        help="accept headers like 'born' beside 'Born'",
    )
    merge.set_defaults(command=_run_merge)

    index = commands.add_parser(
        "index", help="build a search index from tab-separated data"
    )
    index.add_argument("data", help="file or folder to index")
    index.add_argument("index", help="folder for the index")
    index.add_argument(
        "--layout",
        choices=LAYOUT_READERS,
        default="tsv",
        help="how the data is laid out",
    )
    index.add_argument(
        "--analyzer",
        choices=ANALYZERS,
        default="word_boundaries",
        help="how text is cut into terms",
    )
    index.set_defaults(command=_index)

    search = commands.add_parser("search", help="print the best hits for a query")
    search.add_argument("index", help="folder of the index")
    search.add_argument("query", help="words, phrases, patterns and operators")
    search.add_argument(
        "--top", type=int, default=DEFAULT_TOP_K, help="number of hits to print"
    )
    search.set_defaults(command=_run_search)

    extract = commands.add_parser(
        "extract", help="store the profiles of a dump, going on where a run stopped"
    )
    extract.add_argument("dump", help="folder of XML files, plain or compressed")
    extract.add_argument("table", help="folder for the profile table")
    extract.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="files committed together",
    )
    extract.set_defaults(command=_run_extract)

    stream = commands.add_parser("stream", help="keep a table current from a feed")
    stream.add_argument(
        "job", choices=STREAM_JOBS, metavar="job", help="see the command 'jobs'"
    )
    stream.add_argument("data_dir", help="folder of the tables that stand still")
    stream.add_argument("feed", help="folder in which Parquet files arrive")
    stream.add_argument(
        "output", help="folder for the table and the stream's checkpoint"
    )
    stream.add_argument(
        "--every",
        help="batch interval, such as '1 minute'; without it, stop when caught up",
    )
    stream.set_defaults(command=_run_stream)

    run = commands.add_parser("run", help="run a job over a folder of Parquet tables")
    run.add_argument(
        "job",
        choices=catalog.get_all_jobs(),
        metavar="job",
        help="see the command 'jobs'",
    )
    run.add_argument("data_dir", help="folder of the tables")
    run.add_argument("output", help="new folder for the result")
    run.set_defaults(command=_run_job)

    commands.add_parser(
        "jobs", help="list what 'run' and 'stream' can do"
    ).set_defaults(command=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the input is missing or invalid."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (FileNotFoundError, FileExistsError, ValueError, AnalysisException) as error:
        print(f"biograft: {error}", file=sys.stderr)
        return 1
    return 0
