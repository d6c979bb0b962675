"""Build the history of each page's infobox facts as validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograft.functions import markup
from biograft.operators import infoboxes
from biograft.runtime.joins import skew_aware_join
from biograft.runtime.ordering import with_range_chunks
from biograft.runtime.scratch import evaluate_once, materialize
from biograft.sources.tables import EDIT_VERSION_COLUMNS


def _extract_edit_states(edits: DataFrame) -> DataFrame:
    """Return deduplicated edits with the page's facts after each edit. Page text is dropped before any shuffle."""
    parsed_edits = evaluate_once(
        edits, infobox=F.when(F.col("kind") != "delete", markup.infobox("page_text"))
    )
    state = F.struct(
        *(value.alias(name) for name, value in infoboxes.extract_fact_values().items())
    )
    return parsed_edits.select(
        "page_id", *EDIT_VERSION_COLUMNS, state.alias("state")
    ).distinct()


def _collapse_runs_within_chunks(states: DataFrame) -> DataFrame:
    """Return one row per run of consecutive equal states in each chunk of a page's edits, numbered from 0."""
    chunk_window = Window.partitionBy("page_id", "chunk")
    ordered_window = chunk_window.orderBy(*EDIT_VERSION_COLUMNS)
    run_starts = (
        with_range_chunks(states, ["page_id", *EDIT_VERSION_COLUMNS])
        .withColumn("previous", F.lag("state").over(ordered_window))
        .withColumn(
            "remaining",
            F.count("*").over(chunk_window) - F.row_number().over(ordered_window) + 1,
        )
        .where(~F.col("state").eqNullSafe(F.col("previous")))
    )
    return run_starts.select(
        "page_id",
        "chunk",
        "state",
        (F.row_number().over(ordered_window) - 1).alias("run"),
        F.col("edited_at").alias("valid_from"),
        F.lead("edited_at").over(ordered_window).alias("valid_to"),
        (
            F.col("remaining") - F.lead("remaining", default=0).over(ordered_window)
        ).alias("edits"),
    )


def _compute_chunk_boundaries(runs: DataFrame) -> DataFrame:
    """For each chunk of a page, compute the version of its first run and the start time of the next chunk."""
    chunks = runs.groupBy("page_id", "chunk").agg(
        F.max("run").alias("changes"),
        F.min_by("state", "run").alias("first_state"),
        F.max_by("state", "run").alias("last_state"),
        F.min("valid_from").alias("begins"),
    )
    page_window = Window.partitionBy("page_id").orderBy("chunk")
    starts_new_run = ~F.col("first_state").eqNullSafe(
        F.lag("last_state").over(page_window)
    )
    first_version = F.sum(F.col("opens_run") + F.col("changes")).over(
        page_window
    ) - F.col("changes")
    return chunks.withColumn("opens_run", starts_new_run.cast("int")).select(
        "page_id",
        "chunk",
        first_version.alias("first_version"),
        F.lead("begins").over(page_window).alias("next_begins"),
    )


def build_fact_history(edits: DataFrame) -> DataFrame:
    """Return one row per page and run of consecutive edits with identical facts.

    Heavily edited pages are split into chunks that are processed independently. Runs that cross
    a chunk boundary are then merged using one summary row per chunk.
    """
    runs = materialize(_collapse_runs_within_chunks(_extract_edit_states(edits)))
    version = (F.col("first_version") + F.col("run")).cast("int")
    return (
        skew_aware_join(runs, _compute_chunk_boundaries(runs), ["page_id", "chunk"])
        .groupBy("page_id", version.alias("version"), "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_begins"), "chunk").alias("valid_to"),
            F.sum("edits").alias("edits"),
        )
        .select("page_id", "version", "state.*", "valid_from", "valid_to", "edits")
    )
