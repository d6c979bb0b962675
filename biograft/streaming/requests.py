"""Streaming jobs that consume the search request feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.functions.query_forms import is_plain
from biograft.operators.sessions import SESSION_GAP, sessionize
from biograft.runtime.joins import skew_aware_join, materialize_and_measure
from biograft.runtime.scratch import materialize
from biograft.search.ranking import search_distinct_queries, search_terms
from biograft.search.stored_index import StoredIndex
from biograft.sources.ledger import AggregateTable
from biograft.sources.tables import SEARCH_REQUESTS_SCHEMA
from biograft.streaming.feeds import FeedJob, deduplicate_batch


class SearchAnswersJob(FeedJob):
    """Run each request against a stored index and log its ``status``, hit count and top hit.

    The index is reopened for each batch to pick up updates.
    """

    FEED_SCHEMA = SEARCH_REQUESTS_SCHEMA

    def __init__(self, spark: SparkSession, index_path: str, path: str):
        super().__init__(spark, path)
        self.index_path = index_path

    def apply(self, batch_df: DataFrame) -> None:
        index = StoredIndex(self.store.spark, self.index_path)
        is_supported = F.coalesce(is_plain("query_text"), F.lit(False))
        with self.store.commit() as commit:
            new_requests_df = deduplicate_batch(
                batch_df.select("request_id", "query_text"),
                commit,
                "answers",
                "request_id",
            )
            queries_df = materialize(
                new_requests_df.withColumnRenamed("request_id", "query_id")
            )
            top_hits_df = search_distinct_queries(
                queries_df,
                lambda df: search_terms(index, df.where(is_supported), k=1, count=True),
                k=1,
            )
            answers_df = skew_aware_join(
                queries_df, top_hits_df, "query_id", "left"
            ).select(
                F.col("query_id").alias("request_id"),
                F.when(~is_supported, "unsupported")
                .when(F.isnull("doc_id"), "no_results")
                .otherwise("ok")
                .alias("status"),
                F.when(is_supported, F.coalesce("total_hits", F.lit(0))).alias(
                    "total_hits"
                ),
                F.col("doc_id").alias("row_id"),
                "score",
            )
            commit.append("answers", answers_df)

    def read(self) -> DataFrame:
        return self.store.read("answers")


class SearchSessionsJob(FeedJob):
    """Maintain each visitor's search sessions, including open sessions.

    Each batch retracts the sessions its requests could extend or merge, and recomputes only
    the affected time range of each visitor's history.
    """

    FEED_SCHEMA = SEARCH_REQUESTS_SCHEMA

    _SESSIONS = AggregateTable("sessions", ["standing"])

    def apply(self, batch_df: DataFrame) -> None:
        valid_df = batch_df.dropna(subset="visitor_id").select(
            "request_id", "visitor_id", "requested_at", "query_text"
        )
        with self.store.commit() as commit:
            requests_df = commit.append(
                "requests",
                deduplicate_batch(valid_df, commit, "requests", "request_id"),
            )
            retracted_df = None
            if commit.parts(self._SESSIONS.table):
                request_times_df = requests_df.select(
                    "visitor_id", F.col("requested_at").alias("since")
                )
                lookback_df = request_times_df.withColumn(
                    "since", F.col("since") - SESSION_GAP
                )
                retracted_df = materialize(
                    _filter_visitor_rows_since(
                        self._SESSIONS.balance(commit), "ended_at", lookback_df
                    )
                )
                cutoffs_df = request_times_df.unionByName(
                    retracted_df.select(
                        "visitor_id", F.col("started_at").alias("since")
                    )
                )
                requests_df = _filter_visitor_rows_since(
                    commit.read("requests"), "requested_at", cutoffs_df
                )
            self._SESSIONS.post(
                commit,
                sessionize(requests_df).withColumn("standing", F.lit(1).cast("long")),
                retracted_df,
            )

    def read(self) -> DataFrame:
        return self._SESSIONS.balance(self.store.finished("search sessions")).drop(
            "standing"
        )


def _filter_visitor_rows_since(
    df: DataFrame, time_column: str, cutoffs_df: DataFrame
) -> DataFrame:
    """For each visitor in ``cutoffs_df``, return the rows at or after their earliest ``since`` timestamp."""
    min_cutoffs_df = cutoffs_df.groupBy("visitor_id").agg(F.min("since").alias("since"))
    measured_cutoffs = materialize_and_measure(
        min_cutoffs_df, of_all=F.min("since").cast("string")
    )
    recent_df = df.where(
        F.col(time_column)
        >= F.lit(measured_cutoffs.totals["of_all"]).cast("timestamp_ntz")
    )
    return (
        skew_aware_join(recent_df, measured_cutoffs, "visitor_id")
        .where(F.col(time_column) >= F.col("since"))
        .drop("since")
    )
