"""Shared base class and helpers for the streaming jobs.

Feed rows can be duplicated and arrive days late, and none may be dropped, so a watermark cannot
bound the state store. Each job persists its state in tables instead. It commits all tables for a
micro-batch atomically and skips rows it has already processed, so replaying a batch is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biograft.runtime.scratch import materialize_with
from biograft.sources.store import Snapshot, TableStore


def read_feed(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_batch(
    batch_df: DataFrame, snapshot: Snapshot, log_table: str, id_column: str
) -> DataFrame:
    """Return the distinct rows of a batch whose ID is not already in ``log_table``.

    The log is filtered to the batch's ID range, so predicate pushdown can skip old Parquet files.
    """
    distinct_df = batch_df.distinct()
    if not snapshot.parts(log_table):
        return distinct_df
    distinct_df, id_range = materialize_with(
        distinct_df, least=F.min(id_column), greatest=F.max(id_column)
    )
    existing_df = snapshot.read(log_table).where(
        F.col(id_column).between(id_range["least"], id_range["greatest"])
    )
    return distinct_df.join(existing_df, id_column, "anti").select(distinct_df.columns)


class FeedJob(ABC):
    """Base class for jobs that merge a feed into tables. The tables and checkpoint are stored under ``path``."""

    FEED_SCHEMA: str

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Without ``trigger_interval``, process all available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            feed_df.writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option("checkpointLocation", f"{self.store.path}/_stream")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available data since the last checkpoint and return the result."""
        self.start(feed_df).awaitTermination()
        if not self.store.exists():
            self.apply(self.store.spark.createDataFrame([], feed_df.schema))
        return self.read()
