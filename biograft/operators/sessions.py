"""Sessionize search requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograft.runtime.joins import skew_aware_join
from biograft.runtime.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def sessionize(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group deduplicated requests into one row per visitor session, splitting on inactivity longer than ``gap``.

    Requests are pre-aggregated into tumbling windows of length ``gap``, which cannot span two sessions.
    The window function that detects gaps then sees one row per time slot, even for a busy crawler.
    """
    slot = F.window(
        "requested_at", f"{gap // timedelta(microseconds=1)} microseconds"
    ).start.alias("slot")
    query_stats = materialize(
        requests.select("visitor_id", slot, "query_text", "requested_at")
        .groupBy("visitor_id", "slot", "query_text")
        .agg(
            F.count("*").alias("requests"),
            F.min("requested_at").alias("first"),
            F.max("requested_at").alias("last"),
        )
    )
    slot_bounds = query_stats.groupBy("visitor_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    is_same_session = F.col("first") <= F.lag("last").over(visitor_window) + gap
    session_starts = slot_bounds.withColumn(
        "opens_at", F.when(is_same_session, None).otherwise(F.col("first"))
    ).select(
        "visitor_id", "slot", F.max("opens_at").over(visitor_window).alias("started_at")
    )
    return (
        skew_aware_join(query_stats, session_starts, ["visitor_id", "slot"])
        .groupBy("visitor_id", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.count_distinct("query_text").alias("distinct_queries"),
        )
    )
