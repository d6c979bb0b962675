"""Tests that jobs return the same results after executor loss."""

import os

import pytest

from biograft.llm import queries
from tests.helpers import NO_BROADCAST_CONF, assert_rows, settings

JOBS = [
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.formatted_chats,
    queries.packed_sequences,
]


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks of the session's only executor, as the scheduler does on executor loss."""
    java_context = spark.sparkContext._jsc
    java_context.env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.env().executorId()
    )
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_recomputes_same_rows_after_executor_loss(spark, job):
    with settings(spark, NO_BROADCAST_CONF):
        result_df = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
        original_rows = result_df.collect()
        simulate_executor_loss(spark)
        assert original_rows
        assert_rows(result_df, original_rows)
