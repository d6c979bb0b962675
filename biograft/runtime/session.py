"""Spark session defaults used by the CLI, and the library's configurable limits."""

import math
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every aggregate and sort in a task allocates its own memory page, which can be up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = ConfigurableLimit("spark.biograft.broadcastBytes", 64 * 1024 * 1024)
ROWS_PER_TASK = ConfigurableLimit("spark.biograft.rowsPerTask", 2_000_000)
COMPACTION_THRESHOLD = ConfigurableLimit("spark.biograft.compactAfter", 32)

# Add partitions to use idle cores only while each task still gets this fraction of ROWS_PER_TASK.
_MIN_TASK_FILL_RATIO = 0.01


def session_builder(app_name: str = "biograft") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller configures master and memory."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def estimate_partition_count(
    spark: SparkSession, output_rows: int | None = None
) -> int:
    """Estimate the partition count for a stage whose output far exceeds its input, which AQE cannot predict.

    Pass the expected row count as ``output_rows`` if it is known; otherwise the session's
    parallelism is used.
    """
    cores = spark.sparkContext.defaultParallelism
    if output_rows is None:
        return max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    required_tasks = output_rows / ROWS_PER_TASK.of(spark)
    return max(
        math.ceil(required_tasks),
        min(cores, math.ceil(required_tasks / _MIN_TASK_FILL_RATIO)),
        1,
    )


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors can run its functions without the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
