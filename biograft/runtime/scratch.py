"""Checkpoints and scratch files, stored in the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized: WeakSet[DataFrame] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_local_temp_dir(sc.master)
        )
    return sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="biograft-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate their lineage with a reliable checkpoint, unless already materialized."""
    if rows not in _materialized:
        get_shared_dir(rows.sparkSession)
        _materialized.add(rows := rows.checkpoint())
    return rows


def materialize_with(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Catalyst inlines a plain projection's expression into the filters and lambdas that reference
    it. It does not do so across a generator, so the columns are produced by a single-row ``inline``.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
