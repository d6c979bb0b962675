"""A stored table that supports out-of-order upserts and deletes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.runtime.joins import skew_aware_join
from biograft.runtime.ordering import get_latest_per_key
from biograft.sources.store import COMMIT_COLUMN, TableStore

REMOVED_COLUMN = "removed"

_ROWS_TABLE = "rows"
_LOADED_IN_KEY = "loaded_in"


def get_latest_entries(
    feed: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest feed entry for each key, with ``removed`` set if its kind is ``delete``."""
    return get_latest_per_key(feed, key, version_cols).withColumn(
        REMOVED_COLUMN, F.col("kind") == "delete"
    )


def filter_newer_entries(
    entries: DataFrame, stored: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Filter ``entries`` (one per key) to those newer than every ``stored`` version of their key."""
    stored_versions = stored.groupBy(key).agg(
        F.max(F.struct(*version_cols)).alias("stored_version")
    )
    is_newer = F.col("stored_version").isNull() | (
        F.struct(*version_cols) > F.col("stored_version")
    )
    return (
        entries.join(stored_versions, key, "left")
        .where(is_newer)
        .drop("stored_version")
    )


class KeyedTable:
    """A merge-on-read table that resolves each key to its highest version.

    A merge writes only its own batch, and readers select the latest rows. Deletes are kept as
    tombstones marked ``removed``, so a late-arriving older change cannot restore a key. Merging a
    batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, version_cols: Sequence[str]
    ):
        self.store = TableStore(spark, path)
        self.key = key
        self.version = version_cols

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.store.exists()

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with unversioned rows, which any change supersedes."""
        timestamp_col, id_col = self.version
        null_versions = {
            timestamp_col: F.lit(None).cast("timestamp_ntz"),
            id_col: F.lit(None).cast("bigint"),
        }
        with self.store.commit(replace=True) as commit:
            commit.write(
                _ROWS_TABLE,
                df.withColumns({**null_versions, REMOVED_COLUMN: F.lit(False)}),
            )
            commit.notes[_LOADED_IN_KEY] = commit.number

    def merge(self, batch: DataFrame, notes: Mapping | None = None) -> None:
        """Apply a batch of upserts and deletes. All rows for a key must have the same version."""
        with self.store.commit() as commit:
            commit.append(_ROWS_TABLE, batch, self._winners)
            commit.notes.update(notes or {})

    def read(self) -> DataFrame:
        """Return the current rows, including their version columns."""
        snapshot = self.store.finished("table")
        df = snapshot.read(_ROWS_TABLE)
        latest = self._winners(df) if snapshot.parts(_ROWS_TABLE) > 1 else df
        return latest.where(~F.col(REMOVED_COLUMN)).drop(REMOVED_COLUMN, COMMIT_COLUMN)

    def _winners(self, df: DataFrame) -> DataFrame:
        """Return each key's rows from the latest commit that contains its highest version.

        Finding that commit shuffles only keys and versions, and does not scan the files of the initial load.
        """
        is_after_load = F.col(COMMIT_COLUMN) > self.store.snapshot().notes.get(
            _LOADED_IN_KEY, 0
        )
        versioned = df.where(is_after_load & F.isnotnull(self.version[0]))
        latest_commits = versioned.groupBy(self.key).agg(
            F.max(F.struct(*self.version, COMMIT_COLUMN))[COMMIT_COLUMN].alias("winner")
        )
        joined = skew_aware_join(df, latest_commits, self.key, "left", rescan=True)
        return joined.where(
            F.coalesce("winner", COMMIT_COLUMN) == F.col(COMMIT_COLUMN)
        ).drop("winner")
