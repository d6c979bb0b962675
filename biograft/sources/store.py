"""A Parquet table store with atomic multi-table commits.

Each commit writes to its own folders and then publishes a small manifest that lists all current
folders. Readers use the latest manifest, so they never see partial output and a failed job leaves
the previous snapshot readable. A store supports one writer at a time; a concurrent writer fails
when it publishes.

A process deletes its own files once they are superseded: immediately when the tables are replaced,
and otherwise one commit later. Orphaned folders from earlier runs are only listed, by ``unused_folders``.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from biograft.runtime import files
from biograft.runtime.session import COMPACTION_THRESHOLD

COMMIT_COLUMN = "commit_no"

_written_files: defaultdict[str, files.ManagedFiles] = defaultdict(files.ManagedFiles)


class TableStore:
    """A folder of named tables, plus JSON metadata (``notes``) that is committed with them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _manifest(self) -> dict:
        latest_path = next(self._manifests_below(f"{self.path}/_manifests"), None)
        return (
            json.loads(files.read_text(self.spark, latest_path))
            if latest_path
            else {"number": 0, "notes": {}, "tables": {}}
        )

    def _manifests_below(self, folder: str) -> Iterator[str]:
        """Yield the manifest paths under ``folder``, newest first."""
        for name in reversed(files.child_names(self.spark, folder)):
            if name.isdigit():
                yield from self._manifests_below(f"{folder}/{name}")
            elif name.endswith(".json"):
                yield f"{folder}/{name}"

    def _manifest_path(self, commit_no: int) -> str:
        """Return a commit's manifest path. A folder fan-out of 100 keeps listings short when finding the latest."""
        digits = f"{commit_no:010d}"
        return f"{self.path}/_manifests/{digits[:4]}/{digits[4:6]}/{digits[6:8]}/{digits}.json"

    def _paths_of(self, manifest: dict) -> set[str]:
        tables = manifest["tables"].items()
        folders = (
            f"{self.path}/{table}/{folder}"
            for table, entry in tables
            for folder in entry["folders"]
        )
        return {self._manifest_path(manifest["number"]), *folders}

    def snapshot(self) -> "Snapshot":
        """Return the latest snapshot, which is empty before the first commit."""
        return Snapshot(self, self._manifest())

    def exists(self) -> bool:
        """Return whether the store has any commits."""
        return self.snapshot().number > 0

    def finished(self, description: str) -> "Snapshot":
        """Return the latest snapshot, or raise ``FileNotFoundError`` with ``description`` if there are no commits."""
        snapshot = self.snapshot()
        if snapshot.number == 0:
            raise FileNotFoundError(f"No finished {description} at {self.path}")
        return snapshot

    def read(self, table: str) -> DataFrame:
        """Read all committed rows of a table."""
        return self.finished(f"table '{table}'").read(table).drop(COMMIT_COLUMN)

    def unused_folders(self) -> list[str]:
        """List folders from superseded snapshots and failed attempts, safe to delete once earlier readers finish."""
        manifest, unused = self._manifest(), []
        for table, entry in manifest["tables"].items():
            table_path = f"{self.path}/{table}"
            for commit in files.child_names(self.spark, table_path):
                if int(commit.removeprefix(f"{COMMIT_COLUMN}=")) <= manifest["number"]:
                    folders = (
                        f"{commit}/{attempt}"
                        for attempt in files.child_names(
                            self.spark, f"{table_path}/{commit}"
                        )
                    )
                    unused += [
                        f"{table_path}/{folder}"
                        for folder in folders
                        if folder not in entry["folders"]
                    ]
        return unused

    @contextmanager
    def commit(self, replace: bool = False) -> Iterator["Commit"]:
        """Open a commit that appends to the tables, or overwrites them with ``replace``. Publish it on success."""
        manifest = self._manifest()
        retained_paths = set() if replace else self._paths_of(manifest)
        manifest["number"] += 1
        if replace:
            manifest.update(notes={}, tables={})
        yield Commit(self, manifest)
        if self._manifest()["number"] >= manifest["number"]:
            raise FileExistsError(f"Another writer committed to {self.path} first")
        files.write_text_atomically(
            self.spark,
            manifest_path := self._manifest_path(manifest["number"]),
            json.dumps(manifest),
        )
        _written_files[self.path].add(manifest_path)
        _written_files[self.path].keep_only(
            self.spark, retained_paths | self._paths_of(manifest)
        )


class Snapshot:
    """An immutable view of a store. It remains readable at least through the next append commit."""

    def __init__(self, store: TableStore, manifest: dict):
        self.number: int = manifest["number"]
        self.notes: dict = manifest["notes"]
        self._store = store
        self._tables: dict = manifest["tables"]

    def parts(self, table: str) -> int:
        """Return the number of data folders in a table."""
        return len(self._tables[table]["folders"]) if table in self._tables else 0

    def read(self, table: str) -> DataFrame:
        """Read a table, including the number of the commit that wrote each row."""
        if table not in self._tables:
            raise FileNotFoundError(f"No table '{table}' at {self._store.path}")
        return self._scan(table, self._tables[table]["folders"])

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        table_path = f"{self._store.path}/{table}"
        schema = StructType.fromJson(self._tables[table]["schema"]).add(
            COMMIT_COLUMN, "integer"
        )
        reader = self._store.spark.read.schema(schema).option("basePath", table_path)
        return reader.parquet(*(f"{table_path}/{folder}" for folder in folders)).drop(
            "attempt_id"
        )


class Commit(Snapshot):
    """A pending snapshot. Changes to its ``notes`` are published with its tables."""

    def write(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Add ``df`` to a table and return the written rows, read back from disk."""
        folder = f"{COMMIT_COLUMN}={self.number}/attempt_id=x{uuid.uuid4().hex[:12]}"
        path = f"{self._store.path}/{table}/{folder}"
        _written_files[self._store.path].add(path)
        df.write.parquet(path, partitionBy=list(partition_by))
        entry = self._tables.setdefault(
            table, {"schema": df.schema.jsonValue(), "folders": []}
        )
        entry["folders"].append(folder)
        return self._scan(table, [folder]).drop(COMMIT_COLUMN)

    def clear(self, table: str) -> None:
        """Drop a table from this snapshot."""
        self._tables.pop(table, None)

    def append(
        self,
        table: str,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Like ``write``, but with compaction for tables that receive many small appends.

        Every ``spark.biograft.compactAfter`` folders of the same tier are compacted into one, applying ``compact_fn``
        if given. This keeps the folder count low and rewrites each row only a logarithmic number of times.
        """
        written = self.write(table, df)
        entry = self._tables[table]
        threshold = max(COMPACTION_THRESHOLD.of(self._store.spark), 2)
        append_count = entry["appends"] = entry.get("appends", 0) + 1
        while append_count % threshold == 0:
            to_compact = self._scan(table, entry["folders"][-threshold:])
            del entry["folders"][-threshold:]
            self.write(
                table,
                (compact_fn(to_compact) if compact_fn else to_compact).drop(
                    COMMIT_COLUMN
                ),
            )
            append_count //= threshold
        return written
