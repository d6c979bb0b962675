"""File utilities built on the Hadoop FileSystem API, so they work with any cluster path."""

import re
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist, using ``what`` to describe it in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {what} at {path}")


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer created {path} first")


def change_extensions(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change file extensions from ``old`` to ``new`` in a job's newly written output ``folder``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    for name in child_names(spark, folder):
        if name.endswith(old):
            stem = hadoop_path.suffix(f"/{name.removesuffix(old)}")
            if not fs.rename(stem.suffix(old), stem.suffix(new)):
                raise OSError(f"Could not rename {name} in {folder}")


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and its last modification time."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


class ManagedFiles:
    """Tracks the files and directories this process created under one root. The library deletes only these."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def __contains__(self, path: str) -> bool:
        return path in self._made

    def add(self, path: str) -> None:
        """Track a path that this process has just created or has generated a unique name for."""
        self._made.add(path)

    def keep_only(self, spark: SparkSession, needed: set[str]) -> None:
        """Delete all tracked paths that are not in ``needed``."""
        for path in self._made - needed:
            fs, hadoop_path = _resolve_path(spark, path)
            fs.delete(hadoop_path, True)
        self._made &= needed


def get_input_root(spark: SparkSession, path: str) -> str:
    """Return the base directory for relative input file names: ``path``, or its parent if it is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        hadoop_path
        if fs.getFileStatus(hadoop_path).isDirectory()
        else hadoop_path.getParent()
    ).toString()


def _root_prefix_length(spark: SparkSession, root: str) -> int:
    return len(_resolve_path(spark, root)[1].toUri().getPath().rstrip("/")) + 1


def list_input_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the data files at or under ``path``, relative to ``get_input_root``."""
    file_uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    prefix_length = _root_prefix_length(spark, get_input_root(spark, path))
    return sorted(unquote(urlparse(uri).path)[prefix_length:] for uri in file_uris)


def input_name_column(spark: SparkSession, path: str) -> Column:
    """Return each row's source file name in a scan of ``path``, in the same format as ``list_input_names``."""
    encoded = F.regexp_replace("_metadata.file_path", r"^[^/]*(?://[^/]*)?", "")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.substr(
        decoded, F.lit(_root_prefix_length(spark, get_input_root(spark, path)) + 1)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
