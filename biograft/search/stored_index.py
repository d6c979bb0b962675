"""A search index stored as Parquet tables: documents, postings, and term and field statistics.

Postings are partitioned by term hash and sorted by term within each file, so a lookup reads
only the partitions and row groups for its terms. An update appends the postings of the changed
documents, supersedes their previous postings, and applies the delta to the statistics.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from biograft.runtime.joins import (
    MAX_PUSHDOWN_KEYS,
    Measured,
    skew_aware_join,
    is_one_of,
    materialize_and_measure,
)
from biograft.runtime.ordering import get_latest_per_key
from biograft.runtime.scratch import materialize
from biograft.runtime.session import COMPACTION_THRESHOLD
from biograft.search import postings
from biograft.search.index import TermLookup
from biograft.search.postings import ANALYZERS, DEFAULT_ANALYZER
from biograft.sources.keyed_table import REMOVED_COLUMN, filter_newer_entries
from biograft.sources.ledger import AggregateTable
from biograft.sources.store import COMMIT_COLUMN, Commit, TableStore

TEXT_BYTES_PER_BUCKET = 256 * 1024 * 1024
MIN_BUCKETS, MAX_BUCKETS = 8, 4096

_TERMS = AggregateTable("terms", ["df", "occurrences", "cells"])
_FIELD_TOTALS_LEDGER = AggregateTable("fields", ["cells", "occurrences"])


def _term_bucket(num_buckets: int) -> Column:
    """Return the term's bucket, which equals its partition ID in a shuffle by term."""
    return F.pmod(F.hash("term"), F.lit(num_buckets))


def _write_postings(commit: Commit, documents: DataFrame) -> DataFrame:
    """Write postings partitioned by bucket. Rebalancing splits a skewed bucket across several tasks and files."""
    num_buckets = commit.notes["buckets"]
    analyze = ANALYZERS[commit.notes["analyzer"]]
    rebalanced = postings.postings(documents, analyze, positions=True).hint(
        "rebalance", num_buckets, "term"
    )
    sorted_postings = rebalanced.withColumn(
        "bucket", _term_bucket(num_buckets)
    ).sortWithinPartitions("bucket", "term")
    return commit.write("postings", sorted_postings, "bucket")


def build_index(
    documents: DataFrame,
    path: str,
    analyzer: str = DEFAULT_ANALYZER,
    metadata: Mapping | None = None,
) -> int:
    """Write an index to ``path``, replacing any existing one, and return the number of documents."""
    if analyzer not in ANALYZERS:
        raise ValueError(
            f"Unknown analyzer '{analyzer}'; choose from {sorted(ANALYZERS)}"
        )
    metrics = Observation()
    text_bytes = F.sum(F.octet_length(F.concat_ws("", F.map_values("cells"))))
    observed = documents.observe(
        metrics, F.count("*").alias("documents"), text_bytes.alias("bytes")
    )
    with TableStore(documents.sparkSession, path).commit(replace=True) as commit:
        stored = commit.write("documents", observed)
        num_buckets = min(
            max((metrics.get["bytes"] or 0) // TEXT_BYTES_PER_BUCKET, MIN_BUCKETS),
            MAX_BUCKETS,
        )
        commit.notes.update(metadata or {}, analyzer=analyzer, buckets=num_buckets)
        term_counts = postings.compute_term_counts(_write_postings(commit, stored))
        term_counts = commit.write(
            _TERMS.table, term_counts.sortWithinPartitions("term")
        )
        commit.write(
            _FIELD_TOTALS_LEDGER.table, postings.compute_field_totals(term_counts)
        )
    return metrics.get["documents"]


def update_index(
    changes: DataFrame,
    path: str,
    version_columns: Sequence[str],
    current_docs: DataFrame | None = None,
) -> int:
    """Upsert or delete documents, and return the number of changes applied.

    ``changes`` has one document per ``doc_id``, with ``removed`` and the ``version_columns``.
    A change that is not newer than the last one applied to its document is ignored, so updates
    are idempotent. The index is compacted once its number of parts exceeds the compaction threshold.

    A caller that has already read the current documents for all changed IDs can pass them as ``current_docs``
    to avoid a full scan.
    """
    spark = changes.sparkSession
    index = StoredIndex(spark, path)
    if index.snapshot.parts("versions"):
        changes = filter_newer_entries(
            changes, index.snapshot.read("versions"), "doc_id", version_columns
        )
    new_changes = materialize(changes)
    changed_ids = materialize_and_measure(new_changes.select("doc_id"))
    if changed_ids.count == 0:
        return 0
    old_docs = skew_aware_join(
        index.documents() if current_docs is None else current_docs,
        changed_ids,
        "doc_id",
        "semi",
        rescan=True,
    )
    old_counts = materialize(
        postings.compute_term_counts(postings.postings(old_docs, index.analyze))
    )
    with TableStore(spark, path).commit() as commit:
        commit.write("versions", new_changes.select("doc_id", *version_columns))
        new_docs = commit.write(
            "documents",
            new_changes.where(~F.col(REMOVED_COLUMN)).select(old_docs.columns),
        )
        new_counts = materialize(
            postings.compute_term_counts(_write_postings(commit, new_docs))
        )
        _TERMS.post(commit, new_counts, old_counts)
        _FIELD_TOTALS_LEDGER.post(
            commit,
            postings.compute_field_totals(new_counts),
            postings.compute_field_totals(old_counts),
        )
    if commit.parts("postings") > COMPACTION_THRESHOLD.of(spark):
        _compact(spark, path, version_columns)
    return changed_ids.count


def _compact(spark: SparkSession, path: str, version_columns: Sequence[str]) -> None:
    """Rewrite the current documents and their postings as one part each."""
    documents = StoredIndex(spark, path).documents()
    with TableStore(spark, path).commit() as commit:
        versions = get_latest_per_key(
            commit.read("versions"), ["doc_id"], version_columns
        ).drop(COMMIT_COLUMN)
        for table in ("versions", "documents", "postings"):
            commit.clear(table)
        commit.write("versions", versions)
        _write_postings(commit, commit.write("documents", documents))


class StoredIndex:
    """A snapshot of the index at ``path``. Raises ``FileNotFoundError`` if no index has been committed there."""

    def __init__(self, spark: SparkSession, path: str):
        self.snapshot = TableStore(spark, path).finished("search index")
        if "analyzer" not in self.snapshot.notes:
            raise FileNotFoundError(f"No finished search index at {path}")
        self.analyze = ANALYZERS[self.snapshot.notes["analyzer"]]

    @cached_property
    def _last_changes(self) -> Measured:
        return materialize_and_measure(
            self.snapshot.read("versions")
            .groupBy("doc_id")
            .agg(F.max(COMMIT_COLUMN).alias("last_change"))
        )

    def _current(self, df: DataFrame) -> DataFrame:
        """Filter out rows superseded by a later update."""
        if self.snapshot.parts("documents") > 1:
            df = skew_aware_join(df, self._last_changes, "doc_id", "left", rescan=True)
            df = df.where(
                F.coalesce("last_change", COMMIT_COLUMN) <= F.col(COMMIT_COLUMN)
            ).drop("last_change")
        return df.drop(COMMIT_COLUMN, "bucket")

    def documents(self) -> DataFrame:
        return self._current(self.snapshot.read("documents"))

    def postings(self) -> DataFrame:
        """Return all current postings."""
        return self._current(self.snapshot.read("postings"))

    def terms(self) -> DataFrame:
        """Return ``df`` and ``occurrences`` per field and term."""
        return _TERMS.balance(self.snapshot).drop("cells")

    def fields(self) -> DataFrame:
        """Return the number of ``cells`` that contain terms and the total ``occurrences`` per ``field``."""
        return _FIELD_TOTALS_LEDGER.balance(self.snapshot)

    def vocabulary(self) -> DataFrame:
        return self.terms().select("field", "term")

    def lookup(self, query_terms: Measured, positions: bool) -> TermLookup:
        """Look up ``query_terms`` with partition pruning. For small term sets, predicate pushdown also skips row groups."""
        bucket = _term_bucket(self.snapshot.notes["buckets"]).alias("bucket")
        matched = self.snapshot.read("postings")
        frequencies = self.terms().drop("occurrences")
        if query_terms.count <= MAX_PUSHDOWN_KEYS:
            bucket_rows = query_terms.rows.select("term", bucket).collect()
            is_query_term = is_one_of("term", {row.term for row in bucket_rows})
            matched = matched.where(is_query_term)
            frequencies = frequencies.where(is_query_term)
        else:
            bucket_rows = query_terms.rows.select(bucket).distinct().collect()
            matched = skew_aware_join(matched, query_terms, "term", "semi", rescan=True)
            frequencies = skew_aware_join(
                frequencies, query_terms, "term", "semi", rescan=True
            )
        matched = self._current(
            matched.where(F.col("bucket").isin({row.bucket for row in bucket_rows}))
        )
        return TermLookup(
            matched if positions else matched.drop("positions"),
            frequencies,
            self.fields(),
        )
