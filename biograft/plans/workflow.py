"""Run merge, index and search in sequence, each stage reading the previous stage's stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.plans.index_job import index_enriched
from biograft.plans.merge_job import ENRICHED_TABLE, merge_tables
from biograft.plans.search_job import search_index
from biograft.sources.store import COMMIT_COLUMN, TableStore

_SOURCE_COMMIT_KEY = "source_commit"
_QUERY_FINGERPRINT_KEY = "question"
_HITS_TABLE = "hits"


class Workflow:
    """A three-stage pipeline in one directory. Each stage can run separately, and fails if its input is uncommitted."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.enriched = TableStore(spark, f"{base_dir}/enriched")
        self.indexed = TableStore(spark, f"{base_dir}/index")
        self.results = TableStore(spark, f"{base_dir}/results")

    def merge(self, people: DataFrame, pages: DataFrame) -> None:
        """Store the enriched table."""
        merge_tables(people, pages, self.enriched.path)

    def index(self) -> None:
        """Index the stored enriched table."""
        source = self.enriched.finished("enriched table")
        index_enriched(
            source.read(ENRICHED_TABLE).drop(COMMIT_COLUMN),
            self.indexed.path,
            notes={_SOURCE_COMMIT_KEY: source.number},
        )

    def search(self, queries: DataFrame, plain_only: bool = False) -> None:
        """Search the stored index and write the top hits for each query."""
        source = self.indexed.finished("search index")
        hits = search_index(queries, self.indexed.path, plain_only=plain_only)
        with self.results.commit(replace=True) as commit:
            commit.write(
                _HITS_TABLE,
                hits.select(
                    "query_id",
                    "rank",
                    "row_id",
                    "score",
                    "name",
                    "description",
                    "total_hits",
                ),
            )
            commit.notes.update(
                {
                    _SOURCE_COMMIT_KEY: source.number,
                    _QUERY_FINGERPRINT_KEY: _fingerprint_queries(queries, plain_only),
                }
            )

    def run(
        self,
        people: DataFrame,
        pages: DataFrame,
        queries: DataFrame,
        plain_only: bool = False,
    ) -> DataFrame:
        """Run the stages whose output is missing, stale or computed for different queries; return the hits."""
        if not self.enriched.exists():
            self.merge(people, pages)
        if not _is_built_from(self.indexed, self.enriched):
            self.index()
        committed_fingerprint = self.results.snapshot().notes.get(
            _QUERY_FINGERPRINT_KEY
        )
        if not _is_built_from(
            self.results, self.indexed
        ) or committed_fingerprint != _fingerprint_queries(queries, plain_only):
            self.search(queries, plain_only)
        return self.results.read(_HITS_TABLE)


def _is_built_from(output: TableStore, source: TableStore) -> bool:
    return output.snapshot().notes.get(_SOURCE_COMMIT_KEY) == source.snapshot().number


def _fingerprint_queries(queries: DataFrame, plain_only: bool) -> str:
    """Return an order-independent fingerprint of the queries and the ``plain_only`` flag."""
    [hash_sum] = queries.agg(
        F.sum(F.xxhash64("query_id", "query_text").cast("decimal(20, 0)"))
    ).first()
    return f"{hash_sum}, plain only: {plain_only}"
