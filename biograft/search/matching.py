"""Join the terms of a query batch with the postings of an index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from biograft.runtime.joins import Measured, skew_aware_join, materialize_and_measure
from biograft.runtime.scratch import evaluate_once
from biograft.runtime.session import estimate_partition_count
from biograft.search import bm25
from biograft.search.index import Index

SHARD = "shard"

# Shards are hash-partitioned, so each task needs several of them for the load to be balanced.
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class Matches:
    """The ``postings`` for a query batch, its ``terms`` with their statistics, and the totals of all ``fields``."""

    postings: DataFrame
    terms: Measured
    fields: DataFrame

    @property
    def pairs(self) -> int:
        """The number of rows that ``everywhere`` returns."""
        return self.terms.totals["pairs"] or 0

    def everywhere(
        self, num_partitions: int | None = None, sharded: bool = True
    ) -> DataFrame:
        """Join each query term with all of its postings.

        Postings are partitioned by document ``shard``, which avoids skew from frequent terms.
        When the terms are broadcast, scores are aggregated within each shard, so the much larger set of
        query-document pairs is never shuffled. If there are too many terms to broadcast, the join runs first and
        its output is repartitioned into the same shards. The default ``num_partitions`` is sized for one aggregation.

        Pass ``sharded=False`` if the rows will not be ranked within shards. They are then partitioned by ``doc_id``,
        which balances the tasks better and shortens the grouping key.
        """
        pair_partitions = estimate_partition_count(
            self.postings.sparkSession, self.pairs
        )
        num_partitions = num_partitions or pair_partitions

        def repartition_by_document(df: DataFrame) -> DataFrame:
            if not sharded:
                return df.repartition(num_partitions, "doc_id")
            shard = F.pmod(
                F.xxhash64("doc_id"), F.lit(num_partitions * _SHARDS_PER_TASK)
            )
            return df.withColumn(SHARD, shard).repartition(num_partitions, SHARD)

        if self.terms.small:
            return skew_aware_join(
                repartition_by_document(self.postings), self.terms, ["field", "term"]
            )
        return repartition_by_document(
            skew_aware_join(
                self.postings, self.terms, ["field", "term"], tasks=pair_partitions
            )
        )

    def within(self, pairs: DataFrame | Measured) -> DataFrame:
        """Join terms and postings for the given distinct (``query_id``, ``doc_id``) pairs, keeping their other columns."""
        return skew_aware_join(
            skew_aware_join(self.postings, pairs, "doc_id"),
            self.terms,
            ["query_id", "field", "term"],
        )


def match(index: Index, query_terms: DataFrame, positions: bool = False) -> Matches:
    """Look up rows of ``query_id``, ``term`` and ``field`` in the index. A null field matches every field.

    Each row is returned once per matching field that contains its term, with ``df``, ``idf`` and ``avg_length``.
    The original ``field`` column is renamed to ``tied_to``.
    """
    requested = materialize_and_measure(
        query_terms.withColumnRenamed("field", "tied_to")
    )
    postings, frequencies, fields = index.lookup(
        requested.select("term") if requested.small else requested.keys("term"),
        positions,
    )
    statistics = frequencies.join(fields, "field").select(
        "field",
        "term",
        "df",
        bm25.idf().alias("idf"),
        (F.col("occurrences") / F.col("cells")).alias("avg_length"),
    )
    resolved = skew_aware_join(statistics, requested, "term").where(
        F.coalesce("tied_to", "field") == F.col("field")
    )
    return Matches(
        postings, materialize_and_measure(resolved, pairs=F.sum("df")), fields
    )


def build_query_term_boosts(index: Index, queries: DataFrame) -> DataFrame:
    """Tokenize each ``query_text`` into one row per distinct term, with a null ``field`` to match every field.

    ``boost`` is the term's frequency in the query, and ``query_length`` is the sum of the query's boosts.
    """
    analyzed = evaluate_once(queries, terms=index.analyze("query_text"))
    tokens = analyzed.select(
        "query_id",
        F.size("terms").alias("query_length"),
        F.explode("terms").alias("term"),
    )
    boosts = tokens.groupBy("query_id", "query_length", "term").agg(
        F.count("*").cast("double").alias("boost")
    )
    return boosts.withColumn("field", F.lit(None).cast("string"))


def group_by_hit(matched: DataFrame) -> GroupedData:
    """Group matched terms by query and document. Sharded input needs no shuffle."""
    return matched.groupBy(
        [name for name in ("query_id", "doc_id", SHARD) if name in matched.columns]
    )


def sum_term_weights(matched: DataFrame) -> DataFrame:
    """Sum the boosted BM25 weights of the matched terms into a ``score`` per query and document."""
    return group_by_hit(matched).agg(
        F.sum(F.col("boost") * bm25.weight()).alias("score")
    )
