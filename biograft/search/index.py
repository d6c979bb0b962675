"""The search index interface, and an implementation that rescans the documents for each query batch."""

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.functions.text import terms
from biograft.runtime.joins import Measured, flag_members
from biograft.runtime.scratch import materialize
from biograft.search import postings
from biograft.search.postings import Analyzer


class TermLookup(NamedTuple):
    """A lookup result: ``postings``, ``df`` per field and term, and ``cells`` and ``occurrences`` totals per field."""

    postings: DataFrame
    frequencies: DataFrame
    fields: DataFrame


class Index(Protocol):
    """Interface to the tables of a search index. ``analyze`` tokenizes both queries and documents."""

    analyze: Analyzer

    def documents(self) -> DataFrame:
        """Return the ``doc_id`` and stored ``cells`` of each document."""

    def vocabulary(self) -> DataFrame:
        """Return the distinct (``field``, ``term``) pairs. The result is cheap to read repeatedly."""

    def lookup(self, query_terms: Measured, positions: bool) -> TermLookup:
        """Return the postings and statistics needed to score ``query_terms``, optionally with ``positions``."""


class ScannedIndex:
    """Searches documents in one scan, with no stored index. Unneeded postings are filtered out as they are generated."""

    def __init__(self, documents: DataFrame, analyze: Analyzer = terms):
        self._documents = documents
        self.analyze = analyze

    def documents(self) -> DataFrame:
        return self._documents

    def vocabulary(self) -> DataFrame:
        return materialize(
            postings.tokenize_documents(self._documents, self.analyze)
            .select("field", "term")
            .distinct()
        )

    def lookup(self, query_terms: Measured, positions: bool) -> TermLookup:
        """Scan for ``query_terms``. Each cell's first posting is also materialized, as the field totals need it."""
        all_postings = postings.postings(self._documents, self.analyze, positions)
        retained = materialize(
            flag_members(all_postings, query_terms, "term", "wanted").where(
                F.col("wanted") | F.col("opens")
            )
        )
        matched = retained.where("wanted").drop("wanted")
        return TermLookup(
            matched,
            matched.groupBy("field", "term").agg(F.count("*").alias("df")),
            retained.where("opens")
            .groupBy("field")
            .agg(F.count("*").alias("cells"), F.sum("length").alias("occurrences")),
        )
