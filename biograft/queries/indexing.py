"""Queries for tokenization, term statistics and stored search indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.functions.word_boundaries import bounded_terms
from biograft.plans import index_job, upkeep
from biograft.queries.inputs import load_article_documents, load_people_documents
from biograft.runtime.joins import skew_aware_join
from biograft.runtime.scratch import new_scratch_path
from biograft.search import postings, vocabulary
from biograft.search.stored_index import StoredIndex, build_index
from biograft.sources import tsv
from biograft.sources.tables import read_table


def tokenize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each field of the curated table, returning one row per token with its position."""
    return postings.tokenize_documents(
        load_people_documents(spark, data_dir)
    ).withColumnRenamed("doc_id", "row_id")


def tokenize_word_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize like ``tokenize_fields``, but on Unicode word boundaries, keeping ``o'brien`` and ``3.14`` intact."""
    return postings.tokenize_documents(
        load_people_documents(spark, data_dir), bounded_terms
    ).withColumnRenamed("doc_id", "row_id")


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary of the curated table, with the frequencies and IDF used for ranking."""
    return vocabulary.build_term_dictionary(
        postings.postings(load_people_documents(spark, data_dir))
    )


def field_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage, vocabulary size and length statistics for each field of the curated table."""
    return vocabulary.compute_field_statistics(load_people_documents(spark, data_dir))


def complete_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an autocomplete table with the five most frequent name terms per prefix."""
    return vocabulary.build_prefix_completions(
        read_table(spark, data_dir, "people"), ["name", "aka"]
    )


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms per article by TF-IDF."""
    keywords = vocabulary.extract_keywords(load_article_documents(spark, data_dir))
    return keywords.select(F.col("doc_id").alias("page_id"), "rank", "term", "score")


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored index over the lines of the curated files and return its postings."""
    path = new_scratch_path(spark, "index")
    index_job.index_data(
        spark, f"{data_dir}/people_files.parquet", path, layout="line-table"
    )
    stored_postings = StoredIndex(spark, path).postings()
    return stored_postings.select(
        F.col("doc_id").alias("line_id"), "field", "term", "tf", "positions"
    )


def index_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored full-text index over all articles and return its postings."""
    path = new_scratch_path(spark, "index")
    build_index(load_article_documents(spark, data_dir), path)
    stored_postings = StoredIndex(spark, path).postings()
    return stored_postings.select(
        "term",
        F.col("doc_id").alias("page_id"),
        "tf",
        "positions",
        F.col("length").alias("doc_len"),
    )


def update_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the curated table, apply ``people_changes`` to the index and return the updated postings."""
    path = new_scratch_path(spark, "index")
    build_index(load_people_documents(spark, data_dir), path)
    index_job.apply_changes(read_table(spark, data_dir, "people_changes"), path)
    index = StoredIndex(spark, path)
    return skew_aware_join(index.postings(), index.terms(), ["field", "term"]).select(
        F.col("doc_id").alias("row_id"), "field", "term", "tf", "df"
    )


def reindex_exported_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an index in place from a new export and return each non-empty field value with its token count."""
    people = read_table(spark, data_dir, "people")
    changes = read_table(spark, data_dir, "people_changes")
    updated_people = upkeep.upsert_people(
        people, changes, new_scratch_path(spark, "people")
    ).drop("last_change_id")
    export_path = new_scratch_path(spark, "people-tsv")
    index_path = new_scratch_path(spark, "index")
    for snapshot in (people, updated_people):
        tsv.write_tsv(snapshot, export_path)
        index_job.index_data(spark, export_path, index_path)
    index = StoredIndex(spark, index_path)
    row_id = F.col("cells")["row_id"].cast("bigint").alias("row_id")
    field_values = (
        index.documents()
        .select("doc_id", row_id, F.explode("cells").alias("field", "value"))
        .where("value != ''")
    )
    token_counts = (
        index.postings()
        .groupBy("doc_id", "field")
        .agg(F.sum("tf").cast("int").alias("terms"))
    )
    values_with_counts = field_values.join(
        token_counts, ["doc_id", "field"], "left"
    ).fillna(0, "terms")
    return values_with_counts.select("row_id", "field", "value", "terms")
