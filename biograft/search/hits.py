"""Unscored aggregations over all hits of plain queries: hit counts, facets and enrichment gain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.functions.query_forms import is_plain
from biograft.functions.text import distinct_terms, is_empty, normalize_text
from biograft.operators import merge
from biograft.runtime.joins import Measured, skew_aware_join, materialize_and_measure
from biograft.runtime.ordering import top_k_per_group
from biograft.runtime.scratch import evaluate_once, materialize
from biograft.runtime.session import estimate_partition_count
from biograft.sources.tables import PERSON_COLUMNS


def extract_query_terms(queries: DataFrame) -> Measured:
    """Return one row per distinct term of each plain query, with the query's distinct term count as ``wanted``."""
    plain_queries = evaluate_once(
        queries.where(is_plain("query_text")), terms=distinct_terms("query_text")
    )
    return materialize_and_measure(
        plain_queries.select(
            "query_id",
            F.size("terms").alias("wanted"),
            F.explode("terms").alias("term"),
        )
    )


def extract_row_terms(
    df: DataFrame,
    keep_columns: Sequence[str],
    text_columns: Sequence[str] = PERSON_COLUMNS,
) -> DataFrame:
    """Explode each row into one row per distinct ``term`` in ``text_columns``, retaining ``keep_columns``."""
    return df.select(
        *keep_columns, F.explode(distinct_terms(*text_columns)).alias("term")
    )


def _join_query_terms(
    row_terms: DataFrame, id_column: str, query_terms: Measured
) -> DataFrame:
    """Join row terms to query terms, partitioning by ``id_column`` first to avoid shuffling the joined pairs."""
    matched_terms = skew_aware_join(row_terms, query_terms, "term", "semi")
    return skew_aware_join(
        matched_terms.repartition(
            estimate_partition_count(row_terms.sparkSession), id_column
        ),
        query_terms,
        "term",
    )


def match_rows_to_queries(
    df: DataFrame, key_columns: Sequence[str], query_terms: Measured
) -> DataFrame:
    """Pair each row's ``key_columns`` with every query it shares a term with, setting ``holds_all`` if all terms match.

    The first of ``key_columns`` identifies the row.
    """
    term_matches = _join_query_terms(
        extract_row_terms(df, key_columns), key_columns[0], query_terms
    )
    return term_matches.groupBy("query_id", *key_columns).agg(
        (F.count("*") == F.max("wanted")).alias("holds_all")
    )


def _fill_missing_query_counts(query_terms: Measured, counts: DataFrame) -> DataFrame:
    return (
        query_terms.rows.select("query_id")
        .distinct()
        .join(counts, "query_id", "left")
        .fillna(0)
    )


def count_hits(people: DataFrame, queries: DataFrame) -> DataFrame:
    """Count the rows matching any term and the rows matching all terms of each plain query."""
    query_terms = extract_query_terms(queries)
    counts = (
        match_rows_to_queries(people, ["row_id"], query_terms)
        .groupBy("query_id")
        .agg(
            F.count("*").alias("total_hits"),
            F.count_if("holds_all").alias("all_terms_hits"),
        )
    )
    return _fill_missing_query_counts(query_terms, counts)


def compute_facets(
    people: DataFrame,
    queries: DataFrame,
    facet_columns: Sequence[str] = ("occupation", "nationality"),
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` most frequent values of each ``facet`` across all hits of each plain query."""
    facet_values = {
        f"value_{i}": normalize_text(name) for i, name in enumerate(facet_columns)
    }
    hits = match_rows_to_queries(
        evaluate_once(people, **facet_values),
        ["row_id", *facet_values],
        extract_query_terms(queries),
    )
    counts = (
        hits.withColumnsRenamed(dict(zip(facet_values, facet_columns)))
        .unpivot("query_id", list(facet_columns), "facet", "value")
        .where(F.isnotnull("value"))
        .groupBy("query_id", "facet", "value")
        .agg(F.count("*").alias("hits"))
    )
    return top_k_per_group(counts, ["query_id", "facet"], [F.desc("hits"), "value"], k)


def _extract_terms_with_source(
    df: DataFrame, key: str, marked: Sequence[Column], others: Sequence[Column]
) -> DataFrame:
    """Return ``key`` and each ``term``, with a flag that is true for terms from ``marked`` and false for ``others``."""
    texts = F.array(F.concat_ws(" ", *others), F.concat_ws(" ", *marked))
    exploded = df.select(key, F.posexplode(texts).alias("place", "text"))
    return extract_row_terms(
        exploded.withColumn("marked", F.col("place") == 1), [key, "marked"], ["text"]
    )


def _extract_curated_terms(people: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each row's pre-merge terms. ``now`` is true unless all matching profiles overwrite the term's field."""
    overwritable_fields = merge.get_overwritable_fields(merge.DEFAULT_MERGE_POLICY)
    overwrite_flags = profiles.groupBy("name").agg(
        F.struct(
            *(
                F.bool_and(~is_empty(field)).alias(field)
                for field in overwritable_fields
            )
        ).alias("replaced")
    )
    is_overwritten = {
        field: (
            F.col("replaced")[field] if field in overwritable_fields else F.lit(False)
        )
        for field in PERSON_COLUMNS
    }
    terms = _extract_terms_with_source(
        skew_aware_join(people, overwrite_flags, "name", "left"),
        "row_id",
        marked=[
            F.when(is_overwritten[field], None).otherwise(F.col(field))
            for field in PERSON_COLUMNS
        ],
        others=[
            F.when(is_overwritten[field], F.col(field)) for field in overwritable_fields
        ],
    )
    return terms.select(
        "row_id", "term", F.lit(True).alias("was"), F.col("marked").alias("now")
    )


def _extract_added_terms(
    people: DataFrame, profiles: DataFrame, query_terms: Measured
) -> DataFrame:
    """Return the query terms a row gains from profile facts, and from profile descriptions if its own is empty."""
    fact_columns = [
        F.col(field)
        for field in merge.get_overwritable_fields(merge.DEFAULT_MERGE_POLICY)
    ]
    terms = skew_aware_join(
        _extract_terms_with_source(
            profiles, "name", fact_columns, [F.col("description")]
        ),
        query_terms,
        "term",
        "semi",
    )
    profile_terms = terms.groupBy("name", "term").agg(
        F.bool_or("marked").alias("in_facts")
    )
    target_rows = people.select(
        "row_id", "name", is_empty("description").alias("undescribed")
    )
    added_terms = skew_aware_join(target_rows, profile_terms, "name").where(
        F.col("in_facts") | F.col("undescribed")
    )
    return added_terms.select(
        "row_id", "term", F.lit(False).alias("was"), F.lit(True).alias("now")
    )


def compute_enrichment_gain(
    people: DataFrame, profiles: DataFrame, queries: DataFrame
) -> DataFrame:
    """Count each plain query's hits before and after the merge, along with the hits gained and lost.

    The merged rows are never built: the terms that profiles add are aggregated once per name.
    """
    query_terms = extract_query_terms(queries)
    profiles = materialize(profiles)
    row_terms = _extract_curated_terms(people, profiles).unionByName(
        _extract_added_terms(people, profiles, query_terms)
    )
    matched_before = F.col("was")
    matched_after = F.col("now")
    counts = (
        _join_query_terms(row_terms, "row_id", query_terms)
        .groupBy("query_id", "row_id")
        .agg(
            F.bool_or(matched_before).alias("was"),
            F.bool_or(matched_after).alias("now"),
        )
        .groupBy("query_id")
        .agg(
            F.count_if(matched_before).alias("hits_before"),
            F.count_if(matched_after).alias("hits_after"),
            F.count_if(matched_after & ~matched_before).alias("gained"),
            F.count_if(matched_before & ~matched_after).alias("lost"),
        )
    )
    return _fill_missing_query_counts(query_terms, counts)
