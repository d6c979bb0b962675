"""Inexpensive estimates for sizing a merge or an index build before running it."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograft.functions.text import terms
from biograft.operators.profiles import extract_profiles
from biograft.runtime.joins import flag_members
from biograft.runtime.session import estimate_partition_count

# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14

_SAMPLE_DIGIT_BITS = 12


def _namespace() -> Column:
    return F.coalesce("ns", F.lit("")).alias("ns")


def estimate_vocabulary_sizes(pages_df: DataFrame) -> DataFrame:
    """Return the exact ``pages`` count and approximate ``distinct_terms`` count for each namespace."""
    terms_df = pages_df.select(
        _namespace(), F.posexplode_outer(terms("page_text")).alias("place", "term")
    )
    return terms_df.groupBy("ns").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("pages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("term", SKETCH_BITS)).alias(
            "distinct_terms"
        ),
    )


def estimate_frequent_terms(
    pages_df: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return every term with a relative frequency of at least ``min_support``, and none below half of that.

    A frequent-items sketch with m counters has a count error of at most 3.5/m of the total, here an
    eighth of ``min_support``. Sketches are merged in two stages so that no single task receives them all.
    """
    num_counters = math.ceil(8 * 3.5 / min_support)
    terms_df = pages_df.select(F.explode(terms("page_text")).alias("term"))
    partial_df = terms_df.groupBy(
        F.spark_partition_id() % estimate_partition_count(pages_df.sparkSession)
    ).agg(
        F.expr(f"approx_top_k_accumulate(term, {num_counters})").alias("sketch"),
        F.count("*").alias("terms"),
    )
    # Group by a constant so that empty input yields no rows; the sketch would fail in an empty global aggregation.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("terms").alias("total_terms"),
    )
    top_terms = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
    ).alias("term", "occurrences")
    return merged_df.select(top_terms, "total_terms").where(
        F.col("occurrences") >= 0.75 * min_support * F.col("total_terms")
    )


def estimate_length_quantiles(pages_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 text length for each namespace, with a rank error of at most 0.01%."""
    lengths_df = pages_df.where(F.col("page_text").isNotNull()).select(
        _namespace(), F.length("page_text").alias("length")
    )
    summary_df = lengths_df.groupBy("ns").agg(
        F.count("*").alias("pages"),
        F.percentile_approx("length", [0.5, 0.9, 0.99], 10_000).alias("quantiles"),
        F.max("length").alias("max_length"),
    )
    quantiles = [
        F.col("quantiles")[i].alias(name)
        for i, name in enumerate(["p50", "p90", "p99"])
    ]
    return summary_df.select("ns", "pages", *quantiles, "max_length")


def draw(df: DataFrame, id_column: str, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` rows whose unique integer ids have the lowest hashes, or all rows if there are fewer.

    The cutoff hash is found by radix selection, a few bits at a time from small histograms, so the
    rows are never sorted or collected. The sample is deterministic for a given input.
    """
    id_hash = F.xxhash64(F.col(id_column).cast("long"))
    candidates_df, shift = df, 64
    while sample_size > 0:
        shift = max(shift - _SAMPLE_DIGIT_BITS, 0)
        hash_prefix = F.shiftright(id_hash, shift)
        for bucket, count in sorted(
            candidates_df.groupBy(hash_prefix).count().collect()
        ):
            if count >= sample_size:
                break
            sample_size -= count
        else:
            return df
        if count == sample_size or shift == 0:
            return df.where(hash_prefix <= bucket)
        candidates_df = df.where(hash_prefix == bucket)
    return df.where(F.lit(False))


def estimate_match_rate(
    people_df: DataFrame, pages_df: DataFrame, downsample_factor: int = 10
) -> DataFrame:
    """Return a one-row estimate of the fraction of curated rows a merge would enrich, based on a random sample.

    Profiles are extracted only for the sampled names.
    """
    total_rows = people_df.count()
    sample_df = draw(
        people_df.select("row_id", "name"),
        "row_id",
        -(-total_rows // downsample_factor),
    )
    return flag_members(
        sample_df, extract_profiles(pages_df, sample_df), "name", "matched"
    ).agg(
        F.lit(total_rows).cast("long").alias("curated_rows"),
        F.count("*").alias("sample_rows"),
        F.avg(F.col("matched").cast("double")).alias("match_share"),
    )
