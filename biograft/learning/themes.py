"""Cluster people into themes based on their descriptive text.

Uses spherical k-means directly on term vectors. The centroids are a distributed table with one row per term,
so they scale with the vocabulary and never need to fit on one machine.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograft.functions.text import terms
from biograft.runtime.joins import Measured, skew_aware_join, materialize_and_measure
from biograft.runtime.scratch import evaluate_once, materialize, materialize_with

THEME_COLUMNS = ("occupation", "description", "known_for")

# Convergence tolerance: stop when the relative improvement in mean similarity falls below this value.
_MIN_GAIN = 0.005


def _build_unit_vectors(people: DataFrame) -> DataFrame:
    """Build L2-normalized TF-IDF vectors, with one row per person and term."""
    tokenized = evaluate_once(people, terms=terms(F.concat_ws(" ", *THEME_COLUMNS)))
    occurrences = tokenized.select(
        "row_id", F.posexplode("terms").alias("place", "term")
    )
    term_counts = occurrences.groupBy("row_id", "term").agg(
        F.count("*").alias("count"), F.min("place").alias("place")
    )
    tf, metrics = materialize_with(term_counts, people=F.count_if(F.col("place") == 0))
    idf = tf.groupBy("term").agg(
        F.log(1 + metrics["people"] / F.count("*")).alias("rarity")
    )
    tf_idf = skew_aware_join(tf, idf, "term").withColumn(
        "weight", F.col("count") * F.col("rarity")
    )
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("row_id")))
    return materialize(
        tf_idf.select("row_id", "term", (F.col("weight") / norm).alias("weight"))
    )


def _compute_centroids(assignments: DataFrame, num_clusters: int) -> Measured:
    """Sum each term's weight per cluster into ``sums``. The result's ``totals`` hold each centroid's L2 norm."""
    sums = [
        F.sum(F.when(F.col("cluster") == cluster, F.col("weight")).otherwise(0.0))
        for cluster in range(num_clusters)
    ]
    norms = {
        str(cluster): F.sqrt(F.sum(F.col("sums")[cluster] ** 2))
        for cluster in range(num_clusters)
    }
    return materialize_and_measure(
        assignments.groupBy("term").agg(F.array(*sums).alias("sums")), **norms
    )


def _with_cosine_similarities(vectors: DataFrame, centroids: Measured) -> DataFrame:
    """Add ``cosines``, a vector's cosine similarity to every centroid, to each of its term rows."""
    similarities = [
        F.sum(F.col("weight") * F.zeroifnull(F.col("sums")[cluster])).over(
            Window.partitionBy("row_id")
        )
        / (centroids.totals[str(cluster)] or 1.0)
        for cluster in range(len(centroids.totals))
    ]
    return (
        skew_aware_join(vectors, centroids, "term", "left")
        .withColumn("cosines", F.array(*similarities))
        .drop("sums")
    )


def _assign_clusters(vectors: DataFrame, centroids: Measured) -> DataFrame:
    """Assign each vector to its nearest centroid.

    Similarities are rounded so identical vectors get the same ``cluster`` regardless of summation order.
    """
    rounded = F.transform("cosines", lambda cosine: F.rint(cosine * 1e9))
    scored = evaluate_once(
        _with_cosine_similarities(vectors, centroids), rounded=rounded
    ).withColumn("best", F.array_max("rounded"))
    cluster = (F.array_position("rounded", F.col("best")) - 1).cast("int")
    return scored.select(*vectors.columns, "best", cluster.alias("cluster"))


def cluster_people(people: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return ``row_id``, ``cluster`` and cosine ``similarity`` to the centroid for each row with at least one term.

    Terms are weighted by ``tf * ln(1 + N / df)``. Clusters are seeded from the terms with the highest
    total squared weight.
    """
    vectors = _build_unit_vectors(people)
    term_scores = vectors.groupBy("term").agg(
        F.round(F.sum(F.col("weight") ** 2), 9).alias("mass")
    )
    top_terms = term_scores.orderBy(F.desc("mass"), "term").limit(num_clusters)
    seeds = top_terms.agg(F.sort_array(F.collect_list("term")).alias("terms"))
    centroids = _compute_centroids(
        seeds.select(
            F.posexplode("terms").alias("cluster", "term"), F.lit(1.0).alias("weight")
        ),
        num_clusters,
    )
    previous_similarity, total_similarity = -1.0, 0.0
    while total_similarity > previous_similarity * (1 + _MIN_GAIN):
        centroids = _compute_centroids(
            _assign_clusters(vectors, centroids).where(F.col("best") > 0), num_clusters
        )
        previous_similarity = total_similarity
        total_similarity = sum(norm or 0.0 for norm in centroids.totals.values())
    assignments = materialize(_assign_clusters(vectors, centroids))
    similarity = F.least(F.col("cosines")[F.col("cluster")], F.lit(1.0))
    grouped = _with_cosine_similarities(
        assignments, _compute_centroids(assignments, num_clusters)
    ).groupBy("row_id", "cluster")
    return grouped.agg(F.max(similarity).alias("similarity"))
