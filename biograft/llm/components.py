"""Group linked content into duplicate clusters, each identified by its smallest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.operators.graphs import connected_components
from biograft.runtime.joins import skew_aware_join
from biograft.runtime.scratch import materialize


def find_duplicate_clusters(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the rows of ``nodes_df`` that have duplicates, adding ``leader``: the minimum ``first`` in their cluster.

    ``nodes_df`` has one row per distinct content, with its ``node`` id, row count (``copies``) and smallest
    row id (``first``). ``edges_df`` has two columns of node ids. Nodes with a single copy and no edges are
    excluded, so the output size depends only on the number of duplicates.
    """
    components_df = connected_components(edges_df)
    roots_df = (
        components_df.select("component")
        .distinct()
        .withColumn("node", F.col("component"))
    )
    labelled_df = skew_aware_join(
        nodes_df, components_df.unionByName(roots_df), "node", "left", rescan=True
    )
    members_df = materialize(
        labelled_df.where(F.isnotnull("component") | (F.col("copies") > 1)).withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    leaders_df = members_df.groupBy("component").agg(F.min("first").alias("leader"))
    return skew_aware_join(members_df, leaders_df, "component").drop("component")
