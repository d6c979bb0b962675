"""Graph algorithms as iterative joins, with a reliable checkpoint per iteration and skew handling for hub nodes."""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.runtime.joins import Measured, skew_aware_join, materialize_and_measure
from biograft.runtime.scratch import materialize, materialize_with
from biograft.runtime.session import (
    ROWS_PER_TASK,
    pickle_module_by_value,
    estimate_partition_count,
)


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its final ``target`` and count the ``hops``, given one target per node.

    ``target`` and ``hops`` are null for chains that lead into a cycle. Pointer jumping doubles the distance
    covered per iteration, so once an iteration resolves no new chain, all remaining chains lead into a cycle.
    """
    pointers = materialize_and_measure(pointers)
    non_terminal = pointers.select(
        F.col("node").alias("target"), F.lit(False).alias("ended")
    )
    first_hop = skew_aware_join(pointers.rows, non_terminal, "target", "left").fillna(
        True, "ended"
    )
    open_count = F.count_if(~F.col("ended"))
    chains = materialize_and_measure(
        first_hop.withColumn("hops", F.lit(1).cast("long")), open=open_count
    )
    prev_open_count = None
    while chains.totals["open"] not in (0, prev_open_count):
        prev_open_count = chains.totals["open"]
        suffixes = chains.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "ended").alias("rest"),
        )
        extended = skew_aware_join(
            chains.rows.where(~F.col("ended")), suffixes, "target"
        ).select(
            "node",
            "rest.target",
            "rest.ended",
            (F.col("hops") + F.col("rest.hops")).alias("hops"),
        )
        chains = materialize_and_measure(
            chains.rows.where("ended").unionByName(extended), open=open_count
        )
    return chains.rows.select(
        "node",
        *(
            F.when(F.col("ended"), F.col(name)).alias(name)
            for name in ("target", "hops")
        ),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting the minimum nodes themselves.

    ``edges`` has two columns. Large-star and small-star steps alternate until the graph is a star
    forest (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number
    of edges never grows, and a long chain needs only logarithmically many iterations.
    """
    src, dst = edges.columns
    links = edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        large_star = materialize(
            skew_aware_join(
                links,
                _find_min_neighbour(links).withColumnRenamed("high", "low"),
                "low",
                "left",
            )
            .select("high", F.coalesce("least", "low").alias("low"))
            .distinct()
        )
        high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        with_min_neighbour = skew_aware_join(
            large_star, _find_min_neighbour(large_star), "high"
        )
        links = materialize(
            with_min_neighbour.select(
                high.alias("high"), F.col("least").alias("low")
            ).distinct()
        )
    return links.toDF("node", "component")


def _find_min_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if every node that has a smaller neighbour has no other neighbour."""
    endpoints = links.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == "high").alias("is_leaf")
    )
    return degrees.where(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()


def collapse_cycles(edges: DataFrame) -> tuple[Measured, DataFrame]:
    """Contract the cycles in two-column ``edges``, since all nodes on a cycle reach the same nodes.

    Returns a mapping from each merged ``node`` to its ``component``, and the edges between components.
    Each task contracts the cycles in one range partition of the edges, repeating on the smaller graph until
    none are found. Cycles that still span partitions remain, which does not affect correctness.
    """
    spark = edges.sparkSession
    pickle_module_by_value(__name__)
    graph = materialize_and_measure(
        edges.toDF("source", "target").where("source != target").distinct()
    )
    components = materialize_and_measure(
        graph.rows.toDF("node", "component").where(F.lit(False))
    )
    while True:
        num_partitions = max(math.ceil(graph.count / ROWS_PER_TASK.of(spark)), 1)
        partitioned = graph.rows.repartitionByRange(num_partitions, "source", "target")
        local_sccs = materialize_and_measure(
            partitioned.mapInArrow(
                _find_strongly_connected_components, components.rows.schema.toNullable()
            )
        )
        if local_sccs.count == 0:
            return components, graph.rows
        components = materialize_and_measure(
            map_nodes_to_components(
                components.rows, "component", local_sccs
            ).unionByName(local_sccs.rows)
        )
        component_edges = map_nodes_to_components(
            map_nodes_to_components(graph.rows, "source", local_sccs),
            "target",
            local_sccs,
        )
        graph = materialize_and_measure(
            component_edges.where("source != target").distinct()
        )


def map_nodes_to_components(
    rows: DataFrame, column: str, components: Measured
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    joined = skew_aware_join(rows, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(rows.columns)


def _find_strongly_connected_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run Kosaraju's algorithm on one partition, mapping each non-minimum node to its component's minimum node."""
    successors, predecessors, node_type = defaultdict(list), defaultdict(list), None
    for batch in batches:
        node_type = batch["source"].type
        for source, target in zip(*batch.to_pydict().values()):
            successors[source].append(target)
            predecessors[target].append(source)

    def dfs_postorder(start: object, neighbours: dict, seen: set) -> Iterator:
        stack = [] if start in seen else [start]
        seen.add(start)
        while stack:
            if not neighbours[stack[-1]]:
                yield stack.pop()
            elif (node := neighbours[stack[-1]].pop()) not in seen:
                seen.add(node)
                stack.append(node)

    visited, assigned, components = set(), set(), {}
    for start in reversed(
        [
            node
            for root in list(successors)
            for node in dfs_postorder(root, successors, visited)
        ]
    ):
        min_node, *other_nodes = sorted(
            dfs_postorder(start, predecessors, assigned)
        ) or [None]
        components |= dict.fromkeys(other_nodes, min_node)
    if components:
        yield pa.record_batch(
            [pa.array(values, node_type) for values in zip(*components.items())],
            ["node", "component"],
        )


def reachable(edges: DataFrame) -> Measured:
    """Return the transitive closure of two-column ``edges`` as (``source``, ``target``), excluding self-pairs.

    Each iteration extends the frontier by all known paths, doubling the depth covered.
    Only shortest distances are kept, so the loop also terminates on cyclic graphs.
    """
    paths = edges.toDF("source", "target").withColumn("distance", F.lit(1))
    depth = 1
    while True:
        non_self_paths = paths.where(F.col("source") != F.col("target"))
        is_frontier = F.col("distance") == depth
        shortest = materialize_and_measure(
            non_self_paths.groupBy("source", "target").agg(
                F.min("distance").alias("distance")
            ),
            newest=F.count_if(is_frontier),
        )
        if shortest.totals["newest"] == 0:
            return shortest.select("source", "target")
        frontier = shortest.rows.where(is_frontier).select(
            "source", F.col("target").alias("via")
        )
        suffixes = shortest.select(
            F.col("source").alias("via"),
            "target",
            (F.col("distance") + depth).alias("distance"),
        )
        paths = shortest.rows.unionByName(
            skew_aware_join(frontier, suffixes, "via").drop("via")
        )
        depth *= 2


def page_rank(
    nodes: Measured, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes``, given distinct (``source``, ``target``) edges that reference ``node``.

    Dangling nodes distribute their rank evenly across all nodes. That contribution and the teleport term are
    uniform, so they are tracked as one scalar, ``base_score``, and only edge contributions are stored.
    The edges are partitioned and sorted once, with hub nodes salted, and are not shuffled again.
    """
    spark = edges.sparkSession
    if nodes.count == 0:
        return nodes.rows.withColumn("score", F.lit(0.0))
    edges = materialize_and_measure(edges)
    num_salts = F.ceil(F.coalesce("degree", F.lit(1)) / ROWS_PER_TASK.of(spark))
    degrees = materialize_and_measure(
        edges.rows.groupBy("source").agg(F.count("*").alias("degree")),
        hubs=F.count_if(num_salts > 1),
    )
    hubs = (
        materialize_and_measure(degrees.rows.where(num_salts > 1))
        if degrees.totals["hubs"]
        else None
    )
    join_keys = ["source", "piece"] if hubs else ["source"]
    out_edges = (
        skew_aware_join(edges.rows, degrees, "source")
        .withColumn("piece", F.pmod(F.hash("target"), num_salts))
        .repartition(estimate_partition_count(spark, edges.count), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def propagate_rank(contributions: DataFrame) -> DataFrame:
        """Sum each node's incoming edge weights (``shares``) and incoming rank above the base score (``beyond``)."""
        sources = contributions.withColumnRenamed("node", "source")
        if hubs:
            salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
            sources = (
                sources.join(hubs.side, "source", "left")
                .withColumn("piece", salt)
                .drop("degree")
            )
        excess_rank = F.coalesce("received", F.lit(0.0)) / F.col("degree")
        return (
            out_edges.join(sources.hint("merge"), join_keys, "left")
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.sum(1 / F.col("degree")).alias("shares"),
                F.sum(excess_rank).alias("beyond"),
            )
        )

    base_score = 1 / nodes.count
    contributions = nodes.rows.select("node", F.lit(0.0).alias("received")).where(
        F.lit(False)
    )
    try:
        for _ in range(iterations):
            incoming_rank = damping * (base_score * F.col("shares") + F.col("beyond"))
            node_sums, totals = materialize_with(
                propagate_rank(contributions), carried=F.sum(incoming_rank)
            )
            contributions = node_sums.select("node", incoming_rank.alias("received"))
            base_score = (1 - (totals["carried"] or 0.0)) / nodes.count
    finally:
        out_edges.unpersist()
    scored = nodes.rows.join(contributions.hint("merge"), "node", "left")
    return scored.withColumn(
        "score", base_score + F.coalesce("received", F.lit(0.0))
    ).drop("received")
