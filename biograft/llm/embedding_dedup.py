"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

1. Deduplicate identical vectors and hash-partition the distinct ones into shards of bounded size.
2. Build a graph for each shard and double its search beam width until it meets the recall target.
3. Query every shard against every shard, and verify candidate pairs in double precision.
4. Count links and reduce them to a spanning forest within each task, then merge the forests.

A cluster of near-duplicates has quadratically many links, but they are never materialized as pairs. Total work
scales with the number of vectors times the number of shards; memory use and the size of each shuffle do not.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.llm import hnsw
from biograft.llm.batches import ddl_to_arrow_schema, build_record_batch
from biograft.llm.components import find_duplicate_clusters
from biograft.runtime.joins import skew_aware_join
from biograft.runtime.scratch import materialize, materialize_with

_GRAPH_SCHEMA = "links array<array<int>>, beam int, recall double"
_LINKED_NODES_SCHEMA = "node binary, n_links long, root binary"
_BLOCK_CELLS = 1 << 21
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for sharding, graph construction and recall validation.

    Each shard holds about ``shard_values`` vector components, and each task loads two shards. ``min_shards``
    ensures enough shard pairs for parallelism. One job compares each shard with ``meetings_per_job`` others,
    so it shuffles that many copies of the index. Recall is measured with ``audit_queries`` queries per shard.
    """

    shard_values: int = 4_000_000
    min_shards: int = 3
    meetings_per_job: int = 3
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 8
    audit_queries: int = 500
    min_recall: float = 0.97


@dataclass(frozen=True)
class _Shard:
    nodes: pa.Array
    copies: np.ndarray
    vectors: np.ndarray
    graph: hnsw.Graph
    beam: int


def find_near_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the cluster) and ``kept`` for every row.

    Two rows are linked if the search finds the pair and their ``embedding`` cosine similarity is at least
    ``threshold``. Null, empty and zero vectors, and vectors with null or non-finite values, are never linked;
    neither are vectors of different dimensions. Duplicate rows are linked to each other and are all returned.
    A null id never identifies a cluster and is never marked ``kept``. Other columns are ignored.
    """
    vectors_df = _with_node_ids(embeddings_df)
    index_df, num_shards = _build_index(vectors_df, threshold, settings)
    linked_df = embeddings_df.sparkSession.createDataFrame(
        ddl_to_arrow_schema(_LINKED_NODES_SCHEMA).empty_table()
    )
    for rounds in batched(range(num_shards), settings.meetings_per_job):
        combined_df = linked_df.unionByName(
            _query_shards(index_df, num_shards, rounds, threshold)
        )
        linked_df = materialize(
            combined_df.groupBy("node", "root").agg(F.sum("n_links").alias("n_links"))
        )
    link_counts_df = linked_df.groupBy("node").agg(F.sum("n_links").alias("partners"))
    clusters_df = find_duplicate_clusters(
        index_df.select("node", "first", "copies"), linked_df.select("node", "root")
    )
    duplicates_df = clusters_df.join(link_counts_df, "node", "left").select(
        "node",
        "leader",
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    component_id = F.coalesce("leader", "vec_id")
    return skew_aware_join(
        vectors_df.select("vec_id", "node"), duplicates_df, "node", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def build_recall_report(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the vector ``count``, tuned ``beam`` and measured ``recall`` for each vector ``width`` and ``shard``."""
    index_df, _ = _build_index(_with_node_ids(embeddings_df), threshold, settings)
    return index_df.groupBy("width", "shard", "beam", "recall").count()


def _with_node_ids(embeddings_df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``node``, a vector digest that is null if the vector cannot be normalized."""
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: F.isnotnull(value) & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & F.exists("vector", lambda value: value != 0)
    return vectors_df.withColumn(
        "node", F.when(is_valid, F.unhex(F.md5(F.col("vector").cast("string"))))
    )


def _build_index(
    vectors_df: DataFrame, threshold: float, settings: IndexSettings
) -> tuple[DataFrame, int]:
    """Return the index (one row per distinct vector, with adjacency lists for all layers) and the shard count."""
    distinct_df, metrics = materialize_with(
        vectors_df.where(F.isnotnull("node"))
        .groupBy("node", "vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")),
        values=F.sum(F.size("vector")),
    )
    num_shards = max(
        math.ceil((metrics["values"] or 0) / settings.shard_values), settings.min_shards
    )
    sharded_df = distinct_df.withColumns(
        {"width": F.size("vector"), "shard": F.pmod(F.hash("node"), F.lit(num_shards))}
    )
    ddl = f"{sharded_df.schema.toNullable().toDDL()}, {_GRAPH_SCHEMA}"
    schema = ddl_to_arrow_schema(ddl)

    def build_shard_graph(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node").combine_chunks().to_batches()[0]
        vectors = _normalize_vectors(rows["vector"])
        graph = hnsw.build(
            vectors.astype(np.float32), settings.degree, settings.build_beam
        )
        beam, recall = _tune_beam_width(graph, threshold, settings)
        graph_cols = {
            "links": _to_adjacency_lists(graph),
            "beam": [beam] * len(vectors),
            "recall": [recall] * len(vectors),
        }
        return pa.table(
            build_record_batch(
                [graph_cols.get(name) or rows[name] for name in schema.names], schema
            )
        )

    shard_groups = sharded_df.repartitionById(num_shards, "shard").groupBy(
        "width", "shard"
    )
    return materialize(shard_groups.applyInArrow(build_shard_graph, ddl)), num_shards


def _tune_beam_width(
    graph: hnsw.Graph, threshold: float, settings: IndexSettings
) -> tuple[int, float]:
    """Double the beam width until recall against brute force meets the target, and return the width and recall.

    Queries are sampled from the shard and rotated until their similarity to the original is just above the
    threshold, so every query has at least one worst-case match. Recall is averaged over queries.
    """
    rng = np.random.default_rng(0)
    vectors = graph.vectors
    samples = vectors[rng.integers(len(vectors), size=settings.audit_queries)]
    orthogonal = rng.standard_normal(samples.shape, np.float32)
    orthogonal -= samples * (orthogonal * samples).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-30)
    angle = 0.99 * math.acos(threshold)
    queries = math.cos(angle) * samples + math.sin(angle) * orthogonal
    ground_truth = (
        queries[block] @ vectors.T >= threshold
        for block in _iter_block_slices(queries, vectors)
    )
    expected_hits = np.concatenate([is_match.sum(axis=1) for is_match in ground_truth])

    beam = settings.first_beam
    while beam < len(vectors):
        hits = np.concatenate(
            [
                (scores >= threshold).sum(axis=1)
                for _, _, scores in _search_in_batches(graph, queries, beam)
            ]
        )
        recall = float(
            np.where(
                (hits == beam) | (hits >= expected_hits),
                1,
                hits / np.maximum(expected_hits, 1),
            ).mean()
        )
        if recall >= settings.min_recall:
            return beam, recall
        beam *= 2
    return len(vectors), 1.0


def _query_shards(
    index_df: DataFrame, num_shards: int, rounds: Sequence[int], threshold: float
) -> DataFrame:
    """Compare shards for the given round-robin ``rounds``, returning each linked node's link count and ``root``.

    Shards ``i`` and ``j`` are compared in round ``(i + j) % num_shards``. Each shard pair runs as one task.
    """
    schema = ddl_to_arrow_schema(_LINKED_NODES_SCHEMA)

    def compare_shard_pair(rows: pa.Table) -> pa.Table:
        shard_ids = sorted({rows["shard"][0].as_py(), rows["partner"][0].as_py()})
        shard_tables = [
            rows.filter(pc.equal(rows["shard"], shard_id)) for shard_id in shard_ids
        ]
        if not all(map(len, shard_tables)):
            return schema.empty_table()
        shards = list(map(_read_shard, shard_tables))
        n_links, roots = _count_and_union_links(shards[0], shards[-1], threshold)
        nodes = pa.concat_arrays([shard.nodes for shard in shards])
        linked_idx = np.flatnonzero(n_links)
        return pa.table(
            build_record_batch(
                [
                    nodes.take(linked_idx),
                    n_links[linked_idx],
                    nodes.take(roots[linked_idx]),
                ],
                schema,
            )
        )

    pairs_per_round = num_shards // 2 + 1
    round_id = F.col("turn")
    partner = F.pmod(round_id - F.col("shard"), F.lit(num_shards))
    pair_idx = F.least(
        *(
            F.pmod(shard - F.ceil(round_id / 2), F.lit(num_shards))
            for shard in (F.col("shard"), partner)
        )
    )
    partition_id = ((round_id - rounds[0]) * pairs_per_round + pair_idx).cast("int")
    replicated_df = index_df.drop("first", "recall").withColumn(
        "turn", F.explode(F.lit(list(rounds)))
    )
    paired_df = replicated_df.withColumns(
        {"partner": partner, "meeting": partition_id}
    ).repartitionById(len(rounds) * pairs_per_round, "meeting")
    return paired_df.groupBy("width", "meeting").applyInArrow(
        compare_shard_pair, _LINKED_NODES_SCHEMA
    )


def _count_and_union_links(
    left: _Shard, right: _Shard, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's count of linked rows in the opposite shard, and a representative of its component.

    Nodes of ``left`` come first, then those of ``right``. Most nodes point to the smallest connected node in
    their own shard, which stays the same across most of that shard's pairings.
    """
    offset = 0 if left is right else len(left.vectors)
    num_nodes = offset + len(right.vectors)
    n_links = np.zeros(num_nodes, np.int64)
    roots = np.arange(num_nodes)
    for left_idx, right_idx in _iter_verified_pairs(left, right, threshold):
        if left is right:
            left_idx, right_idx = (
                left_idx[left_idx < right_idx],
                right_idx[left_idx < right_idx],
            )
        np.add.at(n_links, left_idx, right.copies[right_idx])
        np.add.at(n_links, right_idx + offset, left.copies[left_idx])
        _union_components(roots, left_idx, right_idx + offset)
    unique_roots, first_idx, inverse = np.unique(
        roots[offset:], return_index=True, return_inverse=True
    )
    roots[offset:] = offset + first_idx[inverse]
    roots[offset + first_idx] = unique_roots
    return n_links, roots


def _iter_verified_pairs(
    left: _Shard, right: _Shard, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of verified pairs, deduplicated across both search directions.

    A query whose beam is saturated with matches may have more outside it, so it falls back to a full shard scan.
    """
    forward_pairs, left_saturated = _find_candidate_pairs(left, right, threshold)
    reverse_pairs, right_saturated = (
        (forward_pairs, left_saturated)
        if left is right
        else _find_candidate_pairs(right, left, threshold)
    )
    pairs = np.unique(np.hstack([forward_pairs, reverse_pairs[::-1]]).T, axis=0)
    pairs = pairs[~left_saturated[pairs[:, 0]] & ~right_saturated[pairs[:, 1]]]
    for block in _iter_block_slices(pairs, left.vectors.T):
        left_idx, right_idx = pairs[block].T
        is_match = (
            np.einsum("ij,ij->i", left.vectors[left_idx], right.vectors[right_idx])
            >= threshold
        )
        yield left_idx[is_match], right_idx[is_match]

    for left_mask, right_mask in (
        (left_saturated, np.ones_like(right_saturated)),
        (~left_saturated, right_saturated),
    ):
        left_idx = np.flatnonzero(left_mask)
        right_idx = np.flatnonzero(right_mask)
        targets = right.vectors[right_idx].T
        for block in _iter_block_slices(left_idx, right_idx):
            row, column = np.nonzero(
                left.vectors[left_idx[block]] @ targets >= threshold
            )
            yield left_idx[block][row], right_idx[column]


def _find_candidate_pairs(
    query_shard: _Shard, target_shard: _Shard, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (query, node) pairs, allowing for rounding error, and a mask of queries with saturated beams."""
    if target_shard.beam >= len(target_shard.vectors):
        return np.empty((2, 0), np.intp), np.ones(len(query_shard.vectors), bool)
    pairs, saturated = [], []
    for start, nodes, scores in _search_in_batches(
        target_shard.graph, query_shard.graph.vectors, target_shard.beam
    ):
        is_candidate = scores >= threshold - _ROUNDING_TOLERANCE
        pairs.append([start + np.nonzero(is_candidate)[0], nodes[is_candidate]])
        saturated.append(is_candidate[:, -1])
    return np.hstack(pairs), np.concatenate(saturated)


def _search_in_batches(
    graph: hnsw.Graph, queries: np.ndarray, beam: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    batch_size = graph.queries_per_search(beam)
    return (
        (start, *graph.search(queries[start : start + batch_size], beam))
        for start in range(0, len(queries), batch_size)
    )


def _iter_block_slices(rows: np.ndarray, columns: np.ndarray) -> Iterator[slice]:
    block_size = max(_BLOCK_CELLS // max(len(columns), 1), 1)
    return (
        slice(start, start + block_size) for start in range(0, len(rows), block_size)
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place, compressing every path to the smallest node in its tree."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize in double precision, scaling by the largest component first to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_adjacency_lists(graph: hnsw.Graph) -> pa.ListArray:
    """Return each node's neighbour lists, one per layer that contains the node."""
    adjacency = [
        [layer[node] for layer in graph.layers if node < len(layer)]
        for node in range(len(graph.vectors))
    ]
    return pa.array(adjacency, pa.list_(pa.list_(pa.int32())))


def _read_shard(stored: pa.Table) -> _Shard:
    rows = stored.sort_by("node").combine_chunks().to_batches()[0]
    vectors = _normalize_vectors(rows["vector"])
    layer_counts = rows["links"].value_lengths().to_numpy()
    links_by_layer = (
        pc.list_element(rows["links"][: (layer_counts > level).sum()], level)
        for level in range(layer_counts[0])
    )
    layers = [
        links.flatten().to_numpy().reshape(len(links), -1) for links in links_by_layer
    ]
    graph = hnsw.Graph(vectors.astype(np.float32), layers)
    return _Shard(
        rows["node"], rows["copies"].to_numpy(), vectors, graph, rows["beam"][0].as_py()
    )
