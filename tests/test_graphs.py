"""Tests for the graph algorithms against brute-force reference implementations."""

import random
from collections import defaultdict

from biograft.operators import graphs, links, names
from biograft.queries import matching, matching_sql
from biograft.runtime.joins import materialize_and_measure
from tests.helpers import assert_rows, make_pages_df, make_people_df

EDGES_SCHEMA = "source bigint, target bigint"


def find_reachable_nodes(start, edges):
    visited, frontier = {start}, {start}
    while (
        frontier := {target for source, target in edges if source in frontier} - visited
    ):
        visited |= frontier
    return visited


def page_rank(nodes, edges, iterations):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(rank for node, rank in ranks.items() if not adjacency[node])
            / len(nodes),
        )
        for source, target in edges:
            contributions[target] += ranks[source] / len(adjacency[source])
        ranks = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return ranks


def test_redirects_are_classified_as_resolved_dangling_or_loop(spark, join_strategy):
    redirects = [(f"c{n}", f"c{n - 1}") for n in range(1, 71)]
    redirects += [
        ("self", "self"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("into", "x"),
        ("lost", "nowhere"),
        ("c1", "d"),
    ]
    pages = [{"title": title, "redirect_title": target} for title, target in redirects]
    pages += [{"title": "c0"}, {"title": "c5"}]
    pages += [{"title": "nowhere", "ns": "1"}, {"title": None, "redirect_title": "c0"}]
    expected = [(f"c{n}", "resolved", "c0", n) for n in range(1, 71)] + [
        ("lost", "dangling", "nowhere", 1)
    ]
    expected += [
        (title, "loop", None, None) for title in ("self", "x", "y", "z", "into")
    ]
    assert_rows(links.resolve_redirects(make_pages_df(spark, *pages)), expected)


def test_connected_components_of_chains_hubs_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_ids = {
        node: min(find_reachable_nodes(node, undirected_edges))
        for node in {node for node, _ in undirected_edges}
    }
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]
    assert_rows(
        graphs.connected_components(spark.createDataFrame(edges, EDGES_SCHEMA)),
        expected,
    )


def test_reachability_through_deep_chains_and_cycles(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(40)] + [(5, 5), (30, 20)]
    edges += [(rng.randrange(50, 90), rng.randrange(30, 90)) for _ in range(60)]
    expected = [
        (source, target)
        for source in range(90)
        for target in find_reachable_nodes(source, edges) - {source}
    ]
    assert_rows(
        graphs.reachable(spark.createDataFrame(edges, EDGES_SCHEMA)).rows, expected
    )


def test_strongly_connected_components_collapse_to_min_node_id(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(70), rng.randrange(70)) for _ in range(95)]
    reachable = {node: find_reachable_nodes(node, edges) for node in range(70)}
    component_ids = {
        node: min(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    merged_nodes, condensed_edges = graphs.collapse_cycles(
        spark.createDataFrame(edges, EDGES_SCHEMA)
    )
    assert_rows(
        merged_nodes.rows,
        [
            (node, component)
            for node, component in component_ids.items()
            if node != component
        ],
    )
    assert_rows(
        condensed_edges,
        {
            (component_ids[a], component_ids[b])
            for a, b in edges
            if component_ids[a] != component_ids[b]
        },
    )


def test_large_category_cycle_is_collapsed_before_transitive_closure(
    spark, monkeypatch
):
    size = 4000
    closures = []
    original_reachable = graphs.reachable
    monkeypatch.setattr(
        graphs,
        "reachable",
        lambda edges: closures.append(closure := original_reachable(edges)) or closure,
    )
    category_texts = [
        f"[[Category:c{(n + 1) % size}]][[Category:top]]" for n in range(size)
    ]
    pages = [
        {"title": f"Category:c{n}", "ns": "14", "page_text": text}
        for n, text in enumerate(category_texts)
    ]
    pages += [
        {"title": f"P{n}", "page_text": f"[[Category:c{n}]]"} for n in range(size)
    ]
    coverage = links.compute_category_coverage(
        make_people_df(spark, {"name": "P7"}), make_pages_df(spark, *pages)
    )
    assert_rows(
        coverage, [("top", 0, size, 1), *((f"c{n}", 1, size, 1) for n in range(size))]
    )
    assert closures[0].count == 1


def test_duplicates_are_grouped_transitively_by_alias_and_full_birth_date(
    spark, join_strategy
):
    people = make_people_df(
        spark,
        {"name": "D", "born": "1900-01-01"},
        {"name": "a ", "aka": "B", "born": "1900-01-01"},
        {"name": "C", "aka": "b", "born": " 1900-01-01"},
        {"name": "C", "aka": "D", "born": "1900-01-01"},
        {"name": "A", "born": "1900-01-02"},
        {"name": "A", "born": "1900"},
        {"name": "A", "born": "1900"},
        {"name": "", "born": "1900-01-01"},
        {"name": " ", "born": "1900-01-01"},
    )
    expected = [(row_id, 1, 4) for row_id in range(1, 5)] + [
        (row_id, row_id, 1) for row_id in range(5, 10)
    ]
    assert_rows(names.group_duplicate_people(people), expected)


def test_page_rank_handles_high_degree_node(spark, join_strategy):
    edges = (
        {(0, n) for n in range(1, 40)}
        | {(n, 0) for n in range(1, 30)}
        | {(n, n + 1) for n in range(10, 45)}
    )
    nodes = materialize_and_measure(spark.range(50).toDF("node"))
    ranks = graphs.page_rank(
        nodes, spark.createDataFrame(sorted(edges), EDGES_SCHEMA), iterations=4
    )
    assert_rows(ranks, page_rank(range(50), edges, 4).items())


def test_article_link_rank_matches_reference_page_rank(spark, tables):
    nodes = {
        title
        for (title,) in tables.sql(
            "SELECT title FROM dump_pages WHERE ns = '0' AND title IS NOT NULL"
        )
    }
    edges = {
        (a, b)
        for _, a, b in tables.sql(matching_sql.LINKS)
        if a in nodes and b in nodes and a != b
    }
    curated_names = {row["name"] for row in tables.rows("people")}
    expected = [
        (title, score, title in curated_names)
        for title, score in page_rank(nodes, edges, 20).items()
    ]
    assert_rows(matching.article_link_rank(spark, tables.folder), expected)
